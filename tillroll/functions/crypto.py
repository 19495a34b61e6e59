"""Column encryption with Spark's built-in AES.

A value is encrypted as base64 (standard alphabet, padded, no line breaks) of a
random 16-byte IV followed by the AES-CBC ciphertext of its UTF-8 bytes with
PKCS#7 padding. Keys are 16 bytes, given as hex. Decryption that fails (wrong
key, altered text) yields NULL instead of a wrong plaintext.

``mode="GCM"`` gives authenticated encryption instead (a 12-byte IV and a
16-byte tag around the ciphertext), so any altered value fails to decrypt.
Keys appear as literals in query plans; ``tillroll.session.RECOMMENDED_CONF``
redacts long hex strings from plan text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _key(key_hex: str) -> Column:
    if len(bytes.fromhex(key_hex)) != 16:
        raise ValueError("the key must be 16 bytes")
    return F.unhex(F.lit(key_hex))


def _padding(mode: str) -> str:
    if mode not in ("CBC", "GCM"):
        raise ValueError("mode must be CBC or GCM")
    return "PKCS" if mode == "CBC" else "NONE"


def encrypt(value: Column, key_hex: str, iv_hex: str | None = None, mode: str = "CBC") -> Column:
    """Encrypt a string column; NULL stays NULL. ``iv_hex`` fixes the IV, for
    known-answer checks only."""
    args = [F.encode(value, "UTF-8"), _key(key_hex), F.lit(mode), F.lit(_padding(mode))]
    if iv_hex is not None:
        args.append(F.unhex(F.lit(iv_hex)))
    sealed = F.aes_encrypt(*args)
    return F.regexp_replace(F.base64(sealed), "[\\r\\n]", "")


def decrypt(value: Column, key_hex: str, mode: str = "CBC") -> Column:
    """The original text of an encrypted column; NULL if it cannot be opened."""
    opened = F.try_aes_decrypt(
        F.unbase64(value), _key(key_hex), F.lit(mode), F.lit(_padding(mode))
    )
    return F.try_validate_utf8(opened.cast("string"))
