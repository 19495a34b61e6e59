"""Personal-data columns of the customer table and the customer mart,
encrypted, decrypted and re-keyed. Each is a projection, so it runs in one
pass with no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.crypto import decrypt, encrypt

CUSTOMER_PERSONAL = ("first_name", "last_name", "address", "phone_number")
MART_PERSONAL = ("first_name", "last_name", "customer_address", "phone_number")


def _map_columns(df: DataFrame, columns, fn) -> DataFrame:
    return df.select(*[fn(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def encrypt_columns(shoppers: DataFrame, key_hex: str) -> DataFrame:
    """customer_id with the customer's personal columns encrypted."""
    rows = shoppers.select("customer_id", *CUSTOMER_PERSONAL)
    return _map_columns(rows, CUSTOMER_PERSONAL, lambda c: encrypt(c, key_hex))


def decrypt_columns(encrypted: DataFrame, key_hex: str) -> DataFrame:
    return _map_columns(encrypted, CUSTOMER_PERSONAL, lambda c: decrypt(c, key_hex))


def key_rotation(encrypted: DataFrame, old_key_hex: str, new_key_hex: str) -> DataFrame:
    """Re-encrypt under a new key with fresh IVs; NULL stays NULL."""
    return _map_columns(
        encrypted, CUSTOMER_PERSONAL, lambda c: encrypt(decrypt(c, old_key_hex), new_key_hex)
    )


def encrypted_customer_mart(customer_mart: DataFrame, key_hex: str) -> DataFrame:
    return _map_columns(customer_mart, MART_PERSONAL, lambda c: encrypt(c, key_hex))


def decrypt_customer_mart(protected: DataFrame, key_hex: str) -> DataFrame:
    return _map_columns(protected, MART_PERSONAL, lambda c: decrypt(c, key_hex))
