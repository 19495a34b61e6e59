"""Personal data in texts: anchors found in one pass, boundaries by local parsers.

An Aho-Corasick automaton runs over a text once and stops only at anchors: at-signs,
digits, plus signs, URL schemes and words that announce an identifier. At each
anchor a small parser expands to both sides, settles the exact span and validates
it. Each parser passes over a stretch of text once, so the time is linear in the
text, whatever it holds.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans are listed. The first four are the base kinds.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "iban", "account", "secret")

SCHEMES = ("http://", "https://", "ftp://", "mailto:")
# Words before an account or document number.
ACCOUNT_CUES = ("account", "acct", "iban", "passport", "ssn", "social security", "tax id", "konto", "cuenta", "compte")
# Words before a credential.
SECRET_CUES = ("token", "password", "passwd", "api_key", "apikey", "api-key", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_REST = re.compile(r"[^\s<>\"'|]+")
# After a cue: an optional label such as "no." or "number", a separator, the value.
_ACCOUNT = re.compile(r"(?:\s{0,3}(?:number|no\.?|nr\.?|#))?\s{0,3}[:=#]?\s{0,3}([A-Z]{0,2}[0-9](?:[ -]?[A-Z0-9]){4,33})(?![A-Za-z0-9])")
_SECRET = re.compile(r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?([A-Za-z0-9_+/=.-]{12,})")


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def iban(value: str) -> bool:
    """True if the check digits of an international account number hold."""
    v = value.replace(" ", "").replace("-", "")
    if not 15 <= len(v) <= 34 or not v[:2].isalpha() or not v[2:4].isdigit():
        return False
    return int("".join(str(int(c, 36)) for c in v[4:] + v[:4])) % 97 == 1


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor in "@+0123456789":
        found.add_word(anchor, (anchor if anchor in "@+" else "0", 1))
    for words, kind in ((SCHEMES, "url"), (ACCOUNT_CUES, "account"), (SECRET_CUES, "secret")):
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in ``text``, by kind as in KINDS, then
    by start. Within a kind, spans don't overlap: the leftmost is taken, as long as
    it goes, and one that fails its check is dropped together with its characters."""
    spans: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    past = dict.fromkeys(KINDS, 0)  # up to where each kind's parser has read
    lower = text.lower()
    if len(lower) != len(text):  # a few letters grow; positions must not shift
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    for last, (anchor, length) in _anchors().iter(lower):
        at, after = last - length + 1, last + 1
        if anchor == "0":
            if at >= past["ip"]:
                past["ip"] = _DIGITS.match(text, at).end()
                if m := _IP.match(text, at):
                    past["ip"] = m.end()
                    if all(len(p) <= 3 and int(p or 0) <= 255 for p in (g.lstrip("0") for g in m.groups())):
                        spans["ip"].append(m.span())
            if at >= past["card"] and (m := _CARD.match(text, at)):
                past["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and luhn(digits):
                    spans["card"].append(m.span())
        elif anchor == "@":
            start = at
            while start > past["email"] and text[start - 1] in _LOCAL:
                start -= 1
            past["email"] = after
            if start < at and (m := _DOMAIN.match(text, after)):
                past["email"] = m.end()
                spans["email"].append((start, m.end()))
        elif anchor == "+":
            if at >= past["phone"] and (m := _PHONE.match(text, at)):
                past["phone"] = m.end()
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    spans["phone"].append(m.span())
        elif at >= past[anchor]:
            if at and lower[at - 1].isalnum():
                continue
            if anchor == "url" and (m := _URL_REST.match(text, after)):
                past["url"] = m.end()
                spans["url"].append((at, at + length + len(m[0].rstrip(".,;:!?)"))))
            elif anchor == "account" and (m := _ACCOUNT.match(text, after)):
                past["account"] = m.end()
                spans["iban" if iban(m[1]) else "account"].append(m.span(1))
            elif anchor == "secret" and (m := _SECRET.match(text, after)):
                past["secret"] = m.end()
                spans["secret"].append(m.span(1))
    return [(k, a, b) for k in KINDS for a, b in spans[k]]


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every document of ``docs`` (doc_id, text; other columns are
    ignored), one row per input row; a null text counts as empty.

    Returns doc_id, the number of spans of each base kind (n_email, n_ip, n_card,
    n_phone), n_other, base_sha256 (hex digest of the base spans, for comparing
    runs) and spans: all of them as kind:start:end, joined by commas, in code points
    with the end exclusive.
    """

    @F.pandas_udf(
        "n_email long, n_ip long, n_card long, n_phone long, n_other long, base_sha256 string, spans string"
    )
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts.fillna(""):
            spans = find_spans(text)
            kinds = [k for k, _, _ in spans]
            base = [s for s in spans if s[0] in BASE_KINDS]
            digest = hashlib.sha256(_listed(base).encode()).hexdigest()
            rows.append((*map(kinds.count, BASE_KINDS), len(spans) - len(base), digest, _listed(spans)))
        return pd.DataFrame(
            rows, columns=["n_email", "n_ip", "n_card", "n_phone", "n_other", "base_sha256", "spans"]
        )

    return docs.select("doc_id", find("text").alias("f")).select("doc_id", "f.*")
