"""Base spans against plain regular expressions; extra kinds against hand-made texts."""

import hashlib
import random
import re

import pytest

from tests.llm.helpers import ODD_TEXTS, documents
from tillroll.llm.personal_data import find_spans, luhn, personal_data
from tillroll.sources.tables import read_table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(len(p.lstrip("0")) < 4 and int(p[-4:]) <= 255 for p in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _plain(text):
    return [
        (k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if _valid(k, m[0])
    ]


def _base(text):
    return [s for s in find_spans(text) if s[0] in PATTERNS]


@pytest.mark.parametrize("seed", range(4))
def test_base_spans_of_random_texts(seed):
    rnd = random.Random(seed)
    parts = ["@", ".", "+", "-", " ", "a", "B7", "12", "4111 1111 1111 1111", "255", "256", "0", "(", "İ", "é", "_"]
    for _ in range(4_000):
        text = "".join(rnd.choices(parts, k=rnd.randrange(1, 25)))
        assert _base(text) == _plain(text), text


def test_documents(spark, data_dir):
    # Long runs of digits and of letters before an at-sign are made up to strain the parsers.
    texts = ODD_TEXTS + ["1." * 50_000, "0" * 6_000 + "1.2.3.4", "a" * 100_000 + "@", "+1" * 50_000]
    texts += [r.text for r in read_table(spark, f"{data_dir}/sf0.001", "documents").collect()]
    got = {r.doc_id: r for r in personal_data(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = _plain(text or "") if len(text or "") < 60_000 else _base(text)
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [got[i][f"n_{k}"] for k in PATTERNS] == [sum(s[0] == k for s in want) for k in PATTERNS]
        assert set(filter(None, listed.split(","))) <= set(got[i].spans.split(","))


def test_announced_identifiers():
    # Made-up account number and credential.
    text = "See HTTPS://example.org/a?b=1, account no. DE89 3704 0044 0532 0130 00 token: abcdEFGH12345678"
    found = {k: text[a:b] for k, a, b in find_spans(text)}
    assert found["url"] == "HTTPS://example.org/a?b=1"
    assert found["iban"] == "DE89 3704 0044 0532 0130 00"
    assert found["secret"] == "abcdEFGH12345678"
