"""Rows that the tests of the corpus operators share. All texts are made up."""

from __future__ import annotations

ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "It's  a test,\n\n  isn't it?   ",
    "x  <|endoftext|>  y <|startoftext|>z",
    "naïve café — ÜBER straße İstanbul ŉ Σίσυφος ΟΔΟΣ",
    "é å ́ x\u0085y z w 　 v\x1c u\x1f\x1ft",
    "日本語 тест 👩‍👩‍👧 12345 3,14 ½ ²",
    "word " * 9_000,
    "unbroken" * 9_000,
    "1.2.3.4 mail a@b.example +49 30 1234567 \x00 end",
]


def documents(spark, texts, **extra):
    """A table of documents with numbered ids and a column that operators must ignore."""
    rows = [(i, t, "en", "made-up", len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, score string"
    )
