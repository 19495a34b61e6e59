"""Exact token counts of whole documents, however long.

A huge document is encoded in overlapping chunks with offsets, so memory stays bounded by
the chunk. Cutting a text anywhere changes the tokens near the cut; therefore two
neighbouring encodings are spliced where both have the same tokens. Such a boundary
holds for the whole text if it follows white space: the tokenizers served here never join
text across it. Where the overlap has no such boundary it is doubled, up to the end of
the text.

Shorter documents are counted word by word, and each worker remembers the words it has met.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.tokenizing import WordEncoder, WordMemo, load_tokenizer

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
# Words whose counts a worker remembers, at about 150 bytes each.
MEMO_WORDS = 1_500_000
# Tokens after a boundary on which both encodings must agree.
AGREEING_TOKENS = 2
# Characters that are white space to every tokenizer; others stay inside words.
_SPACE = " \t\n\r"
_WORD = re.compile(r"[^ \t\n\r]+")


@lru_cache(maxsize=4)
def _word_counts(source: str) -> WordMemo:
    encode = WordEncoder(source)
    return WordMemo(lambda word: len(encode(word)), MEMO_WORDS)


def _tokens(tokenizer: Tokenizer, text: str, start: int, end: int) -> list[tuple[int, int, int]]:
    """(start, end, id) of the tokens of text[start:end], in positions of ``text``."""
    e = tokenizer.encode(text[start:end], add_special_tokens=False)
    return [(start + a, start + b, i) for (a, b), i in zip(e.offsets, e.ids)]


def _common_boundary(text: str, left: list[tuple], right: list[tuple]) -> tuple[int, int] | None:
    """Where in ``left`` and in ``right`` the same tokens start after white space."""
    known = {t: k for k, t in enumerate(left)}
    # The first token of the later chunk may be the rest of a longer one.
    for k in range(1, len(right) - AGREEING_TOKENS + 1):
        j = known.get(right[k])
        if j is None or text[right[k][0] - 1] not in _SPACE:
            continue
        if left[j : j + AGREEING_TOKENS] == right[k : k + AGREEING_TOKENS]:
            return j, k
    return None


def spliced_ids(
    tokenizer: Tokenizer, text: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> Iterator[list[int]]:
    """The token ids of the whole ``text``, in parts, from encodings of about ``size``
    characters that overlap by ``overlap`` or more."""
    end = min(len(text), size)
    left = _tokens(tokenizer, text, 0, end)
    while end < len(text):
        start, width = end, overlap
        if not left:  # white space only, so far
            end = min(len(text), start + size)
            left = _tokens(tokenizer, text, start, end)
            continue
        while True:
            # A wider overlap reaches further to both sides of the cut.
            low, high = max(0, start - width), min(len(text), start + max(size, width))
            right = _tokens(tokenizer, text, low, high)
            at = _common_boundary(text, left, right)
            if at or low <= left[0][0]:
                break
            width *= 2
        if at:
            yield [i for _, _, i in left[: at[0]]]
            left = right[at[1] :]
        else:
            # No boundary since the last one: both chunks are encoded as one.
            left = _tokens(tokenizer, text, left[0][0], high)
        end = high
    yield [i for _, _, i in left]


def count_tokens(source: str, texts: Iterable[str]) -> list[int]:
    """The number of tokens of each text."""
    counts, tokenizer = _word_counts(source), load_tokenizer(source)
    return [
        sum(map(counts.__getitem__, _WORD.findall(t)))
        if len(t) <= CHUNK_CHARS
        else sum(map(len, spliced_ids(tokenizer, t)))
        for t in texts
    ]


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Tokens of every document of ``docs`` (doc_id, text; other columns are ignored).

    ``tokenizer`` is the JSON text of a tokenizer that keeps words apart at white
    space. Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than
    ``limit`` tokens), one row per input row; a null text counts as empty.
    """

    @F.pandas_udf("n_bytes long, n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("")
        return pd.DataFrame(
            {
                "n_bytes": [len(t.encode()) for t in texts],
                "n_tokens": count_tokens(tokenizer, texts),
            }
        )

    counted = docs.select("doc_id", count("text").alias("c")).select("doc_id", "c.*")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
