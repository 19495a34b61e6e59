"""Documents that hold passages of a benchmark, word for word, edited or paraphrased.

Every word n-gram of an item is a seed. Where a document holds one, the words around it
are aligned with the item by Smith-Waterman, which tolerates changed, missing and added
words. Seeds that are common phrases lead to many places that hold little else of the
item; these are told by the number of words they share with it, which limits the score
that any alignment can reach, and are not aligned.

The corpus is read, not shuffled. The benchmark goes to all tasks in slices of bounded
size.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

SEED_WORDS = 3
MIN_SCORE = 0.5
# Fewer words in common may be a turn of phrase.
MIN_WORDS = 7
# Characters of benchmark text sent to the tasks at once.
SLICE_CHARS = 16_000_000
MATCH, MISMATCH, GAP = 2, -1, -1

_WORD = re.compile(r"\w+")


@dataclass
class Benchmark:
    """Items by number: their ids, words and how often each word occurs, and
    (item, position) by seed."""

    ids: list[int]
    words: list[list[str]]
    counts: list[Counter[str]]
    seeds: dict[tuple[str, ...], list[tuple[int, int]]]


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def grams(words: list[str]) -> Iterator[tuple[str, ...]]:
    return zip(*(words[i:] for i in range(SEED_WORDS)))


def align(item: list[str], passage: list[str]) -> tuple[float, int]:
    """Smith-Waterman over words: the best local score, as a share of what ``item`` gets
    against itself, and the position in ``passage`` where it ends."""
    known: dict[str, int] = {}
    a = [known.setdefault(w, len(known)) for w in item]
    b = np.array([known.get(w, -1) for w in passage])
    steps = -GAP * np.arange(len(b) + 1)
    row, best, end = np.zeros(len(b) + 1, np.int64), 0, 0
    for word in a:
        score = np.zeros(len(b) + 1, np.int64)
        score[1:] = np.maximum(row[:-1] + np.where(b == word, MATCH, MISMATCH), row[1:] + GAP)
        # Gaps along the row: the best earlier score less one gap for every step.
        row = np.maximum(np.maximum.accumulate(np.maximum(score, 0) + steps) - steps, 0)
        if (top := int(row.argmax())) and row[top] > best:
            best, end = int(row[top]), top
    return best / (MATCH * len(a)), end


def find_items(text: str, benchmark: Benchmark, min_score: float = MIN_SCORE) -> list[tuple[int, float, int]]:
    """(item_id, score, word) of each item with a seed in ``text`` that aligns with at
    least ``min_score``: its best alignment and the number of the word after it."""
    words = words_of(text)
    # Where each item would lie, were its words unchanged around the seed.
    starts: dict[int, set[int]] = {}
    for p, gram in enumerate(grams(words)):
        for item, q in benchmark.seeds.get(gram, ()):
            starts.setdefault(item, set()).add(p - q)
    found = []
    for item, at in starts.items():
        own, counts = benchmark.words[item], benchmark.counts[item]
        least = max(min_score, min(1.0, MIN_WORDS / len(own)))
        # More words than these can't be added to the item without falling below the least score.
        slack = math.ceil(MATCH * len(own) * (1 - least) / -GAP)
        stretches: list[tuple[int, int]] = []
        for p in sorted(at):
            low, high = max(0, p - slack), p + len(own) + slack
            if (counts & Counter(words[low:high])).total() / len(own) < least:
                continue
            if stretches and low <= stretches[-1][1]:
                low = stretches.pop()[0]
            stretches.append((low, high))
        best, end = 0.0, 0
        for low, high in stretches:
            score, last = align(own, words[low:high])
            if score > best:
                best, end = score, low + last
        if stretches and best >= least:
            found.append((benchmark.ids[item], best, end))
    return found


def slices_of(benchmark: DataFrame) -> int:
    """The number of slices of bounded size that the items of ``benchmark`` make up."""
    size = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    return max(1, math.ceil(2 * size / SLICE_CHARS))


def load_slice(benchmark: DataFrame, number: int, slices: int) -> Benchmark:
    """Slice ``number`` of the items of ``benchmark`` (item_id, text). Items of fewer words
    than a seed are left out: they can't be told from chance."""
    items = benchmark.where("text is not null").select("item_id", "text")
    part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == number).orderBy("item_id").collect()
    rows = [(r.item_id, w) for r in part if len(w := words_of(r.text)) >= SEED_WORDS]
    seeds: dict[tuple[str, ...], list[tuple[int, int]]] = {}
    for i, (_, w) in enumerate(rows):
        for q, g in enumerate(grams(w)):
            seeds.setdefault(g, []).append((i, q))
    return Benchmark([i for i, _ in rows], [w for _, w in rows], [Counter(w) for _, w in rows], seeds)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """doc_id, item_id, score, word for every document of ``docs`` (doc_id, text) and item
    of ``benchmark`` (item_id, text) that align with at least ``min_score``, a share of
    a full match, and MIN_WORDS words, or all of an item that has fewer; ``word`` is the
    number of the document's word after the passage. Null texts match nothing, repeated
    rows match alike."""
    found, slices = None, slices_of(benchmark)
    for k in range(slices):
        rows = docs.select("doc_id", F.explode(_matches("text", load_slice(benchmark, k, slices), min_score)).alias("m"))
        if slices > 1:  # only one slice is held at a time
            rows = materialize(docs.sparkSession, rows, "benchmark-matches")
        found = rows if found is None else found.union(rows)
    return found.select("doc_id", "m.*")


def _matches(column: str, part: Benchmark, min_score: float) -> Column:
    @F.pandas_udf("array<struct<item_id: long, score: double, word: long>>")
    def match(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(
            lambda t: [{"item_id": i, "score": s, "word": e} for i, s, e in find_items(t, part, min_score)]
        )

    return match(column)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without the documents that ``benchmark_matches`` finds; all columns stay,
    and so do documents with a null text."""
    kept, slices = docs, slices_of(benchmark)
    for k in range(slices):
        kept = kept.where(_is_clean("text", load_slice(benchmark, k, slices), min_score))
        if slices > 1:
            kept = materialize(docs.sparkSession, kept, "clean-documents")
    return kept


def _is_clean(column: str, part: Benchmark, min_score: float) -> Column:
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(lambda t: not find_items(t, part, min_score)).astype(bool)

    return clean(column)
