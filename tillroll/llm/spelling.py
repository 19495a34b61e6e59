"""Groups of spelling variants in the vocabulary of a corpus.

Two words are near if one inserted, deleted or replaced character turns one into the
other. For every word all such edits are generated, which is far more than there are
words; so each is first looked up in a Bloom filter of the vocabulary that all tasks
hold, sharded by word length. Only what the filter lets through is shuffled, to an exact
join with the vocabulary, which removes its errors.

The filter sent to tasks has a bounded size. A vocabulary that needs more is handled in
several passes, each with the words of one range of hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"
BITS_PER_WORD = 24
# Bytes of filter that are broadcast at once.
FILTER_BYTES = 32_000_000
# 64-bit blocks of a length's filter, at least.
MIN_BLOCKS = 256
# Characters that are edited at a time.
SLICE_CHARS = 1 << 17

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """doc_id, word of every run of ``letters`` in ``docs`` (doc_id, text), A-Z in lower case."""
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(letters), F.lit(0))).alias("word"))
    return found.select("doc_id", F.translate("word", _UPPER, _LOWER).alias("word"))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _weights(n: int) -> np.ndarray:
    """An odd factor for every position of a word."""
    return _mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def word_sums(codes: np.ndarray) -> np.ndarray:
    """A sum over the characters of each word (a row of code points), each times the
    factor of its position; an edit changes it by few terms."""
    return (codes * _weights(codes.shape[1])).sum(axis=1, dtype=np.uint64)


def by_length(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and code points of ``texts``, those of equal length together."""
    size = texts.str.len().to_numpy()
    for n in np.unique(size):
        rows = np.flatnonzero(size == n)
        step = max(1, SLICE_CHARS // max(1, int(n)))
        for i in range(0, len(rows), step):
            part = rows[i : i + step]
            joined = "".join(texts.iloc[part]).encode("utf-32-le")
            yield part, np.frombuffer(joined, "<u4").reshape(len(part), n).astype(np.uint64)


@dataclass
class WordFilter:
    """A blocked Bloom filter: a word's bits lie in one 64-bit block of its length's shard.

    ``shards`` has the first block and number of blocks by length. Of ``parts`` ranges of
    hashes the filter holds number ``part``."""

    shards: dict[int, tuple[int, int]]
    part: int
    parts: int
    bits: np.ndarray | None = None

    def place(self, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Block and bits of each word, and whether its hash is in this part."""
        h = _mixed(sums)
        first, n = self.shards[length]
        block = np.uint64(first) + (((h >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32))
        one, mask = np.uint64(1), np.zeros(h.shape, np.uint64)
        for shift in (0, 6, 12, 18):
            mask |= one << ((h >> np.uint64(shift)) & np.uint64(63))
        own = (h & np.uint64(0xFFFFFFFF)) >> np.uint64(24)
        return block, mask, own * np.uint64(self.parts) >> np.uint64(8) == self.part

    def holds(self, sums: np.ndarray, length: int) -> np.ndarray:
        if length not in self.shards:
            return np.zeros(sums.shape, bool)
        block, mask, own = self.place(sums, length)
        return (self.bits[block.astype(np.int64)] & mask == mask) & own


def build_filter(vocabulary: DataFrame, lengths: dict[int, int], part: int, parts: int) -> WordFilter:
    """The filter of part ``part`` of ``vocabulary`` (word); ``lengths`` has the number of
    words by length. Tasks set bits, blocks are merged by an aggregate."""
    shards, blocks = {}, 0
    for length, n in sorted(lengths.items()):
        size = max(MIN_BLOCKS, math.ceil(n * BITS_PER_WORD / 64 / parts))
        shards[length] = (blocks, size)
        blocks += size
    empty = WordFilter(shards, part, parts)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, codes in by_length(batch["word"]):
                block, mask, own = empty.place(word_sums(codes), codes.shape[1])
                yield pd.DataFrame({"block": block[own].astype(np.int64), "bits": mask[own].view(np.int64)})

    found = vocabulary.select("word").mapInPandas(fill, "block long, bits long")
    found = found.groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas()
    bits = np.zeros(blocks, np.uint64)
    bits[found["block"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return WordFilter(shards, part, parts, bits)


def edits_held(codes: np.ndarray, alphabet: np.ndarray, known: WordFilter) -> Iterator[tuple[int, int, str]]:
    """(row, position, character) of those edits of words of equal length that ``known``
    may hold: the character replaced by a larger one of ``alphabet``, or deleted (""). The
    other edits are these, seen from the other word."""
    n = codes.shape[1]
    weights, sums = _weights(n), word_sums(codes)[:, None]
    for letter in alphabet.tolist():
        at = np.flatnonzero(codes < letter)
        row, column = np.divmod(at, n)
        changed = sums[row, 0] + (np.uint64(letter) - codes.ravel()[at]) * weights[column]
        for k in np.flatnonzero(known.holds(changed, n)).tolist():
            yield int(row[k]), int(column[k]), chr(letter)
    if n < 2:
        return
    # Characters after a deleted one move down by one position.
    moved = codes[:, 1:] * (weights[:-1] - weights[1:])
    after = np.zeros_like(codes)
    after[:, :-1] = np.cumsum(moved[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
    held = known.holds(sums - codes * weights + after, n - 1)
    # Deleting either of two equal neighbours gives the same word.
    held[:, 1:] &= codes[:, 1:] != codes[:, :-1]
    for row, column in zip(*np.nonzero(held)):
        yield int(row), int(column), ""


def near_words(spark: SparkSession, vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """word, n, other, other_n: all pairs of near words of ``vocabulary`` (word, n; each
    word once), in both directions."""
    lengths = {r.length: r.n for r in vocabulary.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("c")).where("c <> ''").distinct()
    alphabet = np.array(sorted(ord(r.c) for r in letters.collect()), np.uint64)
    # A hash has 256 ranges, which is enough for 2.7 billion words.
    parts = min(256, max(1, math.ceil(sum(lengths.values()) * BITS_PER_WORD / 8 / filter_bytes)))
    exact = vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = None
    for part in range(parts):
        shared = spark.sparkContext.broadcast(build_filter(vocabulary, lengths, part, parts))

        def probe(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for rows, codes in by_length(batch["word"]):
                    found = []
                    for row, at, letter in edits_held(codes, alphabet, shared.value):
                        word, n = batch["word"].iat[rows[row]], batch["n"].iat[rows[row]]
                        found.append((word, n, word[:at] + letter + word[at + 1 :]))
                    yield pd.DataFrame(found, columns=["word", "n", "other"])

        spread = vocabulary.repartition(spark.sparkContext.defaultParallelism * 4)
        edits = spread.mapInPandas(probe, "word string, n long, other string")
        found = materialize(spark, edits.join(exact, "other").select("word", "n", "other", "other_n"), "near-words")
        pairs = found if pairs is None else pairs.union(found)
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def spelling_variants(
    spark: SparkSession, occurrences: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2
) -> DataFrame:
    """The words of ``occurrences`` (word, one row for each time it occurs; other columns
    are ignored) with the form that each is a variant of.

    Words have at least ``min_length`` characters and occur ``min_count`` times. A word's
    form is its most frequent near word (ties: the first in code-point order), provided
    that it occurs at least ``ratio`` times (2 or more) as often. Returns word, form, root (where
    forms lead to in the end, or the word itself), n, n_near and form_n; form and form_n
    are null for words that are no variants. Null words are left out.
    """
    counted = occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialize(spark, counted.where(F.col("n") >= min_count), "vocabulary")
    near = near_words(spark, vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other")).alias("best")
    )
    known = vocabulary.join(near, "word", "left")
    is_variant = -F.col("best.minus_n") >= ratio * F.col("n")
    known = known.select(
        "word",
        F.when(is_variant, F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_variant, -F.col("best.minus_n")).alias("form_n"),
    )
    known = materialize(spark, known, "variants")
    roots = last_forms(spark, known.where("form is not null").select("word", "form"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def last_forms(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """word, root of every row of ``forms`` (word, form): where its forms lead to. Each
    round doubles the steps taken; counts grow along them, so they end."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = materialize(spark, roots.join(ahead, "root", "left"), "roots")
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if not joined.where("further is not null").limit(1).count():
            return roots
