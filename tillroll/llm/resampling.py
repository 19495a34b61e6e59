"""Documents drawn by how much they resemble a target text.

Every run of one to three words is a feature, hashed to one of a fixed number of
buckets. How much more often a bucket occurs in the target than in the corpus is its
gain; a document's gains add up to its weight. Documents are drawn without replacement
with probabilities in proportion to these weights, by adding Gumbel noise and taking
the highest scores.

The features of many documents are hashed together: each distinct one once, those of
equal length as the rows of a matrix of bytes, whose checksums advance column by column.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.numbering import dense_numbers
from tillroll.session import materialize

WORDS = 3
BUCKETS = 10_000
# Documents shorter than this are never drawn.
MIN_WORDS = 20
# Features hashed at a time, and the fewest of one length for which a matrix pays.
ROWS = 1 << 15
FEW = 16
# Characters whose features are held at a time.
SLICE_CHARS = 300_000

# What isn't a letter, digit or part of a non-ASCII character separates words.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> 1), table >> 1)
    return table


_CRC = _crc_table()


def crc32_rows(rows: np.ndarray) -> np.ndarray:
    """The CRC-32 of every row of a matrix of bytes."""
    crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
    for column in np.ascontiguousarray(rows.T):
        crc = _CRC[(crc ^ column) & 0xFF] ^ (crc >> 8)
    return ~crc


def crc32_spans(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of ``data`` (bytes), grouped by size."""
    crc = np.empty(len(start), np.uint32)
    order = np.argsort(size, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(size[order])) + 1):
        if len(group) < FEW:
            crc[group] = [zlib.crc32(data[a : a + n]) for a, n in zip(start[group], size[group])]
            continue
        spans = np.lib.stride_tricks.sliding_window_view(data, size[group[0]])
        step = max(FEW, ROWS * 32 // max(32, int(size[group[0]])))
        for i in range(0, len(group), step):
            part = group[i : i + step]
            crc[part] = crc32_rows(spans[start[part]])
    return crc


def feature_buckets(texts: list[str], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature of ``texts``, the text it belongs to, and the number
    of words of each text."""
    words = [t.encode().translate(_PLAIN).split() for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    flat = [w for ws in words for w in ws]
    if not flat:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), counts
    data = np.frombuffer(b" ".join(flat), np.uint8)
    size = np.fromiter(map(len, flat), np.int64, len(flat))
    end = np.cumsum(size + 1) - 1
    start = end - size
    owner = np.repeat(np.arange(len(texts)), counts)
    known: defaultdict[bytes, int] = defaultdict(count().__next__)
    word = np.fromiter(map(known.__getitem__, flat), np.int64, len(flat))
    found, owners, run = [], [], word
    for k in range(WORDS):
        # Runs of k + 1 words that don't reach into the next text.
        at = np.flatnonzero(owner[k:] == owner[: len(owner) - k])
        if k:
            run = run[: len(flat) - k] * len(known) + word[k:]
        same, distinct = pd.factorize(run[at])
        if not len(distinct):
            break
        first = np.empty(len(distinct), np.int64)
        first[same[::-1]] = at[::-1]
        crc = crc32_spans(data, start[first], end[first + k] - start[first])
        found.append((crc % buckets)[same])
        owners.append(owner[at])
        full = np.full(len(run), -1, np.int64)
        full[at] = same
        run = full
    return np.concatenate(found).astype(np.int64), np.concatenate(owners), counts


def _slices(texts: pd.Series) -> Iterator[list[str]]:
    """``texts`` (null: empty) in parts of bounded size, or one text."""
    part, size = [], 0
    for text in texts.fillna(""):
        if part and size + len(text) > SLICE_CHARS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    yield part


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of column ``text`` fall into each bucket."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _slices(batch["text"]):
                total += np.bincount(feature_buckets(part, buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    found = texts.select("text").mapInPandas(add_up, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for r in found.collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more often each bucket occurs in the
    target, with one more feature assumed in each."""
    s_all, t_all = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = ((t + 1.0) * s_all / ((s + 1.0) * t_all) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def resample(
    spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, buckets: int = BUCKETS
) -> DataFrame:
    """Draw ``percent`` of the documents of at least MIN_WORDS words, those that resemble
    ``target`` more often.

    ``docs`` has doc_id and text, ``target`` text; other columns are ignored. Returns for
    every row doc_id, n_features, weight, score and rank: 1, 2, 3 ... by score for those
    drawn, ties to the smaller doc_id, null for others. Null and wordless texts have no
    features and weight 0; a row without doc_id has no score and isn't drawn. Rows that
    repeat are drawn one by one.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for part in _slices(texts):
            bucket, owner, words = feature_buckets(part, buckets)
            features = np.bincount(owner, minlength=len(part))
            weight = np.bincount(owner, gains[bucket], minlength=len(part)).astype(np.int64)
            rows.append(np.column_stack([words, features, weight]))
        return pd.DataFrame(np.concatenate(rows), columns=["n_words", "n_features", "weight"])

    share = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), "doc_id").cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((share.cast("double") + 0.5) / 4294967296)))
    scored = docs.select("doc_id", weigh("text").alias("w")).select("doc_id", "w.*")
    scored = scored.withColumn("score", F.col("weight") + noise)
    fit = (F.col("n_words") >= MIN_WORDS) & F.col("score").isNotNull()
    scored = scored.withColumn("place", F.struct((~fit).alias("unfit"), (-F.col("score")).alias("score"), "doc_id"))
    scored = materialize(spark, scored, "scored-documents")
    drawn = percent * scored.where("not place.unfit").count() // 100
    ranked = dense_numbers(spark, scored, "place", "rank", 1)
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return ranked.select("doc_id", "n_features", "weight", "score", rank)
