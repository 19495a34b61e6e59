"""Near-duplicate documents by SimHash and multi-index hashing.

Each document gets a 64-bit fingerprint of its word shingles. Two fingerprints that
differ in at most k bits differ in at most k // 2 bits in one of their two halves. So
each half is a table: a fingerprint looks up all values within that small distance
of its own half, and what it finds is checked on all 64 bits.

Documents with equal fingerprints are one entry, however many they are. Where very
many different fingerprints share a half, their pairs would grow with the square of
that number; these look up whole fingerprints within k bits instead, of which each
finds at most one entry.

Each entry looks up dozens of values, which Spark takes for as many rows as there are
entries when it estimates sizes. So these joins ask for a merge join: a broadcast would
gather all values on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.session import materialize

SEED = 42
HALF = 32
# Hashes turned into bits at a time.
_SLICE = 65_536


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of the word shingles of ``text``, as a signed 64-bit integer.

    Words are what ASCII white space separates, with A-Z in lower case. A bit is set if
    it is set in more than half of the shingles' hashes, repeated ones included."""
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _SLICE):
        part = hashes[i : i + _SLICE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, f of every row of ``docs``; a null or wordless text has fingerprint 0."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(lambda t: fingerprint(t, shingle)).astype("int64")

    return docs.select("doc_id", hashed("text").alias("f"))


def ball(bits: int, radius: int) -> list[int]:
    """All masks of ``bits`` bits with at most ``radius`` set, as signed 64-bit integers."""
    masks = [sum(1 << b for b in c) for r in range(radius + 1) for c in combinations(range(bits), r)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def _masks(values: list[int]) -> Column:
    return F.explode(F.array(*[F.lit(v).cast("long") for v in values]))


def near_pairs(spark: SparkSession, entries: DataFrame, max_bits: int) -> DataFrame:
    """a, b: all pairs a < b of the distinct fingerprints ``entries`` (f) that link them:
    every two within ``max_bits`` bits."""
    half = F.explode(
        F.array(
            F.struct(F.lit(0).alias("part"), F.col("f").bitwiseAND((1 << HALF) - 1).alias("value")),
            F.struct(F.lit(1).alias("part"), F.shiftrightunsigned("f", HALF).alias("value")),
        )
    )
    table = entries.select("f", half.alias("h")).select("f", "h.*")
    whole = ball(2 * HALF, max_bits)
    # A half is crowded if looking up pairs in it costs more than the whole ball.
    sizes = table.groupBy("part", "value").agg(F.count("*").alias("n"))
    crowded = materialize(spark, sizes.where(F.col("n") > len(whole)).select("part", "value"), "crowded")
    calm = table.join(crowded, ["part", "value"], "left_anti")
    near = _masks(ball(HALF, max_bits // 2)).alias("mask")
    probes = table.select(F.col("f").alias("a"), "part", "value", near)
    probes = probes.select("a", "part", F.col("value").bitwiseXOR(F.col("mask")).alias("value"))
    found = probes.hint("merge").join(calm.withColumnRenamed("f", "b"), ["part", "value"]).select("a", "b")
    hot = table.join(crowded, ["part", "value"], "left_semi").select("f").distinct()
    reach = hot.select("f", _masks(whole).alias("mask"))
    reach = reach.select(F.col("f").alias("a"), F.col("f").bitwiseXOR(F.col("mask")).alias("b"))
    found = found.union(reach.hint("merge").join(entries.select(F.col("f").alias("b")), "b").select("a", "b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return found.where((F.col("a") != F.col("b")) & close).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of near-duplicates among ``docs`` (doc_id, text; other columns are ignored).

    Documents are linked if their fingerprints of ``shingle``-word shingles differ in
    at most ``max_bits`` bits. Returns one row per input row: doc_id, fingerprint (16 hex
    digits) and component_id, the smallest doc_id that links lead to, its own included.
    Null and wordless texts have fingerprint zero and link like any other.
    """
    marked = materialize(spark, fingerprints(docs, shingle), "fingerprints")
    entries = materialize(spark, marked.groupBy("f").agg(F.min("doc_id").alias("first")), "entries")
    roots = connected_components(spark, near_pairs(spark, entries, max_bits))
    entries = entries.hint("merge").join(roots.withColumnRenamed("node", "f"), "f", "left")
    entries = entries.withColumn("root", F.coalesce("root", "f"))
    smallest = entries.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = entries.hint("merge").join(smallest, "root").select("f", "component_id")
    digits = F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint")
    return marked.hint("merge").join(classes, "f").select("doc_id", digits, "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with one row of each group that
    ``near_duplicates`` finds: that with the smallest doc_id.

    Rows that share a doc_id but not their text are documents of their own, of which the
    one whose text has the smaller hash comes first. Of rows that share both, one stays."""
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("h")).alias("key"))
    named = rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text"))
    groups = materialize(spark, near_duplicates(spark, named, shingle, max_bits), "near-duplicates")
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("key"))
    repeated = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("key")).count().where("count > 1")
    # These keys grow with the corpus, too.
    first = rows.hint("merge").join(others, "key", "left_anti")
    once = first.hint("merge").join(repeated, "key", "left_anti")
    more = first.hint("merge").join(repeated, "key", "left_semi")
    return once.union(more.dropDuplicates(["key"])).select("row.*")
