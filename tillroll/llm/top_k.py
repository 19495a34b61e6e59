"""Exact top-k search by inner product over columnar blocks, with bounds.

Vectors are scaled to whole numbers and packed into blocks of bounded size that
store one dimension after another. A query adds up its products a few dimensions at
a time; before each step, candidates whose score so far plus the most that the
remaining dimensions can add stays below the query's k-th best are left out. One
block gives every query a first bound, which holds in all others.

Vectors stay where they are: queries are sent to all blocks, as many at a time as fit
a set amount of memory, and each block answers with its k best. Whole numbers make
scores and ties exact.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root, materialize

BLOCK_ROWS = 8_192
DIMENSIONS_PER_STEP = 16
# Queries that are sent to all tasks at once take up at most this much memory.
QUERY_BYTES = 32 << 20
BLOCKS = "block int, dims int, ids binary, x binary"
MATCHES = "query_id long, rank int, vec_id long, score long"


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, v: floor(scale * x) of every component x, for the usable vectors: those
    with an id, neither null nor holding a null, infinite or undefined component."""
    x = F.col("embedding")
    usable = F.col("vec_id").isNotNull() & x.isNotNull() & F.forall(
        x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    )
    v = F.transform(x, lambda c: F.floor(c.cast("double") * scale))
    return vectors.where(usable).select("vec_id", v.alias("v"))


def _columnar(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(dimensions, ids, components) of all rows of ``batches``, for each length of vector;
    the components hold one dimension after another."""
    rows = [(len(v), i, np.array(v, np.float64)) for b in batches for i, v in zip(b["vec_id"], b["v"])]
    for dims in {d for d, _, _ in rows}:
        ids = np.array([i for d, i, _ in rows if d == dims], np.int64)
        yield dims, ids, np.array([v for d, _, v in rows if d == dims]).reshape(len(ids), dims).T.copy()


def pack(spark: SparkSession, vectors: DataFrame, block_rows: int) -> DataFrame:
    """Blocks of about ``block_rows`` vectors of equal length, dealt out evenly: block
    (from 0), dims, ids and x (binary; x holds one dimension after another)."""
    n = max(1, math.ceil(vectors.count() / block_rows))

    def block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId()
        for dims, ids, x in _columnar(batches):
            yield pd.DataFrame({"block": [number], "dims": [dims], "ids": [ids.tobytes()], "x": [x.tobytes()]})

    packed = vectors.repartition(n).mapInPandas(block, BLOCKS)
    return materialize(spark, packed, "vector-blocks")


def _unpacked(row) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row.ids, np.int64)
    return ids, np.frombuffer(row.x, np.float64).reshape(row.dims, len(ids))


def first_bounds(q: np.ndarray, q_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """For each column of ``q``, the k-th best score among the columns of ``x`` other than
    its own; minus infinity if there are fewer."""
    if len(ids) <= k:
        return np.full(len(q_ids), -np.inf)
    bounds = []
    for s in range(0, len(q_ids), 256):  # a part at a time, as the scores fill a matrix
        scores = q[:, s : s + 256].T @ x
        scores[q_ids[s : s + 256, None] == ids[None, :]] = -np.inf
        bounds.append(np.partition(scores, -k, axis=1)[:, -k])
    return np.concatenate(bounds)


def best_in_block(
    q: np.ndarray, x: np.ndarray, left: list[np.ndarray], own: np.ndarray, ids: np.ndarray, k: int, floor: float
) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the k best columns of ``x`` for query ``q``, without those
    that score less than ``floor``.

    ``left[s]`` holds the length of each column from step s on; ``own`` marks the
    query itself. Ties go to the smaller id."""
    steps = range(0, len(q), DIMENSIONS_PER_STEP)
    rest = [np.sqrt(np.square(q[s:]).sum()) for s in steps]
    alive = np.flatnonzero(~own)
    score = np.zeros(len(alive))
    for n, s in enumerate(steps):
        e = s + DIMENSIONS_PER_STEP
        # Picking columns takes longer than multiplying them, unless few are left.
        few = len(alive) < x.shape[1] // 8
        score = score + (q[s:e] @ x[s:e, alive] if few else (q[s:e] @ x[s:e])[alive])
        if e < len(q) and len(alive):
            slack = rest[n + 1] * left[n + 1][alive]
            if len(alive) > k:
                # At least k candidates end at or above the k-th largest lower bound.
                floor = max(floor, np.partition(score - slack, -k)[-k])
            keep = score + slack >= floor - 1e-6 * (1 + abs(floor))
            alive, score = alive[keep], score[keep]
    if len(alive) > k:
        keep = score >= np.partition(score, -k)[-k]
        alive, score = alive[keep], score[keep]
    order = np.lexsort((ids[alive], -score))[:k]
    return alive[order], score[order]


def top_k(
    spark: SparkSession,
    vectors: DataFrame,
    every: int = 20,
    k: int = 20,
    scale: int = 64,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The k best other vectors for each query vector, exactly.

    ``vectors`` has vec_id and embedding (array of numbers); queries are the rows
    whose vec_id is divisible by ``every``. The score is the inner product of the
    components scaled by ``scale`` and rounded down. Returns query_id, rank (from 1),
    vec_id, score; ties go to the smaller vec_id, and a query with fewer than k other
    vectors gets them all. Vectors that are null or hold null or non-finite
    components take no part, nor do those without an id; of rows that repeat a vec_id
    the greatest vector counts. Vectors of unequal length are not compared. An empty
    table gives no rows.
    """
    whole = whole_numbers(vectors, scale).groupBy("vec_id").agg(F.max("v").alias("v"))
    usable = materialize(spark, whole, "vectors")
    blocks = pack(spark, usable, block_rows)
    chosen = usable.where(F.col("vec_id") % every == 0)
    longest = chosen.agg(F.max(F.size("v"))).first()[0] or 1
    known = spark.sparkContext.broadcast(blocks.where("block = 0").collect())

    def bounds_of(queries) -> bytes:
        q_ids, q = _unpacked(queries)
        for row in known.value:
            if row.dims == queries.dims:
                ids, x = _unpacked(row)
                return first_bounds(q, q_ids, x, ids, k).tobytes()
        return np.full(len(q_ids), -np.inf).tobytes()

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(bounds=[bounds_of(r) for r in batch.itertuples()])

    queries = pack(spark, chosen, max(1, min(block_rows, QUERY_BYTES // (8 * longest))))
    queries = materialize(spark, queries.mapInPandas(bound, f"{BLOCKS}, bounds binary"), "vector-queries")
    folder = f"{checkpoint_root(spark)}/vector-matches/{uuid.uuid4().hex}"
    passes = [r.block for r in queries.select("block").distinct().collect()]
    for number in passes:
        _search(spark, blocks, queries.where(F.col("block") == number).collect(), k).write.parquet(f"{folder}/{number}")
    if not passes:
        return spark.createDataFrame([], MATCHES)
    return spark.read.schema(MATCHES).parquet(*[f"{folder}/{number}" for number in passes])


def _search(spark: SparkSession, blocks: DataFrame, queries: list[Row], k: int) -> DataFrame:
    """The k best matches among all ``blocks`` for a bounded number of queries, which
    travel to the blocks."""
    sent = spark.sparkContext.broadcast(queries)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for r in (r for batch in batches for r in batch.itertuples()):
            ids, x = _unpacked(r)
            rest = [np.sqrt(np.square(x[s:]).sum(axis=0)) for s in range(0, r.dims, DIMENSIONS_PER_STEP)]
            for row in sent.value:
                if row.dims != r.dims:
                    continue
                q_ids, q = _unpacked(row)
                floors = np.frombuffer(row.bounds, np.float64)
                found = [best_in_block(q[:, j], x, rest, ids == i, ids, k, floors[j]) for j, i in enumerate(q_ids)]
                yield pd.DataFrame(
                    {
                        "query_id": np.repeat(q_ids, [len(p) for p, _ in found]),
                        "vec_id": np.concatenate([ids[p] for p, _ in found]),
                        "score": np.concatenate([s for _, s in found]).astype(np.int64),
                    }
                )

    found = blocks.mapInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
