"""The best matches against a plain search over all vectors."""

import math

import numpy as np

from tillroll.llm.top_k import top_k
from tillroll.sources.tables import read_table


def _plain(rows, every, k, scale):
    rows = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[1])]
    # Sorted, so that the greatest vector of each id stays.
    whole = dict(sorted((i, [math.floor(scale * float(x)) for x in v]) for i, v in rows))
    whole = [(i, np.array(v, int)) for i, v in whole.items()]
    out = set()
    for q, v in {i: v for i, v in whole if i % every == 0}.items():
        scored = sorted((-int(v @ w), i) for i, w in whole if i != q and len(w) == len(v))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


def test_given_vectors(spark, data_dir):
    table = read_table(spark, f"{data_dir}/sf0.001", "embeddings")
    got = top_k(spark, table, every=20, k=20, scale=64, block_rows=64).collect()
    want = _plain([(r.vec_id, r.embedding) for r in table.collect()], 20, 20, 64)
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_ties_and_odd_vectors(spark):
    rows = [(i, [float(i % 3), 1.0, -0.5]) for i in range(60)]
    rows += [(100, None), (120, [1.0, None, 2.0]), (140, [1.0, float("nan"), 0.0]), (160, [float("inf")] * 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = top_k(spark, table, block_rows=16).collect()
    assert {tuple(r) for r in got} == _plain(rows, 20, 20, 64)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], schema)
    assert [tuple(r) for r in top_k(spark, few).orderBy("rank").collect()] == [(0, 1, 1, 8192), (0, 2, 2, -4096)]
    assert top_k(spark, few.limit(0)).collect() == []


def test_repeated_ids_missing_ids_and_lengths(spark):
    rows = [(i % 50, [float(i % 7), -float(i % 11)]) for i in range(150)] + [(None, [1.0, 1.0]), (200, []), (220, [])]
    rows += [(i, [float(i % 5), 2.0, -1.0]) for i in range(300, 340)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = top_k(spark, table, k=5, block_rows=16).collect()
    assert {tuple(r) for r in got} == _plain(rows, 20, 5, 64) and len(got) == len({(r.query_id, r.vec_id) for r in got})


def test_queries_in_several_parts(spark, monkeypatch):
    monkeypatch.setattr("tillroll.llm.top_k.QUERY_BYTES", 100)
    rows = [(i, [math.sin(i * j) for j in range(1, 40)]) for i in range(400)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_k(spark, table, k=3, block_rows=64).collect()
    assert {tuple(r) for r in got} == _plain(rows, 20, 3, 64)
