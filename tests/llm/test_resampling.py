"""Weights, scores and draws against a plain computation."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from tests.llm.helpers import ODD_TEXTS, documents
from tillroll.llm.resampling import crc32_rows, crc32_spans, resample
from tillroll.sources.tables import read_table


def _features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def _plain(docs, targets):
    features = {i: _features(t) for i, t in docs}
    s = Counter(b for _, f in features.values() for b in f)
    t = Counter(b for x in targets for b in _features(x)[1])
    s_all, t_all = s.total() + 10_000, t.total() + 10_000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in s}
    scored = {}
    for i, (_, f) in features.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        scored[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    fit = sorted((-scored[i][2], i) for i, (n, _) in features.items() if n >= 20)
    ranks = {i: k for k, (_, i) in enumerate(fit[: 5 * len(fit) // 100], 1)}
    return {(i, *v, ranks.get(i)) for i, v in scored.items()}


def test_checksums_of_matrices_and_spans():
    data = np.random.default_rng(1).integers(0, 256, 5_000, np.uint8)
    rows = data.reshape(-1, 20)
    assert crc32_rows(rows).tolist() == [zlib.crc32(r.tobytes()) for r in rows]
    start = np.arange(0, 4_000, 3)
    size = start % 40 + (start == 0) * 900
    want = [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(start, size)]
    assert crc32_spans(data, start, size).tolist() == want


def test_given_and_odd_documents(spark, data_dir):
    given = read_table(spark, f"{data_dir}/sf0.001", "documents").collect()
    texts = ODD_TEXTS + [r.text for r in given]
    target = read_table(spark, f"{data_dir}/sf0.001", "benchmark")
    got = resample(spark, documents(spark, texts), target).collect()
    assert {tuple(r) for r in got} == _plain(list(enumerate(texts)), [r.text for r in target.collect()])
    assert len(got) == len(texts)


def test_repeated_rows_no_rows_and_no_target(spark):
    long = " ".join(f"word{i}" for i in range(30))
    docs = documents(spark, [long] * 40)
    none = docs.limit(0)
    again = resample(spark, docs.union(docs), none).collect()
    # Four of eighty are drawn: the two rows of the two best documents.
    drawn = sorted((r["rank"], r.doc_id) for r in again if r["rank"])
    assert [k for k, _ in drawn] == [1, 2, 3, 4] and drawn[0][1] == drawn[1][1] and drawn[2][1] == drawn[3][1]
    assert resample(spark, none, docs).collect() == []
    lost = docs.selectExpr("cast(null as long) doc_id", "text")
    assert {(r.score, r["rank"]) for r in resample(spark, lost, docs).collect()} == {(None, None)}
