"""Fingerprints and groups against a plain comparison of all pairs."""

import random
import re

import xxhash

from tests.llm.helpers import ODD_TEXTS, documents
from tillroll.llm.components import connected_components
from tillroll.llm.simhash import drop_near_duplicates, near_duplicates, near_pairs
from tillroll.sources.tables import read_table


def _fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints):
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in ids}


def test_documents(spark, data_dir):
    texts = ODD_TEXTS + [r.text for r in read_table(spark, f"{data_dir}/sf0.001", "documents").collect()]
    texts += [texts[20] + " added", texts[21], "Two words", "two\x0bWORDS"]
    got = {r.doc_id: r for r in near_duplicates(spark, documents(spark, texts)).collect()}
    prints = {i: _fingerprint(t) for i, t in enumerate(texts)}
    groups = _groups(prints)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{prints[i]:016x}", groups[i]) for i in prints
    }


def test_crowded_halves_lose_no_pair(spark):
    rnd = random.Random(7)
    # Thousands of different fingerprints share their lower half.
    values = {(rnd.getrandbits(14) << 32) | 5 for _ in range(4_000)} | {rnd.getrandbits(63) for _ in range(300)}
    values |= {v ^ 1 for v in list(values)[:200]} | {v ^ (1 << 40) ^ 2 for v in list(values)[:200]}
    frame = spark.createDataFrame([(v,) for v in values], "f long")
    got = {tuple(r) for r in near_pairs(spark, frame, 2).collect()}
    flips = [1 << a | 1 << b for a in range(63) for b in range(a + 1)]
    assert got == {(min(v, v ^ m), max(v, v ^ m)) for v in values for m in flips if v ^ m in values}


def test_lookups_are_not_gathered_on_the_driver(spark):
    # So few that Spark would broadcast them if left to choose.
    pairs = near_pairs(spark, spark.range(10).selectExpr("id AS f"), 2)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2


def test_groups_are_not_gathered_on_the_driver(spark):
    found = near_duplicates(spark, documents(spark, ["one text", "another text", "one text"]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_copies_are_not_gathered_on_the_driver(spark):
    kept = drop_near_duplicates(spark, documents(spark, ["one text", "another text", "one text"]))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 500)] + [(7, 7)]
    roots = connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in roots} == {i: 0 for i in range(1, 301)} | {1000 + i: 1000 for i in range(1, 500)}


def test_one_document_of_each_group_stays(spark):
    # doc_id 3 names two documents, one of them a copy; row 5 is repeated outright.
    texts = [(1, "one two three four"), (2, "something else altogether here"), (3, "ONE two three four"), (3, "another text that is new")]
    texts += [(5, "repeated row of words")] * 3 + [(6, None), (7, ""), (None, "no id at all")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], "doc_id long, text string, other string, key string")
    kept = drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted(
        [texts[0], texts[1], texts[3], texts[4], texts[7], texts[9]], key=repr
    )


def test_no_documents(spark):
    assert near_duplicates(spark, documents(spark, ["a"]).limit(0)).collect() == []
