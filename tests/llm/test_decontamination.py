"""Benchmark passages planted in made-up documents, whole and edited."""

import random

import pytest

from tests.llm.helpers import ODD_TEXTS, documents
from tillroll.llm.decontamination import MATCH, MISMATCH, GAP, align, benchmark_matches, drop_contaminated


def _words(rnd, n):
    return [rnd.choice("bdfgklmnprst") + rnd.choice("aeiou") + rnd.choice("bdfgklmnprst") + rnd.choice("aeiou") for _ in range(n)]


def _plain_align(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = max(
                0, table[i - 1][j - 1] + (MATCH if x == y else MISMATCH), table[i - 1][j] + GAP, table[i][j - 1] + GAP
            )
    return max(map(max, table)) / (MATCH * len(a))


def test_alignment_scores():
    rnd = random.Random(5)
    for _ in range(300):
        a, b = (rnd.choices("abcde", k=rnd.randrange(1, 15)) for _ in range(2))
        assert align(a, b)[0] == _plain_align(a, b)


def test_copies_are_found_and_clean_documents_stay(spark):
    rnd = random.Random(11)
    items = [_words(rnd, 30) for _ in range(20)]
    clean = [" ".join(_words(rnd, 300)) for _ in range(40)]
    planted = []
    for item in items:
        edited = list(item)
        for i in rnd.sample(range(30), 3):
            edited[i] = "changed"
        del edited[rnd.randrange(30)]
        planted.append(" ".join(_words(rnd, 80)) + ".\n" + " ".join(edited).upper() + "! " + " ".join(_words(rnd, 80)))
    docs = documents(spark, clean + planted + ODD_TEXTS)
    benchmark = spark.createDataFrame(
        [(i, " ".join(w), "extra") for i, w in enumerate(items)] + [(90, None, ""), (91, "", ""), (92, "a test", "")],
        "item_id long, text string, doc_id string",
    )
    found = benchmark_matches(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(40 + i, i) for i in range(20)}
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(40), *range(60, 60 + len(ODD_TEXTS))}


@pytest.mark.parametrize("verbatim", [0, 3])
def test_heavily_edited_copies_are_found(spark, verbatim):
    rnd = random.Random(17)
    items = [_words(rnd, 30) for _ in range(60)]
    copies = []
    for k, item in enumerate(items):
        edited = list(item)
        for i in rnd.sample(range(30), 6 + k % 3):
            edited[i] = f"changed{i}"
        copies.append(edited)
    texts = [" ".join(_words(rnd, 60) + c + _words(rnd, 60)) for c in copies + items * verbatim]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(documents(spark, texts), benchmark).collect()}
    assert found == {(k, k % 60) for k in range(len(texts))}


def test_items_of_few_words_score_as_by_full_alignment(spark):
    rnd = random.Random(23)
    vocabulary = _words(rnd, 12)
    items = [rnd.choices(vocabulary, k=rnd.randrange(8, 20)) for _ in range(15)]
    texts = []
    for _ in range(80):
        copy = [w for w in rnd.choice(items) for w in rnd.choice([[w], [w], [w], [w, "added"], []])]
        texts.append(_words(rnd, 30) + copy + _words(rnd, 40))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = benchmark_matches(documents(spark, [" ".join(t) for t in texts]), benchmark).collect()
    grams = [{tuple(t[i : i + 3]) for i in range(len(t) - 2)} for t in texts]
    for r in found:
        assert r.score == _plain_align(items[r.item_id], texts[r.doc_id])
    missed = {(d, i) for d in range(80) for i in range(15)} - {(r.doc_id, r.item_id) for r in found}
    for d, i in missed:
        own = {tuple(items[i][q : q + 3]) for q in range(len(items[i]) - 2)}
        assert _plain_align(items[i], texts[d]) < max(0.5, 7 / len(items[i])) or not own & grams[d]


def test_phrases_that_a_short_item_shares_with_any_text(spark):
    items = [(1, "What is the capital?"), (2, "What is the name of the longest river in the world?")]
    texts = ["We wondered what is the best way home.", "Tell me what is the name of the dog.", "So: what is the capital? Rome."]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in benchmark_matches(documents(spark, texts), benchmark).collect()] == [(2, 1)]


def test_a_benchmark_in_several_slices(spark, monkeypatch):
    rnd = random.Random(29)
    items = [_words(rnd, 20) for _ in range(30)]
    docs = documents(spark, [" ".join(w) for w in items[:20]] + ["clean text"])
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    monkeypatch.setattr("tillroll.llm.decontamination.SLICE_CHARS", 2_000)
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark).collect()} == {(i, i) for i in range(20)}
    assert [r.doc_id for r in drop_contaminated(docs, benchmark).collect()] == [20]


def test_an_item_in_most_documents_keeps_its_seeds(spark):
    item = " ".join(_words(random.Random(2), 25))
    docs = documents(spark, [f"{i} {item}" for i in range(50)] + ["something else"])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert benchmark_matches(docs, benchmark).count() == 50
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 51
