"""Repeated passages against a plain search for runs of lines."""

import random

import pytest

from tests.llm.helpers import ODD_TEXTS, documents
from tillroll.llm.line_dedup import drop_repeated_passages


def _plain(texts, min_words):
    """Each text without runs of lines of min_words words and more that occurred before."""
    seen, out = set(), []
    for text in texts:
        if text is None:
            out.append(None)
            continue
        lines = text.split("\n")
        full = [(i, line.strip(" "), len(line.split())) for i, line in enumerate(lines) if line.split()]
        gone = set()
        for k in range(len(full)):
            words, run = 0, []
            for m, (_, line, n) in enumerate(full[k:], k):
                run.append(line)
                words += n
                if words >= min_words:
                    if tuple(run) in seen:
                        gone.update(range(k, m + 1))
                    seen.add(tuple(run))
        # Blank lines go with the lines on both sides of them.
        gone = {i for k in gone for i in range(full[k][0], full[k + 1][0] if k + 1 in gone else full[k][0] + 1)}
        out.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
    return out


@pytest.mark.parametrize("longest", [8, 30])
def test_random_lines(spark, longest):
    rnd = random.Random(3)
    pool = [" ".join(rnd.choices("abcdefgh", k=rnd.randrange(1, longest + 1))) for _ in range(40)]
    passages = [[rnd.choice(pool) for _ in range(rnd.randrange(3, 9))] for _ in range(12)]
    texts = []
    for _ in range(150):
        lines = []
        for _ in range(rnd.randrange(0, 6)):
            lines += rnd.choice(passages) if rnd.random() < 0.5 else [f"own {rnd.random()}", "", "  " + rnd.choice(pool)]
        texts.append("\n".join(lines))
    got = drop_repeated_passages(spark, documents(spark, texts), min_words=12).orderBy("doc_id").collect()
    want = _plain(texts, 12)
    assert want != texts
    assert [r.text for r in got] == want


def test_long_and_short_lines_of_a_passage_go_together(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 60), ("b", 20), ("c", 70), ("d", 10)))
    texts = [f"{a}\nother", f"{a}\n{b}\n\n{c}\n\n{a}\n{d}", f"{b}\n{a}\n{b}\n\n{c}\n\n{a}\n{d}\n{b}", f"{a}\n\n{c}\n\n{a}\n{d}"]
    got = drop_repeated_passages(spark, documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == _plain(texts, 50) == [texts[0], f"{b}\n\n{c}\n\n{d}", f"{b}\n{b}", ""]


def test_short_passages_and_odd_rows_stay(spark):
    short, long = "w " * 49, "\n".join(f"line {i} of the passage" for i in range(12))
    texts = ODD_TEXTS + [short, short, long, "before\n" + long + "\nafter", long + "\n" + long]
    docs = documents(spark, texts)
    got = drop_repeated_passages(spark, docs).orderBy("doc_id")
    assert got.columns == docs.columns
    n = len(ODD_TEXTS)
    rows = [r.text for r in got.collect()]
    assert rows[: n + 3] == texts[: n + 3]
    assert rows[n + 3 :] == ["before\nafter", ""]


def test_repeated_rows_and_no_rows(spark):
    text = "\n".join(f"line {i} of the passage" for i in range(12))
    docs = documents(spark, [text, text])
    both = drop_repeated_passages(spark, docs.union(docs)).orderBy("doc_id").collect()
    assert [r.text for r in both] == [text, text, "", ""]
    assert drop_repeated_passages(spark, docs.limit(0)).collect() == []


def test_line_ends_make_no_difference(spark):
    text = "\n".join(f"line {i} of the passage" for i in range(12))
    docs = documents(spark, ["own\n" + text, text.replace("\n", "\r\n") + "\r\nother"])
    got = drop_repeated_passages(spark, docs).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["own\n" + text, "other"]


def test_passages_are_not_gathered_on_the_driver(spark):
    # So few that Spark would broadcast them if left to choose.
    kept = drop_repeated_passages(spark, documents(spark, ["a b c\nd e f", "d e f", "a b c\nd e f"]), 3)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and "BroadcastHashJoin" not in plan
