"""Near words, forms and roots against a comparison of all pairs."""

import random
import re
from collections import Counter

from tests.llm.helpers import ODD_TEXTS, documents
from tillroll.llm.spelling import near_words, spelling_variants, words
from tillroll.sources.tables import read_table


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _plain(found):
    counts = {w: n for w, n in Counter(w for w in found if w and len(w) >= 5).items() if n >= 3}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(((-counts[v], v) for v in others), default=(0, None))
        if -best[0] >= 2 * counts[w]:
            forms[w] = best[1]

    def root(w):
        return root(forms[w]) if w in forms else w

    return {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def test_words_of_documents(spark, data_dir):
    texts = ODD_TEXTS + [r.text for r in read_table(spark, f"{data_dir}/sf0.001", "documents").collect()]
    want = Counter()
    for i, t in enumerate(texts):
        for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""):
            want[i, "".join(c.lower() if "A" <= c <= "Z" else c for c in w)] += 1
    assert Counter(map(tuple, words(documents(spark, texts)).collect())) == want


def test_variants(spark):
    rnd = random.Random(11)
    stems = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(5, 9))) for _ in range(60)]
    found = [None, "", "abcd", "abcd", "abcd", "x" * 3_000, "x" * 3_000, "x" * 3_000, "x" * 3_001]
    # Forms that lead further: collours, colours, colour, color.
    found += ["collours"] * 3 + ["colours"] * 7 + ["colour"] * 20 + ["color"] * 50
    for k, stem in enumerate(stems):
        found += [stem] * (40 + k % 3)
        for _ in range(12):
            i = rnd.randrange(len(stem))
            edited = rnd.choice([stem[:i] + stem[i + 1 :], stem[:i] + rnd.choice("abé") + stem[i + rnd.randint(0, 1) :]])
            found += [edited] * rnd.choice([2, 3, 7, 20])
    table = spark.createDataFrame([(w, "clash") for w in found], "word string, root string")
    got = spelling_variants(spark, table).collect()
    assert {tuple(r) for r in got} == _plain(found) and len(got) == len({r.word for r in got})
    assert any(r.form and r.root != r.form for r in got)


def test_filter_in_several_passes_finds_the_same_pairs(spark):
    rnd = random.Random(2)
    names = sorted({"".join(rnd.choice("abc") for _ in range(rnd.randint(5, 7))) for _ in range(500)})
    table = spark.createDataFrame([(w, k) for k, w in enumerate(names)], "word string, n long")
    got = [(r.word, r.other) for r in near_words(spark, table, filter_bytes=600).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in names for b in names if _near(a, b)}


def test_no_words(spark):
    assert spelling_variants(spark, spark.createDataFrame([], "word string")).collect() == []
