"""Prefix hashes against plain comparison of texts, and what fingerprints tell."""

import random

from tests.llm.helpers import ODD_TEXTS, documents
from tillroll.llm.prefix_hashes import BASE, PRIME, SLICE, all_prefixes, fingerprint, fingerprints, landmarks, likeness


def test_hashes_of_prefixes():
    text, value = "naïve 👩‍👩‍👧 \x00 text", 0
    found = all_prefixes(text).value
    for i, c in enumerate(text):
        assert found[i] == value
        value = (value + (ord(c) + 1) * pow(BASE, i, PRIME)) % PRIME
    assert found[-1] == value and len(found) == len(text) + 1


def test_spans_and_extensions_against_plain_comparison():
    rnd = random.Random(3)
    a, b = ("".join(rnd.choice("ab") for _ in range(60)) for _ in range(2))
    x, y = all_prefixes(a), all_prefixes(b)
    for i in range(0, 60, 3):
        for j in range(60):
            longest = next((k for k in range(60) if a[i : i + k + 1] != b[j : j + k + 1] or max(i, j) + k >= 60), 60)
            assert x.extension(i, y, j) == longest
            assert (x.span(i, min(i + 5, 60)) == y.span(j, min(j + 5, 60))) == (a[i : i + 5] == b[j : j + 5])


def _text(rnd, n):
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 9))) for _ in range(n))


def test_landmarks_hold_the_hashes_of_their_prefixes():
    text = _text(random.Random(1), 3 * SLICE // 6)
    assert len(text) > 2 * SLICE
    found = landmarks(text)
    for at, value in zip(found["at"].tolist(), found["value"].tolist()):
        if at < SLICE:
            assert value == all_prefixes(text[:at]).value[-1]
        else:
            # Beyond one slice, by the sum over its characters.
            assert value == sum((ord(c) + 1) * pow(BASE, i, PRIME) for i, c in enumerate(text[:at])) % PRIME
            break
    assert found["at"][-1] == len(text) and 10 < len(found) <= 34


def test_likeness_follows_the_shared_part():
    rnd = random.Random(5)
    for n in (40, 400, 4_000):
        text, other = _text(rnd, n), _text(rnd, n)
        own, cut = fingerprint(text), 3 * len(text) // 4
        assert likeness(own, fingerprint(text)) == 1
        assert likeness(own, fingerprint(other)) < 0.05
        assert 0.55 < likeness(own, fingerprint(text[:cut] + other[cut:])) <= 0.8
        # Text put in front moves all that follows.
        assert 0.6 < likeness(own, fingerprint(other[: len(text) // 5] + text)) < 0.95
        assert likeness(own, fingerprint(text[: len(text) // 2])) > 0.45


def test_text_that_repeats_itself():
    rnd = random.Random(8)
    for words in range(1, 120):
        phrase = _text(rnd, words) + " "
        for times in (3, 40, 700):
            found = landmarks(phrase * times)
            assert len(found) <= 34 and (found["at"][1:] > found["at"][:-1]).all()


def test_odd_texts(spark):
    texts = ODD_TEXTS + ODD_TEXTS
    rows = {r.doc_id: r for r in fingerprints(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        assert rows[i].n_chars == len(t or "") and rows[i].fingerprint == fingerprint(t or "")
    prints = [fingerprint(t or "") for t in ODD_TEXTS[1:]]
    assert len(set(prints)) == len(prints)
    assert all(0 <= likeness(a, b) <= 1 and likeness(a, b) == likeness(b, a) for a in prints for b in prints)
    assert fingerprints(documents(spark, ["a"]).limit(0)).collect() == []
