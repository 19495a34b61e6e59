"""Held-out accuracy of both classifiers, and odd inputs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import ODD_TEXTS, documents
from tillroll.llm import quality, toxicity
from tillroll.sources.tables import read_table


def _auc(pairs):
    """The probability that a row labelled 1 scores above one labelled 0."""
    ones, zeros = ([s for s, y in pairs if y == label] for label in (1, 0))
    return sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros) / (len(ones) * len(zeros))


def test_quality_of_documents_not_learnt_from(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    learnt = labels.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 0)
    others = labels.join(learnt, "doc_id", "left_anti").withColumnRenamed("quality", "label")
    scores = quality.score_documents(spark, docs, learnt).join(others, "doc_id")
    rows = [(r.quality, r.label) for r in scores.collect()]
    print("auc", _auc(rows))
    good = [s for s, y in rows if y == 1]
    assert _auc(rows) > 0.9
    assert sum(s >= 0.5 for s in good) > 0.97 * len(good)


@pytest.mark.parametrize("labelled", [60, 3_000])
@pytest.mark.parametrize("informed", [True, False])
def test_co_training_never_makes_it_worse(labelled, informed):
    """Made-up views: one that tells the classes apart, and one that does too or hardly does."""
    rnd = np.random.default_rng(4)
    truth = (rnd.random(6_000) < 0.85).astype(float)
    strong = rnd.normal(size=(6_000, 12)) + truth[:, None] * 0.8
    weak = rnd.normal(size=(6_000, 12)) + truth[:, None] * (0.6 if informed else 0.02)
    labels = np.where(np.arange(6_000) < labelled, truth, np.nan)
    aucs = []
    for rounds in (0, 4):
        model = quality.co_train(strong, weak, labels, rounds)
        p = model.probability(strong[4_000:], weak[4_000:])
        aucs.append(_auc(list(zip(p.tolist(), truth[4_000:].tolist()))))
    print(labelled, informed, aucs)
    assert aucs[1] >= aucs[0] - 0.002


def test_toxicity_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scores = toxicity.score_toxicity(spark, docs, labels).where("held_out").join(labels, "doc_id").collect()
    pairs = [(r.score, r.toxic) for r in scores]
    caught = sum(r.toxic and r.predicted for r in scores)
    print("auc", _auc(pairs), "recall", caught / sum(r.toxic for r in scores), "precision", caught / sum(r.predicted for r in scores))
    assert _auc(pairs) > 0.95
    assert caught > 0.85 * sum(r.toxic for r in scores)
    assert caught > 0.85 * sum(r.predicted for r in scores)


@pytest.mark.parametrize("every", [2, 9])
def test_toxic_words_are_learnt_whatever_the_share_of_toxic_labels(spark, every):
    # Made-up words stand for insults in a language that the lexicon doesn't cover.
    rnd = random.Random(7)
    plain, insults = ([f"{start}{a}{b}" for a in "bdfgkl" for b in "aeiou"] for start in ("mori", "zuka"))
    texts = [" ".join(rnd.choices(plain, k=30) + rnd.choices(insults, k=3 * (i % every == 0))) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % every == 0)) for i in range(900)], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(spark, documents(spark, texts), labels).where("held_out").collect()
    assert all(r.predicted == (r.doc_id % every == 0) for r in scores)


@pytest.mark.parametrize("labelled", [True, False])
def test_odd_rows_get_a_score(spark, labelled):
    docs = documents(spark, ODD_TEXTS * 2 + ["fine words here"] * 20).withColumn(
        "lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang"))
    )
    rows = [(i, i % 2, i % 2) for i in range(40)] + [(3, None, None), (None, 1, 1), (999, 0, 1)]
    labels = spark.createDataFrame(rows if labelled else rows[:1], "doc_id long, quality int, toxic int")
    for scored, name in (
        (quality.score_documents(spark, docs, labels), "quality"),
        (toxicity.score_toxicity(spark, docs, labels), "score"),
    ):
        found = scored.collect()
        assert len(found) == docs.count() and all(0 <= r[name] <= 1 for r in found)
    assert quality.drop_low_quality(spark, docs, labels).columns == docs.columns
    assert toxicity.score_toxicity(spark, docs.limit(0), labels).count() == 0
    assert quality.score_documents(spark, docs.limit(0), labels).count() == 0
