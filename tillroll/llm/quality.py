"""Document quality by co-training two classifiers on different views.

One classifier sees only the text's content (characters, words and how they repeat),
the other only metadata of the page: its language, source, length and line layout.
Both start from a sample of labelled documents. In each round, each labels those
unlabelled documents on which it is sure, and the other learns from them. How sure it must
be is measured on labelled documents kept aside, so a view that knows little teaches
nothing. Their probabilities are calibrated on labelled documents that neither was fitted on and
combined; every document is scored.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.linear import Logistic, fit_logistic, sample_rows
from tillroll.session import materialize

# Labelled and unlabelled documents to learn from, at most.
SAMPLE_ROWS = 20_000
ROUNDS = 4
CONFIDENT = 0.9
_GROUPS = 16

_KIND = np.full(256, 5, np.int64)  # bytes: 0 lower, 1 upper, 2 digit, 3 space, 4 symbol, 5 other letters
_KIND[0x21:0x7F] = 4
_KIND[[ord(c) for c in " \t\r\n"]] = 3
_KIND[ord("0") : ord("9") + 1] = 2
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[ord("a") : ord("z") + 1] = 0


def content_view(text: str) -> list[float]:
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.bincount(data, minlength=256)
    kinds = np.bincount(_KIND, counts, 6) / max(len(data), 1)
    plain = sum(counts[ord(c)] for c in ".,;:'\"-?()") / max(len(data), 1)
    words = text.lower().split()
    n = max(len(words), 1)
    repeated = sum(map(str.__eq__, words, words[1:])) / n
    return [
        *kinds,
        kinds[4] - plain,
        np.sqrt(max(kinds[4] - plain, 0.0)),
        np.sqrt(kinds[1]),
        len(set(words)) / np.sqrt(n),
        len(set(words)) / n,
        repeated,
        np.sqrt(repeated),
        np.log1p(len(text) / n),
    ]


def metadata_view(text: str, lang: str | None, source: str | None) -> list[float]:
    lengths = [len(x) for x in text.split("\n")]
    groups = [0.0] * (2 * _GROUPS)
    groups[zlib.crc32((lang or "").encode()) % _GROUPS] = 1.0
    groups[_GROUPS + zlib.crc32((source or "").encode()) % _GROUPS] = 1.0
    n = len(lengths)
    return [
        np.log1p(len(text)),
        np.log1p(n),
        np.log1p(len(text) / n),
        np.log1p(max(lengths)),
        sum(x < 40 for x in lengths) / n,
        *groups,
    ]


@dataclass
class QualityModel:
    content: Logistic
    metadata: Logistic
    combined: Logistic

    def probability(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        views = np.column_stack([self.content.logit(content), self.metadata.logit(metadata)])
        return self.combined.probability(views)


def confident_guesses(p: np.ndarray, held: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows with probabilities ``p`` to label 1, and to label 0.

    A row counts from that confidence on at which at least a share of CONFIDENT of the rows
    kept aside (``held``: their probabilities, ``truth``: their labels) are right, by the
    lower end of a 95 % interval. Both labels are given in the proportion of ``truth``."""
    chosen = []
    for label in (1, 0):
        sure, own = (p, held) if label else (1 - p, 1 - held)
        order = np.argsort(-own, kind="stable")
        right, n = np.cumsum(truth[order] == label), np.arange(1, len(own) + 1)
        share, z = right / n, 1.96
        low = (share + z * z / (2 * n) - z * np.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)
        good = np.flatnonzero(low >= CONFIDENT)
        rows = np.flatnonzero(sure >= own[order[good[-1]]]) if len(good) else np.zeros(0, int)
        chosen.append(rows[np.argsort(-sure[rows], kind="stable")])
    ones = truth.mean()
    scale = min(len(chosen[0]) / max(ones, 1e-9), len(chosen[1]) / max(1 - ones, 1e-9))
    return chosen[0][: int(scale * ones)], chosen[1][: int(scale * (1 - ones))]


def co_train(content: np.ndarray, metadata: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS) -> QualityModel:
    """Fit both views on ``labels`` (1, 0 or nan for unlabelled rows) and each other's
    confident guesses. Every fourth labelled row is kept aside to measure confidence and for
    the calibration."""
    labelled = np.flatnonzero(~np.isnan(labels))
    held = labelled[::4]
    views, known = (content, metadata), [labels.copy(), labels.copy()]
    for k in known:
        k[held] = np.nan
    unlabelled = np.flatnonzero(np.isnan(labels))
    for n in range(rounds + 1):
        fitted = [fit_logistic(v[~np.isnan(k)], k[~np.isnan(k)]) for v, k in zip(views, known)]
        if n == rounds:
            break
        for view, model, other in ((0, fitted[0], 1), (1, fitted[1], 0)):
            p = model.probability(views[view])
            good, bad = confident_guesses(p[unlabelled], p[held], labels[held])
            known[other][unlabelled] = np.nan
            known[other][unlabelled[good]] = 1
            known[other][unlabelled[bad]] = 0
    logits = np.column_stack([m.logit(v[held]) for m, v in zip(fitted, views)])
    return QualityModel(*fitted, fit_logistic(logits, labels[held]))


def _views(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.fillna("")
    langs, sources = langs.where(langs.notna(), None), sources.where(sources.notna(), None)
    return (
        np.array([content_view(t) for t in texts], float),
        np.array([metadata_view(*r) for r in zip(texts, langs, sources)], float),
    )


def fit_quality(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS
) -> QualityModel | None:
    """A model from up to ``rows`` labelled documents (``labels``: doc_id, quality 1 or 0)
    and as many others; None if the labels don't hold both classes."""
    known = sample_rows(labels.where("quality in (0, 1)").select("doc_id", "quality").distinct(), rows)
    others = sample_rows(docs.select("doc_id"), rows).join(F.broadcast(known), "doc_id", "left_anti")
    wanted = known.union(others.select("doc_id", F.lit(None)))

    @F.pandas_udf("content array<double>, metadata array<double>")
    def views(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> pd.DataFrame:
        content, metadata = _views(texts, langs, sources)
        return pd.DataFrame({"content": list(content), "metadata": list(metadata)})

    wanted = materialize(spark, wanted.coalesce(1), "quality-sample")
    sample = docs.select("doc_id", "text", "lang", "source").join(F.broadcast(wanted), "doc_id")
    found = sample.select("doc_id", "quality", views("text", "lang", "source").alias("v"))
    found = found.select("doc_id", "quality", "v.*").toPandas().sort_values("doc_id")
    if found["quality"].nunique() < 2:
        return None
    return co_train(
        np.array(found["content"].tolist()),
        np.array(found["metadata"].tolist()),
        found["quality"].to_numpy(float, na_value=np.nan),
    )


def quality_score(model: QualityModel | None) -> Column:
    """The probability that a document (columns text, lang, source) is good."""

    @F.pandas_udf("double")
    def score(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> pd.Series:
        if model is None or texts.empty:
            return pd.Series([1.0] * len(texts), dtype=float)
        return pd.Series(model.probability(*_views(texts, langs, sources)))

    return score("text", "lang", "source")


def score_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id, quality (0 to 1) of every row of ``docs`` (doc_id, text, lang, source).

    Null texts are scored as empty ones and null metadata as values of their own. Without
    labels of both classes every document gets 1."""
    return docs.select("doc_id", quality_score(fit_quality(spark, docs, labels, rows)).alias("quality"))


def drop_low_quality(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, least: float = 0.5, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with all their columns."""
    return docs.where(quality_score(fit_quality(spark, docs, labels, rows)) >= least)
