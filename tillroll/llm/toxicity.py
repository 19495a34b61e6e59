"""Toxicity of documents by weak supervision.

Many voters look for words of a lexicon and for patterns (beginnings of words that
come up more than once) and vote "toxic" or abstain. Patterns are found in a sample
of labelled documents, in any language. A generative model of the votes estimates how
often each voter speaks up in toxic and in other documents and how far voters repeat
each other, and gives each document of the sample a probability of being toxic. A
linear classifier is trained on these and scores all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.linear import Logistic, fit_logistic, sample_rows, sigmoid
from tillroll.session import materialize

# Labelled documents to learn from, and patterns to take from them, at most.
SAMPLE_ROWS = 20_000
PATTERNS = 300
PREFIXES = (4, 6)
# A pattern may tell more when it comes up at least so many times.
TIMES = (1, 2, 4)
# Log-likelihood ratio that a pattern must reach: among a million tried, chance
# alone gives next to none.
MIN_SURPRISE = 28.0
# How many times as often as in other documents a pattern must come up in toxic ones.
MIN_RATIO = 3
THRESHOLD = 0.3

LEXICON = """
asshole bastard bitch bullshit clown crap cretin cunt damn dick disgusting dumb fool freak
fuck garbage hate idiot imbecile jerk loser lunatic moron pathetic pig scum shit slut stupid
trash ugly vermin whore worthless
""".split()

_WORD = re.compile(r"[^\W\d_]+")


def stems(text: str) -> Counter[str]:
    """How often the text's words begin with what: prefixes of several lengths, and the
    words of the lexicon, written with a dot at the end."""
    words = Counter(_WORD.findall(text.lower()))
    found: Counter[str] = Counter()
    for word, n in words.items():
        for size in PREFIXES:
            if len(word) >= size:
                found[word[:size]] += n
    for word in LEXICON:
        if word in words:
            found[f"{word}."] = words[word]
    return found


def held_out() -> Column:
    """The quarter of documents whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


@dataclass
class ToxicityModel:
    stems: list[str]
    classifier: Logistic

    def features(self, texts: pd.Series) -> np.ndarray:
        return counted(texts, self.stems)


def counted(texts: pd.Series, wanted: list[str]) -> np.ndarray:
    """How often each of ``wanted`` occurs in each text."""
    out = np.zeros((len(texts), len(wanted)))
    for i, text in enumerate(texts):
        found = stems(text or "")
        out[i] = [found[s] for s in wanted]
    return out


def find_voters(sample: DataFrame, patterns: int) -> list[tuple[str, int]]:
    """(stem, times): patterns that occur at least so many times in a document much
    more often if it is toxic, the most telling first, and the lexicon's words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[tuple[str, int, int]] = Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                for stem, n in stems(text or "").items():
                    seen.update((stem, t, int(toxic)) for t in TIMES if n >= t)
        rows = [(s, t, n if y else 0, 0 if y else n) for (s, t, y), n in seen.items()]
        if rows:
            yield pd.DataFrame(rows, columns=["stem", "times", "toxic", "other"])

    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    votes = sample.select("text", "toxic").mapInPandas(count, "stem string, times int, toxic long, other long")
    votes = votes.groupBy("stem", "times").agg(F.sum("toxic").alias("a"), F.sum("other").alias("b"))
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    share = toxic / max(toxic + other, 1)
    a, b, n = F.col("a"), F.col("b"), F.col("a") + F.col("b")
    # How far the documents with a pattern depart from the sample's share of toxic ones.
    surprise = 2 * (a * F.log(a / (n * share)) + F.when(b > 0, b * F.log(b / (n * (1 - share)))).otherwise(0))
    told = votes.where((a * other > MIN_RATIO * b * toxic) & (surprise > MIN_SURPRISE)).orderBy(F.desc(surprise), "stem", "times")
    found = [(r.stem, r.times) for r in told.limit(patterns).collect()]
    return found + [(f"{w}.", 1) for w in LEXICON if (f"{w}.", 1) not in found]


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 10) -> np.ndarray:
    """The probability of label 1 for each row of ``votes`` (1: yes, 0: abstains).

    Expectation-maximisation, from the first guess ``start``, over each voter's rates in
    both classes. Voters that go along with others in documents of the same class add
    little of their own, so each counts by the inverse of what it shares with all. A
    single voter's silence says nothing, as most know one language; that of all does."""
    quiet = votes.sum(axis=1) == 0
    p = np.clip(start, 0.02, 0.98)
    for _ in range(rounds):
        yes, no = p.sum() + 2, (1 - p).sum() + 2
        in_yes = (p @ votes + 0.5) / yes
        in_no = ((1 - p) @ votes + 0.02) / no
        rest = votes - np.outer(p, in_yes)
        rest -= np.outer(1 - p, in_no)
        spread = np.sqrt(np.square(rest).sum(axis=0)) + 1e-9
        shared = np.square((rest.T @ rest) / np.outer(spread, spread))
        weight = 1 / np.maximum(shared.sum(axis=0), 1)
        says = np.log(in_yes / in_no) * weight
        silent = np.log((p[quiet].sum() + 0.5) / yes) - np.log(((1 - p)[quiet].sum() + 0.5) / no)
        p = sigmoid(np.log(yes / no) + votes @ says + quiet * silent)
    return p


def fit_toxicity(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, patterns: int = PATTERNS
) -> ToxicityModel | None:
    """A model from up to ``rows`` labelled documents outside the held-out quarter
    (``labels``: doc_id, toxic 1 or 0); None if they don't hold both classes."""
    known = labels.where("toxic in (0, 1)").where(~held_out()).select("doc_id", "toxic").distinct()
    known = materialize(spark, sample_rows(known, rows), "toxicity-labels")
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    sample = materialize(spark, sample, "toxicity-sample")
    voters = find_voters(sample, patterns)
    wanted = sorted({s for s, _ in voters})

    @F.pandas_udf("array<double>")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(list(counted(texts, wanted)))

    found = sample.select("doc_id", "toxic", count("text").alias("n")).toPandas().sort_values("doc_id")
    if found["toxic"].nunique() < 2:
        return None
    counts = np.array(found["n"].tolist())
    column = {s: i for i, s in enumerate(wanted)}
    votes = np.column_stack([counts[:, column[s]] >= t for s, t in voters]).astype(float)
    posterior = label_model(votes, found["toxic"].to_numpy(float))
    return ToxicityModel(wanted, fit_logistic(_levels(counts), posterior))


def _levels(counts: np.ndarray) -> np.ndarray:
    return np.hstack([counts >= t for t in TIMES])


def score_toxicity(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, patterns: int = PATTERNS
) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.3) of every
    row of ``docs`` (doc_id, text; other columns are ignored).

    Null texts are scored as empty ones; without labels of both classes every document
    gets 0."""
    model = fit_toxicity(spark, docs, labels, rows, patterns)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None or texts.empty:
            return pd.Series([0.0] * len(texts), dtype=float)
        return pd.Series(model.classifier.probability(_levels(model.features(texts))))

    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
