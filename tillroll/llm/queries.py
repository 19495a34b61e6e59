"""The corpus operators applied to whole tables, with production parameters.

Each function takes a session and the folder that holds the input tables as Parquet
files named after the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import (
    bpe_codec,
    decontamination,
    line_dedup,
    personal_data,
    quality,
    resampling,
    simhash,
    token_counts,
    top_k,
    toxicity,
)
from tillroll.llm.tokenizing import read_tokenizer
from tillroll.sources.tables import read_table


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 2,048."""
    docs = read_table(spark, root, "documents")
    return token_counts.token_counts(docs, read_tokenizer("word_bpe_49k.json"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """The documents without passages of 50 words and more that occurred before."""
    return line_dedup.drop_repeated_passages(spark, read_table(spark, root, "documents"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in each document."""
    return personal_data.personal_data(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_k.top_k(spark, read_table(spark, root, "embeddings"), every=20, k=20, scale=64)


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    docs = read_table(spark, root, "documents")
    return bpe_codec.round_trip_digests(spark, docs, read_tokenizer("byte_bpe_50k.json"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    docs = read_table(spark, root, "documents")
    return simhash.near_duplicates(spark, docs, shingle=3, max_bits=2)


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and the score."""
    return decontamination.benchmark_matches(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of each document."""
    return quality.score_documents(
        spark, read_table(spark, root, "documents"), read_table(spark, root, "labels")
    )


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of each document."""
    return toxicity.score_toxicity(
        spark, read_table(spark, root, "documents"), read_table(spark, root, "labels")
    )


def draw_documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every document's resemblance to the benchmark's texts, and a draw of 5 % by it."""
    return resampling.resample(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
