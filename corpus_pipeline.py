"""A training corpus from raw documents, in five stages.

Documents of low quality go, then passages that occurred before, then all but one of
each group of near-duplicates, then documents that hold benchmark passages; what is
left is encoded. Each stage takes (spark, docs, root), where ``root`` is the folder of
the input tables, and works on all that the one before has kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe_codec, decontamination, line_dedup, quality, simhash
from tillroll.llm.tokenizing import read_tokenizer
from tillroll.session import checkpoint_root
from tillroll.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality.drop_low_quality(spark, docs, read_table(spark, root, "labels"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages of 50 words and more that occurred before."""
    return line_dedup.drop_repeated_passages(spark, docs).withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest doc_id."""
    return simhash.drop_near_duplicates(spark, docs, shingle=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id, the token ids (little-endian unsigned 32-bit integers) and the text they
    decode to."""
    return bpe_codec.encode_and_decode(spark, docs, read_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each is written to shared storage and
    read again, so a lost executor never costs more than the stage it was in."""
    docs = read_table(spark, root, "documents")
    folder = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
