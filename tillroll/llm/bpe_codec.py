"""Byte-level BPE encoding and decoding through a table of distinct words.

Spark splits the corpus into words and counts them; each word that is frequent
enough for a table of bounded size is encoded once, and the table is sent to all tasks,
which look up the words of every document in it. Words outside it are encoded where they
occur, so the ids are those of the whole text. Decoding looks ids up in an array of
their pieces. No positions are shuffled.
"""

from __future__ import annotations

import json
import re
import struct
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tokenizing import MEMO_WORD_CHARS, WordEncoder, WordMemo, byte_letters, special_tokens
from tillroll.session import materialize

# Words of the broadcast table; with words of at most MEMO_WORD_CHARS characters
# it takes at most some tens of MB.
TABLE_WORDS = 200_000
# Words that a task counts before it passes them on; Spark adds up what repeats.
COUNTED_WORDS = 100_000
# Documents of a batch that are encoded and decoded before they are passed on.
SLICE_ROWS = 256
# White space as tokenizers see it; Python's own class holds some control characters too.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the space before it, or white space as the tokenizer's own pattern
# splits it: BPE never merges across these parts.
_WORD = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def split_words(text: str, special: tuple[str, ...] = ()) -> list[str]:
    """Parts that the tokenizer encodes independently; joined, they give ``text``.

    ``special`` holds the tokenizer's special tokens, at which it cuts a text first."""
    if any(s in text for s in special):
        parts = re.split(f"({'|'.join(map(re.escape, special))})", text)
        return [w for p in parts for w in _WORD.findall(p)]
    return _WORD.findall(text)


def _ids(source: str) -> Callable[[str], bytes]:
    """Encodes a word to its ids as little-endian 32-bit integers."""
    encode = WordEncoder(source)

    def ids(word: str) -> bytes:
        found = encode(word)
        return struct.pack(f"<{len(found)}I", *found)

    return ids


@lru_cache(maxsize=4)
def _word_ids(source: str) -> WordMemo:
    return WordMemo(_ids(source), 2 * TABLE_WORDS)


def word_table(spark: SparkSession, docs: DataFrame, tokenizer: str, size: int = TABLE_WORDS) -> DataFrame:
    """word, ids (binary) for the most frequent words of ``docs``: all those that
    occur at least n times, n being the least that keeps the table within ``size``."""

    special = special_tokens(tokenizer)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                seen.update(split_words(text, special))
                if len(seen) > COUNTED_WORDS:
                    yield pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})
                    seen.clear()
        if seen:
            yield pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})

    words = docs.select("text").mapInPandas(count, "word string, n long")
    words = words.where(F.length("word") <= MEMO_WORD_CHARS)
    words = materialize(spark, words.groupBy("word").agg(F.sum("n").alias("n")), "words")
    # Words by the power of two of their count: at most 64 rows.
    steps = words.groupBy(F.floor(F.log2("n")).alias("step")).count().orderBy(F.desc("step")).collect()
    least, total = 64, 0
    for step, n in steps:
        total += n
        if total > size:
            break
        least = step

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = _ids(tokenizer)
        for batch in batches:
            yield pd.DataFrame({"word": batch["word"], "ids": batch["word"].map(ids)})

    frequent = words.where(F.col("n") >= F.lit(2.0) ** F.lit(least)).select("word")
    return frequent.mapInPandas(encode, "word string, ids binary")


def text_encoder(spark: SparkSession, docs: DataFrame, tokenizer: str) -> Callable[[], Callable[[str | None], bytes]]:
    """A function that a task calls once for another, which gives the ids of a whole text
    and has the frequent words of ``docs`` at hand."""
    rows = word_table(spark, docs, tokenizer).collect()
    table = spark.sparkContext.broadcast({r.word: bytes(r.ids) for r in rows})
    special = special_tokens(tokenizer)

    def start() -> Callable[[str | None], bytes]:
        ids = _word_ids(tokenizer)
        ids.keep(table.value)
        return lambda text: b"".join(map(ids.__getitem__, split_words(text or "", special)))

    return start


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ids (binary: little-endian unsigned 32-bit integers) of every row of
    ``docs`` (doc_id, text), as the tokenizer gives them for the whole text without
    added tokens; a null text counts as empty."""
    start = text_encoder(spark, docs, tokenizer)

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(start())

    return docs.select("doc_id", encoded("text").alias("ids"))


@lru_cache(maxsize=4)
def piece_table(source: str) -> np.ndarray:
    """The bytes of every id."""
    byte_of = {letter: b for b, letter in byte_letters().items()}
    spec = json.loads(source)
    vocabulary = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    pieces = np.full(max(vocabulary.values()) + 1, b"", dtype=object)
    for piece, i in vocabulary.items():
        known = all(c in byte_of for c in piece)
        pieces[i] = bytes(byte_of[c] for c in piece) if known else piece.encode()
    return pieces


def decode_ids(pieces: np.ndarray, ids: bytes) -> str:
    """The text of ``ids`` by the table ``pieces``, special tokens included; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(pieces[np.frombuffer(ids, "<u4")].tolist()).decode("utf-8", "replace")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text of the ids; null ids give an empty text."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        pieces = piece_table(tokenizer)
        return ids.map(lambda x: decode_ids(pieces, x or b""))

    return encoded.withColumn("text", decode("ids"))


def encode_and_decode(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ids as ``encode_documents`` gives them and the text that they decode to.

    Both are done in one pass and a few documents at a time, which takes less memory than
    one operator after the other."""
    start = text_encoder(spark, docs, tokenizer)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pieces = start(), piece_table(tokenizer)
        for batch in batches:
            for row in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(row, SLICE_ROWS)
                ids = [encode(t) for t in part.column(1).to_pylist()]
                texts = [decode_ids(pieces, x) for x in ids]
                columns = [part.column(0), pa.array(ids, pa.binary()), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"])

    schema = docs.select("doc_id").schema.add("ids", "binary").add("text", "string")
    return docs.select("doc_id", "text").mapInArrow(convert, schema)


def round_trip_digests(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 (hex) of every document:
    what it encodes to and what these ids decode to, for comparing corpora."""
    return encode_and_decode(spark, docs, tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
