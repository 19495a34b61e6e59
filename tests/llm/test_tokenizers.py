"""Token counts, ids and decoded texts against the tokenizer library itself."""

import hashlib
import random
import struct

import pytest

from tests.llm.helpers import ODD_TEXTS, documents
from tillroll.llm import bpe_codec, token_counts
from tillroll.llm.tokenizing import load_tokenizer, read_tokenizer
from tillroll.sources.tables import read_table


def _texts(spark, data_dir):
    return ODD_TEXTS + [r.text for r in read_table(spark, f"{data_dir}/sf0.001", "documents").collect()]


def test_counts_are_those_of_whole_texts(spark, data_dir):
    source = read_tokenizer("word_bpe_49k.json")
    texts = _texts(spark, data_dir)
    got = {r.doc_id: r for r in token_counts.token_counts(documents(spark, texts), source).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n = len(load_tokenizer(source).encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 2048)


@pytest.mark.parametrize("seed", range(5))
def test_spliced_encodings_are_those_of_the_whole(seed):
    tokenizer = load_tokenizer(read_tokenizer("word_bpe_49k.json"))
    rnd = random.Random(seed)
    text = "".join(rnd.choice(["a", "bc", "DEF", "é", "'s", "12", "!?", " ", "\n", "  ", "x" * 90]) for _ in range(900))
    for odd in (text, " " * 350 + text + "\n" * 500, text + "y" * 2000 + " " + text, "z1" * 900, " " * 900):
        parts = list(token_counts.spliced_ids(tokenizer, odd, size=100, overlap=4))
        assert [i for p in parts for i in p] == tokenizer.encode(odd, add_special_tokens=False).ids
        assert odd is not text or len(parts) > 5


def test_huge_documents(spark):
    source = read_tokenizer("word_bpe_49k.json")
    texts = ["It's a <|endoftext|> e\u0301t\u00e9 12 " * 5000, "ab1" * 30_000, "\u3000 \u00a0\u3000x" * 20_000]
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(documents(spark, texts), source).collect()}
    assert got == {i: len(load_tokenizer(source).encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_ids_and_decoded_texts(spark, data_dir):
    source = read_tokenizer("byte_bpe_50k.json")
    texts = _texts(spark, data_dir)
    got = {r.doc_id: r for r in bpe_codec.round_trip_digests(spark, documents(spark, texts), source).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = load_tokenizer(source).encode(text or "", add_special_tokens=False).ids
        decoded = load_tokenizer(source).decode(ids, skip_special_tokens=False)
        assert got[i].n_tokens == len(ids), text
        assert got[i].ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_a_small_word_table_changes_nothing(spark):
    source = read_tokenizer("byte_bpe_50k.json")
    docs = documents(spark, ODD_TEXTS + ["a b a b a c"] * 3)
    assert bpe_codec.word_table(spark, docs, source, size=3).count() <= 3
    encoded = bpe_codec.encode_documents(spark, docs, source)
    decoded = bpe_codec.decode_documents(encoded, source).collect()
    assert [r.text for r in sorted(decoded)] == [t or "" for t in ODD_TEXTS + ["a b a b a c"] * 3]


def test_bytes_that_are_no_text_decode_like_the_library(spark):
    source = read_tokenizer("byte_bpe_50k.json")
    tokenizer = load_tokenizer(source)
    ids = [i for i in tokenizer.encode("👩é日", add_special_tokens=False).ids][::-1]
    assert bpe_codec.decode_ids(bpe_codec.piece_table(source), struct.pack(f"<{len(ids)}I", *ids)) == tokenizer.decode(
        ids, skip_special_tokens=False
    )
