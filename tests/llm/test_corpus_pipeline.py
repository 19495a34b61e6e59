"""The whole pipeline over the small tables, and over odd and empty ones."""

import corpus_pipeline
from tests.llm.helpers import ODD_TEXTS, documents
from tillroll.llm.bpe_codec import decode_ids, piece_table
from tillroll.llm.tokenizing import read_tokenizer
from tillroll.sources.tables import read_table


def test_given_documents(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.001", "documents")
    rows = corpus_pipeline.run(spark, f"{data_dir}/sf0.001").collect()
    assert 0.4 * docs.count() < len(rows) < docs.count()
    source = read_tokenizer("byte_bpe_50k.json")
    assert all(decode_ids(piece_table(source), r.ids) == r.text for r in rows)


def test_each_stage_takes_odd_and_no_rows(spark, data_dir):
    odd = documents(spark, ODD_TEXTS + ODD_TEXTS)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert set(stage(spark, odd, f"{data_dir}/sf0.001").columns) == set(odd.columns)
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, odd, f"{data_dir}/sf0.001").collect()
        assert stage(spark, odd.limit(0), f"{data_dir}/sf0.001").count() == 0
