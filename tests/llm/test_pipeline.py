"""The pipeline as a whole, and each stage on odd rows."""

import os

import pytest

import corpus_pipeline
from tradewind.llm import byte_bpe, near_dedup

# Invented rows: a null id, null and blank texts, repeated rows, another language's letters.
WORDS = "ente reha oution thti from the many words that stand here in one line"
ROWS = [(1, WORDS, "en"), (1, WORDS, "en"), (2, None, None), (3, " \n", "en"), (None, "words without an id", "en"), (4, "1 2 3", "de"),
        (5, WORDS + " and some more of them", None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), "clash") for i, t, lang in ROWS],
                                 "doc_id long, text string, lang string, source string, n_chars long, score string")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows_and_empty_tables(spark, data_dir, odd, name, stage):
    root = os.path.join(data_dir, "sf0.001")
    kept = stage(spark, odd, root)
    assert kept.count() <= len(ROWS) and stage(spark, odd.filter("false"), root).count() == 0
    if name != corpus_pipeline.STAGES[-1][0]:
        assert kept.columns == odd.columns


def test_whole_run_leaves_no_surplus_copies_or_blank_texts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    tokens = corpus_pipeline.run(spark, root)
    ranks = byte_bpe.load_ranks()
    texts = tokens.select("doc_id", byte_bpe.decode_column(tokens.ids, ranks).cast("string").alias("text")).cache()
    assert texts.filter("trim(text) = ''").count() == 0
    assert near_dedup.near_duplicates(texts, corpus_pipeline.NEAR_DUPLICATE_PERCENT).filter("NOT kept").count() == 0
    assert 0.8 * docs.count() < texts.count() < docs.count()
