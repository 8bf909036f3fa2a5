"""Operators that SQL can state, held against it, and all operators on small odd tables."""

import os

import pytest
import sentencepiece

from tests.compare import assert_same
from tradewind.llm import (byte_bpe, decontamination, language_id, line_dedup, near_dedup, quality_rules, sharding,
                           token_counts, url_filters)

# Invented texts: nulls, white space, repeated rows, other scripts and a very long line.
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one two three"), (5, "one two three"), (5, "one two three"),
       (6, "日本語 テスト\x1c x"), (7, "word " * 30_000), (None, "one two three"), (8, "é"), (9, "12 345 ...")]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None, "s", "clash", 7) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row string, shard int")


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("query, sql", [
    (url_filters.page_verdicts, url_filters.PAGE_VERDICTS_SQL),
    (line_dedup.documents_without_common_lines, line_dedup.KEPT_LINES_SQL),
    (decontamination.contaminated_documents, decontamination.CONTAMINATED_DOCUMENTS_SQL),
])
def test_queries_match_their_statements(spark, data_dir, folder, query, sql):
    root = os.path.join(data_dir, folder)
    assert_same(query(spark, root), root, sql)


def operators(spark, scratch_dir):
    items = spark.createDataFrame([(1, "one two three"), (2, None), (None, "x")], "item_id long, text string")
    ranks = byte_bpe.load_ranks()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE), "rb") as file:
        model = file.read()
    return {
        "near": near_dedup.near_duplicates,
        "quality": quality_rules.judge_quality,
        "lines": lambda d: line_dedup.drop_common_lines(d, line_dedup.index_lines(d)),
        "language": lambda d: language_id.identify(d, language_id.fit_languages(d)),
        "shards": lambda d: sharding.shard_documents(d, 3),
        "tokens": lambda d: token_counts.count_tokens(d, model, scratch_dir),
        "ids": lambda d: byte_bpe.encode_documents(d, ranks),
        "clean": lambda d: decontamination.drop_contaminated(d, items),
    }


def test_odd_rows_have_defined_results(spark, odd, scratch_dir):
    run = {name: f(odd).collect() for name, f in operators(spark, scratch_dir).items()}
    assert {name: len(rows) for name, rows in run.items() if name != "clean"} == dict.fromkeys(set(run) - {"clean"}, len(ODD))
    near = {r.doc_id: r for r in run["near"]}
    assert near[5].component_id == near[4].component_id == 4 and not near[5].kept
    assert near[1].n_shingles == 0 and near[1].kept and near[None].kept and near[7].n_shingles == 1
    # The item of three words is found where it is the whole text; a row without an id stays.
    assert sorted(r.doc_id or 0 for r in run["clean"]) == [0, 1, 2, 3, 6, 7, 8, 9]
    assert {r.lang_pred for r in run["language"]} == {"und"}
    assert {r.row for r in run["shards"]} == {"clash"}
    slots = {}
    for r in run["shards"]:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    texts = {i: t or "" for i, t in ODD}
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE))
    assert all(r.n_tokens == len(pieces.encode(texts[r.doc_id])) for r in run["tokens"])
    assert all(bytes(r.decoded).decode() == texts[r.doc_id] for r in run["ids"])


def test_empty_tables_give_empty_results(spark, odd, scratch_dir):
    empty = odd.filter("false")
    for name, f in operators(spark, scratch_dir).items():
        assert f(empty).count() == 0, name


def test_urls_and_rules_at_the_edges(spark):
    urls = [(1, None), (2, "no scheme"), (3, "HTTP://A.COM"), (4, "x://a.b.com/p/q/r?/z/"), (4, "x://a.b.com/p/q/r?/z/"),
            (5, "x://xb.com/p/"), (6, "x://b.com/p/qq#f")]
    rules = [("b.com", "/p/q", "block"), ("com", "/", "allow"), (None, "/", "block"), ("a.b.com", "/p/q/", "allow")]
    found = url_filters.judge_urls(spark.createDataFrame(urls, "page_id long, url string"),
                                   spark.createDataFrame(rules, "host string, path string, verdict string"))
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in found.fillna("-").collect())
    assert got == [(1, "", "", "-", "allow"), (2, "", "", "-", "allow"), (3, "a.com", "", "-", "allow"),
                   (4, "a.b.com", "/p/q/r", "a.b.com/p/q/", "allow"), (4, "a.b.com", "/p/q/r", "a.b.com/p/q/", "allow"),
                   (5, "xb.com", "/p/", "com/", "allow"), (6, "b.com", "/p/qq", "b.com/p/q", "block")]


def test_shards_are_balanced_in_bytes(spark, data_dir):
    sizes = {}
    for r in sharding.document_shards(spark, os.path.join(data_dir, "sf0.01")).collect():
        sizes.setdefault(r.shard, []).append(r.size)
    largest = max(max(s) for s in sizes.values())
    assert len(sizes) == 24 and max(map(sum, sizes.values())) - min(map(sum, sizes.values())) <= 2 * largest


def test_document_token_counts_equal_the_library(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    counts = token_counts.document_token_counts(spark, root).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in counts} == {
        i: (len(t.encode()), len(pieces.encode(t))) for i, t in texts.items()}


def test_cached_counts_are_read_again(spark, odd, scratch_dir):
    count = operators(spark, scratch_dir)["tokens"]
    first = sorted(count(odd).collect(), key=str)
    stored = spark.read.option("recursiveFileLookup", True).parquet(scratch_dir).count()
    assert sorted(count(odd).collect(), key=str) == first
    assert stored == spark.read.option("recursiveFileLookup", True).parquet(scratch_dir).count() == len({t or "" for _, t in ODD})
