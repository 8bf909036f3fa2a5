"""Encoders, statistics and trained models against brute force and held-out data."""

import collections
import itertools
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

import corpus_pipeline
from tradewind.llm import block_labeller, byte_bpe, html_blocks, language_id, main_text, near_dedup, page_layouts, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def random_texts(n, letters="ab \n\t's1é²日 .\x1c🎉", longest=60):
    rng = random.Random(4)
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(longest))) for _ in range(n)]


def test_encoding_equals_the_library():
    ranks = byte_bpe.load_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks.whole, special_tokens={})
    texts = random_texts(2000) + ["", "  a", "x" * 3000, "<|endoftext|>", "Straße naïve l'été"]
    ids, counts = byte_bpe.Encoder(ranks).encode(texts)
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [library.encode_ordinary(t) for t in texts]


def test_text_statistics_equal_brute_force():
    def brute(text):
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(repeated)]

    texts = random_texts(1500, "ab \n#é", 80) + ["", "\n\n"]
    assert quality_rules.text_statistics(pa.array(texts + [None])).tolist() == [brute(t) for t in texts + [""]]


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(9)
    texts = []
    for _ in range(12):  # invented texts, each with copies that differ in up to twelve words
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([6, 40, 200]))]
        for edits in (0, 0, 1, 2, 4, 8, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(500)}"
            texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_members_that_no_hub_joins_are_linked(spark):
    """Texts that share one passage fill large buckets; some pairs among them are linked, but not with a hub."""
    rng = random.Random(3)
    passage = [f"p{k}" for k in range(120)]
    texts = []
    for k in range(60):  # invented texts of the passage and an ending; every third has a twin
        own = passage + [f"e{k}_{j}" for j in range(25)]
        texts.append(" ".join(own))
        if k % 3 == 0:
            own[rng.randrange(120, 145)] = "changed"
            texts.append(" ".join(own))
    sets = [sorted({hash(tuple(t.split()[i:i + 5])) for i in range(len(t.split()) - 4)}) for t in texts]
    linked = {(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
              if 100 * len({*sets[a]} & {*sets[b]}) >= 85 * len({*sets[a]} | {*sets[b]})}
    found = near_dedup.linked_groups(np.arange(len(sets)), np.array([*map(len, sets)]), np.concatenate(sets), 85)
    assert {(a, b) for a, b in found.tolist()} == linked and len(linked) == 20

    rows = [(i, i, s) for i, s in enumerate(sets)]
    late = near_dedup._late_links(spark.createDataFrame(rows, "node long, own long, shingles array<long>"), 85)
    assert {(r.a, r.b) for r in late.collect()} == linked
    groups = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.component_id, r.doc_id) for r in groups if not r.kept} == linked


def test_training_data_keeps_one_of_two_texts_alike_by_four_fifths(spark):
    words = [f"w{k}" for k in range(104)]  # invented texts of 100 shingles
    texts = [words, words[:94] + [f"x{k}" for k in range(10)], words[:90] + [f"y{k}" for k in range(14)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    # The second shares 90 of 110 shingles with the first; the third 86 of 114 with either.
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").orderBy("doc_id").collect()] == [0, 2]


def test_held_out_languages_are_predicted(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    known = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "lang")
    rows = language_id.document_languages(spark, root).filter("held_out").join(known, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_languages_of_long_texts_only_are_learned(spark):
    rng = random.Random(5)

    def text(letters, n):  # invented languages, told apart by their letters
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))

    rows = [(i, text("abcdef", 300), "short") for i in range(20)] + [(i, text("uvwxyz", 5000), "long") for i in range(20, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language_id.fit_languages(docs)
    assert trees.languages == ["long", "short"]
    assert language_id.identify(docs, trees).filter("lang <> lang_pred").count() == 0


def test_symbol_spam_is_an_outlier(spark):
    rng = random.Random(2)
    clean = [" ".join(f"word{rng.randrange(900)}" for _ in range(rng.randrange(40, 300))) for _ in range(200)]
    spam = " ".join(f"word{k}###" for k in range(100))  # made-up spam
    rows = [(i, t, "en", "s") for i, t in enumerate([*clean, spam])]
    found = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in found.filter("NOT kept").collect()] == [200]


def test_each_statistic_alone_can_reject(spark):
    rng = random.Random(8)

    def words(n):
        return [f"word{rng.randrange(100, 1000)}" for _ in range(n)]

    passage = words(19)
    odd = {  # made-up texts, each unusual in one way and within the fixed limits
        "length": " ".join(words(40_000)),
        "word length": " ".join(a + b for a, b in zip(words(150), words(150))),
        "symbols": " ".join(w + "|" * (k % 10 < 3) for k, w in enumerate(words(150))),
        "lines": "\n".join(" ".join(words(3)) + "\ngo" for _ in range(40)),
        "passages": " ".join(passage + words(154) + passage),
    }
    texts = [" ".join(words(rng.randrange(40, 300))) for _ in range(200)] + list(odd.values())
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    found = quality_rules.judge_quality(docs).filter("NOT kept").collect()
    assert sorted(r.doc_id for r in found) == [200, 201, 202, 203, 204] and not any(r.base_failed for r in found)


def test_outliers_of_small_sources_are_found(spark):
    rng = random.Random(6)
    rows = []
    for k in range(120):  # invented texts; no source has more than three, and one language has ten
        text = " ".join(f"word{rng.randrange(900)}" for _ in range(rng.randrange(40, 300)))
        rows.append((k, text, "en" if k < 110 else None, f"s{k // 3}"))
    spam = " ".join(f"word{k}###" for k in range(100))  # made-up spam
    rows += [(200, spam, "en", "s0"), (201, spam, None, "s39"), (202, spam, "fr", None), (203, "too short", "it", "s")]
    found = quality_rules.judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(found) == len(rows) and all(r.distance is not None for r in found)
    assert sorted(r.doc_id for r in found if not r.kept) == [200, 201, 202, 203]


def test_labeller_finds_articles_of_unseen_layouts():
    model = block_labeller.train(pages=300)
    right = []
    for seed in range(10**8, 10**8 + 100):
        page, main = page_layouts.training_page(seed)
        blocks = html_blocks.text_blocks(page)
        right += [(b.text in main) == label for b, label in zip(blocks, model.label([blocks])[0])]
    assert np.mean(right) > 0.97


def test_blocks_of_untidy_html():
    page = "<nav>a</nav><p>one &amp;amp; <b>t</b>wo<br>x<p>y<script>var t='</p>'</script><!-- c --></div> z<title"
    assert [b.text for b in html_blocks.text_blocks(page)] == ["a", "one &amp; two x", "y", "z<title"]
    assert html_blocks.text_blocks("") == []


def test_odd_tags_lose_no_text_and_leave_no_markup():
    pages = {"<p>a</p><select-menu>x</select-menu><p>rest</p>": ["a", "x", "rest"], "<p>a<select>x<p>rest": ["a", "x", "rest"],
             '<p title="5" tall">two</p>': ["two"], '<p a=">">x</p>': ["x"], "<script>a<p>b": [], "a < b > c": ["a < b > c"],
             "<p>it's <b>x</b> 'y'</p>": ["it's x 'y'"], "<title>t<p>z": ["z"], "<SELECT>x</Select >y": ["y"]}
    assert {page: [b.text for b in html_blocks.text_blocks(page)] for page in pages} == pages


@pytest.mark.parametrize("part", ["a<b ", '<a b=">" ', "<div>x", "<select>", "</p><div>", "<title>", "<svg>"])
def test_long_broken_pages_take_seconds(part):
    start = time.monotonic()
    html_blocks.text_blocks(part * (1_000_000 // len(part)) + ">")
    assert time.monotonic() - start < 20


def test_landed_pages_give_their_article_element(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    article = re.compile(r"<article\b[^>]*>(.*?)</article>", re.DOTALL)
    want = {}
    for r in spark.read.parquet(f"{root}/pages.parquet").collect():
        if r.html and (found := article.search(r.html)):
            want[r.page_id] = "\n".join(b.text for b in html_blocks.text_blocks(found[1]))
    got = {r.page_id: r.text for r in main_text.page_texts(spark, root).collect()}
    assert len(want) > 50 and {i: got[i] for i in want} == want


def test_pages_without_html_have_no_text(spark):
    model = block_labeller.train(pages=300)
    pages = spark.createDataFrame([(1, None, None, "clash"), (2, "u", "", "clash")], "page_id long, url string, html string, text string")
    assert [tuple(r) for r in main_text.extract_main_text(pages, model).collect()] == [(1, None, "", 0), (2, "u", "", 0)]
    assert main_text.extract_main_text(pages.filter("false"), model).count() == 0


def test_texts_in_no_learned_language_score_low(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet"))
    trees = language_id.fit_languages(docs)
    # Finnish, Polish and random letters, made up for the test.
    foreign = ["Kaikki naapurit lähtivät aamulla järvelle kalaan ja palasivat vasta illalla kotiin.",
               "Wszyscy sąsiedzi poszli rano nad jezioro łowić ryby i wrócili dopiero wieczorem.",
               "".join(random.Random(2).choices("abcdefghijklmnopqrstuvwxyz   ", k=300))]
    made_up = spark.createDataFrame([(i, t) for i, t in enumerate(foreign)], "doc_id long, text string")
    assert all(r.score < corpus_pipeline.MIN_LANGUAGE_SCORE for r in language_id.identify(made_up, trees).collect())
    held = docs.filter(language_id.is_held_out(docs.doc_id) & docs.lang.isNotNull())
    rows = language_id.identify(held, trees).select("lang", "lang_pred", "score").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert np.mean([r.score >= corpus_pipeline.MIN_LANGUAGE_SCORE for r in rows]) > 0.99


def test_page_text_follows_a_head_or_picture_without_end_tag():
    def texts(page):
        return [(b.text, b.path) for b in html_blocks.text_blocks(page)]

    assert texts("<head><meta charset=utf-8><title>t <b></title><style>s</style><p>one") == [("one", ("p",))]
    assert texts("<html><head><title>t</title><body><p>one") == [("one", ("html", "body", "p"))]
    assert texts("<head><title>t</head><body>one") == [("one", ("body",))]
    assert texts("<head><title>t</title></head>one<svg class='i'/> two<svg><text>no</text></svg>") == [("one two", ())]
