"""Spelling variants against a comparison of all pairs of words."""

import random

from pyspark.sql import functions as F

from tradewind.llm import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    rows = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if one_edit(word, w))
        often = bool(near) and -near[0][0] >= 10 * n
        rows[word] = (near[0][1] if often else None, n, len(near), -near[0][0] if often else None)

    def root(word):
        return root(rows[word][0]) if rows[word][0] else word

    return sorted((w, form or "", root(w), n, near, form_n or 0) for w, (form, n, near, form_n) in rows.items())


def found(df):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in df.collect())


def test_variants_equal_a_comparison_of_all_pairs(spark):
    # Invented words over few letters, so that anagrams and ties abound, with a chain of forms and very long words.
    rng = random.Random(3)
    counts = {"".join(rng.choices("abéz", k=rng.choice([7, 7, 8, 9]))): rng.choice([2, 3, 20, 30, 30]) for _ in range(900)}
    counts |= {"chained": 2000, "chaned": 900, "chainned": 200, "chaiinned": 20, "chaiinnned": 2,
               "x" * 5000: 2, "x" * 4999 + "y": 30, "x" * 5001: 2, "ÿ" * 7: 2, "\U0001F600" * 7: 2}
    words = spark.createDataFrame(list(counts.items()), "word string, n int")
    uses = words.select("word", F.lit("clash").alias("root"), F.explode(F.sequence(F.lit(1), "n")).alias("form"))
    odd = spark.createDataFrame([(None, "", 0), ("short", "", 0), ("usedonce", "", 0), ("", "", 0)], uses.schema)
    got = found(spelling_variants.spelling_variants(uses.unionByName(odd)))
    assert got == expected({w: n for w, n in counts.items() if len(w) >= 7})
    assert {r[0]: r[2] for r in got}["chaiinnned"] == "chained"


def test_large_blocks_are_cut_into_slices(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "SLICE_LETTERS", 40)
    rng = random.Random(4)
    counts = {"".join(rng.choices("wxyz", k=7)): rng.choice([2, 20]) for _ in range(150)}
    words = spark.createDataFrame(list(counts.items()), "word string, n int")
    uses = words.select("word", F.explode(F.sequence(F.lit(1), "n")).alias("use"))
    assert found(spelling_variants.spelling_variants(uses)) == expected(counts)


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "ABCDEFG abcdefgh, ÀBCDEFGÿ-sixsix"), (None, "letters×÷1letters")],
                                 "doc_id long, text string")
    assert sorted(r.word for r in spelling_variants.document_words(docs).collect()) == [
        "abcdefg", "abcdefgh", "letters", "letters×÷", "Àbcdefgÿ"]
    assert spelling_variants.spelling_variants(spelling_variants.document_words(docs.filter("false"))).count() == 0


def test_tables_of_words_are_not_broadcast(spark, monkeypatch):
    plans, staged = [], spelling_variants.staged

    def noted(df, name):
        plans.append((name, df._jdf.queryExecution().executedPlan().toString()))
        return staged(df, name)

    monkeypatch.setattr(spelling_variants, "staged", noted)
    uses = spark.createDataFrame([("letters",)] * 20 + [("leters",), ("lettters",)] * 2, "word string")
    words = uses.groupBy("word").agg(F.count("*").alias("n"))
    for df in (spelling_variants.near_words(words), spelling_variants.spelling_variants(uses)):
        plans.append(("result", df._jdf.queryExecution().executedPlan().toString()))
    # The sizes of blocks are the one small table.
    assert not [name for name, plan in plans if "Broadcast" in plan and name != "blocks"]
