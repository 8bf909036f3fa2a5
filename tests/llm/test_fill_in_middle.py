"""Fill-in-the-middle samples against SQL and a plain loop over odd texts."""

import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tradewind.llm import fill_in_middle

# Invented texts: nulls, markers, other scripts, control characters, one very long word and a long text.
TEXTS = [None, "", "a", "two words", "has <M> in it", "<P", "<S>", "日本語 é\x00\r\n x", "\U0001F600" * 9, "q" * 300_000,
         "Ab1 " * 100_000, "ends in <", "<<S", " \t\n"]


def sample(doc_id, text):
    """(units, form, output) by slicing a list of matches."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    first = f"<S>{suffix}<P>{prefix}" if h[3] % 100 < 20 else f"<P>{prefix}<S>{suffix}"
    return len(units), "spm" if h[3] % 100 < 20 else "psm", len(prefix), len(middle), f"{first}<M>{middle}"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_match_their_statement(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same(fill_in_middle.document_samples(spark, root), root, fill_in_middle.FILL_IN_MIDDLE_SQL)


def test_odd_texts_are_cut_and_rebuilt(spark):
    rows = [(100 * k + i, t, "clash") for k in range(8) for i, t in enumerate(TEXTS)]
    rows += [rows[3], (None, "without an id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = fill_in_middle.fill_in_middle(docs).withColumn(
        "whole", fill_in_middle.original_text(F.col("output"), F.col("form"))).collect()
    want = [(i, *sample("" if i is None else i, t or ""), t or "") for i, t, _ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_empty_table_gives_no_samples(spark):
    assert fill_in_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
