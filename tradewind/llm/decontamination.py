"""Benchmark passages inside long documents, by MinHash containment search.

Similarity of whole documents can't show a short test item inside a long
text, so the search is one-sided: an item is found by the share of its word
shingles that a document contains. Items are partitioned by size, doubling
from class to class. Each class has a sketch size: an item keeps its shingles
of smallest hash, one more than an item of the class's largest size may lack at the
required containment. So a document that contains enough of an item must
contain a coordinate of its sketch, and the search misses nothing. Documents
probe the sketches with their own shingle hashes in one equi-join; the pairs
that meet are then held against the items' whole shingle sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.staging import ascii_lower, read, staged

WIDTH = 5
CONTAINMENT = 0.8

CONTAMINATED_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT 'd' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'i', item_id, text FROM benchmark
), words AS (
    SELECT kind, id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM texts
), shingles AS (
    SELECT DISTINCT kind, id, unnest([w[i:i + 4] for i in range(1, greatest(len(w) - 4, 1) + 1)]) AS s
    FROM words WHERE len(w) > 0
), items AS (
    SELECT min(id) AS item_id, set FROM (
        SELECT id, list(s ORDER BY s) AS set FROM shingles WHERE kind = 'i' GROUP BY id) GROUP BY set
), hits AS (
    SELECT d.id AS doc_id, i.item_id, len(i.set) AS n_shingles, count(*) AS n_shared
    FROM items i JOIN shingles s ON s.kind = 'i' AND s.id = i.item_id
    JOIN shingles d ON d.kind = 'd' AND d.s = s.s
    GROUP BY ALL
)
SELECT doc_id, item_id, n_shared, n_shingles FROM hits WHERE 10 * n_shared >= 8 * n_shingles
"""


def with_shingles(texts: DataFrame) -> DataFrame:
    """``texts`` with ``shingles`` in place of ``text``: hashes of all runs of WIDTH words.

    Words lie between ASCII white space and have A-Z lower-cased. A text with
    fewer words has its whole sequence as one shingle, one without words none.
    """
    ids = [c for c in texts.columns if c != "text"]
    words = F.filter(F.split(ascii_lower(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    runs = F.transform(F.sequence(F.lit(0), F.size("words") - WIDTH),
                       lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WIDTH)]))
    # Word hashes are a column of their own, computed once and not for each run.
    # Callers explode with explode_outer: the filter that the planner infers for
    # explode would put the whole expression back into each run.
    return (texts.select(*ids, F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
            .select(*ids, F.when(F.size("words") >= WIDTH, runs)
                    .when(F.size("words") > 0, F.array(F.xxhash64("words")))
                    .otherwise(F.array().cast("array<bigint>")).alias("shingles")))


def item_sets(items: DataFrame) -> DataFrame:
    """item_id, n_shingles and the set of distinct shingles of each different item.

    Items with equal sets are one item, under the smallest id. Items without
    an id or words are left out.
    """
    with_words = items.filter(F.col("item_id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return (with_shingles(with_words.select("item_id", "text"))
            .select("item_id", F.sort_array(F.array_distinct("shingles")).alias("shingles"))
            .groupBy("shingles").agg(F.min("item_id").alias("item_id"))
            .select("item_id", F.size("shingles").alias("n_shingles"), "shingles"))


def item_sketches(sets: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(shingle, item_id): the sketch coordinates of every item, sized by its size class."""
    largest = F.pow(F.lit(2.0), F.floor(F.log2(F.col("n_shingles"))) + 1) - 1
    coordinates = (F.floor(largest * F.lit(1 - containment) + F.lit(1e-9)) + 1).cast("int")
    by_hash = F.array_sort(F.transform("shingles", lambda s: F.struct(F.xxhash64(s).alias("order"), s.alias("shingle"))))
    return (sets.select("item_id", F.explode(F.slice(by_hash, F.lit(1), coordinates)).alias("least"))
            .select("item_id", "least.shingle"))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """doc_id, item_id, n_shared and n_shingles of every item that a document contains.

    A pair is returned when the document holds at least ``containment`` of the
    item's distinct shingles. Items with fewer than WIDTH words are found only
    where they are a document's whole text. Rows without an id or text match
    nothing, repeated rows count once, and other columns play no part.
    """
    # The tables of items are staged so that the planner knows their true size.
    sets = staged(item_sets(items), "item_sets")
    sketches = staged(item_sketches(sets, containment), "item_sketches")
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    probes = with_shingles(texts).select("doc_id", F.explode_outer("shingles").alias("shingle"))
    candidates = staged(probes.join(sketches, "shingle").select("doc_id", "item_id").distinct(), "candidates")
    suspects = texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    held = with_shingles(suspects).select("doc_id", F.explode_outer("shingles").alias("shingle"))
    whole = sets.select("item_id", "n_shingles", F.explode_outer("shingles").alias("shingle"))
    return (held.join(whole, "shingle")
            .groupBy("doc_id", "item_id", "n_shingles").agg(F.count_distinct("shingle").alias("n_shared"))
            .filter(F.col("n_shared") >= F.lit(containment) * F.col("n_shingles") - F.lit(1e-9))
            .join(candidates, ["doc_id", "item_id"], "left_semi")
            .select("doc_id", "item_id", "n_shared", "n_shingles"))


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The rows of ``docs`` that contain no item, unchanged. Rows without an id stay."""
    found = staged(contained_items(docs, items, containment).select("doc_id").distinct(), "contaminated")
    return docs.join(found, docs["doc_id"] == found["doc_id"], "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contained_items(read(spark, root, "documents"), read(spark, root, "benchmark"))
