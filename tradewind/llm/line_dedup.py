"""Lines that many documents repeat, dropped from all but the newest of them.

What is known of the lines lives in sorted runs of (line hash, documents,
largest document id), stacked in levels. Each new batch of documents is
merge-anti-joined with the runs, so that lines already known to be common add
nothing, and leaves its own counts as a run of the lowest level. When a level
holds ``FANOUT`` runs, they are merged into one run of the next, so a batch
never meets more than a few runs for each level.

A line's key is the line without ASCII white space at its ends, with A-Z
lower-cased. Keys meet as 128-bit digests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.staging import ascii_lower, read, staged

MIN_DOCS = 3
MIN_CHARS = 20
FANOUT = 3
BATCHES = 4
_SPACE = " \t\n\x0b\x0c\r"


def split_lines(text: Column) -> Column:
    """The lines between line feeds; one empty line for a null or empty text."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, place, line): the digest of every line whose key has ``min_chars`` code points or more."""
    key = ascii_lower(F.btrim("text", F.lit(_SPACE)))
    return (docs.filter("doc_id IS NOT NULL")
            .select("doc_id", F.posexplode(split_lines(F.col("text"))).alias("place", "text"))
            .select("doc_id", "place", key.alias("text")).filter(F.length("text") >= min_chars)
            .select("doc_id", "place", F.unhex(F.md5("text")).alias("line")))


class LineRuns:
    """Levelled sorted runs of (line, n_docs, last_doc) over batches of documents.

    A document belongs to one batch. Counts of a line stop growing once it is
    common, so they are exact only below ``min_docs``.
    """

    def __init__(self, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, fanout: int = FANOUT):
        self.min_docs, self.min_chars, self.fanout = min_docs, min_chars, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def merged(self, runs: list[DataFrame]) -> DataFrame:
        return (reduce(DataFrame.unionByName, runs)
                .groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")))

    def common(self) -> DataFrame:
        """(line, last_doc) of the lines found in ``min_docs`` documents or more."""
        return (self.merged([run for level in self.levels for run in level])
                .filter(F.col("n_docs") >= self.min_docs).select("line", "last_doc"))

    def add(self, docs: DataFrame) -> None:
        """Count one batch of documents (repeated rows once) and store it as a run."""
        own = (line_keys(docs, self.min_chars).select("line", "doc_id").distinct()
               .groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")))
        if any(self.levels):
            settled = self.common().select(F.col("line").alias("known"), F.col("last_doc").alias("known_last"))
            own = own.join(settled, (F.col("line") == F.col("known")) & (F.col("last_doc") <= F.col("known_last")),
                           "left_anti")
        self._store(own, 0)

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(staged(run.sortWithinPartitions("line"), f"lines-{level}"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._store(self.merged(full), level + 1)


def index_lines(docs: DataFrame, batches: int = BATCHES, runs: LineRuns | None = None) -> LineRuns:
    """Add ``docs`` to the runs in batches of document ids, newest first.

    Newest first, a line's largest document is known from its first batch, so
    the anti-join drops all later copies of common lines.
    """
    runs = runs or LineRuns()
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is None:
        runs.add(docs)
        return runs
    marks = [low + (high + 1 - low) * i // batches for i in range(batches + 1)]
    for start, end in sorted(set(zip(marks[:-1], marks[1:])), reverse=True):
        if start < end:
            runs.add(docs.filter((F.col("doc_id") >= start) & (F.col("doc_id") < end)))
    return runs


def drop_common_lines(docs: DataFrame, runs: LineRuns) -> DataFrame:
    """All rows of ``docs``, ``text`` without its common lines, with n_lines and n_dropped.

    A common line stays only in the document of largest id that holds it.
    ``n_lines`` counts the lines before dropping. Columns of these names are
    replaced. A null text becomes an empty one, and rows without an id keep
    all their lines. Rows of one id are taken as copies of one document.
    """
    dropped = (line_keys(docs, runs.min_chars).join(runs.common(), "line")
               .filter(F.col("doc_id") < F.col("last_doc"))
               .groupBy(F.col("doc_id").alias("drop_id")).agg(F.collect_set("place").alias("places")))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")])
    lines, places = F.col("lines"), F.col("places")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
    text = F.when(places.isNull(), F.coalesce("row.text", F.lit(""))).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n"))
    return (docs.select(row.alias("row"))
            .join(dropped, F.col("row.doc_id") == F.col("drop_id"), "left")
            .select("row", "places", split_lines(F.col("row.text")).alias("lines"))
            .select("row", text.alias("text"), F.size(lines).cast("long").alias("n_lines"),
                    F.coalesce(F.size(places), F.lit(0)).cast("long").alias("n_dropped"))
            .select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`")
                      for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped"))


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts of every document and a digest of the text that stays."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return (drop_common_lines(docs, index_lines(docs))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


KEPT_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, line, place,
           translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(l) AS line, generate_subscripts(l, 1) AS place
          FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents))
), common AS (
    SELECT key, max(doc_id) AS last_doc FROM lines WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), marked AS (
    SELECT doc_id, line, place, coalesce(doc_id < last_doc, false) AS gone FROM lines LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
