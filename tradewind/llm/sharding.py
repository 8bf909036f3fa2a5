"""Balanced shards of a corpus by histogram sort.

Documents are ordered by a hash of their id and cut into shards of nearly
equal bytes. The cuts are found without moving any document: each pass counts
the exact bytes and rows below a set of candidate keys in one aggregation,
then narrows every cut to the candidate interval that holds it, until the
bytes below each cut are within tolerance. Only then are rows exchanged, once,
by shard and key interval, and numbered inside the shard. A shard is spread
over many intervals, so no task holds a whole shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradewind.llm.staging import read, staged

SHARDS = 24
# Largest distance of a cut from its exact place, as a share of a mean shard.
TOLERANCE = 0.001
KEY_BITS = 62
# Candidate keys between the bounds of each cut in one pass.
PROBES = 64
# Rows numbered together in one group of the final exchange, about.
ROWS_PER_INTERVAL = 100_000
OVERHEAD_BYTES = 8


@dataclass
class Cut:
    """A wanted cut: the key lies in [low, high), and ``below`` bytes lie below low."""

    target: float
    low: int
    high: int
    below: int
    done: bool = False


def _key(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - KEY_BITS)


def _width(low: int, high: int) -> int:
    return -(-(high - low) // PROBES)


def _count(keys: DataFrame, spans: list[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int]]:
    """Bytes and rows in each of PROBES equal steps of each span; at most spans x PROBES rows."""
    cases = [f"WHEN key >= {low}L AND key < {high}L THEN {i * PROBES}L + (key - {low}L) div {_width(low, high)}L"
             for i, (low, high) in enumerate(spans)]
    rows = (keys.groupBy(F.expr(f"CASE {' '.join(cases)} END").alias("step"))
            .agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect())
    return {divmod(r["step"], PROBES): (r["size"], r["n"]) for r in rows if r["step"] is not None}


def find_cuts(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys that cut ``keys`` (key, size) into shards of nearly equal summed size.

    A cut is exact to ``tolerance`` of a mean shard, or as near as whole rows
    (and rows of equal keys) allow.
    """
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    cuts = [Cut(total * i / shards, 0, 1 << KEY_BITS, 0) for i in range(1, shards)]
    slack = tolerance * total / shards
    while open_cuts := [c for c in cuts if not c.done]:
        spans = sorted({(c.low, c.high) for c in open_cuts})
        counted = _count(keys, spans)
        for c in open_cuts:
            span, width, end = spans.index((c.low, c.high)), _width(c.low, c.high), c.high
            for step in range(PROBES):
                size, rows = counted.get((span, step), (0, 0))
                if c.below + size > c.target or c.low + width >= end:
                    break
                c.low, c.below = c.low + width, c.below + size
            c.high = min(c.low + width, end)
            under, over = c.target - c.below, c.below + size - c.target
            if min(under, over) <= slack or rows <= 1 or c.high - c.low <= 1:
                c.low, c.done = c.low if under <= over else c.high, True
    return [c.low for c in cuts]


def shard_documents(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """All rows of ``docs`` with size, shard and slot (columns of those names are replaced).

    ``size`` is the text's UTF-8 bytes plus a fixed overhead; a null text has
    no bytes. ``shard`` runs from 0, ``slot`` has no gap within a shard. Rows
    without an id, and rows that share one, have one key and so one shard. An
    empty table gives an empty result.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("size", "shard", "slot")]).alias("row")
    sized = docs.select(row, _key(F.col("doc_id")).alias("key"),
                        (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(OVERHEAD_BYTES)).cast("long").alias("size"))
    keys = staged(sized.select("key", "size"), "keys")
    cuts = find_cuts(keys, shards, tolerance)
    marks = F.array(*[F.lit(c).cast("long") for c in cuts]) if cuts else F.array().cast("array<long>")
    shard = F.size(F.filter(marks, lambda c: c <= F.col("key")))
    bits = max(0, (keys.count() // ROWS_PER_INTERVAL).bit_length())
    interval = F.shiftright("key", KEY_BITS - bits)
    before = Window.partitionBy("shard").orderBy("interval").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keys.select(shard.alias("shard"), interval.alias("interval"))
               .groupBy("shard", "interval").count()
               .select("shard", "interval", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    inside = Window.partitionBy("shard", "interval").orderBy("key", "row.doc_id", "size")
    return (sized.withColumn("shard", shard).withColumn("interval", interval)
            .withColumn("place", F.row_number().over(inside) - 1)
            .join(offsets, ["shard", "interval"])
            .select("row.*", "size", "shard", (F.col("offset") + F.col("place")).cast("long").alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, by nearly equal bytes."""
    docs = read(spark, root, "documents")
    narrow = docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return (shard_documents(narrow)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
