"""Jobs over daily price history: the archive and market activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind import settings
from tradewind.operators import history as hi
from tradewind.plans.sizing import materialize
from tradewind.session import output_root, prepare
from tradewind.sinks.writers import read_current, rows_in_partitions_of, write_version
from tradewind.sources import schemas, tables

_LATEST = """(SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY region_id, type_id, date
           ORDER BY fetched_at DESC, volume DESC, average DESC NULLS LAST, highest DESC,
                    lowest DESC, order_count DESC) AS rn
  FROM price_history) WHERE rn = 1)"""

# One row per region, item and day: the most recently fetched copy.
HISTORY_ARCHIVE_SQL = f"""
SELECT region_id, type_id, date, average, highest, lowest, order_count, volume, fetched_at FROM {_LATEST}"""

TRADED_VALUE_BY_REGION_DAY_SQL = f"""
SELECT region_id, date, COUNT(*) AS items_traded, CAST(SUM(volume) AS BIGINT) AS volume,
       SUM(CASE WHEN average IS NOT NULL THEN average * volume END) AS traded_value
FROM {_LATEST} GROUP BY region_id, date"""

WEEKLY_HISTORY_ROLLUP_SQL = f"""
SELECT region_id, type_id, CAST(date_trunc('week', date) AS DATE) AS week_start, COUNT(*) AS days,
       CAST(SUM(volume) AS BIGINT) AS volume,
       CASE WHEN SUM(CASE WHEN average IS NOT NULL THEN volume END) <> 0 THEN
         SUM(CASE WHEN average IS NOT NULL THEN average * volume END)
         / SUM(CASE WHEN average IS NOT NULL THEN volume END) END AS vwap,
       MAX(highest) AS high, MIN(lowest) AS low
FROM {_LATEST} GROUP BY 1, 2, 3"""

MOST_TRADED_ITEMS_SQL = f"""
SELECT region_id, type_id, traded_volume, CAST(rank AS INTEGER) AS rank FROM (
  SELECT region_id, type_id, CAST(SUM(volume) AS BIGINT) AS traded_volume,
         ROW_NUMBER() OVER (PARTITION BY region_id ORDER BY SUM(volume) DESC, type_id) AS rank
  FROM {_LATEST} WHERE date BETWEEN DATE '2025-01-24' AND DATE '2025-01-31'
  GROUP BY region_id, type_id)
WHERE rank <= 50"""


# The archive is stored, and replaced, by region and calendar month.
ARCHIVE_PARTS = ["region_id", "month"]


def with_month(history: DataFrame) -> DataFrame:
    return history.select(*hi.HISTORY_COLUMNS, F.date_format("date", "yyyyMM").alias("month"))


def merge_into_archive(incoming: DataFrame, archive_path: str) -> DataFrame:
    """Merge landed history into the archive stored at ``archive_path``.

    Only months of regions that ``incoming`` has rows for are read and
    rewritten. Their current rows and the new rows are reduced with
    :func:`latest_fetch`, and the merged rows are written as a new version of
    each: the result is staged beside the stored files, and readers switch to it
    once it is committed. Returns the archive rows of the touched regions.
    """
    spark = incoming.sparkSession
    incoming = with_month(incoming)
    touched = materialize(incoming.select(*ARCHIVE_PARTS).distinct())
    stored = _stored_archive(spark, archive_path)
    for column in ARCHIVE_PARTS:
        stored = rows_in_partitions_of(stored, touched, column)
    affected = stored.join(touched, ARCHIVE_PARTS, "left_semi").select(*incoming.columns)
    write_version(with_month(hi.latest_fetch(affected.unionByName(incoming))), archive_path, ARCHIVE_PARTS)
    return rows_in_partitions_of(read_archive(spark, archive_path), touched, "region_id")


def _stored_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    schema = T.StructType([*schemas.PRICE_HISTORY.fields, T.StructField("month", T.StringType())])
    return read_current(spark, archive_path, schema, ARCHIVE_PARTS)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The current archive: one row per region, item and day."""
    return _stored_archive(spark, archive_path).select(*hi.HISTORY_COLUMNS)


def history_archive_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge landed price history into a region-partitioned archive.

    Keeps one row per region, item and day, the latest fetch. Returns the
    merged rows of the regions this run touched.
    """
    prepare(spark)
    out = out or output_root(spark, root, "history_archive")
    merged = merge_into_archive(tables.price_history(spark, root), f"{out}/archive")
    return merged.select(*hi.HISTORY_COLUMNS)


def archived_history(spark: SparkSession, root: str) -> DataFrame:
    """Landed history reduced to the latest fetch per region, item and day."""
    return hi.latest_fetch(tables.price_history(spark, root))


def traded_value_by_region_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily traded units and value per region."""
    return hi.traded_value_by_region_day(archived_history(spark, root))


def weekly_history_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Weekly volume, VWAP, high and low per region and item."""
    return hi.weekly_rollup(archived_history(spark, root))


def most_traded_items(spark: SparkSession, root: str, as_of=None,
                      top_n: int = settings.DEFAULT_TOP_N) -> DataFrame:
    """Each region's top items by units actually traded over the trailing window."""
    return hi.most_traded(archived_history(spark, root), settings.as_date(as_of),
                          settings.LOOKBACK_DAYS, top_n).select(
        "region_id", "type_id", "traded_volume", F.col("rank").cast("int").alias("rank"))
