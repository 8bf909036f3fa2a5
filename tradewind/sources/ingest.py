"""Landing of whole region order books into a region-partitioned order table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.operators.orders import ORDER_COLUMNS
from tradewind.sinks.writers import append_partitioned, read_or_empty
from tradewind.sources.schemas import MARKET_ORDERS


def stored_regions(spark, table_path: str) -> DataFrame:
    """Regions already present in the order table (read from partition values)."""
    return read_or_empty(spark, table_path, MARKET_ORDERS).select("region_id").distinct()


def ingest_new_regions(incoming: DataFrame, table_path: str) -> DataFrame:
    """Append the books of regions the table does not hold yet.

    Rows of stored regions are neither appended nor replaced, so a second
    run with the same landing appends nothing. The new regions are decided
    once, before writing, as a list of ids (regions are a fixed, small set),
    so the returned rows are the same after the append as before it.
    """
    spark = incoming.sparkSession
    known = stored_regions(spark, table_path)
    landed = incoming.select("region_id").distinct()
    new_ids = [r.region_id for r in landed.join(F.broadcast(known), "region_id", "left_anti").collect()]
    new_rows = incoming.filter(F.col("region_id").isin(new_ids)).select(*ORDER_COLUMNS)
    if new_ids:
        append_partitioned(new_rows, table_path, ["region_id"])
    return new_rows
