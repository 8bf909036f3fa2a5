"""Daily price history: archive merge and roll-ups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.operators.baselines import history_in_range
from tradewind.operators.watchlist import rank_top_n

HISTORY_COLUMNS = ["region_id", "type_id", "date", "average", "highest", "lowest", "order_count",
                   "volume", "fetched_at"]


def latest_fetch(history: DataFrame) -> DataFrame:
    """One row per (region_id, type_id, date): the most recently fetched copy.

    Ties on ``fetched_at`` go to the larger volume, then the larger average
    (NULL last), then the larger highest; exact repeats collapse. The choice
    depends only on the rows, never on their order, so merging batches in
    any order, or the same batch twice, gives the same archive.
    """
    best = F.max(F.struct("fetched_at", "volume", "average", "highest", "lowest", "order_count"))
    return (history.groupBy("region_id", "type_id", "date").agg(best.alias("b"))
            .select("region_id", "type_id", "date", "b.average", "b.highest", "b.lowest",
                    "b.order_count", "b.volume", "b.fetched_at"))


def traded_value_by_region_day(archive: DataFrame) -> DataFrame:
    """Items traded, units and value traded per region and day."""
    priced = F.col("average").isNotNull()
    return (archive.groupBy("region_id", "date")
            .agg(F.count(F.lit(1)).alias("items_traded"),
                 F.sum("volume").alias("volume"),
                 F.sum(F.when(priced, F.col("average") * F.col("volume"))).alias("traded_value")))


def week_start(date_col: str = "date"):
    """The Monday on or before the date."""
    return F.date_sub(F.col(date_col), (F.dayofweek(date_col) + 5) % 7)


def weekly_rollup(archive: DataFrame) -> DataFrame:
    """Weekly volume, volume-weighted price, high and low per region and item."""
    priced = F.col("average").isNotNull()
    wsum = F.sum(F.when(priced, F.col("average") * F.col("volume")))
    vsum = F.sum(F.when(priced, F.col("volume")))
    return (archive.withColumn("week_start", week_start())
            .groupBy("region_id", "type_id", "week_start")
            .agg(F.count(F.lit(1)).alias("days"), F.sum("volume").alias("volume"),
                 wsum.alias("_w"), vsum.alias("_v"),
                 F.max("highest").alias("high"), F.min("lowest").alias("low"))
            .select("region_id", "type_id", "week_start", "days", "volume",
                    F.when(F.col("_v") != 0, F.col("_w") / F.col("_v")).alias("vwap"), "high", "low"))


def most_traded(archive: DataFrame, as_of: dt.date, lookback_days: int, top_n: int) -> DataFrame:
    """Each region's top items by units traded in the trailing window."""
    window = history_in_range(archive, as_of - dt.timedelta(days=lookback_days), as_of)
    totals = window.groupBy("region_id", "type_id").agg(F.sum("volume").alias("traded_volume"))
    return rank_top_n(totals, "traded_volume", top_n)
