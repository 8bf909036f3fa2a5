"""Trailing price baselines from daily history.

The baseline of a region and item on day D is the mean of the daily average
prices dated D-7 to D (8 dates; days without trade are skipped), rounded
half-up to 3 decimals, with the summed traded volume beside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.pricing import exact_mean_3
from tradewind.settings import LOOKBACK_DAYS

KEY = ["region_id", "type_id"]


def history_in_range(history: DataFrame, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """History rows dated in [date_from, date_to]; the filter reaches the scan."""
    return history.filter(F.col("date").between(F.lit(date_from), F.lit(date_to)))


def _baseline_aggs():
    return [exact_mean_3("average").alias("avg_price"),
            F.sum("volume").alias("traded_volume"),
            F.count(F.lit(1)).alias("history_rows")]


def trailing_baseline(history: DataFrame, as_of: dt.date, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """One baseline row per region and item with history in the window."""
    window = history_in_range(history, as_of - dt.timedelta(days=lookback_days), as_of)
    return (window.groupBy(*KEY).agg(*_baseline_aggs())
            .select(*KEY, F.lit(as_of).alias("as_of"), "avg_price", "traded_volume", "history_rows"))


def rolling_baseline(history: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None,
                     lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The trailing baseline of every region and item for every evaluation day.

    Each history row belongs to the windows of the days ``date`` to
    ``date + lookback_days``; it is emitted once per such day and aggregated
    per (key, day). Unlike a range window over rows, this also yields days
    that have no history row of their own. Optional bounds restrict the days.
    """
    rows = history
    if first_day is not None:
        rows = rows.filter(F.col("date") >= F.lit(first_day - dt.timedelta(days=lookback_days)))
    if last_day is not None:
        rows = rows.filter(F.col("date") <= F.lit(last_day))
    spread = rows.withColumn("as_of", F.explode(F.sequence(F.col("date"), F.date_add(F.col("date"), lookback_days))))
    if first_day is not None:
        spread = spread.filter(F.col("as_of") >= F.lit(first_day))
    if last_day is not None:
        spread = spread.filter(F.col("as_of") <= F.lit(last_day))
    return (spread.groupBy(*KEY, "as_of").agg(*_baseline_aggs())
            .select(*KEY, "as_of", "avg_price", "traded_volume", "history_rows"))


def weighted_baseline(history: DataFrame, as_of: dt.date, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Unweighted baseline beside the volume-weighted mean price of the window."""
    window = history_in_range(history, as_of - dt.timedelta(days=lookback_days), as_of)
    priced = F.col("average").isNotNull()
    wsum = F.sum(F.when(priced, F.col("average") * F.col("volume")))
    vsum = F.sum(F.when(priced, F.col("volume")))
    return (window.groupBy(*KEY)
            .agg(exact_mean_3("average").alias("avg_price"), wsum.alias("_w"), vsum.alias("_v"))
            .select(*KEY, "avg_price", F.when(F.col("_v") != 0, F.col("_w") / F.col("_v")).alias("vwap")))


def baseline_coverage(history: DataFrame, keys: DataFrame, as_of: dt.date,
                      lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Days and rows of history behind each key's baseline and its last day seen."""
    start = F.lit(as_of - dt.timedelta(days=lookback_days))
    upto = history.filter(F.col("date") <= F.lit(as_of))
    in_win = F.col("date") >= start
    stats = (upto.groupBy(*KEY)
             .agg(F.count_distinct(F.when(in_win, F.col("date"))).alias("window_days"),
                  F.count(F.when(in_win, F.lit(1))).alias("window_rows"),
                  F.max("date").alias("last_date"),
                  F.max(in_win & F.col("average").isNotNull()).alias("has_baseline")))
    return (keys.select(*KEY).join(stats, KEY, "left")
            .select(*KEY,
                    F.coalesce("window_days", F.lit(0)).alias("window_days"),
                    F.coalesce("window_rows", F.lit(0)).alias("window_rows"),
                    "last_date",
                    F.coalesce("has_baseline", F.lit(False)).alias("has_baseline")))
