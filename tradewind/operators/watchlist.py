"""Listed volume per item and the per-region watchlist of items to track."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.operators.orders import sell_orders
from tradewind.settings import check_top_n


def listed_volume(orders: DataFrame) -> DataFrame:
    """Summed ``volume_total`` and row count of sell orders per region and item.

    Every landed row counts, sold-out and repeated ones included: this is the
    popularity measure the watchlist ranks by.
    """
    return (sell_orders(orders)
            .groupBy("region_id", "type_id")
            .agg(F.sum("volume_total").alias("total_volume"),
                 F.count(F.lit(1)).alias("order_rows")))


def rank_top_n(totals: DataFrame, value_col: str, top_n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the ``top_n`` rows per region by ``value_col``, ties to the lower item.

    A row_number filter is planned as a window group limit: every map task
    keeps only its own top rows per region before the shuffle, so a region
    holding most of the keys does not send them all to one task.
    """
    top_n = check_top_n(top_n)
    w = Window.partitionBy("region_id").orderBy(F.col(value_col).desc(), F.col("type_id").asc())
    return (totals.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= top_n))


def watchlist(orders: DataFrame, top_n: int) -> DataFrame:
    """(region_id, type_id, total_volume, rank) for each region's top items."""
    totals = listed_volume(orders).select("region_id", "type_id", "total_volume")
    return rank_top_n(totals, "total_volume", top_n)
