"""Approximate reports: watchlist, price percentiles and audience size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind import settings
from tradewind.operators import approx as ap
from tradewind.sources import tables

# Percentiles at exact ranks ceil(q * n), the values the sketch must return
# for keys with at most 100 orders.
APPROX_PRICE_QUANTILES_SQL = """
WITH live AS (SELECT region_id, type_id, price,
                     ROW_NUMBER() OVER (PARTITION BY region_id, type_id ORDER BY price) AS r,
                     COUNT(*) OVER (PARTITION BY region_id, type_id) AS n
              FROM market_orders WHERE NOT is_buy_order AND volume_remain > 0 AND price IS NOT NULL)
SELECT region_id, type_id, any_value(n) AS orders,
       any_value(price) FILTER (WHERE r = (n + 9) // 10) AS p10,
       any_value(price) FILTER (WHERE r = (n + 1) // 2) AS p50,
       any_value(price) FILTER (WHERE r = (9 * n + 9) // 10) AS p90
FROM live GROUP BY region_id, type_id"""


def approx_watchlist(spark: SparkSession, root: str, top_n: int = settings.DEFAULT_TOP_N) -> DataFrame:
    """Each region's most-listed items, estimated."""
    return ap.approx_watchlist(tables.market_orders(spark, root), top_n).select(
        "region_id", "type_id", "est_volume", "est_rank")


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile asking prices per region and item."""
    return ap.approx_price_quantiles(tables.market_orders(spark, root))


def approx_distinct_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct subscribers and exact subscription rows per region."""
    return ap.approx_distinct_subscribers(tables.subscriptions(spark, root))
