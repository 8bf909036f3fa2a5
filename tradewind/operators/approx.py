"""Approximate aggregates for very large books and audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.operators.heavy_hitters import approx_top_items
from tradewind.operators.orders import in_stock, sell_orders

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Quantile levels are lowered by this much so that q * n, computed in floating
# point, does not round up past an exact integer rank (0.1 * 30 > 3.0).
_Q_NUDGE = 1e-9


def approx_distinct_subscribers(subscriptions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct subscribers per region, and exact row count.

    Each task keeps one small sketch per region; sketches merge in the
    shuffle, so memory does not grow with the number of subscribers.
    """
    return (subscriptions.groupBy("region_id")
            .agg(F.approx_count_distinct("subscriber_id", rsd).cast("double").alias("est_subscribers"),
                 F.count(F.lit(1)).alias("copies")))


def approx_price_quantiles(orders: DataFrame, levels=(0.1, 0.5, 0.9),
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate asking-price percentiles per region and item.

    Greenwald-Khanna summaries merge across tasks; a key with few orders
    keeps every value, so its percentiles are exact.
    """
    live = sell_orders(in_stock(orders)).filter(F.col("price").isNotNull())
    qs = F.array(*[F.lit(max(q - _Q_NUDGE, 0.0)) for q in levels])
    agg = (live.groupBy("region_id", "type_id")
           .agg(F.count(F.lit(1)).alias("orders"), F.percentile_approx("price", qs, accuracy).alias("p")))
    return agg.select("region_id", "type_id", "orders",
                      *[F.col("p")[i].alias(f"p{int(round(q * 100))}") for i, q in enumerate(levels)])


def approx_watchlist(orders: DataFrame, top_n: int, error: float = 0.01) -> DataFrame:
    """Each region's most-listed items from bounded-memory summaries.

    See :mod:`tradewind.operators.heavy_hitters`: per-region Misra-Gries
    summaries propose candidates, an exact pass over the candidates gives
    their totals, and regions whose candidates cannot be certified are
    aggregated exactly.
    """
    return approx_top_items(sell_orders(orders), top_n, error)
