"""Filters and per-order clean-up of landed market orders."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.timefmt import issued_day_range, issued_instant
from tradewind.plans.sizing import materialize

ORDER_COLUMNS = ["order_id", "region_id", "type_id", "is_buy_order", "issued", "price",
                 "volume_remain", "volume_total", "min_volume", "duration", "range",
                 "location_id", "system_id"]


def sell_orders(orders: DataFrame) -> DataFrame:
    """Keep sell orders; the market service is asked for sells only."""
    return orders.filter(F.col("is_buy_order") == F.lit(False))


def in_stock(orders: DataFrame) -> DataFrame:
    """Keep orders with units left to buy."""
    return orders.filter(F.col("volume_remain") > 0)


def scoped_orders(orders: DataFrame, region_ids: Iterable[int], type_ids: Iterable[int]) -> DataFrame:
    """Sell orders of the chosen regions and items, like a region and item query.

    Both lists become IN filters that reach the Parquet scan; an empty list
    selects nothing.
    """
    regions = [int(r) for r in region_ids]
    types = [int(t) for t in type_ids]
    if not regions or not types:
        return orders.limit(0)
    return sell_orders(orders).filter(F.col("region_id").isin(regions) & F.col("type_id").isin(types))


def orders_on_day(orders: DataFrame, day: dt.date) -> DataFrame:
    """Orders whose issue instant lies on one UTC day, with ``issued`` parsed.

    The text range on the raw value reaches the scan; a well-formed value in
    that range names an instant of the day, so only validity is left to test.
    """
    parsed = (orders.filter(issued_day_range(day, day))
              .withColumn("issued", issued_instant("issued")))
    return parsed.filter(F.col("issued").isNotNull())


def validate_orders(orders: DataFrame) -> DataFrame:
    """Tag each order with the first reason it is unusable, NULL when usable.

    Reasons in order: ``bad_issued`` (no well-formed issue time), ``no_price``,
    ``no_volume_remain``. The parsed time is kept as ``issued_at``.
    """
    at = issued_instant("issued")
    reason = (F.when(at.isNull(), F.lit("bad_issued"))
              .when(F.col("price").isNull(), F.lit("no_price"))
              .when(F.col("volume_remain").isNull(), F.lit("no_volume_remain")))
    return orders.withColumn("issued_at", at).withColumn("reason", reason)


def dedup_orders(orders: DataFrame) -> DataFrame:
    """One current row per ``order_id`` from orders that landed several times.

    Stock only falls, so the copy with the least ``volume_remain`` is the
    newest; ties go to a non-NULL and lower price, then a non-NULL and smaller
    issue text. This is one partial aggregation, so a much-repeated order is
    combined on the map side before the shuffle.
    """
    big = F.lit(9223372036854775807)
    pick = F.min(F.struct(
        F.coalesce(F.col("volume_remain"), big).alias("_vr"),
        F.col("price").isNull().alias("_np"),
        F.col("price").alias("_p"),
        F.col("issued").isNull().alias("_ni"),
        F.col("issued").alias("_i"),
        F.struct(*[c for c in ORDER_COLUMNS if c != "order_id"]).alias("row")))
    return (orders.groupBy("order_id")
            .agg(pick.alias("best"), F.count(F.lit(1)).alias("copies"))
            .select("order_id", "best.row.*", "copies"))


def bid_ask_spread(orders: DataFrame) -> DataFrame:
    """Best in-stock ask and bid per region and item and the spread between them."""
    live = in_stock(orders).filter(F.col("price").isNotNull())
    buy = F.col("is_buy_order")
    agg = (live.groupBy("region_id", "type_id")
           .agg(F.min(F.when(~buy, F.col("price"))).alias("best_ask"),
                F.max(F.when(buy, F.col("price"))).alias("best_bid")))
    spread = F.col("best_ask") - F.col("best_bid")
    return agg.select("region_id", "type_id", "best_ask", "best_bid",
                      spread.alias("spread"),
                      (F.try_divide(spread, F.col("best_ask")) * 100).alias("spread_pct"))


def market_depth(current_orders: DataFrame, band_percent: float = 5.0) -> DataFrame:
    """Units and orders on sale within ``band_percent`` of the best ask.

    Input is one row per order (see :func:`dedup_orders`). The best ask per
    key is a partial aggregate, stored before orders are joined back to it: the
    join then has a shuffle of its own, which adaptive execution can split when
    one item holds most orders.
    """
    live = sell_orders(in_stock(current_orders)).filter(F.col("price").isNotNull())
    best = materialize(live.groupBy("region_id", "type_id").agg(F.min("price").alias("best_ask")))
    near = (live.select("region_id", "type_id", "price", "volume_remain")
            .join(best, ["region_id", "type_id"])
            .filter(F.col("price") <= F.col("best_ask") * (1 + F.lit(band_percent) / 100)))
    return (near.groupBy("region_id", "type_id", "best_ask")
            .agg(F.sum("volume_remain").alias("depth_units"),
                 F.count(F.lit(1)).alias("depth_orders")))


def price_outliers(orders: DataFrame, baselines: DataFrame, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """In-stock sell orders priced below ``low`` or above ``high`` times the baseline."""
    live = sell_orders(in_stock(orders)).filter(F.col("price").isNotNull())
    base = materialize(baselines.filter(F.col("avg_price").isNotNull()).select("region_id", "type_id", "avg_price"))
    ratio = F.try_divide(F.col("price"), F.col("avg_price"))
    return (live.join(base, ["region_id", "type_id"])
            .withColumn("ratio", ratio)
            .filter((F.col("ratio") < low) | (F.col("ratio") > high))
            .select("order_id", "region_id", "type_id", "price", "avg_price", "ratio",
                    F.when(F.col("ratio") < low, F.lit("low")).otherwise(F.lit("high")).alias("side")))
