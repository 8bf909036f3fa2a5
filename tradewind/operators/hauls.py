"""Hauls: what can be bought in one region and sold at once to buy orders in another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.plans.sizing import materialize


def price_levels(current_orders: DataFrame) -> DataFrame:
    """Units on sale and wanted at each price of every region and item, and how deep they lie in the book.

    A level covers the units from ``until - units`` to ``until``, counted from
    the cheapest sell order or from the best-paying buy order. Orders of one
    price are added up first, so the running sum sees prices and not orders.
    """
    priced = current_orders.filter("volume_remain > 0 AND price > 0 AND price < double('infinity')")
    levels = (priced.groupBy("type_id", "region_id", "is_buy_order", "price").agg(F.sum("volume_remain").alias("units")))
    best_first = F.when(F.col("is_buy_order"), -F.col("price")).otherwise(F.col("price"))
    book = Window.partitionBy("type_id", "region_id", "is_buy_order").orderBy(best_first)
    return levels.withColumn("until", F.sum("units").over(book.rowsBetween(Window.unboundedPreceding, 0)))


def haul_profit(current_orders: DataFrame) -> DataFrame:
    """Units, cost, revenue and profit for each item and ordered pair of regions that allow any.

    Input is one row per order. Supply is lined up from the cheapest unit and
    demand from the best paid one, and units trade as long as they cost less
    than they pay. Both sides are ranges of units, so only the ends of ranges are
    compared, never single units or all pairs of orders: sorted by where they end,
    each stretch between two ends has the price of the next end on either side.
    """
    levels = materialize(price_levels(current_orders))
    best = levels.groupBy("type_id", "region_id").agg(
        F.min(F.when(~F.col("is_buy_order"), F.col("price"))).alias("ask"),
        F.max(F.when(F.col("is_buy_order"), F.col("price"))).alias("bid"))
    sources = best.select("type_id", F.col("region_id").alias("from_region"), F.col("ask").alias("best_ask"))
    targets = best.select("type_id", F.col("region_id").alias("to_region"), F.col("bid").alias("best_bid"))
    # An item has at most one pair for every two regions.
    pairs = materialize(sources.join(targets, "type_id").filter("from_region <> to_region AND best_ask < best_bid"))

    asks = (levels.filter("NOT is_buy_order").withColumnRenamed("region_id", "from_region")
            .join(pairs, ["type_id", "from_region"]).filter("price < best_bid")
            .select("type_id", "from_region", "to_region", "until", F.col("price").alias("ask"), F.lit(None).cast("double").alias("bid")))
    bids = (levels.filter("is_buy_order").withColumnRenamed("region_id", "to_region")
            .join(pairs, ["type_id", "to_region"]).filter("price > best_ask")
            .select("type_id", "from_region", "to_region", "until", F.lit(None).cast("double").alias("ask"), F.col("price").alias("bid")))
    deepest_first = Window.partitionBy("type_id", "from_region", "to_region").orderBy(F.desc("until"))
    reached = deepest_first.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = asks.unionByName(bids).select(
        "type_id", "from_region", "to_region",
        (F.col("until") - F.lead("until", 1, 0).over(deepest_first)).alias("units"),
        F.last("ask", ignorenulls=True).over(reached).alias("ask"),
        F.last("bid", ignorenulls=True).over(reached).alias("bid"))
    cost, revenue = F.sum(F.col("ask") * F.col("units")), F.sum(F.col("bid") * F.col("units"))
    return (stretches.filter("units > 0 AND ask < bid").groupBy("type_id", "from_region", "to_region")
            .agg(F.sum("units").alias("units"), cost.alias("cost"), revenue.alias("revenue"))
            .withColumn("profit", F.col("revenue") - F.col("cost")))
