"""Current price quotes from in-stock sell orders.

The quote of a region and item on day D is its newest in-stock sell order
issued on D, or on D-1 when D has none; a lower price, then a lower order id
break ties. Because newer always wins, one pass over orders of both days gives
the fallback without a second query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.timefmt import issued_day_range, issued_instant
from tradewind.operators.orders import in_stock, sell_orders
from tradewind.settings import FALLBACK_DAYS

KEY = ["region_id", "type_id"]


def eligible_sells(orders: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """In-stock, priced sell orders with a valid issue time in [first_day, last_day].

    Adds ``issued_at`` (timestamp) and ``issued_day`` (its UTC date). The
    side, stock, price and text-range tests reach the Parquet scan.
    A well-formed issue time starts with its date, so within the text range
    every parsed value already lies in the days; only validity is left to test.
    """
    base = (in_stock(sell_orders(orders))
            .filter(F.col("price").isNotNull() & issued_day_range(first_day, last_day)))
    parsed = base.withColumn("issued_at", issued_instant("issued"))
    return (parsed.filter(F.col("issued_at").isNotNull())
            .withColumn("issued_day", F.to_date("issued_at")))


def newest_per_group(eligible: DataFrame, keys: list[str]) -> DataFrame:
    """Newest order per group: latest instant, then lower price, then lower id.

    A minimum over a struct whose first field is the negated instant; it is a
    partial aggregation, so each map task sends one candidate per group.
    Repeated copies of an order resolve to the one with the least stock left.
    """
    best = F.min(F.struct(
        (-F.unix_micros("issued_at")).alias("_newest"),
        F.col("price").alias("price"),
        F.col("order_id").alias("order_id"),
        F.col("volume_remain").alias("volume_remain"),
        F.col("issued_at").alias("issued"),
        F.col("issued_day").alias("issued_day")))
    return (eligible.groupBy(*keys).agg(best.alias("q"))
            .select(*keys, "q.order_id", "q.issued", "q.price", "q.volume_remain", "q.issued_day"))


def current_quote(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Quote of every region and item on ``as_of``, falling back to the day before."""
    first = as_of - dt.timedelta(days=FALLBACK_DAYS)
    q = newest_per_group(eligible_sells(orders, first, as_of), KEY)
    return q.select(*KEY, F.lit(as_of).alias("as_of"), "order_id", "issued", "price", "volume_remain",
                    (F.col("issued_day") == F.lit(as_of)).alias("from_today"))


def newest_order_of_day(orders: DataFrame, day: dt.date) -> DataFrame:
    """Newest in-stock sell order issued on one day, with no fallback."""
    q = newest_per_group(eligible_sells(orders, day, day), KEY)
    return q.select(*KEY, "order_id", "issued", "price", "volume_remain")


def lowest_quote(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Cheapest in-stock sell order of the latest day among as_of and the day before."""
    first = as_of - dt.timedelta(days=FALLBACK_DAYS)
    eligible = eligible_sells(orders, first, as_of)
    best = F.min(F.struct(
        (-F.unix_date("issued_day")).alias("_latest_day"),
        F.col("price").alias("price"),
        F.col("order_id").alias("order_id"),
        F.col("issued_at").alias("issued")))
    return (eligible.groupBy(*KEY).agg(best.alias("q"))
            .select(*KEY, F.lit(as_of).alias("as_of"), "q.order_id", "q.issued", "q.price"))


def daily_quotes(orders: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Quotes of every region and item for every day in [first_day, last_day].

    An order issued on day d can quote days d and d+1, so each eligible order
    is emitted for both and the newest per (key, day) wins. Output has
    ``as_of`` and the quote columns.
    """
    eligible = eligible_sells(orders, first_day - dt.timedelta(days=FALLBACK_DAYS), last_day)
    spread = (eligible
              .withColumn("as_of", F.explode(F.sequence(
                  F.col("issued_day"), F.date_add(F.col("issued_day"), FALLBACK_DAYS))))
              .filter(F.col("as_of").between(F.lit(first_day), F.lit(last_day))))
    q = newest_per_group(spread, KEY + ["as_of"])
    return q.withColumn("from_today", F.col("issued_day") == F.col("as_of"))


def book_summary(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Listed sell volume and the current quote of every key, from one scan.

    The watchlist ranks all sell rows and the quote picks among a subset of
    them, so both are computed by one aggregation over the sell orders: the
    volume sum and a minimum over a struct that is NULL for ineligible rows.
    The order book is read and shuffled once instead of twice. Output: key,
    ``total_volume`` and ``quote`` (a struct, NULL when the key has none).
    """
    first = as_of - dt.timedelta(days=FALLBACK_DAYS)
    at = issued_instant("issued")
    eligible = ((F.col("volume_remain") > 0) & F.col("price").isNotNull()
                & issued_day_range(first, as_of) & at.isNotNull())
    candidate = F.when(eligible, F.struct(
        (-F.unix_micros(at)).alias("_newest"), F.col("price").alias("price"),
        F.col("order_id").alias("order_id"), F.col("volume_remain").alias("volume_remain"),
        at.alias("issued"), F.to_date(at).alias("issued_day")))
    return (sell_orders(orders).groupBy(*KEY)
            .agg(F.sum("volume_total").alias("total_volume"), F.min(candidate).alias("quote")))
