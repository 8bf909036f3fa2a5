"""Jobs over the landed order books: watchlist, filters, clean-up and book views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind import settings
from tradewind.operators import hauls
from tradewind.operators import orders as ops
from tradewind.operators import watchlist as wl
from tradewind.operators.baselines import trailing_baseline
from tradewind.plans.sqlparts import ISSUED_AT_SQL, exact_mean_3_sql
from tradewind.session import output_root, prepare
from tradewind.sinks.writers import read_current, write_json_once, write_version
from tradewind.sources import tables

UNUSABLE_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("region_id", T.LongType()),
    T.StructField("type_id", T.LongType()), T.StructField("issued", T.StringType()),
    T.StructField("reason", T.StringType())])

LISTED_VOLUME_SQL = """
SELECT region_id, type_id, CAST(SUM(volume_total) AS BIGINT) AS total_volume,
       CAST(COUNT(*) AS BIGINT) AS order_rows
FROM market_orders
WHERE NOT is_buy_order
GROUP BY region_id, type_id
"""

# The watchlist: each region's 50 items with the most listed sell volume.
WATCHLIST_SQL = """
SELECT region_id, type_id, total_volume, CAST(rank AS INTEGER) AS rank FROM (
  SELECT region_id, type_id, CAST(SUM(volume_total) AS BIGINT) AS total_volume,
         ROW_NUMBER() OVER (PARTITION BY region_id ORDER BY SUM(volume_total) DESC, type_id) AS rank
  FROM market_orders WHERE NOT is_buy_order
  GROUP BY region_id, type_id)
WHERE rank <= 50
"""

SCOPED_ORDERS_SQL = """
SELECT * FROM market_orders
WHERE NOT is_buy_order AND region_id IN (41000001, 41000003) AND type_id IN (900001, 900002, 20000000)
"""

ORDERS_ON_DAY_SQL = f"""
SELECT order_id, region_id, type_id, is_buy_order, issued_at AS issued, price, volume_remain,
       volume_total, min_volume, duration, "range", location_id, system_id
FROM (SELECT *, {ISSUED_AT_SQL} AS issued_at FROM market_orders)
WHERE issued_at >= TIMESTAMP '2025-01-30 00:00:00' AND issued_at < TIMESTAMP '2025-01-31 00:00:00'
"""

UNUSABLE_ORDERS_SQL = f"""
SELECT order_id, region_id, type_id, issued,
       CASE WHEN {ISSUED_AT_SQL} IS NULL THEN 'bad_issued'
            WHEN price IS NULL THEN 'no_price'
            ELSE 'no_volume_remain' END AS reason
FROM market_orders
WHERE {ISSUED_AT_SQL} IS NULL OR price IS NULL OR volume_remain IS NULL
"""

BID_ASK_SPREAD_SQL = """
SELECT region_id, type_id, best_ask, best_bid, best_ask - best_bid AS spread,
       (best_ask - best_bid) / best_ask * 100 AS spread_pct
FROM (SELECT region_id, type_id,
             MIN(CASE WHEN NOT is_buy_order THEN price END) AS best_ask,
             MAX(CASE WHEN is_buy_order THEN price END) AS best_bid
      FROM market_orders WHERE volume_remain > 0 AND price IS NOT NULL
      GROUP BY region_id, type_id)
"""


def listed_volume(spark: SparkSession, root: str) -> DataFrame:
    """Listed sell volume and row count per region and item."""
    return wl.listed_volume(tables.market_orders(spark, root))


def watchlist(spark: SparkSession, root: str, top_n: int = settings.DEFAULT_TOP_N) -> DataFrame:
    """Each region's top items by listed sell volume (not written)."""
    return wl.watchlist(tables.market_orders(spark, root), top_n)


def watchlist_job(spark: SparkSession, root: str, top_n: int = settings.DEFAULT_TOP_N,
                  out: str | None = None) -> DataFrame:
    """Rank items by listed sell volume and write the top N per region.

    The watchlist is written as JSON lines to ``<out>/top_n=<N>``; an
    existing watchlist for the same N is kept as it is. Returns the rows.
    """
    prepare(spark)
    top_n = settings.check_top_n(top_n)
    result = wl.watchlist(tables.market_orders(spark, root), top_n)
    write_watchlist(result, out or output_root(spark, root, "watchlist"), top_n)
    return result


def write_watchlist(watched: DataFrame, out: str, top_n: int) -> bool:
    """Write a computed watchlist as JSON lines under ``<out>/top_n=<N>``, once.

    The watchlist holds at most top_n rows per region, so one file suffices.
    Returns True when this call wrote it.
    """
    return write_json_once(watched.select("region_id", "type_id", "total_volume", "rank"), f"{out}/top_n={top_n}")


def scoped_orders(spark: SparkSession, root: str, region_ids=(41000001, 41000003),
                  type_ids=(900001, 900002, 20000000)) -> DataFrame:
    """Sell orders of chosen regions and items, as a region and item query returns them."""
    return ops.scoped_orders(tables.market_orders(spark, root), region_ids, type_ids)


def orders_on_day(spark: SparkSession, root: str, day: dt.date | str = dt.date(2025, 1, 30)) -> DataFrame:
    """Orders (both sides, every copy) issued on one UTC day, ``issued`` parsed."""
    return ops.orders_on_day(tables.market_orders(spark, root), settings.as_date(day))


def validate_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split landed orders into a clean table and a quarantine of unusable rows.

    Clean rows (``issued`` as a timestamp) and rejected rows (raw ``issued``
    and a reason) are written partitioned by region; the rejected rows are
    returned.
    """
    prepare(spark)
    out = out or output_root(spark, root, "validated_orders")
    checked = ops.validate_orders(tables.market_orders(spark, root))
    clean = (checked.filter(F.col("reason").isNull())
             .withColumn("issued", F.col("issued_at")).drop("issued_at", "reason"))
    bad = checked.filter(F.col("reason").isNotNull()).select(
        "order_id", "region_id", "type_id", "issued", "reason")
    # Two passes rather than caching the book: the quarantine pass reads only
    # the six columns its test and output need.
    write_version(clean, f"{out}/clean", ["region_id"], replaces={})
    write_version(bad, f"{out}/quarantine", ["region_id"], replaces={})
    return read_current(spark, f"{out}/quarantine", UNUSABLE_ORDERS, ["region_id"])


def order_book_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One current row per order, from orders that landed several times."""
    return ops.dedup_orders(tables.market_orders(spark, root)).select(
        "order_id", "region_id", "type_id", "is_buy_order", "issued", "price",
        "volume_remain", "volume_total", "copies")


def bid_ask_spread(spark: SparkSession, root: str) -> DataFrame:
    """Best in-stock ask and bid per region and item, and the spread."""
    return ops.bid_ask_spread(tables.market_orders(spark, root))


def market_depth(spark: SparkSession, root: str, band_percent: float = 5.0) -> DataFrame:
    """Units on sale within ``band_percent`` of the best ask, over de-duplicated orders."""
    return ops.market_depth(ops.dedup_orders(tables.market_orders(spark, root)), band_percent)


def haul_profit_job(spark: SparkSession, root: str) -> DataFrame:
    """What can be bought in one region and sold at once in another, over the whole current book."""
    return hauls.haul_profit(ops.dedup_orders(tables.market_orders(spark, root)))


def price_outlier_orders(spark: SparkSession, root: str, as_of=None, low: float = 0.5,
                         high: float = 2.0) -> DataFrame:
    """In-stock sell orders priced far from their item's trailing baseline."""
    as_of = settings.as_date(as_of)
    base = trailing_baseline(tables.price_history(spark, root), as_of)
    return ops.price_outliers(tables.market_orders(spark, root), base, low, high)


ORDER_BOOK_DEDUP_SQL = """
SELECT order_id, region_id, type_id, is_buy_order, issued, price, volume_remain, volume_total, copies FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY order_id) AS copies,
         ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY volume_remain ASC NULLS LAST,
                            price ASC NULLS LAST, issued ASC NULLS LAST) AS rn
  FROM market_orders)
WHERE rn = 1"""

_CURRENT_ORDERS = """(SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY volume_remain ASC NULLS LAST,
                               price ASC NULLS LAST, issued ASC NULLS LAST) AS rn
  FROM market_orders) WHERE rn = 1)"""

MARKET_DEPTH_SQL = f"""
WITH live AS (SELECT * FROM {_CURRENT_ORDERS}
              WHERE NOT is_buy_order AND volume_remain > 0 AND price IS NOT NULL),
best AS (SELECT region_id, type_id, MIN(price) AS best_ask FROM live GROUP BY 1, 2)
SELECT l.region_id, l.type_id, b.best_ask, CAST(SUM(l.volume_remain) AS BIGINT) AS depth_units,
       COUNT(*) AS depth_orders
FROM live l JOIN best b USING (region_id, type_id)
WHERE l.price <= b.best_ask * (1 + 5.0 / 100)
GROUP BY l.region_id, l.type_id, b.best_ask"""

PRICE_OUTLIER_ORDERS_SQL = f"""
WITH b AS (SELECT region_id, type_id, {exact_mean_3_sql('average')} AS avg_price
           FROM price_history WHERE date BETWEEN DATE '2025-01-24' AND DATE '2025-01-31'
           GROUP BY region_id, type_id)
SELECT o.order_id, o.region_id, o.type_id, o.price, b.avg_price, o.price / b.avg_price AS ratio,
       CASE WHEN o.price / b.avg_price < 0.5 THEN 'low' ELSE 'high' END AS side
FROM market_orders o JOIN b USING (region_id, type_id)
WHERE NOT o.is_buy_order AND o.volume_remain > 0 AND o.price IS NOT NULL AND b.avg_price IS NOT NULL
  AND (o.price / b.avg_price < 0.5 OR o.price / b.avg_price > 2.0)"""

# Orders of the two regions are matched where their ranges of units overlap.
HAUL_PROFIT_SQL = f"""
WITH live AS (SELECT * FROM {_CURRENT_ORDERS} WHERE volume_remain > 0 AND price > 0 AND isfinite(price)),
a AS (SELECT type_id, region_id, price, volume_remain AS n, SUM(volume_remain) OVER (
        PARTITION BY type_id, region_id ORDER BY price, order_id) AS upto FROM live WHERE NOT is_buy_order),
b AS (SELECT type_id, region_id, price, volume_remain AS n, SUM(volume_remain) OVER (
        PARTITION BY type_id, region_id ORDER BY price DESC, order_id) AS upto FROM live WHERE is_buy_order),
m AS (SELECT a.type_id, a.region_id AS from_region, b.region_id AS to_region, a.price AS ask, b.price AS bid,
             least(a.upto, b.upto) - greatest(a.upto - a.n, b.upto - b.n) AS n
      FROM a JOIN b ON a.type_id = b.type_id AND a.region_id <> b.region_id AND a.price < b.price
                   AND a.upto - a.n < b.upto AND b.upto - b.n < a.upto)
SELECT type_id, from_region, to_region, CAST(SUM(n) AS BIGINT) AS units, SUM(ask * n) AS cost, SUM(bid * n) AS revenue,
       SUM(bid * n) - SUM(ask * n) AS profit
FROM m GROUP BY type_id, from_region, to_region"""
