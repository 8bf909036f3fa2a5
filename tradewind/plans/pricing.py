"""Jobs that price watched items: quotes, baselines and buy signals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind import settings
from tradewind.functions.pricing import (GOOD, NO_BASELINE, NO_PRICE, NOT_GOOD, exact_mean_3, target_price,
                                         verdict)
from tradewind.functions.timefmt import issued_instant
from tradewind.operators import baselines as bl
from tradewind.operators import forecasts as fc
from tradewind.operators import history as hi
from tradewind.operators import payoff
from tradewind.operators import quotes as qt
from tradewind.operators import signals as sg
from tradewind.operators import watchlist as wl
from tradewind.operators.orders import in_stock, sell_orders
from tradewind.plans.sizing import join_small, materialize
from tradewind.plans.sqlparts import ELIGIBLE_SELLS_SQL, exact_mean_3_sql
from tradewind.session import output_root, prepare
from tradewind.sinks.writers import read_current, write_version
from tradewind.sources import tables

KEY = ["region_id", "type_id"]

FORECASTS = T.StructType([
    T.StructField("region_id", T.LongType()), T.StructField("type_id", T.LongType()), T.StructField("date", T.DateType()),
    T.StructField("forecast_price", T.DoubleType()), T.StructField("as_of", T.DateType())])

# ---------------------------------------------------------------- SQL restatements

def _quote_sql(as_of: dt.date, days_back: int = 1) -> str:
    lo = (as_of - dt.timedelta(days=days_back)).isoformat()
    hi = (as_of + dt.timedelta(days=1)).isoformat()
    return f"""
SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY region_id, type_id
                               ORDER BY issued_at DESC, price, order_id, volume_remain) AS rn
  FROM ({ELIGIBLE_SELLS_SQL})
  WHERE issued_at >= TIMESTAMP '{lo} 00:00:00' AND issued_at < TIMESTAMP '{hi} 00:00:00')
WHERE rn = 1"""


def _baseline_sql(as_of: dt.date) -> str:
    lo = (as_of - dt.timedelta(days=settings.LOOKBACK_DAYS)).isoformat()
    return f"""
SELECT region_id, type_id, DATE '{as_of.isoformat()}' AS as_of, {exact_mean_3_sql('average')} AS avg_price,
       CAST(SUM(volume) AS BIGINT) AS traded_volume, CAST(COUNT(*) AS BIGINT) AS history_rows
FROM price_history WHERE date BETWEEN DATE '{lo}' AND DATE '{as_of.isoformat()}'
GROUP BY region_id, type_id"""


def _watchlist_sql(top_n: int) -> str:
    return f"""
SELECT region_id, type_id, total_volume, CAST(rank AS INTEGER) AS rank FROM (
  SELECT region_id, type_id, CAST(SUM(volume_total) AS BIGINT) AS total_volume,
         ROW_NUMBER() OVER (PARTITION BY region_id ORDER BY SUM(volume_total) DESC, type_id) AS rank
  FROM market_orders WHERE NOT is_buy_order GROUP BY region_id, type_id)
WHERE rank <= {top_n}"""


def _signal_sql(as_of: dt.date, top_n: int, pct: float) -> str:
    return f"""
SELECT w.region_id, w.type_id, DATE '{as_of.isoformat()}' AS as_of, w.rank, q.price, q.issued_at AS issued,
       b.avg_price, b.traded_volume, b.avg_price - b.avg_price * {pct!r} / 100.0 AS target_price,
       CASE WHEN q.price IS NULL THEN 'NO_PRICE' WHEN b.avg_price IS NULL THEN 'NO_BASELINE'
            WHEN q.price <= b.avg_price - b.avg_price * {pct!r} / 100.0 THEN 'GOOD' ELSE 'NOT_GOOD' END AS status
FROM ({_watchlist_sql(top_n)}) w
LEFT JOIN ({_quote_sql(as_of)}) q USING (region_id, type_id)
LEFT JOIN ({_baseline_sql(as_of)}) b USING (region_id, type_id)"""


_D = settings.DEFAULT_AS_OF

CURRENT_QUOTE_SQL = f"""
SELECT region_id, type_id, DATE '{_D}' AS as_of, order_id, issued_at AS issued, price, volume_remain,
       CAST(issued_at AS DATE) = DATE '{_D}' AS from_today
FROM ({_quote_sql(_D)})"""

NEWEST_ORDER_OF_DAY_SQL = f"""
SELECT region_id, type_id, order_id, issued_at AS issued, price, volume_remain
FROM ({_quote_sql(dt.date(2025, 1, 30), days_back=0)})"""

LOWEST_QUOTE_SQL = f"""
SELECT region_id, type_id, DATE '{_D}' AS as_of, order_id, issued_at AS issued, price FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY region_id, type_id
                               ORDER BY CAST(issued_at AS DATE) DESC, price, order_id) AS rn
  FROM ({ELIGIBLE_SELLS_SQL})
  WHERE issued_at >= TIMESTAMP '{_D - dt.timedelta(days=1)} 00:00:00'
    AND issued_at < TIMESTAMP '{_D + dt.timedelta(days=1)} 00:00:00')
WHERE rn = 1"""

TRAILING_BASELINE_SQL = _baseline_sql(_D)

HISTORY_IN_RANGE_SQL = """
SELECT * FROM price_history WHERE date BETWEEN DATE '2025-01-24' AND DATE '2025-01-31'
"""

ROLLING_BASELINE_SQL = f"""
SELECT region_id, type_id, as_of, {exact_mean_3_sql('average')} AS avg_price,
       CAST(SUM(volume) AS BIGINT) AS traded_volume, CAST(COUNT(*) AS BIGINT) AS history_rows
FROM (SELECT h.*, CAST(h.date + INTERVAL (k) DAY AS DATE) AS as_of
      FROM price_history h, range(0, {settings.LOOKBACK_DAYS + 1}) t(k))
GROUP BY region_id, type_id, as_of"""

WEIGHTED_BASELINE_SQL = f"""
SELECT region_id, type_id, {exact_mean_3_sql('average')} AS avg_price,
       CASE WHEN SUM(CASE WHEN average IS NOT NULL THEN volume END) <> 0 THEN
         SUM(CASE WHEN average IS NOT NULL THEN average * volume END)
         / SUM(CASE WHEN average IS NOT NULL THEN volume END) END AS vwap
FROM price_history WHERE date BETWEEN DATE '2025-01-24' AND DATE '2025-01-31'
GROUP BY region_id, type_id"""

SIGNALS_SQL = f"""
SELECT region_id, type_id, as_of, CAST(rank AS INTEGER) AS rank, price, issued, avg_price, traded_volume,
       target_price, status = 'GOOD' AS is_good, status
FROM ({_signal_sql(_D, settings.DEFAULT_TOP_N, settings.DEFAULT_DISCOUNT_PERCENT)})"""

QUOTE_OR_INFINITY_SQL = f"""
SELECT w.region_id, w.type_id, COALESCE(q.price, CAST('Infinity' AS DOUBLE)) AS price,
       q.price IS NOT NULL AS has_quote
FROM ({_watchlist_sql(settings.DEFAULT_TOP_N)}) w LEFT JOIN ({_quote_sql(_D)}) q USING (region_id, type_id)"""

UNPRICED_WATCHED_ORDERS_SQL = f"""
SELECT o.order_id, o.region_id, o.type_id, o.is_buy_order, o.issued, o.price, o.volume_remain,
       o.volume_total, 'no_quote' AS reason, DATE '{_D}' AS as_of
FROM market_orders o
JOIN ({_watchlist_sql(settings.DEFAULT_TOP_N)}) w USING (region_id, type_id)
WHERE NOT EXISTS (SELECT 1 FROM ({_quote_sql(_D)}) q
                  WHERE q.region_id = o.region_id AND q.type_id = o.type_id)"""

WATCHED_QUOTES_SQL = f"""
SELECT q.region_id, q.type_id, DATE '{_D}' AS as_of, q.order_id, q.issued_at AS issued, q.price, q.volume_remain
FROM ({_quote_sql(_D)}) q JOIN ({_watchlist_sql(settings.DEFAULT_TOP_N)}) w USING (region_id, type_id)"""

SIGNAL_SUMMARY_SQL = f"""
SELECT region_id, COUNT(*) AS watched,
       COUNT(*) FILTER (WHERE CAST(issued AS DATE) = DATE '{_D}') AS priced_today,
       COUNT(*) FILTER (WHERE CAST(issued AS DATE) = DATE '{_D - dt.timedelta(days=1)}') AS priced_yesterday,
       COUNT(*) FILTER (WHERE status = 'NO_PRICE') AS no_price,
       COUNT(*) FILTER (WHERE status = 'NO_BASELINE') AS no_baseline,
       COUNT(*) FILTER (WHERE status = 'GOOD') AS good,
       COUNT(*) FILTER (WHERE status = 'NOT_GOOD') AS not_good
FROM ({_signal_sql(_D, settings.DEFAULT_TOP_N, settings.DEFAULT_DISCOUNT_PERCENT)})
GROUP BY region_id"""

DISCOUNT_SWEEP_SQL = f"""
SELECT s.region_id, CAST(p.pct AS INTEGER) AS discount_percent,
       COUNT(*) FILTER (WHERE s.price IS NOT NULL AND s.avg_price IS NOT NULL
                        AND s.price <= s.avg_price - s.avg_price * CAST(p.pct AS DOUBLE) / 100.0) AS good_items,
       COUNT(*) FILTER (WHERE s.price IS NOT NULL AND s.avg_price IS NOT NULL) AS priced_items
FROM ({_signal_sql(_D, settings.DEFAULT_TOP_N, settings.DEFAULT_DISCOUNT_PERCENT)}) s,
     (VALUES (0), (1), (2), (3), (5), (10), (20), (30)) p(pct)
GROUP BY s.region_id, p.pct"""

CROSS_REGION_PRICE_GAP_SQL = f"""
SELECT type_id, COUNT(*) AS regions,
       arg_min(region_id, (price, region_id)) AS cheapest_region, MIN(price) AS cheapest_price,
       arg_min(region_id, (-price, region_id)) AS dearest_region, MAX(price) AS dearest_price,
       (MAX(price) - MIN(price)) / MIN(price) * 100 AS gap_pct
FROM ({_quote_sql(_D)})
GROUP BY type_id HAVING COUNT(*) >= 2"""


# ---------------------------------------------------------------- jobs

def current_quote(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Quote of every region and item: newest in-stock sell of as_of or the day before."""
    return qt.current_quote(tables.market_orders(spark, root), settings.as_date(as_of))


def lowest_quote(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Cheapest in-stock sell order of the latest day among as_of and the day before."""
    return qt.lowest_quote(tables.market_orders(spark, root), settings.as_date(as_of))


def newest_order_of_day(spark: SparkSession, root: str, day=dt.date(2025, 1, 30)) -> DataFrame:
    """Newest in-stock sell order issued on one day, no fallback."""
    return qt.newest_order_of_day(tables.market_orders(spark, root), settings.as_date(day))


def history_in_range(spark: SparkSession, root: str, date_from=dt.date(2025, 1, 24),
                     date_to=dt.date(2025, 1, 31)) -> DataFrame:
    """History rows dated in an inclusive range."""
    return bl.history_in_range(tables.price_history(spark, root), settings.as_date(date_from),
                               settings.as_date(date_to))


def trailing_baseline(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Trailing 8-day baseline of every region and item with history in the window."""
    return bl.trailing_baseline(tables.price_history(spark, root), settings.as_date(as_of))


def rolling_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Trailing baseline of every region and item for every evaluation day."""
    return bl.rolling_baseline(tables.price_history(spark, root))


def weighted_baseline(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Unweighted baseline beside the volume-weighted price of the same window."""
    return bl.weighted_baseline(tables.price_history(spark, root), settings.as_date(as_of))


def baseline_trend(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Trailing baseline on as_of against the one 8 days earlier, as a percent change."""
    as_of = settings.as_date(as_of)
    span = settings.LOOKBACK_DAYS + 1
    history = tables.price_history(spark, root)
    cur = bl.trailing_baseline(history, as_of).select(*KEY, F.col("avg_price").alias("current_avg"))
    prev = (bl.trailing_baseline(history, as_of - dt.timedelta(days=span))
            .select(*KEY, F.col("avg_price").alias("previous_avg")))
    both = cur.join(prev, KEY).filter(F.col("current_avg").isNotNull() & F.col("previous_avg").isNotNull())
    change = F.try_divide(F.col("current_avg") - F.col("previous_avg"), F.col("previous_avg")) * 100
    return both.select(*KEY, "current_avg", "previous_avg", change.alias("change_pct"))


def signals(orders: DataFrame, history: DataFrame, as_of: dt.date, top_n: int,
            discount_percent: float) -> DataFrame:
    """Signal rows of every watched key from orders and history frames.

    Watchlist and quotes come from one aggregation over the order book
    (:func:`tradewind.operators.quotes.book_summary`).
    """
    watched = wl.rank_top_n(qt.book_summary(orders, as_of), "total_volume", top_n)
    quoted = watched.select(*KEY, "rank", "quote.price", "quote.issued")
    return sg.judge_quoted(quoted, bl.trailing_baseline(history, as_of), as_of, discount_percent)


def signal_job(spark: SparkSession, root: str, as_of=None, top_n: int = settings.DEFAULT_TOP_N,
               discount_percent: float = settings.DEFAULT_DISCOUNT_PERCENT) -> DataFrame:
    """Verdict of every watched item of every region on ``as_of``.

    GOOD when the quote is at or below the baseline less ``discount_percent``;
    NO_PRICE and NO_BASELINE report what is missing.
    """
    prepare(spark)
    return signals(tables.market_orders(spark, root), tables.price_history(spark, root),
                   settings.as_date(as_of), top_n, discount_percent)


def named_signals(spark: SparkSession, root: str, as_of=None, top_n: int = settings.DEFAULT_TOP_N,
                  discount_percent: float = settings.DEFAULT_DISCOUNT_PERCENT) -> DataFrame:
    """Signals with the item's display name and description and the discount used."""
    sig = signal_job(spark, root, as_of, top_n, discount_percent)
    return sg.name_signals(sig, tables.item_types(spark, root), discount_percent)


def item_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per item with a display name."""
    return sg.item_catalog(tables.item_types(spark, root))


def quote_or_infinity(spark: SparkSession, root: str, as_of=None,
                      top_n: int = settings.DEFAULT_TOP_N) -> DataFrame:
    """Every watched key's quote, positive infinity where there is none."""
    prepare(spark)
    orders = tables.market_orders(spark, root)
    q = qt.current_quote(orders, settings.as_date(as_of)).select(*KEY, "price")
    return (wl.watchlist(orders, top_n).select(*KEY).join(q, KEY, "left")
            .select(*KEY, F.coalesce("price", F.lit(float("inf"))).alias("price"),
                    F.col("price").isNotNull().alias("has_quote")))


def watched_with_quotes(orders: DataFrame, as_of: dt.date, top_n: int) -> DataFrame:
    """Watchlist rows carrying their quote struct (NULL when unquoted), from one scan.

    Checkpointed: a few rows per region, reused by every later step.
    """
    return materialize(wl.rank_top_n(qt.book_summary(orders, as_of), "total_volume", top_n))


def split_watched(watched: DataFrame, as_of: dt.date):
    """(quotes of watched keys, watched keys without a quote) from :func:`watched_with_quotes`."""
    priced = (watched.filter(F.col("quote").isNotNull())
              .select(*KEY, F.lit(as_of).alias("as_of"), "quote.order_id", "quote.issued", "quote.price",
                      "quote.volume_remain"))
    unpriced_keys = watched.filter(F.col("quote").isNull()).select(*KEY)
    return priced, unpriced_keys


def write_quarantine(orders: DataFrame, unpriced_keys: DataFrame, as_of: dt.date, out: str) -> None:
    """Replace the day's quarantine with every landed row of the unpriced keys."""
    write_version(unpriced_orders(orders, unpriced_keys, as_of), f"{out}/quarantine", ["as_of", "region_id"],
                  replaces={"as_of": as_of})


def unpriced_orders(orders: DataFrame, unpriced_keys: DataFrame, as_of: dt.date) -> DataFrame:
    """Every landed row of the given keys, with reason 'no_quote' and as_of.

    The key set is at most top_n per region; it is broadcast after a size
    check so the order book is filtered where it lies.
    """
    return (join_small(orders, unpriced_keys, KEY, "left_semi")
            .withColumn("reason", F.lit("no_quote")).withColumn("as_of", F.lit(as_of)))


def unpriced_watched_orders(spark: SparkSession, root: str, as_of=None,
                            top_n: int = settings.DEFAULT_TOP_N) -> DataFrame:
    """All landed orders of watched items left without a quote."""
    prepare(spark)
    as_of = settings.as_date(as_of)
    orders = tables.market_orders(spark, root)
    _, unpriced = split_watched(watched_with_quotes(orders, as_of, top_n), as_of)
    return unpriced_orders(orders, unpriced, as_of).select(
        "order_id", "region_id", "type_id", "is_buy_order", "issued", "price", "volume_remain",
        "volume_total", "reason", "as_of")


def quote_quarantine_job(spark: SparkSession, root: str, as_of=None, top_n: int = settings.DEFAULT_TOP_N,
                         out: str | None = None) -> DataFrame:
    """Quote watched items and quarantine every order of those left unpriced.

    The quarantine (all columns, ``reason`` and ``as_of``) is written
    partitioned by region and as_of, replacing that day's earlier output.
    Returns the quotes of watched keys.
    """
    prepare(spark)
    as_of = settings.as_date(as_of)
    orders = tables.market_orders(spark, root)
    priced, unpriced = split_watched(watched_with_quotes(orders, as_of, top_n), as_of)
    write_quarantine(orders, unpriced, as_of, out or output_root(spark, root, "quote_quarantine"))
    return priced.select(*KEY, "as_of", "order_id", "issued", "price", "volume_remain")


def signal_summary(spark: SparkSession, root: str, as_of=None, top_n: int = settings.DEFAULT_TOP_N,
                   discount_percent: float = settings.DEFAULT_DISCOUNT_PERCENT) -> DataFrame:
    """One line per region: watched items, quote sources, missing data and verdicts."""
    as_of = settings.as_date(as_of)
    sig = signal_job(spark, root, as_of, top_n, discount_percent)
    day = F.to_date("issued")

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    return (sig.groupBy("region_id")
            .agg(F.count(F.lit(1)).alias("watched"),
                 count_if(day == F.lit(as_of)).alias("priced_today"),
                 count_if(day == F.lit(as_of - dt.timedelta(days=1))).alias("priced_yesterday"),
                 count_if(F.col("status") == NO_PRICE).alias("no_price"),
                 count_if(F.col("status") == NO_BASELINE).alias("no_baseline"),
                 count_if(F.col("status") == GOOD).alias("good"),
                 count_if(F.col("status") == NOT_GOOD).alias("not_good")))


DISCOUNT_LEVELS = (0, 1, 2, 3, 5, 10, 20, 30)


def discount_sweep(spark: SparkSession, root: str, as_of=None, top_n: int = settings.DEFAULT_TOP_N,
                   levels=DISCOUNT_LEVELS) -> DataFrame:
    """GOOD counts per region at each discount level, from one set of signals.

    Quotes and baselines do not depend on the discount, so they are
    computed once; each signal row is paired with the fixed list of levels.
    """
    sig = signal_job(spark, root, as_of, top_n, 0.0)
    lv = F.explode(F.array(*[F.lit(int(p)) for p in levels])).alias("discount_percent")
    rows = sig.select("region_id", "price", "avg_price", lv)
    target = target_price("avg_price", F.col("discount_percent").cast("double"))
    status = verdict("price", "avg_price", target)
    return (rows.groupBy("region_id", "discount_percent")
            .agg(F.count(F.when(status == GOOD, F.lit(1))).alias("good_items"),
                 F.count(F.when(status.isin(GOOD, NOT_GOOD), F.lit(1))).alias("priced_items")))


def quote_mode_compare(spark: SparkSession, root: str, as_of=None, top_n: int = settings.DEFAULT_TOP_N,
                       discount_percent: float = settings.DEFAULT_DISCOUNT_PERCENT) -> DataFrame:
    """Newest-order quote against cheapest-order quote for every watched, quoted key."""
    prepare(spark)
    as_of = settings.as_date(as_of)
    orders = tables.market_orders(spark, root)
    watched = wl.watchlist(orders, top_n).select(*KEY)
    newest = qt.current_quote(orders, as_of).select(*KEY, F.col("price").alias("newest_price"))
    lowest = qt.lowest_quote(orders, as_of).select(*KEY, F.col("price").alias("lowest_price"))
    base = bl.trailing_baseline(tables.price_history(spark, root), as_of).select(*KEY, "avg_price")
    joined = watched.join(newest, KEY).join(lowest, KEY).join(base, KEY, "left")
    target = target_price("avg_price", discount_percent)
    return joined.select(*KEY, "newest_price", "lowest_price",
                         (F.col("newest_price") - F.col("lowest_price")).alias("gap"), "avg_price",
                         verdict("newest_price", "avg_price", target).alias("newest_status"),
                         verdict("lowest_price", "avg_price", target).alias("lowest_status"))


def cross_region_price_gap(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Items quoted in several regions with the cheapest and dearest region."""
    q = current_quote(spark, root, as_of)
    cheap = F.min(F.struct("price", "region_id"))
    dear = F.min(F.struct((-F.col("price")).alias("neg"), "region_id"))
    agg = (q.groupBy("type_id")
           .agg(F.count(F.lit(1)).alias("regions"), cheap.alias("c"), dear.alias("d"))
           .filter(F.col("regions") >= 2))
    return agg.select("type_id", "regions",
                      F.col("c.region_id").alias("cheapest_region"), F.col("c.price").alias("cheapest_price"),
                      F.col("d.region_id").alias("dearest_region"), (-F.col("d.neg")).alias("dearest_price"),
                      (F.try_divide(-F.col("d.neg") - F.col("c.price"), F.col("c.price")) * 100).alias("gap_pct"))


def baseline_coverage(spark: SparkSession, root: str, as_of=None,
                      top_n: int = settings.DEFAULT_TOP_N) -> DataFrame:
    """History days and rows behind each watched key's baseline."""
    as_of = settings.as_date(as_of)
    watched = wl.watchlist(tables.market_orders(spark, root), top_n)
    return bl.baseline_coverage(tables.price_history(spark, root), watched, as_of)


def signal_backtest(spark: SparkSession, root: str, first_day=dt.date(2025, 1, 1),
                    last_day=dt.date(2025, 1, 31), top_n: int = settings.DEFAULT_TOP_N,
                    discount_percent: float = settings.DEFAULT_DISCOUNT_PERCENT) -> DataFrame:
    """Replay the signal of every watched key on every day of a range.

    Quotes for all days come from one pass over the orders (each order can
    quote its own day and the next), baselines from one pass over the
    history (each row lies in 8 windows); neither input is re-read per day.
    """
    prepare(spark)
    first_day, last_day = settings.as_date(first_day), settings.as_date(last_day)
    orders = tables.market_orders(spark, root)
    watched = wl.watchlist(orders, top_n)
    quotes = qt.daily_quotes(orders, first_day, last_day)
    bases = bl.rolling_baseline(tables.price_history(spark, root), first_day, last_day)
    return sg.judge_daily(watched, quotes, bases, first_day, last_day, discount_percent)


BASELINE_COVERAGE_SQL = f"""
SELECT w.region_id, w.type_id,
       COUNT(DISTINCT h.date) FILTER (WHERE h.date >= DATE '2025-01-24') AS window_days,
       COUNT(h.date) FILTER (WHERE h.date >= DATE '2025-01-24') AS window_rows,
       MAX(h.date) AS last_date,
       COALESCE(BOOL_OR(h.date >= DATE '2025-01-24' AND h.average IS NOT NULL), FALSE) AS has_baseline
FROM ({_watchlist_sql(settings.DEFAULT_TOP_N)}) w
LEFT JOIN price_history h ON h.region_id = w.region_id AND h.type_id = w.type_id AND h.date <= DATE '{_D}'
GROUP BY w.region_id, w.type_id"""

BASELINE_TREND_SQL = f"""
SELECT c.region_id, c.type_id, c.avg_price AS current_avg, p.avg_price AS previous_avg,
       (c.avg_price - p.avg_price) / p.avg_price * 100 AS change_pct
FROM ({_baseline_sql(_D)}) c JOIN ({_baseline_sql(_D - dt.timedelta(days=8))}) p USING (region_id, type_id)
WHERE c.avg_price IS NOT NULL AND p.avg_price IS NOT NULL"""

QUOTE_MODE_COMPARE_SQL = f"""
WITH b AS ({_baseline_sql(_D)}),
n AS ({_quote_sql(_D)}),
l AS ({LOWEST_QUOTE_SQL})
SELECT w.region_id, w.type_id, n.price AS newest_price, l.price AS lowest_price, n.price - l.price AS gap,
       b.avg_price,
       CASE WHEN b.avg_price IS NULL THEN 'NO_BASELINE'
            WHEN n.price <= b.avg_price - b.avg_price * 3.0 / 100.0 THEN 'GOOD' ELSE 'NOT_GOOD' END AS newest_status,
       CASE WHEN b.avg_price IS NULL THEN 'NO_BASELINE'
            WHEN l.price <= b.avg_price - b.avg_price * 3.0 / 100.0 THEN 'GOOD' ELSE 'NOT_GOOD' END AS lowest_status
FROM ({_watchlist_sql(settings.DEFAULT_TOP_N)}) w JOIN n USING (region_id, type_id)
JOIN l USING (region_id, type_id) LEFT JOIN b USING (region_id, type_id)"""

NAMED_SIGNALS_SQL = f"""
SELECT s.region_id, s.type_id, COALESCE(NULLIF(trim(i.name), ''), 'Unknown type') AS item_name,
       i.description, 3.0 AS discount_percent, s.price, s.avg_price, s.target_price, s.status
FROM ({_signal_sql(_D, settings.DEFAULT_TOP_N, settings.DEFAULT_DISCOUNT_PERCENT)}) s
LEFT JOIN item_types i ON i.type_id = s.type_id"""

ITEM_CATALOG_SQL = """
SELECT type_id, COALESCE(NULLIF(trim(name), ''), 'Unknown type') AS name, description, published
FROM item_types"""

SIGNAL_BACKTEST_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2025-01-01', DATE '2025-02-01', INTERVAL 1 DAY) t(d)),
w AS ({_watchlist_sql(settings.DEFAULT_TOP_N)}),
e AS ({ELIGIBLE_SELLS_SQL}),
q AS (SELECT * FROM (
        SELECT w.region_id, w.type_id, days.as_of, e.price,
               ROW_NUMBER() OVER (PARTITION BY w.region_id, w.type_id, days.as_of
                                  ORDER BY e.issued_at DESC, e.price, e.order_id) AS rn
        FROM w CROSS JOIN days
        JOIN e ON e.region_id = w.region_id AND e.type_id = w.type_id
              AND CAST(e.issued_at AS DATE) BETWEEN days.as_of - 1 AND days.as_of)
      WHERE rn = 1),
b AS (SELECT w.region_id, w.type_id, days.as_of, {exact_mean_3_sql('h.average')} AS avg_price
      FROM w CROSS JOIN days
      JOIN price_history h ON h.region_id = w.region_id AND h.type_id = w.type_id
                          AND h.date BETWEEN days.as_of - 7 AND days.as_of
      GROUP BY w.region_id, w.type_id, days.as_of)
SELECT w.region_id, w.type_id, days.as_of, q.price, b.avg_price,
       b.avg_price - b.avg_price * 3.0 / 100.0 AS target_price,
       CASE WHEN q.price IS NULL THEN 'NO_PRICE' WHEN b.avg_price IS NULL THEN 'NO_BASELINE'
            WHEN q.price <= b.avg_price - b.avg_price * 3.0 / 100.0 THEN 'GOOD' ELSE 'NOT_GOOD' END AS status
FROM w CROSS JOIN days
LEFT JOIN q USING (region_id, type_id, as_of) LEFT JOIN b USING (region_id, type_id, as_of)"""


# ---------------------------------------------------------------- diagnostics

QUOTE_STALENESS_SQL = f"""
WITH e AS (SELECT region_id, type_id, MAX(issued_at) AS last_listed, COUNT(*) AS live_orders
           FROM ({ELIGIBLE_SELLS_SQL}) WHERE issued_at < TIMESTAMP '{_D + dt.timedelta(days=1)} 00:00:00'
           GROUP BY region_id, type_id)
SELECT w.region_id, w.type_id, e.last_listed,
       CAST(DATE '{_D}' - CAST(e.last_listed AS DATE) AS BIGINT) AS days_since,
       COALESCE(CAST(e.last_listed AS DATE) >= DATE '{_D - dt.timedelta(days=1)}', FALSE) AS quotable,
       COALESCE(e.live_orders, 0) AS live_orders
FROM ({_watchlist_sql(settings.DEFAULT_TOP_N)}) w LEFT JOIN e USING (region_id, type_id)"""

PRICE_VOLATILITY_SQL = f"""
SELECT region_id, type_id, COUNT(DISTINCT date) AS days, {exact_mean_3_sql('average')} AS avg_price,
       stddev_samp(average) AS stddev_price, stddev_samp(average) / avg(average) AS cv,
       MIN(average) AS min_average, MAX(average) AS max_average
FROM price_history WHERE date BETWEEN DATE '{_D - dt.timedelta(days=7)}' AND DATE '{_D}'
GROUP BY region_id, type_id"""


def quote_staleness(spark: SparkSession, root: str, as_of=None,
                    top_n: int = settings.DEFAULT_TOP_N) -> DataFrame:
    """How old each watched item's newest in-stock sell order is on ``as_of``.

    Quotes only look at orders issued on as_of and the day before, so a
    watched item whose newest live listing is older gets NO_PRICE although it
    is on sale. This lists every watched key with its newest valid in-stock
    sell issued up to the end of as_of, the days since, whether the quote
    window reaches it, and how many such orders it has.
    """
    prepare(spark)
    as_of = settings.as_date(as_of)
    orders = tables.market_orders(spark, root)
    end = (as_of + dt.timedelta(days=1)).isoformat()
    live = (in_stock(sell_orders(orders))
            .filter(F.col("price").isNotNull() & (F.col("issued") < F.lit(end)))
            .withColumn("issued_at", issued_instant("issued"))
            .filter(F.col("issued_at").isNotNull()))
    last = live.groupBy(*KEY).agg(F.max("issued_at").alias("last_listed"),
                                  F.count(F.lit(1)).alias("live_orders"))
    days = F.datediff(F.lit(as_of), F.to_date("last_listed")).cast("long")
    return (wl.watchlist(orders, top_n).select(*KEY).join(last, KEY, "left")
            .select(*KEY, "last_listed", days.alias("days_since"),
                    F.coalesce(days <= settings.FALLBACK_DAYS, F.lit(False)).alias("quotable"),
                    F.coalesce("live_orders", F.lit(0)).alias("live_orders")))


def price_volatility(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Spread of daily average prices over the trailing window, per region and item.

    A discount that is small against an item's usual day-to-day swing fires
    on noise, and one that is large never fires; the coefficient of variation
    beside the baseline shows which discount suits which item.
    """
    as_of = settings.as_date(as_of)
    window = bl.history_in_range(tables.price_history(spark, root),
                                 as_of - dt.timedelta(days=settings.LOOKBACK_DAYS), as_of)
    return (window.groupBy(*KEY)
            .agg(F.count_distinct("date").alias("days"), exact_mean_3("average").alias("avg_price"),
                 F.stddev_samp("average").alias("stddev_price"),
                 F.try_divide(F.stddev_samp("average"), F.avg("average")).alias("cv"),
                 F.min("average").alias("min_average"), F.max("average").alias("max_average")))


def signal_payoff_job(spark: SparkSession, root: str, first_day=dt.date(2025, 1, 1), last_day=dt.date(2025, 1, 31),
                      top_n: int = settings.DEFAULT_TOP_N, discount_percent: float = settings.DEFAULT_DISCOUNT_PERCENT,
                      days: int = 7) -> DataFrame:
    """Every past GOOD signal against the mean price traded in the ``days`` days after it."""
    first_day, last_day = settings.as_date(first_day), settings.as_date(last_day)
    good = (signal_backtest(spark, root, first_day, last_day, top_n, discount_percent)
            .filter(F.col("status") == GOOD).select(*KEY, "as_of", "price"))
    later = bl.history_in_range(tables.price_history(spark, root), first_day, last_day + dt.timedelta(days=days))
    return payoff.later_prices(good, hi.latest_fetch(later), days)


def price_forecast_job(spark: SparkSession, root: str, as_of=dt.date(2025, 1, 24), out: str | None = None) -> DataFrame:
    """Daily average prices expected in the week after ``as_of``, for every region and item with history.

    Writes the forecasts and, once prices of that week have landed, the median
    errors of the forecast and of the trailing average (see
    :func:`forecast_errors`). Returns the forecasts.
    """
    prepare(spark)
    as_of = settings.as_date(as_of)
    out = out or output_root(spark, root, "price_forecast")
    history = tables.price_history(spark, root)
    archive = hi.latest_fetch(history)
    write_version(fc.forecast_prices(archive, as_of).withColumn("as_of", F.lit(as_of)), f"{out}/forecasts", ["as_of"],
                  replaces={"as_of": as_of})
    stored = read_current(spark, f"{out}/forecasts", FORECASTS, ["as_of"])
    forecasts = stored.filter(F.col("as_of") == F.lit(as_of)).drop("as_of")
    errors = forecast_errors(forecasts, archive, bl.trailing_baseline(history, as_of))
    write_version(errors.withColumn("as_of", F.lit(as_of)), f"{out}/errors", ["as_of"], replaces={"as_of": as_of})
    return forecasts


def forecast_errors(forecasts: DataFrame, archive: DataFrame, baselines: DataFrame) -> DataFrame:
    """One row: prices compared, and the median errors of the forecast and of the trailing average."""
    met = (archive.filter("average > 0 AND average < double('infinity')").select(*KEY, "date", "average")
           .join(forecasts, [*KEY, "date"])
           .join(baselines.filter("avg_price IS NOT NULL").select(*KEY, "avg_price"), KEY))
    return met.agg(F.count("*").alias("prices"), fc.median_error("forecast_price").alias("forecast_error"),
                   fc.median_error("avg_price").alias("trailing_error"))


SIGNAL_PAYOFF_SQL = f"""
WITH h AS (SELECT * FROM price_history QUALIFY ROW_NUMBER() OVER (PARTITION BY region_id, type_id, date
           ORDER BY fetched_at DESC, volume DESC, average DESC NULLS LAST, highest DESC) = 1),
p AS (SELECT s.region_id, s.type_id, s.as_of, s.price, COUNT(h.average) AS later_days, {exact_mean_3_sql('h.average')} AS later_avg
      FROM ({SIGNAL_BACKTEST_SQL}) s LEFT JOIN h ON h.region_id = s.region_id AND h.type_id = s.type_id
           AND h.date > s.as_of AND h.date <= s.as_of + INTERVAL 7 DAY
      WHERE s.status = 'GOOD' GROUP BY 1, 2, 3, 4)
SELECT *, CASE WHEN price <> 0 THEN (later_avg - price) / price * 100 END AS payoff_pct, later_avg > price AS paid_off
FROM p"""
