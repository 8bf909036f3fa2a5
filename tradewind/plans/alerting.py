"""Alert jobs: the outbox, the per-region report, digests and the daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind import settings
from tradewind.functions.pricing import GOOD
from tradewind.functions.text import strip_space
from tradewind.operators import alerts as al
from tradewind.operators import baselines as bl
from tradewind.operators import signals as sg
from tradewind.operators import subscriptions as sb
from tradewind.plans import audience, market, pricing
from tradewind.plans import history as hist
from tradewind.plans.sizing import join_small
from tradewind.session import output_root, prepare
from tradewind.sinks.writers import read_current, write_partition
from tradewind.sources import tables

ALERT_VOLUME_REPORT_SQL = f"""
WITH s AS ({pricing._signal_sql(settings.DEFAULT_AS_OF, settings.DEFAULT_TOP_N, settings.DEFAULT_DISCOUNT_PERCENT)}),
r AS (SELECT region_id, COUNT(*) AS watched_items, COUNT(*) FILTER (WHERE status = 'GOOD') AS good_items
      FROM s GROUP BY region_id),
a AS (SELECT s.region_id, COUNT(*) AS copies, COUNT(DISTINCT s.subscriber_id) AS people
      FROM subscriptions s WHERE EXISTS (SELECT 1 FROM subscribers p WHERE p.subscriber_id = s.subscriber_id)
      GROUP BY s.region_id)
SELECT r.region_id, DATE '{settings.DEFAULT_AS_OF}' AS as_of, r.watched_items, r.good_items,
       CAST(r.good_items * COALESCE(a.copies, 0) AS BIGINT) AS alerts,
       CAST(CASE WHEN r.good_items * COALESCE(a.copies, 0) > 0 THEN a.people ELSE 0 END AS BIGINT)
         AS subscribers_reached
FROM r LEFT JOIN a USING (region_id)"""

SUBSCRIBER_ALERT_DIGEST_SQL = f"""
WITH s AS ({pricing._signal_sql(settings.DEFAULT_AS_OF, settings.DEFAULT_TOP_N, settings.DEFAULT_DISCOUNT_PERCENT)}),
g AS (SELECT region_id, type_id FROM s WHERE status = 'GOOD'),
c AS (SELECT region_id, subscriber_id, COUNT(*) AS copies FROM subscriptions GROUP BY 1, 2)
SELECT p.subscriber_id, p.email_address, CAST(SUM(c.copies) AS BIGINT) AS alerts,
       list_sort(list_distinct(list(CAST(g.region_id AS VARCHAR) || '/' || CAST(g.type_id AS VARCHAR)))) AS items
FROM c JOIN subscribers p USING (subscriber_id) JOIN g USING (region_id)
GROUP BY p.subscriber_id, p.email_address"""

SUBSCRIBER_REGION_OVERLAP_SQL = f"""
WITH s AS ({pricing._signal_sql(settings.DEFAULT_AS_OF, settings.DEFAULT_TOP_N, settings.DEFAULT_DISCOUNT_PERCENT)}),
p AS (SELECT DISTINCT region_id, subscriber_id FROM subscriptions
      WHERE subscriber_id IN (SELECT subscriber_id FROM subscribers)),
m AS (SELECT subscriber_id, list_sort(list(region_id)) AS regions FROM p GROUP BY 1 HAVING COUNT(*) > 1),
r AS (SELECT subscriber_id, type_id, COUNT(*) AS n FROM p JOIN s USING (region_id)
      WHERE status = 'GOOD' GROUP BY 1, 2 HAVING COUNT(*) > 1),
e AS (SELECT subscriber_id, list_sort(list(type_id)) AS items, SUM(n - 1) AS extra FROM r GROUP BY 1)
SELECT subscriber_id, regions, COALESCE(items, []) AS repeated_items,
       CAST(COALESCE(extra, 0) AS BIGINT) AS extra_alerts
FROM m LEFT JOIN e USING (subscriber_id)"""

ALERT_DELIVERY_STATUS_SQL = """
WITH f AS (SELECT alert_id, delivered_at, lower(trim(outcome)) AS outcome FROM delivery_log
           WHERE lower(trim(outcome)) IN ('sent', 'bounced')),
l AS (SELECT alert_id, outcome FROM f
      QUALIFY ROW_NUMBER() OVER (PARTITION BY alert_id ORDER BY delivered_at DESC, outcome) = 1)
SELECT as_of, COUNT(*) AS alerts, COUNT(*) FILTER (WHERE outcome = 'sent') AS sent,
       COUNT(*) FILTER (WHERE outcome = 'bounced') AS bounced, COUNT(*) FILTER (WHERE outcome IS NULL) AS pending
FROM alert_outbox LEFT JOIN l USING (alert_id) GROUP BY as_of"""

ALERT_ROWS_SQL = f"""
WITH s AS ({pricing._signal_sql(settings.DEFAULT_AS_OF, settings.DEFAULT_TOP_N, settings.DEFAULT_DISCOUNT_PERCENT)}),
c AS (SELECT region_id, subscriber_id, COUNT(*) AS copies FROM subscriptions GROUP BY 1, 2)
SELECT s.region_id, s.type_id, p.subscriber_id, CAST(k.copy AS INTEGER) AS copy, s.as_of,
       COALESCE(NULLIF(trim(i.name), ''), 'Unknown type') AS item_name,
       p.name AS subscriber_name, p.email_address, s.price, s.avg_price, s.target_price
FROM s JOIN c USING (region_id) JOIN subscribers p USING (subscriber_id)
LEFT JOIN item_types i ON i.type_id = s.type_id,
     range(1, c.copies + 1) k(copy)
WHERE s.status = 'GOOD'"""


def audience_of(subscriptions: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Known (region, subscriber) pairs with copies, name and address."""
    return sb.known_pairs(subscriptions, subscribers)


def alerts_for(signals: DataFrame, audience_pairs: DataFrame, items: DataFrame,
               discount_percent: float) -> DataFrame:
    good = signals.filter(F.col("status") == GOOD)
    return al.fan_out(good, audience_pairs, items, discount_percent).select(*al.ALERT_COLUMNS)


def write_outbox(alerts: DataFrame, path: str, as_of) -> None:
    """Replace the alerts of the evaluation day, also by none."""
    write_partition(alerts, path, {"as_of": as_of})


def read_outbox(spark: SparkSession, path: str, as_of) -> DataFrame:
    stored = read_current(spark, path, al.ALERTS, ["as_of"]).filter(F.col("as_of") == F.lit(as_of))
    return stored.select(*al.ALERT_COLUMNS)


def alert_job(spark: SparkSession, root: str, as_of=None, top_n: int = settings.DEFAULT_TOP_N,
              discount_percent: float = settings.DEFAULT_DISCOUNT_PERCENT, out: str | None = None) -> DataFrame:
    """Write one alert per GOOD signal and subscription copy to the outbox.

    ``alert_id`` is a hash of region, item, day, subscriber and copy number,
    and the day's outbox partition is replaced, so a rerun for the same day
    neither adds nor renames alerts. Returns the stored alerts of the day.
    """
    prepare(spark)
    as_of = settings.as_date(as_of)
    sig = pricing.signal_job(spark, root, as_of, top_n, discount_percent)
    pairs = audience_of(tables.subscriptions(spark, root), tables.subscribers(spark, root))
    alerts = alerts_for(sig, pairs, tables.item_types(spark, root), discount_percent)
    out = out or output_root(spark, root, "alerts")
    write_outbox(alerts, f"{out}/outbox", as_of)
    return read_outbox(spark, f"{out}/outbox", as_of)


def alert_volume_report(spark: SparkSession, root: str, as_of=None, top_n: int = settings.DEFAULT_TOP_N,
                        discount_percent: float = settings.DEFAULT_DISCOUNT_PERCENT) -> DataFrame:
    """Per region: watched and good items, alerts produced and people reached.

    Counted from per-region aggregates (good items times subscription
    copies) instead of expanding the alerts.
    """
    as_of = settings.as_date(as_of)
    sig = pricing.signal_job(spark, root, as_of, top_n, discount_percent)
    per_region = (sig.groupBy("region_id")
                  .agg(F.count(F.lit(1)).alias("watched_items"),
                       F.count(F.when(F.col("status") == GOOD, F.lit(1))).alias("good_items")))
    aud = (sb.region_audience(tables.subscriptions(spark, root), tables.subscribers(spark, root))
           .select("region_id", "copies", "distinct_subscribers"))
    alerts = F.col("good_items") * F.coalesce("copies", F.lit(0))
    return (per_region.join(aud, "region_id", "left")
            .select("region_id", F.lit(as_of).alias("as_of"), "watched_items", "good_items",
                    alerts.cast("long").alias("alerts"),
                    F.when(alerts > 0, F.col("distinct_subscribers")).otherwise(F.lit(0)).cast("long")
                    .alias("subscribers_reached")))


def subscriber_alert_digest(spark: SparkSession, root: str, as_of=None, top_n: int = settings.DEFAULT_TOP_N,
                            discount_percent: float = settings.DEFAULT_DISCOUNT_PERCENT) -> DataFrame:
    """One digest per subscriber: alert count and the sorted distinct bargains.

    Built from (pair, copies) rows joined to the day's GOOD keys, so copies
    are counted without materializing one row per alert; each list holds at
    most top_n items per subscribed region.
    """
    as_of = settings.as_date(as_of)
    sig = pricing.signal_job(spark, root, as_of, top_n, discount_percent)
    good = sig.filter(F.col("status") == GOOD).select("region_id", "type_id")
    pairs = audience_of(tables.subscriptions(spark, root), tables.subscribers(spark, root))
    hits = join_small(pairs, good, ["region_id"])
    item = F.concat_ws("/", F.col("region_id").cast("string"), F.col("type_id").cast("string"))
    return (hits.groupBy("subscriber_id")
            .agg(F.first("email_address").alias("email_address"),
                 F.sum("copies").alias("alerts"),
                 F.array_sort(F.collect_set(item)).alias("items")))


def subscriber_region_overlap(spark: SparkSession, root: str, as_of=None, top_n: int = settings.DEFAULT_TOP_N,
                              discount_percent: float = settings.DEFAULT_DISCOUNT_PERCENT) -> DataFrame:
    """Subscribers of several regions, and the bargains they hear of once for each of several regions.

    Many subscribers share the same regions, so the repeated items are worked
    out once for each set of regions and not for each subscriber.
    """
    good = (pricing.signal_job(spark, root, settings.as_date(as_of), top_n, discount_percent)
            .filter(F.col("status") == GOOD).select("region_id", "type_id"))
    holders = (tables.subscriptions(spark, root).select("subscriber_id", "region_id")
               .join(tables.subscribers(spark, root).select("subscriber_id"), "subscriber_id", "left_semi")
               .groupBy("subscriber_id").agg(F.array_sort(F.collect_set("region_id")).alias("regions"))
               .filter(F.size("regions") > 1))
    repeated = (holders.select("regions").distinct().withColumn("region_id", F.explode("regions"))
                .join(good, "region_id").groupBy("regions", "type_id").agg((F.count("*") - 1).alias("extra"))
                .filter("extra > 0").groupBy("regions")
                .agg(F.array_sort(F.collect_list("type_id")).alias("items"), F.sum("extra").alias("extra")))
    return (holders.join(repeated, "regions", "left")
            .select("subscriber_id", "regions",
                    F.coalesce("items", F.array().cast("array<bigint>")).alias("repeated_items"),
                    F.coalesce("extra", F.lit(0)).cast("long").alias("extra_alerts")))


def alert_delivery_status(spark: SparkSession, root: str) -> DataFrame:
    """Per evaluation day: stored alerts, and how many were sent, bounced or are pending.

    The latest final entry of the delivery log decides; an alert that was both
    sent and bounced at that time is bounced. An alert without one is pending.
    """
    outcome = F.lower(strip_space("outcome"))
    # Time and outcome in one number, so that the latest is a plain maximum: odd means bounced.
    entry = F.unix_micros("delivered_at") * 2 + (outcome == "bounced").cast("long")
    final = (tables.read_table(spark, root, "delivery_log").filter(outcome.isin("sent", "bounced"))
             .groupBy("alert_id").agg(F.max(entry).alias("latest")))
    bounced = F.pmod("latest", F.lit(2)) == 1
    return (tables.read_table(spark, root, "alert_outbox").select("alert_id", "as_of").join(final, "alert_id", "left")
            .groupBy("as_of").agg(F.count("*").alias("alerts"), F.count_if(~bounced).alias("sent"),
                                  F.count_if(bounced).alias("bounced"),
                                  F.count_if(F.col("latest").isNull()).alias("pending")))


def daily_alert_run(spark: SparkSession, root: str, as_of=None, top_n: int = settings.DEFAULT_TOP_N,
                    discount_percent: float = settings.DEFAULT_DISCOUNT_PERCENT,
                    out: str | None = None) -> DataFrame:
    """One evaluation day end to end, from landed data to the alert outbox.

    Steps, each writing its own output and each replacing that day's
    previous output whole: watchlist, history archive, quotes with their
    quarantine, subscription merge, then signals and alerts. Alert copies
    come from the merged subscriptions. Every step is idempotent per day, so
    a run stopped anywhere and started again ends with the same outputs and
    the outbox never holds an alert twice. Returns the day's stored alerts.

    The order book, the largest input, is aggregated once (listed volume and
    quote per key together, ranked and checkpointed) and filtered once more
    for the quarantine; every later step reuses the watched rows.
    """
    prepare(spark)
    as_of = settings.as_date(as_of)
    top_n = settings.check_top_n(top_n)
    out = out or output_root(spark, root, "daily_run")
    orders = tables.market_orders(spark, root)
    history_rows = tables.price_history(spark, root)

    watched = pricing.watched_with_quotes(orders, as_of, top_n)
    market.write_watchlist(watched, f"{out}/watchlist/as_of={as_of}", top_n)

    hist.merge_into_archive(history_rows, f"{out}/history/archive")

    _, unpriced = pricing.split_watched(watched, as_of)
    pricing.write_quarantine(orders, unpriced, as_of, f"{out}/quotes")

    audience.subscription_merge_job(spark, root, as_of, out=f"{out}/subscriptions")
    merged = audience.read_subscriptions(spark, f"{out}/subscriptions", as_of)

    quoted = watched.select("region_id", "type_id", "rank", "quote.price", "quote.issued")
    sig = sg.judge_quoted(quoted, bl.trailing_baseline(history_rows, as_of), as_of, discount_percent)
    pairs = audience_of(merged, tables.subscribers(spark, root))
    alerts = alerts_for(sig, pairs, tables.item_types(spark, root), discount_percent)
    write_outbox(alerts, f"{out}/outbox", as_of)
    return read_outbox(spark, f"{out}/outbox", as_of)


# Alerts of the daily run: copies come from the subscriptions after the request log.
DAILY_ALERT_ROWS_SQL = f"""
WITH s AS ({pricing._signal_sql(settings.DEFAULT_AS_OF, settings.DEFAULT_TOP_N, settings.DEFAULT_DISCOUNT_PERCENT)}),
c AS ({audience.SUBSCRIPTION_MERGE_SQL})
SELECT s.region_id, s.type_id, p.subscriber_id, CAST(k.copy AS INTEGER) AS copy, s.as_of,
       COALESCE(NULLIF(trim(i.name), ''), 'Unknown type') AS item_name,
       p.name AS subscriber_name, p.email_address, s.price, s.avg_price, s.target_price
FROM s JOIN c USING (region_id) JOIN subscribers p USING (subscriber_id)
LEFT JOIN item_types i ON i.type_id = s.type_id,
     range(1, c.copies + 1) k(copy)
WHERE s.status = 'GOOD'"""
