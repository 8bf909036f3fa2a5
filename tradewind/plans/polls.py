"""Jobs over landed order polls: ingest with quarantine, feed health, book changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.operators import polls as po
from tradewind.session import output_root, prepare
from tradewind.sinks.writers import read_current, write_version
from tradewind.sources import polls as pl
from tradewind.sources import tables

OUTCOME_SQL = """CASE WHEN status <> 200 THEN 'http_error' WHEN body IS NULL THEN 'no_body'
  WHEN NOT json_valid(body) OR trim(body) = '' THEN 'bad_json'
  WHEN json_type(body) <> 'ARRAY' THEN 'wrong_shape'
  WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'ok' END"""

POLL_HEALTH_REPORT_SQL = f"""
WITH d AS (SELECT poll_id, region_id, CAST(polled_at AS DATE) AS poll_date, COUNT(*) AS copies,
                  any_value(status) AS status, any_value(body) AS body,
                  any_value(landed_at) AS landed_at, any_value(polled_at) AS polled_at
           FROM order_polls GROUP BY poll_id, region_id, CAST(polled_at AS DATE)),
t AS (SELECT *, {OUTCOME_SQL} AS outcome FROM d)
SELECT region_id, poll_date, CAST(SUM(copies) AS BIGINT) AS rows, COUNT(*) AS polls,
       COUNT(*) FILTER (WHERE outcome = 'ok') AS ok, COUNT(*) FILTER (WHERE outcome = 'empty') AS empty,
       COUNT(*) FILTER (WHERE outcome = 'bad_json') AS bad_json,
       COUNT(*) FILTER (WHERE outcome = 'wrong_shape') AS wrong_shape,
       COUNT(*) FILTER (WHERE outcome = 'no_body') AS no_body,
       COUNT(*) FILTER (WHERE outcome = 'http_error') AS http_error,
       COUNT(*) FILTER (WHERE landed_at > polled_at + INTERVAL 1 HOUR) AS late
FROM t GROUP BY region_id, poll_date"""


def accepted_orders_and_rejects(polls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order rows of accepted polls and the rejected polls, each poll counted once."""
    return pl.split_polls(pl.distinct_polls(polls))


def poll_ingest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse landed polls into order rows and quarantine unusable polls.

    Accepted order rows are written partitioned by region, rejected polls
    (poll_id and reason) to a quarantine; both replace the partitions they
    cover, so a rerun over the same landing writes the same files. Returns
    the order rows.
    """
    prepare(spark)
    out = out or output_root(spark, root, "poll_ingest")
    orders, rejected = accepted_orders_and_rejects(tables.order_polls(spark, root))
    write_version(orders.select(*pl.POLL_ORDER_COLUMNS), f"{out}/orders", ["region_id"], replaces={})
    write_version(rejected, f"{out}/quarantine", ["region_id"], replaces={})
    return read_current(spark, f"{out}/orders", pl.POLL_ORDERS, ["region_id"]).select(*pl.POLL_ORDER_COLUMNS)


def poll_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily poll outcomes, duplicates and late landings per region."""
    return po.poll_health(tables.order_polls(spark, root))


def book_changes(spark: SparkSession, root: str) -> DataFrame:
    """New, vanished, changed and unchanged orders between consecutive polls of a key."""
    prepare(spark)
    polls = pl.classify(pl.distinct_polls(tables.order_polls(spark, root))).filter(pl.is_accepted())
    orders = pl.explode_orders(polls).select("poll_id", "order_id", "volume_remain", "price")
    return po.book_changes(polls.select("poll_id", "region_id", "type_id", "polled_at"), orders)
