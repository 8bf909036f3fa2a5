"""What the market service still has to be asked for before an evaluation day can be judged."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind import settings
from tradewind.functions.text import strip_space
from tradewind.operators.watchlist import watchlist
from tradewind.plans.polls import OUTCOME_SQL
from tradewind.plans.pricing import _watchlist_sql
from tradewind.plans.sizing import join_small, materialize
from tradewind.sources import polls as pl
from tradewind.sources import tables

KEY = ["region_id", "type_id"]

FETCH_PLAN_SQL = f"""
WITH w AS ({_watchlist_sql(settings.DEFAULT_TOP_N)}),
p AS (SELECT region_id, type_id, MAX(polled_at) AS newest FROM (SELECT *, {OUTCOME_SQL} AS outcome FROM order_polls)
      WHERE outcome IN ('ok', 'empty') GROUP BY 1, 2),
h AS (SELECT region_id, type_id, MAX(fetched_at) AS newest FROM price_history GROUP BY 1, 2)
SELECT 'orders' AS request, region_id, type_id, newest AS last_landed FROM w LEFT JOIN p USING (region_id, type_id)
WHERE newest IS NULL OR newest < TIMESTAMP '{settings.DEFAULT_AS_OF} 00:00:00'
UNION ALL
SELECT 'history', region_id, type_id, newest FROM w LEFT JOIN h USING (region_id, type_id)
WHERE newest IS NULL OR newest < TIMESTAMP '{settings.DEFAULT_AS_OF} 00:00:00'
UNION ALL
SELECT DISTINCT 'item', CAST(NULL AS BIGINT), type_id, CAST(NULL AS TIMESTAMP) FROM w
WHERE type_id NOT IN (SELECT type_id FROM item_types WHERE trim(name) <> '')"""


def missing_requests(watched: DataFrame, polls: DataFrame, history: DataFrame, items: DataFrame,
                     as_of: dt.date) -> DataFrame:
    """request, region_id, type_id and last_landed of everything watched items lack on ``as_of``.

    ``orders`` and ``history`` are asked for where nothing usable landed on or
    after the day, ``item`` where the catalog has no name. Only rows of watched
    items are read further, so no other poll's body is parsed.
    """
    accepted = (join_small(polls, watched, KEY, "left_semi").filter(pl.is_accepted(pl.poll_outcome()))
                .groupBy(*KEY).agg(F.max("polled_at").alias("last_landed")))
    fetched = history.groupBy(*KEY).agg(F.max("fetched_at").alias("last_landed"))
    stale = F.col("last_landed").isNull() | (F.col("last_landed") < F.lit(as_of).cast("timestamp"))

    def lacking(request: str, landed: DataFrame) -> DataFrame:
        return (watched.join(landed, KEY, "left").filter(stale)
                .select(F.lit(request).alias("request"), *KEY, "last_landed"))

    named = items.filter(strip_space("name") != "").select("type_id")
    unnamed = (watched.select("type_id").distinct().join(named, "type_id", "left_anti")
               .select(F.lit("item").alias("request"), F.lit(None).cast("long").alias("region_id"), "type_id",
                       F.lit(None).cast("timestamp").alias("last_landed")))
    return lacking("orders", accepted).unionByName(lacking("history", fetched)).unionByName(unnamed)


def fetch_plan_job(spark: SparkSession, root: str, as_of=None, top_n: int = settings.DEFAULT_TOP_N) -> DataFrame:
    """The requests that watched items still need for ``as_of``; landing what a row asks for removes it."""
    watched = materialize(watchlist(tables.market_orders(spark, root), top_n).select(*KEY))
    return missing_requests(watched, tables.order_polls(spark, root), tables.price_history(spark, root),
                            tables.item_types(spark, root), settings.as_date(as_of))
