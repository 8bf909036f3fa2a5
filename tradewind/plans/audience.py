"""Jobs over subscribers and subscriptions: who gets alerts, and request handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind import settings
from tradewind.functions.text import email_well_formed, normalized_email, strip_space
from tradewind.operators import subscriptions as sb
from tradewind.plans.sizing import materialize
from tradewind.session import output_root, prepare
from tradewind.sinks.writers import read_current, read_or_empty, write_version
from tradewind.sources import tables

_ACTION = "lower(trim(action))"

SUBSCRIBE_SQL = f"""
SELECT region_id, subscriber_id, COUNT(*) AS copies FROM (
  SELECT region_id, subscriber_id FROM subscriptions
  UNION ALL SELECT region_id, subscriber_id FROM subscription_log WHERE {_ACTION} = 'add')
GROUP BY region_id, subscriber_id"""

UNSUBSCRIBE_SQL = f"""
SELECT b.region_id, b.subscriber_id, GREATEST(b.base - COALESCE(r.n, 0), 0) AS copies,
       b.base - GREATEST(b.base - COALESCE(r.n, 0), 0) AS removed
FROM (SELECT region_id, subscriber_id, COUNT(*) AS base FROM subscriptions GROUP BY 1, 2) b
LEFT JOIN (SELECT region_id, subscriber_id, COUNT(*) AS n FROM subscription_log
           WHERE {_ACTION} = 'remove' GROUP BY 1, 2) r USING (region_id, subscriber_id)"""

ORPHAN_SUBSCRIPTIONS_SQL = """
SELECT region_id, subscriber_id, COUNT(*) AS copies, MIN(subscribed_at) AS first_subscribed_at
FROM subscriptions s
WHERE NOT EXISTS (SELECT 1 FROM subscribers p WHERE p.subscriber_id = s.subscriber_id)
GROUP BY region_id, subscriber_id"""

REGION_AUDIENCE_SQL = """
SELECT region_id,
       COUNT(*) FILTER (WHERE known) AS copies,
       COUNT(DISTINCT subscriber_id) FILTER (WHERE known) AS distinct_subscribers,
       COUNT(*) FILTER (WHERE NOT known) AS unknown_rows
FROM (SELECT s.region_id, s.subscriber_id,
             EXISTS (SELECT 1 FROM subscribers p WHERE p.subscriber_id = s.subscriber_id) AS known
      FROM subscriptions s)
GROUP BY region_id"""

SUBSCRIBER_EMAIL_CHECK_SQL = r"""
SELECT subscriber_id, e AS email_normalized,
       COALESCE(regexp_full_match(e, '[^@\s]+@[^@\s]+\.[^@\s]+'), FALSE) AS well_formed,
       CASE WHEN e IS NOT NULL THEN COUNT(*) OVER (PARTITION BY e) END AS shared_by
FROM (SELECT subscriber_id, NULLIF(lower(trim(email_address)), '') AS e FROM subscribers)"""


def _outcomes_sql() -> str:
    # A straightforward restatement: a recursive walk over each pair's requests.
    return f"""
WITH RECURSIVE steps AS (
  SELECT l.seq, l.region_id, l.subscriber_id, {_ACTION} AS action,
         ROW_NUMBER() OVER (PARTITION BY l.region_id, l.subscriber_id ORDER BY l.seq) AS k
  FROM subscription_log l),
base AS (SELECT region_id, subscriber_id, COUNT(*) AS n FROM subscriptions GROUP BY 1, 2),
walk AS (
  SELECT s.seq, s.region_id, s.subscriber_id, s.action, s.k, COALESCE(b.n, 0) AS before
  FROM steps s LEFT JOIN base b USING (region_id, subscriber_id) WHERE s.k = 1
  UNION ALL
  SELECT s.seq, s.region_id, s.subscriber_id, s.action, s.k,
         CASE WHEN w.action = 'add' THEN w.before + 1
              WHEN w.action = 'remove' AND w.before > 0 THEN w.before - 1 ELSE w.before END
  FROM walk w JOIN steps s ON s.region_id = w.region_id AND s.subscriber_id = w.subscriber_id
                          AND s.k = w.k + 1)
SELECT seq, region_id, subscriber_id, action,
       COALESCE((action = 'add') OR (action = 'remove' AND before > 0), FALSE) AS applied,
       CAST(CASE WHEN action = 'add' THEN before + 1
                 WHEN action = 'remove' AND before > 0 THEN before - 1 ELSE before END AS BIGINT) AS copies
FROM walk"""


SUBSCRIPTION_OUTCOMES_SQL = _outcomes_sql()

SUBSCRIPTION_MERGE_SQL = f"""
WITH o AS ({SUBSCRIPTION_OUTCOMES_SQL}),
last AS (SELECT region_id, subscriber_id, arg_max(copies, seq) AS copies FROM o GROUP BY 1, 2),
base AS (SELECT region_id, subscriber_id, COUNT(*) AS copies FROM subscriptions GROUP BY 1, 2)
SELECT region_id, subscriber_id, copies FROM last WHERE copies >= 1
UNION ALL
SELECT region_id, subscriber_id, copies FROM base b
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.region_id = b.region_id AND l.subscriber_id = b.subscriber_id)"""


def subscribe(spark: SparkSession, root: str) -> DataFrame:
    """Copies per pair after adding every 'add' request to the current subscriptions."""
    return sb.subscribe(tables.subscriptions(spark, root), tables.subscription_log(spark, root))


def unsubscribe(spark: SparkSession, root: str) -> DataFrame:
    """Copies per pair after one removal per 'remove' request."""
    return sb.unsubscribe(tables.subscriptions(spark, root), tables.subscription_log(spark, root))


def subscription_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per request, in seq order: whether it applied and the copies afterwards."""
    return sb.request_outcomes(tables.subscriptions(spark, root), tables.subscription_log(spark, root))


MERGED_SUBSCRIPTIONS = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("subscriber_id", T.StringType()),
    T.StructField("copy", T.IntegerType()),
])


def subscription_merge_job(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Apply the request log to the subscriptions and store the new multiset.

    The stored table keeps one row per copy, in a partition per evaluation
    day written as a new version that readers switch to once it is
    committed, so a rerun replaces the day whole. Copies per pair are computed
    once (checkpointed), then written and returned.
    """
    prepare(spark)
    as_of = settings.as_date(as_of)
    merged = materialize(sb.merged_subscriptions(tables.subscriptions(spark, root),
                                                 tables.subscription_log(spark, root)))
    out = out or output_root(spark, root, "subscriptions")
    write_subscriptions(sb.expand_copies(merged).withColumn("as_of", F.lit(as_of)), out, as_of)
    return merged.select("region_id", "subscriber_id", "copies")


def write_subscriptions(copies: DataFrame, path: str, as_of) -> None:
    write_version(copies.select("region_id", "subscriber_id", "copy", "as_of"), path, ["as_of"],
                  replaces={"as_of": as_of})


def read_subscriptions(spark: SparkSession, path: str, as_of) -> DataFrame:
    """Stored subscription copies of one evaluation day, one row per copy."""
    schema = MERGED_SUBSCRIPTIONS.add("as_of", T.DateType())
    return (read_current(spark, path, schema, ["as_of"]).filter(F.col("as_of") == F.lit(as_of))
            .drop("as_of", "copy"))


def orphan_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions whose subscriber is unknown and can never be alerted."""
    return sb.orphan_subscriptions(tables.subscriptions(spark, root), tables.subscribers(spark, root))


def region_audience(spark: SparkSession, root: str) -> DataFrame:
    """Per region, copies and distinct known subscribers an alert reaches."""
    return sb.region_audience(tables.subscriptions(spark, root), tables.subscribers(spark, root))


def subscriber_email_check(spark: SparkSession, root: str) -> DataFrame:
    """Normalized addresses, a well-formedness flag and how many subscribers share each.

    Sharing counts come from an aggregation joined back on the address, not a
    window. Counts are stored before the join: it then has a shuffle of its own,
    which adaptive execution can split where very many subscribers share one.
    """
    people = tables.subscribers(spark, root).select(
        "subscriber_id", normalized_email("email_address").alias("email_normalized"))
    shared = (people.filter(F.col("email_normalized").isNotNull())
              .groupBy("email_normalized").agg(F.count(F.lit(1)).alias("shared_by")))
    return (people.join(materialize(shared), "email_normalized", "left")
            .select("subscriber_id", "email_normalized",
                    email_well_formed("email_normalized").alias("well_formed"), "shared_by"))


ID_STORE = T.StructType([
    T.StructField("fingerprint", T.StringType()),
    T.StructField("minted_id", T.StringType()),
])


def assign_subscriber_ids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Give every subscriber an identifier, minting random UUIDs only where missing.

    A row without an id is recognised on later runs by a fingerprint of its
    name, address, creation time and position among identical rows. New ids
    are written to an id store before use, so every run returns the same id.
    """
    prepare(spark)
    out = out or output_root(spark, root, "subscriber_ids")
    people = tables.subscribers(spark, root)
    has_id = F.col("subscriber_id").isNotNull() & (strip_space("subscriber_id") != "")
    keep = people.filter(has_id)
    missing = people.filter(~has_id)
    fields = F.concat_ws("\u0001", F.coalesce("name", F.lit("\u0000")),
                         F.coalesce("email_address", F.lit("\u0000")), F.col("created_at").cast("string"))
    twin = Window.partitionBy("name", "email_address", "created_at").orderBy(F.lit(1))
    fp = missing.withColumn("fingerprint", F.sha2(F.concat_ws("#", fields, F.row_number().over(twin)), 256))
    store_path = f"{out}/ids"
    store = read_or_empty(spark, store_path, ID_STORE)
    new = (fp.select("fingerprint").join(store, "fingerprint", "left_anti")
           .withColumn("minted_id", F.expr("uuid()")))
    new.write.mode("append").parquet(store_path)
    store = spark.read.schema(ID_STORE).parquet(store_path)
    minted = (fp.join(store, "fingerprint", "left")
              .select(F.col("minted_id").alias("subscriber_id"), "name", "email_address", "created_at"))
    return keep.select("subscriber_id", "name", "email_address", "created_at").unionByName(minted)
