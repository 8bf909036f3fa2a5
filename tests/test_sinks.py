"""Written outputs: write-once watchlists, idempotent merges and outboxes, stable ids."""

import datetime as dt
import os
import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.frames import history_frame
from tradewind.plans import alerting, audience, history, market
from tradewind.sources import schemas
from tradewind.sinks.writers import read_current, write_version
from tradewind.sources.ingest import ingest_new_regions


def test_watchlist_is_written_once_per_size(spark, data_dir, scratch_dir):
    small, odd = os.path.join(data_dir, "sf0.001"), os.path.join(data_dir, "odd")
    first = market.watchlist_job(spark, small, out=scratch_dir)
    market.watchlist_job(spark, odd, out=scratch_dir)
    stored = spark.read.json(f"{scratch_dir}/top_n=50")
    assert stored.count() == first.count()
    assert stored.select("region_id", "type_id", "total_volume", F.col("rank").cast("int")).exceptAll(
        first).count() == 0


def test_watchlist_is_written_after_a_stopped_write(spark, data_dir, scratch_dir):
    os.makedirs(f"{scratch_dir}/top_n=50/_temporary/0")
    rows = market.watchlist_job(spark, os.path.join(data_dir, "sf0.001"), out=scratch_dir)
    assert spark.read.json(f"{scratch_dir}/top_n=50").count() == rows.count()


def test_daily_run_keeps_a_watchlist_for_each_day(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    for day in ("2025-01-30", "2025-01-31"):
        alerting.daily_alert_run(spark, root, as_of=day, out=scratch_dir)
        assert spark.read.json(f"{scratch_dir}/watchlist/as_of={day}/top_n=50").count() > 0


def test_stricter_discount_never_adds_alerts(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    loose = alerting.alert_job(spark, root, discount_percent=3.0, out=f"{scratch_dir}/a").count()
    strict = alerting.alert_job(spark, root, discount_percent=10.0, out=f"{scratch_dir}/b").count()
    assert strict <= loose


def test_archive_merge_is_idempotent_and_order_free(spark, scratch_dir):
    t0, t1 = dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3)
    a = history_frame(spark, [(1, 1, "2025-01-01", 10.0, 5, t0), (1, 2, "2025-01-01", 20.0, 5, t0),
                              (2, 1, "2025-01-01", 30.0, 5, t0)])
    b = history_frame(spark, [(1, 1, "2025-01-01", 11.0, 6, t1), (1, 1, "2025-01-02", None, 1, t1)])
    one, two = f"{scratch_dir}/one", f"{scratch_dir}/two"
    for batch in (a, b, b):
        history.merge_into_archive(batch, f"{one}/archive")
    for batch in (b, a):
        history.merge_into_archive(batch, f"{two}/archive")
    x = history.read_archive(spark, f"{one}/archive")
    y = history.read_archive(spark, f"{two}/archive")
    assert x.count() == 4
    assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0
    assert x.filter("region_id = 1 AND type_id = 1 AND date = '2025-01-01'").first().average == 11.0


def test_region_ingest_appends_only_new_regions(spark, data_dir, scratch_dir):
    orders = spark.read.schema(schemas.MARKET_ORDERS).parquet(os.path.join(data_dir, "odd", "market_orders.parquet"))
    table = f"{scratch_dir}/orders"
    orders.filter("region_id = 41000001").write.partitionBy("region_id").parquet(table)
    appended = ingest_new_regions(orders, table)
    assert appended.filter("region_id = 41000001").count() == 0
    assert appended.count() == orders.filter("region_id <> 41000001").count()
    assert ingest_new_regions(orders, table).count() == 0
    assert spark.read.parquet(table).count() == orders.count()


def test_minted_subscriber_ids_are_stable(spark, scratch_dir):
    folder = f"{scratch_dir}/landing"
    os.makedirs(folder)
    # Made-up subscribers for the test, two of them without an id and identical.
    rows = [("kept-id", "Ann", "ann@example.com", dt.datetime(2024, 1, 1)),
            ("", "Bob", "bob@example.com", dt.datetime(2024, 1, 2)),
            ("  ", "Bob", "bob@example.com", dt.datetime(2024, 1, 2))]
    spark.createDataFrame(rows, schemas.SUBSCRIBERS).write.parquet(f"{folder}/subscribers.parquet")
    first = {(r.name, r.subscriber_id) for r in audience.assign_subscriber_ids(spark, folder, out=scratch_dir).collect()}
    again = {(r.name, r.subscriber_id) for r in audience.assign_subscriber_ids(spark, folder, out=scratch_dir).collect()}
    assert first == again
    ids = [i for _, i in first]
    assert "kept-id" in ids and len(set(ids)) == 3
    v4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(v4.match(i) for i in ids if i != "kept-id")


def test_rerun_without_good_signals_returns_no_alerts(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert alerting.alert_job(spark, root, discount_percent=3.0, out=scratch_dir).count() > 0
    assert alerting.alert_job(spark, root, discount_percent=99.99, out=scratch_dir).count() == 0


def test_versions_show_only_once_recorded_and_replace_their_scope(spark, scratch_dir):
    schema = T.StructType([T.StructField("v", T.LongType()), T.StructField("day", T.StringType()),
                           T.StructField("region", T.LongType())])
    path = f"{scratch_dir}/table"

    def write(rows, **how):
        write_version(spark.createDataFrame(rows, schema), path, ["day", "region"], **how)

    def stored():
        return sorted(r.v for r in read_current(spark, path, schema, ["day", "region"]).collect())

    assert stored() == []
    write([(1, "a", 1), (2, "a", 2), (3, "b", 1)])
    write([(4, "a", 1)])
    assert stored() == [2, 3, 4]
    write([(5, "a", 1)], replaces={"day": "a"})
    assert stored() == [3, 5]
    # A write that stopped before its record: its files are there, its rows are not.
    (spark.createDataFrame([(9, "b", 1, "9999")], "v long, day string, region long, version string")
     .write.mode("append").partitionBy("day", "region", "version").parquet(path))
    assert stored() == [3, 5]
    write([], replaces={})
    assert stored() == []
