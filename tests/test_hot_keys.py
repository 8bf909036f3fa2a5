"""Joins on a key that holds most rows are split over several tasks."""

import contextlib
import datetime as dt

import pytest

from tests.frames import history_frame, orders_frame
from tradewind.operators import baselines
from tradewind.operators import orders as ops
from tradewind.plans import audience
from tradewind.sources import schemas

SMALL = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
         "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}


@contextlib.contextmanager
def small_partitions(spark):
    """Settings under which a few thousand rows count as a large partition."""
    before = {k: spark.conf.get(k, None) for k in SMALL}
    for key, value in SMALL.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def is_split(df) -> bool:
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def orders(spark):
    rows = [(1, 7 if i % 10 else i, i * 7919, None, 5.0 + i % 97 / 100, i % 89 + 1, 1, False) for i in range(40_000)]
    return orders_frame(spark, rows).repartition(8)


def test_depth_and_outliers_of_a_hot_item(spark, orders):
    history = history_frame(spark, [(1, t, "2025-01-30", 1.0, 1) for t in [7, *range(0, 40_000, 10)]])
    with small_partitions(spark):
        assert is_split(ops.market_depth(orders))
        assert is_split(ops.price_outliers(orders, baselines.trailing_baseline(history, dt.date(2025, 1, 31))))


def test_address_shared_by_most_subscribers(spark, scratch_dir):
    # Made-up subscribers, nine of ten with one address.
    people = [(f"id-{i * 7919}", None, "all@example.com" if i % 10 else f"p{i}@example.com", dt.datetime(2025, 1, 1)) for i in range(40_000)]
    spark.createDataFrame(people, schemas.SUBSCRIBERS).repartition(8).write.parquet(f"{scratch_dir}/subscribers.parquet")
    with small_partitions(spark):
        checked = audience.subscriber_email_check(spark, scratch_dir)
        assert is_split(checked)
    assert checked.filter("shared_by = 36000").count() == 36_000
