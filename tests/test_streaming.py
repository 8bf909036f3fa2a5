"""Streaming jobs end where the batch jobs do, also across restarts and late files."""

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same
from tradewind.plans.market import WATCHLIST_SQL
from tradewind.plans.pricing import ROLLING_BASELINE_SQL
from tradewind.sources import tables
from tradewind.streaming import jobs


def same(a, b):
    """Equal as multisets of rows (column order taken from ``a``)."""
    cols = a.columns
    return Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.select(*cols).collect())


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("job, sql", [
    
    (jobs.stream_watchlist, WATCHLIST_SQL),
    (jobs.stream_history_baselines, ROLLING_BASELINE_SQL)])
def test_streams_match_their_statements(spark, root, scratch_dir, job, sql):
    assert_same(job(spark, root, out=scratch_dir), root, sql)


def test_polls_land_once(spark, root, scratch_dir):
    landed = jobs.stream_dedup_polls(spark, root, out=f"{scratch_dir}/d")
    assert landed.count() == tables.order_polls(spark, root).select("poll_id").distinct().count()


def _split_landing(src, dst, name, key):
    """Land a table as two files: the first part, then the rest and repeats of it."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by(key)
    half = table.num_rows // 2
    os.makedirs(os.path.join(dst, f"{name}.parquet"), exist_ok=True)
    pq.write_table(table.slice(0, half), os.path.join(dst, f"{name}.parquet", "part-0.parquet"))
    return table, half


def test_restart_with_late_and_repeated_polls(spark, root, scratch_dir):
    landing = f"{scratch_dir}/landing"
    for name in ("market_orders", "price_history", "subscriptions", "subscribers"):
        os.makedirs(landing, exist_ok=True)
        pq.write_table(pq.read_table(os.path.join(root, f"{name}.parquet")),
                       os.path.join(landing, f"{name}.parquet"))
    # Second file: newer polls, plus every poll of the first file again, in reverse landing order.
    table, half = _split_landing(root, landing, "order_polls", [("landed_at", "descending")])
    out = f"{scratch_dir}/out"
    first = jobs.stream_alert_job(spark, landing, out=out).count()
    rest = pa.concat_tables([table.slice(half), table.slice(0, half)])
    pq.write_table(rest, os.path.join(landing, "order_polls.parquet", "part-1.parquet"))
    after = jobs.stream_alert_job(spark, landing, out=out)
    whole = jobs.stream_alert_job(spark, root, out=f"{scratch_dir}/whole")
    assert after.count() >= first
    assert same(after, whole)
    assert after.select("alert_id").distinct().count() == after.count()


def test_poll_that_lands_months_late_is_kept_once(spark, root, scratch_dir):
    landing = f"{scratch_dir}/landing"
    table, half = _split_landing(root, landing, "order_polls", [("polled_at", "descending")])
    first = jobs.stream_dedup_polls(spark, landing, out=f"{scratch_dir}/out").count()
    # A poll made up for this test: the oldest one, under a new id and 69 days earlier.
    late = table.slice(table.num_rows - 1).to_pylist()[0]
    late |= {"poll_id": 10**12, "polled_at": late["polled_at"] - dt.timedelta(days=69)}
    for part in (1, 2):  # its second delivery adds nothing
        pq.write_table(pa.Table.from_pylist([late], table.schema),
                       os.path.join(landing, "order_polls.parquet", f"part-{part}.parquet"))
        got = jobs.stream_dedup_polls(spark, landing, out=f"{scratch_dir}/out")
        assert got.count() == first + 1
        assert got.filter("poll_id = 1000000000000").count() == 1


def pq_less(table, column, value, negate=False):
    """Arrow mask of rows whose date column is before ``value`` (or not, with ``negate``)."""
    mask = pc.less(table[column], pa.scalar(dt.date.fromisoformat(value), type=pa.date32()))
    return pc.invert(mask) if negate else mask


def test_baselines_of_a_day_are_stored_in_one_small_file(spark, root, scratch_dir):
    jobs.stream_history_baselines(spark, root, out=scratch_dir)
    days = tables.price_history(spark, root).select("date").distinct().count()
    assert len(spark.read.parquet(f"{scratch_dir}/days").inputFiles()) == days
