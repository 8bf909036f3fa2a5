"""Fallback paths: salted joins past the broadcast limit, joins past the prune limit."""

import datetime as dt
from collections import Counter

from tests.frames import history_frame
from tradewind.plans import history
from tradewind.plans.sizing import join_small
from tradewind.sinks import writers


def test_salted_join_equals_broadcast_join(spark):
    big = spark.createDataFrame([(i % 3, i) for i in range(500)] + [(7, 1)], "region_id long, v long")
    small = spark.createDataFrame([(0, "a"), (0, "b"), (1, "c"), (9, "z")], "region_id long, tag string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        wide = join_small(big, small, ["region_id"], how, max_rows=100)
        salted = join_small(big, small, ["region_id"], how, max_rows=0)
        assert Counter(map(tuple, wide.collect())) == Counter(map(tuple, salted.select(*wide.columns).collect())), how


def test_archive_merge_without_literal_pruning(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(writers, "MAX_PRUNED_PARTITIONS", 0)
    t0, t1 = dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3)
    a = history_frame(spark, [(1, 1, "2025-01-01", 10.0, 5, t0), (2, 1, "2025-01-01", 30.0, 5, t0)])
    b = history_frame(spark, [(1, 1, "2025-01-01", 11.0, 6, t1)])
    for batch in (a, b):
        history.merge_into_archive(batch, f"{scratch_dir}/archive")
    rows = {(r.region_id, r.average) for r in history.read_archive(spark, f"{scratch_dir}/archive").collect()}
    assert rows == {(1, 11.0), (2, 30.0)}
