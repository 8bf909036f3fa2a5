"""Laws the jobs must obey on the landed tables."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from tradewind.operators import watchlist as wl
from tradewind.plans import approx, market, pricing
from tradewind.sources import tables


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def test_larger_discount_never_adds_signals(spark, root):
    sweep = {(r.region_id, r.discount_percent): (r.good_items, r.priced_items)
             for r in pricing.discount_sweep(spark, root).collect()}
    regions = {k[0] for k in sweep}
    levels = sorted({k[1] for k in sweep})
    for region in regions:
        counts = [sweep[(region, p)][0] for p in levels]
        assert counts == sorted(counts, reverse=True)
        assert all(sweep[(region, p)][0] <= sweep[(region, p)][1] for p in levels)


def test_lowest_quote_never_above_newest(spark, root):
    newest = pricing.current_quote(spark, root).select("region_id", "type_id", F.col("price").alias("n"),
                                                      F.to_date("issued").alias("nd"))
    lowest = pricing.lowest_quote(spark, root).select("region_id", "type_id", F.col("price").alias("l"),
                                                     F.to_date("issued").alias("ld"))
    both = newest.join(lowest, ["region_id", "type_id"], "full_outer")
    assert both.filter("n IS NULL OR l IS NULL OR l > n OR nd <> ld").count() == 0


def test_rolling_baseline_on_a_day_equals_trailing(spark, root):
    rolling = pricing.rolling_baseline(spark, root).filter(F.col("as_of") == F.lit(dt.date(2025, 1, 31)))
    trailing = pricing.trailing_baseline(spark, root)
    assert rolling.exceptAll(trailing).count() == 0
    assert trailing.exceptAll(rolling).count() == 0


def test_backtest_last_day_equals_signal_job(spark, root):
    back = (pricing.signal_backtest(spark, root).filter(F.col("as_of") == F.lit(dt.date(2025, 1, 31)))
            .select("region_id", "type_id", "price", "avg_price", "target_price", "status"))
    sig = pricing.signal_job(spark, root).select("region_id", "type_id", "price", "avg_price",
                                                 "target_price", "status")
    assert back.exceptAll(sig).count() == 0 and sig.exceptAll(back).count() == 0


def test_watchlist_ignores_buy_orders(spark, root):
    orders = tables.market_orders(spark, root)
    a = wl.watchlist(orders, 50)
    b = wl.watchlist(orders.filter("NOT is_buy_order"), 50)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_watchlist_rejects_empty_size(spark, root):
    with pytest.raises(ValueError):
        market.watchlist(spark, root, top_n=0)


def test_scoped_orders_is_union_of_single_scopes(spark, root):
    regions, types = [41000001, 41000003], [900001, 900002, 20000000]
    whole = market.scoped_orders(spark, root, regions, types)
    parts = None
    for r in regions:
        for t in types:
            one = market.scoped_orders(spark, root, [r], [t])
            parts = one if parts is None else parts.unionAll(one)
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0
    assert market.scoped_orders(spark, root, [], types).count() == 0


def test_approximate_watchlist_bounds(spark, root):
    exact = {(r.region_id, r.type_id): r.total_volume
             for r in market.listed_volume(spark, root).collect()}
    got = approx.approx_watchlist(spark, root).collect()
    by_region = {}
    for (region, t), v in exact.items():
        by_region.setdefault(region, []).append((v, t))
    for r in got:
        true = exact[(r.region_id, r.type_id)]
        assert abs(r.est_volume - true) <= 0.01 * true
    returned = {(r.region_id, r.type_id) for r in got}
    for region, vals in by_region.items():
        vals.sort(key=lambda x: (-x[0], x[1]))
        if len(vals) <= 50:
            assert all((region, t) in returned for _, t in vals)
        else:
            cut = vals[49][0]
            assert all((region, t) in returned for v, t in vals if v > 1.01 * cut)


def test_approximate_distinct_within_five_percent(spark, root):
    exact = {r.region_id: (r.n, r.c) for r in tables.subscriptions(spark, root).groupBy("region_id").agg(
        F.count_distinct("subscriber_id").alias("n"), F.count(F.lit(1)).alias("c")).collect()}
    for r in approx.approx_distinct_subscribers(spark, root).collect():
        n, c = exact[r.region_id]
        assert abs(r.est_subscribers - n) <= 0.05 * n
        assert r.copies == c


def _simulate(base, log):
    counts = dict(base)
    out = {}
    for seq, pair, action in sorted(log):
        c = counts.get(pair, 0)
        a = (action or "").strip().lower()
        if a == "add":
            counts[pair] = c + 1
        elif a == "remove" and c > 0:
            counts[pair] = c - 1
        out[seq] = (counts.get(pair, 0) != c, counts.get(pair, 0))
    return out


def test_poll_health_outcomes_add_up(spark, root):
    from tradewind.plans import polls
    for r in polls.poll_health_report(spark, root).collect():
        assert r.ok + r.empty + r.bad_json + r.wrong_shape + r.no_body + r.http_error == r.polls
        assert r.rows >= r.polls


def test_signal_summary_adds_up(spark, root):
    for r in pricing.signal_summary(spark, root).collect():
        assert r.priced_today + r.priced_yesterday + r.no_price == r.watched
        assert r.good + r.not_good + r.no_baseline + r.no_price == r.watched


def test_quote_quarantine_holds_every_row_of_unpriced_keys(spark, root, scratch_dir):
    priced = pricing.quote_quarantine_job(spark, root, out=scratch_dir)
    quarantined = spark.read.parquet(f"{scratch_dir}/quarantine").drop("version")
    watched = market.watchlist(spark, root).select("region_id", "type_id")
    unpriced = watched.join(priced.select("region_id", "type_id"), ["region_id", "type_id"], "left_anti")
    expected = tables.market_orders(spark, root).join(unpriced, ["region_id", "type_id"], "left_semi")
    assert quarantined.count() == expected.count()
    assert quarantined.join(priced.select("region_id", "type_id"), ["region_id", "type_id"], "left_semi").count() == 0
    assert {r.reason for r in quarantined.select("reason").distinct().collect()} == {"no_quote"}
