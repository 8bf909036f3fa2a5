"""Hauls, fetch plans, payoffs and forecasts against plain loops and their laws."""

import datetime as dt
import os
import random
import statistics

from pyspark.sql import functions as F

from tests.frames import history_frame, orders_frame
from tradewind.operators import baselines, forecasts, hauls, history, payoff
from tradewind.plans import fetching, pricing
from tradewind.sources import tables


def unit_by_unit(orders):
    """{(item, from, to): (units, cost, revenue)} with one list entry for each unit."""
    books = {}
    for region, item, _, _, price, left, _, buy in orders:
        books.setdefault((item, region, buy), []).extend([price] * left)
    out = {}
    for (item, source, buy), asks in books.items():
        for (other, target, wants), bids in books.items():
            if not buy and wants and other == item and target != source:
                deals = [(a, b) for a, b in zip(sorted(asks), sorted(bids, reverse=True)) if a < b]
                if deals:
                    out[item, source, target] = (len(deals), round(sum(a for a, _ in deals), 6), round(sum(b for _, b in deals), 6))
    return out


def test_hauls_equal_a_match_of_single_units(spark):
    rng = random.Random(5)
    orders = [(rng.randrange(4), rng.randrange(3), i, None, float(rng.randrange(1, 12)), rng.randrange(1, 6), 9, rng.random() < 0.5)
              for i in range(200)]
    # Made-up orders that can't trade: sold out, free, without a price or with an endless one.
    odd = [(0, 0, 900, None, 1.0, 0, 9, False), (0, 0, 901, None, 0.0, 5, 9, False), (0, 0, 902, None, None, 5, 9, False),
           (1, 0, 903, None, float("inf"), 5, 9, True), (1, 0, 904, None, float("nan"), 5, 9, True)]
    found = hauls.haul_profit(orders_frame(spark, orders + odd)).collect()
    assert {(r.type_id, r.from_region, r.to_region): (r.units, round(r.cost, 6), round(r.revenue, 6)) for r in found} == unit_by_unit(orders)
    assert all(r.profit == r.revenue - r.cost for r in found)
    assert hauls.haul_profit(orders_frame(spark, orders).filter("false")).count() == 0


def test_landing_what_the_plan_asks_for_empties_it(spark, data_dir):
    root, day = os.path.join(data_dir, "odd"), dt.date(2025, 1, 31)
    plan = fetching.fetch_plan_job(spark, root)
    wanted = plan.select("request", "region_id", "type_id")
    at = F.lit("2025-01-31 10:00:00").cast("timestamp")
    watched = wanted.filter("request <> 'item'").select("region_id", "type_id").distinct()
    polls, past, items = (tables.read_table(spark, root, n) for n in ("order_polls", "price_history", "item_types"))
    # Made-up answers: an empty book, a row of history and a name for everything asked for.
    new_polls = wanted.filter("request = 'orders'").select(
        F.lit(1).cast("long").alias("poll_id"), "region_id", "type_id", at.alias("polled_at"), at.alias("landed_at"),
        F.lit(200).alias("status"), F.lit("[]").alias("body"))
    new_history = (wanted.filter("request = 'history'").select("region_id", "type_id", at.alias("fetched_at"))
                   .withColumn("date", F.lit(day)))
    new_items = wanted.filter("request = 'item'").select("type_id", F.lit("named").alias("name"))
    args = [polls.unionByName(new_polls), past.unionByName(new_history, allowMissingColumns=True),
            items.unionByName(new_items, allowMissingColumns=True)]
    assert plan.count() > 0
    assert fetching.missing_requests(watched, *args, day).count() == 0


def test_payoff_looks_only_at_the_days_after(spark):
    signals = spark.createDataFrame([(1, 1, dt.date(2025, 1, 1), 10.0), (1, 2, dt.date(2025, 1, 1), 0.0), (2, 1, dt.date(2025, 1, 9), 5.0)],
                                    "region_id long, type_id long, as_of date, price double")
    past = history_frame(spark, [(1, 1, "2025-01-01", 99.0, 1), (1, 1, "2025-01-02", 11.0, 1), (1, 1, "2025-01-08", 12.0, 1),
                                 (1, 1, "2025-01-09", 99.0, 1), (1, 1, "2025-01-05", None, 1), (1, 2, "2025-01-03", 4.0, 1)])
    got = {(r.region_id, r.type_id): (r.later_days, r.later_avg, r.payoff_pct, r.paid_off)
           for r in payoff.later_prices(signals, past, 7).collect()}
    assert got == {(1, 1): (2, 11.5, 15.0, True), (1, 2): (1, 4.0, None, True), (2, 1): (0, None, None, None)}


def test_forecasts_beat_the_trailing_average_without_later_history(spark, data_dir, scratch_dir):
    root, cut = os.path.join(data_dir, "odd"), dt.date(2025, 1, 24)
    got = {tuple(r)[:3]: r.forecast_price for r in pricing.price_forecast_job(spark, root, cut, out=scratch_dir).collect()}
    rows = history.latest_fetch(tables.price_history(spark, root))
    known = {(r.region_id, r.type_id) for r in rows.filter("average IS NOT NULL AND date <= '2025-01-24'").collect()}
    assert set(got) == {(*k, cut + dt.timedelta(days=d)) for k in known for d in range(1, 8)}
    early = rows.filter("date <= '2025-01-24'")
    assert {tuple(r)[:3]: r.forecast_price for r in forecasts.forecast_prices(early, cut).collect()} == got
    trailing = {(r.region_id, r.type_id): r.avg_price
                for r in baselines.trailing_baseline(tables.price_history(spark, root), cut).collect() if r.avg_price is not None}
    later = [r for r in rows.filter("average > 0 AND date > '2025-01-24' AND date <= '2025-01-31'").collect()
             if (r.region_id, r.type_id) in trailing]
    errors = [statistics.median(abs(f(r) - r.average) / r.average for r in later)
              for f in (lambda r: got[r.region_id, r.type_id, r.date], lambda r: trailing[r.region_id, r.type_id])]
    report = spark.read.parquet(f"{scratch_dir}/errors").first()
    assert errors[0] < errors[1]
    assert abs(report.forecast_error - errors[0]) < 1e-4 and abs(report.trailing_error - errors[1]) < 1e-4


def test_items_without_a_positive_price_are_forecast_too(spark):
    rows = history_frame(spark, [(1, 1, "2025-01-20", 0.0, 1), (1, 2, "2024-10-01", 8.0, 1), (1, 3, "2025-01-20", None, 1)])
    got = {r.type_id: round(r.forecast_price, 9) for r in forecasts.forecast_prices(rows, dt.date(2025, 1, 24)).collect()}
    assert got == {1: 0.0, 2: 8.0}
    assert forecasts.forecast_prices(rows.filter("false"), dt.date(2025, 1, 24)).count() == 0
