"""Bounded-memory top items: summary guarantees, certification and exact fallback."""

import random

import pandas as pd

from tradewind.operators import heavy_hitters as hh
from tradewind.operators.watchlist import rank_top_n


def _exact_top(rows, top_n):
    totals = {}
    for r, t, w in rows:
        totals[(r, t)] = totals.get((r, t), 0) + w
    out = {}
    for region in {r for r, _ in totals}:
        items = sorted(((w, t) for (rr, t), w in totals.items() if rr == region), key=lambda x: (-x[0], x[1]))
        out.update({(region, t): float(w) for w, t in items[:top_n]})
    return out, totals


def test_merged_summary_bounds_every_item():
    rng = random.Random(5)
    rows = [(1, rng.choice(range(60)) if rng.random() < 0.5 else rng.choice(range(5)), rng.randint(1, 9))
            for _ in range(3000)]
    chunks = [rows[i:i + 500] for i in range(0, len(rows), 500)]
    parts = []
    for chunk in chunks:
        pdf = pd.DataFrame(chunk, columns=["region_id", "type_id", "w"]).groupby(
            ["region_id", "type_id"], as_index=False)["w"].sum().astype({"w": "float64"}).assign(err=0.0)
        parts.append(hh._merge(pdf, 8))
    merged = hh._merge(pd.concat(parts, ignore_index=True), 8)
    err = float(merged[merged.type_id < 0].err.sum())
    counters = {int(t): w for t, w in zip(merged[merged.type_id >= 0].type_id, merged[merged.type_id >= 0].w)}
    _, totals = _exact_top(rows, 1)
    assert len(counters) <= 8
    for (_, t), true in totals.items():
        c = counters.get(t, 0.0)
        assert c <= true + 1e-9 and true <= c + err + 1e-9


def test_certified_and_fallback_regions_give_exact_top_items(spark, monkeypatch):
    monkeypatch.setattr(hh, "COUNTERS_PER_ITEM", 2)
    rng = random.Random(9)
    rows = []
    # Made-up listings: region 1 is dominated by a few items (certifiable), region 2 is flat (falls back).
    for _ in range(4000):
        rows.append((1, rng.choice([1, 2, 3]) if rng.random() < 0.8 else rng.randint(10, 400), rng.randint(1, 5)))
        rows.append((2, rng.randint(1, 300), 1))
    sells = spark.createDataFrame(rows, "region_id long, type_id long, volume_total long").repartition(6)
    got = {(r.region_id, r.type_id): (r.est_volume, r.est_rank)
           for r in hh.approx_top_items(sells, 3, 0.01).collect()}
    want, totals = _exact_top(rows, 3)
    assert {k: v for k, (v, _) in got.items()} == want
    exact = rank_top_n(spark.createDataFrame([(r, t, float(w)) for (r, t), w in totals.items()],
                                             "region_id long, type_id long, est_volume double"),
                       "est_volume", 3, rank_col="est_rank")
    assert {(r.region_id, r.type_id): r.est_rank for r in exact.collect()} == {k: rk for k, (_, rk) in got.items()}
