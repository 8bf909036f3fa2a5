"""Poll ingest and feed health against a plain-Python parse of every landed poll."""

import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
from tradewind.plans import polls
from tradewind.streaming import jobs
from tradewind.sources import tables

ISSUED = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")


def _python_ingest(path):
    rows, seen = [], set()
    for p in pq.read_table(path).to_pylist():
        if p["poll_id"] in seen:
            continue
        seen.add(p["poll_id"])
        if p["status"] != 200 or p["body"] is None:
            continue
        try:
            body = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(body, list):
            continue
        for o in body:
            if isinstance(o, dict) and o.get("order_id") is not None and o.get("price") is not None:
                rows.append((p["poll_id"], o["order_id"], float(o["price"]), o.get("volume_remain")))
    return Counter(rows)


def test_ingest_matches_python_parse(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    got = polls.poll_ingest_job(spark, root, out=scratch_dir)
    have = Counter((r.poll_id, r.order_id, r.price, r.volume_remain)
                   for r in got.select("poll_id", "order_id", "price", "volume_remain").collect())
    assert have == _python_ingest(os.path.join(root, "order_polls.parquet"))
    bad = [r.issued for r in got.collect() if r.issued is not None]
    assert all(t.year >= 2000 for t in bad)


def test_rejected_polls_have_reasons(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    _, rejected = polls.accepted_orders_and_rejects(tables.order_polls(spark, root))
    reasons = {r.reason for r in rejected.collect()}
    assert reasons <= {"http_error", "no_body", "bad_json", "wrong_shape"}
    assert rejected.select("poll_id").distinct().count() == rejected.count()


def test_transitions_and_hourly_counts_follow_the_verdicts(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    v = [r.asDict() for r in jobs.stream_signal_job(spark, root, out=f"{scratch_dir}/v").collect()]
    want_t = set()
    by_key = {}
    for r in v:
        by_key.setdefault((r["region_id"], r["type_id"]), []).append(r)
    for seq in by_key.values():
        seq.sort(key=lambda r: (r["polled_at"], r["poll_id"]))
        prev = None
        for r in seq:
            if r["status"] == "GOOD" and prev != "GOOD":
                want_t.add((r["poll_id"], prev))
            prev = r["status"]
    got_t = {(r.poll_id, r.previous_status)
             for r in jobs.signal_transitions(spark, root, out=f"{scratch_dir}/t").collect()}
    assert got_t == want_t
    want_c = Counter()
    for r in v:
        hour = r["polled_at"].replace(minute=0, second=0, microsecond=0)
        want_c[(r["region_id"], hour, "judged")] += 1
        want_c[(r["region_id"], hour, "good")] += r["status"] == "GOOD"
        want_c[(r["region_id"], hour, "no_price")] += r["status"] == "NO_PRICE"
    got_c = Counter()
    for r in jobs.stream_alert_counts(spark, root, out=f"{scratch_dir}/c").collect():
        got_c[(r.region_id, r.window_start, "judged")] += r.judged
        got_c[(r.region_id, r.window_start, "good")] += r.good
        got_c[(r.region_id, r.window_start, "no_price")] += r.no_price
    assert +got_c == +want_c
