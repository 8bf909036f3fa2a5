"""Poll parsing, quarantine and book changes on small hand-built polls."""

import datetime as dt
import json

from tradewind.operators import polls as po
from tradewind.sources import schemas


def _order(oid, price, vr, issued="2025-01-31T10:00:00Z", buy=False):
    return {"duration": 7, "is_buy_order": buy, "issued": issued, "location_id": 1, "min_volume": 1,
            "order_id": oid, "price": price, "range": "region", "system_id": 2, "type_id": 9,
            "volume_remain": vr, "volume_total": 10}


def _poll(pid, minute, body, status=200, key=(1, 9), late_hours=0):
    at = dt.datetime(2025, 1, 31, 12, minute)
    return (pid, key[0], key[1], at, at + dt.timedelta(hours=late_hours), status, body)


def _polls(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDER_POLLS)


def test_health_counts_outcomes_duplicates_and_late(spark):
    rows = [_poll(1, 0, "[]"), _poll(1, 0, "[]"), _poll(2, 1, json.dumps([_order(1, 1.0, 1)]), late_hours=3),
            _poll(3, 2, "[1"), _poll(4, 3, '"x"'), _poll(5, 4, None), _poll(6, 5, "[]", status=420)]
    r = po.poll_health(_polls(spark, rows)).first()
    assert (r.rows, r.polls) == (7, 6)
    assert (r.ok, r.empty, r.bad_json, r.wrong_shape, r.no_body, r.http_error, r.late) == (1, 1, 1, 1, 1, 1, 1)


def _brute_changes(polls):
    """Reference: compare each poll with the previous one of its key, in Python."""
    out = {}
    by_key = {}
    for pid, at, books in polls:
        by_key.setdefault((1, 9), []).append((at, pid, books))
    for _, seq in by_key.items():
        seq.sort()
        for (_, prev_id, prev), (_, pid, cur) in zip(seq, seq[1:]):
            for oid in set(prev) | set(cur):
                if oid not in prev:
                    out[(pid, oid)] = ("new", 0)
                elif oid not in cur:
                    out[(pid, oid)] = ("gone", 0)
                else:
                    (v0, p0), (v1, p1) = prev[oid], cur[oid]
                    kind = "changed" if (v0, p0) != (v1, p1) else "same"
                    out[(pid, oid)] = (kind, max(v0 - v1, 0))
    return out


def test_replayed_micro_batch_replaces_its_own_output(spark, scratch_dir):
    from tradewind.streaming import jobs
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    write = jobs._batch_writer(f"{scratch_dir}/out")
    write(rows, 3)
    write(rows, 3)
    write(rows.limit(1), 4)
    assert jobs._read_batches(spark, f"{scratch_dir}/out", rows.schema).count() == 3
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 5
