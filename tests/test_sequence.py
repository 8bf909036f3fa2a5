"""Previous row per key across time buckets, against a sorted walk in Python."""

import datetime as dt
import random

from tradewind.operators.sequence import with_previous


def test_previous_row_matches_a_sorted_walk(spark):
    rng = random.Random(3)
    start = dt.datetime(2025, 1, 30)
    rows = []
    for i in range(300):
        key = rng.choice([1, 2, 3])
        # A few hours stay empty; ties on time are broken by the id.
        at = start + dt.timedelta(minutes=rng.choice(range(0, 60 * 30, 7)))
        rows.append((i, key, at, rng.choice(["GOOD", "NOT_GOOD", "NO_PRICE"])))
    df = spark.createDataFrame(rows, "id long, k long, at timestamp, status string")
    got = {r.id: (r.prev_id, r.prev_status)
           for r in with_previous(df, ["k"], "at", "id", ["id", "status"]).collect()}
    want = {}
    for key in (1, 2, 3):
        seq = sorted((at, i, s) for i, k, at, s in rows if k == key)
        prev = (None, None)
        for at, i, s in seq:
            want[i] = prev
            prev = (i, s)
    assert got == want
