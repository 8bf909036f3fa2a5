"""Hand-derived edge cases: boundaries, ties and missing data."""

import datetime as dt

import pytest

from tests.frames import history_frame, orders_frame
from tradewind.operators import quotes as qt
from tradewind.plans.pricing import signals

AS_OF = dt.date(2025, 2, 9)

ORDERS = [
    (1, 1, 101, "2025-02-09T08:00:00Z", 80.0, 5, 10, False),
    (1, 1, 102, "2025-02-09T19:00:00Z", 99.0, 5, 10, False),
    (1, 2, 201, "2025-02-09T12:00:00Z", 16.0, 1, 30, False),
    (1, 2, 202, "2025-02-09T12:00:00Z", 14.55, 1, 30, False),
    (1, 3, 301, "2025-02-09T10:00:00Z", 10.0, 0, 50, False),
    (1, 3, 302, "2025-02-08T00:00:00Z", 90.0, 2, 10, False),
    (1, 3, 303, "2025-02-09T11:00:00Z", 5.0, 9, 900, True),
    (1, 4, 401, "2025-02-07T23:59:59Z", 1.0, 3, 5, False),
    (1, 4, 402, "2025-02-10T00:00:00Z", 1.0, 3, 5, False),
    (1, 5, 501, "2025-02-09T00:00:00Z", 50.0, 1, 2, False),
    (1, 5, 502, "2025-02-08T23:59:59Z", 40.0, 1, 2, False),
    (2, 1, 601, "2025-02-09T09:00:00Z", 99.0, 1, 7, False),
]

HISTORY = [
    (1, 1, "2025-02-01", 1000.0, 1), (1, 1, "2025-02-02", 90.0, 1000), (1, 1, "2025-02-09", 110.0, 10),
    (1, 1, "2025-02-10", 1000.0, 1), (1, 2, "2025-02-08", 15.0, 4), (1, 3, "2025-02-05", 100.0, 1),
    (1, 3, "2025-02-06", 100.0, 2), (1, 3, "2025-02-07", 100.02, 3), (1, 4, "2025-02-08", 100.0, 1),
    (1, 5, "2025-01-31", 100.0, 1), (2, 1, "2025-02-08", 200.0, 8),
]

# region, type: total_volume, rank, newest_price, lowest_price, avg_price, traded_volume, status
EXPECTED = {
    (1, 1): (20, 3, 99.0, 80.0, 100.0, 1010, "NOT_GOOD"),
    (1, 2): (60, 1, 14.55, 14.55, 15.0, 4, "GOOD"),
    (1, 3): (60, 2, 90.0, 90.0, 100.007, 6, "GOOD"),
    (1, 4): (10, 4, None, None, 100.0, 1, "NO_PRICE"),
    (1, 5): (4, 5, 50.0, 50.0, None, None, "NO_BASELINE"),
    (2, 1): (7, 1, 99.0, 99.0, 200.0, 8, "GOOD"),
}

LOG = [("1", "a", 1, "add"), ("1", "a", 2, "add"), ("1", "a", 3, "remove"), ("1", "b", 4, "remove"),
       ("1", "b", 5, "add"), ("1", "c", 6, "add"), ("1", "c", 7, "remove"), ("2", "a", 8, "add"),
       ("2", "a", 9, "add")]
# seq: (applied, copies)
LOG_EXPECTED = {1: (True, 1), 2: (True, 2), 3: (True, 1), 4: (False, 0), 5: (True, 1), 6: (True, 1),
                7: (True, 0), 8: (True, 1), 9: (True, 2)}


@pytest.fixture()
def golden_signals(spark):
    orders = orders_frame(spark, ORDERS)
    history = history_frame(spark, HISTORY)
    return orders, history, signals(orders, history, AS_OF, 50, 3.0)


def test_signals_pin_boundaries_and_ties(spark, golden_signals):
    orders, _, sig = golden_signals
    lowest = {(r.region_id, r.type_id): r.price for r in qt.lowest_quote(orders, AS_OF).collect()}
    got = {(r.region_id, r.type_id): r for r in sig.collect()}
    assert set(got) == set(EXPECTED)
    for key, (total, rank, newest, low, avg, vol, status) in EXPECTED.items():
        row = got[key]
        assert row.rank == rank, key
        assert row.price == newest, key
        assert lowest.get(key) == low, key
        assert row.avg_price == avg, key
        assert row.traded_volume == vol, key
        assert row.status == status, key
        assert row.is_good == (status == "GOOD")


def test_target_uses_subtraction_form(spark, golden_signals):
    _, _, sig = golden_signals
    row = sig.filter("region_id = 1 AND type_id = 2").first()
    assert row.target_price == 15.0 - 15.0 * 3.0 / 100
    assert row.price <= row.target_price
