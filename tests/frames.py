"""Small hand-built frames with the landed tables' schemas."""

from __future__ import annotations

import datetime as dt

from tradewind.sources import schemas


def orders_frame(spark, rows):
    """rows: (region_id, type_id, order_id, issued, price, volume_remain, volume_total, is_buy_order)."""
    full = [(oid, r, t, buy, issued, price, vr, vt, 1, 90, "region", 7001, 501)
            for (r, t, oid, issued, price, vr, vt, buy) in rows]
    return spark.createDataFrame(full, schemas.MARKET_ORDERS)


def history_frame(spark, rows):
    """rows: (region_id, type_id, date text, average, volume[, fetched_at])."""
    full = []
    for row in rows:
        r, t, d, avg, vol = row[:5]
        fetched = row[5] if len(row) > 5 else dt.datetime(2025, 2, 11)
        full.append((r, t, dt.date.fromisoformat(d), avg, avg or 0.0, avg or 0.0, 1, vol, fetched))
    return spark.createDataFrame(full, schemas.PRICE_HISTORY)


def log_frame(spark, rows):
    """rows: (region_id, subscriber_id, seq, action)."""
    return spark.createDataFrame([(seq, r, s, a, dt.datetime(2025, 1, 1)) for (r, s, seq, a) in rows],
                                 schemas.SUBSCRIPTION_LOG)


def subscriptions_frame(spark, rows):
    return spark.createDataFrame([(r, s, dt.datetime(2024, 12, 1)) for (r, s) in rows], schemas.SUBSCRIPTIONS)


def subscribers_frame(spark, ids):
    return spark.createDataFrame([(i, f"Trader {i}", f"{i}@example.com", dt.datetime(2024, 1, 1)) for i in ids],
                                 schemas.SUBSCRIBERS)
