"""Each job against a DuckDB statement of the same result over the same tables."""

import os

import pytest

from tests.compare import assert_same
from tradewind.plans import alerting, approx, audience, fetching, history, lookup, market, polls, pricing

CASES = [
    (market.listed_volume, market.LISTED_VOLUME_SQL),
    (market.watchlist_job, market.WATCHLIST_SQL),
    (market.scoped_orders, market.SCOPED_ORDERS_SQL),
    (market.orders_on_day, market.ORDERS_ON_DAY_SQL),
    (market.validate_orders, market.UNUSABLE_ORDERS_SQL),
    (market.bid_ask_spread, market.BID_ASK_SPREAD_SQL),
    (market.market_depth, market.MARKET_DEPTH_SQL),
    (market.price_outlier_orders, market.PRICE_OUTLIER_ORDERS_SQL),
    (pricing.current_quote, pricing.CURRENT_QUOTE_SQL),
    (pricing.lowest_quote, pricing.LOWEST_QUOTE_SQL),
    (pricing.newest_order_of_day, pricing.NEWEST_ORDER_OF_DAY_SQL),
    (pricing.trailing_baseline, pricing.TRAILING_BASELINE_SQL),
    (pricing.history_in_range, pricing.HISTORY_IN_RANGE_SQL),
    (pricing.rolling_baseline, pricing.ROLLING_BASELINE_SQL),
    (pricing.weighted_baseline, pricing.WEIGHTED_BASELINE_SQL),
    (pricing.signal_job, pricing.SIGNALS_SQL),
    (pricing.quote_or_infinity, pricing.QUOTE_OR_INFINITY_SQL),
    (pricing.unpriced_watched_orders, pricing.UNPRICED_WATCHED_ORDERS_SQL),
    (pricing.quote_quarantine_job, pricing.WATCHED_QUOTES_SQL),
    (pricing.signal_summary, pricing.SIGNAL_SUMMARY_SQL),
    (pricing.discount_sweep, pricing.DISCOUNT_SWEEP_SQL),
    (pricing.cross_region_price_gap, pricing.CROSS_REGION_PRICE_GAP_SQL),
    (pricing.baseline_coverage, pricing.BASELINE_COVERAGE_SQL),
    (pricing.baseline_trend, pricing.BASELINE_TREND_SQL),
    (pricing.quote_mode_compare, pricing.QUOTE_MODE_COMPARE_SQL),
    (pricing.named_signals, pricing.NAMED_SIGNALS_SQL),
    (pricing.item_catalog, pricing.ITEM_CATALOG_SQL),
    (pricing.signal_backtest, pricing.SIGNAL_BACKTEST_SQL),
    (pricing.quote_staleness, pricing.QUOTE_STALENESS_SQL),
    (pricing.price_volatility, pricing.PRICE_VOLATILITY_SQL),
    (pricing.signal_payoff_job, pricing.SIGNAL_PAYOFF_SQL),
    (fetching.fetch_plan_job, fetching.FETCH_PLAN_SQL),
    (market.haul_profit_job, market.HAUL_PROFIT_SQL),
    (history.history_archive_job, history.HISTORY_ARCHIVE_SQL),
    (history.traded_value_by_region_day, history.TRADED_VALUE_BY_REGION_DAY_SQL),
    (history.weekly_history_rollup, history.WEEKLY_HISTORY_ROLLUP_SQL),
    (history.most_traded_items, history.MOST_TRADED_ITEMS_SQL),
    (audience.subscribe, audience.SUBSCRIBE_SQL),
    (audience.unsubscribe, audience.UNSUBSCRIBE_SQL),
    (audience.subscription_outcomes, audience.SUBSCRIPTION_OUTCOMES_SQL),
    (audience.subscription_merge_job, audience.SUBSCRIPTION_MERGE_SQL),
    (audience.orphan_subscriptions, audience.ORPHAN_SUBSCRIPTIONS_SQL),
    (audience.region_audience, audience.REGION_AUDIENCE_SQL),
    (audience.subscriber_email_check, audience.SUBSCRIBER_EMAIL_CHECK_SQL),
    (alerting.alert_volume_report, alerting.ALERT_VOLUME_REPORT_SQL),
    (alerting.subscriber_alert_digest, alerting.SUBSCRIBER_ALERT_DIGEST_SQL),
    (alerting.subscriber_region_overlap, alerting.SUBSCRIBER_REGION_OVERLAP_SQL),
    (alerting.alert_delivery_status, alerting.ALERT_DELIVERY_STATUS_SQL),
    (lookup.item_price_lookup, lookup.ITEM_PRICE_LOOKUP_SQL),
    (polls.poll_health_report, polls.POLL_HEALTH_REPORT_SQL),
    (approx.approx_price_quantiles, approx.APPROX_PRICE_QUANTILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_restatement(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), root, sql)


def test_order_dedup_matches_restatement(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = market.order_book_dedup(spark, root).select("order_id", "volume_remain", "price", "issued", "copies")
    assert_same(got, root, market.ORDER_BOOK_DEDUP_SQL)


def test_alert_rows_match_restatement(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = alerting.alert_job(spark, root).select(
        "region_id", "type_id", "subscriber_id", "copy", "as_of", "item_name", "subscriber_name",
        "email_address", "price", "avg_price", "target_price")
    assert_same(got, root, alerting.ALERT_ROWS_SQL)


def test_daily_run_alerts_match_restatement(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    got = alerting.daily_alert_run(spark, root, out=scratch_dir).select(
        "region_id", "type_id", "subscriber_id", "copy", "as_of", "item_name", "subscriber_name",
        "email_address", "price", "avg_price", "target_price")
    assert_same(got, root, alerting.DAILY_ALERT_ROWS_SQL)
