"""Fixed schemas of the landed tables and of one order inside a poll body.

Reading with a declared schema keeps jobs independent of schema inference and
lets Spark prune columns and push filters into the Parquet scan.
"""

from pyspark.sql import types as T

MARKET_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("type_id", T.LongType()),
    T.StructField("is_buy_order", T.BooleanType()),
    T.StructField("issued", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume_remain", T.LongType()),
    T.StructField("volume_total", T.LongType()),
    T.StructField("min_volume", T.LongType()),
    T.StructField("duration", T.LongType()),
    T.StructField("range", T.StringType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("system_id", T.LongType()),
])

PRICE_HISTORY = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("type_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("average", T.DoubleType()),
    T.StructField("highest", T.DoubleType()),
    T.StructField("lowest", T.DoubleType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

ITEM_TYPES = T.StructType([
    T.StructField("type_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("packaged_volume", T.DoubleType()),
    T.StructField("published", T.BooleanType()),
])

ORDER_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("type_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SUBSCRIBERS = T.StructType([
    T.StructField("subscriber_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email_address", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

SUBSCRIPTIONS = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("subscriber_id", T.StringType()),
    T.StructField("subscribed_at", T.TimestampType()),
])

SUBSCRIPTION_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("subscriber_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

ALERT_OUTBOX = T.StructType([
    T.StructField("alert_id", T.LongType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("type_id", T.LongType()),
    T.StructField("subscriber_id", T.StringType()),
    T.StructField("copy", T.IntegerType()),
    T.StructField("queued_at", T.TimestampType()),
])

DELIVERY_LOG = T.StructType([
    T.StructField("alert_id", T.LongType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("outcome", T.StringType()),
])

# One element of a poll body: the 12 fields of a market order as the market
# service sends them (the region is not part of the element).
POLLED_ORDER = T.StructType([
    T.StructField("duration", T.LongType()),
    T.StructField("is_buy_order", T.BooleanType()),
    T.StructField("issued", T.StringType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("min_volume", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("range", T.StringType()),
    T.StructField("system_id", T.LongType()),
    T.StructField("type_id", T.LongType()),
    T.StructField("volume_remain", T.LongType()),
    T.StructField("volume_total", T.LongType()),
])

TABLES = {
    "market_orders": MARKET_ORDERS,
    "price_history": PRICE_HISTORY,
    "item_types": ITEM_TYPES,
    "order_polls": ORDER_POLLS,
    "subscribers": SUBSCRIBERS,
    "subscriptions": SUBSCRIPTIONS,
    "subscription_log": SUBSCRIPTION_LOG,
    "alert_outbox": ALERT_OUTBOX,
    "delivery_log": DELIVERY_LOG,
}
