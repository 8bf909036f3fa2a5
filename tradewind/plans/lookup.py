"""Item lookup by name, over named views of the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind import settings
from tradewind.operators import baselines as bl
from tradewind.operators import quotes as qt
from tradewind.operators import signals as sg
from tradewind.plans import pricing
from tradewind.sources.views import drop_views, register_views

# The search text is a bound value, so each of its characters stands for itself.
_LOOKUP = """
SELECT i.type_id, q.region_id, i.name AS item_name, q.price, b.avg_price
FROM {items} i JOIN {quotes} q ON q.type_id = i.type_id
LEFT JOIN {baselines} b ON b.region_id = q.region_id AND b.type_id = q.type_id
WHERE contains(lower(i.name), lower(:search))
"""

ITEM_PRICE_LOOKUP_SQL = f"""
SELECT i.type_id, q.region_id, i.name AS item_name, q.price, b.avg_price
FROM ({pricing.ITEM_CATALOG_SQL}) i JOIN ({pricing.CURRENT_QUOTE_SQL}) q USING (type_id)
LEFT JOIN ({pricing.TRAILING_BASELINE_SQL}) b ON b.region_id = q.region_id AND b.type_id = q.type_id
WHERE contains(lower(i.name), 'drone frame')
"""


def item_price_lookup(spark: SparkSession, root: str, search: str = "drone frame", as_of=None) -> DataFrame:
    """Today's quote and trailing average, in every region, of items whose name contains ``search``.

    Case and white space around ``search`` are ignored; an empty text finds
    every item. The views it reads have names of their own and exist only while
    the query is built.
    """
    as_of = settings.as_date(as_of)
    views = register_views(spark, root, ["market_orders", "price_history", "item_types"], prefix="price_lookup_")
    orders, history, items = map(spark.table, views)
    try:
        return spark.sql(_LOOKUP, args={"search": search.strip()},
                         items=sg.item_catalog(items),
                         quotes=qt.current_quote(orders, as_of),
                         baselines=bl.trailing_baseline(history, as_of))
    finally:
        drop_views(spark, views)
