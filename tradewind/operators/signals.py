"""Buy signals: each watched item's quote against its discounted baseline."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.pricing import GOOD, target_price, verdict
from tradewind.functions.text import display_name

KEY = ["region_id", "type_id"]

SIGNAL_COLUMNS = ["region_id", "type_id", "as_of", "rank", "price", "issued", "avg_price",
                  "traded_volume", "target_price", "is_good", "status"]


def judge_quoted(watched: DataFrame, baselines: DataFrame, as_of: dt.date, discount_percent: float) -> DataFrame:
    """Verdicts of watched keys that already carry ``price`` and ``issued`` (NULL when unquoted)."""
    b = baselines.select(*KEY, "avg_price", "traded_volume")
    joined = watched.select(*KEY, "rank", "price", "issued").join(b, KEY, "left")
    target = target_price("avg_price", discount_percent)
    status = verdict("price", "avg_price", target)
    return joined.select(*KEY, F.lit(as_of).alias("as_of"), "rank", "price", "issued", "avg_price",
                         "traded_volume", target.alias("target_price"),
                         (status == F.lit(GOOD)).alias("is_good"), status.alias("status"))


def judge_daily(watched: DataFrame, quotes: DataFrame, baselines: DataFrame,
                first_day: dt.date, last_day: dt.date, discount_percent: float) -> DataFrame:
    """Verdicts of every watched key on every day of a range.

    ``quotes`` and ``baselines`` carry ``as_of``. The watched keys are
    repeated once per day of the range, a fixed number of copies.
    """
    days = watched.select(*KEY, F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("as_of"))
    k = KEY + ["as_of"]
    joined = (days.join(quotes.select(*k, "price"), k, "left")
              .join(baselines.select(*k, "avg_price"), k, "left"))
    target = target_price("avg_price", discount_percent)
    return joined.select(*k, "price", "avg_price", target.alias("target_price"),
                         verdict("price", "avg_price", target).alias("status"))


def item_catalog(items: DataFrame) -> DataFrame:
    """One row per item with a display name (trimmed, or the unknown-item name)."""
    return items.select("type_id", display_name("name").alias("name"), "description", "published")


def name_signals(signals: DataFrame, items: DataFrame, discount_percent: float) -> DataFrame:
    """Attach display name, description and the discount used to each signal."""
    cat = items.select("type_id", F.col("name").alias("_name"), "description")
    return (signals.join(cat, "type_id", "left")
            .select(*KEY, display_name("_name").alias("item_name"), "description",
                    F.lit(float(discount_percent)).alias("discount_percent"),
                    "price", "avg_price", "target_price", "status"))
