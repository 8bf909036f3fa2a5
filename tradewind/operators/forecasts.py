"""Forecasts of next week's daily average prices, learned from archived history.

Each item is described by its price level over its last traded week, the four
weeks up to it and all its past, as means of logarithms. One model for all items
says how far next week's level lies from the long-run one, given how far the
recent ones do. It is fitted by least squares on all weeks but the last before
the cut; that last week decides whether the model or a plain level is used.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.plans.sizing import materialize

KEY = ["region_id", "type_id"]
DAYS_AHEAD = 7


def weekly_levels(archive: DataFrame, cut: dt.date) -> DataFrame:
    """Price levels of every item up to each week it traded in, and what the week after it brought.

    Weeks are counted back from ``cut``; ``next_level`` and ``next_days`` are
    null unless the item traded in the very next week.
    """
    priced = archive.filter((F.col("date") <= F.lit(cut)) & (F.col("average") > 0) & (F.col("average") < float("inf")))
    weeks = (priced.withColumn("week", -F.floor(F.datediff(F.lit(cut), "date") / 7))
             .groupBy(*KEY, "week").agg(F.sum(F.ln("average")).alias("total"), F.count("*").alias("days")))
    past = Window.partitionBy(*KEY).orderBy("week")

    def level(weeks_back: int) -> Column:
        reach = past.rangeBetween(weeks_back, 0)
        return F.sum("total").over(reach) / F.sum("days").over(reach)

    follows = F.lead("week").over(past) == F.col("week") + 1
    return weeks.select(*KEY, "week", level(0).alias("week_level"), level(-3).alias("month_level"),
                        level(Window.unboundedPreceding).alias("long_level"),
                        F.when(follows, F.lead("total").over(past) / F.lead("days").over(past)).alias("next_level"),
                        F.when(follows, F.lead("days").over(past)).alias("next_days"))


def fit_weights(levels: DataFrame) -> list[float]:
    """Least-squares weights of (one, week, month) for next week's distance from the long-run level."""
    features = [F.lit(1.0), F.col("week_level") - F.col("long_level"), F.col("month_level") - F.col("long_level")]
    columns = [*features, F.col("next_level") - F.col("long_level")]
    products = levels.filter("next_level IS NOT NULL").agg(
        *[F.coalesce(F.sum(a * b * F.col("next_days")), F.lit(0.0)) for a in features for b in columns]).first()
    table = np.array(products, dtype=float).reshape(len(features), len(columns))
    return np.linalg.lstsq(table[:, :-1], table[:, -1], rcond=None)[0].tolist()


def forecast_prices(archive: DataFrame, cut: dt.date) -> DataFrame:
    """region_id, type_id, date and forecast_price for each of the seven days after ``cut``.

    ``archive`` has one row per region, item and date. Every item with a finite
    average up to ``cut`` gets a forecast; one that never had a positive price
    keeps its mean. Nothing dated after ``cut`` is read.
    """
    known = archive.filter((F.col("date") <= F.lit(cut)) & (F.abs("average") < float("inf")))
    levels = materialize(weekly_levels(known, cut))
    one, week, month = fit_weights(levels.filter("week < -1"))
    away = one + week * (F.col("week_level") - F.col("long_level")) + month * (F.col("month_level") - F.col("long_level"))
    candidates = {"model": F.exp(F.col("long_level") + away), "long": F.exp("long_level"),
                  "month": F.exp("month_level"), "week": F.exp("week_level")}
    last_week = known.filter((F.col("date") > F.lit(cut - dt.timedelta(days=7))) & (F.col("average") > 0))
    tried = last_week.select(*KEY, "average").join(levels.filter("week = -1"), KEY).agg(
        *[median_error(c).alias(name) for name, c in candidates.items()]).first().asDict()
    chosen = candidates[min(tried, key=lambda name: (tried[name] is None, tried[name] or 0.0))]

    newest = levels.withColumn("price", chosen).groupBy(*KEY).agg(F.max_by("price", "week").alias("price"))
    days = F.sequence(F.lit(cut + dt.timedelta(days=1)), F.lit(cut + dt.timedelta(days=DAYS_AHEAD)))
    return (known.groupBy(*KEY).agg(F.avg("average").alias("mean")).join(newest, KEY, "left")
            .select(*KEY, F.explode(days).alias("date"), F.coalesce("price", "mean").alias("forecast_price")))


def median_error(forecast: Column | str) -> Column:
    """Median distance of a forecast from ``average``, as a share of it."""
    f = F.col(forecast) if isinstance(forecast, str) else forecast
    return F.percentile_approx(F.abs(f - F.col("average")) / F.col("average"), 0.5, 100_000)
