"""What became of signals: prices traded in the days after them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.pricing import exact_mean_3

KEY = ["region_id", "type_id"]


def later_prices(signals: DataFrame, archive: DataFrame, days: int) -> DataFrame:
    """Each signal (region_id, type_id, as_of, price) with the mean price of the ``days`` days after it.

    ``archive`` has one row per region, item and date. A signal is spread over
    the dates it looks at, so it meets the archive on equal keys, and history
    only ever adds to a signal, never decides whether it is there.
    """
    traded = archive.filter("average IS NOT NULL").select(*KEY, "date", "average")
    ahead = F.explode(F.sequence(F.date_add("as_of", 1), F.date_add("as_of", days))).alias("date")
    later_avg = exact_mean_3("average")
    return (signals.select(*KEY, "as_of", "price", ahead).join(traded, [*KEY, "date"], "left")
            .groupBy(*KEY, "as_of", "price").agg(F.count("average").alias("later_days"), later_avg.alias("later_avg"))
            .withColumn("payoff_pct", F.try_divide(F.col("later_avg") - F.col("price"), F.col("price")) * 100)
            .withColumn("paid_off", F.col("later_avg") > F.col("price")))
