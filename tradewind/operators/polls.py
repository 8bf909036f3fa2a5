"""Views over polled order books: feed health and changes between polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.operators.sequence import with_previous
from tradewind.sources import polls as pl

KEY = ["region_id", "type_id"]


def poll_health(polls: DataFrame) -> DataFrame:
    """Daily outcome counts, duplicates and late landings per region.

    Each delivered row is judged where it lies, and its body goes no further.
    Rows are then counted per (poll_id, region, day), so copies of one poll
    are collapsed by a partial aggregate.
    """
    judged = polls.select("region_id", F.to_date("polled_at").alias("poll_date"), "poll_id", "landed_at", "polled_at",
                          pl.poll_outcome().alias("outcome"))
    tagged = (judged.groupBy("region_id", "poll_date", "poll_id")
              .agg(F.count(F.lit(1)).alias("copies"), F.first("outcome").alias("outcome"),
                   F.first("landed_at").alias("landed_at"), F.first("polled_at").alias("polled_at")))
    late = F.col("landed_at") > F.col("polled_at") + F.expr("INTERVAL 1 HOUR")

    def n(o):
        return F.count(F.when(F.col("outcome") == o, F.lit(1))).alias(o)

    return (tagged.groupBy("region_id", "poll_date")
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("polls"),
                 n(pl.OK), n(pl.EMPTY), n(pl.BAD_JSON), n(pl.WRONG_SHAPE), n(pl.NO_BODY), n(pl.HTTP_ERROR),
                 F.count(F.when(late, F.lit(1))).alias("late")))


def book_changes(accepted_polls: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Per poll after the first of its key: new, gone, changed and same orders.

    ``accepted_polls``: one row per accepted poll (poll_id, key, polled_at).
    ``order_rows``: its orders (poll_id, order_id, volume_remain, price).
    Each poll learns its predecessor from poll metadata only (see
    :func:`tradewind.operators.sequence.with_previous`);
    orders are then matched by a full outer join on (poll, order_id), where
    the previous poll's orders are re-keyed to the poll that follows it.
    """
    chain = (with_previous(accepted_polls.select("poll_id", *KEY, "polled_at"), KEY, "polled_at", "poll_id",
                           ["poll_id"])
             .filter(F.col("prev_poll_id").isNotNull())
             .select("poll_id", "prev_poll_id", *KEY))
    one = (order_rows.groupBy("poll_id", "order_id")
           .agg(F.min(F.struct(F.col("volume_remain").isNull().alias("unknown"), "volume_remain", "price")).alias("v"))
           .select("poll_id", "order_id", F.col("v.volume_remain").alias("vr"), F.col("v.price").alias("px")))
    cur = chain.join(one, "poll_id")
    prev = (chain.join(one.withColumnRenamed("poll_id", "prev_poll_id"), "prev_poll_id")
            .select("poll_id", "prev_poll_id", *KEY, "order_id",
                    F.col("vr").alias("vr0"), F.col("px").alias("px0")))
    both = (cur.withColumn("_c", F.lit(1))
            .join(prev.withColumn("_p", F.lit(1)), ["poll_id", "prev_poll_id", *KEY, "order_id"], "full_outer"))
    cur_flag = F.col("_c").isNotNull()
    prev_flag = F.col("_p").isNotNull()
    changed = ~(F.col("vr").eqNullSafe(F.col("vr0")) & F.col("px").eqNullSafe(F.col("px0")))
    change = (F.when(cur_flag & ~prev_flag, F.lit("new"))
              .when(~cur_flag & prev_flag, F.lit("gone"))
              .when(changed, F.lit("changed"))
              .otherwise(F.lit("same")))
    drop = F.col("vr0") - F.col("vr")
    filled = F.when(cur_flag & prev_flag & (drop > 0), drop).otherwise(F.lit(0))
    return both.select("poll_id", "prev_poll_id", *KEY, "order_id", change.alias("change"),
                       filled.cast("long").alias("filled"))
