"""The previous row of each key in time order, without one task per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: list[str], time_col: str, tie_col: str,
                  carry: list[str], prefix: str = "prev_", bucket: str = "hour") -> DataFrame:
    """Add ``<prefix><c>`` for each ``c`` in ``carry``: the values of the row
    just before this one in (``time_col``, ``tie_col``) order within its key.

    A plain lag over the key would put every row of a busy key in one task.
    Rows are instead ordered within (key, time bucket); the first row of a
    bucket takes the last row of the key's nearest earlier bucket, found by
    a lag over one summary row per (key, bucket).
    """
    rec = F.struct(*[F.col(c).alias(c) for c in carry])
    b = df.withColumn("_bucket", F.date_trunc(bucket, time_col)).withColumn("_rec", rec)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(time_col, tie_col)
    b = b.withColumn("_prev_in", F.lag("_rec").over(inner))
    last = (b.groupBy(*keys, "_bucket")
            .agg(F.max(F.struct(F.col(time_col).alias("t"), F.col(tie_col).alias("i"), "_rec")).alias("_last")))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    carried = (last.withColumn("_prev_bucket", F.lag("_last._rec").over(across))
               .select(*keys, "_bucket", "_prev_bucket"))
    joined = b.join(carried, [*keys, "_bucket"])
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_bucket"))
    out = joined
    for c in carry:
        out = out.withColumn(f"{prefix}{c}", prev[c])
    return out.drop("_bucket", "_rec", "_prev_in", "_prev_bucket")
