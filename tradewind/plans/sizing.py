"""Size-checked broadcast joins and materialization of small results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.session import work_dir

# Salt buckets used when a "small" side turns out too large to broadcast.
SALT_BUCKETS = 64


def materialize(df: DataFrame) -> DataFrame:
    """Compute once and cut lineage with a reliable checkpoint.

    The checkpoint folder is the session's shared ``spark.checkpoint.dir``,
    so the result survives the loss of the executor that computed it.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
               max_rows: int = 2_000_000) -> DataFrame:
    """Join ``big`` with a side expected to be small, checking that it is.

    The small side is materialized and counted; within ``max_rows`` it is
    broadcast, so ``big`` is joined where it lies with no shuffle and no
    skew. Beyond that, both sides are joined on the key plus a salt: ``big``
    rows get a random bucket and ``small`` rows are repeated once per bucket,
    so a key holding most of ``big`` is still spread over many tasks. The
    salt is a hash of the row, so a retried task puts rows in the same bucket.
    """
    small = materialize(small)
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        return big.join(small, on, how)
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(SALT_BUCKETS)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
    return salted_big.join(salted_small, on + ["_salt"], how).drop("_salt")
