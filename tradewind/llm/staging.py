"""Reading the text tables and staging intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.session import prepare, work_dir

# Texts vary widely in length, so batches for Python are cut by bytes as well as by rows.
BATCH_BYTES = "16m"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table of texts, as it is."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table once under the session's shared work folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not the work before
    it. Each call takes a folder of its own.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/staged/{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it is."""
    return F.translate(text, UPPER, LOWER)
