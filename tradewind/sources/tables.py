"""Batch and streaming readers for the landed tables.

A table lives at ``<root>/<name>.parquet``, a Parquet file or folder. Readers
apply the fixed schema from :mod:`tradewind.sources.schemas`, so a missing or
retyped column fails loudly instead of changing a job's results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tradewind.session import prepare
from tradewind.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    prepare(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as a stream of newly landed files.

    A folder table streams every file that lands in it. A table stored as a
    single file streams that file from its parent folder.
    """
    prepare(spark)
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return (reader.option("pathGlobFilter", os.path.basename(path))
                .parquet(os.path.dirname(path)))
    return reader.parquet(path)


def market_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_orders")


def price_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_history")


def item_types(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "item_types")


def order_polls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_polls")


def subscribers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subscribers")


def subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subscriptions")


def subscription_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subscription_log")
