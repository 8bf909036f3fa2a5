"""Landed tables as named views, for analysts who query them in SQL.

Jobs pass DataFrames and share no views; these helpers are for ad-hoc
Spark SQL over the same tables, with parameters bound by ``spark.sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.sources import tables
from tradewind.sources.schemas import TABLES


def register_views(spark: SparkSession, root: str, names: list[str] | None = None, prefix: str = "") -> list[str]:
    """Register each landed table under ``prefix`` and its own name; returns the views' names."""
    registered = []
    for name in names or list(TABLES):
        tables.read_table(spark, root, name).createOrReplaceTempView(prefix + name)
        registered.append(prefix + name)
    return registered


def drop_views(spark: SparkSession, names: list[str]) -> None:
    for name in names:
        spark.catalog.dropTempView(name)


def query(spark: SparkSession, root: str, sql: str, **params) -> DataFrame:
    """Run ``sql`` over the landed tables with named parameters (``:name``)."""
    register_views(spark, root)
    return spark.sql(sql, args=params or None)
