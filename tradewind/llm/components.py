"""Connected components of a large graph as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.staging import staged


def _stars(edges: DataFrame) -> DataFrame:
    """(u, v, least): every edge with the least of u and all its neighbours v."""
    least = edges.groupBy(F.col("u").alias("centre")).agg(F.min("v").alias("least"))
    return (edges.join(least, F.col("u") == F.col("centre"))
            .select("u", "v", F.least("u", "least").alias("least")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) other than a component's smallest.

    Large and small stars take turns: each node hands its neighbours on to the
    least of them, until every component is one star around its smallest node.
    Nothing is gathered for a node but a minimum.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .filter("u <> v").distinct(), "links")
    before = None
    while True:
        large = (_stars(edges.selectExpr("inline(array(struct(u, v), struct(v AS u, u AS v)))"))
                 .filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")))
        edges = staged(_stars(large).selectExpr("inline(array(struct(u, least AS v), struct(v AS u, least AS v)))")
                       .filter("u > v").distinct(), "stars")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
