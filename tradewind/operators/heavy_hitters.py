"""Each region's heaviest items by summed weight, in bounded memory.

A weighted Misra-Gries summary keeps at most ``k`` counters per region and an
error bound ``err``: every tracked counter undercounts its item by at most
``err``, and an untracked item weighs at most ``err``. Summaries merge by
adding counters and errors, then subtracting the (k+1)-th largest counter
from all counters (adding it to ``err``) and dropping those that fall to
zero, so per-partition summaries combine in any order.

The summary only proposes candidates. Their exact totals come from a second
pass restricted to the candidate keys, and a region is certified when its
error bound is at most (1 + e) times its top_n-th exact total: then every
item heavier than that is a candidate. Regions that cannot be certified are
aggregated exactly, so results never depend on luck.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.operators.watchlist import rank_top_n

# The summary functions run inside Spark tasks; ship them by value so tasks
# do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Counters kept per region, as a multiple of top_n.
COUNTERS_PER_ITEM = 20
# Partial summaries are merged in groups of this many before the final merge.
MERGE_FANOUT = 64

SUMMARY = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("type_id", T.LongType()),
    T.StructField("w", T.DoubleType()),
    T.StructField("err", T.DoubleType()),
])
_EMPTY = pd.DataFrame({"region_id": pd.Series(dtype="int64"), "type_id": pd.Series(dtype="int64"),
                       "w": pd.Series(dtype="float64"), "err": pd.Series(dtype="float64")})


def _merge(parts: pd.DataFrame, k: int) -> pd.DataFrame:
    """Merge summary rows (several summaries, any regions) into one of at most k counters per region.

    Rows with a NULL-like ``type_id`` of -1 carry only an error bound.
    """
    if parts.empty:
        return _EMPTY
    errs = parts.groupby("region_id")["err"].sum()
    counters = (parts[parts["type_id"] >= 0].groupby(["region_id", "type_id"], as_index=False)["w"].sum())
    out = []
    for region, g in counters.groupby("region_id"):
        err = float(errs.get(region, 0.0))
        if len(g) > k:
            g = g.nlargest(k + 1, "w")
            cut = float(g["w"].iloc[k])
            g = g.iloc[:k].assign(w=lambda x: x["w"] - cut)
            g = g[g["w"] > 0]
            err += cut
        out.append(g.assign(err=0.0))
        out.append(pd.DataFrame({"region_id": [region], "type_id": [-1], "w": [0.0], "err": [err]}))
    for region in set(errs.index) - set(counters["region_id"]):
        out.append(pd.DataFrame({"region_id": [region], "type_id": [-1], "w": [0.0], "err": [float(errs[region])]}))
    return pd.concat(out, ignore_index=True)[["region_id", "type_id", "w", "err"]]


def _partition_summaries(k: int):
    def summarize(batches):
        running = _EMPTY
        for pdf in batches:
            part = pdf.groupby(["region_id", "type_id"], as_index=False)["volume_total"].sum()
            part = part.rename(columns={"volume_total": "w"}).assign(err=0.0)
            running = _merge(pd.concat([running, part.astype({"w": "float64"})], ignore_index=True), k)
        yield running
    return summarize


def region_candidates(sells: DataFrame, k: int) -> DataFrame:
    """(region_id, type_id) candidates and each region's error bound ``err``.

    Each task summarizes its own rows, partial summaries merge in groups of
    ``MERGE_FANOUT`` and then per region, so no step holds more than
    MERGE_FANOUT * k counters of one region.
    """
    rows = sells.select("region_id", "type_id", F.col("volume_total").cast("long").alias("volume_total"))
    partial = rows.mapInPandas(_partition_summaries(k), SUMMARY)
    grouped = partial.withColumn("_g", F.pmod(F.spark_partition_id(), F.lit(MERGE_FANOUT)))
    level1 = grouped.groupBy("region_id", "_g").applyInPandas(lambda pdf: _merge(pdf.drop(columns="_g"), k), SUMMARY)
    return level1.groupBy("region_id").applyInPandas(lambda pdf: _merge(pdf, k), SUMMARY)


def approx_top_items(sells: DataFrame, top_n: int, error: float = 0.01) -> DataFrame:
    """Per region, the ``top_n`` items by summed ``volume_total`` with exact totals.

    Returns (region_id, type_id, est_volume, est_rank). Memory per task is
    bounded by the summary size; the exact pass touches only candidate keys
    (and whole regions only where the certificate fails).
    """
    k = COUNTERS_PER_ITEM * top_n
    summary = region_candidates(sells, k).checkpoint(eager=True)
    candidates = summary.filter(F.col("type_id") >= 0).select("region_id", "type_id")
    errors = summary.filter(F.col("type_id") < 0).select("region_id", "err")
    exact = (sells.join(F.broadcast(candidates), ["region_id", "type_id"], "left_semi")
             .groupBy("region_id", "type_id").agg(F.sum("volume_total").cast("double").alias("est_volume")))
    ranked = rank_top_n(exact, "est_volume", top_n, rank_col="est_rank").checkpoint(eager=True)
    nth = ranked.groupBy("region_id").agg(F.min("est_volume").alias("nth"), F.count(F.lit(1)).alias("n"))
    verdicts = errors.join(nth, "region_id", "left")
    certified = verdicts.filter((F.col("err") <= 0) | ((F.col("n") >= top_n) & (F.col("err") <= (1 + error) * F.col("nth"))))
    failed = [r.region_id for r in verdicts.join(certified.select("region_id"), "region_id", "left_anti").collect()]
    result = ranked.join(certified.select("region_id"), "region_id", "left_semi")
    if failed:
        totals = (sells.filter(F.col("region_id").isin(failed)).groupBy("region_id", "type_id")
                  .agg(F.sum("volume_total").cast("double").alias("est_volume")))
        result = result.unionByName(rank_top_n(totals, "est_volume", top_n, rank_col="est_rank"))
    return result.select("region_id", "type_id", "est_volume", "est_rank")
