"""File sinks built on Spark's writers and commit protocol.

Outputs are never overwritten in place. A table that is "replaced" (an
outbox day, an archive region, a published watchlist) is written as a new
version beside the old ones: every write adds a ``version=`` partition under
each logical partition it covers, and readers take the newest version of
each logical partition. A rerun therefore never duplicates rows, readers see
either the old or the new version of a partition and never a mix, and no
file written by an earlier run is removed. Superseded versions stay until the
storage owner's retention removes them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_COL = "version"
_RECORD = "version string, replaces string"


def balanced(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    The rebalance hint shuffles by the partition columns and lets adaptive
    execution coalesce small groups and split large ones, so each output
    partition gets a few evenly sized files instead of one file per task,
    and a partition holding most rows is still written by many tasks.
    """
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def write_json_once(df: DataFrame, path: str) -> bool:
    """Write a small result as one file of JSON lines unless ``path`` already holds it.

    Returns True when this call wrote. An existing output (for example a
    watchlist written earlier for the same top_n) is left untouched. The file
    appears under its name only when it is whole, so a folder without one is
    what a stopped write left behind and is written again.
    """
    spark = df.sparkSession
    if path_exists(spark, path) and spark.read.schema(df.schema).json(path).inputFiles():
        return False
    df.coalesce(1).write.mode("append").json(path)
    return True


def new_version() -> str:
    """A version name that sorts by creation time and is unique."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:12]


def write_version(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet",
                  replaces: dict | None = None) -> str:
    """Write ``df`` as a new version of each logical partition it contains.

    ``replaces`` names partition values whose older rows this version replaces
    even where it has none itself: ``{"as_of": day}`` replaces all of that day,
    ``{}`` the whole table. Without it, partitions absent from ``df`` keep their
    current version. The version is recorded last; until then readers do not
    see it, so a write stopped halfway changes nothing. Returns its name.
    """
    version = new_version()
    (balanced(df, partition_cols).withColumn(VERSION_COL, F.lit(version))
     .write.mode("append").partitionBy(*partition_cols, VERSION_COL).format(fmt).save(path))
    _record(df.sparkSession, path, version, {} if replaces is None and not partition_cols else replaces)
    return version


def write_partition(df: DataFrame, path: str, values: dict) -> str:
    """Write ``df`` as the new version of the one logical partition ``values``, also if it has no rows.

    Each task writes the rows it has made: nothing is shuffled or sorted for the
    write, so a result far larger than its inputs takes disk once. ``df`` should
    come in partitions of even size. Returns the version's name.
    """
    version = new_version()
    folder = "/".join(f"{k}={v}" for k, v in [*values.items(), (VERSION_COL, version)])
    df.drop(*values).write.option("compression", "zstd").parquet(f"{path.rstrip('/')}/{folder}")
    _record(df.sparkSession, path, version, None)
    return version


def _record(spark: SparkSession, path: str, version: str, replaces: dict | None) -> None:
    scope = None if replaces is None else json.dumps({k: str(v) for k, v in replaces.items()})
    (spark.createDataFrame([(version, scope)], _RECORD).coalesce(1)
     .write.mode("append").parquet(_records(path)))


def _records(path: str) -> str:
    return f"{path.rstrip('/')}.versions"


def read_current(spark: SparkSession, path: str, schema: T.StructType, partition_cols: list[str],
                 fmt: str = "parquet") -> DataFrame:
    """The newest recorded version of every logical partition of a versioned table.

    Current versions are found from the records and the file listing (partition
    values in the paths, no data read) and applied as a filter on partition
    columns, so superseded versions' files are pruned, never opened.
    """
    full = T.StructType([f for f in schema.fields if f.name != VERSION_COL]
                        + [T.StructField(VERSION_COL, T.StringType())])
    if not path_exists(spark, _records(path)):
        return spark.createDataFrame([], schema)
    recorded = {r.version: r.replaces and json.loads(r.replaces)
                for r in spark.read.schema(_RECORD).parquet(_records(path)).collect()}
    table = spark.read.schema(full).format(fmt).load(path)
    latest: dict[tuple, str] = {}
    for file in table.inputFiles():
        values = dict(seg.split("=", 1) for seg in file.split("/") if "=" in seg)
        if values.get(VERSION_COL) not in recorded:
            continue
        key = tuple(values.get(c) for c in partition_cols)
        if values[VERSION_COL] > latest.get(key, ""):
            latest[key] = values[VERSION_COL]
    # The newest replacement of each scope hides older versions of all partitions inside it.
    scopes = {tuple(sorted(r.items())): v for v, r in sorted(recorded.items()) if r is not None}
    for scope, version in scopes.items():
        at = [(partition_cols.index(c), value) for c, value in scope]
        latest = {k: v for k, v in latest.items() if v >= version or any(k[i] != value for i, value in at)}
    names = [*partition_cols, VERSION_COL]
    if not latest:
        return table.limit(0).select(*schema.fieldNames())
    versions = sorted(set(latest.values()))
    types = {f.name: f.dataType for f in full.fields}
    current = spark.createDataFrame([(*key, v) for key, v in latest.items()],
                                    T.StructType([T.StructField(n, T.StringType()) for n in names]))
    current = current.select(*[F.col(n).cast(types[n]).alias(n) for n in names])
    pruned = table.filter(F.col(VERSION_COL).isin(versions))
    return pruned.join(F.broadcast(current), names, "left_semi").select(*schema.fieldNames())


def append_partitioned(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    balanced(df, partition_cols).write.mode("append").partitionBy(*partition_cols).format(fmt).save(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists. Resolving a fixed-schema reader lists the
    path without running a job, and fails when it is missing."""
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except Exception as exc:  # missing path
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def read_or_empty(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a stored table, or an empty frame of ``schema`` when none exists."""
    if path_exists(spark, path):
        return spark.read.schema(schema).format(fmt).load(path)
    return spark.createDataFrame([], schema)


# Partition values named in a literal filter; beyond this a join is used.
MAX_PRUNED_PARTITIONS = 10_000


def rows_in_partitions_of(stored: DataFrame, incoming: DataFrame, column: str) -> DataFrame:
    """Stored rows whose partition value ``column`` occurs in ``incoming``.

    A literal IN list on the partition column lets Spark skip the files of
    every other partition; a join would read them all. An update touches few
    partitions (a few regions, a few days), so only their values are read;
    past ``MAX_PRUNED_PARTITIONS`` values the rows are matched by a semi-join.
    """
    values = incoming.select(column).distinct()
    found = [r[0] for r in values.limit(MAX_PRUNED_PARTITIONS + 1).collect()]
    if len(found) <= MAX_PRUNED_PARTITIONS:
        return stored.filter(F.col(column).isin(found))
    return stored.join(values, column, "left_semi")
