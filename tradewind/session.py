"""Session helpers: UTC time, adaptive execution and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[int, str] = {}

# Version of the stored output layout. Default job outputs and stream
# checkpoints live under it, so a release that changes what a job stores
# starts fresh instead of resuming from another layout's checkpoints.
OUTPUT_LAYOUT = "v8"


def build_session(master: str | None = None, app_name: str = "tradewind",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session configured the way the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on, on a session made elsewhere.

    Market days are UTC dates, so the session time zone must be UTC; adaptive
    execution re-plans joins and coalesces partitions from runtime sizes.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Split a skewed join also where what follows it then needs a shuffle of its own.
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    # An object that repeats a field is still JSON; its last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for staged and written tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach. Only a local session without that setting gets
    a fresh private folder, which is also registered as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:  # a remote session has no local context
        context = None
    if not configured and context is not None:
        configured = context.getCheckpointDir()
    if configured:
        if context is not None and not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(context) if context is not None else id(spark)
    if key not in _LOCAL_WORK_DIRS:
        path = tempfile.mkdtemp(prefix="tradewind-work-")
        if context is not None:
            context.setCheckpointDir(path)
        else:
            spark.conf.set("spark.checkpoint.dir", path)
        _LOCAL_WORK_DIRS[key] = path
    return _LOCAL_WORK_DIRS[key]


def output_root(spark: SparkSession, source_root: str, job: str) -> str:
    """Folder for one job's outputs over one source folder.

    Outputs are keyed by the source so that runs over different inputs never
    read each other's stored tables, and by the output layout version. A root
    with a scheme is taken as given; only a local path depends on the working folder.
    """
    source = source_root.rstrip("/") if "://" in source_root else os.path.abspath(source_root)
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/tradewind/{OUTPUT_LAYOUT}/{tag}/{job}"
