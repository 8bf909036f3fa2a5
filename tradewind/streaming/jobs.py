"""Streaming jobs: landing folders in, checkpointed and idempotent outputs out.

Every job reads a landing folder as a file stream, keeps its progress (and
any state) in a checkpoint, and writes its output so that a restarted or
replayed micro-batch cannot add rows twice:

* file sinks are exactly-once through their commit log;
* ``foreachBatch`` sinks write each micro-batch as a new version of its
  own ``batch_id=`` partition, and readers take the newest version, so a
  replay of batch N replaces what batch N wrote;
* tables that are updated in place get a new version of each partition
  they touch (see :mod:`tradewind.sinks.writers`).

Static inputs (watchlist, history, subscriptions) are re-read inside each
micro-batch, so files that land after the stream started are seen.

Each job function runs the stream over what has landed
(``trigger(availableNow=True)``) and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind import settings
from tradewind.functions.pricing import GOOD, NO_PRICE, exact_sum
from tradewind.functions.text import alert_id
from tradewind.operators import subscriptions as sb
from tradewind.operators.alerts import addressed
from tradewind.operators.watchlist import rank_top_n
from tradewind.plans.sizing import materialize
from tradewind.session import output_root, prepare
from tradewind.sinks.writers import path_exists, read_current, rows_in_partitions_of, write_partition, write_version
from tradewind.sources import polls as pl
from tradewind.sources import schemas, tables
from tradewind.streaming import verdicts as vd
from tradewind.streaming.repeats import first_copies

KEY = ["region_id", "type_id"]

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _session_for_streams(spark: SparkSession) -> SparkSession:
    """UTC session settings, and RocksDB state unless another store was chosen.

    RocksDB keeps large keyed state off the JVM heap. A query restarted from
    a checkpoint keeps the store recorded in that checkpoint.
    """
    prepare(spark)
    current = spark.conf.get(_STATE_STORE_CONF, None) or ""
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_STORE_CONF, _ROCKSDB)
    return spark


def _once(fn):
    """Persist the micro-batch while ``fn`` uses it, so several writes from
    one batch do not each re-run the stream's stateful operators."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def _settled(fn):
    """Compute the micro-batch once, then run ``fn`` on it with adaptive execution.

    Spark turns that off for a stream that keeps state, as its partitions are
    fixed. What is done with the finished rows needs no fixed partitions, and
    without it each of them writes a small file for every date or region.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch, conf = materialize(batch), batch.sparkSession.conf
        before = conf.get("spark.sql.adaptive.enabled")
        conf.set("spark.sql.adaptive.enabled", "true")
        try:
            fn(batch, batch_id)
        finally:
            conf.set("spark.sql.adaptive.enabled", before)
    return run


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _batch_writer(path: str, partition_cols: tuple[str, ...] = ()):
    """foreachBatch function writing each micro-batch to its own partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.withColumn("batch_id", F.lit(batch_id)), path, ["batch_id", *partition_cols])
    return write


def _read_batches(spark: SparkSession, path: str, schema: T.StructType,
                  partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """Everything the micro-batches wrote: the newest version of each batch's output."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return read_current(spark, path, full, ["batch_id", *partition_cols]).drop("batch_id")


def deduped_polls(spark: SparkSession, root: str) -> DataFrame:
    """Poll stream with redelivered copies dropped, however late a poll or its copy lands.

    The state store keeps the id of every poll seen, a few bytes each on disk,
    and no watermark: dropping old ids would also drop polls that land late.
    Copies of one poll may be a large share of a landing. Each input
    partition first drops the copies it holds itself, so the shuffle into the
    stateful de-duplication carries at most one copy per partition.
    """
    polls = tables.read_table_stream(spark, root, "order_polls")
    return polls.mapInArrow(first_copies, polls.schema).dropDuplicates(["poll_id"])


def landed_polls(spark: SparkSession, root: str) -> DataFrame:
    """Stream of the landing table that :func:`stream_dedup_polls` keeps, brought up to date first.

    All other poll streams read it, so repeated deliveries are dropped once and
    poll ids are remembered in one place. One run at a time may bring it up to date.
    """
    out = output_root(spark, root, "stream_dedup_polls")
    stream_dedup_polls(spark, root, out)
    names = schemas.ORDER_POLLS.fieldNames()
    return spark.readStream.schema(schemas.ORDER_POLLS).parquet(f"{out}/landing").select(*names)


# ---------------------------------------------------------------- polls

def stream_dedup_polls(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land each polled response once into a region-partitioned landing table."""
    _session_for_streams(spark)
    out = out or output_root(spark, root, "stream_dedup_polls")
    writer = (deduped_polls(spark, root).writeStream.format("parquet")
              .option("path", f"{out}/landing").partitionBy("region_id").outputMode("append"))
    _run(writer, f"{out}/checkpoint")
    return spark.read.schema(schemas.ORDER_POLLS).parquet(f"{out}/landing").select(*schemas.ORDER_POLLS.fieldNames())


def stream_poll_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse polls as they land; accepted orders and rejected polls go to their tables."""
    _session_for_streams(spark)
    out = out or output_root(spark, root, "stream_poll_ingest")
    orders_path, rejects_path = f"{out}/orders", f"{out}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        orders, rejected = pl.split_polls(batch)
        _batch_writer(orders_path, ("region_id",))(orders.select(*pl.POLL_ORDER_COLUMNS), batch_id)
        _batch_writer(rejects_path)(rejected, batch_id)

    _run(landed_polls(spark, root).writeStream.foreachBatch(_once(write)), f"{out}/checkpoint")
    return _read_batches(spark, orders_path, pl.POLL_ORDERS, ("region_id",)).select(*pl.POLL_ORDER_COLUMNS)


def publish_inputs(spark: SparkSession, root: str, top_n: int = settings.DEFAULT_TOP_N) -> tuple[str, str]:
    """Publish the watchlist and the rolling baselines the poll streams read.

    Both come from streams that keep them current, the watchlist as orders land
    and the baselines as history lands. Returns (watchlist table folder,
    folder of the daily sums behind the baselines).
    """
    watch_out = output_root(spark, root, "poll_watchlists")
    history_out = output_root(spark, root, "stream_history_baselines")
    stream_watchlist(spark, root, top_n, out=watch_out)
    stream_history_baselines(spark, root, out=history_out)
    return f"{watch_out}/top_n={top_n}/watchlist", f"{history_out}/days"


def _verdicts_of(batch: DataFrame, inputs: tuple[str, str], discount_percent: float) -> DataFrame:
    """Judge one micro-batch against the watchlist and baselines as stored now.

    Both are re-read for every micro-batch, so files published after the
    stream started are used; history is read only for watched items and the
    windows of the batch's days.
    """
    spark = batch.sparkSession
    watchlist_path, days_path = inputs
    watched = materialize(read_current(spark, watchlist_path, WATCHLIST, []))  # at most top_n rows for each region
    # Most polls are of items that nobody watches; their bodies are neither kept nor parsed.
    batch = materialize(batch.join(F.broadcast(watched.select(*KEY)), KEY, "left_semi"))
    days = materialize(batch.select(F.to_date("polled_at").alias("as_of")).distinct())
    window = days.select(F.explode(F.sequence(F.date_sub("as_of", settings.LOOKBACK_DAYS), "as_of")).alias("date"))
    sums = rows_in_partitions_of(read_current(spark, days_path, DAY_SUMS, ["date"]), window, "date")
    # Materialized first: the join then needs no pruning subquery that would parse the poll bodies again.
    base = materialize(vd.baselines_from_days(sums.join(watched.select(*KEY), KEY, "left_semi")))
    return vd.judge_polls(batch, watched, base, discount_percent)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_LONG, _DOUBLE, _TS, _STR = T.LongType(), T.DoubleType(), T.TimestampType(), T.StringType()
VERDICTS = _schema(("poll_id", _LONG), ("region_id", _LONG), ("type_id", _LONG), ("polled_at", _TS),
                   ("as_of", T.DateType()), ("price", _DOUBLE), ("avg_price", _DOUBLE),
                   ("target_price", _DOUBLE), ("status", _STR))
HOURLY_COUNTS = _schema(("region_id", _LONG), ("window_start", _TS), ("judged", _LONG), ("good", _LONG),
                        ("no_price", _LONG))
STORED_ALERTS = _schema(("poll_id", _LONG), ("region_id", _LONG), ("type_id", _LONG), ("polled_at", _TS),
                        ("subscriber_id", _STR), ("copy", T.IntegerType()), ("email_address", _STR),
                        ("price", _DOUBLE), ("target_price", _DOUBLE))
WATCHLIST = _schema(("region_id", _LONG), ("type_id", _LONG), ("total_volume", _LONG), ("rank", T.IntegerType()))
DAY_SUMS = _schema(("region_id", _LONG), ("type_id", _LONG), ("avg_sum", T.DecimalType(34, 6)), ("avg_n", _LONG),
                   ("volume", _LONG), ("rows", _LONG), ("date", T.DateType()))
NEWEST_POLL = _schema(("polled_at", _TS), ("poll_id", _LONG), ("price", _DOUBLE))
CHANGED_ITEMS = _schema(("region_id", _LONG), ("type_id", _LONG), ("total_volume", _LONG), ("newest", NEWEST_POLL))
BOARD = _schema(("region_id", _LONG), ("type_id", _LONG), ("total_volume", _LONG), ("rank", T.IntegerType()),
                ("poll_id", _LONG), ("polled_at", _TS), ("price", _DOUBLE), ("avg_price", _DOUBLE),
                ("target_price", _DOUBLE), ("status", _STR))
BOARD_COLUMNS = [c for c in BOARD.fieldNames() if c != "total_volume"]
LATEST_BOOKS = _schema(("region_id", _LONG), ("type_id", _LONG), ("poll_id", _LONG), ("polled_at", _TS),
                       ("orders", _LONG), ("best_ask", _DOUBLE))
SUBSCRIPTION_COPIES = _schema(("region_id", _LONG), ("subscriber_id", _STR), ("copies", _LONG))


def _verdict_table(spark: SparkSession, root: str, out: str, top_n: int, discount_percent: float) -> str:
    """Run the verdict stream into ``<out>/verdicts`` and return that path."""
    path = f"{out}/verdicts"
    inputs = publish_inputs(spark, root, top_n)

    def write(batch: DataFrame, batch_id: int) -> None:
        _batch_writer(path)(_verdicts_of(batch, inputs, discount_percent), batch_id)

    _run(landed_polls(spark, root).writeStream.foreachBatch(write), f"{out}/checkpoint")
    return path


def _read_verdicts(spark: SparkSession, path: str) -> DataFrame:
    return _read_batches(spark, path, VERDICTS).select(*vd.VERDICT_COLUMNS)


def stream_signal_job(spark: SparkSession, root: str, top_n: int = settings.DEFAULT_TOP_N,
                      discount_percent: float = settings.DEFAULT_DISCOUNT_PERCENT,
                      out: str | None = None) -> DataFrame:
    """Judge every polled book of a watched key as it lands, on its own day."""
    _session_for_streams(spark)
    out = out or output_root(spark, root, "stream_signal_job")
    return _read_verdicts(spark, _verdict_table(spark, root, out, top_n, discount_percent))


def stream_alert_counts(spark: SparkSession, root: str, top_n: int = settings.DEFAULT_TOP_N,
                        discount_percent: float = settings.DEFAULT_DISCOUNT_PERCENT,
                        out: str | None = None) -> DataFrame:
    """Judged polls, GOOD and NO_PRICE verdicts per region and poll hour.

    Each micro-batch stores its own per-hour counts; the report sums them, so
    a late poll adds to its own hour whenever it lands and nothing is dropped.
    """
    _session_for_streams(spark)
    out = out or output_root(spark, root, "stream_alert_counts")
    path = f"{out}/hourly"
    inputs = publish_inputs(spark, root, top_n)

    def write(batch: DataFrame, batch_id: int) -> None:
        v = _verdicts_of(batch, inputs, discount_percent)
        counts = (v.groupBy("region_id", F.date_trunc("hour", "polled_at").alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("judged"),
                       F.count(F.when(F.col("status") == GOOD, F.lit(1))).alias("good"),
                       F.count(F.when(F.col("status") == NO_PRICE, F.lit(1))).alias("no_price")))
        _batch_writer(path)(counts, batch_id)

    _run(landed_polls(spark, root).writeStream.foreachBatch(write), f"{out}/checkpoint")
    parts = _read_batches(spark, path, HOURLY_COUNTS)
    return (parts.groupBy("region_id", "window_start")
            .agg(F.sum("judged").alias("judged"), F.sum("good").alias("good"), F.sum("no_price").alias("no_price")))


def signal_transitions(spark: SparkSession, root: str, top_n: int = settings.DEFAULT_TOP_N,
                       discount_percent: float = settings.DEFAULT_DISCOUNT_PERCENT,
                       out: str | None = None) -> DataFrame:
    """Moments an item turns into a bargain, in poll-time order per key.

    The stored verdict log is the per-key state that survives restarts; a
    late poll is placed by its poll time, so transitions are derived from
    the log in event order rather than landing order.
    """
    _session_for_streams(spark)
    out = out or output_root(spark, root, "signal_transitions")
    verdicts = _read_verdicts(spark, _verdict_table(spark, root, out, top_n, discount_percent))
    return vd.transitions(verdicts)


def stream_alert_job(spark: SparkSession, root: str, top_n: int = settings.DEFAULT_TOP_N,
                     discount_percent: float = settings.DEFAULT_DISCOUNT_PERCENT,
                     out: str | None = None) -> DataFrame:
    """Alerts for GOOD poll verdicts, one per subscription copy, exactly once.

    Subscriptions and subscribers are re-read for each micro-batch. The
    outbox is tied to this job's checkpoint and holds one partition per
    micro-batch, replaced if the batch is replayed. ``alert_id`` hashes
    region, item, poll time, subscriber and copy; it follows from them when the
    outbox is read, as stored it would take most of the outbox's space.
    """
    _session_for_streams(spark)
    out = out or output_root(spark, root, "stream_alert_job")
    path = f"{out}/outbox"
    inputs = publish_inputs(spark, root, top_n)

    def write(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        good = _verdicts_of(batch, inputs, discount_percent).filter(F.col("status") == GOOD)
        pairs = sb.known_pairs(tables.subscriptions(s, root), tables.subscribers(s, root))
        hits = addressed(good.select("poll_id", "region_id", "type_id", "polled_at", "price", "target_price"), pairs)
        write_partition(hits.select(*STORED_ALERTS.fieldNames()), path, {"batch_id": batch_id})

    _run(landed_polls(spark, root).writeStream.foreachBatch(write), f"{out}/checkpoint")
    return _read_batches(spark, path, STORED_ALERTS).select(
        alert_id("region_id", "type_id", "polled_at", "subscriber_id", "copy").alias("alert_id"), "*")


def latest_book_per_key(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Newest accepted book per region and item; a late poll never replaces a newer one.

    A streaming aggregation keeps one maximum per key in the state store (the
    key's newest poll by poll time), and each micro-batch publishes the whole
    table of current books.
    """
    _session_for_streams(spark)
    out = out or output_root(spark, root, "latest_book_per_key")
    accepted = pl.classify(landed_polls(spark, root)).filter(pl.is_accepted())
    latest = vd.latest_books(accepted)
    path = f"{out}/books"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, path, [])

    _run(latest.writeStream.outputMode("complete").foreachBatch(_settled(write)), f"{out}/checkpoint")
    return read_current(spark, path, LATEST_BOOKS, [])


# ---------------------------------------------------------------- orders, history, requests

def stream_watchlist(spark: SparkSession, root: str, top_n: int = settings.DEFAULT_TOP_N,
                     out: str | None = None) -> DataFrame:
    """Keep each region's most-listed items current as order rows land.

    Listed volume per key lives in the state store. Volumes only grow, so an
    item can enter the watchlist only in the micro-batch that changes it: each
    one ranks the changed items with those stored under ``<out>/top_n=<N>``.
    """
    _session_for_streams(spark)
    out = f"{out or output_root(spark, root, 'stream_watchlist')}/top_n={settings.check_top_n(top_n)}"
    orders = tables.read_table_stream(spark, root, "market_orders")
    totals = (orders.filter(F.col("is_buy_order") == F.lit(False))
              .groupBy(*KEY).agg(F.sum("volume_total").alias("total_volume")))
    path = f"{out}/watchlist"

    def write(changed: DataFrame, batch_id: int) -> None:
        stored = read_current(changed.sparkSession, path, WATCHLIST, []).drop("rank")
        write_version(rank_top_n(_replaced(stored, changed), "total_volume", top_n), path, [])

    _run(totals.writeStream.outputMode("update").foreachBatch(_settled(write)), f"{out}/checkpoint")
    return read_current(spark, path, WATCHLIST, [])


def _replaced(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Stored rows with those of changed keys replaced."""
    return stored.join(changed.select(*KEY), KEY, "left_anti").unionByName(changed)


def stream_bargain_board(spark: SparkSession, root: str, top_n: int = settings.DEFAULT_TOP_N,
                         discount_percent: float = settings.DEFAULT_DISCOUNT_PERCENT,
                         out: str | None = None) -> DataFrame:
    """Keep a board of every watched item with the verdict on its newest polled book.

    Orders and polls are one stream with one state: each item's listed volume
    and the quote of its newest poll, also while nobody watches the item. So an
    item that joins the watchlist brings its earlier poll along. Listed volumes
    only grow; each micro-batch therefore ranks just the items it changed with
    those on the board, judges all of them by the history landed so far and
    publishes the board anew.
    """
    _session_for_streams(spark)
    out = f"{out or output_root(spark, root, 'stream_bargain_board')}/top_n={settings.check_top_n(top_n)}/{discount_percent}"
    path, published = f"{out}/board", []
    orders = (tables.read_table_stream(spark, root, "market_orders").filter(F.col("is_buy_order") == F.lit(False))
              .select(*KEY, F.col("volume_total").alias("listed"), F.lit(None).cast(NEWEST_POLL).alias("newest")))
    quote = vd.body_quote(pl.body_orders("body"), F.to_date("polled_at"))["price"]
    polls = (pl.classify(landed_polls(spark, root)).filter(pl.is_accepted())
             .select(*KEY, F.lit(None).cast("long").alias("listed"),
                     F.struct("polled_at", "poll_id", quote.alias("price")).cast(NEWEST_POLL).alias("newest")))
    state = (orders.unionByName(polls).groupBy(*KEY)
             .agg(F.sum("listed").alias("total_volume"), F.max("newest").alias("newest")))
    items = [*KEY, "total_volume", "poll_id", "polled_at", "price"]

    def publish(changed: DataFrame, batch_id: int) -> None:
        s = changed.sparkSession
        listed = changed.filter("total_volume IS NOT NULL").select(*KEY, "total_volume", "newest.*").select(*items)
        board = _replaced(read_current(s, path, BOARD, []).select(*items), listed)
        # At most top_n rows for each region.
        ranked = materialize(rank_top_n(board, "total_volume", top_n))
        write_version(vd.judge_newest(ranked, tables.price_history(s, root), discount_percent), path, [])
        published.append(batch_id)

    _run(state.writeStream.outputMode("update").foreachBatch(_settled(publish)), f"{out}/checkpoint")
    if not published:  # nothing landed but, perhaps, history
        publish(spark.createDataFrame([], CHANGED_ITEMS), -1)
    return read_current(spark, path, BOARD, []).select(*BOARD_COLUMNS)


def stream_history_baselines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Maintain rolling baselines as history rows land, late rows included.

    The state and the published table hold one entry for each item and day: the
    parts its average is made of. The baseline of any day is put together from
    the entries of its window when it is read, so a late row changes one entry
    and not the eight windows it lies in. Returns the baselines of all days.
    """
    _session_for_streams(spark)
    out = out or output_root(spark, root, "stream_history_baselines")
    sums = (tables.read_table_stream(spark, root, "price_history").groupBy(*KEY, "date")
            .agg(exact_sum("average").alias("avg_sum"), F.count("average").alias("avg_n"),
                 F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("rows")))
    path, names = f"{out}/days", DAY_SUMS.fieldNames()

    def write(changed: DataFrame, batch_id: int) -> None:
        stored = read_current(changed.sparkSession, path, DAY_SUMS, ["date"])
        keep = (rows_in_partitions_of(stored, changed, "date")
                .join(changed.select(*KEY, "date"), [*KEY, "date"], "left_anti"))
        write_version(keep.select(*names).unionByName(changed.select(*names)), path, ["date"])

    _run(sums.writeStream.outputMode("update").foreachBatch(_settled(write)), f"{out}/checkpoint")
    return vd.baselines_from_days(read_current(spark, path, DAY_SUMS, ["date"]))


# Subscription pairs are spread over this many hash buckets, so a micro-batch
# reads and replaces only the buckets of the pairs it touches.
PAIR_BUCKETS = 32


def _pair_bucket():
    return F.pmod(F.xxhash64("region_id", "subscriber_id"), F.lit(PAIR_BUCKETS)).cast("int")


def stream_subscription_state(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply subscribe and unsubscribe requests as they land, in ``seq`` order.

    Landed requests are kept in a request log partitioned by micro-batch and
    by a hash bucket of the (region, subscriber) pair. The pairs a batch
    touches are recomputed from the starting subscriptions and all their
    logged requests, so a late request with a smaller ``seq`` takes its
    place before later ones. Only the touched buckets of the log are read
    and only the touched buckets of the published table are replaced; pairs
    that drop to zero copies stay in the table as zero rows, so a bucket
    whose pairs all ended is still rewritten.
    """
    _session_for_streams(spark)
    out = out or output_root(spark, root, "stream_subscription_state")
    log_path, pub_path = f"{out}/requests", f"{out}/current"
    log_schema = T.StructType(list(schemas.SUBSCRIPTION_LOG.fields) + [T.StructField("bucket", T.IntegerType())])
    pub_schema = T.StructType(list(SUBSCRIPTION_COPIES.fields) + [T.StructField("bucket", T.IntegerType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        requests = batch.withColumn("bucket", _pair_bucket())
        _batch_writer(log_path, ("bucket",))(requests, batch_id)
        base = tables.subscriptions(s, root)
        if batch_id == 0 or not path_exists(s, pub_path):
            start = sb.copy_counts(base).withColumn("bucket", _pair_bucket())
            write_version(start, pub_path, ["bucket"])
        touched = requests.select(*sb.PAIR, "bucket").distinct()
        log = rows_in_partitions_of(_read_batches(s, log_path, log_schema, ("bucket",)), touched, "bucket")
        redone = sb.merged_subscriptions(base.join(touched, sb.PAIR, "left_semi"),
                                         log.join(touched, sb.PAIR, "left_semi").drop("bucket"),
                                         keep_empty=True).withColumn("bucket", _pair_bucket())
        published = read_current(s, pub_path, pub_schema, ["bucket"])
        keep = rows_in_partitions_of(published, touched, "bucket").join(touched, sb.PAIR, "left_anti")
        merged = keep.select(*pub_schema.fieldNames()).unionByName(redone.select(*pub_schema.fieldNames()))
        write_version(merged, pub_path, ["bucket"])

    logs = tables.read_table_stream(spark, root, "subscription_log")
    _run(logs.writeStream.foreachBatch(_once(write)), f"{out}/checkpoint")
    return (read_current(spark, pub_path, pub_schema, ["bucket"])
            .filter(F.col("copies") >= 1).select(*sb.PAIR, "copies"))
