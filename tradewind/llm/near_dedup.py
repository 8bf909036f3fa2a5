"""Groups of near-duplicate documents by fast similarity sketches, banding and exact checks.

A document is the set of its distinct five-word shingles; two are linked when
the shared share of their sets reaches the threshold, and linked documents form
a group under the smallest id.

Sketches are filled in rounds: each round places every shingle in one hashed
bin and a bin takes the least hash of the first round that reaches it. After a
few rounds, long texts have filled all coordinates; the last rounds visit each
coordinate in turn, so short ones do too.

Equal sets are one node from the start. Nodes meet where a band of coordinates
agrees. A bucket may hold very many nodes, so its members meet not each other
but the bucket's hubs, the members that share most buckets; small buckets
compare all. Pairs whose sketches agree closely enough are held against the
documents' whole shingle sets: first each node's best pair, then the pairs
that still lie between two groups.

Members of a large bucket that its hubs left in different groups may still be
linked with each other. They meet last, by their rarest shingles: two sets that
are similar enough must share one of these, while texts that have only a common
passage in common seldom do. Those that share one are compared in blocks of
bounded size, and a block returns no pairs but the groups it found linked. So no
link between two groups is lost to the number of hubs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tradewind.llm.components import connected_components
from tradewind.llm.staging import read, staged
from tradewind.llm.words import mix, shingle_sets, shingles, text_slices

# Links need 100 * shared >= THRESHOLD * united.
THRESHOLD = 85
COORDINATES = 128
# 25 bands of 5 coordinates: a pair at similarity 0.85 meets in none with a chance of 4 in 10**7,
# one at 0.80 with 5 in 10**5.
BAND_ROWS = 5
BANDS = COORDINATES // BAND_ROWS
HUBS = 8
# Shingles in one slice of late members; each member counts as 100 more, which bounds their number.
SLICE_SHINGLES = 100_000
# Sketches of a linked pair agree this much less than its similarity with a chance of about 10**-5.
SKETCH_MARGIN = 0.14

_SEEDS = np.random.default_rng(11).integers(1, 2**63, 2 * COORDINATES, dtype=np.uint64)
_BAND_CODES = np.random.default_rng(12).integers(1, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)
_EMPTY = np.uint64(2**64 - 1)
_SIGNATURE = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary"


def similarity_sketches(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """COORDINATES hashes for each row of ``values``; rows without values stay empty."""
    rows = len(bounds) - 1
    out = np.full(rows * COORDINATES, _EMPTY, dtype=np.uint64)
    row = np.repeat(np.arange(rows), np.diff(bounds))
    for turn in range(2 * COORDINATES):
        hashed = mix(values ^ _SEEDS[turn])
        place = hashed % np.uint64(COORDINATES) if turn < COORDINATES else np.uint64(turn - COORDINATES)
        cell = row * COORDINATES + np.asarray(place, dtype=np.int64)
        free = out[cell] == _EMPTY
        np.minimum.at(out, cell[free], hashed[free])
        unfilled = (out.reshape(rows, COORDINATES) == _EMPTY).any(axis=1)[row]
        values, row = values[unfilled], row[unfilled]
        if not len(values):
            break
    return out.reshape(rows, COORDINATES)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch["text"]):
            found, bounds = shingles(data, offsets)
            sets = [np.unique(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            values, bounds = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])
            sketch = similarity_sketches(values, bounds)
            with np.errstate(over="ignore"):
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(k)), dtype=np.uint64)])
                        for k in (1, 2)]
                keys = np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], axis=1)
                bands = np.stack([mix((sketch[:, b * BAND_ROWS:(b + 1) * BAND_ROWS] * _BAND_CODES[b]).sum(axis=1, dtype=np.uint64))
                                  for b in range(BANDS)], axis=1)
            empty = sizes == 0
            count = len(sets)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(first, count).cast(pa.int64()), pa.array(sizes),
                pa.array([k.tobytes() for k in keys], pa.binary(), mask=empty),
                pa.ListArray.from_arrays(np.arange(count + 1, dtype=np.int32) * BANDS, bands.view(np.int64).ravel()),
                pa.array([s.tobytes() for s in (sketch >> np.uint64(32)).astype(np.uint8)], pa.binary()),
            ], ["doc_id", "n_shingles", "set_key", "bands", "sketch"])


@F.arrow_udf(T.DoubleType())
def _agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of equal sketch bytes."""
    left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, COORDINATES) for x in (a, b))
    return pa.array((left == right).mean(axis=1))


def _linked(threshold: int):
    """A task's exact check: the pairs (a, b) whose whole shingle sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets: dict[int, np.ndarray] = {}
            for ids, texts in (("a", "text_a"), ("b", "text_b")):
                _, first = np.unique(batch[ids].to_numpy(), return_index=True)
                sets.update(zip(batch[ids].take(pa.array(first)).to_pylist(), shingle_sets(batch[texts].take(pa.array(first)))))
            keep = []
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                keep.append(100 * shared >= threshold * (len(sets[a]) + len(sets[b]) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return check


def _members(nodes: DataFrame) -> DataFrame:
    """(band, node, size): the members of every bucket of two nodes or more."""
    placed = nodes.select("node", F.explode("bands").alias("band"))
    shared = placed.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    return placed.join(shared, "band")


def _meetings(members: DataFrame) -> DataFrame:
    """(a, b): each member of a bucket with the bucket's hubs, once for each pair."""
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    rank = F.row_number().over(Window.partitionBy("band").orderBy(F.desc("weight"), "node"))
    hubs = (members.join(weights, "node").select("band", "weight", "node", rank.alias("rank"))
            .filter(F.col("rank") <= HUBS).select("band", F.col("node").alias("hub")))
    return (members.join(hubs, "band").filter("node <> hub")
            .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())


def _left_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, own): members, with their group, of each bucket of several groups whose hubs did not meet all pairs."""
    placed = (members.filter(F.col("size") > HUBS + 1).join(groups, "node", "left")
              .select("band", "node", F.coalesce("component", "node").alias("own")))
    split = placed.groupBy("band").agg(F.min("own").alias("low"), F.max("own").alias("high")).filter("low < high")
    return placed.join(split, "band", "left_semi").select("node", "own").distinct()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, values in enumerate(shingle_sets(batch["text"])):
            yield pa.RecordBatch.from_arrays(
                [batch["node"].slice(row, 1), batch["own"].slice(row, 1),
                 pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values.view(np.int64)))],
                ["node", "own", "shingles"])


def _rarest(sets: DataFrame, threshold: int) -> DataFrame:
    """(shingle, node, n): the shingles of each set of which a linked set must share one.

    A linked set shares ``threshold`` percent of them all, so not all of the
    rarest that make up the rest and one more can be missing from it.
    """
    rows = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = rows.groupBy("shingle").agg(F.count("*").alias("held")).filter("held > 1")
    node = Window.partitionBy("node")
    place = F.row_number().over(node.orderBy("held", "shingle")) + F.col("n") - F.count("*").over(node)
    return (rows.join(counts, "shingle").withColumn("place", place)
            .filter(f"place <= n - ceil(n * {threshold} / 100) + 1").select("shingle", "node", "n"))


def linked_groups(own: np.ndarray, sizes: np.ndarray, values: np.ndarray, threshold: int) -> np.ndarray:
    """Pairs of groups (rows of two) with linked members among sets of ``sizes`` values each."""
    _, column, held = np.unique(values, return_inverse=True, return_counts=True)
    row, met = np.repeat(np.arange(len(own)), sizes), held[column] > 1
    row, column = row[met], (np.cumsum(held > 1) - 1)[column[met]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(own), len(own)), dtype=np.float32)
    width = 2048
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        has = np.zeros((len(own), width), dtype=np.float32)
        has[row[a:b], column[a:b] - first] = 1
        shared += has @ has.T
    shared = shared.astype(np.int64)
    linked = (100 + threshold) * shared >= threshold * (sizes[:, None] + sizes[None, :])
    a, b = np.nonzero(linked & (own[:, None] < own[None, :]))
    return np.unique(np.stack([own[a], own[b]], axis=1), axis=0)


def _late_links(sets: DataFrame, threshold: int) -> DataFrame:
    """(a, b): groups linked by members that share one of their rarest shingles."""

    def check(block: pa.Table) -> pa.Table:
        lists = block["shingles"].combine_chunks()
        found = linked_groups(block["own"].to_numpy(), np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy(), threshold)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    rare = _rarest(sets, threshold).join(sets.select("node", "own"), "node")
    keys = (rare.groupBy("shingle").agg(F.min("own").alias("low"), F.max("own").alias("high"), F.sum(F.col("n") + 100).alias("held"))
            .filter("low < high").selectExpr("shingle", f"ceil(held / {SLICE_SHINGLES}) AS slices"))
    blocks = (rare.join(keys, "shingle").withColumn("slice", F.expr("pmod(xxhash64(node), slices)"))
              .select("node", "shingle", "slice", F.explode(F.expr("sequence(0, slices - 1)")).alias("other"))
              .select("node", "shingle", F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high")))
    return (blocks.join(sets, "node").groupBy("shingle", "low", "high")
            .applyInArrow(check, "a long, b long").distinct())


def _texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``nodes`` with their texts, joined by sorting at every size, so that disk use grows with the
    input and not in a step."""
    return (docs.select(F.col("doc_id").cast("long").alias("node"), "text")
            .join(nodes.hint("merge"), "node").dropDuplicates(["node"]))


def _confirmed(pairs: DataFrame, texts: DataFrame, threshold: int) -> DataFrame:
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b") \
        .mapInArrow(_linked(threshold), "a long, b long")


def near_duplicates(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs``.

    A text with fewer than five words is one shingle. A text that is null or
    has no words is linked with nothing, and so is a row without an id, which
    is kept. Rows that share an id are judged each by its own text. Other
    columns play no part.
    """
    signed = staged(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
                    .mapInArrow(_signatures, _SIGNATURE), "signatures")
    nodes = staged(signed.filter("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key")
                   .agg(F.min("doc_id").alias("node"), F.any_value("bands").alias("bands"),
                        F.any_value("sketch").alias("sketch")), "nodes")
    members = staged(_members(nodes), "members")
    near = (_meetings(members)
            .join(nodes.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a")), "a")
            .join(nodes.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b")), "b")
            .select("a", "b", _agreement("sketch_a", "sketch_b").alias("alike"))
            .filter(F.col("alike") >= threshold / 100 - SKETCH_MARGIN))
    near = staged(near, "near")
    ends = near.select(F.col("a").alias("node")).unionByName(near.select(F.col("b").alias("node"))).distinct()
    texts = staged(_texts_of(docs, ends), "texts")

    best = near.select(F.col("a").alias("node"), "a", "b", "alike").unionByName(
        near.select(F.col("b").alias("node"), "a", "b", "alike"))
    best = (best.groupBy("node").agg(F.max(F.struct("alike", "a", "b")).alias("best"))
            .select("best.a", "best.b").distinct())
    first = connected_components(_confirmed(best, texts, threshold))
    group_a = first.select(F.col("node").alias("a"), F.col("component").alias("group_a"))
    group_b = first.select(F.col("node").alias("b"), F.col("component").alias("group_b"))
    apart = (near.join(best, ["a", "b"], "left_anti").join(group_a, "a", "left").join(group_b, "b", "left")
             .filter(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")))
    links = _confirmed(apart, texts, threshold).unionByName(
        first.select(F.col("node").alias("a"), F.col("component").alias("b")))
    groups = connected_components(links)

    apart = staged(_left_apart(members, groups), "apart")
    if not apart.isEmpty():
        sets = staged(_texts_of(docs, apart).select("node", "own", "text")
                      .mapInArrow(_sets, "node long, own long, shingles array<long>"), "sets")
        groups = connected_components(_late_links(sets, threshold).unionByName(
            groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    return (signed.select("doc_id", "n_shingles", "set_key")
            .join(nodes.select("set_key", "node"), "set_key", "left").join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read(spark, root, "documents"))
