"""Nearest vectors by cosine, found through cross-polytope hashing.

Each table turns all vectors by its own fast pseudo-rotation (three times random
signs and a Hadamard transform) and files a vector under the signed axis nearest
to it. A query looks into the cells of all axes it leans towards by more than a
cut. The cut follows from the number of vectors: evenly spread vectors are the
hardest to tell apart, and for them it still leaves each table a fixed chance to
hold a wanted neighbour. A query goes on to further cells until these hold enough
vectors, so it always finds as many as it asks for.

Rows and queries are gathered in blocks of bounded size that meet in a join on
their cell. Every pair of a query and a row of a probed cell is scored on the
original vectors in double precision, as one matrix product for two blocks.
Cells that hold far more rows than others are split into parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tradewind.llm.staging import read
from tradewind.llm.words import mix

NEIGHBOURS = 5
TABLES = 2
# Standard deviations by which a neighbour's lean towards its cell's axis may fall short. One table misses
# a neighbour among evenly spread vectors with a chance of at most one in seven, both with one in fifty.
MARGIN = 1.1
# Vectors in a block.
BLOCK_ROWS = 512
QUERY_STEP = 50


def rotated(units: np.ndarray, table: int) -> np.ndarray:
    """Unit vectors (as rows, padded to a power of two) under the pseudo-rotation of one table."""
    rows, dims = units.shape
    width = 1 << max(dims - 1, 0).bit_length()
    out = np.zeros((rows, width))
    out[:, :dims] = units
    rng = np.random.default_rng([17, table])
    for _ in range(3):
        out = out * rng.choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            pairs = out.reshape(rows, -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
            half *= 2
        out /= math.sqrt(width)
    return out


def leanings(units: np.ndarray, table: int) -> np.ndarray:
    """How far each vector leans towards each signed axis of a table."""
    turned = rotated(units, table)
    return np.concatenate([turned, -turned], axis=1)


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def least_leaning(rows: int, dims: int, k: int) -> float:
    """Least leaning towards the axis of a cell that a query looks into."""

    def cosine(chance: float) -> float:
        """What an evenly spread vector's cosine with another exceeds with this chance, or a little less."""
        deviations = NormalDist().inv_cdf(1 - chance)
        return deviations / math.sqrt(max(dims - 1, 1) + deviations * deviations)

    near = cosine(k / max(rows, 2 * k))
    return near * cosine(1 / (4 * dims)) - MARGIN * math.sqrt((1 - near * near) / dims)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            units = unit_vectors(batch["embedding"])
            cells = np.concatenate([leanings(units, t).argmax(axis=1) + t * _width(units) for t in range(TABLES)])
            cell, size = np.unique(cells, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(size)], ["cell", "size"])


def _width(units: np.ndarray) -> int:
    """Signed axes of a table."""
    return 2 << max(units.shape[1] - 1, 0).bit_length()


class Layout:
    """Rows, parts and blocks of every cell. Its size depends on the vectors' length alone."""

    def __init__(self, sizes: np.ndarray, dims: int, n_queries: int, k: int):
        self.sizes, self.k = sizes, k
        rows = int(sizes.sum()) // TABLES
        self.cut = least_leaning(rows, dims, k)
        # No part holds more than four times the rows of an even cell.
        self.parts = np.maximum(1, np.ceil(sizes / max(4 * sizes.mean(), 1)).astype(np.int64))
        self.blocks = np.maximum(1, np.ceil(sizes / self.parts / BLOCK_ROWS).astype(np.int64))
        self.query_blocks = max(1, math.ceil(n_queries / BLOCK_ROWS))

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every vector once for each table, under its cell."""
        for batch in batches:
            if batch.num_rows:
                units, draw = unit_vectors(batch["embedding"]), self._draw(batch)
                for t in range(TABLES):
                    cell = leanings(units, t).argmax(axis=1) + t * _width(units)
                    part = draw % self.parts[cell]
                    yield _placed(batch, cell, part, draw // self.parts[cell] % self.blocks[cell])

    def queries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every query once for each part of a cell that it looks into."""
        for batch in batches:
            if batch.num_rows:
                units, draw = unit_vectors(batch["embedding"]), self._draw(batch)
                for t in range(TABLES):
                    lean = leanings(units, t)
                    order = np.argsort(-lean, axis=1, kind="stable")
                    held = self.sizes[order + t * _width(units)]
                    probed = (np.take_along_axis(lean, order, axis=1) >= self.cut) | (held.cumsum(axis=1) - held <= self.k)
                    row, place = np.nonzero(probed & (held > 0))
                    cell = order[row, place] + t * _width(units)
                    copies = self.parts[cell]
                    part = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                    row, cell = np.repeat(row, copies), np.repeat(cell, copies)
                    yield _placed(batch.take(pa.array(row)), cell, part, draw[row] % self.query_blocks)

    @staticmethod
    def _draw(batch: pa.RecordBatch) -> np.ndarray:
        return (mix(batch["vec_id"].to_numpy().astype(np.uint64)) >> np.uint64(1)).astype(np.int64)


def _placed(batch: pa.RecordBatch, cell: np.ndarray, part: np.ndarray, block: np.ndarray) -> pa.RecordBatch:
    keys = [pa.array(k.astype(np.int32)) for k in (cell, part, block)]
    return pa.RecordBatch.from_arrays([*keys, batch["vec_id"], batch["embedding"]], ["cell", "part", "block", "vec_id", "embedding"])


def _best(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best rows of each query, ties to the smaller row; a row found twice counts once."""
    order = np.lexsort([row, -score, query])
    again = (np.diff(query[order]) == 0) & (np.diff(row[order]) == 0)
    order = order[np.concatenate([[True], ~again])] if len(order) else order
    first = np.searchsorted(query[order], query[order], "left")
    return order[np.arange(len(order)) - first < k]


def _scored(k: int):
    """A task's search: the k best rows of each query among the blocks of a batch."""

    def block_best(ids: np.ndarray, units: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
        # Copies of a row share its id and cell, so they lie in one block.
        ids, first = np.unique(ids, return_index=True)
        units = units[first]
        # Rounding makes equal vectors equal here, whatever order the product adds in.
        close = np.round(queries @ units.T, 12)
        close[query_ids[:, None] == ids] = -np.inf
        least = np.partition(close, -k, axis=1)[:, -k, None] if len(ids) > k else np.full((len(queries), 1), -2.0)
        q, r = np.nonzero((close >= least) & (close > -np.inf))
        score = (queries[q] * units[r]).sum(axis=1)
        kept = _best(q, r, score, k)
        return [query_ids[q[kept]], ids[r[kept]], score[kept]]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                ids, query_ids = (batch[c][i].values.to_numpy() for c in ("ids", "query_ids"))
                units, queries = (unit_vectors(pa.FixedSizeListArray.from_arrays(v, len(v) // n))
                                  for v, n in ((batch["vectors"][i].values, len(ids)), (batch["queries"][i].values, len(query_ids))))
                found.append(block_best(ids, units, query_ids, queries))
            if found:
                query, row, score = map(np.concatenate, zip(*found))
                kept = _best(query, row, score, k)
                yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (query, row, score)], ["query_id", "vec_id", "score"])

    return search


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), "embedding")
            .filter("vec_id IS NOT NULL").filter(finite & F.exists("embedding", lambda x: x != 0)))


def _blocks(placed: DataFrame, ids: str, vectors: str) -> DataFrame:
    return (placed.repartition("cell", "part").groupBy("cell", "part", "block")
            .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("members"))
            .select("cell", "part", F.col("members.vec_id").alias(ids), F.flatten("members.embedding").alias(vectors)))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and score: the k nearest of ``vectors`` found for each of ``queries``.

    Both have vec_id and embedding; a row with a query's own id is never its
    neighbour. ``score`` is the cosine, and ties go to the smaller id. Fewer
    rows than k come back only if there are no more. Null and zero vectors,
    those with a null or non-finite component, those shorter than the longest
    and rows without an id take no part. Rows of one id should be equal; they
    count as one. Other columns play no part.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    dims = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    vectors, queries = (df.filter(F.size("embedding") == dims) for df in (vectors, queries))
    sizes = np.zeros(TABLES * (2 << max(dims - 1, 0).bit_length()), dtype=np.int64)
    for cell, size in vectors.mapInArrow(_cells, "cell int, size long").groupBy("cell").agg(F.sum("size")).collect():
        sizes[cell] = size
    layout = Layout(sizes, dims, queries.count(), k)
    keys = T.StructType([T.StructField(c, T.IntegerType()) for c in ("cell", "part", "block")])
    rows = _blocks(vectors.mapInArrow(layout.rows, T.StructType(keys.fields + vectors.schema.fields)), "ids", "vectors")
    asked = _blocks(queries.mapInArrow(layout.queries, T.StructType(keys.fields + queries.schema.fields)), "query_ids", "queries")
    found = (rows.join(asked, ["cell", "part"]).select("ids", "vectors", "query_ids", "queries")
             .mapInArrow(_scored(k), "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest embeddings of every fiftieth one among all others."""
    vectors = read(spark, root, "embeddings")
    return nearest(vectors.filter(F.col("vec_id") % QUERY_STEP == 0), vectors)
