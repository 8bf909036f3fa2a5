"""Language identification by prediction by partial matching over bytes.

Each language has a context tree: a node is a run of preceding bytes, with
counts of the bytes that followed it in the language's training texts. A byte
is coded at the deepest known context; a byte never seen there costs an escape
and is coded one context up, at the root as one of 256. With the counts frozen,
the code length of a text is a sum of table entries, and the text is in the
language that codes it shortest. The trees of all languages share their nodes,
so one walk along the text prices it in every language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradewind.llm.staging import read
from tradewind.llm.words import text_slices

# The training sample: at most this many labelled texts for each language. Those of at most this many
# characters come first; of longer ones, as many characters from the middle fill what is left.
TEXTS_PER_LANGUAGE = 300
LONGEST_TRAINING_TEXT = 20_000
MAX_ORDER = 4
# A context seen less often than this in the whole sample is no node.
MIN_CONTEXT = 100
UNKNOWN = "und"
# A text that takes this many times the bits per byte of its language's training texts has even odds of being in
# none of the languages. Names, numbers and keys make short texts of a language up to four times as long.
FOREIGN = 4.5
# Input partitions are dealt to this many shares. The first texts of a language are found in each
# share and then among these, so no task ranks candidates from the whole input.
SAMPLE_SHARES = 1024


@dataclass
class ContextTrees:
    """The languages' trees over shared nodes; node 0 is the empty context."""

    languages: list[str]
    symbols: np.ndarray   # byte -> symbol
    deeper: np.ndarray    # (node, earlier symbol) -> node; nodes from len(bits) on go no deeper
    bits: np.ndarray      # (node, symbol, language) -> code length
    typical: np.ndarray | None = None  # bits per byte of each language's training texts

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each text takes in each language."""
        out = np.zeros((len(texts), len(self.languages)))
        nodes, unseen = len(self.bits), self.deeper.shape[1] - 1
        for row, data, offsets in text_slices(texts):
            symbols = self.symbols[data]
            starts = np.unique(offsets[offsets < len(data)])
            at = np.zeros(len(data), dtype=np.int64)
            for back in range(1, MAX_ORDER + 1):
                earlier = np.full(len(data), unseen, dtype=np.int64)
                earlier[back:] = symbols[:-back]
                for k in range(back):  # nothing stands before a text's first byte
                    earlier[starts[starts + k < len(data)] + k] = unseen
                at = self.deeper[at, earlier]
            costs = self.bits[at % nodes, symbols]
            filled = np.flatnonzero(np.diff(offsets))
            if len(filled):
                out[row + filled] = np.add.reduceat(costs, offsets[filled], axis=0, dtype=np.float64)
        return out


def fit_trees(texts: dict[str, list[str]]) -> ContextTrees:
    """Context trees from training texts by language."""
    languages = sorted(texts)
    data = {k: np.frombuffer("\n".join(texts[k]).encode(), dtype=np.uint8) for k in languages}
    seen = np.unique(np.concatenate([*data.values(), np.frombuffer(b"\n", np.uint8)]))
    size = len(seen) + 1  # the last symbol stands for every byte not seen in training
    symbols = np.full(256, size - 1, dtype=np.int64)
    symbols[seen] = np.arange(len(seen))
    coded = [symbols[data[k]] for k in languages]

    bits, deeper, parents, above = [], [], np.zeros(1, np.int64), np.full((1, size, len(languages)), 1 / 256)
    keys, filled = np.zeros(1, dtype=np.int64), 0
    for order in range(MAX_ORDER + 1):
        followers = np.zeros((len(keys), size, len(languages)))
        grown: list[np.ndarray] = []
        for k, text in enumerate(coded):
            # The latest byte is the lowest digit, so a context's parent is its remainder.
            context = np.zeros(max(0, len(text) - order), dtype=np.int64)
            for back in range(1, order + 1):
                context += text[order - back:len(text) - back] * size ** (back - 1)
            node = np.minimum(np.searchsorted(keys, context), len(keys) - 1)
            known = keys[node] == context
            np.add.at(followers[:, :, k], (node[known], text[order:][known]), 1)
            grown.append(context[1:] + text[:max(0, len(context) - 1)] * size ** order)
        total, kinds = followers.sum(1, keepdims=True), (followers > 0).sum(1, keepdims=True)
        weight = np.maximum(total + kinds, 1)
        inherited = above[parents]
        chance = np.where(followers > 0, followers / weight, np.where(total > 0, kinds / weight, 1.0) * inherited)
        bits.append(-np.log2(chance).astype(np.float32))
        deeper.append(np.full((len(keys), size), -1, dtype=np.int64))
        if order:
            deeper[order - 1][parents, keys // size ** (order - 1)] = filled + np.arange(len(keys))
        filled += len(keys)
        if order == MAX_ORDER:
            break
        found, counts = np.unique(np.concatenate(grown), return_counts=True)
        found = found[counts >= MIN_CONTEXT]
        parent = np.minimum(np.searchsorted(keys, found % size ** order), len(keys) - 1)
        has = keys[parent] == found % size ** order
        keys, parents, above = found[has], parent[has], chance
        if not len(keys):
            break
    table = np.concatenate(deeper)
    ids = np.arange(len(table))[:, None]
    table = np.where(table >= 0, table, ids + len(table))
    stopped = np.broadcast_to(ids + len(table), table.shape)
    trees = ContextTrees(languages, symbols, np.concatenate([table, stopped]), np.concatenate(bits))
    own = [trees.code_lengths(pa.array(texts[k], pa.string()))[:, i].sum() for i, k in enumerate(languages)]
    trees.typical = np.maximum(own, 1) / np.maximum([sum(len(t.encode()) for t in texts[k]) for k in languages], 1)
    return trees


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_languages(docs: DataFrame) -> ContextTrees | None:
    """Trees from a bounded sample of the labelled texts outside the held-out ones; None without any."""
    order = [F.col("long"), F.xxhash64("doc_id"), F.col("doc_id")]
    size = F.length("text")
    middle = F.substring("text", F.floor((size - LONGEST_TRAINING_TEXT) / 2).cast("int") + 1, F.lit(LONGEST_TRAINING_TEXT))
    sample = (docs.select("doc_id", "text", "lang")
              .filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out(F.col("doc_id")))
              .withColumn("long", size > LONGEST_TRAINING_TEXT)
              .withColumn("text", F.when(F.col("long"), middle).otherwise(F.col("text")))
              .withColumn("share", F.spark_partition_id() % SAMPLE_SHARES)
              .withColumn("place", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
              .filter(F.col("place") <= TEXTS_PER_LANGUAGE)
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
              .filter(F.col("place") <= TEXTS_PER_LANGUAGE).select("lang", "text").collect())
    texts: dict[str, list[str]] = {}
    for r in sample:
        texts.setdefault(r["lang"], []).append(r["text"])
    return fit_trees({k: sorted(v) for k, v in texts.items()}) if any(map("".join, texts.values())) else None


def code_length_column(text: Column, trees: ContextTrees) -> Column:
    @F.arrow_udf("array<double>")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = trees.code_lengths(texts)
            offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.ListArray.from_arrays(offsets, found.ravel())

    return lengths(text)


def identify(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """All rows of ``docs`` with lang_pred and score (columns of these names are replaced).

    ``score`` is the chance of the language among those learned, times the
    chance that the text is in any of them: it falls below one half for texts far
    longer in code than the language's own. A text that is null or has no letter,
    and every text without a trained model, is ``und`` with score 0. Only the text
    is read.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]).alias("row")
    if trees is None:
        return docs.select(row).select("row.*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    lengths, least = F.col("lengths"), F.array_min("lengths")
    place = F.array_position(lengths, least).cast("int")
    best = F.element_at(F.array(*map(F.lit, trees.languages)), place)
    usual = F.element_at(F.array(*map(F.lit, trees.typical.tolist())), place) * F.octet_length("row.text")
    native = 1 / (1 + F.pow(least / (FOREIGN * usual), F.lit(4.0)))
    chance = 1 / F.aggregate(lengths, F.lit(0.0), lambda s, x: s + F.pow(F.lit(2.0), least - x))
    known = F.coalesce(F.col("row.text").rlike(r"\p{L}"), F.lit(False))
    return (docs.select(row, code_length_column(F.col("text"), trees).alias("lengths"))
            .select("row.*", F.when(known, best).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(known, chance * native).otherwise(0.0).alias("score")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read(spark, root, "documents")
    return (identify(docs.select("doc_id", "text"), fit_languages(docs))
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))
