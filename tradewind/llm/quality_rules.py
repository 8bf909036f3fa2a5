"""Quality rules: fixed limits on text statistics, then robust multivariate outliers.

Every document has a vector of transformed statistics. For each language and
source, the minimum-covariance-determinant estimate finds the mean and
covariance of the most compact three quarters of its documents: starting from
medians, each concentration step takes the documents nearest to the present
estimate and estimates anew from them. A document whose Mahalanobis distance
from its group exceeds the cutoff is rejected. Where a language and source have
too few documents for an estimate of their own, that of the language judges
them, and where the language has too few as well, that of all documents.

All steps are grouped counts and sums over every document, so a group may hold
any share of the corpus. Distances are ranked by exact counts in narrow bins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tradewind.llm.staging import read, staged
from tradewind.llm.words import WIDTH, mix, powers, text_slices, window_hashes, word_hashes, word_spans

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Share of each group that the estimate is taken from.
CORE = 0.75
STEPS = 4
# A language and source, or a language, with fewer documents is judged by the next wider group.
MIN_GROUP = 50
# The covariance of the nearest 75 % of five-dimensional normal data times this is that of all.
CONSISTENCY = 1.41
# Squared distance beyond which a document is rejected: one in 10**7 of five-dimensional normal data.
CUTOFF = 41.0
# Where a statistic hardly varies in a group, a document is rejected for it alone from this gap on,
# in the order of ``vector``: 50 times the usual length, words 1.7 times as long, and from none in the
# group, a symbol in every 5 words, a repeated line in every 10 and 18 % of words in repeated passages.
GAPS = [np.log(50), np.log(1.7), np.sqrt(0.2), np.sqrt(0.1), np.sqrt(0.18)]
# The standard deviations that make it so. A group's own count where they are larger.
SPREADS = [float(gap / np.sqrt(CUTOFF)) for gap in GAPS]
_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_LINE_CODES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)


def _row_sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _seen_twice(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash occurs again in its row, and whether it is not the first there."""
    _, first, at, counts = np.unique(mix(hashes + mix(rows.astype(np.uint64))), return_index=True,
                                     return_inverse=True, return_counts=True)
    later = np.ones(len(hashes), dtype=bool)
    later[first] = False
    return counts[at] > 1, later


def text_statistics(texts: pa.Array) -> np.ndarray:
    """STATISTICS of each text, one row for each."""
    out = np.zeros((len(texts), len(STATISTICS)), dtype=np.int64)
    for row, data, offsets in text_slices(texts):
        starts, bounds = word_spans(data, offsets)
        if not len(starts):
            continue
        part = out[row:row + len(offsets) - 1]
        part[:, 0] = np.diff(bounds)
        space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        part[:, 1] = _row_sums(~space & (data & 0xC0 != 0x80), offsets)
        part[:, 2] = _row_sums(_SYMBOLS[data], offsets)
        breaks = np.flatnonzero(data == 0x0A)
        lines = np.unique(np.concatenate([offsets[offsets < len(data)], breaks[breaks + 1 < len(data)] + 1]))
        place = np.arange(len(data)) - np.repeat(lines, np.diff(lines, append=len(data)))
        codes = np.where(data == 0x0A, np.uint64(0), _LINE_CODES[data]) * powers(int(place.max()) + 1)[place]
        filled = np.diff(np.searchsorted(starts, np.append(lines, len(data)))) > 0
        line_rows = np.searchsorted(offsets, lines[filled], "right") - 1
        _, later = _seen_twice(np.add.reduceat(codes, lines)[filled], line_rows)
        part[:, 3] = np.bincount(line_rows[later], minlength=len(part))
        windows, at = window_hashes(word_hashes(data, starts), bounds)
        if len(at):
            again, _ = _seen_twice(windows, np.searchsorted(bounds, at, "right") - 1)
            edges = np.zeros(len(starts) + 1, dtype=np.int64)
            np.add.at(edges, at[again], 1)
            np.add.at(edges, at[again] + WIDTH, -1)
            part[:, 4] = _row_sums(np.cumsum(edges[:-1]) > 0, bounds)
    return out


def statistics_column(text: Column) -> Column:
    @F.arrow_udf("array<bigint>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = text_statistics(texts)
            offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.ListArray.from_arrays(offsets, found.ravel())

    return measure(text)


def vector() -> Column:
    """The transformed statistics: length, mean word length, and shares of symbols, lines and words."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return F.array(F.log1p("n_words"), F.log1p(F.col("word_chars") / words), F.sqrt(F.col("n_symbols") / words),
                   F.sqrt(F.col("n_dup_lines") / words), F.sqrt(F.col("n_repeat_words") / words))


def judging_groups(judged: DataFrame) -> DataFrame:
    """lang, source, judge and helps of each language and source of ``judged`` (lang, source, base_failed).

    ``judge`` is the group whose estimate judges the documents, ``helps`` are
    the groups whose estimates they are part of. A group is a struct of its
    width, language and source, the last two null where it spans them all.
    """
    sizes = judged.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("n"))
    small = F.col("n") < MIN_GROUP
    languages = (sizes.groupBy(F.col("lang").alias("of"))
                 .agg(F.sum("n").alias("n_lang"), F.max(small).alias("asked")))
    asked = languages.agg(F.max(F.col("asked") & (F.col("n_lang") < MIN_GROUP)).alias("all_asked"))
    no_name = F.lit(None).cast("string")
    own, language, everything = (
        F.struct(F.lit(width).alias("width"), lang.cast("string").alias("lang"), source.cast("string").alias("source"))
        for width, lang, source in ((0, F.col("lang"), F.col("source")), (1, F.col("lang"), no_name), (2, no_name, no_name)))
    wide = F.col("n_lang") >= MIN_GROUP
    helps = F.array(F.when(~small, own), F.when(wide & F.col("asked"), language), F.when(F.col("all_asked"), everything))
    return (sizes.join(languages, F.col("lang").eqNullSafe(F.col("of"))).crossJoin(F.broadcast(asked))
            .select("lang", "source", F.when(~small, own).when(wide, language).otherwise(everything).alias("judge"),
                    F.array_compact(helps).alias("helps")))


def _with_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    g = groups.withColumnsRenamed({"lang": "g_lang", "source": "g_source"})
    return df.join(g, df["lang"].eqNullSafe(g["g_lang"]) & df["source"].eqNullSafe(g["g_source"])).drop("g_lang", "g_source")


def _quantile_bins(binned: DataFrame, keys: list[str], share: float) -> DataFrame:
    """For each group of ``keys``, the lowest ``bin`` up to which ``share`` of its rows lie, and ``n``."""
    group = Window.partitionBy(*keys)
    return (binned.groupBy(*keys, "bin").count()
            .withColumn("n", F.sum("count").over(group))
            .withColumn("upto", F.sum("count").over(group.orderBy("bin")))
            .filter(F.col("upto") >= share * F.col("n"))
            .groupBy(*keys, "n").agg(F.min("bin").alias("bin")))


def _distance(x: Column, centre: Column, inverse: Column) -> Column:
    size = len(SPREADS)
    gap = [F.get(x, i) - F.get(centre, i) for i in range(size)]
    return sum((F.get(inverse, i * size + j) * gap[i] * gap[j] for i in range(size) for j in range(size)), F.lit(0.0))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _inverse(moments: pa.Array) -> pa.Array:
    """The inverse covariance from means and mean products, with no spread below SPREADS in any direction."""
    size = len(SPREADS)
    m = moments.flatten().to_numpy(zero_copy_only=False).reshape(len(moments), size + size * size)
    mean = m[:, :size]
    covariance = (m[:, size:].reshape(-1, size, size) - mean[:, :, None] * mean[:, None, :]) * CONSISTENCY
    scale = np.outer(SPREADS, SPREADS)
    variances, axes = np.linalg.eigh(covariance / scale)
    inverse = (axes / np.maximum(variances, 1)[:, None, :]) @ axes.transpose(0, 2, 1) / scale
    return pa.ListArray.from_arrays(np.arange(len(m) + 1, dtype=np.int32) * size * size, inverse.ravel())


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """group, centre and inverse (of the covariance) for each group of ``vectors`` (group, x)."""
    size, steps = len(SPREADS), 256
    places = vectors.select("group", F.posexplode("x").alias("i", "value"))
    medians = _quantile_bins(places.withColumn("bin", F.floor(F.col("value") * steps)), ["group", "i"], 0.5)
    flat = F.array(*[F.lit(1 / SPREADS[i] ** 2 if i == j else 0.0) for i in range(size) for j in range(size)])
    model = (medians.groupBy("group")
             .agg(F.array(*[F.max(F.when(F.col("i") == i, F.col("bin") / steps)) for i in range(size)]).alias("centre"))
             .withColumn("inverse", flat))
    for step in range(STEPS):
        model = staged(model, f"estimate-{step}")
        far = (vectors.join(model, "group")
               .select("group", "x", _distance(F.col("x"), F.col("centre"), F.col("inverse")).alias("d"))
               .withColumn("bin", F.floor(F.log(F.col("d") + 1e-6) * 64)))
        limit = staged(_quantile_bins(far, ["group"], CORE).select("group", F.col("bin").alias("core")), "core")
        near = far.join(limit, "group").filter(F.col("bin") <= F.col("core"))
        x = [F.get("x", i) for i in range(size)]
        model = (near.groupBy("group")
                 .agg(F.array(*[F.avg(v) for v in x], *[F.avg(v * w) for v in x for w in x]).alias("moments"))
                 .select("group", F.slice("moments", 1, size).alias("centre"), _inverse("moments").alias("inverse")))
    return staged(model, "estimates")


def judge_quality(docs: DataFrame) -> DataFrame:
    """doc_id, STATISTICS, base_failed, distance and kept of every row of ``docs``.

    ``distance`` is the squared Mahalanobis distance, null only if no document
    at all passes the fixed limits. A null text has no words and fails; null languages and
    sources are groups of their own. Repeated rows are judged alike.
    """
    counted = docs.select("doc_id", "lang", "source", statistics_column(F.col("text")).alias("counts"))
    counted = staged(counted.select("doc_id", "lang", "source",
                                    *[F.get("counts", i).alias(c) for i, c in enumerate(STATISTICS)]), "statistics")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    judged = counted.withColumn("base_failed", failed).withColumn("x", vector())
    judged = _with_groups(judged, staged(judging_groups(judged), "groups"))
    model = robust_estimates(judged.filter("NOT base_failed").select(F.explode("helps").alias("group"), "x"))
    met = judged.join(model, judged["judge"] == model["group"], "left")
    distance = _distance(F.col("x"), F.col("centre"), F.col("inverse"))
    return (met.withColumn("distance", distance)
            .select("doc_id", *STATISTICS, "base_failed", "distance",
                    (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)).alias("kept")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return judge_quality(read(spark, root, "documents"))
