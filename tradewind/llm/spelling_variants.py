"""Rare spellings grouped under the frequent word they are one edit away from.

Words are counted over the whole corpus. Two words are near when one inserted,
deleted or replaced letter turns one into the other; such an edit changes the
counts of the word's letters by a squared distance of at most two. So words are
laid out in blocks by their length and by how many letters they have of six
sets, an edit leads only to a few adjacent blocks, and a matrix product gives
all squared distances between the words of a block and those of adjacent ones.
Pairs at distance two or less are then compared letter by letter.

Blocks are cut into slices of bounded size, and slices meet in a join, so no
task holds more than a few slices, however common a length is. Tables of words
grow with the corpus and take several times the size of their files in memory,
so they are joined by merging and never sent whole to every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.staging import ascii_lower, staged

MIN_CHARS = 7
MIN_COUNT = 2
# A word is a variant of a near one that occurs at least this many times as often.
FACTOR = 10
# Letters in one slice of a block.
SLICE_LETTERS = 8192
# Sets that share out the common letters; all other letters count through the word's length.
LETTER_SETS = ["er", "th", "as", "od", "il", "nu"]
# Letters share this many counters; sharing can only make words look nearer.
COUNTERS = 64
# Words compared with one slice at once.
STEP = 4096

_KEY = ["chars", *[f"set_{i}" for i in range(len(LETTER_SETS))]]
_NEAR = "word string, near string, near_n long"
_WEIGHTS = np.random.default_rng(5).integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)


def adjacent_blocks() -> list[tuple[int, ...]]:
    """Steps from a block to those where a word one edit away can lie, each pair of blocks once."""
    sets = range(len(LETTER_SETS) + 1)

    def step(longer: int, lost: int | None, gained: int) -> tuple[int, ...]:
        return longer, *((gained == s) - (lost == s) for s in sets[:-1])

    replaced = {step(0, lost, gained) for lost in sets for gained in sets}
    return sorted({s for s in replaced if s >= (0,) * len(s)} | {step(1, None, gained) for gained in sets})


def _blocks(words: DataFrame) -> DataFrame:
    """Slices of the blocks: the key, a number within the block, and arrays of words and counts."""
    counts = [F.col("chars") - F.length(F.translate("word", letters, "")) for letters in LETTER_SETS]
    keyed = (words.withColumn("chars", F.length("word"))
             .select("word", "n", "chars", *[c.alias(k) for c, k in zip(counts, _KEY[1:])]))
    slices = keyed.groupBy(_KEY).agg(F.ceil(F.sum("chars") / SLICE_LETTERS).alias("slices"))
    return (keyed.join(slices, _KEY).withColumn("slice", F.expr("pmod(xxhash64(word), slices)"))
            .groupBy(*_KEY, "slice").agg(F.collect_list(F.struct("word", "n")).alias("members"))
            .select(*_KEY, "slice", F.col("members.word").alias("words"), F.col("members.n").alias("counts")))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of words of one length, how often each word has each letter, and half its squared norm."""
    codes = np.array(words).view(np.uint32).reshape(len(words), -1)
    cell = codes % COUNTERS + COUNTERS * np.arange(len(words))[:, None]
    counts = np.bincount(cell.ravel(), minlength=COUNTERS * len(words)).reshape(len(words), COUNTERS).astype(np.float32)
    return codes, counts, (counts * counts).sum(axis=1, keepdims=True) / 2


def _halves(codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first half and of the last half of ``width`` letters."""
    weights = np.resize(_WEIGHTS, width)
    head, tail = codes[:, :width // 2].astype(np.uint64), codes[:, codes.shape[1] - width + width // 2:].astype(np.uint64)
    return (head * weights[:width // 2]).sum(axis=1, dtype=np.uint64), (tail * weights[width // 2:]).sum(axis=1, dtype=np.uint64)


def near_pairs(left: list[str], right: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs exactly one edit apart; all words of ``left`` have one length, those of
    ``right`` the same or one more."""
    (codes_a, a, norm_a), (codes_b, b, norm_b) = _letters(left), _letters(right)
    # One product gives minus half the squared distance: letters, then each side's norm against a one.
    a = np.concatenate([a, norm_a, np.full_like(norm_a, -1)], axis=1)
    b = np.concatenate([b, np.full_like(norm_b, -1), norm_b], axis=1)
    i, j = np.divmod(np.flatnonzero(a @ b.T >= -1), len(right))
    # One edit leaves the first or the last half as it is.
    width = codes_a.shape[1]
    (head_a, tail_a), (head_b, tail_b) = _halves(codes_a, width), _halves(codes_b, width)
    half = (head_a[i] == head_b[j]) | (tail_a[i] == tail_b[j])
    i, j = i[half], j[half]
    one, two = codes_a[i], codes_b[j]
    if codes_b.shape[1] == width:
        edited = (one != two).sum(axis=1) == 1
    else:
        head = np.logical_and.accumulate(one == two[:, :-1], axis=1).sum(axis=1)
        tail = np.logical_and.accumulate((one == two[:, 1:])[:, ::-1], axis=1).sum(axis=1)
        edited = head + tail >= width
    return i[edited], j[edited]


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs between slices; the slices that visit one block in a batch meet it together."""
    for batch in batches:
        groups: dict[tuple, list[int]] = {}
        for row, key in enumerate(zip(*[batch[c].to_pylist() for c in ("block", "visitor_chars", "same")])):
            groups.setdefault(key, []).append(row)
        for (_, _, same), rows in groups.items():
            right, right_n = (batch[c][rows[0]].values for c in ("others", "other_counts"))
            visitors, visitors_n = (batch[c].take(pa.array(rows)).flatten() for c in ("words", "counts"))
            others = right.to_pylist()
            for first in range(0, len(visitors), STEP):
                left, left_n = visitors.slice(first, STEP), visitors_n.slice(first, STEP)
                i, j = near_pairs(left.to_pylist(), others)
                if same:
                    i, j = i[i + first < j], j[i + first < j]
                if len(i):
                    i, j = pa.array(i), pa.array(j)
                    for pair in ((left.take(i), right.take(j), right_n.take(j)), (right.take(j), left.take(i), left_n.take(i))):
                        yield pa.RecordBatch.from_arrays(list(pair), ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every ordered pair of near words among the distinct words of ``words`` (word, n)."""
    blocks = staged(_blocks(words), "blocks")
    steps = F.explode(F.array(*[F.struct(*[F.lit(d).alias(f"step_{k}") for k, d in zip(_KEY, s)]) for s in adjacent_blocks()]))
    visits = (blocks.select("*", steps.alias("step"))
              .select(*[(F.col(k) + F.col(f"step.step_{k}")).alias(k) for k in _KEY], "words", "counts",
                      F.col("slice").alias("from_slice"), F.col("chars").alias("visitor_chars"),
                      F.forall(F.array("step.*"), lambda d: d == 0).alias("within")))
    others = blocks.select(*_KEY, "slice", F.col("words").alias("others"), F.col("counts").alias("other_counts"))
    return (visits.join(others.hint("merge"), _KEY).filter("NOT within OR from_slice <= slice")
            .select(F.xxhash64(*_KEY, "slice").alias("block"), "visitor_chars",
                    (F.col("within") & (F.col("from_slice") == F.col("slice"))).alias("same"),
                    "words", "counts", "others", "other_counts")
            .mapInArrow(_near, _NEAR))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word reached from each word of ``forms`` (word, root), whose steps double each time."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = staged(forms.join(onward.hint("merge"), "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        forms = joined.select("word", "root")
        if joined.filter("moved").isEmpty():
            return forms


def spelling_variants(occurrences: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """word, form, root, n, n_near and form_n of every distinct word in ``occurrences``.

    Each row of ``occurrences`` is one use of its ``word``; null and shorter
    words and those used less than ``min_count`` times play no part. ``form`` is
    the near word used most (the first in code-point order of several), if it
    is used ``FACTOR`` times as often as the word, and ``root`` is the end of
    the chain of forms. Words without a form have null there and are their own
    root. Other columns play no part.
    """
    words = staged(occurrences.filter(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
                   .filter(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    often = -F.col("best.less") >= FACTOR * F.col("n")
    judged = staged(words.join(near.hint("merge"), "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, -F.col("best.less")).alias("form_n")), "judged")
    roots = _roots(judged.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return (judged.join(roots.hint("merge"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_words(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, word): every run of at least ``min_chars`` Latin letters (to U+00FF), with A-Z lower-cased.

    Null texts have none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"([A-Za-z\\u00C0-\\u00FF]{{{min_chars},}})"), 1)
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", ascii_lower(F.col("word")))
