"""Fill-in-the-middle samples: texts cut in three and rearranged around markers.

A model that reads the beginning and the end of a text before its middle learns
to fill gaps. Cuts fall between units, which are runs of ASCII letters and
single other characters, so no word is cut. Where a text is cut and how it is
arranged follow from a hash of its id, so every run gives the same samples.

Batches are cut up by Arrow's kernels: a byte that no text holds is put after
every unit, texts are split there into lists of units, the flat units are
sorted into roles by their place in the text, and each role is joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.llm.staging import read

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Of 100 texts with a middle to fill, so many stay as they are, and of 100 others so many begin with their suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SEED = 1
# Text cut up at once; the lists of its units take about twenty times as much memory.
SLICE_BYTES = 1 << 20

# One unit in UTF-8: letters, or another ASCII character, or a leading byte with those that continue it.
_UNIT = rb"[A-Za-z]+|[\x00-@\[-`{-\x7f]|[\xc0-\xf7][\x80-\xbf]*"
_END = b"\xff"
_SAMPLE = (T.StructType().add("n", T.LongType()).add("form", T.StringType()).add("prefix_chars", T.LongType())
           .add("middle_chars", T.LongType()).add("output", T.StringType()))

FILL_IN_MIDDLE_SQL = r"""
WITH units AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[A-Za-z]+|[^A-Za-z]') AS u,
           sha256('1:' || doc_id) AS h
    FROM documents
), draws AS (
    SELECT doc_id, text, u, len(u) AS n,
           [('0x' || substr(h, 1 + 8 * i, 8))::BIGINT for i in range(4)] AS h
    FROM units
), cuts AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           CASE WHEN text = '' OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>')
                     OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM draws
), pieces AS (
    SELECT doc_id, text, n, form, array_to_string(u[:a], '') AS prefix,
           array_to_string(u[a + 1:b], '') AS middle, array_to_string(u[b + 1:], '') AS suffix
    FROM cuts
)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM pieces
"""


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """(first row, rows) of runs of about SLICE_BYTES; a longer text is a run of its own."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield row, stop - row
        row = stop


def cut_texts(texts: pa.Array, draws: list[pa.Array]) -> tuple[pa.Array, list[pa.Array]]:
    """Units of every binary text, and its prefix, middle and suffix by two draws."""
    marked = pc.replace_substring_regex(texts, _UNIT, rb"\0" + _END)
    # The part after a text's last unit is empty and counts as no unit.
    lists = pc.split_pattern(marked, _END)
    units, parent = pc.list_flatten(lists), pc.list_parent_indices(lists)
    n = pc.subtract(pc.list_value_length(lists).cast(pa.int64()), 1)
    ordinal = pc.subtract(pa.array(np.arange(len(units))), pc.take(lists.offsets.cast(pa.int64()), parent))
    cuts = [pc.subtract(d, pc.multiply(pc.divide(d, pc.add(n, 1)), pc.add(n, 1))) for d in draws]
    first, last = (pc.take(f(*cuts), parent) for f in (pc.min_element_wise, pc.max_element_wise))
    roles = [pc.less(ordinal, first), pc.and_(pc.greater_equal(ordinal, first), pc.less(ordinal, last)),
             pc.greater_equal(ordinal, last)]
    pieces = []
    for role in roles:
        offsets = np.searchsorted(parent.filter(role).to_numpy(), np.arange(len(texts) + 1)).astype(np.int32)
        pieces.append(pc.binary_join(pa.ListArray.from_arrays(offsets, units.filter(role)), b""))
    return n, pieces


def _characters(piece: pa.Array, arranged: pa.Array) -> pa.Array:
    return pc.if_else(arranged, pc.utf8_length(piece.cast(pa.string())).cast(pa.int64()), pa.scalar(None, pa.int64()))


def _samples(texts: pa.Array, draws: list[pa.Array]) -> pa.StructArray:
    n, (prefix, middle, suffix) = cut_texts(texts, draws[:2])
    marked = pc.or_(pc.or_(pc.match_substring(texts, PREFIX), pc.match_substring(texts, SUFFIX)),
                    pc.match_substring(texts, MIDDLE))
    percent = [pa.array(d.to_numpy(zero_copy_only=False) % 100) for d in draws[2:]]
    plain = pc.or_(pc.or_(marked, pc.equal(n, 0)), pc.greater_equal(percent[0], 100 - PLAIN_PERCENT))
    turned = pc.less(percent[1], SUFFIX_FIRST_PERCENT)
    form = pc.if_else(plain, "plain", pc.if_else(turned, "spm", "psm"))
    output = pc.if_else(plain, texts, pc.if_else(
        turned, pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, b""),
        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, b"")))
    arranged = pc.invert(plain)
    return pa.StructArray.from_arrays(
        [n, form, _characters(prefix, arranged), _characters(middle, arranged), output.cast(pa.string())],
        ["n", "form", "prefix_chars", "middle_chars", "output"])


def _in_slices(texts: pa.Array, others: list[pa.Array], work) -> pa.Array:
    done = [work(texts.slice(a, rows), [o.slice(a, rows) for o in others]) for a, rows in _slices(texts)]
    return pa.concat_arrays(done) if done else work(texts, others)


@F.arrow_udf(_SAMPLE)
def _arrange(text: pa.Array, first: pa.Array, second: pa.Array, third: pa.Array, fourth: pa.Array) -> pa.Array:
    return _in_slices(text.cast(pa.binary()), [first, second, third, fourth], _samples)


def _rebuilt(texts: pa.Array, forms: list[pa.Array]) -> pa.Array:
    plain = pc.equal(forms[0], "plain")
    parts = pc.split_pattern_regex(pc.if_else(plain, PREFIX + SUFFIX + MIDDLE, texts), rb"<[PSM]>")
    one, two, middle = (pc.list_element(parts, i) for i in (1, 2, 3))
    turned = pc.equal(forms[0], "spm")
    whole = pc.binary_join_element_wise(pc.if_else(turned, two, one), middle, pc.if_else(turned, one, two), b"")
    return pc.if_else(plain, texts, whole).cast(pa.string())


@F.arrow_udf(T.StringType())
def _rebuild(output: pa.Array, form: pa.Array) -> pa.Array:
    return _in_slices(output.cast(pa.binary()), [form], _rebuilt)


def original_text(output: Column, form: Column) -> Column:
    """The text that a sample was made from, rebuilt from the sample and its form alone."""
    return _rebuild(output, form)


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and output of every row of ``docs``.

    ``n`` counts the text's units. ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain``, the text as it is. A null text
    counts as empty; empty texts and those that hold a marker are always plain,
    and plain rows have null in both counts of characters. A row without an id
    is cut as if its id were empty, repeated rows give the same sample, and
    other columns play no part.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    return (docs.select("doc_id", _arrange(F.coalesce("text", F.lit("")), *draws).alias("sample"))
            .select("doc_id", "sample.*"))


def sample_digests(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The samples of ``docs`` with digests of output and rebuilt text in place of the output."""
    return (fill_in_middle(docs, seed)
            .select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                    F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256")))


def document_samples(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle sample."""
    return sample_digests(read(spark, root, "documents"))
