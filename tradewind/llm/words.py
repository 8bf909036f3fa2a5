"""Words and word shingles of many texts at once, as 64-bit hashes in numpy.

A word is a longest run of bytes other than space and 0x09-0x0D, so no
Unicode white space splits words and every UTF-8 text is handled whole. A
shingle is a run of ``WIDTH`` consecutive words; a text with fewer words has
one shingle, its whole word sequence. Texts without words have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
# Bytes of text hashed at once. It bounds the working memory of a task (about
# forty bytes for each byte of text); a longer text is a slice of its own.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_RANDOM = np.random.default_rng(20240607)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[_SPACE] = 0
_PLACE_CODES = _RANDOM.integers(1, 2**63, WIDTH, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    out = np.empty(max(n, 1), dtype=np.uint64)
    out[0] = 1
    out[1:] = np.uint64(_BASE)
    return np.multiply.accumulate(out)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of rows of about SLICE_BYTES.

    A null text counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every word, and for each row the number of words before it (rows + 1 values)."""
    begins = ~_SPACE[data]
    inner = begins[:-1].copy()
    firsts = offsets[(offsets > 0) & (offsets < len(data))]
    inner[firsts - 1] = False
    begins[1:] &= ~inner
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash per word, from its bytes in order."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    codes = _BYTE_CODES[data[starts[0]:]] * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(codes, starts - starts[0]))


def window_hashes(words: np.ndarray, bounds: np.ndarray, width: int = WIDTH
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside a row, and the first word of each."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total += words[k:k + n] * _PLACE_CODES[k]
    left = np.repeat(bounds[1:], np.diff(bounds))[:n] - np.arange(n)
    at = np.flatnonzero(left >= width)
    return mix(total[at]), at


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all rows, ASCII letters lower-cased, and where each row's begin.

    Repeated shingles stay. Rows + 1 bounds are returned.
    """
    data = _LOWER[data]
    starts, bounds = word_spans(data, offsets)
    words = word_hashes(data, starts)
    found, at = window_hashes(words, bounds)
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < WIDTH))
    rows = np.searchsorted(bounds, at, "right") - 1
    if len(short):
        whole = np.zeros(len(short), dtype=np.uint64)
        for k in range(WIDTH - 1):
            has = counts[short] > k
            whole[has] += words[bounds[short[has]] + k] * _PLACE_CODES[k]
        found, rows = np.concatenate([found, mix(whole)]), np.concatenate([rows, short])
        order = np.argsort(rows, kind="stable")
        found, rows = found[order], rows[order]
    return found, np.searchsorted(rows, np.arange(len(offsets)))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for _, data, offsets in text_slices(texts):
        found, bounds = shingles(data, offsets)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(found[a:b])
