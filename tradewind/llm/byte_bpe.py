"""Byte-level BPE encoding and decoding by rank files.

A text is cut by the split pattern, and each piece is merged on its own: the
adjacent pair of lowest rank first, the leftmost of equal ones, until no pair
has a rank. A piece keeps a segment tree over its byte positions. A leaf holds
the rank of the pair that starts there, every node the leftmost minimum below
it, and the root the next merge. A merge changes the pairs of the merged token
and its live neighbours, three leaves and the paths above them. The trees of
many pieces are stepped together in numpy, one merge for each piece at a time.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.staging import read

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The split pattern that belongs to the rank files. White space is the Unicode property.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Different space-separated chunks that a task remembers before it starts anew.
REMEMBERED_CHUNKS = 150_000
# Bytes of texts or ids handled at once, which bounds a task's working memory.
SLICE_BYTES = 1 << 20
# Cells of the segment trees stepped together.
TREE_CELLS = 1 << 19


class Ranks:
    """Tokens by rank, and the rank of every pair of tokens that joins to a token."""

    def __init__(self, tokens: dict[bytes, int]):
        size = max(tokens.values()) + 1
        self.whole = tokens
        self.bytes = [b""] * size
        for token, rank in tokens.items():
            self.bytes[rank] = token
        self.lengths = np.array([len(t) for t in self.bytes], dtype=np.int64)
        self.flat = np.frombuffer(b"".join(self.bytes), dtype=np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.single = np.array([tokens[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in tokens.items():
            for cut in range(1, len(token)):
                left, right = tokens.get(token[:cut]), tokens.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(keys)
        # Above every rank: the rank of a pair that joins to nothing.
        self.none = 1 << size.bit_length()
        self.pair_keys = np.append(keys[order], np.int64(2**62))
        self.pair_ranks = np.append(np.fromiter(pairs.values(), np.int64, len(pairs))[order], self.none)
        left, right = np.meshgrid(self.single, self.single, indexing="ij")
        self.byte_pairs = self.of_pairs(left.ravel(), right.ravel())

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``none``; a negative token pairs with nothing."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], self.none)


def read_ranks(path: str) -> Ranks:
    with open(path, "rb") as file:
        return Ranks({base64.b64decode(a): int(b) for a, b in map(bytes.split, file) if a})


def take_runs(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(sizes)
    return flat[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


def merge_pieces(pieces: list[bytes], ranks: Ranks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of the pieces in one array, and where each piece's begin and how many they are."""
    n = len(pieces)
    # A piece that is itself a token is never merged.
    whole = np.fromiter((ranks.whole.get(p, -1) for p in pieces), np.int64, n)
    flat, filled = [whole], n
    starts, sizes = np.arange(n), np.ones(n, dtype=np.int64)
    lengths = np.fromiter(map(len, pieces), np.int64, n)
    bits = np.maximum(1, np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64))
    for width in np.unique(bits[whole < 0]).tolist():
        members = np.flatnonzero((whole < 0) & (bits == width))
        step = max(1, TREE_CELLS >> width)
        for a in range(0, len(members), step):
            group = members[a:a + step]
            tokens, counts = _merge_group([pieces[i] for i in group], lengths[group], width, ranks)
            starts[group], sizes[group] = filled + np.cumsum(counts) - counts, counts
            flat.append(tokens)
            filled += len(tokens)
    return np.concatenate(flat), starts, sizes


def _merge_group(pieces: list[bytes], lengths: np.ndarray, bits: int, ranks: Ranks) -> tuple[np.ndarray, np.ndarray]:
    """Merge pieces of at most 2**bits bytes, one merge of every piece in each step."""
    n, width, none = len(pieces), 1 << bits, ranks.none
    small = np.int32 if none << bits < 2**31 else np.int64
    filled = np.arange(width) < lengths[:, None]
    # Tokens by byte position, -1 where none starts, with one more column that stays empty.
    tokens = np.full((n, width + 1), -1, dtype=small)
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    tokens[:, :width][filled] = ranks.single[data]
    after = np.tile(np.minimum(np.arange(1, width + 2), width).astype(small), (n, 1))
    before = np.tile(np.arange(-1, width, dtype=small), (n, 1))
    # A node's value is rank * width + position, so the least is the leftmost of lowest rank.
    tree = np.full((n, 2 * width), none << bits, dtype=small)
    leaves = np.full((n, width), none, dtype=small)
    within = np.ones(len(data), dtype=bool)
    within[np.cumsum(lengths) - 1] = False
    first = np.flatnonzero(within)
    leaves[:, :-1][filled[:, 1:]] = ranks.byte_pairs[data[first].astype(np.int64) << 8 | data[first + 1]]
    tree[:, width:] = leaves << bits | np.arange(width, dtype=small)
    for level in range(bits - 1, -1, -1):
        below = tree[:, 2 << level:4 << level]
        tree[:, 1 << level:2 << level] = np.minimum(below[:, ::2], below[:, 1::2])
    cells, least = tree.ravel(), tree[:, 1]
    live = np.flatnonzero(least >> bits < none)
    while len(live):
        at = least[live] & (width - 1)
        right = after[live, at]
        following, earlier = after[live, right], before[live, at]
        merged = least[live] >> bits
        tokens[live, at], tokens[live, right] = merged, -1
        after[live, at], before[live, following] = following, at
        # The pairs that change: at the merged token, at its former right half and at the token before.
        has = np.flatnonzero(earlier >= 0)
        rows = np.concatenate([live, live, live[has]])
        places = np.concatenate([at, right, earlier[has]])
        pairs = ranks.of_pairs(np.concatenate([merged, tokens[live[has], earlier[has]]]),
                               np.concatenate([tokens[live, following], merged[has]]))
        values = np.concatenate([pairs[:len(live)], np.full(len(live), none), pairs[len(live):]])
        base, node = rows * (2 * width), places.astype(np.int64) + width
        cells[base + node] = values << bits | places
        for _ in range(bits):
            node >>= 1
            child = base + 2 * node
            cells[base + node] = np.minimum(cells[child], cells[child + 1])
        live = live[least[live] >> bits < none]
    kept = tokens >= 0
    return tokens[kept].astype(np.int64), np.count_nonzero(kept, axis=1)


class Encoder:
    """Encodes texts and remembers the tokens of the chunks it has seen.

    A space before a character other than white space always starts a piece,
    so the chunks between such spaces are encoded apart.
    """

    def __init__(self, ranks: Ranks):
        import regex

        self.ranks = ranks
        self.pieces = regex.compile(PATTERN).findall
        self.cut = regex.compile(r" (?=\S)").split
        self.odd = regex.compile(r" (?:\s|$)").search
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.flat = np.empty(0, dtype=np.int32)
        self.starts = self.sizes = np.empty(0, dtype=np.int64)

    def _learn(self, chunks: list[str]) -> None:
        cut = [self.pieces(c) for c in chunks]
        every = [p for c in cut for p in c]
        known = {p: i for i, p in enumerate(dict.fromkeys(every))}
        flat, starts, sizes = merge_pieces([p.encode() for p in known], self.ranks)
        piece = np.fromiter(map(known.__getitem__, every), np.int64, len(every))
        ends = np.concatenate([[0], np.cumsum(sizes[piece])])[np.cumsum([0, *map(len, cut)])]
        self.codes.update(zip(chunks, range(len(self.codes), len(self.codes) + len(chunks))))
        self.starts = np.concatenate([self.starts, len(self.flat) + ends[:-1]])
        self.sizes = np.concatenate([self.sizes, np.diff(ends)])
        self.flat = np.concatenate([self.flat, take_runs(flat, starts[piece], sizes[piece]).astype(np.int32)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts, one after the other, and the number of each text's."""
        chunks: list[str] = []
        counts = np.empty(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            parts = self.cut(text) if self.odd(text) else text.split(" ")
            head = [parts[0]] if parts[0] else []
            chunks += head
            chunks += [" " + p for p in parts[1:]]
            counts[i] = len(head) + len(parts) - 1
        if len(self.codes) > REMEMBERED_CHUNKS:
            self.forget()
        if new := list(dict.fromkeys(c for c in chunks if c not in self.codes)):
            self._learn(new)
        code = np.fromiter(map(self.codes.__getitem__, chunks), np.int64, len(chunks))
        sizes = self.sizes[code]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        return take_runs(self.flat, self.starts[code], sizes), np.diff(ends)


def encode_column(text: Column, ranks: Ranks) -> Column:
    """The token ids of a text as an array; a null text is an empty one."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks)
        for texts in batches:
            found, step = [], max(1, len(texts) * SLICE_BYTES // max(texts.nbytes, 1))
            for a in range(0, len(texts), step):
                ids, counts = encoder.encode([t or "" for t in texts.slice(a, step).to_pylist()])
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                found.append(pa.ListArray.from_arrays(offsets, ids))
            yield pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    return encode(text)


def decode_column(ids: Column, ranks: Ranks) -> Column:
    """The bytes that an array of token ids stands for; null ids stand for none."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            found, step = [], max(1, len(lists) * SLICE_BYTES // max(lists.nbytes, 1))
            for a in range(0, len(lists), step):
                part = lists.slice(a, step)
                tokens = part.flatten().to_numpy(zero_copy_only=False)
                sizes = ranks.lengths[tokens]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                data = take_runs(ranks.flat, ranks.starts[tokens], sizes)
                counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                offsets = ends[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
                found.append(pa.Array.from_buffers(
                    pa.binary(), len(part), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())]))
            yield pa.concat_arrays(found) if found else pa.array([], pa.binary())

    return decode(ids)


def encode_documents(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """doc_id, ids and decoded (the bytes of the ids) of every row of ``docs``.

    A null or empty text has no ids. Strings that name special tokens are
    ordinary text. Repeated rows are encoded alike; other columns play no part.
    """
    return (docs.select("doc_id", encode_column(F.col("text"), ranks).alias("ids"))
            .select("doc_id", "ids", decode_column(F.col("ids"), ranks).alias("decoded")))


def load_ranks(tokenizer_dir: str | None = None) -> Ranks:
    """The many-language rank file of a tokenizer folder, by default TOKENIZER_DIR."""
    return read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def encoded_digests(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for every row of ``docs``."""
    joined = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return (encode_documents(docs, ranks)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return encoded_digests(read(spark, root, "documents"), load_ranks())
