"""A recurrent labeller of text blocks: which blocks of a page are its article.

A page is a sequence of blocks. Each block is a vector of its hashed element
path, its hashed words and its shape. A bidirectional LSTM in numpy reads the
sequence both ways, so each block is judged by all that stands before and after
it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

from tradewind.llm.html_blocks import Block, text_blocks
from tradewind.llm.page_layouts import training_page
from tradewind.llm.words import text_slices, word_hashes, word_spans

PATH_SIZE, WORD_SIZE, SHAPE_SIZE = 96, 32, 4
INPUT = PATH_SIZE + WORD_SIZE + SHAPE_SIZE
HIDDEN = 16
# The bounded training set, and how often it is read.
TRAINING_PAGES = 600
EPOCHS = 6
BATCH_PAGES = 40
RATE = 0.02


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row of INPUT features for each block."""
    out = np.zeros((len(blocks), INPUT), dtype=np.float32)
    for i, block in enumerate(blocks):
        for name in block.path:
            out[i, zlib.crc32(name.encode()) % PATH_SIZE] = 1
        out[i, -4:] = 1, block.linked, len(block.text) ** 0.25 / 5, block.text[-1] in ".!?:;\"”»"
    for row, data, offsets in text_slices(pa.array([b.text.lower() for b in blocks], pa.string())):
        starts, bounds = word_spans(data, offsets)
        cells = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * WORD_SIZE \
            + (word_hashes(data, starts) % np.uint64(WORD_SIZE)).astype(np.int64)
        counts = np.bincount(cells, minlength=(len(bounds) - 1) * WORD_SIZE).reshape(-1, WORD_SIZE)
        out[row:row + len(counts), PATH_SIZE:-4] = counts / np.maximum(np.sqrt((counts ** 2).sum(1, keepdims=True)), 1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class BlockLabeller:
    """Weights of the two LSTMs and the output layer."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.weights = {}
        for way in ("forth", "back"):
            self.weights[way + "_in"] = rng.normal(0, 0.1, (INPUT, 4 * HIDDEN))
            self.weights[way + "_state"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
            self.weights[way + "_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
        self.weights["out"] = rng.normal(0, 0.2, 2 * HIDDEN)
        self.weights["out_bias"] = np.zeros(1)
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _run(self, way: str, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
        """States over time of one LSTM over x (time, page, feature); padding leaves the state as it is."""
        inputs = x @ self.weights[way + "_in"] + self.weights[way + "_bias"]
        state = cell = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
        states, kept = np.empty((*x.shape[:2], HIDDEN), dtype=np.float32), []
        for t in range(len(x)):
            gates = inputs[t] + state @ self.weights[way + "_state"]
            enter, stay, leave = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
            new = np.tanh(gates[:, 3 * HIDDEN:])
            is_real = real[t][:, None]
            next_cell = np.where(is_real, stay * cell + enter * new, cell)
            kept.append((state, cell, enter, stay, leave, new, next_cell))
            state, cell = np.where(is_real, leave * np.tanh(next_cell), state), next_cell
            states[t] = state
        return states, kept

    def scores(self, x: np.ndarray, real: np.ndarray) -> np.ndarray:
        """The chance that each block (time, page) is part of the article."""
        both = np.concatenate([self._run("forth", x, real)[0], self._run("back", x[::-1], real[::-1])[0][::-1]], axis=2)
        return _sigmoid(both @ self.weights["out"] + self.weights["out_bias"])

    def gradients(self, x: np.ndarray, real: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean cross-entropy over real blocks, and its slope for every weight."""
        runs = {"forth": self._run("forth", x, real), "back": self._run("back", x[::-1], real[::-1])}
        both = np.concatenate([runs["forth"][0], runs["back"][0][::-1]], axis=2)
        chance = _sigmoid(both @ self.weights["out"] + self.weights["out_bias"])
        loss = -np.log(np.maximum(np.where(labels, chance, 1 - chance), 1e-9))[real].mean()
        error = np.where(real, chance - labels, 0) / real.sum()
        slopes = {"out": (error[..., None] * both).sum((0, 1)), "out_bias": error.sum(keepdims=True)[0]}
        from_out = error[..., None] * self.weights["out"]
        for way, outer in (("forth", from_out[..., :HIDDEN]), ("back", from_out[::-1, :, HIDDEN:])):
            steps, inputs, mask = runs[way][1], x if way == "forth" else x[::-1], real if way == "forth" else real[::-1]
            recurrent = self.weights[way + "_state"]
            to_gates = np.empty((*x.shape[:2], 4 * HIDDEN), dtype=np.float32)
            to_recurrent = np.zeros_like(recurrent)
            d_state = d_cell = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
            for t in range(len(x) - 1, -1, -1):
                state, cell, enter, stay, leave, new, next_cell = steps[t]
                is_real, d_state = mask[t][:, None], d_state + outer[t]
                squashed = np.tanh(next_cell)
                d_next = d_cell + d_state * leave * (1 - squashed ** 2)
                gates = np.concatenate([d_next * new * enter * (1 - enter), d_next * cell * stay * (1 - stay),
                                        d_state * squashed * leave * (1 - leave), d_next * enter * (1 - new ** 2)], axis=1)
                to_gates[t] = np.where(is_real, gates, 0)
                to_recurrent += state.T @ to_gates[t]
                d_state = np.where(is_real, to_gates[t] @ recurrent.T, d_state)
                d_cell = np.where(is_real, d_next * stay, d_cell)
            slopes[way + "_in"] = np.tensordot(inputs, to_gates, ((0, 1), (0, 1)))
            slopes[way + "_state"], slopes[way + "_bias"] = to_recurrent, to_gates.sum((0, 1))
        return float(loss), slopes

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, whether each of its blocks belongs to the article."""
        vectors = block_vectors([b for page in pages for b in page])
        ends = np.cumsum([0, *map(len, pages)])
        out: list[np.ndarray] = [np.empty(0, dtype=bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
        while order:
            # Pages of about equal length go together, at most about 20,000 blocks at once.
            group = order[-max(1, 20_000 // len(pages[order[-1]])):]
            del order[-len(group):]
            x, real = padded([vectors[ends[i]:ends[i + 1]] for i in group])
            chance = self.scores(x, real)
            for k, i in enumerate(group):
                out[i] = chance[:len(pages[i]), k] > 0.5
        return out


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(time, page, ...) with zeros after each sequence's end, and which places are real."""
    real = np.arange(max(map(len, sequences)))[:, None] < np.array([len(s) for s in sequences])
    x = np.zeros((*real.shape, *sequences[0].shape[1:]), dtype=np.float32)
    for k, s in enumerate(sequences):
        x[:len(s), k] = s
    return x, real


def train(pages: int = TRAINING_PAGES, epochs: int = EPOCHS, seed: int = 3) -> BlockLabeller:
    """A labeller fitted on generated layouts by Adam; the same for the same arguments."""
    model, rng = BlockLabeller(seed), np.random.default_rng(seed)
    examples = []
    for k in range(pages):
        page, main = training_page(seed * 1_000_003 + k)
        blocks = text_blocks(page)
        examples.append((block_vectors(blocks), np.array([b.text in main for b in blocks], dtype=np.float32)))
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(pages)
        for a in range(0, pages, BATCH_PAGES):
            batch = [examples[i] for i in order[a:a + BATCH_PAGES]]
            x, real = padded([v for v, _ in batch])
            labels, _ = padded([y for _, y in batch])
            step += 1
            for k, slope in model.gradients(x, real, labels)[1].items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope ** 2
                model.weights[k] -= (RATE * (mean[k] / (1 - 0.9 ** step))
                                     / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return model
