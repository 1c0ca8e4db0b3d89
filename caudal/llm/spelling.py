"""How likely a text is, bit by bit.

Each bit of a text is predicted from several contexts: the bytes before it, few
or many, and the word so far in texts of the same kind.  A context's counts lie in
a table of fixed size at a hash of the context and of the byte's earlier bits.
The predictions are added in the logistic domain, with weights that every text
refines after each of its bits.

Which kind a text is of isn't given when it is scored: it is taken to be the kind
that has foretold the text's pairs of bytes best so far.

Texts are worked on side by side, one place after another, so that each step is
one array operation for thousands of texts.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's task functions by value, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]
KINDS = 8
# Bytes in front of the predicted one that each context takes in; one more context is the word so far.
ORDERS = (1, 2, 4)
CONTEXTS = len(ORDERS) + 1
# A table row holds the 15 steps by which four bits can go on.
TABLE_BITS = 22
CHUNKS = 64
PRIOR = 0.4
FIRST_WEIGHT = 0.3
RATE = 0.015
# Log odds are kept in steps of 1 / SCALE, and mixed ones end at SUREST.
SCALE, SUREST = 12, 11
# Longer texts are cut into pieces, which know the bytes before them but refine weights of their own.
PIECE_BYTES = 4096
# Places after which a text's kind is judged again.
KIND_PLACES = 16
# Texts worked on side by side hold about this many bytes.
PORTION_BYTES = 32_000_000
HISTORY = 8
MIX = np.uint64(0x9E3779B97F4A7C15)
MASKS = np.array([(1 << 8 * n) - 1 for n in range(HISTORY + 1)], np.uint64)
SALTS = [np.uint64((n + 1) * 0xD6E8FEB86659FD93 % 2**64) for n in range(CONTEXTS)]
BLANK = 32
WORD_END = b" "


def node(half: np.ndarray, bit: int) -> np.ndarray:
    """The step within a table row that predicts ``bit`` (0 to 3) after the earlier bits of ``half`` a byte."""
    return (half | 16) >> (4 - bit)


def portions(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``PORTION_BYTES`` of ``column``, which bounds what a task unpacks at once."""
    share = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False)) // PORTION_BYTES
    begins = np.flatnonzero(np.diff(share, prepend=-1))
    for begin, rows in zip(begins, np.diff(begins, append=len(share)), strict=True):
        yield batch.slice(begin, rows)


class Spelled:
    """Several texts side by side, the longest first, each followed by a blank."""

    def __init__(self, texts: list[bytes], kinds: np.ndarray | None = None):
        # Zeros stand for the bytes before a text.
        self.bytes = np.frombuffer(bytes(HISTORY) + WORD_END.join([*texts, b""]), np.uint8)
        lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        pieces = -(-lengths // PIECE_BYTES)
        text = np.repeat(np.arange(len(texts)), pieces)
        offsets = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE_BYTES
        sizes = np.minimum(lengths[text] - offsets, PIECE_BYTES)
        order = np.argsort(-sizes, kind="stable")
        self.text, self.sizes, offsets = text[order], sizes[order], offsets[order]
        self.starts = HISTORY + (np.cumsum(lengths) - lengths)[self.text] + offsets
        self.kinds = np.zeros(len(order), np.uint64) if kinds is None else kinds[self.text].astype(np.uint64)
        self.history, self.letters = np.zeros(len(order), np.uint64), np.zeros(len(order), np.int64)
        for back in range(HISTORY, 0, -1):
            self.go_on(np.where(offsets > 0, self.bytes[self.starts - back], 0).astype(np.uint8))

    def places(self) -> Iterator[tuple[int, int]]:
        """Each place, with the number of texts that reach it; they are the first ones."""
        longest = self.sizes[0] if len(self.sizes) else 0
        yield from enumerate(np.searchsorted(-self.sizes, -np.arange(longest), "left").tolist())

    def go_on(self, data: np.ndarray) -> None:
        """Take the bytes ``data`` of the first texts into the contexts of the next place."""
        history, letters = self.history[:len(data)], self.letters[:len(data)]
        history <<= np.uint64(8)
        history |= data
        letters += letters < HISTORY
        letters *= data != BLANK

    def rows(self, place: int, lanes: int) -> tuple[np.ndarray, np.ndarray]:
        """Bytes at ``place`` of the first texts, and where the table rows for each half of them begin, by context."""
        data = self.bytes[self.starts[:lanes] + place]
        history, codes = self.history[:lanes], np.empty((2, CONTEXTS, lanes), np.uint64)
        for context, order in enumerate(ORDERS):
            np.bitwise_and(history, MASKS[order], out=codes[0, context])
        np.bitwise_and(history, MASKS[self.letters[:lanes]], out=codes[0, -1])
        codes[0, -1] ^= self.kinds[:lanes] << np.uint64(60)
        for context, salt in enumerate(SALTS):
            codes[0, context] += salt
        codes[0] *= MIX
        np.right_shift(codes[0], np.uint64(32), out=codes[1])
        codes[0] ^= codes[1]
        np.add(codes[0], (data >> 4) + np.uint64(1), out=codes[1])
        codes *= MIX
        codes >>= np.uint64(64 - TABLE_BITS)
        codes &= np.uint64(2**64 - 16)
        return data, codes.view(np.int64)

    def bits(self, place: int, lanes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each bit at ``place`` of the first texts: its number, its values and its table slots by context."""
        data, rows = self.rows(place, lanes)
        for bit in range(8):
            half = (data >> 4 if bit < 4 else data & 15).astype(np.int64)
            yield bit, data >> (7 - bit) & 1, rows[bit // 4] + node(half, bit % 4)


def count_halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each half of a byte follows each context in a task's texts, and pairs of bytes by kind, in pieces."""
    counts, pairs = np.zeros(1 << TABLE_BITS, np.uint32), np.zeros(KINDS << 16, np.uint32)
    for portion in chain.from_iterable(portions(batch, "word") for batch in batches):
        kinds = portion["kind"].to_numpy(zero_copy_only=False) if "kind" in portion.schema.names else None
        spelled = Spelled(portion["word"].to_pylist(), kinds)
        for place, lanes in spelled.places():
            data, rows = spelled.rows(place, lanes)
            rows[0] += data >> 4
            rows[1] += data & 15
            np.add.at(counts, rows.ravel(), np.uint32(1))
            pair = (spelled.kinds[:lanes] << np.uint64(16) | (spelled.history[:lanes] & MASKS[1]) << np.uint64(8) | data)
            np.add.at(pairs, pair.view(np.int64), np.uint32(1))
            spelled.go_on(data)
    pieces = [a.tobytes() + b.tobytes() for a, b in zip(np.split(counts, CHUNKS), np.split(pairs, CHUNKS), strict=True)]
    yield pa.RecordBatch.from_arrays([pa.array(range(CHUNKS), pa.int32()), pa.array(pieces, pa.binary())], ["piece", "counts"])


def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the pieces that a task receives."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, counts in zip(batch["piece"].to_pylist(), batch["counts"].to_pylist(), strict=True):
            sums[piece] = sums.get(piece, 0) + np.frombuffer(counts, np.uint32)
    yield pa.RecordBatch.from_arrays(
        [pa.array(sums, pa.int32()), pa.array([s.astype(np.uint32).tobytes() for s in sums.values()], pa.binary())],
        ["piece", "counts"])


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Log odds of a one at each step of every table row, from how often the row was left by each of its 16 ends."""
    ends = counts.reshape(-1, 16).astype(np.float32)
    odds = np.zeros_like(ends)
    for bit in (3, 2, 1, 0):
        zeros, ones = ends[:, 0::2], ends[:, 1::2]
        odds[:, 1 << bit:2 << bit] = np.log(ones + PRIOR) - np.log(zeros + PRIOR)
        ends = zeros + ones
    return odds.ravel()


def first_weights() -> np.ndarray:
    """Weights before the first bit of a text: one set for each bit of a byte."""
    return np.full((1, 8, CONTEXTS), FIRST_WEIGHT)


class Speller:
    """Log10 probability of texts from the counts learned."""

    def __init__(self, odds: np.ndarray, weights: np.ndarray, pairs: np.ndarray | None = None):
        self.odds, self.weights = odds.astype(np.float32), weights.astype(np.float32)
        # How likely each kind has a byte after another, by pair of bytes.
        self.pairs = np.zeros((1 << 16, KINDS), np.float32) if pairs is None else pairs
        self.ways: np.ndarray | None = None

    def steps(self) -> np.ndarray:
        """For each row and half of a byte, the four log odds met on the way, one byte each."""
        if self.ways is None:
            scaled = self.odds * SCALE
            scaled = np.clip(np.rint(scaled, out=scaled), -127, 127, out=scaled).astype(np.int8).reshape(-1, 16)
            self.ways = np.stack([scaled[:, node(np.arange(16), bit)] for bit in range(4)], axis=2).view(np.int32).ravel()
        return self.ways

    def log10(self, texts: list[bytes]) -> np.ndarray:
        spelled, steps = Spelled(texts), self.steps()
        weights = np.repeat((self.weights / SCALE).reshape(2, 4, CONTEXTS, 1), len(spelled.sizes), axis=3)
        cost, evidence = np.zeros(len(spelled.sizes)), np.zeros((len(spelled.sizes), KINDS), np.float32)
        rate = np.float32(RATE / SCALE**2)
        for place, lanes in spelled.places():
            if place % KIND_PLACES == 0:
                spelled.kinds[:lanes] = evidence[:lanes].argmax(axis=1)
            data, rows = spelled.rows(place, lanes)
            rows[0] += data >> 4
            rows[1] += data & 15
            # Each bit of a byte has weights of its own, so all eight are predicted at once: by half, bit, context and text.
            met = steps.take(rows, mode="clip").view(np.int8).reshape(2, CONTEXTS, lanes, 4)
            odds, weight = met.transpose(0, 3, 1, 2).astype(np.float32, order="C"), weights[..., :lanes]
            mixed = np.einsum("hbcl,hbcl->hbl", odds, weight)
            np.minimum(np.maximum(mixed, -SUREST, out=mixed), SUREST, out=mixed)
            error = np.unpackbits(data[None], axis=0).reshape(2, 4, lanes) - 1 / (1 + np.exp(-mixed))
            odds *= (error * rate)[:, :, None]
            weight += odds
            cost[:lanes] += np.log((1 - np.abs(error)).prod(axis=1)).sum(axis=0)
            pair = (spelled.history[:lanes] & MASKS[1]) << np.uint64(8) | data
            evidence[:lanes] += self.pairs.take(pair.view(np.int64), axis=0, mode="clip")
            spelled.go_on(data)
        return np.bincount(spelled.text, cost, len(texts)) / np.log(10)


def learn_spelling(texts: DataFrame, prepare: Callable[[Batches], Batches] = iter) -> Speller:
    """Learn from the strings in column ``word`` (binary), of the kinds in column ``kind`` where there is one.

    ``prepare`` makes these columns from those of ``texts``, in the Python worker
    that counts them; a step of its own would keep a second worker for each task.

    Tasks add up tables of fixed size.  What reaches the driver is one table,
    whatever the number of texts.
    """
    pieces = texts.mapInArrow(lambda batches: count_halves(prepare(batches)), "piece int, counts binary").repartition("piece").mapInArrow(
        add_counts, "piece int, counts binary").toArrow()
    size = (1 << TABLE_BITS) // CHUNKS
    counts, pairs = np.zeros((CHUNKS, size), np.uint32), np.zeros((CHUNKS, (KINDS << 16) // CHUNKS), np.uint32)
    for piece, found in zip(pieces["piece"].to_pylist(), pieces["counts"].to_pylist(), strict=True):
        both = np.frombuffer(found, np.uint32)
        counts[piece], pairs[piece] = both[:size], both[size:]
    by_kind = pairs.reshape(KINDS, 256, 256) + np.float32(PRIOR)
    chances = np.log(by_kind / by_kind.sum(axis=2, keepdims=True)).reshape(KINDS, -1)
    return Speller(log_odds(counts), first_weights(), np.ascontiguousarray(chances.T))
