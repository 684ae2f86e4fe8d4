"""Finds stretches of text that repeat themselves with a fixed period, and collapses them.

At every power of two the words are cut into blocks. A convolution gives, for
each block, the sum of squared differences to the words at every distance
after it; where the sum is zero the block occurs again. It is computed on
integers modulo a prime by number-theoretic transforms, so no rounding can
hide an occurrence. A run of period ``q`` and at least three repetitions holds
a whole block of the scale next to ``q`` together with its copy ``q`` words on,
which makes that distance a seed. Comparing words to the left and right of a
seed then gives the whole run and confirms it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import rows, slices

# 119 * 2**23 + 1, whose powers of 3 give roots of unity for every length up to 2**23.
PRIME = 998_244_353
LONGEST_TRANSFORM = 1 << 23
# Blocks of the smallest scale; any run of 24 words with a period up to 8 holds one and its copy.
SMALLEST_BLOCK = 8
LEAST_WORDS = 3 * SMALLEST_BLOCK
LEAST_REPEATS = 3
# Numbers transformed at a time, and bytes of text handled at a time.
TRANSFORMED = 1 << 18
TEXT_BYTES = 2_000_000

_TWIDDLES: dict[tuple[int, bool], np.ndarray] = {}


def _twiddles(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    if (half, inverse) not in _TWIDDLES:
        root = pow(3, (PRIME - 1) // (2 * half), PRIME)
        powers, step = np.ones(1, np.int64), pow(root, -1, PRIME) if inverse else root
        while len(powers) < half:
            powers = np.concatenate([powers, powers * pow(step, len(powers), PRIME) % PRIME])
        _TWIDDLES[half, inverse] = powers
    return _TWIDDLES[half, inverse]


def transform(rows_: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row; values come out in bit-reversed order."""
    count, n = rows_.shape
    half = n // 2
    while half:
        pairs = rows_.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows_ = np.stack([(low + high) % PRIME, (low - high) * _twiddles(half, False) % PRIME], axis=2)
        half //= 2
    return rows_.reshape(count, n)


def inverse_transform(rows_: np.ndarray) -> np.ndarray:
    """Undoes ``transform``, from bit-reversed order."""
    count, n = rows_.shape
    half = 1
    while half < n:
        pairs = rows_.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _twiddles(half, True) % PRIME
        rows_ = np.stack([(low + high) % PRIME, (low - high) % PRIME], axis=2)
        half *= 2
    return rows_.reshape(count, n) * pow(n, -1, PRIME) % PRIME


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences, modulo the prime, between each block and its window at every distance.

    A window is three blocks long; distances run from 0, its start, to twice the block.
    """
    size = blocks.shape[1]
    length = 4 * size
    if length > LONGEST_TRANSFORM:
        # Halves of a block are compared on their own: a sum is zero where both are.
        half = size // 2
        parts = [squared_differences(blocks[:, i : i + half], windows[:, i + j : i + j + 3 * half]) for i in (0, half) for j in (0, size)]
        near, far = (parts[i] | parts[i + 2] for i in (0, 1))
        return np.concatenate([near[:, :size], far], axis=1)
    padded = np.zeros((len(blocks), length), np.int64)
    padded[:, :size] = blocks[:, ::-1]
    around = np.zeros((len(blocks), length), np.int64)
    around[:, : windows.shape[1]] = windows
    products = inverse_transform(transform(padded) * transform(around) % PRIME)[:, size - 1 : 3 * size]
    squares = np.zeros((len(blocks), windows.shape[1] + 1), np.int64)
    np.cumsum(windows * windows % PRIME, axis=1, out=squares[:, 1:])
    there = squares[:, size:] - squares[:, : windows.shape[1] + 1 - size]
    own = (blocks * blocks % PRIME).sum(axis=1, keepdims=True)
    return (own + there - 2 * products[:, : there.shape[1]]) % PRIME


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many values agree from the start on."""
    done, step = 0, 64
    n = min(len(a), len(b))
    while done < n:
        differ = np.flatnonzero(a[done : min(n, done + step)] != b[done : min(n, done + step)])
        if len(differ):
            return done + int(differ[0])
        done, step = min(n, done + step), 2 * step
    return n


class _Known:
    """Runs found so far, asked whether one of them explains a seed."""

    def __init__(self, runs: dict[tuple[int, int], int]):
        spans = np.array(sorted((start, end, period) for (start, end), period in runs.items()), np.int64).reshape(-1, 3)
        self.starts = spans[:, 0]
        reach = np.maximum.accumulate(spans[:, 1]) if len(spans) else spans[:, 1]
        # Of the runs that start no later, the one that ends last.
        last = np.maximum.accumulate(np.where(spans[:, 1] == reach, np.arange(len(spans)), 0)) if len(spans) else reach
        self.ends, self.periods = reach, spans[last, 2] if len(spans) else reach

    def explain(self, start: np.ndarray, end: np.ndarray, distance: np.ndarray | None = None) -> np.ndarray:
        """Which stretches lie in a known run, whose period divides ``distance`` if that is given."""
        at = np.searchsorted(self.starts, start, side="right") - 1
        if not len(self.starts):
            return np.zeros(len(start), bool)
        inside = (at >= 0) & (self.ends[at] >= end)
        return inside if distance is None else inside & (distance % self.periods[at] == 0)


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS) -> np.ndarray:
    """All runs in a sequence of word numbers: rows ``start, length, period``, by start and period.

    A run is a longest stretch in which words ``period`` apart are equal, the
    period being its smallest; it holds three periods and ``least_words``
    words at least, and that no fewer than 24.
    """
    if least_words < LEAST_WORDS:
        raise ValueError(f"runs of fewer than {LEAST_WORDS} words are not looked for")
    n, size = len(words), SMALLEST_BLOCK
    order = np.argsort(words, kind="stable")
    again = words[order[1:]] == words[order[:-1]]
    gap = np.full(n, n, np.int64)
    gap[order[:-1][again]] = (order[1:] - order[:-1])[again]
    runs: dict[tuple[int, int], int] = {}
    while LEAST_REPEATS * size <= n or size == SMALLEST_BLOCK and n >= LEAST_WORDS:
        nearest = 1 if size == SMALLEST_BLOCK else size
        # A block can only occur again if each of its words does within reach.
        starts = size * np.flatnonzero(gap[: n // size * size].reshape(-1, size).max(axis=1) < 2 * size)
        starts = starts[~_Known(runs).explain(starts, np.minimum(starts + 3 * size, n))]
        seeds = []
        for first in range(0, len(starts), max(1, TRANSFORMED // (4 * size))):
            chosen = starts[first : first + max(1, TRANSFORMED // (4 * size))]
            places = chosen[:, None] + np.arange(3 * size)
            # Past the end stands a number that no word has.
            windows = np.where(places < n, words[np.minimum(places, n - 1)], PRIME - 1)
            row, distance = np.nonzero(squared_differences(windows[:, :size], windows)[:, nearest : 2 * size] == 0)
            seeds.append(np.stack([distance + nearest, chosen[row]], axis=1))
        found = np.concatenate(seeds) if seeds else np.empty((0, 2), np.int64)
        found = found[~_Known(runs).explain(found[:, 1], found[:, 1] + size + found[:, 0], found[:, 0])]
        for distance, end, start in _extended(words, found[np.lexsort((found[:, 1], found[:, 0]))], size):
            if end - start >= max(least_words, LEAST_REPEATS * distance):
                # Multiples of a period span the same words.
                runs[start, end] = min(distance, runs.get((start, end), distance))
        size *= 2
    return np.array(sorted((start, end - start, period) for (start, end), period in runs.items()), np.int64).reshape(-1, 3)


def _extended(words: np.ndarray, seeds: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
    """Distance, end and start of the stretch round every seed; seeds inside the stretch before are passed over."""
    previous = end = -1
    for distance, seed in seeds.tolist():
        if distance == previous and seed + size + distance <= end:
            continue
        right = seed + _agreement(words[seed:], words[seed + distance :])
        left = seed - _agreement(words[:seed][::-1], words[distance : seed + distance][::-1])
        previous, end = distance, right + distance
        if right - seed >= size:
            yield distance, end, left


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Periodic runs of every whole text, and the text with one period of each: ``(id, n_words, runs, text)``.

    Words are what stands between spaces and the control characters tab to
    carriage return. ``runs`` holds ``(start, length, period)``, counted in
    words and ordered by start and period. A word goes if a run contains it
    after that run's first period; the others are joined by single spaces.
    Null and empty texts have no runs and stay empty. Repeated rows are handled
    each; other columns are not read.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                yield collapse_part(part)

    def collapse_part(batch: pa.RecordBatch) -> pa.RecordBatch:
        # bytes.split() separates words at exactly these characters.
        texts = [(text or "").encode().split() for (text,) in rows(batch.select(["text"]))]
        numbers: dict[bytes, int] = {}
        counts = np.array([len(words) for words in texts], np.int64)
        # Between texts stands a number that occurs nowhere else, so no run crosses over.
        offsets = np.concatenate([[0], np.cumsum(counts + 1)])
        sequence = np.empty(offsets[-1], np.int64)
        for words, offset in zip(texts, offsets.tolist()):
            sequence[offset : offset + len(words)] = [numbers.setdefault(word, len(numbers)) for word in words]
        sequence[offsets[1:] - 1] = len(numbers) + np.arange(len(texts))
        runs = find_runs(sequence, least_words)
        dropped = np.zeros(len(sequence) + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        dropped = np.cumsum(dropped) > 0
        first = np.searchsorted(runs[:, 0], offsets)
        kept, found = [], []
        for i, words in enumerate(texts):
            own = runs[first[i] : first[i + 1]]
            found.append([{"start": s - int(offsets[i]), "length": length, "period": period} for s, length, period in own.tolist()])
            if len(own):
                gone = dropped[offsets[i] : offsets[i] + len(words)].tolist()
                words = [word for word, drop in zip(words, gone) if not drop]
            kept.append(b" ".join(words).decode())
        columns = [batch["id"], pa.array(counts), pa.array(found, pa.list_(run)), pa.array(kept, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["id", "n_words", "runs", "text"])

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(collapse, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, text string")


def longest_run(runs: str) -> F.Column:
    """The run in column ``runs`` with the most repetitions, by exact fractions; of equal ones the first."""
    more = "x.length * best.period > best.length * x.period"
    return F.expr(f"aggregate({runs}, get({runs}, 0), (best, x) -> if({more}, x, best))")
