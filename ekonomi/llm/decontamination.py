"""Benchmark passages in documents: item-sized windows, SimHash fingerprints and exact similarity.

Windows of each item's size slide over a document word by word. Two windows of
equal size can only be similar enough if most of their shingles are shared, so
windows with too few shingles that occur in any item are passed over; nothing
is lost by that. Any other window's 64-bit SimHash is
compared with the items' through an index over sixteen blocks of four bits:
fingerprints that differ in at most fifteen bits agree in one block at least,
so the index finds all of them. Pairs within that distance are decided by
the exact similarity of their shingles, each weighted by how often it occurs.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import rows
from .words import mix, ngrams, word_hashes

SHINGLE = 5
BLOCKS, BLOCK_BITS = 16, 4
RADIUS = BLOCKS - 1
# Items that are searched for in one pass over the documents.
ITEMS = 20_000
_FILTER = (1 << 22) - 1


def simhashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` words from each start: bit by bit, the value that most word hashes have."""
    low, high = int(starts.min()), int(starts.max()) + size
    bits = np.unpackbits(mix(words[low:high]).view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((high - low + 1, 64), dtype=np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    ones = sums[starts - low + size] - sums[starts - low]
    return np.packbits(2 * ones > size, axis=1).view(np.uint64).ravel()


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(at[: len(a)], minlength=len(values)), np.bincount(at[len(a) :], minlength=len(values))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class Items:
    """Benchmark items by size, with an index of their fingerprints."""

    def __init__(self, items: list[tuple[object, bytes | None]]):
        self.names, self.shingles = [], []
        self.index: dict[int, dict[tuple[int, int], list[int]]] = {}
        fingerprints = []
        for name, text in items:
            words = word_hashes(text, lower=True)
            if not len(words):
                continue
            number, size = len(self.names), len(words)
            self.names.append(name)
            self.shingles.append(ngrams(words, min(SHINGLE, size)))
            fingerprints.append(simhashes(words, np.zeros(1, np.int64), size)[0])
            blocks = self.index.setdefault(size, defaultdict(list))
            for block in range(BLOCKS):
                blocks[block, self._block(fingerprints[-1], block)].append(number)
        self.fingerprints = np.array(fingerprints, dtype=np.uint64)
        # Shingles by length in words: items shorter than a shingle are one shingle.
        by_length = defaultdict(list)
        for size in self.index:
            by_length[min(SHINGLE, size)].append(size)
        self.lengths = {}
        for length, sizes in by_length.items():
            own = [self.shingles[i] for size in sizes for i in {i for v in self.index[size].values() for i in v}]
            known = np.unique(np.concatenate(own))
            likely = np.zeros(_FILTER + 1, dtype=bool)
            likely[(known & np.uint64(_FILTER)).astype(np.int64)] = True
            self.lengths[length] = (sorted(sizes), known, likely)

    @staticmethod
    def _block(fingerprint: np.uint64, block: int) -> int:
        return int(fingerprint) >> block * BLOCK_BITS & (1 << BLOCK_BITS) - 1

    def find(self, text: bytes | None, least: float) -> list[tuple[object, int, int, float]]:
        """The best window for each item found: item, first word, number of words, similarity."""
        words = word_hashes(text, lower=True)
        best: dict[int, tuple[float, int, int]] = {}
        for length, (sizes, known, likely) in self.lengths.items():
            shingles = ngrams(words, length)
            places = np.flatnonzero(likely[(shingles & np.uint64(_FILTER)).astype(np.int64)])
            places = places[known[np.minimum(np.searchsorted(known, shingles[places]), len(known) - 1)] == shingles[places]]
            if not len(places):
                continue
            shared = np.zeros(len(shingles) + 1, dtype=np.int32)
            shared[places + 1] = 1
            shared = np.cumsum(shared)
            for size in sizes:
                n = size - length + 1
                if len(shingles) < n:
                    continue
                starts = np.flatnonzero(shared[n:] - shared[:-n] >= 2 * n * least / (1 + least) - 1e-9)
                if len(starts):
                    self._compare(words, shingles, starts, size, length, least, best)
        return [(self.names[i], -at, size, value) for i, (value, at, size) in sorted(best.items())]

    def _compare(self, words, shingles, starts, size, length, least, best) -> None:
        blocks = self.index[size]
        # Long gaps between starts would only make the running sums longer.
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > 4 * size) + 1):
            prints = simhashes(words, run, size)
            for start, fingerprint in zip(run.tolist(), prints):
                near = {i for b in range(BLOCKS) for i in blocks.get((b, self._block(fingerprint, b)), ())}
                for i in near:
                    if int(fingerprint ^ self.fingerprints[i]).bit_count() <= RADIUS:
                        value = similarity(shingles[start : start + size - length + 1], self.shingles[i])
                        if value >= least:
                            best[i] = max(best.get(i, (0.0, 0, 0)), (value, -start, size))


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", least: float = 0.8,
) -> DataFrame:
    """Rows ``(id, item_id, start, n_words, similarity)`` for every item that a document contains.

    A document contains an item if a window of the item's size is at least
    ``least`` similar to it in five-word shingles, ignoring the case of A to
    Z. Of several windows the best is reported, then the first. Items and
    documents without words match nothing. Repeated rows are searched, and
    reported, as often as they occur. Large benchmarks are searched for in
    several passes.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kinds = [source.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()]
    schema = f"id {kinds[0]}, item_id {kinds[1]}, start long, n_words long, similarity double"
    item_type = items.limit(0).toArrow().schema.field("item").type
    passes = math.ceil(items.count() / ITEMS) or 1
    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).toArrow().to_pylist()
        shared = docs.sparkSession.sparkContext.broadcast([(r["item"], r["text"]) for r in part])

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = Items(shared.value)
            for batch in batches:
                out = [(key, *hit) for key, text in rows(batch) for hit in known.find(text, least)]
                columns = list(zip(*out)) or [()] * 5
                types = (batch.schema.field("id").type, item_type, pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["id", "item_id", "start", "n_words", "similarity"]
                )

        hits = source.mapInArrow(search, schema)
        found = hits if found is None else found.union(hits)
    return found
