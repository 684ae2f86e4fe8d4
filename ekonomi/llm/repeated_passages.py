"""Removal of passages that occurred before, found through anchors at difference-cover positions.

Positions whose remainder modulo 13 is in {0, 1, 3, 9} are cover positions.
Every shift between two places in the corpus is the difference of two of these
remainders, so two equal passages have a cover position at the same distance
from their starts within any 13 words. It is enough to hash short anchors at
cover positions, under a third of all words, to find every place where a long
passage may repeat. From recurring anchors the search extends to all whole
passages that contain one, and these are compared by 128-bit hashes.

Documents are dealt into groups by a hash of their id. Each group sends one
row per hash bucket, with every hash once however often the group holds it, so
a passage that fills a third of the corpus is reduced before the shuffle.
"""

from __future__ import annotations

import math
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import WORD_BASE, ngrams, word_hashes

PERIOD = 13
COVER = np.isin(np.arange(PERIOD), [0, 1, 3, 9])
CHECK_BASE = 0xA0761D6478BD642F
# Text bytes that one group of documents, or one bucket of hashes, stands for.
GROUP_BYTES = 12_000_000


def _long_lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    return pa.array([v.view(np.int64) if v.dtype == np.uint64 else v for v in values], pa.list_(kind))


class _Group:
    """The words of a group's documents in order of id, one after the other."""

    def __init__(self, table: pa.Table, window: int):
        table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        self.ids = table["id"]
        self.texts = table["text"]
        words = [word_hashes(t.as_py()) for t in self.texts]
        self.sizes = np.array([len(w) for w in words], dtype=np.int64)
        self.ends = np.cumsum(self.sizes)
        self.words = np.concatenate([*words, np.empty(0, np.uint64)])
        self.window = window

    def starts(self, length: int) -> np.ndarray:
        """Positions from which ``length`` words lie within one document."""
        left = np.repeat(self.ends, self.sizes) - np.arange(len(self.words))
        return np.flatnonzero(left >= length)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        length = self.window - PERIOD + 1
        at = self.starts(length)
        at = at[COVER[at % PERIOD]]
        return at, ngrams(self.words, length)[at]


def _by_bucket(hashes: np.ndarray, n_buckets: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Buckets that occur and the indexes of their hashes, in ascending order."""
    bucket = (hashes % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    present, first = np.unique(bucket[order], return_index=True)
    return present, np.split(order, first[1:]) if len(present) else []


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy()


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20
) -> DataFrame:
    """Rows ``(id, n_words, n_removed, text)``: every text without the passages that occurred before.

    A word goes if it lies in a run of ``window`` words (at least 14) that also
    starts earlier: in a document with a smaller id, or earlier in the same
    one. Texts are judged as they came in. ``text`` holds the words that stay,
    joined by single spaces. Null, empty and wordless texts give empty text
    and zero words. Rows without an id count as the earliest; rows that repeat
    an id are taken in order of their text, as if they were one document that
    no passage runs across.
    """
    if window <= PERIOD:
        raise ValueError(f"window must be over {PERIOD} words")
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_groups = math.ceil((size + 1) / GROUP_BYTES)
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    grouped = docs.select(key.alias("id"), text.alias("text")).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.lit(n_groups)).cast("int")
    )

    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        hashes = np.unique(_Group(table, window).anchors()[1])
        buckets, members = _by_bucket(hashes, n_groups)
        return pa.table({
            "bucket": pa.array(buckets, pa.int32()), "part": pa.array([key[0].as_py()] * len(buckets), pa.int32()),
            "hashes": _long_lists([hashes[m] for m in members], pa.int64()),
        })

    def recurring(table: pa.Table) -> pa.Table:
        hashes, lengths = _flat(table["hashes"]), table["hashes"].combine_chunks().value_lengths().to_numpy()
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        again = np.split(counts[inverse] > 1, np.cumsum(lengths)[:-1])
        parts = np.split(hashes, np.cumsum(lengths)[:-1])
        return pa.table({"part": table["part"], "hashes": _long_lists([p[a] for p, a in zip(parts, again)], pa.int64())})

    def passages(key: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        group = _Group(table, window)
        at, hashes = group.anchors()
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        again = (counts[inverse] > 1) | np.isin(hashes, _flat(known["hashes"]).view(np.uint64))
        seen = np.zeros(len(group.words) + PERIOD + 1, dtype=np.int32)
        seen[at[again] + 1] = 1
        seen = np.cumsum(seen)
        starts = group.starts(window)
        starts = starts[seen[starts + PERIOD] > seen[starts]]
        both = np.empty(len(starts), dtype=[("hash", np.uint64), ("check", np.uint64)])
        both["hash"] = ngrams(group.words, window, WORD_BASE)[starts]
        both["check"] = ngrams(group.words, window, CHECK_BASE)[starts]
        order = np.lexsort((starts, both["check"], both["hash"]))
        new = np.ones(len(starts), dtype=bool)
        new[order[1:]] = both[order[1:]] != both[order[:-1]]
        ids = group.ids.to_numpy()[np.searchsorted(group.ends, starts, side="right")] if len(starts) else starts
        first, both, ids = starts[new], both[new], ids[new]
        buckets, members = _by_bucket(both["hash"], n_groups)
        # The last row holds the starts that repeat within the group, which need no comparison.
        own = key[0].as_py()
        return pa.table({
            "bucket": pa.array([*buckets, own], pa.int32()), "part": pa.array([own] * (len(buckets) + 1), pa.int32()),
            "hashes": _long_lists([*[both["hash"][m] for m in members], np.empty(0, np.int64)], pa.int64()),
            "checks": _long_lists([*[both["check"][m] for m in members], np.empty(0, np.int64)], pa.int64()),
            "ids": _long_lists([*[ids[m] for m in members], np.empty(0, np.int64)], pa.int64()),
            "starts": _long_lists([*[first[m] for m in members], starts[~new]], pa.int32()),
        })

    def repeated(table: pa.Table) -> pa.Table:
        known = pa.compute.equal(pa.compute.list_value_length(table["hashes"]), 0)
        settled, table = table.filter(known), table.filter(pa.compute.invert(known))
        if not len(table):
            return settled.select(["part", "starts"])
        hashes, checks, ids = _flat(table["hashes"]), _flat(table["checks"]), _flat(table["ids"])
        order = np.lexsort((ids, checks, hashes))
        later = np.zeros(len(order), dtype=bool)
        later[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (checks[order[1:]] == checks[order[:-1]])
        cuts = np.cumsum(table["hashes"].combine_chunks().value_lengths().to_numpy())[:-1]
        starts = [s[x] for s, x in zip(np.split(_flat(table["starts"]), cuts), np.split(later, cuts))]
        found = pa.table({"part": table["part"], "starts": _long_lists(starts, pa.int32())})
        return pa.concat_tables([found, settled.select(["part", "starts"])])

    def cleaned(table: pa.Table, found: pa.Table) -> pa.Table:
        group = _Group(table, window)
        change = np.zeros(len(group.words) + 1, dtype=np.int32)
        starts = _flat(found["starts"])
        np.add.at(change, starts, 1)
        np.add.at(change, starts + window, -1)
        keep = np.cumsum(change)[:-1] == 0
        kept = np.split(keep, group.ends[:-1]) if len(group.ends) else []
        texts = [b" ".join(compress(t.as_py().split(), k)) for t, k in zip(group.texts, kept)]
        return pa.table({
            "id": group.ids, "n_words": pa.array(group.sizes),
            "n_removed": pa.array([int(len(k) - k.sum()) for k in kept], pa.int64()), "text": pa.array(texts, pa.binary()),
        })

    by_part = grouped.groupBy("part")
    sent = by_part.applyInArrow(anchors, "bucket int, part int, hashes array<long>")
    known = sent.groupBy("bucket").applyInArrow(recurring, "part int, hashes array<long>")
    sent = by_part.cogroup(known.groupBy("part")).applyInArrow(
        passages, "bucket int, part int, hashes array<long>, checks array<long>, ids array<long>, starts array<int>"
    )
    found = sent.groupBy("bucket").applyInArrow(repeated, "part int, starts array<int>")
    out = by_part.cogroup(found.groupBy("part")).applyInArrow(cleaned, "id long, n_words long, n_removed long, text binary")
    return out.select(
        F.when(F.col("id") != -(2**63), F.col("id")).alias("id"), "n_words", "n_removed", F.col("text").cast("string").alias("text")
    )
