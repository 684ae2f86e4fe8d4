"""Packing of tokenised documents into sequences of fixed length, by hierarchical best fit.

Documents are dealt into groups at random. Each group packs its pieces by
best fit, longest first: a piece goes where it leaves the least room. Most
sequences are then nearly full and final. The emptiest ones of each group move
up a tree, where the sequences of several groups are packed again as if they
were pieces, until one group is left. After a round at most one sequence of a
group is half empty, so a few from each group are all that can still be joined;
the others stay as they are, and no task ever holds more than its share.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import rows, stored

GROUP_PIECES = 100_000
# Sequences that a group passes up, and groups that are packed together there.
CARRIED = 200
FAN_IN = 16
# Words whose token ids a Python worker remembers at a time, about 50 MB.
KNOWN_WORDS = 250_000
# The same for words that begin a text.
FIRST_WORDS = 50_000

# How byte-level tokenizers write a space at the start of a token.
_SPACE = "Ġ"


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every item, and the filling of every bin; longer items are placed first."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room for exactly r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(filled)
            filled.append(0)
        bins[i], offsets[i] = chosen, filled[chosen]
        filled[chosen] += length
        if room > length:
            with_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins, offsets, np.array(filled, np.int64)


class Encoder:
    """Token ids of texts, as the bytes of little-endian 32-bit integers.

    Byte-level BPE never joins a word with the space-led word after it, so
    each such word is encoded once and remembered. Texts are encoded whole if
    the tokenizer works otherwise, or if white space follows a space.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(definition)
        splitter = parts.get("pre_tokenizer") or {}
        self.by_word = (
            splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space") and not parts.get("normalizer")
        )
        vocabulary = self.tokenizer.get_vocab()
        self.space_led = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self.space_led[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True
        self.known: dict[str, bytes] = {}
        self.alone = lru_cache(FIRST_WORDS)(lambda word: self._ids(word).tobytes())

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        new = set(words).difference(self.known)
        if not self.by_word or any(not w or w[0].isspace() for w in new):
            return self._ids(text).tobytes()
        if new:
            if len(self.known) > KNOWN_WORDS:
                self.known, new = {}, set(words)
            ids = self._ids(" " + " ".join(new))
            # Words hold no space, so each one begins at a token that does.
            starts = (4 * np.flatnonzero(self.space_led[ids])).tolist()
            ids = ids.tobytes()
            self.known.update(zip(new, map(ids.__getitem__, map(slice, starts, [*starts[1:], len(ids)]))))
        return self.alone(first) + b"".join(map(self.known.__getitem__, words))


_ENCODERS: dict[str, Encoder] = {}


def _encoder(definition: str) -> Encoder:
    """The worker's encoder, kept from task to task for the words that it knows."""
    if definition not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition] = Encoder(definition)
    return _ENCODERS[definition]


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """Tokenised documents in pieces of at most ``capacity`` ids, each document closed by ``end_id``.

    Rows ``(id, piece, start, length, ids_crc32)``, and ``ids`` on request. A
    longer document is cut into full pieces after a first one that takes the
    remainder. Null and empty texts are just the end id. Special tokens
    written out in a text are ordinary text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            out = []
            for key, text in rows(batch):
                ids = np.frombuffer(encoder.encode(text or "") + end, dtype="<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                if len(ids) <= capacity:
                    cuts = [0, len(ids)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[start:stop]
                    out.append((key, piece, start, len(part), zlib.crc32(part.tobytes()), *([part.view(np.int32)] if with_ids else [])))
            columns = list(zip(*out)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.list_(pa.int32())] * with_ids
    schema = "id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, schema)


def _numbered(group: int, bins: np.ndarray) -> np.ndarray:
    return (np.int64(group) << 32) + bins


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (which have a ``length`` of 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    All other columns are kept, whatever their names; ``sequence_id`` and
    ``offset`` replace columns of these names. Offsets in a sequence follow
    each other without gaps. Pieces in one sequence may come from any
    documents. Rows that repeat are packed as often as they occur, and no rows
    give no sequences.
    """
    pieces = pieces.drop("sequence_id", "offset")
    n_groups = math.ceil(pieces.count() / GROUP_PIECES) or 1
    # Numbered columns can't clash with those that packing adds.
    own = {f"c{i}": name for i, name in enumerate(pieces.columns)}
    length = next(c for c, name in own.items() if name == "length")
    restored = [F.col(c).alias(name) for c, name in own.items()]
    dealt = pieces.toDF(*own).withColumn("group", F.pmod(F.xxhash64(*own), F.lit(n_groups)).cast("int"))

    def pack_group(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in table.column_names if not pa.types.is_nested(table[c].type)])
        bins, offsets, filled = best_fit(table[length].to_numpy(), capacity)
        table = table.append_column("bin", pa.array(_numbered(key[0].as_py(), bins)))
        return table.append_column("offset", pa.array(offsets)).append_column("filled", pa.array(filled[bins]))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema) + ", bin long, offset long, filled long"
    placed = stored(dealt.groupBy("group").applyInArrow(pack_group, schema), "packing")
    moved = _merge(placed.where(F.col("filled") < capacity).select("group", "bin", "filled").distinct(), n_groups, capacity)
    if moved is None:
        return placed.select(*restored, F.col("bin").alias("sequence_id"), "offset")
    return placed.join(moved, "bin", "left").select(
        *restored, F.coalesce("into", "bin").alias("sequence_id"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")
    )


def _merge(underfull: DataFrame, n_groups: int, capacity: int) -> DataFrame | None:
    """Sequences that join another: rows ``(bin, into, shift)``; none if there is one group only."""
    kind = "group int, filled long, bins array<long>, shifts array<long>, carried boolean"

    def emptiest(filled: np.ndarray) -> np.ndarray:
        rank = np.argsort(np.argsort(filled, kind="stable"))
        return (rank < CARRIED) & (filled < capacity)

    def first(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("bin")
        table = table.filter(pa.array(emptiest(table["filled"].to_numpy())))
        return pa.table({
            "group": table["group"], "filled": table["filled"], "bins": pa.array([[b] for b in table["bin"].to_pylist()], pa.list_(pa.int64())),
            "shifts": pa.array([[0]] * len(table), pa.list_(pa.int64())), "carried": pa.array([True] * len(table)),
        })

    def again(key: tuple, table: pa.Table) -> pa.Table:
        items = sorted(table.select(["filled", "bins", "shifts"]).to_pylist(), key=lambda x: (-x["filled"], x["bins"]))
        bins, offsets, filled = best_fit(np.array([x["filled"] for x in items]), capacity)
        members = [([], []) for _ in filled]
        for item, at, offset in zip(items, bins, offsets.tolist()):
            members[at][0].extend(item["bins"])
            members[at][1].extend(s + offset for s in item["shifts"])
        return pa.table({
            "group": pa.array([key[0].as_py()] * len(filled), pa.int32()), "filled": pa.array(filled),
            "bins": pa.array([m[0] for m in members], pa.list_(pa.int64())), "shifts": pa.array([m[1] for m in members], pa.list_(pa.int64())),
            "carried": pa.array(emptiest(filled)),
        })

    if n_groups == 1:
        return None
    carried = underfull.groupBy("group").applyInArrow(first, kind)
    final = []
    while n_groups > 1:
        n_groups = math.ceil(n_groups / FAN_IN)
        up = carried.withColumn("group", F.floor(F.col("group") / FAN_IN).cast("int")).groupBy("group").applyInArrow(again, kind)
        up = stored(up, "packing")
        final.append(up if n_groups == 1 else up.where("not carried"))
        carried = up.where("carried")
    whole = final[0]
    for part in final[1:]:
        whole = whole.union(part)
    joined = whole.where(F.size("bins") > 1).withColumn("into", F.col("bins")[0])
    return joined.select("into", F.explode(F.arrays_zip("bins", "shifts")).alias("x")).select(F.col("x.bins").alias("bin"), "into", F.col("x.shifts").alias("shift"))


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
