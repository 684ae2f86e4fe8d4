"""Near-copies of documents by word shingles: MinHash bands propose, odd sketches sift, full sets decide.

Each text's set of shingles is sampled by MinHash values. Bands of up to eight
values are join keys, as many as it takes for two sets just similar enough to
share at least one in all but 1 of 25,000 cases. 256 samples are folded into a bitmap
in which every sample flips one bit (an odd sketch). Equal samples cancel out
in the XOR of two bitmaps, so its population count tells how many samples
differ, most precisely where similarity is high. Pairs that it can't rule out
are decided on the full sets.

Groups of copies never turn into all their pairs. Equal sets are reduced to
one leader first. The leaders in a bucket are compared with the bucket's first
one; only buckets that are then still in several pieces have the leaders of
different pieces compared with each other, in blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from .components import connected
from .stored import rows, stored
from .words import mix, powers, shingle_set

# Share of the pairs at the threshold that have no band in common, and values in all bands if shorter bands can keep to it.
MISSED, BANDED = 1 / 25_000, 320
BAND_ROWS = 8
SAMPLES = 256
SKETCH_BITS = 1024
# Samples and bits of the sketches that tell apart the members of large groups of near-copies.
FINE_SAMPLES, FINE_BITS = 2048, 8192
# Leaders of one bucket that are compared in one block.
BLOCK = 1000

_SALTS, _FACTORS = np.random.default_rng(85).integers(0, 2**64, (2, FINE_SAMPLES), dtype=np.uint64) | np.uint64(1)
_SIGNATURES = "id long, n long, content binary, bands array<long>, sketch array<long>"


def minhashes(shingles: np.ndarray, n: int = SAMPLES) -> np.ndarray:
    """The smallest value of each of ``n`` hash functions over a non-empty set."""
    least = np.full(n, 2**64 - 1, dtype=np.uint64)
    step = 1024 * SAMPLES // n
    for i in range(0, len(shingles), step):
        part = (shingles[i : i + step, None] ^ _SALTS[:n]) * _FACTORS[:n]
        np.minimum(least, part.min(axis=0), out=least)
    return least


def odd_sketch(samples: np.ndarray, n_bits: int = SKETCH_BITS) -> np.ndarray:
    """Bitmap in which each (function, sample) flips the bit that it hashes to, as 64-bit integers."""
    bits = mix(samples + np.arange(len(samples), dtype=np.uint64)) % np.uint64(n_bits)
    odd = np.bincount(bits.astype(np.int64), minlength=n_bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def most_differing_bits(percent: int, samples: int = SAMPLES, bits: int = SKETCH_BITS) -> int:
    """Differing bits that sketches of sets at least ``percent`` similar stay below, but for 1 pair in 10,000."""
    apart = 1 - percent / 100
    differing = samples * apart + 4 * math.sqrt(samples * apart * (1 - apart))
    expected = bits / 2 * (1 - (1 - 2 / bits) ** (2 * differing))
    return math.ceil(expected + 8)


def band_layout(percent: int) -> tuple[int, int]:
    """Number of bands and values in each, for sets at least ``percent`` similar: the longest bands that miss few enough pairs."""
    alike = min(max(percent, 1), 99) / 100
    for n_rows in range(BAND_ROWS, 0, -1):
        n_bands = math.ceil(math.log(MISSED) / math.log(1 - alike**n_rows))
        if n_bands * n_rows <= BANDED:
            break
    return n_bands, n_rows


def _signatures(n_words: int, percent: int):
    n_bands, n_rows = band_layout(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, text in rows(batch):
                shingles = shingle_set(text, n_words)
                if not len(shingles):
                    out.append((key, 0, None, [], []))
                    continue
                samples = minhashes(shingles, max(SAMPLES, n_bands * n_rows))
                bands = (samples[: n_bands * n_rows].reshape(n_bands, n_rows) * powers(_FACTORS[0].item(), n_rows)).sum(axis=1)
                bands = mix(bands + np.arange(n_bands, dtype=np.uint64))
                content = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                out.append((key, len(shingles), content, bands.view(np.int64), odd_sketch(samples[:SAMPLES])))
            yield _batch(out, pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                         names=["id", "n", "content", "bands", "sketch"])

    return sign


def _per_text(n_words: int, of_set):
    """Arrow function from texts to an array of integers made of each one's shingle set."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(key, of_set(shingle_set(text, n_words)).view(np.int64)) for key, text in rows(batch)]
            yield _batch(out, pa.int64(), pa.list_(pa.int64()), names=["id", "values"])

    return build


def _batch(out: list[tuple], *types: pa.DataType, names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*out)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _differing(a: str, b: str) -> Column:
    total: Column = F.lit(0)
    for i in range(SKETCH_BITS // 64):
        total = total + F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i]))
    return total


def _fine_sketch(shingles: np.ndarray) -> np.ndarray:
    return odd_sketch(minhashes(shingles, FINE_SAMPLES), FINE_BITS)


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n_words: int = 5, percent: int = 80
) -> DataFrame:
    """Rows ``(id, n_shingles, component_id, kept)``, one for every row of ``docs``.

    Two texts are linked if their sets of ``n_words``-word shingles (case of A
    to Z ignored) have at least ``percent`` hundredths of their union in
    common. ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the row that bears it. A text with fewer words is one
    shingle. Null, empty and wordless texts have no shingles and stand alone,
    as do rows without an id, whose component is null and which are kept.
    Rows that repeat an id are returned as often. ``id_col`` is an integer.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    signed = stored(source.mapInArrow(_signatures(n_words, percent), _SIGNATURES), "near-copies")
    linked = signed.where("n > 0 and id is not null")
    leaders = linked.groupBy("content").agg(F.min("id").alias("leader"))
    first = linked.join(leaders, (F.col("id") == F.col("leader")) & (linked["content"] == leaders["content"]), "semi")
    first = first.dropDuplicates(["id", "content"])
    sketches = first.select("id", "sketch")

    keyed = first.select("id", F.explode("bands").alias("band"))
    buckets = keyed.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last"), F.count("*").alias("n"))
    shared = stored(keyed.join(buckets.where("hub < last").drop("last"), "band"), "near-copies")
    limit = most_differing_bits(percent)

    def derived(ids: DataFrame, of_set) -> DataFrame:
        """An array of integers for the text of each of the ``ids``."""
        chosen = source.join(broadcast_if_small(ids), "id", "semi")
        return stored(chosen.mapInArrow(_per_text(n_words, of_set), "id long, values array<long>"), "near-copies")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose full sets are similar enough."""
        pairs = stored(pairs, "near-copies")
        sets = derived(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), lambda shingles: shingles)
        both = pairs.join(sets.toDF("b", "right"), "b").join(sets.toDF("a", "left"), "a")
        common = both.select("a", "b", F.size(F.array_intersect("left", "right")).alias("common"),
                             (F.size("left") + F.size("right")).alias("sizes"))
        return stored(common.where(F.lit(100) * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b"), "near-copies")

    with_hub = shared.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    with_hub = with_hub.join(sketches.toDF("a", "left"), "a").join(sketches.toDF("b", "right"), "b")
    links = confirmed(with_hub.where(_differing("left", "right") <= limit).select("a", "b"))

    # Buckets that are still in several pieces: leaders of different pieces, but for those compared above.
    pieces = shared.join(connected(links), "id", "left").withColumn("piece", F.coalesce("component", "id"))
    split = pieces.groupBy("band").agg(F.min("piece").alias("low"), F.max("piece").alias("high")).where("low < high and high is not null")
    rest = stored(pieces.where("id <> hub").join(split.select("band"), "band", "semi"), "near-copies")
    fine = derived(rest.select("id").distinct(), _fine_sketch).withColumnRenamed("values", "fine")
    rest = rest.join(fine, "id").join(first.select("id", "bands", "sketch", F.col("n").alias("size")), "id")
    # One side takes a block of each bucket, the other side goes to all of them.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    member = F.struct("id", "piece", "size", "bands", "sketch", "fine")
    left = rest.select("band", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"), member.alias("a"))
    right = rest.select("band", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), member.alias("b"))
    differing = F.zip_with("a.fine", "b.fine", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    same_band = F.zip_with("a.bands", "b.bands", lambda x, y: x == y)
    crossing = left.join(right, ["band", "block"]).where(
        (F.col("a.id") < F.col("b.id")) & (F.col("a.piece") != F.col("b.piece"))
        & (F.lit(100) * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size"))
        & (_differing("a.sketch", "b.sketch") <= limit)
        & (F.get("a.bands", F.array_position(same_band, True).cast("int") - 1) == F.col("band"))
        & (F.aggregate(differing, F.lit(0), lambda x, y: x + y) <= most_differing_bits(percent, FINE_SAMPLES, FINE_BITS))
    ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    links = links.union(confirmed(crossing))

    found = signed.select("id", "n", "content").join(leaders, "content", "left")
    component = connected(links)
    found = found.join(component.withColumnRenamed("id", "leader"), "leader", "left")
    component_id = F.coalesce("component", "leader", "id")
    return found.select(
        "id", F.col("n").alias("n_shingles"), component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(True)).alias("kept"),
    )
