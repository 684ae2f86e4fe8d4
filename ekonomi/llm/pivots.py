"""Similar embeddings by a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), nearest
first, and entered in the inverted list of each. Vectors that share a pivot are
candidates; their cosine, in double precision, decides. Vectors that close
together have nearly the same nearest pivots, provided that the pivots lie well
apart: a dense cluster would otherwise get more pivots the larger it is, and its
members would share ever fewer of them.

Lists are compared in blocks, so a cluster that holds a third of all vectors is
spread over many tasks. Vectors with the same nearest pivot are compared in its
list only, so that such a cluster is not compared anew in every list. A block returns the number of links of each vector and,
instead of all linked pairs, only enough of them to hold its clusters together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected
from .stored import rows, stored

NEAREST = 16
MOST_PIVOTS = 4_096
# Vectors drawn for every pivot wanted, and how far apart pivots lie: the squared distance of linked vectors, times this.
DRAWN, APART = 4, 2.5
BLOCK = 1_500
# Blocks of one part of a list have consecutive numbers from a multiple of this.
PART = 1 << 32


def _unit(values: list | None) -> np.ndarray | None:
    """The vector at length 1; null if it is null, zero or not all finite."""
    if not values or None in values:
        return None
    vector = np.array(values, dtype=np.float64)
    most = np.abs(vector).max()
    if not np.isfinite(most) or most == 0:
        return None
    vector /= most
    return vector / np.linalg.norm(vector)


def choose_pivots(vectors: DataFrame, n: int, least: float, seed: int = 0) -> np.ndarray:
    """Up to ``n`` vectors that lie well apart for links of cosine ``least``, in the order of their seeded hashes."""
    sample = vectors.select("vector").distinct().orderBy(F.xxhash64(F.lit(seed), "vector")).limit(DRAWN * n).toArrow()
    drawn = sample["vector"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    pivots, found = np.empty((min(n, len(drawn)), drawn.shape[1])), 0
    for vector in drawn:
        if found == len(pivots):
            break
        if (pivots[:found] @ vector <= 1 - APART * (1 - least)).all():
            pivots[found] = vector
            found += 1
    return pivots[:found]


def _settle(linked: np.ndarray) -> np.ndarray:
    """For every node of a symmetric link matrix, the first node of its component."""
    root = np.arange(len(linked))
    while True:
        low = np.where(linked, root, len(root)).min(axis=1, initial=len(root))
        new = np.minimum(root, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def similar_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9, n_pivots: int | None = None
) -> DataFrame:
    """Rows ``(id, n_links, component_id, kept)``, one for every row of ``vectors``.

    Two vectors are linked if their cosine is at least ``least`` and they share
    one of their sixteen nearest pivots. ``component_id`` is the smallest id
    reachable over links, ``kept`` marks the row that bears it. Vectors that
    are null, zero, of another length than the rest, or hold nulls or
    non-finite values stand alone; so do rows without an id. Rows that repeat
    an id count as one vector (the smallest). By default there are up to four
    pivots for every square root of the number of vectors, 4,096 at most.
    """

    def clean(batches):
        for batch in batches:
            out = [(key, _unit(values)) for key, values in rows(batch)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in out], pa.int64()), pa.array([v for _, v in out], pa.list_(pa.float64()))], ["id", "vector"]
            )

    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    every = stored(source.mapInArrow(clean, "id long, vector array<double>"), "vectors")
    valid = every.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    sizes = valid.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    alone = every.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if sizes is None:
        return alone
    valid = valid.where(F.size("vector") == sizes["size"])
    pivots = choose_pivots(valid, n_pivots or min(MOST_PIVOTS, max(16, 4 * math.isqrt(sizes["count"]))), least)
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)
    nearest = min(NEAREST, len(pivots))

    def describe(batches):
        for batch in batches:
            matrix = np.array(batch["vector"].to_pylist(), dtype=np.float64)
            order = np.argsort(-(matrix @ shared.value.T), axis=1, kind="stable")[:, :nearest] if len(matrix) else np.empty((0, 0))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["vector"], pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))], ["id", "vector", "pivots"]
            )

    described = stored(valid.mapInArrow(describe, "id long, vector array<double>, pivots array<int>"), "vectors")
    # Every list is cut into blocks by a hash of the id, and every pair of blocks is one group. Many vectors with
    # the same nearest pivot form a part of their own in other lists, whose blocks are not paired with each other.
    listed = described.select("*", F.explode("pivots").alias("pivot"), F.get("pivots", F.lit(0)).alias("home"))
    apart = (F.col("home") != F.col("pivot")) & (F.col("n") > BLOCK)
    parts = listed.groupBy("pivot", "home").agg(F.count("*").alias("n")).withColumn("part", F.when(apart, F.col("home") + 1).otherwise(0))
    parts = parts.groupBy("pivot", "part").agg(F.ceil(F.sum("n") / BLOCK).alias("blocks"))
    parts = parts.groupBy("pivot").agg(F.map_from_entries(F.collect_list(F.struct("part", "blocks"))).alias("parts"))
    listed = listed.join(F.broadcast(stored(parts, "vectors")), "pivot")
    listed = listed.withColumn("part", F.when(F.map_contains_key("parts", F.col("home") + 1), F.col("home") + 1).otherwise(0))
    listed = listed.withColumn("own", F.col("part") * F.lit(PART) + F.pmod(F.xxhash64("id"), F.col("parts")[F.col("part")]))
    others = F.map_filter("parts", lambda part, _: (part == 0) | (part != F.col("part")))
    listed = listed.withColumn("others", F.explode(F.map_entries(others)))
    first = F.col("others.key") * F.lit(PART)
    listed = listed.withColumn("other", F.explode(F.sequence(first, first + F.col("others.value") - 1)))
    pairs = listed.select(
        "pivot", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "vector", "pivots"
    )

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        pivot, low, high = (k.as_py() for k in key)
        table = table.sort_by([("own", "ascending"), ("id", "ascending")])
        ids, own = table["id"].to_numpy(), table["own"].to_numpy()
        matrix = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        near = table["pivots"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        linked = matrix @ matrix.T >= least
        np.fill_diagonal(linked, False)
        # A pair is judged in one pair of blocks, and in the list of its nearest pivot or else of the first one that it shares.
        if low != high:
            linked &= own[:, None] != own
        home = near[:, 0]
        same = home[:, None] == home
        elsewhere = linked & ~same
        linked &= same & (home == pivot)
        found = np.flatnonzero(elsewhere.any(axis=1))
        if len(found):
            earlier, at = np.unique(np.minimum(near[found], pivot), return_inverse=True)
            members = np.zeros((len(found), len(earlier)), dtype=np.float32)
            np.put_along_axis(members, at.reshape(len(found), -1), 1, axis=1)
            # The last column stands for this list's pivot and all later ones.
            linked[np.ix_(found, found)] |= elsewhere[np.ix_(found, found)] & (members[:, :-1] @ members[:, :-1].T == 0)
        root, n = _settle(linked), linked.sum(axis=1)
        found = n > 0
        return pa.table({"id": pa.array(ids[found]), "n": pa.array(n[found].astype(np.int64)), "first": pa.array(ids[root][found])})

    links = stored(pairs.groupBy("pivot", "low", "high").applyInArrow(compare, "id long, n long, first long"), "vectors")
    counts = links.groupBy("id").agg(F.sum("n").alias("n_links"))
    components = connected(links.select(F.col("id").alias("a"), F.col("first").alias("b")))
    component_id = F.coalesce("component", "id")
    return every.select("id").join(counts, "id", "left").join(components, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(True)).alias("kept"),
    )
