"""Whitens embeddings with components that are exact to double precision.

Entries are put on a grid of whole numbers, so sums and products over any
number of vectors are exact. The scatter matrix of the distinct vectors is then
an integer matrix, and so is its characteristic polynomial: it is computed
modulo many primes by way of Hessenberg form, each prime on its own, and put
together by the Chinese remainder theorem. All its roots are real, so the signs
of its coefficients after a shift tell exactly how many roots lie beyond; that
isolates each root to any precision, equal ones included. A component spans the
null space of the matrix less its root, found by inverse iteration on integers.

Only matrices whose size depends on the dimension reach the driver. Primes and
components are dealt over the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored

# Steps of the grid in a unit.
GRID = 64
# Larger entries count as not finite: 2**31 and more.
LARGEST = float(1 << 31)
# Bits to which roots are isolated, relative to their size, and that follow the point in the null-space search.
ROOT_BITS = 100
FRACTION = 192
# Numbers up to here are added by 64-bit integers or floats without error.
EXACT_FLOAT = 1 << 53
EXACT_LONG = 1 << 62


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(entries: np.ndarray) -> np.ndarray:
    """``entries`` transposed times itself, exactly, as Python integers."""
    rows, largest = len(entries), int(np.abs(entries).max(initial=0))
    if rows * largest * largest < EXACT_FLOAT:
        floats = entries.astype(np.float64)
        return (floats.T @ floats).astype(np.int64).astype(object)
    numbers = entries.astype(object)
    return numbers.T @ numbers


def _summed_products(vectors: DataFrame, shape: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of the products of each pair of their entries, after a leading 1.

    ``shape`` takes a matrix of vectors to the numbers to multiply; whole ones are summed exactly.
    """
    exact = kind.startswith("decimal")

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                numbers = shape(_matrix(batch["entries"]))
                numbers = np.concatenate([np.ones((len(numbers), 1), numbers.dtype), numbers], axis=1)
                products = _products(numbers) if exact else numbers.T @ numbers
                total = products if total is None else total + products
        if total is not None:
            i, j = np.triu_indices(len(total))
            sums = pa.array(map(Decimal, total[i, j]), pa.decimal128(38, 0)) if exact else pa.array(total[i, j])
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), sums], ["i", "j", "total"])

    sums = vectors.mapInArrow(partial, f"i long, j long, total {kind}").groupBy("i", "j").agg(F.sum("total").cast(kind).alias("total"))
    found = sums.collect()  # one row for each pair of dimensions
    size = 1 + max((r.j for r in found), default=0)
    out = np.zeros((size, size), object if exact else np.float64)
    for i, j, total in found:
        out[i, j] = out[j, i] = int(total) if exact else total
    return out


# ---------------------------------------------------------------- characteristic polynomial


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``limit``, which may be 2**31 at most."""
    root = math.isqrt(limit) + 1
    sieve = np.ones(root + 1, bool)
    sieve[:2] = False
    for i in range(2, math.isqrt(root) + 1):
        sieve[i * i :: i] = sieve[i * i :: i] & ~sieve[i]
    small, found, candidate = np.flatnonzero(sieve), [], limit - 1
    while len(found) < count:
        if (candidate % small[small < candidate] != 0).all():
            found.append(candidate)
        candidate -= 1
    return found


def polynomials_modulo(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo each prime, constant term first."""
    p = np.array(primes, np.int64)
    each, d = np.arange(len(p)), len(matrix)
    h = np.stack([(matrix % prime).astype(np.int64) for prime in primes])
    p1, p2 = p[:, None], p[:, None, None]
    for k in range(1, d - 1):
        pivot = k + (h[:, k:, k - 1] != 0).argmax(axis=1)
        h[each, k], h[each, pivot] = h[each, pivot], h[each, k]
        h[each, :, k], h[each, :, pivot] = h[each, :, pivot], h[each, :, k]
        inverse = np.array([pow(int(x), -1, q) if x else 0 for x, q in zip(h[:, k, k - 1], primes)], np.int64)
        factor = h[:, k + 1 :, k - 1] * inverse[:, None] % p1
        h[:, k + 1 :] = (h[:, k + 1 :] - factor[:, :, None] * h[:, k, None] % p2) % p2
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1 :] * factor[:, None] % p2).sum(axis=2)) % p1
    # Polynomials of the leading blocks, each from all smaller ones.
    found = np.zeros((len(p), d + 1, d + 1), np.int64)
    found[:, 0, 0] = 1
    below = np.ones((len(p), 0), np.int64)
    for k in range(d):
        if k:
            below = np.concatenate([below, np.ones((len(p), 1), np.int64)], axis=1) * h[:, k, k - 1, None] % p1
        found[:, k + 1, 1:] = found[:, k, :-1]
        weights = np.concatenate([below * h[:, :k, k] % p1, h[:, k, k, None]], axis=1)
        found[:, k + 1] = (found[:, k + 1] - (weights[:, :, None] * found[:, : k + 1] % p2).sum(axis=1)) % p1
    return found[:, d]


def characteristic_polynomial(spark, matrix: np.ndarray, primes_at_once: int = 8) -> list[int]:
    """Coefficients for an integer matrix without negative eigenvalues, constant term first."""
    d = len(matrix)
    # No coefficient exceeds that of a matrix whose eigenvalues all equal their mean.
    bound = (2 + int(np.trace(matrix)) // d) ** d
    primes = primes_below(1 << 31, bound.bit_length() // 30 + 1)
    shared = spark.sparkContext.broadcast(matrix)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in batch["id"].to_pylist():
                chosen = primes[at * primes_at_once : (at + 1) * primes_at_once]
                found = polynomials_modulo(shared.value, chosen)
                yield pa.RecordBatch.from_arrays([pa.array(chosen), pa.array(found.tolist())], ["prime", "coefficients"])

    groups = -(-len(primes) // primes_at_once)
    residues = spark.range(0, groups, 1, groups).mapInArrow(reduce, "prime long, coefficients array<long>").collect()
    modulus = math.prod(primes)
    parts = [modulus // r.prime * pow(modulus // r.prime, -1, r.prime) for r in residues]
    sums = [sum(part * r.coefficients[k] for part, r in zip(parts, residues)) % modulus for k in range(d + 1)]
    # Signs alternate from the leading 1 down.
    return [value - modulus if value and (d - k) % 2 else value for k, value in enumerate(sums)]


# ---------------------------------------------------------------- roots and components


def roots_above(polynomial: list[int], numerator: int, bits: int) -> int:
    """How many roots, each as often as it occurs, exceed ``numerator / 2**bits``, which isn't negative.

    By Descartes' rule, which is exact if all roots are real.
    """
    d, scaled = len(polynomial) - 1, polynomial[::-1]
    if numerator:
        # With the point scaled to 1, shifting there takes additions only.
        scaled = [c * numerator**k << bits * (d - k) for k, c in enumerate(polynomial)][::-1]
        for k in range(d + 1, 1, -1):
            scaled[:k] = accumulate(scaled[:k])
    signs = [c > 0 for c in scaled if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def isolate_root(polynomial: list[int], number: int) -> tuple[int, int, int, int]:
    """The ``number``-th largest root, which is positive: ``(numerator, bits, place, equal)``.

    The root exceeds ``numerator / 2**bits`` by less than one part in
    2**ROOT_BITS. ``equal`` roots, this one included, can't be told apart at
    that precision, and it is number ``place`` of them, from 0.
    """
    bits, low = 0, 0
    # No root exceeds their sum.
    high = 1 - polynomial[-2]
    above_low, above_high = roots_above(polynomial, 0, 0), 0
    while (high - low) << ROOT_BITS > high:
        if high - low == 1:
            low, high, bits = 2 * low, 2 * high, bits + 1
        middle = (low + high) // 2
        above = roots_above(polynomial, middle, bits)
        if above >= number:
            low, above_low = middle, above
        else:
            high, above_high = middle, above
    return low, bits, number - 1 - above_high, above_low - above_high


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solution of a linear system of fixed-point numbers; a pivot of zero counts as the smallest number."""
    a = np.concatenate([matrix, right[:, None]], axis=1)
    d = len(a)
    for k in range(d):
        pivot = k + max(range(d - k), key=lambda i: abs(a[k + i, k]))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factor = (a[k + 1 :, k] << FRACTION) // a[k, k]
        a[k + 1 :, k:] -= factor[:, None] * a[k, k:] >> FRACTION
    out = np.zeros(d, object)
    for k in range(d - 1, -1, -1):
        out[k] = ((a[k, d] << FRACTION) - (a[k, k + 1 : d] * out[k + 1 :]).sum()) // a[k, k]
    return out


def null_vector(matrix: np.ndarray, numerator: int, bits: int, place: int = 0) -> np.ndarray:
    """Unit eigenvector for an isolated root; those of equal roots are orthogonal to each other."""
    root = numerator << FRACTION - bits if bits <= FRACTION else numerator >> bits - FRACTION
    shifted = np.array([[int(x) << FRACTION for x in row] for row in matrix], object)
    shifted[np.diag_indices(len(matrix))] -= root
    found: list[np.ndarray] = []
    for i in range(place + 1):
        start = np.random.default_rng(i).integers(1 << 20, 1 << 21, len(matrix)).astype(object)
        vector = start << FRACTION - 20
        for _ in range(2):
            vector = _solve(shifted, vector)
            size = max(map(abs, vector))
            vector = (vector << FRACTION) // size
        unit = np.array([float(Decimal(int(x)) / (1 << FRACTION)) for x in vector])
        for _ in range(2):
            for other in found:
                unit = unit - (unit @ other) * other
            unit = unit / np.linalg.norm(unit)
        found.append(unit)
    return found[-1]


def principal_components(spark, matrix: np.ndarray, count: int) -> list[tuple[float, np.ndarray]]:
    """The ``count`` largest positive eigenvalues of an integer scatter matrix, with their unit vectors."""
    if not matrix.any():
        return []
    polynomial = characteristic_polynomial(spark, matrix)
    shared = spark.sparkContext.broadcast((polynomial, matrix))
    count = min(count, roots_above(polynomial, 0, 0))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        polynomial, matrix = shared.value
        for batch in batches:
            for number in batch["id"].to_pylist():
                numerator, bits, place, _ = isolate_root(polynomial, number)
                vector = null_vector(matrix, numerator, bits, place)
                root = float(Decimal(numerator) / (1 << bits))
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([root]), pa.array([vector.tolist()])], ["number", "root", "vector"])

    found = spark.range(1, count + 1, 1, count).mapInArrow(search, "number long, root double, vector array<double>").collect()
    return [(r.root, np.array(r.vector)) for r in sorted(found, key=lambda r: r.number)]


# ---------------------------------------------------------------- whitening


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Vectors on the grid: rows ``(id, entries)`` with each entry times 64, rounded down.

    Null and empty vectors are left out, and those with entries that are null,
    not finite or 2**31 and more in size.
    """
    usable = F.forall("vector", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return (
        vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
        .where((F.size("vector") > 0) & usable)
        .select("id", F.transform("vector", lambda c: F.floor(c * GRID).cast("long")).alias("entries"))
    )


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every usable vector along the principal components, each scaled to variance 1.

    Rows ``(id, component, n, deviation, whitened, explained, identity_error)``,
    one for each vector and component. Mean and covariance are those of the
    ``n`` distinct vectors on the grid, so copies don't count. ``deviation`` is
    the exact squared distance from the mean, times n squared. ``explained`` is
    the component's share of the variance. ``identity_error`` is the largest
    entry by which the covariance of the whitened distinct vectors departs from
    the identity.

    Unusable vectors (see ``whole_vectors``) are left out, and so are those
    whose length isn't the most frequent one (of equals the greatest). There
    are as many components as directions with any variance, at most
    ``components``: none for an empty table or a single distinct vector.
    Repeated rows get a result each; other columns are not read.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, id_col, vector_col)
    lengths = whole.groupBy(F.size("entries").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    common = lengths.first()
    whole = whole.where(F.size("entries") == (common["length"] if common else 0))
    distinct = stored(whole.select("entries").distinct(), "distinct_vectors")
    sums = _summed_products(distinct, lambda entries: entries, "decimal(38,0)")
    n, total = int(sums[0, 0]), sums[0, 1:]
    scatter = n * sums[1:, 1:] - np.outer(total, total)
    found = principal_components(spark, scatter, components) if n else []
    trace = float(np.trace(scatter)) if n else 0.0
    # Centred entries come n times too large, and so do the roots' square roots.
    scale = np.array([vector / math.sqrt(root) for root, vector in found]).reshape(len(found), len(total)).T

    def centred(entries: np.ndarray) -> np.ndarray:
        largest = n * int(np.abs(entries).max(initial=0)) + max(map(abs, total))
        return entries * n - total.astype(np.int64) if largest < EXACT_LONG else entries.astype(object) * n - total

    def projected(entries: np.ndarray) -> np.ndarray:
        return centred(entries).astype(np.float64) @ scale

    error = None
    if found:
        products = _summed_products(distinct, projected, "double") / n
        means = products[0, 1:]
        error = float(np.abs(products[1:, 1:] - np.outer(means, means) - np.eye(len(found))).max())
    explained = [root / trace for root, _ in found]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not found:
                continue
            rows, k = len(batch), len(found)
            deep = centred(_matrix(batch["entries"]))
            if int(np.abs(deep).max()) ** 2 * deep.shape[1] >= EXACT_LONG:
                deep = deep.astype(object)
            deviation = pa.array(map(Decimal, (deep * deep).sum(axis=1).tolist()), pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(rows), k))
            columns = [
                batch["id"].take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, n)),
                deviation.take(each), pa.array((deep.astype(np.float64) @ scale).ravel()), pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = whole.schema["id"].dataType.simpleString()
    return whole.mapInArrow(
        place, f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    )
