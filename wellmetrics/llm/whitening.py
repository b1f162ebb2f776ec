"""Whitening of embedding vectors from an exact characteristic polynomial.

The vectors are rounded to whole numbers, so sums, products and the scatter matrix over any number of rows are exact and
do not depend on the order in which tasks finish. The matrix's characteristic polynomial is computed modulo many
primes, each a row of a Spark table, by reduction to Hessenberg form, and put together by Chinese remaindering.
Its largest roots, isolated by counting sign changes, are the variances; solving with the matrix less a root gives the
component for it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellmetrics.sources.storage import new_folder

#: Steps that one unit of a vector's entries is rounded to, and components that are kept.
STEPS = 256
COMPONENTS = 4

_DIGIT = 20  # bits of an entry that enter one floating-point product; sums of _ROWS such products are exact
_ROWS = 8192
_PART = 40  # bits of a sum that one row of a task's result carries
_PRECISION = 192  # bits after the point in roots and components


def rounded(vector: Column, steps: int = STEPS) -> Column:
    """The entries as whole numbers of steps, rounded down; null if the vector or an entry is null or not finite."""
    usable = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.when(usable, F.transform(vector, lambda v: F.floor(v.cast("double") * steps)))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of a matrix of 64-bit whole numbers, as Python integers."""
    limbs = 1 + max(int(x.max()).bit_length(), int(x.min()).bit_length()) // _DIGIT
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for start in range(0, len(x), _ROWS):
        part = x[start : start + _ROWS]
        digits = [(part >> (_DIGIT * k)) & ((1 << _DIGIT) - 1) for k in range(limbs - 1)]
        digits = [d.astype(float) for d in [*digits, part >> (_DIGIT * (limbs - 1))]]
        for i, a in enumerate(digits):
            for j, b in enumerate(digits):
                total += (a.T @ b).astype(np.int64).astype(object) << (_DIGIT * (i + j))
    return total


def _parts(value: int) -> list[int]:
    """A whole number of any size as parts that fit a column: ``sum(part << (_PART * place))``."""
    parts = []
    while abs(value) >> _PART:
        parts.append(value & ((1 << _PART) - 1))
        value >>= _PART
    return [*parts, value]


def scatter_sums(vectors: DataFrame, size: int) -> tuple[int, list[int], np.ndarray]:
    """How many rows there are, and the exact sums and sums of products of the ``size`` whole numbers in column ``x``."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0), size)
                total += exact_products(np.hstack([np.ones((len(x), 1), np.int64), x]))
        rows = [(cell, place, part) for cell, v in enumerate(total.ravel()) for place, part in enumerate(_parts(v))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["cell", "place", "part"])

    rows = vectors.select("x").mapInArrow(products, "cell long, place long, part long")
    total = np.zeros((size + 1) ** 2, object)
    # One row for each pair of entries and part of their sum.
    for r in rows.groupBy("cell", "place").agg(F.sum("part").alias("part")).collect():
        total[r["cell"]] += r["part"] << (_PART * r["place"])
    total = total.reshape(size + 1, size + 1)
    return total[0, 0], total[0, 1:].tolist(), total[1:, 1:]


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of the characteristic polynomial modulo a prime below 2**31, highest power first.

    Similar row and column steps bring the matrix to Hessenberg form, which has a short recurrence for the polynomial.
    """
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for k in range(1, size - 1):
        nonzero = np.flatnonzero(h[k:, k - 1])
        if not len(nonzero):
            continue
        pivot = k + int(nonzero[0])
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(1)) % p
    # Row k holds the polynomial of the leading k rows and columns, lowest power first.
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for k in range(1, size + 1):
        factors, below = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            factors[i] = below * int(h[i, k - 1]) % p
            below = below * int(h[i, i - 1]) % p if i else 0
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - (factors[:, None] * leading[:k] % p).sum(0)) % p
    return leading[size, ::-1].tolist()


def _is_prime(n: int) -> bool:
    """For odd numbers from 11 to 2**32."""
    twos = ((n - 1) & -(n - 1)).bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, (n - 1) >> twos, n)
        if x != 1 and all(pow(x, 1 << i, n) != n - 1 for i in range(twos)):
            return False
    return True


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, highest power first, for a symmetric matrix of integers without negative eigenvalues."""
    size, trace = len(matrix), int(np.trace(matrix))
    # No sum of products of eigenvalues exceeds (1 + trace / size) ** size.
    bits = size * (2 + trace // size).bit_length() + 2
    primes, candidate = [], (1 << 31) - 1
    while 30 * len(primes) <= bits:
        if _is_prime(candidate):
            primes.append(candidate)
        candidate -= 2

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["prime", "coefficients"]
            )

    table = spark.createDataFrame([(p,) for p in primes], "prime long")
    rows = table.mapInArrow(residues, "prime long, coefficients array<long>").collect()
    whole = math.prod(primes)
    total = [0] * (size + 1)
    for r in rows:
        rest = whole // r["prime"]
        unit = rest * pow(rest, -1, r["prime"])
        total = [t + unit * c for t, c in zip(total, r["coefficients"], strict=True)]
    total = [t % whole for t in total]
    return [t - whole if 2 * t > whole else t for t in total]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots exceed ``at``, repeated ones counted as often as they occur; all roots must be real.

    The polynomial is shifted so that ``at`` becomes 0; then its sign changes count the positive roots.
    """
    shifted = list(polynomial)
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += at * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], wanted: int) -> list[int]:
    """The largest positive roots in falling order, each times ``2 ** _PRECISION`` and rounded up."""
    scaled = [c << (_PRECISION * i) for i, c in enumerate(polynomial)]
    top = -scaled[1]  # the sum of all roots
    roots = []
    for k in range(1, min(wanted, roots_above(scaled, 0)) + 1):
        low, high, above_low, above_high = 0, top, roots_above(scaled, 0), 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high == 1:
                value = 0
                for c in scaled:
                    value = value * middle + c
                # The sign tells whether the one root between the bounds is above the middle.
                above = above_high + (value != 0 and (value < 0) != (above_high % 2 == 1))
            else:
                above = roots_above(scaled, middle)
            if above >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        roots.append(high)
    return roots


def null_vector(matrix: np.ndarray, root: int, others: list[np.ndarray]) -> np.ndarray:
    """The unit vector that the matrix stretches by ``root / 2 ** _PRECISION``, at right angles to ``others``.

    The matrix less the root is nearly singular, so solving with it lengthens that vector far more than all others. Two
    solutions in numbers with ``_PRECISION`` bits after the point suffice.
    """
    size, one, scale = len(matrix), 1 << _PRECISION, int(np.trace(matrix))
    left = ((matrix << _PRECISION) - root * np.eye(size, dtype=int).astype(object)) // scale
    right = np.array([one // (3 + (7 * i) % 11) for i in range(size)], object)
    factors = []
    for k in range(size):
        pivot = max(range(k, size), key=lambda i: abs(left[i, k]))
        left[[k, pivot]] = left[[pivot, k]]
        left[k, k] = left[k, k] or 1
        factor = (left[k + 1 :, k] << _PRECISION) // left[k, k]
        left[k + 1 :, k:] -= (factor[:, None] * left[k, k:]) >> _PRECISION
        factors.append((pivot, factor))
    for _ in range(3):
        for other in others:
            right = right - ((other * int(other @ right >> _PRECISION)) >> _PRECISION)
        for k, (pivot, factor) in enumerate(factors):
            right[[k, pivot]] = right[[pivot, k]]
            right[k + 1 :] -= factor * right[k] >> _PRECISION
        for k in range(size - 1, -1, -1):
            right[k] = ((right[k] << _PRECISION) - int(left[k, k + 1 :] @ right[k + 1 :])) // left[k, k]
        right = (right << _PRECISION) // math.isqrt(int(right @ right))
    for other in others:
        right = right - ((other * int(other @ right >> _PRECISION)) >> _PRECISION)
    right = (right << _PRECISION) // math.isqrt(int(right @ right))
    return right if max(right) >= -min(right) else -right


@dataclass
class Whitening:
    """What the fit found: ``n`` distinct vectors with ``sums``, and per component its unit vector, its variance and
    its share of the whole variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: list[float]
    shares: list[float]

    def project(self, x: np.ndarray) -> np.ndarray:
        """The whitened values of each row of whole numbers, one column per component."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return ((x - whole).astype(float) - rest) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Per row, the exact sum of ``(n * x - sum) ** 2`` over its entries."""
        most = self.n * max(abs(int(x.max())), abs(int(x.min()))) + max(abs(s) for s in self.sums)
        exact = np.int64 if most * most * len(self.sums) < 1 << 63 else object
        found = ((x.astype(exact) * self.n - np.array(self.sums, exact)) ** 2).sum(1)
        if exact is object:
            found = [Decimal(v) if v < 10**38 else None for v in found]
        return pa.array(found).cast(pa.decimal128(38, 0))


def fit_whitening(vectors: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """Fits the components on distinct vectors ``x`` of ``size`` whole numbers.

    Components without variance do not exist, so there may be fewer than wanted, or none. Those of equal variance are
    at right angles to each other, but otherwise arbitrary.
    """
    n, sums, products = scatter_sums(vectors, size)
    if not n:
        return Whitening(0, sums, np.zeros((0, size)), [], [])
    matrix = n * products - np.outer(np.array(sums, object), np.array(sums, object))
    trace = int(np.trace(matrix))
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, matrix), components) if trace else []
    found: list[np.ndarray] = []
    for root in roots:
        found.append(null_vector(matrix, root, found))
    return Whitening(
        n,
        sums,
        np.array([[v / (1 << _PRECISION) for v in f] for f in found], float).reshape(len(found), size),
        [float(Fraction(r, n * n << _PRECISION)) for r in roots],
        [float(Fraction(r, trace << _PRECISION)) for r in roots],
    )


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened ``vectors`` and the identity matrix."""
    size, k = len(model.sums), len(model.variances)
    names = [f"w{i}" for i in range(k)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in model.project(_matrix(batch.column(0), size)).T], names)

    whitened = vectors.select("x").mapInArrow(project, ", ".join(f"{n} double" for n in names))
    cells = [F.abs(F.covar_pop(names[i], names[j]) - float(i == j)) for i in range(k) for j in range(i + 1)]
    return max(whitened.agg(*[c.alias(f"c{i}") for i, c in enumerate(cells)]).first())


def whiten(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """Coordinates of every vector along the directions of largest variance, each with variance 1.

    Entries are rounded down to ``1 / STEPS``; the fit counts each distinct rounded vector once. Returns one row per
    vector and component: the id, ``component`` from 1, ``n`` distinct vectors, ``deviation`` (the exact sum of
    ``(n * x - sum) ** 2`` as a decimal, null from 10**38), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error`` (how far the fitted vectors' covariance is from the identity). Other columns are left out.

    Vectors that are null or empty, or hold a null or an entry that is not finite, are left out, as are those
    whose length is not the most common one (of equally common ones, the largest). Repeated rows are all returned. Without any
    variance there are no components, so the result is empty.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(id_column), rounded(F.col(vector_column)).alias("x")).where("size(x) > 0")
    commonest = usable.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = commonest["size"] if commonest else 1
    usable = usable.where(F.size("x") == size)
    fitted = new_folder(spark, "distinct_vectors")
    usable.select("x").distinct().write.parquet(fitted)
    distinct = spark.read.parquet(fitted)
    model = fit_whitening(distinct, size, components)
    error = identity_error(distinct, model) if model.variances else None

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.variances)
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x = _matrix(batch.column(1), size)
            rows = pa.array(np.repeat(np.arange(len(x)), k))
            columns = {
                id_column: batch.column(0).take(rows),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(rows), model.n)),
                "deviation": model.deviations(x).take(rows),
                "whitened": pa.array(model.project(x).ravel()),
                "explained": pa.array(np.tile(model.shares, len(x))),
                "identity_error": pa.array(np.full(len(rows), error)),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kind = vectors.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double"
    return usable.mapInArrow(coordinates, f"{schema}, identity_error double")
