"""Whitening of embeddings from an exact characteristic polynomial.

Entries are put on an integer grid, so the scatter matrix of the distinct vectors is a
matrix of whole numbers and its characteristic polynomial has whole coefficients.  They
are found modulo many primes, a Spark task for some primes each, and put together by the
Chinese remainder theorem.  All roots of the polynomial are real, so the number of sign
changes of its shifted coefficients is the exact number of roots above a place; roots
are isolated by that count and narrowed down to 64 bits after the point.  Each component
is then the null space of the matrix less its root, by inverse iteration.

Only tables of dimensions x dimensions numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb, prod, sqrt

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.operators.order import materialize
from featurewright.session import ship_package

#: Steps of the integer grid in a unit of an embedding's entry.
GRID = 64
COMPONENTS = 16
#: Bits after the binary point to which roots are known.
ROOT_BITS = 64
#: Rows whose products are summed at once.
STRIP = 4096
#: Sums of doubles that are whole numbers up to this are exact.
EXACT = 1 << 53


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    """The grid vectors of a batch, one a row."""
    grid = batch["grid"]
    return grid.flatten().to_numpy().reshape(len(grid), -1)


def _products(rows: np.ndarray) -> np.ndarray:
    """The exact sums of products of all columns with each other, as Python's whole numbers."""
    top = int(np.abs(rows).max(initial=0))
    if top * top * STRIP >= EXACT:
        rows = rows.astype(object)
        return rows.T @ rows
    total = np.zeros((rows.shape[1],) * 2, object)
    for start in range(0, len(rows), STRIP):
        some = rows[start : start + STRIP].astype(np.float64)
        total += (some.T @ some).astype(np.int64).astype(object)
    return total


def _sums(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[pa.RecordBatch]:
    """Sums of products of the rows of a task with a column of ones before them, a row for each cell."""
    total = np.zeros((dimensions + 1,) * 2, object)
    for batch in batches:
        rows = _rows(batch)
        if len(rows):
            total += _products(np.column_stack([np.ones(len(rows), np.int64), rows]))
    cells = pa.array(np.arange(total.size))
    yield pa.RecordBatch.from_arrays([cells, pa.array([str(int(x)) for x in total.flat])], names=["cell", "total"])


def scatter(fitted: DataFrame, dimensions: int) -> tuple[int, list[int], np.ndarray]:
    """The number n of rows, their sums S by dimension, and n times the sums of products less S S'."""
    summed = fitted.mapInArrow(partial(_sums, dimensions=dimensions), "cell long, total string")
    cells = summed.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    total = np.zeros((dimensions + 1) ** 2, object)
    for cell in cells:
        total[cell["cell"]] = int(cell["total"])
    total = total.reshape(dimensions + 1, -1)
    n, sums = total[0, 0], total[0, 1:]
    return n, list(sums), n * total[1:, 1:] - np.outer(sums, sums)


def _is_prime(n: int) -> bool:
    """Fermat tests by the bases that decide all numbers below 3,215,031,751, in their strong form."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(pow(b, odd, n) == 1 or any(pow(b, odd << i, n) == n - 1 for i in range(twos)) for b in (2, 3, 5, 7))


def _primes(above: int) -> list[int]:
    """The largest primes of 31 bits, as many as their product needs to exceed ``above``."""
    found, product, n = [], 1, (1 << 31) - 1
    while product <= above:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo a prime, from the constant one up.

    The matrix is brought to Hessenberg form by similar steps, and the polynomials of its
    leading blocks follow from each other.
    """
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(1, d - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(axis=1)) % p
    blocks = np.zeros((d + 1, d + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(1, d + 1):
        weights, chain = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = int(h[i, k - 1]) * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        blocks[k, 1:] = blocks[k - 1, :-1]
        blocks[k] = (blocks[k] - (weights[:, None] * blocks[:k] % p).sum(axis=0)) % p
    return blocks[d]


def _remainders(batches: Iterator[pa.RecordBatch], matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [polynomial_modulo(matrix, p) for p in batch["prime"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["prime"], pa.array(found, pa.list_(pa.int64()))], names=["prime", "coefficients"]
        )


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients, from the constant one up, for a matrix of whole numbers without negative roots."""
    d, trace = len(matrix), int(np.trace(matrix))
    # With roots from 0, the sum of all products of k of them is largest if they are equal.
    bound = max(comb(d, k) * (-(-trace // d)) ** k for k in range(d + 1))
    primes = _primes(bound)
    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
    found = rows.mapInArrow(partial(_remainders, matrix=matrix), "prime long, coefficients array<long>").collect()
    whole = prod(primes)
    sizes = [0] * (d + 1)
    for row in found:
        rest = whole // row["prime"]
        unit = rest * pow(rest, -1, row["prime"])
        sizes = [s + unit * (c if (d - i) % 2 == 0 else -c) for i, (s, c) in enumerate(zip(sizes, row["coefficients"], strict=True))]
    # Signs alternate, because no root is negative; without them every coefficient is positive.
    return [(s % whole) * (-1) ** (d - i) for i, s in enumerate(sizes)]


def _roots_above(polynomial: list[int], place: int) -> int:
    """How many roots exceed ``place``, if all are real: the sign changes of the polynomial shifted there."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += place * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def _value(polynomial: list[int], place: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * place + c
    return total


def largest_roots(polynomial: list[int], wanted: int, bits: int = ROOT_BITS) -> list[int]:
    """The largest roots of a polynomial with real roots only, falling, in units of 2 ** -``bits``.

    Repeated roots appear repeatedly.  Roots below 1 are left out.
    """
    d = len(polynomial) - 1
    scaled = [c << (bits * (d - i)) for i, c in enumerate(polynomial)]
    least = 1 << bits
    top = least + (-polynomial[d - 1] << bits)  # the sum of all roots
    found: list[int] = []
    open_ranges = [(least - 1, top, _roots_above(scaled, least - 1), 0)]
    while open_ranges and len(found) < wanted:
        low, high, above_low, above_high = open_ranges.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1:
            while high - low > 1:
                middle = (low + high) // 2
                value = _value(scaled, middle)
                # Between roots, the sign tells whether an even number of them lies above.
                passed = value == 0 or (value > 0) == (above_high % 2 == 0)
                low, high = (low, middle) if passed else (middle, high)
            found.append(high)
        elif high - low == 1:
            found += [high] * (above_low - above_high)
        else:
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            open_ranges += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:wanted]


def null_vectors(matrix: np.ndarray, roots: list[int], bits: int = ROOT_BITS) -> np.ndarray:
    """Unit vectors, one a column, that the matrix less each of its ``roots`` takes to zero."""
    d = len(matrix)
    found = np.zeros((d, 0))
    drawn = np.random.default_rng(d)
    nudge = np.eye(d) * float(np.abs(matrix).max()) * np.finfo(float).eps
    for root in roots:
        less = matrix.copy()
        for i in range(d):
            less[i, i] = ((int(matrix[i, i]) << bits) - root) / (1 << bits)
        less = less.astype(np.float64) + nudge  # never quite singular
        vector = drawn.standard_normal(d)
        for _ in range(4):
            vector = np.linalg.solve(less, vector / np.linalg.norm(vector))
            vector /= np.linalg.norm(vector)
            vector -= found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        vector *= np.sign(vector[np.abs(vector).argmax()])
        found = np.column_stack([found, vector])
    return found


def _whitened(rows: np.ndarray, n: int, sums: np.ndarray, projection: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """n times each row less the sums, and that projected."""
    centred = n * rows - sums
    return centred, centred.astype(np.float64) @ projection


def _whitened_products(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, projection: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros((projection.shape[1],) * 2)
    for batch in batches:
        if len(batch):
            white = _whitened(_rows(batch), n, sums, projection)[1]
            total += white.T @ white
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "total"])


def _project(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, projection: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        centred, white = _whitened(_rows(batch), n, sums, projection)
        if float(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] >= 2.0**62:
            centred = centred.astype(object)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array((centred**2).sum(axis=1).tolist(), pa.int64()), pa.array(list(white), pa.list_(pa.float64()))],
            names=["id", "deviation", "whitened"],
        )


def whiten(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """Each vector along the principal components of all distinct vectors, scaled to unit variance.

    Every entry becomes a whole number of steps of 1/64, rounded down.  Returns for each
    row and each of the first ``components``, numbered from 1 by falling variance: the
    row's ``key``; ``n``, the number of distinct vectors; ``deviation``, the exact sum
    over dimensions of (n x entry - sum) squared; ``whitened``, the row's place along the
    component; ``explained``, the component's share of the variance; and
    ``identity_error``, by how much the covariance of the whitened distinct vectors
    misses the identity at most.

    Left out are vectors that are null or empty or hold null or non-finite entries, and
    those of another length than most distinct vectors have (ties: than the longest of
    these).  Repeated rows stay but count once in the fit.  Directions without variance
    have no component; an empty table, or one distinct vector, gives no rows.  Entries
    are taken to be small enough for ``deviation`` to fit a long.  Other columns are
    ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    id_type = vectors.select(vectors[key]).schema[0].dataType.simpleString()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    grid = F.transform("vector", lambda x: F.floor(x * GRID))
    rows = vectors.select(vectors[key].alias("id"), vectors[vector].cast("array<double>").alias("vector"))
    rows = rows.where(finite & (F.size("vector") > 0)).select("id", grid.alias("grid"))
    fitted = materialize(spark, rows.select("grid").distinct(), "whitening")

    lengths = fitted.groupBy(F.size("grid").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    dimensions = lengths["length"] if lengths else 1
    fitted, rows = (x.where(F.size("grid") == dimensions) for x in (fitted, rows))
    n, sums, matrix = scatter(fitted, dimensions)
    trace = int(np.trace(matrix))
    roots = largest_roots(characteristic_polynomial(spark, matrix), components) if trace else []
    scales = [sqrt(r / (1 << ROOT_BITS)) for r in roots]
    projection = null_vectors(matrix, roots) / np.array(scales) if roots else np.zeros((dimensions, 0))

    shared = {"n": n, "sums": np.array(sums, np.int64), "projection": projection}
    products = fitted.mapInArrow(partial(_whitened_products, **shared), "cell long, total double")
    error = F.abs(F.sum("total") / max(n, 1) - (F.col("cell") % (len(roots) + 1) == 0).cast("double"))
    missed = products.groupBy("cell").agg(error.alias("error")).agg(F.max("error")).first()[0] if roots else None
    explained = F.array(*[F.lit(r / (trace << ROOT_BITS)) for r in roots]).cast("array<double>")
    placed = rows.mapInArrow(partial(_project, **shared), f"id {id_type}, deviation long, whitened array<double>")
    return placed.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(key),
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(missed).cast("double").alias("identity_error"),
    )
