"""Whitening of embeddings: centred, turned onto their main directions, and scaled to unit variance.

Vectors are rounded to integers, and their scatter is counted from bits: the
binary digits of every dimension are packed across rows into words, so that the
number of ones in the AND of two words, times the two digits' weights, adds up to
exact cross-products. Nothing is rounded before the covariance is centred.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.session import written_once

# Steps per unit of an embedding's entries.
SCALE = 256
COMPONENTS = 4
# Rows whose bits are packed at once: 256 words for each binary digit, which stay in a core's cache.
PACKED_ROWS = 256 * 64
# A direction with less than this share of the greatest variance has none but rounding errors.
FLAT = 1e-14


def integer_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    scale: int = SCALE) -> DataFrame:
    """(vec_id, x): entries times `scale`, rounded down. Vectors that are null, empty or not finite throughout are left out."""
    entries = F.col(vector_col)
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.filter(finite & (F.size(entries) > 0)).select(
        F.col(id_col).alias("vec_id"), F.transform(entries, lambda c: F.floor(c.cast("double") * scale)).alias("x"))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows. All must have the same length."""
    column = batch.column("x")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def value_ranges(fit: DataFrame) -> list[tuple[int, int]]:
    """Smallest and greatest value of each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch)
                yield pa.RecordBatch.from_pydict(
                    {"dimension": np.arange(x.shape[1]), "low": x.min(axis=0), "high": x.max(axis=0)})

    found = fit.mapInArrow(run, "dimension long, low long, high long").groupBy("dimension") \
        .agg(F.min("low").alias("low"), F.max("high").alias("high")).collect()
    return [(row.low, row.high) for row in sorted(found, key=lambda row: row.dimension)]


def bit_planes(x: np.ndarray, lows: np.ndarray, digits: list[tuple[int, int]]) -> np.ndarray:
    """One row of 64-bit words for each (dimension, binary digit) of the values above `lows`, one bit for each vector."""
    above = x.astype(np.uint64) - lows.astype(np.uint64)
    bits = np.zeros((len(digits), -(-len(x) // 64) * 64), bool)
    for at, (dimension, digit) in enumerate(digits):
        bits[at, :len(x)] = above[:, dimension] >> np.uint64(digit) & np.uint64(1)
    return np.packbits(bits, axis=1).view(np.uint64)


def add_common_ones(counts: np.ndarray, planes: np.ndarray) -> None:
    """Add to `counts[p, q]`, for p <= q, how many vectors have a one in both planes."""
    for p in range(len(planes)):
        counts[p, p:] += np.bitwise_count(planes[p] & planes[p:]).sum(axis=1, dtype=np.int64)


def scatter(fit: DataFrame, ranges: list[tuple[int, int]]) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, sums, cross-products) of the vectors, each less the lowest value of its dimension, as exact integers.

    A further dimension that is one everywhere gives the sums and the number of vectors.
    """
    lows = np.array([low for low, _ in ranges] + [0])
    ones = len(ranges)
    digits = [(d, digit) for d, (low, high) in enumerate(ranges) for digit in range((high - low).bit_length())]
    digits.append((ones, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(digits), len(digits)), np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, PACKED_ROWS):
                x = matrix(batch.slice(first, PACKED_ROWS))
                x = np.column_stack([x, np.ones(len(x), np.int64)])
                add_common_ones(counts, bit_planes(x, lows, digits))
        p, q = np.nonzero(counts)
        dimension, digit = np.array(digits).T
        # Within a dimension, digits a and b make the same product as b and a.
        twice = np.where((dimension[p] == dimension[q]) & (p != q), 2, 1)
        key = np.stack([dimension[p], dimension[q], digit[p] + digit[q]])
        cells, cell = np.unique(key, axis=1, return_inverse=True)
        total = np.zeros(cells.shape[1], np.int64)
        np.add.at(total, cell.ravel(), counts[p, q] * twice)
        yield pa.RecordBatch.from_pydict({"a": cells[0], "b": cells[1], "weight": cells[2], "ones": total})

    products = np.zeros((ones + 1, ones + 1), object)
    for row in fit.mapInArrow(run, "a long, b long, weight long, ones long").groupBy("a", "b", "weight") \
            .agg(F.sum("ones").alias("ones")).collect():
        products[row.a, row.b] += row.ones << row.weight
    products = np.triu(products) + np.triu(products, 1).T
    return products[ones, ones], products[ones, :ones], products[:ones, :ones]


@dataclass
class Whitening:
    """What turns integer vectors into whitened ones."""

    n: int
    sums: list[int]
    directions: np.ndarray  # unit vectors as columns, by falling variance
    variances: np.ndarray
    total_variance: float

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Coordinates along the directions, with unit variance each; not a number where there is no variance."""
        mean = np.array([s / self.n for s in self.sums])
        spread = np.where(self.variances > FLAT * self.variances.max(), self.variances, np.nan)
        return (x - mean) @ self.directions / np.sqrt(spread)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (n x - sum) squared; None where that is beyond 64 bits."""
        rough = ((x.astype(float) * self.n - np.array(self.sums, float)) ** 2).sum(axis=1)
        # Arithmetic on unsigned words is exact but for multiples of 2 ** 64.
        sums = np.array([s % 2 ** 64 for s in self.sums], np.uint64)
        exact = ((x.astype(np.uint64) * np.uint64(self.n) - sums) ** 2).sum(axis=1, dtype=np.uint64)
        return [e if r < 2.0 ** 63 * (1 - 1e-9) else None for e, r in zip(exact.tolist(), rough.tolist())]


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of distinct integer vectors; None where there are none."""
    ranges = value_ranges(fit)
    if not ranges:
        return None
    n, sums, products = scatter(fit, ranges)
    centred = n * products - np.outer(sums, sums)
    covariance = np.array([[c / n ** 2 for c in row] for row in centred])
    variances, directions = np.linalg.eigh(covariance)
    best = np.argsort(-variances, kind="stable")[:components]
    return Whitening(n, [s + n * low for s, (low, _) in zip(sums, ranges)], directions[:, best],
                     variances[best], sum(centred.diagonal()) / n ** 2)


def identity_error(fit: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({f"w{i}": w for i, w in enumerate(model.whiten(matrix(batch)).T)})

    k = len(model.variances)
    covariances = fit.mapInArrow(run, ", ".join(f"w{i} double" for i in range(k))).agg(
        *[F.covar_pop(f"w{i}", f"w{j}") for i in range(k) for j in range(i, k)]).first()
    errors = [abs(c - (i == j)) for c, (i, j) in zip(covariances, [(i, j) for i in range(k) for j in range(i, k)])]
    return None if np.isnan(errors).all() else float(np.nanmax(errors))


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error), a row for each vector and component.

    The whitening is learned from the distinct vectors, so that copies do not
    count twice, and applied to all. Rows with a null or empty vector, or a null or
    infinite entry, are left out; all others must have equally many dimensions. A
    direction without variance has null for `whitened`. An empty table gives an
    empty result.
    """
    vectors = integer_vectors(rows, id_col, vector_col)
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, " \
             "whitened double, explained double, identity_error double"
    fit = written_once(vectors.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(fit, components)
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    error = identity_error(fit, model)
    explained = model.variances / model.total_variance if model.total_variance else [None] * len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch)
            deviation = pa.array(model.deviation(x), pa.int64())
            for c, whitened in enumerate(model.whiten(x).T):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.repeat(pa.scalar(c + 1, pa.int32()), len(x)),
                     pa.repeat(model.n, len(x)), deviation, pa.array(whitened, from_pandas=True),
                     pa.repeat(pa.scalar(explained[c], pa.float64()), len(x)),
                     pa.repeat(pa.scalar(error, pa.float64()), len(x))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all embeddings, so that no few common directions decide which vectors look alike."""
    return whiten(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
