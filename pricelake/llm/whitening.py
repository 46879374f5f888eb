"""Whitening of embeddings: components without correlation, each with variance 1.

Covariances come from variances alone (polarisation): the variance of the sum of
two dimensions, less the variance of each, is twice their covariance. All sums
are of whole numbers, so they are exact in any order. Entries are put on a grid
of 1/64 first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake.llm.common import quoted

STEPS, OFFSET = 64, 1_000_000  # x = floor(64 * entry) + 1,000,000
LARGEST = 2.0**40  # entries beyond have no exact place on the grid
EXACT = pa.decimal128(38, 0)


@dataclass(frozen=True)
class Whitening:
    """Fitted to ``n`` vectors whose grid values add up to ``sums``.

    ``components`` has a unit vector per column, by falling variance;
    ``explained`` is the share of all variance of each.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centres(self) -> np.ndarray:
        """The whole part of each dimension's mean."""
        return np.array([s // self.n for s in self.sums], dtype=np.int64)

    def rests(self) -> list[int]:
        """What the sums of values less their centres add up to."""
        return [s % self.n for s in self.sums]


def on_grid(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vectors`` with the long values ``x`` of the vectors in ``column``.

    Rows go if the vector is null or holds an entry that is null, not finite or
    beyond 2^40.
    """
    entries = F.col(quoted(column)).cast("array<double>")
    good = F.forall(entries, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False)))
    x = F.transform(entries, lambda c: F.floor(c * STEPS) + OFFSET)
    return vectors.where(entries.isNotNull() & good).withColumn("x", x)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A batch of vectors as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole(values: np.ndarray, terms: int) -> np.ndarray:
    """``values`` in a type that holds the sum of ``terms`` squares of them."""
    largest = int(np.abs(values).max(initial=0))
    return values if largest * largest * terms < 2**62 else values.astype(object)


def added_up(grid: DataFrame, width: int, add: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact sums over all vectors: ``add`` gives those of one batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            if batch.num_rows:
                sums = sums + add(matrix(batch.column(0), width)).astype(object)
        if not isinstance(sums, int):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int64()), pa.array(map(Decimal, sums), EXACT)],
                                             names=["place", "total"])

    rows = grid.select("x").mapInArrow(run, "place long, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    return [int(r["total"]) for r in sorted(rows.collect())]


def squares_of_sums(values: np.ndarray) -> np.ndarray:
    """For dimensions i <= j: the sum over the rows of the squares of i alone (i = j), or of i plus j."""
    values = whole(values, 4 * len(values))
    sums = []
    for i in range(values.shape[1]):
        both = values[:, i:i + 1] + values[:, i + 1:]
        sums += [(values[:, i] ** 2).sum(keepdims=True), (both * both).sum(axis=0)]
    return np.concatenate(sums)


def fit(grid: DataFrame, most: int = 32) -> Whitening | None:
    """Learn the first ``most`` components from all vectors of ``on_grid``.

    The most frequent length (of several, the greatest) is the number of
    dimensions. What is gathered grows with its square, not with the rows.
    Components without variance are left out. None if there is no vector.
    """
    lengths = grid.groupBy(F.size("x").alias("width")).count().where("width > 0")
    common = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return None
    width, n = common
    grid = grid.where(F.size("x") == width)
    sums = added_up(grid, width, lambda x: x.sum(axis=0))
    start = Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0))
    centres, rests = start.centres(), start.rests()
    squares = iter(added_up(grid, width, lambda x: squares_of_sums(x - centres)))
    varied = np.zeros((width, width), dtype=object)  # n^2 times the variance of a dimension, or of the sum of two
    for i in range(width):
        for j in range(i, width):
            rest = rests[i] + (rests[j] if j > i else 0)
            varied[i, j] = n * next(squares) - rest * rest
    covariance = np.zeros((width, width))
    for i in range(width):
        covariance[i, i] = varied[i, i] / n**2
        for j in range(i + 1, width):
            covariance[i, j] = covariance[j, i] = (varied[i, j] - varied[i, i] - varied[j, j]) / (2 * n**2)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = min(most, int((values > max(values[0], 0) * width * np.finfo(float).eps * 8).sum()))
    vectors = vectors[:, :kept]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), range(kept)])  # the largest entry is positive
    return Whitening(n, sums, vectors * signs, values[:kept], values[:kept] / max(np.trace(covariance), 1e-300))


def projection(model: Whitening) -> Callable[[np.ndarray], np.ndarray]:
    """The function from grid values (a row per vector) to whitened values."""
    centres, rests = model.centres(), np.array([r / model.n for r in model.rests()])
    scaled = model.components / np.sqrt(model.variances)
    return lambda x: ((x - centres) - rests) @ scaled


def identity_error(grid: DataFrame, model: Whitening) -> float:
    """How far the covariance of all whitened vectors is from the identity: its largest difference."""
    project, width, kept = projection(model), len(model.sums), len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((kept + 1, kept))
        for batch in batches:
            white = project(matrix(batch.column(0), width))
            products += np.vstack([white.T @ white, white.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(products.size), pa.int64()), pa.array(products.ravel())],
                                         names=["place", "total"])

    rows = (grid.where(F.size("x") == width).select("x").mapInArrow(run, "place long, total double")
            .groupBy("place").agg(F.sum("total").alias("total")).collect())
    products = np.array([r["total"] for r in sorted(rows)]).reshape(kept + 1, kept) / model.n
    mean = products[-1]
    return float(np.abs(products[:-1] - np.outer(mean, mean) - np.eye(kept)).max(initial=0))


def whiten(grid: DataFrame, model: Whitening, ids: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The ``ids`` of each vector with its ``whitened`` values, an array with one per component.

    ``deviation`` is the exact sum over dimensions of (n * x - sum of x)^2, a
    decimal(38,0). Vectors of another length than the model's are left out.
    """
    project, width, n = projection(model), len(model.sums), model.n
    centres, rests = model.centres(), np.array(model.rests(), dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(len(ids)), width)
            spread = x - centres
            if (int(np.abs(spread).max(initial=0)) + 1) ** 2 * n * n * width < 2**62:
                deviation = ((spread * n - rests.astype(np.int64)) ** 2).sum(axis=1).tolist()
            else:
                deviation = ((spread.astype(object) * n - rests) ** 2).sum(axis=1).tolist()
            white = pa.array(list(project(x)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(map(Decimal, deviation), EXACT), white],
                                             names=[*ids, "deviation", "whitened"])

    rows = grid.where(F.size("x") == width).select(*map(quoted, ids), "x")
    added = StructType.fromDDL("deviation decimal(38,0), whitened array<double>")
    return rows.mapInArrow(run, StructType([*rows.drop("x").schema, *added]))
