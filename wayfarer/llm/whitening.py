"""Whitening of whole-number vectors, from sums of products counted bit by bit.

Each dimension is shifted to start at 0 and cut into bit planes, and every plane packs 64 rows into a
word. The ones that two planes have in common, times the value of their places, add up to the exact sum
of products of two dimensions, however large the entries and however many the rows. The sums are centred
as whole numbers too, so a mean far from 0 costs no digit. Only tables of the vectors' length squared
reach Spark's driver, which works out the directions of the covariance there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.vectors import lists, matrix
from wayfarer.session import ship_package

COMPONENTS = 32
ROWS = 1 << 15  # rows packed at once
EXACT = "decimal(38,0)"
NO_VARIANCE = 1e-12  # share of all variance below which a direction's variance is rounding


@dataclass
class Whitening:
    """Row count, sums of the entries, and the directions of most variance, one a column."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def varied(self) -> np.ndarray:
        """Which directions have any variance."""
        return self.variances > NO_VARIANCE * self.total_variance


def bit_planes(shifted: np.ndarray, width: int) -> np.ndarray:
    """Planes (place, dimension, word) of a matrix of rows with entries from 0 to below 2 ** width."""
    columns = np.zeros((shifted.shape[1], -(-len(shifted) // 64) * 64), np.int64)
    columns[:, : len(shifted)] = shifted.T
    return np.stack([np.packbits((columns >> place & 1).astype(np.uint8), axis=1).view(np.uint64) for place in range(width)])


def add_products(planes: np.ndarray, counts: np.ndarray) -> None:
    """Adds to counts (place, i, j >= i) the ones that planes of i and j share, by the sum of their places."""
    width, dimensions, _ = planes.shape
    for place in range(width):
        for i in range(dimensions):
            if planes[place, i].any():
                counts[place : place + width, i, i:] += np.bitwise_count(planes[:, i:] & planes[place, i]).sum(-1, dtype=np.int64)


def exact_products(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count n, sums S and the whole-number matrix n * sum(x x') - S S' of the column x of `vectors`."""
    ship_package(vectors.sparkSession)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch["x"])
                yield pa.record_batch([np.arange(x.shape[1], dtype=np.int32), x.min(0), x.max(0)], ["i", "low", "high"])

    found = (vectors.select("x").mapInArrow(ranges, "i int, low long, high long")
             .groupBy("i").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("i").collect())
    size = len(found)
    low = np.array([row["low"] for row in found], np.int64)
    width = max([1, *(int(row["high"] - row["low"]).bit_length() for row in found)])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2 * width - 1, size + 1, size + 1), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                x = matrix(batch["x"].slice(at, ROWS)) - low
                # A last dimension of ones counts the rows and sums the others.
                add_products(bit_planes(np.column_stack([x, np.ones(len(x), np.int64)]), width), counts)
        if counts[0, size, size]:
            i, j = np.triu_indices(size + 1)
            total = sum(counts[place, i, j].astype(object) << place for place in range(2 * width - 1))
            yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total, pa.decimal128(38, 0))], ["i", "j", "total"])

    sums = np.zeros((size + 1, size + 1), object)
    if size:
        for row in vectors.select("x").mapInArrow(products, f"i int, j int, total {EXACT}").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
            sums[row["i"], row["j"]] = sums[row["j"], row["i"]] = int(row["total"])
    n, shifted = sums[size, size], sums[size, :size]
    return n, shifted + n * low.astype(object), n * sums[:size, :size] - np.outer(shifted, shifted)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The directions of most variance over the column x of `vectors`, lists of whole numbers of one length."""
    n, sums, centred = exact_products(vectors)
    # Division of whole numbers rounds once, whatever their size.
    covariance = np.array([[value / (n * n) for value in row] for row in centred], float).reshape(len(sums), len(sums))
    variances, directions = np.linalg.eigh(covariance)
    most = np.argsort(-variances, kind="stable")[:components]
    return Whitening(n, sums, directions[:, most], variances[most], sum(centred.diagonal()) / (n * n) if n else 0.0)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, deviation and whitened for every row of `vectors` (vec_id, x).

    `deviation` is the exact sum over all dimensions of (n * x - S) ** 2, null beyond 38 digits. `whitened`
    holds the row's place along each direction in standard deviations, null for directions without variance.
    Repeated rows and null ids are kept, and an empty table gives an empty one."""
    ship_package(vectors.sparkSession)
    scale = np.where(model.varied, np.sqrt(np.where(model.varied, model.variances, 1)), np.nan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centred = matrix(batch["x"]).astype(object) * model.n - model.sums
                deviation = [value if value < 10**38 else None for value in (centred * centred).sum(1)]
                whitened = (centred / model.n).astype(float) @ model.directions / scale
                yield pa.record_batch([batch["vec_id"], pa.array(deviation, pa.decimal128(38, 0)), lists(whitened)], ["vec_id", "deviation", "whitened"])

    return vectors.select(F.col("vec_id").cast("long"), "x").mapInArrow(place, f"vec_id long, deviation {EXACT}, whitened array<double>")


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened rows and the identity matrix."""
    varied = np.flatnonzero(model.varied)
    if not len(varied):
        return 0.0

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(varied), len(varied)))
        for batch in batches:
            rows = matrix(batch["whitened"])[:, varied]
            total += rows.T @ rows
        i, j = np.indices(total.shape, np.int32).reshape(2, -1)
        yield pa.record_batch([i, j, total.reshape(-1)], ["i", "j", "total"])

    # Whitened rows are centred already.
    error = F.abs(F.sum("total") / model.n - (F.col("i") == F.col("j")).cast("double"))
    sums = whitened.select("whitened").mapInArrow(products, "i int, j int, total double").groupBy("i", "j").agg(error.alias("error"))
    return sums.agg(F.max("error")).first()[0]
