"""Whitening of embeddings: their main components, uncorrelated and of equal spread.

Entries are put on a grid of whole numbers, so that sums over any number of vectors
are exact and don't depend on the order in which tasks finish. Spark adds up the
scatter matrix; its eigenvectors come from the exact characteristic polynomial. Each
different vector counts once, so that copies don't bend the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.exact_spectrum import largest_components
from staylens.llm.expressions import stored
from staylens.sources.tables import read_table

COMPONENTS = 16
#: Steps of the grid for each unit of an entry.
GRID = 64
#: Entries must be smaller than this; larger ones count as not finite.
ENTRY_LIMIT = float(1 << 40)

_EXACT_FLOAT = 1 << 53
_EXACT_LONG = 1 << 62
_RESULT = "deviation decimal(38,0), whitened array<double>"


def grid_vector(vector: Column) -> Column:
    """The entries as whole grid steps, rounded down; NULL if there are none or any is missing or not finite."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c) < ENTRY_LIMIT, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * GRID)))


def _rows(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _products(rows: np.ndarray) -> np.ndarray:
    """Sums of products of every two columns, exact, as Python integers."""
    largest = int(np.abs(rows).max(initial=1))
    if largest**2 >= _EXACT_FLOAT:
        rows = rows.astype(object)
        return rows.T @ rows
    total, step = np.zeros((rows.shape[1], rows.shape[1]), object), _EXACT_FLOAT // max(largest**2, 1)
    for first in range(0, len(rows), step):
        part = rows[first : first + step].astype(float)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def scatter(vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """How many ``vectors`` (grid) there are, their sums S, and n² times their covariance, all exact.

    Each task passes on one number for each two dimensions, and Spark adds them up.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            rows = _rows(batch["grid"], size)
            total += _products(np.column_stack([rows, np.ones(len(rows), np.int64)]))
        i, j = np.triu_indices(size + 1)
        sums = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), sums], ["i", "j", "sum"])

    parts = vectors.select("grid").mapInArrow(add_up, "i long, j long, sum decimal(38,0)")
    total = np.zeros((size + 1, size + 1), object)
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("sum")).collect():
        total[i, j] = total[j, i] = int(value)
    n, sums = total[size, size], total[size, :size]
    return n, sums, n * total[:size, :size] - np.outer(sums, sums)


class Whitening:
    """The fitted transform: what a task needs to place a vector on the components."""

    def __init__(self, n: int, sums: np.ndarray, components: list[tuple[float, np.ndarray]], trace: int):
        self.n, self.sums = n, sums
        self.explained = [share for share, _ in components]
        # Rows are n times too long; their covariance has the trace of the scatter matrix.
        self.axes = np.array([axis / np.sqrt(share * float(trace)) for share, axis in components]).reshape(len(components), len(sums))

    def deltas(self, rows: np.ndarray) -> np.ndarray:
        """n times each row's distance from the mean, exact."""
        if self.n * int(np.abs(rows).max(initial=1)) + int(abs(self.sums).max(initial=0)) >= _EXACT_LONG:
            return self.n * rows.astype(object) - self.sums
        return self.n * rows - self.sums.astype(np.int64)

    def project(self, deltas: np.ndarray) -> np.ndarray:
        return deltas.astype(float) @ self.axes.T

    def deviations(self, deltas: np.ndarray) -> pa.Array:
        """The squared length of each row, exact; NULL beyond 38 digits."""
        if int(np.abs(deltas).max(initial=0)) ** 2 * max(deltas.shape[1], 1) < _EXACT_LONG:
            return pa.array((deltas.astype(np.int64) ** 2).sum(1)).cast(pa.decimal128(38))
        lengths = [sum(int(v) ** 2 for v in row) for row in deltas]
        return pa.array([Decimal(v) if v < 10**38 else None for v in lengths], pa.decimal128(38))


def _identity_error(fit: DataFrame, shared, size: int) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity.

    Whitened vectors are centred already, so their products are added up as they are.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whitening = shared.value
        total = np.zeros((len(whitening.axes),) * 2)
        for batch in batches:
            placed = whitening.project(whitening.deltas(_rows(batch["grid"], size)))
            total += placed.T @ placed
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "sum"])

    parts = fit.select("grid").mapInArrow(add_up, "i long, j long, sum double")
    sums = parts.groupBy("i", "j").agg(F.sum("sum")).collect()
    return max((abs(value / shared.value.n - (i == j)) for i, j, value in sums), default=0.0)


def whiten(vectors: DataFrame, column: str, components: int = COMPONENTS) -> DataFrame:
    """Place every vector on the main components of all different ones, in a new column ``whitening``.

    It is a struct of ``n`` (different vectors), ``deviation`` (the squared distance
    from the mean in grid steps, times n²), and for each component, strongest first,
    ``whitened`` (the place on it) and ``explained`` (its share of the variance), with
    ``identity_error``, how far the whitened vectors are from being uncorrelated and
    of unit variance. There are fewer components if the vectors vary in fewer ways,
    and none if all are equal.

    Vectors that are missing, empty or hold missing or infinite entries are left out, and so
    are those that don't have the most common length. Repeated rows each get their
    place. Other columns pass through; one named ``whitening`` is replaced.
    """
    # The row travels as one column, so its names can't clash with those used here.
    placed = vectors.select(F.struct("*").alias("row"), grid_vector(F.col(column)).alias("grid")).where("grid IS NOT NULL")
    fit = stored(placed.select("grid").distinct())
    lengths = fit.groupBy(F.size("grid").alias("size")).count()
    size = (lengths.orderBy(F.desc("count"), F.desc("size")).first() or [0])[0]
    n, sums, matrix = scatter(fit.where(F.size("grid") == size), size) if size else (0, np.zeros(0, object), None)
    found = largest_components(vectors.sparkSession, matrix, components) if size else []
    whitening = Whitening(n, sums, found, int(matrix.trace()) if size else 0)
    shared = vectors.sparkSession.sparkContext.broadcast(whitening)
    error = _identity_error(fit.where(F.size("grid") == size), shared, size) if found else 0.0

    @F.arrow_udf(f"struct<{_RESULT}>")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            deltas = shared.value.deltas(_rows(batch, size))
            whitened = shared.value.project(deltas)
            ends = np.arange(len(whitened) + 1, dtype=np.int32) * whitened.shape[1]
            axes = pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))
            yield pa.StructArray.from_arrays([shared.value.deviations(deltas), axes], ["deviation", "whitened"])

    result = F.struct(
        F.lit(n).cast("long").alias("n"),
        F.col("placed.deviation").alias("deviation"),
        F.col("placed.whitened").alias("whitened"),
        F.lit(whitening.explained).cast("array<double>").alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
    kept = [F.col("row")[name].alias(name) for name in vectors.columns if name != "whitening"]
    return placed.where(F.size("grid") == size).withColumn("placed", place("grid")).select(*kept, result.alias("whitening"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for every usable embedding and component, with the embedding's place on it."""
    placed = whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    fitted = F.col("whitening")
    return placed.select("vec_id", "whitening", F.posexplode("whitening.whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        fitted.n.alias("n"),
        fitted.deviation.try_cast("long").alias("deviation"),
        "whitened",
        F.get(fitted.explained, F.col("at")).alias("explained"),
        fitted.identity_error.alias("identity_error"),
    )
