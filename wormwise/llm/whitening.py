"""Whitening of embeddings with covariances taken from variances alone.

The variance of a sum of two dimensions holds their covariance:
``var(a + b) = var(a) + var(b) + 2 cov(a, b)``. So the tasks only add up
squares of centred whole numbers, for every dimension and every sum of two,
which is exact in any order. The covariance matrix made from them is small
and is decomposed on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wormwise.llm.inner_product import quantized
from wormwise.storage import materialize

#: Whole numbers stand for components: 64 steps a unit, moved to be positive.
STEPS, OFFSET = 64, 1_000_000
#: Rows handled at once.
ROWS = 4_096


class Whitening(NamedTuple):
    n: int  # vectors that it was learned from
    sums: list[int]  # of each dimension
    axes: np.ndarray  # unit eigenvectors as columns, the strongest first
    values: np.ndarray  # their eigenvalues
    explained: np.ndarray  # their shares of the whole variance


def whole(vector: Column) -> Column:
    """Components as whole numbers; null if the vector or one of them is null or not finite."""
    return F.transform(quantized(vector, STEPS), lambda v: v + OFFSET)


def _matrices(batches: Iterator[pa.RecordBatch], size: int, middle: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors less ``middle``; absent components are those of 0."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            own = batch.slice(at, ROWS)
            lengths = np.diff(own["x"].offsets.to_numpy())
            out = np.full((len(own), size), OFFSET, np.int64)
            out[np.arange(size) < lengths[:, None]] = own["x"].flatten().to_numpy()
            out -= middle
            # Sums of squares of a slice fit 64 bits, unless a component is huge: Python's numbers then take over.
            yield own, out if np.abs(out).max(initial=0) < 1 << 24 else out.astype(object)


def _totals(rows: DataFrame, cells: int, add) -> list:
    """Sums over all rows of the ``cells`` numbers that ``add`` makes of each matrix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, object)
        for numbers in add(batches):
            total += numbers
        yield pa.RecordBatch.from_pydict({"cell": np.arange(cells), "sum": pa.array(total.tolist(), pa.decimal128(38, 0))})

    totals = [0] * cells
    for r in rows.mapInArrow(run, "cell long, sum decimal(38,0)").groupBy("cell").agg(F.sum("sum").alias("sum")).collect():
        totals[r["cell"]] = int(r["sum"])
    return totals


def learn(vectors: DataFrame) -> Whitening:
    """The whitening of rows with a column ``x`` of whole numbers."""
    n, size = vectors.agg(F.count("*"), F.max(F.size("x"))).first()
    size = size or 0
    zero = np.zeros(size, np.int64)

    def plain(batches):
        for _, x in _matrices(batches, size, zero):
            yield x.sum(0)

    sums = _totals(vectors, size, plain)
    middle = np.array([round(s / n) for s in sums], np.int64)
    left, right = np.triu_indices(size, 1)

    def squares(batches):
        for _, x in _matrices(batches, size, middle):
            pairs = [((x[:, i:i + 1] + x[:, i + 1:]) ** 2).sum(0) for i in range(size)]
            yield np.concatenate([(x ** 2).sum(0), *pairs])

    totals = _totals(vectors, size + len(left), squares)
    # What the whole number nearest the mean leaves of it is taken off here: n * n * variance, exact.
    rest = [s - n * int(m) for s, m in zip(sums, middle)]
    single = [n * t - r * r for t, r in zip(totals, rest)]
    covariance = np.diag([v / (n * n) for v in single]) if size else np.zeros((0, 0))
    for i, j, t in zip(left.tolist(), right.tolist(), totals[size:]):
        of_sum = n * t - (rest[i] + rest[j]) ** 2
        covariance[i, j] = covariance[j, i] = (of_sum - single[i] - single[j]) / (2 * n * n)
    values, axes = np.linalg.eigh(covariance) if size else (np.zeros(0), covariance)
    values, axes = values[::-1], axes[:, ::-1]
    varied = values > 1e-12 * max(values.sum(), 1e-300)
    return Whitening(n, sums, axes[:, varied], values[varied], values[varied] / max(values.sum(), 1e-300))


def apply(vectors: DataFrame, model: Whitening, components: int) -> DataFrame:
    """Adds to ``id`` and ``x`` rows: ``deviation``, the exact squared distance from the mean times ``n * n``, and ``whitened``."""
    n, size = model.n, len(model.sums)
    middle = np.array([round(s / n) for s in model.sums], np.int64)
    rest = np.array([s - n * int(m) for s, m in zip(model.sums, middle)], np.int64)
    turn = model.axes[:, :components] / np.sqrt(model.values[:components])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, x in _matrices(batches, size, middle):
            whitened = (x - rest / n).astype(float) @ turn
            # The square of n * x - rest, whose parts fit 64 bits where the whole may not.
            far = n * n * (x ** 2).sum(1).astype(object) - 2 * n * (x @ rest).astype(object) + sum(int(r) ** 2 for r in rest)
            ends = pa.array(np.arange(len(own) + 1) * turn.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([own["id"], pa.array(far.tolist(), pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, whitened.ravel())],
                                             ["id", "deviation", "whitened"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "x").mapInArrow(run, f"id {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, n: int, components: int) -> float:
    """The largest difference between the covariance of the ``whitened`` arrays and the identity."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components + 1, components))
        for batch in batches:
            y = batch["whitened"].flatten().to_numpy().reshape(len(batch), components)
            total += np.vstack([y.sum(0), y.T @ y])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "sum": total.ravel()})

    found = whitened.select("whitened").mapInArrow(products, "cell long, sum double").groupBy("cell").agg(F.sum("sum").alias("sum")).toPandas()
    totals = found.sort_values("cell")["sum"].to_numpy().reshape(components + 1, components) / n
    return float(np.abs(totals[1:] - np.outer(totals[0], totals[0]) - np.eye(components)).max(initial=0))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32) -> tuple[DataFrame, Whitening, float]:
    """Each vector's ``whitened`` coordinates and ``deviation``, with the model and the error of the whitened covariance.

    Vectors that are null or hold a null or non-finite component are left
    out. Shorter vectors count as ending in zeros. Directions without variance give no component, so there may be
    fewer than asked for, and equal vectors alone give none. Rows are taken as
    they are: repeated ones count as often, null ids too. An empty table gives
    no rows.
    """
    rows = vectors.select(F.col(id_col).alias("id"), whole(F.col(vector_col)).alias("x")).where("x is not null")
    model = learn(rows)
    if not model.n:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("decimal(38,0)").alias("deviation"), F.array().cast("array<double>").alias("whitened")), model, 0.0
    components = min(components, len(model.values))
    done = materialize(apply(rows, model, components))
    return done.withColumnRenamed("id", id_col), model, identity_error(done, model.n, components)
