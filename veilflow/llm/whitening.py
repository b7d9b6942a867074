"""Whitening embeddings: projections on the main directions of their spread, each with variance one.

Entries are stored as whole steps of 1/64, so sums are exact whatever the
order of the rows.  Each distinct vector counts once in the fit.  Tasks sum
the scatter of the centred vectors, and the driver receives only a square
matrix as wide as a vector.  A pivoted Cholesky factor of that matrix is
rotated until its columns are orthogonal (one-sided Jacobi): their squared
lengths are then the variances and their directions the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilflow.llm.files import stored
from veilflow.sources.tables import read_table

STEPS, ZERO = 64, 1_000_000
# Entries are held within this many steps of zero, which keeps exact sums of four billion vectors within 64 bits.
FAR = 1 << 31
ROWS = 1000
MAX_SWEEPS = 60


def cholesky(matrix: np.ndarray) -> np.ndarray:
    """The factor L of a positive semidefinite matrix L L', its largest remaining pivot first.

    It has a column for each direction with more variance than rounding explains.
    """
    rest, factor, done = matrix.diagonal().copy(), np.zeros(matrix.shape), []
    least = len(matrix) * np.finfo(float).eps * rest.max(initial=0)
    while len(done) < len(matrix) and rest.max() > least:
        pivot, known = int(rest.argmax()), factor[:, :len(done)]
        column = (matrix[:, pivot] - known @ known[pivot]) / rest[pivot] ** 0.5
        column[done] = 0
        factor[:, len(done)] = column
        rest -= column ** 2
        done.append(pivot)
        rest[done] = 0
    return factor[:, :len(done)]


def rotated(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns turned in pairs until all are orthogonal.

    Columns meet as in a tournament, so half of them turn at a time and each
    pair once in a sweep.
    """
    width = factor.shape[1] + factor.shape[1] % 2
    a = np.zeros((len(factor), width))
    a[:, :factor.shape[1]] = factor
    players, tolerance = np.arange(width), len(factor) * np.finfo(float).eps
    for _ in range(MAX_SWEEPS):
        worst = 0.0
        for _ in range(width - 1):
            left, right = players[:width // 2], players[:width // 2 - 1:-1]
            x, y = a[:, left], a[:, right]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            lean = np.abs(xy) / np.maximum(np.sqrt(xx * yy), np.finfo(float).tiny)
            worst = max(worst, lean.max())
            gap = (yy - xx) / np.where(lean > tolerance, 2 * xy, 1)
            tangent = np.where(lean > tolerance, np.where(gap < 0, -1, 1) / (np.abs(gap) + np.hypot(1, gap)), 0)
            cosine = 1 / np.hypot(1, tangent)
            a[:, left], a[:, right] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            players = np.concatenate([players[:1], np.roll(players[1:], 1)])
        if worst <= tolerance:
            break
    return a[:, :factor.shape[1]]


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances, falling, and unit components (as columns), each with its largest entry positive."""
    columns = rotated(cholesky(covariance))
    lengths = np.sqrt((columns ** 2).sum(0))
    order = np.argsort(-lengths, kind="stable")
    components = columns[:, order] / lengths[order]
    signs = np.sign(components[np.abs(components).argmax(0), np.arange(components.shape[1])]) if len(order) else 1
    return lengths[order] ** 2, components * signs


@dataclass
class Whitening:
    """A fit over ``n`` distinct vectors: sums by dimension, variances, components and the total variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total: float

    def deviations(self, steps: np.ndarray) -> np.ndarray:
        """``n`` times each vector's distance from the mean, by dimension, exactly."""
        return self.n * steps - self.sums

    def project(self, steps: np.ndarray) -> np.ndarray:
        """Whitened coordinates of vectors."""
        return self.deviations(steps) / self.n @ self.components / np.sqrt(self.variances)


def in_steps(vector: Column, width: int) -> Column:
    """A vector's entries as whole steps; one shorter than ``width`` goes on with zeros."""
    steps = F.transform(vector, lambda c: F.greatest(F.lit(-FAR), F.least(
        F.lit(FAR), F.floor(c.cast("double") * STEPS))) + ZERO)
    return F.concat(steps, F.array_repeat(F.lit(ZERO).cast("long"), F.lit(width) - F.size(vector)))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of at most ``ROWS`` rows with their ``steps`` as a matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part, part.column("steps").flatten().to_numpy().reshape(part.num_rows, -1)


def summed(vectors: DataFrame, work: Callable[[np.ndarray], np.ndarray], side: int) -> np.ndarray:
    """The sum of the square matrices that ``work`` makes of vectors: by task, then by cell on the executors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((side, side))
        for _, steps in matrices(batches):
            total += work(steps)
        yield pa.RecordBatch.from_pydict({"cells": pa.array([total.ravel()], pa.list_(pa.float64()))})

    cells = vectors.mapInArrow(add, "cells array<double>").select(F.posexplode("cells").alias("at", "value"))
    total = np.zeros(side * side)
    for row in cells.groupBy("at").agg(F.sum("value").alias("value")).collect():
        total[row["at"]] = row["value"]
    return total.reshape(side, side)


def fit_whitening(vectors: DataFrame, most: int = 16) -> tuple[Whitening | None, float]:
    """Fit up to ``most`` components to the distinct ``steps`` of ``vectors``; also measure the result.

    The second value is the largest entry in which the covariance of the
    whitened vectors differs from the identity.  Directions without variance
    give no component.  Without any vector there is no fit.
    """
    distinct = stored(vectors.select("steps").distinct(), "distinct-vectors")
    found = distinct.select(F.posexplode("steps").alias("at", "value")).groupBy("at").agg(
        F.sum("value").alias("total"), F.count("*").alias("n")).orderBy("at").collect()
    if not found:
        return None, 0.0
    fit = Whitening(found[0]["n"], np.array([r["total"] for r in found]), np.ones(0), np.ones((len(found), 0)), 0.0)

    def scatter(steps: np.ndarray) -> np.ndarray:
        centred = fit.deviations(steps) / fit.n
        return centred.T @ centred

    covariance = summed(distinct, scatter, len(found)) / fit.n
    variances, components = principal_components(covariance)
    fit.variances, fit.components, fit.total = variances[:most], components[:, :most], float(covariance.trace())
    side = len(fit.variances)
    if not side:
        return fit, 0.0

    def spread(steps: np.ndarray) -> np.ndarray:
        white = fit.project(steps)
        return white.T @ white

    return fit, float(np.abs(summed(distinct, spread, side) / fit.n - np.eye(side)).max())


def exact_squares(deviations: np.ndarray) -> list[int | None]:
    """The sum of squares of each row of whole numbers; null beyond 64 bits."""
    if (deviations.astype(float) ** 2).sum(1).max(initial=0) < 2.0 ** 62:
        return (deviations * deviations).sum(1).tolist()
    sums = [sum(value * value for value in row) for row in deviations.tolist()]
    return [total if total < 1 << 63 else None for total in sums]


def whiten(embeddings: DataFrame, most: int = 16) -> DataFrame:
    """Whitened coordinates of the vectors in ``embeddings`` (vec_id, embedding).

    Returns a row for each vector and component: vec_id, component (from 1,
    by falling variance), n (distinct vectors), deviation (the squared
    distance from the mean times n squared, in steps), whitened, explained
    (the component's share of all variance) and identity_error.

    Null vectors and those with null or non-finite entries are left out.
    Repeated rows are returned each and count once in the fit; vectors of
    unequal length go on with zeros.  Other columns are not returned.  Where
    all vectors are equal there is no direction, hence no row.
    """
    rows = embeddings.select("vec_id", "embedding").filter(usable(F.col("embedding")))
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    rows = rows.select("vec_id", in_steps(F.col("embedding"), width).alias("steps"))
    fit, error = fit_whitening(rows, most)
    shared = embeddings.sparkSession.sparkContext.broadcast(fit)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, steps in matrices(batches):
            fit = shared.value
            yield pa.RecordBatch.from_arrays([
                part.column("vec_id"), pa.array(exact_squares(fit.deviations(steps)), pa.int64()),
                pa.array(list(fit.project(steps)), pa.list_(pa.float64()))], ["vec_id", "deviation", "white"])

    if fit is None or not len(fit.variances):
        rows = rows.limit(0)
    kind = rows.schema["vec_id"].dataType.simpleString()
    explained = F.array(*(F.lit(float(v / fit.total)) for v in fit.variances)) if fit else F.array(F.lit(0.0))
    return (rows.mapInArrow(project, f"vec_id {kind}, deviation long, white array<double>")
            .select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n if fit else 0).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all embeddings to 16 components."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
