"""Whitened embeddings from an exact covariance, by polarisation.

The covariance of two values follows from variances alone: var(a + b) = var(a) + var(b) + 2 cov(a, b).
So the tasks add up squares only, one for every dimension and one for the sum of every pair of
dimensions. Entries are whole numbers, centred on the whole part of their mean before they are
squared; the sums are exact, and so is the covariance, in whatever order the parts arrive. What
comes back to the driver grows with the square of the dimensions, never with the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.sources.storage import cut_lineage

#: An entry c becomes the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Entries of this size and more can't be held so and count as non-finite.
LARGEST = 2.0**30
#: Components that each vector is projected on, and vectors that are squared at a time.
COMPONENTS, ROWS = 8, 2048
TOTAL = pa.decimal128(38, 0)


@dataclass(frozen=True)
class Whitening:
    """What is known of all vectors of one length.

    ``centre`` holds the whole part of each mean and ``rest`` what n times the mean has beyond it.
    ``directions`` are unit eigenvectors, one a row, by falling eigenvalue ``spread``.
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    spread: np.ndarray
    trace: float


def fixed_point(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The usable vectors of a column by length: the length, their places, and their whole numbers."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]).tolist():
        at = np.flatnonzero(sizes == size)
        c = entries[starts[at][:, None] + np.arange(size)]
        usable = (np.abs(c) < LARGEST).all(1)
        yield size, at[usable], np.floor(SCALE * c[usable]).astype(np.int64) + SHIFT


def exact(x: np.ndarray, factor: int = 1) -> np.ndarray:
    """``x`` in a type that holds the sum of all products of two entries, or of an entry and ``factor``."""
    top = 2 * int(np.abs(x).max(initial=0))
    return x if top * max(top, factor) * x.size < 2**63 else x.astype(object)


def pair_squares(y: np.ndarray) -> np.ndarray:
    """Summed squares of every dimension, then of the sum of every pair of dimensions (i < j, by i)."""
    y = exact(np.ascontiguousarray(y.T))
    return np.concatenate([(y * y).sum(1), *(((pair := y[i + 1:] + y[i]) * pair).sum(1) for i in range(len(y) - 1))])


def _totals(vectors: DataFrame, column: str, measure: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, list[int]]:
    """Whole-number sums of what ``measure`` gives for the vectors of each length."""
    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, x in fixed_point(batch.column(0)):
                for at in range(0, len(x), ROWS):
                    sums[size] = sums.get(size, 0) + measure(size, x[at:at + ROWS]).astype(object)
        for size, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(total), size)), pa.array(np.arange(len(total))), pa.array(total.tolist(), TOTAL)], ["size", "place", "total"])

    found = vectors.select(column).mapInArrow(partial, "size long, place long, total decimal(38,0)")
    out: dict[int, list[int]] = {}
    for row in sorted(found.groupBy("size", "place").agg(F.sum("total").alias("total")).collect()):
        out.setdefault(row["size"], []).append(int(row["total"]))
    return out


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> dict[int, Whitening]:
    """A whitening for each length of vector that occurs; vectors with null or non-finite entries take no part."""
    sums = _totals(vectors, column, lambda _, x: np.concatenate(([len(x)], x.sum(0))))
    centres = {size: np.array([s // n for s in total]) for size, (n, *total) in sums.items()}
    squares = _totals(vectors, column, lambda size, x: pair_squares(x - centres[size]))
    found = {}
    for size, (n, *total) in sums.items():
        rest = [s % n for s in total]
        first, second = np.triu_indices(size, 1)
        # n squared times each variance, still in whole numbers.
        single = [n * q - r * r for q, r in zip(squares[size], rest, strict=False)]
        covariance = np.diag([v / n**2 for v in single])
        for i, j, q in zip(first.tolist(), second.tolist(), squares[size][size:], strict=True):
            covariance[i, j] = covariance[j, i] = (n * q - (rest[i] + rest[j]) ** 2 - single[i] - single[j]) / (2 * n**2)
        values, directions = np.linalg.eigh(covariance)
        found[size] = Whitening(n, centres[size], np.array(rest), directions[:, ::-1].T[:components].copy(), values[::-1][:components].copy(), float(np.trace(covariance)))
    return found


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS,
           fitted: dict[int, Whitening] | None = None) -> DataFrame:
    """``row``, a struct of all other columns, and for each usable vector ``size``, ``n``, ``deviation``, ``whitened`` and ``explained``.

    ``whitened`` has a value for each component: the vector less the mean, projected and brought to
    variance 1. It is null where a component has no variance, as when all vectors are alike.
    ``explained`` is each component's share of the whole variance. ``deviation`` is the sum of
    (n * entry - sum of entries) squared over the dimensions, exact. Rows whose vector is null,
    empty, or has null or non-finite entries are left out; repeated rows count and return as
    often as they occur. Vectors of different lengths have a covariance each.
    """
    fitted = fit_whitening(vectors, column, components) if fitted is None else fitted
    rows = vectors.select(F.struct(*(F.col(f"`{c}`") for c in vectors.columns if c != column)).alias("row"), F.col(column).alias("vector"))

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, at, x in fixed_point(batch.column(1)):
                model, k = fitted[size], min(components, size)
                y = x - model.centre
                real = model.spread > model.spread.max() * size * np.finfo(float).eps
                scaled = model.directions / np.sqrt(np.where(real, model.spread, np.nan))[:, None]
                z = (y - model.rest / model.n) @ scaled.T
                whole = exact(y, model.n)
                square, cross = (whole * whole).sum(1).tolist(), (whole * model.rest).sum(1).tolist()
                rest = sum(r * r for r in model.rest.tolist())
                deviation = [model.n * (model.n * q - 2 * c) + rest for q, c in zip(square, cross, strict=True)]
                lists = lambda values: pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * k, pa.array(values.ravel(), mask=np.isnan(values.ravel())))
                share = model.spread / model.trace if model.trace > 0 else np.full(k, np.nan)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(at)), pa.array(np.full(len(at), size)), pa.array(np.full(len(at), model.n)), pa.array(deviation, TOTAL),
                    lists(z), lists(np.tile(share, (len(at), 1)))], ["row", "size", "n", "deviation", "whitened", "explained"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(project, f"row {kind}, size long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>")


def identity_error(whitened: DataFrame, components: int = COMPONENTS) -> float | None:
    """How far the covariance of whitened vectors is from the identity: its largest absolute difference (null without vectors)."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    value = lambda i: F.get("whitened", F.lit(i))
    differences = [F.abs(F.covar_pop(value(i), value(j)) - float(i == j)) for i, j in pairs]
    return whitened.groupBy("size").agg(F.greatest(*differences).alias("error")).agg(F.max("error")).first()[0]


def whitened_components(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """A row for each usable vector and component, numbered from 1, with the identity error of all."""
    found = cut_lineage(whiten(vectors, column, components), "whitened")
    return found.select("row", "n", "deviation", F.posexplode(F.arrays_zip("whitened", "explained"))).select(
        "row", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained",
        F.lit(identity_error(found, components)).cast("double").alias("identity_error"))
