"""Whitening of embeddings: leading principal components, each scaled to variance 1.

Vectors are held in whole steps of 1/256, so that sums, distances and the test
for equal vectors are exact in any order of the rows. The components are fitted
on every distinct vector once, however often it occurs. Spark adds up the means
and then the products of centred vectors; only the dimension's square reaches
the driver, which finds the leading eigenpairs (see payrisk.llm.eigen). They
are broadcast and applied to all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.eigen import EPS, leading_pairs
from payrisk.llm.frames import read_table
from payrisk.sources.steps import settle

STEPS = 256
COMPONENTS = 4


@dataclass(frozen=True)
class Whitening:
    """A fitted projection: whitened = (x - sums / n) @ axes, for x in whole steps.

    explained is each component's share of the total variance. identity_error
    is the largest difference between the whitened vectors' covariance and the
    identity, measured over the distinct vectors.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0


def stepped(vectors: DataFrame, column: str = "embedding", steps: int = STEPS) -> DataFrame:
    """vec_id and x, the vector in whole steps, rounded down.

    Rows whose vector is null or empty, or holds a null, NaN or infinite entry
    or one of 2^31 steps or more, are left out.
    """
    whole = F.transform(vectors[column], lambda c: F.floor(c.cast("double") * steps))
    usable = F.forall(vectors[column], lambda c: F.coalesce(F.abs(c.cast("double")) < 2**31 / steps, F.lit(False)))
    rows = vectors.where(usable & (F.size(vectors[column]) > 0))
    return rows.select(vectors["vec_id"].alias("vec_id"), whole.cast("array<int>").alias("x"))


def _matrix(column: pa.ListArray) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _products(fit: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the fit list's centred vectors, or of their projections on `axes`."""
    size = len(sums) if axes is None else axes.shape[1]
    rows, columns = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch.column(0)) - sums / n
                centred = centred if axes is None else centred @ axes
                total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(columns), pa.array(total[rows, columns])], names=["i", "j", "v"])

    found = fit.mapInArrow(run, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    out = np.zeros((size, size))
    for r in found:
        out[r["i"], r["j"]] = out[r["j"], r["i"]] = r["v"] / n
    return out


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct x of rows; None without any.

    If vectors differ in length, the length with the most distinct vectors
    counts, the longer one of two equally frequent ones. Components without
    variance are left out.
    """
    fit = settle(rows.select("x").distinct())
    totals = fit.select(F.size("x").alias("size"), F.posexplode("x").alias("at", "step"))
    totals = totals.groupBy("size", "at").agg(F.count("*").alias("n"), F.sum("step").alias("total")).collect()
    if not totals:
        return None
    n, size = max((r["n"], r["size"]) for r in totals)
    sums = np.array([r["total"] for r in sorted(totals, key=lambda r: r["at"]) if r["size"] == size], dtype=np.int64)
    fit = fit.where(F.size("x") == size)
    covariance = _products(fit, n, sums)
    values, vectors = leading_pairs(covariance, components)
    real = values > 8 * size * EPS * max(float(np.trace(covariance)), 1e-300)
    axes = vectors[:, real] / np.sqrt(values[real])
    error = float(np.abs(_products(fit, n, sums, axes) - np.eye(axes.shape[1])).max()) if real.any() else 0.0
    return Whitening(n, sums, axes, values[real] / max(float(np.trace(covariance)), 1e-300), error)


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, whitened (array of doubles) and deviation for every row of the model's length.

    deviation is the exact sum over dimensions of (n * x - sums)^2, null if it
    has more than 38 digits.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        n, squares, top = int(m.n), sum(int(s) ** 2 for s in m.sums), 10**38
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1)).astype(np.int64)
            exact = x if np.abs(x).max() < 2**20 and n < 2**28 else x.astype(object)
            own, cross = (exact * exact).sum(axis=1), (exact * m.sums.astype(exact.dtype)).sum(axis=1)
            far = [n * n * int(a) - 2 * n * int(b) + squares for a, b in zip(own, cross)]
            white = (x - m.sums / n) @ m.axes
            ends = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())),
                    pa.array([Decimal(f) if f < top else None for f in far], pa.decimal128(38, 0)),
                ],
                names=["vec_id", "whitened", "deviation"],
            )

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.where(F.size("x") == len(model.sums)).mapInArrow(run, f"vec_id {kind}, whitened array<double>, deviation decimal(38,0)")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per usable embedding and component, with the component's share of the variance.

    deviation is null where it does not fit a long.
    """
    rows = stepped(read_table(spark, tables_dir, "embeddings"))
    model = fit_whitening(rows)
    if model is None:
        model = Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    shares = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    found = whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.element_at(shares, F.col("at") + 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
