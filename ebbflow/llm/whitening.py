"""Whitening of embeddings: uncorrelated components of equal variance, strongest first.

1. The sum of each dimension, exact over integers.
2. The covariance of the centred vectors. Each task adds up its own share as one
   small matrix; Spark deals the rows of these matrices out and adds them up.
3. The leading eigenvectors, on the driver: their cost depends on the number of
   dimensions, not on that of vectors.
4. Every vector is projected on them, in one pass without a shuffle.

The driver only ever holds matrices of dimensions by dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.eigen import leading_eigenpairs
from ebbflow.llm.shared import schema_with

#: Components with less than this share of all variance are noise of the arithmetic and can't be scaled to variance one.
LEAST_SHARE = 1e-10
#: Larger entries are no sensible embedding, and integers made of them would overflow.
LARGEST = 2.0**40


@dataclass
class Whitening:
    """``n`` fitted vectors with their ``sums``, and components as columns, scaled so that projections have variance one."""

    n: int
    sums: np.ndarray
    scaled: np.ndarray
    explained: list[float]

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.scaled


def on_grid(vectors: DataFrame, column: str = "embedding", steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``vectors`` with ``x``, the entries of ``column`` as integers: ``floor(steps * entry) + offset``.

    Rows whose vector is null, or holds an entry that is null, not finite or
    beyond 2**40, are left out. So are vectors of another length than most
    (of equals the shorter) and empty ones. A column ``x`` is replaced.
    """
    usable = vectors.where(F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False))))
    lengths = usable.groupBy(F.size(column).alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").first()
    length = max(lengths.length, 1) if lengths else 1
    return usable.where(F.size(column) == length).withColumn("x", F.transform(column, lambda c: F.floor(c.cast("double") * steps) + offset))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _dimension_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, sums = 0, None
    for batch in batches:
        if len(batch):
            own = _matrix(batch.column(0)).sum(axis=0)
            n, sums = n + len(batch), own if sums is None else sums + own
    if n:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(np.full(len(sums), n)), pa.array(sums)], ["dimension", "n", "total"])


def _add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, values in zip(batch.column(0).to_pylist(), _matrix(batch.column(1)) if len(batch) else ()):
            sums[k] = sums[k] + values if k in sums else values
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([v.tolist() for v in sums.values()])], ["row", "sums"])


def mean_products(vectors: DataFrame, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance of ``centred(x)`` over all ``n`` rows of ``vectors``, a matrix of dimensions by dimensions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                d = centred(_matrix(batch.column(0)))
                total = d.T @ d if total is None else total + d.T @ d
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total.tolist())], ["row", "sums"])

    schema = "row int, sums array<double>"
    rows = vectors.select("x").mapInArrow(run, schema).repartition("row").mapInArrow(_add_rows, schema).collect()
    return np.array([r.sums for r in sorted(rows)]) / n


def fit_whitening(vectors: DataFrame, count: int = 32) -> Whitening | None:
    """Up to ``count`` components of ``x`` (an array of longs, all of one length) over all ``vectors``; None if there are none.

    Components without variance are left out, so equal vectors have none.
    """
    totals = vectors.select("x").mapInArrow(_dimension_sums, "dimension long, n long, total long")
    sums = totals.groupBy("dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dimension").collect()
    if not sums:
        return None
    model = Whitening(sums[0].n, np.array([r.total for r in sums]), np.zeros((len(sums), 0)), [])
    covariance = mean_products(vectors, model.n, model.centred)
    values, components = leading_eigenpairs(covariance, count)
    kept = values > LEAST_SHARE * np.trace(covariance)
    model.scaled = components[:, kept] / np.sqrt(values[kept])
    model.explained = (values[kept] / np.trace(covariance)).tolist()
    return model


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the projected ``vectors`` is from the identity, at its worst entry."""
    if not model.explained:
        return 0.0
    return float(np.abs(mean_products(vectors, model.n, model.project) - np.eye(len(model.explained))).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, one number for each component, and ``deviation``.

    ``deviation`` is the squared distance from the mean times ``model.n`` squared,
    an exact integer; it is null if it does not fit a long. Columns of these
    names are replaced.
    """
    vectors = vectors.drop("whitened", "deviation")
    names = vectors.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(names.index("x"))) if len(batch) else np.zeros((0, len(model.sums)), dtype=np.int64)
            apart = model.n * x - model.sums
            # Sums of squares wrap around in 64 bits, which changes nothing where the true sum fits.
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            projected = model.project(x)
            bounds = pa.array(np.arange(len(x) + 1) * projected.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(bounds, pa.array(projected.ravel())), deviation], [*names, "whitened", "deviation"])

    return vectors.mapInArrow(run, schema_with(vectors, {"whitened": "array<double>", "deviation": "long"}))


def whitened_embeddings(spark: SparkSession, data_dir: str, count: int = 32) -> DataFrame:
    """Every usable embedding on the leading components of all of them, one row for each component."""
    vectors = on_grid(spark.read.parquet(f"{data_dir}/embeddings.parquet")).select("vec_id", "x")
    model = fit_whitening(vectors, count)
    if model is None:
        model = Whitening(0, np.zeros(0, dtype=np.int64), np.zeros((0, 0)), [])
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit(model.explained) if model.explained else F.array(F.lit(0.0)), F.col("place") + 1).alias("explained"),
        F.lit(identity_error(vectors, model)).alias("identity_error"),
    )
