"""Whitening of embeddings: directions of largest variance, scaled to variance one.

Statistics are taken over the distinct vectors. Each task reduces its centred
rows to one small triangle by QR, triangles are combined in a tree, and the
last one has the same right singular vectors as all the rows together.
Squaring the data into a covariance matrix first would cost half the digits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.bidiagonal import EPS, right_singular_vectors
from cairn.llm.vector_duplicates import is_finite_vector
from cairn.session import cut_lineage

FAN_IN = 32
# Components in steps beyond this are no embedding; sums of smaller ones fit 64 bits for a billion vectors.
LARGEST = 1 << 32


def quantised(embedding: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """Whole numbers ``floor(steps * x) + offset``; null for a vector that is null, empty or holds null,
    non-finite or absurdly large components."""
    fits = is_finite_vector(embedding) & F.forall(embedding, lambda x: F.abs(x.cast("double") * steps) < LARGEST)
    return F.when(fits, F.transform(embedding, lambda x: F.floor(x.cast("double") * steps) + F.lit(offset)))


@dataclass
class Whitening:
    """Statistics of the distinct vectors and their main directions, strongest first."""

    n: int
    sums: np.ndarray  # whole numbers, one for each dimension
    variances: np.ndarray
    directions: np.ndarray  # one column for each variance
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows less the mean; the whole part of the mean goes first, so no digit is lost."""
        return (x - self.sums // self.n) - self.sums % self.n / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)


def _rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, sums = 0, 0
    for batch in batches:
        if len(batch):
            x = _rows(batch["x"])
            n, sums = n + len(x), sums + x.sum(axis=0)
    if n:
        yield pa.RecordBatch.from_pydict({"n": [n], "sums": [sums]})


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The triangle R of a QR decomposition, square also for few rows."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((r.shape[1] - len(r), r.shape[1]))])


def _added(matrices: DataFrame, column: str, kind: str) -> np.ndarray:
    """Sum over the rows of an array column, entry by entry."""
    rows = matrices.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col").cast(kind).alias("total")).orderBy("pos").collect()
    return np.array([r["total"] for r in rows])


def fit_whitening(vectors: DataFrame, column: str = "x", components: int = 16) -> tuple[Whitening | None, DataFrame]:
    """The whitening of a column of whole-number vectors, and the distinct vectors ``x`` that it was fitted on.

    Null and empty vectors are left out, and so are those with another number
    of dimensions than most have. Directions without variance are no
    components. Without any vector there is no whitening.
    """
    x = F.col(column)
    lengths = vectors.where(x.isNotNull() & (F.size(x) > 0)).groupBy(F.size(x).alias("d")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("d")).first()
    d = usual["d"] if usual else 0
    distinct = cut_lineage(vectors.where(F.size(x) == d).select(x.cast("array<long>").alias("x")).distinct(), "distinct_vectors")
    if not d:
        return None, distinct
    sums = cut_lineage(distinct.mapInArrow(_sum_up, "n long, sums array<long>"), "vector_sums")
    n = sums.agg(F.sum("n")).first()[0]
    model = Whitening(n, _added(sums, "sums", "long"), np.empty(0), np.empty((d, 0)), 0.0)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((d, d))
        for batch in batches:
            if len(batch):
                r = _triangle(np.vstack([r, model.centred(_rows(batch["x"]))]))
        yield pa.RecordBatch.from_pydict({"r": [r.ravel()]})

    def combine(table: pa.Table) -> pa.Table:
        r = _triangle(np.vstack([m.reshape(d, d) for m in _rows(table["r"].combine_chunks())]))
        return pa.table({"part": table["part"][:1], "r": [r.ravel()]})

    triangles = distinct.mapInArrow(reduce_rows, "r array<double>").select(F.spark_partition_id().cast("long").alias("part"), "r")
    groups = distinct.rdd.getNumPartitions()
    while groups > 1:
        groups = math.ceil(groups / FAN_IN)
        triangles = triangles.withColumn("part", F.col("part") % groups).groupBy("part").applyInArrow(combine, "part long, r array<double>")
    r = np.array(triangles.first()["r"]).reshape(d, d)
    values, directions = right_singular_vectors(r, components)
    able = values > EPS * d * values.max()
    return Whitening(n, model.sums, values[able] / n, directions[:, able], float((r**2).sum() / n)), distinct


def _each(vectors: pa.Array, d: int, function) -> np.ndarray:
    """Results of ``function`` on the vectors with ``d`` dimensions, null for all others."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), d), False)
    out = np.full(len(vectors), None, object)
    if pc.any(fits).as_py():
        results = np.empty(pc.sum(fits).as_py(), object)
        results[:] = function(_rows(vectors.filter(fits)))
        out[fits.to_numpy(zero_copy_only=False)] = results
    return out


def whitened(model: Whitening, column: str = "x") -> Column:
    """One value for each component; null for a null vector or one with another number of dimensions."""
    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return pa.array(_each(vectors, len(model.sums), lambda x: list(model.whitened(x))), pa.list_(pa.float64()))

    return project(F.col(column))


def squared_deviation(model: Whitening, column: str = "x") -> Column:
    """Exact sum over dimensions of ``(n * x - sum)**2``; null where that exceeds 64 bits."""
    def exact(x: np.ndarray) -> list[int | None]:
        apart = (x - model.sums // model.n) * model.n - model.sums % model.n
        fits = (apart.astype(float)**2).sum(axis=1) < 2.0**63 * (1 - 1e-12)
        return [total if fit else None for total, fit in zip((apart * apart).sum(axis=1).tolist(), fits)]

    @F.arrow_udf("long")
    def deviation(vectors: pa.Array) -> pa.Array:
        return pa.array(_each(vectors, len(model.sums), exact), pa.int64())

    return deviation(F.col(column))


def identity_error(model: Whitening, distinct: DataFrame) -> float:
    """Largest absolute entry of the whitened vectors' covariance less the identity."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.variances),) * 2)
        for batch in batches:
            if len(batch):
                w = model.whitened(_rows(batch["x"]))
                total += w.T @ w
        yield pa.RecordBatch.from_pydict({"products": [total.ravel()]})

    total = _added(distinct.mapInArrow(products, "products array<double>"), "products", "double")
    return float(np.abs(total / model.n - np.eye(len(model.variances)).ravel()).max(initial=0))
