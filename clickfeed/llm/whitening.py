"""Whitening of embeddings, with covariances recovered from variances of sums.

For two dimensions a and b, var(a + b) - var(a) - var(b) is twice their covariance.  So the job
sums one square for each dimension and one for each pair of dimensions, over whole numbers and
without rounding; the covariance matrix is put together from these sums and decomposed on the
driver.  Its size depends on the number of dimensions only.

Vectors are fixed-point: each entry is the largest whole number of 1/256 below it.  Equal
vectors count once when the components are fitted.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfeed.session import cut_lineage, table

#: Steps of the fixed-point entries in one unit.
STEPS = 256
#: Components that are returned.
COMPONENTS = 4
_MOST_EXACT = 1 << 62  # of a sum of squares in 64-bit integers


@dataclass
class Fit:
    """Moments of the fit list and its leading components, one per column of ``axes``."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Whole-number vectors, one per row, as coordinates of variance one."""
        middle = [s // self.n for s in self.sums]
        rest = np.array([(s - self.n * m) / self.n for s, m in zip(self.sums, middle)])
        return ((x - np.array(middle, dtype=np.int64)) - rest) @ self.axes / np.sqrt(self.variances)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fixed_point(vector: Column) -> Column:
    """The entries as whole numbers; null where the vector or an entry is null, infinite or no number."""
    usable = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _total(rows: DataFrame, work, size: int) -> list[int]:
    """Exact totals of the whole-number arrays that ``work`` returns for each batch of vectors."""
    def add(batches):
        sums = np.zeros(size, dtype=object)
        for batch in batches:
            if len(batch):
                sums += work(_matrix(batch.column(0)))
        yield pa.record_batch({"slot": pa.array(range(size), pa.int32()), "part": pa.array([str(s) for s in sums])})

    parts = rows.select("x").mapInArrow(add, "slot int, part string")
    found = parts.groupBy("slot").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    return [int(t) for _, t in sorted(found)] or [0] * size


def _pair_squares(y: np.ndarray) -> np.ndarray:
    """Sums of (y_a + y_b) squared for all a <= b, in that order."""
    d, largest = y.shape[1], int(np.abs(y).max(initial=0))
    if len(y) * (2 * largest) ** 2 > _MOST_EXACT:
        y = y.astype(object)
    columns = np.ascontiguousarray(y.T)
    return np.concatenate([((columns[a] + columns[a:]) ** 2).sum(axis=1) for a in range(d)]).astype(object)


def covariance(rows: DataFrame, dims: int) -> tuple[int, list[int], np.ndarray]:
    """Number, sums and covariance matrix of the whole-number vectors ``x`` of ``rows``.

    Sums are exact; each covariance is rounded once.
    """
    n, *sums = _total(rows, lambda x: np.append(len(x), x.astype(object).sum(axis=0)), dims + 1)
    middle = np.array([s // n for s in sums], dtype=np.int64)
    rest = [s - n * int(m) for s, m in zip(sums, middle)]  # what is left of the sums after centring
    squares = iter(_total(rows, lambda x: _pair_squares(x - middle), dims * (dims + 1) // 2))
    spread = {}  # n * n times the variance of a + b
    for a in range(dims):
        for b in range(a, dims):
            spread[a, b] = n * next(squares) - (rest[a] + rest[b]) ** 2
    matrix = np.zeros((dims, dims))
    for a, b in spread:
        # The variance of a + a is four times that of a.
        twice = spread[a, b] - Fraction(spread[a, a] + spread[b, b], 4)
        matrix[a, b] = matrix[b, a] = float(twice / (2 * n * n))
    return n, sums, matrix


def fit_components(rows: DataFrame, dims: int, components: int = COMPONENTS) -> Fit:
    """The leading components of the vectors ``x``; those without variance are left out."""
    n, sums, matrix = covariance(rows, dims)
    values, axes = np.linalg.eigh(matrix)
    values, axes = values[::-1], axes[:, ::-1]
    kept = np.flatnonzero(values > values[0] * dims * np.finfo(float).eps)[:components]
    return Fit(n, sums, axes[:, kept], values[kept], values[kept] / np.trace(matrix))


def _identity_error(rows: DataFrame, fit: Fit) -> float:
    """Largest difference between the covariance of the whitened fit list and the identity."""
    k = len(fit.variances)

    def add(batches):
        sums, products = np.zeros(k), np.zeros((k, k))
        for batch in batches:
            if len(batch):
                w = fit.whiten(_matrix(batch.column(0)))  # centred by the exact mean
                sums += w.sum(axis=0)
                products += w.T @ w
        yield pa.record_batch({"slot": pa.array(range(k + k * k), pa.int32()),
                               "part": pa.array(np.append(sums, products))})

    parts = rows.select("x").mapInArrow(add, "slot int, part double").groupBy("slot").agg(F.sum("part"))
    total = np.array([v for _, v in sorted(parts.collect())]) / fit.n
    mean, second = total[:k], total[k:].reshape(k, k)
    return float(np.abs(second - np.outer(mean, mean) - np.eye(k)).max())


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component.

    Returns ``key``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (sum over dimensions of the squared distance of n times the entry from the
    sum of the fit list, exact), ``whitened`` (the coordinate, scaled to variance one),
    ``explained`` (share of the component in the whole variance) and ``identity_error``.

    Left out are vectors that are null or empty, that hold a null, infinite or undefined entry,
    or whose length is not the most common one (of equally common ones the longest).  Rows
    that repeat a key are returned one by one.  Without variance, as for a single distinct
    vector, there are no components and no rows.
    """
    spark = vectors.sparkSession
    points = vectors.select(F.col(key).alias("key"), fixed_point(F.col(vector)).alias("x")).where("size(x) > 0")
    lengths = points.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).head()
    kind = vectors.schema[key].dataType.simpleString()
    schema = (f"`{key}` {kind}, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    if lengths is None:
        return spark.createDataFrame([], schema)
    dims = lengths["dims"]
    points = points.where(F.size("x") == dims)
    distinct = cut_lineage(points.select("x").distinct(), "distinct-vectors")
    fit = fit_components(distinct, dims, components)
    if not len(fit.variances):
        return spark.createDataFrame([], schema)
    error = _identity_error(distinct, fit)
    middle = [s // fit.n for s in fit.sums]
    rest = [s - fit.n * m for s, m in zip(fit.sums, middle)]

    def project(batches):
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column("x"))
            y = x - np.array(middle, dtype=np.int64)
            if max(int(np.abs(y).max()) ** 2, int(np.abs(y).max()) * fit.n) * dims > _MOST_EXACT:
                y = y.astype(object)
            k = len(fit.variances)
            yield pa.record_batch({
                "key": batch.column("key"),
                "squares": pa.array([str(v) for v in (y * y).sum(axis=1)]),
                "products": pa.array([str(v) for v in (y * np.array(rest)).sum(axis=1)]),
                "whitened": pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * k,
                                                     pa.array(fit.whiten(x).ravel()))})

    found = points.mapInArrow(project, f"key {kind}, squares string, products string, whitened array<double>")
    # n x - S = n y - r, where y is x less the whole part of the mean and r the rest of S.
    n, exact = F.lit(fit.n).cast("decimal(38,0)"), "decimal(38,0)"
    deviation = (n * (n * F.col("squares").cast(exact) - F.col("products").cast(exact) * 2).cast(exact)
                 + F.lit(sum(r * r for r in rest)).cast(exact)).cast(exact)
    rows = found.select("key", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    explained = F.get(F.array(*[F.lit(float(e)) for e in fit.explained]), F.col("at"))
    return rows.select(F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(fit.n).alias("n").cast("long"),
                       "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding in the first whitened components."""
    return (whiten(table(spark, data_dir, "embeddings"))
            .withColumn("deviation", F.col("deviation").cast("long")))
