"""Whitened embeddings: decorrelated components of unit variance, fitted on weighted distinct vectors.

Vectors become whole numbers on a fixed grid, so equal ones can be grouped and
sums are exact.  Each distinct vector counts as often as it occurs; the
covariance is summed over centred vectors, the top components come from its
eigenvectors, every distinct vector is whitened once, and a join gives all its
copies the result.  The driver sees sums per dimension and pair of dimensions
only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.common import stored
from erpflow.sources.tables import read_table

GRID, SHIFT = 64, 1_000_000


def grid_vector(vector: str) -> Column:
    """Each entry c as floor(64 c) + 1,000,000; NULL where the vector or an entry is missing or not finite."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return F.when(usable, F.transform(entries, lambda c: F.floor(c * GRID) + SHIFT))


def matrix(batch: pa.RecordBatch, column: str, size: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def summed_products(rows: DataFrame, column: str, size: int, means: np.ndarray) -> np.ndarray:
    """Weighted sum of the outer products of centred vectors: each task adds up its own, Spark adds the tasks' sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = matrix(batch, column, size) - means
            total += centred.T @ (centred * batch.column("weight").to_numpy()[:, None])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["at", "value"])

    sums = rows.select(column, "weight").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size * size)
    out[sums["at"].to_numpy()] = sums["value"].to_numpy()
    return out.reshape(size, size)


def components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors in columns, each with its largest entry positive; none without variance."""
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:most]
    order = order[values[order] > 1e-12 * max(values.max(initial=0), 1e-300)]
    vectors = vectors[:, order]
    return values[order], vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(order))])


def exact_deviation(vectors: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Per vector, the sum over dimensions of (n x - S)^2; fails loudly where that doesn't fit 64 bits."""
    away = vectors * n - sums
    if np.abs(away).max(initial=0).astype(float) ** 2 * vectors.shape[1] < 2 ** 62:
        return pa.array((away ** 2).sum(1))
    return pa.array([sum(int(a) ** 2 for a in row) for row in away], pa.int64())


def whiten(vectors: DataFrame, vector: str = "embedding", most: int = 32) -> DataFrame:
    """Whitened components of every usable vector.

    ``vectors`` has ``vec_id`` and the array column ``vector``; other columns
    are ignored.  Rows whose vector is missing, empty or holds missing or
    non-finite entries are dropped, and so are vectors of another length than
    the most frequent one (the longer, if two are).  All others are fitted and
    returned, repeated rows each: vec_id, component (from 1, by falling
    variance, at most ``most``; those without variance are left out), n
    (vectors fitted), deviation, whitened, explained (share of the variance)
    and identity_error (largest departure of the whitened covariance from the
    identity).
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), grid_vector(vector).alias("x")).where(F.size("x") > 0)
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = (lengths["size"], lengths["count"]) if lengths else (1, 0)
    rows = rows.where(F.size("x") == size)
    distinct = stored(rows.groupBy("x").agg(F.count("*").alias("weight")), "distinct-vectors")

    sums = np.zeros(size, np.int64)
    per_dimension = distinct.select("weight", F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum(F.col("value") * F.col("weight")).alias("sum")).toArrow()
    sums[per_dimension["at"].to_numpy()] = per_dimension["sum"].to_numpy()
    means = sums / max(n, 1)
    covariance = summed_products(distinct, "x", size, means) / max(n, 1)
    values, directions = components(covariance, most)
    count = len(values)
    scaled = directions / np.sqrt(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch, "x", size)
            white = ((x * n - sums) / max(n, 1)) @ scaled
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("weight"), exact_deviation(x, n, sums),
                 pa.ListArray.from_arrays(np.arange(0, white.size + 1, count or 1, dtype=np.int32)[:len(x) + 1] if count else np.zeros(len(x) + 1, np.int32), white.ravel())],
                ["x", "weight", "deviation", "white"])

    white = stored(distinct.mapInArrow(run, "x array<long>, weight long, deviation long, white array<double>"), "whitened-vectors")
    products = summed_products(white, "white", count, np.zeros(count)) / max(n, 1) if count else np.zeros((0, 0))
    error = float(np.abs(products - np.eye(count)).max(initial=0))
    explained = F.lit((values / max(np.trace(covariance), 1e-300)).tolist()).cast("array<double>")
    return (rows.join(white.select("x", "deviation", "white"), "x")
            .select("vec_id", "deviation", explained.alias("shares"), F.posexplode("white").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get("shares", F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def run_whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whiten(read_table(spark, root, "embeddings"))
