"""Centroid clustering of embeddings with tables of squared differences.

Components become integers, so a dimension of many vectors holds few different values.  For
each dimension a task tabulates the squared difference of every value that occurs to every
centroid, once a round; a vector's distances are then sums of table rows.  Tasks return sums
and counts for each centroid only, and all arithmetic is exact, so the result depends neither
on the order of rows nor on how they are stored.

Vectors of another length, and those with a null or non-finite component, are left out.
Components beyond ``LARGEST`` count as that value, so that a squared distance fits 64 bits.
With fewer vectors than clusters, each vector starts one; without vectors nothing is returned.
Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalscope.llm.shared import staged

LARGEST = 1 << 27
BLOCK_ROWS = 8192


def whole_components(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """vec_id and ``values``, the components times ``scale`` rounded down."""
    usable = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    values = F.transform("embedding", lambda x: F.greatest(F.least(
        F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    return vectors.where(usable).select("vec_id", values.alias("values"))


def nearest(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each row's nearest centroid (the smaller number of ties)."""
    distance = np.zeros((len(values), len(centroids)), np.int64)
    for d in range(values.shape[1]):
        occurring, which = np.unique(values[:, d], return_inverse=True)
        table = (occurring[:, None].astype(np.int64) - centroids[None, :, d]) ** 2
        distance += table[which]
    best = distance.argmin(1)
    return best, distance[np.arange(len(values)), best]


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows in blocks of a bounded size, with their values as a matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(at, BLOCK_ROWS)
            yield block, block.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down."""
    k, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for _, values in _blocks(batches, dimensions):
            best, _ = nearest(values, centroids)
            order = np.argsort(best, kind="stable")
            own, first = np.unique(best[order], return_index=True)
            total[own] += np.add.reduceat(values[order].astype(np.int64), first)
            count += np.bincount(best, minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(count), pa.array(list(total), pa.list_(pa.int64()))],
                                         ["cluster", "n", "total"])

    exact = [F.sum(F.col("total")[d].cast("decimal(20,0)")).alias(f"d{d}") for d in range(dimensions)]
    rows = (vectors.mapInArrow(sums, "cluster int, n long, total array<long>").groupBy("cluster")
            .agg(F.sum("n").alias("n"), *exact).collect())  # one row a centroid
    out = centroids.copy()
    for r in rows:
        if r.n:
            out[r.cluster] = [int(r[f"d{d}"]) // r.n for d in range(dimensions)]
    return out


def cluster(spark: SparkSession, vectors: DataFrame, k: int = 16, dimensions: int = 64, scale: int = 64,
            rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, squared distance) of every usable vector, and the final centroids.

    The ``k`` vectors whose seeded id has the smallest hash are the first centroids.
    """
    vectors = staged(spark, whole_components(vectors, dimensions, scale), "components")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.select(drawn.alias("h"), "values").orderBy("h", "values").limit(k).collect()
    centroids = np.array([r["values"] for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, values in _blocks(batches, dimensions):
            best, distance = nearest(values, centroids)
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(best.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), centroids


def with_inertia(spark: SparkSession, assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``assigned`` with the distances summed over its cluster and over all (null where a sum
    is too large for a long), and the hash of its centroid's components."""
    assigned = staged(spark, assigned, "assigned")
    sums = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()}  # one row a centroid
    fits = lambda n: n if n < 1 << 63 else None
    rows = [(c, fits(total), fits(sum(sums.values())), sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
            for c, total in sums.items()]
    table = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select(*assigned.columns, "cluster_inertia", "inertia", "centroid_sha256")
