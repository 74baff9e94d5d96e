"""Clusters of vectors around centroids, in exact integer arithmetic.

Vectors are scaled to integers, so sums and distances do not depend on the order in which Spark adds
them, and reruns agree. The nearest centroid is found by an equal-average equal-variance search:
centroids lie sorted by the mean of their components, and a vector looks outward from its own mean.
A squared distance is never less than ``dims * (difference of means)^2``, nor less than that plus the
squared difference of deviations. The first bound ends a search, the second skips a centroid, and
only what passes both is compared component by component.

Each round is one pass over the vectors. Tasks hand on one sum per cluster and component, so the
driver sees ``clusters * dims`` numbers whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import inf, nan

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardbank.session import ensure_checkpoint_dir

#: A component x counts as the integer floor(SCALE * x).
SCALE = 256
#: Components must stay below this, so that distances and sums fit 64 bits.
LARGEST = 2.0 ** 19
#: Vectors that are compared at once.
SLICE = 4096
#: Bounds are computed in floating point; this much of them is given away for rounding.
SLACK = 1e-6


class Search:
    """Nearest centroids of many vectors; of equally near ones the smallest number wins."""

    def __init__(self, centroids: np.ndarray):
        means, deviations = _moments(centroids)
        self.numbers = np.argsort(means, kind="stable")
        self.means, self.deviations = means[self.numbers], deviations[self.numbers]
        self.centroids = centroids[self.numbers]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and squared distance to it, for each row."""
        count, dims = self.centroids.shape
        means, deviations = _moments(vectors)
        cluster = np.full(len(vectors), count)
        distance = np.full(len(vectors), np.iinfo(np.int64).max)
        padded = np.concatenate([[-inf], self.means, [inf]])
        above = np.searchsorted(self.means, means)
        below = above - 1
        rows = np.arange(len(vectors))
        while len(rows):
            down, up = means[rows] - padded[below[rows] + 1], padded[above[rows] + 1] - means[rows]
            gap = np.minimum(down, up)
            least = dims * gap ** 2 * (1 - SLACK) - 1
            going = least <= distance[rows]
            rows, least, lower = rows[going], least[going], (down <= up)[going]
            tried = np.where(lower, below[rows], above[rows])
            below[rows] -= lower
            above[rows] += ~lower
            least += (deviations[rows] - self.deviations[tried]) ** 2 * (1 - SLACK)
            close = least <= distance[rows]
            near, tried = rows[close], tried[close]
            exact = ((vectors[near] - self.centroids[tried]) ** 2).sum(axis=1)
            number = self.numbers[tried]
            better = (exact < distance[near]) | (exact == distance[near]) & (number < cluster[near])
            cluster[near[better]], distance[near[better]] = number[better], exact[better]
        return cluster, distance


def _moments(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    means = vectors.mean(axis=1)
    return means, np.sqrt(((vectors - means[:, None]) ** 2).sum(axis=1))


def _integers(vectors: pa.Array, dims: int) -> Iterator[np.ndarray]:
    for at in range(0, len(vectors), SLICE):
        flat = vectors.slice(at, SLICE).flatten().to_numpy()
        yield np.floor(flat * SCALE).astype(np.int64).reshape(-1, dims)


def _sums(search: Search) -> Callable:
    """Per cluster the sum of every component, and the number of vectors at place ``dims``."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, dims = search.centroids.shape
        totals = np.zeros((count, dims + 1), np.int64)
        for batch in batches:
            for vectors in _integers(batch.column("vector"), dims):
                cluster, _ = search.nearest(vectors)
                order = np.argsort(cluster, kind="stable")
                found, starts, sizes = np.unique(cluster[order], return_index=True, return_counts=True)
                totals[found, :dims] += np.add.reduceat(vectors[order], starts)
                totals[found, dims] += sizes
        cluster, place = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(place), pa.array(totals[cluster, place])], ["cluster", "place", "total"])
    return sums


def _members(search: Search) -> Callable:
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [search.nearest(v) for v in _integers(batch.column("vector"), search.centroids.shape[1])]
            if found:
                cluster, distance = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                    ["vec_id", "cluster", "distance"])
    return members


def usable(vector: Column, dims: int) -> Column:
    """Whether a vector has ``dims`` components, none null, non-finite or beyond ``LARGEST``."""
    # A search for NaN gives false only where neither it nor a null is in the array.
    return ((F.size(vector) == dims) & ~F.array_contains(vector, F.lit(nan))
            & (F.array_min(vector) > -LARGEST) & (F.array_max(vector) < LARGEST))


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64,
                    seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The cluster of every usable row of ``vectors`` (``vec_id``, ``embedding``), and the centroids.

    Members are ``(vec_id, cluster, distance)``, the distance squared; centroids are ``(cluster,
    centroid, cluster_inertia, inertia)``, sums of the distances of its members and of all. The first centroids are
    the vectors whose ids hash lowest with ``seed``; fewer vectors make fewer clusters, and an empty
    table none. Rows that are not ``usable`` are left out, repeated rows each count, a null id hashes
    last, and other columns are ignored. A centroid that loses all its vectors stays where it is.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    kept = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")) \
        .where(usable(F.col("vector"), dims))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.floor(np.array([r["vector"] for r in first]).reshape(-1, dims) * SCALE).astype(np.int64)
    for _ in range(rounds if first else 0):
        sums = np.zeros((len(centroids), dims + 1), np.int64)
        found = kept.select("vector").mapInArrow(_sums(Search(centroids)), "cluster long, place long, total long") \
            .groupBy("cluster", "place").agg(F.sum("total").alias("total")).toPandas()
        sums[found["cluster"], found["place"]] = found["total"]
        filled = sums[:, dims] > 0
        centroids[filled] = sums[filled, :dims] // sums[filled, dims:]
    members = kept.mapInArrow(
        _members(Search(centroids)),
        f"vec_id {kept.schema['vec_id'].dataType.simpleString()}, cluster int, distance long").checkpoint()
    inertia = {r["cluster"]: r["inertia"] for r in
               members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    return members, spark.createDataFrame(
        [(i, c, inertia.get(i, 0), sum(inertia.values())) for i, c in enumerate(centroids.tolist())],
        "cluster int, centroid array<long>, cluster_inertia long, inertia long")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with the spread of its cluster and of all clusters."""
    members, centroids = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), seed=2)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return members.join(F.broadcast(centroids.withColumn("centroid_sha256", digest)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
