"""Clusters of embedding vectors around centroids, in exact integer arithmetic.

Components become whole numbers first, so every machine and every split of the data gives the
same clusters.  The nearest centroid is found without measuring all of them: by the inequality

    |x - c|^2  >=  (sum x - sum c)^2 / d  +  (deviation x - deviation c)^2

the centroids are tried outward from the vector's own mean; one whose mean and deviation are too
far away is passed over, and the search ends where the mean alone is.  Distances that matter are
whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.frames import stored

#: Vectors searched at a time: their differences to a centroid stay in the processor's cache.
ROWS = 2048


class NearestCentroid:
    """Finds for many vectors the centroid at the least squared distance; of equal ones the first."""

    def __init__(self, centroids: np.ndarray):
        sums = centroids.sum(1)
        self._order = np.argsort(sums, kind="stable")
        self._centroids = centroids[self._order]
        self._means = sums[self._order] / centroids.shape[1]
        self._spread = self._deviation(self._centroids)
        self._largest = float((self._centroids.astype(float) ** 2).sum(1).max())

    @staticmethod
    def _deviation(vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(((vectors - vectors.mean(1, keepdims=True)) ** 2).sum(1))

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, and its squared distance."""
        parts = [self._search(vectors[a:a + ROWS]) for a in range(0, len(vectors), ROWS)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count, size = self._centroids.shape
        means, spread = vectors.mean(1), self._deviation(vectors)
        # The bounds are floating-point numbers: what rounding may have added to them is taken off.
        slack = 1e-12 * ((vectors.astype(float) ** 2).sum(1) + self._largest)
        nearest = np.full(len(vectors), count, np.int64)
        least = np.full(len(vectors), np.iinfo(np.int64).max)
        above = np.searchsorted(self._means, means)
        below = above - 1
        alive = np.arange(len(vectors))
        while len(alive):
            low, high, mean = below[alive], above[alive], means[alive]
            down = np.where(low >= 0, mean - self._means[np.maximum(low, 0)], np.inf)
            up = np.where(high < count, self._means[np.minimum(high, count - 1)] - mean, np.inf)
            gap, at = np.minimum(down, up), np.where(down <= up, low, high)
            by_mean = size * gap ** 2 - slack[alive]
            near = by_mean <= least[alive]  # infinite once no centroid is left
            near &= np.isfinite(gap)
            alive, at, by_mean, took = alive[near], at[near], by_mean[near], (down <= up)[near]
            below[alive[took]] -= 1
            above[alive[~took]] += 1
            close = by_mean + (spread[alive] - self._spread[at]) ** 2 <= least[alive]
            rows, at = alive[close], at[close]
            difference = vectors[rows] - self._centroids[at]
            distance = np.einsum("ij,ij->i", difference, difference)
            number = self._order[at]
            better = (distance < least[rows]) | ((distance == least[rows]) & (number < nearest[rows]))
            least[rows[better]], nearest[rows[better]] = distance[better], number[better]
        return nearest, least


def largest_component(size: int, scale: int) -> int:
    """Components from this size on are refused: squared distances might not fit 64 bits."""
    return int((2 ** 63 / size) ** 0.5 / 2 / scale)


def usable(vector: Column, size: int, scale: int) -> Column:
    """Whether a vector has ``size`` components, none of them null, not finite or too large."""
    most = largest_component(size, scale)
    return (F.size(vector) == size) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < most, F.lit(False)))


def _whole(vectors: pa.Array, size: int, scale: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).astype(np.int64).reshape(-1, size)


def _first_centroids(kept: DataFrame, count: int, seed: int, size: int, scale: int) -> np.ndarray:
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    rows = kept.orderBy(drawn, "embedding").limit(count).select("embedding").toArrow()
    return _whole(rows.column("embedding").combine_chunks(), size, scale)


def _moved(kept: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Centroids after one round: only a sum per centroid and task leaves the tasks."""
    size = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NearestCentroid(centroids)
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _whole(batch.column("embedding"), size, scale)
                nearest, _ = search.search(vectors)
                order = np.argsort(nearest, kind="stable")
                found, starts = np.unique(nearest[order], return_index=True)
                sums[found] += np.add.reduceat(vectors[order], starts, axis=0)
                counts += np.bincount(nearest, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int32()), "n": pa.array(counts[used]),
                                          "sums": pa.array(sums[used].tolist(), pa.list_(pa.int64()))})

    partial = kept.select("embedding").mapInArrow(add, "cluster int, n long, sums array<long>")
    total = partial.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums"))
    moved = centroids.copy()
    for row in total.collect():  # one row per centroid
        moved[row.cluster] = np.array(row.sums, dtype=np.int64) // row.n
    return moved


def cluster(vectors: DataFrame, count: int = 40, rounds: int = 5, seed: int = 2, size: int = 64, scale: int = 256) -> DataFrame:
    """Cluster of every usable vector of ``vectors`` (vec_id, embedding), and its squared distance.

    Each component x counts as floor(scale * x).  The ``count`` vectors whose ids have the smallest
    hashes are the first centroids; in each round every centroid moves to the rounded-down mean of the
    vectors nearest to it, and one without vectors stays.  ``cluster_inertia`` and ``inertia`` are the
    sums of the distances over the cluster and over all vectors, and ``centroid_sha256`` names the
    final centroid.

    Vectors that are null, of another length, or have a null, infinite, NaN or too large component are
    left out (see ``largest_component``).  Repeated rows count as often as they occur; a null id is
    hashed as an empty text; vectors with equal ids are drawn in order of their components.  With fewer
    vectors than ``count`` each is a first centroid.  Other columns are ignored.

    ``vectors`` is read once a round, so it should be a stored table and not a costly plan.
    """
    spark = vectors.sparkSession
    kept = vectors.select("vec_id", "embedding").where(usable(F.col("embedding"), size, scale))
    centroids = _first_centroids(kept, count, seed, size, scale)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(kept, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = None
        for batch in batches:
            if batch.num_rows:
                search = search or NearestCentroid(centroids)
                nearest, distance = search.search(_whole(batch.column("embedding"), size, scale))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").cast(pa.int64()), pa.array(nearest, pa.int32()), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

    placed = stored(kept.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(k, n, sum(inertia.values()), names[k]) for k, n in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
