"""Clusters of made-up vectors against a plain search over all centroids."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from gridspark.llm import centroids


def brute(rows, count, rounds, seed, size, scale):
    kept = [(i, v) for i, v in rows if v is not None and len(v) == size
            and all(x is not None and math.isfinite(x) and abs(x) < centroids.largest_component(size, scale) for x in v)]
    whole = np.array([[math.floor(scale * x) for x in v] for _, v in kept], dtype=np.int64).reshape(-1, size)
    drawn = sorted(range(len(kept)), key=lambda k: (hashlib.sha256(f"{seed}:{'' if kept[k][0] is None else kept[k][0]}".encode()).hexdigest(), kept[k][1]))
    middle = whole[drawn[:count]]
    for n in range(rounds + 1):
        distance = ((whole[:, None] - middle[None]) ** 2).sum(2)
        nearest = distance.argmin(1)
        if n < rounds:
            middle = np.array([whole[nearest == k].sum(0) // (nearest == k).sum() if (nearest == k).any() else c for k, c in enumerate(middle)])
    own = distance[np.arange(len(whole)), nearest]
    return [(i, int(k), int(d), int(own[nearest == k].sum()), int(own.sum()), hashlib.sha256(",".join(map(str, middle[k].tolist())).encode()).hexdigest())
            for (i, _), k, d in zip(kept, nearest, own)]


def compare(spark, rows, **options):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string, distance string").repartition(5)
    found = centroids.cluster(frame, **options).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(brute([r[:2] for r in rows], **options), key=repr)


def test_clusters_equal_a_search_over_all_centroids(spark):
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.normal(rng.normal(0, 0.3, 8), 0.05, (60, 8)) for _ in range(9)])
    rows = [(i, v.tolist(), "x", None) for i, v in enumerate(vectors)]
    rows += [(7, rows[7][1], None, None)] * 30  # repeated rows
    rows += [(None, [0.0] * 8, None, None), (None, [-0.001] * 8, None, None), (900, None, None, None), (901, [], None, None),
             (902, [0.1] * 7, None, None), (903, [0.1] * 7 + [None], None, None), (904, [math.nan] + [0.1] * 7, None, None),
             (905, [math.inf] + [0.1] * 7, None, None), (906, [1e300] + [0.1] * 7, None, None), (907, [5e5] * 8, None, None)]
    compare(spark, rows, count=12, rounds=4, seed=2, size=8, scale=256)


def test_few_or_no_vectors(spark):
    rows = [(i, [float(i), 1.0], None, None) for i in range(3)]
    compare(spark, rows, count=5, rounds=2, seed=9, size=2, scale=16)
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert centroids.cluster(frame).count() == 0


def test_nearest_of_equally_distant_centroids_is_the_first():
    middle = np.array([[4, 0], [0, 4], [0, 4], [9, 9]])
    number, distance = centroids.NearestCentroid(middle).search(np.array([[0, 0], [2, 2], [0, 4], [8, 9]]))
    assert number.tolist() == [0, 0, 1, 3] and distance.tolist() == [16, 8, 0, 1]
