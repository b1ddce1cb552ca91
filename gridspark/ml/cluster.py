"""K-means clustering of hourly load situations and its silhouette."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.ml.features import CLUSTER_FEATURES, standardise_columns

Z_COLUMNS = [c + "_z" for c in CLUSTER_FEATURES]


def prepared(rows: DataFrame) -> DataFrame:
    """Standardised cluster features (population mean and std) as a vector column."""
    z = standardise_columns(rows, CLUSTER_FEATURES)
    return VectorAssembler(inputCols=Z_COLUMNS, outputCol="features").transform(z)


def best_kmeans(data: DataFrame, k: int = 4, starts: int = 10, threads: int = 5):
    """Best of ``starts`` k-means fits (different seeds) by within-cluster sum of squares."""
    def fit(seed):
        return KMeans(k=k, seed=seed, maxIter=300, tol=1e-6, featuresCol="features",
                      predictionCol="cluster").fit(data)
    with ThreadPoolExecutor(max_workers=threads) as pool:
        models = list(pool.map(fit, range(starts)))
    return min(models, key=lambda m: m.summary.trainingCost)


def profile(labelled: DataFrame, inertia: float) -> DataFrame:
    return (labelled.groupBy(F.col("cluster").cast("int").alias("cluster"))
            .agg(F.count("*").alias("size"), F.avg("load").alias("mean_load"))
            .withColumn("inertia", F.lit(float(inertia))))


# --- silhouette -------------------------------------------------------------

def cell_summaries(labelled: DataFrame, cells: int, seed: int = 7) -> DataFrame:
    """Fine k-means cells of the labelled rows: per (cluster, cell) count, centroid and
    second moment matrix, enough to estimate mean distances to the cell's rows."""
    fine = KMeans(k=cells, seed=seed, maxIter=50, featuresCol="features",
                  predictionCol="cell").fit(labelled)
    cut = fine.transform(labelled)
    dims = len(Z_COLUMNS)
    comps = [F.col("f")[i] for i in range(dims)]
    cut = cut.withColumn("f", F.array(*[F.col(c) for c in Z_COLUMNS]))
    aggs = [F.count("*").alias("n")]
    aggs += [F.avg(comps[i]).alias(f"m{i}") for i in range(dims)]
    aggs += [F.avg(comps[i] * comps[j]).alias(f"q{i}_{j}") for i in range(dims) for j in range(i, dims)]
    return cut.groupBy("cluster", "cell").agg(*aggs)


def _mean_distances(x: np.ndarray, cells: pd.DataFrame, dims: int) -> np.ndarray:
    """Estimated mean Euclidean distance from each row of ``x`` to each cell's rows.

    Second-order expansion of E||x - y|| around the centroid with the cell's
    covariance: d + (tr C - u'Cu) / (2d); a single-row cell is exact.
    """
    m = cells[[f"m{i}" for i in range(dims)]].to_numpy()
    cov = np.zeros((len(cells), dims, dims))
    for i in range(dims):
        for j in range(i, dims):
            v = cells[f"q{i}_{j}"].to_numpy() - m[:, i] * m[:, j]
            cov[:, i, j] = v
            cov[:, j, i] = v
    diff = x[:, None, :] - m[None, :, :]
    d = np.sqrt((diff ** 2).sum(-1))
    tr = np.trace(cov, axis1=1, axis2=2)
    quad = np.einsum("rci,cij,rcj->rc", diff, cov, diff)
    safe = np.where(d > 0, d, 1.0)
    corr = (tr[None, :] - quad / (safe ** 2)) / (2 * safe)
    est = np.where(d > 0, d + corr, np.sqrt(np.maximum(tr, 0.0))[None, :])
    return np.maximum(est, 0.0)


def silhouette(labelled: DataFrame, cells: int = 256) -> DataFrame:
    """Mean Euclidean silhouette from cell summaries (no pairs of rows are formed).

    Each row's mean distance to a cluster is the count-weighted mean of its
    estimated distances to that cluster's cells; for its own cluster the row
    itself is taken out.  Cells are bounded by ``cells`` (a parameter), and
    are broadcast to the tasks that score the rows.
    """
    spark = labelled.sparkSession
    summary = cell_summaries(labelled, cells).toPandas()  # at most clusters x cells rows
    dims = len(Z_COLUMNS)
    shared = spark.sparkContext.broadcast(summary)
    sizes = summary.groupby("cluster")["n"].sum().to_dict()

    def score(batches):
        cells_pd = shared.value
        clusters = cells_pd["cluster"].to_numpy()
        counts = cells_pd["n"].to_numpy().astype(float)
        labels = sorted(set(clusters.tolist()))
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["f"].to_numpy())
            est = _mean_distances(x, cells_pd, dims) * counts[None, :]
            own = pdf["cluster"].to_numpy()
            means = {}
            for lab in labels:
                tot = est[:, clusters == lab].sum(1)
                means[lab] = tot
            a = np.zeros(len(pdf))
            b = np.full(len(pdf), np.inf)
            for lab in labels:
                n = sizes[lab]
                is_own = own == lab
                a = np.where(is_own, np.where(n > 1, means[lab] / max(n - 1, 1), 0.0), a)
                b = np.where(~is_own, np.minimum(b, means[lab] / n), b)
            single = np.array([sizes[c] == 1 for c in own])
            denom = np.maximum(a, b)
            s = np.where(single | (denom == 0), 0.0, (b - a) / np.where(denom == 0, 1, denom))
            yield pd.DataFrame({"s": s})

    rows = labelled.select("cluster", F.array(*[F.col(c) for c in Z_COLUMNS]).alias("f"))
    scored = rows.mapInPandas(score, "s double")
    return scored.agg(F.avg("s").alias("silhouette"), F.count("*").alias("rows"))


def exact_silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    """Brute-force mean Euclidean silhouette of a small in-memory sample (for checks)."""
    d = np.sqrt(((points[:, None, :] - points[None, :, :]) ** 2).sum(-1))
    out = []
    for i in range(len(points)):
        own = labels == labels[i]
        n_own = own.sum()
        if n_own <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (n_own - 1)
        b = min(d[i, labels == lab].mean() for lab in set(labels.tolist()) if lab != labels[i])
        out.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return float(np.mean(out))
