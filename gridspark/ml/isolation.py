"""Isolation forest built and applied with Spark.

Sampling: each tree draws (without replacement) the ``sample_size`` rows with
the smallest hash of (row key, tree, seed); a hash threshold first keeps a
bounded candidate set per tree, so no task ever sorts a whole table.
Building: one ``applyInPandas`` group per tree, holding at most
``sample_size`` rows.  Scoring: the node tables of all trees (bounded by
trees x 2 x sample_size) are broadcast and every partition of rows is scored
in ``mapInPandas``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.session import ensure_checkpoint_dir

NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, "
               "size int, depth int")
EULER_GAMMA = 0.5772156649015329


def average_path(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n rows."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def sample_per_tree(rows: DataFrame, key: list[str], trees: int, sample_size: int,
                    seed: int) -> DataFrame:
    """(tree, row features) with ``sample_size`` distinct rows per tree (all rows when fewer)."""
    n = rows.count()
    keep = min(1.0, 4.0 * sample_size / max(n, 1))
    bits = 2 ** 52

    def u(t):
        h = F.xxhash64(*[F.col(k) for k in key], t, F.lit(seed))
        return F.pmod(h, F.lit(bits)) / float(bits)

    picks = F.filter(F.transform(F.sequence(F.lit(0), F.lit(trees - 1)),
                                 lambda t: F.struct(t.alias("tree"), u(t).alias("u"))),
                     lambda p: p["u"] < keep)
    cand = rows.select("*", F.explode(picks).alias("p")).select("*", "p.tree", "p.u").drop("p")
    from pyspark.sql import Window
    rank = F.row_number().over(Window.partitionBy("tree").orderBy("u"))
    return cand.withColumn("_r", rank).filter(F.col("_r") <= sample_size).drop("_r", "u")


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Isolation tree on the rows of ``x``; returns node tuples (feature, threshold, left, right, size, depth)."""
    nodes = []

    def build(idx, depth):
        me = len(nodes)
        nodes.append([-1, 0.0, -1, -1, len(idx), depth])
        if len(idx) <= 1 or depth >= max_depth:
            return me
        sub = x[idx]
        lo, hi = sub.min(0), sub.max(0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return me
        f = int(rng.choice(usable))
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < thr
        if go_left.all() or (~go_left).all():
            return me
        nodes[me][0], nodes[me][1] = f, thr
        nodes[me][2] = build(idx[go_left], depth + 1)
        nodes[me][3] = build(idx[~go_left], depth + 1)
        return me

    build(np.arange(len(x)), 0)
    return nodes


def build_trees(sample: DataFrame, features: list[str], sample_size: int, seed: int) -> DataFrame:
    max_depth = int(math.ceil(math.log2(max(sample_size, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(features).reset_index(drop=True)  # order-independent input
        rng = np.random.default_rng([seed, tree])
        nodes = _grow(pdf[features].to_numpy(dtype=float), rng, max_depth)
        out = pd.DataFrame(nodes, columns=["feature", "threshold", "left", "right", "size", "depth"])
        out.insert(0, "node", np.arange(len(out), dtype="int32"))
        out.insert(0, "tree", tree)
        return out.astype({"tree": "int32", "feature": "int32", "left": "int32", "right": "int32",
                           "size": "int32", "depth": "int32"})

    return sample.groupBy("tree").applyInPandas(grow, NODE_SCHEMA)


def score(rows: DataFrame, nodes: pd.DataFrame, features: list[str], key: list[str],
          sample_size: int) -> DataFrame:
    """score = -2 ** (-mean path length / c(sample_size)) for every row."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(nodes)
    norm = average_path(sample_size)

    def apply(batches):
        nd = shared.value
        trees = [g.sort_values("node") for _, g in nd.groupby("tree")]
        packed = [(g["feature"].to_numpy(), g["threshold"].to_numpy(), g["left"].to_numpy(),
                   g["right"].to_numpy(), g["size"].to_numpy(), g["depth"].to_numpy()) for g in trees]
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[features].to_numpy(dtype=float)
            total = np.zeros(len(pdf))
            rows_idx = np.arange(len(pdf))
            for feat, thr, left, right, size, depth in packed:
                at = np.zeros(len(pdf), dtype=int)
                while True:
                    inner = feat[at] >= 0
                    if not inner.any():
                        break
                    f = feat[at[inner]]
                    go_left = x[rows_idx[inner], f] < thr[at[inner]]
                    at[inner] = np.where(go_left, left[at[inner]], right[at[inner]])
                c = np.array([average_path(s) for s in size])
                total += depth[at] + c[at]
            mean_path = total / len(packed)
            out = pdf[key].copy()
            out["score"] = -np.power(2.0, -mean_path / norm)
            yield out

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in rows.select(*key).schema.fields) + ", score double"
    return rows.select(*key, *features).mapInPandas(apply, schema)


def isolation_forest(rows: DataFrame, features: list[str], key: list[str], trees: int = 100,
                     sample_size: int = 256, contamination: float = 0.1, seed: int = 42) -> DataFrame:
    """(key..., score, anomaly): anomaly when the score is at or below the contamination quantile."""
    n = rows.count()
    size = min(sample_size, n)
    sample = sample_per_tree(rows.select(*key, *features), key, trees, size, seed)
    nodes = build_trees(sample, features, size, seed).toPandas()  # trees x (2 x sample_size) nodes at most
    ensure_checkpoint_dir(rows.sparkSession)
    scored = score(rows, nodes, features, key, size).checkpoint()
    cut = scored.agg(F.percentile_approx("score", contamination, 1_000_000)).scalar()
    return scored.withColumn("anomaly", F.col("score") <= cut)
