"""Model jobs: scores, importances, attributions, clusters and anomalies obey their laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspark.ml import cluster as MC
from gridspark.ml.features import FEATURES
from gridspark.plans import models


@pytest.fixture(scope="module")
def base(sf001):
    return sf001


def test_empty_model_table_is_an_error(spark, sf0001):
    with pytest.raises(ValueError):
        models.load_model_training(spark, sf0001)


def test_training_scores(spark, base):
    s = models.load_model_training(spark, base).toPandas()
    assert set(s.model) == {"forest", "boost", "boost_tuned", "baseline"}
    assert set(s.split) == {"train", "test"}
    assert (s.rmse >= s.mae - 1e-9).all() and (s.mae >= 0).all() and (s.r2 <= 1 + 1e-12).all()
    best = s[s.best]
    assert len(best) == 2 and best.model.nunique() == 1
    test = s[s.split == "test"]
    assert best.model.iloc[0] == test.sort_values(["mae", "model"]).model.iloc[0]


def test_overfit_verdict_agrees_with_columns(spark, base):
    for r in models.overfit_diagnosis(spark, base).collect():
        want = ("overfit" if r.gap > 0.15 or r.r2_gap > 0.1 else None)
        if want:
            assert r.verdict == want


def test_importances_ranked_and_normalised(spark, base):
    rows = models.feature_importance(spark, base).orderBy("rank").collect()
    imps = [r.importance for r in rows]
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(a >= b for a, b in zip(imps, imps[1:])) and all(i >= 0 for i in imps)
    assert np.isclose(rows[0].top3_share, sum(imps[:3]))


def test_error_slices_cover_the_test_rows(spark, base):
    sl = models.model_error_slices(spark, base).toPandas()
    scores = models.load_model_training(spark, base).toPandas()
    n_test = int(scores[(scores.best) & (scores.split == "test")].n.iloc[0])
    for _, g in sl.groupby("slice_type"):
        assert g.n.sum() == n_test


def test_shapley_values_add_up_to_predictions(spark, base):
    attr = spark.read.parquet(models._shap_table(spark, base))
    check = attr.groupBy("subsystem", "h").agg(
        F.sum("shap").alias("s"), F.first("expected").alias("e"), F.first("prediction").alias("p"),
        F.count("*").alias("k"))
    for r in check.collect():
        assert r.k == len(FEATURES)
        assert abs(r.s + r.e - r.p) <= 1e-6 * max(1.0, abs(r.p))


def test_clusters_sizes_and_silhouette(spark, base):
    prof = models.load_clusters(spark, base).toPandas()
    n = models.training_set(spark, base).count()
    assert prof["size"].sum() == n and len(prof) == 4
    store = models._clustered(spark, base)
    lab = spark.read.parquet(f"{store}/labels").toPandas()
    exact = MC.exact_silhouette(lab[MC.Z_COLUMNS].to_numpy(), lab["cluster"].to_numpy())
    got = models.cluster_silhouette(spark, base).first()
    assert abs(got.silhouette - exact) < 0.01 and got.rows == n


def test_isolation_forest_flags_a_tenth(spark, base):
    flags = models.isolation_forest_anomalies(spark, base).toPandas()
    share = flags.anomaly.mean()
    assert abs(share - 0.1) <= 1.0 / len(flags) + 1e-9
    assert (flags.score < 0).all() and (flags.score >= -1).all()
    cmp = models.anomaly_comparison(spark, base).toPandas()
    assert np.isclose(cmp.share.sum(), 1.0) and cmp.rows.sum() == len(flags)
