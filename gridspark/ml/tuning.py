"""Choice of hyperparameters on the latest training rows, and the mean of the chosen models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.ml.features import time_split
from gridspark.ml.models import MODELS, fit_each, predict

#: Settings tried for each model beside its own, which come first in every comparison.
ALTERNATIVES = {
    "forest": [{"numTrees": 60, "maxDepth": 7}, {"numTrees": 60, "maxDepth": 12}, {"numTrees": 60, "maxDepth": 10, "minInstancesPerNode": 5}],
    "boost": [{"maxIter": 60, "maxDepth": 4}, {"maxIter": 40, "maxDepth": 6}, {"maxIter": 60, "maxDepth": 5, "minInstancesPerNode": 5}],
}
NAMED = {"forest": ["numTrees", "maxDepth", "minInstancesPerNode"], "boost": ["maxIter", "maxDepth", "minInstancesPerNode"]}
#: Share of each subsystem's training rows, the earliest, on which settings are fitted before they are compared on the rest.
FIT_SHARE = 0.8


def candidates() -> dict[str, list]:
    """Estimators to compare for each model, its own setting first."""
    return {name: [MODELS[name]().setParams(**setting) for setting in [{}, *others]] for name, others in ALTERNATIVES.items()}


def setting(name: str, estimator) -> str:
    return ", ".join(f"{p}={estimator.getOrDefault(p)}" for p in NAMED[name])


def _rmse(rows: DataFrame, predicted: str) -> float:
    return rows.agg(F.sqrt(F.avg((F.col(predicted) - F.col("load")) ** 2))).first()[0]


def _fit(estimators: list, rows: DataFrame) -> list[PipelineModel]:
    return fit_each(estimators, [rows] * len(estimators)) if estimators else []


def refine(rows: DataFrame, options: dict[str, list], fitted: dict[str, PipelineModel] | None = None) -> tuple[list[tuple], dict[str, PipelineModel]]:
    """Scores (model, setting, original, chosen, validation_rmse, test_rmse) of all ``options``, and the chosen models.

    ``rows`` are model rows with their split.  Settings are compared on the latest training rows of each subsystem;
    test rows only score the original and the chosen setting, fitted on all training rows.  ``fitted`` holds original
    models that are fitted already.  The last row scores the mean of the chosen models' predictions.
    """
    train, test = rows.filter("split = 'train'").drop("split"), rows.filter("split = 'test'")
    halves = time_split(train, FIT_SHARE)
    tried = [(name, k, estimator) for name, estimators in options.items() for k, estimator in enumerate(estimators)]
    models = _fit([e for *_, e in tried], halves.filter("split = 'train'"))
    held_back = halves.filter("split = 'test'")
    errors = {(name, k): _rmse(predict(m, held_back), "prediction") for (name, k, _), m in zip(tried, models)}
    best = {name: min(range(len(estimators)), key=lambda k: errors[name, k]) for name, estimators in options.items()}

    final = {(name, 0): model for name, model in (fitted or {}).items() if name in options}
    missing = [(name, k, e) for name, k, e in tried if k in (0, best[name]) and (name, k) not in final]
    final |= {(name, k): m for (name, k, _), m in zip(missing, _fit([e for *_, e in missing], train))}
    for (name, k), model in final.items():
        test = predict(model, test).withColumnRenamed("prediction", f"{name}_{k}")
    scores = [(name, setting(name, e), k == 0, k == best[name], errors[name, k], _rmse(test, f"{name}_{k}") if (name, k) in final else None)
              for name, k, e in tried]
    together = sum(F.col(f"{name}_{k}") for name, k in best.items()) / len(best)
    scores.append(("ensemble", "mean", False, False, None, _rmse(test.withColumn("together", together), "together")))
    return scores, {name: final[name, k] for name, k in best.items()}
