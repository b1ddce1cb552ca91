"""Model jobs: training table, trained load models and their diagnostics.

``trained`` fits the models once per input and stores the feature table,
the fitted pipelines, the scores and the predictions; the diagnostic jobs
read those stored results instead of fitting again.
"""

from __future__ import annotations

import statistics

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.codes import day_period
from gridspark.ml import ahead
from gridspark.ml import features as MF
from gridspark.ml import models as MM
from gridspark.ml import tuning
from gridspark.operators.forecast import baseline_predictions
from gridspark.plans import load
from gridspark.plans.load import hourly_prices, series
from gridspark.session import table_path
from gridspark.sinks import path_exists
from gridspark.sources.tables import input_state

MODEL_STORE_VERSION = "v1"
FEATURE_FILE_ROWS = 50_000

_MODEL_ROWS_CTE = "WITH" + load.CLEAN_LOAD_CTE + """,
f AS (SELECT subsystem, h, load, temperature,
             lag(load, 1) OVER w AS lag_1, lag(load, 24) OVER w AS lag_24, lag(load, 168) OVER w AS lag_168,
             avg(load) OVER (w ROWS 23 PRECEDING) AS mean_24, stddev_samp(load) OVER (w ROWS 23 PRECEDING) AS std_24,
             avg(load) OVER (w ROWS 167 PRECEDING) AS mean_168,
             stddev_samp(load) OVER (w ROWS 167 PRECEDING) AS std_168
      FROM sl WINDOW w AS (PARTITION BY subsystem ORDER BY h)),
j AS (SELECT f.*, c.val_cmo AS price FROM f
      LEFT JOIN cmo_horario c ON c.id_subsistema = f.subsystem AND c.din_instante = f.h),
lagged AS (SELECT * FROM j WHERE lag_1 IS NOT NULL AND lag_24 IS NOT NULL AND lag_168 IS NOT NULL
             AND mean_24 IS NOT NULL AND std_24 IS NOT NULL AND mean_168 IS NOT NULL AND std_168 IS NOT NULL),
complete AS (SELECT * FROM lagged WHERE temperature IS NOT NULL AND price IS NOT NULL)"""

TRAINING_SET_SQL = _MODEL_ROWS_CTE + """,
x AS (SELECT *, load / CASE subsystem WHEN 'SE' THEN 50000.0 WHEN 'S' THEN 20000.0 WHEN 'NE' THEN 15000.0
                                      WHEN 'N' THEN 5000.0 ELSE 30000.0 END AS stress FROM complete)
SELECT subsystem, h, load, hour(h) AS hour, isodow(h) - 1 AS day_of_week, month(h) AS month,
       quarter(h) AS quarter, isodow(h) >= 6 AS is_weekend, hour(h) BETWEEN 18 AND 21 AS is_peak_hour,
       temperature, price, lag_1, lag_24, lag_168, mean_24, std_24, mean_168, std_168, stress,
       CASE WHEN stress > 0 AND stress <= 0.6 THEN 'baixa' WHEN stress > 0.6 AND stress <= 0.8 THEN 'normal'
            WHEN stress > 0.8 AND stress <= 0.9 THEN 'atencao' WHEN stress > 0.9 AND stress <= 1.0 THEN 'critica'
            WHEN stress > 1.0 AND stress <= 2.0 THEN 'emergencia' END AS criticality,
       load / (price + 1) AS efficiency
FROM x
"""

MEDIAN_IMPUTE_SQL = _MODEL_ROWS_CTE + """,
s AS (SELECT *, row_number() OVER (PARTITION BY subsystem ORDER BY h) <=
                floor(0.8 * count(*) OVER (PARTITION BY subsystem)) AS is_train FROM lagged),
m AS (SELECT median(temperature) FILTER (WHERE is_train) AS mt, median(price) FILTER (WHERE is_train) AS mp FROM s)
SELECT subsystem, h, coalesce(temperature, mt) AS temperature, coalesce(price, mp) AS price,
       list_filter([CASE WHEN temperature IS NULL THEN 'temperature' END,
                    CASE WHEN price IS NULL THEN 'price' END], lambda x: x IS NOT NULL) AS imputed
FROM s CROSS JOIN m
"""

SCALE_FEATURES_SQL = _MODEL_ROWS_CTE + """,
s AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY subsystem ORDER BY h) <=
                     floor(0.8 * count(*) OVER (PARTITION BY subsystem)) THEN 'train' ELSE 'test' END AS split
      FROM complete),
v AS (SELECT subsystem, h, split, CAST(hour(h) AS DOUBLE) AS hour, CAST(isodow(h) - 1 AS DOUBLE) AS day_of_week,
             CAST(month(h) AS DOUBLE) AS month, CAST(quarter(h) AS DOUBLE) AS quarter,
             CAST(isodow(h) >= 6 AS DOUBLE) AS is_weekend, CAST(hour(h) BETWEEN 18 AND 21 AS DOUBLE) AS is_peak_hour,
             temperature, price, lag_1, lag_24, lag_168, mean_24, std_24, mean_168, std_168 FROM s),
u AS (UNPIVOT v ON hour, day_of_week, month, quarter, is_weekend, is_peak_hour, temperature, price, lag_1, lag_24,
      lag_168, mean_24, std_24, mean_168, std_168 INTO NAME feature VALUE value),
st AS (SELECT feature, avg(value) FILTER (WHERE split = 'train') AS m,
              stddev_pop(value) FILTER (WHERE split = 'train') AS sd FROM u GROUP BY 1)
SELECT subsystem, h, feature, split, value, CASE WHEN sd = 0 THEN 0.0 ELSE (value - m) / sd END AS scaled
FROM u JOIN st USING (feature)
"""

FEATURE_DRIFT_SQL = _MODEL_ROWS_CTE + """,
s AS (SELECT *, row_number() OVER (PARTITION BY subsystem ORDER BY h) <= floor(0.8 * count(*) OVER (PARTITION BY subsystem)) AS old FROM complete),
u AS (UNPIVOT s ON load, temperature, price, lag_1, lag_24, lag_168, mean_24, std_24, mean_168, std_168 INTO NAME feature VALUE value),
c AS (SELECT *, round(value, 6) AS v FROM u),
g AS (SELECT *, count(*) FILTER (WHERE old) OVER w / count(*) FILTER (WHERE old) OVER (PARTITION BY subsystem, feature) AS a,
             count(*) FILTER (WHERE NOT old) OVER w / count(*) FILTER (WHERE NOT old) OVER (PARTITION BY subsystem, feature) AS b
      FROM c WINDOW w AS (PARTITION BY subsystem, feature ORDER BY v))
SELECT subsystem, feature, count(*) FILTER (WHERE old) AS trained_rows, count(*) FILTER (WHERE NOT old) AS recent_rows,
       avg(value) FILTER (WHERE old) AS trained_mean, avg(value) FILTER (WHERE NOT old) AS recent_mean, max(abs(a - b)) AS distance
FROM g GROUP BY 1, 2
"""


def model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return MF.model_rows(series(spark, base_dir), hourly_prices(spark, base_dir))


def training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return MF.training_set(model_rows(spark, base_dir)).select(*MF.TRAINING_COLUMNS)


def split_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return MF.time_split(MF.training_set(model_rows(spark, base_dir)))


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model rows with their split, written once per input beside the models fitted on them.

    Files of a bounded number of rows let the fits of a long history share the work.
    """
    path = f"{_store(spark, base_dir)}/features"
    if not path_exists(spark, path):
        rows = MF.model_rows(series(spark, base_dir, reused=True), hourly_prices(spark, base_dir))
        MF.time_split(MF.training_set(rows)).write.mode("overwrite").option("maxRecordsPerFile", FEATURE_FILE_ROWS).parquet(path)
    rows = spark.read.parquet(path)
    if rows.filter(F.col("split") == "train").limit(1).count() == 0:
        raise ValueError("no complete model rows (lags, rolling, temperature and price) to train on")
    return rows


def _store(spark, base_dir, job: str = "load_models"):
    """Store of a fit, named for the state of its input files: changed input is fitted anew."""
    state = input_state(spark, base_dir, ["carga_horaria", "cmo_horario"])
    return table_path(spark, job, base_dir, f"{MODEL_STORE_VERSION}-{state}")


def trained(spark: SparkSession, base_dir: str) -> str:
    """Fit (once) and store features, models, scores and predictions; returns the store folder."""
    store = _store(spark, base_dir)
    if path_exists(spark, f"{store}/scores"):
        return store
    rows = feature_table(spark, base_dir)
    models = MM.fit_all(rows.filter(F.col("split") == "train"))
    MM.save_models(models, f"{store}/models")
    preds = None
    for name, model in models.items():
        p = MM.predict(model, rows).select("subsystem", "h", "split", "load", "prediction") \
            .withColumn("model", F.lit(name))
        preds = p if preds is None else preds.unionByName(p)
    base = baseline_predictions(series(spark, base_dir)).select("subsystem", "h", "prediction")
    preds = preds.unionByName(
        rows.select("subsystem", "h", "split", "load").join(base, ["subsystem", "h"])
        .withColumn("model", F.lit("baseline")))
    preds.write.mode("overwrite").partitionBy("model").parquet(f"{store}/predictions")
    stored = spark.read.parquet(f"{store}/predictions")
    scores = MM.mark_best(MM.regression_scores(stored, ["model", "split"]))
    scores.write.mode("overwrite").parquet(f"{store}/scores")
    return store


def forecast_next_day_model(spark: SparkSession, base_dir: str, hours: int = 24) -> DataFrame:
    """The next hours of each subsystem's load by the model with the lowest test error."""
    store = trained(spark, base_dir)
    best = spark.read.parquet(f"{store}/scores").filter("best").first().model
    estimate = ahead.by_previous_day if best == "baseline" else ahead.by_model(spark, PipelineModel.load(f"{store}/models/{best}"))
    rows = series(spark, base_dir).join(hourly_prices(spark, base_dir), ["subsystem", "h"], "left")
    known = rows.join(spark.read.parquet(f"{store}/features").select("subsystem").distinct(), "subsystem", "left_semi")
    found = ahead.forecast_ahead(ahead.latest_hours(known), estimate, hours)
    return spark.createDataFrame([(*row, best) for row in found], "subsystem string, k int, ts timestamp, forecast double, model string")


def load_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    store = trained(spark, base_dir)
    return spark.read.parquet(f"{store}/scores").select(
        "model", "split", "n", "rmse", "mae", "r2", "mape", "best")


def refine_load_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tuned load models and their mean, with the error on test rows before and after.

    The chosen models are saved beside the scores; ``MM.load_models(folder, ["forest", "boost"])`` reads them again.
    """
    store = _store(spark, base_dir, "refined_models")
    if not path_exists(spark, f"{store}/scores"):
        first = trained(spark, base_dir)
        scores, chosen = tuning.refine(spark.read.parquet(f"{first}/features"), tuning.candidates(),
                                       MM.load_models(f"{first}/models", list(tuning.ALTERNATIVES)))
        MM.save_models(chosen, f"{store}/models")
        spark.createDataFrame(scores, "model string, setting string, original boolean, chosen boolean, validation_rmse double, "
                                      "test_rmse double").write.mode("overwrite").parquet(f"{store}/scores")
    return spark.read.parquet(f"{store}/scores")


def model_error_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    store = trained(spark, base_dir)
    scores = spark.read.parquet(f"{store}/scores")
    best = scores.filter("best").agg(F.first("model")).scalar()
    test = spark.read.parquet(f"{store}/predictions").filter(
        (F.col("split") == "test") & (F.col("model") == best))
    e = F.col("prediction") - F.col("load")
    tagged = test.select(e.alias("e"), F.explode(F.array(
        F.struct(F.lit("subsystem").alias("slice_type"), F.col("subsystem").alias("slice")),
        F.struct(F.lit("period").alias("slice_type"), day_period(F.hour("h")).alias("slice")))).alias("s"))
    return tagged.groupBy("s.slice_type", "s.slice").agg(
        F.count("*").alias("n"), F.avg(F.abs("e")).alias("mae"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"), F.avg("e").alias("bias"))


def overfit_diagnosis(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = load_model_training(spark, base_dir)
    tr = scores.filter("split = 'train'").select("model", F.col("mae").alias("train_mae"),
                                                 F.col("r2").alias("train_r2"))
    te = scores.filter("split = 'test'").select("model", F.col("mae").alias("test_mae"),
                                                F.col("r2").alias("test_r2"))
    j = tr.join(te, "model")
    gap = F.try_divide(F.col("test_mae") - F.col("train_mae"), F.col("train_mae"))
    r2_gap = F.col("train_r2") - F.col("test_r2")
    verdict = (F.when((gap > 0.15) | (r2_gap > 0.1), "overfit")
               .when(F.col("train_r2") < 0.7, "underfit").otherwise("good"))
    return j.select("model", "train_mae", "test_mae", gap.alias("gap"), r2_gap.alias("r2_gap"),
                    verdict.alias("verdict"))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    forest = MM.load_models(f"{trained(spark, base_dir)}/models", ["forest"])["forest"]
    return MM.ranked(spark, MM.feature_importances(forest), "importance")


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far recent values of the load model's inputs lie from those it was trained on."""
    return MF.drift(split_rows(spark, base_dir))


def scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return MF.scale_long(split_rows(spark, base_dir))


def median_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = model_rows(spark, base_dir).dropna(subset=MF.LAG_ROLLING)
    out = MF.median_impute(MF.time_split(rows))
    return out.select("subsystem", "h", "temperature", "price", "imputed")


def _global_order(rows: DataFrame) -> DataFrame:
    """Rows of the feature table numbered by time, in no more partitions than the table has.

    A fit runs a job for each level of each tree; dealt over many small partitions, these spend their time on tasks.
    """
    from gridspark.operators.sequence import global_row_index
    return global_row_index(rows, ["h", "subsystem"], "row").coalesce(max(1, rows.rdd.getNumPartitions()))


def kfold_cross_validation(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Boosted model scored on each of ``folds`` contiguous folds of the time-ordered rows."""
    rows = _global_order(feature_table(spark, base_dir)).cache()
    n = rows.agg(F.count("*")).first()[0]
    size, extra = divmod(n, folds)
    # Fold k (1-based) covers rows [start_k, start_k + size + (k <= extra)).
    bounds, start = [], 0
    for k in range(1, folds + 1):
        length = size + (1 if k <= extra else 0)
        bounds.append((k, start, start + length))
        start += length
    trains = [rows.filter((F.col("row") < lo) | (F.col("row") >= hi)) for _, lo, hi in bounds]
    fitted = MM.fit_many(MM.boost, trains, threads=folds)
    out = []
    for (k, lo, hi), model in zip(bounds, fitted):
        test = rows.filter((F.col("row") >= lo) & (F.col("row") < hi))
        r = (MM.predict(model, test).agg(F.count("*").alias("n"),
                                         F.avg((F.col("load") - F.col("prediction")) ** 2).alias("mse"))
             .first())
        out.append((k, int(r["n"]), float(r["mse"]), None))
    rows.unpersist()
    mses = [r[2] for r in out]
    out.append((0, n, statistics.fmean(mses), statistics.pstdev(mses)))
    return spark.createDataFrame(out, "fold int, n bigint, mse double, mse_std double")


def time_series_cross_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest model on three expanding time cuts; each test block is a quarter of the rows."""
    rows = _global_order(feature_table(spark, base_dir)).cache()
    n = rows.agg(F.count("*")).first()[0]
    t = n // 4
    cuts = [(k, n - (4 - k) * t) for k in (1, 2, 3)]
    fitted = MM.fit_many(MM.forest, [rows.filter(F.col("row") < c) for _, c in cuts], threads=3)
    out = []
    for (k, c), model in zip(cuts, fitted):
        test = rows.filter((F.col("row") >= c) & (F.col("row") < c + t))
        mae = MM.predict(model, test).agg(F.avg(F.abs(F.col("load") - F.col("prediction")))).first()[0]
        out.append((k, c, t, float(mae), None))
    rows.unpersist()
    maes = [r[3] for r in out]
    out.append((0, None, None, statistics.fmean(maes), statistics.pstdev(maes)))
    return spark.createDataFrame(out, "fold int, train_n bigint, test_n bigint, mae double, mae_std double")


def learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest fitted on the first 10 %, 20 %, ..., 100 % of the training rows by time."""
    feats = feature_table(spark, base_dir)
    train = _global_order(feats.filter(F.col("split") == "train")).cache()
    test = feats.filter(F.col("split") == "test")
    n = train.agg(F.count("*")).first()[0]
    sizes = [(k / 10.0, (n * k) // 10) for k in range(1, 11)]
    fitted = MM.fit_many(MM.forest, [train.filter(F.col("row") < m) for _, m in sizes], threads=5)
    out = []
    for (frac, m), model in zip(sizes, fitted):
        err = F.avg(F.abs(F.col("load") - F.col("prediction")))
        tr = MM.predict(model, train.filter(F.col("row") < m)).agg(err).first()[0]
        te = MM.predict(model, test).agg(err).first()[0]
        out.append((frac, m, float(tr), float(te)))
    train.unpersist()
    return spark.createDataFrame(out, "fraction double, train_n bigint, train_mae double, test_mae double")


def _clustered(spark: SparkSession, base_dir: str):
    """k-means labels of the model table, fitted once per input and stored."""
    from gridspark.ml import cluster as MC
    store = _store(spark, base_dir, "load_clusters")
    if not path_exists(spark, f"{store}/profile"):
        data = MC.prepared(training_set(spark, base_dir)).cache()
        model = MC.best_kmeans(data)
        model.write().overwrite().save(f"{store}/model")
        labelled = model.transform(data).select("subsystem", "h", "load", *MC.Z_COLUMNS, "cluster")
        labelled.write.mode("overwrite").parquet(f"{store}/labels")
        MC.profile(spark.read.parquet(f"{store}/labels"), model.summary.trainingCost) \
            .write.mode("overwrite").parquet(f"{store}/profile")
        data.unpersist()
    return store


def load_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    store = _clustered(spark, base_dir)
    return spark.read.parquet(f"{store}/profile").select("cluster", "size", "mean_load", "inertia")


def cluster_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    from gridspark.ml import cluster as MC
    store = _clustered(spark, base_dir)
    labels = spark.read.parquet(f"{store}/labels")
    labelled = VectorAssembler(inputCols=MC.Z_COLUMNS, outputCol="features").transform(labels)
    return MC.silhouette(labelled)


def isolation_forest_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    from gridspark.ml import cluster as MC
    from gridspark.ml.isolation import isolation_forest
    rows = MC.prepared(training_set(spark, base_dir)).drop("features")
    return isolation_forest(rows, MC.Z_COLUMNS, ["subsystem", "h"])


def anomaly_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    flags = isolation_forest_anomalies(spark, base_dir)
    j = flags.join(training_set(spark, base_dir).select("subsystem", "h", "load"), ["subsystem", "h"])
    per = j.groupBy("anomaly").agg(F.count("*").alias("rows"), F.avg("load").alias("mean_load"),
                                   F.max("load").alias("max_load"))
    total = j.agg(F.count("*")).scalar()
    return per.select("anomaly", "rows", (F.col("rows") / total).alias("share"), "mean_load", "max_load")


def _shap_table(spark: SparkSession, base_dir: str) -> str:
    """Per-row, per-feature attributions of the forest on all test rows (stored once)."""
    import glob as _glob

    from pyspark.ml import PipelineModel

    from gridspark.ml import shap as MS
    store = trained(spark, base_dir)
    out = f"{store}/shap"
    if path_exists(spark, out):
        return out
    forest = PipelineModel.load(f"{store}/models/forest")
    model_dir = f"{store}/models/forest/stages"
    stage = forest.stages[-1]
    stage_path = f"{model_dir}/{len(forest.stages) - 1}_{stage.uid}"
    if not path_exists(spark, f"{stage_path}/data"):
        stage_path = [p for p in _glob.glob(f"{model_dir}/*") if "RandomForest" in p][0]
    nodes = MS.node_table(spark, stage_path)
    test = spark.read.parquet(f"{store}/features").filter(F.col("split") == "test")
    prepared = PipelineModel(stages=forest.stages[:-1]).transform(MM.numeric(test))
    attr = MS.attributions(prepared, nodes, "features", ["subsystem", "h"], MF.FEATURES)
    pred = MM.predict(forest, test).select("subsystem", "h", "prediction")
    attr.join(pred, ["subsystem", "h"]).write.mode("overwrite").parquet(out)
    return out


def shap_attributions(spark: SparkSession, base_dir: str) -> DataFrame:
    attr = spark.read.parquet(_shap_table(spark, base_dir))
    per = attr.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs"))
    from pyspark.sql import Window
    order = Window.orderBy(F.desc("mean_abs"), "feature")  # one row per model feature
    total = per.agg(F.sum("mean_abs")).scalar()
    r = per.withColumn("rank", F.row_number().over(order).cast("int"))
    top3 = r.filter(F.col("rank") <= 3).agg(F.sum("mean_abs")).scalar()
    return (r.filter(F.col("rank") <= 10)
            .select("rank", "feature", "mean_abs", (top3 / total).alias("top3_share")))
