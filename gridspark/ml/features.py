"""The hourly model table and its preparation (split, imputation, scaling, encoding).

The model table has one row per (subsystem, hour): its size follows the
calendar span times the number of subsystems, not the volume of landed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.codes import capacity_of, criticality, weekday_monday0
from gridspark.operators.timeseries import lag_rolling_features

LAG_ROLLING = ["lag_1", "lag_24", "lag_168", "mean_24", "std_24", "mean_168", "std_168"]
FEATURES = ["hour", "day_of_week", "month", "quarter", "is_weekend", "is_peak_hour",
            "temperature", "price", *LAG_ROLLING]
CLUSTER_FEATURES = ["load", "hour", "day_of_week", "temperature", "price"]
TRAIN_SHARE = 0.8
TRAINING_COLUMNS = ["subsystem", "h", "load", "hour", "day_of_week", "month", "quarter",
                    "is_weekend", "is_peak_hour", "temperature", "price", *LAG_ROLLING,
                    "stress", "criticality", "efficiency"]


def calendar_columns(at: str = "h") -> dict[str, Column]:
    hour, weekday = F.hour(at), weekday_monday0(at)
    return {"hour": hour.cast("int"), "day_of_week": weekday.cast("int"), "month": F.month(at).cast("int"),
            "quarter": F.quarter(at).cast("int"), "is_weekend": weekday >= 5, "is_peak_hour": hour.between(18, 21)}


def model_rows(sl: DataFrame, prices: DataFrame) -> DataFrame:
    """Every (subsystem, h) with calendar, weather, price, lag, rolling and domain features.

    ``sl`` has (subsystem, h, load, temperature); ``prices`` has (subsystem, h, price).
    """
    feats = lag_rolling_features(sl).join(sl.select("subsystem", "h", "temperature"),
                                          ["subsystem", "h"])
    j = feats.join(prices, ["subsystem", "h"], "left")
    stress = F.col("load") / capacity_of("subsystem")
    return j.select(
        "subsystem", "h", "load", *[c.alias(name) for name, c in calendar_columns().items()],
        "temperature", "price", *LAG_ROLLING, stress.alias("stress"),
        criticality(stress).alias("criticality"),
        F.try_divide(F.col("load"), F.col("price") + 1).alias("efficiency"))


def training_set(rows: DataFrame) -> DataFrame:
    """Model rows with every lag, rolling, temperature and price present."""
    return rows.dropna(subset=[*LAG_ROLLING, "temperature", "price"])


def time_split(df: DataFrame, share: float = TRAIN_SHARE) -> DataFrame:
    """split = train for the first floor(share * n) rows of each subsystem by time, else test."""
    w = Window.partitionBy("subsystem").orderBy("h")
    n = F.count("*").over(Window.partitionBy("subsystem"))
    rn = F.row_number().over(w)
    return df.withColumn("split", F.when(rn <= F.floor(n * share), "train").otherwise("test"))


def numeric(df: DataFrame, cols=FEATURES) -> DataFrame:
    """Feature columns as doubles (booleans 0/1)."""
    return df.withColumns({c: F.col(c).cast("double") for c in cols})


def median_impute(rows: DataFrame, cols=("temperature", "price")) -> DataFrame:
    """Fill nulls with the train-split median of each column; ``imputed`` lists the filled columns."""
    medians = rows.filter(F.col("split") == "train").agg(
        *[F.median(c).alias(c) for c in cols]).first()
    fills = {c: F.coalesce(F.col(c), F.lit(medians[c]).cast("double")) for c in cols}
    imputed = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]),
                       lambda x: x.isNotNull())
    return rows.withColumn("imputed", imputed).withColumns(fills)


def _moments(df: DataFrame, cols, rows=None) -> dict:
    """Mean and population std of each column: one aggregate row, like a fitted scaler."""
    src = df if rows is None else df.filter(rows)
    r = src.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return {c: {"m": r[f"m_{c}"], "s": r[f"s_{c}"]} for c in cols}


def _z(value, m, s):
    if m is None or s is None:
        return F.lit(None).cast("double")
    if s == 0:
        return F.lit(0.0)
    return (value - F.lit(float(m))) / F.lit(float(s))


def scale_long(df: DataFrame, cols=FEATURES) -> DataFrame:
    """(subsystem, h, feature, split, value, scaled) with train-only mean and population std."""
    num = numeric(df, cols)
    stats = _moments(num, cols, F.col("split") == "train")
    long = num.select("subsystem", "h", "split", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"),
                 _z(F.col(c), stats[c]["m"], stats[c]["s"]).alias("scaled")) for c in cols])).alias("f"))
    return long.select("subsystem", "h", F.col("f.feature").alias("feature"), "split",
                       F.col("f.value").alias("value"), F.col("f.scaled").alias("scaled"))


def standardise_columns(df: DataFrame, cols=CLUSTER_FEATURES, suffix: str = "_z") -> DataFrame:
    """Add (x - mean) / population std of each column over all rows (0 when std is 0)."""
    num = numeric(df, cols)
    stats = _moments(num, cols)
    return num.withColumns({c + suffix: _z(F.col(c), stats[c]["m"], stats[c]["s"]) for c in cols})


def random_split(df: DataFrame, key: list[str], train_share: float = TRAIN_SHARE, seed: int = 42) -> DataFrame:
    """split = train for rows whose seeded hash of the key falls in the first share of 100 buckets.

    Stable across runs, partitionings and executor loss (no random state).
    """
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in key], F.lit(seed)), F.lit(100))
    return df.withColumn("split", F.when(bucket < int(round(train_share * 100)), "train").otherwise("test"))


def drift(df: DataFrame, cols=("load", "temperature", "price", *LAG_ROLLING)) -> DataFrame:
    """How far the test rows' values of each feature lie from those of the train rows, per subsystem.

    ``distance`` is the largest gap between the two cumulative shares (0: same distribution, 1: no overlap), taken
    over values rounded to 6 decimals.  Equal values are counted before they are put in order.
    """
    key = ["subsystem", "feature"]
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.round(c, 6).alias("value"), F.col(c).alias("exact")) for c in cols]))
    long = df.select("subsystem", (F.col("split") == "train").alias("trained"), pairs.alias("f")).select("subsystem", "trained", "f.*")
    counted = long.groupBy(*key, "value").agg(F.count_if("trained").alias("old"), F.count_if(~F.col("trained")).alias("new"),
                                              F.sum(F.when(F.col("trained"), F.col("exact"))).alias("old_sum"),
                                              F.sum(F.when(~F.col("trained"), F.col("exact"))).alias("new_sum"))
    whole = Window.partitionBy(*key)
    share = lambda c: F.try_divide(F.sum(c).over(whole.orderBy("value")), F.sum(c).over(whole))
    return counted.withColumn("gap", F.abs(share("old") - share("new"))).groupBy(*key).agg(
        F.sum("old").alias("trained_rows"), F.sum("new").alias("recent_rows"), F.try_divide(F.sum("old_sum"), F.sum("old")).alias("trained_mean"),
        F.try_divide(F.sum("new_sum"), F.sum("new")).alias("recent_mean"), F.max("gap").alias("distance"))
