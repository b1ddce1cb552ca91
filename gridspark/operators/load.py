"""Hourly load: cleaning, the subsystem series and the statistics built on it.

``standardise_load`` keeps the latest landing of each (area, hour), drops
non-positive values and adds calendar parts.  ``subsystem_load`` sums the
clean area values into the hourly subsystem series SL(s, h), the input of
every profile, trend, anomaly and forecast job.  SL holds one row per
subsystem and hour, so its size is bounded by the calendar span, not by the
number of landed rows; jobs that order a whole subsystem series in one
window partition rely on that bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.codes import load_level, subsystem_code, weekday_monday0

CLEAN_LOAD_COLUMNS = [
    "cod_areacarga", "din_instante", "subsystem", "load_mw", "temperature",
    "year", "month", "day", "hour", "weekday", "is_weekend", "load_level",
    "dat_ingestao",
]


def latest_landing(carga: DataFrame) -> DataFrame:
    """Latest landing per (cod_areacarga, din_instante); ties: larger value, nulls last.

    An aggregate (``max`` of an ordered struct) rather than a ranking window:
    it combines map-side, so only one row per key and partition is shuffled.
    """
    pick = F.max(F.struct(
        F.col("dat_ingestao"),
        F.col("val_cargaenergiamwmed").isNotNull().alias("has_value"),
        F.col("val_cargaenergiamwmed"),
        F.col("val_temperatura"),
        F.col("id_subsistema"),
        F.col("nom_subsistema"),
    )).alias("r")
    return (carga.groupBy("cod_areacarga", "din_instante").agg(pick)
            .select("cod_areacarga", "din_instante", "r.dat_ingestao",
                    "r.val_cargaenergiamwmed", "r.val_temperatura",
                    "r.id_subsistema", "r.nom_subsistema"))


def standardise_load(carga: DataFrame) -> DataFrame:
    """Clean area-hour load with canonical subsystem, calendar parts and load level."""
    latest = latest_landing(carga).filter(F.col("val_cargaenergiamwmed") > 0)
    ts = F.col("din_instante")
    return latest.select(
        "cod_areacarga", "din_instante",
        subsystem_code("id_subsistema").alias("subsystem"),
        F.col("val_cargaenergiamwmed").alias("load_mw"),
        F.col("val_temperatura").alias("temperature"),
        F.year(ts).alias("year"), F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour"),
        weekday_monday0(ts).alias("weekday"),
        (weekday_monday0(ts) >= 5).alias("is_weekend"),
        load_level(F.hour(ts)).alias("load_level"),
        "dat_ingestao",
    )


def subsystem_load(clean: DataFrame) -> DataFrame:
    """SL(s, h): summed clean load of the subsystem's areas per hour, with mean temperature."""
    return (clean.groupBy("subsystem", F.col("din_instante").alias("h"))
            .agg(F.sum("load_mw").alias("load"),
                 F.avg("temperature").alias("temperature"),
                 F.count("*").alias("areas")))


def indexed_series(sl: DataFrame) -> DataFrame:
    """Adds the row index i = 0..n-1 of each subsystem series in time order."""
    w = Window.partitionBy("subsystem").orderBy("h")
    return sl.withColumn("i", (F.row_number().over(w) - 1).cast("long"))


def daily_load(sl: DataFrame) -> DataFrame:
    """Daily avg, max, min, sample std and hour count of SL per subsystem."""
    return (sl.groupBy(F.to_date("h").alias("day"), "subsystem")
            .agg(F.avg("load").alias("avg_load"), F.max("load").alias("max_load"),
                 F.min("load").alias("min_load"), F.stddev_samp("load").alias("std_load"),
                 F.count("load").alias("hours")))


def load_summary(clean: DataFrame) -> DataFrame:
    """Statistics of clean area-hour load per subsystem and over all (subsystem ALL)."""
    out = (clean.rollup("subsystem")
           .agg(F.count("load_mw").alias("n"), F.avg("load_mw").alias("avg"),
                F.max("load_mw").alias("max"), F.min("load_mw").alias("min"),
                F.stddev_samp("load_mw").alias("std"),
                F.countDistinct("subsystem").alias("subsystems"),
                F.countDistinct("cod_areacarga").alias("areas"),
                F.grouping("subsystem").alias("g")))
    return out.select(
        F.when(F.col("g") == 1, F.lit("ALL")).otherwise(F.col("subsystem")).alias("subsystem"),
        "n", "avg", "max", "min", "std", "subsystems", "areas")


def hour_profile(sl: DataFrame) -> DataFrame:
    """Mean SL per hour of day; peak and valley hour (ties: smaller hour) and their ratio.

    Only subsystems with more than 24 SL values get a profile.
    """
    counts = sl.groupBy("subsystem").agg(F.count("*").alias("n")).filter("n > 24")
    by_hour = (sl.join(counts.select("subsystem"), "subsystem", "left_semi")
               .groupBy("subsystem", F.hour("h").alias("hour"))
               .agg(F.avg("load").alias("m")))
    agg = by_hour.groupBy("subsystem").agg(
        F.max(F.struct(F.col("m"), (-F.col("hour")).alias("nh"))).alias("pk"),
        F.min(F.struct(F.col("m"), F.col("hour"))).alias("vl"))
    return agg.select(
        "subsystem",
        (-F.col("pk.nh")).cast("int").alias("peak_hour"),
        F.col("vl.hour").cast("int").alias("valley_hour"),
        F.col("pk.m").alias("peak_mean"), F.col("vl.m").alias("valley_mean"),
        F.try_divide(F.col("pk.m"), F.col("vl.m")).alias("ratio"))


def day_hour_heatmap(sl: DataFrame) -> DataFrame:
    """Mean SL by (subsystem, weekday Monday 0, hour)."""
    return (sl.groupBy("subsystem", weekday_monday0("h").cast("int").alias("weekday"),
                       F.hour("h").cast("int").alias("hour"))
            .agg(F.avg("load").alias("mean_load"), F.count("*").alias("n")))


def weekend_effect(sl: DataFrame) -> DataFrame:
    """Weekday vs weekend mean SL and the percent change."""
    wd = weekday_monday0("h")
    out = sl.groupBy("subsystem").agg(
        F.avg(F.when(wd < 5, F.col("load"))).alias("weekday_mean"),
        F.avg(F.when(wd >= 5, F.col("load"))).alias("weekend_mean"))
    return out.withColumn(
        "change_pct",
        F.try_divide(F.lit(100.0) * (F.col("weekend_mean") - F.col("weekday_mean")), F.col("weekday_mean")))


def region_share(clean: DataFrame) -> DataFrame:
    """Each subsystem's share of the summed clean load."""
    per = clean.groupBy("subsystem").agg(F.sum("load_mw").alias("energy"))
    total = Window.partitionBy()  # over the handful of subsystem rows only
    return per.withColumn("share_pct", F.try_divide(F.lit(100.0) * F.col("energy"), F.sum("energy").over(total)))


def compare_regions(sl: DataFrame) -> DataFrame:
    """Per-subsystem SL statistics, top and bottom mean, and disparity between them."""
    stats = sl.groupBy("subsystem").agg(
        F.avg("load").alias("mean"), F.stddev_samp("load").alias("std"),
        F.min("load").alias("min"), F.max("load").alias("max"),
        F.count("load").alias("count"))
    everyone = Window.partitionBy()  # one row per subsystem: a handful of rows
    top = F.row_number().over(Window.orderBy(F.desc("mean"), "subsystem"))
    bottom = F.row_number().over(Window.orderBy("mean", "subsystem"))
    return stats.select(
        "subsystem", "mean", "std", "min", "max", "count",
        (top == 1).alias("is_top"), (bottom == 1).alias("is_bottom"),
        ((F.try_divide(F.max("mean").over(everyone), F.min("mean").over(everyone)) - 1) * 100)
        .alias("disparity_pct"))


def region_correlation(sl: DataFrame) -> DataFrame:
    """Pearson r of SL between each pair a < b of subsystems over their common hours."""
    a = sl.select(F.col("subsystem").alias("subsystem_a"), "h", F.col("load").alias("x"))
    b = sl.select(F.col("subsystem").alias("subsystem_b"), "h", F.col("load").alias("y"))
    pairs = a.join(b, "h").filter(F.col("subsystem_a") < F.col("subsystem_b"))
    out = pairs.groupBy("subsystem_a", "subsystem_b").agg(
        F.count("*").alias("n"), F.corr("x", "y").alias("r0"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"))
    r = F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("r0"))
    return out.select("subsystem_a", "subsystem_b", "n", r.alias("r"),
                      (F.abs(r) > 0.8).alias("strong"))


def measure_correlation(pairs: DataFrame, measure: str) -> DataFrame:
    """Pearson r of load against one measure per subsystem over rows where both exist.

    Every subsystem of ``pairs`` gets a row; r is null below two pairs or
    when either side has no variance.
    """
    both = F.col("load").isNotNull() & F.col(measure).isNotNull()
    x = F.when(both, F.col("load"))
    y = F.when(both, F.col(measure))
    out = pairs.groupBy("subsystem").agg(
        F.count_if(both).alias("n"), F.corr(x, y).alias("r0"),
        F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"))
    r = F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("r0"))
    return out.select("subsystem", F.lit(measure).alias("measure"), "n", r.alias("r"))
