"""Findings of the load analysis, and the dataset analysis entry point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.operators.load import compare_regions, hour_profile, region_correlation
from gridspark.operators.timeseries import trend_and_stats, zscore_counts

FINDING_SCHEMA = "subsystem string, finding string, value double, confidence double"


def _finding(name, cond, value):
    return F.when(cond, F.struct(F.lit(name).alias("finding"), value.cast("double").alias("value")))


def analysis_findings(sl: DataFrame) -> DataFrame:
    """One row per finding that holds for a subsystem, with confidence min(n/100, 1)."""
    t = trend_and_stats(sl)
    p = hour_profile(sl)
    a = zscore_counts(sl)
    j = t.join(p, "subsystem", "left").join(a, "subsystem", "left")
    found = F.array(
        _finding("trend_up", F.col("slope") > 0, F.col("slope")),
        _finding("trend_down", F.col("slope") <= 0, F.col("slope")),
        _finding("peak_hour", F.col("peak_hour").isNotNull(), F.col("peak_hour")),
        _finding("valley_hour", F.col("valley_hour").isNotNull(), F.col("valley_hour")),
        _finding("anomalies", F.col("anomalies") > 0, F.col("anomalies")),
        _finding("high_variability", F.col("cv_pct") > 20, F.col("cv_pct")),
        _finding("strong_daily_cycle", F.col("ratio") > 1.5, F.col("ratio")),
        _finding("high_peaks", F.col("max") > 1.3 * F.col("avg"), F.try_divide(F.col("max"), F.col("avg"))),
    )
    return (j.select("subsystem", "confidence", F.explode(F.filter(found, lambda x: x.isNotNull())).alias("f"))
            .select("subsystem", "f.finding", "f.value", "confidence"))


def regional_findings(sl: DataFrame) -> DataFrame:
    """Disparity and strong correlations across subsystems (subsystem ALL)."""
    counts = sl.agg(F.count("load").alias("n"), F.countDistinct("subsystem").alias("k"))
    conf = F.least(counts.select(F.try_divide(F.col("n"), F.lit(100.0) * F.col("k"))).scalar(), F.lit(1.0))
    comp = compare_regions(sl).select("disparity_pct").limit(1)
    disparity = (comp.filter(F.col("disparity_pct") / 100 > 0.5)
                 .select(F.lit("ALL").alias("subsystem"), F.lit("high_disparity").alias("finding"),
                         F.col("disparity_pct").alias("value")))
    strong = (region_correlation(sl).filter(F.col("strong"))
              .select(F.lit("ALL").alias("subsystem"),
                      F.concat_ws("_", F.lit("strong_correlation"), "subsystem_a", "subsystem_b")
                      .alias("finding"), F.col("r").alias("value")))
    return disparity.unionByName(strong).withColumn("confidence", conf)


def analyse_load(sl: DataFrame, start=None, end=None, regions=None) -> DataFrame:
    """Findings over SL restricted to [start, end] and regions; regional ones when several subsystems remain."""
    if start is not None:
        sl = sl.filter(F.col("h") >= F.lit(start).cast("timestamp"))
    if end is not None:
        sl = sl.filter(F.col("h") <= F.lit(end).cast("timestamp"))
    if regions:
        sl = sl.filter(F.col("subsystem").isin(list(regions)))
    per = analysis_findings(sl)
    several = sl.agg((F.countDistinct("subsystem") > 1).alias("many")).scalar()
    regional = regional_findings(sl).filter(several)
    return per.unionByName(regional)
