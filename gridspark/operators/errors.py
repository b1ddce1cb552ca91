"""Error-log jobs: summaries, sliding error rates and the newest errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.codes import seconds_between, trimmed_lower
from gridspark.functions.params import as_of_column


def normalised(errors: DataFrame) -> DataFrame:
    return errors.withColumn("severity", trimmed_lower("severity"))


def summary(errors: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    e = normalised(errors)
    anchor = as_of_column(as_of, e, "created_at")
    recent = e.filter(F.col("created_at") > anchor - F.make_interval(days=F.lit(days)))
    resolved = F.coalesce(F.col("resolved"), F.lit(False))
    took = F.when(resolved & (F.col("resolved_at") >= F.col("created_at")),
                  seconds_between("resolved_at", "created_at"))
    return recent.groupBy("error_type", "severity").agg(
        F.count("*").alias("errors"), F.count_if(~resolved).alias("unresolved"),
        F.max("created_at").alias("last_error"), F.avg(took).alias("mean_resolution_s"))


def sliding_rate(errors: DataFrame, length: str = "24 hours", step: str = "1 hour") -> DataFrame:
    """Errors, critical errors and final-hour errors per sliding window with any error."""
    e = normalised(errors)
    w = e.select(F.window("created_at", length, step).alias("w"), "created_at", "severity")
    last_hour = F.col("created_at") >= F.col("w.end") - F.expr("INTERVAL 1 HOUR")
    return (w.groupBy("w").agg(F.count("*").alias("errors"),
                               F.count_if(F.col("severity") == "critical").alias("critical"),
                               F.count_if(last_hour).alias("last_hour"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "errors", "critical", "last_hour"))


def recent(errors: DataFrame, n: int = 10) -> DataFrame:
    """The n newest errors (ties: larger error_id first), ranked 1..n."""
    order = [F.desc("created_at"), F.desc("error_id")]
    top = errors.orderBy(*order).limit(int(n))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "error_id", "error_type", "severity", "created_at")
