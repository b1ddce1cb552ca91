"""Consecutive row numbers over a global order without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_row_index(df: DataFrame, order: list[str], name: str = "row") -> DataFrame:
    """Add ``name`` = 0-based position of each row in ``order`` (a unique key led by a timestamp).

    Rows are numbered within their day; the rows of all days before (one small row per day)
    give the offset.  Days come from the key itself, so every evaluation numbers alike.
    """
    dated = df.withColumn("_day", F.to_date(order[0]))
    days = dated.groupBy("_day").agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy("_day").orderBy(*order)) - 1
    numbered = dated.withColumn("_local", local).alias("r").join(
        offsets.alias("o"), F.col("r._day").eqNullSafe(F.col("o._day")))
    return numbered.select("r.*", (F.col("_off") + F.col("_local")).cast("long").alias(name)).drop("_day", "_local")
