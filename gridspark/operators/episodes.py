"""Spells: runs of consecutive readings that all meet a condition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spells(readings: DataFrame, series: list[str], step_seconds: int, bucket: Column) -> DataFrame:
    """Longest runs of ``readings`` (series, at, value) that follow each other at ``step_seconds``.

    There is one reading per series and time.  Runs are found within buckets of time, so no task orders
    a whole series; the parts of a run that goes on in the next bucket are then put together.  Returns
    first and last time, number of readings, and highest and lowest value of each run.
    """
    seconds = F.unix_timestamp("at")
    within = Window.partitionBy(*series, "bucket").orderBy("at")
    rows = readings.withColumn("bucket", bucket)
    rows = rows.withColumn("run", seconds / step_seconds - F.row_number().over(within))  # constant while there is no gap
    totals = [F.min("start_at").alias("start_at"), F.max("end_at").alias("end_at"), F.sum("readings").alias("readings"),
              F.max("highest").alias("highest"), F.min("lowest").alias("lowest")]
    rows = rows.select(*series, "bucket", "run", F.col("at").alias("start_at"), F.col("at").alias("end_at"),
                       F.lit(1).cast("long").alias("readings"), F.col("value").alias("highest"), F.col("value").alias("lowest"))
    parts = rows.groupBy(*series, "bucket", "run").agg(*totals)
    over_parts = Window.partitionBy(*series).orderBy("start_at")
    gap = F.unix_timestamp("start_at") - F.unix_timestamp(F.lag("end_at").over(over_parts))
    parts = parts.withColumn("begins", F.when(gap.isNull() | (gap > step_seconds), F.col("start_at")))
    parts = parts.withColumn("spell", F.last("begins", ignorenulls=True).over(over_parts))
    return parts.groupBy(*series, "spell").agg(*totals).drop("spell")
