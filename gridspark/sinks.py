"""Table writers: append-only upserts and export bundles."""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet table is stored at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def append_new_keys(spark: SparkSession, rows: DataFrame, path: str, key: list[str],
                    partition_by: list[str] | None = None) -> DataFrame:
    """Insert ``rows`` whose key is not stored yet (an append-only upsert).

    Keys compare null-safely.  The append is one committed Spark job, so a
    run stopped half-way leaves the table as it was and re-running appends
    exactly the missing keys; running twice appends nothing the second time.
    Returns the rows that were appended (as planned before the write).
    """
    new = rows
    if path_exists(spark, path):
        stored = spark.read.parquet(path).select(*key).distinct()
        cond = [rows[k].eqNullSafe(stored[k]) for k in key]
        new = rows.join(stored, cond, "left_anti")
    if partition_by:  # few files per partition, and several tasks for a large one
        new.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        new.write.mode("append").parquet(path)
    return new


def write_bundle(spark: SparkSession, records: DataFrame, folder: str, by: str,
                 metadata_json: str) -> DataFrame:
    """Write records as CSV and JSON, one sub-folder per ``by`` value, plus metadata.

    Returns the manifest (``by``, format, rows) counted back from the files.
    """
    records.write.mode("overwrite").partitionBy(by).option("header", True).csv(f"{folder}/csv")
    records.write.mode("overwrite").partitionBy(by).json(f"{folder}/json")
    meta = json.loads(metadata_json)
    entries = records.select(by).distinct().select(
        by, *[F.lit(v).alias(k) for k, v in meta.items()])
    entries.coalesce(1).write.mode("overwrite").json(f"{folder}/metadata")
    csv_rows = (spark.read.option("header", True).csv(f"{folder}/csv")
                .groupBy(by).agg(F.count("*").alias("rows")).withColumn("format", F.lit("csv")))
    json_rows = (spark.read.json(f"{folder}/json")
                 .groupBy(by).agg(F.count("*").alias("rows")).withColumn("format", F.lit("json")))
    return csv_rows.unionByName(json_rows).select(F.col(by).cast("string").alias(by), "format", "rows")
