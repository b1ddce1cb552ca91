"""Micro-batch sinks that are safe to replay.

Spark re-runs a micro-batch with the same id after a failure.  Every write
here is keyed by that id: a batch writes its own partition (``batch=<id>``)
or table version (``v=<id>``) with overwrite, and compares only against
earlier batches, so a replay rewrites the same rows instead of adding them
twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridspark.sinks import path_exists


def _null_safe_key(left: DataFrame, right: DataFrame, key: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in key])


def append_unseen(spark: SparkSession, rows: DataFrame, path: str, key: list[str],
                  batch_id: int) -> DataFrame:
    """Store the rows whose key no earlier batch stored, under ``batch=<batch_id>``.

    Returns the rows stored for this batch, read back from the table.
    """
    new = rows
    logged = StructType([*rows.schema.fields, StructField("batch", LongType())])
    if path_exists(spark, path):
        seen = spark.read.schema(logged).parquet(path).filter(F.col("batch") < batch_id).select(*key)
        new = rows.join(seen, _null_safe_key(rows, seen, key), "left_anti")
    (new.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))
    # With the schema given, a table whose batches had no rows so far reads as empty.
    stored = spark.read.schema(logged).parquet(path)
    return stored.filter(F.col("batch") == batch_id).drop("batch")


class ChangeLog:
    """Keyed stream output kept as an append-only log of per-batch changes.

    Each micro-batch writes only the rows it changed, into its own
    ``batch=<id>`` partition (overwritten on replay), so a batch costs what
    it emits, never the size of the table.  Readers take the newest row of
    each key, or sum the partial values of each key.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.path))

    def _snapshots(self) -> str:
        return f"{self.path}_snapshots"

    def _snapshot_batch(self) -> int | None:
        if not path_exists(self.spark, self._snapshots()):
            return None
        return self.spark.read.parquet(self._snapshots()).agg(F.max("upto")).first()[0]

    def _log(self) -> DataFrame | None:
        """Rows of the newest snapshot (as batch = its cut) and of the batches after it."""
        if not path_exists(self.spark, self.path):
            return None
        log = self.spark.read.parquet(self.path)
        cut = self._snapshot_batch()
        if cut is None:
            return log
        snap = (self.spark.read.parquet(self._snapshots()).filter(F.col("upto") == cut)
                .drop("upto").withColumn("batch", F.lit(cut).cast("long")))
        return snap.unionByName(log.filter(F.col("batch") > cut))

    def latest(self, key: list[str]) -> DataFrame | None:
        """The row of each key from the newest batch that wrote it."""
        log = self._log()
        if log is None:
            return None
        values = [c for c in log.columns if c not in key and c != "batch"]
        newest = log.groupBy(*key).agg(F.max_by(F.struct(*values), "batch").alias("r"))
        return newest.select(*key, *[F.col(f"r.{c}").alias(c) for c in values])

    def earliest(self, key: list[str], order: list[str]) -> DataFrame | None:
        """The row of each key that comes first in ``order``, whichever batch wrote it."""
        log = self._log()
        if log is None:
            return None
        values = [c for c in log.columns if c not in key and c != "batch"]
        first = log.groupBy(*key).agg(F.min_by(F.struct(*values), F.struct(*order)).alias("r"))
        return first.select(*key, *[F.col(f"r.{c}").alias(c) for c in values])

    def merged(self, key: list[str], aggregates: list[Column]) -> DataFrame | None:
        """Each key with its partial values of all batches put together by ``aggregates``."""
        log = self._log()
        return None if log is None else log.groupBy(*key).agg(*aggregates)

    def summed(self, key: list[str], value: str) -> DataFrame | None:
        """Each key with the sum of its partial values (null when all are null)."""
        return self.merged(key, [F.sum(value).alias(value)])

    def rows(self, schema: StructType, batch_id: int) -> DataFrame:
        """All logged rows up to a batch, as they were written."""
        logged = StructType([*schema.fields, StructField("batch", LongType())])
        return self.spark.read.schema(logged).parquet(self.path).filter(F.col("batch") <= batch_id).drop("batch")

    def compact(self, key: list[str], summed_value: str | None = None) -> int | None:
        """Write the current view as a snapshot cut at the newest batch; later reads start there.

        Nothing is deleted: the snapshot is a new partition ``upto=<batch>``,
        and reads skip log partitions at or below it (partition pruning).
        """
        if not path_exists(self.spark, self.path):
            return None
        cut = self.spark.read.parquet(self.path).agg(F.max("batch")).first()[0]
        view = self.summed(key, summed_value) if summed_value else self.latest(key)
        (view.withColumn("upto", F.lit(cut).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("upto").parquet(self._snapshots()))
        return cut
