"""Small helpers for frames whose other columns are not known."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.session import storage_root


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` is called so (in any case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def new_folder(spark: SparkSession, kind: str) -> str:
    """A folder of its own for this run, under the storage that all executors share."""
    return f"{storage_root(spark)}/{kind}-{uuid.uuid4().hex}"


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once and read back: later reads recompute nothing and survive lost executors."""
    spark = df.sparkSession
    path = new_folder(spark, kind)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def id_slices(df: DataFrame, key: str, count: int) -> list[int]:
    """Keys that cut ``df`` into ``count`` runs of about equal size in ascending order of ``key``."""
    if count < 2:
        return []
    cuts = df.approxQuantile(key, [i / count for i in range(1, count)], 0.1 / count)
    return sorted({int(c) for c in cuts})


def slice_of(key: Column, cuts: list[int]) -> Column:
    """Number of the run that a key lies in; null keys lie in the first."""
    if not cuts:
        return F.lit(0)
    at = F.array(*[F.lit(c).cast("long") for c in cuts])
    return F.coalesce(F.size(F.filter(at, lambda c: c <= key)), F.lit(0))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about ``most`` bytes of text, so that what a task makes of
    them at a time is bounded; a longer text has a slice of its own or ends one."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
            new = np.diff(np.cumsum(sizes, dtype=np.int64) // most) > 0
            starts = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
            for a, b in zip(starts[:-1], starts[1:]):
                yield batch.slice(a, b - a)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys, which may reach over batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for c in columns:
            new[1:] |= pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False)
        starts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for a, b in zip(starts[:-1], starts[1:]):
            key = tuple(c[a].as_py() for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)
