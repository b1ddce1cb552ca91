"""Stream sources over the stored tables and a run-to-completion helper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridspark.session import use_utc
from gridspark.sources.tables import TABLE_SCHEMAS


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 files_per_trigger: int = 64) -> DataFrame:
    """Rows of table ``name`` as a stream with the table's declared schema.

    The table is the file or folder ``<base_dir>/<name>.parquet`` with what lands in it, and
    files or folders that land beside it under a name that begins and ends alike.
    """
    use_utc(spark)
    return (spark.readStream.schema(TABLE_SCHEMAS[name])
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{base_dir}/{name}*.parquet"))


def run_available(stream: DataFrame, checkpoint: str, on_batch, output_mode: str = "append"
                  ) -> StreamingQuery:
    """Process everything available now, then stop; restarts resume from ``checkpoint``."""
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q
