"""Jobs read all of their input: folder tables, files in any order, and input that has changed."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from gridspark.operators import catalog, monitoring
from gridspark.operators.sequence import global_row_index
from gridspark.plans import chat, models, operations, records, streams
from gridspark.sources.tables import input_state, read_table
from tests.conftest import assert_same_rows, compare_with_sql


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_streams_of_many_shuffled_files_equal_their_batch_jobs(spark, sf001):
    """130 files in no order of time, taken in three micro-batches."""
    base = tempfile.mkdtemp(prefix="folders-")
    spark.conf.set("gridspark.storage.dir", tempfile.mkdtemp(prefix="store-"))
    for name in ("metricas_sistema", "registros_fonte", "chat_mensagens", "logs_erro"):
        read_table(spark, sf001, name).repartition(130).write.parquet(f"{base}/{name}.parquet")
    timely = operations.evaluated(spark, sf001).filter(~monitoring.is_late())
    pairs = [(streams.stream_minute_metrics, monitoring.minute_metrics(timely)), (streams.stream_health_runs, monitoring.health(timely)),
             (streams.stream_status_changes, monitoring.status_changes(timely)), (streams.stream_chat_sessions, chat.chat_sessions(spark, sf001)),
             (streams.stream_error_rate_sliding, operations.error_rate_sliding(spark, sf001)),
             (streams.stream_ingest_source_records, records.stored_records_view(spark, sf001))]
    for stream, batch in pairs:
        found = stream(spark, base)
        assert found.count() > 0
        assert_same_rows(found.collect(), batch.select(found.columns).collect())
    compare_with_sql(streams.stream_freshness_alerts(spark, base), streams.STREAM_FRESHNESS_ALERTS_SQL, sf001)


def test_ingestion_does_not_depend_on_arrival(spark, sf001):
    """The newest records land first, and the first file has nothing to reject."""
    base = tempfile.mkdtemp(prefix="reversed-")
    spark.conf.set("gridspark.storage.dir", tempfile.mkdtemp(prefix="store-"))
    landed = read_table(spark, sf001, "registros_fonte")
    half = landed.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    newest = landed.where(F.col("fetched_at") > half)
    rejected = records.ingest_quarantine(spark, sf001).select("record_id")
    columns = ["dataset_id", "period_start", "region", "metric_name", "value", "record_id"]
    clean = newest.join(rejected, "record_id", "left_anti").select(landed.columns)
    clean.write.parquet(f"{base}/registros_fonte-1.parquet")
    streams.stream_ingest_source_records(spark, base).count()
    landed.join(clean.select("record_id"), "record_id", "left_anti").select(landed.columns).write.parquet(
        f"{base}/registros_fonte-2.parquet")
    assert _rows(streams.stream_ingest_source_records(spark, base).select(columns)) == \
        _rows(records.stored_records_view(spark, sf001).select(columns))


def test_row_numbers_have_no_gaps(spark):
    n = 400_000
    rows = spark.range(n).select(
        F.timestamp_seconds(F.lit(1_700_000_000) + F.floor(F.col("id") / 4) * 3600).alias("h"),
        (F.col("id") % 4).alias("subsystem"), "id").repartition(16)
    numbered = global_row_index(rows, ["h", "subsystem"])
    assert numbered.where("row = id").count() == n


def test_fits_are_kept_per_state_of_the_input(spark, sf0001):
    base = tempfile.mkdtemp(prefix="changing-")
    for name in ("carga_horaria", "cmo_horario"):
        read_table(spark, sf0001, name).write.parquet(f"{base}/{name}.parquet")
    before = models._store(spark, base)
    assert before == models._store(spark, base)
    read_table(spark, sf0001, "carga_horaria").limit(5).write.mode("append").parquet(f"{base}/carga_horaria.parquet")
    assert models._store(spark, base) != before
    assert input_state(spark, base, ["cmo_horario"]) == input_state(spark, base, ["cmo_horario"])


def test_critical_dataset_without_records_warns(spark):
    cat = spark.createDataFrame([("a", True, None)], "external_id string, is_critical boolean, deleted_at timestamp")
    stored = spark.createDataFrame([], "dataset_id string, period_start timestamp")
    assert catalog.critical_staleness(cat, stored, F.current_timestamp()).first().warning is True
