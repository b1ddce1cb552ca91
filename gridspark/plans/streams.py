"""Streaming jobs (the tables read as streams) and the batch current-state merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.operators import corrections
from gridspark.session import table_path
from gridspark.sinks import append_new_keys
from gridspark.sources.tables import read_table
from gridspark.streaming import jobs

MERGE_LOAD_CORRECTIONS_SQL = """
WITH l AS (SELECT DISTINCT cod_areacarga, din_instante, dat_ingestao, val_cargaenergiamwmed FROM carga_horaria)
SELECT cod_areacarga, din_instante,
       arg_max(struct_pack(v := val_cargaenergiamwmed),
               struct_pack(d := dat_ingestao, hv := val_cargaenergiamwmed IS NOT NULL,
                           v := val_cargaenergiamwmed)).v AS val_cargaenergiamwmed,
       max(dat_ingestao) AS dat_ingestao, CAST(count(*) AS INTEGER) AS versions
FROM l GROUP BY 1, 2
"""

STREAM_GENERATION_HOURLY_SQL = """
WITH g AS (SELECT DISTINCT * FROM geracao_usina WHERE NOT (dat_ingestao > data_hora + INTERVAL 24 HOUR)),
s AS (SELECT *, coalesce(translate(lower(trim(fonte_geracao)), 'áàâãäéèêëíìîïóòôõöúùûüç',
                                   'aaaaaeeeeiiiiooooouuuuc'), 'unknown') AS source FROM g)
SELECT subsistema, source, data_hora, count(DISTINCT cod_unidade) AS units, sum(geracao_mw) AS generation
FROM s GROUP BY 1, 2, 3
"""

STREAM_FRESHNESS_ALERTS_SQL = """
WITH o AS (SELECT dataset_id, fetched_at,
                  lag(fetched_at) OVER (PARTITION BY dataset_id ORDER BY fetched_at) AS prev
           FROM registros_fonte)
SELECT dataset_id, prev AS silent_since, prev + INTERVAL 24 HOUR AS alert_at, fetched_at AS resumed_at
FROM o WHERE fetched_at - prev > INTERVAL 24 HOUR
"""


def merge_load_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge landed load rows into the stored current-state table.

    Landings are appended to a landings table only when not stored yet
    (replaying a batch adds nothing); the current table is recomputed from
    the landings and rewritten.
    """
    landings_path = table_path(spark, "load_corrections", base_dir, "landings")
    append_new_keys(spark, corrections.landings(read_table(spark, base_dir, "carga_horaria")),
                    landings_path, corrections.LANDING)
    state = corrections.current_state(spark.read.parquet(landings_path))
    current_path = table_path(spark, "load_corrections", base_dir, "current")
    state.write.mode("overwrite").parquet(current_path)
    return spark.read.parquet(current_path)


def stream_ingest_source_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.ingest_source_records(spark, base_dir).select(
        "dataset_id", "period_start", "region", "metric_name", "value", "record_id")


def stream_load_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.load_current_state(spark, base_dir).select(
        "cod_areacarga", "din_instante", "val_cargaenergiamwmed", "dat_ingestao",
        F.col("versions").cast("int").alias("versions"))


def stream_minute_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.minute_metrics(spark, base_dir)


def stream_health_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.health_runs(spark, base_dir)


def stream_error_rate_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.error_rate_sliding(spark, base_dir)


def stream_status_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.status_changes(spark, base_dir).select(
        "metric_id", "metric_name", "source", "recorded_at", "previous_status", "status", "change")


def stream_freshness_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.freshness_alerts(spark, base_dir)


def stream_chat_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.chat_sessions(spark, base_dir).select(
        "user_id", "session_start", "session_end", "messages", "questions")


def stream_generation_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.generation_hourly(spark, base_dir)
