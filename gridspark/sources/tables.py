"""Explicit schemas of the grid tables and a reader that applies them.

Reading with a declared schema keeps jobs independent of file inference and
lets Catalyst push filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.session import use_utc

TABLE_SCHEMAS: dict[str, str] = {
    "carga_horaria": (
        "cod_areacarga string, id_subsistema string, nom_subsistema string, "
        "din_instante timestamp, val_cargaenergiamwmed double, "
        "val_temperatura double, dat_ingestao timestamp"),
    "geracao_usina": (
        "codigo_usina string, cod_unidade string, nom_usina string, "
        "tipo_usina string, fonte_geracao string, subsistema string, "
        "data_hora timestamp, geracao_mw double, capacidade_instalada double, "
        "disponibilidade double, dat_ingestao timestamp"),
    "reservatorios": (
        "codigo_reservatorio string, nom_reservatorio string, subsistema string, "
        "data_medicao date, nivel_m double, volume_util_pct double, "
        "vazao_afluente double, vazao_defluente double, vazao_turbinada double, "
        "vazao_vertida double, energia_armazenada double, "
        "energia_armazenada_percentual double"),
    "cmo_horario": (
        "id_subsistema string, nom_subsistema string, din_instante timestamp, "
        "val_cmoleve double, val_cmomedia double, val_cmopesada double, "
        "val_cmomediasemanal double, val_cmo double, patamar string"),
    "intercambio": (
        "subsistema_origem string, subsistema_destino string, data_hora timestamp, "
        "valor_mw double, capacidade_maxima double, restricoes string"),
    "bandeiras": (
        "dat_competencia date, nom_bandeira_acionada string, "
        "vlr_adicional_bandeira double, dat_geracao_conjunto_dados date, "
        "motivo_acionamento string"),
    "catalogo": (
        "external_id string, name string, source_type string, status string, "
        "category string, tags array<string>, last_updated timestamp, "
        "update_frequency string, row_count bigint, retention_days int, "
        "is_critical boolean, deleted_at timestamp, metadata string"),
    "registros_fonte": (
        "record_id bigint, batch_id bigint, dataset_id string, source_type string, "
        "fetched_at timestamp, payload string"),
    "metricas_sistema": (
        "metric_id bigint, metric_name string, source string, value double, "
        "unit string, threshold double, http_status int, "
        "is_critical_check boolean, details string, recorded_at timestamp, "
        "received_at timestamp"),
    "alertas": (
        "alert_id bigint, metric_id bigint, status string, severity string, "
        "message string, triggered_at timestamp, resolved_at timestamp"),
    "logs_erro": (
        "error_id bigint, error_type string, severity string, message string, "
        "source string, context string, created_at timestamp, resolved boolean, "
        "resolved_at timestamp"),
    "chat_mensagens": (
        "message_id bigint, session_id bigint, user_id bigint, role string, "
        "content string, model_used string, tokens_used int, "
        "response_time_ms int, created_at timestamp"),
}


def table_location(base_dir: str, name: str) -> str:
    """Parquet location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    use_utc(spark)
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_location(base_dir, name))


def input_state(spark: SparkSession, base_dir: str, names: list[str]) -> str:
    """Short text that changes when any file of the tables is added, removed or rewritten."""
    states = []
    for name in names:
        files = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{base_dir}/{name}.parquet").select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        states.append(files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first())
    return hashlib.sha1(repr([tuple(s) for s in states]).encode()).hexdigest()[:12]
