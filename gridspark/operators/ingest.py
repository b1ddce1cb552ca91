"""Ingestion of landed source records into the long record table.

Each landed record carries one source row as JSON text.  ``parse_landed``
maps it to the long form (dataset, period, region, metric, value) or gives a
rejection reason; ``stored_records`` keeps, per ingest key, the record
landed first (earliest fetched_at, then smallest record_id) - an
insert-that-skips-duplicates.  The winner is an aggregate (``min_by``), so it
combines map-side before the shuffle on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.codes import parse_decimal

INGEST_KEY = ["dataset_id", "period_start", "region", "metric_name"]
RECORD_COLUMNS = ["dataset_id", "period_start", "period_end", "year", "month", "day", "hour",
                  "region", "subsystem", "metric_type", "metric_name", "value", "unit",
                  "quality_flag", "record_id", "batch_id"]
#: Columns of the stored records table, which is partitioned by the last three.
RECORD_SCHEMA = ("period_start timestamp, period_end timestamp, day int, hour int, region string, subsystem string, "
                 "metric_type string, metric_name string, value double, unit string, quality_flag string, record_id long, "
                 "batch_id long, fetched_at timestamp, patamar string, dataset_id string, year int, month int")
RECORD_PARTITIONS = ["dataset_id", "year", "month"]
MAPPED_DATASETS = ("carga_energia", "cmo_pld", "bandeiras_tarifarias")
# Accepted time formats of source fields.
TIME_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd", "dd/MM/yyyy HH:mm")


# Payload fields read by the mapping (one JSON parse per record extracts them all).
PAYLOAD_FIELDS = ["din_instante", "DatCompetencia", "val_cargaenergiamwmed", "val_cmomediasemanal",
                  "val_cmo", "VlrAdicionalBandeira", "cod_areacarga", "nom_subsistema", "quality", "patamar"]


def _field(name: str):
    return F.col(f"f_{name}")


def parse_time(text):
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in TIME_FORMATS])


def parse_landed(landed: DataFrame) -> DataFrame:
    """Every landed record with its long-form fields and ``reason`` (null when usable)."""
    ds = F.col("dataset_id")
    is_load, is_price, is_tariff = (ds == "carga_energia", ds == "cmo_pld",
                                    ds == "bandeiras_tarifarias")
    time_text = F.when(is_tariff, _field("DatCompetencia")).otherwise(_field("din_instante"))
    weekly = parse_decimal(_field("val_cmomediasemanal"))
    value_text = (F.when(is_load, _field("val_cargaenergiamwmed"))
                  .when(is_price, F.when(weekly.isNotNull() & (weekly != 0), _field("val_cmomediasemanal"))
                        .otherwise(_field("val_cmo")))
                  .when(is_tariff, _field("VlrAdicionalBandeira")))
    fields = landed.select(
        "record_id", "batch_id", "dataset_id", "source_type", "fetched_at", "payload",
        F.json_tuple("payload", *PAYLOAD_FIELDS).alias(*[f"f_{n}" for n in PAYLOAD_FIELDS]))
    parsed = fields.select(
        "*", F.json_object_keys("payload").isNotNull().alias("json_ok"),
        parse_time(time_text).alias("period_start"),
        parse_decimal(value_text).alias("value"))
    reason = (F.when(~F.col("json_ok"), "bad_json")
              .when(~F.col("dataset_id").isin(*MAPPED_DATASETS), "unmapped_dataset")
              .when(F.col("period_start").isNull(), "bad_time")
              .when(F.col("value").isNull(), "bad_value"))
    ps = F.col("period_start")
    region = (F.when(is_load, F.coalesce(_field("cod_areacarga"), _field("nom_subsistema")))
              .when(is_price, _field("nom_subsistema")).when(is_tariff, F.lit("Brasil")))
    return parsed.select(
        "record_id", "batch_id", "dataset_id", "source_type", "fetched_at", "payload",
        reason.alias("reason"), ps.alias("period_start"), ps.alias("period_end"),
        F.year(ps).alias("year"), F.month(ps).alias("month"),
        F.when(is_tariff, F.lit(1)).otherwise(F.dayofmonth(ps)).alias("day"),
        F.when(is_price | is_tariff, F.lit(0)).otherwise(F.hour(ps)).alias("hour"),
        region.alias("region"),
        F.when(is_tariff, F.lit("Nacional")).otherwise(_field("nom_subsistema")).alias("subsystem"),
        F.when(is_load, "load").when(is_price, "price").when(is_tariff, "tariff").alias("metric_type"),
        F.when(is_load, "carga_energia").when(is_price, "cmo")
        .when(is_tariff, "bandeira_tarifaria").alias("metric_name"),
        "value",
        F.when(is_load, "MWmed").when(is_price, "R$/MWh").when(is_tariff, "R$/100kWh").alias("unit"),
        F.coalesce(_field("quality"), F.lit("verified")).alias("quality_flag"),
        F.when(is_price, _field("patamar")).alias("patamar"))


def quarantine(parsed: DataFrame) -> DataFrame:
    return (parsed.filter(F.col("reason").isNotNull())
            .select("record_id", "dataset_id", "batch_id", "fetched_at", "reason"))


def stored_records(parsed: DataFrame, extra=("fetched_at", "patamar")) -> DataFrame:
    """One record per ingest key: the earliest landing (fetched_at, then record_id)."""
    good = parsed.filter(F.col("reason").isNull())
    keep = [c for c in RECORD_COLUMNS if c not in INGEST_KEY] + list(extra)
    win = good.groupBy(*INGEST_KEY).agg(
        F.min_by(F.struct(*keep), F.struct("fetched_at", "record_id")).alias("r"))
    return win.select(*INGEST_KEY, *[F.col(f"r.{c}").alias(c) for c in keep])


def records(landed: DataFrame) -> DataFrame:
    """Stored records (record table columns plus fetched_at and patamar) from landed records."""
    return stored_records(parse_landed(landed))


def batch_metrics(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per landing batch: processed, stored (winners), rejected, duplicates, fetch span, status."""
    winners = stored.select("record_id").withColumn("won", F.lit(True))
    j = parsed.select("record_id", "batch_id", "fetched_at", "reason").join(winners, "record_id", "left")
    out = j.groupBy("batch_id").agg(
        F.count("*").alias("processed"), F.count_if(F.col("won")).alias("stored"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
    status = (F.when(F.col("rejected") == 0, "success").when(F.col("stored") > 0, "partial")
              .otherwise("failed"))
    return out.select("batch_id", "processed", "stored", "rejected",
                      (F.col("processed") - F.col("stored") - F.col("rejected")).alias("duplicates"),
                      "first_fetch", "last_fetch", status.alias("status"))


def plan_updates(landed: DataFrame, catalog: DataFrame,
                 critical=("carga_energia", "cmo_pld", "bandeiras_tarifarias")) -> DataFrame:
    """Create or update actions for the source's datasets against the live catalogue."""
    src = landed.groupBy("dataset_id").agg(F.max("fetched_at").alias("updated_at"))
    live = catalog.filter(F.col("deleted_at").isNull()).select(
        F.col("external_id").alias("dataset_id"), "last_updated", F.lit(True).alias("known"))
    j = src.join(live, "dataset_id", "left")
    crit = F.col("dataset_id").isin(*critical)
    action = (F.when(F.col("known").isNull(), "create")
              .when(F.col("last_updated").isNull() | (F.col("updated_at") > F.col("last_updated")),
                    "update"))
    priority = (F.when(crit, "critical").when(action == "create", "high").otherwise("normal"))
    rank = F.when(priority == "critical", 0).when(priority == "high", 1).otherwise(2)
    return (j.withColumn("action", action).filter(F.col("action").isNotNull())
            .select("dataset_id", "action", priority.alias("priority"), rank.cast("int").alias("rank"),
                    "updated_at", "last_updated"))


def update_catalog(catalog: DataFrame, stored: DataFrame, as_of) -> DataFrame:
    """Row count, period range, last update and last-hour rows per catalogue dataset."""
    recent = (F.col("fetched_at") > as_of - F.expr("INTERVAL 1 HOUR")) & (F.col("fetched_at") <= as_of)
    per = stored.groupBy(F.col("dataset_id").alias("external_id")).agg(
        F.count("*").alias("n"), F.min("period_start").alias("first_period"),
        F.max("period_start").alias("last_period"), F.max("fetched_at").alias("last_fetch"),
        F.count_if(recent).alias("recent"))
    j = catalog.join(per, "external_id", "left")
    return j.select(
        "external_id", F.coalesce("n", F.lit(0)).cast("long").alias("row_count"),
        "first_period", "last_period",
        F.greatest("last_updated", "last_fetch").alias("last_updated"),
        F.coalesce("recent", F.lit(0)).cast("long").alias("recent_rows"))

