"""Streaming jobs over the grid tables.

Each job reads a table as a stream, processes all available data with an
``availableNow`` trigger and a checkpoint (so a restart resumes where it
stopped), and writes through replay-safe sinks.  Each returns the table its
sink maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions.codes import canonical_source, trimmed_lower
from gridspark.operators import corrections, ingest, monitoring
from gridspark.session import table_path
from gridspark.sources.tables import TABLE_SCHEMAS
from gridspark.streaming.sinks import ChangeLog, append_unseen
from gridspark.streaming.source import run_available, table_stream

def _paths(spark, job, base_dir):
    return (lambda name: table_path(spark, f"stream_{job}", base_dir, name))


# --- ingestion ------------------------------------------------------------------

def ingest_source_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records -> quarantine and the long record table, one record per key.

    Every batch logs its own winner of a key; the record that was fetched first wins over all
    batches, in whatever order they arrive.
    """
    p = _paths(spark, "ingest", base_dir)
    log = ChangeLog(spark, p("records"))

    def on_batch(batch, batch_id):
        parsed = ingest.parse_landed(batch).persist()
        append_unseen(spark, ingest.quarantine(parsed), p("quarantine"), ["record_id"], batch_id)
        log.append(ingest.stored_records(parsed), batch_id)
        parsed.unpersist()

    run_available(table_stream(spark, base_dir, "registros_fonte"), p("checkpoint"), on_batch)
    found = log.earliest(ingest.INGEST_KEY, ["fetched_at", "record_id"])
    if found is None:
        return ingest.records(spark.createDataFrame([], TABLE_SCHEMAS["registros_fonte"]))
    return found


def load_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed load rows merged into the current value per area and hour."""
    p = _paths(spark, "load_state", base_dir)
    state = ChangeLog(spark, p("current"))

    def on_batch(batch, batch_id):
        fresh = append_unseen(spark, corrections.landings(batch), p("landings"),
                              corrections.LANDING, batch_id)
        touched = fresh.select(*corrections.AREA_HOUR).distinct()
        history = spark.read.parquet(p("landings")).filter(F.col("batch") <= batch_id).drop("batch")
        rows = corrections.current_state(history.join(touched, corrections.AREA_HOUR, "left_semi"))
        state.append(rows, batch_id)

    run_available(table_stream(spark, base_dir, "carga_horaria"), p("checkpoint"), on_batch)
    current = state.latest(corrections.AREA_HOUR)
    if current is None:
        return spark.createDataFrame([], "cod_areacarga string, din_instante timestamp, "
                                     "val_cargaenergiamwmed double, dat_ingestao timestamp, versions int")
    return current


# --- monitoring ---------------------------------------------------------------------
#
# Files may land in any order, so no job waits for a watermark or walks rows in order of arrival.
# A micro-batch logs totals per stretch of time that can be added to those of other batches; what
# needs an order is put together from these when the result is read.

def _timely(batch: DataFrame) -> DataFrame:
    return monitoring.evaluate(batch.filter(~monitoring.is_late()))


def _log_totals(spark: SparkSession, base_dir: str, job: str, table: str, totals) -> ChangeLog:
    """Run ``totals`` over each micro-batch of ``table`` and log what it returns."""
    p = _paths(spark, job, base_dir)
    log = ChangeLog(spark, p("totals"))
    run_available(table_stream(spark, base_dir, table), p("checkpoint"), lambda batch, i: log.append(totals(batch), i))
    return log


def _sums(*names: str) -> list:
    return [F.sum(n).alias(n) for n in names]


def minute_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    value = lambda metric: F.when(F.col("metric_name") == metric, F.col("value"))

    def totals(batch):
        return _timely(batch).groupBy(F.date_trunc("minute", "recorded_at").alias("minute")).agg(
            F.sum(value("api_response_time")).alias("api_sum"), F.count(value("api_response_time")).alias("api_n"),
            F.sum(value("chat_request")).alias("chat_sum"), F.count(value("chat_request")).alias("chat_n"),
            F.count_if(F.col("status") == "error").alias("errors"), F.count("*").alias("readings"))

    t = _log_totals(spark, base_dir, "minute_metrics", "metricas_sistema", totals).merged(
        ["minute"], _sums("api_sum", "api_n", "chat_sum", "chat_n", "errors", "readings"))
    return t.select("minute", F.try_divide("api_sum", "api_n").alias("api_ms"), F.try_divide("chat_sum", "chat_n").alias("chat_ms"), "errors", "readings")


def health_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    def totals(batch):
        return monitoring.health(_timely(batch)).select("run", "checks", "errors", "warnings", "criticals")

    return monitoring.score_runs(_log_totals(spark, base_dir, "health_runs", "metricas_sistema", totals).merged(
        ["run"], _sums("checks", "errors", "warnings", "criticals")))


def error_rate_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors per hour are logged; a window of 24 hours adds up those of its hours."""
    def totals(batch):
        return batch.groupBy(F.date_trunc("hour", "created_at").alias("hour")).agg(
            F.count("*").alias("errors"), F.count_if(trimmed_lower("severity") == "critical").alias("critical"))

    hours = _log_totals(spark, base_dir, "error_rate", "logs_erro", totals).merged(["hour"], _sums("errors", "critical"))
    windows = hours.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("back"))
    start = F.col("hour") - F.make_interval(hours=F.col("back"))
    return windows.groupBy(start.alias("window_start"), (start + F.expr("INTERVAL 24 HOURS")).alias("window_end")).agg(
        F.sum("errors").alias("errors"), F.sum("critical").alias("critical"),
        F.coalesce(F.sum(F.when(F.col("back") == 23, F.col("errors"))), F.lit(0)).alias("last_hour"))


def status_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes of each check between ok and not ok; a reading that lands later corrects its day."""
    p = _paths(spark, "status_changes", base_dir)
    readings, days = ChangeLog(spark, p("readings")), ChangeLog(spark, p("days"))
    key = [*monitoring.CHECK, "day"]

    def on_batch(batch, batch_id):
        rows = _timely(batch).select("metric_id", *monitoring.CHECK, "recorded_at", "status", F.to_date("recorded_at").alias("day"))
        readings.append(rows, batch_id)
        touched = readings.rows(rows.schema, batch_id).join(rows.select(*key).distinct(), key, "left_semi")
        days.append(monitoring.status_days(touched), batch_id)

    run_available(table_stream(spark, base_dir, "metricas_sistema"), p("checkpoint"), on_batch)
    return monitoring.changes_over_days(days.latest(key))


# --- silences and sessions ------------------------------------------------------------

def _gaps(rows: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Logged stretches (first, last) of each key with the end of the one before and whether it lies over a gap back."""
    before = F.lag("last").over(Window.partitionBy(key).orderBy("stretch"))
    return rows.withColumn("before", before).withColumn(
        "gap", F.unix_micros("first") - F.unix_micros("before") > gap_seconds * 1_000_000)


def _stretch(at: str, gap_seconds: int):
    """Number of the stretch of time that holds an instant: within one, nothing lies more than a gap apart."""
    return F.floor(F.unix_micros(at) / (gap_seconds * 1_000_000)).alias("stretch")


def freshness_alerts(spark: SparkSession, base_dir: str, silent_hours: int = 24) -> DataFrame:
    """Silences of each dataset; a record that lands later splits or shortens the silence it falls in."""
    seconds = silent_hours * 3600

    def totals(batch):
        return batch.groupBy("dataset_id", _stretch("fetched_at", seconds)).agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))

    log = _log_totals(spark, base_dir, f"freshness_{silent_hours}h", "registros_fonte", totals)
    stretches = log.merged(["dataset_id", "stretch"], [F.min("first").alias("first"), F.max("last").alias("last")])
    return _gaps(stretches, "dataset_id", seconds).filter("gap").select(
        "dataset_id", F.col("before").alias("silent_since"), (F.col("before") + F.make_interval(hours=F.lit(silent_hours))).alias("alert_at"),
        F.col("first").alias("resumed_at"))


def chat_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """Sessions per user closed by more than ``gap_seconds`` of inactivity.

    Messages of a user within one stretch of that length belong together, so only a row per user and
    stretch is kept, however many messages an account has; a message that lands later may join two sessions.
    """
    def totals(batch):
        return batch.groupBy("user_id", _stretch("created_at", gap_seconds)).agg(
            F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count("*").alias("messages"),
            F.count_if(F.col("role") == "user").alias("questions"))

    log = _log_totals(spark, base_dir, f"chat_sessions_{gap_seconds}s", "chat_mensagens", totals)
    stretches = log.merged(["user_id", "stretch"], [F.min("first").alias("first"), F.max("last").alias("last"), *_sums("messages", "questions")])
    start = F.when(F.coalesce("gap", F.lit(True)), F.col("first"))
    of_user = Window.partitionBy("user_id").orderBy("stretch")
    parts = _gaps(stretches, "user_id", gap_seconds).withColumn("session_start", F.last(start, ignorenulls=True).over(of_user))
    return parts.groupBy("user_id", "session_start").agg(F.max("last").alias("session_end"), *_sums("messages", "questions"))


# --- generation -------------------------------------------------------------------

UNIT_HOUR = ["subsistema", "source", "data_hora", "cod_unidade"]


def generation_hourly(spark: SparkSession, base_dir: str, late_hours: int = 24) -> DataFrame:
    """Hourly generation per subsystem and source; rows landed over a day late are counted apart."""
    p = _paths(spark, "generation", base_dir)
    units = ChangeLog(spark, p("unit_hours"))
    gen = table_stream(spark, base_dir, "geracao_usina")

    def on_batch(batch, batch_id):
        late = F.col("dat_ingestao") > F.col("data_hora") + F.make_interval(hours=F.lit(late_hours))
        flagged = batch.withColumn("late", late)
        (flagged.groupBy().agg(F.count_if("late").alias("late_rows"), F.count("*").alias("rows"))
         .withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(p("late_counts")))
        timely = flagged.filter(~F.col("late")).drop("late").distinct()
        fresh = append_unseen(spark, timely, p("seen_rows"), list(timely.columns), batch_id)
        partial = (fresh.withColumn("source", canonical_source("fonte_geracao"))
                   .groupBy(*UNIT_HOUR).agg(F.sum("geracao_mw").alias("mw")))
        units.append(partial, batch_id)

    run_available(gen, p("checkpoint"), on_batch)
    t = units.merged(UNIT_HOUR, _sums("mw"))
    return t.groupBy("subsistema", "source", "data_hora").agg(
        F.count("*").alias("units"), F.sum("mw").alias("generation"))
