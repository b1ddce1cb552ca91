"""Jobs over the service's monitoring readings, alerts and error log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.params import as_of_column
from gridspark.operators import errors, incidents, monitoring
from gridspark.plans import records as R
from gridspark.session import table_path
from gridspark.sources.tables import read_table

EVALUATE_CHECKS_SQL = """
SELECT metric_id, metric_name, source, recorded_at, value,
  CASE WHEN http_status IS NOT NULL AND http_status NOT IN (200, 201) THEN 'error'
       WHEN (value > threshold)
         OR (metric_name IN ('api_response_time', 'chat_request') AND value > 3000)
         OR (metric_name = 'data_freshness_hours' AND value > 24) THEN 'warning'
       ELSE 'ok' END AS status,
  CASE WHEN http_status IS NOT NULL AND http_status NOT IN (200, 201)
       THEN CASE WHEN is_critical_check THEN 'critical' ELSE 'high' END
       WHEN (value > threshold)
         OR (metric_name IN ('api_response_time', 'chat_request') AND value > 3000)
         OR (metric_name = 'data_freshness_hours' AND value > 24) THEN 'medium'
       ELSE 'low' END AS severity,
  CASE WHEN metric_name IN ('cpu_percent', 'memory_percent', 'disk_usage_mb', 'db_connections')
         THEN 'infrastructure'
       WHEN metric_name IN ('data_freshness_hours', 'ingestion_records') THEN 'data'
       WHEN metric_name IN ('api_response_time', 'error_rate', 'cache_hit_rate') THEN 'application'
       WHEN metric_name = 'chat_request' THEN 'usage' ELSE 'other' END AS category
FROM metricas_sistema
"""

ERROR_SUMMARY_SQL = """
WITH e AS (SELECT *, lower(trim(severity)) AS sev FROM logs_erro),
anchor AS (SELECT max(created_at) AS as_of FROM e)
SELECT error_type, sev AS severity, count(*) AS errors,
       count(*) FILTER (WHERE resolved IS NOT TRUE) AS unresolved,
       max(created_at) AS last_error,
       avg(epoch_us(resolved_at) / 1e6 - epoch_us(created_at) / 1e6)
         FILTER (WHERE resolved AND resolved_at >= created_at) AS mean_resolution_s
FROM e, anchor WHERE created_at > as_of - INTERVAL 30 DAY
GROUP BY 1, 2
"""


_EVALUATED = "WITH ev AS (" + EVALUATE_CHECKS_SQL.replace(
    "FROM metricas_sistema", ", is_critical_check, received_at, details FROM metricas_sistema") + ")"

HEALTH_REPORT_SQL = _EVALUATED + """,
r AS (
  SELECT to_timestamp(floor(epoch(recorded_at) / 300) * 300) AS run, count(*) AS checks,
         count(*) FILTER (WHERE status = 'error') AS errors,
         count(*) FILTER (WHERE status = 'warning') AS warnings,
         count(*) FILTER (WHERE severity = 'critical') AS criticals
  FROM ev GROUP BY 1),
s AS (SELECT *, CAST(greatest(0, 100 - 10 * errors - 5 * warnings - 20 * criticals) AS INTEGER) AS score FROM r)
SELECT run, checks, errors, warnings, criticals, score,
       CASE WHEN score < 50 OR criticals > 0 THEN 'critical'
            WHEN score < 75 OR errors > 0 THEN 'degraded'
            WHEN score < 90 OR warnings > 0 THEN 'warning' ELSE 'healthy' END AS status,
       CASE WHEN score >= 80 THEN 'operational' WHEN score >= 50 THEN 'degraded' ELSE 'critical' END AS band
FROM s
"""

STATUS_CHANGES_SQL = _EVALUATED + """,
p AS (SELECT *, lag(status) OVER (PARTITION BY metric_name, source ORDER BY recorded_at, metric_id) AS prev
      FROM ev)
SELECT metric_id, metric_name, source, recorded_at, prev AS previous_status, status,
       CASE WHEN prev = 'ok' AND status <> 'ok' THEN 'degraded' ELSE 'recovered' END AS change
FROM p WHERE (prev = 'ok' AND status <> 'ok') OR (prev <> 'ok' AND status = 'ok')
"""

ALERT_GROUPS_SQL = _EVALUATED + """,
f AS (SELECT *, to_timestamp(floor(epoch(recorded_at) / 300) * 300) AS run FROM ev WHERE status <> 'ok'),
g AS (SELECT run, severity, count(*) AS alerts,
             list_sort(list_distinct(list(metric_name || '@' || source))) AS checks
      FROM f GROUP BY 1, 2),
w AS (SELECT run, CASE min(CASE severity WHEN 'critical' THEN 0 WHEN 'high' THEN 1
                                         WHEN 'medium' THEN 2 ELSE 3 END)
                  WHEN 0 THEN 'critical' WHEN 1 THEN 'high' WHEN 2 THEN 'medium' ELSE 'low' END AS worst
      FROM f GROUP BY 1)
SELECT g.run, severity, alerts, checks, worst FROM g JOIN w USING (run)
"""

MINUTE_METRICS_SQL = _EVALUATED + """
SELECT date_trunc('minute', recorded_at) AS minute,
       avg(value) FILTER (WHERE metric_name = 'api_response_time') AS api_ms,
       avg(value) FILTER (WHERE metric_name = 'chat_request') AS chat_ms,
       count(*) FILTER (WHERE status = 'error') AS errors, count(*) AS readings
FROM ev GROUP BY 1
"""

MONITORING_DASHBOARD_SQL = """
WITH latest AS (
  SELECT metric_name, source, arg_max(struct_pack(id := metric_id, v := value, t := recorded_at), metric_id) AS r
  FROM metricas_sistema GROUP BY 1, 2),
a AS (SELECT metric_id, count(*) AS n FROM alertas WHERE status = 'active' GROUP BY 1),
t AS (SELECT max(recorded_at) AS as_of FROM metricas_sistema)
SELECT metric_name, source, r.id AS metric_id, r.v AS value, r.t AS recorded_at,
       CASE WHEN epoch(as_of) - epoch(r.t) <= 300 THEN 'fresh'
            WHEN epoch(as_of) - epoch(r.t) <= 3600 THEN 'recent' ELSE 'stale' END AS freshness,
       coalesce(a.n, 0) AS active_alerts
FROM latest CROSS JOIN t LEFT JOIN a ON a.metric_id = r.id
"""

ERROR_RATE_SLIDING_SQL = """
WITH e AS (SELECT created_at, lower(trim(severity)) AS sev FROM logs_erro),
s AS (SELECT created_at, sev,
             unnest(generate_series(date_trunc('hour', created_at) - INTERVAL 23 HOUR,
                                    date_trunc('hour', created_at), INTERVAL 1 HOUR)) AS window_start
      FROM e)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS errors,
       count(*) FILTER (WHERE sev = 'critical') AS critical,
       count(*) FILTER (WHERE created_at >= window_start + INTERVAL 23 HOUR) AS last_hour
FROM s GROUP BY 1
"""

ACTIVE_ALERT_ORDER_SQL = _EVALUATED + """,
f AS (SELECT * FROM ev WHERE status <> 'ok'
        AND recorded_at > (SELECT max(recorded_at) FROM metricas_sistema) - INTERVAL 30 MINUTE)
SELECT row_number() OVER (ORDER BY CASE severity WHEN 'critical' THEN 0 WHEN 'high' THEN 1
                                                 WHEN 'medium' THEN 2 ELSE 3 END,
                                   recorded_at DESC, metric_id) AS rank,
       metric_id, metric_name, source, severity, recorded_at
FROM f
"""

MONITORING_RECOMMENDATIONS_SQL = """
WITH l AS (SELECT metric_name, source, arg_max(struct_pack(id := metric_id, v := value), metric_id) AS r
           FROM metricas_sistema GROUP BY 1, 2),
x AS (SELECT CASE WHEN metric_name = 'data_freshness_hours' AND r.v > 24 THEN 'check_ingestion'
                  WHEN metric_name = 'disk_usage_mb' AND r.v > 8000 THEN 'free_disk'
                  WHEN metric_name = 'error_rate' AND r.v > 50 THEN 'investigate_errors'
                  WHEN metric_name = 'api_response_time' AND r.v > 3000 THEN 'speed_up_api' END AS rule,
             source, metric_name, r.v AS value, r.id AS metric_id FROM l)
SELECT * FROM x WHERE rule IS NOT NULL
"""

RECENT_ERRORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, error_id DESC) AS INTEGER) AS rank,
       error_id, error_type, severity, created_at
FROM logs_erro ORDER BY created_at DESC, error_id DESC LIMIT 10
"""

LATE_READINGS_SQL = """
WITH d AS (SELECT metric_name, (epoch_us(received_at) - epoch_us(recorded_at)) / 1e6 AS delay
           FROM metricas_sistema)
SELECT metric_name, count(*) FILTER (WHERE delay > 600) AS late, max(delay) FILTER (WHERE delay > 600) AS max_delay_s,
       count(*) FILTER (WHERE delay > 600) / count(*) AS share
FROM d GROUP BY 1 HAVING count(*) FILTER (WHERE delay > 600) > 0
"""


SERVICE_SUMMARY_SQL = R.SERVICE_SUMMARY_SQL

SYSTEM_HEALTH_SQL = """
WITH t AS (SELECT max(recorded_at) AS e FROM metricas_sistema)
SELECT metric_name, source, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, count(*) AS measurements,
       max(recorded_at) AS last_measurement
FROM metricas_sistema, t WHERE recorded_at > e - INTERVAL 24 HOUR GROUP BY 1, 2
"""

SERVICE_INCIDENTS_SQL = _EVALUATED + """,
o AS (SELECT *, count(*) FILTER (WHERE status = 'ok') OVER (PARTITION BY metric_name, source ORDER BY recorded_at, metric_id) AS run FROM ev),
i AS (SELECT metric_name, source, run, arg_min(metric_id, (recorded_at, metric_id)) AS first_metric_id, min(recorded_at) AS started_at, count(*) AS readings,
             max(CASE severity WHEN 'critical' THEN 3 WHEN 'high' THEN 2 ELSE 1 END) AS worst, list(metric_id) AS ids
      FROM o WHERE status <> 'ok' GROUP BY 1, 2, 3),
e AS (SELECT i.*, o.recorded_at AS ended_at FROM i LEFT JOIN o ON o.metric_name = i.metric_name AND o.source = i.source AND o.run = i.run + 1 AND o.status = 'ok')
SELECT first_metric_id, metric_name, source, started_at, ended_at, readings, ['medium', 'high', 'critical'][worst] AS worst,
       (SELECT count(*) FROM alertas a WHERE list_contains(ids, a.metric_id)) AS alerts,
       (SELECT min(triggered_at) FROM alertas a WHERE list_contains(ids, a.metric_id)) AS first_alert_at,
       (SELECT count(*) FROM logs_erro g WHERE lower(trim(severity)) IN ('error', 'critical') AND created_at >= started_at
               AND (ended_at IS NULL OR created_at < ended_at)) AS errors
FROM e
"""

CHECK_STATUS_COUNTS_SQL = _EVALUATED + """
SELECT metric_name, count(*) AS readings, count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'warning') AS warning, count(*) FILTER (WHERE status = 'error') AS error,
       avg(value) AS mean_value
FROM ev GROUP BY 1
"""


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "metricas_sistema")


def evaluated(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.evaluate(readings(spark, base_dir))


def evaluate_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluated(spark, base_dir).select(*monitoring.EVALUATED_COLUMNS)


def health_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.health(evaluated(spark, base_dir))


def status_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.status_changes(evaluated(spark, base_dir))


def alert_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.alert_groups(evaluated(spark, base_dir))


def active_alert_order(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return monitoring.active_alert_order(evaluated(spark, base_dir), as_of)


def monitoring_dashboard(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return monitoring.dashboard(readings(spark, base_dir), read_table(spark, base_dir, "alertas"), as_of)


def minute_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.minute_metrics(evaluated(spark, base_dir))


def monitoring_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.recommendations(readings(spark, base_dir))


def system_health(spark: SparkSession, base_dir: str, as_of=None, hours: int = 24) -> DataFrame:
    """Readings of the last hours per metric and source, with the time of the last one."""
    rows = readings(spark, base_dir)
    at, recorded = as_of_column(as_of, rows, "recorded_at"), F.col("recorded_at")
    recent = rows.filter((recorded > at - F.make_interval(hours=F.lit(int(hours)))) & (recorded <= at))
    return recent.groupBy("metric_name", "source").agg(
        F.avg("value").alias("avg_value"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.count("*").alias("measurements"), F.max("recorded_at").alias("last_measurement"))


def service_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each spell in which a check kept failing, with its length, the alerts raised and the errors logged meanwhile."""
    logged = read_table(spark, base_dir, "logs_erro").filter(F.col("severity").rlike(r"(?i)^\s*(error|critical)\s*$"))
    return incidents.incidents(evaluated(spark, base_dir), read_table(spark, base_dir, "alertas"), logged.select(F.col("created_at").alias("at")))


def check_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per check name: readings by evaluated status and the mean reading."""
    ev = evaluated(spark, base_dir)
    return ev.groupBy("metric_name").agg(
        F.count("*").alias("readings"), F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "warning").alias("warning"),
        F.count_if(F.col("status") == "error").alias("error"), F.avg("value").alias("mean_value"))


def late_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings that arrive over 10 minutes after they were recorded, per check name."""
    return monitoring.late_rows(readings(spark, base_dir))


def monitoring_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluate, store readings and alert groups, and report health per run.

    Stored tables are partitioned by run day and written with dynamic
    partition overwrite, so re-running a period replaces its rows only.
    """
    ev = evaluated(spark, base_dir).select(*monitoring.EVALUATED_COLUMNS)
    ev = ev.withColumn("run_day", F.to_date(monitoring.run_of("recorded_at")))
    (ev.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_day").parquet(table_path(spark, "monitoring", base_dir, "evaluated_readings")))
    stored = spark.read.parquet(table_path(spark, "monitoring", base_dir, "evaluated_readings"))
    groups = monitoring.alert_groups(stored).withColumn("run_day", F.to_date("run"))
    (groups.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_day").parquet(table_path(spark, "monitoring", base_dir, "alert_groups")))
    return monitoring.health(stored)


def error_summary(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return errors.summary(read_table(spark, base_dir, "logs_erro"), as_of)


def error_rate_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    return errors.sliding_rate(read_table(spark, base_dir, "logs_erro"))


def recent_errors(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return errors.recent(read_table(spark, base_dir, "logs_erro"), n)


def service_summary(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Last-hour ingestion batches by outcome, stored records and mean chat request time.

    Each part is a small aggregate emitted as (name, value) rows; one final
    aggregate turns them into the single summary row.
    """
    landed = R.landed(spark, base_dir)
    anchor = as_of_column(as_of, landed, "fetched_at")
    stored, batches = R.stored(spark, base_dir), R.ingest_batch_metrics(spark, base_dir)
    hour_ago = anchor - F.expr("INTERVAL 1 HOUR")
    recent = (F.col("last_fetch") > hour_ago) & (F.col("last_fetch") <= anchor)
    day = (F.col("fetched_at") > anchor - F.expr("INTERVAL 24 HOURS")) & (F.col("fetched_at") <= anchor)
    parts = [
        batches.agg(F.count_if(recent).alias("total"),
                    F.count_if(recent & (F.col("status") == "success")).alias("success"),
                    F.count_if(recent & (F.col("status") == "failed")).alias("errors")),
        stored.agg(F.count_if(day).alias("stored_last_24h"), F.count("*").alias("stored_total")),
    ]
    chat = readings(spark, base_dir).filter(
        (F.col("metric_name") == "chat_request") & (F.col("recorded_at") > hour_ago)
        & (F.col("recorded_at") <= anchor))
    parts.append(chat.agg(F.avg(monitoring.chat_response_ms()).alias("chat_ms")))
    longs = None
    for p in parts:
        rows = p.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v")) for c in p.columns])).alias("kv"))
        longs = rows if longs is None else longs.unionByName(rows)
    pick = {c: F.max(F.when(F.col("kv.k") == c, F.col("kv.v")))
            for c in ["total", "success", "errors", "stored_last_24h", "stored_total", "chat_ms"]}
    out = longs.agg(*[v.alias(k) for k, v in pick.items()])
    counts = ["total", "success", "errors", "stored_last_24h", "stored_total"]
    out = out.withColumns({c: F.col(c).cast("long") for c in counts})
    return out.select("total", "success", "errors",
                      (F.col("total") - F.col("success") - F.col("errors")).alias("pending"),
                      "stored_last_24h", "stored_total", "chat_ms")
