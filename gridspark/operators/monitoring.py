"""Monitoring jobs: evaluate check readings, score runs, detect changes, group alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.codes import seconds_between, severity_rank
from gridspark.functions.params import as_of_column

# Category of each check name; other names are "other".
CHECK_CATEGORIES = {
    "cpu_percent": "infrastructure",
    "memory_percent": "infrastructure",
    "disk_usage_mb": "infrastructure",
    "db_connections": "infrastructure",
    "data_freshness_hours": "data",
    "ingestion_records": "data",
    "api_response_time": "application",
    "error_rate": "application",
    "cache_hit_rate": "application",
    "chat_request": "usage",
}
#: What tells the readings of one check from those of others.
CHECK = ["metric_name", "source"]
SLOW_RESPONSE_MS = 3000.0
FRESHNESS_LIMIT_HOURS = 24.0
RUN_SECONDS = 300
LATE_AFTER_SECONDS = 600

# Recommendation rules on the latest reading of a check: (rule, check, limit).
RECOMMENDATION_RULES = [
    ("check_ingestion", "data_freshness_hours", 24.0),
    ("free_disk", "disk_usage_mb", 8000.0),
    ("investigate_errors", "error_rate", 50.0),
    ("speed_up_api", "api_response_time", 3000.0),
]

EVALUATED_COLUMNS = ["metric_id", "metric_name", "source", "recorded_at", "value",
                     "status", "severity", "category"]
HEALTH_COLUMNS = ["run", "checks", "errors", "warnings", "criticals", "score", "status", "band"]


def run_of(ts) -> F.Column:
    """Five-minute run holding an instant (floored, UTC)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / RUN_SECONDS) * RUN_SECONDS)


def evaluate(readings: DataFrame) -> DataFrame:
    """Status, severity and category of every reading (input columns kept)."""
    name, value = F.col("metric_name"), F.col("value")
    http = F.col("http_status")
    error = http.isNotNull() & ~http.isin(200, 201)
    warning = ((value.isNotNull() & F.col("threshold").isNotNull() & (value > F.col("threshold")))
               | (name.isin("api_response_time", "chat_request") & (value > SLOW_RESPONSE_MS))
               | ((name == "data_freshness_hours") & (value > FRESHNESS_LIMIT_HOURS)))
    status = F.when(error, "error").when(F.coalesce(warning, F.lit(False)), "warning").otherwise("ok")
    severity = (F.when((status == "error") & F.col("is_critical_check"), "critical")
                .when(status == "error", "high").when(status == "warning", "medium")
                .otherwise("low"))
    pairs = []
    for k, v in CHECK_CATEGORIES.items():
        pairs += [F.lit(k), F.lit(v)]
    category = F.coalesce(F.create_map(*pairs)[name], F.lit("other"))
    return readings.withColumns({"status": status, "severity": severity, "category": category})


def health(evaluated: DataFrame) -> DataFrame:
    """Score and status per five-minute run, with the dashboard band."""
    runs = evaluated.groupBy(run_of("recorded_at").alias("run")).agg(
        F.count("*").alias("checks"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.count_if(F.col("status") == "warning").alias("warnings"),
        F.count_if(F.col("severity") == "critical").alias("criticals"))
    return score_runs(runs)


def score_runs(runs: DataFrame) -> DataFrame:
    """Health score, status and band from per-run counts of checks, errors, warnings, criticals."""
    score = F.greatest(F.lit(0), F.lit(100) - 10 * F.col("errors") - 5 * F.col("warnings")
                       - 20 * F.col("criticals")).cast("int")
    runs = runs.withColumn("score", score)
    s = F.col("score")
    status = (F.when((s < 50) | (F.col("criticals") > 0), "critical")
              .when((s < 75) | (F.col("errors") > 0), "degraded")
              .when((s < 90) | (F.col("warnings") > 0), "warning").otherwise("healthy"))
    band = F.when(s >= 80, "operational").when(s >= 50, "degraded").otherwise("critical")
    return runs.select(*HEALTH_COLUMNS[:6], status.alias("status"), band.alias("band"))


def status_changes(evaluated: DataFrame) -> DataFrame:
    """Degraded (ok -> not ok) and recovered (not ok -> ok) against the previous reading.

    A check may hold a large share of all readings, so readings are ordered
    inside (check, day) buckets only; the first reading of a bucket takes
    the last status of the check's previous non-empty bucket, found over the
    (few) bucket rows of the check.
    """
    key = ["metric_name", "source"]
    order = ["recorded_at", "metric_id"]
    e = evaluated.select(*key, "metric_id", "recorded_at", "status",
                         F.to_date("recorded_at").alias("bucket"))
    in_bucket = Window.partitionBy(*key, "bucket").orderBy(*order)
    e = e.withColumn("prev", F.lag("status").over(in_bucket))
    last = e.groupBy(*key, "bucket").agg(
        F.max_by("status", F.struct(*order)).alias("last_status"))
    last = last.withColumn("carry", F.lag("last_status").over(Window.partitionBy(*key).orderBy("bucket")))
    e = e.join(last.select(*key, "bucket", "carry"), [*key, "bucket"])
    previous = F.coalesce(F.col("prev"), F.col("carry"))
    change = (F.when((previous == "ok") & (F.col("status") != "ok"), "degraded")
              .when((previous != "ok") & (F.col("status") == "ok"), "recovered"))
    return (e.select("metric_id", *key, "recorded_at", previous.alias("previous_status"), "status",
                     change.alias("change"))
            .filter(F.col("change").isNotNull()))


def status_days(evaluated: DataFrame) -> DataFrame:
    """Per check and day: its first reading, its last status and the changes between its readings."""
    day = Window.partitionBy(*CHECK, "day").orderBy("recorded_at", "metric_id")
    before = F.lag("status").over(day)
    changed = (before == "ok") != (F.col("status") == "ok")
    rows = evaluated.select(*CHECK, F.to_date("recorded_at").alias("day"), F.struct("recorded_at", "metric_id", "status").alias("reading"), "status",
                            "recorded_at", "metric_id").withColumn(
        "change", F.when(changed, F.struct("metric_id", "recorded_at", before.alias("previous_status"), "status")))
    return rows.groupBy(*CHECK, "day").agg(F.min("reading").alias("first"), F.max_by("status", "reading").alias("last_status"),
                                           F.collect_list("change").alias("changes"))


def changes_over_days(days: DataFrame) -> DataFrame:
    """The changes within the days of ``status_days`` and those from one day to the next."""
    before = F.lag("last_status").over(Window.partitionBy(*CHECK).orderBy("day"))
    days = days.withColumn("before", before)
    first = F.when((F.col("before") == "ok") != (F.col("first.status") == "ok"), F.struct(
        "first.metric_id", "first.recorded_at", F.col("before").alias("previous_status"), "first.status"))
    changes = days.select(*CHECK, F.explode(F.concat("changes", F.filter(F.array(first), lambda c: c.isNotNull()))).alias("c"))
    return changes.select("c.metric_id", *CHECK, "c.recorded_at", "c.previous_status", "c.status",
                          F.when(F.col("c.previous_status") == "ok", "degraded").otherwise("recovered").alias("change"))


def alert_groups(evaluated: DataFrame) -> DataFrame:
    """Failing readings per (run, severity) with the sorted distinct checks and the run's worst severity."""
    failing = evaluated.filter(F.col("status") != "ok").withColumn("run", run_of("recorded_at"))
    groups = failing.groupBy("run", "severity").agg(
        F.count("*").alias("alerts"),
        F.array_sort(F.collect_set(F.concat_ws("@", "metric_name", "source"))).alias("checks"))
    worst = F.min(F.struct(severity_rank("severity").alias("r"), F.col("severity"))).over(
        Window.partitionBy("run"))
    return groups.select("run", "severity", "alerts", "checks", worst["severity"].alias("worst"))


def active_alert_order(evaluated: DataFrame, as_of=None, minutes: int = 30) -> DataFrame:
    anchor = as_of_column(as_of, evaluated, "recorded_at")
    recent = evaluated.filter((F.col("status") != "ok")
                              & (F.col("recorded_at") > anchor - F.make_interval(mins=F.lit(minutes))))
    order = Window.orderBy(severity_rank("severity"), F.desc("recorded_at"), "metric_id")
    return recent.select(F.row_number().over(order).cast("long").alias("rank"), "metric_id",
                         "metric_name", "source", "severity", "recorded_at")


def latest_per_check(readings: DataFrame) -> DataFrame:
    """The reading with the largest metric_id of each (metric_name, source)."""
    latest = readings.groupBy("metric_name", "source").agg(
        F.max_by(F.struct("metric_id", "value", "recorded_at"), "metric_id").alias("r"))
    return latest.select("metric_name", "source", "r.metric_id", "r.value", "r.recorded_at")


def dashboard(readings: DataFrame, alerts: DataFrame, as_of=None) -> DataFrame:
    anchor = as_of_column(as_of, readings, "recorded_at")
    latest = latest_per_check(readings)
    active = (alerts.filter(F.col("status") == "active").groupBy("metric_id")
              .agg(F.count("*").alias("active_alerts")))
    age = seconds_between(anchor, F.col("recorded_at"))
    fresh = F.when(age <= 300, "fresh").when(age <= 3600, "recent").otherwise("stale")
    return (latest.join(active, "metric_id", "left")
            .select("metric_name", "source", "metric_id", "value", "recorded_at",
                    fresh.alias("freshness"),
                    F.coalesce("active_alerts", F.lit(0)).cast("long").alias("active_alerts")))


def minute_metrics(evaluated: DataFrame) -> DataFrame:
    name = F.col("metric_name")
    return (evaluated.groupBy(F.date_trunc("minute", "recorded_at").alias("minute"))
            .agg(F.avg(F.when(name == "api_response_time", F.col("value"))).alias("api_ms"),
                 F.avg(F.when(name == "chat_request", F.col("value"))).alias("chat_ms"),
                 F.count_if(F.col("status") == "error").alias("errors"),
                 F.count("*").alias("readings")))


def recommendations(readings: DataFrame) -> DataFrame:
    latest = latest_per_check(readings)
    fired = F.array(*[F.when((F.col("metric_name") == check) & (F.col("value") > limit), F.lit(rule))
                      for rule, check, limit in RECOMMENDATION_RULES])
    return (latest.select("*", F.explode(F.filter(fired, lambda x: x.isNotNull())).alias("rule"))
            .select("rule", "source", "metric_name", "value", "metric_id"))


def is_late(late_after_seconds: int = LATE_AFTER_SECONDS) -> F.Column:
    return seconds_between("received_at", "recorded_at") > late_after_seconds


def late_rows(readings: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    delay = seconds_between("received_at", "recorded_at")
    late = delay > late_after_seconds
    out = readings.groupBy("metric_name").agg(
        F.count_if(late).alias("late"), F.max(F.when(late, delay)).alias("max_delay_s"),
        F.count("*").alias("readings"))
    return (out.filter(F.col("late") > 0)
            .select("metric_name", "late", "max_delay_s",
                    (F.col("late") / F.col("readings")).alias("share")))


def chat_response_ms() -> F.Column:
    """Response time (ms) recorded in the JSON details of a chat request reading."""
    return F.get_json_object("details", "$.response_ms").try_cast("double")
