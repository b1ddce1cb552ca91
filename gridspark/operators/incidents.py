"""Incidents: spells in which a check kept failing, with what else went wrong meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.codes import severity_rank
from gridspark.operators.monitoring import CHECK


def with_incident(evaluated: DataFrame) -> DataFrame:
    """Failing readings, and the ok reading that ends each spell, with ``first``: time and id of the spell's first reading.

    A check may hold a large share of all readings, so they are ordered within days only.  One row per check and day
    then tells how the day before ended and which spell it left open.
    """
    e = evaluated.select(*CHECK, "metric_id", "recorded_at", "severity", (F.col("status") != "ok").alias("failing"),
                         F.struct("recorded_at", "metric_id").alias("at"), F.to_date("recorded_at").alias("day"))
    in_day = Window.partitionBy(*CHECK, "day").orderBy("at")
    e = e.withColumn("before", F.lag("failing").over(in_day))
    e = e.withColumn("begins", F.when(F.col("failing") & ~F.col("before"), F.col("at")))
    days = e.groupBy(*CHECK, "day").agg(F.min("at").alias("opening"), F.min_by("failing", "at").alias("opens_failing"),
                                        F.max_by("failing", "at").alias("ends_failing"), F.max("begins").alias("begins"))
    by_day = Window.partitionBy(*CHECK).orderBy("day")
    days = days.withColumn("went_on", F.coalesce(F.lag("ends_failing").over(by_day), F.lit(False)))
    days = days.withColumn("latest", F.coalesce("begins", F.when(F.col("opens_failing") & ~F.col("went_on"), F.col("opening"))))
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*CHECK, "day", "went_on", F.when(F.col("opens_failing") & ~F.col("went_on"), F.col("opening")).otherwise(
        F.last("latest", ignorenulls=True).over(earlier)).alias("open"))
    e = e.join(days, [*CHECK, "day"]).filter(F.col("failing") | F.coalesce("before", "went_on"))
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.coalesce(F.last("begins", ignorenulls=True).over(so_far), F.col("open"))
    return e.select(*CHECK, "metric_id", "recorded_at", "severity", "failing", first.alias("first"))


def counts_before(times: DataFrame, events: DataFrame) -> DataFrame:
    """For each distinct ``at`` of ``times``, the number ``n`` of ``events`` (at) earlier than it.

    Both are put under each other and counted up within hours; the hours' totals give the rest, so no
    time is paired with the events before it.
    """
    rows = events.select("at", F.lit(1).alias("n"), F.lit(False).alias("asked")).unionByName(
        times.select("at", F.lit(0).alias("n"), F.lit(True).alias("asked")))
    rows = rows.groupBy("at").agg(F.sum("n").alias("n"), F.max("asked").alias("asked")).withColumn("hour", F.date_trunc("HOUR", "at"))
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = rows.groupBy("hour").agg(F.sum("n").alias("n"))
    hours = hours.select("hour", earlier(Window.orderBy("hour")).alias("base"))  # one row per hour
    within = rows.withColumn("within", earlier(Window.partitionBy("hour").orderBy("at"))).filter("asked")
    return within.join(hours, "hour").select("at", (F.col("base") + F.col("within")).alias("n"))


def incidents(evaluated: DataFrame, alerts: DataFrame, errors: DataFrame) -> DataFrame:
    """One row per spell of failing readings, with the ``alerts`` on them and the ``errors`` (at) logged until it ended."""
    rows = with_incident(evaluated)
    by_rank = F.min(F.when(F.col("failing"), F.struct(severity_rank("severity").alias("rank"), "severity")))
    spells = rows.groupBy(*CHECK, "first").agg(
        F.max(F.when(~F.col("failing"), F.col("recorded_at"))).alias("ended_at"),
        F.count_if("failing").alias("readings"), by_rank.getField("severity").alias("worst"))
    spells = spells.select(F.col("first.metric_id").alias("first_metric_id"), *CHECK, F.col("first.recorded_at").alias("started_at"),
                           "ended_at", "readings", "worst")
    raised = alerts.groupBy("metric_id").agg(F.count("*").alias("n"), F.min("triggered_at").alias("at"))
    raised = rows.filter("failing").join(raised, "metric_id").groupBy(F.col("first.metric_id").alias("first_metric_id")).agg(
        F.sum("n").alias("alerts"), F.min("at").alias("first_alert_at"))
    ends = spells.select(F.explode(F.array("started_at", "ended_at")).alias("at")).filter("at is not null")
    counted = counts_before(ends, errors)
    out = spells.join(raised, "first_metric_id", "left")
    out = out.join(counted.select(F.col("at").alias("started_at"), F.col("n").alias("until_start")), "started_at")
    out = out.join(counted.select(F.col("at").alias("ended_at"), F.col("n").alias("until_end")), "ended_at", "left")
    logged = F.coalesce("until_end", errors.agg(F.count("*")).scalar()) - F.col("until_start")
    return out.select("first_metric_id", *CHECK, "started_at", "ended_at", "readings", "worst",
                      F.coalesce("alerts", F.lit(0)).alias("alerts"), "first_alert_at", logged.alias("errors"))
