"""Dataset catalogue jobs: freshness, status, due refreshes, lookups and retention."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.codes import hours_between
from gridspark.operators import filters as flt

FREQUENCY_INTERVALS = {
    "hourly": "INTERVAL 1 HOUR",
    "daily": "INTERVAL 1 DAY",
    "weekly": "INTERVAL 7 DAYS",
    "monthly": "INTERVAL 1 MONTH",
}
DEFAULT_RETENTION_DAYS = 365
SORTABLE = ("period_start", "value", "region")


def live(catalog: DataFrame) -> DataFrame:
    return flt.not_deleted(catalog)


def per_dataset(stored: DataFrame) -> DataFrame:
    return stored.groupBy(F.col("dataset_id").alias("external_id")).agg(
        F.count("*").alias("rows"), F.max("period_start").alias("last_period"))


def dataset_status(catalog: DataFrame, stored: DataFrame, as_of) -> DataFrame:
    j = live(catalog).join(per_dataset(stored), "external_id", "left")
    rows = F.coalesce("rows", F.lit(0)).cast("long")
    lp = F.col("last_period")
    fresh = (F.when(lp > as_of - F.expr("INTERVAL 24 HOURS"), "recent")
             .when(lp > as_of - F.expr("INTERVAL 7 DAYS"), "ok")
             .when(lp > as_of - F.expr("INTERVAL 30 DAYS"), "stale").otherwise("very_old"))
    active = F.col("status") == "active"
    oper = (F.when(active & (rows > 0), "operational").when(active, "no_data")
            .otherwise("inactive"))
    return j.select("external_id", "name", "category", "status", rows.alias("rows"), "last_period",
                    fresh.alias("freshness"), oper.alias("operational"))


def critical_staleness(catalog: DataFrame, stored: DataFrame, as_of, limit_hours: float = 24) -> DataFrame:
    crit = live(catalog).filter(F.col("is_critical"))
    j = crit.join(per_dataset(stored), "external_id", "left")
    hrs = hours_between(as_of, F.col("last_period"))
    return j.select("external_id", "last_period", hrs.alias("hours_stale"),
                    F.coalesce(hrs > limit_hours, F.lit(True)).alias("warning"))  # no records at all: stale


def ingestion_age(catalog: DataFrame, as_of) -> DataFrame:
    c = live(catalog)
    age = hours_between(as_of, F.col("last_updated"))
    cls = (F.when(F.col("last_updated").isNull(), "stale").when(age <= 1, "recent")
           .when(age <= 24, "ok").otherwise("stale"))
    return c.select("external_id", "last_updated", age.alias("age_hours"), cls.alias("class"))


def due_updates(catalog: DataFrame, as_of) -> DataFrame:
    c = live(catalog).filter(F.col("status") == "active")
    freq = F.col("update_frequency")
    due_at = None
    for name, iv in FREQUENCY_INTERVALS.items():
        step = F.col("last_updated") + F.expr(iv)
        due_at = F.when(freq == name, step) if due_at is None else due_at.when(freq == name, step)
    c = c.withColumn("due_at", due_at)
    due = F.col("last_updated").isNull() | (F.col("due_at") <= as_of)
    return c.filter(due).select("external_id", "update_frequency", "due_at",
                                hours_between(as_of, F.col("due_at")).alias("overdue_hours"))


def row_count_backfill(catalog: DataFrame, stored: DataFrame) -> DataFrame:
    j = catalog.join(per_dataset(stored), "external_id", "left")
    counted = F.coalesce("rows", F.lit(0)).cast("long")
    keep = F.col("row_count").isNotNull() & (F.col("row_count") > 0)
    return j.select("external_id", F.when(keep, F.col("row_count")).otherwise(counted).alias("row_count"),
                    counted.alias("counted"), (~keep).alias("backfilled"))


def latest_record(stored: DataFrame) -> DataFrame:
    best = stored.groupBy("dataset_id").agg(F.max_by(
        F.struct("period_start", "region", "metric_name", "value", "record_id"),
        F.struct("period_start", "record_id")).alias("r"))
    return best.select("dataset_id", "r.period_start", "r.region", "r.metric_name", "r.value",
                       "r.record_id")


def records_in_range(stored: DataFrame, datasets, start, end, regions=None, patamar=None) -> DataFrame:
    """Stored records of the datasets with start <= period_start <= end, newest first."""
    if not datasets:
        raise ValueError("datasets is required")
    r = flt.in_months(flt.in_list(stored, "dataset_id", datasets), start, end)
    r = flt.time_range(r, "period_start", start, end)
    r = flt.in_list(r, "region", regions)
    if patamar is not None:
        r = r.filter((F.col("dataset_id") != "cmo_pld") | (F.col("patamar") == patamar))
    return (r.select("dataset_id", "period_start", "region", "metric_name", "value", "unit", "record_id")
            .orderBy(F.desc("period_start"), "record_id"))


def latest_records(stored: DataFrame, dataset: str | None = None, hours_back: int = 24, as_of=None, year: int | None = None) -> DataFrame:
    """Records of ``dataset`` (or of every one) with as_of - hours_back < period_start <= as_of, or of one UTC year; newest first.

    ``as_of`` is by default each dataset's latest period.  Those are looked up first, one value per dataset,
    so that only the months asked for are read.
    """
    rows = flt.equals(stored, "dataset_id", dataset)
    if year is not None:
        found = flt.in_year(rows.filter(F.col("year") == year), "period_start", year)
    else:
        if as_of is not None:
            latest = {dataset: as_of}
        else:
            latest = {r.dataset_id: r.latest for r in rows.groupBy("dataset_id").agg(F.max("period_start").alias("latest")).collect()}
        parts = []
        for name, at in latest.items():
            end = F.lit(at).cast("timestamp")
            start = end - F.make_interval(hours=F.lit(int(hours_back)))
            parts.append(flt.in_months(flt.equals(rows, "dataset_id", name), start, end).filter(
                (F.col("period_start") > start) & (F.col("period_start") <= end)))
        found = reduce(DataFrame.unionByName, parts) if parts else rows
    return found.select("dataset_id", "period_start", "subsystem", "metric_name", "value", "unit", "record_id").orderBy(
        F.desc("period_start"), "record_id")


def records_page(stored: DataFrame, dataset_id: str, page: int = 1, page_size: int = 20,
                 sort: str = "period_start", order: str = "desc") -> DataFrame:
    """One page of a dataset's records; ``offset``/``limit`` over a total order."""
    if not 1 <= int(page_size) <= 100:
        raise ValueError("page_size must be within 1..100")
    if int(page) < 1:
        raise ValueError("page must be >= 1")
    if sort not in SORTABLE or order not in ("asc", "desc"):
        raise ValueError("sort must be one of period_start, value, region and order asc or desc")
    r = stored.filter(F.col("dataset_id") == dataset_id)
    key = F.col(sort).asc_nulls_last() if order == "asc" else F.col(sort).desc_nulls_last()
    total = r.agg(F.count("*")).scalar()
    first = (int(page) - 1) * int(page_size)
    rows = r.orderBy(key, "record_id").offset(first).limit(int(page_size))
    pos = F.row_number().over(Window.orderBy(key, "record_id")) + first
    return rows.select(pos.cast("long").alias("position"), "record_id", "period_start", "region",
                       "value", total.alias("total"),
                       (F.lit(int(page) * int(page_size)) < total).alias("has_next"))


def retention(stored: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Records with their expiry flag from the dataset's retention (365 days when absent)."""
    days = catalog.select(F.col("external_id").alias("dataset_id"), "retention_days")
    j = stored.join(days, "dataset_id", "left")
    keep_days = F.coalesce("retention_days", F.lit(DEFAULT_RETENTION_DAYS))
    expired = F.col("period_start") < as_of - F.make_interval(days=keep_days)
    return j.withColumn("expired", expired)


def retention_report(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy("dataset_id").agg(F.count_if(~F.col("expired")).alias("kept"),
                                             F.count_if(F.col("expired")).alias("removed"))


def dataset_summary(catalog: DataFrame, stored: DataFrame) -> DataFrame:
    per = stored.groupBy(F.col("dataset_id").alias("external_id")).agg(
        F.count("*").alias("records"), F.max("period_start").alias("last_period"),
        F.avg("value").alias("avg_value"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.countDistinct("region").alias("regions"))
    j = live(catalog).select("external_id").join(per, "external_id", "left")
    return j.select("external_id", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                    "last_period", "avg_value", "min_value", "max_value",
                    F.coalesce("regions", F.lit(0)).cast("long").alias("regions"))


def quality_score(stored: DataFrame) -> DataFrame:
    good = F.col("quality_flag").isin("good", "verified")
    out = stored.groupBy("dataset_id").agg(
        F.count("*").alias("records"), F.avg(good.cast("double")).alias("verified_share"),
        F.countDistinct(F.to_date("period_start")).alias("days"))
    return out.withColumn("per_day", F.col("records") / F.col("days"))


def orphans(landed: DataFrame, catalog: DataFrame) -> DataFrame:
    ids = live(catalog).select(F.col("external_id").alias("dataset_id"))
    o = landed.join(ids, "dataset_id", "left_anti")
    return o.groupBy("dataset_id").agg(F.count("*").alias("records"),
                                       F.min("fetched_at").alias("first_fetch"),
                                       F.max("fetched_at").alias("last_fetch"))
