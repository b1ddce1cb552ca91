"""Reusable row filters of the lookup jobs (all push down to the Parquet scan when they can)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quick periods back from "now": name -> (amount, unit).
QUICK_PERIODS = {"24h": (24, "HOURS"), "7d": (7, "DAYS"), "15d": (15, "DAYS"), "30d": (30, "DAYS"),
                 "3m": (3, "MONTHS"), "6m": (6, "MONTHS"), "1a": (1, "YEARS")}


def time_range(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Inclusive start <= column <= end; a missing bound is open."""
    if start is not None:
        df = df.filter(F.col(column) >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.filter(F.col(column) <= F.lit(end).cast("timestamp"))
    return df


def in_months(df: DataFrame, start=None, end=None) -> DataFrame:
    """Rows of a table partitioned by year and month that may lie between two instants: only those partitions are read."""
    month = F.col("year") * 12 + F.col("month")
    of = lambda at: (lambda t: F.year(t) * 12 + F.month(t))(F.lit(at).cast("timestamp"))
    if start is not None:
        df = df.filter(month >= of(start))
    return df if end is None else df.filter(month <= of(end))


def in_list(df: DataFrame, column: str, values=None) -> DataFrame:
    """Rows whose column is one of ``values``; no list keeps every row."""
    return df if not values else df.filter(F.col(column).isin(list(values)))


def equals(df: DataFrame, column: str, value=None) -> DataFrame:
    return df if value is None else df.filter(F.col(column) == value)


def in_year(df: DataFrame, column: str, year: int) -> DataFrame:
    """Rows of one calendar year, written as a range on the column so partitions and
    row groups can be pruned; newest first."""
    lo = F.lit(f"{int(year)}-01-01 00:00:00").cast("timestamp")
    hi = F.lit(f"{int(year) + 1}-01-01 00:00:00").cast("timestamp")
    return df.filter((F.col(column) >= lo) & (F.col(column) < hi)).orderBy(F.desc(column))


def quick_period(df: DataFrame, column: str, period: str, as_of: Column) -> DataFrame:
    """Rows within a named period back from ``as_of`` (24h, 7d, 15d, 30d, 3m, 6m, 1a)."""
    if period not in QUICK_PERIODS:
        raise ValueError(f"unknown period {period!r}; one of {sorted(QUICK_PERIODS)}")
    n, unit = QUICK_PERIODS[period]
    start = as_of - F.expr(f"INTERVAL {n} {unit}")
    return df.filter((F.col(column) >= start) & (F.col(column) <= as_of))


def last_hours(df: DataFrame, column: str, hours: int, as_of: Column, key: str | None = None,
               value=None) -> DataFrame:
    """Rows newer than as_of - hours (optionally of one key value), newest first."""
    out = df.filter(F.col(column) > as_of - F.make_interval(hours=F.lit(int(hours))))
    if key is not None:
        out = out.filter(F.col(key) == value)
    return out.orderBy(F.desc(column))


def like_any(df: DataFrame, column: str, patterns: list[str]) -> DataFrame:
    """Rows matching any SQL LIKE pattern."""
    cond = None
    for p in patterns:
        c = F.col(column).like(p)
        cond = c if cond is None else (cond | c)
    return df if cond is None else df.filter(cond)


def not_deleted(df: DataFrame, column: str = "deleted_at") -> DataFrame:
    return df.filter(F.col(column).isNull())


def present(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNotNull())
