"""Calendar bins, window features and anomaly rules over the subsystem series SL.

All windows are partitioned by subsystem and ordered by hour; SL has one row
per subsystem and hour, so a partition holds one calendar span of one
subsystem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.params import as_of_column
from gridspark.operators.load import indexed_series

FREQUENCIES = ("hour", "day", "week", "month", "year")


def bin_label(freq: str, ts: str = "h"):
    """Label of the bin holding ``ts``: hour start, day, Sunday ending the
    Monday-Sunday week, last day of month, 31 December (00:00 UTC)."""
    t = F.col(ts)
    if freq == "hour":
        return F.date_trunc("hour", t)
    if freq == "day":
        return F.date_trunc("day", t)
    if freq == "week":
        return F.date_trunc("week", t) + F.expr("INTERVAL 6 DAYS")
    if freq == "month":
        return F.to_timestamp(F.last_day(F.to_date(t)))
    if freq == "year":
        return F.to_timestamp(F.make_date(F.year(t), F.lit(12), F.lit(31)))
    raise ValueError(f"unknown frequency: {freq!r}")


def _calendar(freq: str):
    """Every label between the first and last label (columns lo, hi)."""
    lo, hi = F.col("lo"), F.col("hi")
    if freq == "hour":
        return F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))
    if freq == "day":
        return F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))
    if freq == "week":
        return F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))
    if freq == "month":
        months = F.sequence(F.trunc(F.to_date(lo), "MM"), F.trunc(F.to_date(hi), "MM"),
                            F.expr("INTERVAL 1 MONTH"))
        return F.transform(months, lambda d: F.to_timestamp(F.last_day(d)))
    years = F.sequence(F.year(lo), F.year(hi))
    return F.transform(years, lambda y: F.to_timestamp(F.make_date(y, F.lit(12), F.lit(31))))


def resample(sl: DataFrame, freqs=FREQUENCIES, value: str = "load",
             keys=("subsystem",)) -> DataFrame:
    """Bin a series by each frequency with n, mean, min, max and sample std.

    Each row is tagged with all its labels in one pass (one aggregation for
    every frequency); a calendar of labels from each key's first to last bin
    is then left-joined so empty bins appear with n = 0 and null statistics.
    """
    keys = list(keys)
    for f in freqs:
        if f not in FREQUENCIES:
            raise ValueError(f"unknown frequency: {f!r}")
    tags = F.explode(F.array(*[
        F.struct(F.lit(f).alias("freq"), bin_label(f).alias("label")) for f in freqs]))
    tagged = sl.select(*keys, F.col(value).alias("v"), tags.alias("b")).select(
        *keys, "v", "b.freq", "b.label")
    stats = tagged.groupBy(*keys, "freq", "label").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.min("v").alias("min"),
        F.max("v").alias("max"), F.stddev_samp("v").alias("std"))
    bounds = stats.groupBy(*keys, "freq").agg(F.min("label").alias("lo"),
                                              F.max("label").alias("hi"))
    calendar_expr = None
    for f in freqs:
        calendar_expr = (F.when(F.col("freq") == f, _calendar(f)) if calendar_expr is None
                         else calendar_expr.when(F.col("freq") == f, _calendar(f)))
    calendar = bounds.select(*keys, "freq", F.explode(calendar_expr).alias("label"))
    out = calendar.join(stats, [*keys, "freq", "label"], "left")
    return out.select(*keys, "freq", "label",
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                      "mean", "min", "max", "std")


def lag_rolling_features(sl: DataFrame) -> DataFrame:
    """Lags 1, 24, 168 and rolling mean/sample std over the last 24 and 168 rows."""
    w = Window.partitionBy("subsystem").orderBy("h")
    cols = [F.lag("load", k).over(w).alias(f"lag_{k}") for k in (1, 24, 168)]
    for k in (24, 168):
        frame = w.rowsBetween(-(k - 1), 0)
        cols += [F.avg("load").over(frame).alias(f"mean_{k}"),
                 F.stddev_samp("load").over(frame).alias(f"std_{k}")]
    return sl.select("subsystem", "h", "load", *cols)


def moving_average_daily(sl: DataFrame, k: int = 7) -> DataFrame:
    """k-day moving average (k in 3..30) of the daily mean SL."""
    if not 3 <= int(k) <= 30:
        raise ValueError("k must be within 3..30")
    daily = sl.groupBy("subsystem", F.to_date("h").alias("day")).agg(
        F.avg("load").alias("daily_load"))
    w = Window.partitionBy("subsystem").orderBy("day").rowsBetween(-(int(k) - 1), 0)
    return daily.withColumn("moving_average", F.avg("daily_load").over(w))


def zscore_anomalies(sl: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Hours with abs((x - mean) / population std) > threshold; none when std is 0.

    The per-subsystem mean and deviation are a small aggregate joined back,
    so no partition has to hold a whole series.
    """
    stats = sl.groupBy("subsystem").agg(F.avg("load").alias("mu"),
                                        F.stddev_pop("load").alias("sd"))
    z = F.try_divide(F.col("load") - F.col("mu"), F.col("sd"))
    return (sl.join(F.broadcast(stats), "subsystem")
            .filter((F.col("sd") > 0) & (F.abs(z) > threshold))
            .select("subsystem", "h", "load", z.alias("z")))


def zscore_counts(sl: DataFrame, threshold: float = 3.0) -> DataFrame:
    return zscore_anomalies(sl, threshold).groupBy("subsystem").agg(
        F.count("*").alias("anomalies"))


def local_anomalies(sl: DataFrame, threshold: float = 20.0, hours: int = 48) -> DataFrame:
    """Hours deviating more than ``threshold`` % from the mean of the previous ``hours`` clock hours."""
    secs = F.col("h").cast("long")
    w = (Window.partitionBy("subsystem").orderBy(secs)
         .rangeBetween(-hours * 3600, -1))
    expected = F.avg("load").over(w)
    out = sl.select("subsystem", "h", "load", expected.alias("expected"))
    dev = F.try_divide(F.lit(100.0) * (F.col("load") - F.col("expected")), F.col("expected"))
    return (out.withColumn("deviation_pct", dev)
            .filter(F.abs(F.col("deviation_pct")) > threshold))


def seasonal_decomposition(sl: DataFrame) -> DataFrame:
    """Classical additive decomposition with a centred 2x24 moving average.

    Range windows over epoch seconds read the regular hourly grid directly:
    hours without a value simply have no row, and the trend is null unless
    all 25 hours it needs are present.
    """
    secs = F.col("h").cast("long")
    w = Window.partitionBy("subsystem").orderBy(secs)
    mid = w.rangeBetween(-11 * 3600, 11 * 3600)
    before = w.rangeBetween(-12 * 3600, -12 * 3600)
    after = w.rangeBetween(12 * 3600, 12 * 3600)
    s = sl.select(
        "subsystem", "h", "load",
        F.sum("load").over(mid).alias("s_mid"), F.count("load").over(mid).alias("c_mid"),
        F.sum("load").over(before).alias("s_lo"), F.count("load").over(before).alias("c_lo"),
        F.sum("load").over(after).alias("s_hi"), F.count("load").over(after).alias("c_hi"))
    trend = F.when((F.col("c_mid") == 23) & (F.col("c_lo") == 1) & (F.col("c_hi") == 1),
                   F.col("s_mid") / 24.0 + (F.col("s_lo") + F.col("s_hi")) / 48.0)
    s = s.withColumn("trend", trend).withColumn("phase", F.hour("h"))
    phase = (s.filter(F.col("trend").isNotNull())
             .groupBy("subsystem", "phase")
             .agg(F.avg(F.col("load") - F.col("trend")).alias("pm")))
    centred = phase.withColumn(
        "seasonal", F.col("pm") - F.avg("pm").over(Window.partitionBy("subsystem")))
    out = s.join(centred.select("subsystem", "phase", "seasonal"), ["subsystem", "phase"], "left")
    return out.select("subsystem", "h", "load", "trend", "seasonal",
                      (F.col("load") - F.col("trend") - F.col("seasonal")).alias("residual"))


def period_over_period(sl: DataFrame, prices: DataFrame, days: int = 7, as_of=None) -> DataFrame:
    """Mean load and price in (as_of - days, as_of] against the previous equal window.

    ``prices`` has columns (subsystem, h, price).  ``as_of`` defaults to the
    latest hour of the load series.
    """
    span = F.expr(f"INTERVAL {int(days)} DAYS")
    anchor = as_of_column(as_of, sl, "h")

    def windowed(df, value, measure):
        cur = (F.col("h") > anchor - span) & (F.col("h") <= anchor)
        prev = (F.col("h") > anchor - span - span) & (F.col("h") <= anchor - span)
        return df.groupBy("subsystem").agg(
            F.avg(F.when(cur, F.col(value))).alias("current"),
            F.avg(F.when(prev, F.col(value))).alias("previous"),
        ).withColumn("measure", F.lit(measure))

    both = windowed(sl, "load", "load").unionByName(windowed(prices, "price", "price"))
    delta = (F.when(F.col("previous").isNull() | (F.col("previous") == 0), F.lit(0.0))
             .otherwise(F.try_divide(F.lit(100.0) * (F.col("current") - F.col("previous")), F.col("previous"))))
    both = both.withColumn("delta_pct", delta)
    direction = (F.when(F.col("delta_pct") > 0, "up").when(F.col("delta_pct") < 0, "down")
                 .otherwise("flat"))
    good = F.when(F.col("measure") == "price", direction == "down").otherwise(direction == "up")
    return both.select("subsystem", "measure", "current", "previous", "delta_pct",
                       direction.alias("direction"), good.alias("good"))


def trend_and_stats(sl: DataFrame) -> DataFrame:
    """n, avg, max, min, sample std, CV %, least-squares line of value on index i."""
    s = indexed_series(sl)
    out = s.groupBy("subsystem").agg(
        F.count("load").alias("n"), F.avg("load").alias("avg"), F.max("load").alias("max"),
        F.min("load").alias("min"), F.stddev_samp("load").alias("std"),
        F.regr_slope("load", "i").alias("slope0"),
        F.regr_intercept("load", "i").alias("intercept0"))
    ok = F.col("n") >= 2
    slope = F.when(ok, F.col("slope0"))
    return out.select(
        "subsystem", "n", "avg", "max", "min", "std",
        F.try_divide(F.lit(100.0) * F.col("std"), F.col("avg")).alias("cv_pct"),
        slope.alias("slope"), F.when(ok, F.col("intercept0")).alias("intercept"),
        F.when(slope > 0, "up").otherwise("down").alias("direction"),
        F.least(F.col("n") / 100.0, F.lit(1.0)).alias("confidence"))


def repaired(readings: DataFrame, series: str, limit: float = 3.5) -> DataFrame:
    """Hourly ``readings`` (series, h, observed) without gaps and outliers, from each series' first hour to its last.

    Values over ``limit`` population standard deviations from the series' mean are outliers.  They and missing
    hours take the median of the other values.  Each reading brings the missing hours up to the next one with it,
    so no calendar is joined; a window holds one series, at most as many rows as there are hours.
    """
    whole, value = Window.partitionBy(series), F.col("observed")
    off = F.abs(value - F.avg(value).over(whole)), F.stddev_pop(value).over(whole)
    rows = readings.withColumn("outlier", (off[1] > 0) & (off[0] > limit * off[1]))
    rows = rows.withColumns({"usual": F.median(F.when(~F.col("outlier"), value)).over(whole),
                             "next": F.lead("h").over(whole.orderBy("h"))})
    last = F.greatest(F.col("h"), F.col("next") - F.expr("INTERVAL 1 HOUR"))
    hours = rows.withColumn("at", F.explode(F.sequence("h", last, F.expr("INTERVAL 1 HOUR"))))
    status = F.when(F.col("at") > F.col("h"), "missing").when(F.col("outlier"), "outlier").otherwise("observed")
    return hours.withColumn("status", status).select(
        series, F.col("at").alias("h"), F.when(F.col("status") != "missing", value).alias("observed"),
        F.when(F.col("status") == "observed", value).otherwise(F.col("usual")).alias("load"), "status")
