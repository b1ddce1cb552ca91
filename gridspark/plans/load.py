"""Jobs over hourly load: the clean table, the subsystem series and its statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.params import as_of_column
from gridspark.operators import analysis, forecast, load, timeseries
from gridspark.session import ensure_checkpoint_dir, table_path
from gridspark.sources.tables import read_table

DAILY_LOAD_BY_SUBSYSTEM_SQL = """
WITH latest AS (
  SELECT cod_areacarga, din_instante,
         arg_max(struct_pack(d := dat_ingestao, hv := val_cargaenergiamwmed IS NOT NULL,
                             v := val_cargaenergiamwmed, s := id_subsistema),
                 struct_pack(d := dat_ingestao, hv := val_cargaenergiamwmed IS NOT NULL,
                             v := val_cargaenergiamwmed)) AS r
  FROM carga_horaria GROUP BY 1, 2),
clean AS (
  SELECT upper(regexp_replace(r.s, '\\s', '', 'g')) AS subsystem, din_instante, r.v AS load_mw
  FROM latest WHERE r.v > 0),
sl AS (
  SELECT subsystem, din_instante AS h, sum(load_mw) AS load FROM clean GROUP BY 1, 2)
SELECT CAST(h AS DATE) AS day, subsystem,
       avg(load) AS avg_load, max(load) AS max_load, min(load) AS min_load,
       stddev_samp(load) AS std_load, count(load) AS hours
FROM sl GROUP BY 1, 2
"""


# Clean load and the subsystem series SL, shared by the statements below.
CLEAN_LOAD_CTE = """
latest AS (
  SELECT cod_areacarga, din_instante,
         arg_max(struct_pack(d := dat_ingestao, v := val_cargaenergiamwmed, t := val_temperatura,
                             s := id_subsistema),
                 struct_pack(d := dat_ingestao, hv := val_cargaenergiamwmed IS NOT NULL,
                             v := val_cargaenergiamwmed)) AS r
  FROM carga_horaria GROUP BY 1, 2),
clean AS (
  SELECT cod_areacarga, din_instante, upper(regexp_replace(r.s, '\\s', '', 'g')) AS subsystem,
         r.v AS load_mw, r.t AS temperature, r.d AS dat_ingestao
  FROM latest WHERE r.v > 0),
sl AS (
  SELECT subsystem, din_instante AS h, sum(load_mw) AS load, avg(temperature) AS temperature
  FROM clean GROUP BY 1, 2)"""

STANDARDISE_LOAD_SQL = "WITH" + CLEAN_LOAD_CTE + """
SELECT cod_areacarga, din_instante, subsystem, load_mw, temperature,
       year(din_instante) AS year, month(din_instante) AS month, day(din_instante) AS day,
       hour(din_instante) AS hour, isodow(din_instante) - 1 AS weekday,
       isodow(din_instante) >= 6 AS is_weekend,
       CASE WHEN hour(din_instante) <= 7 THEN 'madrugada' WHEN hour(din_instante) <= 18 THEN 'dia'
            WHEN hour(din_instante) <= 21 THEN 'ponta' ELSE 'noite' END AS load_level,
       dat_ingestao
FROM clean
"""

HOUR_PROFILE_SQL = "WITH" + CLEAN_LOAD_CTE + """,
n AS (SELECT subsystem FROM sl GROUP BY 1 HAVING count(*) > 24),
m AS (SELECT subsystem, hour(h) AS hour, avg(load) AS m FROM sl WHERE subsystem IN (SELECT subsystem FROM n)
      GROUP BY 1, 2),
r AS (SELECT subsystem,
             arg_max(hour, struct_pack(m := m, nh := -hour)) AS peak_hour,
             arg_min(hour, struct_pack(m := m, h := hour)) AS valley_hour,
             max(m) AS peak_mean, min(m) AS valley_mean
      FROM m GROUP BY 1)
SELECT subsystem, peak_hour, valley_hour, peak_mean, valley_mean, peak_mean / valley_mean AS ratio FROM r
"""

TREND_AND_STATS_SQL = "WITH" + CLEAN_LOAD_CTE + """,
s AS (SELECT *, row_number() OVER (PARTITION BY subsystem ORDER BY h) - 1 AS i FROM sl)
SELECT subsystem, count(load) AS n, avg(load) AS avg, max(load) AS max, min(load) AS min,
       stddev_samp(load) AS std, 100 * stddev_samp(load) / avg(load) AS cv_pct,
       CASE WHEN count(*) >= 2 THEN regr_slope(load, i) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(load, i) END AS intercept,
       CASE WHEN regr_slope(load, i) > 0 AND count(*) >= 2 THEN 'up' ELSE 'down' END AS direction,
       least(count(load) / 100.0, 1.0) AS confidence
FROM s GROUP BY 1
"""

ZSCORE_ANOMALIES_SQL = "WITH" + CLEAN_LOAD_CTE + """,
st AS (SELECT subsystem, avg(load) AS mu, stddev_pop(load) AS sd FROM sl GROUP BY 1)
SELECT sl.subsystem, h, load, (load - mu) / sd AS z
FROM sl JOIN st USING (subsystem) WHERE sd > 0 AND abs((load - mu) / sd) > 3
"""

LOCAL_ANOMALIES_SQL = "WITH" + CLEAN_LOAD_CTE + """,
e AS (SELECT subsystem, h, load,
             avg(load) OVER (PARTITION BY subsystem ORDER BY h
                             RANGE BETWEEN INTERVAL 48 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
               AS expected
      FROM sl)
SELECT subsystem, h, load, expected, 100 * (load - expected) / expected AS deviation_pct
FROM e WHERE abs(100 * (load - expected) / expected) > 20
"""

LAG_ROLLING_FEATURES_SQL = "WITH" + CLEAN_LOAD_CTE + """
SELECT subsystem, h, load,
       lag(load, 1) OVER w AS lag_1, lag(load, 24) OVER w AS lag_24, lag(load, 168) OVER w AS lag_168,
       avg(load) OVER (w ROWS 23 PRECEDING) AS mean_24, stddev_samp(load) OVER (w ROWS 23 PRECEDING) AS std_24,
       avg(load) OVER (w ROWS 167 PRECEDING) AS mean_168, stddev_samp(load) OVER (w ROWS 167 PRECEDING) AS std_168
FROM sl WINDOW w AS (PARTITION BY subsystem ORDER BY h)
"""

FORECAST_BASELINE_BACKTEST_SQL = "WITH" + CLEAN_LOAD_CTE + """,
p AS (SELECT subsystem, load,
             avg(load) OVER (PARTITION BY subsystem ORDER BY h ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS pred,
             row_number() OVER (PARTITION BY subsystem ORDER BY h) - 1 AS i
      FROM sl),
q AS (SELECT * FROM p WHERE i >= 24)
SELECT subsystem, count(*) AS n, sqrt(avg((load - pred) ^ 2)) AS rmse, avg(abs(load - pred)) AS mae,
       1 - sum((load - pred) ^ 2) / (count(*) * var_pop(load)) AS r2
FROM q GROUP BY 1
UNION ALL
SELECT 'ALL', count(*), sqrt(avg((load - pred) ^ 2)), avg(abs(load - pred)),
       1 - sum((load - pred) ^ 2) / (count(*) * var_pop(load))
FROM q
"""

REGION_CORRELATION_SQL = "WITH" + CLEAN_LOAD_CTE + """,
p AS (SELECT a.subsystem AS subsystem_a, b.subsystem AS subsystem_b, a.load AS x, b.load AS y
      FROM sl a JOIN sl b ON a.h = b.h AND a.subsystem < b.subsystem),
g AS (SELECT subsystem_a, subsystem_b, count(*) AS n, corr(x, y) AS r0, var_pop(x) AS vx, var_pop(y) AS vy
      FROM p GROUP BY 1, 2)
SELECT subsystem_a, subsystem_b, n, CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r0 END AS r,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN abs(r0) > 0.8 END AS strong
FROM g
"""

WEEKEND_EFFECT_SQL = "WITH" + CLEAN_LOAD_CTE + """,
m AS (SELECT subsystem, avg(load) FILTER (WHERE isodow(h) <= 5) AS weekday_mean,
             avg(load) FILTER (WHERE isodow(h) >= 6) AS weekend_mean FROM sl GROUP BY 1)
SELECT subsystem, weekday_mean, weekend_mean, 100 * (weekend_mean - weekday_mean) / weekday_mean AS change_pct
FROM m
"""

MOVING_AVERAGE_DAILY_SQL = "WITH" + CLEAN_LOAD_CTE + """,
d AS (SELECT subsystem, CAST(h AS DATE) AS day, avg(load) AS daily_load FROM sl GROUP BY 1, 2)
SELECT subsystem, day, daily_load,
       avg(daily_load) OVER (PARTITION BY subsystem ORDER BY day ROWS 6 PRECEDING) AS moving_average
FROM d
"""

LOAD_SUMMARY_SQL = "WITH" + CLEAN_LOAD_CTE + """
SELECT subsystem, count(load_mw) AS n, avg(load_mw) AS avg, max(load_mw) AS max, min(load_mw) AS min,
       stddev_samp(load_mw) AS std, 1 AS subsystems, count(DISTINCT cod_areacarga) AS areas
FROM clean GROUP BY 1
UNION ALL
SELECT 'ALL', count(load_mw), avg(load_mw), max(load_mw), min(load_mw), stddev_samp(load_mw),
       count(DISTINCT subsystem), count(DISTINCT cod_areacarga) FROM clean
"""

REGION_SHARE_SQL = "WITH" + CLEAN_LOAD_CTE + """,
e AS (SELECT subsystem, sum(load_mw) AS energy FROM clean GROUP BY 1)
SELECT subsystem, energy, 100 * energy / sum(energy) OVER () AS share_pct FROM e
"""

COMPARE_REGIONS_SQL = "WITH" + CLEAN_LOAD_CTE + """,
s AS (SELECT subsystem, avg(load) AS mean, stddev_samp(load) AS std, min(load) AS min, max(load) AS max,
             count(load) AS count FROM sl GROUP BY 1)
SELECT subsystem, mean, std, min, max, count,
       row_number() OVER (ORDER BY mean DESC, subsystem) = 1 AS is_top,
       row_number() OVER (ORDER BY mean, subsystem) = 1 AS is_bottom,
       (max(mean) OVER () / min(mean) OVER () - 1) * 100 AS disparity_pct
FROM s
"""

DAY_HOUR_HEATMAP_SQL = "WITH" + CLEAN_LOAD_CTE + """
SELECT subsystem, CAST(isodow(h) - 1 AS INTEGER) AS weekday, CAST(hour(h) AS INTEGER) AS hour,
       avg(load) AS mean_load, count(*) AS n
FROM sl GROUP BY 1, 2, 3
"""

CLEAN_LOAD_HISTORY_SQL = "WITH" + CLEAN_LOAD_CTE + """,
o AS (SELECT cod_areacarga, date_trunc('hour', din_instante) AS h, avg(load_mw) AS observed FROM clean GROUP BY 1, 2),
a AS (SELECT cod_areacarga, avg(observed) AS m, stddev_pop(observed) AS sd,
             unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM o GROUP BY 1),
j AS (SELECT a.cod_areacarga, a.h, observed,
             CASE WHEN observed IS NULL THEN 'missing' WHEN sd > 0 AND abs(observed - m) > 3.5 * sd THEN 'outlier'
                  ELSE 'observed' END AS status
      FROM a LEFT JOIN o USING (cod_areacarga, h))
SELECT cod_areacarga, h, observed, CASE WHEN status = 'observed' THEN observed ELSE
       median(observed) FILTER (WHERE status = 'observed') OVER (PARTITION BY cod_areacarga) END AS load, status
FROM j
"""

DAILY_LOAD_PRICE_SQL = "WITH" + CLEAN_LOAD_CTE + """,
d AS (SELECT CAST(h AS DATE) AS day, subsystem, avg(load) AS daily_load FROM sl GROUP BY 1, 2),
p AS (SELECT CAST(din_instante AS DATE) AS day, id_subsistema AS subsystem, avg(val_cmoleve) AS price_light,
             avg(val_cmomedia) AS price_medium, avg(val_cmopesada) AS price_heavy, avg(val_cmo) AS price_hourly
      FROM cmo_horario GROUP BY 1, 2)
SELECT d.day, d.subsystem, daily_load, price_light, price_medium, price_heavy, price_hourly
FROM d LEFT JOIN p ON p.day = d.day AND p.subsystem = d.subsystem
"""

LOAD_BY_REGION_LAST_DAYS_SQL = "WITH" + CLEAN_LOAD_CTE + """
SELECT CAST(din_instante AS DATE) AS day, subsystem, sum(load_mw) AS total_load
FROM clean WHERE din_instante > (SELECT max(din_instante) FROM clean) - INTERVAL 7 DAY
GROUP BY 1, 2
"""

ENCODE_SUBSYSTEM_SQL = "WITH" + CLEAN_LOAD_CTE + """
SELECT subsystem, CAST(row_number() OVER (ORDER BY subsystem) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT subsystem FROM clean)
"""

LOAD_PRICE_TEMPERATURE_CORRELATION_SQL = "WITH" + CLEAN_LOAD_CTE + """,
j AS (SELECT sl.subsystem, sl.load, sl.temperature, c.val_cmo AS price
      FROM sl LEFT JOIN cmo_horario c ON c.id_subsistema = sl.subsystem AND c.din_instante = sl.h),
m AS (
  SELECT subsystem, 'price' AS measure, count(*) FILTER (WHERE load IS NOT NULL AND price IS NOT NULL) AS n,
         corr(load, price) AS r0, var_pop(load) FILTER (WHERE price IS NOT NULL) AS vx,
         var_pop(price) FILTER (WHERE load IS NOT NULL) AS vy FROM j GROUP BY 1
  UNION ALL
  SELECT subsystem, 'temperature', count(*) FILTER (WHERE load IS NOT NULL AND temperature IS NOT NULL),
         corr(load, temperature), var_pop(load) FILTER (WHERE temperature IS NOT NULL),
         var_pop(temperature) FILTER (WHERE load IS NOT NULL) FROM j GROUP BY 1)
SELECT subsystem, measure, n, CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r0 END AS r FROM m
"""

RESAMPLE_LOAD_SQL = "WITH" + CLEAN_LOAD_CTE + """,
t AS (
  SELECT subsystem, load, 'hour' AS freq, date_trunc('hour', h) AS label FROM sl
  UNION ALL SELECT subsystem, load, 'day', date_trunc('day', h) FROM sl
  UNION ALL SELECT subsystem, load, 'week', date_trunc('week', h) + INTERVAL 6 DAY FROM sl
  UNION ALL SELECT subsystem, load, 'month', CAST(last_day(CAST(h AS DATE)) AS TIMESTAMPTZ) FROM sl
  UNION ALL SELECT subsystem, load, 'year', CAST(make_date(year(h), 12, 31) AS TIMESTAMPTZ) FROM sl),
st AS (SELECT subsystem, freq, label, count(load) AS n, avg(load) AS mean, min(load) AS min, max(load) AS max,
              stddev_samp(load) AS std FROM t GROUP BY 1, 2, 3),
b AS (SELECT subsystem, freq, min(label) AS lo, max(label) AS hi FROM st GROUP BY 1, 2),
cal AS (
  SELECT subsystem, freq, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS label FROM b WHERE freq = 'hour'
  UNION ALL SELECT subsystem, freq, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) FROM b WHERE freq = 'day'
  UNION ALL SELECT subsystem, freq, unnest(generate_series(lo, hi, INTERVAL 7 DAY)) FROM b WHERE freq = 'week'
  UNION ALL SELECT subsystem, freq, CAST(last_day(CAST(unnest(generate_series(date_trunc('month', lo),
                   date_trunc('month', hi), INTERVAL 1 MONTH)) AS DATE)) AS TIMESTAMPTZ) FROM b WHERE freq = 'month'
  UNION ALL SELECT subsystem, freq, CAST(make_date(CAST(unnest(generate_series(year(lo), year(hi))) AS INTEGER),
                   12, 31) AS TIMESTAMPTZ) FROM b WHERE freq = 'year')
SELECT cal.subsystem, cal.freq, cal.label, coalesce(st.n, 0) AS n, st.mean, st.min, st.max, st.std
FROM cal LEFT JOIN st USING (subsystem, freq, label)
"""

ANALYSIS_FINDINGS_SQL = "WITH" + CLEAN_LOAD_CTE + """,
s AS (SELECT *, row_number() OVER (PARTITION BY subsystem ORDER BY h) - 1 AS i FROM sl),
t AS (SELECT subsystem, count(load) AS n, avg(load) AS avg, max(load) AS max,
             100 * stddev_samp(load) / avg(load) AS cv_pct,
             CASE WHEN count(*) >= 2 THEN regr_slope(load, i) END AS slope FROM s GROUP BY 1),
hp AS (SELECT subsystem, hour(h) AS hour, avg(load) AS m FROM sl
       WHERE subsystem IN (SELECT subsystem FROM sl GROUP BY 1 HAVING count(*) > 24) GROUP BY 1, 2),
p AS (SELECT subsystem, arg_max(hour, struct_pack(m := m, nh := -hour)) AS peak_hour,
             arg_min(hour, struct_pack(m := m, h := hour)) AS valley_hour, max(m) / min(m) AS ratio
      FROM hp GROUP BY 1),
st AS (SELECT subsystem, avg(load) AS mu, stddev_pop(load) AS sd FROM sl GROUP BY 1),
a AS (SELECT sl.subsystem, count(*) AS anomalies FROM sl JOIN st USING (subsystem)
      WHERE sd > 0 AND abs((load - mu) / sd) > 3 GROUP BY 1),
j AS (SELECT t.*, p.peak_hour, p.valley_hour, p.ratio, a.anomalies, least(t.n / 100.0, 1.0) AS confidence
      FROM t LEFT JOIN p USING (subsystem) LEFT JOIN a USING (subsystem)),
f AS (
  SELECT subsystem, 'trend_up' AS finding, slope AS value, confidence FROM j WHERE slope > 0
  UNION ALL SELECT subsystem, 'trend_down', slope, confidence FROM j WHERE slope <= 0
  UNION ALL SELECT subsystem, 'peak_hour', peak_hour, confidence FROM j WHERE peak_hour IS NOT NULL
  UNION ALL SELECT subsystem, 'valley_hour', valley_hour, confidence FROM j WHERE valley_hour IS NOT NULL
  UNION ALL SELECT subsystem, 'anomalies', anomalies, confidence FROM j WHERE anomalies > 0
  UNION ALL SELECT subsystem, 'high_variability', cv_pct, confidence FROM j WHERE cv_pct > 20
  UNION ALL SELECT subsystem, 'strong_daily_cycle', ratio, confidence FROM j WHERE ratio > 1.5
  UNION ALL SELECT subsystem, 'high_peaks', max / avg, confidence FROM j WHERE max > 1.3 * avg)
SELECT subsystem, finding, CAST(value AS DOUBLE) AS value, confidence FROM f
"""

ANALYSE_DATASET_SQL = ANALYSIS_FINDINGS_SQL.replace(
    "SELECT subsystem, finding, CAST(value AS DOUBLE) AS value, confidence FROM f", """,
k AS (SELECT count(load) AS n, count(DISTINCT subsystem) AS subsystems FROM sl),
m AS (SELECT subsystem, avg(load) AS mean FROM sl GROUP BY 1),
d AS (SELECT (max(mean) / min(mean) - 1) * 100 AS disparity_pct FROM m),
pr AS (SELECT a.subsystem AS sa, b.subsystem AS sb, count(*) AS n, corr(a.load, b.load) AS r,
              var_pop(a.load) AS vx, var_pop(b.load) AS vy
       FROM sl a JOIN sl b ON a.h = b.h AND a.subsystem < b.subsystem GROUP BY 1, 2),
g AS (
  SELECT 'ALL' AS subsystem, 'high_disparity' AS finding, disparity_pct AS value FROM d
  WHERE disparity_pct / 100 > 0.5
  UNION ALL
  SELECT 'ALL', 'strong_correlation_' || sa || '_' || sb, r FROM pr
  WHERE n >= 2 AND vx > 0 AND vy > 0 AND abs(r) > 0.8)
SELECT subsystem, finding, CAST(value AS DOUBLE) AS value, confidence FROM f
UNION ALL
SELECT g.subsystem, g.finding, g.value, least(k.n / (100.0 * k.subsystems), 1.0) FROM g, k WHERE k.subsystems > 1
""")


def clean_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.standardise_load(read_table(spark, base_dir, "carga_horaria"))


def series(spark: SparkSession, base_dir: str, reused: bool = False) -> DataFrame:
    """SL(s, h) with mean temperature, from the clean load.

    ``reused``: the caller reads SL many times (joins, scalar defaults);
    SL is then checkpointed once to the shared checkpoint folder, so each
    read scans that small table instead of re-cleaning the raw rows.
    """
    sl = load.subsystem_load(clean_load(spark, base_dir))
    if reused:
        ensure_checkpoint_dir(spark)
        sl = sl.checkpoint()
    return sl


def hourly_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly marginal price val_cmo per (subsystem, h) from the price table."""
    cmo = read_table(spark, base_dir, "cmo_horario")
    return cmo.select(F.col("id_subsistema").alias("subsystem"),
                      F.col("din_instante").alias("h"), F.col("val_cmo").alias("price"))


def clean_load_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean area-hour rows (what ``standardise_load`` stores), without writing."""
    return clean_load(spark, base_dir).select(*load.CLEAN_LOAD_COLUMNS)


def standardise_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean area-hour load, written as a table partitioned by year and month."""
    clean = clean_load(spark, base_dir)
    path = table_path(spark, "standardise_load", base_dir, "carga_limpa")
    clean.write.mode("overwrite").partitionBy("year", "month").parquet(path)
    return spark.read.parquet(path).select(*load.CLEAN_LOAD_COLUMNS)


def clean_load_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each load area's hourly history without gaps and outliers, written as a table partitioned by year."""
    hour = F.date_trunc("HOUR", "din_instante").alias("h")
    hourly = clean_load(spark, base_dir).groupBy("cod_areacarga", hour).agg(F.avg("load_mw").alias("observed"))
    history = timeseries.repaired(hourly, "cod_areacarga")
    path = table_path(spark, "clean_load_history", base_dir, "history")
    history.withColumn("year", F.year("h")).hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(path)
    return spark.read.parquet(path).select(history.columns)


def daily_load_by_subsystem(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.daily_load(series(spark, base_dir))


def resample_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.resample(series(spark, base_dir))


def load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.load_summary(clean_load(spark, base_dir))


def hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.hour_profile(series(spark, base_dir))


def day_hour_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.day_hour_heatmap(series(spark, base_dir))


def weekend_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.weekend_effect(series(spark, base_dir))


def region_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.region_share(clean_load(spark, base_dir))


def compare_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.compare_regions(series(spark, base_dir))


def region_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.region_correlation(series(spark, base_dir))


def load_price_temperature_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    sl = series(spark, base_dir)
    joined = sl.join(hourly_prices(spark, base_dir), ["subsystem", "h"], "left")
    return (load.measure_correlation(joined, "price")
            .unionByName(load.measure_correlation(joined, "temperature")))


def daily_load_price(spark: SparkSession, base_dir: str) -> DataFrame:
    daily = (series(spark, base_dir).groupBy(F.to_date("h").alias("day"), "subsystem")
             .agg(F.avg("load").alias("daily_load")))
    cmo = read_table(spark, base_dir, "cmo_horario")
    prices = cmo.groupBy(F.to_date("din_instante").alias("day"),
                         F.col("id_subsistema").alias("subsystem")).agg(
        F.avg("val_cmoleve").alias("price_light"), F.avg("val_cmomedia").alias("price_medium"),
        F.avg("val_cmopesada").alias("price_heavy"), F.avg("val_cmo").alias("price_hourly"))
    return daily.join(prices, ["day", "subsystem"], "left")


def load_by_region_last_days(spark: SparkSession, base_dir: str, days: int = 7,
                             as_of=None) -> DataFrame:
    clean = clean_load(spark, base_dir)
    anchor = as_of_column(as_of, clean, "din_instante")
    recent = clean.filter(F.col("din_instante") > anchor - F.make_interval(days=F.lit(int(days))))
    return (recent.groupBy(F.to_date("din_instante").alias("day"), "subsystem")
            .agg(F.sum("load_mw").alias("total_load")))


def encode_subsystem(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subsystem codes numbered 0.. in text order (a handful of distinct values)."""
    from pyspark.sql import Window
    codes = clean_load(spark, base_dir).select("subsystem").distinct()
    return codes.withColumn("code", (F.row_number().over(Window.orderBy("subsystem")) - 1).cast("int"))


def load_lag_rolling_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.lag_rolling_features(series(spark, base_dir))


def moving_average_daily(spark: SparkSession, base_dir: str, k: int = 7) -> DataFrame:
    return timeseries.moving_average_daily(series(spark, base_dir), k)


def zscore_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.zscore_anomalies(series(spark, base_dir))


def local_anomalies(spark: SparkSession, base_dir: str, threshold: float = 20.0) -> DataFrame:
    return timeseries.local_anomalies(series(spark, base_dir), threshold)


def period_over_period(spark: SparkSession, base_dir: str, days: int = 7, as_of=None) -> DataFrame:
    return timeseries.period_over_period(series(spark, base_dir, reused=True), hourly_prices(spark, base_dir),
                                         days, as_of)


def seasonal_decomposition(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.seasonal_decomposition(series(spark, base_dir))


def trend_and_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.trend_and_stats(series(spark, base_dir))


def analysis_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.analysis_findings(series(spark, base_dir, reused=True))


def analyse_dataset(spark: SparkSession, base_dir: str, dataset: str = "carga_energia",
                    start=None, end=None, regions=None) -> DataFrame:
    """Analyse a named dataset over a time range and regions; only load is analysable."""
    if dataset != "carga_energia":
        raise ValueError(f"dataset {dataset!r} cannot be analysed; only carga_energia")
    return analysis.analyse_load(series(spark, base_dir, reused=True), start, end, regions)


def forecast_linear(spark: SparkSession, base_dir: str, periods: int = 24) -> DataFrame:
    return forecast.linear(series(spark, base_dir), periods)


def forecast_moving_average(spark: SparkSession, base_dir: str, periods: int = 24) -> DataFrame:
    return forecast.moving_average(series(spark, base_dir), periods)


def forecast_exponential(spark: SparkSession, base_dir: str, periods: int = 24) -> DataFrame:
    return forecast.exponential(series(spark, base_dir), periods)


def forecast_baseline_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.baseline_backtest(series(spark, base_dir))



def forecast_method_comparison(spark: SparkSession, base_dir: str, horizon: int = 24) -> DataFrame:
    """Linear, moving-average and exponential forecasts scored on each subsystem's last hours."""
    return forecast.holdout_comparison(series(spark, base_dir, reused=True), horizon)
