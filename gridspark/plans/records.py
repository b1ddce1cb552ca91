"""Jobs over landed source records, the long record table and the dataset catalogue."""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.params import as_of_column
from gridspark.operators import catalog as C
from gridspark.operators import ingest
from gridspark.session import table_path
from gridspark.sinks import append_new_keys, path_exists, write_bundle
from gridspark.sources.tables import input_state, read_table

EXPORT_VERSION = "1.0"


_PARSED_SQL = """
WITH f AS (
  SELECT record_id, batch_id, dataset_id, fetched_at, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok,
         CASE WHEN json_valid(payload) THEN payload END AS j
  FROM registros_fonte),
x AS (
  SELECT *,
    CASE WHEN dataset_id = 'bandeiras_tarifarias' THEN j->>'DatCompetencia' ELSE j->>'din_instante' END AS tt,
    CASE dataset_id
      WHEN 'carga_energia' THEN j->>'val_cargaenergiamwmed'
      WHEN 'cmo_pld' THEN CASE WHEN TRY_CAST(replace(trim(j->>'val_cmomediasemanal'), ',', '.') AS DOUBLE) <> 0
                                 AND regexp_full_match(trim(j->>'val_cmomediasemanal'),
                                     '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)?')
                               THEN j->>'val_cmomediasemanal' ELSE j->>'val_cmo' END
      WHEN 'bandeiras_tarifarias' THEN j->>'VlrAdicionalBandeira' END AS vt
  FROM f),
y AS (
  SELECT *, coalesce(try_strptime(tt, '%Y-%m-%dT%H:%M:%S'), try_strptime(tt, '%Y-%m-%d'),
                     try_strptime(tt, '%d/%m/%Y %H:%M')) AS ps,
         CASE WHEN regexp_full_match(trim(vt), '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(replace(trim(vt), ',', '.') AS DOUBLE) END AS v
  FROM x),
p AS (
  SELECT *,
    CASE WHEN NOT ok THEN 'bad_json'
         WHEN dataset_id NOT IN ('carga_energia', 'cmo_pld', 'bandeiras_tarifarias') THEN 'unmapped_dataset'
         WHEN ps IS NULL THEN 'bad_time' WHEN v IS NULL THEN 'bad_value' END AS reason
  FROM y)"""

INGEST_QUARANTINE_SQL = _PARSED_SQL + """
SELECT record_id, dataset_id, batch_id, fetched_at, reason FROM p WHERE reason IS NOT NULL
"""

_STORED_CTE = _PARSED_SQL + """,
g AS (
  SELECT *, CASE dataset_id WHEN 'carga_energia' THEN coalesce(j->>'cod_areacarga', j->>'nom_subsistema')
                            WHEN 'cmo_pld' THEN j->>'nom_subsistema' ELSE 'Brasil' END AS region,
         CASE dataset_id WHEN 'carga_energia' THEN 'carga_energia' WHEN 'cmo_pld' THEN 'cmo'
                         ELSE 'bandeira_tarifaria' END AS metric_name
  FROM p WHERE reason IS NULL),
w AS (
  SELECT dataset_id, ps AS period_start, region, metric_name,
         arg_min(struct_pack(record_id := record_id, batch_id := batch_id, value := v, fetched_at := fetched_at,
                             j := j), struct_pack(f := fetched_at, r := record_id)) AS r
  FROM g GROUP BY 1, 2, 3, 4)"""

STORED_RECORDS_SQL = _STORED_CTE + """
SELECT dataset_id, period_start, period_start AS period_end, year(period_start) AS year,
       month(period_start) AS month,
       CASE WHEN dataset_id = 'bandeiras_tarifarias' THEN 1 ELSE day(period_start) END AS day,
       CASE WHEN dataset_id = 'carga_energia' THEN hour(period_start) ELSE 0 END AS hour,
       region, CASE WHEN dataset_id = 'bandeiras_tarifarias' THEN 'Nacional' ELSE r.j->>'nom_subsistema' END
         AS subsystem,
       CASE dataset_id WHEN 'carga_energia' THEN 'load' WHEN 'cmo_pld' THEN 'price' ELSE 'tariff' END
         AS metric_type,
       metric_name, r.value AS value,
       CASE dataset_id WHEN 'carga_energia' THEN 'MWmed' WHEN 'cmo_pld' THEN 'R$/MWh' ELSE 'R$/100kWh' END AS unit,
       coalesce(r.j->>'quality', 'verified') AS quality_flag, r.record_id, r.batch_id
FROM w
"""

#: ``s``: the stored records with their subsystem.
LONG_RECORDS_CTE = _STORED_CTE + """,
s AS (SELECT dataset_id, period_start, metric_name, r.value AS value, r.record_id AS record_id,
             CASE WHEN dataset_id = 'bandeiras_tarifarias' THEN 'Nacional' ELSE r.j->>'nom_subsistema' END AS subsystem,
             CASE dataset_id WHEN 'carga_energia' THEN 'MWmed' WHEN 'cmo_pld' THEN 'R$/MWh' ELSE 'R$/100kWh' END AS unit
      FROM w)"""

DATASET_STATUS_SQL = _STORED_CTE + """,
per AS (SELECT dataset_id, count(*) AS n, max(period_start) AS lp FROM w GROUP BY 1),
t AS (SELECT max(fetched_at) AS as_of FROM registros_fonte)
SELECT external_id, name, category, status, coalesce(n, 0) AS rows, lp AS last_period,
       CASE WHEN lp > as_of - INTERVAL 24 HOUR THEN 'recent' WHEN lp > as_of - INTERVAL 7 DAY THEN 'ok'
            WHEN lp > as_of - INTERVAL 30 DAY THEN 'stale' ELSE 'very_old' END AS freshness,
       CASE WHEN status = 'active' AND coalesce(n, 0) > 0 THEN 'operational'
            WHEN status = 'active' THEN 'no_data' ELSE 'inactive' END AS operational
FROM catalogo CROSS JOIN t LEFT JOIN per ON per.dataset_id = catalogo.external_id
WHERE deleted_at IS NULL
"""

INGEST_BATCH_METRICS_SQL = _STORED_CTE + """,
won AS (SELECT r.record_id AS record_id FROM w),
b AS (
  SELECT p.batch_id, count(*) AS processed, count(won.record_id) AS stored,
         count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
         min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
  FROM p LEFT JOIN won ON won.record_id = p.record_id GROUP BY 1)
SELECT batch_id, processed, stored, rejected, processed - stored - rejected AS duplicates, first_fetch, last_fetch,
       CASE WHEN rejected = 0 THEN 'success' WHEN stored > 0 THEN 'partial' ELSE 'failed' END AS status
FROM b
"""

_RECORDS = _STORED_CTE + """,
rec AS (SELECT dataset_id, period_start, region, metric_name, r.value AS value, r.record_id AS record_id,
               r.fetched_at AS fetched_at, coalesce(r.j->>'quality', 'verified') AS quality_flag,
               CASE WHEN dataset_id = 'cmo_pld' THEN r.j->>'patamar' END AS patamar, 'x' AS unit0
        FROM w),
t AS (SELECT max(fetched_at) AS as_of FROM registros_fonte)"""

CRITICAL_DATASET_STALENESS_SQL = _RECORDS + """,
per AS (SELECT dataset_id, max(period_start) AS lp FROM rec GROUP BY 1)
SELECT external_id, lp AS last_period, (epoch_us(as_of) - epoch_us(lp)) / 3600e6 AS hours_stale,
       coalesce((epoch_us(as_of) - epoch_us(lp)) / 3600e6 > 24, true) AS warning
FROM catalogo CROSS JOIN t LEFT JOIN per ON per.dataset_id = external_id
WHERE is_critical AND deleted_at IS NULL
"""

INGESTION_AGE_SQL = """
WITH t AS (SELECT max(last_updated) AS as_of FROM catalogo)
SELECT external_id, last_updated, (epoch_us(as_of) - epoch_us(last_updated)) / 3600e6 AS age_hours,
       CASE WHEN last_updated IS NULL THEN 'stale'
            WHEN (epoch_us(as_of) - epoch_us(last_updated)) / 3600e6 <= 1 THEN 'recent'
            WHEN (epoch_us(as_of) - epoch_us(last_updated)) / 3600e6 <= 24 THEN 'ok' ELSE 'stale' END AS class
FROM catalogo CROSS JOIN t WHERE deleted_at IS NULL
"""

DUE_UPDATES_SQL = """
WITH t AS (SELECT max(last_updated) AS as_of FROM catalogo),
c AS (SELECT external_id, update_frequency, last_updated,
             CASE update_frequency WHEN 'hourly' THEN last_updated + INTERVAL 1 HOUR
                  WHEN 'daily' THEN last_updated + INTERVAL 1 DAY WHEN 'weekly' THEN last_updated + INTERVAL 7 DAY
                  WHEN 'monthly' THEN last_updated + INTERVAL 1 MONTH END AS due_at
      FROM catalogo WHERE deleted_at IS NULL AND status = 'active')
SELECT external_id, update_frequency, due_at, (epoch_us(as_of) - epoch_us(due_at)) / 3600e6 AS overdue_hours
FROM c CROSS JOIN t WHERE last_updated IS NULL OR due_at <= as_of
"""

CATALOG_ROW_COUNT_BACKFILL_SQL = _RECORDS + """,
per AS (SELECT dataset_id, count(*) AS n FROM rec GROUP BY 1)
SELECT external_id, CASE WHEN row_count > 0 THEN row_count ELSE coalesce(n, 0) END AS row_count,
       coalesce(n, 0) AS counted, NOT coalesce(row_count > 0, false) AS backfilled
FROM catalogo LEFT JOIN per ON per.dataset_id = external_id
"""

LATEST_RECORD_PER_DATASET_SQL = _RECORDS + """
SELECT dataset_id, r.period_start, r.region, r.metric_name, r.value, r.record_id
FROM (SELECT dataset_id, arg_max(struct_pack(period_start := period_start, region := region,
                                             metric_name := metric_name, value := value, record_id := record_id),
                                 struct_pack(p := period_start, r := record_id)) AS r
      FROM rec GROUP BY 1)
"""

RECORDS_IN_RANGE_SQL = _RECORDS + """
SELECT dataset_id, period_start, region, metric_name, value,
       CASE metric_name WHEN 'carga_energia' THEN 'MWmed' WHEN 'cmo' THEN 'R$/MWh' ELSE 'R$/100kWh' END AS unit,
       record_id
FROM rec WHERE dataset_id IN ('carga_energia', 'cmo_pld')
  AND period_start BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-01-07 23:59:59'
"""

RECORDS_PAGE_SQL = _RECORDS + """,
o AS (SELECT *, row_number() OVER (ORDER BY period_start DESC NULLS LAST, record_id) AS position,
             count(*) OVER () AS total FROM rec WHERE dataset_id = 'carga_energia')
SELECT position, record_id, period_start, region, value, total, 1 * 20 < total AS has_next
FROM o WHERE position BETWEEN 1 AND 20
"""

RETENTION_PURGE_SQL = _RECORDS + """,
k AS (SELECT rec.dataset_id, rec.period_start < as_of - to_days(coalesce(c.retention_days, 365)) AS expired
      FROM rec CROSS JOIN t LEFT JOIN catalogo c ON c.external_id = rec.dataset_id)
SELECT dataset_id, count(*) FILTER (WHERE NOT expired) AS kept, count(*) FILTER (WHERE expired) AS removed
FROM k GROUP BY 1
"""

DATASET_SUMMARY_SQL = _RECORDS + """,
per AS (SELECT dataset_id, count(*) AS n, max(period_start) AS lp, avg(value) AS a, min(value) AS mi,
               max(value) AS ma, count(DISTINCT region) AS rg FROM rec GROUP BY 1)
SELECT external_id, coalesce(n, 0) AS records, lp AS last_period, a AS avg_value, mi AS min_value,
       ma AS max_value, coalesce(rg, 0) AS regions
FROM catalogo LEFT JOIN per ON per.dataset_id = external_id WHERE deleted_at IS NULL
"""

QUALITY_SCORE_BY_DATASET_SQL = _RECORDS + """
SELECT dataset_id, count(*) AS records,
       avg(CASE WHEN quality_flag IN ('good', 'verified') THEN 1.0 ELSE 0.0 END) AS verified_share,
       count(DISTINCT CAST(period_start AS DATE)) AS days,
       count(*) / count(DISTINCT CAST(period_start AS DATE)) AS per_day
FROM rec GROUP BY 1
"""

QUALITY_ORPHAN_RECORDS_SQL = """
SELECT dataset_id, count(*) AS records, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM registros_fonte
WHERE dataset_id NOT IN (SELECT external_id FROM catalogo WHERE deleted_at IS NULL)
GROUP BY 1
"""

INGEST_PLAN_UPDATES_SQL = """
WITH s AS (SELECT dataset_id, max(fetched_at) AS updated_at FROM registros_fonte GROUP BY 1),
c AS (SELECT external_id, last_updated FROM catalogo WHERE deleted_at IS NULL),
j AS (SELECT s.dataset_id, updated_at, c.last_updated, c.external_id IS NOT NULL AS known
      FROM s LEFT JOIN c ON c.external_id = s.dataset_id),
a AS (SELECT *, CASE WHEN NOT known THEN 'create'
                     WHEN last_updated IS NULL OR updated_at > last_updated THEN 'update' END AS action,
             dataset_id IN ('carga_energia', 'cmo_pld', 'bandeiras_tarifarias') AS crit FROM j)
SELECT dataset_id, action,
       CASE WHEN crit THEN 'critical' WHEN action = 'create' THEN 'high' ELSE 'normal' END AS priority,
       CASE WHEN crit THEN 0 WHEN action = 'create' THEN 1 ELSE 2 END AS rank, updated_at, last_updated
FROM a WHERE action IS NOT NULL
"""

INGEST_UPDATE_CATALOG_SQL = _RECORDS + """,
per AS (SELECT dataset_id, count(*) AS n, min(period_start) AS fp, max(period_start) AS lp,
               max(fetched_at) AS lf,
               count(*) FILTER (WHERE fetched_at > (SELECT as_of FROM t) - INTERVAL 1 HOUR
                                  AND fetched_at <= (SELECT as_of FROM t)) AS recent
        FROM rec GROUP BY 1)
SELECT external_id, coalesce(n, 0) AS row_count, fp AS first_period, lp AS last_period,
       CASE WHEN last_updated IS NULL THEN lf WHEN lf IS NULL THEN last_updated ELSE greatest(last_updated, lf) END
         AS last_updated,
       coalesce(recent, 0) AS recent_rows
FROM catalogo LEFT JOIN per ON per.dataset_id = external_id
"""

EXPORT_DATASET_BUNDLE_SQL = _RECORDS + """
SELECT dataset_id, 'csv' AS format, count(*) AS rows FROM rec GROUP BY 1
UNION ALL SELECT dataset_id, 'json', count(*) FROM rec GROUP BY 1
"""

LATEST_DATASET_RECORDS_SQL = LONG_RECORDS_CTE + """,
d AS (SELECT *, max(period_start) OVER (PARTITION BY dataset_id) AS latest FROM s)
SELECT dataset_id, period_start, subsystem, metric_name, value, unit, record_id FROM d WHERE period_start > latest - INTERVAL 24 HOUR
"""

SERVICE_SUMMARY_SQL = _RECORDS + """,
won AS (SELECT r.record_id AS record_id FROM w),
b AS (SELECT p.batch_id, count(won.record_id) AS stored, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
             max(p.fetched_at) AS last_fetch
      FROM p LEFT JOIN won ON won.record_id = p.record_id GROUP BY 1),
bs AS (SELECT CASE WHEN rejected = 0 THEN 'success' WHEN stored > 0 THEN 'partial' ELSE 'failed' END AS st
       FROM b, t WHERE last_fetch > as_of - INTERVAL 1 HOUR AND last_fetch <= as_of),
c AS (SELECT avg(CAST(details->>'response_ms' AS DOUBLE)) AS chat_ms FROM metricas_sistema, t
      WHERE metric_name = 'chat_request' AND recorded_at > as_of - INTERVAL 1 HOUR AND recorded_at <= as_of)
SELECT (SELECT count(*) FROM bs) AS total, (SELECT count(*) FILTER (WHERE st = 'success') FROM bs) AS success,
       (SELECT count(*) FILTER (WHERE st = 'failed') FROM bs) AS errors,
       (SELECT count(*) FILTER (WHERE st <> 'success' AND st <> 'failed') FROM bs) AS pending,
       (SELECT count(*) FROM rec, t WHERE fetched_at > as_of - INTERVAL 24 HOUR AND fetched_at <= as_of)
         AS stored_last_24h,
       (SELECT count(*) FROM rec) AS stored_total, (SELECT chat_ms FROM c) AS chat_ms
"""


def landed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "registros_fonte")


def catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalogo")


def _ingested(spark: SparkSession, base_dir: str, name: str) -> str:
    return table_path(spark, "ingest", base_dir, name)


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(ingest.RECORD_SCHEMA).parquet(_ingested(spark, base_dir, "records"))


def _ingest(spark: SparkSession, base_dir: str) -> None:
    """Parse the landed records once and bring every table that follows from them up to date."""
    p = ingest.parse_landed(landed(spark, base_dir)).drop("payload").cache()
    try:
        append_new_keys(spark, ingest.stored_records(p), _ingested(spark, base_dir, "records"), ingest.INGEST_KEY,
                        partition_by=ingest.RECORD_PARTITIONS)
        ingest.quarantine(p).write.mode("overwrite").parquet(_ingested(spark, base_dir, "quarantine"))
        ingest.batch_metrics(p, _records(spark, base_dir)).write.mode("overwrite").parquet(_ingested(spark, base_dir, "batch_metrics"))
    finally:
        p.unpersist()


def _up_to_date(spark: SparkSession, base_dir: str) -> None:
    """Ingest what has landed, unless that was done for these very files."""
    marker = _ingested(spark, base_dir, f"done/{input_state(spark, base_dir, ['registros_fonte'])}")
    if not path_exists(spark, marker):
        _ingest(spark, base_dir)
        spark.range(1).write.mode("overwrite").parquet(marker)


def stored(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records table that all lookups share: one row per ingest key, in partitions of dataset, year and month."""
    _up_to_date(spark, base_dir)
    return _records(spark, base_dir)


def stored_records_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored long records, in the record table's columns."""
    return stored(spark, base_dir).select(*ingest.RECORD_COLUMNS)


def _as_of(spark, base_dir, as_of):
    return as_of_column(as_of, landed(spark, base_dir), "fetched_at")


def _write_catalogue(spark: SparkSession, base_dir: str, updated: DataFrame) -> DataFrame:
    """Rewrite the stored catalogue: the delivered one with the values that follow from the stored records."""
    path = _ingested(spark, base_dir, "catalogue")
    rows = catalogue(spark, base_dir).drop("row_count", "last_updated").join(updated, "external_id")
    last = F.to_json(F.struct(F.col("recent_rows").alias("records"), "first_period", "last_period"))
    rows.withColumn("last_ingestion", last).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_source_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole ingestion run over the landed records.

    Upserts the records table (appends only the keys not stored yet, so a rerun or a restart
    after a stop appends nothing twice), and rewrites the quarantine, the metrics of the landing
    batches and the catalogue.  Returns the stored records.
    """
    _ingest(spark, base_dir)
    table = _records(spark, base_dir)
    _write_catalogue(spark, base_dir, ingest.update_catalog(catalogue(spark, base_dir), table, _as_of(spark, base_dir, None)))
    return table.select(*ingest.RECORD_COLUMNS)


def ingest_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    _up_to_date(spark, base_dir)
    return spark.read.parquet(_ingested(spark, base_dir, "quarantine"))


def ingest_batch_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    _up_to_date(spark, base_dir)
    return spark.read.parquet(_ingested(spark, base_dir, "batch_metrics"))


def ingest_plan_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.plan_updates(landed(spark, base_dir), catalogue(spark, base_dir))


def ingest_update_catalog(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    out = ingest.update_catalog(catalogue(spark, base_dir), stored(spark, base_dir), _as_of(spark, base_dir, as_of))
    return _write_catalogue(spark, base_dir, out).select(
        "external_id", "row_count", "first_period", "last_period", "last_updated", "recent_rows")


def dataset_status(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return C.dataset_status(catalogue(spark, base_dir), stored(spark, base_dir),
                            _as_of(spark, base_dir, as_of))


def critical_dataset_staleness(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return C.critical_staleness(catalogue(spark, base_dir), stored(spark, base_dir),
                                _as_of(spark, base_dir, as_of))


def ingestion_age(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    cat = catalogue(spark, base_dir)
    return C.ingestion_age(cat, as_of_column(as_of, cat, "last_updated"))


def due_updates(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    cat = catalogue(spark, base_dir)
    return C.due_updates(cat, as_of_column(as_of, cat, "last_updated"))


def catalog_row_count_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    out = C.row_count_backfill(catalogue(spark, base_dir), stored(spark, base_dir))
    updated = ingest.update_catalog(catalogue(spark, base_dir), stored(spark, base_dir), _as_of(spark, base_dir, None))
    _write_catalogue(spark, base_dir, updated.drop("row_count").join(out.select("external_id", "row_count"), "external_id"))
    return out


def latest_record_per_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.latest_record(stored(spark, base_dir))


def records_in_range(spark: SparkSession, base_dir: str, datasets=("carga_energia", "cmo_pld"),
                     start="2024-01-01 00:00:00", end="2024-01-07 23:59:59", regions=None,
                     patamar=None) -> DataFrame:
    return C.records_in_range(stored(spark, base_dir), datasets, start, end, regions, patamar)


def records_page(spark: SparkSession, base_dir: str, dataset_id: str = "carga_energia",
                 page: int = 1, page_size: int = 20, sort: str = "period_start",
                 order: str = "desc") -> DataFrame:
    return C.records_page(stored(spark, base_dir), dataset_id, page, page_size, sort, order)


def latest_dataset_records(spark: SparkSession, base_dir: str, dataset: str | None = None, hours_back: int = 24, as_of=None,
                           year: int | None = None) -> DataFrame:
    """Stored records of the last hours of a dataset (default: of every one, up to its own latest period) or of a year."""
    return C.latest_records(stored(spark, base_dir), dataset, hours_back, as_of, year)


def retention_purge(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Write the records table anew without expired records; report kept and removed per dataset.

    The table without them lies beside the full one (``retention/records``): what has landed and not been
    deleted at its source would come back with the next ingestion, and the lookups answer for all of it.
    """
    flagged = C.retention(stored(spark, base_dir), catalogue(spark, base_dir),
                          _as_of(spark, base_dir, as_of)).cache()
    try:
        path = table_path(spark, "retention", base_dir, "records")
        (flagged.filter(~F.col("expired")).select(*ingest.RECORD_COLUMNS, "fetched_at").hint("rebalance", *ingest.RECORD_PARTITIONS)
         .write.mode("overwrite").partitionBy(*ingest.RECORD_PARTITIONS).parquet(path))
        report = C.retention_report(flagged)
        out_path = table_path(spark, "retention", base_dir, "report")
        report.write.mode("overwrite").parquet(out_path)
    finally:
        flagged.unpersist()
    return spark.read.parquet(out_path)


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-dataset summary, refreshed by overwriting its table."""
    out = C.dataset_summary(catalogue(spark, base_dir), stored(spark, base_dir))
    path = table_path(spark, "dataset_summary", base_dir, "summary")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quality_score_by_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.quality_score(stored(spark, base_dir))


def quality_orphan_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.orphans(landed(spark, base_dir), catalogue(spark, base_dir))


def export_dataset_bundle(spark: SparkSession, base_dir: str, as_of=None,
                          source: str = "gridspark") -> DataFrame:
    """CSV and JSON of every dataset's stored records plus a metadata file, under one folder."""
    recs = stored(spark, base_dir).select(*ingest.RECORD_COLUMNS)
    if as_of is None:
        as_of = landed(spark, base_dir).agg(F.max("fetched_at")).first()[0]
    stamp = as_of.isoformat() if isinstance(as_of, _dt.datetime) else str(as_of)
    folder = table_path(spark, "export", base_dir, "bundle")
    meta = {"exported_at": stamp, "source": source, "version": EXPORT_VERSION}
    return write_bundle(spark, recs, folder, "dataset_id", json.dumps(meta))
