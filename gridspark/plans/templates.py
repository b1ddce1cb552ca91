"""Stored query templates: parameterised Spark SQL over the stored records and readings.

A template is SQL text over ``{records}`` and ``{readings}`` with the parameters ``:start``, ``:end``
and ``:today``, each of which may be null.  All return a subject, a period and a value, so their
results fit one table.  A template is chosen by intent: the active one with the lowest priority number.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.plans import records as R
from gridspark.sources.tables import read_table


class Template(NamedTuple):
    """``text`` is SQL; ``intent`` the kind of question it answers."""

    name: str
    intent: str
    priority: int
    active: bool
    text: str


def _listing(condition: str) -> str:
    return f"""
        SELECT subsystem AS subject, period_start AS period, value FROM {{records}}
        WHERE {condition} AND period_start >= coalesce(CAST(:start AS TIMESTAMP), period_start)
          AND period_start <= coalesce(CAST(:end AS TIMESTAMP), period_start)"""


TEMPLATES = [
    Template("carga_energia", "carga", 1, True, _listing("dataset_id = 'carga_energia'")),
    Template("cmo_pld", "cmo", 1, True, _listing("dataset_id = 'cmo_pld'")),
    Template("bandeiras", "bandeira", 1, True, _listing("dataset_id = 'bandeiras_tarifarias'")),
    Template("geracao", "geracao", 1, True, _listing("dataset_id LIKE '%geracao%'")),
    Template("status_sistema", "status", 1, True, """
        SELECT dataset_id AS subject, max(period_start) AS period, CAST(count(*) AS DOUBLE) AS value
        FROM {records} GROUP BY dataset_id"""),
    Template("historico_precos", "cmo", 2, True, """
        SELECT CAST(NULL AS STRING) AS subject, date_trunc('DAY', period_start) AS period, avg(value) AS value
        FROM {records} WHERE dataset_id LIKE '%cmo%' OR dataset_id LIKE '%pld%'
        GROUP BY 2 ORDER BY period DESC LIMIT 30"""),
    Template("carga_por_regiao", "carga", 2, True, """
        SELECT subsystem AS subject, date_trunc('DAY', period_start) AS period, sum(value) AS value
        FROM {records} WHERE dataset_id LIKE '%carga%' AND period_start >= date_sub(coalesce(CAST(:today AS DATE),
          (SELECT CAST(max(period_start) AS DATE) FROM {records} WHERE dataset_id LIKE '%carga%')), 7)
        GROUP BY 1, 2"""),
    Template("metricas_performance", "performance", 1, True, """
        SELECT metric_name AS subject, max(recorded_at) AS period, avg(value) AS value FROM {readings}
        WHERE recorded_at >= date_sub(coalesce(CAST(:today AS DATE), (SELECT CAST(max(recorded_at) AS DATE) FROM {readings})), 1)
        GROUP BY metric_name"""),
]


def choose(intent: str, templates: list[Template] = TEMPLATES) -> Template:
    """The active template for an intent with the lowest priority number (of equal ones the first)."""
    found = [t for t in templates if t.active and t.intent == intent]
    if not found:
        raise KeyError(f"no active template for intent {intent!r}")
    return min(found, key=lambda t: t.priority)


def run(spark: SparkSession, base_dir: str, template: Template, start=None, end=None, today=None) -> DataFrame:
    """Rows (subject, period, value) of one template over this input's records and readings."""
    tables = {"records": R.stored(spark, base_dir), "readings": read_table(spark, base_dir, "metricas_sistema")}
    given = {"start": start, "end": end, "today": today}
    return spark.sql(template.text, args={k: v for k, v in given.items() if f":{k}" in template.text},
                     **{k: t for k, t in tables.items() if f"{{{k}}}" in template.text})


def run_query_templates(spark: SparkSession, base_dir: str, start=None, end=None, today=None) -> DataFrame:
    """All active templates, their rows in one table beside the template's name."""
    return reduce(DataFrame.unionByName, [run(spark, base_dir, t, start, end, today).select(F.lit(t.name).alias("template"), "subject", "period", "value")
                                          for t in TEMPLATES if t.active])


RUN_QUERY_TEMPLATES_SQL = R.LONG_RECORDS_CTE + """,
price AS (SELECT CAST(period_start AS DATE) AS day, avg(value) AS value FROM s WHERE contains(dataset_id, 'cmo') OR contains(dataset_id, 'pld')
          GROUP BY 1 ORDER BY 1 DESC LIMIT 30),
area AS (SELECT *, max(period_start) OVER () AS latest FROM s WHERE contains(dataset_id, 'carga')),
reading AS (SELECT *, max(recorded_at) OVER () AS latest FROM metricas_sistema)
SELECT CASE dataset_id WHEN 'carga_energia' THEN 'carga_energia' WHEN 'cmo_pld' THEN 'cmo_pld' ELSE 'bandeiras' END AS template,
       subsystem AS subject, period_start AS period, value FROM s
UNION ALL SELECT 'status_sistema', dataset_id, max(period_start), count(*) FROM s GROUP BY dataset_id
UNION ALL SELECT 'historico_precos', NULL, day, value FROM price
UNION ALL SELECT 'carga_por_regiao', subsystem, CAST(period_start AS DATE), sum(value) FROM area
          WHERE period_start >= CAST(latest AS DATE) - INTERVAL 7 DAY GROUP BY 2, 3
UNION ALL SELECT 'metricas_performance', metric_name, max(recorded_at), avg(value) FROM reading
          WHERE recorded_at >= CAST(latest AS DATE) - INTERVAL 1 DAY GROUP BY 2
"""
