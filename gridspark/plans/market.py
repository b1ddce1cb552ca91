"""Jobs over prices, tariff flags, plant generation, reservoirs and exchange flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.operators import market as M
from gridspark.operators import quality as Q
from gridspark.session import table_path
from gridspark.sources.tables import read_table

PRICE_BY_STEP_SQL = """
WITH a AS (
  SELECT id_subsistema AS subsystem, patamar, avg(val_cmo) AS avg_price
  FROM cmo_horario WHERE patamar IS NOT NULL AND val_cmo IS NOT NULL GROUP BY 1, 2)
SELECT subsystem, patamar, avg_price,
       max(avg_price) OVER (PARTITION BY patamar) - min(avg_price) OVER (PARTITION BY patamar) AS spread
FROM a
"""

EXCHANGE_UTILISATION_SQL = """
SELECT subsistema_origem AS origin, subsistema_destino AS destination,
       count(valor_mw) AS hours, sum(valor_mw) AS total_mw, avg(valor_mw) AS mean_mw,
       avg(100.0 * valor_mw / capacidade_maxima) FILTER (WHERE capacidade_maxima > 0) AS utilisation_pct,
       max(100.0 * valor_mw / capacidade_maxima) FILTER (WHERE capacidade_maxima > 0) AS max_utilisation_pct
FROM intercambio WHERE subsistema_origem <> subsistema_destino GROUP BY 1, 2
"""


STANDARDISE_TARIFF_SQL = """
WITH l AS (
  SELECT dat_competencia,
         arg_max(struct_pack(f := nom_bandeira_acionada, v := vlr_adicional_bandeira,
                             p := dat_geracao_conjunto_dados), dat_geracao_conjunto_dados) AS r
  FROM bandeiras GROUP BY 1)
SELECT dat_competencia AS month, r.f AS flag,
       CASE lower(regexp_replace(r.f, '\\s', '', 'g')) WHEN 'verde' THEN 0 WHEN 'amarela' THEN 1
            WHEN 'vermelhapatamar1' THEN 2 WHEN 'vermelhapatamar2' THEN 3 END AS level,
       r.v AS surcharge, r.p AS published
FROM l
"""

TARIFF_SUMMARY_SQL = "WITH t AS (" + STANDARDISE_TARIFF_SQL + """)
SELECT level, count(*) AS months, 100.0 * count(*) / (SELECT count(*) FROM t) AS share_pct,
       avg(surcharge) AS mean_surcharge, sum(surcharge) AS total_surcharge,
       min(month) AS first_month, max(month) AS last_month
FROM t GROUP BY level
"""

_GENERATION = """
WITH g AS (
  SELECT DISTINCT * FROM geracao_usina),
s AS (
  SELECT *, coalesce(translate(lower(trim(fonte_geracao)), 'áàâãäéèêëíìîïóòôõöúùûüç',
                               'aaaaaeeeeiiiiooooouuuuc'), 'unknown') AS source
  FROM g)"""

GENERATION_MIX_SQL = _GENERATION + """,
t AS (SELECT source, sum(coalesce(geracao_mw, 0)) AS total_mwh FROM s GROUP BY 1)
SELECT source, total_mwh, 100 * total_mwh / sum(total_mwh) OVER () AS share_pct,
       source IN ('hidraulica', 'eolica', 'solar') AS renewable
FROM t
"""

CAPACITY_FACTOR_BY_PLANT_SQL = _GENERATION + """
SELECT codigo_usina, sum(geracao_mw) AS energy, sum(capacidade_instalada) AS capacity_hours,
       100 * sum(geracao_mw) / sum(capacidade_instalada) AS capacity_factor_pct,
       count(DISTINCT cod_unidade) AS units, count(*) AS hours
FROM s WHERE geracao_mw IS NOT NULL GROUP BY 1
"""

TOP_PLANTS_SQL = _GENERATION + """,
t AS (SELECT codigo_usina, any_value(nom_usina) AS nom_usina, sum(geracao_mw) AS total_mwh FROM s GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_mwh DESC, codigo_usina) AS INTEGER) AS rank,
       codigo_usina, nom_usina, total_mwh
FROM t ORDER BY total_mwh DESC, codigo_usina LIMIT 5
"""

EXCHANGE_BALANCE_SQL = """
WITH f AS (SELECT * FROM intercambio WHERE subsistema_origem <> subsistema_destino AND valor_mw IS NOT NULL),
s AS (SELECT subsistema_origem AS subsystem, valor_mw AS o, 0.0 AS i FROM f
      UNION ALL SELECT subsistema_destino, 0.0, valor_mw FROM f),
t AS (SELECT subsystem, sum(o) AS exported, sum(i) AS imported FROM s GROUP BY 1)
SELECT subsystem, exported, imported, exported - imported AS net,
       CASE WHEN exported - imported > 0 THEN 'exporter' WHEN exported - imported < 0 THEN 'importer'
            ELSE 'balanced' END AS role
FROM t
"""

RESERVOIR_STATUS_SQL = """
WITH lv AS (
  SELECT codigo_reservatorio, data_medicao, avg(volume_util_pct) AS level, any_value(subsistema) AS subsistema
  FROM reservatorios WHERE volume_util_pct BETWEEN 0 AND 100 GROUP BY 1, 2),
last AS (SELECT codigo_reservatorio, max(data_medicao) AS latest_date FROM lv GROUP BY 1)
SELECT l.codigo_reservatorio, c.subsistema, l.latest_date, c.level,
       c.level - w.level AS change_7d, c.level - m.level AS change_30d, c.level - y.level AS change_365d,
       CASE WHEN c.level > 50 THEN 'normal' WHEN c.level >= 20 THEN 'low' ELSE 'critical' END AS status
FROM last l
JOIN lv c ON c.codigo_reservatorio = l.codigo_reservatorio AND c.data_medicao = l.latest_date
LEFT JOIN lv w ON w.codigo_reservatorio = l.codigo_reservatorio AND w.data_medicao = l.latest_date - 7
LEFT JOIN lv m ON m.codigo_reservatorio = l.codigo_reservatorio AND m.data_medicao = l.latest_date - 30
LEFT JOIN lv y ON y.codigo_reservatorio = l.codigo_reservatorio AND y.data_medicao = l.latest_date - 365
"""

QUALITY_SPLIT_LOAD_SQL = """
WITH r AS (
  SELECT *, list_filter([
      CASE WHEN val_cargaenergiamwmed IS NULL OR isnan(val_cargaenergiamwmed)
                OR isinf(val_cargaenergiamwmed) THEN 'value_null' END,
      CASE WHEN val_cargaenergiamwmed < 0 OR val_cargaenergiamwmed > 100000 THEN 'load_range' END,
      CASE WHEN id_subsistema IS NULL OR id_subsistema NOT IN ('SE', 'S', 'NE', 'N') THEN 'subsystem_enum' END,
      CASE WHEN din_instante IS NULL THEN 'time_null' END], lambda x: x IS NOT NULL) AS broken
  FROM carga_horaria)
SELECT cod_areacarga, id_subsistema, din_instante, val_cargaenergiamwmed, dat_ingestao,
       len(broken) = 0 AS passed, broken
FROM r
"""

QUALITY_ENUM_VALUES_SQL = """
SELECT 'carga_horaria.id_subsistema' AS column_name, coalesce(id_subsistema, 'null') AS bad_value, count(*) AS rows
FROM carga_horaria WHERE id_subsistema IS NULL OR id_subsistema NOT IN ('SE', 'S', 'NE', 'N') GROUP BY 1, 2
UNION ALL SELECT 'chat_mensagens.role', coalesce(role, 'null'), count(*) FROM chat_mensagens
WHERE role IS NULL OR role NOT IN ('user', 'assistant', 'system') GROUP BY 1, 2
UNION ALL SELECT 'alertas.status', coalesce(status, 'null'), count(*) FROM alertas
WHERE status IS NULL OR status NOT IN ('active', 'acknowledged', 'resolved') GROUP BY 1, 2
UNION ALL SELECT 'alertas.severity', coalesce(severity, 'null'), count(*) FROM alertas
WHERE severity IS NULL OR severity NOT IN ('critical', 'high', 'medium', 'low') GROUP BY 1, 2
UNION ALL SELECT 'logs_erro.severity', coalesce(severity, 'null'), count(*) FROM logs_erro
WHERE severity IS NULL OR severity NOT IN ('critical', 'error', 'warning', 'info') GROUP BY 1, 2
UNION ALL SELECT 'catalogo.status', coalesce(status, 'null'), count(*) FROM catalogo
WHERE status IS NULL OR status NOT IN ('active', 'inactive', 'maintenance', 'error') GROUP BY 1, 2
UNION ALL SELECT 'catalogo.source_type', coalesce(source_type, 'null'), count(*) FROM catalogo
WHERE source_type IS NULL OR source_type NOT IN ('ons', 'aneel', 'api', 'manual') GROUP BY 1, 2
UNION ALL SELECT 'bandeiras.nom_bandeira_acionada', coalesce(nom_bandeira_acionada, 'null'), count(*) FROM bandeiras
WHERE nom_bandeira_acionada IS NULL
   OR nom_bandeira_acionada NOT IN ('Verde', 'Amarela', 'Vermelha Patamar 1', 'Vermelha Patamar 2') GROUP BY 1, 2
"""

QUALITY_DUPLICATE_KEYS_SQL = """
SELECT 'carga_horaria' AS table_name,
       cod_areacarga || '|' || strftime(din_instante, '%Y-%m-%d %H:%M:%S') AS key_value,
       count(*) AS rows, count(DISTINCT carga_horaria) AS distinct_rows
FROM carga_horaria GROUP BY cod_areacarga, din_instante HAVING count(*) > 1
UNION ALL
SELECT 'reservatorios', codigo_reservatorio || '|' || strftime(data_medicao, '%Y-%m-%d'),
       count(*), count(DISTINCT reservatorios)
FROM reservatorios GROUP BY codigo_reservatorio, data_medicao HAVING count(*) > 1
UNION ALL
SELECT 'cmo_horario', id_subsistema || '|' || strftime(din_instante, '%Y-%m-%d %H:%M:%S'),
       count(*), count(DISTINCT cmo_horario)
FROM cmo_horario GROUP BY id_subsistema, din_instante HAVING count(*) > 1
UNION ALL
SELECT 'bandeiras', strftime(dat_competencia, '%Y-%m-%d'), count(*), count(DISTINCT bandeiras)
FROM bandeiras GROUP BY dat_competencia HAVING count(*) > 1
"""

IMPORT_FIRST_NUMERIC_SQL = """
WITH r AS (
  SELECT codigo_reservatorio, data_medicao, coalesce(subsistema, 'BR') AS region,
         CASE WHEN nivel_m IS NOT NULL THEN 'nivel_m' WHEN volume_util_pct IS NOT NULL THEN 'volume_util_pct'
              WHEN vazao_afluente IS NOT NULL THEN 'vazao_afluente'
              WHEN vazao_defluente IS NOT NULL THEN 'vazao_defluente'
              WHEN vazao_turbinada IS NOT NULL THEN 'vazao_turbinada'
              WHEN vazao_vertida IS NOT NULL THEN 'vazao_vertida'
              WHEN energia_armazenada IS NOT NULL THEN 'energia_armazenada'
              WHEN energia_armazenada_percentual IS NOT NULL THEN 'energia_armazenada_percentual' END AS metric_name,
         coalesce(nivel_m, volume_util_pct, vazao_afluente, vazao_defluente, vazao_turbinada, vazao_vertida,
                  energia_armazenada, energia_armazenada_percentual) AS value
  FROM reservatorios)
SELECT * FROM r WHERE metric_name IS NOT NULL
"""

STANDARDISE_PRICE_SQL = """
SELECT id_subsistema AS subsystem, din_instante, val_cmoleve AS price_light, val_cmomedia AS price_medium,
       val_cmopesada AS price_heavy, val_cmomediasemanal AS price_weekly, val_cmo AS price_hourly,
       coalesce(val_cmoleve < 0 OR val_cmoleve > 1000, false) AS price_light_anomaly,
       coalesce(val_cmomedia < 0 OR val_cmomedia > 1000, false) AS price_medium_anomaly,
       coalesce(val_cmopesada < 0 OR val_cmopesada > 1000, false) AS price_heavy_anomaly,
       coalesce(val_cmomediasemanal < 0 OR val_cmomediasemanal > 1000, false) AS price_weekly_anomaly,
       coalesce(val_cmo < 0 OR val_cmo > 1000, false) AS price_hourly_anomaly, patamar
FROM cmo_horario
"""

PRICE_SUMMARY_SQL = """
WITH u AS (UNPIVOT cmo_horario ON val_cmoleve, val_cmomedia, val_cmopesada, val_cmomediasemanal, val_cmo
           INTO NAME price_column VALUE v)
SELECT price_column, count(v) AS n, avg(v) AS avg, max(v) AS max, min(v) AS min,
       (SELECT count(DISTINCT id_subsistema) FROM cmo_horario) AS subsystems
FROM u GROUP BY 1 HAVING count(v) > 0
"""

PRICE_HISTORY_30_DAYS_SQL = """
SELECT CAST(din_instante AS DATE) AS day, avg(val_cmo) AS avg_price FROM cmo_horario
GROUP BY 1 HAVING count(val_cmo) > 0 ORDER BY 1 DESC LIMIT 30
"""

TARIFF_IMPACT_SQL = "WITH t AS (" + STANDARDISE_TARIFF_SQL + """)
SELECT month, level, surcharge, coalesce(surcharge, 0) AS cost,
       sum(coalesce(surcharge, 0)) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS cumulative_cost
FROM t
"""

QUALITY_SPLIT_PRICES_SQL = """
WITH r AS (
  SELECT *, list_filter([
      CASE WHEN val_cmo IS NULL THEN 'price_null' END,
      CASE WHEN val_cmoleve < 0 OR val_cmoleve > 10000 OR val_cmomedia < 0 OR val_cmomedia > 10000
             OR val_cmopesada < 0 OR val_cmopesada > 10000 OR val_cmomediasemanal < 0
             OR val_cmomediasemanal > 10000 OR val_cmo < 0 OR val_cmo > 10000 THEN 'price_range' END,
      CASE WHEN patamar IS NULL OR patamar NOT IN ('leve', 'media', 'pesada') THEN 'patamar_enum' END],
      lambda x: x IS NOT NULL) AS broken
  FROM cmo_horario)
SELECT id_subsistema, din_instante, val_cmo, patamar, len(broken) = 0 AS passed, broken FROM r
"""

QUALITY_EXCHANGE_RULES_SQL = """
WITH r AS (
  SELECT *, list_filter([
      CASE WHEN subsistema_origem = subsistema_destino THEN 'same_endpoints' END,
      CASE WHEN valor_mw IS NULL THEN 'flow_null' END,
      CASE WHEN valor_mw < 0 THEN 'flow_negative' END,
      CASE WHEN capacidade_maxima IS NULL THEN 'capacity_null' END], lambda x: x IS NOT NULL) AS broken
  FROM intercambio)
SELECT subsistema_origem, subsistema_destino, data_hora, valor_mw, len(broken) = 0 AS passed, broken FROM r
"""

STANDARDISE_GENERATION_SQL = _GENERATION + """
SELECT codigo_usina, cod_unidade, tipo_usina, source, subsistema, data_hora, geracao_mw, capacidade_instalada,
       disponibilidade, dat_ingestao
FROM s
"""

PROFILE_LOAD_TABLE_SQL = """
WITH base AS (SELECT count(*) AS rows, min(din_instante) AS min_time, max(din_instante) AS max_time
              FROM carga_horaria),
c AS (
  SELECT 'cod_areacarga' AS column_name, count(*) FILTER (WHERE cod_areacarga IS NULL) AS nulls,
         count(DISTINCT cod_areacarga) AS distinct_values FROM carga_horaria
  UNION ALL SELECT 'id_subsistema', count(*) FILTER (WHERE id_subsistema IS NULL), count(DISTINCT id_subsistema)
  FROM carga_horaria
  UNION ALL SELECT 'nom_subsistema', count(*) FILTER (WHERE nom_subsistema IS NULL), count(DISTINCT nom_subsistema)
  FROM carga_horaria
  UNION ALL SELECT 'din_instante', count(*) FILTER (WHERE din_instante IS NULL), count(DISTINCT din_instante)
  FROM carga_horaria
  UNION ALL SELECT 'val_cargaenergiamwmed',
         count(*) FILTER (WHERE val_cargaenergiamwmed IS NULL OR isnan(val_cargaenergiamwmed)),
         count(DISTINCT val_cargaenergiamwmed) FILTER (WHERE NOT isnan(val_cargaenergiamwmed)) FROM carga_horaria
  UNION ALL SELECT 'val_temperatura', count(*) FILTER (WHERE val_temperatura IS NULL OR isnan(val_temperatura)),
         count(DISTINCT val_temperatura) FILTER (WHERE NOT isnan(val_temperatura)) FROM carga_horaria
  UNION ALL SELECT 'dat_ingestao', count(*) FILTER (WHERE dat_ingestao IS NULL), count(DISTINCT dat_ingestao)
  FROM carga_horaria)
SELECT column_name, rows, nulls, 100.0 * nulls / rows AS missing_pct, distinct_values, min_time, max_time
FROM c CROSS JOIN base
"""

SUBSYSTEM_RADAR_SQL = """
WITH latest AS (
  SELECT cod_areacarga, din_instante,
         arg_max(struct_pack(v := val_cargaenergiamwmed, s := id_subsistema),
                 struct_pack(d := dat_ingestao, hv := val_cargaenergiamwmed IS NOT NULL,
                             v := val_cargaenergiamwmed)) AS r
  FROM carga_horaria GROUP BY 1, 2),
sl AS (SELECT upper(regexp_replace(r.s, '\\s', '', 'g')) AS subsystem, din_instante, sum(r.v) AS load
       FROM latest WHERE r.v > 0 GROUP BY 1, 2),
v AS (
  SELECT subsystem, 'mean_load' AS indicator, avg(load) AS value FROM sl GROUP BY 1
  UNION ALL SELECT id_subsistema, 'mean_price', avg(val_cmo) FROM cmo_horario GROUP BY 1
  UNION ALL SELECT subsistema, 'mean_storage', avg(volume_util_pct) FROM reservatorios
            WHERE volume_util_pct BETWEEN 0 AND 100 GROUP BY 1),
f AS (SELECT * FROM v WHERE value IS NOT NULL)
SELECT subsystem, indicator, value,
       CASE WHEN max(value) OVER (PARTITION BY indicator) = min(value) OVER (PARTITION BY indicator) THEN 50.0
            ELSE 100 * (value - min(value) OVER (PARTITION BY indicator))
                 / (max(value) OVER (PARTITION BY indicator) - min(value) OVER (PARTITION BY indicator)) END AS scaled
FROM f
"""

GENERATION_CAPACITY_DAILY_SQL = _GENERATION + """
SELECT CAST(data_hora AS DATE) AS day, subsistema, source, sum(geracao_mw) AS energy,
       sum(capacidade_instalada) AS capacity_hours, count(DISTINCT cod_unidade) AS units,
       100 * sum(geracao_mw) / sum(capacidade_instalada) AS capacity_factor_pct
FROM s WHERE geracao_mw IS NOT NULL GROUP BY 1, 2, 3
"""


QUALITY_SPLIT_TARIFFS_SQL = """
WITH f AS (SELECT *, regexp_replace(strip_accents(lower(nom_bandeira_acionada)), '[\\s-]', '', 'g') AS flag,
                  vlr_adicional_bandeira IS NULL OR isnan(vlr_adicional_bandeira) AS missing FROM bandeiras),
b AS (SELECT *, list_filter([
        CASE WHEN flag NOT IN ('verde', 'amarela', 'vermelhapatamar1', 'vermelhapatamar2', 'vermelhap1', 'vermelhap2', 'escassez',
                               'escassezhidrica') THEN 'flag_unknown' END,
        CASE WHEN missing THEN 'surcharge_null' END,
        CASE WHEN NOT missing AND vlr_adicional_bandeira < 0 THEN 'surcharge_negative' END], lambda x: x IS NOT NULL) AS broken FROM f)
SELECT dat_competencia, dat_geracao_conjunto_dados, nom_bandeira_acionada, vlr_adicional_bandeira, len(broken) = 0 AS passed, broken FROM b
"""

RESERVOIR_INFLOW_BALANCE_SQL = """
WITH d AS (SELECT codigo_reservatorio AS c, data_medicao AS d, avg(vazao_afluente) AS i, avg(vazao_turbinada) + avg(vazao_vertida) AS o,
                  avg(energia_armazenada) AS e FROM (SELECT DISTINCT * FROM reservatorios) GROUP BY 1, 2),
n AS (SELECT a.c, a.d, a.i, a.o, a.i - a.o AS net, a.e - b.e AS change FROM d a LEFT JOIN d b ON b.c = a.c AND b.d = a.d - 1)
SELECT c AS codigo_reservatorio, d AS data_medicao, i AS inflow, o AS outflow, net AS net_inflow, change AS energy_change,
       CASE WHEN net IS NOT NULL AND change IS NOT NULL
            THEN (net >= 1e-6 AND change <= -1e-6) OR (net <= -1e-6 AND change >= 1e-6) END AS inconsistent
FROM n
"""


def prices(spark, base_dir):
    return read_table(spark, base_dir, "cmo_horario")


def tariffs(spark, base_dir):
    return M.standardise_tariff(read_table(spark, base_dir, "bandeiras"))


def generation(spark, base_dir):
    return M.standardise_generation(read_table(spark, base_dir, "geracao_usina"))


def standardise_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.standardise_price(prices(spark, base_dir))


def price_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.price_summary(prices(spark, base_dir))


def price_by_step(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.price_by_step(prices(spark, base_dir))


def price_history_30_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.price_history(prices(spark, base_dir), 30)


def quality_split_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict price validation; passing and rejected rows written to two tables."""
    checked = M.quality_split_prices(prices(spark, base_dir))
    return _write_split(spark, base_dir, "price_quality", checked)


def quality_split_tariffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every flag publication with its broken rules; passing and rejected rows written apart."""
    return _write_split(spark, base_dir, "tariff_quality", M.quality_split_tariffs(read_table(spark, base_dir, "bandeiras")))


def standardise_tariff(spark: SparkSession, base_dir: str) -> DataFrame:
    return tariffs(spark, base_dir)


def tariff_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.tariff_summary(tariffs(spark, base_dir))


def tariff_impact(spark: SparkSession, base_dir: str, first=None, last=None,
                  consumption_kwh: float = 100.0) -> DataFrame:
    return M.tariff_impact(tariffs(spark, base_dir), first, last, consumption_kwh)


def standardise_generation(spark: SparkSession, base_dir: str) -> DataFrame:
    return generation(spark, base_dir).select(*M.GENERATION_COLUMNS)


def generation_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.generation_mix(generation(spark, base_dir))


def capacity_factor_by_plant(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.capacity_factor(generation(spark, base_dir))


def generation_capacity_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily capacity factor per subsystem and energy source, to follow renewable output over time."""
    return M.daily_capacity_factor(generation(spark, base_dir))


def top_plants(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.top_plants(generation(spark, base_dir))


def import_first_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.first_numeric_melt(read_table(spark, base_dir, "reservatorios"))


def reservoir_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.reservoir_status(read_table(spark, base_dir, "reservatorios"))


def reservoir_inflow_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.reservoir_inflow_balance(read_table(spark, base_dir, "reservatorios"))


def exchange_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.exchange_balance(read_table(spark, base_dir, "intercambio"))


def exchange_utilisation(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.exchange_utilisation(read_table(spark, base_dir, "intercambio"))


def quality_exchange_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.exchange_rules(read_table(spark, base_dir, "intercambio"))


def quality_split_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed load row with its broken rules; passing and rejected rows written apart."""
    checked = Q.split_load(read_table(spark, base_dir, "carga_horaria"))
    return _write_split(spark, base_dir, "load_quality", checked)


def _write_split(spark, base_dir, job, checked):
    path = table_path(spark, job, base_dir, "checked")
    checked.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    stored.filter("passed").drop("broken").write.mode("overwrite").parquet(
        table_path(spark, job, base_dir, "passed"))
    stored.filter("NOT passed").write.mode("overwrite").parquet(
        table_path(spark, job, base_dir, "rejected"))
    return stored.select(*checked.columns)


def quality_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.union_all([Q.duplicate_keys(t, read_table(spark, base_dir, t), key)
                        for t, key in Q.DECLARED_KEYS.items()])


def quality_enum_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.union_all([Q.enum_violations(t, read_table(spark, base_dir, t), c, allowed)
                        for (t, c), allowed in Q.ALLOWED_VALUES.items()])


def profile_load_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.profile(read_table(spark, base_dir, "carga_horaria"), "din_instante")


def subsystem_radar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean load, price and storage per subsystem, min-max scaled 0..100 per indicator."""
    from pyspark.sql import Window

    from gridspark.plans.load import series
    load_mean = series(spark, base_dir).groupBy("subsystem").agg(F.avg("load").alias("value")) \
        .withColumn("indicator", F.lit("mean_load"))
    price_mean = (prices(spark, base_dir).groupBy(F.col("id_subsistema").alias("subsystem"))
                  .agg(F.avg("val_cmo").alias("value")).withColumn("indicator", F.lit("mean_price")))
    res = read_table(spark, base_dir, "reservatorios").filter(F.col("volume_util_pct").between(0, 100))
    storage = (res.groupBy(F.col("subsistema").alias("subsystem"))
               .agg(F.avg("volume_util_pct").alias("value")).withColumn("indicator", F.lit("mean_storage")))
    allv = load_mean.unionByName(price_mean).unionByName(storage).filter(F.col("value").isNotNull())
    per = Window.partitionBy("indicator")  # one row per subsystem and indicator
    lo, hi = F.min("value").over(per), F.max("value").over(per)
    scaled = F.when(hi == lo, F.lit(50.0)).otherwise(F.lit(100.0) * (F.col("value") - lo) / (hi - lo))
    return allv.select("subsystem", "indicator", "value", scaled.alias("scaled"))
