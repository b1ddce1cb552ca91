"""Price, tariff, generation, reservoir and exchange jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.codes import (ACCENTED, PLAIN, RENEWABLE_SOURCES, TARIFF_FLAGS, canonical_source, rule_list,
                                       tariff_level)

PRICE_COLUMNS = {
    "price_light": "val_cmoleve",
    "price_medium": "val_cmomedia",
    "price_heavy": "val_cmopesada",
    "price_weekly": "val_cmomediasemanal",
    "price_hourly": "val_cmo",
}
PRICE_ANOMALY_RANGE = (0.0, 1000.0)
PRICE_SOURCE_COLUMNS = ["val_cmoleve", "val_cmomedia", "val_cmopesada", "val_cmomediasemanal", "val_cmo"]
GENERATION_COLUMNS = ["codigo_usina", "cod_unidade", "tipo_usina", "source", "subsistema", "data_hora",
                      "geracao_mw", "capacidade_instalada", "disponibilidade", "dat_ingestao"]
RESERVOIR_MEASURES = ["nivel_m", "volume_util_pct", "vazao_afluente", "vazao_defluente",
                      "vazao_turbinada", "vazao_vertida", "energia_armazenada",
                      "energia_armazenada_percentual"]


# --- prices -----------------------------------------------------------------

def standardise_price(cmo: DataFrame) -> DataFrame:
    lo, hi = PRICE_ANOMALY_RANGE
    cols = [F.col("id_subsistema").alias("subsystem"), "din_instante"]
    cols += [F.col(src).alias(name) for name, src in PRICE_COLUMNS.items()]
    flags = [F.coalesce((F.col(src) < lo) | (F.col(src) > hi), F.lit(False)).alias(f"{name}_anomaly")
             for name, src in PRICE_COLUMNS.items()]
    return cmo.select(*cols, *flags, "patamar")


def price_summary(cmo: DataFrame) -> DataFrame:
    """n, avg, max, min of each price column with any value; subsystems of the table."""
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("price_column"), F.col(c).alias("v"))
                                for c in PRICE_SOURCE_COLUMNS]))
    long = cmo.select("id_subsistema", stack.alias("p")).select("id_subsistema", "p.price_column", "p.v")
    subs = cmo.agg(F.countDistinct("id_subsistema")).scalar()
    out = long.groupBy("price_column").agg(
        F.count("v").alias("n"), F.avg("v").alias("avg"), F.max("v").alias("max"),
        F.min("v").alias("min"))
    return out.filter(F.col("n") > 0).withColumn("subsystems", subs)


def price_by_step(cmo: DataFrame) -> DataFrame:
    rows = cmo.filter(F.col("patamar").isNotNull() & F.col("val_cmo").isNotNull())
    avg = rows.groupBy(F.col("id_subsistema").alias("subsystem"), "patamar").agg(
        F.avg("val_cmo").alias("avg_price"))
    step = Window.partitionBy("patamar")  # a handful of subsystem rows per step
    return avg.withColumn("spread", F.max("avg_price").over(step) - F.min("avg_price").over(step))


def price_history(cmo: DataFrame, days: int = 30) -> DataFrame:
    daily = (cmo.groupBy(F.to_date("din_instante").alias("day"))
             .agg(F.avg("val_cmo").alias("avg_price")).filter(F.col("avg_price").isNotNull()))
    return daily.orderBy(F.desc("day")).limit(int(days))


def quality_split_prices(cmo: DataFrame) -> DataFrame:
    any_out = None
    for c in PRICE_SOURCE_COLUMNS:
        cond = (F.col(c) < 0) | (F.col(c) > 10000)
        any_out = cond if any_out is None else (any_out | cond)
    broken = rule_list(
        ("price_null", F.col("val_cmo").isNull()),
        ("price_range", any_out),
        ("patamar_enum", F.col("patamar").isNull() | ~F.col("patamar").isin("leve", "media", "pesada")))
    return cmo.select("id_subsistema", "din_instante", "val_cmo", "patamar",
                      (F.size(broken) == 0).alias("passed"), broken.alias("broken"))


# --- tariff flags -------------------------------------------------------------

def quality_split_tariffs(flags: DataFrame) -> DataFrame:
    """Every publication of a flag with the rules it breaks: unknown flag, surcharge missing or negative."""
    key = F.regexp_replace(F.translate(F.lower("nom_bandeira_acionada"), ACCENTED, PLAIN), r"(?U)[\s-]", "")
    value = F.col("vlr_adicional_bandeira")
    missing = value.isNull() | F.isnan(value)
    broken = rule_list(("flag_unknown", ~key.isin(*TARIFF_FLAGS)), ("surcharge_null", missing), ("surcharge_negative", ~missing & (value < 0)))
    return flags.select("dat_competencia", "dat_geracao_conjunto_dados", "nom_bandeira_acionada", "vlr_adicional_bandeira",
                        (F.size(broken) == 0).alias("passed"), broken.alias("broken"))


def standardise_tariff(flags: DataFrame) -> DataFrame:
    """Latest publication per month with its level and surcharge."""
    latest = flags.groupBy("dat_competencia").agg(F.max_by(
        F.struct("nom_bandeira_acionada", "vlr_adicional_bandeira", "dat_geracao_conjunto_dados"),
        "dat_geracao_conjunto_dados").alias("r"))
    return latest.select(
        F.col("dat_competencia").alias("month"), F.col("r.nom_bandeira_acionada").alias("flag"),
        tariff_level("r.nom_bandeira_acionada").alias("level"),
        F.col("r.vlr_adicional_bandeira").alias("surcharge"),
        F.col("r.dat_geracao_conjunto_dados").alias("published"))


def tariff_summary(tariff: DataFrame) -> DataFrame:
    per = tariff.groupBy("level").agg(
        F.count("*").alias("months"), F.avg("surcharge").alias("mean_surcharge"),
        F.sum("surcharge").alias("total_surcharge"), F.min("month").alias("first_month"),
        F.max("month").alias("last_month"))
    all_months = Window.partitionBy()  # one row per level: five rows at most
    return per.select("level", "months",
                      F.try_divide(F.lit(100.0) * F.col("months"), F.sum("months").over(all_months)).alias("share_pct"),
                      "mean_surcharge", "total_surcharge", "first_month", "last_month")


def tariff_impact(tariff: DataFrame, first=None, last=None, consumption_kwh: float = 100.0) -> DataFrame:
    t = tariff
    if first is not None:
        t = t.filter(F.col("month") >= F.lit(first).cast("date"))
    if last is not None:
        t = t.filter(F.col("month") <= F.lit(last).cast("date"))
    cost = F.lit(float(consumption_kwh)) / 100.0 * F.coalesce(F.col("surcharge"), F.lit(0.0))
    t = t.select("month", "level", "surcharge", cost.alias("cost"))
    # Monthly rows: 12 per year, so an ordered running sum over them is small.
    run = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return t.withColumn("cumulative_cost", F.sum("cost").over(run))


# --- generation ---------------------------------------------------------------

def standardise_generation(gen: DataFrame) -> DataFrame:
    """Distinct input rows with the canonical energy source."""
    return gen.distinct().select(
        "codigo_usina", "cod_unidade", "tipo_usina", canonical_source("fonte_geracao").alias("source"),
        "subsistema", "data_hora", "geracao_mw", "capacidade_instalada", "disponibilidade",
        "dat_ingestao", "nom_usina")


def generation_mix(std: DataFrame) -> DataFrame:
    per = std.groupBy("source").agg(F.sum(F.coalesce("geracao_mw", F.lit(0.0))).alias("total_mwh"))
    total = Window.partitionBy()  # one row per source: a handful
    return per.select("source", "total_mwh",
                      F.try_divide(F.lit(100.0) * F.col("total_mwh"), F.sum("total_mwh").over(total)).alias("share_pct"),
                      F.col("source").isin(*RENEWABLE_SOURCES).alias("renewable"))


def capacity_factor(std: DataFrame) -> DataFrame:
    rows = std.filter(F.col("geracao_mw").isNotNull())
    out = rows.groupBy("codigo_usina").agg(
        F.sum("geracao_mw").alias("energy"), F.sum("capacidade_instalada").alias("capacity_hours"),
        F.countDistinct("cod_unidade").alias("units"), F.count("*").alias("hours"))
    return out.select("codigo_usina", "energy", "capacity_hours",
                      F.try_divide(F.lit(100.0) * F.col("energy"), F.col("capacity_hours")).alias("capacity_factor_pct"),
                      "units", "hours")


def top_plants(std: DataFrame, n: int = 5) -> DataFrame:
    per = std.groupBy("codigo_usina").agg(F.sum("geracao_mw").alias("total_mwh"),
                                          F.first("nom_usina", ignorenulls=True).alias("nom_usina"))
    order = [F.desc("total_mwh"), F.asc("codigo_usina")]
    top = per.orderBy(*order).limit(int(n))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "codigo_usina", "nom_usina", "total_mwh")


def daily_capacity_factor(std: DataFrame) -> DataFrame:
    """Capacity factor per (UTC day, subsystem, source) over unit hours with a reading."""
    rows = std.filter(F.col("geracao_mw").isNotNull())
    out = rows.groupBy(F.to_date("data_hora").alias("day"), "subsistema", "source").agg(
        F.sum("geracao_mw").alias("energy"), F.sum("capacidade_instalada").alias("capacity_hours"),
        F.countDistinct("cod_unidade").alias("units"))
    return out.withColumn("capacity_factor_pct", F.try_divide(F.lit(100.0) * F.col("energy"), F.col("capacity_hours")))


def hourly_generation(std: DataFrame) -> DataFrame:
    return std.groupBy("subsistema", "source", "data_hora").agg(
        F.countDistinct("cod_unidade").alias("units"), F.sum("geracao_mw").alias("generation"))


# --- reservoirs ---------------------------------------------------------------

def first_numeric_melt(res: DataFrame, measures=RESERVOIR_MEASURES) -> DataFrame:
    """Each row's first non-null measure as (metric_name, value); rows with none dropped."""
    name = F.coalesce(*[F.when(F.col(m).isNotNull(), F.lit(m)) for m in measures])
    value = F.coalesce(*[F.col(m) for m in measures])
    return (res.select("codigo_reservatorio", "data_medicao",
                       F.coalesce("subsistema", F.lit("BR")).alias("region"),
                       name.alias("metric_name"), value.alias("value"))
            .filter(F.col("metric_name").isNotNull()))


def reservoir_levels(res: DataFrame) -> DataFrame:
    """Mean valid (0..100) stored volume per reservoir and date."""
    valid = res.filter(F.col("volume_util_pct").between(0, 100))
    return valid.groupBy("codigo_reservatorio", "data_medicao").agg(
        F.avg("volume_util_pct").alias("level"), F.first("subsistema").alias("subsistema"))


def reservoir_status(res: DataFrame) -> DataFrame:
    lv = reservoir_levels(res)
    latest = lv.groupBy("codigo_reservatorio").agg(
        F.max_by(F.struct("data_medicao", "level", "subsistema"), "data_medicao").alias("r"))
    latest = latest.select("codigo_reservatorio", F.col("r.data_medicao").alias("latest_date"),
                           F.col("r.level").alias("level"), F.col("r.subsistema").alias("subsistema"))
    out = latest
    for d in (7, 30, 365):
        back = lv.select("codigo_reservatorio",
                         F.date_add("data_medicao", d).alias("latest_date"),
                         F.col("level").alias(f"l{d}"))
        out = out.join(back, ["codigo_reservatorio", "latest_date"], "left")
    sub = (F.first("subsistema"))
    status = F.when(F.col("level") > 50, "normal").when(F.col("level") >= 20, "low").otherwise("critical")
    names = res.groupBy("codigo_reservatorio").agg(sub.alias("sub_any"))
    out = out.join(names, "codigo_reservatorio", "left")
    return out.select("codigo_reservatorio", F.coalesce("subsistema", "sub_any").alias("subsistema"),
                      "latest_date", "level",
                      (F.col("level") - F.col("l7")).alias("change_7d"),
                      (F.col("level") - F.col("l30")).alias("change_30d"),
                      (F.col("level") - F.col("l365")).alias("change_365d"),
                      status.alias("status"))


def reservoir_inflow_balance(res: DataFrame) -> DataFrame:
    """Net inflow of each reservoir and day against the change of its stored energy since the day before.

    Revised readings of a day are averaged.  ``inconsistent`` when one rises while the other falls.
    """
    key = ["codigo_reservatorio", "data_medicao"]
    measures = ["vazao_afluente", "vazao_turbinada", "vazao_vertida", "energia_armazenada"]
    daily = res.distinct().groupBy(*key).agg(*[F.avg(m).alias(m) for m in measures])
    before = daily.select("codigo_reservatorio", F.date_add("data_medicao", 1).alias("data_medicao"), F.col("energia_armazenada").alias("energy_before"))
    outflow = F.col("vazao_turbinada") + F.col("vazao_vertida")
    out = daily.join(before, key, "left").select(
        *key, F.col("vazao_afluente").alias("inflow"), outflow.alias("outflow"), (F.col("vazao_afluente") - outflow).alias("net_inflow"),
        (F.col("energia_armazenada") - F.col("energy_before")).alias("energy_change"))
    direction = lambda c: F.when(F.abs(c) < 1e-6, 0.0).otherwise(F.signum(c))
    return out.withColumn("inconsistent", direction("net_inflow") * direction("energy_change") < 0)


# --- exchange -----------------------------------------------------------------

def exchange_balance(ex: DataFrame) -> DataFrame:
    flows = ex.filter((F.col("subsistema_origem") != F.col("subsistema_destino"))
                      & F.col("valor_mw").isNotNull())
    signed = flows.select(F.explode(F.array(
        F.struct(F.col("subsistema_origem").alias("subsystem"), F.col("valor_mw").alias("out_mw"),
                 F.lit(0.0).alias("in_mw")),
        F.struct(F.col("subsistema_destino").alias("subsystem"), F.lit(0.0).alias("out_mw"),
                 F.col("valor_mw").alias("in_mw")))).alias("f")).select("f.*")
    out = signed.groupBy("subsystem").agg(F.sum("out_mw").alias("exported"),
                                          F.sum("in_mw").alias("imported"))
    net = F.col("exported") - F.col("imported")
    role = F.when(net > 0, "exporter").when(net < 0, "importer").otherwise("balanced")
    return out.select("subsystem", "exported", "imported", net.alias("net"), role.alias("role"))


def exchange_utilisation(ex: DataFrame) -> DataFrame:
    e = ex.filter(F.col("subsistema_origem") != F.col("subsistema_destino"))
    use = F.when(F.col("valor_mw").isNotNull() & (F.col("capacidade_maxima") > 0),
                 F.lit(100.0) * F.col("valor_mw") / F.col("capacidade_maxima"))
    return e.groupBy(F.col("subsistema_origem").alias("origin"),
                     F.col("subsistema_destino").alias("destination")).agg(
        F.count("valor_mw").alias("hours"), F.sum("valor_mw").alias("total_mw"),
        F.avg("valor_mw").alias("mean_mw"), F.avg(use).alias("utilisation_pct"),
        F.max(use).alias("max_utilisation_pct"))
