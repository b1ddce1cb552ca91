"""Data-quality rules: row splits with broken-rule lists, duplicate keys, enums, profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from gridspark.functions.codes import rule_list

LOAD_RANGE = (0.0, 100000.0)
SUBSYSTEM_CODES = ["SE", "S", "NE", "N"]

# Declared unique keys of the stored tables.
DECLARED_KEYS = {
    "carga_horaria": ["cod_areacarga", "din_instante"],
    "reservatorios": ["codigo_reservatorio", "data_medicao"],
    "cmo_horario": ["id_subsistema", "din_instante"],
    "bandeiras": ["dat_competencia"],
}

# Allowed values of coded columns, compared exactly.
ALLOWED_VALUES = {
    ("carga_horaria", "id_subsistema"): ["SE", "S", "NE", "N"],
    ("chat_mensagens", "role"): ["user", "assistant", "system"],
    ("alertas", "status"): ["active", "acknowledged", "resolved"],
    ("alertas", "severity"): ["critical", "high", "medium", "low"],
    ("logs_erro", "severity"): ["critical", "error", "warning", "info"],
    ("catalogo", "status"): ["active", "inactive", "maintenance", "error"],
    ("catalogo", "source_type"): ["ons", "aneel", "api", "manual"],
    ("bandeiras", "nom_bandeira_acionada"): ["Verde", "Amarela", "Vermelha Patamar 1",
                                             "Vermelha Patamar 2"],
}


def split_load(carga: DataFrame) -> DataFrame:
    v = F.col("val_cargaenergiamwmed")
    lo, hi = LOAD_RANGE
    broken = rule_list(
        ("value_null", v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))),
        ("load_range", (v < lo) | (v > hi)),
        ("subsystem_enum", F.col("id_subsistema").isNull() | ~F.col("id_subsistema").isin(*SUBSYSTEM_CODES)),
        ("time_null", F.col("din_instante").isNull()))
    return carga.select("cod_areacarga", "id_subsistema", "din_instante", "val_cargaenergiamwmed",
                        "dat_ingestao", (F.size(broken) == 0).alias("passed"), broken.alias("broken"))


def exchange_rules(ex: DataFrame) -> DataFrame:
    broken = rule_list(
        ("same_endpoints", F.col("subsistema_origem") == F.col("subsistema_destino")),
        ("flow_null", F.col("valor_mw").isNull()),
        ("flow_negative", F.col("valor_mw") < 0),
        ("capacity_null", F.col("capacidade_maxima").isNull()))
    return ex.select("subsistema_origem", "subsistema_destino", "data_hora", "valor_mw",
                     (F.size(broken) == 0).alias("passed"), broken.alias("broken"))


def key_text(df: DataFrame, cols: list[str]):
    """Key columns as text joined by '|' (dates yyyy-MM-dd, timestamps yyyy-MM-dd HH:mm:ss UTC)."""
    parts = []
    for c in cols:
        t = df.schema[c].dataType.simpleString()
        if t == "timestamp":
            parts.append(F.date_format(c, "yyyy-MM-dd HH:mm:ss"))
        elif t == "date":
            parts.append(F.date_format(c, "yyyy-MM-dd"))
        else:
            parts.append(F.col(c).cast("string"))
    return F.concat_ws("|", *parts)


def duplicate_keys(table_name: str, df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by two or more rows, with the number of distinct whole rows among them."""
    per = df.groupBy(*key).agg(F.count("*").alias("rows"),
                               F.countDistinct(F.struct(*df.columns)).alias("distinct_rows"))
    dup = per.filter(F.col("rows") > 1)
    return dup.select(F.lit(table_name).alias("table_name"), key_text(dup, key).alias("key_value"),
                      "rows", "distinct_rows")


def enum_violations(table_name: str, df: DataFrame, column: str, allowed: list[str]) -> DataFrame:
    c = F.col(column)
    bad = df.filter(c.isNull() | ~c.isin(*allowed))
    return (bad.groupBy(F.coalesce(c, F.lit("null")).alias("bad_value")).agg(F.count("*").alias("rows"))
            .select(F.lit(f"{table_name}.{column}").alias("column_name"), "bad_value", "rows"))


def profile(df: DataFrame, time_column: str) -> DataFrame:
    """Exact profile: one narrow aggregate for nulls, one distinct count per column (stacked)."""
    fields = df.schema.fields
    nulls = []
    for f in fields:
        c = F.col(f.name)
        missing = c.isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(c)
        nulls.append(F.count_if(missing).alias(f.name))
    base = df.agg(F.count("*").alias("rows"), F.min(time_column).alias("min_time"),
                  F.max(time_column).alias("max_time"), F.struct(*nulls).alias("nulls"))
    # Distinct values: every (column, value) pair once, then counted per column.
    pairs = []
    for f in fields:
        c = F.col(f.name)
        v = c
        if isinstance(f.dataType, (DoubleType, FloatType)):
            v = F.when(~F.isnan(c), c)
        pairs.append(F.struct(F.lit(f.name).alias("column_name"), v.cast("string").alias("v")))
    distinct = (df.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
                .filter(F.col("v").isNotNull()).distinct()
                .groupBy("column_name").agg(F.count("*").alias("distinct_values")))
    names = F.array(*[F.lit(f.name) for f in fields])
    nulls_of = F.array(*[F.col(f"nulls.{f.name}") for f in fields])
    long = base.select("rows", "min_time", "max_time",
                       F.explode(F.arrays_zip(names.alias("column_name"), nulls_of.alias("nulls"))).alias("z"))
    long = long.select(F.col("z.column_name").alias("column_name"), "rows",
                       F.col("z.nulls").cast("long").alias("nulls"), "min_time", "max_time")
    out = long.join(distinct, "column_name", "left")
    return out.select("column_name", "rows", "nulls",
                      F.try_divide(F.lit(100.0) * F.col("nulls"), F.col("rows")).alias("missing_pct"),
                      F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
                      "min_time", "max_time")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
