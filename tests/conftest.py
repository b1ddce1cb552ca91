"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from gridspark.session import JOB_CONF

GRID_TABLES = ["carga_horaria", "geracao_usina", "reservatorios", "cmo_horario", "intercambio",
               "bandeiras", "catalogo", "registros_fonte", "metricas_sistema", "alertas",
               "logs_erro", "chat_mensagens"]


def data_dir(sf: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gridspark-test-")
    builder = (SparkSession.builder.master("local[*]").appName("gridspark-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false"))
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
    session.conf.set("gridspark.storage.dir", scratch)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in GRID_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if a == "nan" or b == "nan":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel=1e-6):
    """Compare two row lists as multisets, numbers within a relative tolerance."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=repr)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=repr)
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b)
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"{a} != {b}"


def compare_with_sql(df, sql: str, base_dir: str, rel: float = 1e-6):
    cols = df.columns
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    con = duck(base_dir)
    want = con.execute(sql).fetchall()
    assert_same_rows(got, want, rel)
