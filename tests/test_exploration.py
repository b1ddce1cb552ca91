"""Exploration jobs, filters and templates against SQL and hand-checked cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspark.operators import filters as flt
from gridspark.plans import load, templates
from tests.conftest import duck

SL = "WITH" + load.CLEAN_LOAD_CTE


def _sql(base, sql):
    return duck(base).execute(sql).fetchall()


def test_template_choice_and_unknown_intent():
    assert templates.choose("carga").name == "carga_energia"
    retired = [t._replace(active=t.name != "carga_energia") for t in templates.TEMPLATES]
    assert templates.choose("carga", retired).name == "carga_por_regiao"
    with pytest.raises(KeyError):
        templates.choose("unknown")


def test_filters(spark):
    utc = dt.timezone.utc
    rows = [(i, dt.datetime(2024, 1, 1, tzinfo=utc) + dt.timedelta(hours=6 * i), "geracao_solar" if i % 2 else "cmo")
            for i in range(20)]
    df = spark.createDataFrame(rows, "id int, t timestamp, name string")
    assert flt.time_range(df, "t", "2024-01-01 06:00:00", "2024-01-02 00:00:00").count() == 4
    assert flt.in_year(df, "t", 2024).first().id == 19
    as_of = F.lit("2024-01-05 18:00:00").cast("timestamp")
    assert flt.quick_period(df, "t", "24h", as_of).count() == 5
    assert [r.id for r in flt.last_hours(df, "t", 12, as_of).collect()] == [19, 18]
    assert flt.like_any(df, "name", ["%geracao%"]).count() == 10
    with pytest.raises(ValueError):
        flt.quick_period(df, "t", "2w", as_of)


def test_random_split_is_stable(spark):
    from gridspark.ml.features import random_split
    df = spark.range(10000).withColumnRenamed("id", "k")
    a = random_split(df, ["k"]).filter("split = 'train'").count()
    b = random_split(df.repartition(7), ["k"]).filter("split = 'train'").count()
    assert a == b and 7700 < a < 8300
