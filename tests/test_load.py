"""Load cleaning and the subsystem series: SQL cross-checks and small hand-built cases."""

from __future__ import annotations

import datetime as dt


from gridspark.operators import load as L
from gridspark.plans import load as P
from tests.conftest import compare_with_sql

UTC = dt.timezone.utc


def ts(day, hour):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def carga_rows(spark, rows):
    schema = ("cod_areacarga string, id_subsistema string, nom_subsistema string, "
              "din_instante timestamp, val_cargaenergiamwmed double, val_temperatura double, "
              "dat_ingestao timestamp")
    return spark.createDataFrame(rows, schema)


def test_daily_load_matches_sql(spark, sf001):
    compare_with_sql(P.daily_load_by_subsystem(spark, sf001), P.DAILY_LOAD_BY_SUBSYSTEM_SQL, sf001)


def test_latest_landing_wins_and_nonpositive_dropped(spark):
    rows = [
        ("A1", "se ", "SUDESTE", ts(1, 0), 10.0, 20.0, ts(1, 1)),
        ("A1", "SE", "SUDESTE", ts(1, 0), 12.0, 21.0, ts(1, 3)),   # later landing wins
        ("A1", "SE", "SUDESTE", ts(1, 0), 12.0, 21.0, ts(1, 3)),   # exact repeat
        ("A2", " SE", "SUDESTE", ts(1, 0), None, 19.0, ts(1, 2)),
        ("A2", "SE", "SUDESTE", ts(1, 0), 5.0, 19.0, ts(1, 2)),    # tie: value beats null
        ("A3", "S", "SUL", ts(1, 0), -3.0, 15.0, ts(1, 2)),       # dropped: not positive
        ("A3", "S", "SUL", ts(1, 1), 0.0, 15.0, ts(1, 2)),        # dropped: zero
    ]
    clean = L.standardise_load(carga_rows(spark, rows))
    got = {(r.cod_areacarga, r.subsystem, r.load_mw) for r in clean.collect()}
    assert got == {("A1", "SE", 12.0), ("A2", "SE", 5.0)}
    sl = L.subsystem_load(clean).collect()
    assert [(r.subsystem, r.load) for r in sl] == [("SE", 17.0)]


def test_load_level_and_weekday(spark):
    rows = [("A", "N", "NORTE", dt.datetime(2024, 1, 6, h, tzinfo=UTC), 1.0, None,
             dt.datetime(2024, 1, 7, tzinfo=UTC)) for h in (0, 7, 8, 18, 19, 21, 22, 23)]
    clean = L.standardise_load(carga_rows(spark, rows)).orderBy("hour").collect()
    assert [r.load_level for r in clean] == ["madrugada", "madrugada", "dia", "dia", "ponta",
                                             "ponta", "noite", "noite"]
    assert {r.weekday for r in clean} == {5} and all(r.is_weekend for r in clean)


def test_hour_profile_ties_take_smaller_hour(spark):
    sl = spark.createDataFrame(
        [("X", ts(d, h), 10.0 if h in (3, 5) else 1.0) for d in (1, 2) for h in range(24)],
        "subsystem string, h timestamp, load double")
    r = L.hour_profile(sl).collect()[0]
    assert (r.peak_hour, r.valley_hour, r.ratio) == (3, 0, 10.0)
