"""The shared records table and what is answered from it."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from gridspark.operators import catalog
from gridspark.operators.episodes import spells
from gridspark.operators.ranges import range_totals
from gridspark.plans import records


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_read_only_the_months_they_need(spark, sf001):
    first = records.latest_dataset_records(spark, sf001, dataset="carga_energia", hours_back=48)
    for df in (first, records.records_in_range(spark, sf001), records.latest_dataset_records(spark, sf001, dataset="cmo_pld", year=2024)):
        pruned = _plan(df).split("PartitionFilters: ")[1].split("PushedFilters: ")[0]
        assert "dataset_id" in pruned and "year" in pruned and "json_tuple" not in _plan(df)
    times = [r.period_start for r in first.collect()]
    assert times == sorted(times, reverse=True) and max(times) - min(times) < dt.timedelta(hours=48)


def test_latest_records_by_time_and_year(spark):
    """Made-up hourly records over a new year."""
    rows = spark.range(96).select(
        F.expr("timestamp'2023-12-30 00:00:00' + make_interval(0, 0, 0, 0, id)").alias("period_start"), F.lit("d").alias("dataset_id"),
        F.lit("S").alias("subsystem"), F.lit("m").alias("metric_name"), F.col("id").cast("double").alias("value"), F.lit("u").alias("unit"),
        F.col("id").alias("record_id")).withColumns({"year": F.year("period_start"), "month": F.month("period_start")})
    ids = lambda **options: [r.record_id for r in catalog.latest_records(rows, **options).collect()]
    assert ids() == list(range(95, 71, -1)) and ids(dataset="other") == []
    assert ids(dataset="d", hours_back=3, as_of="2024-01-01 01:00:00") == [49, 48, 47]
    assert ids(year=2023) == list(range(47, -1, -1)) and ids(year=2025) == []


def test_rerun_changes_nothing(spark, sf0001):
    spark.conf.set("gridspark.storage.dir", tempfile.mkdtemp(prefix="store-"))
    tables = lambda: [sorted(map(repr, t.collect())) for t in (
        records.ingest_source_records(spark, sf0001), records.ingest_batch_metrics(spark, sf0001), records.ingest_quarantine(spark, sf0001))]
    assert tables() == tables()


def test_totals_of_ranges_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    start = dt.datetime(2019, 12, 31, 20)
    facts = [(rng.choice("ab"), start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 1500)), rng.randint(0, 99) / 2) for _ in range(3000)]
    facts += [("a", start, 1.0)] * 3
    ranges = []
    for i in range(120):
        a = start + dt.timedelta(minutes=rng.randint(-5000, 60 * 24 * 1500))
        ranges.append((i, rng.choice("abc"), a, a + dt.timedelta(minutes=rng.choice([-5, 0, 90, 2000, 50_000, 60 * 24 * 1400]))))
    ranges += [(500, "a", start, start), (501, "a", start, start + dt.timedelta(days=3000)), (501, "b", start, start + dt.timedelta(days=1))]
    want = {}
    for i, series, a, b in ranges:
        want.setdefault(i, []).extend((v, at) for s, at, v in facts if s == series and a <= at <= b)
    found = range_totals(spark.createDataFrame(ranges, "id int, series string, start timestamp, end timestamp"),
                         spark.createDataFrame(facts, "series string, at timestamp, value double"))
    assert sorted(map(tuple, found.collect())) == sorted(
        (i, len(v), sum(x[0] for x in v), max(x[0] for x in v), max(x[1] for x in v)) for i, v in want.items() if v)


def test_spells_reach_over_buckets(spark):
    """Made-up hourly readings of two series with gaps, in buckets of a day."""
    rng = random.Random(2)
    start = dt.datetime(2024, 2, 27)
    hours = {name: sorted(rng.sample(range(400), n)) + list(range(500, 600)) for name, n in (("a", 330), ("b", 40))}
    want = []
    for name, own in hours.items():
        runs = []
        for h in own:
            if runs and runs[-1][-1] == h - 1:
                runs[-1].append(h)
            else:
                runs.append([h])
        want += [(name, start + dt.timedelta(hours=r[0]), start + dt.timedelta(hours=r[-1]), len(r), float(max(h % 7 for h in r)),
                  float(min(h % 7 for h in r))) for r in runs]
    rows = [(name, start + dt.timedelta(hours=h), float(h % 7)) for name, own in hours.items() for h in own]
    found = spells(spark.createDataFrame(rows, "series string, at timestamp, value double"), ["series"], 3600, F.to_date("at"))
    assert sorted(map(tuple, found.collect())) == sorted(want)
