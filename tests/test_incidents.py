"""Incidents, event counts and repaired series against plain Python, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from gridspark.operators.incidents import counts_before, incidents
from gridspark.operators.timeseries import repaired

START = dt.datetime(2024, 1, 1)
RANKS = {"critical": 3, "high": 2, "medium": 1, "low": 0}


def brute_incidents(readings, alerts, errors):
    found = []
    for check in sorted({r[1:3] for r in readings}):
        run = []
        for r in sorted((r for r in readings if r[1:3] == check), key=lambda r: (r[3], r[0])) + [None]:
            if r is not None and r[4] != "ok":
                run.append(r)
            elif run:
                start, end = run[0][3], r and r[3]
                raised = [at for metric, at in alerts if metric in {x[0] for x in run}]
                found.append((run[0][0], *check, start, end, len(run), max((x[5] for x in run), key=RANKS.get), len(raised),
                              min(raised, default=None), sum(start <= e and (end is None or e < end) for e in errors)))
                run = []
    return sorted(found)


def test_incidents_equal_brute_force(spark):
    """Long spells over several days, days without readings, equal times and checks that never recover."""
    rng = random.Random(5)
    readings, states = [], {}
    for metric in range(600):
        check = rng.choice(["cpu", "disk", "rare"][: 2 + (metric % 40 == 0)])
        if rng.random() < 0.15:
            states[check] = not states.get(check, True)
        severity = rng.choice(["critical", "high", "medium"]) if states.get(check, True) else "low"
        status = {"low": "ok", "medium": "warning"}.get(severity, "error")
        at = START + dt.timedelta(hours=4 * (metric // 2) + (60 if metric > 300 else 0))
        readings.append((metric, check, "a", at, status, severity))
    alerts = [(rng.randrange(650), START + dt.timedelta(hours=rng.randrange(1300))) for _ in range(300)]
    errors = [rng.choice(readings)[3] + dt.timedelta(seconds=rng.choice([-1, 0, 1])) for _ in range(300)]
    rng.shuffle(readings)
    got = incidents(spark.createDataFrame(readings, "metric_id long, metric_name string, source string, recorded_at timestamp, status string, severity string"),
                    spark.createDataFrame(alerts, "metric_id long, triggered_at timestamp"), spark.createDataFrame([(e,) for e in errors], "at timestamp"))
    want = brute_incidents(readings, alerts, errors)
    assert len(want) > 40 and any(r[5] > 12 for r in want)
    assert sorted(tuple(r) for r in got.collect()) == want


def test_counts_before_without_events(spark):
    times = spark.createDataFrame([(START,), (START,)], "at timestamp")
    assert [tuple(r) for r in counts_before(times, times.limit(0)).collect()] == [(START, 0)]


def test_gaps_and_outliers_take_the_median(spark):
    values = {k: 10.0 + k % 5 for k in range(60) if k not in (7, 8, 30)} | {20: 900.0}
    rows = [("A", START + dt.timedelta(hours=k), v) for k, v in values.items()] + [("B", START, 5.0), ("B", START + dt.timedelta(hours=2), 5.0)]
    got = repaired(spark.createDataFrame(rows, "area string, h timestamp, observed double"), "area")
    usual = statistics.median(v for k, v in values.items() if k != 20)
    a = {(r.h - START).total_seconds() / 3600: r for r in got.filter(F.col("area") == "A").collect()}
    assert len(a) == 60 and {k for k, r in a.items() if r.status == "missing"} == {7, 8, 30} and a[20].status == "outlier"
    assert all(r.load == (values[k] if r.status == "observed" else usual) and r.observed == values.get(k) for k, r in a.items())
    assert [(r.load, r.status) for r in got.filter("area = 'B'").orderBy("h").collect()] == [(5.0, "observed"), (5.0, "missing"), (5.0, "observed")]
