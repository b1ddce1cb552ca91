"""Series jobs against straightforward NumPy/pandas versions of their definitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from gridspark.plans import load
from tests.conftest import duck


@pytest.fixture(scope="module")
def sl_frame(sf001):
    con = duck(sf001)
    return con.execute("WITH" + load.CLEAN_LOAD_CTE + " SELECT subsystem, h, load FROM sl ORDER BY 1, 2").df()


def _by_subsystem(df):
    return {s: g["load"].to_numpy() for s, g in df.groupby("subsystem")}


def test_linear_forecast(spark, sf001, sl_frame):
    got = load.forecast_linear(spark, sf001).toPandas()
    for s, x in _by_subsystem(sl_frame).items():
        i = np.arange(len(x))
        slope, intercept = np.polyfit(i, x, 1)
        sd = np.std(x - (intercept + slope * i))
        g = got[got.subsystem == s].sort_values("k")
        want = intercept + slope * (len(x) - 1 + np.arange(1, 25))
        assert np.allclose(g.forecast, want, rtol=1e-7)
        assert np.allclose(g.upper - g.forecast, 1.96 * sd, rtol=1e-6)


def test_moving_average_forecast(spark, sf001, sl_frame):
    got = load.forecast_moving_average(spark, sf001).toPandas()
    for s, x in _by_subsystem(sl_frame).items():
        w = min(7, len(x) // 3)
        last = x[-w:]
        g = got[got.subsystem == s]
        assert np.allclose(g.forecast, last.mean())
        assert np.allclose(g.upper - g.forecast, 1.96 * last.std(ddof=1))


def test_exponential_forecast_matches_recursion(spark, sf001, sl_frame):
    got = load.forecast_exponential(spark, sf001).toPandas()
    for s, x in _by_subsystem(sl_frame).items():
        sm = np.empty(len(x))
        sm[0] = x[0]
        for i in range(1, len(x)):
            sm[i] = 0.3 * x[i] + 0.7 * sm[i - 1]
        sd = np.std(x[1:] - sm[:-1])
        g = got[got.subsystem == s]
        assert np.allclose(g.forecast, sm[-1], rtol=1e-9)
        assert np.allclose(g.upper - g.forecast, 1.96 * sd, rtol=1e-6)


def test_seasonal_decomposition(spark, sf001, sl_frame):
    got = load.seasonal_decomposition(spark, sf001).toPandas().set_index(["subsystem", "h"]).sort_index()
    for s, g in sl_frame.groupby("subsystem"):
        ser = g.set_index("h")["load"]
        ser.index = pd.to_datetime(ser.index, utc=True)
        grid = ser.reindex(pd.date_range(ser.index.min(), ser.index.max(), freq="h"))
        w = np.r_[0.5, np.ones(23), 0.5] / 24
        vals = grid.to_numpy()
        trend = np.full(len(vals), np.nan)
        for i in range(12, len(vals) - 12):
            win = vals[i - 12:i + 13]
            if not np.isnan(win).any():
                trend[i] = (win * w).sum()
        det = pd.Series(vals - trend, index=grid.index)
        phase = det.groupby(det.index.hour).mean()
        seasonal = phase - phase.mean()
        present = ~np.isnan(vals)
        mine = got.loc[s]
        mine.index = pd.to_datetime(mine.index, utc=True)
        want_trend = pd.Series(trend, index=grid.index)[present]
        assert np.allclose(mine["trend"].to_numpy(dtype=float), want_trend.to_numpy(), equal_nan=True, rtol=1e-9)
        want_seasonal = seasonal.reindex(grid.index.hour).to_numpy()[present]
        assert np.allclose(mine["seasonal"].to_numpy(dtype=float), want_seasonal, rtol=1e-7, atol=1e-6)


def test_period_over_period(spark, sf001, sl_frame):
    got = load.period_over_period(spark, sf001).toPandas().set_index(["subsystem", "measure"])
    as_of = sl_frame["h"].max()
    cur = sl_frame[(sl_frame.h > as_of - pd.Timedelta(days=7)) & (sl_frame.h <= as_of)]
    prev = sl_frame[(sl_frame.h > as_of - pd.Timedelta(days=14)) & (sl_frame.h <= as_of - pd.Timedelta(days=7))]
    for s in sl_frame.subsystem.unique():
        c = cur[cur.subsystem == s].load.mean()
        p = prev[prev.subsystem == s].load.mean()
        row = got.loc[(s, "load")]
        assert np.isclose(row.current, c) and np.isclose(row.previous, p)
        assert row.direction == ("up" if c > p else "down" if c < p else "flat")
        assert row.good == (c > p)


def test_trend_findings_follow_statistics(spark, sf001):
    stats = load.trend_and_stats(spark, sf001).toPandas().set_index("subsystem")
    findings = load.analysis_findings(spark, sf001).toPandas()
    for s, f in findings.groupby("subsystem"):
        names = set(f.finding)
        st = stats.loc[s]
        assert ("trend_up" in names) == (st.slope > 0)
        assert ("high_variability" in names) == (st.cv_pct > 20)
        assert ("high_peaks" in names) == (st["max"] > 1.3 * st["avg"])
        assert np.allclose(f.confidence, min(st.n / 100, 1))


def test_analyse_dataset_rejects_other_datasets(spark, sf001):
    with pytest.raises(ValueError):
        load.analyse_dataset(spark, sf001, dataset="cmo_pld")


def test_analyse_dataset_single_region_has_no_regional_findings(spark, sf001):
    rows = load.analyse_dataset(spark, sf001, regions=["SE"]).collect()
    assert rows and all(r.subsystem == "SE" for r in rows)


def test_forecast_method_comparison_linear(spark, sf001, sl_frame):
    got = load.forecast_method_comparison(spark, sf001).toPandas().set_index(["subsystem", "method"])
    for s, x in _by_subsystem(sl_frame).items():
        hist, held = x[:-24], x[-24:]
        i = np.arange(len(hist))
        slope, intercept = np.polyfit(i, hist, 1)
        pred = intercept + slope * (len(hist) - 1 + np.arange(1, 25))
        row = got.loc[(s, "linear")]
        assert row.n == 24 and np.isclose(row.mae, np.abs(held - pred).mean(), rtol=1e-7)
        ma = hist[-min(7, len(hist) // 3):].mean()
        assert np.isclose(got.loc[(s, "moving_average")].mae, np.abs(held - ma).mean(), rtol=1e-9)
