"""Forecasts of the next day, hour by hour."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Row

from gridspark.ml import ahead


def test_each_forecast_is_an_input_of_the_next():
    """Made-up loads; the estimate is the last load and one."""
    rows = [Row(h=3600 * k, load=float(k), temperature=float(k) if k != 150 else None, price=None) for k in range(168)]
    seen = []

    def estimate(inputs):
        seen.extend(inputs)
        return [row["lag_1"] + 1 for row in inputs]
    found = ahead.forecast_ahead({"S": rows}, estimate, hours=30, looks=1)
    assert [f[3] for f in found] == [168.0 + k for k in range(30)]
    assert [i["lag_24"] for i in seen] == [144.0 + k for k in range(30)] and [i["lag_168"] for i in seen] == [float(k) for k in range(30)]
    assert [i["temperature"] for i in seen[:8]] == [144.0, 145.0, 146.0, 147.0, 148.0, 149.0, 149.0, 151.0] and seen[24]["temperature"] == 144.0
    assert ahead.by_previous_day(seen[:1]) == [np.mean(range(144, 168))]
