"""Forecasts hour by hour with a model that needs the latest loads: each forecast is an input of the next."""

from __future__ import annotations

import datetime as dt
import statistics
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.ml.features import LAG_ROLLING, calendar_columns
from gridspark.ml.models import predict

#: Hours of load that the longest lag and rolling window reach back.
HISTORY = 168
INPUT_SCHEMA = "subsystem string, h timestamp, load double, temperature double, price double, " + ", ".join(f"{c} double" for c in LAG_ROLLING)
#: Gives the expected load for each row of model inputs.
Estimate = Callable[[list[dict]], list[float]]


def latest_hours(rows: DataFrame, hours: int = HISTORY) -> dict[str, list]:
    """The last ``hours`` rows (h, load, temperature, price) of each subsystem, in order of time: a few hundred in all."""
    back = Window.partitionBy("subsystem").orderBy(F.desc("h"))
    last = rows.withColumn("back", F.row_number().over(back)).filter(F.col("back") <= hours)
    values = F.sort_array(F.collect_list(F.struct(F.unix_timestamp("h").alias("h"), "load", "temperature", "price")))
    return {r.subsystem: r["values"] for r in last.groupBy("subsystem").agg(values.alias("values")).collect()}


def _latest(rows: list, name: str):
    return next((r[name] for r in reversed(rows) if r[name] is not None), None)


def _inputs(subsystem: str, at: dt.datetime, loads: list[float], day_before: list, guess: float) -> dict:
    """Model inputs of the hour after ``loads``; the rolling windows end with that hour, whose load is ``guess``."""
    day, week = [*loads[-23:], guess], [*loads[-167:], guess]
    return {"subsystem": subsystem, "h": at, "load": guess, "previous_day": loads[-24:],
            "temperature": _latest(day_before, "temperature"), "price": _latest(day_before, "price"),
            "lag_1": loads[-1], "lag_24": loads[-24], "lag_168": loads[-168], "mean_24": statistics.fmean(day), "std_24": statistics.stdev(day),
            "mean_168": statistics.fmean(week), "std_168": statistics.stdev(week)}


def forecast_ahead(history: dict[str, list], estimate: Estimate, hours: int = 24, looks: int = 2) -> list[tuple]:
    """(subsystem, k, ts, forecast) for the ``hours`` after each subsystem's last one.

    An hour's load is first guessed as that of the day before and then estimated ``looks`` times, each time with
    the last estimate in the rolling windows.  Temperature and price are taken from the day before.
    """
    loads = {s: [r.load for r in rows] for s, rows in history.items()}
    out = []
    for k in range(1, hours + 1):
        times = {s: dt.datetime.fromtimestamp(rows[-1].h + 3600 * k, dt.timezone.utc) for s, rows in history.items()}
        guesses = [own[-24] for own in loads.values()]
        for _ in range(looks):
            guesses = estimate([_inputs(s, times[s], loads[s], rows[:len(rows) - 23 + (k - 1) % 24], guess)
                                for (s, rows), guess in zip(history.items(), guesses)])
        for s, guess in zip(history, guesses):
            loads[s].append(guess)
            out.append((s, k, times[s], guess))
    return out


def by_model(spark: SparkSession, model: PipelineModel) -> Estimate:
    def estimate(inputs: list[dict]) -> list[float]:
        rows = predict(model, spark.createDataFrame(inputs, INPUT_SCHEMA).withColumns(calendar_columns()))
        found = {r.subsystem: r.prediction for r in rows.select("subsystem", "prediction").collect()}
        return [found[row["subsystem"]] for row in inputs]
    return estimate


def by_previous_day(inputs: list[dict]) -> list[float]:
    """The mean of the 24 hours before."""
    return [statistics.fmean(row["previous_day"]) for row in inputs]
