"""Job parameters as columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_of_column(as_of, df: DataFrame, column: str) -> Column:
    """``as_of`` as a timestamp literal, or the latest ``column`` of ``df``.

    The default is a scalar subquery, evaluated once by Spark; nothing is
    collected to the Python side.
    """
    if as_of is None:
        return df.agg(F.max(column)).scalar()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    if isinstance(as_of, (_dt.datetime, _dt.date)):
        return F.lit(as_of).cast("timestamp")
    raise TypeError(f"unsupported as_of: {as_of!r}")


def interval(amount: float | int, unit: str) -> Column:
    return F.expr(f"INTERVAL {int(amount)} {unit}")
