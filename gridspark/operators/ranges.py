"""Totals of many time ranges over one table of facts, without pairing a range with the facts in it.

The days between the two ends of a range are covered by at most two blocks of each size 1, 2, 4, ...
days, whose totals are made once; only the days in which it begins and ends are looked at by time.
A range of a year so takes some 17 rows per series instead of all facts of the year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest block: 2 ** 10 days.
LEVELS = 10


def _combined(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("highest").alias("highest"),
                                   F.max("latest").alias("latest"))


def _cover(first: Column, end: Column) -> Column:
    """Blocks (level, number) that together are the days ``first`` .. ``end`` - 1."""
    block = lambda level, number: F.struct(F.lit(level).alias("level"), number.cast("long").alias("number"))
    found = []
    for level in range(LEVELS):
        a, b = F.ceil(first / 2 ** level), F.floor(end / 2 ** level)
        found += [F.when((a < b) & (a % 2 == 1), block(level, a)), F.when((a < b) & (b % 2 == 1), block(level, b - 1))]
    a, b = F.ceil(first / 2 ** LEVELS), F.floor(end / 2 ** LEVELS)
    whole = F.when(a < b, F.transform(F.sequence(a, F.greatest(a, b - 1)), lambda n: block(LEVELS, n)))
    return F.concat(F.filter(F.array(*found), lambda x: x.isNotNull()), F.coalesce(whole, F.array().cast("array<struct<level:int,number:bigint>>")))


def range_totals(ranges: DataFrame, facts: DataFrame) -> DataFrame:
    """Per ``id`` of ``ranges`` (id, series, start, end): ``n``, ``total``, ``highest`` and ``latest`` over the ``facts``
    (series, at, value) of its series with start <= at <= end.

    An id may have several rows, whose facts are taken together.  Ids without any fact have no row.
    """
    day = lambda at: F.unix_date(F.to_date(at)).cast("long")
    times = facts.groupBy("series", "at").agg(F.count("value").alias("n"), F.sum("value").alias("total"), F.max("value").alias("highest"))
    times = times.select("series", day("at").alias("day"), "at", "n", "total", "highest", F.col("at").alias("latest"))
    levels = F.explode(F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), lambda k: F.struct(
        k.alias("level"), F.floor(F.col("day") / F.pow(F.lit(2.0), k)).cast("long").alias("number"))))
    days = _combined(times, "series", "day")
    blocks = _combined(days.withColumn("block", levels).select("series", "block.*", "n", "total", "highest", "latest"), "series", "level", "number")

    own = ranges.select("id", "series", "start", "end", day("start").alias("first"), day("end").alias("last")).filter("start <= end")
    inner = own.select("id", "series", F.explode(_cover(F.col("first") + 1, F.col("last"))).alias("block")).select("id", "series", "block.*")
    edges = own.select("id", "series", "start", "end", F.explode(F.array_distinct(F.array("first", "last"))).alias("day"))
    near = edges.join(times, ["series", "day"]).filter(F.col("at").between(F.col("start"), F.col("end")))
    columns = ["id", "n", "total", "highest", "latest"]
    return _combined(inner.join(blocks, ["series", "level", "number"]).select(columns).unionByName(near.select(columns)), "id")
