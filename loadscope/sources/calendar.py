"""Calendar of selectable days.

A dashboard range is two positions counted in days from an origin date; the
calendar lists every day with its 0-based ordinal and labels the first day of
each month, so positions turn into dates by a join or by ``date_add``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_calendar(spark: SparkSession, start="2021-01-01", end="2021-12-31") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive: ``day, ordinal, month_label``."""
    start, end = as_date(start), as_date(end)
    if start > end:
        raise ValueError(f"calendar start {start} is after end {end}")
    days = spark.range(1).select(
        F.posexplode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("ordinal", "day")
    )
    return days.select(
        "day",
        F.col("ordinal").cast("int").alias("ordinal"),
        F.when(F.dayofmonth("day") == 1, F.date_format("day", "yyyy-MM-dd")).alias("month_label"),
    )
