"""Hour-by-day heat maps of mean temperature and mean price.

Long form ``(hour, day, value)`` is the scalable one: a grouped average with
partial aggregation, one output row per non-empty cell.  NULL keys and
missing measures are dropped before grouping, so an hour or day with no value
has no row.  The wide form pivots days into columns for display.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.functions.missing import nan_to_null, present


def hour_day_mean(df: DataFrame, measure: str, zone: str | None = "NEMA") -> DataFrame:
    """Plain mean of ``measure`` per ``(hour, day)`` for one zone (exact text)."""
    rows = df if zone is None else df.where(F.col("location") == zone)
    rows = rows.select("hour", "day", nan_to_null(measure).alias("v")).where(
        F.col("hour").isNotNull() & F.col("day").isNotNull() & present("v")
    )
    return rows.groupBy("hour", "day").agg(F.avg("v").alias("value"))


def temperature_heatmap(df: DataFrame, zone: str = "NEMA") -> DataFrame:
    """Mean ``t_f`` per hour of day (as stored) and day."""
    return hour_day_mean(df, "t_f", zone)


def price_heatmap(df: DataFrame, zone: str = "NEMA") -> DataFrame:
    """Mean ``lmp`` per hour of day and day: a plain mean, not load-weighted."""
    return hour_day_mean(df, "lmp", zone)


def widen(long: DataFrame) -> DataFrame:
    """Pivot a long heat map to one row per hour and one column per non-empty day.

    Columns are named ``yyyy-MM-dd`` and sorted; rows are sorted by hour.  A
    year is 365 columns; Spark discovers the day list with one small distinct
    job (bounded by ``spark.sql.pivotMaxValues``).
    """
    keyed = long.select("hour", F.date_format("day", "yyyy-MM-dd").alias("d"), "value")
    return keyed.groupBy("hour").pivot("d").agg(F.first("value")).orderBy("hour")


def zone_heatmaps(df: DataFrame) -> DataFrame:
    """Temperature and price heat maps of every zone in one pass.

    One row per ``(location, hour, day)`` with at least one of ``t_f`` and
    ``lmp`` present; each mean is NULL when its measure has no value.
    """
    t, p = nan_to_null("t_f"), nan_to_null("lmp")
    rows = df.select("location", "hour", "day", t.alias("t_f"), p.alias("lmp")).where(
        F.col("location").isNotNull()
        & F.col("hour").isNotNull()
        & F.col("day").isNotNull()
        & (F.col("t_f").isNotNull() | F.col("lmp").isNotNull())
    )
    return rows.groupBy("location", "hour", "day").agg(
        F.avg("t_f").alias("mean_t_f"), F.avg("lmp").alias("mean_lmp")
    )
