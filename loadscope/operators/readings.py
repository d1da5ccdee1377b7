"""Range and zone filters, row-level projections and zone-mean filling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.functions.joins import sized
from loadscope.functions.missing import nan_to_null
from loadscope.sources.calendar import as_date

DEFAULT_START = "2021-01-01"
DEFAULT_END = "2021-12-31"


def filter_days(df: DataFrame, start=DEFAULT_START, end=DEFAULT_END, origin=None) -> DataFrame:
    """Keep rows with ``start <= day <= end``; both ends included, NULL day excluded.

    Bounds are dates, or integer positions counted from ``origin``.  The
    predicate is on the stored ``day`` column, so it reaches the Parquet scan
    (and prunes ``day`` partitions of a partitioned table).
    """
    if origin is not None:
        o = as_date(origin)
        start = o.fromordinal(o.toordinal() + int(start))
        end = o.fromordinal(o.toordinal() + int(end))
    start, end = as_date(start), as_date(end)
    if start > end:
        raise ValueError(f"range start {start} is after end {end}")
    return df.where(F.col("day").between(F.lit(start), F.lit(end)))


def select_zones(df: DataFrame, zones=None, columns=None) -> DataFrame:
    """Rows whose ``location`` equals one of ``zones`` exactly (case and spaces count).

    ``zones=None`` keeps every row.  ``columns`` optionally projects.
    """
    out = df if zones is None else df.where(F.col("location").isin(list(zones)))
    return out if columns is None else out.select(*columns)


def load_series(df: DataFrame) -> DataFrame:
    """Load over time for every zone: no aggregation, NULL loads stay as gaps."""
    return df.select("location", "point_id", "datetime_hourly", nan_to_null("energy").alias("energy"))


def demand_points(df: DataFrame) -> DataFrame:
    """Observed temperature and normalized-load pairs, unfiltered."""
    return df.select(
        "location",
        nan_to_null("t_f").alias("t_f"),
        nan_to_null("energy_normalized").alias("energy_normalized"),
    )


FILL_COLUMNS = ("hour", "energy", "energy_normalized", "t_f", "lmp", "total_lmp")


def fill_zone_mean(df: DataFrame, columns=FILL_COLUMNS) -> DataFrame:
    """Fill each column's missing values with that column's mean within the zone.

    Means are over the whole input (no range), NaN counting as missing.  The
    per-zone means are worked out first and, being few, broadcast, so the rows
    are not shuffled.  Filled columns become double; rows with
    NULL location, and zones without any value in a column, keep NULL.
    """
    columns = list(columns)
    cleaned = df.select(
        *[
            (nan_to_null(F.col(c).cast("double")) if c in columns else F.col(c)).alias(c)
            for c in df.columns
        ]
    )
    means = cleaned.where(F.col("location").isNotNull()).groupBy("location").agg(
        *[F.avg(c).alias(f"_mean_{c}") for c in columns]
    )
    joined = cleaned.join(sized(means), "location", "left")
    return joined.select(
        *[
            F.coalesce(F.col(c), F.col(f"_mean_{c}")).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )
