"""Per-zone summaries: daily and monthly roll-ups, peaks, top hours, hourly zone load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope.functions.missing import nan_to_null, present
from loadscope.operators.quality import latest_per_key


def daily_zone_summary(df: DataFrame) -> DataFrame:
    """One row per (location, day): row count, total load, mean temperature, mean price, total cost."""
    rows = df.where(F.col("location").isNotNull() & F.col("day").isNotNull())
    return rows.groupBy("location", "day").agg(*daily_summary_aggregates())


def daily_summary_aggregates() -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(nan_to_null("energy")), F.lit(0.0)).alias("total_energy"),
        F.avg(nan_to_null("t_f")).alias("mean_t_f"),
        F.avg(nan_to_null("lmp")).alias("mean_lmp"),
        F.coalesce(F.sum(nan_to_null("total_lmp")), F.lit(0.0)).alias("total_cost"),
    ]


def monthly_zone_peaks(df: DataFrame) -> DataFrame:
    """Peak load per zone and month, when it first happened and how many rows reached it.

    ``rank() = 1`` lets Spark keep only each task's own peak rows before the
    shuffle; those left are counted.
    """
    rows = df.select(
        "location",
        F.trunc("day", "month").alias("month"),
        "datetime_hourly",
        nan_to_null("energy").alias("energy"),
    ).where(
        F.col("location").isNotNull()
        & F.col("month").isNotNull()
        & F.col("datetime_hourly").isNotNull()
        & F.col("energy").isNotNull()
    )
    highest = Window.partitionBy("location", "month").orderBy(F.col("energy").desc())
    at_peak = rows.withColumn("rank", F.rank().over(highest)).where("rank = 1")
    return at_peak.groupBy("location", "month", F.col("energy").alias("peak_energy")).agg(
        F.min("datetime_hourly").alias("first_peak_at"),
        F.count(F.lit(1)).alias("n_peak_rows"),
    )


def top_load_hours(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-load rows per zone, every tie at the cut kept.

    ``rank() <= k`` over a window lets Spark insert a per-task group limit
    before the shuffle (``WindowGroupLimit``), so each task sends at most its
    own top ``k`` (plus ties) per zone, not the whole zone.
    """
    rows = df.select("location", "point_id", "datetime_hourly", nan_to_null("energy").alias("energy")).where(
        F.col("location").isNotNull() & F.col("energy").isNotNull()
    )
    w = Window.partitionBy("location").orderBy(F.col("energy").desc())
    ranked = rows.withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "location", "point_id", "datetime_hourly", "energy", F.col("rank").cast("int").alias("rank")
    )


def zone_hourly_load(df: DataFrame) -> DataFrame:
    """Zone load per hour over the latest delivery of each point-hour.

    ``n_points`` counts the current point rows; ``total_energy`` sums their
    present loads (NULL when none is present).  ``day`` and ``hour`` only help
    to choose among deliveries of the same time.
    """
    current = latest_per_key(df.select("point_id", "location", "day", "datetime_hourly", "hour", "energy", "loaded_at"))
    return hourly_load_from_current(current)


def hourly_load_from_current(current: DataFrame) -> DataFrame:
    """Aggregate a current (one row per point-hour) table to zone-hours."""
    return (
        current.where(F.col("location").isNotNull())
        .groupBy("location", "datetime_hourly")
        .agg(F.count(F.lit(1)).alias("n_points"), F.sum(nan_to_null("energy")).alias("total_energy"))
    )


def approx_distinct_points(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct reporting points per (location, day).

    HyperLogLog++ sketches merge across tasks; ``rsd`` 0.01 keeps the
    relative error well inside a few percent in practically every group.
    """
    rows = df.where(F.col("location").isNotNull() & F.col("day").isNotNull())
    return rows.groupBy("location", "day").agg(F.approx_count_distinct("point_id", rsd).alias("approx_points"))


def sample_demand_points(df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample of complete demand pairs: each row kept with probability ``fraction``.

    Draws are hashes of the row, the number of its copy and ``seed``, so they
    don't depend on how files are split.
    """
    rows = df.select(
        "location", nan_to_null("t_f").alias("t_f"), nan_to_null("energy_normalized").alias("energy_normalized")
    ).where(present("t_f") & present("energy_normalized"))
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    each = copies.select(*rows.columns, F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy"))
    draw = F.pmod(F.xxhash64(*rows.columns, "copy", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    return each.where(draw < fraction).select(*rows.columns)


def weekday_hour_profile(df: DataFrame) -> DataFrame:
    """Typical-week load shape: per (location, weekday, hour) the row count and mean present load.

    ``weekday`` is 0 for Monday through 6 for Sunday, from ``day``; ``hour`` is
    taken as stored.  Rows missing any key are left out.
    """
    rows = df.select(
        "location", F.weekday("day").alias("weekday"), "hour", nan_to_null("energy").alias("energy")
    ).where(F.col("location").isNotNull() & F.col("weekday").isNotNull() & F.col("hour").isNotNull())
    return rows.groupBy("location", "weekday", "hour").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("energy").alias("mean_energy")
    )


def monthly_load_factor(hourly: DataFrame) -> DataFrame:
    """Load factor per zone and month: mean hourly zone load over the month's peak hourly load.

    Input is a zone-hour table (:func:`zone_hourly_load`); hours without a
    present total are left out.  ``load_factor`` is NULL when the peak is 0.
    """
    rows = hourly.where(F.col("total_energy").isNotNull()).select(
        "location", F.trunc(F.to_date("datetime_hourly"), "month").alias("month"), "total_energy"
    )
    agg = rows.groupBy("location", "month").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg("total_energy").alias("mean_load"),
        F.max("total_energy").alias("peak_load"),
    )
    factor = F.try_divide(F.col("mean_load"), F.when(F.col("peak_load") != 0, F.col("peak_load")))
    return agg.select("location", "month", "n_hours", "mean_load", "peak_load", factor.alias("load_factor"))


def monthly_coincident_peak(hourly: DataFrame) -> DataFrame:
    """Each zone's load at the system peak hour of every month.

    The system load of an hour is the sum of present zone totals in a
    zone-hour table (:func:`zone_hourly_load`).  Per month the peak hour is the
    hour with the greatest system load (the earliest if tied).  One row per
    month and zone reporting at that hour: the peak hour, the system load, the
    zone's load and its share of the system load (NULL when that is 0).
    Everything is an aggregate over small keyed tables: hours per month and
    zones per hour.
    """
    present_hours = hourly.where(F.col("total_energy").isNotNull())
    system = present_hours.groupBy("datetime_hourly").agg(F.sum("total_energy").alias("system_load"))
    monthly = system.groupBy(F.trunc(F.to_date("datetime_hourly"), "month").alias("month")).agg(
        F.max(F.struct(F.col("system_load"), F.unix_micros(F.col("datetime_hourly").cast("timestamp")) * -1,
                       F.col("datetime_hourly"))).alias("_peak")
    )
    peaks = monthly.select(
        "month", F.col("_peak.datetime_hourly").alias("peak_hour"), F.col("_peak.system_load").alias("system_load")
    )
    zones = present_hours.join(peaks, present_hours["datetime_hourly"] == peaks["peak_hour"])
    share = F.try_divide(F.col("total_energy"), F.when(F.col("system_load") != 0, F.col("system_load")))
    return zones.select(
        "month", "peak_hour", "system_load", "location", F.col("total_energy").alias("zone_load"),
        share.alias("share_of_peak"),
    )
