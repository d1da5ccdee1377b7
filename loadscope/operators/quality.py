"""Delivery hygiene: repeats, revisions, the current table and consistency checks.

Readings arrive raw: some rows twice, some point-hours re-delivered later
with revised values.  These operators keep NaN as delivered (NaN equals NaN
when rows are compared, as Spark normalizes NaN in grouping keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope.functions.missing import nan_to_null

KEY = ("point_id", "datetime_hourly")


def dedupe_readings(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULL equals NULL, NaN equals NaN).

    A distinct is a hash aggregate on all columns with map-side combining,
    so copies collapse before the shuffle.
    """
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, key=KEY, order: str = "loaded_at") -> DataFrame:
    """The row with the greatest ``order`` value per ``key``; rows with a NULL key part dropped.

    ``max`` over a struct led by ``order`` reads all columns of ``df``: select
    the ones you need first.  When differing rows share
    the greatest ``order`` value the rest of the struct breaks the tie (NULL
    lowest), so reruns and replays pick the same row.  Idempotent: applying it
    to its own output, or to the input unioned with itself, changes nothing.
    """
    key = list(key)
    cols = df.columns
    rest = [c for c in cols if c not in key and c != order]
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    # Almost every key is unique, so rows go to their key's partition at once instead of being combined before.
    best = df.where(cond).repartition(*key).groupBy(*key).agg(F.max(F.struct(order, *rest)).alias("_row"))
    return best.select(*[F.col(c) if c in key else F.col(f"_row.{c}").alias(c) for c in cols])


def revised_readings(df: DataFrame) -> DataFrame:
    """Point-hours delivered at least twice: counts of deliveries and distinct versions,
    first and last arrival, and the load of the first and the last delivery.

    Versions are counted by first collapsing identical rows (with their
    multiplicity), then aggregating per key, so no group is ever collected.
    Deliveries tied on arrival time are ordered by load (NULL lowest), so the
    first and last loads are reproducible.
    """
    cols = df.columns
    versions = (
        df.where(F.col("datetime_hourly").isNotNull())
        .repartition(*KEY)  # serves both aggregates
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    per_key = versions.groupBy(*KEY).agg(
        F.sum("_copies").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min(F.struct("loaded_at", nan_to_null("energy").alias("e"))).alias("_first"),
        F.max(F.struct("loaded_at", nan_to_null("energy").alias("e"))).alias("_last"),
    )
    return per_key.where(F.col("deliveries") >= 2).select(
        "point_id",
        "datetime_hourly",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        "versions",
        "first_loaded_at",
        "last_loaded_at",
        F.col("_first.e").alias("first_energy"),
        F.col("_last.e").alias("last_energy"),
    )


def check_reading_consistency(df: DataFrame, load_zones: DataFrame) -> DataFrame:
    """Rows whose calendar columns disagree with their timestamp, or whose zone is unknown.

    ``day_ok``: day is the date of ``datetime_hourly``; ``hour_ok``: hour is its
    hour of day; ``zone_ok``: location equals a known zone code exactly.  A
    missing input makes its check false.  The zone list is a fixed dimension of
    a few dozen codes, so it is broadcast.
    """
    zones = load_zones.select(F.col("zone").alias("_zone")).distinct()
    joined = df.join(F.broadcast(zones), df["location"] == zones["_zone"], "left")
    ts = F.col("datetime_hourly")
    day_ok = F.coalesce(F.col("day") == F.to_date(ts), F.lit(False))
    hour_ok = F.coalesce(F.col("hour") == F.hour(ts), F.lit(False))
    zone_ok = F.col("_zone").isNotNull()
    flagged = joined.select(
        "point_id",
        "location",
        "day",
        "datetime_hourly",
        "hour",
        "loaded_at",
        day_ok.alias("day_ok"),
        hour_ok.alias("hour_ok"),
        zone_ok.alias("zone_ok"),
    )
    return flagged.where(~(F.col("day_ok") & F.col("hour_ok") & F.col("zone_ok")))


def point_zone_mismatch(df: DataFrame, points: DataFrame) -> DataFrame:
    """Readings whose zone differs from their metering point's zone, or whose point is unknown.

    A NULL on exactly one side counts as a difference.  The point table is a
    dimension far smaller than readings; adaptive execution broadcasts it when
    its runtime size allows, else the join shuffles on ``point_id``.
    """
    p = points.select(F.col("point_id").alias("_pid"), F.col("location").alias("point_location"))
    joined = df.join(p, df["point_id"] == p["_pid"], "left")
    bad = F.col("_pid").isNull() | ~F.col("location").eqNullSafe(F.col("point_location"))
    return joined.where(bad).select(
        "point_id",
        F.col("location").alias("reading_location"),
        F.when(F.col("_pid").isNotNull(), F.col("point_location")).alias("point_location"),
        "datetime_hourly",
        "loaded_at",
    )


def write_quarantine(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write flagged rows to a Parquet quarantine table at ``path``."""
    df.write.mode(mode).parquet(path)


def point_load_gaps(df: DataFrame) -> DataFrame:
    """Each metering point's runs of hours without a load, between its first and last delivered hour.

    Hours are numbered from 1970, so no time zone plays a part.  A day's hours are
    the bits of two numbers, delivered ones and those with a load, and only runs of
    loads are put in order: mostly one row for a day.
    """
    day, hour = F.unix_date(F.to_date("datetime_hourly")), F.hour("datetime_hourly")
    bit = F.expr("shiftleft(1, hour(datetime_hourly))")
    rows = df.where("datetime_hourly is not null").select(
        "point_id", day.alias("day"), hour.alias("hour"), bit.alias("came"), F.when(nan_to_null("energy").isNotNull(), bit).otherwise(0).alias("loads")
    )
    days = rows.groupBy("point_id", "day").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last"), F.bit_or("came").alias("came"), F.bit_or("loads").alias("loads")
    )
    # A run of loads takes along the delivered hours after it that lack one.  Those before a day's first run stand at hour -1.
    # Of a number's bits, x & -x is the lowest, so (x & -x) - 1 are all below it, and all there are if x is 0.
    days = days.selectExpr("*", "came & ~loads as missing", "loads & ~shiftleft(loads, 1) as starts")
    runs = days.selectExpr("*", "explode(filter(sequence(-1, 23), h -> if(h < 0, (missing & ((starts & -starts) - 1)) != 0, (shiftright(starts, h) & 1) = 1))) as at")
    runs = runs.selectExpr("*", "shiftright(starts, at + 1) as later", "shiftright(loads, greatest(at, 0)) as run").selectExpr(
        "point_id",
        "day",
        "at",
        "if(at < 0, null, day * 24L + at) as load_from",
        "if(at < 0, null, day * 24L + at + bit_count((~run & (run + 1)) - 1) - 1) as load_to",
        "day * 24L + first as least",
        "day * 24L + last as most",
        "bit_count(shiftright(missing, at + 1) & ((later & -later) - 1)) as n_delivered",
    )
    by_hour = Window.partitionBy("point_id").orderBy("day", "at")
    groups = runs.withColumn("g", F.count("load_from").over(by_hour)).groupBy("point_id", "g").agg(
        F.max("load_from").alias("load_from"),
        F.max("load_to").alias("load_to"),
        F.min("least").alias("least"),
        F.max("most").alias("most"),
        F.sum("n_delivered").alias("n_delivered"),
    )
    next_load = F.lead("load_from").over(Window.partitionBy("point_id").orderBy("g"))
    gaps = groups.select(
        "point_id",
        F.coalesce(F.col("load_to") + 1, F.col("least")).alias("start"),
        F.coalesce(next_load - 1, F.col("most")).alias("end"),
        "n_delivered",
    ).where(F.col("end") >= F.col("start"))

    def wall_clock(n: str) -> F.Column:
        return F.expr(f"cast(date_from_unix_date(cast({n} div 24 as int)) as timestamp_ntz) + make_dt_interval(0, cast({n} % 24 as int))")

    return gaps.select(
        "point_id", wall_clock("start").alias("gap_start"), wall_clock("end").alias("gap_end"), (F.col("end") - F.col("start") + 1).alias("n_hours"), "n_delivered"
    )
