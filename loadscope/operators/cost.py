"""Cost totals and cost shares.

``total_lmp`` is the delivered cost of a reading.  Totals skip missing costs
and are 0 (not NULL) for a zone that has none; shares divide with
``try_divide`` so a zero total yields NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope import DEFAULT_ZONES
from loadscope.functions.joins import sized
from loadscope.functions.missing import nan_to_null


def _cost() -> F.Column:
    return nan_to_null("total_lmp")


def zone_cost_totals(df: DataFrame, zones=DEFAULT_ZONES) -> DataFrame:
    """Total present cost per requested zone, 0 for a zone with no cost values.

    One conditional sum per requested zone in a single global aggregate (one
    partial sum per task), unpivoted into one row per zone.  The requested
    list is a parameter, so its length is bounded by the caller.
    """
    zones = list(zones)
    sums = df.where(F.col("location").isin(zones)).agg(
        *[
            F.coalesce(F.sum(F.when(F.col("location") == z, _cost())), F.lit(0.0)).alias(f"z{i}")
            for i, z in enumerate(zones)
        ]
    )
    pairs = [F.struct(F.lit(z).alias("location"), F.col(f"z{i}").alias("total_cost")) for i, z in enumerate(zones)]
    return sums.select(F.inline(F.array(*pairs)))


def cost_share(df: DataFrame, own_zone: bool = False) -> DataFrame:
    """Each row's ``total_lmp`` as a fraction of a zone total, in ``energy_cost_pct``.

    Default: VT rows against the VT total and every other row (other zones and
    NULL location included) against the NEMA total.  ``own_zone=True`` divides
    each row by its own zone's total, NULL for a NULL location.  All columns of
    the input are kept; NaN measures come out as NULL.
    """
    rows = df.select(*[nan_to_null(c).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    if own_zone:
        totals = rows.where(F.col("location").isNotNull()).groupBy("location").agg(
            F.coalesce(F.sum("total_lmp"), F.lit(0.0)).alias("_total")
        )
        joined = rows.join(sized(totals), "location", "left")
        pct = F.try_divide(F.col("total_lmp"), F.when(F.col("_total") != 0, F.col("_total")))
        return joined.select(*rows.columns, pct.alias("energy_cost_pct"))
    totals = rows.where(F.col("location").isin("VT", "NEMA")).agg(
        F.coalesce(F.sum(F.when(F.col("location") == "VT", F.col("total_lmp"))), F.lit(0.0)).alias("_t_vt"),
        F.coalesce(F.sum(F.when(F.col("location") == "NEMA", F.col("total_lmp"))), F.lit(0.0)).alias("_t_nema"),
    )
    # a global aggregate is exactly one row, so broadcasting it is always safe
    joined = rows.crossJoin(F.broadcast(totals))
    denom = F.when(F.col("location") == "VT", F.col("_t_vt")).otherwise(F.col("_t_nema"))
    pct = F.try_divide(F.col("total_lmp"), F.when(denom != 0, denom))
    return joined.select(*rows.columns, pct.alias("energy_cost_pct"))


def point_cost_share(df: DataFrame) -> DataFrame:
    """Each metering point's share of its zone's total cost.

    Pre-aggregates to one row per (zone, point) before the zone totals, so the
    join that brings totals back runs on the small point table.
    """
    points = df.where(F.col("location").isNotNull()).groupBy("location", "point_id").agg(
        F.coalesce(F.sum(_cost()), F.lit(0.0)).alias("point_cost")
    )
    zones = points.groupBy("location").agg(F.sum("point_cost").alias("zone_cost"))
    joined = points.join(zones, "location")
    share = F.try_divide(F.col("point_cost"), F.when(F.col("zone_cost") != 0, F.col("zone_cost")))
    return joined.select("location", "point_id", "point_cost", "zone_cost", share.alias("share"))


def monthly_zone_cost_totals(df: DataFrame) -> DataFrame:
    """Total present cost per zone and calendar month (month = first day)."""
    return (
        df.where(F.col("location").isNotNull() & F.col("day").isNotNull())
        .groupBy("location", F.trunc("day", "month").alias("month"))
        .agg(F.coalesce(F.sum(_cost()), F.lit(0.0)).alias("total_cost"))
    )


def monthly_cost_restatement(df: DataFrame) -> DataFrame:
    """Each zone's monthly cost as first delivered and as last delivered, over its point-hours.

    Of deliveries with the same arrival the greatest cost counts.
    """
    rows = df.select("location", "point_id", "datetime_hourly", "loaded_at", _cost().alias("cost")).dropna(
        subset=["location", "datetime_hourly", "cost"]
    )
    hours = rows.groupBy("location", "point_id", "datetime_hourly").agg(
        (-F.min(F.struct("loaded_at", (-F.col("cost")).alias("c")))["c"]).alias("first"),
        F.max(F.struct("loaded_at", F.col("cost").alias("c")))["c"].alias("last"),
    )
    return hours.groupBy("location", F.trunc(F.to_date("datetime_hourly"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.count_if(F.col("first") != F.col("last")).alias("n_changed"),
        F.sum("first").alias("first_cost"),
        F.sum("last").alias("last_cost"),
    )
