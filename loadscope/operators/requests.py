"""Dashboard range requests: validate them and answer them in bulk.

A request names two positions counted in days from an origin, and the zones
wanted.  Answering each request by re-reading its rows would read every
reading once per overlapping request.  Instead the readings are reduced once
to a small additive table keyed by (zone, day) -- cost sums, least-squares
moments, heat-map cell sums -- and each request sums the days of its range
from that table.  Work then grows with readings + requests x days, not
readings x requests.
A range that several requests share is answered once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope import DEFAULT_ZONES
from loadscope.functions.missing import drop_incomplete, nan_to_null
from loadscope.functions.regression import X, Y, fit_from_moments, moment_aggregates, summed_moment_aggregates

MAX_POSITION = 364


def validate_requests(requests: DataFrame, default_zones=DEFAULT_ZONES, max_position: int = MAX_POSITION) -> DataFrame:
    """One row per request: ``request_id, valid, start_day, end_day, zones``.

    Valid: origin present, exactly two non-NULL positions ``a <= b`` within
    ``0..max_position``.  Zones are the distinct non-NULL codes sorted by code
    point, the default zones when the list is NULL, ``[]`` when it is empty.
    Invalid requests stay in the output with ``valid = false``, so one bad
    request never fails a batch.
    """
    pos = F.col("positions")
    a = F.try_element_at(pos, F.lit(1))
    b = F.try_element_at(pos, F.lit(2))
    valid = F.coalesce(
        F.col("origin").isNotNull()
        & pos.isNotNull()
        & (F.size(pos) == 2)
        & a.isNotNull()
        & b.isNotNull()
        & (a >= 0)
        & (a <= b)
        & (b <= max_position),
        F.lit(False),
    )
    defaults = F.array_sort(F.array(*[F.lit(z) for z in default_zones]))
    zones = F.when(F.col("zones").isNull(), defaults).otherwise(
        F.array_sort(F.array_distinct(F.filter(F.col("zones"), lambda z: z.isNotNull())))
    )
    return requests.select(
        "request_id",
        valid.alias("valid"),
        F.when(valid, F.date_add("origin", a)).alias("start_day"),
        F.when(valid, F.date_add("origin", b)).alias("end_day"),
        zones.alias("zones"),
    )


RANGE = ["location", "start_day", "end_day"]


def requested_ranges(requests: DataFrame, default_zones=DEFAULT_ZONES) -> DataFrame:
    """Valid requests as ``request_id, location, start_day, end_day``, one row per requested zone."""
    checked = validate_requests(requests, default_zones).where("valid")
    return checked.select("request_id", F.explode("zones").alias("location"), "start_day", "end_day")


def range_days(asked: DataFrame, keys=RANGE) -> DataFrame:
    """The days of each distinct range, so that a range that many ask for is answered once."""
    return asked.select(*keys).distinct().withColumn("day", F.explode(F.sequence("start_day", "end_day")))


def daily_costs(readings: DataFrame) -> DataFrame:
    """Present cost per (zone, day): the small table every cost request is answered from."""
    return (
        readings.where(F.col("location").isNotNull() & F.col("day").isNotNull())
        .groupBy("location", "day")
        .agg(F.sum(nan_to_null("total_lmp")).alias("_cost"))
    )


def answer_cost_requests_from_daily(requests: DataFrame, daily: DataFrame, default_zones=DEFAULT_ZONES) -> DataFrame:
    """Total cost per valid request and requested zone from a :func:`daily_costs` table."""
    asked = requested_ranges(requests, default_zones)
    joined = range_days(asked).join(daily, ["location", "day"], "left")
    answers = joined.groupBy(*RANGE).agg(F.coalesce(F.sum("_cost"), F.lit(0.0)).alias("total_cost"))
    return asked.join(answers, RANGE).select("request_id", *RANGE, "total_cost")


def answer_cost_requests(requests: DataFrame, readings: DataFrame, default_zones=DEFAULT_ZONES) -> DataFrame:
    """Total present cost per valid request and requested zone over its range; 0 when none."""
    return answer_cost_requests_from_daily(requests, daily_costs(readings), default_zones)


def answer_model_requests(requests: DataFrame, readings: DataFrame, default_zones=DEFAULT_ZONES) -> DataFrame:
    """Demand model per valid request and requested zone with at least one pair."""
    pairs = drop_incomplete(
        readings.select("location", "day", nan_to_null(X).alias(X), nan_to_null(Y).alias(Y)).where(
            F.col("location").isNotNull() & F.col("day").isNotNull()
        ),
        [X, Y],
    )
    daily = pairs.groupBy("location", "day").agg(*moment_aggregates())
    asked = requested_ranges(requests, default_zones)
    joined = range_days(asked).join(daily, ["location", "day"])
    answers = fit_from_moments(joined.groupBy(*RANGE).agg(*summed_moment_aggregates()))
    return asked.join(answers, RANGE).select("request_id", "location", "n", "intercept", "slope")


def load_sketches(readings: DataFrame, keys, size: int = 1024) -> DataFrame:
    """A mergeable quantile sketch of present loads per group, and the greatest load."""
    loads = readings.select(*keys, nan_to_null("energy").alias("energy")).dropna()
    return loads.groupBy(*keys).agg(F.kll_sketch_agg_double("energy", size).alias("sketch"), F.max("energy").alias("peak"))


def merged_curves(sketches: DataFrame, keys, points: int = 101) -> DataFrame:
    """Duration curve of each group's sketches together: ``keys, position, ldc_index, energy, pct_of_peak``.

    Reads the loads at ``points`` even shares of time.  The sketches err by about
    0.3 % of the places; the peak is exact.
    """
    ranks = F.array(*[F.lit(1 - k / (points - 1)) for k in range(points)])
    merged = sketches.groupBy(*keys).agg(F.kll_merge_agg_double("sketch").alias("sketch"), F.max("peak").alias("peak"))
    curve = merged.select(*keys, "peak", F.posexplode(F.kll_sketch_get_quantile_double("sketch", ranks)).alias("position", "energy"))
    share = F.try_divide("energy", F.when(F.col("peak") != 0, F.col("peak")))
    return curve.select(*keys, F.col("position").cast("long").alias("position"), (F.col("position") / (points - 1)).alias("ldc_index"), "energy", share.alias("pct_of_peak"))


def range_curves(asked: pa.Table, days: pa.Table, points: int = 101) -> pa.Table:
    """The loads at ``points`` even shares of time, greatest first, for each asked range of one zone.

    ``days`` holds each day's number of loads ``n``, its ``peak``, and ``loads``:
    the least one, then evenly spaced ones, each standing for an equal share of the day.
    """
    found, curves = [], []
    if asked.num_rows and days.num_rows:
        n, peak, day = (days[c].to_numpy() for c in ("n", "peak", "day"))
        loads = days["loads"].combine_chunks().flatten().to_numpy().reshape(len(n), -1)
        spaced = loads.shape[1] - 1
        # A day of few loads has each of them once.
        kept = np.minimum(n, spaced)
        of = np.repeat(np.arange(len(n)), kept)
        place = np.arange(len(of)) - np.repeat(np.cumsum(kept) - kept, kept)
        values = loads[of, 1 + ((place + 0.5) / kept[of] * spaced).astype(int)]
        order = np.argsort(values)
        values, of = values[order], of[order]
        shares = np.array([1 - k / (points - 1) for k in range(points)])
        for i, (start, end) in enumerate(zip(asked["start_day"].to_numpy(), asked["end_day"].to_numpy(), strict=True)):
            within = (day >= start) & (day <= end)
            if within.any():
                # Only loads of the range's days add weight, so each share is reached at one of them.
                reached = np.cumsum(np.where(within, n / kept, 0)[of])
                curve = values[np.searchsorted(reached, np.minimum(np.round(shares * reached[-1], 6), reached[-1]))]
                curve[0], curve[-1] = peak[within].max(), loads[within, 0].min()
                found.append(i)
                curves.append(curve)
    return asked.select(RANGE).take(pa.array(found, pa.int64())).append_column("curve", pa.array(curves, pa.list_(pa.float64())))


def answer_duration_curve_requests(requests: DataFrame, readings: DataFrame, default_zones=DEFAULT_ZONES, spaced: int = 256) -> DataFrame:
    """Load-duration curve per valid request and requested zone with loads, at 101 even shares of time.

    Each zone and day is reduced to a sketch, and that to ``spaced`` even loads.  They
    meet the ranges by zone and the month in which a range begins, so a day is sent
    to 13 groups at most, however many ranges hold it.  Places err by about 0.3 % for
    the sketch and 0.2 % for the spacing; the greatest and least loads are exact.
    """
    ranks = F.array(F.lit(0.0), *[F.lit((i + 0.5) / spaced) for i in range(spaced)])
    daily = load_sketches(readings.where("location is not null and day is not null"), ["location", "day"]).select(
        "location", "day", "peak", F.kll_sketch_get_n_double("sketch").alias("n"), F.kll_sketch_get_quantile_double("sketch", ranks).alias("loads")
    )
    first = F.trunc(F.date_sub("day", MAX_POSITION), "month")
    days = daily.withColumn("begins", F.explode(F.sequence(first, F.trunc("day", "month"), F.expr("interval 1 month"))))
    asked = requested_ranges(requests, default_zones)
    ranges = asked.select(*RANGE).distinct().withColumn("begins", F.trunc("start_day", "month"))
    groups = [df.groupBy("location", "begins") for df in (ranges, days)]
    curves = groups[0].cogroup(groups[1]).applyInArrow(lambda a, b: range_curves(a, b), "location string, start_day date, end_day date, curve array<double>")
    # A curve is one row until it has met its requests.
    answers = asked.join(curves, RANGE).select("request_id", "location", F.col("curve")[0].alias("peak"), F.posexplode("curve").alias("k", "energy"))
    share = F.try_divide("energy", F.when(F.col("peak") != 0, F.col("peak")))
    return answers.select("request_id", "location", (F.col("k") / 100).alias("ldc_index"), "energy", share.alias("pct_of_peak"))


def answer_heatmap_requests(requests: DataFrame, readings: DataFrame, zone: str = "NEMA") -> DataFrame:
    """NEMA hour-by-day temperature and price cells of each valid request's range."""
    t, p = nan_to_null("t_f"), nan_to_null("lmp")
    cells = (
        readings.where(F.col("location") == zone)
        .select("hour", "day", t.alias("t_f"), p.alias("lmp"))
        .where(
            F.col("hour").isNotNull()
            & F.col("day").isNotNull()
            & (F.col("t_f").isNotNull() | F.col("lmp").isNotNull())
        )
        .groupBy("hour", "day")
        .agg(F.avg("t_f").alias("mean_t_f"), F.avg("lmp").alias("mean_lmp"))
    )
    asked = validate_requests(requests).where("valid").select("request_id", "start_day", "end_day")
    answers = range_days(asked, ["start_day", "end_day"]).join(cells, "day")
    return asked.join(answers, ["start_day", "end_day"]).select("request_id", "hour", "day", "mean_t_f", "mean_lmp")
