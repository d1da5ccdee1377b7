"""Load-duration curves: loads sorted high to low, scaled to the peak.

Positions come from :func:`loadscope.functions.ranking.descending_positions`,
which cuts a zone into buckets instead of sorting it whole in one task.  ``ldc_index`` spreads a group's n positions evenly over [0, 1]
(``position / (n - 1)``, 0 when n = 1); ``pct_of_peak`` divides by the group's
greatest value and is NULL when that peak is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope import DEFAULT_ZONES
from loadscope.functions.missing import nan_to_null, present
from loadscope.functions.ranking import descending_positions


def _index(pos="position", n="group_size") -> F.Column:
    return F.coalesce(F.try_divide(F.col(pos).cast("double"), (F.col(n) - 1).cast("double")), F.lit(0.0))


def _pct(value: str, peak="group_max") -> F.Column:
    return F.try_divide(F.col(value), F.when(F.col(peak) != 0, F.col(peak)))


def duration_curves(
    df: DataFrame, keys, value: str = "energy", few_groups: bool = False
) -> DataFrame:
    """Curve of every group of ``keys``: keys, ``position, ldc_index, <value>, pct_of_peak``.

    Rows with a missing value are dropped; repeats count each time.
    ``few_groups`` tells the ranking that there are few groups, of any size.
    """
    keys = list(keys)
    rows = df.select(*keys, nan_to_null(value).alias(value)).where(present(value))
    ranked = descending_positions(rows, keys, value, few_groups)
    return ranked.select(
        *keys,
        "position",
        _index().alias("ldc_index"),
        value,
        _pct(value).alias("pct_of_peak"),
    )


def load_duration_curve(df: DataFrame, zones=DEFAULT_ZONES) -> DataFrame:
    """Per-zone curve of present loads: ``location, position, ldc_index, energy, pct_of_peak``."""
    if zones is None:
        return duration_curves(df.where(F.col("location").isNotNull()), ["location"], "energy", few_groups=True)
    return duration_curves(df.where(F.col("location").isin(list(zones))), ["location"], "energy", few_groups=True)


def rank_load(df: DataFrame, zones=DEFAULT_ZONES) -> DataFrame:
    """Each zone's present loads numbered 0..n-1 from the highest: ``location, position, energy``."""
    return load_duration_curve(df, zones).select("location", "position", "energy")


def align_duration_curves(curves: DataFrame, first: str = "VT", second: str = "NEMA") -> DataFrame:
    """Two zones' curves side by side by position, cut at the shorter curve.

    ``ldc_index`` is sized from the first zone's full length.  One aggregate
    keyed by ``position`` pairs the two curves (the curves are computed once,
    not once per side), and positions held by only one zone are dropped.
    """
    loc, pct = F.col("location"), F.col("pct_of_peak")
    both = curves.where(loc.isin(first, second)).groupBy("position").agg(
        F.max(F.when(loc == first, F.col("ldc_index"))).alias("ldc_index"),
        F.max(F.when(loc == first, pct)).alias(first),
        F.max(F.when(loc == second, pct)).alias(second),
        F.count_if(loc == first).alias("_a"),
        F.count_if(loc == second).alias("_b"),
    )
    return both.where((F.col("_a") > 0) & (F.col("_b") > 0)).select("position", "ldc_index", first, second)


def melt_duration_curves(aligned: DataFrame, zones=("VT", "NEMA")) -> DataFrame:
    """Aligned wide curves to long form: ``position, ldc_index, location, pct_of_peak``."""
    return aligned.unpivot(["position", "ldc_index"], list(zones), "location", "pct_of_peak")


FRACTIONS = (0.0, 0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)


def curve_at_fractions(df: DataFrame, zones=DEFAULT_ZONES, fractions=FRACTIONS) -> DataFrame:
    """The curve read at fixed fractions of time: position ``floor(f * (n - 1))``.

    Needs only the loads at a handful of positions, so it ranks the curve once
    and keeps the wanted positions with a join on a table of
    zones x fractions rows.
    """
    curves = load_duration_curve(df, zones)
    sizes = curves.groupBy("location").agg(F.count(F.lit(1)).alias("_n"))
    fr = df.sparkSession.createDataFrame([(float(f),) for f in fractions], "fraction double")
    wanted = sizes.crossJoin(F.broadcast(fr)).select(
        "location",
        "fraction",
        F.floor(F.col("fraction") * (F.col("_n") - 1)).cast("bigint").alias("position"),
    )
    return wanted.join(curves, ["location", "position"]).select(
        "location", "fraction", "position", "energy", "pct_of_peak"
    )


THRESHOLDS = (0.5, 0.75, 0.9)


def hours_above_peak_share(df: DataFrame, zones=DEFAULT_ZONES, thresholds=THRESHOLDS) -> DataFrame:
    """Share of a zone's loads at or above each fraction of its peak.

    Counting ``energy / peak >= t`` needs no sort: one aggregate finds each
    zone's peak, a second counts per threshold after the small peak table is
    joined back.
    """
    rows = df.where(F.col("location").isin(list(zones))).select(
        "location", nan_to_null("energy").alias("energy")
    ).where(present("energy"))
    peaks = rows.groupBy("location").agg(F.max("energy").alias("_peak"))
    joined = rows.join(F.broadcast(peaks), "location")
    pct = F.try_divide(F.col("energy"), F.when(F.col("_peak") != 0, F.col("_peak")))
    counts = joined.groupBy("location").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("_peak") == 0, F.lit(1)).otherwise(F.lit(0))).alias("_zero_peak"),
        *[F.count_if(pct >= F.lit(float(t))).alias(f"_c{i}") for i, t in enumerate(thresholds)],
    )
    stack = ", ".join(f"CAST({float(t)!r} AS DOUBLE), _c{i}" for i, t in enumerate(thresholds))
    long = counts.select(
        "location", "_n", "_zero_peak", F.expr(f"stack({len(thresholds)}, {stack}) AS (threshold, _c)")
    )
    share = F.when(F.col("_zero_peak") == 1, F.lit(None).cast("double")).otherwise(F.col("_c") / F.col("_n"))
    return long.select("location", "threshold", share.alias("share_of_time"))


def approx_duration_curve(df: DataFrame, zones=DEFAULT_ZONES, points: int = 101, accuracy: int = 10000) -> DataFrame:
    """Approximate curve at ``points`` evenly spaced indexes from one quantile sketch per zone.

    ``percentile_approx`` keeps a mergeable sketch per task, so no sort and no
    per-zone task.  Descending position ``k/(points-1) * (n-1)`` is ascending
    quantile ``1 - k/(points-1)``; the sketch's rank error is ``n / accuracy``.
    The peak is exact (``max``).
    """
    ks = list(range(points))
    qs = [1.0 - k / (points - 1) for k in ks]
    rows = df.where(F.col("location").isin(list(zones))).select(
        "location", nan_to_null("energy").alias("energy")
    ).where(present("energy"))
    sketch = rows.groupBy("location").agg(
        F.percentile_approx("energy", F.array(*[F.lit(q) for q in qs]), accuracy).alias("_v"),
        F.max("energy").alias("_peak"),
    )
    exploded = sketch.select("location", "_peak", F.posexplode("_v").alias("k", "v"))
    return exploded.select(
        "location",
        (F.col("k") / F.lit(float(points - 1))).alias("ldc_index"),
        F.try_divide(F.col("v"), F.when(F.col("_peak") != 0, F.col("_peak"))).alias("pct_of_peak"),
    )


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_load_quantiles(df: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate load quantiles for every zone at once: ``location, quantile, energy``."""
    rows = df.where(F.col("location").isNotNull()).select(
        "location", nan_to_null("energy").alias("energy")
    ).where(present("energy"))
    sketch = rows.groupBy("location").agg(
        F.percentile_approx("energy", F.array(*[F.lit(float(q)) for q in quantiles]), accuracy).alias("_v")
    )
    qarr = F.array(*[F.lit(float(q)) for q in quantiles])
    exploded = sketch.select("location", F.posexplode("_v").alias("_i", "energy"))
    return exploded.select("location", qarr[F.col("_i")].alias("quantile"), "energy")
