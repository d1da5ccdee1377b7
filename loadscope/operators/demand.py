"""Demand models: how normalized load responds to temperature.

The fit itself is a grouped aggregate (see ``loadscope.functions.regression``).
Model tables hold one row per group; when they are joined back to rows or to
the temperature grid they are broadcast only where the number of groups is
bounded by the caller's zone list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope import DEFAULT_ZONES
from loadscope.functions.missing import drop_incomplete, nan_to_null
from loadscope.functions.regression import X, Y, fit_ols, predict


def fit_demand_model(df: DataFrame, zones=DEFAULT_ZONES) -> DataFrame:
    """Per-zone fit ``location, intercept, slope, n``; zones without pairs have no row.

    ``zones=None`` fits every non-NULL zone.
    """
    rows = df if zones is None else df.where(F.col("location").isin(list(zones)))
    rows = rows.where(F.col("location").isNotNull())
    return fit_ols(rows, ["location"]).select("location", "intercept", "slope", "n")


def fit_by(df: DataFrame, keys) -> DataFrame:
    """Fit per arbitrary group of ``keys`` (columns or expressions named by alias).

    Rows with a NULL key are left out.  Output: keys, ``n``, ``intercept``, ``slope``.
    """
    keyed = df.select(*keys, X, Y)
    names = keyed.columns[: len(keys)]
    cond = F.lit(True)
    for k in names:
        cond = cond & F.col(k).isNotNull()
    return fit_ols(keyed.where(cond), names).select(*names, "n", "intercept", "slope")


def temperature_extent(df: DataFrame) -> DataFrame:
    """One row ``t_min, t_max`` over every row (all zones); both NULL without temperatures."""
    t = nan_to_null(X)
    return df.agg(F.min(t).alias("t_min"), F.max(t).alias("t_max"))


def temperature_grid(extent: DataFrame, step: float = 1.0) -> DataFrame:
    """``t_min, t_min + step, ...`` strictly below ``t_max``; empty when they are equal.

    The start is not rounded.  ``sequence`` runs over an integer index because
    it rejects doubles and includes its end.
    """
    n = F.ceil((F.col("t_max") - F.col("t_min")) / F.lit(step)).cast("bigint")
    idx = extent.where(F.col("t_max") > F.col("t_min")).select(
        "t_min", "t_max", F.explode(F.sequence(F.lit(0).cast("bigint"), n)).alias("i")
    )
    t = F.col("t_min") + F.col("i") * F.lit(step)
    return idx.where(t < F.col("t_max")).select(t.alias("t_f"))


def fit_lines(model: DataFrame, grid: DataFrame) -> DataFrame:
    """Each model's fitted value at every grid point: ``location, t_f, fitted``.

    The model has one row per requested zone, a bound set by the caller, so it
    is broadcast and the grid is never shuffled.
    """
    return grid.crossJoin(F.broadcast(model.select("location", "intercept", "slope"))).select(
        "location", "t_f", predict().alias("fitted")
    )


def fitted_lines(df: DataFrame, zones=DEFAULT_ZONES) -> DataFrame:
    """:func:`fit_lines` of each zone's model over the temperatures of all rows, with one pass over ``df``."""
    x, y = nan_to_null(X), nan_to_null(Y)
    fits = []
    for i, zone in enumerate(zones):
        paired = (F.col("location") == zone) & x.isNotNull() & y.isNotNull()
        own = [F.when(paired, y), F.when(paired, x)]
        fits.append(F.coalesce(F.regr_intercept(*own), F.avg(own[0])).alias(f"intercept{i}"))
        fits.append(F.coalesce(F.regr_slope(*own), F.lit(0.0)).alias(f"slope{i}"))
    found = df.agg(F.min(x).alias("t_min"), F.max(x).alias("t_max"), *fits)
    steps = F.ceil(F.col("t_max") - F.col("t_min")).cast("int")
    grid = found.where("t_min < t_max").select("*", F.explode(F.sequence(F.lit(0), steps - 1)).alias("step"))
    t = F.col("t_min") + F.col("step")
    values = [F.struct(F.lit(zone).alias("location"), t.alias("t_f"), predict(f"intercept{i}", f"slope{i}", t).alias("fitted")) for i, zone in enumerate(zones)]
    return grid.select(F.inline(F.array(*values))).where("fitted is not null")


def demand_overlay(points: DataFrame, lines: DataFrame) -> DataFrame:
    """Observed points and the fitted lines as one long result: ``series, kind, t_f, value``.

    Observed rows are labelled by their zone; fitted rows by ``'<zone> Fit'``.
    Duplicates are kept.
    """
    observed = points.select(
        F.col("location").alias("series"),
        F.lit("observed").alias("kind"),
        nan_to_null(X).alias("t_f"),
        nan_to_null(Y).alias("value"),
    )
    fitted = lines.select(
        F.concat(F.col("location"), F.lit(" Fit")).alias("series"),
        F.lit("fitted").alias("kind"),
        "t_f",
        F.col("fitted").alias("value"),
    )
    return observed.unionByName(fitted)


def fit_lines_table(lines: DataFrame, zones=DEFAULT_ZONES, labels=("VT Fit", "NEMA FIT")) -> DataFrame:
    """The fitted lines as one wide table melted with no id column.

    Each grid value ``t`` yields ``('x', t)`` and one ``(label, fitted)`` row
    per zone, label spelling as given.  Every zone must have a model, otherwise
    the result is empty.  The wide form (``x`` plus a column per zone) is built
    by a bounded pivot over the requested zones, then unpivoted.
    """
    zones = list(zones)
    wide = lines.groupBy("t_f").pivot("location", zones).agg(F.first("fitted"))
    complete = F.lit(True)
    for z in zones:
        complete = complete & F.col(z).isNotNull()
    wide = wide.where(complete)
    pairs = [F.struct(F.lit("x").alias("variable"), F.col("t_f").alias("value"))] + [
        F.struct(F.lit(label).alias("variable"), F.col(z).alias("value")) for z, label in zip(zones, labels)
    ]
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.variable", "p.value")


def demand_residuals(df: DataFrame, model: DataFrame) -> DataFrame:
    """Fitted value and residual for every complete pair of a modelled zone."""
    pairs = drop_incomplete(df.select("point_id", "location", "datetime_hourly", X, Y), [X, Y])
    joined = pairs.join(F.broadcast(model.select("location", "intercept", "slope")), "location")
    fitted = predict()
    return joined.select(
        "point_id",
        "location",
        "datetime_hourly",
        X,
        Y,
        fitted.alias("fitted"),
        (F.col(Y) - fitted).alias("residual"),
    )


def fit_quality(df: DataFrame, model: DataFrame) -> DataFrame:
    """``n, rmse, r2`` per modelled zone over its complete pairs.

    ``r2`` is NULL when the response has no variance.  The total sum of
    squares uses deviations from the zone's mean response, a small per-zone
    aggregate joined back before the single pass that sums both.
    """
    pairs = drop_incomplete(df.select("location", X, Y), [X, Y])
    modelled = pairs.join(F.broadcast(model.select("location", "intercept", "slope")), "location")
    # one row per modelled zone: bounded like the model itself
    means = modelled.groupBy("location").agg(F.avg(Y).alias("_mean_y"))
    joined = modelled.join(F.broadcast(means), "location")
    resid = F.col(Y) - predict()
    dev = F.col(Y) - F.col("_mean_y")
    agg = joined.groupBy("location").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(resid * resid).alias("_rss"),
        F.sum(dev * dev).alias("_tss"),
    )
    return agg.select(
        "location",
        "n",
        F.sqrt(F.col("_rss") / F.col("n")).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("_rss"), F.when(F.col("_tss") != 0, F.col("_tss")))).alias("r2"),
    )


def holdout_error(test: DataFrame, model: DataFrame) -> DataFrame:
    """``n_test, rmse, bias`` of a model's predictions over held-out complete pairs."""
    pairs = drop_incomplete(test.select("location", X, Y), [X, Y])
    joined = pairs.join(F.broadcast(model.select("location", "intercept", "slope")), "location")
    err = F.col(Y) - predict()
    return joined.groupBy("location").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
    )


def sensitivity_trend(models: DataFrame) -> DataFrame:
    """Slope per zone and month next to that of the same month a year earlier.

    ``models`` holds ``location``, ``month``, ``n`` and ``slope``.  Each model is
    given out twice, for its own month and for the one a year later, and one
    small aggregate brings both together, so the fits are made once.
    """
    own = F.struct("month", "n", "slope", F.lit(None).cast("bigint").alias("previous_n"), F.lit(None).cast("double").alias("previous_slope"))
    later = F.struct(
        F.add_months("month", 12).alias("month"),
        F.lit(None).cast("bigint").alias("n"),
        F.lit(None).cast("double").alias("slope"),
        F.col("n").alias("previous_n"),
        F.col("slope").alias("previous_slope"),
    )
    both = models.select("location", F.inline(F.array(own, later)))
    measures = [F.max(c).alias(c) for c in ("n", "slope", "previous_n", "previous_slope")]
    return both.groupBy("location", "month").agg(*measures).where("n is not null")
