"""Least-squares fit of normalized load on temperature as Spark aggregates.

A fit is ``energy_normalized = intercept + slope * t_f``, unweighted ordinary
least squares with an intercept.  It is a plain grouped aggregate: Spark's
``regr_slope`` / ``regr_intercept`` keep running co-moments that merge across
partitions, so a fit over billions of rows plans as a partial aggregate on
every task plus a tiny final merge, and a hot zone never lands in one task.

Degenerate groups (one pair, or every temperature equal) have no slope.  The
convention here is slope 0 and intercept equal to the mean of the response,
which is what a least-squares solver with a minimum-norm answer returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.functions.missing import drop_incomplete

X = "t_f"
Y = "energy_normalized"


def ols_aggregates(y: str = Y, x: str = X) -> list[Column]:
    """``n``, ``intercept`` and ``slope`` aggregate columns over complete pairs.

    Apply them to rows that already have both ``x`` and ``y`` present (see
    :func:`fit_ols`), so ``avg(y)`` is the mean over pairs.
    """
    return [
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.regr_intercept(F.col(y), F.col(x)), F.avg(F.col(y))).alias("intercept"),
        F.coalesce(F.regr_slope(F.col(y), F.col(x)), F.lit(0.0)).alias("slope"),
    ]


def fit_ols(df: DataFrame, keys, y: str = Y, x: str = X) -> DataFrame:
    """One least-squares fit per group of ``keys`` over rows with ``x`` and ``y`` present.

    Groups without a complete pair produce no row.  Output columns are the
    keys followed by ``n``, ``intercept`` and ``slope``.
    """
    keys = list(keys)
    pairs = drop_incomplete(df.select(*keys, x, y), [x, y])
    return pairs.groupBy(*keys).agg(*ols_aggregates(y, x))


def moment_aggregates(y: str = Y, x: str = X) -> list[Column]:
    """Additive sufficient statistics of a fit: counts, sums, cross sums and the x range.

    Sums of these over any set of groups give the fit of the union, which lets
    many overlapping ranges be answered from one small pre-aggregate instead of
    re-reading the rows once per range.  ``x_min``/``x_max`` decide the
    degenerate case exactly, independent of rounding in the sums.
    """
    cx, cy = F.col(x), F.col(y)
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(cx).alias("sx"),
        F.sum(cy).alias("sy"),
        F.sum(cx * cx).alias("sxx"),
        F.sum(cx * cy).alias("sxy"),
        F.min(cx).alias("x_min"),
        F.max(cx).alias("x_max"),
    ]


def summed_moment_aggregates() -> list[Column]:
    """Re-aggregate the columns of :func:`moment_aggregates` over a union of groups."""
    return [
        F.sum("n").alias("n"),
        F.sum("sx").alias("sx"),
        F.sum("sy").alias("sy"),
        F.sum("sxx").alias("sxx"),
        F.sum("sxy").alias("sxy"),
        F.min("x_min").alias("x_min"),
        F.max("x_max").alias("x_max"),
    ]


def fit_from_moments(df: DataFrame) -> DataFrame:
    """Replace moment columns by ``intercept`` and ``slope`` (keeps ``n``)."""
    n = F.col("n").cast("double")
    mean_x = F.col("sx") / n
    mean_y = F.col("sy") / n
    sxx_c = F.col("sxx") - F.col("sx") * mean_x
    sxy_c = F.col("sxy") - F.col("sx") * mean_y
    slope = F.when(F.col("x_min") == F.col("x_max"), F.lit(0.0)).otherwise(F.try_divide(sxy_c, sxx_c))
    out = df.withColumn("slope", slope).withColumn("intercept", mean_y - F.col("slope") * mean_x)
    return out.drop("sx", "sy", "sxx", "sxy", "x_min", "x_max")


def predict(intercept: Column | str = "intercept", slope: Column | str = "slope", x: Column | str = X) -> Column:
    """Fitted value ``intercept + slope * x``."""
    return _col(intercept) + _col(slope) * _col(x)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
