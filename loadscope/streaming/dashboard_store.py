"""Keep the dashboard's five outputs current as deliveries arrive, redoing only the days they touch.

The store holds the delivered rows by batch and day, and four small tables by day:
fit sums, temperature extents, load sketches and heat-map cells.  A batch adds its
rows and then replaces the days it touches in the small tables, worked out anew
from all rows of those days.  Both steps overwrite, so repeating a batch after a
stop neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope import DEFAULT_ZONES
from loadscope.functions.missing import drop_incomplete, nan_as_null
from loadscope.functions.regression import X, Y, fit_from_moments, moment_aggregates, summed_moment_aggregates
from loadscope.operators import demand, heatmaps, readings as rd, requests
from loadscope.plans import dashboard
from loadscope.streaming.jobs import run_stream

ROWS = "point_id long, location string, day date, datetime_hourly timestamp_ntz, hour int, energy double, energy_normalized double, t_f double, lmp double"


def _fit_sums(rows: DataFrame) -> DataFrame:
    pairs = drop_incomplete(rows.select("day", "location", X, Y), ["location", X, Y])
    return pairs.groupBy("day", "location").agg(*moment_aggregates())


def _extents(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(F.min(X).alias("t_min"), F.max(X).alias("t_max"))


#: The tables kept by day, and how each follows from the rows.
BY_DAY = {
    "fit_sums": _fit_sums,
    "extents": _extents,
    "sketches": lambda rows: requests.load_sketches(rows, ["day", "location"]),
    "cells": heatmaps.zone_heatmaps,
}


def _write_days(table: DataFrame, path: str, mode: str = "overwrite", replace: str = "dynamic") -> None:
    """Write by day; ``replace`` is ``dynamic`` for the days in ``table`` only, ``static`` for all of ``path``."""
    table.write.mode(mode).option("partitionOverwriteMode", replace).partitionBy("day").parquet(path)


def read_days(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A table of the store by name: one of :data:`BY_DAY`, or ``rows``."""
    empty = spark.createDataFrame([], ROWS)
    schema = BY_DAY[name](empty).schema if name in BY_DAY else empty.schema
    return spark.read.schema(schema).parquet(f"{store}/{name}").select(*schema.names)


def store_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Add one batch of readings; rows without a day belong to no dashboard and are left out."""
    spark = batch.sparkSession
    added = f"{store}/rows/batch={batch_id}"
    _write_days(nan_as_null(batch).where("day is not null").select(*spark.createDataFrame([], ROWS).columns).hint("rebalance", F.col("day")), added, replace="static")
    days = spark.read.schema(ROWS).parquet(added).select("day").distinct()
    touched = read_days(spark, store, "rows").join(F.broadcast(days), "day", "left_semi")  # reads the partitions of these days only
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for name, build in BY_DAY.items():  # one small file for each day
        _write_days(build(touched).repartition(tasks, "day"), f"{store}/{name}")


def run_dashboard_store(stream: DataFrame, store: str, checkpoint_dir: str, trigger=None) -> None:
    """Add every arriving batch to the store, resuming after a stop."""
    empty = stream.sparkSession.createDataFrame([], ROWS)
    for name, table in {"rows": empty, **{name: build(empty) for name, build in BY_DAY.items()}}.items():
        _write_days(table, f"{store}/{name}", "ignore")
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(lambda batch, batch_id: store_batch(batch, batch_id, store))
    run_stream(writer, trigger)


def stored_dashboard(spark: SparkSession, store: str, start, end, zones=DEFAULT_ZONES) -> DataFrame:
    """The outputs of ``start..end`` in the form of :func:`loadscope.plans.dashboard.as_long`.

    Instead of aligned curves, it has each zone's own duration curve at 101 even
    shares of time, as output ``duration_curves``.
    """
    tables = {name: rd.filter_days(read_days(spark, store, name), start, end) for name in ("rows", *BY_DAY)}
    sums = tables["fit_sums"].where(F.col("location").isin(list(zones))).groupBy("location").agg(*summed_moment_aggregates())
    extent = tables["extents"].agg(F.min("t_min").alias("t_min"), F.max("t_max").alias("t_max"))
    lines = demand.fit_lines(fit_from_moments(sums), demand.temperature_grid(extent))
    curves = requests.merged_curves(tables["sketches"].where(F.col("location").isin(list(zones))), ["location"])
    curve = dashboard.long_row("duration_curves", series=F.col("location"), position=F.col("position"), x=F.col("ldc_index"), y=F.col("pct_of_peak"))
    parts = [dashboard.fitted_rows(lines), curves.select(F.inline(F.array(curve))), dashboard.heatmap_rows(tables["cells"].where("location = 'NEMA'"))]
    found = dashboard.observed_rows(tables["rows"])
    for part in parts:
        found = found.union(part)
    return found
