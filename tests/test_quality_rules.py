"""Hand-worked results of delivery checks, peaks and totals on small made-up readings."""

import datetime as dt

from pyspark.sql import functions as F

from loadscope.operators import cost, quality, summary

SCHEMA = "point_id long, location string, day date, datetime_hourly timestamp_ntz, hour int, energy double, loaded_at timestamp"


def _readings(spark, rows):
    """Rows of (point, zone, hour of 2021-01-01, load, minute of arrival)."""
    day = dt.date(2021, 1, 1)
    made = [(p, z, day, dt.datetime(2021, 1, 1, h), h, e, dt.datetime(2021, 1, 2, 0, m)) for p, z, h, e, m in rows]
    return spark.createDataFrame(made, SCHEMA)


def test_peak_counts_ties_and_keeps_the_first_hour(spark):
    df = _readings(spark, [(1, "VT", 3, 5.0, 0), (2, "VT", 1, 5.0, 0), (1, "VT", 2, 4.0, 0), (3, "CT", 0, -1.0, 0)])
    got = {r.location: (r.peak_energy, r.first_peak_at.hour, r.n_peak_rows) for r in summary.monthly_zone_peaks(df).collect()}
    assert got == {"VT": (5.0, 1, 2), "CT": (-1.0, 0, 1)}


def test_top_hours_keep_every_tie_at_the_cut(spark):
    df = _readings(spark, [(p, "VT", p, e, 0) for p, e in enumerate([9.0, 8.0, 8.0, 8.0, 7.0])])
    got = sorted((r.rank, r.energy) for r in summary.top_load_hours(df, 2).collect())
    assert got == [(1, 9.0), (2, 8.0), (2, 8.0), (2, 8.0)]


def test_revisions_count_versions_and_copies(spark):
    df = _readings(spark, [(1, "VT", 0, 5.0, 0), (1, "VT", 0, 5.0, 0), (1, "VT", 0, 6.0, 9), (2, "VT", 0, 1.0, 0)])
    (row,) = quality.revised_readings(df).collect()
    assert (row.point_id, row.deliveries, row.versions, row.first_energy, row.last_energy) == (1, 3, 2, 5.0, 6.0)


def test_consistency_flags_each_fault_alone(spark):
    good = _readings(spark, [(1, "VT", 5, 1.0, 0)])
    bad = good.withColumn("hour", F.lit(24)).union(good.withColumn("location", F.lit("vt"))).union(good.withColumn("day", F.lit(None).cast("date")))
    zones = spark.createDataFrame([("VT",)], "zone string")
    got = sorted((r.day_ok, r.hour_ok, r.zone_ok) for r in quality.check_reading_consistency(good.union(bad), zones).collect())
    assert got == [(False, True, True), (True, False, True), (True, True, False)]


def test_totals_of_zone_names_with_special_characters(spark):
    names = ["a\\b", "it's", 'say "x"']
    df = spark.createDataFrame([(z, float(i)) for i, z in enumerate(names, 1)], "location string, total_lmp double")
    assert {r.location: r.total_cost for r in cost.zone_cost_totals(df, names).collect()} == dict(zip(names, [1.0, 2.0, 3.0]))


def test_sample_does_not_depend_on_partitions(spark):
    rows = [("VT", float(i % 50), float(i % 7)) for i in range(4000)]
    df = spark.createDataFrame(rows, "location string, t_f double, energy_normalized double")
    one, many = (sorted(map(tuple, summary.sample_demand_points(df.repartition(n), 0.1).collect())) for n in (1, 13))
    assert one == many and 250 < len(one) < 550
