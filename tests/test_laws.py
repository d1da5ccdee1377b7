"""Laws the jobs must keep on the real tables: shares sum to one, residuals to zero, curves never rise."""

import pytest
from pyspark.sql import functions as F

from loadscope.operators import duration, quality
from loadscope.plans import jobs
from loadscope.sources.tables import read_raw_readings, read_readings
from tests.compare import rows_match


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_own_zone_shares_sum_to_one(spark, folder):
    sums = (
        jobs.cost_share_own_zone(spark, folder)
        .where(F.col("energy_cost_pct").isNotNull())
        .groupBy("location")
        .agg(F.sum("energy_cost_pct").alias("s"))
        .collect()
    )
    assert sums and all(r.s == pytest.approx(1.0, abs=1e-9) for r in sums)


def test_point_shares_sum_to_one(spark, folder):
    sums = (
        jobs.point_cost_share(spark, folder)
        .where(F.col("share").isNotNull())
        .groupBy("location")
        .agg(F.sum("share").alias("s"))
        .collect()
    )
    assert sums and all(r.s == pytest.approx(1.0, abs=1e-9) for r in sums)


def test_residuals_sum_to_zero(spark, folder):
    for r in jobs.demand_residuals(spark, folder).groupBy("location").agg(F.sum("residual").alias("s"), F.count("*").alias("n")).collect():
        assert abs(r.s) <= 1e-9 * r.n


@pytest.mark.parametrize("name", ["load_duration_curve", "zone_load_duration_curve", "point_load_duration_curves"])
def test_curves_start_at_one_and_never_rise(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    key = df.columns[0]
    rows = df.orderBy(key, "position").collect()
    prev = {}
    for r in rows:
        k = r[key]
        if r.pct_of_peak is None:
            continue
        if r.position == 0 and r.pct_of_peak > 0:
            assert r.pct_of_peak == pytest.approx(1.0)
        if k in prev:
            assert r.pct_of_peak <= prev[k] + 1e-12
        prev[k] = r.pct_of_peak


def test_upsert_is_idempotent_and_order_free(spark, folder):
    raw = read_raw_readings(spark, folder)
    once = quality.latest_per_key(raw)
    assert rows_match(quality.latest_per_key(once).collect(), once.collect())[0]
    assert rows_match(quality.latest_per_key(raw.unionByName(raw)).collect(), once.collect())[0]
    shuffled = raw.repartition(7, F.rand(3))
    assert rows_match(quality.latest_per_key(shuffled).collect(), once.collect())[0]


def test_curve_does_not_depend_on_input_partitioning(spark, folder):
    rows = read_readings(spark, folder).where(F.col("day").between("2021-01-01", "2021-12-31"))
    a = duration.load_duration_curve(rows).collect()
    b = duration.load_duration_curve(rows.repartition(13, F.rand(5))).collect()
    ok, msg = rows_match(a, b)
    assert ok, msg
