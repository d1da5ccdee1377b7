"""Approximate and sampled jobs against exact answers computed from the same rows."""

import bisect
import math

import pytest
from pyspark.sql import functions as F

from loadscope.functions.missing import present
from loadscope.plans import jobs
from loadscope.sources.tables import read_readings


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def _loads(spark, folder, zones=None, in_range=False):
    df = read_readings(spark, folder)
    if in_range:
        df = df.where(F.col("day").between("2021-01-01", "2021-12-31"))
    df = df.where(F.col("location").isNotNull() & present("energy"))
    if zones:
        df = df.where(F.col("location").isin(*zones))
    out = {}
    for r in df.select("location", "energy").collect():
        out.setdefault(r.location, []).append(r.energy)
    return {k: sorted(v) for k, v in out.items()}


def _rank_range(values, v):
    """1-based ranks that value ``v`` occupies in the sorted list."""
    return bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)


def test_approx_load_quantiles_rank_error(spark, folder):
    loads = _loads(spark, folder)
    got = jobs.approx_load_quantiles(spark, folder).collect()
    assert {r.location for r in got} == set(loads)
    for r in got:
        vals = loads[r.location]
        n = len(vals)
        lo, hi = _rank_range(vals, r.energy)
        target_lo = math.floor(r.quantile * n - 0.01 * n)
        target_hi = math.ceil(r.quantile * n + 0.01 * n)
        assert lo <= target_hi and hi >= target_lo, (r, n, lo, hi)


def test_approx_duration_curve_position_error(spark, folder):
    loads = _loads(spark, folder, ("VT", "NEMA"), in_range=True)
    got = jobs.approx_duration_curve(spark, folder).collect()
    assert len(got) == 101 * len(loads)
    for r in got:
        vals = loads[r.location]
        n, peak = len(vals), vals[-1]
        v = r.pct_of_peak * peak
        lo, hi = _rank_range(vals, v * (1 + 1e-12) if v < 0 else v)
        # descending 0-based positions held by v: n - hi .. n - lo
        target = r.ldc_index * (n - 1)
        assert (n - hi) - 0.01 * n - 1e-9 <= target <= (n - lo) + 0.01 * n + 1e-9, (r, n)


def test_approx_distinct_points(spark, folder):
    exact = (
        read_readings(spark, folder)
        .where(F.col("location").isNotNull() & F.col("day").isNotNull())
        .groupBy("location", "day")
        .agg(F.countDistinct("point_id").alias("n"))
    )
    got = {(r.location, r.day): r.approx_points for r in jobs.approx_distinct_points(spark, folder).collect()}
    errors = [abs(got[(r.location, r.day)] - r.n) / r.n for r in exact.collect()]
    assert len(errors) == len(got)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_sample_is_a_reproducible_bernoulli_subset(spark, folder):
    population = (
        read_readings(spark, folder)
        .where(F.col("day").between("2021-01-01", "2021-12-31") & present("t_f") & present("energy_normalized"))
        .select("location", "t_f", "energy_normalized")
    )
    n_pop = population.count()
    a = jobs.sample_demand_points(spark, folder).collect()
    b = jobs.sample_demand_points(spark, folder).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    bound = 5 * math.sqrt(0.01 * 0.99 * n_pop)
    assert abs(len(a) - 0.01 * n_pop) <= bound
    pop = {}
    for r in population.collect():
        pop[tuple(r)] = pop.get(tuple(r), 0) + 1
    for r in a:
        assert pop.get(tuple(r), 0) > 0
        pop[tuple(r)] -= 1
