"""Bent, outlier-resistant and delayed responses, and sketched curves, against plain searches over made-up readings."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadscope.operators import quality, requests
from loadscope.plans import jobs

PAIRS = "location string, t_f double, energy_normalized double"


def pairs_by_zone(rows):
    zones = {}
    for r in rows:
        if r.location is not None and all(v is not None and v == v for v in (r.t_f, r.energy_normalized)):
            zones.setdefault(r.location, []).append((r.t_f, r.energy_normalized))
    return {zone: np.array(v).T for zone, v in zones.items()}


def odd_pairs(spark):
    """One pair, one temperature, one temperature on either side, few pairs, missing values."""
    draw = np.random.default_rng(7)
    rows = [("one", 50.0, 1.0), ("same", 61.5, 1.0), ("same", 61.5, 2.0), ("same", 61.5, 9.0), ("two", 30.0, 1.0), ("two", 90.0, 2.0), ("two", 90.0, 4.0)]
    rows += [("bent", float(t), float(2 + 0.1 * max(55 - t, 0) + 0.3 * max(t - 55, 0) + e)) for t, e in zip(draw.uniform(10, 100, 500), draw.normal(0, 0.1, 500))]
    rows += [("few", float(t), float(y)) for t, y in draw.normal(60, 20, (9, 2))]
    rows += [(None, 1.0, 1.0), ("one", None, 1.0), ("one", 3.0, float("nan"))]
    return spark.createDataFrame(rows, PAIRS)


@pytest.fixture(scope="module")
def all_pairs(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/odd/readings.parquet").select("location", "t_f", "energy_normalized")
    return table.union(odd_pairs(spark)).cache()


def absolute_error(t, y, intercept, slope):
    return np.abs(y - intercept - slope * t).sum()


def test_gaps_against_a_walk_over_all_hours(spark):
    """Points with single hours, whole days and several days missing, up to the ends of a day."""
    draw = np.random.default_rng(4)
    rows, expected = [], set()
    start = dt.datetime(1969, 12, 30)
    for point in range(60):
        hours = np.arange(draw.integers(0, 30), draw.integers(60, 150))
        spell = np.repeat(draw.integers(0, 3, 150), draw.choice([1, 7, 24, 40]))[hours]  # 0: no row, 1: no load, 2: a load
        came = [(int(h), int(k)) for h, k in zip(hours, spell, strict=True) if k]
        rows += [(point, start + dt.timedelta(hours=h, minutes=5), 0.0 if k == 2 else float("nan")) for h, k in came]
        loads, run = dict(came), []
        for h in range(came[0][0], came[-1][0] + 2) if came else []:
            if loads.get(h) != 2 and h <= came[-1][0]:
                run.append(h)
            elif run:
                expected.add((point, *(start + dt.timedelta(hours=x) for x in (run[0], run[-1])), len(run), sum(x in loads for x in run)))
                run = []
    df = spark.createDataFrame(rows, "point_id long, datetime_hourly timestamp_ntz, energy double")
    got = [tuple(r) for r in quality.point_load_gaps(df.unionAll(df)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_requested_curves_against_exact_places(spark, data_dir, table):
    folder = f"{data_dir}/{table}"
    checked = requests.validate_requests(spark.read.parquet(f"{folder}/range_requests.parquet")).where("valid").collect()
    readings = spark.read.parquet(f"{folder}/readings.parquet").where("energy is not null and not isnan(energy) and day is not null")
    by_zone = {}
    for r in readings.select("location", "day", "energy").collect():
        by_zone.setdefault(r.location, []).append((r.day, r.energy))
    got = {}
    for r in jobs.range_request_duration_curves(spark, folder).collect():
        got.setdefault((r.request_id, r.location), []).append((r.ldc_index, r.energy, r.pct_of_peak))
    wanted = 0
    for request in checked:
        for zone in request.zones:
            loads = -np.sort([-e for day, e in by_zone.get(zone, []) if request.start_day <= day <= request.end_day])
            if not len(loads):
                continue
            wanted += 1
            curve = sorted(got[request.request_id, zone])
            assert [i for i, _, _ in curve] == [k / 100 for k in range(101)]
            assert all(a[1] >= b[1] for a, b in zip(curve, curve[1:]))
            for index, energy, share in curve:
                first, last = np.searchsorted(-loads, -energy), np.searchsorted(-loads, -energy, side="right") - 1
                place = index * (len(loads) - 1)
                assert first <= last and first - 0.01 * len(loads) - 1 <= place <= last + 0.01 * len(loads) + 1
                assert share == (energy / loads[0] if loads[0] else None)
    assert wanted == len(got) > 0


def test_shared_ranges_are_answered_once(spark, data_dir):
    """A thousand copies of a request add rows to the last join only."""
    folder = f"{data_dir}/sf0.01"
    asked = requests.requested_ranges(spark.read.parquet(f"{folder}/range_requests.parquet"))
    copies = asked.withColumn("request_id", F.explode(F.sequence(F.lit(1), F.lit(1000))))
    assert requests.range_days(copies).count() == requests.range_days(asked).count()
