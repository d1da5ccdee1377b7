"""Physical plans: no Python evaluation, range filters pushed into the scan, no zone sorted in one task, one shuffle where one will do."""

import pytest

from loadscope.plans import dashboard, jobs

RANGE_JOBS = [
    "load_series", "demand_points", "zone_cost_totals", "cost_share", "cost_share_own_zone", "point_cost_share",
    "demand_model", "temperature_extent", "temperature_grid", "fit_lines", "demand_overlay", "demand_residuals",
    "demand_model_fit_quality", "demand_model_by_hour", "load_duration_curve", "aligned_duration_curves",
    "duration_curve_at_fractions", "hours_above_peak_share", "approx_duration_curve", "temperature_heatmap",
    "price_heatmap", "all_zone_heatmaps", "top_load_hours", "weekday_hour_load_profile",
]
WHOLE_TABLE_JOBS = [
    "fill_zone_mean", "monthly_zone_cost_totals", "demand_model_by_month", "demand_model_by_year",
    "demand_model_by_point", "approx_load_quantiles", "point_load_duration_curves", "zone_load_duration_curve",
    "daily_zone_summary", "monthly_zone_peaks", "zone_hourly_load", "approx_distinct_points", "dedupe_readings",
    "upsert_readings", "revised_readings", "check_reading_consistency", "point_zone_mismatch",
    "answer_range_requests", "range_request_demand_models", "range_request_heatmaps", "ingest_reading_files",
    "monthly_load_factor", "monthly_coincident_peak",
]


def _plan(spark, data_dir, name):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RANGE_JOBS + WHOLE_TABLE_JOBS)
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(spark, data_dir, name)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", RANGE_JOBS)
def test_range_filter_reaches_scan(spark, data_dir, name):
    plan = _plan(spark, data_dir, name)
    assert "GreaterThanOrEqual(day,2021-01-01)" in plan and "LessThanOrEqual(day,2021-12-31)" in plan


def test_zone_curve_never_sorts_a_whole_zone(spark, data_dir):
    plan = _plan(spark, data_dir, "load_duration_curve")
    assert "row_number()" not in plan and "_bucket" in plan


def test_hourly_load_reads_only_its_columns(spark, data_dir):
    plan = _plan(spark, data_dir, "zone_hourly_load")
    assert "lmp" not in plan and "t_f" not in plan


@pytest.mark.parametrize("name", ["upsert_readings", "revised_readings"])
def test_latest_deliveries_shuffle_once(spark, data_dir, name):
    assert _plan(spark, data_dir, name).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["fill_zone_mean", "cost_share_own_zone"])
def test_rows_are_not_shuffled_by_zone(spark, data_dir, name):
    """Even where Spark would broadcast nothing by itself."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Exchange hashpartitioning" not in _plan(spark, data_dir, name)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_dashboard_reads_the_readings_five_times(spark, data_dir):
    """Rows, fits and heat maps take one pass each, the curves two; counted in the plan as it ran."""
    df = dashboard.refresh_long(spark, f"{data_dir}/sf0.001")
    df.collect()
    final, _ = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")
    assert 0 < final.count("FileScan parquet") <= 5


def test_missing_loads_are_filled_without_frames_to_the_last_hour(spark, data_dir):
    """Such a frame is read anew for every hour of a point."""
    plan = _plan(spark, data_dir, "interpolate_missing_loads")
    assert "unboundedfollowing" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_gaps_are_ordered_by_day_not_hour(spark, data_dir):
    """A point's hours are packed into one row for each day before they are sorted."""
    plan = _plan(spark, data_dir, "point_load_gaps")
    assert "bit_or(" in plan and "max(has_load" not in plan


def test_requested_curves_do_not_merge_sketches_for_each_range(spark, data_dir):
    assert "kll_merge_agg" not in _plan(spark, data_dir, "range_request_duration_curves")
