"""Batch jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder holding the ``*.parquet``
tables and returns a lazy ``DataFrame``; nothing runs until the caller acts
on it.  Range jobs default to the dashboard's selectable year, 2021.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope import DEFAULT_ZONES
from loadscope.operators import cost, demand, duration, heatmaps, point_loads, quality, readings as rd, requests, response, summary, zone_hours
from loadscope.sources import csv_lines
from loadscope.sources.calendar import day_calendar as _calendar
from loadscope.sources.tables import read_raw_readings, read_readings, read_table
from loadscope.streaming.jobs import upsert_batch

START, END = rd.DEFAULT_START, rd.DEFAULT_END


def _in_range(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return rd.filter_days(read_readings(spark, folder), start, end)


# ---- row-level views -------------------------------------------------------


def load_series(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Load over time for every zone in the range (the load line chart)."""
    return rd.load_series(_in_range(spark, folder, start, end))


def demand_points(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Temperature and normalized-load pairs of every row in the range (the demand scatter)."""
    return rd.demand_points(_in_range(spark, folder, start, end))


def day_calendar(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Selectable days with 0-based ordinals and month labels.

    The calendar addresses the ``day`` column of the readings in ``folder``;
    its rows depend only on the bounds.
    """
    return _calendar(spark, start, end)


def fill_zone_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with missing measures filled by their zone's mean over the whole table."""
    return rd.fill_zone_mean(read_raw_readings(spark, folder))


# ---- cost -------------------------------------------------------------------


def zone_cost_totals(spark: SparkSession, folder: str, start=START, end=END, zones=DEFAULT_ZONES) -> DataFrame:
    return cost.zone_cost_totals(_in_range(spark, folder, start, end), zones)


def cost_share(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return cost.cost_share(_in_range(spark, folder, start, end))


def cost_share_own_zone(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return cost.cost_share(_in_range(spark, folder, start, end), own_zone=True)


def point_cost_share(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return cost.point_cost_share(_in_range(spark, folder, start, end))


def monthly_zone_cost_totals(spark: SparkSession, folder: str) -> DataFrame:
    return cost.monthly_zone_cost_totals(read_readings(spark, folder))


# ---- demand -----------------------------------------------------------------


def demand_model(spark: SparkSession, folder: str, start=START, end=END, zones=DEFAULT_ZONES) -> DataFrame:
    return demand.fit_demand_model(_in_range(spark, folder, start, end), zones)


def temperature_extent(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return demand.temperature_extent(_in_range(spark, folder, start, end))


def temperature_grid(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return demand.temperature_grid(demand.temperature_extent(_in_range(spark, folder, start, end)))


def fit_lines(spark: SparkSession, folder: str, start=START, end=END, zones=DEFAULT_ZONES) -> DataFrame:
    rows = _in_range(spark, folder, start, end)
    model = demand.fit_demand_model(rows, zones)
    return demand.fit_lines(model, demand.temperature_grid(demand.temperature_extent(rows)))


def demand_overlay(spark: SparkSession, folder: str, start=START, end=END, zones=DEFAULT_ZONES) -> DataFrame:
    rows = _in_range(spark, folder, start, end)
    model = demand.fit_demand_model(rows, zones)
    lines = demand.fit_lines(model, demand.temperature_grid(demand.temperature_extent(rows)))
    return demand.demand_overlay(rows, lines)


def fit_lines_table(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return demand.fit_lines_table(fit_lines(spark, folder, start, end))


def demand_residuals(spark: SparkSession, folder: str, start=START, end=END, zones=DEFAULT_ZONES) -> DataFrame:
    rows = _in_range(spark, folder, start, end)
    return demand.demand_residuals(rows, demand.fit_demand_model(rows, zones))


def demand_model_fit_quality(spark: SparkSession, folder: str, start=START, end=END, zones=DEFAULT_ZONES) -> DataFrame:
    rows = _in_range(spark, folder, start, end)
    return demand.fit_quality(rows, demand.fit_demand_model(rows, zones))


def demand_model_holdout(
    spark: SparkSession,
    folder: str,
    train=("2021-01-01", "2021-12-31"),
    test=("2022-01-01", "2022-12-31"),
    zones=DEFAULT_ZONES,
) -> DataFrame:
    rows = read_readings(spark, folder)
    model = demand.fit_demand_model(rd.filter_days(rows, *train), zones)
    return demand.holdout_error(rd.filter_days(rows, *test), model)


def demand_model_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return demand.fit_by(read_readings(spark, folder), [F.col("location"), F.trunc("day", "month").alias("month")])


def demand_model_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return demand.fit_by(read_readings(spark, folder), [F.col("location"), F.year("day").alias("year")])


def demand_model_by_point(spark: SparkSession, folder: str) -> DataFrame:
    return demand.fit_by(read_readings(spark, folder), [F.col("point_id")])


def demand_model_by_hour(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return demand.fit_by(_in_range(spark, folder, start, end), [F.col("location"), F.col("hour")])


def sample_demand_points(spark: SparkSession, folder: str, start=START, end=END, seed: int = 17) -> DataFrame:
    return summary.sample_demand_points(_in_range(spark, folder, start, end), seed=seed)


# ---- duration curves --------------------------------------------------------


def load_duration_curve(spark: SparkSession, folder: str, start=START, end=END, zones=DEFAULT_ZONES) -> DataFrame:
    return duration.load_duration_curve(_in_range(spark, folder, start, end), zones)


def aligned_duration_curves(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return duration.align_duration_curves(load_duration_curve(spark, folder, start, end))


def melt_duration_curves(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return duration.melt_duration_curves(aligned_duration_curves(spark, folder, start, end))


def duration_curve_at_fractions(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return duration.curve_at_fractions(_in_range(spark, folder, start, end))


def hours_above_peak_share(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return duration.hours_above_peak_share(_in_range(spark, folder, start, end))


def approx_duration_curve(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return duration.approx_duration_curve(_in_range(spark, folder, start, end))


def approx_load_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return duration.approx_load_quantiles(read_readings(spark, folder))


def point_load_duration_curves(spark: SparkSession, folder: str) -> DataFrame:
    return duration.duration_curves(read_readings(spark, folder), ["point_id"], "energy")


def zone_load_duration_curve(spark: SparkSession, folder: str) -> DataFrame:
    hourly = summary.zone_hourly_load(read_raw_readings(spark, folder))
    return duration.duration_curves(hourly, ["location"], "total_energy")


# ---- heat maps --------------------------------------------------------------


def temperature_heatmap(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return heatmaps.temperature_heatmap(_in_range(spark, folder, start, end))


def price_heatmap(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return heatmaps.price_heatmap(_in_range(spark, folder, start, end))


def temperature_heatmap_wide(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return heatmaps.widen(temperature_heatmap(spark, folder, start, end))


def price_heatmap_wide(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return heatmaps.widen(price_heatmap(spark, folder, start, end))


def all_zone_heatmaps(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    return heatmaps.zone_heatmaps(_in_range(spark, folder, start, end))


# ---- summaries --------------------------------------------------------------


def daily_zone_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.daily_zone_summary(read_readings(spark, folder))


def monthly_zone_peaks(spark: SparkSession, folder: str) -> DataFrame:
    return summary.monthly_zone_peaks(read_readings(spark, folder))


def top_load_hours(spark: SparkSession, folder: str, start=START, end=END, k: int = 10) -> DataFrame:
    return summary.top_load_hours(_in_range(spark, folder, start, end), k)


def monthly_load_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Load factor (mean over peak hourly zone load) per zone and month, over current deliveries."""
    return summary.monthly_load_factor(summary.zone_hourly_load(read_raw_readings(spark, folder)))


def monthly_coincident_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's load and share at the monthly system peak hour, over current deliveries."""
    return summary.monthly_coincident_peak(summary.zone_hourly_load(read_raw_readings(spark, folder)))


def weekday_hour_load_profile(spark: SparkSession, folder: str, start=START, end=END) -> DataFrame:
    """Mean load per zone, weekday and hour of day over the range: the typical-week shape."""
    return summary.weekday_hour_profile(_in_range(spark, folder, start, end))


def zone_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    return summary.zone_hourly_load(read_raw_readings(spark, folder))


def approx_distinct_points(spark: SparkSession, folder: str) -> DataFrame:
    return summary.approx_distinct_points(read_readings(spark, folder))


# ---- delivery hygiene -------------------------------------------------------


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_readings(read_raw_readings(spark, folder))


def upsert_readings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.latest_per_key(read_raw_readings(spark, folder))


def revised_readings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.revised_readings(read_raw_readings(spark, folder))


def check_reading_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_reading_consistency(read_raw_readings(spark, folder), read_table(spark, folder, "load_zones"))


def point_zone_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.point_zone_mismatch(
        read_raw_readings(spark, folder), read_table(spark, folder, "metering_points")
    )


def point_load_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of hours without a load per metering point, to have them delivered again."""
    return quality.point_load_gaps(read_raw_readings(spark, folder))


def monthly_cost_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How far later deliveries changed each zone's monthly cost."""
    return cost.monthly_cost_restatement(read_raw_readings(spark, folder))


def zone_temperature_sensitivity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Slope of the demand model per zone and month next to that of a year earlier."""
    return demand.sensitivity_trend(demand_model_by_month(spark, folder))


def build_dashboard_table(spark: SparkSession, folder: str) -> DataFrame:
    """One clean row per load zone and hour, with the dashboard's columns."""
    return zone_hours.zone_hours(read_raw_readings(spark, folder), read_table(spark, folder, "load_zones"))


def interpolate_missing_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Each point's missing loads from the known hours before and after."""
    return point_loads.interpolate_missing_loads(read_raw_readings(spark, folder))


def point_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a point's load moved to a new level, as after rewiring or a wrong meter factor."""
    return point_loads.level_shifts(read_raw_readings(spark, folder))


# ---- response to temperature -------------------------------------------------


def demand_balance_point(spark: SparkSession, folder: str) -> DataFrame:
    """The temperature between heating and cooling load per zone, with a slope for either side."""
    return response.balance_points(read_raw_readings(spark, folder))


def outlier_resistant_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """Demand model per zone that wild readings hardly move."""
    return response.outlier_resistant_model(read_raw_readings(spark, folder))


def temperature_response_delay(spark: SparkSession, folder: str) -> DataFrame:
    """By how many hours each zone's load trails its temperature."""
    return response.response_delay(build_dashboard_table(spark, folder))


# ---- range requests ---------------------------------------------------------


def range_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    return requests.validate_requests(read_table(spark, folder, "range_requests"))


def answer_range_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.answer_cost_requests(read_table(spark, folder, "range_requests"), read_readings(spark, folder))


def range_request_demand_models(spark: SparkSession, folder: str) -> DataFrame:
    return requests.answer_model_requests(read_table(spark, folder, "range_requests"), read_readings(spark, folder))


def range_request_heatmaps(spark: SparkSession, folder: str) -> DataFrame:
    return requests.answer_heatmap_requests(read_table(spark, folder, "range_requests"), read_readings(spark, folder))


def range_request_duration_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid request's load-duration curves at 101 even shares of time."""
    return requests.answer_duration_curve_requests(read_table(spark, folder, "range_requests"), read_raw_readings(spark, folder))


# ---- raw CSV ingest ---------------------------------------------------------


def _classified(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, folder, "reading_lines")
    return lines, csv_lines.classify_lines(lines)


def ingest_reading_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings parsed from the raw CSV lines, bound by header name."""
    return csv_lines.typed_readings(_classified(spark, folder)[1])


def quarantine_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV lines the ingest rejects, with the first failed check."""
    return csv_lines.quarantine(_classified(spark, folder)[1])


def ingest_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: header check and counts of data lines loaded and rejected."""
    lines, classified = _classified(spark, folder)
    return csv_lines.file_report(lines, classified)


# ---- writers ----------------------------------------------------------------


def merge_readings_into_current(spark: SparkSession, folder: str, current_path: str, staging_path: str | None = None) -> None:
    """Merge the folder's readings into the current table at ``current_path``.

    Latest ``loaded_at`` per point-hour wins; only the months the input touches
    are rewritten, and merging the same input again leaves the table unchanged.
    Give each input a ``staging_path`` of its own, in shared storage: a run that
    stops while it overwrites the table is then completed by running it again
    with the same path.
    """
    upsert_batch(read_raw_readings(spark, folder), current_path, staging_path=staging_path)


def write_reading_files(spark: SparkSession, folder: str, readings_path: str, quarantine_path: str) -> None:
    """Parse the folder's raw CSV lines into a typed table partitioned by day, plus a quarantine."""
    csv_lines.write_ingest(_classified(spark, folder)[1], readings_path, quarantine_path)


def write_flagged_readings(spark: SparkSession, folder: str, quarantine_path: str) -> None:
    """Write readings failing the calendar or zone checks, and zone mismatches, to quarantine tables."""
    quality.write_quarantine(check_reading_consistency(spark, folder), f"{quarantine_path}/consistency")
    quality.write_quarantine(point_zone_mismatch(spark, folder), f"{quarantine_path}/point_zone")


def write_dashboard_table(spark: SparkSession, folder: str, table_path: str, quarantine_path: str) -> None:
    """Write the dashboard's table, and the readings without a known zone or hour to a quarantine."""
    build_dashboard_table(spark, folder).write.mode("overwrite").parquet(table_path)
    unplaced = zone_hours.without_zone_or_hour(read_raw_readings(spark, folder), read_table(spark, folder, "load_zones"))
    quality.write_quarantine(unplaced, quarantine_path)
