"""Parquet table readers.

Tables live as ``<folder>/<name>.parquet``.  Readers only build a plan: the
later range and zone filters are pushed into the Parquet scan, and only the
columns an analysis uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadscope.functions.missing import nan_as_null, MEASURES

READING_COLUMNS = (
    "point_id",
    "location",
    "day",
    "datetime_hourly",
    "hour",
    "energy",
    "energy_normalized",
    "t_f",
    "lmp",
    "total_lmp",
    "loaded_at",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings exactly as delivered: repeats kept, NaN kept as NaN."""
    return read_table(spark, folder, "readings").select(*READING_COLUMNS)


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with NaN measures turned into NULL, the form every analysis uses."""
    return nan_as_null(read_raw_readings(spark, folder), MEASURES)
