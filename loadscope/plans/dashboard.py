"""The dashboard refresh: five outputs over one chosen day range.

One range filter feeds all five outputs.  With ``persist=True`` the filtered,
column-pruned readings are cached once, so the five actions that render the
outputs scan the table once instead of five times.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope import DEFAULT_ZONES
from loadscope.functions.missing import nan_to_null
from loadscope.operators import demand, duration, heatmaps, readings as rd
from loadscope.sources.tables import read_readings

_COLUMNS = (
    "point_id",
    "location",
    "day",
    "datetime_hourly",
    "hour",
    "energy",
    "energy_normalized",
    "t_f",
    "lmp",
)


@dataclass
class Dashboard:
    rows: DataFrame
    lines: DataFrame
    aligned_duration_curves: DataFrame
    cells: DataFrame

    @property
    def load_series(self) -> DataFrame:
        return rd.load_series(self.rows)

    @property
    def demand_overlay(self) -> DataFrame:
        return demand.demand_overlay(self.rows, self.lines)

    @property
    def temperature_heatmap(self) -> DataFrame:
        return self.cells.select("hour", "day", F.col("mean_t_f").alias("value")).dropna()

    @property
    def price_heatmap(self) -> DataFrame:
        return self.cells.select("hour", "day", F.col("mean_lmp").alias("value")).dropna()

    def outputs(self) -> dict[str, DataFrame]:
        return {
            "load_series": self.load_series,
            "demand_overlay": self.demand_overlay,
            "aligned_duration_curves": self.aligned_duration_curves,
            "temperature_heatmap": self.temperature_heatmap,
            "price_heatmap": self.price_heatmap,
        }


def refresh(readings: DataFrame, start, end, zones=DEFAULT_ZONES, persist: bool = False, origin=None) -> Dashboard:
    """All five outputs for ``start..end`` (both included) from one range filter.

    The bounds are dates, or slider positions counted in days from ``origin``.
    """
    base = rd.filter_days(readings, start, end, origin).select(*_COLUMNS)
    if persist:
        base = base.persist(StorageLevel.MEMORY_AND_DISK)
    return Dashboard(
        rows=base,
        lines=demand.fitted_lines(base, zones),
        aligned_duration_curves=duration.align_duration_curves(duration.load_duration_curve(base, zones), *zones[:2]),
        cells=heatmaps.zone_heatmaps(base.where(F.col("location") == "NEMA")),
    )


LONG_SCHEMA = (
    "output string, series string, kind string, point_id bigint, at timestamp_ntz, "
    "day date, hour int, position bigint, x double, y double"
)


def long_row(output: str, **values) -> F.Column:
    """One row of the long table; columns not named are NULL."""
    fields = [f.split() for f in LONG_SCHEMA.split(", ")]
    return F.struct(*[F.lit(values.get(name, output if name == "output" else None)).cast(kind).alias(name) for name, kind in fields])


def observed_rows(rows: DataFrame) -> DataFrame:
    """The load series and the observed points of the demand chart, in one pass."""
    load = long_row("load_series", series=F.col("location"), point_id=F.col("point_id"), at=F.col("datetime_hourly"), y=nan_to_null("energy"))
    point = long_row("demand_overlay", series=F.col("location"), kind="observed", x=nan_to_null("t_f"), y=nan_to_null("energy_normalized"))
    return rows.select(F.inline(F.array(load, point)))


def fitted_rows(lines: DataFrame) -> DataFrame:
    """The fitted lines of the demand chart."""
    name = F.concat("location", F.lit(" Fit"))
    return lines.select(F.inline(F.array(long_row("demand_overlay", series=name, kind="fitted", x=F.col("t_f"), y=F.col("fitted")))))


def heatmap_rows(cells: DataFrame) -> DataFrame:
    """Both heat maps, in one pass over their common cells."""
    maps = {"temperature_heatmap": "mean_t_f", "price_heatmap": "mean_lmp"}
    rows = [long_row(name, series="NEMA", day=F.col("day"), hour=F.col("hour"), y=F.col(mean)) for name, mean in maps.items()]
    return cells.select(F.inline(F.array(*rows))).where("y is not null")


def as_long(board: Dashboard) -> DataFrame:
    """The five outputs stacked in one long table, tagged by ``output``.

    Columns: ``output, series, kind, point_id, at, day, hour, position, x, y``;
    each output fills the ones its chart uses (the load line: ``series`` zone,
    ``at``, ``y`` load; the demand chart: ``series``, ``kind``, ``x`` temperature,
    ``y``; the duration curves: ``series`` zone, ``position``, ``x`` index,
    ``y`` share of peak; the heat maps: ``day``, ``hour``, ``y`` mean).
    """
    curve = long_row("aligned_duration_curves", series=F.col("location"), position=F.col("position"), x=F.col("ldc_index"), y=F.col("pct_of_peak"))
    curves = duration.melt_duration_curves(board.aligned_duration_curves).select(F.inline(F.array(curve)))
    return observed_rows(board.rows).union(fitted_rows(board.lines)).union(curves).union(heatmap_rows(board.cells))


def refresh_long(spark: SparkSession, folder: str, start="2021-01-01", end="2021-12-31") -> DataFrame:
    """The five dashboard outputs for ``start..end`` as one tagged long table (see :func:`as_long`)."""
    return as_long(refresh(read_readings(spark, folder), start, end))
