"""Ingest of the dashboard's raw CSV files, landed as one row per line.

Each file's lowest-numbered line is its header; fields bind to columns by
header name, so files may order their columns freely or add unused ones.
Every step is a Spark column expression: a regular expression splits a line
into fields (double quotes enclose a field and are removed), anchored
patterns validate each value and ``try_*`` functions convert it, so a bad
value never fails the job -- it sends its line to the quarantine instead.
Dates and timestamps are rewritten to ISO form and cast to ``date`` and
wall-clock ``timestamp_ntz``, so no session time zone or daylight-saving rule
can shift or reject an hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Column names a dashboard file must carry, in their CSV spelling.
REQUIRED = ("day", "datetime_hourly", "hour", "Location", "energy", "energy_normalized", "t_f", "lmp", "total_lmp")

#: Spellings of a missing value in the landed files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "#N/A")

NUMERIC = ("energy", "energy_normalized", "t_f", "lmp", "total_lmp")

# one CSV field after its comma: a double-quoted run (quotes doubled inside) or anything up to the next comma;
# possessive, so that the length of a field never deepens the matcher's stack
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf",({_QUOTED}(?=,|$)|[^,]*+)"
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"
_US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_ISO_TS = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})$"
_US_TS = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
_INT = r"^[+-]?\d+(\.0+)?$"
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

TYPED_COLUMNS = (
    "file_name",
    "line_no",
    "day",
    "datetime_hourly",
    "hour",
    "location",
    "energy",
    "energy_normalized",
    "t_f",
    "lmp",
    "total_lmp",
)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed CSV files under ``path`` (a file, folder or glob) as ``file_name, line_no, line``.

    Each file is read whole (``wholetext``) so its lines keep their 1-based
    numbers; a file is one task, and many files spread over many tasks.
    Line breaks may be ``\n`` or ``\r\n``; a final line break adds no line.
    """
    return number_lines(spark.read.text(path, wholetext=True))


def number_lines(files: DataFrame) -> DataFrame:
    """Whole-file text rows (column ``value``) split into ``file_name, line_no, line``."""
    named = files.select(F.input_file_name().alias("file_name"), F.col("value"))
    body = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    lines = named.select("file_name", F.posexplode(F.split(body, r"\r?\n")).alias("i", "line"))
    return lines.select("file_name", (F.col("i") + 1).cast("bigint").alias("line_no"), "line")


def parse_time_columns(df: DataFrame, day: str = "day", hour_ts: str = "datetime_hourly") -> DataFrame:
    """Parse string ``day`` and ``datetime_hourly`` columns with the ingest's formats.

    Missing tokens and values that fit no format become NULL.
    """
    def parsed(c: str, parse) -> Column:
        v = F.col(c)
        return F.when(~v.isin(*MISSING_TOKENS), parse(v)).alias(c)

    return df.select(
        *[
            parsed(c, parse_date) if c == day else parsed(c, parse_timestamp) if c == hour_ts else F.col(c)
            for c in df.columns
        ]
    )


def raw_fields(line: Column) -> Column:
    """Array of the line's fields as written, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(f: Column) -> Column:
    """A field without its enclosing double quotes (doubled quotes inside become one)."""
    return F.when(
        f.rlike(f"^{_QUOTED}$"),
        F.regexp_replace(F.regexp_replace(f, r'^"|"$', ""), '""', '"'),
    ).otherwise(f)


def split_fields(line: Column) -> Column:
    """Array of the line's fields with enclosing quotes removed."""
    return F.transform(raw_fields(line), unquote)


def parse_date(v: Column) -> Column:
    """``yyyy-MM-dd`` or ``M/d/yyyy`` to a date; NULL when neither fits or the date is invalid."""
    iso = F.when(v.rlike(_ISO_DATE), v).when(v.rlike(_US_DATE), F.regexp_replace(v, _US_DATE, "$3-$1-$2"))
    return iso.try_cast("date")


def parse_timestamp(v: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss`` or ``M/d/yyyy H:mm`` to wall-clock ``timestamp_ntz``.

    The value is rewritten to ISO form and cast to ``timestamp_ntz``, which
    involves no time zone, so no hour is shifted or rejected.
    """
    iso = F.when(v.rlike(_ISO_TS), v).when(v.rlike(_US_TS), F.regexp_replace(v, _US_TS, "$3-$1-$2 $4:$5:00"))
    return iso.try_cast("timestamp_ntz")


def parse_hour(v: Column) -> Column:
    """Integer, optionally written with a ``.0`` fraction."""
    return F.when(v.rlike(_INT), F.regexp_replace(v, r"\.0+$", "")).try_cast("int")


def parse_number(v: Column) -> Column:
    """Signed decimal, exponent allowed."""
    return F.when(v.rlike(_DECIMAL), v).try_cast("double")


_PARSERS = {
    "day": parse_date,
    "datetime_hourly": parse_timestamp,
    "hour": parse_hour,
    "Location": lambda v: v,
    **{c: parse_number for c in NUMERIC},
}


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line with its typed values and, when rejected, a reason.

    Output: ``file_name, line_no, line, reason`` (NULL when the line loads) and
    the nine typed columns (NULL on rejected lines).  Headers are found with
    one aggregate per file (``min_by(line, line_no)``) and joined back; the
    header table has one row per file, which adaptive execution broadcasts.
    """
    headers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("_header_no"), F.min_by("line", "line_no").alias("_header")
    )
    headers = headers.select(
        F.col("file_name").alias("_hfile"), "_header_no", split_fields(F.col("_header")).alias("_names")
    )
    header_ok = F.lit(True)
    for name in REQUIRED:
        header_ok = header_ok & F.array_contains(F.col("_names"), name)
    joined = lines.join(headers, lines["file_name"] == headers["_hfile"]).where(
        F.col("line_no") != F.col("_header_no")
    )
    fields = joined.select(
        "file_name",
        "line_no",
        "line",
        header_ok.alias("_header_ok"),
        F.size("_names").alias("_width"),
        raw_fields(F.col("line")).alias("_fields"),
        *[F.array_position(F.col("_names"), name).alias(f"_i_{name}") for name in REQUIRED],
    )
    # Each stage names its results so every regular expression runs once per
    # value; Spark keeps a projection separate when its outputs are reused.
    out_names = {"Location": "location"}
    raw = fields.select(
        "file_name",
        "line_no",
        "line",
        "_header_ok",
        (F.size("_fields") != F.col("_width")).alias("_bad_width"),
        *[
            unquote(
                F.when(F.col(f"_i_{n}") > 0, F.try_element_at(F.col("_fields"), F.col(f"_i_{n}").cast("int")))
            ).alias(f"_r_{n}")
            for n in REQUIRED
        ],
    )
    parsed = raw.select(
        "file_name",
        "line_no",
        "line",
        "_header_ok",
        "_bad_width",
        *[F.col(f"_r_{n}").isin(*MISSING_TOKENS).alias(f"_m_{n}") for n in REQUIRED],
        *[_PARSERS[n](F.col(f"_r_{n}")).alias(f"_p_{n}") for n in REQUIRED],
    )
    reason = F.when(~F.col("_header_ok"), F.lit("header lacks a required column"))
    reason = reason.when(F.col("line") == "", F.lit("blank line"))
    reason = reason.when(F.col("_bad_width"), F.lit("field count differs from header"))
    for n in REQUIRED:
        reason = reason.when(~F.col(f"_m_{n}") & F.col(f"_p_{n}").isNull(), F.lit(f"bad {n}"))
    # The verdict is produced by a one-element generator: a filter on it (as in
    # typed_readings and quarantine) then stays above this step instead of
    # being pushed down with every parser inlined into its condition.
    judged = parsed.select("*", F.explode(F.array(reason)).alias("reason"))
    loaded = F.col("reason").isNull()
    return judged.select(
        "file_name",
        "line_no",
        "line",
        "reason",
        *[F.when(loaded & ~F.col(f"_m_{n}"), F.col(f"_p_{n}")).alias(out_names.get(n, n)) for n in REQUIRED],
    )


def typed_readings(classified: DataFrame) -> DataFrame:
    """Loaded lines as typed rows: ``file_name, line_no`` and the nine columns."""
    return classified.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected lines, raw text unchanged: ``file_name, line_no, line, reason``."""
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def file_report(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Per file: whether the header names every required column, and data lines loaded and rejected."""
    per_file = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("loaded"),
    )
    headers = lines.groupBy("file_name").agg(F.min_by("line", "line_no").alias("_header"))
    ok = F.lit(True)
    names = split_fields(F.col("_header"))
    for name in REQUIRED:
        ok = ok & F.array_contains(names, name)
    heads = headers.select("file_name", ok.alias("header_ok"))
    joined = heads.join(per_file, "file_name", "left")
    data_lines = F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint")
    loaded = F.coalesce(F.col("loaded"), F.lit(0)).cast("bigint")
    return joined.select("file_name", "header_ok", data_lines.alias("data_lines"), loaded.alias("loaded"), (data_lines - loaded).alias("rejected"))


def write_ingest(classified: DataFrame, readings_path: str, quarantine_path: str) -> None:
    """Write the typed table (partitioned by ``day``) and the quarantine table.

    Batch semantics: the outputs are replaced as a whole, so rerunning the job
    on the same lines leaves both tables unchanged and loads each file once.
    The classification is persisted while both tables are written so the
    lines are parsed once.
    """
    classified = classified.persist()
    try:
        typed_readings(classified).write.mode("overwrite").partitionBy("day").parquet(readings_path)
        quarantine(classified).write.mode("overwrite").parquet(quarantine_path)
    finally:
        classified.unpersist()
