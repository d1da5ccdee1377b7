"""Raw CSV-line ingest against an independent Python parser on made-up files."""

import csv
import datetime as dt
import re

from loadscope.sources import csv_lines

REQUIRED = csv_lines.REQUIRED
MISSING = {"", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "#N/A"}

# Every line below is made up for the test, including the deliberately broken ones.
FILES = {
    "a.csv": [
        "day,datetime_hourly,hour,Location,energy,energy_normalized,t_f,lmp,total_lmp",
        "2021-03-14,2021-03-14 02:00:00,2,NEMA,100.5,0.5,30.1,20,2010",
        '3/14/2021,3/14/2021 3:00,3.0,"NEMA",1e2,NA,29,-5.5,N/A',
        "2021-03-14,2021-03-14T04:00:00,4,NEMA,,,,,",
        "",
        "not a date,2021-03-14 05:00:00,5,NEMA,1,1,1,1,1",
        "2021-03-14,2021-03-14 06:00:00,6,NEMA,1,1,1",
        "2021-03-14,2021-03-14 07:00:00,7,NEMA,abc,1,1,1,1",
        "2021-02-30,2021-03-14 08:00:00,8,NEMA,1,1,1,1,1",
        "2021-03-14,24/13/2021 99:00,9,NEMA,1,1,1,1,1",
        "2021-03-14,2021-03-14 10:00:00,10.5,NEMA,1,1,1,1,1",
        "2021-03-14,2021-03-14 10:00:00,10,NEMA,1,1,1,1,1,extra",
        "2021-03-14,2021-03-14 11:00:00,11,null,+2.5,.5,-3,1E-2,7",
        ",2021-03-14 12:00:00,12,NEMA,1,1,1,1,1",
    ],
    "b.csv": [
        "lmp,note,Location,total_lmp,t_f,day,energy,hour,energy_normalized,datetime_hourly",
        '30,"revised, final",VT,300,40.5,1/2/2022,10,0,0.1,1/2/2022 0:00',
        "31,plain, VT,310,41,2022-01-02,11,1,0.2,2022-01-02 01:00:00",
        '32,"x",VT,320,NaN,2022-01-02,12,2,0.3,2022-01-02 02:00:00',
        '33,"' + "long, " * 20_000 + '",VT,330,NaN,2022-01-02,13,3,0.4,2022-01-02 03:00:00',
    ],
    "c.csv": [
        "day,datetime_hourly,hour,energy,energy_normalized,t_f,lmp,total_lmp",
        "2021-01-01,2021-01-01 00:00:00,0,1,1,1,1,1",
    ],
}


def _date(v):
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        return dt.date.fromisoformat(v)
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", v)
    if m:
        return dt.date(int(m[3]), int(m[1]), int(m[2]))
    raise ValueError(v)


def _ts(v):
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})", v)
    if m:
        return dt.datetime(*map(int, m.groups()))
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})", v)
    if m:
        return dt.datetime(int(m[3]), int(m[1]), int(m[2]), int(m[4]), int(m[5]))
    raise ValueError(v)


def _hour(v):
    if not re.fullmatch(r"[+-]?\d+(\.0+)?", v):
        raise ValueError(v)
    return int(v.split(".")[0])


def _num(v):
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v):
        raise ValueError(v)
    return float(v)


PARSE = {"day": _date, "datetime_hourly": _ts, "hour": _hour, "Location": str}


def brute_force():
    typed, rejected = {}, set()
    for name, lines in FILES.items():
        header = next(csv.reader([lines[0]]))
        for no, line in enumerate(lines[1:], start=2):
            fields = next(csv.reader([line])) if line else [""]
            if not all(c in header for c in REQUIRED) or len(fields) != len(header):
                rejected.add((name, no))
                continue
            try:
                row = {}
                for c in REQUIRED:
                    v = fields[header.index(c)]
                    row[c] = None if v in MISSING else PARSE.get(c, _num)(v)
                typed[(name, no)] = row
            except ValueError:
                rejected.add((name, no))
    return typed, rejected


def test_ingest_matches_python_parser(spark):
    data = [(f, i + 1, line) for f, lines in FILES.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(data, "file_name string, line_no bigint, line string")
    classified = csv_lines.classify_lines(lines)
    typed = {(r.file_name, r.line_no): r for r in csv_lines.typed_readings(classified).collect()}
    quarantined = {(r.file_name, r.line_no): r for r in csv_lines.quarantine(classified).collect()}
    exp_typed, exp_rejected = brute_force()
    assert set(typed) == set(exp_typed)
    assert set(quarantined) == exp_rejected
    for key, row in exp_typed.items():
        got = typed[key]
        for c in REQUIRED:
            assert got[csv_lines.TYPED_COLUMNS[csv_lines.TYPED_COLUMNS.index(c.replace("Location", "location"))]] == row[c], (key, c)
    assert quarantined[("a.csv", 5)].line == ""
    assert quarantined[("c.csv", 2)].reason.startswith("header")
    report = {r.file_name: r for r in csv_lines.file_report(lines, classified).collect()}
    assert (report["c.csv"].header_ok, report["c.csv"].loaded, report["c.csv"].rejected) == (False, 0, 1)
    assert report["a.csv"].data_lines == 13


def test_landed_files_read_back_as_numbered_lines(spark, tmp_path):
    for name, lines in FILES.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n")
    got = csv_lines.read_csv_lines(spark, str(tmp_path))
    rows = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in got.collect()}
    expected = {(f, i + 1): line for f, lines in FILES.items() for i, line in enumerate(lines)}
    assert rows == expected
    typed = csv_lines.typed_readings(csv_lines.classify_lines(got)).count()
    assert typed == len(brute_force()[0])


def test_parse_time_columns(spark):
    df = spark.createDataFrame(
        [("2021-03-14", "2021-03-14 02:00:00"), ("1/2/2021", "1/2/2021 3:00"), ("NA", "not a date")],
        "day string, datetime_hourly string",
    )
    got = csv_lines.parse_time_columns(df).collect()
    assert got[0].day == dt.date(2021, 3, 14) and got[0].datetime_hourly == dt.datetime(2021, 3, 14, 2)
    assert got[1].day == dt.date(2021, 1, 2) and got[1].datetime_hourly == dt.datetime(2021, 1, 2, 3)
    assert got[2].day is None and got[2].datetime_hourly is None
