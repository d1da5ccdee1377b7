"""Every batch job against its reference SQL, run by DuckDB over the same tables."""

import duckdb
import pytest

from loadscope.plans import jobs
from loadscope.plans.reference_sql import all_reference_sql
from tests.compare import rows_match

TABLES = ("readings", "load_zones", "metering_points", "range_requests", "reading_lines")
SQL = all_reference_sql()


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    con = _duck(folder)
    rel = con.sql(SQL[name])
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    ok, msg = rows_match(df.collect(), rel.fetchall())
    assert ok, msg
