"""Reference SQL for the batch jobs, one ``sql/<job>.sql`` file per job.

Each file states, in plain SQL over the raw tables (``readings``,
``load_zones``, ``metering_points``, ``range_requests``, ``reading_lines``), what the job of the
same name in :mod:`loadscope.plans.jobs` returns.  The tests run both and
compare.  The SQL is written for DuckDB (``QUALIFY``, ``nullif(x, 'nan')``,
list functions) and is a specification, not an execution path.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
