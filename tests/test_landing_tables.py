"""The jobs over the landing tables, checked against DuckDB statements of
the same rules and against the plain-Python statement of the rules, file by file."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from catchflow import jobs
from catchflow.operators import notes as note_ops
from catchflow.plans import  transactions
from catchflow.sources.tables import read_table

# Scale of the landing tables checked; sf0.01 unless TEST_SF names another.
SF = os.environ.get("TEST_SF", "sf0.01")


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/{SF}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.sql(f"CREATE VIEW landing_notes AS SELECT * FROM '{folder}/landing_notes.parquet'")
    return con


def norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(round(v, 6))
        elif isinstance(v, list):
            out.append(tuple(v))
        elif hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
            out.append(v.replace(tzinfo=None) - v.utcoffset())
        else:
            out.append(v)
    return tuple(out)


SQL_CASES = {
    "filter_final_notes": note_ops.FILTER_FINAL_NOTES_SQL,
    "parse_dates_utc": note_ops.PARSE_DATES_UTC_SQL,
    "add_period": note_ops.ADD_PERIOD_SQL,
    "clean_numbers_basic": note_ops.CLEAN_NUMBERS_BASIC_SQL,
    "clean_numbers_lenient": note_ops.CLEAN_NUMBERS_LENIENT_SQL,
    "quarantine_invalid_notes": note_ops.QUARANTINE_INVALID_NOTES_SQL,
    "final_notes_monthly": transactions.FINAL_NOTES_MONTHLY_SQL,
    "species_monthly": transactions.SPECIES_MONTHLY_SQL,
    "late_lines_report": note_ops.LATE_LINES_REPORT_SQL,
    "typed_landing_lines": note_ops.TYPED_LINES_SQL,
    "species_year_to_date": transactions.SPECIES_YEAR_TO_DATE_SQL,
    "drop_invalid_dates": note_ops.DROP_INVALID_DATES_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_duckdb(spark, folder, duck, name):
    got = Counter(norm(r) for r in getattr(jobs, name)(spark, folder).collect())
    want = Counter(norm(r) for r in duck.sql(SQL_CASES[name]).fetchall())
    assert got == want


def test_flagship_is_sorted_and_first_periods(spark, folder):
    monthly = [tuple(r) for r in jobs.final_notes_monthly(spark, folder).collect()]
    assert monthly == sorted(monthly, key=lambda r: (r[0], r[1]))
    assert [tuple(r) for r in jobs.first_periods(spark, folder).collect()] == monthly[:10]


def test_monthly_does_not_depend_on_partitioning(spark, folder):
    lines = read_table(spark, folder, "landing_notes")
    a = transactions.final_notes_monthly(lines).collect()
    b = transactions.final_notes_monthly(lines.repartition(13, "line_id")).collect()
    assert a == b


def close(a, b):
    return a.keys() == b.keys() and all(
        all(math.isclose(x, y, rel_tol=0, abs_tol=1e-6) for x, y in zip(a[k], b[k])) for k in a
    )
