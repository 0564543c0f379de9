"""Physical plans: Python only where archives are unpacked, pruned scans,
partial aggregation and no parsing repeated inside pushed filters."""

from __future__ import annotations

import pytest

from catchflow.operators.notes import check_reasons
from catchflow import jobs
from catchflow.sources.tables import read_table
from catchflow.plans import transactions

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(
    "name",
    ["final_notes_monthly", "parse_dates_utc", "late_lines_report", "note_files_monthly",
     "report_to_monthly", "domestic_report_monthly", "scan_mixed_csv", "validate_report_files"],
)
def test_no_python_outside_archives(spark, folder, name):
    plan = physical(getattr(jobs, name)(spark, folder))
    assert "MapInArrow" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_notes_are_checked_without_python(spark, folder):
    plan = physical(check_reasons(read_table(spark, folder, "landing_notes")))
    assert "rlike" in plan.lower() and not any(node in plan for node in ("MapInArrow", *PYTHON_NODES))


def test_archives_use_one_arrow_map(spark, folder):
    plan = physical(transactions.transactions_monthly(read_table(spark, folder, "landing_archives")))
    assert plan.count("MapInArrow") == 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_flagship_scan_is_pruned_and_aggregates_partially(spark, folder):
    plan = physical(transactions.final_notes_monthly(read_table(spark, folder, "landing_notes")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    for column in ("remark", "vessel_id", "species", "received_at"):
        assert column not in scan
    assert "partial_sum" in plan


def test_command_line_runs_a_job_and_the_merge(spark, folder, work_dir):
    from catchflow.__main__ import JOB_NAMES, main
    from catchflow.plans.merge import read_merged_totals

    assert "final_notes_monthly" in JOB_NAMES and "publish_reports" in JOB_NAMES
    assert main(["run", "final_notes_monthly", folder, "--out", f"{work_dir}/monthly"]) == 0
    written = spark.read.parquet(f"{work_dir}/monthly")
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, jobs.final_notes_monthly(spark, folder).collect()))
    assert main(["merge-archives", folder, "--table", f"{work_dir}/merged"]) == 0
    assert read_merged_totals(spark, f"{work_dir}/merged").count() > 0
