"""Tables that settle several sources: typed lines, report figures, exports
beside daily files, and everything published from one folder."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from catchflow.operators.notes import quarantine_invalid_notes, write_typed_lines
from catchflow.plans import transactions
from catchflow.plans.publish import publish_folder
from catchflow.sources.tables import read_table
from tests.test_files import CODED, REPORT, REPORT_MONTHLY, TX, TX_MONTHLY, archives, monthly_rows, note_files, zipped


def test_each_line_is_typed_or_rejected_once(spark, data_root, work_dir):
    lines = read_table(spark, f"{data_root}/sf0.001", "landing_notes")
    typed, rejected = write_typed_lines(lines.union(lines), work_dir)
    kept, failed = ([r.line_id for r in t.select("line_id").collect()] for t in (typed, rejected))
    assert len(kept) == len(set(kept)) and len(failed) == len(set(failed)) and not set(kept) & set(failed)
    assert set(kept) | set(failed) == {r.line_id for r in lines.select("line_id").collect()}
    assert set(failed) == {r.line_id for r in quarantine_invalid_notes(lines).select("line_id").collect()}
    assert rejected.columns == [*lines.columns, "reasons"]
    assert rejected.drop("reasons").exceptAll(lines).count() == 0


def test_typed_lines_of_one_month_read_only_its_folder(spark, data_root, work_dir):
    typed, _ = write_typed_lines(read_table(spark, f"{data_root}/sf0.001", "landing_notes"), work_dir)
    plan = typed.where("year = 2024 and month = 3")._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[(.*?)\]", plan)[1]
    assert "= 2024" in filters and "= 3" in filters


def test_exports_beside_files(spark):
    other = "Dokumenttype;Landingsdato;Rundvekt\n0;2024-02-03;0,1\n0;2024-03-03;4\n"
    exports = archives(spark, (2024, zipped(("a.csv", TX.encode()))), (2023, zipped(("b.csv", other.encode()))))
    files = note_files(spark, TX.encode(), TX.encode())
    found = sorted(tuple(r) for r in transactions.exports_against_note_files(exports, files).collect())
    assert found == [
        (2023, 12, 1, 1, 0, -2.5, -2.5, 0.0),
        (2024, 1, 2, 2, 0, 1200.5, 1200.5, 0.0),
        (2024, 2, 2, 1, 1, 10.1, 10.0, 0.1),
        (2024, 3, 1, 0, 1, 4.0, 0.0, 4.0),
    ]


def test_publishing_a_folder_twice_gives_the_same(spark, tmp_path):
    raw, out = tmp_path / "raw", tmp_path / "out"
    (raw / "foreign").mkdir(parents=True)
    (raw / "export_2024.zip").write_bytes(zipped(("a.csv", TX.encode())))
    # An export without any final note.
    (raw / "export_2019.zip").write_bytes(zipped(("a.csv", TX.replace("\n0;", "\n1;").encode())))
    (raw / "report.csv").write_bytes(CODED.encode())
    (raw / "foreign" / "report.csv").write_bytes(REPORT.encode())
    first = monthly_rows(publish_folder(spark, str(raw), str(out)), drop=())
    assert monthly_rows(publish_folder(spark, str(raw), str(out)), drop=()) == first
    assert [r[1:] for r in first if r[0] == "monthly_2024"] == TX_MONTHLY
    assert [r[1:] for r in first if r[0] == "landings_foreign_monthly"] == REPORT_MONTHLY
    assert {r[0] for r in first} == {"monthly_2024", "landings_no_monthly", "landings_foreign_monthly"}
    empty = spark.read.parquet(str(out / "monthly_2019.parquet"))
    assert empty.count() == 0 and empty.columns == ["year", "month", "rundvekt_tonn", "forstehandsverdi_nok", "rows"]


def test_a_later_delivery_can_withdraw_a_line(spark):
    # Made up: line 1 is corrected and line 2 cancelled in the second file.
    head = "Dokumentnummer;Linjenummer;Dokumenttype;Landingsdato;Rundvekt\n"
    first = head + "7;1;0;2024-01-02;10\n7;2;0;2024-01-02;20\n;1;0;2024-01-02;5\n;1;0;2024-01-02;5\n"
    files = note_files(spark, first.encode(), (head + " 7 ;1;0;2024-02-01;11\n7;2;3;2024-01-02;x\n").encode())
    files = files.withColumn("arrived_at", F.timestamp_seconds("file_id"))
    export = archives(spark, (2024, zipped(("a.csv", (head + "7;1;0;2024-01-02;99\n").encode()))))
    export = export.withColumn("published_at", F.timestamp_seconds(F.lit(0)))
    found = transactions.latest_landings_monthly(export, files).collect()
    assert [tuple(r) for r in found] == [(2024, 1, 10.0, 0.0, 2), (2024, 2, 11.0, 0.0, 1)]
