"""Cases that once went wrong: chunk ends, large numbers, odd encodings, names."""

import io
import warnings
import zipfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from catchflow import jobs
from catchflow.operators.notes import split_quarantine
from catchflow.operators.reports import drop_header_rows, drop_unit_cells, drop_unknown_months
from catchflow.plans import  transactions
from catchflow.plans.merge import merge_new_archives, read_merged_totals
from catchflow.sinks.parts import read_parts, write_part
from catchflow.sources.files import read_files
from catchflow.sources.transactions import value_measure

HEAD = "Dokumenttype;Landingsdato;Rundvekt;Førstehandsverdi;Merknad\n"


def archive(spark, *members, year=2024):
    blob = io.BytesIO()
    with zipfile.ZipFile(blob, "w") as file, warnings.catch_warnings():
        warnings.simplefilter("ignore")  # about repeated names
        for name, text in members:
            file.writestr(name, text)
    return spark.createDataFrame([(1, year, bytearray(blob.getvalue()))], "archive_id bigint, archive_year int, content binary")


def test_exports_of_several_pieces_count_every_line(spark):
    # Made up: long remarks, so that 900 lines fill more than one piece.
    text = HEAD + f"0;2024-01-01;1;1;{'x' * 9999}\n" * 900
    daily = spark.createDataFrame([(1, bytearray((HEAD + "0;2024-01-01;1;1;\n").encode()))], "file_id bigint, content binary")
    found = transactions.exports_against_note_files(archive(spark, ("a.csv", text)), daily).collect()
    assert [(r.export_rows, r.file_rows, r.rows_diff) for r in found] == [(900, 1, 899)]


def report_table(spark, *contents):
    rows = [(n, "domestic", bytearray(c)) for n, c in enumerate(contents, 1)]
    return spark.createDataFrame(rows, "report_id bigint, feed string, content binary")


def test_publishing_twice_leaves_the_second_result(spark, data_root, work_dir):
    for size in ("sf0.01", "sf0.001"):
        jobs.sink_parquet(spark, f"{data_root}/{size}", out=f"{work_dir}/monthly")
        jobs.sink_csv(spark, f"{data_root}/{size}", out=f"{work_dir}/monthly-csv")
        jobs.publish_reports(spark, f"{data_root}/{size}", out=f"{work_dir}/reports")
    want = jobs.final_notes_monthly(spark, f"{data_root}/sf0.001").collect()
    assert sorted(spark.read.parquet(f"{work_dir}/monthly").collect()) == want
    header, *lines = [line for p in sorted(Path(f"{work_dir}/monthly-csv").glob("part-*")) for line in p.read_text().splitlines()]
    assert header == "year,month,rundvekt_tonn,forstehandsverdi_nok,rows" and len([x for x in lines if x != header]) == len(want)
    for feed in Path(f"{work_dir}/reports").glob("*.csv"):
        periods = [tuple(map(int, line.split(",")[:2])) for p in sorted(feed.glob("part-*")) for line in p.read_text().splitlines()[1:]]
        assert periods and periods == sorted(periods)


def test_quarantine_and_clean_table_make_up_the_input(spark, data_root, work_dir):
    lines = spark.read.parquet(f"{data_root}/sf0.001/landing_notes.parquet")
    failed, clean = split_quarantine(lines, f"{work_dir}/checked")
    assert failed.columns == [*lines.columns, "reasons"] and clean.columns == lines.columns
    assert failed.where("size(reasons) = 0").count() == 0 < failed.count()
    both = failed.drop("reasons").unionAll(clean)
    assert both.exceptAll(lines).count() == lines.exceptAll(both).count() == 0


def test_archives_without_a_kept_record_give_no_rows(spark, work_dir):
    arch = archive(spark, ("a.csv", HEAD + "5;2024-01-01;1;1;\n"))
    arch.write.parquet(f"{work_dir}/landing_archives.parquet")
    assert jobs.transactions_monthly(spark, work_dir, out=f"{work_dir}/out").count() == 0


def test_files_on_storage_become_table_rows(spark, work_dir):
    (Path(work_dir) / "notes").mkdir()
    (Path(work_dir) / "notes/day_2024-01-01.csv").write_text(HEAD + "0;2024-01-01;2;3;\n")
    (Path(work_dir) / "notes/fangst_2024.zip").write_bytes(archive(spark, ("a.csv", HEAD)).first().content)
    notes = read_files(spark, work_dir, "note_files")
    assert [tuple(r) for r in transactions.note_files_monthly(notes).collect()] == [(2024, 1, 2.0, 3.0, 1)]
    assert [r.archive_year for r in read_files(spark, work_dir, "landing_archives").collect()] == [2024]


def test_a_repeated_part_replaces_itself(spark, work_dir):
    assert read_parts(spark, f"{work_dir}/t", "k int").count() == 0
    for part, k in ((1, 5), (2, 6), (2, 7)):
        write_part(spark.createDataFrame([(k,)], "k int"), f"{work_dir}/t", part)
    assert sorted(tuple(r) for r in read_parts(spark, f"{work_dir}/t", "k int").collect()) == [(5, 1), (7, 2)]


def test_archives_are_merged_once_however_they_are_split(spark, work_dir):
    table = archive(spark, ("a.csv", HEAD + "0;2024-01-01;2;3;\n"))
    many = table.drop("archive_id").crossJoin(spark.range(10, 17).withColumnRenamed("id", "archive_id"))
    none = archive(spark, ("a.csv", HEAD + "5;2024-01-01;1;1;\n"))
    both = many.unionByName(none)
    assert merge_new_archives(spark, many.where("archive_id < 12"), work_dir + "/m") == 1
    last = merge_new_archives(spark, both, work_dir + "/m", at_once=2)
    assert last > 2 and merge_new_archives(spark, both, work_dir + "/m") == last
    assert [tuple(r)[1:] for r in read_merged_totals(spark, work_dir + "/m").collect()] == [(2024, 1, 14.0, 21.0, 7)]


def test_reports_below_a_folder_named_foreign(spark, work_dir):
    for name in ("a.csv", "utenland/b.csv"):
        (Path(work_dir) / "foreign-trade" / name).parent.mkdir(parents=True, exist_ok=True)
        (Path(work_dir) / "foreign-trade" / name).write_text("x")
    feeds = {r.path[-5:]: r.feed for r in read_files(spark, f"{work_dir}/foreign-trade", "landing_reports").collect()}
    assert feeds == {"a.csv": "domestic", "b.csv": "foreign"}


def test_yearly_outputs_are_stored_in_order(spark, data_root, work_dir):
    jobs.transactions_monthly(spark, f"{data_root}/sf0.01", out=work_dir)
    files = list(Path(work_dir).rglob("*.parquet"))
    assert files
    for file in files:
        stored = pq.read_table(file, columns=["year", "month"], partitioning=None).to_pylist()
        assert stored == sorted(stored, key=lambda r: (r["year"], r["month"]))


def test_files_without_a_value_column_are_worth_nothing(spark):
    # Made up: one file with values, of which one can't be read, and one without.
    heads = ["Landingsdato;Forstehandsverdi", "Landingsdato;Rundvekt"]
    bodies = ["2024-01-01;1 200,5\n2024-01-01;ca 5\n2024-01-01;\n", "2024-01-01;7\n2024-01-01;x\n"]
    rows = [(n, f"{head}\n{body}".encode()) for n, (head, body) in enumerate(zip(heads, bodies))]
    found = value_measure(spark.createDataFrame(rows, "file_id long, content binary")).orderBy("file_id", "record_no")
    assert [tuple(r) for r in found.collect()] == [
        (0, 1, "forstehandsverdi", 1200.5), (0, 2, "forstehandsverdi", None), (0, 3, "forstehandsverdi", 0.0),
        (1, 1, None, 0.0), (1, 2, None, 0.0),
    ]
