"""Golden cases over small hand-made landing files.

All file contents below are made up for the tests; expected outputs were
traced by hand from the rules.
"""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from catchflow.plans import  transactions
from catchflow.sources.transactions import note_file_records

TS = datetime(2024, 1, 1)

# Made-up export lines: the header is padded, one weight is empty, one
# line is not a final note, one date is unreadable, one is from 2023.
TX = (
    " Dokumenttype (kode) ;Landingsdato;Rundvekt;Førstehandsverdi;Art\n"
    "0;2024-01-15;1 200,5;30 000;Torsk\n"
    "0;2024-01-20;;500,25;Sei\n"
    "1;2024-01-21;999;999;Torsk\n"
    "0;2024-02-01;10;;Hyse\n"
    "0;ukjent;7;7;Sei\n"
    "0;2023-12-31;-2,5;100;Torsk\n"
)
TX_MONTHLY = [(2023, 12, -2.5, 100.0, 1), (2024, 1, 1200.5, 30500.25, 2), (2024, 2, 10.0, 0.0, 1)]

# Made-up report with a two-line header, a placeholder, a unit cell, an
# empty cell and a totals row.
REPORT = (
    ";2023;2024;Endring\n"
    "Måned;Rundvekt (tonn);Rundvekt (tonn);%\n"
    "Januar;1 234,5;2 000;62\n"
    " FEBRUAR ;-;15,25;\n"
    "mars;7;;\n"
    "april;Rundvekt;3;\n"
    "Totalt;1 241,5;2 018,25;63\n"
)
REPORT_MONTHLY = [
    (2023, 1, 1234.5, 0.0, 1), (2023, 2, 0.0, 0.0, 1), (2023, 3, 7.0, 0.0, 1),
    (2024, 1, 2000.0, 0.0, 1), (2024, 2, 15.25, 0.0, 1), (2024, 3, 0.0, 0.0, 1), (2024, 4, 3.0, 0.0, 1),
]

# Made-up report with document and date columns.
CODED = (
    "Måned;Dokumenttype;Landingsdato;2024\n"
    "januar;0;2024-01-31;10\n"
    "januar;0;2024-01-31;5\n"
    "februar;1;2024-02-29;20\n"
    "mars;0;ukjent;30\n"
    "april;0;2019-09-09;40\n"
)


def note_files(spark: SparkSession, *contents: bytes):
    return spark.createDataFrame(
        [(i + 1, f"notes/{i}.csv", TS, c) for i, c in enumerate(contents)],
        "file_id bigint, path string, arrived_at timestamp, content binary",
    )


def zipped(*members: tuple[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def archives(spark: SparkSession, *rows: tuple[int, bytes]):
    return spark.createDataFrame(
        [(i + 1, f"archives/{year}/{i}.zip", year, TS, blob) for i, (year, blob) in enumerate(rows)],
        "archive_id bigint, path string, archive_year int, published_at timestamp, content binary",
    )


def report_files(spark: SparkSession, *rows: tuple[str, bytes]):
    return spark.createDataFrame(
        [(i + 1, f"reports/{i}.csv", feed, TS, c) for i, (feed, c) in enumerate(rows)],
        "report_id bigint, path string, feed string, uploaded_at timestamp, content binary",
    )


def monthly_rows(df, drop=("report_id",)):
    cols = [c for c in df.columns if c not in drop]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_note_file_monthly_golden(spark):
    got = monthly_rows(transactions.note_files_monthly(note_files(spark, TX.encode())))
    assert got == TX_MONTHLY


def test_note_file_without_value_column(spark):
    text = "\n".join(";".join(r.split(";")[:3]) for r in TX.splitlines()) + "\n"
    got = monthly_rows(transactions.note_files_monthly(note_files(spark, text.encode())))
    assert got == [(y, m, w, 0.0, n) for y, m, w, _, n in TX_MONTHLY]


def test_note_file_with_bom_and_crlf(spark):
    content = b"\xef\xbb\xbf" + TX.replace("\n", "\r\n").encode()
    assert monthly_rows(transactions.note_files_monthly(note_files(spark, content))) == TX_MONTHLY


def test_two_weight_aliases_earlier_alias_wins(spark):
    text = "Dokumenttype;Kvantum_rundvekt;Landingsdato;Rundvekt\n0;1;2024-01-01;5\n"
    got = monthly_rows(transactions.note_files_monthly(note_files(spark, text.encode())))
    assert got == [(2024, 1, 5.0, 0.0, 1)]


def test_missing_required_column_fails(spark):
    text = "Dokumenttype;Landingsdato\n0;2024-01-01\n"
    with pytest.raises(PySparkException):
        transactions.note_files_monthly(note_files(spark, text.encode())).collect()


def test_record_longer_than_header_fails(spark):
    text = "Dokumenttype;Landingsdato;Rundvekt\n0;2024-01-01;5;extra\n"
    with pytest.raises(PySparkException):
        transactions.note_files_monthly(note_files(spark, text.encode())).collect()


def test_quoted_cells_span_lines(spark):
    text = (
        'Dokumenttype;Landingsdato;Rundvekt;Merknad\n'
        '0;2024-03-01;"1 000,5";"linje en\nlinje to; med ""sitat"""\n'
        '\n'
        '0;2024-03-02;2;\n'
    )
    recs = note_file_records(note_files(spark, text.encode())).orderBy("record_no").collect()
    assert [(r.record_no, r.round_weight) for r in recs] == [(1, "1 000,5"), (2, "2")]
    got = monthly_rows(transactions.note_files_monthly(note_files(spark, text.encode())))
    assert got == [(2024, 3, 1002.5, 0.0, 2)]


def test_missing_tokens_are_null(spark):
    text = "Dokumenttype;Landingsdato;Rundvekt\n0;2024-01-01;n/a\n0;2024-01-02;NA\nNULL;2024-01-03;1\n"
    recs = note_file_records(note_files(spark, text.encode())).orderBy("record_no").collect()
    assert [(r.doc_type, r.round_weight) for r in recs] == [("0", None), ("0", None), (None, "1")]


def test_archive_in_small_chunks_matches_one_chunk(spark):
    lines = "".join(f'0;2024-0{1 + i % 9}-01;{i},5;"a\n""b""";x\n' for i in range(200))
    text = "Dokumenttype;Landingsdato;Rundvekt;Merknad;Art\n" + lines
    arch = archives(spark, (2024, zipped(("data.csv", text.encode()))))
    from catchflow.operators.monthly import monthly_transactions
    from catchflow.sources.transactions import archive_records, archive_tables

    whole = sorted(tuple(r) for r in monthly_transactions(archive_records(arch)).collect())
    small = sorted(tuple(r) for r in monthly_transactions(archive_records(arch, chunk_bytes=512)).collect())
    assert whole == small and sum(r[-1] for r in whole) == 200
    tables = archive_tables(arch, chunk_bytes=512)
    assert tables.count() > 5
    numbered = archive_records(arch, chunk_bytes=512)
    assert sorted(r.record_no for r in numbered.collect()) == list(range(1, 201))


DIALECTS = [(enc, sep) for enc in ("utf-8", "utf-16", "latin-1") for sep in (";", ",", "\t")]


def encode_report(text: str, enc: str, sep: str) -> bytes:
    def field(x: str) -> str:
        return f'"{x}"' if sep in x or '"' in x else x

    rows = [sep.join(field(x) for x in line.split(";")) for line in text.splitlines()]
    return ("\n".join(rows) + "\n").encode(enc)


def test_repeated_delivery_counts_once(spark):
    other = "Dokumenttype;Landingsdato;Rundvekt\n0;2024-02-03;1\n"
    files = note_files(spark, TX.encode(), TX.encode(), other.encode())
    distinct = monthly_rows(transactions.note_files_monthly_distinct(files))
    assert distinct == [(2023, 12, -2.5, 100.0, 1), (2024, 1, 1200.5, 30500.25, 2), (2024, 2, 11.0, 0.0, 2)]
    twice = monthly_rows(transactions.note_files_monthly(files))
    assert twice == [(2023, 12, -5.0, 200.0, 2), (2024, 1, 2401.0, 61000.5, 4), (2024, 2, 21.0, 0.0, 3)]


def test_rebuilding_one_year_leaves_other_years(spark, work_dir):
    later = TX.replace("2024-", "2025-").replace("2023-12-31", "2024-12-31")
    arch = archives(spark, (2024, zipped(("a.csv", TX.encode()))), (2025, zipped(("b.csv", later.encode()))))
    transactions.write_transactions_monthly(transactions.transactions_monthly(arch), work_dir)
    before = monthly_rows(spark.read.parquet(f"{work_dir}/archive_year=2025"), drop=())
    smaller = archives(spark, (2024, zipped(("a.csv", TX.splitlines()[0].encode() + b"\n0;2024-05-05;1;1;Sei\n"))))
    transactions.write_transactions_monthly_year(transactions.transactions_monthly_year(smaller, 2024), work_dir, 2024)
    assert monthly_rows(spark.read.parquet(f"{work_dir}/archive_year=2024"), drop=()) == [(2024, 5, 1.0, 1.0, 1)]
    assert monthly_rows(spark.read.parquet(f"{work_dir}/archive_year=2025"), drop=()) == before
    assert spark.read.parquet(f"{work_dir}/archive_year=2024").columns == ["year", "month", "rundvekt_tonn", "forstehandsverdi_nok", "rows"]


def test_large_archives_are_unpacked_in_little_memory():
    import io
    import tracemalloc
    import zipfile

    import pyarrow as pa

    from catchflow.sources.archives import DEFAULT_CHUNK_BYTES, _extract

    # Made up: 40 MB of equal lines.
    line, n = b"x" * 9999 + b"\n", 4000
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("lines.csv", b"head\n" + line * n)
    batch = pa.RecordBatch.from_pydict({"archive_id": [1, 2], "content": [packed.getvalue()] * 2})
    tracemalloc.start()
    size = sum(len(body.as_py()) for out in _extract([batch], DEFAULT_CHUNK_BYTES, None, False, True, ()) for body in out["body"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert size == 2 * n * len(line) and peak < 32 << 20
