"""Wide monthly report files (one row per file, bytes in ``content``).

Each file is decoded with its detected encoding and tokenized with its
detected separator, natively and in the task that scanned it. Column names
come from the file's own header, so files with different years, orders or
extra columns never share columns by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchflow.functions.stages import spread
from catchflow.sources.delimited import cell, column_names, explode_records, split_header
from catchflow.sources.dialect import require_dialect, with_dialect


def report_tables(reports: DataFrame, keep: Sequence[str] = ("feed",), strict: bool = True) -> DataFrame:
    """One row per report: report_id, keep, encoding, sep, header (raw
    fields), names (column names) and body (data records).

    With ``strict``, an empty file or one without an accepted separator
    fails the job. Otherwise such a file keeps a null header (empty file)
    or is split on ``;``.
    """
    d = with_dialect(spread(reports.select("report_id", *keep, "content"))).drop("header")
    if strict:
        d = require_dialect(d, "report_id")
    else:
        d = d.withColumn("sep", F.coalesce("sep", F.lit(";")))
    files = split_header(d, F.col("text"), F.col("sep"), ["report_id", *keep, "encoding", "sep"])
    return files.withColumn("names", column_names("header"))


def report_records(tables: DataFrame, keep: Sequence[str] = (), on_ragged: str = "raise") -> DataFrame:
    """One row per data record: report_id, keep, record_no and fields."""
    return explode_records(tables, F.col("sep"), ["report_id", *keep, "sep"], "report_id", on_ragged)


def report_cells(reports: DataFrame) -> DataFrame:
    """One row per data record and column of every report.

    Columns: report_id, record_no, col_no (0-based), column (name) and cell
    (raw text, null when empty or a missing token). Short records are
    padded with null cells.
    """
    tables = report_tables(reports, keep=())
    recs = report_records(tables, keep=["names"])
    positions = F.transform("names", lambda n, i: F.struct(i.cast("int").alias("col_no"), n.alias("column")))
    cells = recs.select("report_id", "record_no", "fields", F.inline_outer(positions)).filter(F.col("col_no").isNotNull())
    return cells.select(
        "report_id", "record_no", "col_no", "column", cell("fields", F.col("col_no") + 1).alias("cell")
    )
