"""Transaction files (daily note files and zipped yearly archives) as records.

Both kinds hold semicolon-separated UTF-8 export lines whose headers vary
from file to file. Each file row is tokenized natively, its header bound to
the date, document, weight and value roles by alias, and its records
exploded with the four bound cells as raw text (missing tokens as null).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchflow.functions.numbers import with_number
from catchflow.functions.stages import spread
from catchflow.functions.text import ustrip
from catchflow.functions.vocabulary import TRANSACTION_ROLES
from catchflow.operators.columns import bind_roles, normalized, require_roles
from catchflow.sources.archives import DEFAULT_CHUNK_BYTES, archive_chunks
from catchflow.sources.delimited import cell, decode_text, explode_records, first_record, split_fields, split_header, with_records

SEP = ";"


def note_file_tables(note_files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per note file: file_id, keep, header fields and data records."""
    text = decode_text("content", "UTF-8")
    return split_header(spread(note_files.select("file_id", *keep, "content")), text, SEP, ["file_id", *keep])


def archive_tables(archives: DataFrame, keep: Sequence[str] = (), chunk_bytes: int = DEFAULT_CHUNK_BYTES,
                   head_records: int | None = None, header_only: bool = False, require_member: bool = True, scan: bool = True) -> DataFrame:
    """One row per chunk of each archive's chosen member: archive_id, member,
    chunk_no, first_record, keep, header fields and data records of the chunk."""
    chunks = archive_chunks(archives, chunk_bytes=chunk_bytes, head_records=head_records, header_only=header_only,
                            require_member=require_member, keep=tuple(keep), scan=scan)
    staged = chunks.select(
        "archive_id", "member", "chunk_no", "first_record", *keep,
        first_record(decode_text("header", "UTF-8"), SEP).alias("__head"),
        decode_text("body", "UTF-8").alias("__body"),
    )
    if header_only:
        staged = staged.withColumn("__recs", F.array().cast("array<string>"))
    else:
        staged = with_records(staged, "__body", SEP, "__recs")
    return staged.select(
        "archive_id", "member", "chunk_no", "first_record", *keep,
        F.when(F.col("__head").isNotNull(), split_fields(F.col("__head"), SEP)).alias("header"),
        F.coalesce(F.col("__recs"), F.array().cast("array<string>")).alias("body"),
    )


#: The columns that name a line of a sales note.
LINE_KEY = (("note_no", ("dokumentnummer",)), ("line_no", ("linjenummer",)))


def bound_records(tables: DataFrame, id_col: str, keep: Sequence[str] = (), require: bool = False, line_key: bool = False) -> DataFrame:
    """Records with the four bound cells.

    Columns: id_col, keep, record_no (1-based within the table row) and
    landing_date, doc_type, round_weight, first_hand_value. A role without
    a column gives null cells, or fails the job with ``require``. A record
    with more fields than its header fails the job. With ``line_key``, the
    trimmed note_no and line_no follow (null if blank or without a column).
    """
    key = LINE_KEY if line_key else ()
    bound = tables.withColumn("_roles", bind_roles(normalized("header"), (*TRANSACTION_ROLES, *key)))
    if require:
        bound = require_roles(bound, "_roles", id_col)
    recs = explode_records(bound, SEP, [id_col, *keep, "_roles"], id_col)
    return recs.select(
        id_col, *keep, "record_no",
        cell("fields", F.col("_roles.date")).alias("landing_date"),
        cell("fields", F.col("_roles.doc_type")).alias("doc_type"),
        cell("fields", F.col("_roles.weight")).alias("round_weight"),
        cell("fields", F.col("_roles.value")).alias("first_hand_value"),
        *(F.nullif(ustrip(cell("fields", F.col(f"_roles.{name}"))), F.lit("")).alias(name) for name, _ in key),
    )


def note_file_records(note_files: DataFrame, keep: Sequence[str] = (), require: bool = False, line_key: bool = False) -> DataFrame:
    """file_id, keep, record_no and the four bound cells of every note file."""
    return bound_records(note_file_tables(note_files, keep), "file_id", keep, require, line_key)


def archive_records(archives: DataFrame, keep: Sequence[str] = (), require: bool = False,
                    chunk_bytes: int = DEFAULT_CHUNK_BYTES, scan: bool = True, line_key: bool = False) -> DataFrame:
    """archive_id, keep, record_no (1-based in the member) and the four bound
    cells of every archive's chosen member."""
    tables = archive_tables(archives, list(keep), chunk_bytes=chunk_bytes, scan=scan)
    records = bound_records(tables, "archive_id", ["first_record", *keep], require, line_key)
    return records.withColumn("record_no", F.col("record_no") + F.col("first_record")).drop("first_record")


def value_measure(note_files: DataFrame) -> DataFrame:
    """file_id, record_no, the bound value column (null when the file has
    none) and ``forstehandsverdi_nok``: 0.0 throughout a file without a
    value column, else the value under the export rule (null when
    unreadable)."""
    tables = note_file_tables(note_files).withColumn("_roles", bind_roles(normalized("header")))
    tables = tables.withColumn("value_column", F.when(F.col("_roles.value") > 0, F.try_element_at(normalized("header"), F.col("_roles.value"))))
    recs = explode_records(tables, SEP, ["file_id", "_roles", "value_column"], "file_id")
    cells = recs.select("file_id", "record_no", "value_column", cell("fields", F.col("_roles.value")).alias("_value"))
    parsed = with_number(cells, "_value", "_v")
    return parsed.select(
        "file_id", "record_no", "value_column",
        F.when(F.col("value_column").isNull(), F.lit(0.0)).otherwise(F.col("_v")).alias("forstehandsverdi_nok"),
    )
