"""Streaming monthly totals, kept current in a table.

Input rows (export lines, or whole note files) arrive as a stream. Each
micro-batch is parsed with the same native expressions as the batch jobs,
and a stateful ``groupBy(year, month)`` in update mode keeps exact running
totals in Spark's state store. There is no watermark: a line received
months after its landing month still updates that month, and the state
holds one row per month, so it stays small however long the stream runs.

Each micro-batch writes the months it changed as a part of the table that has
the batch's number; readers take each month from the newest part that has it. The
stream's checkpoint records progress: after a stop, Spark repeats the last
unfinished batch with the same input and state, which overwrites the same part,
so no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catchflow.functions.numbers import TOTAL_TYPE
from catchflow.operators.monthly import as_double_totals, monthly_transactions
from catchflow.sinks.parts import read_parts, write_part
from catchflow.sources.transactions import note_file_records

_SCHEMA = f"year bigint, month bigint, rundvekt_tonn {TOTAL_TYPE}, forstehandsverdi_nok {TOTAL_TYPE}, rows bigint"


def landing_lines_totals(lines: DataFrame) -> DataFrame:
    """Running exact monthly totals over a stream of export lines."""
    return monthly_transactions(lines, exact=True)


def note_file_totals(note_files: DataFrame) -> DataFrame:
    """Running exact monthly totals over a stream of note-file rows."""
    return monthly_transactions(note_file_records(note_files, require=True), exact=True)


def start_upsert_stream(
    totals: DataFrame,
    table_root: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start writing a streaming monthly totals DataFrame into the table at
    ``table_root`` by upsert, with progress kept under ``checkpoint``."""
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda batch, number: write_part(batch, table_root, number))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_upserted_totals(spark: SparkSession, table_root: str) -> DataFrame:
    """The current monthly table of an upsert stream, sums as doubles."""
    parts = read_parts(spark, table_root, _SCHEMA)
    newest = F.max_by(F.struct("rundvekt_tonn", "forstehandsverdi_nok", "rows"), "part").alias("newest")
    current = parts.groupBy("year", "month").agg(newest).select("year", "month", "newest.*")
    return as_double_totals(current)
