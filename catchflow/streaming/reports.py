"""Streaming report files to monthly rows, each file exactly once.

Report rows (one per uploaded file) are a stream; each file is decoded,
tokenized and unpivoted on its own, exactly as the batch job does, and its
monthly rows are appended to a Parquet folder by Spark's file sink. The
sink's metadata log and the stream's checkpoint together make the output
exactly-once across stops and restarts: a batch is either fully in the
folder's log or replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from catchflow.plans.reports import report_to_monthly


def start_reports_stream(
    reports: DataFrame,
    output: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start appending monthly rows of a stream of report files to ``output``."""
    rows = report_to_monthly(reports)
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)


def read_stream_output(spark: SparkSession, output: str) -> DataFrame:
    """The committed rows of the stream's output folder."""
    return spark.read.parquet(output)
