"""Written intermediate tables, in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from catchflow.session import new_work_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once as Parquet and read back, so that later
    steps neither compute them again nor lose them with an executor."""
    path = new_work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
