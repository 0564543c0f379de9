"""Tables that grow by one numbered part a run or micro-batch.

A part holds monthly totals, so it is small and is written as one file, which
appears whole or not at all. A run that is repeated overwrites its own part.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_part(rows: DataFrame, root: str, number: int) -> None:
    """Write ``rows`` as part ``number`` of the table at ``root``."""
    rows.repartition(1).write.mode("overwrite").parquet(f"{root.rstrip('/')}/part={number}")


def read_parts(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows of the table with their ``part``; none if nothing is written yet."""
    schema = f"{schema}, part bigint"
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
