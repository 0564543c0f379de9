"""Writing monthly tables as Parquet or CSV folders.

Both writers replace whatever the folder held (Spark's overwrite mode
commits the new files and removes the old ones) and write exactly the
DataFrame's columns: there is no index column. CSV output is UTF-8,
comma-separated, with a header line; fields holding a comma or quote are
quoted with doubled quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MONTHLY_DDL = "year bigint, month bigint, rundvekt_tonn double, forstehandsverdi_nok double, rows bigint"


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType = MONTHLY_DDL) -> DataFrame:
    """A folder written by :func:`write_csv`, read back with its header and
    cast to ``schema``."""
    return (
        spark.read.option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("enforceSchema", False)
        .schema(schema)
        .csv(path)
    )
