"""All published monthly tables from one folder of raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchflow.operators.monthly import MONTHLY_COLUMNS
from catchflow.plans.reports import FOREIGN_OUTPUT, NO_OUTPUT, publish_reports
from catchflow.plans.transactions import transactions_monthly
from catchflow.sinks.files import MONTHLY_DDL, write_parquet
from catchflow.sources.files import read_files


def publish_folder(spark: SparkSession, raw: str, out: str) -> DataFrame:
    """Publish the zipped exports and the reports (CSV) below ``raw`` as monthly
    tables in ``out``; returns what was written, with the table's name as ``output``.

    Each export year Y gives ``monthly_Y.parquet``, even without any final note;
    an export whose file name has no year fails the job. The reports give
    ``landings_no_monthly`` and ``landings_foreign_monthly``, each as Parquet
    and CSV. Tables of the same names are replaced. File names are read as
    :func:`catchflow.sources.files.read_files` says.
    """
    out = out.rstrip("/")
    archives = read_files(spark, raw, "landing_archives")
    years = [row.archive_year for row in archives.select("archive_year").distinct().collect()]
    if None in years:
        raise ValueError(f"some export below {raw} has no year in its file name")
    totals = transactions_monthly(archives)
    write_parquet(totals, f"{out}/_rows/transactions")
    totals = spark.read.schema(totals.schema).parquet(f"{out}/_rows/transactions")
    for year in sorted(years):
        rows = totals.where(F.col("archive_year") == year).select(*MONTHLY_COLUMNS)
        write_parquet(rows.coalesce(1).sortWithinPartitions("year", "month"), f"{out}/monthly_{year}.parquet")
    publish_reports(read_files(spark, raw, "landing_reports"), out)
    names = [*(f"monthly_{year}" for year in sorted(years)), NO_OUTPUT, FOREIGN_OUTPUT]
    written = spark.read.schema(MONTHLY_DDL).parquet(*(f"{out}/{name}.parquet" for name in names))
    output = F.regexp_extract("_metadata.file_path", r"([^/]+)\.parquet/[^/]*\z", 1)
    return written.select(output.alias("output"), *MONTHLY_COLUMNS)
