"""Incremental monthly totals over published archives.

Each run takes the archives that no earlier run took and adds a part to the
table: the exact monthly totals of each of these archives. An archive and its
totals are stored in the same file, so:

* a rerun with no new archives changes nothing;
* a run that stops early leaves no part, and its rerun takes the same archives
  again -- nothing is lost or counted twice;
* the table's totals, added up per archive year and month when it is read, equal
  those over all archives taken, however they were split into runs.

New archives are found on the id column alone and picked by broadcasting their
ids, at most about BROADCAST_IDS at a time, so archive bytes are never shuffled
and only new archives are unpacked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchflow.functions.numbers import TOTAL_TYPE
from catchflow.operators.monthly import as_double_totals, merge_exact_totals, monthly_transactions
from catchflow.sinks.parts import read_parts, write_part
from catchflow.sources.transactions import archive_records

#: Ids broadcast at a time (8 bytes each).
BROADCAST_IDS = 2_000_000

_SCHEMA = (
    f"archive_id bigint, archive_year bigint, year bigint, month bigint, rundvekt_tonn {TOTAL_TYPE}, "
    f"forstehandsverdi_nok {TOTAL_TYPE}, rows bigint"
)


def merge_new_archives(spark: SparkSession, archives: DataFrame, table_root: str, at_once: int = BROADCAST_IDS) -> int | None:
    """Add the archives not yet taken to the table, about ``at_once`` a part.

    Returns the number of the table's last part (None while it has none).
    """
    table = read_parts(spark, table_root, _SCHEMA)
    last = table.agg(F.max("part")).first()[0]
    new_ids = archives.select("archive_id").join(table.select("archive_id").distinct(), "archive_id", "left_anti")
    count = new_ids.count()
    shares = -(-count // at_once)
    share = F.pmod(F.xxhash64("archive_id"), F.lit(max(shares, 1)))
    # Numbered before the first part is written: the table is read again by each.
    numbered = [((last or 0) + 1 + n, new_ids.where(share == n)) for n in range(shares)]
    for number, ids in numbered:
        write_part(_archive_totals(archives, ids), table_root, number)
        last = number
    return last


def _archive_totals(archives: DataFrame, ids: DataFrame) -> DataFrame:
    """Exact monthly totals of each archive in ``ids``; one without any kept record
    has a row without a month, so that it counts as taken."""
    picked = archives.join(F.broadcast(ids), "archive_id", "left_semi")
    typed = picked.withColumn("archive_year", F.col("archive_year").cast("bigint"))
    records = archive_records(typed, keep=["archive_year"], require=True, scan=False)
    return ids.join(monthly_transactions(records, keys=["archive_id", "archive_year"], exact=True), "archive_id", "left")


def read_merged_totals(spark: SparkSession, table_root: str) -> DataFrame:
    """Monthly totals per archive year of all archives taken, with sums as doubles."""
    totals = read_parts(spark, table_root, _SCHEMA).where("month is not null")
    return as_double_totals(merge_exact_totals(totals, ["archive_year"]), ["archive_year"])
