"""Monthly totals of final sales notes from each kind of transaction input.

* :func:`final_notes_monthly` -- export lines already in a table.
* :func:`note_files_monthly` -- daily CSV files, each with its own header.
* :func:`transactions_monthly` -- zipped yearly archives, per archive year,
  with :func:`write_transactions_monthly` publishing one Parquet output per
  archive year and :func:`transactions_monthly_year` rebuilding one year.

Each is one scan, narrow native parsing, and one aggregation whose shuffle
carries only partial monthly sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchflow.functions.numbers import SUM_TYPE, TOTAL_TYPE
from catchflow.functions.reference_sql import monthly_from, strip
from catchflow.functions.stages import filter_derived, spread
from catchflow.functions.text import ustrip
from catchflow.operators.monthly import (
    MONTHLY_COLUMNS,
    amount_as_double,
    as_double_totals,
    merge_exact_totals,
    monthly_transactions,
    sort_by_period,
    sum_amounts,
)
from catchflow.sources.transactions import archive_records, note_file_records


def final_notes_monthly(lines: DataFrame) -> DataFrame:
    """Monthly weight, value and line count over final notes, by period."""
    needed = spread(lines.select("doc_type", "landing_date", "round_weight", "first_hand_value"))
    return sort_by_period(monthly_transactions(needed).select(*MONTHLY_COLUMNS))


def species_monthly(lines: DataFrame) -> DataFrame:
    """Monthly weight, value and line count of final notes per species.

    Species names are trimmed and lower-cased, so ``TORSK`` and `` torsk ``
    are one species. Species are skewed (a few make up most lines); the
    partial aggregate in each task collapses a hot species to one row per
    month before the shuffle, so no task receives its lines.
    """
    needed = spread(lines.select("species", "doc_type", "landing_date", "round_weight", "first_hand_value"))
    named = needed.withColumn("species", F.lower(ustrip("species")))
    totals = monthly_transactions(named, keys=["species"])
    return totals.select("species", *MONTHLY_COLUMNS).orderBy("species", "year", "month")


def species_year_to_date(lines: DataFrame) -> DataFrame:
    """Per species and month with final notes: the weight landed in the month,
    that since January, that of the same span a year before (null if it had
    no notes) and the ratio of the two spans.

    Each month's total is counted towards itself and the later months of its
    year, and towards the same months of the next year. That spreads a table
    of monthly totals, not the lines.
    """
    needed = spread(lines.select("species", "doc_type", "landing_date", "round_weight"))
    named = needed.withColumn("species", F.lower(ustrip("species")))
    monthly = monthly_transactions(named, keys=["species"], value=None, exact=True)
    months = F.explode(F.sequence(F.col("month"), F.lit(12).cast("bigint"))).alias("until")
    reached = monthly.select("species", "year", "month", "rundvekt_tonn", months)
    reached = reached.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("years_later"))
    same_year, weight = F.col("years_later") == 0, F.col("rundvekt_tonn")
    spans = reached.select(
        "species", (F.col("year") + F.col("years_later")).alias("year"), F.col("until").alias("month"),
        F.when(same_year & (F.col("until") == F.col("month")), weight).alias("own"),
        F.when(same_year, weight).alias("this_year"),
        F.when(~same_year, weight).alias("last_year"),
    )
    totals = spans.groupBy("species", "year", "month").agg(
        F.count("own").alias("found"), *(sum_amounts(c).alias(c) for c in ("own", "this_year", "last_year"))
    )
    sums = totals.where("found > 0").select(
        "species", "year", "month",
        amount_as_double("own").alias("rundvekt_tonn"),
        amount_as_double("this_year").alias("to_date"),
        amount_as_double("last_year").alias("previous_to_date"),
    )
    ratio = F.when(F.col("previous_to_date") != 0, F.col("to_date") / F.col("previous_to_date"))
    return sums.withColumn("ratio", ratio)


def note_files_monthly(note_files: DataFrame) -> DataFrame:
    """Monthly totals over final notes in daily note files, by period.

    Columns are bound per file; a file lacking a date, document or weight
    column fails the job. A file without a value column adds 0.0 values.
    """
    records = note_file_records(note_files, require=True)
    return sort_by_period(monthly_transactions(records).select(*MONTHLY_COLUMNS))


def note_files_monthly_distinct(note_files: DataFrame) -> DataFrame:
    """As :func:`note_files_monthly`, but a file delivered more than once
    (identical bytes under another id) counts once: of each set of identical
    files, the one with the lowest file_id is kept.

    The file contents are read once. Each file row gets a SHA-256 digest;
    totals are first taken per (file, month) with exact sums, which is small
    (files times months); the file kept for each digest is chosen on that
    small table, so file contents are never shuffled.
    """
    return sort_by_period(as_double_totals(_distinct_file_totals(note_files)).select(*MONTHLY_COLUMNS))


def _distinct_file_totals(note_files: DataFrame) -> DataFrame:
    """Exact monthly totals, with one file of each set of identical files."""
    hashed = note_files.select("file_id", F.sha2("content", 256).alias("digest"), "content")
    records = note_file_records(hashed, keep=["digest"], require=True)
    per_file = monthly_transactions(records, keys=["file_id", "digest"], exact=True)
    # Identical files have the same months, so the lowest id can be taken in each.
    columns = [c for c in per_file.columns if c not in ("digest", "file_id", "year", "month")]
    kept = per_file.groupBy("digest", "year", "month").agg(F.min_by(F.struct(*columns), "file_id").alias("kept"))
    return merge_exact_totals(kept.select("year", "month", "kept.*"))


def exports_against_note_files(archives: DataFrame, note_files: DataFrame) -> DataFrame:
    """Line counts and weights per landing month in the yearly exports and in
    the daily files, and the exports' surplus over the files.

    Files delivered again count once. A month that one side lacks has 0 there.
    Weights are compared as exact sums, so equal sums differ by 0.0. Only the
    two sides' monthly totals meet.
    """
    exports = monthly_transactions(archive_records(archives, require=True), value=None, exact=True)
    files = _distinct_file_totals(note_files)
    weight, none = F.col("rundvekt_tonn"), F.lit(None)
    negative = F.struct((-weight["exact"]).cast(SUM_TYPE).alias("exact"), (-weight["large"]).alias("large"))
    both = exports.select(
        "year", "month", F.col("rows").alias("export_rows"), F.lit(0).cast("bigint").alias("file_rows"),
        weight.alias("export_weight"), none.cast(TOTAL_TYPE).alias("file_weight"), weight.alias("weight_diff"),
    ).union(files.select("year", "month", F.lit(0).cast("bigint"), "rows", none.cast(TOTAL_TYPE), weight, negative))
    counts, weights = ("export_rows", "file_rows"), ("export_weight", "file_weight", "weight_diff")
    totals = both.groupBy("year", "month").agg(
        *(F.sum(c).alias(c) for c in counts), *(sum_amounts(c).alias(c) for c in weights)
    )
    return totals.select(
        "year", "month", *counts, (F.col("export_rows") - F.col("file_rows")).alias("rows_diff"),
        *(F.coalesce(amount_as_double(c), F.lit(0.0)).alias(c) for c in weights),
    )


def latest_landings_monthly(archives: DataFrame, note_files: DataFrame) -> DataFrame:
    """Monthly totals over the yearly exports and the daily files together, with
    each line of a sales note as it was last delivered.

    Later deliveries replace earlier ones: by publication or arrival time, then
    files after exports, then by id and by place in the file. A line whose last
    delivery is no final note or has no valid date drops out. Records without a
    note or line number can't be matched, so each counts.

    Only the four cells that totals need are shuffled, with the line's number.
    """
    cells = ("landing_date", "doc_type", "round_weight", "first_hand_value")
    sources = [
        (archive_records(archives, keep=["published_at"], require=True, line_key=True), "published_at", "archive_id"),
        (note_file_records(note_files, keep=["arrived_at"], require=True, line_key=True), "arrived_at", "file_id"),
    ]
    exports, files = (
        records.select(
            "note_no", "line_no", F.struct(*cells).alias("cells"),
            F.struct(F.unix_micros(at).alias("at"), F.lit(n).alias("source"), F.col(id_).alias("id"), "record_no").alias("delivery"),
        )
        for n, (records, at, id_) in enumerate(sources)
    )
    both = exports.union(files)
    known = F.col("note_no").isNotNull() & F.col("line_no").isNotNull()
    last = filter_derived(both, known).groupBy("note_no", "line_no").agg(F.max_by("cells", "delivery").alias("cells"))
    lines = last.select("cells.*").union(filter_derived(both, ~known).select("cells.*"))
    return sort_by_period(monthly_transactions(lines).select(*MONTHLY_COLUMNS))


def transactions_monthly(archives: DataFrame) -> DataFrame:
    """Monthly totals per archive year over every archive's chosen member.

    Year and month come from the landing date, so an archive can add rows to
    other years than its own. Columns: archive_year, then the monthly table.
    """
    records = archive_records(archives.withColumn("archive_year", F.col("archive_year").cast("bigint")),
                              keep=["archive_year"], require=True)
    totals = monthly_transactions(records, keys=["archive_year"])
    return totals.select("archive_year", *MONTHLY_COLUMNS).orderBy("archive_year", "year", "month")


def write_transactions_monthly(result: DataFrame, out_root: str) -> None:
    """Write one Parquet output per archive year, ``archive_year=<Y>`` under
    ``out_root``, without the archive_year column, each sorted by period.

    Only the archive years present in ``result`` are replaced (dynamic
    partition overwrite); outputs of other years stay as they are.
    """
    # The writer sorts by its partition column unless the rows are in that order already.
    by_year = result.repartition("archive_year").sortWithinPartitions("archive_year", "year", "month")
    (
        by_year.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("archive_year")
        .parquet(out_root)
    )


def transactions_monthly_year(archives: DataFrame, year: int = 2024) -> DataFrame:
    """Monthly totals from the archives of export year ``year`` only.

    The year filter is on a plain column of the archive table, so it reaches
    the Parquet scan and other years' archives are never unpacked.
    """
    chosen = archives.filter(F.col("archive_year") == F.lit(year))
    return transactions_monthly(chosen).drop("archive_year")


def write_transactions_monthly_year(result: DataFrame, out_root: str, year: int) -> None:
    """Replace the output of archive year ``year`` only."""
    result.coalesce(1).sortWithinPartitions("year", "month").write.mode("overwrite").parquet(
        f"{out_root.rstrip('/')}/archive_year={year}"
    )


# DuckDB statements of the monthly totals over a view named landing_notes.

FINAL_NOTES_MONTHLY_SQL = monthly_from("landing_notes") + 'ORDER BY "year", "month"'

FIRST_PERIODS_SQL = f"SELECT * FROM ({FINAL_NOTES_MONTHLY_SQL}) ORDER BY \"year\", \"month\" LIMIT 10"

SPECIES_MONTHLY_SQL = monthly_from(
    "(SELECT lower(" + strip("species") + ") AS species, * EXCLUDE (species) FROM landing_notes)", keys="species"
) + 'ORDER BY species, "year", "month"'

SPECIES_YEAR_TO_DATE_SQL = f"""
WITH monthly AS (SELECT species, "year", "month", CAST(rundvekt_tonn AS DECIMAL(28,6)) AS weight FROM ({SPECIES_MONTHLY_SQL})),
spans AS (
  SELECT m.species, m."year", m."month", CAST(any_value(m.weight) AS DOUBLE) AS rundvekt_tonn,
         CAST(sum(o.weight) FILTER (o."year" = m."year") AS DOUBLE) AS to_date,
         CAST(sum(o.weight) FILTER (o."year" = m."year" - 1) AS DOUBLE) AS previous_to_date
  FROM monthly m JOIN monthly o ON o.species = m.species AND o."month" <= m."month" AND o."year" BETWEEN m."year" - 1 AND m."year"
  GROUP BY ALL
)
SELECT *, to_date / nullif(previous_to_date, 0) AS ratio FROM spans
"""
