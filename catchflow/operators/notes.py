"""Row-level operators over export lines (one row per sales-note line).

All of them are narrow, native projections and filters: they run inside
one whole-stage-generated stage with the Parquet scan, read only the
columns they use and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchflow.functions import reference_sql as R
from catchflow.functions.dates import utc_instant, with_period, with_utc_wall_time
from catchflow.functions.numbers import BASIC, LENIENT, with_number
from catchflow.functions.stages import filter_derived, spread
from catchflow.functions.text import is_final_note, ustrip


def filter_final_notes(lines: DataFrame, doc_type: str = "doc_type") -> DataFrame:
    """Lines of final sales notes: trimmed document code exactly ``0``."""
    return lines.filter(is_final_note(doc_type))


def parse_dates_utc(lines: DataFrame, landing_date: str = "landing_date") -> DataFrame:
    """line_id, landing_date and its UTC instant ``landing_ts`` (or null)."""
    wall = with_utc_wall_time(spread(lines.select("line_id", landing_date)), landing_date, "__utc")
    return wall.select("line_id", landing_date, utc_instant("__utc").alias("landing_ts"))


def add_period(lines: DataFrame, landing_date: str = "landing_date") -> DataFrame:
    """Lines with a valid landing date, with UTC ``year`` and ``month``."""
    return with_period(spread(lines.select("line_id", landing_date)), landing_date)


def _numbers(lines: DataFrame, rule: str) -> DataFrame:
    parsed = with_number(lines.select("line_id", "round_weight"), "round_weight", "weight", rule)
    return parsed.select("line_id", "round_weight", "weight", F.col("weight_valid").alias("valid"))


def clean_numbers_basic(lines: DataFrame) -> DataFrame:
    """Weight text under the export rule, with a validity flag."""
    return _numbers(lines, BASIC)


def clean_numbers_lenient(lines: DataFrame) -> DataFrame:
    """Weight text under the report rule, with a validity flag."""
    return _numbers(lines, LENIENT)


def check_reasons(lines: DataFrame) -> DataFrame:
    """All columns plus ``reasons``: the failed checks, in check order.

    Checks: the landing date parses; the weight and the value text are
    readable numbers under the export rule (null numbers are valid).
    """
    checked = with_utc_wall_time(lines, "landing_date", "__utc")
    checked = with_number(checked, "round_weight", "__w")
    checked = with_number(checked, "first_hand_value", "__v")
    reasons = F.array(
        F.when(F.col("__utc").isNull(), F.lit("date_invalid")),
        F.when(~F.col("__w_valid"), F.lit("weight_invalid")),
        F.when(~F.col("__v_valid"), F.lit("value_invalid")),
    )
    extra = [c for c in checked.columns if c.startswith("__")]
    return checked.withColumn("reasons", F.filter(reasons, lambda r: r.isNotNull())).drop(*extra)


def quarantine_invalid_notes(lines: DataFrame) -> DataFrame:
    """line_id, doc_type and reasons of every line failing a check."""
    checked = check_reasons(spread(lines.select("line_id", "doc_type", "landing_date", "round_weight", "first_hand_value")))
    return filter_derived(checked, F.size("reasons") > 0).select("line_id", "doc_type", "reasons")


def split_quarantine(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write every line once, to ``path``, under ``outcome=failed`` (all columns
    plus reasons) or ``outcome=clean``; returns both tables read back, the
    clean lines with the columns of ``lines``."""
    failed = F.when(F.size("reasons") > 0, "failed").otherwise("clean")
    checked = check_reasons(spread(lines)).withColumn("outcome", failed)
    checked.write.mode("overwrite").partitionBy("outcome").parquet(path)
    written = lines.sparkSession.read.schema(checked.schema).parquet(path)
    return written.where("outcome = 'failed'").drop("outcome"), written.where("outcome = 'clean'").select(*lines.columns)


def typed_lines(lines: DataFrame) -> DataFrame:
    """The lines that pass every check, with values in place of text: whether
    the note is final, the landing instant with its UTC year and month, the
    species trimmed and in lower case, weight and value."""
    return _valid_lines(lines).select(*(_typed(name) for name in TYPED_COLUMNS))


TYPED_COLUMNS = (
    "line_id", "note_id", "line_no", "final_note", "landed_at", "year", "month", "vessel_id", "buyer_id", "species", "gear",
    "catch_area", "landing_place", "weight", "value",
)


def final_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Each final-note line that passes every check, once: line_id and ``columns``.

    Those can be TYPED_COLUMNS, the UTC date ``landed_on``, ``weight_amount`` and
    ``value_amount`` for exact sums (see :mod:`catchflow.operators.monthly`), and
    other columns of ``lines``, unchanged. Only what they need is read, and one
    shuffle of these columns brings copies of a line together.
    """
    valid = _valid_lines(spread(filter_final_notes(lines)))
    return valid.select(*(_typed(name) for name in ("line_id", *columns))).distinct()


def _valid_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with parsed dates and numbers, without those that fail a check."""
    parsed = with_utc_wall_time(lines, "landing_date", "__utc")
    parsed = with_number(with_number(parsed, "round_weight", "weight"), "first_hand_value", "value")
    return filter_derived(parsed, F.col("__utc").isNotNull() & F.col("weight_valid") & F.col("value_valid"))


def _typed(name: str) -> Column:
    """A column over ``_valid_lines``."""
    made = {
        "final_note": lambda: is_final_note("doc_type"),
        "landed_at": lambda: utc_instant("__utc"),
        "landed_on": lambda: F.to_date("__utc"),
        "year": lambda: F.year("__utc").cast("bigint"),
        "month": lambda: F.month("__utc").cast("bigint"),
        "species": lambda: F.lower(ustrip("species")),
        "weight_amount": lambda: _amount("weight"),
        "value_amount": lambda: _amount("value"),
    }
    return made.get(name, lambda: F.col(name))().alias(name)


def _amount(number: str) -> Column:
    exact = F.col(f"{number}_exact")
    return F.struct(exact.alias("exact"), F.when(exact.isNull(), F.col(number)).alias("large"))


def write_typed_lines(lines: DataFrame, path: str, files_per_month: int = 64) -> tuple[DataFrame, DataFrame]:
    """Write the typed lines to ``path/lines``, divided by landing year and
    month, and the lines that fail a check to ``path/rejected``, unchanged and
    with their reasons; returns both tables read back. Lines that share a
    line_id are copies, of which one is written.

    One shuffle brings copies together and gathers each month in at most
    ``files_per_month`` tasks, so that busy months are shared out and quiet
    ones don't leave a file in every task. Rejected lines are few but wide, so
    they are found in a scan of their own rather than carried along.
    """
    share = F.pmod(F.xxhash64("line_id"), F.lit(files_per_month))
    typed = typed_lines(spread(lines))
    dealt = typed.withColumn("__share", share).repartition("year", "month", "__share")
    once = dealt.dropDuplicates(["year", "month", "__share", "line_id"]).select(*typed.columns)
    once.write.mode("overwrite").partitionBy("year", "month").parquet(f"{path}/lines")
    checked = check_reasons(spread(lines))
    failed = filter_derived(checked, F.size("reasons") > 0).dropDuplicates(["line_id"])
    failed.write.mode("overwrite").parquet(f"{path}/rejected")
    read = lines.sparkSession.read
    return read.schema(typed.schema).parquet(f"{path}/lines").select(*typed.columns), read.schema(checked.schema).parquet(f"{path}/rejected")


def late_lines_report(lines: DataFrame, days: int = 30) -> DataFrame:
    """Per landing month, the final-note lines, those received more than
    ``days`` times 24 hours after landing, and their share.

    Months without late lines stay. Only the month's two counts are shuffled.
    """
    needed = spread(lines.select("doc_type", "landing_date", "received_at"))
    dated = with_utc_wall_time(filter_final_notes(needed), "landing_date", "__utc")
    dated = filter_derived(dated, F.col("__utc").isNotNull())
    late = F.col("received_at") > F.timestamp_add("HOUR", F.lit(24 * days), utc_instant("__utc"))
    counts = dated.groupBy(F.year("__utc").cast("bigint").alias("year"), F.month("__utc").cast("bigint").alias("month")).agg(
        F.count("*").alias("rows"), F.count_if(late).alias("late_rows")
    )
    return counts.withColumn("late_share", F.col("late_rows") / F.col("rows"))


# DuckDB statements of the same operators, over a view named landing_notes.

# received_at is returned as a UTC wall time, the form Spark hands back.
_LINES = "SELECT * REPLACE (received_at AT TIME ZONE 'UTC' AS received_at) FROM landing_notes"

FILTER_FINAL_NOTES_SQL = f"{_LINES} WHERE {R.is_final('doc_type')}"

PARSE_DATES_UTC_SQL = (
    f"SELECT line_id, landing_date, {R.utc_timestamp('landing_date')} AS landing_ts FROM landing_notes"
)

ADD_PERIOD_SQL = f"""
SELECT line_id, landing_date, CAST(year(t) AS BIGINT) AS "year", CAST(month(t) AS BIGINT) AS "month"
FROM (SELECT line_id, landing_date, {R.utc_timestamp('landing_date')} AS t FROM landing_notes)
WHERE t IS NOT NULL
"""

CLEAN_NUMBERS_BASIC_SQL = f"""
SELECT line_id, round_weight, CAST({R.basic_value('round_weight')} AS DOUBLE) AS weight,
       {R.basic_valid('round_weight')} AS valid
FROM landing_notes
"""

_LENIENT_VALUE, _LENIENT_VALID = R.lenient_value("round_weight")
CLEAN_NUMBERS_LENIENT_SQL = f"""
SELECT line_id, round_weight, CAST({_LENIENT_VALUE} AS DOUBLE) AS weight, {_LENIENT_VALID} AS valid
FROM landing_notes
"""

QUARANTINE_INVALID_NOTES_SQL = f"""
SELECT line_id, doc_type, reasons FROM (
  SELECT line_id, doc_type,
         list_filter([
           CASE WHEN {R.utc_timestamp('landing_date')} IS NULL THEN 'date_invalid' END,
           CASE WHEN NOT {R.basic_valid('round_weight')} THEN 'weight_invalid' END,
           CASE WHEN NOT {R.basic_valid('first_hand_value')} THEN 'value_invalid' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM landing_notes
) WHERE len(reasons) > 0
"""

DROP_INVALID_DATES_SQL = f"{_LINES} WHERE {R.utc_timestamp('landing_date')} IS NOT NULL"

# With the default of 30 days.
LATE_LINES_REPORT_SQL = f"""
SELECT CAST(year(t) AS BIGINT) AS "year", CAST(month(t) AS BIGINT) AS "month", count(*) AS rows,
       count(*) FILTER (received > t + INTERVAL 720 HOUR) AS late_rows,
       count(*) FILTER (received > t + INTERVAL 720 HOUR) / count(*) AS late_share
FROM (SELECT {R.utc_timestamp('landing_date')} AS t, received_at AT TIME ZONE 'UTC' AS received
      FROM landing_notes WHERE {R.is_final('doc_type')})
WHERE t IS NOT NULL GROUP BY ALL
"""

TYPED_LINES_SQL = f"""
SELECT DISTINCT line_id, note_id, line_no, {R.is_final('doc_type')} AS final_note, t AS landed_at,
       CAST(year(t) AS BIGINT) AS "year", CAST(month(t) AS BIGINT) AS "month", vessel_id, buyer_id,
       lower({R.strip('species')}) AS species, gear, catch_area, landing_place,
       CAST({R.basic_value('round_weight')} AS DOUBLE) AS weight, CAST({R.basic_value('first_hand_value')} AS DOUBLE) AS "value"
FROM (SELECT *, {R.utc_timestamp('landing_date')} AS t FROM landing_notes)
WHERE t IS NOT NULL AND {R.basic_valid('round_weight')} AND {R.basic_valid('first_hand_value')}
"""
