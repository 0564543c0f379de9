"""Landing-date text to UTC instants, as native Spark expressions.

Accepted forms, after trimming:

* ISO ``yyyy-MM-dd``, optionally followed by ``T`` or a space and a time
  ``hh:mm`` with optional seconds and fraction, and an optional zone ``Z``
  or ``+hh:mm``/``-hh:mm``. Text without a zone is UTC.
* Day-first ``d.M.yyyy`` with one- or two-digit day and month.

Everything else -- impossible dates, bare years, ``20240115``, words --
gives null. The result never depends on the session time zone: the parser
builds the UTC wall-clock time as ``timestamp_ntz`` (from which year and
month are read) and the instant from it with an explicit ``UTC`` zone.

:func:`with_utc_wall_time` works in three projections -- trimmed text,
then the date and time fields cut from it by position, then the timestamp
-- so each step runs once per row and Catalyst keeps the expression trees
small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchflow.functions.stages import filter_derived
from catchflow.functions.text import col_of, ustrip

ISO_RE = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:\d{2})?)?\z"
DAY_FIRST_RE = r"^\d{1,2}\.\d{1,2}\.\d{4}\z"
_ZONE_RE = r"([+-])(\d{2}):(\d{2})\z"
_PARTS = ("iso", "dmy", "y", "mo", "d", "h", "mi", "sec", "us", "off", "zone_ok")


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _fields(s: Column) -> dict[str, Column]:
    """Date and time fields of trimmed text ``s`` (a column reference).

    Each field is cut only when the text is long enough to hold it, so a
    plain ``yyyy-MM-dd`` costs one pattern match and three substrings.
    """
    n = F.length(s)
    iso = s.rlike(ISO_RE)
    dmy = F.when(iso, F.lit(False)).otherwise(s.rlike(DAY_FIRST_RE))
    has_time = iso & (n > 10)
    zone = F.when(iso & (n > 16), F.regexp_extract(s, _ZONE_RE, 0)).otherwise(F.lit(""))
    fraction = F.when(iso & (n > 19), F.regexp_extract(s, r"\.(\d+)", 1)).otherwise(F.lit(""))
    off_h, off_m = _int(F.substring(zone, 2, 2)), _int(F.substring(zone, 5, 2))
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return {
        "iso": iso,
        "dmy": dmy,
        "y": F.when(iso, _int(F.substring(s, 1, 4))).when(dmy, _int(F.substring_index(s, ".", -1))),
        "mo": F.when(iso, _int(F.substring(s, 6, 2))).when(dmy, _int(F.substring_index(F.substring_index(s, ".", 2), ".", -1))),
        "d": F.when(iso, _int(F.substring(s, 9, 2))).when(dmy, _int(F.substring_index(s, ".", 1))),
        "h": F.when(has_time, _int(F.substring(s, 12, 2))).otherwise(F.lit(0)),
        "mi": F.when(has_time, _int(F.substring(s, 15, 2))).otherwise(F.lit(0)),
        "sec": F.when(has_time & (F.substring(s, 17, 1) == ":"), _int(F.substring(s, 18, 2))).otherwise(F.lit(0)),
        "us": F.when(fraction != "", _int(F.rpad(F.substring(fraction, 1, 6), 6, "0"))).otherwise(F.lit(0)),
        "off": F.when(zone == "", F.lit(0)).otherwise(sign * (off_h * 60 + off_m)),
        "zone_ok": (zone == "") | ((off_h <= 23) & (off_m <= 59)),
    }


def with_utc_wall_time(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the UTC wall-clock time (``timestamp_ntz``) of the date
    text in column ``text``, or null when the text is not a valid date."""
    s = f"__{out}_s"
    p = {k: f"__{out}_{k}" for k in _PARTS}
    base = df.columns
    staged = df.select(*base, ustrip(text).alias(s))
    staged = staged.select(*base, *[v.alias(p[k]) for k, v in _fields(F.col(s)).items()])
    c = {k: F.col(v) for k, v in p.items()}
    in_range = (c["h"] <= 23) & (c["mi"] <= 59) & (c["sec"] <= 59) & c["zone_ok"]
    local = F.try_make_timestamp_ntz(c["y"], c["mo"], c["d"], c["h"], c["mi"], c["sec"].cast("decimal(8,6)"))
    shifted = F.timestamp_add("MINUTE", -c["off"], F.timestamp_add("MICROSECOND", c["us"], local))
    iso_utc = F.when((c["off"] == 0) & (c["us"] == 0), local).otherwise(shifted)
    day_first = F.try_make_timestamp_ntz(c["y"], c["mo"], c["d"], F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"))
    value = F.when(c["iso"] & in_range, iso_utc).when(c["dmy"], day_first)
    return staged.select(*base, value.alias(out))


def utc_instant(wall_time_utc: Column | str) -> Column:
    """A UTC wall time (``timestamp_ntz``) as an instant (``timestamp``)."""
    w = col_of(wall_time_utc)
    return F.try_make_timestamp(
        F.year(w), F.month(w), F.dayofmonth(w), F.hour(w), F.minute(w),
        F.date_part(F.lit("SECOND"), w), F.lit("UTC"),
    )


def with_period(df: DataFrame, text: str, keep_invalid: bool = False) -> DataFrame:
    """Add ``year`` and ``month`` (bigint) of the UTC instant of the date
    text in ``text``; rows with an invalid date are dropped unless
    ``keep_invalid``."""
    t = with_utc_wall_time(df, text, "__period_utc")
    period = [
        *df.columns,
        F.year("__period_utc").cast("bigint").alias("year"),
        F.month("__period_utc").cast("bigint").alias("month"),
    ]
    if keep_invalid:
        return t.select(*period)
    return filter_derived(t, F.col("__period_utc").isNotNull(), then=period)
