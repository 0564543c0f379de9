"""Norwegian number text to values, as native Spark expressions.

Two rules exist. The export rule (basic) removes ASCII spaces and reads a
comma as the decimal point. The report rule (lenient) also accepts the
placeholders ``-`` and ``.`` as zero and removes no-break spaces, tabs and
line breaks. Both then require a plain signed decimal with an optional
exponent and a finite value.

:func:`with_number` adds three columns for a text column:

* ``<out>`` -- the number as a double, null when invalid;
* ``<out>_exact`` -- the number rounded to six decimals as
  ``decimal(28,6)``, for sums that do not depend on partitioning; null for
  the rare number from 1e22 that does not fit;
* ``<out>_valid`` -- whether the text was readable.

It works in three projections (cleaned text, then both casts, then the
checks), so every step runs once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchflow.functions.text import col_of, ustrip
from catchflow.functions.vocabulary import NUMBER_PATTERN, ZERO_PLACEHOLDERS

EXACT_TYPE = "decimal(28,6)"
SUM_TYPE = "decimal(38,6)"
AMOUNT_TYPE = f"struct<exact: {EXACT_TYPE}, large: double>"
TOTAL_TYPE = f"struct<exact: {SUM_TYPE}, large: double>"
BASIC, LENIENT = "basic", "lenient"


def with_number(df: DataFrame, text: str, out: str, rule: str = BASIC, fail: str | None = None) -> DataFrame:
    """Add ``out``, ``out_exact`` and ``out_valid`` for the number text in
    column ``text`` under ``rule`` (``basic`` or ``lenient``).

    With ``fail`` (a description of the number), add only ``out``: an amount
    (the exact value, or else the double) for the export rule or the double
    for the report rule,
    failing the job on unreadable text when the value is used.
    """
    c, z, d, e, t = (f"__{out}_{k}" for k in ("c", "z", "d", "e", "t"))
    base = df.columns
    if rule == BASIC:
        staged = df.select(*base, F.translate(F.col(text), ", ", ".").alias(c), (F.col(text).isNull() | (F.col(text) == "")).alias(z))
    else:
        stripped = df.select(*base, ustrip(text).alias(t))
        staged = stripped.select(
            *base,
            F.translate(F.col(t), ",\u00a0 \t\r\n", ".").alias(c),
            (F.col(t).isNull() | F.col(t).isin(*ZERO_PLACEHOLDERS)).alias(z),
        )
    shaped = F.col(c).rlike(NUMBER_PATTERN)
    staged = staged.select(*base, z, F.when(shaped, F.col(c).try_cast("double")).alias(d), F.when(shaped, F.col(c).try_cast(EXACT_TYPE)).alias(e))
    finite = F.col(d).isNotNull() & (F.abs(F.col(d)) < F.lit(float("inf")))
    valid = F.col(z) | finite
    value = F.when(F.col(z), F.lit(0.0)).when(finite, F.col(d))
    exact = F.when(F.col(z), F.lit(0).cast(EXACT_TYPE)).when(finite, F.col(e))
    if fail is not None:
        # Numbers beyond the exact type are carried as doubles beside it.
        amount = F.struct(exact.alias("exact"), F.when(exact.isNull(), value).alias("large"))
        chosen, type_ = (amount, AMOUNT_TYPE) if rule == BASIC else (value, "double")
        return staged.select(*base, or_fail(chosen, valid, text, fail, type_).alias(out))
    return staged.select(*base, value.alias(out), exact.alias(f"{out}_exact"), valid.alias(f"{out}_valid"))


def or_fail(value: Column, valid: Column, text: Column | str, what: str, type_: str) -> Column:
    """``value`` when ``valid``; otherwise fail the job, naming the text."""
    message = F.concat(F.lit(f"cannot read {what} as a number: '"), F.coalesce(col_of(text), F.lit("")), F.lit("'"))
    return F.when(valid, value).otherwise(F.raise_error(message).cast(type_))
