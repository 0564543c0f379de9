"""Monthly totals of final sales notes.

The aggregation is a plain ``groupBy`` on (year, month): Spark plans a
partial aggregate in every task and shuffles only one row per month and
task, so hot months, vessels or places cost nothing extra. Sums run over
``decimal(28,6)`` values (the numbers rounded to six decimals), which makes
them exact and independent of partitioning, and are returned as doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchflow.functions.dates import with_period
from catchflow.functions.numbers import EXACT_TYPE, SUM_TYPE, with_number
from catchflow.functions.stages import filter_derived
from catchflow.functions.text import is_final_note

MONTHLY_COLUMNS = ("year", "month", "rundvekt_tonn", "forstehandsverdi_nok", "rows")


def final_note_lines(df: DataFrame, doc_type: str = "doc_type", landing_date: str = "landing_date") -> DataFrame:
    """Keep final notes with a valid landing date; add ``year`` and ``month``
    (bigint) of the UTC instant."""
    return with_period(filter_derived(df, is_final_note(doc_type)), landing_date)


def with_exact_amount(df: DataFrame, text: str, out: str, what: str) -> DataFrame:
    """Add ``out``: the amount that export number text in ``text`` gives;
    unreadable text fails the job when the value is used."""
    return with_number(df, text, out, fail=what)


def aggregate_monthly(
    lines: DataFrame,
    weight: str = "round_weight",
    value: str | None = "first_hand_value",
    keys: Sequence[str] = (),
    exact: bool = False,
) -> DataFrame:
    """Totals per (keys, year, month) of lines carrying ``year`` and ``month``.

    ``rundvekt_tonn`` and ``forstehandsverdi_nok`` are the sums of the parsed
    weight and value text (0.0 without a value column); ``rows`` counts
    lines. A line whose number text cannot be read fails the job. With
    ``exact`` the sums stay amounts, for totals that are merged again later (see :func:`as_double_totals`).
    """
    amounts = with_exact_amount(lines.select(*keys, "year", "month", weight, *([value] if value else [])), weight, "__w", "weight")
    if value:
        amounts = with_exact_amount(amounts, value, "__v", "value")
    else:
        none = F.struct(F.lit(0).cast(EXACT_TYPE).alias("exact"), F.lit(None).cast("double").alias("large"))
        amounts = amounts.select("*", none.alias("__v"))
    totals = amounts.groupBy(*keys, "year", "month").agg(
        sum_amounts("__w").alias("rundvekt_tonn"),
        sum_amounts("__v").alias("forstehandsverdi_nok"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )
    return totals if exact else as_double_totals(totals, keys)


def sum_amounts(amount: str) -> Column:
    """The sum of amounts, again as an amount."""
    return F.struct(F.sum(f"{amount}.exact").cast(SUM_TYPE).alias("exact"), F.sum(f"{amount}.large").alias("large"))


def amount_as_double(amount: str) -> Column:
    """An amount in its published form, a double; null if it has no value."""
    exact, large = F.col(f"{amount}.exact").cast("double"), F.col(f"{amount}.large")
    return F.when(large.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + large).alias(amount)


def merge_exact_totals(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add up exact totals that share (keys, year, month)."""
    return totals.groupBy(*keys, "year", "month").agg(
        sum_amounts("rundvekt_tonn").alias("rundvekt_tonn"),
        sum_amounts("forstehandsverdi_nok").alias("forstehandsverdi_nok"),
        F.sum("rows").cast("bigint").alias("rows"),
    )


def as_double_totals(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Exact totals in the published form: sums as doubles."""
    return totals.select(
        *keys, "year", "month",
        amount_as_double("rundvekt_tonn"),
        amount_as_double("forstehandsverdi_nok"),
        "rows",
    )


def sort_by_period(df: DataFrame) -> DataFrame:
    return df.orderBy("year", "month")


def first_periods(monthly: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest months; planned as a top-k, not a full sort."""
    return monthly.orderBy("year", "month").limit(n)


def monthly_transactions(
    records: DataFrame,
    keys: Sequence[str] = (),
    doc_type: str = "doc_type",
    landing_date: str = "landing_date",
    weight: str = "round_weight",
    value: str | None = "first_hand_value",
    exact: bool = False,
) -> DataFrame:
    """Records to monthly totals: final notes, valid dates, parsed numbers."""
    return aggregate_monthly(final_note_lines(records, doc_type, landing_date), weight, value, keys, exact)
