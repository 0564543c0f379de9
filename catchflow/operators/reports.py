"""Operators turning wide month-by-year reports into long monthly rows.

A report has one label column (month names, captions, totals, footnotes)
and one column per year. The label and year columns are found per file
from its column names; the unpivot is an ``inline`` over that file's year
positions, so it runs record by record in the scanning task and each file
yields only its own years. Filters, month lookup and number parsing are
native expressions; nothing is aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchflow.functions.dates import with_utc_wall_time
from catchflow.functions.months import month_number
from catchflow.functions.numbers import LENIENT, with_number
from catchflow.functions.stages import filter_derived
from catchflow.functions.text import is_final_note, ustrip
from catchflow.functions.vocabulary import HEADER_ROW_WORD, REPORT_DATE_ALIASES, REPORT_DOC_TYPE_ALIASES, UNIT_CELL_WORD
from catchflow.operators.columns import alias_position
from catchflow.sources.delimited import cell

YEAR_NAME = r"^[0-9]+\z"


def label_position(names: Column | str) -> Column:
    """1-based position of the first name not made only of digits (0: none)."""
    names = F.col(names) if isinstance(names, str) else names
    return F.array_position(F.transform(names, lambda n: n.rlike(YEAR_NAME)), F.lit(False)).cast("int")


def year_columns(names: Column | str) -> Column:
    """Array of structs (pos: 1-based position, year) for all-digit names."""
    names = F.col(names) if isinstance(names, str) else names
    tagged = F.transform(names, lambda n, i: F.when(n.rlike(YEAR_NAME), F.struct((i + 1).cast("int").alias("pos"), n.try_cast("bigint").alias("year"))))
    return F.filter(tagged, lambda x: x.isNotNull())


def with_report_columns(tables: DataFrame, strict: bool = True) -> DataFrame:
    """Add ``label_pos`` and ``years`` per file; with ``strict``, a file with
    no label column or no year column fails the job."""
    out = tables.withColumn("label_pos", label_position("names")).withColumn("years", year_columns("names"))
    if not strict:
        return out
    no_label = F.concat(F.lit("no month-label column in report "), F.col("report_id").cast("string"))
    no_years = F.concat(F.lit("no year columns in report "), F.col("report_id").cast("string"))
    twice = F.concat(F.lit("two columns name the same year in report "), F.col("report_id").cast("string"))
    distinct = F.array_distinct(F.transform("years", lambda y: y["year"]))
    checked = (
        F.when(F.col("label_pos") == 0, F.raise_error(no_label).cast("int"))
        .when(F.size("years") == 0, F.raise_error(no_years).cast("int"))
        .when(F.size(distinct) < F.size("years"), F.raise_error(twice).cast("int"))
        .otherwise(F.col("label_pos"))
    )
    return out.withColumn("label_pos", checked)


def select_report_columns(tables: DataFrame) -> DataFrame:
    """report_id, label_column and years (in file order) of each report."""
    t = with_report_columns(tables)
    return t.select(
        "report_id",
        F.element_at("names", F.col("label_pos")).alias("label_column"),
        F.transform("years", lambda y: y["year"]).alias("years"),
    )


def with_filter_columns(tables: DataFrame) -> DataFrame:
    """Add per file the 1-based positions (0: none) of the date column
    (``date_pos``) and the document column (``doc_pos``)."""
    return tables.withColumns({
        "date_pos": alias_position("names", REPORT_DATE_ALIASES),
        "doc_pos": alias_position("names", REPORT_DOC_TYPE_ALIASES),
    })


def record_filters(records: DataFrame, document: bool) -> DataFrame:
    """Drop records before the unpivot: always those whose date is invalid
    where the file has a date column; with ``document`` also those that are
    not final notes where the file has a document column."""
    staged = records.withColumns({
        "__date_cell": cell("fields", F.col("date_pos")),
        "__doc_cell": cell("fields", F.col("doc_pos")),
    })
    staged = with_utc_wall_time(staged, "__date_cell", "__date_utc")
    keep = (F.col("date_pos") == 0) | F.col("__date_utc").isNotNull()
    if document:
        keep = keep & ((F.col("doc_pos") == 0) | is_final_note("__doc_cell"))
    return filter_derived(staged, keep).drop("__date_cell", "__doc_cell", "__date_utc")


def unpivot_years(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record and year column: keep, record_no, month_name
    (trimmed label, null when missing), year and cell (raw, null when
    missing)."""
    keep = keep or ["report_id"]
    label = ustrip(cell("fields", F.col("label_pos")))
    out = records.select(*keep, "record_no", label.alias("month_name"), F.inline_outer(year_cells()))
    return out.filter(F.col("_year_pos").isNotNull()).drop("_year_pos")


def is_caption(month_name: Column) -> Column:
    """True for a caption row: the trimmed label contains the header word."""
    return F.coalesce(F.lower(month_name).contains(HEADER_ROW_WORD), F.lit(False))


def is_unit_cell(text: Column) -> Column:
    """True for a unit caption cell: the text contains the unit word."""
    return F.coalesce(F.lower(text).contains(UNIT_CELL_WORD), F.lit(False))


def is_data_cell(month_name: Column, text: Column) -> Column:
    """False for caption rows and unit cells, in any case."""
    return ~is_caption(month_name) & ~is_unit_cell(text)


def drop_header_rows(long: DataFrame) -> DataFrame:
    """Long report cells without the caption rows."""
    return filter_derived(long, ~is_caption(F.col("month_name")))


def drop_unit_cells(long: DataFrame) -> DataFrame:
    """Long report cells without unit caption cells; empty cells stay."""
    return filter_derived(long, ~is_unit_cell(F.col("cell")))


def drop_unknown_months(long: DataFrame) -> DataFrame:
    """Long report cells whose label is a month name, with its ``month``."""
    with_month = long.select("*", month_number("month_name").alias("month"))
    return filter_derived(with_month, F.col("month").isNotNull())


def project_monthly_contract(cells: DataFrame, weight: str, keep: list[str] | None = None) -> DataFrame:
    """The monthly columns of report cells: weight, value 0.0 and rows 1."""
    return cells.select(
        *(keep or []),
        F.col("year").cast("bigint").alias("year"),
        F.col("month").cast("bigint").alias("month"),
        F.col(weight).cast("double").alias("rundvekt_tonn"),
        F.lit(0.0).alias("forstehandsverdi_nok"),
        F.lit(1).cast("bigint").alias("rows"),
    )


def long_to_monthly(long: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Long report cells to monthly rows: drop captions, unit cells and
    labels that are not month names, then parse the weight with the lenient
    rule (text that is not a number fails the job). Nothing is summed."""
    keep = keep or ["report_id"]
    data = long.withColumn("month", month_number("month_name"))
    data = filter_derived(data, is_data_cell(F.col("month_name"), F.col("cell")) & F.col("month").isNotNull())
    data = with_number(data, "cell", "__w", LENIENT, fail="report weight")
    return project_monthly_contract(data, "__w", keep)


def year_cells(fields: Column | str = "fields") -> Column:
    """Array of (year, cell) structs of a record, one per year column."""
    fields = F.col(fields) if isinstance(fields, str) else fields
    return F.transform(
        "years", lambda y: F.struct(y["pos"].alias("_year_pos"), y["year"].alias("year"), cell(fields, y["pos"]).alias("cell"))
    )
