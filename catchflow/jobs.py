"""Ready-to-run jobs: each takes a session and the folder holding the landing
tables (``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs that publish files write them under a fresh folder inside the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), or at ``out`` if given,
where they replace what an earlier run published, and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchflow.functions.dates import with_period
from catchflow.functions.stages import spread
from catchflow.operators import notes as note_ops
from catchflow.operators import reports as report_ops
from catchflow.operators.monthly import aggregate_monthly as aggregate_lines
from catchflow.operators.monthly import final_note_lines, sort_by_period as sort_periods
from catchflow.operators.monthly import first_periods as take_first_periods
from catchflow.sources.transactions import value_measure
from catchflow.plans import buyers, inspect, landing_statistics, prices, reports, transactions, vessels
from catchflow.session import new_work_folder
from catchflow.sinks.files import read_csv, read_parquet, write_csv, write_parquet
from catchflow.sources.tables import read_table


def _notes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_notes")


def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_archives")


def _note_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "note_files")


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_reports")


# Export lines ---------------------------------------------------------------

def filter_final_notes(spark: SparkSession, folder: str) -> DataFrame:
    return note_ops.filter_final_notes(_notes(spark, folder))


def parse_dates_utc(spark: SparkSession, folder: str) -> DataFrame:
    return note_ops.parse_dates_utc(_notes(spark, folder))


def add_period(spark: SparkSession, folder: str) -> DataFrame:
    return note_ops.add_period(_notes(spark, folder))


def clean_numbers_basic(spark: SparkSession, folder: str) -> DataFrame:
    return note_ops.clean_numbers_basic(_notes(spark, folder))


def clean_numbers_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return note_ops.clean_numbers_lenient(_notes(spark, folder))


def quarantine_invalid_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the quarantine and clean tables, returns the failing lines."""
    out = new_work_folder(spark, "quarantine")
    failed, _ = note_ops.split_quarantine(_notes(spark, folder), out)
    return failed.select("line_id", "doc_type", "reasons")


def typed_landing_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the typed lines by landing month, and the rejected ones beside
    them, and returns the typed lines."""
    return note_ops.write_typed_lines(_notes(spark, folder), out or new_work_folder(spark, "typed-lines"))[0]


def late_lines_report(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Per landing month, the share of final-note lines received late."""
    return note_ops.late_lines_report(_notes(spark, folder), days)


def landing_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's landings by species, gear and catch area, with all subtotals."""
    return landing_statistics.landing_cube(_notes(spark, folder))


def landing_weight_outliers(spark: SparkSession, folder: str, spread_factor: float = 1.5) -> DataFrame:
    """Lines whose weight is far outside the usual range of their species and gear."""
    return landing_statistics.landing_weight_outliers(_notes(spark, folder), spread_factor)


def landing_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """The spans of months in which each species' landings kept to one level."""
    return landing_statistics.landing_change_points(_notes(spark, folder))


def reporting_delay_forecast(spark: SparkSession, folder: str, until: str | None = None) -> DataFrame:
    """Landing months with their totals so far and as they are likely to end."""
    return landing_statistics.reporting_delay_forecast(_notes(spark, folder), until)


def landing_price_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Lines without a value, valued at the last known price of their place."""
    return prices.landing_price_as_of(_notes(spark, folder))


def complete_month_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly prices per species and landing place, with missing months filled."""
    return prices.complete_month_series(_notes(spark, folder))


def vessel_trips(spark: SparkSession, folder: str, quiet_days: int = 3) -> DataFrame:
    """Each vessel's landings grouped into trips."""
    return vessels.vessel_trips(_notes(spark, folder), quiet_days)


def active_vessels(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes monthly vessel summaries per catch area and returns the number of
    active vessels that they give for months, years, areas and all areas."""
    summaries = vessels.write_vessel_summaries(_notes(spark, folder), out or new_work_folder(spark, "vessel-summaries"))
    return vessels.active_vessels(summaries)


def buyer_concentration(spark: SparkSession, folder: str, largest: int = 3) -> DataFrame:
    """How the value landed at each place in a year is shared among its buyers."""
    return buyers.buyer_concentration(_notes(spark, folder), largest)


def drop_invalid_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines with a valid landing date, all columns unchanged."""
    lines = _notes(spark, folder)
    return with_period(spread(lines), "landing_date").drop("year", "month")


def aggregate_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals of final notes, unsorted: the aggregation step alone."""
    lines = spread(_notes(spark, folder).select("doc_type", "landing_date", "round_weight", "first_hand_value"))
    return aggregate_lines(final_note_lines(lines)).select("year", "month", "rundvekt_tonn", "forstehandsverdi_nok", "rows")


def final_notes_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.final_notes_monthly(_notes(spark, folder))


def species_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.species_monthly(_notes(spark, folder))


def species_year_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each species' weight this month and so far this year, beside last year's."""
    return transactions.species_year_to_date(_notes(spark, folder))


def first_periods(spark: SparkSession, folder: str) -> DataFrame:
    return take_first_periods(transactions.final_notes_monthly(_notes(spark, folder)), 10)


def sink_parquet(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    path = out or f"{new_work_folder(spark, 'monthly-parquet')}/monthly.parquet"
    monthly = transactions.final_notes_monthly(_notes(spark, folder))
    write_parquet(monthly, path)
    return read_parquet(spark, path)


def sink_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    path = out or f"{new_work_folder(spark, 'monthly-csv')}/monthly.csv"
    monthly = transactions.final_notes_monthly(_notes(spark, folder))
    write_csv(monthly, path)
    return read_csv(spark, path)


# Note files -----------------------------------------------------------------

def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    return inspect.scan_csv(_note_files(spark, folder))


def note_files_monthly_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.note_files_monthly_distinct(_note_files(spark, folder))


def default_missing_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Per note-file record, the value measure with 0.0 for files that have
    no value column."""
    return value_measure(_note_files(spark, folder))


def note_files_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return transactions.note_files_monthly(_note_files(spark, folder))


# Archives -------------------------------------------------------------------

def archive_members(spark: SparkSession, folder: str) -> DataFrame:
    return inspect.archive_members(_archives(spark, folder))


def validate_archives(spark: SparkSession, folder: str) -> DataFrame:
    return inspect.validate_archives(_archives(spark, folder))


def scan_zipped_csv(spark: SparkSession, folder: str) -> DataFrame:
    return inspect.scan_zipped_csv(_archives(spark, folder))


def preview_scan(spark: SparkSession, folder: str) -> DataFrame:
    return inspect.preview_scan(_archives(spark, folder))


def transactions_monthly(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes one Parquet output per archive year and returns the totals."""
    out = out or new_work_folder(spark, "transactions-monthly")
    result = transactions.transactions_monthly(_archives(spark, folder))
    transactions.write_transactions_monthly(result, out)
    # With its schema given, an output without any rows can be read as well.
    written = spark.read.schema(result.schema).parquet(out).select(
        F.col("archive_year").cast("bigint"), "year", "month", "rundvekt_tonn", "forstehandsverdi_nok", "rows"
    )
    take_first_periods(written.drop("archive_year"), 10).show()
    return written


def transactions_monthly_year(spark: SparkSession, folder: str, year: int = 2024, out: str | None = None) -> DataFrame:
    """Rebuilds the output of one export year and returns it."""
    out = out or new_work_folder(spark, "transactions-monthly")
    result = transactions.transactions_monthly_year(_archives(spark, folder), year)
    transactions.write_transactions_monthly_year(result, out, year)
    return read_parquet(spark, f"{out}/archive_year={year}")


def exports_against_note_files(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals of the yearly exports beside those of the daily files."""
    return transactions.exports_against_note_files(_archives(spark, folder), _note_files(spark, folder))


def latest_landings_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals over exports and daily files, each line as last delivered."""
    return transactions.latest_landings_monthly(_archives(spark, folder), _note_files(spark, folder))


# Reports --------------------------------------------------------------------

def detect_csv_dialect(spark: SparkSession, folder: str) -> DataFrame:
    return inspect.detect_csv_dialect(_reports(spark, folder))


def scan_mixed_csv(spark: SparkSession, folder: str) -> DataFrame:
    return inspect.scan_mixed_csv(_reports(spark, folder))


def report_header_groups(spark: SparkSession, folder: str) -> DataFrame:
    return inspect.report_header_groups(_reports(spark, folder))


def select_report_columns(spark: SparkSession, folder: str) -> DataFrame:
    return inspect.select_report_columns(_reports(spark, folder))


def unpivot_years(spark: SparkSession, folder: str) -> DataFrame:
    return inspect.unpivot_report_years(_reports(spark, folder))


def map_month_names(spark: SparkSession, folder: str) -> DataFrame:
    return inspect.map_month_names(_reports(spark, folder))


def drop_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivoted report cells without caption rows."""
    return report_ops.drop_header_rows(reports.report_long(_reports(spark, folder)))


def drop_unit_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivoted report cells without unit caption cells."""
    return report_ops.drop_unit_cells(reports.report_long(_reports(spark, folder)))


def drop_unknown_months(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivoted report cells whose label is a month name, with the month."""
    return report_ops.drop_unknown_months(reports.report_long(_reports(spark, folder)))


def project_monthly_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly rows in the five shared monthly columns only."""
    return reports.report_to_monthly(_reports(spark, folder)).drop("report_id")


def sort_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly rows ordered by year, then month."""
    return sort_periods(reports.report_to_monthly(_reports(spark, folder)))


def report_to_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_to_monthly(_reports(spark, folder))


def domestic_report_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.domestic_report_monthly(_reports(spark, folder))


def foreign_report_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.foreign_report_monthly(_reports(spark, folder))


def current_report_figures(spark: SparkSession, folder: str) -> DataFrame:
    """The newest and the first published figure of each feed and month."""
    return reports.current_report_figures(_reports(spark, folder))


def publish_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return reports.publish_reports(_reports(spark, folder), out or new_work_folder(spark, "reports"))


def validate_report_files(spark: SparkSession, folder: str) -> DataFrame:
    return reports.validate_report_files(_reports(spark, folder))


# Headers of all landing files ----------------------------------------------

def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    return inspect.normalize_headers(_note_files(spark, folder), _archives(spark, folder), _reports(spark, folder))


def resolve_columns(spark: SparkSession, folder: str) -> DataFrame:
    return inspect.resolve_columns(_note_files(spark, folder), _archives(spark, folder))

