"""Number and date rules on small hand-made cells, including odd ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from catchflow.functions.dates import utc_instant, with_period, with_utc_wall_time
from catchflow.functions.numbers import BASIC, LENIENT, with_number

NBSP, TAB, NNBSP, MINUS = "\u00a0", "\t", "\u202f", "\u2212"

# (text, lenient, basic); None means invalid.
NUMBER_CASES = [
    (None, 0.0, 0.0),
    ("", 0.0, 0.0),
    ("   ", 0.0, None),
    ("-", 0.0, None),
    (".", 0.0, None),
    ("1 234,5", 1234.5, 1234.5),
    (f"1{NBSP}234,5", 1234.5, None),
    (f"1{TAB}234,5", 1234.5, None),
    (f"{NBSP}12", 12.0, None),
    ("- 5", -5.0, -5.0),
    ("1,234", 1.234, 1.234),
    ("1.234", 1.234, 1.234),
    ("1e3", 1000.0, 1000.0),
    ("1.234,5", None, None),
    (",", None, None),
    ("abc", None, None),
    ("1d", None, None),
    ("0x1p3", None, None),
    (f"1{NNBSP}000", None, None),
    (f"{MINUS}5", None, None),
    ("1_000", None, None),
    ("inf", None, None),
    ("NAN", None, None),
    ("1e400", None, None),
    ("ca 300", None, None),
    ("12kg", None, None),
    ("n/a", None, None),
]


@pytest.mark.parametrize("rule,position", [(LENIENT, 1), (BASIC, 2)])
def test_number_rules(spark, rule, position):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(NUMBER_CASES)], "i int, t string")
    got = {r.i: (r.n, r.n_valid) for r in with_number(df, "t", "n", rule).collect()}
    for i, case in enumerate(NUMBER_CASES):
        want = case[position]
        value, valid = got[i]
        if want is None:
            assert not valid and value is None, case
        else:
            assert valid and math.isclose(value, want), case


def test_lenient_agrees_with_basic_where_basic_reads(spark):
    df = spark.createDataFrame([(c[0],) for c in NUMBER_CASES], "t string")
    rows = with_number(with_number(df, "t", "b", BASIC), "t", "l", LENIENT).collect()
    for r in rows:
        if r.b_valid:
            assert r.l_valid and r.l == r.b, r.t


def test_exact_values_round_to_six_decimals(spark):
    df = spark.createDataFrame([("0,1234565",), ("12 345 678,9",)], "t string")
    got = [r.n_exact for r in with_number(df, "t", "n").collect()]
    assert [str(x) for x in got] == ["0.123457", "12345678.900000"]


DATE_CASES = [
    ("2024-02-01", (2024, 2)),
    ("01.02.2024", (2024, 2)),
    ("1.2.2024", (2024, 2)),
    ("13.02.2024", (2024, 2)),
    (" 2024-02-01 ", (2024, 2)),
    ("2024-01-01T00:30:00+01:00", (2023, 12)),
    ("2024-01-31T23:30:00-01:00", (2024, 2)),
    ("2024-02-01T10:15Z", (2024, 2)),
    ("2024-02-01 10:15:30.123456789", (2024, 2)),
    ("31.02.2024", None),
    ("30.02.2020", None),
    ("2024", None),
    ("20240115", None),
    ("ukjent", None),
    ("?", None),
    ("", None),
    (None, None),
    ("2024-13-01", None),
    ("2024-02-01T24:00", None),
    ("2024-02-01T10:61", None),
    ("2024-02-01Z", None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_dates_do_not_depend_on_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(DATE_CASES)], "i int, t string")
        got = {r.i: (r.year, r.month) for r in with_period(df, "t", keep_invalid=True).collect()}
        for i, (text, want) in enumerate(DATE_CASES):
            assert got[i] == (want or (None, None)), text
        instants = with_utc_wall_time(df, "t", "w").select("i", F.unix_micros(utc_instant("w")).alias("us")).collect()
        by_i = {r.i: r.us for r in instants}
        assert by_i[5] == 1704065400 * 1_000_000  # 2023-12-31T23:30:00Z
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_invalid_dates_are_dropped(spark):
    df = spark.createDataFrame([(c[0],) for c in DATE_CASES], "t string")
    assert with_period(df, "t").count() == sum(1 for c in DATE_CASES if c[1])
