"""Analyses of final-note lines, held against plain Python over the same lines."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import product

import numpy as np
import pytest

from catchflow.plans import buyers, landing_statistics, prices, vessels
from catchflow.plans.landing_statistics import level_spans


@pytest.fixture(scope="module")
def notes(spark, data_root):
    """Export lines of the smallest table, some of them twice."""
    table = spark.read.parquet(f"{data_root}/sf0.001/landing_notes.parquet")
    return table.union(table.where("line_id % 10 = 0")).cache()


def grouped(rows, key):
    out = defaultdict(list)
    for row in rows:
        out[key(row)].append(row)
    return out


def total(rows, which):
    return float(sum((r["exact"][which] for r in rows), Decimal(0)))


def close(found, wanted):
    """Equal rows, but for the last digits of floating-point numbers."""
    assert found.keys() == wanted.keys()
    for key, values in wanted.items():
        for a, b in zip(found[key], values, strict=True):
            assert a == b or (isinstance(b, float) and a == pytest.approx(b, rel=1e-9)), (key, found[key], values)


def test_equal_buyers(spark):
    # Made-up lines: equal buyers, one who only returned goods, and lines without a buyer or place.
    rows = [("b", "p", "10"), ("a", "p", "4"), ("a", "p", "6"), ("c", "p", "-5"), (None, "p", "99"), ("a", None, "99"), ("c", "q", "0")]
    table = spark.createDataFrame(
        [(n, "0", "2023-05-01", "1", value, buyer, place) for n, (buyer, place, value) in enumerate(rows)],
        "line_id long, doc_type string, landing_date string, round_weight string, first_hand_value string, buyer_id string, landing_place string",
    )
    assert [tuple(r) for r in buyers.buyer_concentration(table).collect()] == [("p", 2023, 2, 20.0, "a", 0.5, 1.0, 0.5)]


def divisions(n, least):
    """All divisions of n values into spans of at least ``least``."""
    yield [(0, n)]
    for last in range(least, n - least + 1):
        for rest in divisions(last, least):
            yield [*rest, (last, n)]


def test_spans_cost_least_of_all_divisions():
    draw = np.random.default_rng(4)
    for case in range(40):
        n = int(draw.integers(1, 15))
        series = draw.normal(size=n) + np.repeat(draw.normal(size=5) * 3, 3)[:n] * (case % 2)
        price = np.mean(np.diff(series) ** 2) * np.log(n) if n > 1 else 0
        cost = lambda spans: sum(((series[a:b] - series[a:b].mean()) ** 2).sum() + price for a, b in spans)
        best = min(divisions(n, 3), key=cost) if n >= 6 else [(0, n)]
        assert level_spans(series, 3) == best == level_spans(series * 1e6, 3)
    assert level_spans(np.zeros(100)) == [(0, 100)]
    assert level_spans(np.repeat([1.0, 9.0], 30)) == [(0, 30), (30, 60)]


def test_lasting_changes(spark, notes):
    # Made up: three years with a season, the level of one species rises in the second.
    rows = [
        (y * 100 + m, y, m, species, str(10 * m + (500 if species == "sei" and y > 2020 else 0) + (7 * m) % 5))
        for species in ("sei", "hyse") for y in (2020, 2021, 2022) for m in range(1, 13)
    ]
    table = spark.createDataFrame([(n, "0", f"{y}-{m:02}-05", s, w, "1") for n, (_, y, m, s, w) in enumerate(rows)],
                                  "line_id long, doc_type string, landing_date string, species string, round_weight string, first_hand_value string")
    found = sorted(tuple(r)[:3] for r in landing_statistics.landing_change_points(table).collect())
    assert found == [
        ("hyse", date(2020, 1, 1), date(2022, 12, 1)),
        ("sei", date(2020, 1, 1), date(2020, 12, 1)), ("sei", date(2021, 1, 1), date(2022, 12, 1)),
    ]
    spans = landing_statistics.landing_change_points(notes).toPandas()
    assert (spans.groupby("species")["first_month"].min().nunique(), spans.groupby("species")["last_month"].max().nunique()) == (1, 1)


def test_no_lines(notes, work_dir):
    none = notes.where("false")
    for job in (landing_statistics.landing_cube, landing_statistics.landing_weight_outliers, landing_statistics.landing_change_points,
                landing_statistics.reporting_delay_forecast, prices.landing_price_as_of, prices.complete_month_series, vessels.vessel_trips,
                buyers.buyer_concentration):
        assert job(none).count() == 0
    assert vessels.active_vessels(vessels.write_vessel_summaries(none, work_dir)).count() == 0
