"""Statistics over final-note lines: totals with all subtotals, unusual weights,
lasting changes and what is still to come in."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchflow.operators.monthly import amount_as_double, sum_amounts
from catchflow.operators.notes import final_lines

DIMENSIONS = ("species", "gear", "catch_area")
#: Rank error of quartiles: 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
#: A level that shifts for fewer months is no lasting change.
LEAST_MONTHS = 12


def landing_cube(lines: DataFrame) -> DataFrame:
    """Weight, value and line count per year for every selection of species,
    gear and catch area; ``level`` names the selected columns, or ``total``.

    Columns that are not selected are null; a selected one can be null itself.
    The subtotals are added up from the finest totals, not from the lines.
    """
    found = final_lines(lines, "year", *DIMENSIONS, "weight_amount", "value_amount")
    sums = [sum_amounts(name).alias(name) for name in ("weight_amount", "value_amount")]
    finest = found.groupBy("year", *DIMENSIONS).agg(*sums, F.count("*").alias("rows"))
    chosen = [["year", *names] for n in range(len(DIMENSIONS) + 1) for names in combinations(DIMENSIONS, n)]
    level = F.concat_ws(",", *(F.when(F.grouping(name) == 0, name) for name in DIMENSIONS))
    cube = finest.groupingSets([[F.col(c) for c in names] for names in chosen], "year", *DIMENSIONS).agg(
        *sums, F.sum("rows").alias("rows"), level.alias("level")
    )
    return cube.select(
        F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"), "year", *DIMENSIONS,
        amount_as_double("weight_amount").alias("rundvekt_tonn"),
        amount_as_double("value_amount").alias("forstehandsverdi_nok"), "rows",
    )


def landing_weight_outliers(lines: DataFrame, spread_factor: float = 1.5) -> DataFrame:
    """Final-note lines whose weight is far outside the usual range of their
    species and gear: above q3 * (q3/q1)^K or below q1 / (q3/q1)^K, with K being
    ``spread_factor``. Weights of zero or less are neither judged nor counted.

    The quartiles come from quantile sketches that every task builds and Spark
    merges, so no group is sorted or gathered, however common its species.
    """
    found = final_lines(lines, "species", "gear", "weight").where("weight > 0")
    quartiles = F.percentile_approx("weight", [0.25, 0.75], QUANTILE_ACCURACY).alias("quartiles")
    usual = found.groupBy(F.col("species").alias("__species"), F.col("gear").alias("__gear")).agg(quartiles)
    judged = found.join(usual, (F.col("species") == F.col("__species")) & F.col("gear").eqNullSafe(F.col("__gear")))
    judged = judged.select("line_id", "species", "gear", "weight", F.col("quartiles")[0].alias("q1"), F.col("quartiles")[1].alias("q3"))
    reach = F.pow(F.col("q3") / F.col("q1"), F.lit(spread_factor))
    return judged.where((F.col("weight") > F.col("q3") * reach) | (F.col("weight") < F.col("q1") / reach))


def landing_change_points(lines: DataFrame) -> DataFrame:
    """The spans of months in which each species' landings kept to one level,
    apart from the seasons: species, first_month, last_month and mean_tonn.

    Every species has one series over the months of the whole input, 0 where it
    was not landed. Levels are judged on what is left without the mean of each
    calendar month; see :func:`level_spans`. Only monthly sums reach Python.
    """
    found = final_lines(lines, "species", "year", "month", "weight_amount")
    at = (F.col("year") * 12 + F.col("month") - 1).alias("at")
    monthly = found.groupBy("species", at).agg(sum_amounts("weight_amount").alias("weight"))
    everything = Window.partitionBy(F.lit(0))
    monthly = monthly.select(
        "species", "at", amount_as_double("weight"), F.min("at").over(everything).alias("first"), F.max("at").over(everything).alias("last")
    )
    spans = monthly.groupBy("species").applyInPandas(_species_spans, "species string, first long, last long, mean_tonn double")
    day = lambda name: F.make_date(F.floor(F.col(name) / 12).cast("int"), (F.col(name) % 12 + 1).cast("int"), F.lit(1))
    return spans.select("species", day("first").alias("first_month"), day("last").alias("last_month"), "mean_tonn")


def _species_spans(rows: pd.DataFrame) -> pd.DataFrame:
    first = int(rows["first"].iloc[0])
    series = np.zeros(int(rows["last"].iloc[0]) - first + 1)
    series[rows["at"].to_numpy() - first] = rows["weight"]
    months = np.arange(first, first + len(series)) % 12
    usual = np.bincount(months, series, 12) / np.maximum(np.bincount(months, minlength=12), 1)
    spans = level_spans(series - usual[months])
    out = [(rows["species"].iloc[0], first + a, first + b - 1, series[a:b].mean()) for a, b in spans]
    return pd.DataFrame(out, columns=["species", "first", "last", "mean_tonn"])


def level_spans(series: np.ndarray, least: int = LEAST_MONTHS) -> list[tuple[int, int]]:
    """The division of a series into spans of ``least`` or more values that costs
    least: the squared distances from each span's mean, and for each span
    2 * s * ln(n), s being half the mean squared step from one value to the next.
    Of divisions that cost the same, the one with the fewest spans."""
    n = len(series)
    if n < 2 * least:
        return [(0, n)]
    series = series / (np.abs(series).max() or 1)
    one, two = (np.concatenate(([0.0], np.cumsum(series**power))) for power in (1, 2))
    price = np.mean(np.diff(series) ** 2) * np.log(n)
    # Costs that differ by less are equal but for rounding.
    close = 1e-12 * max(two[-1], 1e-300)
    cost, spans, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(least, n + 1):
        starts = np.arange(end - least + 1)
        total = cost[starts] + two[end] - two[starts] - (one[end] - one[starts]) ** 2 / (end - starts) + price
        equal = np.flatnonzero(total <= total.min() + close)
        begin[end] = equal[np.argmin(spans[equal])]
        cost[end], spans[end] = total[begin[end]], spans[begin[end]] + 1
    found = [(int(begin[n]), n)]
    while found[0][0]:
        found.insert(0, (int(begin[found[0][0]]), found[0][0]))
    return found


def reporting_delay_forecast(lines: DataFrame, until: str | None = None) -> DataFrame:
    """The final line count and weight of each landing month, estimated at the end
    of month ``until`` (``yyyy-MM``) from how late the lines of earlier months
    came in. By default that is the latest month in which a line was received in
    its own landing month.

    Returns year, month, rows and rundvekt_tonn so far, growth, final_rows and
    final_tonn. ``growth`` multiplies, for every further month of delay, by how
    much the counts of months old enough to tell rose in it (chain ladder). Lines
    are reduced to counts per landing month and delay in one pass.
    """
    received = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    lines = lines.withColumn("received", (F.year(received) * 12 + F.month(received) - 1).cast("bigint"))
    found = final_lines(lines, "year", "month", "received", "weight_amount")
    at = F.col("year") * 12 + F.col("month") - 1
    cells = found.groupBy(at.alias("at"), "received").agg(F.count("*").alias("rows"), sum_amounts("weight_amount").alias("weight"))
    everything = Window.partitionBy(F.lit(0))
    if until is None:
        now = F.max(F.when(F.col("received") == F.col("at"), F.col("at"))).over(everything)
    else:
        year, month = map(int, until.split("-"))
        now = F.lit(year * 12 + month - 1).cast("bigint")
    cells = cells.withColumn("now", now).where("at <= now and received <= now")
    delay, age = F.greatest(F.col("received") - F.col("at"), F.lit(0)), F.col("now") - F.col("at")
    # A month tells of the step from delay d to d + 1 if it is older than d. Its
    # lines of delay k count before the step from d = k on, after it from k - 1 on.
    none = F.lit(0).cast("bigint")
    changes = [(delay, F.col("rows"), none), (F.greatest(delay - 1, F.lit(0)), none, F.col("rows")), (age, -F.col("rows"), -F.col("rows"))]
    named = [F.struct(*(c.alias(name) for c, name in zip(change, ("delay", "before", "after")))) for change in changes]
    changes = cells.select(F.explode(F.array(*named)).alias("c")).groupBy("c.delay").agg(
        F.sum("c.before").alias("before"), F.sum("c.after").alias("after")
    )
    rising, falling = (Window.partitionBy(F.lit(0)).orderBy(o) for o in (F.col("delay"), F.col("delay").desc()))
    steps = changes.select("delay", F.sum("before").over(rising).alias("before"), F.sum("after").over(rising).alias("after"),
                           (F.lead("delay").over(rising) - F.col("delay")).alias("steps"))
    factor = F.when(F.col("before") > 0, F.pow(F.col("after") / F.col("before"), F.coalesce("steps", F.lit(1)))).otherwise(1.0)
    growth = steps.select("delay", F.product(factor).over(falling).alias("growth"))
    months = cells.groupBy("at", age.alias("delay")).agg(F.sum("rows").alias("rows"), sum_amounts("weight").alias("weight"))
    months = months.join(growth, "delay").withColumn("rundvekt_tonn", amount_as_double("weight"))
    return months.select(
        F.floor(F.col("at") / 12).alias("year"), (F.col("at") % 12 + 1).alias("month"), "rows", "rundvekt_tonn", "growth",
        (F.col("rows") * F.col("growth")).alias("final_rows"), (F.col("rundvekt_tonn") * F.col("growth")).alias("final_tonn"),
    )
