"""First-hand prices of final-note lines: the last known one, and series without holes.

A price is a summed value divided by a summed weight. Lines are totalled per
day or month first, so what is ordered in time has at most one row a day for each
species and place, however many lines a busy place has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchflow.operators.monthly import amount_as_double, sum_amounts
from catchflow.operators.notes import final_lines

PLACE = ("species", "landing_place")


def _prices(lines: DataFrame, *keys: str) -> DataFrame:
    """The price of each group of lines that have both a weight and a value."""
    priced = lines.where("weight > 0 and value > 0").groupBy(*keys).agg(
        sum_amounts("weight_amount").alias("weight_amount"), sum_amounts("value_amount").alias("value_amount")
    )
    price = amount_as_double("value_amount") / amount_as_double("weight_amount")
    return priced.select(*keys, price.alias("price"))


def landing_price_as_of(lines: DataFrame) -> DataFrame:
    """Final-note lines without a first-hand value, each valued at the last price
    of its species and landing place up to and including its landing day.

    Returns line_id, species, landing_place, weight, price_date, price and
    estimated_value; the last three are null where no price is known yet or the
    line has no landing place. Prices and the days that need one are merged in
    order of time, so no line meets more than one price.
    """
    found = final_lines(lines, *PLACE, "landed_on", "weight", "value", "weight_amount", "value_amount", "first_hand_value")
    days = _prices(found.where("landing_place is not null"), *PLACE, "landed_on")
    unpriced = found.where("first_hand_value is null or first_hand_value = ''").select("line_id", *PLACE, "landed_on", "weight")
    asked = unpriced.where("landing_place is not null").select(*PLACE, "landed_on", F.lit(None).cast("double").alias("price"))
    timeline = days.union(asked).groupBy(*PLACE, "landed_on").agg(F.max("price").alias("price"))
    known = F.last(F.when(F.col("price").isNotNull(), F.struct(F.col("landed_on").alias("price_date"), "price")), True)
    timeline = timeline.select(*PLACE, "landed_on", known.over(Window.partitionBy(*PLACE).orderBy("landed_on")).alias("last"))
    valued = unpriced.join(timeline, [*PLACE, "landed_on"], "left")
    estimate = (F.col("weight") * F.col("last.price")).alias("estimated_value")
    return valued.select("line_id", *PLACE, "weight", "last.price_date", "last.price", estimate)


def complete_month_series(lines: DataFrame) -> DataFrame:
    """The monthly price of each species and landing place, from its first to its
    last month with one, without holes.

    A month without a price is marked ``filled`` and takes the mean of the prices
    of the same calendar month in the nearest years before and after, or the one
    there is; without any, it lies on the straight line between the nearest
    months with a price. Filled prices never serve to fill others.
    """
    found = final_lines(lines, *PLACE, "year", "month", "weight", "value", "weight_amount", "value_amount")
    known = _prices(found.where("landing_place is not null"), *PLACE, "year", "month")
    known = known.select(*PLACE, (F.col("year") * 12 + F.col("month") - 1).alias("at"), "price")
    spans = known.groupBy(*PLACE).agg(F.sequence(F.min("at"), F.max("at")).alias("at"))
    months = spans.select(*PLACE, F.explode("at").alias("at")).join(known, [*PLACE, "at"], "left")
    months = months.withColumn("month", F.col("at") % 12 + 1)
    point = F.when(F.col("price").isNotNull(), F.struct("at", "price"))

    def nearest(keys: tuple[str, ...], order: Column) -> Column:
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(point, True).over(before)

    sides = {"earlier": F.col("at").asc(), "later": F.col("at").desc()}
    near = months.select(
        "*", *(nearest((*PLACE, "month"), order).alias(f"{side}_year") for side, order in sides.items()),
        *(nearest(PLACE, order).alias(side) for side, order in sides.items()),
    )
    before, after = F.col("earlier_year.price"), F.col("later_year.price")
    slope = (F.col("later.price") - F.col("earlier.price")) / (F.col("later.at") - F.col("earlier.at"))
    line = F.col("earlier.price") + slope * (F.col("at") - F.col("earlier.at"))
    return near.select(
        *PLACE, F.floor(F.col("at") / 12).alias("year"), "month",
        F.coalesce("price", (before + after) / 2, before, after, line).alias("price"), F.col("price").isNull().alias("filled"),
    )
