"""What single vessels do: their trips, and how many of them are active."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchflow.operators.monthly import amount_as_double, sum_amounts
from catchflow.operators.notes import final_lines

#: Sketches of 2 ** 12 registers: counts up to a few hundred are exact, larger
#: ones are off by 1.6 % (standard error), at 4 KB for a busy month and area.
SKETCH_BITS = 12


def vessel_trips(lines: DataFrame, quiet_days: int = 3) -> DataFrame:
    """The trips of each vessel: runs of landing days with fewer than
    ``quiet_days`` whole days without a landing between them.

    Returns vessel_id, first_day, last_day, notes (distinct sales notes), rows,
    weight and value of final-note lines. Lines are totalled per vessel, day and
    note first; only a vessel's distinct landing days are put in order, which
    keeps the busiest vessel small.
    """
    found = final_lines(lines.where("vessel_id is not null"), "vessel_id", "landed_on", "note_id", "weight_amount", "value_amount")
    sums = [sum_amounts(name).alias(name) for name in ("weight_amount", "value_amount")]
    daily = found.groupBy("vessel_id", "landed_on", "note_id").agg(F.count("*").alias("rows"), *sums)
    order = Window.partitionBy("vessel_id").orderBy("landed_on")
    gap = F.date_diff("landed_on", F.lag("landed_on").over(order))
    days = daily.select("vessel_id", "landed_on").distinct()
    days = days.withColumn("begins", F.when(gap.isNull() | (gap > quiet_days), F.col("landed_on")))
    days = days.select("vessel_id", "landed_on", F.last("begins", True).over(order).alias("first_day"))
    trips = daily.join(days, ["vessel_id", "landed_on"]).groupBy("vessel_id", "first_day").agg(
        F.max("landed_on").alias("last_day"), F.count_distinct("note_id").alias("notes"), F.sum("rows").alias("rows"), *sums
    )
    return trips.select(
        "vessel_id", "first_day", "last_day", "notes", "rows",
        amount_as_double("weight_amount").alias("weight"), amount_as_double("value_amount").alias("value"),
    )


def write_vessel_summaries(lines: DataFrame, path: str) -> DataFrame:
    """Write a distinct-count sketch of the vessels with final notes for each
    catch area and landing month to ``path``, and return them read back.

    Sketches can be merged, so later reports count years, areas or any other
    span from this small table without going back to the lines.
    """
    found = final_lines(lines.where("vessel_id is not null"), "vessel_id", "catch_area", "year", "month")
    sketch = F.hll_sketch_agg("vessel_id", SKETCH_BITS).alias("vessels")
    summaries = found.groupBy("catch_area", "year", "month").agg(sketch)
    summaries.write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.schema(summaries.schema).parquet(path)


def active_vessels(summaries: DataFrame) -> DataFrame:
    """The number of different vessels per catch area and month, from the
    summaries of :func:`write_vessel_summaries`, and in all larger groups: a null
    month stands for the whole year, a null catch_area for all areas. Landings
    without a catch area count in all areas only."""
    sets = [["catch_area", "year", "month"], ["catch_area", "year"], ["year", "month"], ["year"]]
    counted = summaries.groupingSets([[F.col(c) for c in s] for s in sets], "catch_area", "year", "month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("vessels")).alias("vessels"), F.grouping("catch_area").alias("all_areas")
    )
    return counted.where("all_areas = 1 or catch_area is not null").select("catch_area", "year", "month", "vessels")
