"""Who buys the landings: how far a place depends on its largest buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchflow.operators.monthly import amount_as_double, sum_amounts
from catchflow.operators.notes import final_lines


def buyer_concentration(lines: DataFrame, largest: int = 3) -> DataFrame:
    """How the value landed at each place in a year is shared among its buyers.

    Returns landing_place, year, buyers (those with a summed value above 0), value,
    largest_buyer and its largest_share, top_share (of the ``largest`` biggest
    buyers together) and concentration, the sum of the squared shares: 1 with a
    single buyer, 1/n with n equal ones. Of buyers with equal values the one first
    by buyer_id counts as larger. Lines without a place or a buyer are left out.

    Lines are totalled per place, year and buyer before buyers are put in order, so
    a busy place is as small as its list of buyers.
    """
    place = ("landing_place", "year")
    found = final_lines(lines.where("landing_place is not null and buyer_id is not null"), *place, "buyer_id", "value_amount")
    bought = found.groupBy(*place, "buyer_id").agg(sum_amounts("value_amount").alias("value"))
    bought = bought.select(*place, "buyer_id", amount_as_double("value").alias("value")).where("value > 0")
    order = Window.partitionBy(*place).orderBy(F.desc("value"), "buyer_id")
    ranked = bought.withColumn("rank", F.row_number().over(order))
    value, rank = F.col("value"), F.col("rank")
    total = F.sum("value")
    return ranked.groupBy(*place).agg(
        F.count("*").alias("buyers"), total.alias("value"),
        F.max(F.when(rank == 1, F.col("buyer_id"))).alias("largest_buyer"),
        (F.max("value") / total).alias("largest_share"),
        (F.sum(F.when(rank <= largest, value)) / total).alias("top_share"),
        (F.sum(value * value) / (total * total)).alias("concentration"),
    )
