"""Rows in a global order: each with the one that follows it, or with its number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, id_column: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``next_<column>`` for each of ``columns``, taken from the
    row with the next larger id, and after the last from the first.

    Rows are dealt into ranges of ids of about equal size, in one shuffle. The
    first row of each range is also sent to the range before it, where it
    follows the last one. Rows with equal ids follow each other in the order of
    their values. Rows without an id come before all others and are
    nobody's next but each other's; a row alone is its own next.
    """
    spark = rows.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [n / ranges for n in range(ranges)]
    firsts = rows.agg(F.min(id_column), F.percentile_approx(id_column, shares, 10 * ranges)).first()
    firsts = sorted({firsts[0], *firsts[1]}) if firsts[0] is not None else []
    home = F.greatest(F.size(F.filter(F.array(*map(F.lit, firsts)), lambda first: first <= F.col(id_column))), F.lit(1))
    home = F.coalesce(home, F.lit(1)) if firsts else F.lit(1)
    before = F.when(home == 1, F.lit(len(firsts) or 1)).otherwise(home - 1)
    own = F.struct(home.alias("range"), F.lit(False).alias("guest"))
    as_guest = F.struct(before.alias("range"), F.lit(True).alias("guest"))
    places = F.when(F.col(id_column).isin(firsts), F.array(own, as_guest)).otherwise(F.array(own))
    dealt = rows.select("*", F.explode(places).alias("__place"))
    order = Window.partitionBy("__place.range").orderBy("__place.guest", id_column, *columns)
    follow = [F.coalesce(F.lead(F.struct(c)).over(order), F.struct(c))[c].alias(f"next_{c}") for c in columns]
    return dealt.select("*", *follow).where("not __place.guest").drop("__place")


def numbered(rows: DataFrame, order: list[Column], into: str = "number") -> DataFrame:
    """``rows`` with the column ``into``, counting from 0 in the given order.

    Rows are sorted across partitions once; each partition then counts on from
    the sizes of those before it.
    """
    sorted_ = rows.orderBy(*order).select("*", F.monotonically_increasing_id().alias(into)).checkpoint()
    part, row = F.shiftright(into, 33), F.col(into).bitwiseAND((1 << 33) - 1)
    before, total = [], 0
    for part_number, count in sorted(tuple(r) for r in sorted_.groupBy(part).count().collect()):
        before += [F.lit(part_number), F.lit(total)]
        total += count
    return sorted_.withColumn(into, F.create_map(*before)[part] + row) if before else sorted_
