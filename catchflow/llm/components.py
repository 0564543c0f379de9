"""Connected components of a link table, by large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that ``links`` (a, b) mentions; component is
    the smallest id reachable.

    Each step hangs neighbours on the smallest id around, first those larger
    than a node, then the others, until every component is one star. Steps
    only aggregate minima and join on ids, so a node with very many links costs
    no task more than its share (adaptive execution splits the skewed join).
    """
    edges = _ordered(links.select(F.col("a"), F.col("b"))).checkpoint()
    state = _state(edges)
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    return _both(edges, ("a", "b"), ("b", "b")).toDF("id", "component").distinct()


def _both(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """(a, b) for each of the named ``pairs`` of columns, from one pass over ``rows``."""
    ends = [F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs]
    return rows.select(F.explode(F.array(*ends)).alias("ends")).select("ends.*")


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger id to the smaller; no loops."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both(edges, ("a", "b"), ("b", "a"))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    # Repeated links do no harm here; the small star drops them.
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return _ordered(_both(edges.join(lowest, "a"), ("b", "low"), ("a", "low")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
