"""Filtering on derived columns without re-deriving them.

Catalyst pushes a filter below the projections that compute the columns it
tests, substituting each column by its full defining expression. For a
cheap column that is what you want; for a column derived from tokenized
text or a parsed date, the pushed filter repeats the whole derivation --
once per reference, nested through every projection -- and the projection
above computes it again. :func:`filter_derived` keeps the filter above the
projection instead: that projection also carries the task's partition id,
and a projection with a non-deterministic column is one Catalyst never
pushes a filter through. The derived columns are then computed once per
row and the filter reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FENCE = "__fence"


def filter_derived(df: DataFrame, condition: Column, then: list | None = None) -> DataFrame:
    """``df.filter(condition)``, evaluated on the computed columns of ``df``.

    ``then`` optionally gives the columns to select afterwards (default: the
    columns of ``df``), saving a separate projection.
    """
    fenced = df.select("*", F.spark_partition_id().alias(_FENCE))
    # The fence must stay referenced by the filter, or Catalyst prunes it; a
    # null test would be folded away, since the partition id is never null.
    kept = fenced.filter(condition & (F.col(_FENCE) >= F.lit(0)))
    return kept.select(*(then if then is not None else df.columns))


# Inputs read in fewer partitions than this are spread before parsing.
SPREAD_PARTITIONS = 64


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over more cores before CPU-heavy parsing.

    An input read in few partitions (a small table in one or two Parquet row
    groups, say) is repartitioned round-robin into as many partitions as
    there are cores, up to :data:`SPREAD_PARTITIONS`, so the parsing that
    follows runs in parallel. An input with that many partitions already --
    every large input -- is left as it is, so the shuffle this adds is
    bounded by a few gigabytes of selected columns and never touches a big
    table. Call it on a scan, after selecting the needed columns: asking
    for the partition count of a plan that already holds a shuffle would
    run that shuffle.
    """
    if df.isStreaming:
        return df
    target = min(df.sparkSession.sparkContext.defaultParallelism, SPREAD_PARTITIONS)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
