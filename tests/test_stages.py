"""The plan helpers: fenced filters and spreading of small inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from catchflow.functions.stages import SPREAD_PARTITIONS, filter_derived, spread


def test_filter_derived_reads_the_computed_column(spark):
    df = spark.range(100).select("id", F.regexp_replace(F.col("id").cast("string"), "1", "x").alias("t"))
    plain = df.filter(F.col("t").contains("x"))
    fenced = filter_derived(df, F.col("t").contains("x"))
    assert sorted(plain.collect()) == sorted(fenced.collect())
    optimized = fenced._jdf.queryExecution().optimizedPlan().toString()
    # The pushed-down form would repeat regexp_replace inside the filter.
    assert optimized.count("regexp_replace") == 1
    assert fenced.columns == ["id", "t"]


def test_filter_derived_then_selects(spark):
    df = spark.range(10).select("id", (F.col("id") * 2).alias("d"))
    out = filter_derived(df, F.col("d") > 10, then=["id"])
    assert out.columns == ["id"] and sorted(r.id for r in out.collect()) == [6, 7, 8, 9]


def test_spread_leaves_partitioned_inputs_alone(spark):
    many = spark.range(0, 1000, numPartitions=SPREAD_PARTITIONS)
    assert spread(many) is many
    one = spark.range(0, 1000, numPartitions=1)
    spread_one = spread(one)
    assert spread_one.rdd.getNumPartitions() == min(spark.sparkContext.defaultParallelism, SPREAD_PARTITIONS)
    assert sorted(r.id for r in spread_one.collect()) == list(range(1000))


def test_spread_ignores_streams(spark):
    stream = spark.readStream.format("rate").load()
    assert spread(stream) is stream
