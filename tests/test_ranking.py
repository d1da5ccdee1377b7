"""Skew-safe descending positions agree with a plain per-group window."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadscope.functions.ranking import descending_positions


def _plain(df):
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    return {(r.g, r.position): r.v for r in df.select("g", "v", (F.row_number().over(w) - 1).alias("position")).collect()}


@pytest.mark.parametrize("reuse", ["true", "false"])
@pytest.mark.parametrize("few_groups", [True, False])
def test_positions_match_window(spark, few_groups, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        _check_positions(spark, few_groups)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def _check_positions(spark, few_groups):
    rnd = random.Random(7)
    rows = []
    # one hot group with many ties, a few small groups, and a single-row group
    rows += [("hot", float(rnd.randint(0, 20))) for _ in range(3000)]
    rows += [(f"g{k}", rnd.uniform(-5, 5)) for k in range(20) for _ in range(rnd.randint(1, 40))]
    rows += [("solo", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = descending_positions(df, ["g"], "v", few_groups).collect()
    assert len(got) == len(rows)
    assert {(r.g, r.position): r.v for r in got} == _plain(df)
    sizes = {}
    for r in got:
        sizes[r.g] = sizes.get(r.g, 0) + 1
    for r in got:
        assert r.group_size == sizes[r.g]
    assert max(r.position for r in got if r.g == "hot") == 2999


@pytest.mark.parametrize("few_groups", [True, False])
def test_null_group_key_is_its_own_group(spark, few_groups):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), ("a", 5.0)], "g string, v double")
    got = sorted((r.g or "", r.position, r.v) for r in descending_positions(df, ["g"], "v", few_groups).collect())
    assert got == [("", 0, 2.0), ("", 1, 1.0), ("a", 0, 5.0)]


def test_equal_values_are_numbered_by_many_tasks(spark):
    """A group of one repeated value gives out its positions in chunks."""
    df = spark.range(10_000).select(F.lit("a").alias("g"), F.lit(0.0).alias("v"))
    got = descending_positions(df, ["g"], "v", few_groups=True, chunk=100)
    assert sorted(r.position for r in got.collect()) == list(range(10_000))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = descending_positions(df, ["g"], "v", few_groups=True, chunk=100)
        assert got.select(F.spark_partition_id()).distinct().count() > 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
