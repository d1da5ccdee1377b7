"""Exact descending positions within groups.

Groups of bounded size (a metering point's or a zone's hours) are numbered by a
plain window.  A zone of all readings is not bounded: a window would sort it in
one task.  With ``few_groups=True``:

1. quantiles of each group, a few dozen numbers, become constants of the plan
   and cut its values into buckets;
2. equal values are counted, so a block of them is one row until the end;
3. each bucket is numbered on its own, and the sizes of the buckets above it
   are added;
4. a block of equal values gets its positions in chunks, which are dealt out
   to tasks if a group is large enough to have more than one.

A row's bucket follows from its own value alone, so the result depends neither
on partitions nor on whether Spark reuses or repeats a part of the plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def descending_positions(df: DataFrame, keys, value: str, few_groups: bool = False, buckets: int = 64, chunk: int = 1_000_000) -> DataFrame:
    """Number each group's rows 0..n-1 by ``value`` descending.

    Returns the key columns, ``value``, ``position`` (bigint), ``group_size``
    (n, bigint) and ``group_max`` (the group's greatest value).  ``value`` must
    hold no NULL or NaN; filter them first.  A NULL key is a group of its own.

    ``few_groups`` is for keys with a short list of groups of any size, such as
    load zones; it reads the rows once more to find the quantiles.
    """
    keys = list(keys)
    rows = df.select(*keys, value)
    group = Window.partitionBy(*keys)
    if not few_groups:
        return rows.select(
            *keys,
            value,
            (F.row_number().over(group.orderBy(F.col(value).desc())) - 1).cast("bigint").alias("position"),
            F.count(F.lit(1)).over(group).alias("group_size"),
            F.max(value).over(group).alias("group_max"),
        )

    cuts = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    bounds = rows.groupBy(*keys).agg(F.percentile_approx(value, cuts, 1000).alias("_bounds"), F.count("*").alias("_rows"))
    found = bounds.collect()
    fixed = df.sparkSession.createDataFrame(found, bounds.schema).drop("_rows")
    names = [f"_key{i}" for i in range(len(keys))]

    def attach(left: DataFrame, small: DataFrame, *also) -> DataFrame:
        right = small.withColumnsRenamed(dict(zip(keys, names)))
        same = reduce(lambda a, kn: a & F.col(kn[0]).eqNullSafe(F.col(kn[1])), zip(keys, names), F.lit(True))
        return left.join(F.broadcast(right), reduce(lambda a, b: a & b, also, same)).drop(*names)

    bucket = F.size(F.filter("_bounds", lambda b: b > F.col(value)))
    counted = attach(rows, fixed).withColumn("_bucket", bucket).groupBy(*keys, "_bucket", value).agg(F.count(F.lit(1)).alias("_n"))
    # One row per group and bucket.
    sizes = counted.groupBy(*keys, "_bucket").agg(F.sum("_n").alias("_size"), F.max(value).alias("_top"))
    offsets = sizes.select(
        *keys,
        F.col("_bucket").alias("_of"),
        (F.sum("_size").over(group.orderBy("_bucket")) - F.col("_size")).alias("_before"),
        F.sum("_size").over(group).alias("group_size"),
        F.max("_top").over(group).alias("group_max"),
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(F.col(value).desc())
    first = counted.withColumn("_first", F.sum("_n").over(within) - F.col("_n"))
    placed = attach(first, offsets, F.col("_bucket") == F.col("_of")).withColumn("_first", F.col("_first") + F.col("_before"))
    end = F.col("_first") + F.col("_n") - 1
    placed = placed.withColumn("_end", end).withColumn("_start", F.explode(F.sequence("_first", "_end", F.lit(chunk).cast("long"))))
    if any(r["_rows"] > chunk for r in found):
        placed = placed.repartition(*keys, "_start")
    position = F.explode(F.sequence("_start", F.least("_end", F.col("_start") + chunk - 1)))
    return placed.select(*keys, value, position.alias("position"), "group_size", "group_max")
