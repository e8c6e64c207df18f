"""Exact quantiles of large groups, without gathering a group in one task."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursesight.session import checkpoint_root


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Per group: ``n``, ``max``, and for each name the smallest value that at least so many percent do not exceed.

    Equal values are counted first, then range-partitioned by group and value.  Each
    partition knows from the partitions' totals how many values of a group come before
    it, so a group may span many of them.  Null values are left out.
    """
    checkpoint_root(rows.sparkSession)
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c"))
    ranged = counts.repartitionByRange(*keys, value).withColumn("part", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*keys)
    parts = ranged.groupBy(*keys, "part").agg(F.sum("c").alias("c"))
    before = parts.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("part").alias("_part"), F.sum("c").over(group).alias("n"),
                          (F.sum("c").over(group.orderBy("part")) - F.col("c")).alias("before"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*keys, "part"]])
    reached = F.col("before") + F.sum("c").over(Window.partitionBy(*keys, "part").orderBy(value))
    up_to = ranged.join(before, same).withColumn("reached", reached)
    return up_to.groupBy(*keys).agg(
        F.max("n").alias("n"), F.max(value).alias("max"),
        *[F.min(F.when(F.col("reached") * 100 >= F.col("n") * percent, F.col(value))).alias(name) for name, percent in percents.items()])
