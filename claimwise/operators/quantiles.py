"""Exact ranks and quantiles within groups, without sending a group to one task.

A hot group (say one disease with a third of all claims) must not be sorted by a
single task, so ranks are computed from a global range-partitioned sort: Spark's
range partitioner splits a large group over many partitions. Each partition
counts its rows per group; a small prefix sum over (group, partition) blocks gives
every block its starting rank; a row's rank is its block start plus its position
in the block. The sorted rows are checkpointed so that both passes over them see
the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within_groups(df: DataFrame, group: str, order: Sequence[str], name: str = "rank",
                       partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 0-based position of each row within its ``group`` when
    sorted by ``order`` (ascending; ties broken arbitrarily)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (df.repartitionByRange(n, group, *order).sortWithinPartitions(group, *order)
                   .withColumn("__pid", F.spark_partition_id())
                   .withColumn("__mid", F.monotonically_increasing_id()))
    sorted_rows = sorted_rows.checkpoint(eager=True)
    blocks = (sorted_rows.groupBy("__pid", group)
              .agg(F.min("__mid").alias("__first"), F.count("*").alias("__cnt")))
    before = Window.partitionBy(group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__offset", F.coalesce(F.sum("__cnt").over(before), F.lit(0)))
    ranked = sorted_rows.join(blocks.select("__pid", group, "__first", "__offset"),
                              ["__pid", group])
    return (ranked.withColumn(name, F.col("__mid") - F.col("__first") + F.col("__offset"))
                  .drop("__pid", "__mid", "__first", "__offset"))


def exact_group_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float],
                          min_count: int = 1) -> DataFrame:
    """Per group with at least ``min_count`` non-NULL values: ``n`` and one column
    ``q<i>`` per probability, by linear interpolation between closest ranks
    (position p * (n - 1), as numpy's default). Values are returned as doubles.

    Equal values of a group are counted first, so only distinct values are sorted
    and a value that very many rows share is one row.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = (df.select(group, F.col(value).cast("double").alias("__v")).where("__v is not null")
              .groupBy(group, "__v").agg(F.count("*").alias("__rows")))
    # Checkpointed, so that both uses below see the same partitions.
    values = (values.repartitionByRange(parts, group, "__v").withColumn("__pid", F.spark_partition_id())
              .checkpoint(eager=True))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (values.groupBy(group, "__pid").agg(F.sum("__rows").alias("__size"))
              .select(group, "__pid", F.sum("__size").over(whole).alias("n"),
                      F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__before")))
    up_to = Window.partitionBy(group, "__pid").orderBy("__v")
    ranked = (values.join(blocks.where(F.col("n") >= min_count), [group, "__pid"])
              .withColumn("__end", F.col("__before") + F.sum("__rows").over(up_to)))

    def at_rank(rank):
        here = (F.col("__end") > rank) & (F.col("__end") - F.col("__rows") <= rank)
        return F.max(F.when(here, F.col("__v")))

    def quantile(p):
        place = F.lit(float(p)) * (F.col("n") - 1)
        low, high = at_rank(F.floor(place)), at_rank(F.ceil(place))
        return low + (place - F.floor(place)) * (high - low)

    return ranked.groupBy(group, "n").agg(*[quantile(p).alias(f"q{i}") for i, p in enumerate(probs)])
