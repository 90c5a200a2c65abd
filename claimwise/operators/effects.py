"""Effects of two groupings on one measure, estimated together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.operators.graph import connected_components

#: Alternations between two checks of convergence.
STEPS = 4


def two_way_effects(df: DataFrame, row: str, column: str, value: str,
                    tolerance: float = 1e-10, max_checks: int = 250) -> DataFrame:
    """(row, n, effect): the effect of each ``row`` group on ``value`` beside that of its
    ``column`` groups, by least squares over all rows of ``df``.

    Effects are estimated in turn, each as the mean of what the others leave over, until
    they settle. Only the counts and sums per pair of groups take part. Groups are compared
    where they share columns, directly or through others; over the rows of each such part
    the effects average 0.
    """
    cells = df.groupBy(row, column).agg(F.count("*").alias("n"), F.sum(value).alias("total")).checkpoint()
    effects = cells.groupBy(row).agg(F.sum("n").alias("n"), F.lit(0.0).alias("effect"))

    def settled(by: str, others: DataFrame, other: str) -> DataFrame:
        left_over = F.sum(F.col("total") - F.col("n") * F.col("effect")) / F.sum("n")
        return cells.join(others.select(other, "effect"), other).groupBy(by).agg(F.sum("n").alias("n"), left_over.alias("effect"))

    for _ in range(max_checks):
        for _ in range(STEPS):
            last, effects = effects, settled(row, settled(column, effects, row), column)
        moved = last.select(row, F.col("effect").alias("last")).join(effects, row).checkpoint()
        effects = moved.drop("last")
        if (moved.agg(F.max(F.abs(F.col("effect") - F.col("last")))).first()[0] or 0.0) <= tolerance:
            break
    else:
        raise RuntimeError("the effects did not settle")
    edges = cells.select(F.concat(F.lit("r"), row).alias("src"), F.concat(F.lit("c"), column).alias("dst"))
    parts = connected_components(edges).select(F.substring("node", 2, 1 << 30).alias(row), "component", F.left("node", F.lit(1)).alias("side"))
    effects = effects.join(parts.where("side = 'r'").drop("side"), row)
    level = effects.groupBy("component").agg((F.sum(F.col("n") * F.col("effect")) / F.sum("n")).alias("level"))
    return effects.join(level, "component").select(row, "n", (F.col("effect") - F.col("level")).alias("effect"))
