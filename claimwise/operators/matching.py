"""One-to-one assignment by repeated proposals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_to_one(pairs: DataFrame, left: str, right: str, order: Sequence[str]) -> DataFrame:
    """The (left, right) pairs that stay when the best-ranked pair is taken first, then the
    best of those that share neither side with it, and so on.

    Pairs rank by the columns ``order``, then by both sides, the smallest first. In each
    round every left side proposes its best pair, and the pairs that are also the best of
    their right side are settled. So many are settled at once, in as many rounds as pairs
    depend on one another; only pairs of unsettled sides go on to the next round.
    """
    spark = pairs.sparkSession
    rank = F.struct(*order, left, right)
    pairs = pairs.select(left, right, *[c for c in order if c not in (left, right)]).checkpoint()
    settled = spark.createDataFrame([], pairs.select(left, right).schema)
    while not pairs.isEmpty():
        best_left = pairs.groupBy(left).agg(F.min(rank).alias("p")).select(f"p.{left}", f"p.{right}")
        best_right = pairs.groupBy(right).agg(F.min(rank).alias("p")).select(f"p.{left}", f"p.{right}")
        found = best_left.join(best_right, [left, right]).checkpoint()
        settled = settled.union(found)
        pairs = pairs.join(found, left, "left_anti").join(found, right, "left_anti").checkpoint()
    return settled
