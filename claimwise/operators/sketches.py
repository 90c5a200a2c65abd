"""Bounded-memory summaries: heavy hitters (Misra-Gries) and hash-based sampling.

The heavy-hitter summary is the mergeable Misra-Gries sketch: each partition
keeps at most ``k`` counters while it scans its rows in Arrow batches (after
each batch the counters are decremented by the (k+1)-th largest value), so a
partition's memory is bounded by ``k`` plus one batch, however many distinct
values it sees. Each counter under-estimates by at most n_p / (k + 1), so after
summing the per-partition counters with a plain aggregate the error is at most
n / (k + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            seen += len(batch)
            counts = batch["item"].value_counts(dropna=True)
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"item": counters.index.astype(object), "count": counters.values,
                            "is_total": False})
        total = pd.DataFrame({"item": [None], "count": [seen], "is_total": [True]})
        yield pd.concat([out, total], ignore_index=True)
    return summarise


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, k: int = 2000) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of the rows, with ``est``.

    ``est`` under-counts by at most n / (k + 1) (below 0.05% of n for the default
    k). A value is reported when ``est >= (share - 1 / (k + 1)) * n``: every value
    with ``share`` of the rows passes, and none below ``share - 1 / (k + 1)`` does.
    """
    items = df.select(F.col(column).cast("string").alias("item"))
    sketch = items.mapInPandas(_misra_gries(k), "item string, count bigint, is_total boolean")
    # The flag is an aggregate, so both uses below share one aggregation and one pass.
    merged = sketch.groupBy("item").agg(F.sum("count").alias("count"), F.max("is_total").alias("is_total"))
    n = merged.where(F.col("is_total")).agg(F.sum("count")).scalar()
    bound = 1.0 / (k + 1)
    threshold = n * F.lit(share - bound)
    return (merged.where(~F.col("is_total") & (F.col("count") >= threshold))
                  .select(F.col("item").alias(column), F.col("count").cast("bigint").alias("est")))


def uniform_hash(seed: int, *cols: str):
    """A reproducible uniform number in [0, 1) per row, from a hash of ``cols``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_sample(df: DataFrame, stratum: str, key: str, fraction: float, seed: int = 17,
                      one_from: int = 100) -> DataFrame:
    """Each row is kept independently with probability ``fraction`` by a hash of
    (seed, key), so the same seed gives the same rows on any partitioning. A stratum
    of at least ``one_from`` rows also keeps its row with the smallest hash, so it is
    never left empty."""
    u = df.withColumn("__u", uniform_hash(seed, key))
    lowest = (u.groupBy(stratum).agg(F.min("__u").alias("__min"), F.count("*").alias("__n"))
              .where(F.col("__n") >= one_from).drop("__n"))
    kept = (F.col("__u") < fraction) | F.coalesce(F.col("__u") == F.col("__min"), F.lit(False))
    return u.join(lowest, stratum, "left").where(kept).drop("__u", "__min")
