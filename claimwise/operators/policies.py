"""Subscriber -> subgroup -> insurer links.

A subscriber row pairs with every bridge row of its subgroup and then with every
insurer row of that group, so the pairs multiply (a subgroup offered by five
insurers turns one subscriber into five pairs). The reports only need sums over
those pairs, so the subscribers are first counted per subgroup and the count
``n`` is carried through the (small) bridge and insurer joins as a weight: the
joined rows are bounded by bridge x insurer rows instead of subscribers x groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions.text import is_present


def subscribers_with_subgroup(subscribers: DataFrame) -> DataFrame:
    """Cleaned subscriber rows whose subgroup is neither NULL nor 'NA'."""
    return subscribers.where(is_present("subgrp_id"))


def weighted_pairs(subscribers: DataFrame, bridge: DataFrame, insurers: DataFrame,
                   insurer_columns=("grp_type", "premium_written")) -> DataFrame:
    """(subgrp_id, grp_id, *insurer_columns, n): each row stands for ``n``
    identical subscriber-insurer pairs."""
    per_subgroup = (subscribers_with_subgroup(subscribers)
                    .groupBy("subgrp_id").agg(F.count("*").alias("n")))
    return (per_subgroup
            .join(bridge.select("subgrp_id", "grp_id"), "subgrp_id")
            .join(insurers.select("grp_id", *insurer_columns), "grp_id"))


def join_subscriber_groups(subscribers: DataFrame, bridge: DataFrame, insurers: DataFrame) -> DataFrame:
    """The explicit pairs: one row per (subscriber row, bridge row, insurer row).

    Its size is the product of the fan-outs; prefer ``weighted_pairs`` for sums.
    """
    return (subscribers_with_subgroup(subscribers)
            .join(bridge.select("subgrp_id", "grp_id"), "subgrp_id")
            .join(insurers, "grp_id"))


def pairs_per_sub_and_type(subscribers: DataFrame, bridge: DataFrame, insurers: DataFrame) -> DataFrame:
    """(sub_id, grp_type, m): the number of subscriber-insurer pairs of each
    sub_id that reach an insurer of type ``grp_type``."""
    per_sub = (subscribers_with_subgroup(subscribers)
               .groupBy("sub_id", "subgrp_id").agg(F.count("*").alias("r")))
    per_subgroup_type = (bridge.select("subgrp_id", "grp_id")
                         .join(insurers.select("grp_id", "grp_type"), "grp_id")
                         .groupBy("subgrp_id", "grp_type").agg(F.count("*").alias("p")))
    return (per_sub.join(per_subgroup_type, "subgrp_id")
                   .groupBy("sub_id", "grp_type")
                   .agg(F.sum(F.col("r") * F.col("p")).alias("m")))
