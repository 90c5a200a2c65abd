"""Type-2 history: keeping every version of a record with its validity period.

``apply_snapshot`` folds a new full snapshot into a history table with one join
on the key (no per-key window or sort): unchanged records stay open, changed
records are closed on the snapshot date and reopened with the new values,
records missing from the snapshot are closed, and new keys are opened.
Applying the same snapshot twice gives the same history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions.dates import as_date_literal

HISTORY_COLUMNS = ("valid_from", "valid_to", "is_current", "record_hash")


def record_hash(columns: Sequence[str]):
    """A fingerprint of the tracked values of a row (NULL-aware)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def start_history(snapshot: DataFrame, key: str, tracked: Sequence[str], as_of) -> DataFrame:
    """A history whose every record opens on ``as_of``."""
    return (snapshot.select(key, *tracked)
            .withColumn("valid_from", as_date_literal(as_of))
            .withColumn("valid_to", F.lit(None).cast("date"))
            .withColumn("is_current", F.lit(True))
            .withColumn("record_hash", record_hash(tracked)))


def apply_snapshot(history: DataFrame, snapshot: DataFrame, key: str, tracked: Sequence[str],
                   as_of) -> DataFrame:
    """Fold ``snapshot`` (one row per ``key``) taken on ``as_of`` into ``history``.

    A closed version gets ``valid_to = as_of`` (exclusive end) and
    ``is_current = false``; an opened one ``valid_from = as_of``.
    """
    day = as_date_literal(as_of)
    cols = [key, *tracked]
    closed_before = history.where(~F.col("is_current"))
    current = history.where(F.col("is_current"))
    snap = (snapshot.select(*cols).withColumn("record_hash", record_hash(tracked))
            .select(*[F.col(c).alias(f"__new_{c}") for c in [*tracked, "record_hash"]],
                    F.col(key)))
    joined = current.join(snap, key, "full")
    new_hash, old_hash = F.col("__new_record_hash"), F.col("record_hash")
    unchanged = old_hash.isNotNull() & new_hash.isNotNull() & (old_hash == new_hash)
    # Current versions: kept as they are when unchanged, closed otherwise.
    kept_or_closed = (joined.where(old_hash.isNotNull())
                      .select(key, *tracked, "valid_from",
                              F.when(unchanged, F.col("valid_to")).otherwise(day).alias("valid_to"),
                              unchanged.alias("is_current"), "record_hash"))
    opened = (joined.where(new_hash.isNotNull() & ~F.coalesce(unchanged, F.lit(False)))
              .select(key, *[F.col(f"__new_{c}").alias(c) for c in tracked],
                      day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
                      F.lit(True).alias("is_current"), new_hash.alias("record_hash")))
    out_cols = [key, *tracked, *HISTORY_COLUMNS]
    return (closed_before.select(*out_cols).unionByName(kept_or_closed.select(*out_cols))
            .unionByName(opened.select(*out_cols)))
