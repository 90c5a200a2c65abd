"""Claims that wait too long for a decision, reported live."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.operators import cleaning as C
from claimwise.operators import current as CUR
from claimwise.plans.cleaning import CLEANED_VIEWS_SQL
from claimwise.session import scratch_path
from claimwise.streaming.claims import _run, claims_stream

WAITING = "claim_id long, due_at timestamp_ntz, claim_amount decimal(18,2), clock timestamp_ntz"


def _waiting_claims(days: int):
    """Summary of the buckets: each claim not decided by its due time, whether that has come or
    not, and one row for each bucket with its latest arrival time as ``clock``."""
    def summary(records: DataFrame) -> DataFrame:
        claim = ["bucket", "claim_id"]
        started = records.groupBy(claim).agg((F.min("received_at") + F.make_dt_interval(F.lit(days))).alias("due_at"))
        waiting = (records.join(started, claim).where("received_at <= due_at").groupBy(*claim, "due_at")
                   .agg(F.max_by("claim_amount", "received_at").alias("claim_amount"), F.bool_or("decided").alias("decided"))
                   .where("not decided").drop("decided"))
        clocks = records.groupBy("bucket").agg(F.max("received_at").alias("clock"))
        return waiting.unionByName(clocks, allowMissingColumns=True)
    return summary


def start_overdue_claims(spark: SparkSession, landing_dir: str, state_dir: str, days: int = 30,
                         max_files_per_trigger: int | None = None, buckets: int = 256, available_now: bool = True):
    """Start (or resume) watching the claims feed for claims without a decision after ``days`` days.

    What is known of each claim is kept in ``<state_dir>/table``, with the due times of the
    undecided ones. ``read_overdue_claims`` reports a claim as soon as any record of the feed
    has arrived at or after its due time; the claim needs no further record of its own.

    Records count by their arrival time, in whatever order they are read, and none is too
    late to count. Progress is kept in ``<state_dir>/checkpoint``. A batch that is replayed
    after a stop changes nothing. ``days`` must stay the same over restarts.
    """
    table_dir = os.path.join(state_dir, "table")
    made: list[int] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        records = C.typed_claims(batch).select(
            "claim_id", "received_at", "claim_amount",
            F.coalesce(F.col("claim_status").isin("ACCEPTED", "REJECTED"), F.lit(False)).alias("decided"))
        records = records.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            version = CUR.upsert_into_table(batch.sparkSession, records, table_dir, "claim_id", "received_at", buckets,
                                            _waiting_claims(days), keep=lambda rows, *key: rows.dropDuplicates([*key]))
            if version is not None:
                made.append(version)
                CUR.drop_superseded(batch.sparkSession, table_dir, made)
        finally:
            records.unpersist()

    writer = (claims_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger).writeStream
              .foreachBatch(apply).option("checkpointLocation", os.path.join(state_dir, "checkpoint")))
    return _run(writer, available_now)


def read_overdue_claims(spark: SparkSession, state_dir: str) -> DataFrame:
    """The claims overdue by now, one row each. Now is the latest arrival time in the feed."""
    waiting = CUR.read_current_table(spark, os.path.join(state_dir, "table"), "summary", WAITING)
    now = waiting.agg(F.max("clock").alias("now"))
    # One row of one value.
    return waiting.join(F.broadcast(now), F.col("due_at") <= F.col("now")).select("claim_id", "due_at", "claim_amount")


def overdue_claims(spark: SparkSession, input_dir: str, state_dir: str | None = None, days: int = 30,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the claims of ``input_dir``; one row per claim that had no decision when its time was up."""
    state = state_dir or scratch_path(spark, "overdue-claims")
    start_overdue_claims(spark, input_dir, state, days, max_files_per_trigger)
    return read_overdue_claims(spark, state)


OVERDUE_CLAIMS_SQL = CLEANED_VIEWS_SQL + """, started AS (
  SELECT claim_id, min(received_at) + INTERVAL 30 DAY AS due_at FROM c_claims GROUP BY claim_id)
SELECT claim_id, due_at, arg_max({'amount': claim_amount}, received_at).amount AS claim_amount
FROM c_claims JOIN started USING (claim_id)
WHERE received_at <= due_at AND due_at <= (SELECT max(received_at) FROM claims)
GROUP BY claim_id, due_at HAVING count(*) FILTER (WHERE claim_status IN ('ACCEPTED', 'REJECTED')) = 0"""
