"""Structured Streaming over the claims feed.

Claim records land as Parquet files (``claims*.parquet``) in a folder and are
read as a stream with the fixed raw schema. Progress lives in a checkpoint
folder, so a stopped query resumes where it left off; every sink below is
idempotent per micro-batch, so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.operators import cleaning as C
from claimwise.operators import current as CUR
from claimwise.plans.cleaning import CURRENT_CLAIMS_SQL
from claimwise.schemas import CLEANED_CLAIMS_DDL, RAW_CLAIMS_SCHEMA
from claimwise.session import scratch_path

CLAIM_FILES = "claims*.parquet"


def claims_stream(spark: SparkSession, landing_dir: str, pattern: str = CLAIM_FILES,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw claims feed as a streaming DataFrame with a fixed schema."""
    reader = spark.readStream.schema(RAW_CLAIMS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The pattern names files or folders of part files, so it belongs in the path.
    return reader.parquet(f"{landing_dir}/{pattern}")


def _run(query_builder, available_now: bool = True):
    writer = query_builder
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def disease_counts_per_bucket(merged: DataFrame) -> DataFrame:
    """Per (bucket, disease) claim counts of the current-state rows of a bucket."""
    return merged.groupBy("bucket", "disease_name").agg(F.count("*").alias("claims"))


def start_claims_ingest(spark: SparkSession, landing_dir: str, state_dir: str,
                        pattern: str = CLAIM_FILES, max_files_per_trigger: int | None = None,
                        buckets: int = 256, available_now: bool = True):
    """Start (or resume) the ingest of the feed into the current-state claims table.

    Each micro-batch is reduced to its latest version per claim_id, cleaned, and
    upserted into ``<state_dir>/table`` (bucketed by claim_id; newer received_at
    wins, so late and out-of-order versions apply by arrival time, not by file
    order). Disease counts are the summary of each bucket, so they always fit the
    table. Progress is kept in ``<state_dir>/checkpoint``.
    """
    table_dir = os.path.join(state_dir, "table")
    made: list[int] = []

    def apply(batch_df: DataFrame, batch_id: int) -> None:
        # The micro-batch is read by several actions (bucket list, merge), so it is
        # kept once instead of re-reading its source files for each.
        latest = C.current_claims(batch_df).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if latest.isEmpty():
                return
            made.append(CUR.upsert_into_table(batch_df.sparkSession, latest, table_dir, "claim_id",
                                              "received_at", buckets, disease_counts_per_bucket))
            CUR.drop_superseded(batch_df.sparkSession, table_dir, made)
        finally:
            latest.unpersist()

    stream = claims_stream(spark, landing_dir, pattern, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(apply)
              .option("checkpointLocation", os.path.join(state_dir, "checkpoint")))
    return _run(writer, available_now)


def claims_stream_ingest(spark: SparkSession, input_dir: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the claims of ``input_dir`` into the current-state table and return
    it: one row per claim_id with the cleaned columns of its latest version."""
    state = state_dir or scratch_path(spark, "claims_ingest")
    start_claims_ingest(spark, input_dir, state, max_files_per_trigger=max_files_per_trigger)
    return CUR.read_current_table(spark, os.path.join(state, "table"), schema=CLEANED_CLAIMS_DDL)


def running_disease_claim_counts(spark: SparkSession, input_dir: str, state_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Current claim count per disease, maintained by the ingest as records arrive."""
    state = state_dir or scratch_path(spark, "claims_ingest")
    start_claims_ingest(spark, input_dir, state, max_files_per_trigger=max_files_per_trigger)
    return (CUR.read_current_table(spark, os.path.join(state, "table"), "summary", "disease_name string, claims bigint")
            .groupBy("disease_name").agg(F.sum("claims").cast("bigint").alias("claims")))


def start_arrival_windows(spark: SparkSession, landing_dir: str, state_dir: str,
                          pattern: str = CLAIM_FILES, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Hourly arrival counts of distinct raw records, written to ``<state_dir>/windows``.

    Exact repeats are dropped by (claim_id, received_at) in the state store, and
    windows are counted without a watermark, so no record is ever dropped for
    lateness. The (small) window table is replaced after each batch, which makes
    a replayed batch harmless.
    """
    out = os.path.join(state_dir, "windows")
    records = claims_stream(spark, landing_dir, pattern, max_files_per_trigger)
    counts = (records.dropDuplicates(["claim_id", "received_at"])
              .groupBy(F.window("received_at", "1 hour").alias("w"))
              .agg(F.count("*").alias("records"),
                   F.count_if(F.trim("claim_or_rejected") == "Y").alias("rejected"))
              .select(F.col("w.start").alias("window_start"), "records", "rejected"))

    def replace(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(out)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(replace)
              .option("checkpointLocation", os.path.join(state_dir, "checkpoint")))
    return _run(writer, available_now)


def claims_arrival_windows(spark: SparkSession, input_dir: str, state_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    state = state_dir or scratch_path(spark, "arrival_windows")
    start_arrival_windows(spark, input_dir, state, max_files_per_trigger=max_files_per_trigger)
    return spark.read.parquet(os.path.join(state, "windows"))


CLAIMS_ARRIVAL_WINDOWS_SQL = """SELECT date_trunc('hour', received_at) AS window_start,
  count(*) AS records, count(*) FILTER (WHERE trim(claim_or_rejected, ' ') = 'Y') AS rejected
FROM (SELECT DISTINCT claim_id, received_at, claim_or_rejected FROM claims) d GROUP BY 1"""

RUNNING_DISEASE_CLAIM_COUNTS_SQL = f"""WITH cur AS ({CURRENT_CLAIMS_SQL})
SELECT disease_name, count(*) AS claims FROM cur GROUP BY disease_name"""

# The final current-state table equals the latest cleaned version per claim_id.
CLAIMS_STREAM_INGEST_SQL = CURRENT_CLAIMS_SQL
