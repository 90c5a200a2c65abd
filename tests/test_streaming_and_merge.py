"""The claims feed: restart after a stop, replay of a batch, out-of-order versions,
and batch upserts into the current-state table."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from claimwise.operators import cleaning as C
from claimwise.operators import current as CUR
from claimwise.plans.exports import merge_claims_batch
from claimwise.streaming import claims as SC

from result_comparison import rows_of_spark, same_rows


def _landing(spark, sf_small, parts=4):
    """Split the raw claims into ``parts`` files by claim_id hash, so versions of
    one claim land in different files and older versions can arrive later."""
    raw = spark.read.parquet(os.path.join(sf_small, "claims.parquet"))
    folder = tempfile.mkdtemp(prefix="claims-landing-")
    pieces = raw.withColumn("__p", F.pmod(F.xxhash64("claim_id", "received_at"), F.lit(parts)))
    for i in range(parts):
        piece = pieces.where(F.col("__p") == i).drop("__p").coalesce(1)
        piece.write.parquet(os.path.join(folder, f"_part{i}"))
    return raw, folder


def _publish(folder, i):
    """Move a written piece into the landing folder as one claims file."""
    src = glob.glob(os.path.join(folder, f"_part{i}", "*.parquet"))[0]
    os.rename(src, os.path.join(folder, f"claims-{i:03d}.parquet"))


def test_ingest_resumes_after_stop_and_tolerates_replay(spark, sf_small):
    raw, folder = _landing(spark, sf_small)
    state = tempfile.mkdtemp(prefix="claims-state-")
    want = rows_of_spark(C.current_claims(raw))
    for i in (2, 0):
        _publish(folder, i)
    SC.start_claims_ingest(spark, folder, state, max_files_per_trigger=1)
    partial = CUR.read_current_table(spark, os.path.join(state, "table"))
    assert 0 < partial.count() < len(want)
    for i in (3, 1):
        _publish(folder, i)
    SC.start_claims_ingest(spark, folder, state, max_files_per_trigger=1)
    table = CUR.read_current_table(spark, os.path.join(state, "table"))
    assert same_rows(rows_of_spark(table.select(*C.CLAIMS_COLUMNS)), want)
    # Forget that the last batch was committed: the restart replays it.
    commits = sorted(glob.glob(os.path.join(state, "checkpoint", "commits", "[0-9]*")),
                     key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    SC.start_claims_ingest(spark, folder, state, max_files_per_trigger=1)
    table = CUR.read_current_table(spark, os.path.join(state, "table"))
    assert same_rows(rows_of_spark(table.select(*C.CLAIMS_COLUMNS)), want)
    counts = (CUR.read_current_table(spark, os.path.join(state, "table"), "summary")
              .groupBy("disease_name").agg(F.sum("claims").alias("n")))
    want_counts = C.current_claims(raw).groupBy("disease_name").agg(F.count("*").alias("n"))
    assert same_rows(rows_of_spark(counts), rows_of_spark(want_counts))


def test_arrival_windows_survive_restart(spark, sf_small):
    raw, folder = _landing(spark, sf_small, parts=3)
    state = tempfile.mkdtemp(prefix="windows-state-")
    _publish(folder, 0)
    SC.start_arrival_windows(spark, folder, state, max_files_per_trigger=1)
    _publish(folder, 1)
    _publish(folder, 2)
    SC.start_arrival_windows(spark, folder, state, max_files_per_trigger=1)
    got = spark.read.parquet(os.path.join(state, "windows"))
    distinct = raw.dropDuplicates(["claim_id", "received_at"])
    want = (distinct.groupBy(F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("w"))
            .agg(F.count("*").alias("records"),
                 F.count_if(F.trim("claim_or_rejected") == "Y").alias("rejected")))
    assert same_rows(rows_of_spark(got), rows_of_spark(want))


def test_merge_batch_twice_changes_nothing(spark, sf_small):
    raw = spark.read.parquet(os.path.join(sf_small, "claims.parquet"))
    cut = F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")
    table = tempfile.mkdtemp(prefix="current-claims-") + "/t"
    CUR.upsert_into_table(spark, C.current_claims(raw.where(F.col("received_at") < cut)),
                          table, "claim_id", "received_at")
    batch = raw.where(F.col("received_at") >= cut)
    first = merge_claims_batch(spark, table, batch).first()
    after_first = rows_of_spark(CUR.read_current_table(spark, table).select(*C.CLAIMS_COLUMNS))
    assert same_rows(after_first, rows_of_spark(C.current_claims(raw)))
    assert first.total == raw.select("claim_id").distinct().count()
    second = merge_claims_batch(spark, table, batch).first()
    assert second.inserted == 0 and second.updated == first.inserted + first.updated
    assert second.total == first.total
    after_second = rows_of_spark(CUR.read_current_table(spark, table).select(*C.CLAIMS_COLUMNS))
    assert same_rows(after_first, after_second)


def test_older_version_arriving_late_is_ignored(spark):
    schema = "claim_id bigint, claim_or_rejected string, received_at timestamp_ntz"
    new = spark.createDataFrame([(1, "Y", "2024-05-01 00:00:00")], schema.replace(
        "received_at timestamp_ntz", "received_at string")).withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz"))
    old = new.withColumn("claim_or_rejected", F.lit("N")).withColumn(
        "received_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    table = tempfile.mkdtemp(prefix="late-") + "/t"
    CUR.upsert_into_table(spark, C.current_claims(new), table, "claim_id", "received_at")
    CUR.upsert_into_table(spark, C.current_claims(old), table, "claim_id", "received_at")
    assert CUR.read_current_table(spark, table).first().claim_status == "REJECTED"


def test_table_keeps_its_bucket_count(spark):
    schema = "claim_id bigint, claim_or_rejected string, received_at timestamp_ntz"
    rows = spark.createDataFrame([(i, "Y", None) for i in range(50)], schema).withColumn(
        "received_at", F.lit("2024-05-01 00:00:00").cast("timestamp_ntz"))
    table = tempfile.mkdtemp(prefix="buckets-") + "/t"
    CUR.upsert_into_table(spark, C.current_claims(rows), table, "claim_id", "received_at", buckets=8)
    later = rows.withColumn("received_at", F.lit("2024-06-01 00:00:00").cast("timestamp_ntz"))
    CUR.upsert_into_table(spark, C.current_claims(later), table, "claim_id", "received_at", buckets=64)
    out = CUR.read_current_table(spark, table)
    assert out.count() == 50 and out.select("claim_id").distinct().count() == 50
    assert len(CUR.current_buckets(spark, table)) <= 8


def test_stop_before_the_switch_loses_nothing(spark, sf_small):
    """The job stops when the merged rows are written but not yet switched to."""
    claims = C.current_claims(spark.read.parquet(os.path.join(sf_small, "claims.parquet")))
    first, second = claims.where("claim_id % 2 = 0"), claims.where("claim_id % 2 = 1")
    table = tempfile.mkdtemp(prefix="stopped-") + "/t"

    def stop(merged):
        raise RuntimeError("stopped")

    made = [CUR.upsert_into_table(spark, first, table, "claim_id", "received_at", buckets=4)]
    with pytest.raises(RuntimeError, match="stopped"):
        CUR.upsert_into_table(spark, second, table, "claim_id", "received_at", summary=stop)
    assert CUR.read_current_table(spark, table).count() == first.count()
    for _ in range(3):
        made.append(CUR.upsert_into_table(spark, second, table, "claim_id", "received_at"))
        CUR.drop_superseded(spark, table, made)
    assert same_rows(rows_of_spark(CUR.read_current_table(spark, table).select(*C.CLAIMS_COLUMNS)), rows_of_spark(claims))
    assert len(made) == 2 and not os.path.exists(f"{table}/rows/version=1")
