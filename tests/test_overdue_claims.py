"""Claims that wait too long for a decision."""

from __future__ import annotations

import glob
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from claimwise.schemas import RAW_CLAIMS_SCHEMA
from claimwise.streaming import overdue
from result_comparison import assert_same, data_root, duck


def arrive(df, landing: str, name: str) -> None:
    """A file lands whole, as a feed would deliver it."""
    df.coalesce(1).write.parquet(f"{landing}/_{name}")
    os.rename(glob.glob(f"{landing}/_{name}/*.parquet")[0], f"{landing}/claims-{name}.parquet")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_table(spark, name):
    folder = os.path.join(data_root(), name)
    assert_same(overdue.overdue_claims(spark, folder), duck(folder), overdue.OVERDUE_CLAIMS_SQL)


def test_any_order_and_restarts(spark, sf_small, tmp_path):
    landing, state = f"{tmp_path}/landing", f"{tmp_path}/state"
    os.makedirs(landing)
    claims = spark.read.parquet(f"{sf_small}/claims.parquet")
    for part in range(2):
        arrive(claims.where(F.pmod(F.xxhash64(*claims.columns), F.lit(2)) == part), landing, str(part))
        if part:
            arrive(claims.where(F.pmod(F.xxhash64(*claims.columns), F.lit(2)) == 0), landing, "again")
        overdue.start_overdue_claims(spark, landing, state, max_files_per_trigger=1)
    assert_same(overdue.read_overdue_claims(spark, state), duck(sf_small), overdue.OVERDUE_CLAIMS_SQL)


def test_time_alone_reports_and_late_records_correct(spark, tmp_path):
    landing, state = f"{tmp_path}/landing", f"{tmp_path}/state"
    os.makedirs(landing)

    def feed(name: str, *rows: tuple) -> dict:
        df = spark.createDataFrame(rows, "claim_id long, claim_amount string, claim_or_rejected string, received_at string")
        df = df.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
        missing = {f.name: F.lit("1").cast(f.dataType) for f in RAW_CLAIMS_SCHEMA if f.name not in df.columns}
        arrive(df.withColumns(missing).select(*RAW_CLAIMS_SCHEMA.names), landing, name)
        overdue.start_overdue_claims(spark, landing, state)
        return {r.claim_id: (r.due_at, r.claim_amount and float(r.claim_amount)) for r in overdue.read_overdue_claims(spark, state).collect()}

    due = datetime(2024, 1, 31)
    assert feed("a", (1, "10", "NaN", "2024-01-01"), (2, "20", None, "2024-01-01"), (3, "n/a", "NaN", "2024-01-01"),
                (4, "40", "NaN", "2024-01-30"), (2, "20", "Y", "2024-01-30 23:59:59")) == {}
    # Only claim 9 has a record now; the time of claims 1 and 3 is up.
    assert feed("b", (9, "1", "N", "2024-01-31")) == {1: (due, 10.0), 3: (due, None)}
    # A decision after the due time changes nothing.
    assert feed("c", (1, "11", "Y", "2024-02-01")) == {1: (due, 10.0), 3: (due, None)}
    # A decision in time that arrives late takes the claim off the list; a late amount corrects one.
    assert feed("d", (1, "10", "N", "2024-01-20"), (3, "30", "NaN", "2024-01-31")) == {3: (due, 30.0)}
