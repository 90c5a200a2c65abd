"""Which rejected claims make members call, followed live."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.identity import phone_key
from claimwise.functions.text import clean_text, is_present
from claimwise.operators import cleaning as C
from claimwise.plans.cleaning import CLEANED_VIEWS_SQL
from claimwise.plans.inputs import Inputs
from claimwise.schemas import RAW_SCHEMAS
from claimwise.session import scratch_path
from claimwise.streaming.claims import _run, claims_stream

CALL_FILES = "service_contacts*.parquet"
FOLLOWED = "claim_id bigint, received_at timestamp_ntz, contact_id bigint, days_after int"


def start_calls_after_rejection(spark: SparkSession, landing_dir: str, subscribers: DataFrame, state_dir: str,
                                days: int = 30, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the join of the claims feed with the calls feed.

    A call follows a rejected claim if it comes at most ``days`` days after the claim's
    arrival, from a phone of the claim's subscriber. Whichever of the two arrives first waits
    in the state store, for good, as no record counts as late. Pairs go to
    ``<state_dir>/followed`` exactly once, as the sink commits them with the progress in
    ``<state_dir>/checkpoint``.
    """
    phones = (subscribers.select("sub_id", phone_key("phone", least_digits=10).alias("phone"))
              .where(is_present("sub_id") & F.col("phone").isNotNull()).distinct())
    claims = C.fill_missing_text(C.typed_claims(claims_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)))
    rejected = (claims.where("claim_status = 'REJECTED'").select("claim_id", "received_at", "sub_id")
                .dropDuplicates(["claim_id", "received_at"]).join(phones, "sub_id")
                .select("claim_id", "received_at", "phone", F.to_date("received_at").alias("rejected_on")))
    reader = spark.readStream.schema(RAW_SCHEMAS["service_contacts"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    calls = (reader.parquet(f"{landing_dir}/{CALL_FILES}").withColumn("phone", clean_text("phone"))
             .select("contact_id", "contact_date", phone_key("phone", least_digits=10).alias("caller"))
             .where("caller is not null and contact_date is not null").dropDuplicates(["contact_id"]))
    after = F.datediff("contact_date", "rejected_on")
    pairs = rejected.join(calls, (F.col("phone") == F.col("caller")) & after.between(0, days))
    writer = (pairs.select("claim_id", "received_at", "contact_id", after.alias("days_after")).writeStream
              .format("parquet").outputMode("append").option("path", os.path.join(state_dir, "followed"))
              .option("checkpointLocation", os.path.join(state_dir, "checkpoint")))
    return _run(writer, available_now)


def calls_after_rejection(spark: SparkSession, input_dir: str, state_dir: str | None = None, days: int = 30,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the claims and calls of ``input_dir``; one row per rejection and call after it."""
    state = state_dir or scratch_path(spark, "calls-after-rejection")
    start_calls_after_rejection(spark, input_dir, Inputs(spark, input_dir).subscribers, state, days, max_files_per_trigger)
    return spark.read.schema(FOLLOWED).parquet(os.path.join(state, "followed"))


CALLS_AFTER_REJECTION_SQL = CLEANED_VIEWS_SQL + """, phones AS (
  SELECT DISTINCT sub_id, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS phone FROM c_subscribers
  WHERE sub_id <> 'NA' AND length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10),
calls AS (SELECT DISTINCT contact_id, contact_date, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS phone
  FROM service_contacts WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10),
rejected AS (SELECT DISTINCT claim_id, received_at, sub_id FROM c_claims WHERE claim_status = 'REJECTED')
SELECT claim_id, received_at, contact_id, contact_date - received_at::DATE AS days_after
FROM rejected JOIN phones USING (sub_id) JOIN calls USING (phone)
WHERE contact_date - received_at::DATE BETWEEN 0 AND 30"""
