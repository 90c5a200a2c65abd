"""Member service: who called, and which bills and claims belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.identity import name_key, phone_key
from claimwise.functions.parse import to_iso_date
from claimwise.functions.text import clean_text, is_present
from claimwise.operators.linkage import most_likely
from claimwise.operators.matching import one_to_one
from claimwise.plans.inputs import Inputs

CALLER_FIELDS = ("name_key", "birth_key", "phone_key")


def _caller_fields(name: str, birth: str, phone: str):
    return [name_key(name).alias("name_key"), F.col(birth).alias("birth_key"), phone_key(phone).alias("phone_key")]


def service_caller_resolution(spark: SparkSession, input_dir: str) -> DataFrame:
    """The patient and the subscriber most likely to have made each call.

    First name, birth date and phone are compared as in the resolution of persons. One row
    per contact_id: ``patient_id`` and ``sub_id`` are NULL where nobody is likely, and
    ``probability`` is the chance that all who are named are right.
    """
    t = Inputs(spark, input_dir)
    calls = t.raw("service_contacts").dropDuplicates(["contact_id"]).select(
        "contact_id", clean_text("caller_name").alias("caller_name"), clean_text("phone").alias("phone"),
        to_iso_date(clean_text("birth_date")).alias("birth_date"))
    calls = calls.select("contact_id", *_caller_fields("caller_name", "birth_date", "phone")).checkpoint()
    patients = t.patients.select("patient_id", *_caller_fields("patient_name", "patient_birth_date", "patient_phone"))
    subscribers = t.subscribers.select("sub_id", *_caller_fields("first_name", "birth_date", "phone"))
    for people, person in ((patients, "patient_id"), (subscribers, "sub_id")):
        found = most_likely(calls, people, person, CALLER_FIELDS)
        renamed = found.select(*[F.col(f).alias(f"_{f}") for f in CALLER_FIELDS], person, F.col("probability").alias(f"p_{person}"))
        same = [F.col(f).eqNullSafe(F.col(f"_{f}")) for f in CALLER_FIELDS]
        calls = calls.join(renamed, same, "left").drop(*[f"_{f}" for f in CALLER_FIELDS])
    likely = F.coalesce("p_patient_id", F.lit(1.0)) * F.coalesce("p_sub_id", F.lit(1.0))
    named = F.col("patient_id").isNotNull() | F.col("sub_id").isNotNull()
    return calls.select("contact_id", "patient_id", "sub_id", F.when(named, likely).alias("probability"))


def bill_claim_matching(spark: SparkSession, input_dir: str, days: int = 30) -> DataFrame:
    """The claim made for each hospital bill, if any, and how much more was claimed.

    A claim may pay a bill of the same patient and policy that is at most ``days`` days
    apart. The pairs with the closest amounts are matched first, and no bill or claim is
    matched twice.
    """
    t = Inputs(spark, input_dir)
    bills = t.raw("hospital_bills").dropDuplicates(["bill_id"]).withColumn("sub_id", clean_text("sub_id")).checkpoint()
    known = is_present("sub_id") & F.col("patient_id").isNotNull()
    # Dates in the same or neighbouring blocks of ``days`` days; the join needs equal keys.
    block = lambda date: F.floor(F.unix_date(date) / max(days, 1))
    dated = (bills.where(known & F.col("billed_amount").isNotNull() & F.col("bill_date").isNotNull())
             .withColumn("block", F.explode(F.sequence(block("bill_date") - 1, block("bill_date") + 1))))
    claims = (t.current_claims.where(known & F.col("claim_amount").isNotNull() & F.col("claim_date").isNotNull())
              .select("claim_id", "patient_id", "sub_id", "claim_amount", "claim_date", block("claim_date").alias("block")))
    pairs = dated.join(claims, ["patient_id", "sub_id", "block"]).select(
        "bill_id", "claim_id", F.abs(F.datediff("claim_date", "bill_date")).alias("apart"),
        (F.col("claim_amount") - F.col("billed_amount")).cast("decimal(19,2)").alias("difference"))
    pairs = pairs.where(F.col("apart") <= days).withColumn("off", F.abs("difference")).checkpoint()
    matched = one_to_one(pairs, "bill_id", "claim_id", ["off", "apart"]).join(pairs, ["bill_id", "claim_id"])
    return bills.select("bill_id").join(matched, "bill_id", "left").select("bill_id", "claim_id", "difference")
