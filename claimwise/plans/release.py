"""Claims released for research, without patients that could be singled out."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.plans.cleaning import CLEANED_VIEWS_SQL
from claimwise.plans.inputs import Inputs
from claimwise.session import scratch_path
from claimwise.sources.files import write_parquet

TRAITS = ("patient_gender", "birth_decade", "city")


def keyed_hash(value: Column | str, secret: bytes) -> Column:
    """HMAC-SHA256 of a value's text, as hex: equal for equal values, and not to be
    worked out without the secret (at most 64 bytes)."""
    if not 0 < len(secret) <= 64:
        raise ValueError("the secret has 1 to 64 bytes")
    padded = secret.ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in padded)) for pad in (0x36, 0x5C))
    text = (F.col(value) if isinstance(value, str) else value).cast("string").cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def released_traits(patients: DataFrame, k: int) -> DataFrame:
    """(patient_id, gender, birth decade, city) such that at least ``k`` patients share
    each combination. City becomes '*' in smaller groups; patients whose group is
    still too small are left out. ``patients`` has one row per patient.

    Only group sizes are regrouped; patients are joined to their group's outcome.
    """
    groups = patients.groupBy(*TRAITS).agg(F.count("*").alias("n"))
    shown = F.when(F.col("n") < k, "*").otherwise(F.col("city"))
    size = F.sum("n").over(Window.partitionBy("patient_gender", "birth_decade", "shown_city"))
    large = (groups.withColumn("shown_city", shown).withColumn("size", size).where(F.col("size") >= k)
             .select(*(F.col(c).alias(f"group_{c}") for c in TRAITS), "shown_city"))
    same = [F.col(c).eqNullSafe(F.col(f"group_{c}")) for c in TRAITS]
    return patients.join(large, same).select("patient_id", "patient_gender", "birth_decade", F.col("shown_city").alias("city"))


def deidentified_claims_release(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                                k: int = 10, secret: bytes | None = None) -> DataFrame:
    """Current claims of known patients, written as a table without identities: a keyed
    hash stands for the patient, and at least ``k`` patients share each released
    combination of gender, birth decade and city.

    Releases made with the same secret can be linked to each other; without one, a
    new secret is drawn and forgotten.
    """
    t = Inputs(spark, input_dir)
    claims = t.current_claims
    decade = (F.floor(F.year("patient_birth_date") / 10) * 10).cast("int")
    known = (t.patients.where("patient_id is not null").groupBy("patient_id")
             .agg(F.min("patient_gender").alias("patient_gender"), F.min("patient_birth_date").alias("patient_birth_date"),
                  F.min("city").alias("city"))
             .select("patient_id", "patient_gender", decade.alias("birth_decade"), "city")
             .join(claims.select("patient_id").distinct(), "patient_id", "left_semi"))
    released = (claims.join(released_traits(known, k), "patient_id")
                .select(keyed_hash("patient_id", secret or secrets.token_bytes(32)).alias("patient_key"), *TRAITS,
                        F.year("claim_date").alias("claim_year"), "disease_name", "claim_type", "claim_status", "claim_amount"))
    out = output_dir or scratch_path(spark, "claims_release")
    write_parquet(released, out)
    return spark.read.parquet(out)


#: The released rows without ``patient_key``, for k = 10.
RELEASED_CLAIMS_SQL = CLEANED_VIEWS_SQL + """, p AS (
  SELECT patient_id, min(patient_gender) AS patient_gender, CAST(year(min(patient_birth_date)) // 10 * 10 AS INT) AS birth_decade,
         min(city) AS city
  FROM c_patients WHERE patient_id IN (SELECT patient_id FROM cur_claims) GROUP BY patient_id),
shown AS (
  SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY patient_gender, birth_decade, city) < 10 THEN '*' ELSE city END AS city) FROM p),
large AS (SELECT * FROM shown QUALIFY count(*) OVER (PARTITION BY patient_gender, birth_decade, city) >= 10)
SELECT l.patient_gender, l.birth_decade, l.city, CAST(year(c.claim_date) AS INT) AS claim_year, c.disease_name, c.claim_type,
       c.claim_status, c.claim_amount
FROM cur_claims c JOIN large l USING (patient_id)"""
