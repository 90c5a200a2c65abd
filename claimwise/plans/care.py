"""Claims against policies and hospital visits: what is covered, which visit a claim
belongs to, episodes of care, and diseases that occur together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.functions.text import is_present
from claimwise.operators.cleaning import current_claims, drop_repeated_encounters
from claimwise.plans.cleaning import CLEANED_VIEWS_SQL
from claimwise.plans.inputs import Inputs
from claimwise.sources.tables import stored_bytes, table_path

#: What is said of a claim whose best policy row passes so many checks.
DECISIONS = ("unknown_subscriber", "not_in_force", "not_eligible", "disease_not_covered", "covered")
#: Stored bytes of claims and visits for each part in which episodes are found.
PART_BYTES = 4 << 20


def claims_adjudication(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per current claim, whether a policy of its subscriber covers it, else the first
    reason against, and the payable amount.

    Every policy row of the subscriber is checked in turn for being in force on the
    service date, eligible, and covering the disease; the row that gets furthest decides.
    """
    t = Inputs(spark, input_dir)
    policies = (t.subscribers.where(is_present("sub_id"))
                .select("sub_id", "eff_date", "term_date", "elig_ind", "subgrp_id").distinct())
    covers = (t.diseases.where(is_present("disease_name") & is_present("subgrp_id"))
              .select("subgrp_id", F.lower("disease_name").alias("disease")).distinct()
              .withColumn("listed", F.lit(True)))
    claims = (t.current_claims.select("claim_id", "sub_id", "claim_date", "claim_amount", "claim_status",
                                      F.when(is_present("disease_name"), F.lower("disease_name")).alias("disease")))
    in_force = (F.col("eff_date") <= F.col("claim_date")) & (
        F.col("term_date").isNull() | (F.col("term_date") >= F.col("claim_date")))
    passed = (F.when(F.col("elig_ind").isNull(), 0).when(~F.coalesce(in_force, F.lit(False)), 1)
              .when(F.col("elig_ind") != "Y", 2).when(F.col("listed").isNull(), 3).otherwise(4))
    best = (claims.join(policies, "sub_id", "left").join(covers, ["subgrp_id", "disease"], "left")
            .groupBy("claim_id", "claim_date", "claim_amount", "claim_status").agg(F.max(passed).alias("passed")))
    incomplete = F.col("claim_date").isNull() | F.col("claim_amount").isNull()
    decision = F.when(incomplete, "incomplete").otherwise(F.array(*map(F.lit, DECISIONS))[F.col("passed")])
    payable = F.when(F.col("decision") == "covered", F.col("claim_amount")).otherwise(0)
    return (best.withColumn("decision", decision)
            .select("claim_id", "decision", payable.cast("decimal(18,2)").alias("payable"), "claim_status"))


def claims_visit_reconciliation(spark: SparkSession, input_dir: str, days: int = 30) -> DataFrame:
    """Every current claim with the patient's hospital visit nearest to its service date,
    at most ``days`` away, and every visit that no claim belongs to.

    Visits are found per patient and day: a window over a patient's days carries the
    last visit before and the first one after each. A patient has only so many days,
    so one with very many claims or visits does not burden a task.
    """
    t = Inputs(spark, input_dir)
    claims = t.current_claims.select("claim_id", "patient_id", F.col("claim_date").alias("day"))
    visits = t.encounters.select("encounter_id", "patient_id", F.col("procedure_date").alias("day"))
    dated = F.col("patient_id").isNotNull() & F.col("day").isNotNull()
    visit = F.struct("day", "encounter_id")
    timeline = (claims.where(dated).select("patient_id", "day", F.lit(None).cast("bigint").alias("encounter_id"))
                .unionByName(visits.where(dated).select("patient_id", "day", "encounter_id"))
                .groupBy("patient_id", "day").agg(F.min("encounter_id").alias("encounter_id"))
                .withColumn("visit", F.when(F.col("encounter_id").isNotNull(), visit)))
    patient = Window.partitionBy("patient_id").orderBy("day")
    near = (timeline
            .withColumn("before", F.last("visit", ignorenulls=True).over(patient.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("after", F.first("visit", ignorenulls=True).over(patient.rowsBetween(0, Window.unboundedFollowing))))
    to_before, to_after = F.date_diff("day", "before.day"), F.date_diff("after.day", "day")
    nearest = F.when(F.col("after").isNull() | (to_before <= to_after), F.col("before")).otherwise(F.col("after"))
    found = (near.withColumn("nearest", nearest).where(F.abs(F.date_diff("day", "nearest.day")) <= days)
             .select("patient_id", "day", "nearest.encounter_id", F.date_diff("day", "nearest.day").alias("days_apart")))
    matched = claims.join(found, ["patient_id", "day"], "left").select(
        "claim_id", "encounter_id", "days_apart",
        F.when(F.col("encounter_id").isNull(), "no_visit").otherwise("matched").alias("result"))
    claimed = claims.where(dated).join(found, ["patient_id", "day"]).select("encounter_id").distinct()
    unclaimed = visits.join(claimed, "encounter_id", "left_anti").select(
        F.lit(None).cast("bigint").alias("claim_id"), "encounter_id", F.lit(None).cast("int").alias("days_apart"),
        F.lit("no_claim").alias("result"))
    return matched.unionByName(unclaimed)


def care_episodes(spark: SparkSession, input_dir: str, gap: int = 30) -> DataFrame:
    """Episodes of care: a patient's claims and hospital visits with at most ``gap`` days
    from one to the next, with the number and the cost of each kind.

    Events are added up per patient and day first, then joined into session windows. The
    number of parts grows with the tables, so that no task holds more rows on larger ones.
    """
    t = Inputs(spark, input_dir)
    parts = max(spark.sparkContext.defaultParallelism,
                stored_bytes(spark, *(table_path(input_dir, name) for name in ("claims", "encounters"))) // PART_BYTES)
    claims = current_claims(t.raw("claims").repartition(parts, "claim_id"))
    visits = drop_repeated_encounters(t.raw("encounters").repartition(parts, "encounter_id"))
    none = F.lit(None).cast("decimal(18,2)")
    events = (claims.select("patient_id", F.col("claim_date").alias("day"), F.lit(1).alias("claim"),
                            F.lit(0).alias("visit"), F.col("claim_amount").alias("claimed"), none.alias("charged"))
              .unionByName(visits.select("patient_id", F.col("procedure_date").alias("day"), F.lit(0).alias("claim"),
                                         F.lit(1).alias("visit"), none.alias("claimed"), F.col("total_charges").alias("charged")))
              .where("patient_id is not null and day is not null"))
    daily = events.repartition(parts, "patient_id", "day").groupBy("patient_id", "day").agg(
        *(F.sum(c).alias(c) for c in ("claim", "visit", "claimed", "charged")))
    # Half a day more than the gap: a session ends before its gap is over, and days may
    # be an hour longer or shorter.
    session = F.session_window(F.col("day").cast("timestamp"), f"{24 * gap + 12} hours")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c)
    return (daily.repartition(parts, "patient_id").groupBy("patient_id", session)
            .agg(F.min("day").alias("episode_start"), F.max("day").alias("episode_end"), F.sum("claim").alias("claims"),
                 F.sum("visit").alias("visits"), total("claimed"), total("charged"))
            .drop("session_window"))


def disease_comorbidity(spark: SparkSession, input_dir: str, at_least: int = 10) -> DataFrame:
    """Pairs of diseases that ``at_least`` patients or more both have, and their lift: how
    many times more patients have both than if the diseases were independent.

    Diseases of fewer patients cannot be in such a pair and are left out before pairing.
    """
    name = F.regexp_replace(F.lower("disease_name"), r"(?U)^\s+|\s+$", "")
    has = (Inputs(spark, input_dir).current_claims
           .where(F.col("patient_id").isNotNull() & is_present("disease_name"))
           .select("patient_id", name.alias("disease")).where("disease <> ''").distinct())
    everyone = has.agg(F.count_distinct("patient_id")).scalar()
    common = has.groupBy("disease").agg(F.count("*").alias("n")).where(F.col("n") >= at_least)
    sized = has.join(common, "disease")
    first = sized.select("patient_id", F.col("disease").alias("disease_a"), F.col("n").alias("n_a"))
    second = sized.select("patient_id", F.col("disease").alias("disease_b"), F.col("n").alias("n_b"))
    both = (first.join(second, "patient_id").where("disease_a < disease_b")
            .groupBy("disease_a", "disease_b", "n_a", "n_b").agg(F.count("*").alias("patients"))
            .where(F.col("patients") >= at_least))
    lift = F.col("patients") * everyone / (F.col("n_a").cast("double") * F.col("n_b"))
    return both.select("disease_a", "disease_b", "patients", lift.alias("lift"))


# ---------------------------------------------------------------- SQL statements

CLAIMS_ADJUDICATION_SQL = CLEANED_VIEWS_SQL + """, checked AS (
  SELECT c.claim_id, c.claim_date, c.claim_amount, c.claim_status, s.sub_id IS NOT NULL AS known,
         coalesce(s.eff_date <= c.claim_date AND (s.term_date IS NULL OR s.term_date >= c.claim_date), false) AS in_force,
         coalesce(s.elig_ind = 'Y', false) AS eligible,
         EXISTS (SELECT 1 FROM diseases d WHERE d.subgrp_id = s.subgrp_id AND d.subgrp_id <> 'NA'
                 AND lower(d.disease_name) = lower(c.disease_name) AND c.disease_name <> 'NA') AS listed
  FROM cur_claims c LEFT JOIN c_subscribers s ON s.sub_id = c.sub_id AND c.sub_id <> 'NA'),
decided AS (
  SELECT claim_id, claim_amount, claim_status, CASE
      WHEN claim_date IS NULL OR claim_amount IS NULL THEN 'incomplete'
      WHEN NOT bool_or(known) THEN 'unknown_subscriber'
      WHEN NOT bool_or(in_force) THEN 'not_in_force'
      WHEN NOT bool_or(in_force AND eligible) THEN 'not_eligible'
      WHEN NOT bool_or(in_force AND eligible AND listed) THEN 'disease_not_covered'
      ELSE 'covered' END AS decision
  FROM checked GROUP BY claim_id, claim_date, claim_amount, claim_status)
SELECT claim_id, decision, CAST(CASE WHEN decision = 'covered' THEN claim_amount ELSE 0 END AS DECIMAL(18,2)) AS payable,
       claim_status FROM decided"""

CLAIMS_VISIT_RECONCILIATION_SQL = CLEANED_VIEWS_SQL + """, e AS (
  SELECT DISTINCT encounter_id, patient_id, procedure_date FROM encounters),
m AS (
  SELECT c.claim_id, e.encounter_id, CAST(c.claim_date - e.procedure_date AS INT) AS days_apart
  FROM cur_claims c LEFT JOIN e ON e.patient_id = c.patient_id AND abs(c.claim_date - e.procedure_date) <= 30
  QUALIFY row_number() OVER (PARTITION BY c.claim_id
    ORDER BY abs(c.claim_date - e.procedure_date), e.procedure_date, e.encounter_id) = 1)
SELECT claim_id, encounter_id, days_apart, CASE WHEN encounter_id IS NULL THEN 'no_visit' ELSE 'matched' END AS result FROM m
UNION ALL
SELECT NULL, encounter_id, NULL, 'no_claim' FROM e
WHERE encounter_id NOT IN (SELECT encounter_id FROM m WHERE encounter_id IS NOT NULL)"""

CARE_EPISODES_SQL = CLEANED_VIEWS_SQL + """, ev AS (
  SELECT patient_id, claim_date AS day, 1 AS claim, 0 AS visit, claim_amount AS claimed, NULL AS charged FROM cur_claims
  UNION ALL SELECT patient_id, procedure_date, 0, 1, NULL, total_charges FROM (SELECT DISTINCT * FROM encounters) x),
marked AS (
  SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY patient_id ORDER BY day) <= 30 THEN 0 ELSE 1 END AS fresh
  FROM ev WHERE patient_id IS NOT NULL AND day IS NOT NULL),
numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY patient_id ORDER BY day, fresh DESC ROWS UNBOUNDED PRECEDING) AS episode FROM marked)
SELECT patient_id, min(day) AS episode_start, max(day) AS episode_end, CAST(sum(claim) AS BIGINT) AS claims,
       CAST(sum(visit) AS BIGINT) AS visits, CAST(coalesce(sum(claimed), 0) AS DECIMAL(28,2)) AS claimed,
       CAST(coalesce(sum(charged), 0) AS DECIMAL(28,2)) AS charged
FROM numbered GROUP BY patient_id, episode"""

DISEASE_COMORBIDITY_SQL = CLEANED_VIEWS_SQL + """, has AS (
  SELECT DISTINCT patient_id, regexp_replace(lower(disease_name), '^\\s+|\\s+$', '', 'g') AS disease
  FROM cur_claims WHERE patient_id IS NOT NULL AND disease_name <> 'NA'),
h AS (SELECT * FROM has WHERE disease <> ''),
n AS (SELECT disease, count(*) AS n FROM h GROUP BY disease)
SELECT a.disease AS disease_a, b.disease AS disease_b, count(*) AS patients,
       count(*) * (SELECT count(DISTINCT patient_id) FROM h) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM h a JOIN h b ON a.patient_id = b.patient_id AND a.disease < b.disease
JOIN n x ON x.disease = a.disease JOIN n y ON y.disease = b.disease
GROUP BY a.disease, b.disease HAVING count(*) >= 10"""
