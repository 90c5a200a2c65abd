"""Report jobs: raw table folder -> lazy result DataFrame.

Each job cleans its inputs lazily (``Inputs``) and applies one report operator,
so the whole job is a single Catalyst plan: scans are pruned to the columns the
report reads, and nothing is collected on the driver.

The ``*_SQL`` constants state each report in plain SQL (DuckDB dialect) over the
raw tables; the test-suite compares the jobs with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimwise.operators import reports as R
from claimwise.plans.cleaning import CLEANED_VIEWS_SQL, HOSPITAL_DIRECTORY_CLEAN_SQL
from claimwise.plans.inputs import Inputs

AS_OF = R.AS_OF


# ------------------------------------------------------------------ the eleven reports

def disease_max_claims(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.disease_max_claims(Inputs(spark, input_dir).claims_columns("disease_name"))


def subscribers_age_lt_30_subgroup(spark: SparkSession, input_dir: str, as_of=AS_OF,
                                   below: int = 30) -> DataFrame:
    return R.subscribers_age_lt_30_subgroup(Inputs(spark, input_dir).subscribers, as_of, below)


def group_max_subgroups(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.group_max_subgroups(Inputs(spark, input_dir).bridge)


def hospital_most_patients(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.hospital_most_patients(Inputs(spark, input_dir).patients)


def subgroup_most_subscriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.subgroup_most_subscriptions(Inputs(spark, input_dir).subscribers)


def total_rejected_claims(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.total_rejected_claims(Inputs(spark, input_dir).claims_columns("claim_status"))


def city_most_claims(spark: SparkSession, input_dir: str) -> DataFrame:
    t = Inputs(spark, input_dir)
    return R.city_most_claims(t.claims_columns("patient_id"), t.patients)


def policy_type_most_subscribed(spark: SparkSession, input_dir: str) -> DataFrame:
    t = Inputs(spark, input_dir)
    return R.policy_type_most_subscribed(t.subscribers, t.bridge, t.insurers)


def avg_monthly_premium(spark: SparkSession, input_dir: str) -> DataFrame:
    t = Inputs(spark, input_dir)
    return R.avg_monthly_premium(t.subscribers, t.bridge, t.insurers)


def most_profitable_group(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.most_profitable_group(Inputs(spark, input_dir).insurers)


def patients_below_18_cancer(spark: SparkSession, input_dir: str, as_of=AS_OF, below: int = 18,
                             text: str = "cancer") -> DataFrame:
    return R.patients_below_18_cancer(Inputs(spark, input_dir).patients, as_of, below, text)


# The eleven published reports, in order, as (name, job).
ELEVEN_REPORTS = (
    ("disease_max_claims", disease_max_claims),
    ("subscribers_age_lt_30_subgroup", subscribers_age_lt_30_subgroup),
    ("group_max_subgroups", group_max_subgroups),
    ("hospital_most_patients", hospital_most_patients),
    ("subgroup_most_subscriptions", subgroup_most_subscriptions),
    ("total_rejected_claims", total_rejected_claims),
    ("city_most_claims", city_most_claims),
    ("policy_type_most_subscribed", policy_type_most_subscribed),
    ("avg_monthly_premium", avg_monthly_premium),
    ("most_profitable_group", most_profitable_group),
    ("patients_below_18_cancer", patients_below_18_cancer),
)


def eleven_reports(t: Inputs, as_of=AS_OF) -> dict[str, DataFrame]:
    """The eleven published reports over the tables of ``t`` (lazy plans)."""
    return {
        "disease_max_claims": R.disease_max_claims(t.claims),
        "subscribers_age_lt_30_subgroup": R.subscribers_age_lt_30_subgroup(t.subscribers, as_of),
        "group_max_subgroups": R.group_max_subgroups(t.bridge),
        "hospital_most_patients": R.hospital_most_patients(t.patients),
        "subgroup_most_subscriptions": R.subgroup_most_subscriptions(t.subscribers),
        "total_rejected_claims": R.total_rejected_claims(t.claims),
        "city_most_claims": R.city_most_claims(t.claims, t.patients),
        "policy_type_most_subscribed": R.policy_type_most_subscribed(t.subscribers, t.bridge, t.insurers),
        "avg_monthly_premium": R.avg_monthly_premium(t.subscribers, t.bridge, t.insurers),
        "most_profitable_group": R.most_profitable_group(t.insurers),
        "patients_below_18_cancer": R.patients_below_18_cancer(t.patients, as_of),
    }


# ------------------------------------------------------------------ further reports

def subscribers_by_gender(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.subscribers_by_gender(Inputs(spark, input_dir).subscribers)


def subscribers_by_city(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.subscribers_by_city(Inputs(spark, input_dir).subscribers)


def patients_cashless_high_charges(spark: SparkSession, input_dir: str, at_least=50000) -> DataFrame:
    t = Inputs(spark, input_dir)
    return R.patients_cashless_high_charges(t.patients, t.encounters, at_least)


def female_patients_knee_surgery(spark: SparkSession, input_dir: str, as_of=AS_OF,
                                 over: int = 40) -> DataFrame:
    t = Inputs(spark, input_dir)
    return R.female_patients_knee_surgery(t.patients, t.raw("encounters"), as_of, over)


def avg_plan_premium_per_subscriber(spark: SparkSession, input_dir: str) -> DataFrame:
    t = Inputs(spark, input_dir)
    return R.avg_plan_premium_per_subscriber(t.subscribers, t.subgroups)


def disease_claim_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.disease_claim_ranking(Inputs(spark, input_dir).claims_columns("disease_name"))


def claims_preview(spark: SparkSession, input_dir: str, n: int = 20) -> DataFrame:
    return R.claims_preview(Inputs(spark, input_dir).claims, n)


def rejection_rate_by_disease(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.rejection_rate_by_disease(Inputs(spark, input_dir).current_claims)


def rejection_rate_by_hospital(spark: SparkSession, input_dir: str) -> DataFrame:
    t = Inputs(spark, input_dir)
    return R.rejection_rate_by_hospital(t.current_claims, t.patients, t.hospitals)


def monthly_claims_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.monthly_claims_trend(Inputs(spark, input_dir).current_claims)


def claim_amount_by_type(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.claim_amount_by_type(Inputs(spark, input_dir).current_claims)


def top_patients_by_claim_amount(spark: SparkSession, input_dir: str, k: int = 100) -> DataFrame:
    return R.top_patients_by_claim_amount(Inputs(spark, input_dir).current_claims, k)


def subscribers_active_on_date(spark: SparkSession, input_dir: str, on="2024-06-30") -> DataFrame:
    return R.subscribers_active_on_date(Inputs(spark, input_dir).subscribers, on)


def insurer_subscriber_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    t = Inputs(spark, input_dir)
    return R.insurer_subscriber_exposure(t.subscribers, t.bridge, t.insurers)


def claims_without_subscriber(spark: SparkSession, input_dir: str) -> DataFrame:
    t = Inputs(spark, input_dir)
    return R.claims_without_subscriber(t.claims_columns("claim_id", "received_at", "sub_id"),
                                       t.subscribers)


def claim_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.claim_versions(
        Inputs(spark, input_dir).claims_columns("claim_id", "received_at", "claim_status"))


def patient_subscriber_match(spark: SparkSession, input_dir: str) -> DataFrame:
    t = Inputs(spark, input_dir)
    return R.patient_subscriber_match(t.patients, t.subscribers)


def patient_conflicting_records(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.patient_conflicting_records(Inputs(spark, input_dir).patients)


def cancer_patients_by_hospital(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.cancer_patients_by_hospital(Inputs(spark, input_dir).patients)


def age_band_distribution(spark: SparkSession, input_dir: str, as_of=AS_OF) -> DataFrame:
    return R.age_band_distribution(Inputs(spark, input_dir).subscribers, as_of)


def late_claim_arrivals(spark: SparkSession, input_dir: str, days: int = 120) -> DataFrame:
    return R.late_claim_arrivals(
        Inputs(spark, input_dir).claims_columns("claim_date", "received_at"), days)


def encounter_charges_by_hospital(spark: SparkSession, input_dir: str) -> DataFrame:
    t = Inputs(spark, input_dir)
    return R.encounter_charges_by_hospital(t.encounters, t.hospitals)


def subgroup_loss_ratio(spark: SparkSession, input_dir: str) -> DataFrame:
    t = Inputs(spark, input_dir)
    return R.subgroup_loss_ratio(t.current_claims, t.subscribers, t.subgroups)


def claims_by_insurer_type(spark: SparkSession, input_dir: str) -> DataFrame:
    t = Inputs(spark, input_dir)
    return R.claims_by_insurer_type(t.current_claims, t.subscribers, t.bridge, t.insurers)


def disease_subgroup_claims(spark: SparkSession, input_dir: str) -> DataFrame:
    t = Inputs(spark, input_dir)
    return R.disease_subgroup_claims(t.current_claims, t.diseases, t.subgroups)


def eligible_subgroup_subscriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    t = Inputs(spark, input_dir)
    return R.eligible_subgroup_subscriptions(t.subscribers, t.subgroups)


def disease_cost_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.disease_cost_summary(Inputs(spark, input_dir).current_claims)


def claims_by_hospital_state(spark: SparkSession, input_dir: str) -> DataFrame:
    from claimwise.operators.cleaning import clean_hospitals
    t = Inputs(spark, input_dir)
    return R.claims_by_hospital_state(t.current_claims, t.patients, clean_hospitals(t.raw("hospitals")))


# ------------------------------------------------------------------ SQL statements

def _age(birth: str, as_of: dt.date = AS_OF) -> str:
    """Completed years as floor(months / 12), also for birth dates after as_of."""
    d = f"DATE '{as_of.isoformat()}'"
    return (f"(CASE WHEN {birth} <= {d} THEN date_sub('year', {birth}, {d}) "
            f"ELSE -date_sub('year', {d}, {birth}) - CASE WHEN {birth} = "
            f"CAST({d} + to_years(CAST(date_sub('year', {d}, {birth}) AS INTEGER)) AS DATE) "
            f"THEN 0 ELSE 1 END END)")


def _top(inner: str, measure: str) -> str:
    return f"SELECT * FROM ({inner}) t WHERE {measure} = (SELECT max({measure}) FROM ({inner}) m)"


V = CLEANED_VIEWS_SQL

DISEASE_MAX_CLAIMS_SQL = V + _top(
    "SELECT disease_name, count(*) AS total_claims FROM c_claims GROUP BY disease_name",
    "total_claims")

SUBSCRIBERS_AGE_LT_30_SUBGROUP_SQL = V + f"""SELECT *, {_age('birth_date')} AS age FROM c_subscribers
WHERE {_age('birth_date')} < 30 AND subgrp_id IS NOT NULL AND subgrp_id <> 'NA'"""

GROUP_MAX_SUBGROUPS_SQL = V + _top(
    "SELECT grp_id, count(subgrp_id) AS total_subgroups FROM c_bridge GROUP BY grp_id",
    "total_subgroups")

HOSPITAL_MOST_PATIENTS_SQL = V + _top(
    "SELECT hospital_id, count(patient_id) AS total_patients FROM c_patients GROUP BY hospital_id",
    "total_patients")

SUBGROUP_MOST_SUBSCRIPTIONS_SQL = V + _top(
    "SELECT subgrp_id, count(*) AS total_subscriptions FROM c_subscribers "
    "WHERE subgrp_id IS NOT NULL AND subgrp_id <> 'NA' GROUP BY subgrp_id",
    "total_subscriptions")

TOTAL_REJECTED_CLAIMS_SQL = V + """SELECT count(*) FILTER (WHERE claim_status = 'REJECTED')
  AS total_rejected_claims FROM c_claims"""

CITY_MOST_CLAIMS_SQL = V + _top(
    "SELECT p.city, count(*) AS total_claims FROM c_claims c "
    "JOIN c_patients p ON c.patient_id = p.patient_id GROUP BY p.city", "total_claims")

_PAIRS = """SELECT s.sub_id, b.subgrp_id, b.grp_id, i.grp_type, i.premium_written
FROM c_subscribers s JOIN c_bridge b ON s.subgrp_id = b.subgrp_id
JOIN l_insurers i ON b.grp_id = i.grp_id
WHERE s.subgrp_id IS NOT NULL AND s.subgrp_id <> 'NA'"""

POLICY_TYPE_MOST_SUBSCRIBED_SQL = V + _top(
    f"SELECT grp_type, count(*) AS total_subscriptions FROM ({_PAIRS}) p GROUP BY grp_type",
    "total_subscriptions")

AVG_MONTHLY_PREMIUM_SQL = V + f"""SELECT CAST(round(avg(premium_written), 2) AS DECIMAL(18,2))
  AS average_monthly_premium FROM ({_PAIRS}) p"""

MOST_PROFITABLE_GROUP_SQL = V + """SELECT grp_id, grp_name, grp_type, premium_written FROM l_insurers
WHERE premium_written = (SELECT max(premium_written) FROM l_insurers)"""

PATIENTS_BELOW_18_CANCER_SQL = V + f"""SELECT patient_id, patient_name, patient_gender,
  patient_birth_date, disease_name, city, hospital_id, {_age('patient_birth_date')} AS age
FROM c_patients WHERE {_age('patient_birth_date')} < 18
  AND contains(lower(disease_name), 'cancer')"""

SUBSCRIBERS_BY_GENDER_SQL = V + """SELECT gender, count(*) AS total_subscribers
FROM c_subscribers GROUP BY gender"""

SUBSCRIBERS_BY_CITY_SQL = V + """SELECT city, count(*) AS total_subscribers
FROM c_subscribers GROUP BY city"""

PATIENTS_CASHLESS_HIGH_CHARGES_SQL = V + """SELECT e.patient_id, n.patient_name,
  CAST(e.total_charges AS DECIMAL(28,2)) AS total_charges
FROM (SELECT patient_id, bool_or(cashless_flag) AS cashless, sum(total_charges) AS total_charges
      FROM u_encounters WHERE patient_id IS NOT NULL GROUP BY patient_id) e
JOIN (SELECT patient_id, min(patient_name) AS patient_name FROM c_patients GROUP BY patient_id) n
  ON e.patient_id = n.patient_id
WHERE e.cashless AND e.total_charges >= 50000"""

FEMALE_PATIENTS_KNEE_SURGERY_SQL = V + f"""SELECT patient_id, min({_age('patient_birth_date')}) AS age
FROM c_patients p
WHERE upper(patient_gender) = 'FEMALE' AND {_age('patient_birth_date')} > 40
  AND EXISTS (SELECT 1 FROM encounters e WHERE e.patient_id = p.patient_id
              AND contains(lower(trim(e.procedure_name, ' ')), 'knee surgery')
              AND e.procedure_date BETWEEN DATE '2024-01-01' AND DATE '2025-01-01')
GROUP BY patient_id"""

AVG_PLAN_PREMIUM_PER_SUBSCRIBER_SQL = V + """SELECT CAST(round(avg(g.monthly_premium), 2)
  AS DECIMAL(18,2)) AS average_monthly_premium
FROM c_subscribers s JOIN l_subgroups g ON s.subgrp_id = g.subgrp_id
WHERE g.monthly_premium IS NOT NULL"""

DISEASE_CLAIM_RANKING_SQL = V + """SELECT disease_name, total_claims,
  CAST(rank() OVER (ORDER BY total_claims DESC) AS INTEGER) AS rank
FROM (SELECT disease_name, count(*) AS total_claims FROM c_claims GROUP BY disease_name) t"""

CLAIMS_PREVIEW_SQL = V + "SELECT * FROM c_claims ORDER BY claim_id, received_at LIMIT 20"

REJECTION_RATE_BY_DISEASE_SQL = V + """SELECT disease_name,
  count(*) FILTER (WHERE claim_status IN ('REJECTED', 'ACCEPTED')) AS decided,
  count(*) FILTER (WHERE claim_status = 'REJECTED') AS rejected,
  CASE WHEN count(*) FILTER (WHERE claim_status IN ('REJECTED', 'ACCEPTED')) > 0
       THEN (count(*) FILTER (WHERE claim_status = 'REJECTED'))::DOUBLE
            / count(*) FILTER (WHERE claim_status IN ('REJECTED', 'ACCEPTED')) END AS rate
FROM cur_claims GROUP BY disease_name"""

REJECTION_RATE_BY_HOSPITAL_SQL = V + """SELECT h.hospital_id, hs.hospital_name,
  count(*) FILTER (WHERE claim_status IN ('REJECTED', 'ACCEPTED')) AS decided,
  count(*) FILTER (WHERE claim_status = 'REJECTED') AS rejected,
  CASE WHEN count(*) FILTER (WHERE claim_status IN ('REJECTED', 'ACCEPTED')) > 0
       THEN (count(*) FILTER (WHERE claim_status = 'REJECTED'))::DOUBLE
            / count(*) FILTER (WHERE claim_status IN ('REJECTED', 'ACCEPTED')) END AS rate
FROM cur_claims c
JOIN (SELECT patient_id, min(hospital_id) AS hospital_id FROM c_patients GROUP BY patient_id) h
  ON c.patient_id = h.patient_id
LEFT JOIN hospitals hs ON hs.hospital_id = h.hospital_id
GROUP BY h.hospital_id, hs.hospital_name"""

MONTHLY_CLAIMS_TREND_SQL = V + """SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month,
  count(*) AS claims, CAST(sum(claim_amount) AS DECIMAL(28,2)) AS amount,
  count(*) FILTER (WHERE claim_status = 'REJECTED') AS rejected
FROM cur_claims GROUP BY 1"""

CLAIM_AMOUNT_BY_TYPE_SQL = V + """SELECT claim_type, count(*) AS claims,
  CAST(sum(claim_amount) AS DECIMAL(28,2)) AS amount_total,
  sum(claim_amount)::DOUBLE / nullif(count(claim_amount), 0) AS amount_mean
FROM cur_claims GROUP BY claim_type"""

TOP_PATIENTS_BY_CLAIM_AMOUNT_SQL = V + """SELECT patient_id, total, claims FROM (
  SELECT patient_id, CAST(sum(claim_amount) AS DECIMAL(28,2)) AS total, count(*) AS claims
  FROM cur_claims WHERE patient_id IS NOT NULL GROUP BY patient_id) t
WHERE total IS NOT NULL AND total >= (SELECT min(total) FROM (
  SELECT sum(claim_amount) AS total FROM cur_claims WHERE patient_id IS NOT NULL
  GROUP BY patient_id HAVING sum(claim_amount) IS NOT NULL ORDER BY 1 DESC LIMIT 100) k)"""

SUBSCRIBERS_ACTIVE_ON_DATE_SQL = V + """SELECT DISTINCT sub_id FROM c_subscribers
WHERE elig_ind = 'Y' AND eff_date <= DATE '2024-06-30'
  AND (term_date IS NULL OR term_date >= DATE '2024-06-30')"""

INSURER_SUBSCRIBER_EXPOSURE_SQL = V + """SELECT b.grp_id, count(*) AS subscribers,
  count(DISTINCT b.subgrp_id) AS subgroups
FROM c_subscribers s JOIN (SELECT DISTINCT subgrp_id, grp_id FROM c_bridge) b
  ON s.subgrp_id = b.subgrp_id
JOIN (SELECT DISTINCT grp_id FROM l_insurers) i ON b.grp_id = i.grp_id
WHERE s.subgrp_id IS NOT NULL AND s.subgrp_id <> 'NA'
GROUP BY b.grp_id"""

CLAIMS_WITHOUT_SUBSCRIBER_SQL = V + """SELECT claim_id, received_at, sub_id,
  CASE WHEN sub_id = 'NA' THEN 'missing' ELSE 'orphan' END AS problem
FROM c_claims c
WHERE sub_id = 'NA' OR NOT EXISTS (SELECT 1 FROM c_subscribers s WHERE s.sub_id = c.sub_id)"""

CLAIM_VERSIONS_SQL = V + """SELECT claim_id, count(DISTINCT received_at) AS versions,
  min(received_at) AS first_received, max(received_at) AS last_received,
  arg_min(claim_status, received_at) <> arg_max(claim_status, received_at) AS status_changed
FROM c_claims GROUP BY claim_id HAVING count(DISTINCT received_at) >= 2"""

PATIENT_SUBSCRIBER_MATCH_SQL = V + """SELECT DISTINCT p.patient_id, s.sub_id
FROM c_patients p JOIN c_subscribers s
  ON lower(p.patient_name) = lower(s.first_name) AND p.patient_birth_date = s.birth_date
 AND p.patient_phone = s.phone
WHERE p.patient_name <> 'NA' AND p.patient_phone <> 'NA'"""

_PATIENT_COLS = ("city", "disease_name", "hospital_id", "patient_birth_date", "patient_gender",
                 "patient_name", "patient_phone")

PATIENT_CONFLICTING_RECORDS_SQL = V + "SELECT patient_id, count(*) AS rows, list_sort(list_filter([" + \
    ", ".join(f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) "
              f"THEN '{c}' END" for c in _PATIENT_COLS) + \
    "], lambda x: x IS NOT NULL)) AS differing\nFROM (SELECT DISTINCT * FROM c_patients) d " \
    "GROUP BY patient_id HAVING count(*) >= 2"

CANCER_PATIENTS_BY_HOSPITAL_SQL = V + """SELECT hospital_id, count(DISTINCT patient_id) AS cancer_patients
FROM c_patients WHERE contains(lower(disease_name), 'cancer') GROUP BY hospital_id"""

AGE_BAND_DISTRIBUTION_SQL = V + f"""SELECT CAST(floor({_age('birth_date')} / 10) * 10 AS INTEGER) AS band,
  gender, count(*) AS subscribers FROM c_subscribers GROUP BY 1, 2"""

LATE_CLAIM_ARRIVALS_SQL = V + """SELECT CAST(date_trunc('month', received_at) AS DATE) AS month,
  count(*) AS arrivals,
  count(*) FILTER (WHERE claim_date IS NOT NULL
                   AND date_diff('day', claim_date, CAST(received_at AS DATE)) > 120) AS late
FROM c_claims GROUP BY 1"""

ENCOUNTER_CHARGES_BY_HOSPITAL_SQL = V + """SELECT e.hospital_id, h.hospital_name, count(*) AS visits,
  CAST(sum(total_charges) AS DECIMAL(28,2)) AS charges,
  count(*) FILTER (WHERE cashless_flag) AS cashless_visits
FROM u_encounters e LEFT JOIN hospitals h ON e.hospital_id = h.hospital_id
GROUP BY e.hospital_id, h.hospital_name"""

SUBGROUP_LOSS_RATIO_SQL = V + """, members AS (SELECT DISTINCT sub_id, subgrp_id FROM c_subscribers),
paid AS (SELECT m.subgrp_id, sum(c.claim_amount) AS paid FROM members m
         JOIN cur_claims c ON c.sub_id = m.sub_id AND c.claim_status = 'ACCEPTED'
         GROUP BY m.subgrp_id),
cnt AS (SELECT subgrp_id, count(*) AS n FROM members GROUP BY subgrp_id)
SELECT g.subgrp_id,
  CAST(12 * g.monthly_premium * coalesce(cnt.n, 0) AS DECIMAL(28,2)) AS premium,
  CAST(coalesce(paid.paid, 0) AS DECIMAL(28,2)) AS paid,
  CASE WHEN 12 * g.monthly_premium * coalesce(cnt.n, 0) <> 0
       THEN coalesce(paid.paid, 0)::DOUBLE / (12 * g.monthly_premium * coalesce(cnt.n, 0))::DOUBLE
  END AS ratio
FROM l_subgroups g LEFT JOIN cnt ON cnt.subgrp_id = g.subgrp_id
LEFT JOIN paid ON paid.subgrp_id = g.subgrp_id"""

CLAIMS_BY_INSURER_TYPE_SQL = V + f"""SELECT p.grp_type, count(*) AS claim_pairs,
  count(DISTINCT c.claim_id) AS claims
FROM cur_claims c JOIN ({_PAIRS}) p ON c.sub_id = p.sub_id GROUP BY p.grp_type"""

DISEASE_SUBGROUP_CLAIMS_SQL = V + """, listing AS (
  SELECT DISTINCT lower(disease_name) AS name, subgrp_id FROM diseases),
mapped AS (SELECT l.subgrp_id, c.claim_id, c.claim_amount FROM cur_claims c
           LEFT JOIN listing l ON lower(c.disease_name) = l.name),
per AS (SELECT subgrp_id, count(DISTINCT claim_id) AS claims,
               CAST(sum(claim_amount) AS DECIMAL(28,2)) AS amount
        FROM (SELECT DISTINCT subgrp_id, claim_id, claim_amount FROM mapped) d GROUP BY subgrp_id)
SELECT per.subgrp_id, g.subgrp_name, per.claims, per.amount
FROM per LEFT JOIN (SELECT DISTINCT subgrp_id, subgrp_name FROM subgroups) g
  ON per.subgrp_id = g.subgrp_id"""

ELIGIBLE_SUBGROUP_SUBSCRIPTIONS_SQL = V + """SELECT s.subgrp_id, g.subgrp_name, g.monthly_premium,
  count(DISTINCT s.sub_id) AS subscribers
FROM c_subscribers s LEFT JOIN l_subgroups g ON s.subgrp_id = g.subgrp_id
WHERE s.elig_ind = 'Y' AND s.subgrp_id IS NOT NULL AND s.subgrp_id <> 'NA'
GROUP BY s.subgrp_id, g.subgrp_name, g.monthly_premium"""

DISEASE_COST_SUMMARY_SQL = V + """SELECT disease_name, count(*) AS claims,
  count(claim_amount) AS amounts, CAST(sum(claim_amount) AS DECIMAL(28,2)) AS amount_total,
  sum(claim_amount)::DOUBLE / nullif(count(claim_amount), 0) AS amount_mean,
  quantile_cont(claim_amount::DOUBLE, 0.5) AS amount_median, max(claim_amount) AS amount_max
FROM cur_claims GROUP BY disease_name"""

CLAIMS_BY_HOSPITAL_STATE_SQL = V + """, home AS (
  SELECT patient_id, min(hospital_id) AS hospital_id FROM c_patients GROUP BY patient_id),
per_hospital AS (
  SELECT h.hospital_id, count(*) AS c, sum(c.claim_amount) AS a
  FROM cur_claims c JOIN home h ON c.patient_id = h.patient_id GROUP BY h.hospital_id),
dir AS (""" + HOSPITAL_DIRECTORY_CLEAN_SQL + """)
SELECT d.state, count(*) AS hospitals, sum(p.c) AS claims, CAST(sum(p.a) AS DECIMAL(28,2)) AS amount
FROM per_hospital p LEFT JOIN dir d ON p.hospital_id = d.hospital_id GROUP BY d.state"""
