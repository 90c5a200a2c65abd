"""Analytic jobs: approximate and exact distribution statistics, sampling, record
linkage and policy history. Each runs over the whole tables as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.identity import name_key, phone_key
from claimwise.functions.text import is_present
from claimwise.operators import cleaning as C
from claimwise.operators import graph as G
from claimwise.operators import sketches as S
from claimwise.operators.quantiles import exact_group_quantiles, rank_within_groups
from claimwise.plans.cleaning import CLEANED_VIEWS_SQL
from claimwise.plans.inputs import Inputs


def approx_distinct_patients_by_disease(spark: SparkSession, input_dir: str, lg_buckets: int = 14) -> DataFrame:
    """Distinct patients per disease from one HyperLogLog sketch each, which counts
    small sets almost exactly and large ones within about 1%."""
    # Repeated claims do not change distinct counts, so they are not removed first.
    claims = C.fill_missing_text(C.typed_claims(Inputs(spark, input_dir).raw("claims")))
    patients = F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", lg_buckets))
    return claims.groupBy("disease_name").agg(F.coalesce(patients, F.lit(0)).cast("bigint").alias("patients"))


def claim_amount_percentiles(spark: SparkSession, input_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of current claim amounts per claim type.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group and
    returns values present in the data within 1/accuracy of the exact rank.
    """
    current = Inputs(spark, input_dir).current_claims
    pct = F.percentile_approx("claim_amount", [0.5, 0.9, 0.99], accuracy)
    per = current.groupBy("claim_type").agg(pct.alias("p"))
    return per.select("claim_type", *[F.col("p")[i].cast("decimal(18,2)").alias(name)
                                      for i, name in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_diseases(spark: SparkSession, input_dir: str, share: float = 0.01) -> DataFrame:
    """Diseases with at least ``share`` of the cleaned claim rows, from one
    bounded-memory Misra-Gries pass."""
    return S.heavy_hitters(Inputs(spark, input_dir).claims_columns("disease_name"), "disease_name", share)


def claim_audit_sample(spark: SparkSession, input_dir: str, fraction: float = 0.01,
                       seed: int = 20250101) -> DataFrame:
    """Reproducible stratified sample of current claims per claim type."""
    current = Inputs(spark, input_dir).current_claims
    sample = S.stratified_sample(current, "claim_type", "claim_id", fraction, seed)
    return sample.select("claim_id", "claim_type", "claim_amount", "claim_status")


def claim_amount_outliers(spark: SparkSession, input_dir: str, min_amounts: int = 20,
                          factor: float = 3.0) -> DataFrame:
    """Claims whose amount exceeds q3 + factor * (q3 - q1) of their disease
    (exact quartiles, diseases with at least ``min_amounts`` amounts)."""
    current = Inputs(spark, input_dir).current_claims.where(F.col("claim_amount").isNotNull())
    quartiles = exact_group_quantiles(current, "disease_name", "claim_amount", [0.25, 0.75],
                                      min_amounts)
    limits = quartiles.select("disease_name",
                              (F.col("q1") + factor * (F.col("q1") - F.col("q0"))).alias("limit_amount"))
    return (current.join(limits, "disease_name")
            .where(F.col("claim_amount").cast("double") > F.col("limit_amount"))
            .select("claim_id", "disease_name", "claim_amount", "limit_amount"))


def household_linking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Households of subscribers linked by a shared phone, or a shared street and
    zip code ('NA' never links), taken transitively."""
    subs = Inputs(spark, input_dir).subscribers
    keyed = subs.select(
        "sub_id",
        F.when(is_present("phone"), F.col("phone")).alias("phone"),
        F.when(is_present("street") & is_present("zip_code"), F.col("street")).alias("street"),
        F.when(is_present("street") & is_present("zip_code"), F.col("zip_code")).alias("zip_code"))
    linked = G.link_by_shared_values(keyed, "sub_id", [["phone"], ["street", "zip_code"]])
    return linked.select("sub_id", F.col("component").alias("household"), "size")


def person_identity_resolution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve patient and subscriber records into persons.

    Two records are linked when they have the same phone and agree on the name or
    the birth date as well; persons are the connected groups of links. Names are
    compared by their Soundex code (so spelling variants such as Jon / John agree),
    phones by their last ten digits, which leaves out country prefixes and
    punctuation. Name and birth date alone never link: namesakes born on one day
    become common as the data grows. One row per record: ``record_id``
    (``P:<patient_id>`` or ``S:<sub_id>``), ``source``, ``person_id`` (the smallest
    record id of the person) and ``records`` (its size).
    """
    t = Inputs(spark, input_dir)

    def keys(df, rid, name, birth, phone, source):
        return df.select(
            rid.alias("record_id"), F.lit(source).alias("source"),
            name_key(name).alias("name_key"),
            F.col(birth).alias("birth_key"),
            phone_key(phone).alias("phone_key"))

    records = keys(t.patients, F.concat(F.lit("P:"), F.col("patient_id").cast("string")),
                   "patient_name", "patient_birth_date", "patient_phone", "patient").unionByName(
              keys(t.subscribers, F.concat(F.lit("S:"), F.col("sub_id")),
                   "first_name", "birth_date", "phone", "subscriber"))
    records = records.dropDuplicates()
    linked = G.link_by_shared_values(records, "record_id", [["name_key", "phone_key"], ["birth_key", "phone_key"]])
    sources = records.select("record_id", "source").distinct()
    return (linked.join(sources, "record_id")
            .select("record_id", "source", F.col("component").alias("person_id"),
                    F.col("size").alias("records")))


def suspicious_claim_networks(spark: SparkSession, input_dir: str, min_shared: int = 2,
                              min_members: int = 3, min_density: float = 0.5) -> DataFrame:
    """Rings of subscribers and patients tied by repeated shared claims at one hospital.

    A known subscriber and a patient of a hospital are tied there when at least
    ``min_shared`` current claims name both. Rings are the connected groups of ties
    within a hospital with at least ``min_members`` members. ``density`` is the share
    of a ring's subscriber-patient pairs that are tied. A family on one policy, or
    families chained by one shared member, have fewer ties than members. Rings with
    at least as many ties as members, whose patients thus claim under several common
    policies, are ``suspicious`` if their density reaches ``min_density``.
    """
    t = Inputs(spark, input_dir)
    claims = t.current_claims.where(is_present("sub_id") & F.col("patient_id").isNotNull())
    hospitals = t.patients.where(is_present("hospital_id")).select("patient_id", "hospital_id").distinct()
    ties = (claims.groupBy("sub_id", "patient_id")
            .agg(F.count("*").alias("claims"), F.sum("claim_amount").alias("amount"))
            .where(F.col("claims") >= min_shared)
            .join(t.subscribers.select("sub_id"), "sub_id", "left_semi")
            .join(hospitals, "patient_id")
            .withColumn("src", F.concat(F.lit("S:"), "sub_id", F.lit("@"), "hospital_id"))
            .withColumn("dst", F.concat(F.lit("P:"), F.col("patient_id").cast("string"), F.lit("@"), "hospital_id"))
            .checkpoint(eager=True))
    rings = G.connected_components(ties.select("src", "dst")).select(F.col("node").alias("src"), "component")
    members = F.col("subscribers") + F.col("patients")
    density = F.col("ties") / (F.col("subscribers") * F.col("patients"))
    return (ties.join(rings, "src").groupBy(F.col("component").alias("ring_id"), "hospital_id")
            .agg(F.countDistinct("sub_id").alias("subscribers"), F.countDistinct("patient_id").alias("patients"),
                 F.count("*").alias("ties"), F.sum("claims").alias("claims"),
                 F.sum("amount").cast("decimal(28,2)").alias("amount"))
            .withColumn("members", members).where(F.col("members") >= min_members)
            .withColumn("density", density)
            .withColumn("suspicious", (F.col("ties") >= F.col("members")) & (F.col("density") >= min_density)))


def subscriber_policy_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Type-2 history of subscriber policy records.

    Every distinct cleaned record of a sub_id is one version, ordered by
    (eff_date, term_date, record content) and counted from 1. It is valid from its
    ``eff_date`` (0001-01-01 if that is missing) up to, but not on, ``valid_to``: the
    day after its ``term_date`` or the start of the next version, whichever comes
    first, and NULL if there is neither. So no two versions hold on the same day, and
    of versions that start together only the last holds at all. A ``term_date`` before
    the start is taken for an error and ends nothing. ``is_current`` marks the last
    version. Versions are numbered with the range-based group ranking, so a sub_id
    with very many versions is not sorted by one task.
    """
    subs = Inputs(spark, input_dir).subscribers.distinct()
    keyed = (subs.withColumn("valid_from", F.coalesce("eff_date", F.lit("0001-01-01").cast("date")))
             .withColumn("__term", F.coalesce("term_date", F.lit("9999-12-31").cast("date")))
             .withColumn("record_hash", F.sha2(F.to_json(F.struct(*subs.columns)), 256)))
    ranked = rank_within_groups(keyed, "sub_id", ["valid_from", "__term", "record_hash"], "__r")
    following = ranked.select("sub_id", (F.col("__r") - 1).alias("__r"), F.col("valid_from").alias("__next"))
    ended = F.when(F.col("term_date") >= F.col("valid_from"), F.date_add("term_date", 1))
    return (ranked.join(following, ["sub_id", "__r"], "left")
            .select(*subs.columns, (F.col("__r") + 1).cast("int").alias("version"), "valid_from",
                    F.least(ended, "__next").alias("valid_to"), F.col("__next").isNull().alias("is_current"),
                    "record_hash"))


# ---------------------------------------------------------------- SQL statements

HEAVY_HITTER_DISEASES_EXACT_SQL = CLEANED_VIEWS_SQL + """SELECT disease_name, count(*) AS rows,
  (SELECT count(*) FROM c_claims) AS n FROM c_claims GROUP BY disease_name"""

CLAIM_AMOUNT_OUTLIERS_SQL = CLEANED_VIEWS_SQL + """, q AS (
  SELECT disease_name, quantile_cont(claim_amount::DOUBLE, 0.25) AS q1,
         quantile_cont(claim_amount::DOUBLE, 0.75) AS q3
  FROM cur_claims WHERE claim_amount IS NOT NULL GROUP BY disease_name HAVING count(*) >= 20)
SELECT c.claim_id, c.disease_name, c.claim_amount, q.q3 + 3 * (q.q3 - q.q1) AS limit_amount
FROM cur_claims c JOIN q ON c.disease_name = q.disease_name
WHERE c.claim_amount::DOUBLE > q.q3 + 3 * (q.q3 - q.q1)"""

HOUSEHOLD_LINKING_SQL = "WITH RECURSIVE " + CLEANED_VIEWS_SQL[len("WITH "):] + """,
nodes AS (SELECT DISTINCT sub_id FROM c_subscribers),
keyed AS (SELECT DISTINCT sub_id,
            CASE WHEN phone <> 'NA' THEN phone END AS phone,
            CASE WHEN street <> 'NA' AND zip_code <> 'NA' THEN street || chr(1) || zip_code END AS addr
          FROM c_subscribers),
e AS (SELECT a.sub_id AS x, b.sub_id AS y FROM keyed a JOIN keyed b ON a.phone = b.phone
      UNION SELECT a.sub_id, b.sub_id FROM keyed a JOIN keyed b ON a.addr = b.addr),
lab(sub_id, l) AS (SELECT sub_id, sub_id FROM nodes
                   UNION SELECT e.y, lab.l FROM lab JOIN e ON lab.sub_id = e.x),
comp AS (SELECT sub_id, min(l) AS household FROM lab GROUP BY sub_id)
SELECT sub_id, household, count(*) OVER (PARTITION BY household) AS size FROM comp"""
