"""Business reports over cleaned tables, each a lazy DataFrame -> DataFrame function.

Inputs are the cleaned tables of ``operators.cleaning`` (claims, patients,
subscribers, bridge) and the typed reference tables of ``operators.reference``
(insurers, hospitals, diseases, subgroups). "Current claims" means the latest
version per claim_id (``cleaning.current_claims``).

Every "the most" report keeps all ties (rows equal to the maximum), and every
many-to-many link is pre-aggregated before it is joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions.dates import age_years, as_date_literal, month_start
from claimwise.functions.text import is_present
from claimwise.operators.policies import (pairs_per_sub_and_type, subscribers_with_subgroup,
                                          weighted_pairs)
from claimwise.operators.ranking import competition_rank, top_k_with_ties, top_with_ties

AS_OF = dt.date(2025, 1, 1)


def _mean_money(total, n):
    """``total`` / ``n`` rounded half up once, from whole cents: a plain division
    would round to six places first."""
    double, cents = 2 * n.cast("decimal(19,0)"), (total * 100).cast("decimal(36,0)")
    doubled = (2 * cents + n).cast("decimal(37,0)")
    whole = ((doubled - doubled % double) / double).cast("decimal(20,0)")
    return (whole / 100).cast("decimal(18,2)")


def _rate(rejected, decided):
    return F.when(decided > 0, rejected.cast("double") / decided.cast("double"))


# ------------------------------------------------------------------ original reports

def disease_max_claims(claims: DataFrame) -> DataFrame:
    """Diseases with the most claim rows (any status); names compare exactly."""
    counts = claims.groupBy("disease_name").agg(F.count("*").alias("total_claims"))
    return top_with_ties(counts, "total_claims")


def subscribers_age_lt_30_subgroup(subscribers: DataFrame, as_of=AS_OF, below: int = 30) -> DataFrame:
    """Subscribers under ``below`` years at ``as_of`` who have a subgroup."""
    aged = subscribers.withColumn("age", age_years("birth_date", as_of))
    return aged.where((F.col("age") < below) & is_present("subgrp_id"))


def group_max_subgroups(bridge: DataFrame) -> DataFrame:
    """Insurers with the most bridge rows (non-NULL subgroup, repeats count again)."""
    counts = bridge.groupBy("grp_id").agg(F.count("subgrp_id").alias("total_subgroups"))
    return top_with_ties(counts, "total_subgroups")


def hospital_most_patients(patients: DataFrame) -> DataFrame:
    """Hospitals with the most patient rows; 'NA' is a hospital like any other."""
    counts = patients.groupBy("hospital_id").agg(F.count("patient_id").alias("total_patients"))
    return top_with_ties(counts, "total_patients")


def subgroup_most_subscriptions(subscribers: DataFrame) -> DataFrame:
    """Subgroups with the most subscriber rows, missing subgroup excluded."""
    counts = (subscribers_with_subgroup(subscribers)
              .groupBy("subgrp_id").agg(F.count("*").alias("total_subscriptions")))
    return top_with_ties(counts, "total_subscriptions")


def total_rejected_claims(claims: DataFrame) -> DataFrame:
    """One row: cleaned claim rows whose status is exactly REJECTED (0 when none)."""
    return claims.agg(F.count_if(F.col("claim_status") == "REJECTED").alias("total_rejected_claims"))


def city_most_claims(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Patient cities with the most (claim, patient row) pairs.

    Claims are counted per patient_id first, so the join moves one row per
    patient instead of one per claim; a patient on two rows counts twice.
    """
    per_patient = (claims.where(F.col("patient_id").isNotNull())
                   .groupBy("patient_id").agg(F.count("*").alias("n")))
    counts = (patients.select("patient_id", "city").join(per_patient, "patient_id")
              .groupBy("city").agg(F.sum("n").alias("total_claims")))
    return top_with_ties(counts, "total_claims")


def policy_type_most_subscribed(subscribers: DataFrame, bridge: DataFrame, insurers: DataFrame) -> DataFrame:
    """Insurer types with the most subscriber-insurer pairs."""
    counts = (weighted_pairs(subscribers, bridge, insurers)
              .groupBy("grp_type").agg(F.sum("n").alias("total_subscriptions")))
    return top_with_ties(counts, "total_subscriptions")


def avg_monthly_premium(subscribers: DataFrame, bridge: DataFrame, insurers: DataFrame) -> DataFrame:
    """One row: mean premium_written over the pairs with a premium (weighted by n)."""
    pairs = weighted_pairs(subscribers, bridge, insurers).where(F.col("premium_written").isNotNull())
    total = F.sum(F.col("n") * F.col("premium_written"))
    return pairs.agg(_mean_money(total, F.sum("n")).alias("average_monthly_premium"))


def most_profitable_group(insurers: DataFrame) -> DataFrame:
    """Insurer rows with the highest premium written (claims are not subtracted)."""
    return top_with_ties(insurers, "premium_written").select(
        "grp_id", "grp_name", "grp_type", "premium_written")


def patients_below_18_cancer(patients: DataFrame, as_of=AS_OF, below: int = 18,
                             text: str = "cancer") -> DataFrame:
    """Patients under ``below`` whose disease name contains ``text`` (any case)."""
    aged = patients.withColumn("age", age_years("patient_birth_date", as_of))
    kept = aged.where((F.col("age") < below)
                      & F.lower("disease_name").contains(text.lower()))
    return kept.select("patient_id", "patient_name", "patient_gender", "patient_birth_date",
                       "disease_name", "city", "hospital_id", "age")


# ------------------------------------------------------------------ described reports

def subscribers_by_gender(subscribers: DataFrame) -> DataFrame:
    return subscribers.groupBy("gender").agg(F.count("*").alias("total_subscribers"))


def subscribers_by_city(subscribers: DataFrame) -> DataFrame:
    return subscribers.groupBy("city").agg(F.count("*").alias("total_subscribers"))


def patients_cashless_high_charges(patients: DataFrame, encounters: DataFrame,
                                   at_least=50000) -> DataFrame:
    """Patients with a cashless visit whose summed charges reach ``at_least``.

    ``encounters`` must already be free of repeated rows.
    """
    per_patient = (encounters.where(F.col("patient_id").isNotNull())
                   .groupBy("patient_id")
                   .agg(F.bool_or(F.col("cashless_flag")).alias("cashless"),
                        F.sum("total_charges").alias("total_charges")))
    kept = per_patient.where(F.col("cashless") & (F.col("total_charges") >= F.lit(at_least)))
    names = (patients.select("patient_id", "patient_name").join(kept.select("patient_id"), "patient_id", "left_semi")
             .groupBy("patient_id").agg(F.min("patient_name").alias("patient_name")))
    return (kept.join(names, "patient_id")
                .select("patient_id", "patient_name",
                        F.col("total_charges").cast("decimal(28,2)").alias("total_charges")))


def female_patients_knee_surgery(patients: DataFrame, encounters: DataFrame, as_of=AS_OF,
                                 over: int = 40, procedure: str = "knee surgery") -> DataFrame:
    """Female patients older than ``over`` with a knee surgery in the year up to ``as_of``."""
    day = as_date_literal(as_of)
    surgeries = (encounters
                 .where(F.lower(F.trim("procedure_name")).contains(procedure.lower())
                        & F.col("procedure_date").between(F.add_months(day, -12), day))
                 .select("patient_id").distinct())
    women = (patients.where(F.upper("patient_gender") == "FEMALE")
             .withColumn("age", age_years("patient_birth_date", as_of))
             .where(F.col("age") > over))
    return (women.join(surgeries, "patient_id", "left_semi")
                 .groupBy("patient_id").agg(F.min("age").alias("age")))


def avg_plan_premium_per_subscriber(subscribers: DataFrame, subgroups: DataFrame) -> DataFrame:
    """One row: mean of the subgroup's own monthly premium over subscriber rows."""
    per_subgroup = subscribers.groupBy("subgrp_id").agg(F.count("*").alias("n"))
    priced = (per_subgroup.join(subgroups.where(F.col("monthly_premium").isNotNull())
                                .select("subgrp_id", "monthly_premium"), "subgrp_id"))
    return priced.agg(_mean_money(F.sum(F.col("n") * F.col("monthly_premium")), F.sum("n"))
                      .alias("average_monthly_premium"))


def disease_claim_ranking(claims: DataFrame) -> DataFrame:
    """Every disease with its claim rows and competition rank, largest first."""
    counts = claims.groupBy("disease_name").agg(F.count("*").alias("total_claims"))
    ranked = competition_rank(counts, "total_claims")
    return (ranked.select("disease_name", "total_claims", "rank")
                  .orderBy(F.col("total_claims").desc(), F.col("disease_name").asc()))


def claims_preview(claims: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` cleaned claim rows with the smallest (claim_id, received_at), in order."""
    return claims.orderBy("claim_id", "received_at").limit(n)


def rejection_rate_by_disease(current: DataFrame) -> DataFrame:
    """Share of decided current claims that were rejected, per disease."""
    decided = F.count_if(F.col("claim_status").isin("REJECTED", "ACCEPTED"))
    rejected = F.count_if(F.col("claim_status") == "REJECTED")
    per = current.groupBy("disease_name").agg(decided.alias("decided"), rejected.alias("rejected"))
    return per.withColumn("rate", _rate(F.col("rejected"), F.col("decided")))


def rejection_rate_by_hospital(current: DataFrame, patients: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Rejection share per the patient's hospital (one hospital per patient: the
    smallest hospital_id among the patient's cleaned rows)."""
    per_patient = (current.where(F.col("patient_id").isNotNull()).groupBy("patient_id")
                   .agg(F.count_if(F.col("claim_status").isin("REJECTED", "ACCEPTED")).alias("d"),
                        F.count_if(F.col("claim_status") == "REJECTED").alias("r")))
    home = patients.groupBy("patient_id").agg(F.min("hospital_id").alias("hospital_id"))
    per_hospital = (per_patient.join(home, "patient_id").groupBy("hospital_id")
                    .agg(F.sum("d").alias("decided"), F.sum("r").alias("rejected")))
    names = hospitals.select("hospital_id", "hospital_name")  # hospital_id is unique
    return (per_hospital.join(names, "hospital_id", "left")
            .select("hospital_id", "hospital_name", "decided", "rejected",
                    _rate(F.col("rejected"), F.col("decided")).alias("rate")))


def monthly_claims_trend(current: DataFrame) -> DataFrame:
    """Current claims, claimed amount and rejections per service month (NULL month kept)."""
    return (current.groupBy(month_start("claim_date").alias("month"))
            .agg(F.count("*").alias("claims"),
                 F.sum("claim_amount").cast("decimal(28,2)").alias("amount"),
                 F.count_if(F.col("claim_status") == "REJECTED").alias("rejected")))


def claim_amount_by_type(current: DataFrame) -> DataFrame:
    """Count, total and mean claimed amount per claim type."""
    return (current.groupBy("claim_type")
            .agg(F.count("*").alias("claims"),
                 F.sum("claim_amount").cast("decimal(28,2)").alias("amount_total"),
                 F.count("claim_amount").alias("__n"))
            .withColumn("amount_mean",
                        F.when(F.col("__n") > 0,
                               F.col("amount_total").cast("double") / F.col("__n")))
            .drop("__n"))


def top_patients_by_claim_amount(current: DataFrame, k: int = 100) -> DataFrame:
    """Patients whose total claimed amount is among the ``k`` largest (ties kept)."""
    per = (current.where(F.col("patient_id").isNotNull()).groupBy("patient_id")
           .agg(F.sum("claim_amount").cast("decimal(28,2)").alias("total"),
                F.count("*").alias("claims")))
    return top_k_with_ties(per, "total", k)


def subscribers_active_on_date(subscribers: DataFrame, on="2024-06-30") -> DataFrame:
    """Distinct subscribers with an eligible policy in force on ``on``."""
    day = as_date_literal(on)
    kept = subscribers.where((F.col("elig_ind") == "Y") & (F.col("eff_date") <= day)
                             & (F.col("term_date").isNull() | (F.col("term_date") >= day)))
    return kept.select("sub_id").distinct()


def insurer_subscriber_exposure(subscribers: DataFrame, bridge: DataFrame, insurers: DataFrame) -> DataFrame:
    """Per insurer: subscriber pairs reaching it, and the distinct subgroups they come through."""
    pairs = weighted_pairs(subscribers, bridge.select("subgrp_id", "grp_id").distinct(),
                           insurers.select("grp_id").distinct(), insurer_columns=())
    return (pairs.groupBy("grp_id")
            .agg(F.sum("n").alias("subscribers"),
                 F.count_distinct("subgrp_id").alias("subgroups")))


def claims_without_subscriber(claims: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Cleaned claim rows whose sub_id is missing ('NA') or matches no subscriber."""
    known = subscribers.select("sub_id").distinct().withColumn("__known", F.lit(True))
    tagged = claims.join(known, "sub_id", "left")
    problem = (F.when(F.col("sub_id") == "NA", "missing")
                .when(F.col("__known").isNull(), "orphan"))
    return (tagged.select("claim_id", "received_at", "sub_id", problem.alias("problem"))
                  .where(F.col("problem").isNotNull()))


def claim_versions(claims: DataFrame) -> DataFrame:
    """Claims that arrived more than once: versions, first and last arrival, and
    whether the status changed between the first and last version.

    Cleaned claims hold one row per (claim_id, received_at), so the row count per
    claim is the number of distinct arrivals and one plain aggregate suffices.
    """
    # Statuses travel as small integer codes so the aggregation buffers stay
    # fixed-width and Spark runs a hash (not sort) aggregate.
    code = F.xxhash64("claim_status")
    per = claims.groupBy("claim_id").agg(
        F.count("*").alias("versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min_by(code, "received_at").alias("__first"),
        F.max_by(code, "received_at").alias("__last"))
    return (per.where(F.col("versions") >= 2)
               .select("claim_id", "versions", "first_received", "last_received",
                       (F.col("__first") != F.col("__last")).alias("status_changed")))


def patient_subscriber_match(patients: DataFrame, subscribers: DataFrame) -> DataFrame:
    """(patient_id, sub_id) pairs that agree on first name (any case), birth date
    and phone, all three present."""
    p = (patients.where(is_present("patient_name") & is_present("patient_phone")
                        & F.col("patient_birth_date").isNotNull())
         .select("patient_id", F.lower("patient_name").alias("__name"),
                 F.col("patient_birth_date").alias("__birth"), F.col("patient_phone").alias("__phone"))
         .distinct())
    s = (subscribers.where(is_present("first_name") & is_present("phone")
                           & F.col("birth_date").isNotNull())
         .select("sub_id", F.lower("first_name").alias("__name"),
                 F.col("birth_date").alias("__birth"), F.col("phone").alias("__phone"))
         .distinct())
    return p.join(s, ["__name", "__birth", "__phone"]).select("patient_id", "sub_id").distinct()


def patient_conflicting_records(patients: DataFrame) -> DataFrame:
    """Patient ids with two or more distinct cleaned rows, and which columns differ."""
    cols = [c for c in patients.columns if c != "patient_id"]
    distinct_rows = patients.distinct()
    # Count distinct rows per id first (a hash aggregate), then compare values only
    # for the few ids with two or more rows.
    multi = (distinct_rows.groupBy("patient_id").agg(F.count("*").alias("rows"))
             .where(F.col("rows") >= 2))
    aggs = [F.first("rows").alias("rows")]
    for c in cols:
        aggs += [F.min(c).alias(f"__min_{c}"), F.max(c).alias(f"__max_{c}"),
                 F.count(c).alias(f"__cnt_{c}")]
    per = distinct_rows.join(multi, "patient_id").groupBy("patient_id").agg(*aggs)
    flags = [F.when((F.col(f"__min_{c}") != F.col(f"__max_{c}"))
                    | ((F.col(f"__cnt_{c}") > 0) & (F.col(f"__cnt_{c}") < F.col("rows"))),
                    F.lit(c)) for c in sorted(cols)]
    return per.select("patient_id", "rows",
                      F.array_sort(F.array_compact(F.array(*flags))).alias("differing"))


def cancer_patients_by_hospital(patients: DataFrame, text: str = "cancer") -> DataFrame:
    """Distinct patients with a disease name containing ``text`` (any case), per hospital."""
    return (patients.where(F.lower("disease_name").contains(text.lower()))
            .select("hospital_id", "patient_id").distinct()
            .groupBy("hospital_id").agg(F.count("patient_id").alias("cancer_patients")))


def age_band_distribution(subscribers: DataFrame, as_of=AS_OF, width: int = 10) -> DataFrame:
    """Subscriber rows per ten-year age band (floor(age / 10) * 10) and gender."""
    band = (F.floor(age_years("birth_date", as_of) / width) * width).cast("int")
    return (subscribers.groupBy(band.alias("band"), F.col("gender"))
            .agg(F.count("*").alias("subscribers")))


def late_claim_arrivals(claims: DataFrame, days: int = 120) -> DataFrame:
    """Per arrival month: claim rows, and rows arriving more than ``days`` after service."""
    late = (F.col("claim_date").isNotNull()
            & (F.datediff(F.to_date("received_at"), F.col("claim_date")) > days))
    return (claims.groupBy(month_start("received_at").alias("month"))
            .agg(F.count("*").alias("arrivals"), F.count_if(late).alias("late")))


def encounter_charges_by_hospital(encounters: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Visits, billed charges and cashless visits per hospital (repeats already dropped)."""
    per = (encounters.groupBy("hospital_id")
           .agg(F.count("*").alias("visits"),
                F.sum("total_charges").cast("decimal(28,2)").alias("charges"),
                F.count_if(F.col("cashless_flag")).alias("cashless_visits")))
    names = hospitals.select("hospital_id", "hospital_name")  # hospital_id is unique
    return (per.join(names, "hospital_id", "left")
               .select("hospital_id", "hospital_name", "visits", "charges", "cashless_visits"))


def subgroup_loss_ratio(current: DataFrame, subscribers: DataFrame, subgroups: DataFrame) -> DataFrame:
    """Per subgroup: yearly premium income of its subscribers against accepted claim amounts."""
    members = subscribers.select("sub_id", "subgrp_id").distinct()
    paid_per_sub = (current.where(F.col("claim_status") == "ACCEPTED").groupBy("sub_id")
                    .agg(F.sum("claim_amount").alias("paid"), F.count("claim_amount").alias("__n")))
    per_subgroup = (members.join(paid_per_sub, "sub_id", "left").groupBy("subgrp_id")
                    .agg(F.count("*").alias("members"), F.sum("paid").alias("paid"),
                         F.sum("__n").alias("__n")))
    joined = subgroups.select("subgrp_id", "monthly_premium").join(per_subgroup, "subgrp_id", "left")
    premium = (F.lit(12) * F.col("monthly_premium") * F.coalesce(F.col("members"), F.lit(0)))
    paid = F.when(F.col("__n") > 0, F.col("paid")).otherwise(F.lit(0))
    return joined.select(
        "subgrp_id",
        premium.cast("decimal(28,2)").alias("premium"),
        paid.cast("decimal(28,2)").alias("paid"),
        F.when(premium != 0, paid.cast("double") / premium.cast("double")).alias("ratio"))


def claims_by_insurer_type(current: DataFrame, subscribers: DataFrame, bridge: DataFrame,
                           insurers: DataFrame) -> DataFrame:
    """Per insurer type: (claim, subscriber-insurer pair) combinations and distinct claims.

    Claims are counted per sub_id and pairs per (sub_id, type) before the join, so
    nothing is expanded to claim x pair rows: each claim has one sub_id, hence the
    distinct claims of a type are the claims of the sub_ids that reach it.
    """
    per_sub = current.groupBy("sub_id").agg(F.count("*").alias("c"))
    m = pairs_per_sub_and_type(subscribers, bridge, insurers)
    return (m.join(per_sub, "sub_id").groupBy("grp_type")
            .agg(F.sum(F.col("c") * F.col("m")).alias("claim_pairs"),
                 F.sum("c").alias("claims")))


def disease_subgroup_claims(current: DataFrame, diseases: DataFrame, subgroups: DataFrame) -> DataFrame:
    """Claims and amount per coverage subgroup via the disease list (names matched
    case-insensitively); claims of unlisted diseases form one row with subgrp_id NULL.

    Claims are reduced per lower-cased disease name before the join, and the
    disease list per (lower-cased name, subgroup), so a claim is counted once per
    subgroup however many spellings list it.
    """
    per_name = (current.groupBy(F.lower("disease_name").alias("__name"))
                .agg(F.count("*").alias("claims"), F.sum("claim_amount").alias("amount")))
    listing = (diseases.select(F.lower("disease_name").alias("__name"), "subgrp_id").distinct())
    mapped = per_name.join(listing, "__name", "left")
    per_subgroup = (mapped.groupBy("subgrp_id")
                    .agg(F.sum("claims").alias("claims"),
                         F.sum("amount").cast("decimal(28,2)").alias("amount")))
    names = subgroups.select("subgrp_id", "subgrp_name")  # subgrp_id is unique
    return (per_subgroup.join(names, "subgrp_id", "left")
            .select("subgrp_id", "subgrp_name", "claims", "amount"))


def eligible_subgroup_subscriptions(subscribers: DataFrame, subgroups: DataFrame) -> DataFrame:
    """Distinct eligible subscribers per subgroup, with the plan's name and premium."""
    per = (subscribers.where((F.col("elig_ind") == "Y") & is_present("subgrp_id"))
           .select("subgrp_id", "sub_id").distinct()
           .groupBy("subgrp_id").agg(F.count("*").alias("subscribers")))
    plans = subgroups.select("subgrp_id", "subgrp_name", "monthly_premium")  # subgrp_id is unique
    return (per.join(plans, "subgrp_id", "left")
               .select("subgrp_id", "subgrp_name", "monthly_premium", "subscribers"))


def disease_cost_summary(current: DataFrame) -> DataFrame:
    """Per disease: current claims, claims with an amount, total, mean, exact
    median (linear interpolation) and largest amount.

    The median comes from the range-partitioned group ranks, so the commonest
    disease is not sorted by one task.
    """
    from claimwise.operators.quantiles import exact_group_quantiles
    base = current.groupBy("disease_name").agg(
        F.count("*").alias("claims"), F.count("claim_amount").alias("amounts"),
        F.sum("claim_amount").cast("decimal(28,2)").alias("amount_total"),
        F.max("claim_amount").alias("amount_max"))
    medians = exact_group_quantiles(current, "disease_name", "claim_amount", [0.5])
    return (base.join(medians.select("disease_name", F.col("q0").alias("amount_median")),
                      "disease_name", "left")
            .select("disease_name", "claims", "amounts", "amount_total",
                    F.when(F.col("amounts") > 0, F.col("amount_total").cast("double") / F.col("amounts"))
                     .alias("amount_mean"),
                    "amount_median", "amount_max"))


def claims_by_hospital_state(current: DataFrame, patients: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Current claims and claimed amount per state of the patient's hospital (the
    smallest hospital_id among the patient's cleaned rows); ``hospitals`` is the
    cleaned directory, so an unknown state is 'NA' and an unknown hospital gives a
    NULL state."""
    per_patient = (current.where(F.col("patient_id").isNotNull()).groupBy("patient_id")
                   .agg(F.count("*").alias("c"), F.sum("claim_amount").alias("a")))
    home = patients.groupBy("patient_id").agg(F.min("hospital_id").alias("hospital_id"))
    per_hospital = (per_patient.join(home, "patient_id").groupBy("hospital_id")
                    .agg(F.sum("c").alias("c"), F.sum("a").alias("a")))
    states = hospitals.select("hospital_id", "state")  # hospital_id is unique
    return (per_hospital.join(states, "hospital_id", "left").groupBy("state")
            .agg(F.count("*").alias("hospitals"), F.sum("c").alias("claims"),
                 F.sum("a").cast("decimal(28,2)").alias("amount")))
