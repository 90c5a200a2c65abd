"""Queries without a single exact answer, checked against their stated bounds and
against brute-force computations at the mid scale."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimwise.models import rejection
from claimwise.plans import analytics as A
from claimwise.plans.inputs import Inputs

from result_comparison import data_root

RAW_CLAIM = ("claim_id bigint, patient_id bigint, sub_id string, disease_name string, claim_or_rejected string, "
             "claim_type string, claim_amount string, claim_date string, received_at timestamp_ntz")
PATIENT_TEXT = ["patient_name", "patient_gender", "patient_birth_date", "patient_phone", "disease_name", "city"]
SUBSCRIBER_TEXT = ["first_name", "phone", "birth_date", "last_name", "street", "gender", "country", "city", "zip_code",
                   "subgrp_id", "elig_ind", "eff_date", "term_date"]

MID_AND_ODD = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


@MID_AND_ODD
def test_approx_distinct_patients_within_bounds(spark, folder):
    sf_mid = os.path.join(data_root(), folder)
    t = Inputs(spark, sf_mid)
    exact = dict(t.claims.groupBy("disease_name").agg(F.countDistinct("patient_id")).collect())
    got = dict(A.approx_distinct_patients_by_disease(spark, sf_mid).collect())
    assert set(got) == set(exact)
    errors = [abs(got[d] - exact[d]) / max(exact[d], 1) for d in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@MID_AND_ODD
def test_percentiles_are_present_values_near_exact_rank(spark, folder):
    sf_mid = os.path.join(data_root(), folder)
    cur = Inputs(spark, sf_mid).current_claims
    amounts = {}
    for r in cur.where(F.col("claim_amount").isNotNull()).select("claim_type", "claim_amount").collect():
        amounts.setdefault(r.claim_type, []).append(r.claim_amount)
    for row in A.claim_amount_percentiles(spark, sf_mid).collect():
        vals = sorted(amounts.get(row.claim_type, []))
        if not vals:
            assert row.p50 is None
            continue
        n = len(vals)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in vals
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n


@MID_AND_ODD
def test_heavy_hitters_bounds_on_claims(spark, folder):
    sf_mid = os.path.join(data_root(), folder)
    claims = Inputs(spark, sf_mid).claims
    n = claims.count()
    exact = dict(claims.groupBy("disease_name").count().collect())
    got = dict(A.heavy_hitter_diseases(spark, sf_mid).collect())
    assert {d for d, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[d] >= 0.009 * n and abs(exact[d] - e) <= 0.001 * n for d, e in got.items())


@MID_AND_ODD
def test_audit_sample_rules(spark, folder):
    sf_mid = os.path.join(data_root(), folder)
    cur = Inputs(spark, sf_mid).current_claims
    sizes = dict(cur.groupBy("claim_type").count().collect())
    a = A.claim_audit_sample(spark, sf_mid, seed=9).collect()
    b = A.claim_audit_sample(spark, sf_mid, seed=9).collect()
    assert sorted(a) == sorted(b)
    assert len({r.claim_id for r in a}) == len(a)
    per = Counter(r.claim_type for r in a)
    for t, n in sizes.items():
        assert abs(per[t] - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
        if n >= 100:
            assert per[t] >= 1


def test_rejection_model_auc_and_saved_model(spark, sf_mid):
    report = {}
    model_dir = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    scored = rejection.claim_rejection_model(spark, sf_mid, model_dir, report)
    assert report["holdout_auc"] >= 0.62
    assert os.path.isdir(model_dir)
    cur = Inputs(spark, sf_mid).current_claims
    want = cur.where((F.col("claim_status") == "NA") | (F.col("claim_id") % 5 == 0)).count()
    rows = scored.collect()
    assert len(rows) == want and len({r.claim_id for r in rows}) == want
    assert all(0.0 <= r.p_rejected <= 1.0 for r in rows)


def test_identity_resolution_links_exact_matches(spark, sf_mid):
    """Every exact (name, birth date, phone) match is resolved to the same person."""
    from claimwise.plans.reports import patient_subscriber_match
    persons = {r.record_id: r.person_id for r in A.person_identity_resolution(spark, sf_mid).collect()}
    for m in patient_subscriber_match(spark, sf_mid).collect():
        assert persons[f"P:{m.patient_id}"] == persons[f"S:{m.sub_id}"]


@MID_AND_ODD
def test_policy_history_versions(spark, folder):
    sf_mid = os.path.join(data_root(), folder)
    hist = A.subscriber_policy_history(spark, sf_mid)
    subs = Inputs(spark, sf_mid).subscribers.distinct()
    assert hist.count() == subs.count()
    per = hist.groupBy("sub_id").agg(F.count("*").alias("n"), F.max("version").alias("mx"),
                                      F.count_if("is_current").alias("cur"))
    assert per.where((F.col("n") != F.col("mx")) | (F.col("cur") != 1)).count() == 0
    periods = hist.select("sub_id", "version", "valid_from", F.coalesce("valid_to", F.lit("9999-12-31").cast("date")).alias("end"))
    assert periods.where("end < valid_from").count() == 0
    a, b = periods.alias("a"), periods.where("valid_from < end").alias("b")
    both = F.expr("a.sub_id = b.sub_id and a.version < b.version and a.valid_from < a.end and b.valid_from < a.end")
    assert a.join(b, both).count() == 0


def test_claim_networks_find_a_ring_and_pass_families(spark):
    """Made-up claims: three patients who all claim under three policies at one
    hospital, a family on one policy, and an unknown subscriber."""
    folder = tempfile.mkdtemp(prefix="networks-")
    pairs = [(f"SUBID{s}", p) for s in (1, 2, 3) for p in (1, 2, 3)] + [("SUBID4", p) for p in (4, 5, 6)]
    pairs += [("SUBID99", p) for p in (4, 5, 6)]
    rows = [(k, p, s, "Flu", "Y", "outpatient", "10.50", "2024-01-01", dt.datetime(2024, 2, 1))
            for k, (s, p) in enumerate(2 * pairs)]
    tables = {
        "claims": spark.createDataFrame(rows, RAW_CLAIM),
        "patients": spark.createDataFrame([(p, "H1" if p < 4 else "H2") for p in range(1, 7)], "patient_id bigint, hospital_id string"),
        "subscribers": spark.createDataFrame([(f"SUBID{s}",) for s in range(1, 5)], "sub_id string")}
    for name, missing in (("patients", PATIENT_TEXT), ("subscribers", SUBSCRIBER_TEXT)):
        tables[name] = tables[name].select("*", *(F.lit(None).cast("string").alias(c) for c in missing))
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    rings = {r.hospital_id: r for r in A.suspicious_claim_networks(spark, folder).collect()}
    ring, family = rings["H1"], rings["H2"]
    assert (ring.subscribers, ring.patients, ring.ties, ring.claims, ring.density, ring.suspicious) == (3, 3, 9, 18, 1.0, True)
    assert (family.subscribers, family.patients, family.ties, family.suspicious) == (1, 3, 3, False)


def test_identity_resolution_fuzzy_links(spark):
    """Made-up people: spelling and phone-format variants of one person link; a
    namesake born on the same day, with another phone, does not."""
    folder = tempfile.mkdtemp(prefix="identity-")
    patients = spark.createDataFrame([
        (1, "Jon", "Male", "1980-02-03", "+00 0123456789", "Flu", "C1", "H1"),
        (2, "Maria", "Female", "1990-01-01", "+00 0999999999", "Flu", "C1", "H1")],
        "patient_id bigint, patient_name string, patient_gender string, patient_birth_date string, "
        "patient_phone string, disease_name string, city string, hospital_id string")
    subs = spark.createDataFrame([
        ("SUBID1", "John", "0123-456-789", "1980-02-03"),
        ("SUBID2", "Maria", "+00 0111111111", "1990-01-01")],
        "sub_id string, first_name string, phone string, birth_date string")
    for c in SUBSCRIBER_TEXT[3:]:
        subs = subs.withColumn(c, F.lit(None).cast("string"))
    patients.write.parquet(os.path.join(folder, "patients.parquet"))
    subs.write.parquet(os.path.join(folder, "subscribers.parquet"))
    persons = {r.record_id: r.person_id for r in A.person_identity_resolution(spark, folder).collect()}
    assert persons["P:1"] == persons["S:SUBID1"]
    assert persons["P:2"] != persons["S:SUBID2"]
