"""Hand-built edge cases for the cleaners and the reports. All rows are made up
for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from claimwise.operators import cleaning as C
from claimwise.operators import quality as Q
from claimwise.operators import reports as R

RAW_CLAIMS = ("claim_id bigint, patient_id bigint, disease_name string, sub_id string, "
              "claim_or_rejected string, claim_type string, claim_amount string, claim_date string, "
              "received_at timestamp_ntz")
RAW_PATIENTS = ("patient_id bigint, patient_name string, patient_gender string, "
                "patient_birth_date string, patient_phone string, disease_name string, city string, "
                "hospital_id string")
T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def claim(cid, **kw):
    row = dict(claim_id=cid, patient_id=1, disease_name="Flu", sub_id="SUBID1",
               claim_or_rejected="Y", claim_type="outpatient", claim_amount="100",
               claim_date="2024-02-01", received_at=T0)
    row.update(kw)
    return tuple(row[k] for k in ("claim_id", "patient_id", "disease_name", "sub_id",
                                  "claim_or_rejected", "claim_type", "claim_amount",
                                  "claim_date", "received_at"))


def patient(pid, **kw):
    row = dict(patient_id=pid, patient_name="Ann", patient_gender="Female",
               patient_birth_date="1990-05-01", patient_phone="+00 0100000001",
               disease_name="Flu", city="City 1", hospital_id="H1")
    row.update(kw)
    return tuple(row[k] for k in ("patient_id", "patient_name", "patient_gender",
                                  "patient_birth_date", "patient_phone", "disease_name",
                                  "city", "hospital_id"))


def test_identical_rows_with_null_collapse(spark):
    raw = spark.createDataFrame([patient(1, city=None), patient(1, city=None)], RAW_PATIENTS)
    assert C.clean_patients(raw).count() == 1
    prof = Q.duplicate_profile(raw, None, "patients").first()
    assert (prof.rows_before, prof.rows_after) == (2, 1)


def test_padding_only_rows_both_survive_unless_deduped_after(spark):
    raw = spark.createDataFrame([patient(1, city="City 1"), patient(1, city=" City 1 ")], RAW_PATIENTS)
    assert C.clean_patients(raw).count() == 2
    assert C.clean_patients(raw, dedupe_after=True).count() == 1


def test_strip_spaces_not_tabs_and_missing_tokens(spark):
    raw = spark.createDataFrame([patient(i, patient_name=v) for i, v in enumerate(
        ["  Bob  ", "\tBob\t", "", "   ", " NaN ", "nan", "NA", None])], RAW_PATIENTS)
    got = dict(C.clean_patients_unfilled(raw).select("patient_id", "patient_name").collect())
    assert got[0] == "Bob" and got[1] == "\tBob\t"
    assert got[2] is None and got[3] is None and got[4] is None and got[7] is None
    assert got[5] == "nan" and got[6] == "NA"


def test_gender_upper_cased_only_in_canonical_cleaner(spark):
    raw = spark.createDataFrame([patient(1, patient_gender=" female ")], RAW_PATIENTS)
    assert C.clean_patients(raw).first().patient_gender == "FEMALE"
    assert C.clean_patients_dated(raw).first().patient_gender == "female"


def test_malformed_dates_and_null_numbers_stay_null(spark):
    raw = spark.createDataFrame([patient(None, patient_birth_date="1990/05-01"),
                                 patient(2, patient_birth_date="01-05-1990"),
                                 patient(3, patient_birth_date="2023-02-30")], RAW_PATIENTS)
    rows = C.clean_patients(raw).collect()
    assert all(r.patient_birth_date is None for r in rows)
    assert any(r.patient_id is None for r in rows)


def test_absent_columns_are_ignored(spark):
    df = spark.createDataFrame([("a",)], "x string")
    assert C.rename_columns(df, {"y": "z"}).columns == ["x"]
    assert C.parse_dates(df, ["y"]).columns == ["x"]
    assert C.uppercase_columns(df, ["y"]).columns == ["x"]


def test_null_profile_of_empty_table(spark):
    empty = spark.createDataFrame([], RAW_PATIENTS)
    prof = Q.null_profile(C.clean_patients_unfilled(empty), "patients").collect()
    assert len(prof) == 8 and all(r.nulls_before == 0 and r.nulls_after == 0 for r in prof)


def test_claim_status_and_amounts(spark):
    raw = spark.createDataFrame([
        claim(1, claim_or_rejected="Y", claim_amount="abc"),
        claim(2, claim_or_rejected=" N", claim_amount=" 1520.50 "),
        claim(3, claim_or_rejected="NaN", claim_amount="12,500"),
        claim(4, claim_or_rejected="?", claim_amount="n/a"),
        claim(5, claim_or_rejected="y", claim_amount=None),
    ], RAW_CLAIMS)
    got = {r.claim_id: (r.claim_status, r.claim_amount) for r in C.clean_claims(raw).collect()}
    assert got == {1: ("REJECTED", None), 2: ("ACCEPTED", Decimal("1520.50")), 3: ("NA", None),
                   4: ("NA", None), 5: ("NA", None)}


def test_claims_read_by_field_name(spark):
    # Reordered keys, an extra key and an absent key.
    raw = spark.createDataFrame([(T0, "Y", 7, "x")], "received_at timestamp_ntz, "
                                "claim_or_rejected string, claim_id bigint, extra string")
    row = C.clean_claims(raw).first()
    assert row.claim_id == 7 and row.claim_status == "REJECTED" and row.patient_id is None
    assert row.disease_name == "NA" and "extra" not in C.clean_claims(raw).columns


def test_below_18_birthday_on_as_of_is_out(spark):
    raw = spark.createDataFrame([
        patient(1, patient_birth_date="2007-01-01", disease_name="Lung CANCER"),
        patient(2, patient_birth_date="2007-01-02", disease_name="precancerous"),
        patient(3, patient_birth_date="2010-01-02", disease_name="Melanoma"),
        patient(4, patient_birth_date=None, disease_name="cancer"),
    ], RAW_PATIENTS)
    got = {r.patient_id for r in R.patients_below_18_cancer(C.clean_patients(raw)).collect()}
    assert got == {2}


def test_count_values_counts_na_but_not_null(spark):
    bridge = spark.createDataFrame([("G1", None), ("G1", "NA"), ("G1", "x"), ("G1", "x")],
                                   "grp_id string, subgrp_id string")
    assert R.group_max_subgroups(bridge).first().total_subgroups == 3


def test_na_wins_hospitals_but_not_subgroups(spark):
    patients = C.clean_patients(spark.createDataFrame(
        [patient(i, hospital_id="NaN") for i in range(3)] + [patient(9, hospital_id="H1")],
        RAW_PATIENTS))
    assert R.hospital_most_patients(patients).first().hospital_id == "NA"
    subs = spark.createDataFrame([("S1", "NA"), ("S2", "NA"), ("S3", "X1")], "sub_id string, subgrp_id string")
    assert [r.subgrp_id for r in R.subgroup_most_subscriptions(subs).collect()] == ["X1"]


def test_empty_inputs_give_zero_and_null(spark):
    claims = C.clean_claims(spark.createDataFrame([], RAW_CLAIMS))
    assert R.total_rejected_claims(claims).first()[0] == 0
    subs = spark.createDataFrame([], "sub_id string, subgrp_id string")
    bridge = spark.createDataFrame([], "subgrp_id string, grp_id string")
    insurers = spark.createDataFrame([], "grp_id string, grp_type string, premium_written decimal(18,2)")
    rows = R.avg_monthly_premium(subs, bridge, insurers).collect()
    assert len(rows) == 1 and rows[0][0] is None


def test_orphan_claim_dropped_and_double_patient_counts_twice(spark):
    claims = C.clean_claims(spark.createDataFrame(
        [claim(1, patient_id=1), claim(2, patient_id=2), claim(3, patient_id=None)], RAW_CLAIMS))
    patients = C.clean_patients(spark.createDataFrame(
        [patient(1, city="A"), patient(1, city="A", hospital_id="H2"), patient(3, city="B")],
        RAW_PATIENTS))
    got = [tuple(r) for r in R.city_most_claims(claims, patients).collect()]
    assert got == [("A", 2)]


def test_pairs_with_null_premium(spark):
    subs = spark.createDataFrame([("S1", "P1")], "sub_id string, subgrp_id string")
    bridge = spark.createDataFrame([("P1", "G1"), ("P1", "G2"), ("P1", "G3")], "subgrp_id string, grp_id string")
    insurers = spark.createDataFrame([("G1", "Private", Decimal("10")), ("G2", "Private", Decimal("20")),
                                      ("G3", "Private", None)],
                                     "grp_id string, grp_type string, premium_written decimal(18,2)")
    assert R.policy_type_most_subscribed(subs, bridge, insurers).first().total_subscriptions == 3
    assert R.avg_monthly_premium(subs, bridge, insurers).first()[0] == Decimal("15.00")


def test_referential_integrity_counts(spark):
    child = spark.createDataFrame([("a",), ("zz",), (None,), ("NA",)], "k string")
    parent = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    row = Q.link_integrity(child, "k", parent, "k", "c.k", "p.k").first()
    assert (row.child_rows, row.missing, row.orphans) == (4, 2, 1)


def test_cashless_threshold(spark):
    encounters = spark.createDataFrame([
        (1, 1, True, Decimal("20000")), (2, 1, False, Decimal("30000")),
        (3, 2, True, Decimal("49999.99")), (4, 3, False, Decimal("90000"))],
        "encounter_id bigint, patient_id bigint, cashless_flag boolean, total_charges decimal(18,2)")
    patients = C.clean_patients(spark.createDataFrame([patient(i) for i in (1, 2, 3)], RAW_PATIENTS))
    got = [r.patient_id for r in R.patients_cashless_high_charges(patients, encounters).collect()]
    assert got == [1]


def test_knee_surgery_window_and_age(spark):
    patients = C.clean_patients(spark.createDataFrame([
        patient(1, patient_birth_date="1985-01-01"),       # exactly 40: out
        patient(2, patient_birth_date="1983-06-01"),       # 41, surgery 12 months ago: in
        patient(3, patient_birth_date="1970-01-01"),       # surgery after as_of: out
        patient(4, patient_birth_date="1970-01-01", patient_gender="male"),
    ], RAW_PATIENTS))
    encounters = spark.createDataFrame([
        (1, "Knee surgery", dt.date(2024, 6, 1)), (2, " knee surgery (left) ", dt.date(2024, 1, 1)),
        (3, "Knee surgery", dt.date(2025, 1, 2)), (4, "Knee surgery", dt.date(2024, 6, 1)),
        (2, "Kneecap surgery", dt.date(2024, 6, 1))],
        "patient_id bigint, procedure_name string, procedure_date date")
    got = [(r.patient_id, r.age) for r in R.female_patients_knee_surgery(patients, encounters).collect()]
    assert got == [(2, 41)]


def test_quarantine_rules_in_order(spark):
    raw = spark.createDataFrame([
        claim(1, patient_id=None, claim_amount="x"),
        claim(2, claim_amount=None, claim_date=None),
        claim(3, claim_date="2030-01-01"),
        claim(4, claim_or_rejected=None),
        claim(5)], RAW_CLAIMS)
    got = dict(Q.with_reason(C.clean_claims(raw)).select("claim_id", "reason").collect())
    assert got == {1: "missing_patient", 2: "bad_amount", 3: "future_date", 4: "no_decision", 5: None}


def test_current_claims_keeps_latest_arrival(spark):
    raw = spark.createDataFrame([
        claim(1, claim_or_rejected="NaN", received_at=T0),
        claim(1, claim_or_rejected="Y", received_at=T0 + dt.timedelta(days=3)),
        claim(1, claim_or_rejected="Y", received_at=T0 + dt.timedelta(days=3)),
        claim(2, received_at=T0)], RAW_CLAIMS)
    got = {r.claim_id: r.claim_status for r in C.current_claims(raw).collect()}
    assert got == {1: "REJECTED", 2: "REJECTED"}
    versions = R.claim_versions(C.clean_claims(raw)).collect()
    assert [(r.claim_id, r.versions, r.status_changed) for r in versions] == [(1, 2, True)]


def test_subscriber_dates_and_zip_codes(spark):
    raw = spark.createDataFrame([("SUBID1", "00123", "2001-02-03", "", " NaN ")],
                                "sub_id string, zip_code string, birth_date string, "
                                "eff_date string, term_date string")
    for c in C.SUBSCRIBERS_COLUMNS:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("string"))
    row = C.clean_subscribers(raw).first()
    assert row.zip_code == "00123" and row.birth_date == dt.date(2001, 2, 3)
    assert row.eff_date is None and row.term_date is None and row.first_name == "NA"
