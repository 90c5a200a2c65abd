"""Coverage, billing and member-service jobs against brute-force versions. All people,
policies and calls are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimwise.operators.effects import two_way_effects
from claimwise.operators.linkage import most_likely
from claimwise.operators.matching import one_to_one
from claimwise.plans import coverage, procedures, service
from claimwise.plans.cleaning import CLEANED_VIEWS_SQL

from result_comparison import duck

DAY = dt.date(2024, 1, 1)


def day(n):
    return None if n is None else DAY + dt.timedelta(n)


def test_coverage_runs_equal_a_count_day_by_day(spark):
    rng = random.Random(1)
    rows = [(f"S{k % 60}", start := rng.randrange(40), rng.choice([None, start + rng.randrange(-3, 15), start + rng.randrange(0, 12)]))
            for k in range(200)]
    want = []
    for key in {r[0] for r in rows}:
        own = [(a, 99 if b is None else b) for k, a, b in rows if k == key]
        covers = [sum(a <= d <= b for a, b in own) for d in range(100)]
        kinds = ["overlap" if n > 1 else "gap" if n == 0 and any(covers[:d]) and any(covers[d:]) else "" for d, n in enumerate(covers)]
        at = 0
        for kind, run in itertools.groupby(kinds):
            size = len(list(run))
            if kind:
                want.append((key, kind, day(at), None if at + size == 100 else day(at + size - 1)))
            at += size
    df = spark.createDataFrame([(k, day(a), day(b)) for k, a, b in rows], "sub_id string, a date, b date")
    assert sorted(map(tuple, coverage.coverage_runs(df, "sub_id", "a", "b").collect()), key=repr) == sorted(want, key=repr)


def test_policy_versions_keep_the_last_entry_of_each_start(spark):
    rows = [("S1", "2024-01-02 00:00:00", "P1", "Y", " 2024-01-01", ""), ("S1", "2024-01-03 00:00:00", "P2", "Y", "2024-01-01", "2024-02-01 "),
            ("S1", "2024-01-01 00:00:00", "P3", "Y", "", None), ("S2", "2024-01-01 00:00:00", None, "Y", "NaN", "2024-02-01")]
    raw = spark.createDataFrame(rows, "sub_id string, recorded_at string, subgrp_id string, elig_ind string, eff_date string, term_date string")
    raw = raw.withColumn("recorded_at", F.col("recorded_at").cast("timestamp_ntz"))
    assert [tuple(r) for r in coverage.policy_versions(raw).collect()] == [("S1", DAY, dt.date(2024, 2, 1), "P2")]


def test_invoices_follow_the_policy_in_force_and_replace_earlier_ones(spark, tmp_path):
    folder = str(tmp_path)
    changes = spark.createDataFrame(
        [("S1", "2023-12-01", "P1", "Y", "2023-12-15", ""), ("S1", "2024-01-20", "P2", "N", "2024-03-01", "2024-04-30"),
         ("S2", "2024-01-01", "P9", "Y", "2024-06-02", "2024-06-30"), ("S3", "2024-01-01", "P9", "Y", "2024-12-01", "")],
        "sub_id string, recorded_at string, subgrp_id string, elig_ind string, eff_date string, term_date string")
    changes.withColumn("recorded_at", F.col("recorded_at").cast("timestamp_ntz")).write.parquet(f"{folder}/policy_changes.parquet")
    spark.createDataFrame([("P1", "a", "10.50"), ("P2", "b", "NaN")], "subgrp_id string, subgrp_name string, monthly_premium string") \
        .write.parquet(f"{folder}/subgroups.parquet")
    for _ in range(2):
        got = coverage.premium_invoices(spark, folder, f"{folder}/out").collect()
    assert sorted((r.sub_id, r.invoice_month.month, r.subgrp_id, r.amount and float(r.amount)) for r in got) == [
        ("S1", 1, "P1", 10.5), ("S1", 2, "P1", 10.5), ("S1", 3, "P2", None), ("S1", 4, "P2", None), ("S3", 12, "P9", None)]


def test_one_to_one_takes_the_best_pairs_first(spark):
    rng = random.Random(4)
    pairs = sorted({(rng.randrange(40), rng.randrange(40)) for _ in range(250)})
    rows = [(a, b, rng.randrange(6), rng.randrange(3)) for a, b in pairs]
    want, used_a, used_b = [], set(), set()
    for a, b, *_ in sorted(rows, key=lambda r: (r[2], r[3], r[0], r[1])):
        if a not in used_a and b not in used_b:
            want.append((a, b))
            used_a.add(a)
            used_b.add(b)
    df = spark.createDataFrame(rows, "bill long, claim long, off long, apart long")
    assert sorted(map(tuple, one_to_one(df, "bill", "claim", ["off", "apart"]).collect())) == sorted(want)
    assert one_to_one(df.limit(0), "bill", "claim", ["off"]).isEmpty()


PAIRS_SQL = CLEANED_VIEWS_SQL + """, b AS (SELECT DISTINCT * REPLACE (trim(sub_id, ' ') AS sub_id) FROM hospital_bills)
SELECT b.bill_id, c.claim_id, c.claim_amount - b.billed_amount AS difference, abs(c.claim_date - b.bill_date) AS apart
FROM b JOIN cur_claims c ON c.patient_id = b.patient_id AND c.sub_id = b.sub_id AND c.sub_id <> 'NA'
WHERE abs(c.claim_date - b.bill_date) <= 30 AND c.claim_amount IS NOT NULL AND b.billed_amount IS NOT NULL"""


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_bills_are_matched_with_the_closest_claims(spark, sf_mid, name):
    folder = os.path.join(os.path.dirname(sf_mid), name)
    con, want, used = duck(folder), {}, set()
    for bill, claim, difference, _ in sorted(con.execute(PAIRS_SQL).fetchall(), key=lambda p: (abs(p[2]), p[3], p[0], p[1])):
        if bill not in want and claim not in used:
            want[bill] = (claim, difference)
            used.add(claim)
    got = {r.bill_id: (r.claim_id, r.difference) for r in service.bill_claim_matching(spark, folder).collect()}
    bills = {b for b, in con.execute("SELECT DISTINCT bill_id FROM hospital_bills").fetchall()}
    assert got == {bill: want.get(bill, (None, None)) for bill in bills} and want


FIELDS = ("name", "birth", "phone")


@pytest.fixture(scope="module")
def calls_and_people(spark):
    """2,000 people, of whom some share a phone or a name and birth date; most callers are
    among them, with a field missing or wrong now and then."""
    rng = random.Random(9)
    people = [(k, f"n{rng.randrange(150)}", f"b{rng.randrange(900)}", f"p{k if rng.random() < 0.9 else rng.randrange(2000)}") for k in range(2000)]
    people += [(7, "n1", "b1", None), (8, None, None, None)]
    calls = []
    for k in range(1500):
        person, *fields = rng.choice(people[:2000])
        if rng.random() < 0.15:
            person, fields = None, [f"n{rng.randrange(150)}", f"b{rng.randrange(900)}", f"x{k}"]
        elif rng.random() < 0.3:
            fields[rng.randrange(3)] = rng.choice([None, f"?{k}"])
        calls.append((person, *fields))
    return calls, people


def test_callers_are_found_and_strangers_are_not(spark, calls_and_people):
    calls, people = calls_and_people
    asked = spark.createDataFrame([c[1:] for c in calls] + [(None, None, None)], "name string, birth string, phone string")
    found = most_likely(asked, spark.createDataFrame(people, "id long, name string, birth string, phone string"), "id", FIELDS)
    got = {tuple(r)[:3]: (r.id, r.probability) for r in found.collect()}
    rows_of: dict = {}
    for person, *fields in people:
        rows_of.setdefault(person, []).append(fields)

    def agreeing(fields, least):
        return {p for p, rows in rows_of.items() if any(sum(a == b and a is not None for a, b in zip(fields, row)) >= least for row in rows)}
    right = wrong = 0
    for person, *fields in calls:
        named, probability = got.get(tuple(fields), (None, None))
        two = agreeing(fields, 2)
        assert named is None or (named in two and 0 < probability <= 1)
        if len(two) == 1 and agreeing(fields, 3) == two:
            assert {named} == two
        right += named is not None and named == person
        wrong += named is not None and named != person
    callers = sum(c[0] is not None for c in calls)
    assert right / callers > 0.93 and wrong / (right + wrong) < 0.02
    expected = np.mean([got[tuple(c[1:])][1] for c in calls if tuple(c[1:]) in got])
    assert abs(expected - right / (right + wrong)) < 0.05, "probabilities do not match how often the answer is right"


def test_two_way_effects_equal_least_squares(spark):
    rng = np.random.default_rng(3)
    rows = [(f"h{h}", f"p{p}", float(h * 0.1 + p + rng.normal())) for h, p in zip(rng.integers(0, 12, 300), rng.integers(0, 6, 300))]
    rows += [("x1", "q1", 5.0), ("x2", "q1", 6.0), ("x2", "q1", 8.0), ("alone", "q2", 3.0)]
    hospitals, kinds = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.zeros((len(rows), len(hospitals) + len(kinds)))
    for k, (h, p, _) in enumerate(rows):
        design[k, hospitals.index(h)] = design[k, len(hospitals) + kinds.index(p)] = 1
    effect = np.linalg.lstsq(design, np.array([r[2] for r in rows]), rcond=None)[0][:len(hospitals)]
    visits = Counter(r[0] for r in rows)
    want = {}
    for part in ([h for h in hospitals if h[0] == "h"], ["x1", "x2"], ["alone"]):
        level = sum(visits[h] * effect[hospitals.index(h)] for h in part) / sum(visits[h] for h in part)
        want |= {h: effect[hospitals.index(h)] - level for h in part}
    got = two_way_effects(spark.createDataFrame(rows, "h string, p string, v double"), "h", "p", "v").collect()
    assert {r.h: r.n for r in got} == visits
    assert all(abs(r.effect - want[r.h]) < 1e-8 for r in got)


def test_pathways_equal_a_count_of_all_orders(spark, tmp_path):
    rng = random.Random(8)
    rows, number = [], itertools.count()
    for patient in range(60):
        for _ in range(rng.randrange(0, 6)):
            rows.append((next(number), patient if patient else None, "H1", None, None, rng.choice(["x ray", " X RAY", "Surgery", "check", "NaN"]),
                         rng.choice([None, *map(day, range(6))])))
    schema = "encounter_id long, patient_id long, hospital_id string, cashless_flag boolean, total_charges decimal(18,2), procedure_name string, procedure_date date"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/encounters.parquet")
    histories: dict = {}
    for _, patient, _, _, _, name, date in rows:
        if patient is not None and date and name != "NaN":
            histories.setdefault(patient, {}).setdefault(date, set()).add(name.strip().upper())
    counts: Counter = Counter()
    for days in histories.values():
        dates = sorted(days)
        counts.update({way for size in range(2, len(dates) + 1) for chosen in itertools.combinations(dates, size)
                       for way in itertools.product(*[days[d] for d in chosen])})
    for share, least in ((0.1, 3), (0.01, 6)):
        needed = max(share * len(histories), least)
        got = {tuple(r.pathway): r.patients for r in procedures.care_pathways(spark, str(tmp_path), share, least).collect()}
        assert got == {way: n for way, n in counts.items() if n >= needed} and got
