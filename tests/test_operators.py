"""Operators checked against brute-force computations on rows built in the test."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimwise.operators import graph as G
from claimwise.operators import policies as PO
from claimwise.operators import sketches as S
from claimwise.operators.quantiles import exact_group_quantiles, rank_within_groups


def test_rank_within_groups_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", rng.randint(0, 500)) for _ in range(3000)]
    rows += [(f"g{i % 7}", rng.randint(0, 50)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, v int")
    ranked = rank_within_groups(df, "g", ["v"], "r", partitions=16).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r.g, []).append((r.r, r.v))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [p[0] for p in pairs] == list(range(len(pairs)))
        assert [p[1] for p in pairs] == sorted(v for gg, v in rows if gg == g)


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(5)
    rows = [(f"d{i % 5}", Decimal(rng.randint(100, 100000)) / 100) for i in range(2000)]
    rows += [("tiny", Decimal("1.00"))] * 3 + [("null", None)]
    df = spark.createDataFrame(rows, "g string, v decimal(18,2)")
    got = {r.g: (r.n, r.q0, r.q1) for r in exact_group_quantiles(df, "g", "v", [0.25, 0.75], 4).collect()}
    assert "tiny" not in got and "null" not in got
    for g, (n, q1, q3) in got.items():
        vals = np.array([float(v) for gg, v in rows if gg == g])
        assert n == len(vals)
        assert q1 == pytest.approx(np.percentile(vals, 25))
        assert q3 == pytest.approx(np.percentile(vals, 75))


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    items = ["hot"] * 3000 + ["warm"] * 200 + ["edge"] * 95
    items += [f"rare{rng.randint(0, 5000)}" for _ in range(6705)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "d string").repartition(6)
    got = {r.d: r.est for r in S.heavy_hitters(df, "d", 0.01, k=50).collect()}
    exact = Counter(items)
    n = len(items)
    assert {"hot", "warm"} <= set(got)
    for item, est in got.items():
        assert exact[item] - n / 51 <= est <= exact[item]
        assert exact[item] >= (0.01 - 1 / 51) * n


def test_stratified_sample_is_reproducible_and_never_empty(spark):
    df = spark.createDataFrame([(i, f"t{i % 4}" if i < 4000 else "small") for i in range(4005)],
                               "id bigint, t string")
    a = S.stratified_sample(df, "t", "id", 0.01, seed=1, one_from=1)
    b = S.stratified_sample(df.repartition(7), "t", "id", 0.01, seed=1, one_from=1)
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    counts = Counter(r.t for r in a.collect())
    assert counts["small"] >= 1
    for t in ("t0", "t1", "t2", "t3"):
        assert abs(counts[t] - 10) <= 4 * (1000 * 0.01 * 0.99) ** 0.5 + 1


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(c) for c in comps.values() for n in c}


def test_connected_components_match_union_find(spark):
    rng = random.Random(2)
    nodes = [f"n{i:04d}" for i in range(600)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(450)]
    edges += [(nodes[i], nodes[i + 1]) for i in range(100, 160)]  # a long chain
    edges += [(nodes[0], n) for n in nodes[300:400]]               # a hub
    edf = spark.createDataFrame(edges, "src string, dst string")
    vdf = spark.createDataFrame([(n,) for n in nodes], "node string")
    got = {r.node: r.component for r in G.connected_components(edf, vdf).collect()}
    assert got == _union_find(nodes, edges)


def test_link_by_shared_values_ignores_nulls(spark):
    df = spark.createDataFrame([("a", "p1", None), ("b", "p1", "x"), ("c", None, "x"),
                                ("d", None, None), ("e", "p2", None)],
                               "id string, phone string, addr string")
    got = {r.id: (r.component, r.size) for r in
           G.link_by_shared_values(df, "id", [["phone"], ["addr"]]).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1)}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(subs=st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["A", "B", "NA", None])), max_size=25),
       bridge=st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 3)), max_size=8),
       insurers=st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["Private", "Govt."]),
                                   st.sampled_from([None, 10, 25, 40])), max_size=6))
def test_weighted_pairs_equal_explicit_pairs(spark, subs, bridge, insurers):
    s = spark.createDataFrame([(f"S{a}", b) for a, b in subs], "sub_id string, subgrp_id string")
    b = spark.createDataFrame([(x, f"G{y}") for x, y in bridge], "subgrp_id string, grp_id string")
    i = spark.createDataFrame([(f"G{a}", t, None if p is None else Decimal(p)) for a, t, p in insurers],
                              "grp_id string, grp_type string, premium_written decimal(18,2)")
    weighted = {r.grp_type: r.n for r in PO.weighted_pairs(s, b, i).groupBy("grp_type")
                .agg(F.sum("n").alias("n")).collect()}
    explicit = Counter(r.grp_type for r in PO.join_subscriber_groups(s, b, i).collect())
    assert weighted == dict(explicit)


def test_counts_and_claims_patients_join(spark):
    from claimwise.operators.aggregates import (count_rows_by, count_values_by, count_where,
                                                join_claims_patients)
    df = spark.createDataFrame([("a", None), ("a", "NA"), ("a", "x"), ("b", "x")], "k string, v string")
    assert dict(count_rows_by(df, ["k"]).collect()) == {"a": 3, "b": 1}
    assert dict(count_values_by(df, ["k"], "v").collect()) == {"a": 2, "b": 1}
    assert count_where(df.where("false"), F.col("v") == "x").first()[0] == 0
    claims = spark.createDataFrame([(1, 10, "Flu"), (2, 99, "Flu"), (3, None, "Flu")],
                                   "claim_id int, patient_id int, disease_name string")
    patients = spark.createDataFrame([(10, "Cold", "A"), (10, "Cold", "B")],
                                     "patient_id int, disease_name string, city string")
    joined = join_claims_patients(claims, patients)
    assert joined.count() == 2 and {"disease_name", "patient_disease_name"} <= set(joined.columns)


def test_type2_history_snapshots(spark):
    import datetime as dt

    from claimwise.operators.history import apply_snapshot, start_history
    schema = "sub_id string, term_date date, city string"
    day1, day2 = dt.date(2024, 1, 1), dt.date(2024, 6, 1)
    first = spark.createDataFrame([("S1", dt.date(2025, 1, 1), "A"), ("S2", None, "B"),
                                   ("S3", dt.date(2026, 1, 1), "C")], schema)
    second = spark.createDataFrame([("S1", dt.date(2025, 6, 30), "A"), ("S2", None, "B"),
                                    ("S4", None, "D")], schema)
    hist = start_history(first, "sub_id", ["term_date", "city"], day1)
    hist = apply_snapshot(hist, second, "sub_id", ["term_date", "city"], day2)
    rows = sorted((r.sub_id, r.term_date, r.valid_from, r.valid_to, r.is_current) for r in hist.collect())
    assert rows == [
        ("S1", dt.date(2025, 1, 1), day1, day2, False),
        ("S1", dt.date(2025, 6, 30), day2, None, True),
        ("S2", None, day1, None, True),
        ("S3", dt.date(2026, 1, 1), day1, day2, False),
        ("S4", None, day2, None, True),
    ]
    again = apply_snapshot(hist, second, "sub_id", ["term_date", "city"], day2)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in hist.collect())
