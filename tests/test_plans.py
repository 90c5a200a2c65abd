"""Plan shape: building a report runs nothing, no report plan evaluates Python per
row or pairs every row with every other, and scans read only the columns used."""

from __future__ import annotations

import pytest

from claimwise.plans import care, reports

REPORTS = [name for name, _ in reports.ELEVEN_REPORTS] + [
    "rejection_rate_by_hospital", "claims_by_insurer_type", "disease_subgroup_claims",
    "subgroup_loss_ratio", "top_patients_by_claim_amount", "disease_claim_ranking"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_shape(spark, sf_small, name):
    sc = spark.sparkContext
    sc.setJobGroup(f"build-{name}", "building only")
    df = getattr(reports, name)(spark, sf_small)
    assert list(sc.statusTracker().getJobIdsForGroup(f"build-{name}")) == []
    sc.setJobGroup("other", "other")
    plan = df._jdf.queryExecution().optimizedPlan().toString() + _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_scan_is_pruned_to_used_columns(spark, sf_small):
    plan = _plan(reports.city_most_claims(spark, sf_small))
    claims_scan = [line for line in plan.splitlines() if "claims.parquet" in line or "ReadSchema" in line]
    text = "\n".join(claims_scan)
    assert "disease_name" not in text or "patients" in text
    assert "claim_amount" not in text


@pytest.mark.parametrize("name", ["city_most_claims", "policy_type_most_subscribed",
                                  "disease_claim_ranking", "claims_by_insurer_type"])
def test_results_do_not_depend_on_partitioning(spark, sf_small, name):
    from result_comparison import rows_of_spark, same_rows
    job = getattr(reports, name)
    base = rows_of_spark(job(spark, sf_small))
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        for parts, adaptive in (("3", "false"), ("17", "true")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            assert same_rows(rows_of_spark(job(spark, sf_small)), base)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_larger_tables_give_more_parts_of_episodes(spark, sf_small, monkeypatch):
    """Each part has a bounded share of the tables, whatever the session's partition count."""
    from result_comparison import rows_of_spark, same_rows
    base = rows_of_spark(care.care_episodes(spark, sf_small))
    monkeypatch.setattr(care, "PART_BYTES", 2000, raising=False)
    found = care.care_episodes(spark, sf_small)
    assert found.rdd.getNumPartitions() > 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert same_rows(rows_of_spark(found), base)
