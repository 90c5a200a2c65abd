"""Values at the edges: rounding, odd amount text, digits of loaded amounts, second
warehouse locations and feeds stored as folders. All rows are made up for the tests."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimwise.functions.parse import to_amount, to_iso_date
from claimwise.operators.reports import avg_plan_premium_per_subscriber
from claimwise.operators.sketches import stratified_sample
from claimwise.sources.warehouse import create_warehouse, load_json_by_name, load_table
from claimwise.streaming.claims import claims_arrival_windows, running_disease_claim_counts


@pytest.mark.parametrize("premiums, mean", [
    ([Decimal("0.00")] * 99_999 + [Decimal("499.99")], Decimal("0.00")),  # 0.0049999
    ([Decimal("0.01"), Decimal("0.02")], Decimal("0.02")),
    ([Decimal("10.00")], Decimal("10.00")),
])
def test_mean_premium_is_rounded_once(spark, premiums, mean):
    counts: dict = {}
    for p in premiums:
        counts[p] = counts.get(p, 0) + 1
    rows = [(f"S{k}", p, n) for k, (p, n) in enumerate(counts.items())]
    plans = spark.createDataFrame(rows, "subgrp_id string, monthly_premium decimal(18,2), n int")
    subscribers = plans.select("subgrp_id", F.explode(F.sequence(F.lit(1), "n")))
    assert avg_plan_premium_per_subscriber(subscribers, plans).collect() == [(mean,)]


def test_text_with_a_final_newline_is_no_amount_or_date(spark):
    df = spark.createDataFrame([("100\n", "2024-01-01\n"), ("100", "2024-01-01")], "a string, d string")
    rows = df.select(to_amount("a").isNull(), to_iso_date("d").isNull()).collect()
    assert [tuple(r) for r in rows] == [(True, True), (False, False)]


def test_small_strata_get_no_extra_row(spark):
    rows = [(t, i) for t, n in (("few", 5), ("many", 100)) for i in range(n)]
    sample = stratified_sample(spark.createDataFrame(rows, "t string, id long"), "t", "id", 0.0)
    assert [r.t for r in sample.collect()] == ["many"]


def test_second_location_leaves_the_first_alone(spark, tmp_path):
    ddl, names = {"t": "n BIGINT"}, {"cleaned_db": "two_c", "results_db": "two_r"}
    for k in (1, 2):
        create_warehouse(spark, str(tmp_path / str(k)), **names, cleaned_ddl=ddl, results_ddl={})
        load_table(spark.range(k).toDF("n"), "two_c.t")
    assert [spark.read.parquet(str(tmp_path / str(k) / "two_c" / "t")).count() for k in (1, 2)] == [1, 2]
    assert spark.table("two_c.t").count() == 2


def test_json_amounts_keep_all_digits(spark, tmp_path):
    (tmp_path / "in.json").write_text('{"amount": 9007199254740993.17, "other": 1}\n{"name": "x"}\n')
    create_warehouse(spark, str(tmp_path / "w"), "js_c", "js_r", {"t": "name VARCHAR(9), amount DECIMAL(18,2)"}, {})
    load_json_by_name(spark, str(tmp_path / "in.json"), "js_c.t")
    assert {tuple(r) for r in spark.table("js_c.t").collect()} == {(None, Decimal("9007199254740993.17")), ("x", None)}


@pytest.mark.parametrize("job", [claims_arrival_windows, running_disease_claim_counts])
def test_feed_of_part_files_equals_one_file(spark, sf_small, tmp_path, job):
    spark.read.parquet(os.path.join(sf_small, "claims.parquet")).repartition(3).write.parquet(str(tmp_path / "claims.parquet"))
    rows = lambda folder: sorted(json.dumps(r.asDict(), default=str) for r in job(spark, folder).collect())
    assert rows(str(tmp_path)) == rows(sf_small)
