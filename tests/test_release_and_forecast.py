"""The research release of claims and the forecast of patients' costs."""

from __future__ import annotations

import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from claimwise.models.cost_forecast import forecast_amounts, patient_cost_forecast
from claimwise.plans import release
from claimwise.sources.tables import read_raw

from result_comparison import assert_same, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_release_matches_sql_and_hides_patients(spark, folder, tmp_path):
    tables = os.path.join(data_root(), folder)
    released = release.deidentified_claims_release(spark, tables, str(tmp_path / "release"))
    assert_same(released.drop("patient_key"), duck(tables), release.RELEASED_CLAIMS_SQL)
    sizes = released.groupBy(*release.TRAITS).agg(F.count_distinct("patient_key").alias("n"))
    assert sizes.agg(F.min("n")).first()[0] >= 10


def test_small_groups_lose_their_city_then_drop_out(spark):
    # Made-up patients: three in Oslo, one each in two other cities, one alone in a decade.
    people = [(i, "F", 1980, "Oslo") for i in (1, 2, 3)] + [(4, "F", 1980, "Bergen"), (5, "F", 1980, "Molde"),
                                                           (6, "F", 1950, "Oslo"), (7, "M", None, "Oslo"), (8, "M", None, "Oslo")]
    patients = spark.createDataFrame(people, "patient_id long, patient_gender string, birth_decade int, city string")
    got = {r.patient_id: r.city for r in release.released_traits(patients, 2).collect()}
    assert got == {1: "Oslo", 2: "Oslo", 3: "Oslo", 4: "*", 5: "*", 7: "Oslo", 8: "Oslo"}


def test_keyed_hash_is_hmac(spark):
    # A secret made up for the test.
    got = spark.range(7, 8).select(release.keyed_hash("id", b"made-up")).first()[0]
    assert got == hmac.new(b"made-up", b"7", hashlib.sha256).hexdigest()


def test_forecast_weights_frequent_claimants_higher(spark):
    history = spark.createDataFrame([(1, 0, 0.0, 0.0), (2, 1, 10.0, 100.0), (3, 30, 300.0, 3000.0)],
                                    "patient_id long, claims long, total double, squares double")
    got = dict(forecast_amounts(history, 0.5).collect())
    assert 0 < got[1] < got[2] < got[3]
    assert sum(got.values()) == pytest.approx(155)
    nobody = forecast_amounts(history.withColumns({c: F.col(c) * 0 for c in ("claims", "total", "squares")}), 0.5)
    assert {r.forecast for r in nobody.collect()} == {0.0}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_finds_the_costliest_patients_without_looking_ahead(spark, folder, tmp_path):
    tables = os.path.join(data_root(), folder)
    forecast = {r.patient_id: r.forecast for r in patient_cost_forecast(spark, tables).collect()}
    actual = dict(duck(tables).execute("""
        SELECT patient_id, sum(amount) FROM (
          SELECT arg_min(patient_id, received_at) AS patient_id, min(received_at) AS first_at,
                 arg_min(CASE WHEN regexp_full_match(trim(claim_amount), '[0-9]+([.][0-9]+)?')
                         THEN CAST(claim_amount AS DOUBLE) ELSE 0 END, received_at) AS amount
          FROM claims GROUP BY claim_id)
        WHERE first_at >= '2024-10-01' AND first_at < '2025-01-01' GROUP BY patient_id""").fetchall())
    actual = {p: actual.get(p, 0.0) for p in forecast}
    tenth = len(forecast) // 10
    found = sum(actual[p] for p in sorted(forecast, key=forecast.get, reverse=True)[:tenth])
    assert found >= 0.75 * sum(sorted(actual.values(), reverse=True)[:tenth])
    assert sum(forecast.values()) == pytest.approx(sum(actual.values()), rel=0.25)

    early = str(tmp_path / "early")
    read_raw(spark, tables, "claims").where("received_at < timestamp_ntz'2024-10-01'").write.parquet(f"{early}/claims.parquet")
    read_raw(spark, tables, "patients").write.parquet(f"{early}/patients.parquet")
    assert dict(patient_cost_forecast(spark, early).collect()) == pytest.approx(forecast)
