"""Stored cost summaries, private counts, file loads and results of empty or repeated runs."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimwise.operators import cleaning as C
from claimwise.plans import costs, exports, private_counts, quality
from claimwise.plans.inputs import Inputs
from claimwise.schemas import RAW_CLAIMS_SCHEMA
from claimwise.sources import files
from claimwise.sources import warehouse as W
from claimwise.streaming import calls, claims

from result_comparison import assert_same, duck, rows_of_spark, same_rows


def test_any_span_is_answered_within_one_percent(spark, sf_mid, tmp_path):
    current = Inputs(spark, sf_mid).current_claims.select("claim_id", "claim_amount", "received_at").cache()
    store = f"{tmp_path}/store"
    months = costs.renew_month_summaries(current, store)
    assert costs.renew_month_summaries(current, store) == []
    amounts: dict = {}
    for r in current.where("claim_amount is not null").collect():
        amounts.setdefault(r.received_at.date().replace(day=1), []).append(float(r.claim_amount))
    assert months == sorted(map(str, amounts))
    spans = costs.quantiles_of_all_spans(costs.month_summaries(spark, store)).collect()
    assert len(spans) == len(amounts) * (len(amounts) + 1) // 2
    for s in spans:
        own = [a for month, values in amounts.items() if s.first_month <= month <= s.last_month for a in values]
        assert s.claims == len(own)
        for q, value in ((0.5, s.median), (0.95, s.p95)):
            assert sum(a < value for a in own) <= (q + 0.01) * len(own) and sum(a <= value for a in own) >= (q - 0.01) * len(own)
    # One month changes, one loses its claims: only these are renewed.
    first, second = months[:2]
    month = F.trunc("received_at", "month")
    changed = current.where(month != F.lit(second).cast("date")).withColumn(
        "claim_amount", F.when(month == F.lit(first).cast("date"), F.lit(Decimal("7.00"))).otherwise(F.col("claim_amount")))
    assert costs.renew_month_summaries(changed, store) == [first, second]
    assert costs.renew_month_summaries(changed, store) == []
    renewed = costs.quantiles_of_all_spans(costs.month_summaries(spark, store))
    assert renewed.where(F.col("last_month") == first).first().p95 == 7.0
    assert renewed.where(F.col("first_month") == second).isEmpty()


def test_noise_hides_one_patient():
    epsilon, n = 1.0, 200_000
    noise = Counter(private_counts.geometric_noise(epsilon) for _ in range(n))
    share = math.exp(-epsilon)
    for k in range(-4, 5):
        want = (1 - share) / (1 + share) * share ** abs(k)
        assert abs(noise[k] / n - want) < 5 * math.sqrt(want / n)
    assert abs(sum(k * times for k, times in noise.items()) / n) < 0.02


def test_a_spent_budget_refuses(spark, sf_small, tmp_path):
    out = f"{tmp_path}/counts"
    exact = {r.disease_name: r.patients for r in private_counts.patients_by_main_disease(
        Inputs(spark, sf_small).current_claims, Inputs(spark, sf_small).diseases).collect()}
    published = private_counts.private_claim_counts(spark, sf_small, out, epsilon=0.6, total_epsilon=1.0)
    got = {r.disease_name: r.patients for r in published.collect()}
    assert got.keys() == exact.keys() and got == {r.disease_name: r.patients for r in published.collect()}
    assert got != exact and max(abs(got[name] - exact[name]) for name in exact) < 70
    with pytest.raises(private_counts.BudgetSpent):
        private_counts.private_claim_counts(spark, sf_small, out, epsilon=0.6, total_epsilon=1.0)
    private_counts.private_claim_counts(spark, sf_small, out, epsilon=0.4, total_epsilon=1.0)


def test_a_patient_counts_once(spark):
    rows = [(1, 1, "flu"), (2, 1, "Flu"), (3, 1, "cold"), (4, 2, "flu"), (5, 2, "cold"), (6, None, "flu"), (7, 3, "unknown")]
    diseases = spark.createDataFrame([("Flu",), ("Cold",), ("cold",), ("Rare",)], "disease_name string")
    got = private_counts.patients_by_main_disease(spark.createDataFrame(rows, "claim_id long, patient_id long, disease_name string"), diseases)
    assert {tuple(r) for r in got.collect()} == {("FLU", 1), ("COLD", 1), ("RARE", 0)}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_exported_files_load_completely(spark, sf_small, tmp_path, name):
    folder = os.path.join(os.path.dirname(sf_small), name)
    for _ in range(2):
        got = exports.load_exported_files(spark, folder, f"{tmp_path}/out")
    assert_same(got, duck(folder), exports.LOAD_EXPORTED_FILES_SQL)
    loaded = spark.table("exported.subscriber").select(*C.CLEANED_COLUMNS["subscribers"])
    assert same_rows(rows_of_spark(loaded), rows_of_spark(Inputs(spark, folder).subscribers))


def test_text_survives_a_csv_load(spark, tmp_path):
    """Corrupted-looking text on purpose."""
    texts = ["  padded ", "0012", 'say "hi"', "a,b", "back\\slash\\", "two\nlines", "cr\r\nlf", '"', '\\"', "\t", "é ", "NaN", None, ""]
    df = spark.createDataFrame([(k, text, "end") for k, text in enumerate(texts)], "id int, text string, last string")
    files.write_csv(df, f"{tmp_path}/csv")
    W.create_warehouse(spark, str(tmp_path), "texts_c", "texts_r", cleaned_ddl={"t": "number INT, content VARCHAR(50), last VARCHAR(9)"}, results_ddl={})
    assert W.load_csv_by_position(spark, f"{tmp_path}/csv", "texts_c.t", line_breaks_in_text=True) == len(texts)
    got = {r.number: (r.content, r.last) for r in spark.table("texts_c.t").collect()}
    assert got == {k: (text or None, "end") for k, text in enumerate(texts)}


def test_calls_after_rejection_survive_a_restart(spark, sf_small, tmp_path):
    landing, state = f"{tmp_path}/landing", f"{tmp_path}/state"
    os.makedirs(landing)

    def arrive(table: str, part: int, parts: int = 2) -> None:
        rows = spark.read.parquet(os.path.join(sf_small, f"{table}.parquet"))
        piece = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(parts)) == part)
        piece.coalesce(1).write.parquet(f"{landing}/_{table}-{part}")
        os.rename(glob.glob(f"{landing}/_{table}-{part}/*.parquet")[0], f"{landing}/{table}-{part}.parquet")
    subscribers = Inputs(spark, sf_small).subscribers
    arrive("claims", 0)
    arrive("service_contacts", 0)
    calls.start_calls_after_rejection(spark, landing, subscribers, state, max_files_per_trigger=1)
    arrive("claims", 1)
    spark.read.parquet(f"{landing}/claims-0.parquet").coalesce(1).write.parquet(f"{landing}/_again")
    os.rename(glob.glob(f"{landing}/_again/*.parquet")[0], f"{landing}/claims-again.parquet")
    arrive("service_contacts", 1)
    calls.start_calls_after_rejection(spark, landing, subscribers, state, max_files_per_trigger=1)
    assert_same(spark.read.schema(calls.FOLLOWED).parquet(f"{state}/followed"), duck(sf_small), calls.CALLS_AFTER_REJECTION_SQL)


def raw_claims(spark, folder: str, rows) -> str:
    """A folder with claims (claim_id, patient_id, amount, date, decision, received_at)."""
    schema = "claim_id long, patient_id long, claim_amount string, claim_date string, claim_or_rejected string, received_at string"
    df = spark.createDataFrame(rows, schema).withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    missing = {f.name: F.lit("x").cast(f.dataType) for f in RAW_CLAIMS_SCHEMA if f.name not in df.columns}
    df.withColumns(missing).select(*RAW_CLAIMS_SCHEMA.names).write.mode("overwrite").parquet(f"{folder}/claims.parquet")
    return folder


GOOD = (1, 5, "10", "2024-01-01", "Y", "2024-01-05 00:00:00")


def test_quarantine_of_good_claims_is_empty_and_a_rerun_replaces_it(spark, tmp_path):
    bad = (1, 5, "n/a", "2024-01-01", "Y", "2024-01-05 00:00:00")
    out = f"{tmp_path}/checked"
    assert quality.quarantine_bad_claims(spark, raw_claims(spark, f"{tmp_path}/a", [bad]), out).count() == 1
    assert quality.quarantine_bad_claims(spark, raw_claims(spark, f"{tmp_path}/b", [GOOD]), out).count() == 0
    assert spark.read.parquet(quality.validated_claims_path(out)).count() == 1
    assert quality.quarantine_bad_claims(spark, raw_claims(spark, f"{tmp_path}/c", []), out).count() == 0


def test_month_store_forgets_months_without_claims(spark, tmp_path):
    out = f"{tmp_path}/months"
    exports.claims_partitioned_store(spark, raw_claims(spark, f"{tmp_path}/a", [GOOD]), out)
    moved = (*GOOD[:5], "2024-03-05 00:00:00")
    got = exports.claims_partitioned_store(spark, raw_claims(spark, f"{tmp_path}/b", [GOOD, moved]), out)
    assert [tuple(r) for r in got.collect()] == [(dt.date(2024, 3, 1), 1)]
    assert exports.claims_partitioned_store(spark, raw_claims(spark, f"{tmp_path}/c", []), out).isEmpty()


def test_an_empty_feed_gives_empty_tables(spark, tmp_path):
    folder = raw_claims(spark, f"{tmp_path}/a", [])
    state = claims.claims_stream_ingest(spark, folder)
    assert state.isEmpty() and state.columns == list(C.CLAIMS_COLUMNS)
    assert claims.running_disease_claim_counts(spark, folder).isEmpty()
