"""File round trips and the typed warehouse. Input files are written by the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from claimwise.plans import exports
from claimwise.sources import files
from claimwise.sources import warehouse as W

from result_comparison import rows_of_spark, same_rows


def _write_text(folder, name, text):
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text)


def test_csv_keeps_leading_zeros_and_reads_every_part(spark):
    folder = tempfile.mkdtemp(prefix="csv-in-")
    _write_text(folder, "part-1.csv", "Sub Id,Zip Code\r\nS1,00123\r\nS2,42")
    _write_text(folder, "part-2.csv", "Sub Id,Zip Code\nS3,007\n")
    rows = sorted(tuple(r) for r in files.read_csv(spark, folder).collect())
    assert rows == [("S1", "00123"), ("S2", "42"), ("S3", "007")]
    typed = files.read_csv(spark, folder, "sub_id string, zip_code string")
    assert typed.columns == ["sub_id", "zip_code"] and typed.count() == 3


def test_json_array_lines_and_keys_by_name(spark):
    folder = tempfile.mkdtemp(prefix="json-in-")
    _write_text(folder, "a.json", '[{"b": 1, "a": "x", "extra": true}, {"a": "y"}]')
    _write_text(folder, "b.json", '{"a": "z", "b": 3}\n{"b": 4}\n')
    rows = sorted((r.a or "", r.b or 0) for r in files.read_json(spark, folder, "a string, b bigint").collect())
    assert rows == [("", 4), ("x", 1), ("y", 0), ("z", 3)]


def test_json_round_trip_keeps_types(spark):
    df = spark.createDataFrame(
        [(1, Decimal("12.30"), dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5, 123456), None)],
        "id bigint, amount decimal(18,2), d date, ts timestamp_ntz, s string")
    out = tempfile.mkdtemp(prefix="json-out-")
    assert files.write_json(df, out) == 1
    assert files.write_json(df, out) == 1  # replaces, never appends
    back = files.read_json(spark, out, "id bigint, amount decimal(18,2), d date, ts timestamp_ntz, s string")
    assert same_rows(rows_of_spark(back), rows_of_spark(df))


def test_warehouse_publish_twice_gives_same_contents(spark, sf_small):
    out = tempfile.mkdtemp(prefix="warehouse-")
    first = exports.publish_warehouse(spark, sf_small, out, cleaned_db="wh_c", results_db="wh_r")
    snapshot = {r.table_name: rows_of_spark(spark.table(f"wh_c.{r.table_name}"))
                for r in first.where("namespace = 'cleaned'").collect()}
    second = exports.publish_warehouse(spark, sf_small, out, cleaned_db="wh_c", results_db="wh_r")
    assert same_rows(rows_of_spark(first), rows_of_spark(second))
    assert first.count() == 18
    for table, rows in snapshot.items():
        assert same_rows(rows_of_spark(spark.table(f"wh_c.{table}")), rows)
    assert spark.table("wh_r.city_most_claims").schema["total_claims"].dataType.typeName() == "long"


def test_text_longer_than_declared_width_fails_the_load(spark):
    out = tempfile.mkdtemp(prefix="warehouse-narrow-")
    W.create_warehouse(spark, out, "narrow_c", "narrow_r",
                       cleaned_ddl={"t": "code VARCHAR(3)"}, results_ddl={})
    assert W.load_table(spark.createDataFrame([("abc",)], "code string"), "narrow_c.t") == 1
    with pytest.raises(Exception):
        W.load_table(spark.createDataFrame([("abcd",)], "code string"), "narrow_c.t")


def test_positional_csv_and_named_json_loads(spark):
    out = tempfile.mkdtemp(prefix="warehouse-load-")
    W.create_warehouse(spark, out, "load_c", "load_r",
                       cleaned_ddl={"g": "grp_id VARCHAR(10), premium DECIMAL(18,2), year INT"},
                       results_ddl={})
    src = tempfile.mkdtemp(prefix="load-src-")
    _write_text(src, "g.csv", "Grp Id, Premium Written,Year\nG1,100.5,1999\n")
    assert W.load_csv_by_position(spark, src, "load_c.g") == 1
    row = spark.table("load_c.g").first()
    assert (row.grp_id, row.premium, row.year) == ("G1", Decimal("100.50"), 1999)
    js = tempfile.mkdtemp(prefix="load-json-")
    _write_text(js, "g.json", '{"year": 2001, "grp_id": "G2", "other": 1}\n')
    assert W.load_json_by_name(spark, js, "load_c.g") == 1
    row = spark.table("load_c.g").first()
    assert (row.grp_id, row.premium, row.year) == ("G2", None, 2001)


def test_month_store_rewrites_one_month_only(spark, sf_small):
    out = tempfile.mkdtemp(prefix="by-month-") + "/t"
    counts = {r.month: r.rows for r in exports.claims_partitioned_store(spark, sf_small, out).collect()}
    months = sorted(counts)
    one = exports.read_claims_months(spark, out, [months[0]])
    exports.write_claims_by_month(one.drop("month").limit(1), out)
    after = {r.month: r.rows for r in spark.read.parquet(out).groupBy("month").count()
             .withColumnRenamed("count", "rows").collect()}
    assert after[months[0]] == 1
    assert all(after[m] == counts[m] for m in months[1:])


def test_report_csv_export_replaces_and_counts_rows(spark, sf_small):
    out = tempfile.mkdtemp(prefix="reports-csv-")
    first = dict(exports.export_reports_csv(spark, sf_small, out).collect())
    second = dict(exports.export_reports_csv(spark, sf_small, out).collect())
    assert first == second and len(first) == 11
    for name, n in second.items():
        back = spark.read.option("header", True).csv(os.path.join(out, name))
        assert back.count() == n
