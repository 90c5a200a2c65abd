"""Cleaning jobs: raw table folder -> written, typed cleaned table.

Each job reads its raw table, cleans it and writes it once. Row counts before
and after dropping repeats and NULL counts before and after filling are gathered
by observations inside that single write (no extra pass), logged, and returned
through ``report`` when a dict is passed.

The ``*_SQL`` constants state the same results in plain SQL (DuckDB dialect) over
the raw tables; the test-suite compares the jobs with them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimwise.operators import cleaning as C
from claimwise.operators.reference import LOADERS, REFERENCE_TABLE_NAMES
from claimwise.plans.concurrent import run_all
from claimwise.session import scratch_path
from claimwise.sources.files import write_parquet
from claimwise.sources.tables import read_raw

log = logging.getLogger("claimwise")


def _nulls(df: DataFrame):
    return [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]


def run_cleaner(spark: SparkSession, raw: DataFrame, table: str, output_dir: str,
                report: dict | None = None, typed=None) -> DataFrame:
    """Clean ``raw`` with the cleaner of ``table``, write it to ``output_dir`` and
    return the written table. One write job; its observations fill ``report``."""
    dedupe, default_typed = C.TABLE_CLEANERS[table]
    typed = typed or default_typed
    o_before, o_after = Observation(f"{table}_before"), Observation(f"{table}_after")
    o_unfilled, o_filled = Observation(f"{table}_unfilled"), Observation(f"{table}_filled")
    counted = raw.observe(o_before, F.count(F.lit(1)).alias("rows"))
    deduped = dedupe(counted).observe(o_after, F.count(F.lit(1)).alias("rows"))
    unfilled = typed(deduped)
    unfilled = unfilled.observe(o_unfilled, *_nulls(unfilled))
    cleaned = C.fill_missing_text(unfilled)
    cleaned = cleaned.observe(o_filled, *_nulls(cleaned))
    write_parquet(cleaned, output_dir)
    metrics = {
        "rows_before": o_before.get.get("rows", 0),
        "rows_after": o_after.get.get("rows", 0),
        "nulls_before": dict(o_unfilled.get),
        "nulls_after": dict(o_filled.get),
    }
    log.info("cleaned %s: %s", table, metrics)
    if report is not None:
        report.update(metrics)
    return spark.read.parquet(output_dir)


def clean_claims(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                 report: dict | None = None) -> DataFrame:
    """Raw claims -> cleaned claims table (one row per surviving raw record)."""
    raw = read_raw(spark, input_dir, "claims")
    return run_cleaner(spark, raw, "claims", output_dir or scratch_path(spark, "claims"), report)


def clean_patients(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                   report: dict | None = None) -> DataFrame:
    """Raw patients -> canonical cleaned patients (gender upper-cased)."""
    raw = read_raw(spark, input_dir, "patients")
    return run_cleaner(spark, raw, "patients", output_dir or scratch_path(spark, "patients"), report)


def clean_patients_dated(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                         report: dict | None = None) -> DataFrame:
    """Raw patients -> cleaned patients keeping gender text as given. Written to
    ``output_dir``, which may be the canonical patients location when chosen."""
    raw = read_raw(spark, input_dir, "patients")
    return run_cleaner(spark, raw, "patients", output_dir or scratch_path(spark, "patients"),
                       report, typed=lambda df: C.typed_patients(df, upper_gender=False))


def clean_subscribers(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                      report: dict | None = None) -> DataFrame:
    raw = read_raw(spark, input_dir, "subscribers")
    return run_cleaner(spark, raw, "subscribers", output_dir or scratch_path(spark, "subscriber"),
                       report)


def clean_group_subgroups(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                          report: dict | None = None) -> DataFrame:
    raw = read_raw(spark, input_dir, "group_subgroups")
    return run_cleaner(spark, raw, "group_subgroups",
                       output_dir or scratch_path(spark, "group_subgroup"), report)


def clean_encounters(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw hospital visits -> cleaned encounters table, one row per encounter_id."""
    out = output_dir or scratch_path(spark, "encounters")
    write_parquet(C.clean_encounters(read_raw(spark, input_dir, "encounters")), out)
    return spark.read.parquet(out)


def hospital_directory_clean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hospitals cleaned like the other tables: the text NaN becomes 'NA'."""
    return C.clean_hospitals(read_raw(spark, input_dir, "hospitals"))


def load_reference_tables(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                          max_parallel: int = 4) -> DataFrame:
    """Write insurers, hospitals, diseases and subgroups as typed tables (groups,
    hospital, disease, subgroup) without cleaning; one row per table with the rows
    written (counted during the write). The four writes run side by side."""
    out = output_dir or scratch_path(spark, "reference")
    names = [REFERENCE_TABLE_NAMES[raw_name] for raw_name in LOADERS]
    written = run_all([lambda raw_name=raw_name, loader=loader: write_parquet(
        loader(read_raw(spark, input_dir, raw_name)), f"{out}/{REFERENCE_TABLE_NAMES[raw_name]}")
        for raw_name, loader in LOADERS.items()], max_parallel)
    return spark.createDataFrame(list(zip(names, written)), "table_name string, rows_written bigint")


# ---------------------------------------------------------------- SQL statements
# Cleaning steps in SQL over the raw tables. ``_text`` strips U+0020 padding and
# turns '' / 'NaN' into NULL; the fill with 'NA' is a coalesce around it.

def _text(col: str) -> str:
    return f"nullif(nullif(trim({col}, ' '), ''), 'NaN')"


def _filled(expr: str) -> str:
    return f"coalesce({expr}, 'NA')"


def _iso_date(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({expr} AS DATE) END")


def _amount(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]+([.][0-9]+)?') "
            f"THEN TRY_CAST({expr} AS DECIMAL(18,2)) END")


def claims_cleaning_sql(source: str) -> str:
    return f"""SELECT claim_id, patient_id,
  {_filled(_text('sub_id'))} AS sub_id,
  {_amount(_text('claim_amount'))} AS claim_amount,
  {_iso_date(_text('claim_date'))} AS claim_date,
  CASE trim(claim_or_rejected, ' ') WHEN 'Y' THEN 'REJECTED' WHEN 'N' THEN 'ACCEPTED'
       ELSE 'NA' END AS claim_status,
  {_filled(_text('claim_type'))} AS claim_type,
  {_filled(_text('disease_name'))} AS disease_name,
  received_at
FROM {source} AS src"""


def patients_cleaning_sql(upper_gender: bool = True) -> str:
    gender = f"upper({_text('patient_gender')})" if upper_gender else _text("patient_gender")
    return f"""SELECT patient_id,
  {_filled(_text('patient_name'))} AS patient_name,
  {_filled(gender)} AS patient_gender,
  {_iso_date(_text('patient_birth_date'))} AS patient_birth_date,
  {_filled(_text('patient_phone'))} AS patient_phone,
  {_filled(_text('disease_name'))} AS disease_name,
  {_filled(_text('city'))} AS city,
  {_filled(_text('hospital_id'))} AS hospital_id
FROM (SELECT DISTINCT patient_id, patient_name, patient_gender, patient_birth_date,
      patient_phone, disease_name, city, hospital_id FROM patients) AS src"""


_SUB_DATES = ("birth_date", "eff_date", "term_date")
_SUB_COLS = ("sub_id", "first_name", "last_name", "street", "birth_date", "gender", "phone",
             "country", "city", "zip_code", "subgrp_id", "elig_ind", "eff_date", "term_date")

CLEAN_CLAIMS_SQL = claims_cleaning_sql("(SELECT DISTINCT * FROM claims)")

CURRENT_CLAIMS_SQL = claims_cleaning_sql(
    "(SELECT * FROM claims QUALIFY row_number() OVER "
    "(PARTITION BY claim_id ORDER BY received_at DESC) = 1)")

CLEAN_PATIENTS_SQL = patients_cleaning_sql(True)

CLEAN_PATIENTS_DATED_SQL = patients_cleaning_sql(False)

CLEAN_SUBSCRIBERS_SQL = "SELECT " + ",\n  ".join(
    (_iso_date(_text(c)) if c in _SUB_DATES else _filled(_text(c))) + f" AS {c}"
    for c in _SUB_COLS) + f"\nFROM (SELECT DISTINCT {', '.join(_SUB_COLS)} FROM subscribers) AS src"

CLEAN_GROUP_SUBGROUPS_SQL = f"""SELECT {_filled(_text('subgrp_id'))} AS subgrp_id,
  {_filled(_text('grp_id'))} AS grp_id
FROM (SELECT DISTINCT subgrp_id, grp_id FROM group_subgroups) AS src"""

CLEAN_ENCOUNTERS_SQL = f"""SELECT encounter_id, patient_id,
  {_filled(_text('hospital_id'))} AS hospital_id, cashless_flag, total_charges,
  {_filled(_text('procedure_name'))} AS procedure_name, procedure_date
FROM (SELECT DISTINCT * FROM encounters) AS src"""

HOSPITAL_DIRECTORY_CLEAN_SQL = "SELECT " + ", ".join(
    f"{_filled(_text(c))} AS {c}" for c in ("hospital_id", "hospital_name", "city", "state", "country")
) + " FROM (SELECT DISTINCT hospital_id, hospital_name, city, state, country FROM hospitals) AS src"

LOADED_INSURERS_SQL = f"""SELECT country, {_amount('premium_written')} AS premium_written,
  zipcode, grp_id, grp_name, grp_type, city, CAST(year AS INTEGER) AS year FROM insurers"""

LOADED_SUBGROUPS_SQL = f"""SELECT subgrp_id, subgrp_name,
  {_amount('monthly_premium')} AS monthly_premium FROM subgroups"""

LOAD_REFERENCE_TABLES_SQL = """SELECT 'groups' AS table_name, count(*) AS rows_written FROM insurers
UNION ALL SELECT 'hospital', count(*) FROM hospitals
UNION ALL SELECT 'disease', count(*) FROM diseases
UNION ALL SELECT 'subgroup', count(*) FROM subgroups"""

# Common table expressions naming every cleaned or loaded table, for report SQL.
CLEANED_VIEWS_SQL = f"""WITH c_claims AS ({CLEAN_CLAIMS_SQL}),
cur_claims AS ({CURRENT_CLAIMS_SQL}),
c_patients AS ({CLEAN_PATIENTS_SQL}),
c_subscribers AS ({CLEAN_SUBSCRIBERS_SQL}),
c_bridge AS ({CLEAN_GROUP_SUBGROUPS_SQL}),
l_insurers AS ({LOADED_INSURERS_SQL}),
l_subgroups AS ({LOADED_SUBGROUPS_SQL}),
u_encounters AS (SELECT DISTINCT * FROM encounters)
"""
