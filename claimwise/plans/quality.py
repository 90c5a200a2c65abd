"""Data-quality jobs: repeat and NULL profiles, broken links, type violations and
the claims quarantine. Each profile is one aggregate per table over the raw
folder; the results are a handful of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.operators import cleaning as C
from claimwise.operators import quality as Q
from claimwise.plans.cleaning import CLEANED_VIEWS_SQL, _text
from claimwise.plans.inputs import Inputs
from claimwise.schemas import RELATIONSHIPS
from claimwise.session import scratch_path
from claimwise.sources.files import write_parquet

# The four tables that get cleaned, and the columns whose copies define a repeat
# (claims promise that rows equal in claim_id and received_at are copies).
CLEANED_TABLES = ("claims", "patients", "subscribers", "group_subgroups")
REPEAT_KEYS = {"claims": ("claim_id", "received_at")}

# Raw text columns declared as dates or amounts, per table.
TYPED_TEXT_COLUMNS = {
    "claims": {"claim_amount": "amount", "claim_date": "date"},
    "patients": {"patient_birth_date": "date"},
    "subscribers": {"birth_date": "date", "eff_date": "date", "term_date": "date"},
    "subgroups": {"monthly_premium": "amount"},
    "insurers": {"premium_written": "amount"},
}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def duplicate_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows before and after dropping exact repeats, per raw table that gets cleaned."""
    t = Inputs(spark, input_dir)
    parts = []
    for name in CLEANED_TABLES:
        raw = t.raw(name)
        if name != "claims":
            raw = raw.select(*C.CLEANED_COLUMNS[name])
        parts.append(Q.duplicate_profile(raw, REPEAT_KEYS.get(name), name))
    return _union(parts)


def null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """NULL count per cleaned column before and after the fill, per cleaned table."""
    t = Inputs(spark, input_dir)
    parts = []
    for name in CLEANED_TABLES:
        dedupe, typed = C.TABLE_CLEANERS[name]
        parts.append(Q.null_profile(typed(dedupe(t.raw(name))), name))
    return _union(parts)


def referential_integrity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Child rows, missing keys and orphans for each documented link."""
    t = Inputs(spark, input_dir)
    tables = {"claims": t.claims, "patients": t.patients, "subscribers": t.subscribers,
              "group_subgroups": t.bridge, "insurers": t.insurers, "hospitals": t.hospitals,
              "diseases": t.diseases}
    return Q.referential_integrity(tables, RELATIONSHIPS)


def raw_type_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw date and amount text that will not convert, per table and column."""
    t = Inputs(spark, input_dir)
    return _union([Q.type_violations(t.raw(name), checks, name)
                   for name, checks in TYPED_TEXT_COLUMNS.items()])


def quarantine_bad_claims(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split cleaned claims into a quarantine table (with the first failed rule as
    ``reason``) and a validated table, in one write partitioned by outcome:
    ``<output_dir>/outcome=quarantine`` and ``<output_dir>/outcome=validated``.
    A rerun replaces both. Returns the quarantined rows."""
    out = output_dir or scratch_path(spark, "claims_checked")
    checked = Q.with_reason(Inputs(spark, input_dir).claims)
    outcome = F.when(F.col("reason").isNull(), "validated").otherwise("quarantine")
    checked = checked.withColumn("outcome", outcome)
    write_parquet(checked, out, partition_by=("outcome",), replace_all=True)
    return (spark.read.schema(checked.schema).parquet(out).where("outcome = 'quarantine'")
            .select("claim_id", "received_at", "reason"))


def validated_claims_path(output_dir: str) -> str:
    return f"{output_dir}/outcome=validated"


# ---------------------------------------------------------------- SQL statements

def _dup_sql(name: str, cols: str) -> str:
    return (f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_before, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {name}) d) AS rows_after")


DUPLICATE_PROFILE_SQL = "\nUNION ALL ".join([
    _dup_sql("claims", "*"),
    _dup_sql("patients", ", ".join(C.CLEANED_COLUMNS["patients"])),
    _dup_sql("subscribers", ", ".join(C.CLEANED_COLUMNS["subscribers"])),
    _dup_sql("group_subgroups", "subgrp_id, grp_id"),
])

_TEXT_AFTER_FILL = {
    "claims": ("sub_id", "claim_status", "claim_type", "disease_name"),
    "patients": ("patient_name", "patient_gender", "patient_phone", "disease_name", "city",
                 "hospital_id"),
    "subscribers": ("sub_id", "first_name", "last_name", "street", "gender", "phone", "country",
                    "city", "zip_code", "subgrp_id", "elig_ind"),
    "group_subgroups": ("subgrp_id", "grp_id"),
}
_CLEANED_VIEW = {"claims": "c_claims", "patients": "c_patients", "subscribers": "c_subscribers",
                 "group_subgroups": "c_bridge"}


def _null_sql(name: str) -> str:
    parts = []
    for col in C.CLEANED_COLUMNS[name]:
        if col in _TEXT_AFTER_FILL[name]:
            before = ("0" if col == "claim_status" else
                      f"(SELECT count(*) FILTER (WHERE raw_{col} IS NULL) FROM nb_{name})")
            parts.append(f"SELECT '{name}' AS table_name, '{col}' AS column_name, "
                         f"{before} AS nulls_before, 0 AS nulls_after")
        else:
            parts.append(f"SELECT '{name}', '{col}', (SELECT count(*) FILTER (WHERE {col} IS NULL) "
                         f"FROM {_CLEANED_VIEW[name]}), (SELECT count(*) FILTER (WHERE {col} IS NULL) "
                         f"FROM {_CLEANED_VIEW[name]})")
    return "\nUNION ALL ".join(parts)


def _raw_text_nulls(name: str, source: str) -> str:
    cols = [c for c in _TEXT_AFTER_FILL[name] if c != "claim_status"]
    inner = ", ".join(f"{_text(c)} AS raw_{c}" for c in cols)
    return f"nb_{name} AS (SELECT {inner} FROM {source} AS src)"


NULL_PROFILE_SQL = CLEANED_VIEWS_SQL + ", " + ",\n".join([
    _raw_text_nulls("claims", "(SELECT DISTINCT * FROM claims)"),
    _raw_text_nulls("patients", "(SELECT DISTINCT " + ", ".join(C.CLEANED_COLUMNS["patients"])
                    + " FROM patients)"),
    _raw_text_nulls("subscribers", "(SELECT DISTINCT " + ", ".join(C.CLEANED_COLUMNS["subscribers"])
                    + " FROM subscribers)"),
    _raw_text_nulls("group_subgroups", "(SELECT DISTINCT subgrp_id, grp_id FROM group_subgroups)"),
]) + "\n" + "\nUNION ALL ".join(_null_sql(n) for n in CLEANED_TABLES)


def _link_sql(child_view: str, ck: str, parent_view: str, pk: str, child: str, parent: str) -> str:
    missing = f"c.{ck} IS NULL OR CAST(c.{ck} AS VARCHAR) = 'NA'"
    return (f"SELECT '{child}' AS child, '{parent}' AS parent, count(*) AS child_rows, "
            f"count(*) FILTER (WHERE {missing}) AS missing, "
            f"count(*) FILTER (WHERE NOT ({missing}) AND NOT EXISTS "
            f"(SELECT 1 FROM {parent_view} p WHERE p.{pk} = c.{ck})) AS orphans "
            f"FROM {child_view} c")


_VIEW_OF = {"claims": "c_claims", "patients": "c_patients", "subscribers": "c_subscribers",
            "group_subgroups": "c_bridge", "insurers": "insurers", "hospitals": "hospitals",
            "diseases": "diseases"}

REFERENTIAL_INTEGRITY_SQL = CLEANED_VIEWS_SQL + "\nUNION ALL ".join(
    _link_sql(_VIEW_OF[c], ck, _VIEW_OF[p], pk, f"{c}.{ck}", f"{p}.{pk}")
    for c, ck, p, pk in RELATIONSHIPS)


def _violation_sql(table: str, col: str, kind: str) -> str:
    v = f"trim({col}, ' ')"
    if kind == "date":
        ok = (f"regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
              f"AND TRY_CAST({v} AS DATE) IS NOT NULL")
    else:
        ok = f"regexp_full_match({v}, '[0-9]+([.][0-9]+)?') AND TRY_CAST({v} AS DECIMAL(18,2)) IS NOT NULL"
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS checked, "
            f"count(*) FILTER (WHERE {v} IS NOT NULL AND {v} NOT IN ('', 'NaN') AND NOT ({ok})) "
            f"AS violations FROM {table}")


RAW_TYPE_VIOLATIONS_SQL = "\nUNION ALL ".join(
    _violation_sql(t, c, k) for t, checks in TYPED_TEXT_COLUMNS.items() for c, k in checks.items())

QUARANTINE_BAD_CLAIMS_SQL = CLEANED_VIEWS_SQL + """SELECT claim_id, received_at, reason FROM (
  SELECT claim_id, received_at, CASE
    WHEN patient_id IS NULL THEN 'missing_patient'
    WHEN claim_amount IS NULL OR claim_amount < 0 THEN 'bad_amount'
    WHEN claim_date IS NULL THEN 'bad_date'
    WHEN claim_date > CAST(received_at AS DATE) THEN 'future_date'
    WHEN claim_status = 'NA' THEN 'no_decision' END AS reason
  FROM c_claims) t WHERE reason IS NOT NULL"""
