"""Export and publishing jobs: JSON and CSV folders, the typed warehouse, the
month-partitioned claims store and batch upserts into the current claims table."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.dates import month_start
from claimwise.operators import cleaning as C
from claimwise.operators import current as CUR
from claimwise.operators.reference import LOADERS, REFERENCE_TABLE_NAMES
from claimwise.plans import reports as P
from claimwise.plans.cleaning import CLEANED_VIEWS_SQL, CURRENT_CLAIMS_SQL
from claimwise.plans.concurrent import run_all
from claimwise.plans.inputs import Inputs, StoredInputs
from claimwise.schemas import CLEANED_CLAIMS_DDL, RAW_SCHEMAS
from claimwise.session import scratch_path
from claimwise.sources import warehouse as W
from claimwise.sources.files import read_json, write_csv, write_json, write_parquet

log = logging.getLogger("claimwise")

def export_cleaned_claims_json(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write cleaned claims as JSON records (replacing the folder) and read them
    back with the cleaned schema; NULL, dates and decimals round-trip."""
    out = output_dir or scratch_path(spark, "claims_json")
    write_json(Inputs(spark, input_dir).claims, out)
    return read_json(spark, out, CLEANED_CLAIMS_DDL)


def export_reports_csv(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                       as_of=P.AS_OF, max_parallel: int = 4) -> DataFrame:
    """Write each of the eleven reports to its own headered CSV folder (replacing
    earlier output); one row per report with the data rows written."""
    out = output_dir or scratch_path(spark, "reports_csv")
    # Each report reads only the raw columns it needs (one to three per table), so
    # computing each from the raw folder scans less than materialising the cleaned
    # tables first.
    reports = P.eleven_reports(Inputs(spark, input_dir), as_of)
    written = run_all([lambda name=name, df=df: write_csv(df, f"{out}/{name}")
                       for name, df in reports.items()], max_parallel)
    rows = list(zip(reports, written))
    return spark.createDataFrame(rows, "report string, rows_written bigint")


def publish_warehouse(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                      as_of=P.AS_OF, cleaned_db: str = "cleaned", results_db: str = "results",
                      max_parallel: int = 4) -> DataFrame:
    """Raw folder -> cleaned tables -> eleven reports -> typed catalog tables.

    Creates both namespaces and the eighteen tables if absent, replaces every
    table's contents (so a rerun leaves identical contents) and fails when text
    exceeds a declared width. Returns (namespace, table_name, row_count).
    """
    out = output_dir or scratch_path(spark, "warehouse")
    W.create_warehouse(spark, out, cleaned_db, results_db)
    t = Inputs(spark, input_dir)
    counts = []
    cleaned = {"claims": t.claims, "patients": t.patients, "subscriber": t.subscribers,
               "group_subgroup": t.bridge}
    for raw_name in ("insurers", "hospitals", "diseases"):
        cleaned[REFERENCE_TABLE_NAMES[raw_name]] = LOADERS[raw_name](t.raw(raw_name))
    loaded = run_all([lambda table=table, df=df: W.load_table(df, f"{cleaned_db}.{table}")
                      for table, df in cleaned.items()], max_parallel)
    counts += [("cleaned", table, n) for table, n in zip(cleaned, loaded)]
    # The reports read the tables just published, so nothing is cleaned twice.
    published = StoredInputs(spark, input_dir,
                             lambda name: spark.table(f"{cleaned_db}.{_PUBLISHED[name]}"))
    results = P.eleven_reports(published, as_of)
    loaded = run_all([lambda name=name, df=df: W.load_table(df, f"{results_db}.{name}")
                      for name, df in results.items()], max_parallel)
    counts += [("results", name, n) for name, n in zip(results, loaded)]
    log.info("published %s", counts)
    return spark.createDataFrame(counts, "namespace string, table_name string, row_count bigint")


def load_exported_files(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                        cleaned_db: str = "exported", results_db: str = "exported_results", max_parallel: int = 4) -> DataFrame:
    """Export the cleaned and reference tables as files, then bulk-load these into typed
    warehouse tables: claims from JSON by field name, the others from CSV by position.

    A rerun replaces the files and the contents of the tables. One row per table: the rows
    loaded, and how many of their values are not NULL.
    """
    out = output_dir or scratch_path(spark, "exported")
    W.create_warehouse(spark, f"{out}/warehouse", cleaned_db, results_db, results_ddl={})
    t = Inputs(spark, input_dir)
    tables = {"claims": t.claims, "patients": t.patients, "subscriber": t.subscribers, "group_subgroup": t.bridge,
              **{REFERENCE_TABLE_NAMES[name]: t.raw(name) for name in ("insurers", "hospitals", "diseases")}}

    def transfer(name: str, df: DataFrame) -> int:
        files, table = f"{out}/files/{name}", f"{cleaned_db}.{name}"
        if name == "claims":
            write_json(df, files)
            return W.load_json_by_name(spark, files, table)
        write_csv(df, files)
        return W.load_csv_by_position(spark, files, table, line_breaks_in_text=True)

    loaded = run_all([lambda name=name, df=df: transfer(name, df) for name, df in tables.items()], max_parallel)

    def filled(table: DataFrame):
        return sum((F.count(c) for c in table.columns), F.lit(0)).cast("bigint").alias("filled")

    rows = None
    for name, n in zip(tables, loaded):
        table = spark.table(f"{cleaned_db}.{name}")
        row = table.agg(filled(table)).select(F.lit(name).alias("table_name"), F.lit(n).cast("bigint").alias("rows_loaded"), "filled")
        rows = row if rows is None else rows.unionByName(row)
    return rows


# Published cleaned table of each shared input.
_PUBLISHED = {"claims": "claims", "patients": "patients", "subscribers": "subscriber",
              "bridge": "group_subgroup", "insurers": "groups"}


def write_claims_by_month(current: DataFrame, table_dir: str, all_months: bool = False) -> int:
    """Write current-state claims partitioned by arrival month. Only the months present
    in ``current`` are replaced, so rewriting one leaves the others unchanged; with
    ``all_months`` the table then has no others."""
    by_month = current.withColumn("month", month_start("received_at"))
    # Rebalance (not repartition) by month: adaptive execution splits a large month
    # over several tasks and files instead of one task per month.
    return write_parquet(by_month.hint("rebalance", "month"), table_dir, partition_by=("month",), replace_all=all_months)


def read_claims_months(spark: SparkSession, table_dir: str, months=None) -> DataFrame:
    """Read the month-partitioned claims; a month filter prunes whole folders."""
    df = spark.read.parquet(table_dir)
    if months is not None:
        df = df.where(F.col("month").isin([dt.date.fromisoformat(str(m)) for m in months]))
    return df


def claims_partitioned_store(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store current-state claims by arrival month; one row per month with its rows."""
    out = output_dir or scratch_path(spark, "claims_by_month")
    write_claims_by_month(Inputs(spark, input_dir).current_claims, out, all_months=True)
    return (spark.read.schema(f"{CLEANED_CLAIMS_DDL}, month date").parquet(out).groupBy("month").agg(F.count("*").alias("rows")))


def merge_claims_batch(spark: SparkSession, table_dir: str, batch_raw: DataFrame,
                       buckets: int = 256) -> DataFrame:
    """Upsert a batch of raw claim records into the current-state claims table at
    ``table_dir`` (bucketed by claim_id) and report what changed.

    The batch is reduced to its latest version per claim_id and cleaned; the
    statistics (inserted, updated, total) are taken against the touched buckets of
    the table before the merge, then only those buckets are rewritten. Merging the
    same batch again changes nothing in the table.
    """
    # The cleaned latest batch is used twice (statistics, then the upsert), so it
    # is checkpointed once instead of being recomputed from the raw records.
    batch = C.current_claims(batch_raw).checkpoint(eager=True)
    buckets = CUR.table_buckets(spark, table_dir, buckets)
    stats = CUR.bucketed_merge_stats(spark, table_dir, batch, "claim_id", buckets)
    CUR.upsert_into_table(spark, batch, table_dir, "claim_id", "received_at", buckets)
    return spark.createDataFrame([stats], "inserted bigint, updated bigint, total bigint")


# ---------------------------------------------------------------- SQL statements

def _count_of(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}) q)"


EXPORT_REPORTS_CSV_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS report, {_count_of(getattr(P, name.upper() + '_SQL'))} AS rows_written"
    for name, _ in P.ELEVEN_REPORTS)

PUBLISH_WAREHOUSE_SQL = "\nUNION ALL ".join(
    [f"SELECT 'cleaned' AS namespace, '{t}' AS table_name, "
     f"{_count_of(CLEANED_VIEWS_SQL + 'SELECT * FROM ' + v)} AS row_count"
     for t, v in (("claims", "c_claims"), ("patients", "c_patients"),
                  ("subscriber", "c_subscribers"), ("group_subgroup", "c_bridge"))]
    + [f"SELECT 'cleaned', '{t}', (SELECT count(*) FROM {raw})"
       for raw, t in (("insurers", "groups"), ("hospitals", "hospital"), ("diseases", "disease"))]
    + [f"SELECT 'results', '{name}', {_count_of(getattr(P, name.upper() + '_SQL'))}"
       for name, _ in P.ELEVEN_REPORTS])

CLAIMS_PARTITIONED_STORE_SQL = f"""WITH cur AS ({CURRENT_CLAIMS_SQL})
SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, count(*) AS rows FROM cur GROUP BY 1"""


def _filled_sql(table: str, source: str, columns: dict[str, str]) -> str:
    """One row per loaded table: its rows and its values that are not NULL."""
    return (f"SELECT '{table}' AS table_name, count(*) AS rows_loaded, "
            f"{' + '.join(f'count({expression})' for expression in columns.values())} AS filled FROM {source}")


_EXPORTED = {"claims": "c_claims", "patients": "c_patients", "subscribers": "c_subscribers", "group_subgroups": "c_bridge"}
_TEXT_OR_NULL = {name: [column.split()[0] for column in str(RAW_SCHEMAS[name]).split(", ")] for name in ("insurers", "hospitals", "diseases")}
LOAD_EXPORTED_FILES_SQL = CLEANED_VIEWS_SQL + "\nUNION ALL ".join(
    [_filled_sql({"subscribers": "subscriber", "group_subgroups": "group_subgroup"}.get(name, name), view,
                 {c: c for c in C.CLEANED_COLUMNS[name]}) for name, view in _EXPORTED.items()]
    + [_filled_sql(REFERENCE_TABLE_NAMES[name], name,
                   {c: f"CASE WHEN regexp_full_match({c}, '[0-9]+([.][0-9]+)?') THEN 1 END" if c == "premium_written"
                    else f"nullif(CAST({c} AS VARCHAR), '')" for c in columns}) for name, columns in _TEXT_OR_NULL.items()])
