"""Data-quality profiles: repeats, NULL counts, broken links, type violations and
rule-based quarantine. Each profile is one aggregate per table (no per-column
actions), unioned into a small result."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.functions.parse import is_amount_violation, is_date_violation
from claimwise.functions.text import MISSING_TEXT


def duplicate_profile(raw: DataFrame, key_columns: Iterable[str] | None = None,
                      table_name: str = "table") -> DataFrame:
    """One row: rows before and after dropping exact repeats (NULL equals NULL).

    One aggregation over the rows grouped by their content gives both counts:
    rows_before sums the group sizes, rows_after counts the groups. When the data
    promises that rows equal on ``key_columns`` are copies, grouping on those
    columns gives the same counts more cheaply.
    """
    keys = list(key_columns) if key_columns else raw.columns
    groups = raw.groupBy(*keys).agg(F.count("*").alias("__n"))
    return groups.agg(F.lit(table_name).alias("table_name"),
                      F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows_before"),
                      F.count("*").alias("rows_after"))


def null_profile(unfilled: DataFrame, table_name: str = "table") -> DataFrame:
    """NULL count per column before and after filling text with 'NA'.

    ``unfilled`` is a cleaned table just before its fill step. Filling only
    touches text columns, so ``nulls_after`` is 0 for text and equals
    ``nulls_before`` for every other type. One aggregate, then an unpivot.
    """
    text = {f.name for f in unfilled.schema.fields if f.dataType.typeName() == "string"}
    counts = unfilled.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in unfilled.columns])
    long = counts.unpivot([], unfilled.columns, "column_name", "nulls_before")
    after = F.when(F.col("column_name").isin(*text), F.lit(0)).otherwise(F.col("nulls_before")) \
        if text else F.col("nulls_before")
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("nulls_before").cast("bigint").alias("nulls_before"),
                       after.cast("bigint").alias("nulls_after"))


def link_integrity(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                   child_name: str, parent_name: str) -> DataFrame:
    """One row for one link: child rows, rows with a missing key (NULL or 'NA'), and
    rows whose key matches no parent key exactly.

    Child rows are first counted per key value, so the join moves one row per
    distinct key, and the parent side is reduced to its distinct keys (repeated
    parent keys change nothing).
    """
    per_key = child.groupBy(F.col(child_key).alias("__k")).agg(F.count("*").alias("__n"))
    parents = (parent.select(F.col(parent_key).alias("__k")).where(F.col("__k").isNotNull())
               .distinct().withColumn("__found", F.lit(True)))
    joined = per_key.join(parents, "__k", "left")
    key_text = F.col("__k").cast("string")
    missing = F.col("__k").isNull() | (key_text == MISSING_TEXT)
    return joined.agg(
        F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(missing, F.col("__n"))), F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce(F.sum(F.when(~missing & F.col("__found").isNull(), F.col("__n"))), F.lit(0))
        .cast("bigint").alias("orphans"))


def referential_integrity(tables: Mapping[str, DataFrame],
                          relationships: Iterable[tuple[str, str, str, str]]) -> DataFrame:
    """``link_integrity`` for every (child, child_key, parent, parent_key) link,
    named ``table.column``."""
    parts = [link_integrity(tables[c], ck, tables[p], pk, f"{c}.{ck}", f"{p}.{pk}")
             for c, ck, p, pk in relationships]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def type_violations(raw: DataFrame, checks: Mapping[str, str], table_name: str) -> DataFrame:
    """Per column of ``checks`` (column -> 'date' or 'amount'): rows checked and
    values that are present but will not convert. One aggregate per table."""
    tests = {"date": is_date_violation, "amount": is_amount_violation}
    aggs = [F.count("*").alias("__checked")]
    aggs += [F.count_if(tests[kind](F.col(c))).alias(c) for c, kind in checks.items()]
    counts = raw.agg(*aggs)
    long = counts.unpivot(["__checked"], list(checks), "column_name", "violations")
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("__checked").alias("checked"),
                       F.col("violations").cast("bigint").alias("violations"))


# Rules for cleaned claims, checked in order; a row takes the first it fails.
CLAIM_RULES: tuple[tuple[str, Callable[[], Column]], ...] = (
    ("missing_patient", lambda: F.col("patient_id").isNull()),
    ("bad_amount", lambda: F.col("claim_amount").isNull() | (F.col("claim_amount") < 0)),
    ("bad_date", lambda: F.col("claim_date").isNull()),
    ("future_date", lambda: F.col("claim_date") > F.to_date("received_at")),
    ("no_decision", lambda: F.col("claim_status") == MISSING_TEXT),
)


def first_failed_rule(rules=CLAIM_RULES) -> Column:
    expr = None
    for name, test in rules:
        expr = F.when(test(), name) if expr is None else expr.when(test(), name)
    return expr


def with_reason(claims: DataFrame, rules=CLAIM_RULES) -> DataFrame:
    """Adds ``reason``: the first rule the row fails, NULL when it passes all."""
    return claims.withColumn("reason", first_failed_rule(rules))
