"""How long and how completely subscribers are covered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.functions.dates import as_date_literal
from claimwise.functions.parse import to_iso_date
from claimwise.functions.text import MISSING_TEXT, clean_text
from claimwise.plans.cleaning import CLEANED_VIEWS_SQL
from claimwise.plans.inputs import Inputs
from claimwise.session import scratch_path
from claimwise.sources.files import write_parquet


def policy_versions(raw: DataFrame) -> DataFrame:
    """(sub_id, eff_date, term_date, subgrp_id) from recorded policy changes: of the entries
    of a subscriber that start on the same day the last recorded one; entries without a
    start are left out."""
    typed = raw.select(clean_text("sub_id").alias("sub_id"), "recorded_at", to_iso_date(clean_text("eff_date")).alias("eff_date"),
                       to_iso_date(clean_text("term_date")).alias("term_date"), clean_text("subgrp_id").alias("subgrp_id"))
    last = F.max_by(F.struct("term_date", "subgrp_id"), "recorded_at").alias("last")
    return (typed.where("eff_date is not null").groupBy("sub_id", "eff_date").agg(last)
            .select("sub_id", "eff_date", "last.term_date", "last.subgrp_id"))


def coverage_runs(periods: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """(key, kind, first_day, last_day) of the longest runs of days that several periods
    cover (``overlap``), or none although days before and after are covered (``gap``).

    A sweep over the days on which periods start or have ended: the running sum is the
    number of periods in force. Both ends of a period belong to it; one without an end
    never stops. A key has one row per such day at most, however many periods it has.
    """
    periods = periods.where(F.col(end).isNull() | (F.col(end) >= F.col(start)))
    steps = (periods.select(key, F.col(start).alias("day"), F.lit(1).alias("step"))
             .union(periods.where(F.col(end).isNotNull()).select(key, F.date_add(end, 1), F.lit(-1)))
             .groupBy(key, "day").agg(F.sum("step").alias("step")))
    days = Window.partitionBy(key).orderBy("day")
    in_force = F.sum("step").over(days)
    kind = F.when(in_force > 1, "overlap").when(in_force == 0, "gap").otherwise("covered")
    runs = steps.withColumn("kind", kind).withColumn("before", F.lag("kind").over(days))
    runs = runs.where(F.col("before").isNull() | (F.col("before") != F.col("kind")))
    runs = runs.withColumn("last_day", F.date_sub(F.lead("day").over(days), 1))
    return (runs.where((F.col("kind") == "overlap") | ((F.col("kind") == "gap") & F.col("last_day").isNotNull()))
            .select(key, "kind", F.col("day").alias("first_day"), "last_day"))


def coverage_gaps_and_overlaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Periods in which a subscriber had no cover between policies, or several at once."""
    versions = policy_versions(Inputs(spark, input_dir).raw("policy_changes"))
    return coverage_runs(versions, "sub_id", "eff_date", "term_date")


def policy_lapse_curve(spark: SparkSession, input_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """The share of each plan's policies still held after any number of days.

    A Kaplan-Meier estimate: a policy that is still running on ``as_of`` counts as held up
    to its present age and says nothing about later ones.
    """
    today = as_date_literal(as_of)
    policies = (Inputs(spark, input_dir).subscribers.groupBy("sub_id", "subgrp_id", "eff_date")
                .agg(F.when(F.count_if(F.col("term_date").isNull()) == 0, F.max("term_date")).alias("term_date"))
                .where((F.col("eff_date") <= today) & (F.col("term_date").isNull() | (F.col("term_date") >= F.col("eff_date")))))
    lapsed = F.coalesce(F.col("term_date") < today, F.lit(False))
    ages = (policies.withColumn("days", F.datediff(F.when(lapsed, F.col("term_date")).otherwise(today), "eff_date"))
            .groupBy("subgrp_id", "days").agg(F.count("*").alias("policies"), F.count_if(lapsed).alias("lapsed")))
    # One row per plan and age, so a plan's window is bounded by the calendar.
    by_age = Window.partitionBy("subgrp_id").orderBy("days")
    older = Window.partitionBy("subgrp_id").orderBy(F.desc("days"))
    curve = ages.withColumn("at_risk", F.sum("policies").over(older))
    curve = curve.withColumn("surviving", F.product(1 - F.col("lapsed") / F.col("at_risk")).over(by_age))
    return curve.where("lapsed > 0").select("subgrp_id", "days", "at_risk", "lapsed", "surviving")


def premium_invoices(spark: SparkSession, input_dir: str, output_dir: str | None = None, year: int = 2024) -> DataFrame:
    """Bill every subscriber the monthly premium of the plan they hold on the first day of
    each month of ``year``.

    A policy is in force from its start to its end, or to the day before the subscriber's
    next one starts. Invoices are stored by month, and billing a year again replaces those
    of its months.
    """
    t = Inputs(spark, input_dir)
    versions = policy_versions(t.raw("policy_changes"))
    # One row per subscriber and start, so a window is bounded by the calendar.
    following = F.lead("eff_date").over(Window.partitionBy("sub_id").orderBy("eff_date"))
    last_day = F.least(F.coalesce("term_date", F.lit("9999-12-31").cast("date")), F.coalesce(F.date_sub(following, 1), F.lit("9999-12-31").cast("date")))
    months = F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(1)), F.expr("interval 1 month"))
    billed = (versions.withColumn("last_day", last_day).withColumn("invoice_month", F.explode(months))
              .where(F.col("invoice_month").between(F.col("eff_date"), F.col("last_day"))))
    premiums = t.subgroups.select("subgrp_id", F.col("monthly_premium").cast("decimal(18,2)").alias("amount"))
    invoices = (billed.withColumn("subgrp_id", F.coalesce("subgrp_id", F.lit(MISSING_TEXT)))
                .join(premiums, "subgrp_id", "left").select("sub_id", "subgrp_id", "amount", "invoice_month"))
    out = output_dir or scratch_path(spark, "premium-invoices")
    write_parquet(invoices, out, partition_by=("invoice_month",))
    stored = spark.read.schema(invoices.schema).parquet(out).where(F.year("invoice_month") == year)
    return stored.select("sub_id", "invoice_month", "subgrp_id", "amount")


# ---------------------------------------------------------------- SQL statements

POLICY_LAPSE_CURVE_SQL = CLEANED_VIEWS_SQL + """, p AS (
  SELECT sub_id, subgrp_id, eff_date, CASE WHEN count(*) = count(term_date) THEN max(term_date) END AS term_date
  FROM c_subscribers GROUP BY ALL),
q AS (SELECT subgrp_id, coalesce(term_date < DATE '2025-01-01', false) AS gone,
        CASE WHEN term_date < DATE '2025-01-01' THEN term_date ELSE DATE '2025-01-01' END - eff_date AS days
      FROM p WHERE eff_date <= DATE '2025-01-01' AND (term_date IS NULL OR term_date >= eff_date)),
a AS (SELECT subgrp_id, days, count(*) FILTER (gone) AS lapsed,
        (SELECT count(*) FROM q r WHERE r.subgrp_id = q.subgrp_id AND r.days >= q.days) AS at_risk
      FROM q GROUP BY subgrp_id, days)
SELECT subgrp_id, days, at_risk, lapsed,
  product(1 - lapsed / at_risk) OVER (PARTITION BY subgrp_id ORDER BY days) AS surviving
FROM a WHERE lapsed > 0"""
