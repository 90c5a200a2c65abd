"""Claimed amounts over any span of months, answered from stored monthly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.dates import month_start
from claimwise.operators.current import path_exists
from claimwise.plans.inputs import Inputs
from claimwise.session import scratch_path
from claimwise.sources.files import write_parquet

#: Size of a sketch. Its ranks are then off by about 0.1% of the claims, also after merging.
SKETCH_SIZE = 4096
SUMMARIES = "claims bigint, content decimal(38,0), amounts binary, month date"


def renew_month_summaries(current: DataFrame, store_dir: str) -> list[str]:
    """Brings the store up to date with the current claims and returns the months renewed.

    ``store_dir`` has one summary per month of arrival: the number of claims, a checksum of
    their ids and amounts, and a mergeable sketch of the amounts. Only months whose checksum
    has changed are read in full and written again; a month that has lost all its claims
    keeps a summary of none.
    """
    spark = current.sparkSession
    dated = current.where("claim_amount is not null").select(month_start("received_at").alias("month"), "claim_id", "claim_amount")
    checksum = F.sum(F.xxhash64("claim_id", "claim_amount").cast("decimal(38,0)"))
    now = dated.groupBy("month").agg(F.count("*").alias("claims"), checksum.alias("content"))
    known = month_summaries(spark, store_dir).select("month", F.col("claims").alias("_n"), F.col("content").alias("_c"))
    same = F.col("claims").eqNullSafe(F.col("_n")) & F.col("content").eqNullSafe(F.col("_c"))
    changed = now.join(known, "month", "full").where(~same & ~(F.col("claims").isNull() & (F.col("_n") == 0)))
    months = [r.month for r in changed.select("month").collect()]  # one row per month
    if months:
        fresh = dated.where(F.col("month").isin(months)).groupBy("month").agg(
            F.count("*").alias("claims"), checksum.alias("content"),
            F.kll_sketch_agg_double(F.col("claim_amount").cast("double"), SKETCH_SIZE).alias("amounts"))
        wanted = spark.createDataFrame([(m,) for m in months], "month date")
        write_parquet(wanted.join(fresh, "month", "left").select(F.coalesce("claims", F.lit(0)).alias("claims"), "content", "amounts", "month"),
                      store_dir, partition_by=("month",))
    return sorted(map(str, months))


def month_summaries(spark: SparkSession, store_dir: str) -> DataFrame:
    if not path_exists(spark, store_dir):
        return spark.createDataFrame([], SUMMARIES)
    return spark.read.schema(SUMMARIES).parquet(store_dir)


def quantiles_of_all_spans(summaries: DataFrame) -> DataFrame:
    """(first_month, last_month, claims, median, p95) of every span of months whose ends have
    claims, from the summaries alone."""
    summaries = summaries.where("claims > 0")
    ends = summaries.select("month")
    spans = ends.select(F.col("month").alias("first_month")).join(
        ends.select(F.col("month").alias("last_month")), F.col("first_month") <= F.col("last_month"))
    merged = (spans.join(summaries, F.col("month").between(F.col("first_month"), F.col("last_month")))
              .groupBy("first_month", "last_month")
              .agg(F.sum("claims").alias("claims"), F.kll_merge_agg_double("amounts", SKETCH_SIZE).alias("amounts")))
    return merged.select("first_month", "last_month", "claims", *[
        F.kll_sketch_get_quantile_double("amounts", F.lit(q)).alias(name) for name, q in (("median", 0.5), ("p95", 0.95))])


def cost_quantiles_any_period(spark: SparkSession, input_dir: str, store_dir: str | None = None) -> DataFrame:
    """Median and 95th percentile of claimed amounts for every span of months."""
    store = store_dir or scratch_path(spark, "claim-month-summaries")
    renew_month_summaries(Inputs(spark, input_dir).current_claims, store)
    return quantiles_of_all_spans(month_summaries(spark, store))
