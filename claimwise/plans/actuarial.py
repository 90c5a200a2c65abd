"""Reserves for claims that have happened but are not reported yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.functions.dates import month_start
from claimwise.operators.cleaning import typed_claims
from claimwise.plans.cleaning import CLEANED_VIEWS_SQL
from claimwise.plans.inputs import Inputs

AS_OF = "2025-01-01"
MONTHS = 12


def claims_reserve_estimate(spark: SparkSession, input_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per service month of the year before ``as_of`` (the first of a month): the amount
    reported so far, the amount expected in the end, and the reserve between them.

    Chain ladder: the growth from each month of delay to the next is learned from the
    service months old enough to show it, then applied to the younger ones. Claims are
    added up per month and delay first, so all later steps work on twelve rows.
    """
    start = dt.date.fromisoformat(as_of)
    records = typed_claims(Inputs(spark, input_dir).raw("claims")).where(F.col("received_at") < F.lit(as_of).cast("timestamp_ntz"))
    # Repeated records change neither the latest version nor the first arrival.
    latest = lambda value: F.max_by(value, "received_at")
    claims = (records.groupBy("claim_id")
              .agg(latest("claim_amount").alias("amount"), latest("claim_date").alias("day"),
                   latest(F.col("claim_status") == "REJECTED").alias("rejected"), F.min("received_at").alias("first_at"))
              .where("not rejected and amount is not null and day is not null"))
    months_between = lambda later, earlier: ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier))
    lag = F.greatest(months_between("first_at", "day"), F.lit(0))
    by_month = claims.groupBy(month_start("day").alias("month")).agg(*(
        F.sum(F.when(lag <= k, F.col("amount"))).alias(f"c{k}") for k in range(MONTHS)))

    age = months_between(F.lit(start), "month") - 1
    months = (spark.range(1, MONTHS + 1).select(F.add_months(F.lit(start), -F.col("id").cast("int")).alias("month"))
              .join(by_month, "month", "left").withColumn("age", age)
              .withColumns({f"c{k}": F.coalesce(f"c{k}", F.lit(0)).cast("decimal(28,2)") for k in range(MONTHS)}))
    year = Window.partitionBy(F.lit(1))

    def growth(k: int):
        before, after = (F.sum(F.when(F.col("age") > k, F.col(f"c{j}"))).over(year).cast("double") for j in (k, k + 1))
        return F.when(before != 0, after / before).otherwise(1.0)

    reported = F.array(*(f"c{k}" for k in range(MONTHS)))[F.col("age")]
    still_to_come = F.slice("growth", F.col("age") + 1, MONTHS - 1 - F.col("age"))
    return (months.select("month", "age", reported.alias("reported"), F.array(*map(growth, range(MONTHS - 1))).alias("growth"))
            .withColumn("expected", F.col("reported").cast("double") * F.aggregate(still_to_come, F.lit(1.0), lambda x, y: x * y))
            .select("month", "reported", "expected", (F.col("expected") - F.col("reported").cast("double")).alias("reserve")))


CLAIMS_RESERVE_ESTIMATE_SQL = CLEANED_VIEWS_SQL + """, versions AS (
  SELECT *, min(received_at) OVER (PARTITION BY claim_id) AS first_at,
         row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC) AS newest
  FROM c_claims WHERE received_at < TIMESTAMP '2025-01-01'),
x AS (
  SELECT CAST(date_trunc('month', claim_date) AS DATE) AS m, claim_amount,
         greatest(date_diff('month', claim_date, CAST(first_at AS DATE)), 0) AS lag
  FROM versions WHERE newest = 1 AND claim_status <> 'REJECTED' AND claim_amount IS NOT NULL AND claim_date IS NOT NULL),
c AS (
  SELECT CAST(DATE '2024-01-01' + to_months(CAST(i AS INT)) AS DATE) AS month, 11 - i AS age, k,
         coalesce((SELECT sum(claim_amount) FROM x WHERE lag <= k AND m = DATE '2024-01-01' + to_months(CAST(i AS INT))), 0) AS total
  FROM range(12) a(i), range(12) b(k)),
f AS (
  SELECT a.k, CASE WHEN sum(a.total) = 0 THEN 1 ELSE CAST(sum(b.total) AS DOUBLE) / CAST(sum(a.total) AS DOUBLE) END AS growth
  FROM c a JOIN c b ON b.month = a.month AND b.k = a.k + 1 WHERE a.age > a.k GROUP BY a.k),
e AS (
  SELECT month, CAST(total AS DECIMAL(28,2)) AS reported,
         CAST(total AS DOUBLE) * coalesce((SELECT product(growth) FROM f WHERE f.k >= c.age), 1) AS expected
  FROM c WHERE k = age)
SELECT month, reported, expected, expected - CAST(reported AS DOUBLE) AS reserve FROM e"""
