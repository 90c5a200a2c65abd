"""Expected claimed amount per patient, by credibility.

A patient's own record counts the more, the more patients differ from each other
beyond chance. Claim frequency and mean amount are weighted in this way apart, as a
few large amounts say little about the next ones while frequent claimants stay so.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.operators.cleaning import typed_claims
from claimwise.plans.inputs import Inputs


def forecast_amounts(history: DataFrame, share: float) -> DataFrame:
    """(patient_id, forecast) from each patient's past ``claims`` (0 if none), ``total``
    amount and sum of ``squares``; ``share`` is the coming period over the past one."""
    n, total = F.col("claims"), F.col("total")
    s = history.agg(
        F.avg(n).alias("mean"), F.var_pop(n).alias("spread"), F.sum(n).alias("claims"), F.count_if(n > 0).alias("claimants"),
        F.sum(total).alias("total"), F.sum("squares").alias("squares"), F.sum(n * n).alias("claims_squared"),
        F.sum(F.when(n > 0, total * total / n)).alias("explained")).first()
    if not s["claims"]:
        return history.select("patient_id", F.lit(0.0).alias("forecast"))
    # Counts of equal patients would vary by chance as much as their mean.
    own_frequency = max(0.0, 1 - s["mean"] / s["spread"]) if s["spread"] else 0.0
    frequency = own_frequency * n + (1 - own_frequency) * s["mean"]
    mean = s["total"] / s["claims"]
    within = max(0.0, s["squares"] - s["explained"]) / max(1, s["claims"] - s["claimants"])
    between = (s["explained"] - mean * s["total"] - (s["claimants"] - 1) * within) / max(
        1.0, s["claims"] - s["claims_squared"] / s["claims"])
    amount = F.lit(mean)
    if between > 0:
        amount = (total + within / between * mean) / (n + within / between)
        amount = F.when(n > 0, amount).otherwise(mean)
    return history.select("patient_id", (frequency * amount * share).alias("forecast"))


def patient_cost_forecast(spark: SparkSession, input_dir: str, as_of: str = "2024-10-01",
                          until: str = "2025-01-01") -> DataFrame:
    """Predicted claimed amount of every patient from ``as_of`` until ``until``, learned
    only from records that arrived before ``as_of``; claims count as first stated."""
    t = Inputs(spark, input_dir)
    first = lambda column: F.min_by(column, "received_at").alias(column)
    claims = (typed_claims(t.raw("claims")).where(F.col("received_at") < F.lit(as_of).cast("timestamp_ntz"))
              .groupBy("claim_id").agg(first("patient_id"), first("claim_amount"), F.min("received_at").alias("received_at")))
    amount = F.coalesce(F.col("claim_amount").cast("double"), F.lit(0.0))
    past = claims.groupBy("patient_id").agg(F.count("*").alias("claims"), F.sum(amount).alias("total"),
                                            F.sum(amount * amount).alias("squares"), F.min("received_at").alias("since"))
    patients = t.raw("patients").select(F.col("patient_id").cast("bigint")).where("patient_id is not null").distinct()
    history = (patients.join(past, "patient_id", "left")
               .fillna({"claims": 0, "total": 0.0, "squares": 0.0}).checkpoint(eager=True))
    start, end = dt.datetime.fromisoformat(as_of), dt.datetime.fromisoformat(until)
    since = history.agg(F.min("since")).first()[0]
    share = (end - start) / max(start - since, dt.timedelta(days=1)) if since else 0.0
    return forecast_amounts(history, share)
