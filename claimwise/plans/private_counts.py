"""Counts published so that nobody can tell whether any one patient is among them."""

from __future__ import annotations

import math
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.operators.current import path_exists
from claimwise.plans.inputs import Inputs
from claimwise.session import scratch_path

LEDGER = "publication string, epsilon double, published_at timestamp"


class BudgetSpent(RuntimeError):
    """Publishing again would reveal more about patients than was agreed."""


def spend(spark: SparkSession, ledger_dir: str, publication: str, epsilon: float, total: float) -> None:
    """Notes that ``publication`` spends ``epsilon``, before anything is published. Raises
    BudgetSpent if that would take the ledger beyond ``total``. One publisher at a time."""
    if not epsilon > 0:
        raise ValueError("epsilon must be positive")
    spent = spark.read.schema(LEDGER).json(ledger_dir).agg(F.sum("epsilon")).first()[0] if path_exists(spark, ledger_dir) else 0.0
    if (spent or 0.0) + epsilon > total * (1 + 1e-9):
        raise BudgetSpent(f"{spent} of {total} is spent; {publication} needs {epsilon}")
    entry = spark.createDataFrame([(publication, epsilon)], "publication string, epsilon double")
    entry.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").json(ledger_dir)


def geometric_noise(epsilon: float) -> int:
    """A whole number k with probability in proportion to exp(-epsilon * |k|): the difference
    of two geometric numbers, drawn from the system's secure source."""
    def draw() -> int:
        # 53 random bits, never 0.
        return math.floor(math.log((secrets.randbits(53) + 1) / (1 << 53)) / -epsilon)
    return draw() - draw()


def with_noise(counts: DataFrame, column: str, epsilon: float) -> DataFrame:
    """``counts`` with independent noise on each value of a bigint column. Evaluating the
    result twice gives two publications, so write it once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            noisy = [n + geometric_noise(epsilon) for n in batch[column].to_pylist()]
            yield batch.set_column(batch.schema.get_field_index(column), column, pa.array(noisy, pa.int64()))
    return counts.mapInArrow(run, counts.schema)


def patients_by_main_disease(current: DataFrame, diseases: DataFrame) -> DataFrame:
    """(disease_name, patients) for every listed disease. A patient counts once, for the
    disease with most of their claims; of several, the first by name."""
    listed = diseases.select(F.upper("disease_name").alias("disease_name")).distinct()
    claims = (current.where("patient_id is not null").select("patient_id", F.upper("disease_name").alias("disease_name"))
              .groupBy("patient_id", "disease_name").agg(F.count("*").alias("claims")).join(listed, "disease_name", "left_semi"))
    main = claims.groupBy("patient_id").agg(F.min(F.struct((-F.col("claims")).alias("order"), "disease_name")).alias("main"))
    counts = main.groupBy(F.col("main.disease_name").alias("disease_name")).agg(F.count("*").alias("patients"))
    return listed.join(counts, "disease_name", "left").select("disease_name", F.coalesce("patients", F.lit(0)).alias("patients"))


def private_claim_counts(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                         epsilon: float = 1.0, total_epsilon: float = 1.0) -> DataFrame:
    """How many patients claim mainly for each disease, with noise that hides each of them.

    A patient changes one count by one, so the noise makes any result at most exp(epsilon)
    times likelier with than without them. ``<output_dir>/ledger`` has what was spent; once
    ``total_epsilon`` is, BudgetSpent is raised. Keep one output_dir for all publications
    about the same patients.
    """
    out = output_dir or scratch_path(spark, "private-counts")
    counts = patients_by_main_disease(Inputs(spark, input_dir).current_claims, Inputs(spark, input_dir).diseases)
    published = scratch_path(spark, "published-counts") if output_dir is None else f"{out}/counts-{secrets.token_hex(6)}"
    spend(spark, f"{out}/ledger", published, epsilon, total_epsilon)
    with_noise(counts, "patients", epsilon).write.parquet(published)
    return spark.read.schema(counts.schema).parquet(published)
