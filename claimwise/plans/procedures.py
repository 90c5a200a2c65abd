"""What hospital visits show about procedures: their usual orders, and what hospitals charge."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.text import is_present
from claimwise.operators.cleaning import clean_encounters
from claimwise.operators.effects import two_way_effects
from claimwise.plans.inputs import Inputs


def hospital_price_level(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many times as dear each hospital is as usual for the same procedures."""
    visits = clean_encounters(Inputs(spark, input_dir).raw("encounters"))
    visits = visits.where(is_present("hospital_id") & is_present("procedure_name") & (F.col("total_charges") > 0))
    charged = visits.select("hospital_id", F.upper("procedure_name").alias("procedure"),
                            F.log(F.col("total_charges").cast("double")).alias("charge"))
    effects = two_way_effects(charged, "hospital_id", "procedure", "charge")
    return effects.select("hospital_id", F.col("n").alias("visits"), F.exp("effect").alias("price_level"))


def care_pathways(spark: SparkSession, input_dir: str, share: float = 0.01, least: int = 10) -> DataFrame:
    """The orders of two or more procedures that many patients go through.

    A patient follows a pathway if each of its procedures came on a later date than the one
    before, whatever lay between. Pathways of any length are found that ``share`` of the
    patients follow, and at least ``least`` patients.
    """
    visits = clean_encounters(Inputs(spark, input_dir).raw("encounters"))
    visits = visits.where(is_present("procedure_name") & F.col("patient_id").isNotNull() & F.col("procedure_date").isNotNull())
    # A patient's history is bounded by the calendar and the list of procedures.
    days = visits.groupBy("patient_id", "procedure_date").agg(F.sort_array(F.collect_set(F.upper("procedure_name"))).alias("done"))
    histories = (days.groupBy("patient_id").agg(F.sort_array(F.collect_list(F.struct("procedure_date", "done"))).alias("days"))
                 .select(F.col("days.done").alias("sequence")).checkpoint())
    patients = histories.count()
    needed = max(least, math.ceil(Fraction(str(share)) * patients), 1)
    if needed > patients:
        return spark.createDataFrame([], "pathway array<string>, patients bigint")
    # The miner rounds the share up to a number of patients.
    miner = PrefixSpan(minSupport=(needed - 0.5) / patients, maxPatternLength=(1 << 31) - 1, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(histories)
    single = F.forall("sequence", lambda done: F.size(done) == 1)
    return found.where(single & (F.size("sequence") > 1)).select(F.flatten("sequence").alias("pathway"), F.col("freq").alias("patients"))
