"""Claim rejection model: learn from decided claims, score the undecided ones.

A Spark ML pipeline (claim-type one-hot encoding, feature assembly, scaling and
a logistic regression) is trained on decided current claims; claims whose
claim_id is divisible by 5 are held out to measure the area under the ROC curve.
Training and scoring are distributed; only the fitted coefficients live on the
driver.
"""

from __future__ import annotations

import logging
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.models.features import NUMERIC_CLAIM_FEATURES, claim_features
from claimwise.plans.inputs import Inputs
from claimwise.session import scratch_path

log = logging.getLogger("claimwise")


def labelled(features: DataFrame) -> DataFrame:
    """Adds ``label``: 1 for REJECTED, 0 for ACCEPTED, NULL when undecided."""
    return features.withColumn(
        "label", F.when(F.col("claim_status") == "REJECTED", 1.0)
                  .when(F.col("claim_status") == "ACCEPTED", 0.0))


def rejection_pipeline(max_iter: int = 30, reg: float = 0.001) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="claim_type", outputCol="type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_idx"], outputCols=["type_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC_CLAIM_FEATURES, "type_vec"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                           regParam=reg),
    ])


def train_and_score(features: DataFrame, model_dir: str, holdout_mod: int = 5,
                    report: dict | None = None) -> DataFrame:
    """Fit on decided claims outside the holdout, save the model to ``model_dir``,
    report the holdout AUC, and return (claim_id, p_rejected) for holdout and
    undecided claims."""
    data = labelled(features).persist(StorageLevel.MEMORY_AND_DISK)
    holdout = F.col("claim_id") % holdout_mod == 0
    train = data.where(F.col("label").isNotNull() & ~holdout)
    model = rejection_pipeline().fit(train)
    model.write().overwrite().save(model_dir)
    scored = PipelineModel.load(model_dir).transform(
        data.where(F.col("label").isNull() | holdout))
    scored = scored.withColumn("p_rejected", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_rejected", labelCol="label",
                                        metricName="areaUnderROC").evaluate(
        scored.where(F.col("label").isNotNull() & holdout))
    log.info("claim rejection model: holdout AUC %.4f, saved to %s", auc, model_dir)
    if report is not None:
        report.update({"holdout_auc": auc, "model_dir": model_dir})
    out = scored.select("claim_id", "p_rejected").checkpoint(eager=True)
    data.unpersist()
    return out


def claim_rejection_model(spark: SparkSession, input_dir: str, model_dir: str | None = None,
                          report: dict | None = None) -> DataFrame:
    t = Inputs(spark, input_dir)
    features = claim_features(t.current_claims, t.patients, t.subscribers)
    out = model_dir or os.path.join(scratch_path(spark, "rejection_model"), "model")
    return train_and_score(features, out, report=report)
