"""Model jobs: claim segmentation and fraud-probability training and scoring."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import models
from claimflow.operators.backtest import backtest_rules, greatest_distance
from claimflow.plans.star import silver_claims
from claimflow.session import shared_dir, work_path
from claimflow.sources import files
from claimflow.sources.tables import read_table


YEAR_ENDS = (date(2023, 12, 31), date(2024, 12, 31), date(2025, 12, 31))


def kmeans_claim_segments(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Five claim segments on amount, handling time and policy age."""
    return models.kmeans_segments(silver_claims(spark, base), k=k)


def model_dir(spark: SparkSession, base: str) -> str:
    """Where the fraud model trained on data folder ``base`` is kept."""
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/claimflow/models/fraud_{tag}"


def _labelled_features(spark: SparkSession, base: str, cutoffs: Sequence[date] = ()) -> DataFrame:
    features = models.claim_features(silver_claims(spark, base), read_table(spark, base, "policyholders"))
    labels = models.latest_review_labels(read_table(spark, base, "fraud_reviews"), cutoffs)
    return features.join(labels, "claim_id").withColumn(
        "in_holdout", models.holdout_flag(F.col("claim_id"))
    )


def _train(spark: SparkSession, base: str, model_path: str) -> tuple[PipelineModel, DataFrame, dict]:
    """The saved model, the labelled claims with their features, and the holdout metrics."""
    data = _labelled_features(spark, base).checkpoint()
    model = models.fraud_pipeline().fit(data.filter(~F.col("in_holdout")))
    model.write().overwrite().save(f"{model_path}/model")
    holdout = models.fraud_probability(model, data.filter(F.col("in_holdout")))
    metrics = {
        "holdout_auc": models.area_under_roc(holdout, "fraud_probability"),
        "rule_score_auc": models.area_under_roc(holdout, "risk_score"),
    }
    files.write_text(spark, f"{model_path}/metrics.json", json.dumps(metrics), overwrite=True)
    return model, data, metrics


def train_fraud_model(spark: SparkSession, base: str, model_path: str | None = None) -> dict:
    """Fit the fraud classifier on the non-holdout labelled claims, save it and record
    the holdout areas under the ROC curve of the model and of the rule-based score."""
    model_path = model_path or model_dir(spark, base)
    return {"model_path": model_path, **_train(spark, base, model_path)[2]}


def fraud_model_training(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Train, save and report: one row per labelled claim with label, holdout flag and
    fraud probability."""
    model, data, _ = _train(spark, base, model_path or model_dir(spark, base))
    return models.fraud_probability(model, data).select("claim_id", "label", "in_holdout", "fraud_probability")


def fraud_model_scoring_drift(spark: SparkSession, base: str, out: str | None = None,
                              cutoffs: Sequence[date] = YEAR_ENDS) -> DataFrame:
    """Train a model version for each of ``cutoffs`` and for the date of the last review, and compare
    how they score the holdout.

    Versions differ only in their labels: those of reviews up to the cutoff. One whose labels are all
    equal is left out. Models and a summary, ``versions``, are saved below ``out``; returned is a row
    for each version and holdout claim.
    """
    out = out or work_path(spark, "fraud_model_versions")
    last = read_table(spark, base, "fraud_reviews").agg(F.max("review_date")).first()[0]
    cutoffs = sorted({*cutoffs, last} - {None})
    data = _labelled_features(spark, base, cutoffs).checkpoint()
    scored, versions = data.where("in_holdout"), []
    for i, cutoff in enumerate(cutoffs):
        known = data.where(f"NOT in_holdout AND label_{i} IS NOT NULL").withColumn("label", F.col(f"label_{i}"))
        if known.select("label").distinct().count() < 2:
            continue
        model = models.fraud_pipeline().fit(known)
        model.write().overwrite().save(f"{out}/model_{cutoff}")
        scored = models.fraud_probability(model, scored).withColumnRenamed("fraud_probability", f"score_{i}")
        scored = scored.drop("features", "rawPrediction", "probability", "prediction")
        versions.append((i, cutoff))
    scored = scored.checkpoint()
    rows, summary, before = [], [], None
    for i, cutoff in versions:
        drift = None if before is None else greatest_distance(scored, f"score_{i}", before)
        previous = F.lit(None) if before is None else F.col(before)
        rows.append(F.struct(
            F.lit(cutoff).alias("model_cutoff"), F.col(f"score_{i}").alias("fraud_probability"),
            previous.cast("double").alias("previous_probability"), F.lit(drift).cast("double").alias("drift"),
        ))
        summary.append((cutoff, models.area_under_roc(scored, f"score_{i}"), drift))
        before = f"score_{i}"
    spark.createDataFrame(summary, "model_cutoff date, holdout_auc double, drift double").write.mode("overwrite").parquet(f"{out}/versions")
    empty = F.array().cast("array<struct<model_cutoff: date, fraud_probability: double, previous_probability: double, drift: double>>")
    result = scored.select("claim_id", "label", F.explode(F.array(*rows) if rows else empty).alias("v"))
    return result.select("v.model_cutoff", "claim_id", "label", "v.fraud_probability", "v.previous_probability", "v.drift")


def risk_rule_backtest(spark: SparkSession, base: str) -> DataFrame:
    """How well each risk rule picks out claims that investigation found to be fraud."""
    return backtest_rules(read_table(spark, base, "risk_rules"), silver_claims(spark, base), read_table(spark, base, "fraud_reviews"))


def fraud_model_scoring(spark: SparkSession, base: str, model_path: str | None = None,
                        out: str | None = None) -> DataFrame:
    """Score every claim of the fact table with the saved model (trained first when none
    is saved) and write the scored table."""
    model_path = model_path or model_dir(spark, base)
    if not files.exists(spark, f"{model_path}/model"):
        train_fraud_model(spark, base, model_path)
    model = PipelineModel.load(f"{model_path}/model")
    features = models.claim_features(silver_claims(spark, base), read_table(spark, base, "policyholders"))
    scored = models.fraud_probability(model, features)
    result = scored.select("claim_id", "fraud_probability", F.col("risk_score").cast("int"))
    out = out or work_path(spark, "fraud_scores")
    result.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
