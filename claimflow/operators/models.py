"""Models over enriched claims: k-means claim segments and a fraud classifier.

Both train with Spark ML on distributed DataFrames; the driver only ever holds model
parameters (k centroids, a tree ensemble), never rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.cleaning import dedup_by_key
from claimflow.sources.tables import saved

SEGMENT_FEATURES = ["c_log_amount", "c_processing_days", "c_policy_age_days"]


def segment_features(silver: DataFrame) -> DataFrame:
    """ln(amount), processing days and policy age of claims with a positive amount and
    both durations, each standardised by its population mean and deviation. The three values
    are stored once, so that neither these figures nor later reads enrich the claims again."""
    rows = saved(silver.filter(
        (F.col("claim_amount") > 0)
        & F.col("processing_time_days").isNotNull()
        & F.col("policy_age_days").isNotNull()
    ).select(
        F.ln(F.col("claim_amount").cast("double")).alias("x0"),
        F.col("processing_time_days").cast("double").alias("x1"),
        F.col("policy_age_days").cast("double").alias("x2"),
    ), "segment_values")
    stats = rows.agg(
        *[F.avg(f"x{i}").alias(f"m{i}") for i in range(3)],
        *[F.stddev_pop(f"x{i}").alias(f"s{i}") for i in range(3)],
    ).first()
    cols = []
    for i in range(3):
        sd = stats[f"s{i}"] or 0.0
        mean = stats[f"m{i}"] or 0.0
        scaled = (F.col(f"x{i}") - F.lit(mean)) / F.lit(sd) if sd > 0 else F.lit(0.0)
        cols.append(scaled.alias(f"f{i}"))
    return rows.select(*cols)


def _distances(centers: list[tuple[float, float, float]]) -> list[Column]:
    return [
        sum((F.col(f"f{j}") - F.lit(c[j])) * (F.col(f"f{j}") - F.lit(c[j])) for j in range(3))
        for c in centers
    ]


def _nearest(centers: list[tuple[float, float, float]]) -> Column:
    """Squared distance to the nearest centre."""
    return F.least(*_distances(centers))


def _assign(centers: list[tuple[float, float, float]]) -> Column:
    """Index of the nearest centre (squared Euclidean), ties to the smaller index."""
    nearest = _nearest(centers)
    expr = None
    for i, d in enumerate(_distances(centers)):
        expr = F.when(d == nearest, F.lit(i)) if expr is None else expr.when(d == nearest, F.lit(i))
    return expr


def _centroids(points: DataFrame, centers) -> DataFrame:
    return points.groupBy(_assign(centers).alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("size"), F.sum(_nearest(centers)).alias("distance"),
        *[F.avg(f"f{j}").alias(f"a{j}") for j in range(3)]
    )


def kmeans_segments(silver: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """k clusters at a fixed point of Lloyd's algorithm: every point's nearest centroid
    (ties to the smaller id) yields these sizes, each centroid is the mean of its points
    and no cluster is empty.

    Spark ML's k-means|| gives the start; Lloyd rounds (one distributed aggregation each)
    then run until the total distance stops falling.
    """
    points = segment_features(silver)
    assembled = VectorAssembler(inputCols=["f0", "f1", "f2"], outputCol="v").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="v", maxIter=50, tol=0.0).fit(assembled)
    centers = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    least = float("inf")
    while True:
        rows = {r["cluster_id"]: r for r in _centroids(points, centers).collect()}
        new = []
        for i, c in enumerate(centers):
            if i in rows:
                new.append(tuple(float(rows[i][f"a{j}"]) for j in range(3)))
            else:
                # An empty cluster restarts at the point farthest from its centroid.
                far = points.orderBy(
                    F.desc(sum((F.col(f"f{j}") - F.lit(c[j])) ** 2 for j in range(3)))
                ).first()
                new.append(tuple(float(far[f"f{j}"]) for j in range(3)))
        total = sum(r["distance"] for r in rows.values())
        if len(rows) == len(centers) and (new == centers or total >= least):
            break
        centers, least = new, total
    result = _centroids(points, centers)
    return result.select(
        F.col("cluster_id").cast("int").alias("cluster_id"),
        F.col("size").cast("long").alias("size"),
        *[F.col(f"a{j}").alias(name) for j, name in enumerate(SEGMENT_FEATURES)],
    )


# ------------------------------------------------------------------------ fraud model

NUMERIC_FEATURES = [
    "risk_score", "log_amount", "large_amount", "new_policy", "frequent_claimant",
    "log_policy_age", "log_claims_last_12m", "processing_time_days", "is_amount_missing",
    "customer_age", "log_tenure",
]


def latest_review_labels(reviews: DataFrame, cutoffs: Sequence[date] = ()) -> DataFrame:
    """``label``: is_fraud of each claim's latest review (greatest review_date, then review_id), and
    ``label_0`` and so on: the same from reviews dated up to each of ``cutoffs``, else NULL."""
    review = F.struct("review_date", "review_id", "is_fraud")
    latest = [F.max(review), *(F.max(F.when(F.col("review_date") <= F.lit(day), review)) for day in cutoffs)]
    names = ["label", *(f"label_{i}" for i in range(len(cutoffs)))]
    best = reviews.groupBy("claim_id").agg(*(value.alias(name) for name, value in zip(names, latest)))
    return best.select("claim_id", *(F.col(f"{name}.is_fraud").cast("int").alias(name) for name in names))


def claim_features(silver: DataFrame, policyholders: DataFrame) -> DataFrame:
    """One feature row per claim_id from its silver rows and its owner's policyholder
    row (one row per customer, chosen repeatably). Missing values become 0."""
    per_claim = silver.groupBy("claim_id").agg(
        F.max(F.ln(F.greatest(F.col("claim_amount").cast("double"), F.lit(0.01)))).alias("log_amount"),
        F.min("policy_age_days").alias("policy_age_days"),
        F.max("processing_time_days").alias("processing_time_days"),
        F.max("claims_last_12m").alias("claims_last_12m"),
        F.max("risk_score").alias("risk_score"),
        F.max(F.col("is_amount_missing").cast("int")).alias("is_amount_missing"),
        F.max("customer_id").alias("customer_id"),
    )
    owners = dedup_by_key(policyholders, ["customer_id"]).select(
        "customer_id", "customer_age", "customer_tenure_days"
    )
    j = per_claim.join(owners, "customer_id", "left")
    age = F.col("policy_age_days")
    derived = {
        "risk_score": F.col("risk_score"),
        "log_amount": F.col("log_amount"),
        "large_amount": (F.col("log_amount") > F.log(F.lit(10000.0))).cast("double"),
        "new_policy": (age < 30).cast("double"),
        "frequent_claimant": (F.col("claims_last_12m") > 3).cast("double"),
        "log_policy_age": F.log1p(F.greatest(age, F.lit(0)).cast("double")),
        "log_claims_last_12m": F.log1p(F.col("claims_last_12m").cast("double")),
        "processing_time_days": F.col("processing_time_days"),
        "is_amount_missing": F.col("is_amount_missing"),
        "customer_age": F.col("customer_age"),
        "log_tenure": F.log1p(F.greatest(F.col("customer_tenure_days"), F.lit(0)).cast("double")),
    }
    return j.select(
        "claim_id", "risk_score",
        *[F.coalesce(derived[c].cast("double"), F.lit(0.0)).alias(f"n_{c}") for c in NUMERIC_FEATURES],
    )


def fraud_pipeline(seed: int = 11) -> Pipeline:
    """Regularised logistic regression on the rule indicators, the rule score and
    scaled amount, age and tenure features. Few parameters, so it generalises from the
    small share of claims that get investigated."""
    assembler = VectorAssembler(inputCols=[f"n_{c}" for c in NUMERIC_FEATURES], outputCol="features")
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=200,
                            regParam=0.01, elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[assembler, lr])


def holdout_flag(claim_id: Column, percent: int = 20, seed: int = 2024) -> Column:
    """Repeatable holdout: a seeded hash of the claim id falls in the first ``percent``
    of 100 buckets."""
    return F.pmod(F.xxhash64(F.lit(seed), claim_id), F.lit(100)) < F.lit(percent)


def fraud_probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.withColumn("fraud_probability", vector_to_array("probability")[1])


def area_under_roc(scored: DataFrame, score: str, label: str = "label") -> float:
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC"
    )
    return float(evaluator.evaluate(scored.withColumn(score, F.col(score).cast("double"))))
