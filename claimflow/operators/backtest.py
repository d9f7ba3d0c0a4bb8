"""Risk rules and fraud scores held against the outcome of investigations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.models import latest_review_labels
from claimflow.operators.ranking import running_totals


def feature_ranges(rows: DataFrame, features: list[str]) -> DataFrame:
    """``claim_id``, ``feature``, ``least`` and ``most``: the range of each feature over a claim's rows.
    A strict or inclusive bound is met by some row exactly if the range reaches past it."""
    bounds = [f(F.col(name).cast("double")).alias(f"{f.__name__}_{i}") for i, name in enumerate(features) for f in (F.min, F.max)]
    pairs = F.array(*(F.struct(F.lit(name).alias("feature"), F.col(f"min_{i}").alias("least"), F.col(f"max_{i}").alias("most")) for i, name in enumerate(features)))
    return rows.groupBy("claim_id").agg(*bounds).select("claim_id", F.explode(pairs).alias("range")).select("claim_id", "range.*")


def rule_holds() -> Column:
    """Whether a row of ``feature_ranges`` meets the rule joined to it; null never does."""
    most, least, threshold = F.col("most"), F.col("least"), F.col("threshold")
    held = {">": most > threshold, "<": least < threshold, ">=": most >= threshold, "<=": least <= threshold}
    return F.coalesce(*(F.when(F.col("comparator") == sign, condition) for sign, condition in held.items()), F.lit(False))


def backtest_rules(rules: DataFrame, silver: DataFrame, reviews: DataFrame) -> DataFrame:
    """How well each row of ``rules``, active or not, picks out claims found to be fraud.

    Counts claims, not their rows or reviews: of those reviewed, ``hits`` met the rule with some row,
    ``fraud_hits`` of them are fraud by their latest review. ``precision``, ``recall`` and ``lift``
    (precision over the share of fraud) are null where they would divide by 0.
    """
    # The settings table is a short, fixed list.
    names = [row["feature"] for row in rules.select("feature").distinct().orderBy("feature").collect()]
    labels = latest_review_labels(reviews)
    ranges = feature_ranges(silver.join(labels.select("claim_id"), "claim_id", "left_semi"), names or ["risk_score"]).join(labels, "claim_id")
    totals = labels.join(silver.select("claim_id"), "claim_id", "left_semi").agg(F.count("*").alias("reviewed"), F.coalesce(F.sum("label"), F.lit(0)).alias("frauds")).first()
    met = ranges.join(F.broadcast(rules.select("rule_id", "feature", "comparator", "threshold")), "feature").where(rule_holds())
    hits = met.groupBy("rule_id").agg(F.count("*").alias("hits"), F.sum("label").alias("fraud_hits"))
    counted = rules.select("rule_id").join(hits, "rule_id", "left").na.fill(0, ["hits", "fraud_hits"])
    precision = F.try_divide("fraud_hits", "hits")
    return counted.select(
        "rule_id", "hits", "fraud_hits", precision.alias("precision"), F.try_divide("fraud_hits", F.lit(totals["frauds"])).alias("recall"),
        F.try_divide(precision, F.try_divide(F.lit(totals["frauds"]), F.lit(totals["reviewed"]))).alias("lift"),
    )


def greatest_distance(scores: DataFrame, one: str, other: str) -> float:
    """The greatest difference, over all x, between the shares of rows whose ``one`` and whose ``other``
    is at most x (the two-sample Kolmogorov-Smirnov statistic)."""
    sides = scores.select(F.explode(F.array(F.struct(F.col(one).alias("x"), F.lit(1).alias("step")), F.struct(F.col(other).alias("x"), F.lit(-1).alias("step")))).alias("v"))
    steps = sides.groupBy("v.x").agg(F.sum("v.step").alias("step"))
    ahead = running_totals(steps, ["x"], before=F.col("step"))
    return (ahead.agg(F.max(F.abs(F.col("before") + F.col("step")))).first()[0] or 0) / max(scores.count(), 1)
