"""Claim enrichment: policy attributes, timing features, rolling claim history and the
rule-based fraud risk score.

The rolling history (``claims_last_12m``) is the one expensive feature. A plain range
window partitioned by policy puts every claim of a policy in one task, and one fleet
policy can carry a large share of all claims. Instead the claims are first counted per
(policy, day) with map-side partial aggregation; the window then runs over at most one
row per policy-day, whose number is bounded by the calendar span rather than by the
claim count, and the daily totals are joined back on (policy, day).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators.cleaning import flag_missing_amount


@dataclass(frozen=True)
class RiskRule:
    """A claim gains ``points`` when ``feature comparator threshold`` holds (strictly)."""

    feature: str
    comparator: str
    threshold: float
    points: int


@dataclass(frozen=True)
class RiskBand:
    """Scores up to ``max_score`` (None = unbounded) fall in ``category``."""

    max_score: int | None
    category: str


# The built-in fraud rules: +2 for an amount over 10000, +2 for more than 3 claims on the
# policy in the previous 365 days, +3 for a policy younger than 30 days at claim time.
DEFAULT_RULES = (
    RiskRule("claim_amount", ">", 10000, 2),
    RiskRule("claims_last_12m", ">", 3, 2),
    RiskRule("policy_age_days", "<", 30, 3),
)

# The built-in bands: up to 2 'low', up to 4 'Medium', up to 6 'High', above 'Critical'.
DEFAULT_BANDS = (
    RiskBand(2, "low"),
    RiskBand(4, "Medium"),
    RiskBand(6, "High"),
    RiskBand(None, "Critical"),
)


def attach_policy(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Left-join every policies row with an equal policy_id onto each claim.

    A claim with no policy (or a NULL policy_id) keeps one row with NULL policy columns;
    a policy_id with several policy rows multiplies the claim. No broadcast hint: policies
    grow with the data, and adaptive execution broadcasts them at run time only when their
    measured size is under the broadcast threshold.
    """
    return claims.join(policies, on="policy_id", how="left")


def add_timing_features(df: DataFrame) -> DataFrame:
    """policy_age_days, processing_time_days (negatives kept, NULL if a date is NULL) and
    claim_date_secs (midnight of the claim date in epoch seconds, time-zone free)."""
    return (
        df.withColumn("policy_age_days", F.datediff("claim_date", "policy_start_date"))
        .withColumn("processing_time_days", F.datediff("decision_date", "claim_date"))
        .withColumn(
            "claim_date_secs", F.unix_date("claim_date").cast("long") * F.lit(86400)
        )
    )


def daily_counts(df: DataFrame, key: str = "policy_id", date: str = "claim_date",
                 counted: str = "claim_id") -> DataFrame:
    """Rows with non-NULL ``counted`` per (key, date); NULL key and NULL date are groups."""
    return df.groupBy(key, date).agg(F.count(counted).alias("__n"))


def count_in_prior_days(
    df: DataFrame,
    days: int = 365,
    key: str = "policy_id",
    date: str = "claim_date",
    counted: str = "claim_id",
    out: str = "claims_last_12m",
    daily: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: rows of the same ``key`` (NULL keys form one group) with non-NULL
    ``counted`` dated 1 to ``days`` days before the row's date, both ends inclusive.
    Same-day rows do not count; an empty span gives 0. A row with NULL date counts all
    NULL-dated rows of its group, itself included. ``daily`` gives the counts when they are
    cheaper to take elsewhere than from ``df``.
    """
    daily = daily_counts(df, key, date, counted) if daily is None else daily
    w = Window.partitionBy(key).orderBy(F.unix_date(date)).rangeBetween(-days, -1)
    history = daily.select(
        F.col(key).alias("__k"),
        F.col(date).alias("__d"),
        F.when(F.col(date).isNull(), F.col("__n"))
        .otherwise(F.coalesce(F.sum("__n").over(w), F.lit(0)))
        .cast("long")
        .alias(out),
    )
    joined = df.join(
        history,
        on=(F.col(key).eqNullSafe(F.col("__k"))) & (F.col(date).eqNullSafe(F.col("__d"))),
        how="left",
    )
    return joined.drop("__k", "__d")


def daily_policy_counts(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """``daily_counts`` of ``attach_policy(claims, policies)`` without that join: a claim
    stands there once for every row of its policy, and once when there is none."""
    copies = policies.groupBy("policy_id").agg(F.count(F.lit(1)).alias("__copies"))
    repeated = F.col("__n") * F.coalesce("__copies", F.lit(1))
    return daily_counts(claims).join(copies, "policy_id", "left").select(
        "policy_id", "claim_date", repeated.alias("__n")
    )


_COMPARATORS = {
    ">": lambda c, t: c > t,
    "<": lambda c, t: c < t,
    ">=": lambda c, t: c >= t,
    "<=": lambda c, t: c <= t,
}


def rule_points(rule: RiskRule) -> Column:
    """Points of one rule for each row; a NULL feature or condition adds 0."""
    cond = _COMPARATORS[rule.comparator](F.col(rule.feature), F.lit(rule.threshold))
    return F.when(cond, F.lit(rule.points)).otherwise(F.lit(0))


def risk_score(df: DataFrame, rules: Sequence[RiskRule] = DEFAULT_RULES,
               out: str = "risk_score") -> DataFrame:
    """Add the integer sum of the points of every rule that holds."""
    total = F.lit(0)
    for rule in rules:
        total = total + rule_points(rule)
    return df.withColumn(out, total.cast("int"))


def risk_category(df: DataFrame, bands: Sequence[RiskBand] = DEFAULT_BANDS,
                  score: str = "risk_score", out: str = "risk_category") -> DataFrame:
    """Add the category of the band with the smallest max_score at or above the score;
    a band with no max_score is unbounded. A score above every band gets NULL."""
    bounded = sorted((b for b in bands if b.max_score is not None), key=lambda b: b.max_score)
    unbounded = [b.category for b in bands if b.max_score is None]
    fallback = F.lit(unbounded[0]) if unbounded else F.lit(None).cast("string")
    expr = None
    for band in bounded:
        cond = F.col(score) <= F.lit(band.max_score)
        label = F.lit(band.category)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return df.withColumn(out, fallback if expr is None else expr.otherwise(fallback))


def rules_from_table(rules: DataFrame) -> list[RiskRule]:
    """Active rules of a settings table (rule_id, feature, comparator, threshold, points,
    active). The settings table is a short, fixed list; it is read to the driver once to
    build column expressions, never joined row by row."""
    rows = rules.filter(F.col("active")).orderBy("rule_id").collect()
    return [RiskRule(r.feature, r.comparator, float(r.threshold), int(r.points)) for r in rows]


def bands_from_table(bands: DataFrame) -> list[RiskBand]:
    """Bands of a settings table (band_id, max_score, risk_category)."""
    rows = bands.orderBy("band_id").collect()
    return [RiskBand(r.max_score, r.risk_category) for r in rows]


def enrich_claims(claims: DataFrame, policies: DataFrame,
                  rules: Sequence[RiskRule] = DEFAULT_RULES,
                  bands: Sequence[RiskBand] = DEFAULT_BANDS) -> DataFrame:
    """Claims (already deduplicated) enriched with their policy, timing features, the
    365-day history and the risk score and category."""
    df = attach_policy(flag_missing_amount(claims), policies)
    df = add_timing_features(df)
    df = count_in_prior_days(df, daily=daily_policy_counts(claims, policies))
    df = risk_score(df, rules)
    return risk_category(df, bands)


SILVER_CLAIMS_COLUMNS = [
    "policy_id", "claim_id", "claim_date", "decision_date", "claim_amount", "claim_status",
    "claim_type", "is_amount_missing", "customer_id", "policy_start_date", "policy_type",
    "policy_region", "policy_age_days", "processing_time_days", "claim_date_secs",
    "claims_last_12m", "risk_score", "risk_category",
]

