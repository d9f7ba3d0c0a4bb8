"""Analytics jobs over the raw tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators import analytics, timeline
from claimflow.operators.cleaning import dedup_rows
from claimflow.plans.star import silver_claims
from claimflow.sources.tables import read_table


def approval_rate_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Approval rate per cleaned policy region."""
    return analytics.approval_rate_by_region(silver_claims(spark, base))


def risk_mix_by_policy_type(spark: SparkSession, base: str) -> DataFrame:
    """Risk category distribution within each policy type."""
    return analytics.risk_mix_by_policy_type(silver_claims(spark, base))


def claims_cube_region_type_status(spark: SparkSession, base: str) -> DataFrame:
    """Counts and amounts for every subtotal of region, claim type and status."""
    return analytics.claims_cube_region_type_status(silver_claims(spark, base))


def monthly_claims_by_type_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Monthly claim counts with one column per standard claim type."""
    return analytics.monthly_claims_by_type_pivot(silver_claims(spark, base))


def policyholder_claim_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-customer claim count, approved amount, top risk score and date range."""
    return analytics.policyholder_claim_summary(silver_claims(spark, base))


def top_policies_by_claim_count(spark: SparkSession, base: str) -> DataFrame:
    """The 20 policies with the most claims."""
    return analytics.top_policies_by_claim_count(read_table(spark, base, "claims"))


def top_policyholders_by_approved_amount(spark: SparkSession, base: str) -> DataFrame:
    """The 20 customers with the largest approved claim totals."""
    return analytics.top_policyholders_by_approved_amount(silver_claims(spark, base))


def claim_amount_percentiles_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Exact nearest-rank amount percentiles per claim type."""
    return analytics.claim_amount_percentiles_by_type(read_table(spark, base, "claims"))


def processing_time_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Decision-time buckets per status."""
    return analytics.processing_time_histogram(silver_claims(spark, base))


def policy_age_band_report(spark: SparkSession, base: str) -> DataFrame:
    """Claims, mean amount and Critical share by policy age band."""
    return analytics.policy_age_band_report(silver_claims(spark, base))


def approx_claim_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """One-pass approximate amount quantiles per claim type."""
    return analytics.approx_claim_amount_quantiles(read_table(spark, base, "claims"))


def approx_distinct_claimants_by_month(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of distinct claiming customers per month."""
    return analytics.approx_distinct_claimants_by_month(silver_claims(spark, base))


def approx_heavy_hitter_policies(spark: SparkSession, base: str) -> DataFrame:
    """Policies holding at least 0.1% of all claims."""
    return analytics.heavy_hitter_policies(read_table(spark, base, "claims"))


def stratified_claim_sample(spark: SparkSession, base: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """Repeatable 1% sample of deduplicated claims stratified by status."""
    claims = dedup_rows(read_table(spark, base, "claims"))
    return analytics.stratified_sample(claims, "claim_status", fraction, seed)


def customer_360(spark: SparkSession, base: str) -> DataFrame:
    """One row per policyholder with policy and claim totals."""
    return analytics.customer_360(
        read_table(spark, base, "policyholders"),
        read_table(spark, base, "policies"),
        silver_claims(spark, base),
    )


def days_since_previous_claim(spark: SparkSession, base: str) -> DataFrame:
    """Days since the policy's previous claim date, per dated claim."""
    return timeline.days_since_previous_claim(read_table(spark, base, "claims"))


def claim_sequence_per_policy(spark: SparkSession, base: str) -> DataFrame:
    """Dense claim-date sequence number within each policy."""
    return timeline.claim_sequence_per_policy(read_table(spark, base, "claims"))


def claim_burst_policies(spark: SparkSession, base: str) -> DataFrame:
    """Policies with at least 5 claims within some 28-day window."""
    return timeline.claim_burst_policies(read_table(spark, base, "claims"))


def possible_duplicate_submissions(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of claims on one policy with equal date, amount and type."""
    return timeline.possible_duplicate_submissions(read_table(spark, base, "claims"))


def amount_outliers_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Claims more than four standard deviations from their type's mean amount."""
    return timeline.amount_outliers_by_type(read_table(spark, base, "claims"))


def cross_policy_claim_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Per customer, close claim pairs across different policies."""
    return timeline.cross_policy_claim_pairs(silver_claims(spark, base))


def decision_backlog_by_month(spark: SparkSession, base: str, as_of: str = "2026-06-30") -> DataFrame:
    """Open claims at each month end."""
    return timeline.decision_backlog_by_month(read_table(spark, base, "claims"), as_of)


def time_to_first_claim_survival(spark: SparkSession, base: str,
                                 as_of: str = "2026-06-30") -> DataFrame:
    """Kaplan-Meier curve of days from policy start to first claim."""
    return timeline.time_to_first_claim_survival(
        read_table(spark, base, "policies"), read_table(spark, base, "claims"), as_of
    )


def claim_status_as_of(spark: SparkSession, base: str,
                       as_of: str = "2026-06-30 23:59:59.999999") -> DataFrame:
    """Point-in-time claim state from the event feed."""
    from claimflow.operators.events import claim_status_as_of as state_as_of

    return state_as_of(read_table(spark, base, "claim_events"), as_of)


def claims_vs_events_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Claims whose table status disagrees with the event feed."""
    from claimflow.operators.events import claims_vs_events

    return claims_vs_events(read_table(spark, base, "claims"), read_table(spark, base, "claim_events"))
