"""Silver layer, star schema and the five reports, built from the raw tables of a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import cleaning, features, reports, star
from claimflow.operators.features import SILVER_CLAIMS_COLUMNS
from claimflow.sources.tables import read_table


def build_silver_claims(claims: DataFrame, policies: DataFrame,
                        rules=features.DEFAULT_RULES,
                        bands=features.DEFAULT_BANDS) -> DataFrame:
    """Claims and policies lose exact repeats; claims are left-joined to every policy row
    of their id and enriched with timing features, the 365-day history and the risk
    score. The policy region stays as delivered."""
    enriched = features.enrich_claims(
        cleaning.dedup_rows(claims), cleaning.dedup_rows(policies), rules, bands
    )
    return enriched.select(*SILVER_CLAIMS_COLUMNS)


@dataclass
class Star:
    """The four star tables of one run; dimension and fact always belong together."""

    dim_policyholder: DataFrame
    dim_policy: DataFrame
    dim_claim_type: DataFrame
    fact_claims: DataFrame
    silver_claims: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_policyholder": self.dim_policyholder,
            "dim_policy": self.dim_policy,
            "dim_claim_type": self.dim_claim_type,
            "fact_claims": self.fact_claims,
        }


def build_star(policyholders: DataFrame, policies: DataFrame, claims: DataFrame) -> Star:
    """Raw policyholders, policies and claims to the four star tables."""
    silver = build_silver_claims(claims, policies)
    dim_type = star.dim_claim_type(silver)
    return Star(
        dim_policyholder=star.dim_policyholder(cleaning.silver_policyholders(policyholders)),
        dim_policy=star.dim_policy(cleaning.silver_policies(policies)),
        dim_claim_type=dim_type,
        fact_claims=star.fact_claims(silver, dim_type),
        silver_claims=silver,
    )


def _claims_policies(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "claims"), read_table(spark, base, "policies")


def silver_claims(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated claims enriched with policy, timing, history and risk score."""
    return build_silver_claims(*_claims_policies(spark, base))


def silver_policies(spark: SparkSession, base: str) -> DataFrame:
    """Policies without exact repeats, policy region title-cased."""
    return cleaning.silver_policies(read_table(spark, base, "policies"))


def dim_policyholder(spark: SparkSession, base: str) -> DataFrame:
    """Publishable customer dimension."""
    return star.dim_policyholder(
        cleaning.silver_policyholders(read_table(spark, base, "policyholders"))
    )


def dim_policy(spark: SparkSession, base: str) -> DataFrame:
    """Publishable policy dimension."""
    return star.dim_policy(cleaning.silver_policies(read_table(spark, base, "policies")))


def dim_claim_type(spark: SparkSession, base: str) -> DataFrame:
    """Claim type dimension numbered over the cleaned claims."""
    return star.dim_claim_type(silver_claims(spark, base))


def fact_claims(spark: SparkSession, base: str) -> DataFrame:
    """Claim fact table with the claim type replaced by its key."""
    silver = silver_claims(spark, base)
    return star.fact_claims(silver, star.dim_claim_type(silver))


def _claims_with_policy(spark: SparkSession, base: str) -> DataFrame:
    """The rows of the claim fact with their delivered columns only, for reports that need
    neither history nor risk."""
    claims, policies = _claims_policies(spark, base)
    return features.attach_policy(cleaning.dedup_rows(claims), cleaning.dedup_rows(policies))


def _fact_and_dim(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    silver = silver_claims(spark, base)
    dim = star.dim_claim_type(silver)
    return star.fact_claims(silver, dim), dim


def approval_rate(spark: SparkSession, base: str) -> DataFrame:
    """Approved claims as a percentage of all fact rows."""
    return reports.approval_rate(_claims_with_policy(spark, base))


def avg_payout_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Mean amount per decided status."""
    return reports.avg_payout_by_status(_claims_with_policy(spark, base))


def risk_category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Claims per risk category, largest first."""
    return reports.risk_category_counts(fact_claims(spark, base))


def avg_decision_time(spark: SparkSession, base: str) -> DataFrame:
    """Truncated mean decision days by claim type and status."""
    fact, dim = _fact_and_dim(spark, base)
    return reports.avg_decision_time(fact, dim)


def monthly_claim_trend(spark: SparkSession, base: str) -> DataFrame:
    """Claims per calendar month, in date order."""
    return reports.monthly_claim_trend(_claims_with_policy(spark, base))


def dedup_claims_by_key(spark: SparkSession, base: str) -> DataFrame:
    """One claim row per (claim_id, policy_id), the latest decision winning."""
    return cleaning.keep_latest_decision(read_table(spark, base, "claims"))


def dedup_policyholders_by_key(spark: SparkSession, base: str) -> DataFrame:
    """One policyholder row per customer_id, chosen repeatably."""
    return cleaning.dedup_by_key(read_table(spark, base, "policyholders"), ["customer_id"])


def dedup_policies_by_key(spark: SparkSession, base: str) -> DataFrame:
    """One policy row per policy_id, chosen repeatably."""
    return cleaning.dedup_by_key(read_table(spark, base, "policies"), ["policy_id"])


def risk_score_from_rules(spark: SparkSession, base: str) -> DataFrame:
    """Silver claims scored with the active rules and bands of the settings tables."""
    rules = features.rules_from_table(read_table(spark, base, "risk_rules"))
    bands = features.bands_from_table(read_table(spark, base, "risk_bands"))
    claims, policies = _claims_policies(spark, base)
    scored = build_silver_claims(claims, policies, rules, bands)
    return scored.select("claim_id", "policy_id", "claim_date", "risk_score", "risk_category")
