"""Data-quality jobs over the raw tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators import quality
from claimflow.operators.reconciliation import check_balance, claim_balance
from claimflow.plans.star import fact_claims, silver_claims
from claimflow.schemas import ID_COLUMN, REQUIRED_FIELDS
from claimflow.session import work_path
from claimflow.sources.tables import raw_tables, read_table


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    """NULL count of every column of the three raw tables."""
    return quality.null_profile(raw_tables(spark, base))


def duplicate_profile(spark: SparkSession, base: str) -> DataFrame:
    """Total, distinct and duplicate rows of each raw table."""
    return quality.duplicate_profile(raw_tables(spark, base))


def row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row count of each raw table."""
    return quality.row_counts(raw_tables(spark, base))


def status_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of each raw claim status, largest first."""
    return quality.status_distribution(read_table(spark, base, "claims"))


def required_field_violations(spark: SparkSession, base: str) -> DataFrame:
    """NULLs in the columns the raw schemas declare required."""
    return quality.required_field_violations(raw_tables(spark, base), REQUIRED_FIELDS)


def region_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Policies whose region differs from their owner's, raw and cleaned."""
    return quality.region_mismatch(
        read_table(spark, base, "policies"), read_table(spark, base, "policyholders")
    )


def orphan_claims(spark: SparkSession, base: str) -> DataFrame:
    """Claims whose policy does not exist."""
    return quality.orphan_claims(read_table(spark, base, "claims"), read_table(spark, base, "policies"))


def orphan_policies(spark: SparkSession, base: str) -> DataFrame:
    """Policies whose owner is not a policyholder."""
    return quality.orphan_policies(
        read_table(spark, base, "policies"), read_table(spark, base, "policyholders")
    )


def conflicting_key_versions(spark: SparkSession, base: str) -> DataFrame:
    """Ids carrying more than one differing version, per raw table."""
    return quality.conflicting_key_versions(raw_tables(spark, base), ID_COLUMN)


def date_sanity_violations(spark: SparkSession, base: str, as_of: str = "2026-06-30") -> DataFrame:
    """Counts of impossible or suspicious claim dates."""
    return quality.date_sanity_violations(silver_claims(spark, base), as_of)


def region_spelling_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every raw region spelling with its cleaned form."""
    return quality.region_spelling_audit(
        read_table(spark, base, "policyholders"), read_table(spark, base, "policies")
    )


def policies_without_claims(spark: SparkSession, base: str) -> DataFrame:
    """Policies that never received a claim."""
    return quality.policies_without_claims(
        read_table(spark, base, "policies"), read_table(spark, base, "claims")
    )


def claims_to_fact_reconciliation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Balance of rows and money from raw claims to the claim fact; raises when it doesn't add up."""
    out = out or work_path(spark, "claim_balance")
    balance = claim_balance(read_table(spark, base, "claims"), read_table(spark, base, "policies"), fact_claims(spark, base))
    balance.write.mode("overwrite").parquet(out)
    balance = spark.read.parquet(out)
    check_balance(balance)
    return balance
