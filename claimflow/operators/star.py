"""The star schema: policyholder, policy and claim-type dimensions and the claim fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.schemas import FACT_CLAIMS_COLUMNS


def dim_claim_type(silver_claims: DataFrame) -> DataFrame:
    """Number the distinct claim types 1, 2, ... in ascending binary order, NULL first.

    Types compare exactly, so case and space variants are separate types. The numbering
    window sees only the distinct values of a categorical column (a handful of types and
    their spelling variants), never claim rows; the distinct itself is computed with
    partial aggregation across all partitions. Ids are recomputed on every run, so the
    dimension must always be published together with its fact.
    """
    types = silver_claims.select("claim_type").distinct()
    w = Window.orderBy(F.col("claim_type").asc_nulls_first())
    return types.withColumn("claim_type_id", F.row_number().over(w).cast("int"))


def attach_claim_type_id(silver_claims: DataFrame, dim: DataFrame) -> DataFrame:
    """Look up the surrogate key by exact equality; a NULL type matches nothing and gets
    a NULL key. The dimension is tiny, so adaptive execution broadcasts it at run time."""
    return silver_claims.join(dim, on="claim_type", how="left")


def fact_claims(silver_claims: DataFrame, dim: DataFrame) -> DataFrame:
    """The 14 fact columns, with the claim type replaced by its dimension key."""
    return attach_claim_type_id(silver_claims, dim).select(*FACT_CLAIMS_COLUMNS)


def dim_policyholder(silver_policyholders: DataFrame) -> DataFrame:
    """The four customer columns; customers without policies are included."""
    return silver_policyholders.select(
        "customer_id", "customer_age", "customer_region", "customer_tenure_days"
    )


def dim_policy(silver_policies: DataFrame) -> DataFrame:
    """The policy columns without the owner; policies without claims are included.
    Projection does not deduplicate again."""
    return silver_policies.select("policy_id", "policy_start_date", "policy_type", "policy_region")
