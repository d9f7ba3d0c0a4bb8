"""Test-table generation and defect-planting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.operators import synthetic
from claimflow.session import work_path
from claimflow.sources import sinks
from claimflow.sources.tables import read_table


def inject_nulls(spark: SparkSession, base: str, n: int = 15, seed: int = 42) -> DataFrame:
    """The claims table with ``n`` more missing claim amounts."""
    return synthetic.inject_nulls(read_table(spark, base, "claims"), "claim_amount", n, seed)


def inject_duplicates(spark: SparkSession, base: str, n: int = 8, seed: int = 42) -> DataFrame:
    """The claims table with ``n`` planted exact duplicate rows."""
    return synthetic.inject_duplicates(read_table(spark, base, "claims"), n, seed)


def generate_raw_dataset(spark: SparkSession, n_customers: int, n_policies: int, n_claims: int,
                         as_of: str = "2026-06-30", seed: int = 42) -> dict[str, DataFrame]:
    """Three raw tables with the planted defects of a delivery: 10 missing policy regions,
    15 missing claim amounts, 5 repeated customers and 8 repeated claims."""
    customers = synthetic.generate_policyholders(spark, n_customers, seed)
    policies = synthetic.generate_policies(customers, n_customers, n_policies, as_of, seed)
    claims = synthetic.generate_claims(policies, n_policies, n_claims, as_of, seed)
    policies = synthetic.inject_nulls(policies, "policy_region", 10, seed)
    claims = synthetic.inject_nulls(claims, "claim_amount", 15, seed)
    customers = synthetic.inject_duplicates(customers, 5, seed)
    claims = synthetic.inject_duplicates(claims, 8, seed)
    return {"policyholders": customers, "policies": policies, "claims": claims}


def generate_raw_csv_dataset(spark: SparkSession, base: str, out: str | None = None,
                             seed: int = 42) -> DataFrame:
    """Generate three raw tables the size of those in ``base`` and land them as headered
    CSV; returns the generated claims read back with the claim schema."""
    counts = {
        name: read_table(spark, base, name).agg(F.count(F.lit(1))).first()[0]
        for name in ("policyholders", "policies", "claims")
    }
    tables = generate_raw_dataset(
        spark, max(counts["policyholders"], 1), max(counts["policies"], 1), max(counts["claims"], 1),
        seed=seed,
    )
    out = out or work_path(spark, "generate_raw_csv_dataset")
    paths = sinks.write_csv(tables, out)
    return sinks.read_csv(spark, paths["claims"], schemas.CLAIMS)
