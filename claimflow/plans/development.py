"""Jobs on how claims develop, from the claim event feed of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators import development
from claimflow.sources.tables import read_table


def loss_development_triangle(spark: SparkSession, base: str, as_of: str = "2026-06-30") -> DataFrame:
    """Reported claims and their cost by month of origin and months since."""
    return development.loss_triangle(read_table(spark, base, "claim_events"), as_of)


def chain_ladder_ultimates(spark: SparkSession, base: str, as_of: str = "2026-06-30") -> DataFrame:
    """Estimated final cost of each origin month's claims."""
    return development.chain_ladder(loss_development_triangle(spark, base, as_of))


def claim_process_paths(spark: SparkSession, base: str) -> DataFrame:
    """The sequences of steps that claims take, how often and how long."""
    return development.process_paths(read_table(spark, base, "claim_events"))
