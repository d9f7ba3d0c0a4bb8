"""Reports on periods of cover."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators import cover
from claimflow.sources.tables import read_table

AS_OF = dt.date(2026, 6, 30)


def claims_outside_cover(spark: SparkSession, base: str) -> DataFrame:
    """Claims dated on a day when their policy had no cover in force."""
    return cover.claims_outside_cover(read_table(spark, base, "claims"), read_table(spark, base, "policy_terms"))


def policy_lapse_report(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Policies whose cover ended without renewal, with owner and end date."""
    return cover.lapsed_policies(read_table(spark, base, "policies"), read_table(spark, base, "policy_terms"), as_of)


def claim_frequency_by_exposure(spark: SparkSession, base: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Claims for each year of cover, by policy type and calendar year."""
    tables = [read_table(spark, base, name) for name in ("policies", "claims", "policy_terms")]
    return cover.claim_frequency(*tables, as_of)
