"""A balance of rows and money from the raw claims to the claim fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.cleaning import dedup_rows

STAGES = ("raw", "repeats_removed", "policy_fan_out", "fact")


def _totals(rows: DataFrame, stage: str, times: Column | None = None) -> DataFrame:
    """Rows and amount of ``rows``, each counted ``times`` times."""
    times = F.lit(1) if times is None else times
    amount = F.coalesce("claim_amount", F.lit(0)).cast("decimal(12,2)") * times.cast("decimal(10,0)")
    return rows.agg(
        F.lit(stage).alias("stage"), F.coalesce(F.sum(times), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,2)").alias("amount"),
    )


def claim_balance(claims: DataFrame, policies: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows and amount by stage: all ``raw`` claims, less the exact repeats that go, plus the extra rows
    of claims whose policy has several rows, and what ``fact`` holds. Removed rows are negative."""
    copies = F.col("copies") - 1
    repeats = claims.groupBy(*claims.columns).agg(F.count("*").alias("copies")).where("copies > 1")
    versions = dedup_rows(policies).groupBy("policy_id").agg(F.count("*").alias("copies")).where("copies > 1")
    return (
        _totals(claims, "raw").union(_totals(repeats, "repeats_removed", -copies))
        .union(_totals(dedup_rows(claims).join(versions, "policy_id"), "policy_fan_out", copies)).union(_totals(fact, "fact"))
    )


def check_balance(balance: DataFrame) -> None:
    """Raise ``ValueError`` unless the first three stages of ``claim_balance`` add up to the fact."""
    stages = {row["stage"]: row for row in balance.collect()}
    for figure in ("row_count", "amount"):
        expected = sum(stages[stage][figure] for stage in STAGES[:-1])
        if expected != stages["fact"][figure]:
            raise ValueError(f"the claim fact has a {figure} of {stages['fact'][figure]}, but its sources add up to {expected}")
