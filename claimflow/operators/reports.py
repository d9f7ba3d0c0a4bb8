"""The five business reports over the published star tables.

All five read ``fact_claims`` (and the claim-type dimension for the decision-time report),
so they can run on the Parquet star tables without touching raw data. Each is a single
aggregation with partial (map-side) aggregation; ordered reports sort only the small
aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.numeric import mean_half_away, percent_half_up, trunc_div


def approval_rate(fact: DataFrame) -> DataFrame:
    """One row: approved claims (status exactly 'Approved'), all claims (Pending and NULL
    statuses included) and the percentage rounded half-up to 2 decimals."""
    agg = fact.agg(
        F.count_if(F.col("claim_status") == "Approved").cast("long").alias("approved_claim"),
        F.count(F.lit(1)).cast("long").alias("total_claim"),
    )
    return agg.select(
        "approved_claim",
        "total_claim",
        percent_half_up(F.col("approved_claim"), F.col("total_claim")).alias("approval_rate"),
    )


def avg_payout_by_status(fact: DataFrame) -> DataFrame:
    """Mean claim amount per status over claims with an amount whose status is known and
    not exactly 'Pending', rounded half away from zero to a whole number."""
    decided = fact.filter(
        F.col("claim_amount").isNotNull()
        & F.col("claim_status").isNotNull()
        & (F.col("claim_status") != "Pending")
    )
    agg = decided.groupBy("claim_status").agg(
        F.sum("claim_amount").alias("__sum"), F.count("claim_amount").alias("__n")
    )
    return agg.select(
        "claim_status", mean_half_away(F.col("__sum"), F.col("__n")).alias("avg_claim_amount")
    )


def risk_category_counts(fact: DataFrame) -> DataFrame:
    """Claims per risk category, largest first, ties by category."""
    return (
        fact.groupBy("risk_category")
        .agg(F.count(F.lit(1)).alias("total_claims"))
        .orderBy(F.desc("total_claims"), F.asc_nulls_first("risk_category"))
    )


def avg_decision_time(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Truncated mean days from claim to decision per (claim type, status) for claims
    whose status is known and not exactly 'Pending'. Sorted by type (NULL first), then
    mean descending (NULL last)."""
    decided = fact.filter(
        F.col("claim_status").isNotNull() & (F.col("claim_status") != "Pending")
    )
    joined = decided.join(dim, on="claim_type_id", how="left")
    agg = joined.groupBy("claim_type", "claim_status").agg(
        F.sum("processing_time_days").alias("__sum"),
        F.count("processing_time_days").alias("__n"),
    )
    return agg.select(
        "claim_type",
        "claim_status",
        trunc_div(F.col("__sum"), F.col("__n")).alias("avg_processing_time_days"),
    ).orderBy(
        F.asc_nulls_first("claim_type"),
        F.desc_nulls_last("avg_processing_time_days"),
        F.asc_nulls_first("claim_status"),
    )


def monthly_claim_trend(fact: DataFrame) -> DataFrame:
    """Claims per calendar month of claim date, labelled like 'Jan-2023'; undated claims
    form one NULL-labelled group listed first, then months in date order."""
    month = F.trunc("claim_date", "month")
    agg = fact.groupBy(month.alias("__month")).agg(F.count(F.lit(1)).alias("total_claims"))
    return agg.orderBy(F.asc_nulls_first("__month")).select(
        "total_claims", F.date_format("__month", "MMM-yyyy").alias("month_year")
    )
