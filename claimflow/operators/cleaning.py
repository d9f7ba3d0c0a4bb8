"""Cleaning: exact and keyed deduplication, missing-amount flag, region standardisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.text import title_case


def dedup_rows(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column (NULL equals NULL) to one.

    One shuffle hashed on all columns, with map-side partial deduplication, so a hot key
    in any one column does not concentrate rows in one task.
    """
    return df.distinct()


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Keep exactly one row per key (NULL keys equal), deterministically.

    The kept row is the first by ``order_by`` and then by every other column ascending,
    so repeated runs keep the same row. Implemented as a ``max_by``/``min_by`` style
    aggregation of the whole row as a struct: partial aggregation happens before the
    shuffle, so a key holding a third of the rows is combined map-side and never forms one
    large sorted group the way a ``row_number`` window would.
    """
    others = [c for c in df.columns if c not in keys]
    # The struct compares field by field: sort keys first, then the remaining columns.
    # Ascending order with NULL first is struct ordering; to prefer greater values the
    # caller passes negated or reversed sort keys (see ``latest_first``).
    sort_fields = [F.struct(*[o for o in order_by]).alias("__sort")] if order_by else []
    row = F.struct(*sort_fields, *[F.col(c).alias(c) for c in others])
    picked = df.groupBy(*keys).agg(F.min(row).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def flag_missing_amount(claims: DataFrame) -> DataFrame:
    """Add the non-null boolean ``is_amount_missing``; the row and its NULL amount stay."""
    return claims.withColumn("is_amount_missing", F.col("claim_amount").isNull())


def standardize_region(df: DataFrame, column: str) -> DataFrame:
    """Title-case a region column in place (no trimming; NULL stays NULL)."""
    return df.withColumn(column, title_case(column))


def standardize_customer_region(policyholders: DataFrame) -> DataFrame:
    return standardize_region(policyholders, "customer_region")


def standardize_policy_region(policies: DataFrame) -> DataFrame:
    return standardize_region(policies, "policy_region")


def silver_policyholders(policyholders: DataFrame) -> DataFrame:
    """Exact repeats removed, then the region title-cased (rows differing only in region
    case become identical and both stay)."""
    return standardize_customer_region(dedup_rows(policyholders))


def silver_policies(policies: DataFrame) -> DataFrame:
    """Exact repeats removed, then the policy region title-cased."""
    return standardize_policy_region(dedup_rows(policies))


def keep_latest_decision(claims: DataFrame) -> DataFrame:
    """One claim row per (claim_id, policy_id): the one with the latest decision date
    (NULL counts as earliest), so a decided claim beats its Pending copy. Ties go to the
    greatest remaining columns, which keeps the choice repeatable."""
    others = [c for c in claims.columns if c not in ("claim_id", "policy_id")]
    # max over a struct: greatest decision_date first (NULL sorts lowest), then the rest.
    row = F.struct(F.col("decision_date").alias("__d"), *[F.col(c).alias(c) for c in others])
    picked = claims.groupBy("claim_id", "policy_id").agg(F.max(row).alias("__row"))
    return picked.select(
        "claim_id", "policy_id", *[F.col(f"__row.{c}").alias(c) for c in others]
    ).select(*claims.columns)
