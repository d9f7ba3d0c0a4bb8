"""Batch views of the claim event feed: point-in-time claim state and reconciliation of
the event feed against the claims table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.cleaning import dedup_rows
from claimflow.streaming.events import claim_state_aggregates, claim_state_columns

END_OF_DATA = "2026-06-30 23:59:59.999999"


def claim_status_as_of(events: DataFrame, as_of: str = END_OF_DATA) -> DataFrame:
    """Claim state known at ``as_of`` (UTC): distinct events that had both happened and
    arrived by then, the last by (event_time, event_id) giving policy and status and the
    last with an amount giving the amount. The same aggregates the streaming state job
    keeps, applied to a bounded slice of the feed."""
    # A cut-off without a zone is taken as UTC, whatever the session time zone.
    has_zone = as_of.endswith("Z") or "+" in as_of[10:] or as_of[19:].count("-") > 0
    t = F.lit(as_of if has_zone else as_of + "Z").cast("timestamp")
    known = events.filter((F.col("event_time") <= t) & (F.col("ingest_time") <= t))
    return claim_state_columns(claim_state_aggregates(known))


def claims_vs_events(claims: DataFrame, events: DataFrame) -> DataFrame:
    """Claims where the claims table and the event feed disagree: 'missing_in_table',
    'missing_in_events' or 'status_differs' (no table row has the feed's latest status).
    Both sides are reduced to one row per claim_id before the full outer join."""
    state = claim_state_columns(claim_state_aggregates(events)).select(
        "claim_id", F.col("latest_status").alias("event_status")
    )
    table_rows = dedup_rows(claims).select("claim_id", "claim_status")
    table = table_rows.groupBy("claim_id").agg(F.min("claim_status").alias("table_status"))
    agreeing = table_rows.join(
        state,
        (table_rows.claim_id == state.claim_id) & (table_rows.claim_status == state.event_status),
        "left_semi",
    ).select(F.col("claim_id").alias("__agree")).distinct()
    both = (
        table.withColumnRenamed("claim_id", "__t")
        .join(state, F.col("__t") == state.claim_id, "full_outer")
        .join(agreeing, F.coalesce(F.col("__t"), state.claim_id) == F.col("__agree"), "left")
    )
    issue = (
        F.when(F.col("__t").isNull(), "missing_in_table")
        .when(state.claim_id.isNull(), "missing_in_events")
        .when(F.col("__agree").isNull(), "status_differs")
    )
    return both.select(
        F.coalesce(F.col("__t"), state.claim_id).alias("claim_id"),
        issue.alias("issue"), "table_status", "event_status",
    ).filter(F.col("issue").isNotNull())
