"""Merging delivered files into the raw tables: keyed upserts, slowly changing
(type 2) policyholder history and an incremental refresh of the claim fact.

Merges are expressed as anti-joins and unions on the key - one shuffle of each side on
the key - and write through ``VersionedTable`` so a stopped merge never leaves a mix of
old and new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators import landing, star
from claimflow.operators.cleaning import dedup_rows
from claimflow.schemas import FACT_CLAIMS_COLUMNS, RAW
from claimflow.sources.tables import saved

def delivered_winners(lines: DataFrame, source: str, key: str) -> DataFrame:
    """Loadable delivered rows of ``source`` with a non-NULL key, one per key: the row of
    the greatest file_name, then line_no."""
    return landing.latest_by_key(landing.loadable_rows(lines, source), key)


def upsert(target: DataFrame, source_rows: DataFrame, key: str) -> DataFrame:
    """Target rows (exact repeats collapsed) whose key the source does not carry, plus one
    source row per key. Keys compare exactly. Running it again on its own output with the
    same source gives the same rows."""
    columns = target.columns
    kept = dedup_rows(target).join(source_rows.select(key), on=key, how="left_anti")
    return kept.unionByName(source_rows.select(*columns))


def touched_policies(claims: DataFrame, winners: DataFrame) -> DataFrame:
    """The policies of claims that ``winners`` replace or insert, each once (column policy_id, NULL
    meaning the group of claims without a policy)."""
    replaced = claims.join(winners.select("claim_id"), "claim_id", "left_semi")
    return replaced.select("policy_id").unionByName(winners.select("policy_id")).distinct()


def upsert_from_landing(target: DataFrame, lines: DataFrame, source: str, key: str) -> DataFrame:
    return upsert(target, delivered_winners(lines, source, key), key)


def change_date(file_name: F.Column) -> F.Column:
    """The yyyymmdd date at the end of a delivered file's name (before '.csv'), else NULL."""
    return F.try_to_date(F.regexp_extract(file_name, r"(\d{8})\.csv$", 1), "yyyyMMdd")


_ATTRS = ["customer_age", "customer_region", "customer_tenure_days"]


def _same_attrs(prefix_a: str, prefix_b: str) -> F.Column:
    cond = F.lit(True)
    for c in _ATTRS:
        cond = cond & F.col(f"{prefix_a}{c}").eqNullSafe(F.col(f"{prefix_b}{c}"))
    return cond


def scd2_history(initial: DataFrame, changes: DataFrame) -> DataFrame:
    """Policyholder history with valid_from, valid_to and is_current.

    ``initial``: policyholder rows (versions with unknown start, all current).
    ``changes``: delivered rows with customer_id, the three attributes, file_name and
    line_no, applied per id in (file_name, line_no) order on the date in the file name.

    A change equal to a current version of its id does nothing; otherwise it closes every
    current version and opens a new one. After the first effective change there is one
    current version, equal to the previous change's values, so a later change is
    effective exactly when it differs from the change before it. The whole history is
    therefore one per-id window over the (few) changes of each id plus joins - no
    sequential loop over files.
    """
    init = dedup_rows(initial)
    ch = changes.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", *_ATTRS, "file_name", "line_no", change_date(F.col("file_name")).alias("d")
    )
    # Does the change equal one of the initial versions of its id?
    init_keys = init.select(
        F.col("customer_id").alias("__id"), *[F.col(c).alias(f"__i_{c}") for c in _ATTRS]
    ).distinct()
    matched = ch.join(
        init_keys,
        (ch.customer_id == init_keys.__id) & _same_attrs("", "__i_"),
        "left",
    ).withColumn("__in_initial", F.col("__id").isNotNull()).drop("__id", *[f"__i_{c}" for c in _ATTRS])
    order = Window.partitionBy("customer_id").orderBy("file_name", "line_no")
    prior = Window.partitionBy("customer_id").orderBy("file_name", "line_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = matched.select(
        "*",
        *[F.lag(c).over(order).alias(f"__p_{c}") for c in _ATTRS],
        # Whether some earlier change was outside the initial versions (then the state
        # is a single version equal to the previous change).
        F.coalesce(F.max(~F.col("__in_initial")).over(prior), F.lit(False)).alias("__started"),
    )
    effective = flagged.filter(
        F.when(F.col("__started"), ~_same_attrs("", "__p_")).otherwise(~F.col("__in_initial"))
    )
    nxt = Window.partitionBy("customer_id").orderBy("file_name", "line_no")
    first_change = effective.groupBy(F.col("customer_id").alias("__id")).agg(
        F.min_by("d", F.struct("file_name", "line_no")).alias("__first")
    )
    closed = init.join(first_change, init.customer_id == first_change.__id, "left").select(
        "customer_id", *_ATTRS,
        F.lit(None).cast("date").alias("valid_from"),
        F.col("__first").alias("valid_to"),
        F.col("__id").isNull().alias("is_current"),
    )
    lasts = effective.groupBy(F.col("customer_id").alias("__id2")).agg(
        F.max(F.struct("file_name", "line_no")).alias("__last")
    )
    versions = effective.join(lasts, effective.customer_id == lasts.__id2).select(
        "customer_id", *_ATTRS,
        F.col("d").alias("valid_from"),
        F.lead("d").over(nxt).alias("valid_to"),
        (F.struct("file_name", "line_no") == F.col("__last")).alias("is_current"),
    )
    return closed.unionByName(versions)


def refresh_fact(old_fact: DataFrame, old_dim: DataFrame, merged_claims: DataFrame,
                 policies: DataFrame, touched_policies: DataFrame,
                 build_silver) -> tuple[DataFrame, DataFrame]:
    """Fact and claim-type dimension after a claim merge, recomputing only the touched
    policies.

    The 365-day history and every other feature depend only on a claim's own policy, so
    fact rows of untouched policies are kept and only their claim_type_id is re-keyed to
    the rebuilt dimension (ids may shift when a new type appears). ``touched_policies``
    (column policy_id, NULL meaning the group of claims without a policy) lists the
    policies of replaced and inserted claims.
    """
    touched = touched_policies.select(F.col("policy_id").alias("__tp")).distinct()
    affected_claims = merged_claims.join(
        touched, merged_claims.policy_id.eqNullSafe(touched.__tp), "left_semi"
    )
    affected_policies = policies.join(
        touched, policies.policy_id.eqNullSafe(touched.__tp), "left_semi"
    )
    silver = saved(build_silver(affected_claims, affected_policies), "refreshed_claims")
    kept = old_fact.join(touched, old_fact.policy_id.eqNullSafe(touched.__tp), "left_anti")
    # The merged claims are those kept and those computed again, so the dimension needs no other rows.
    kept_types = kept.select("claim_type_id").distinct().join(old_dim, "claim_type_id", "left")
    types = kept_types.select("claim_type").union(silver.select("claim_type"))
    new_dim = saved(star.dim_claim_type(types), "refreshed_claim_types")
    recomputed = star.fact_claims(silver, new_dim)
    rekeyed = (
        kept.join(old_dim.withColumnRenamed("claim_type_id", "__old_id"),
                  kept.claim_type_id == F.col("__old_id"), "left")
        .drop("claim_type_id", "__old_id")
        .join(new_dim, "claim_type", "left")
        .select(*FACT_CLAIMS_COLUMNS)
    )
    return rekeyed.unionByName(recomputed), new_dim
