"""Jobs that merge delivered files into the tables, keep policyholder history and
refresh the claim fact incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import landing, merge, star
from claimflow.operators.history import with_version
from claimflow.plans.star import build_silver_claims, silver_claims
from claimflow.schemas import FACT_CLAIMS_COLUMNS
from claimflow.session import work_path
from claimflow.sources.monthly import MonthlyTable
from claimflow.sources.tables import read_table, saved
from claimflow.sources.versioned import VersionedTable

KEYS = {"claims": "claim_id", "policyholders": "customer_id", "policies": "policy_id"}


def merge_into(spark: SparkSession, table_root: str, base: str, source: str) -> DataFrame:
    """Upsert the delivered ``source`` files into the versioned table at ``table_root``
    (on first use, into the raw table of ``base``) and commit the result. Rerunning
    with the same files commits the same rows."""
    table = VersionedTable(spark, table_root)
    current = table.read() if table.exists() else read_table(spark, base, source)
    merged = merge.upsert_from_landing(
        current, read_table(spark, base, "landing_lines"), source, KEYS[source]
    )
    table.commit(merged)
    return table.read()


def claims_upsert_from_landing(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Delivered claims replace existing versions by claim_id; new claims are inserted."""
    return merge_into(spark, out or work_path(spark, "claims_upsert"), base, "claims")


def policyholders_upsert_from_landing(spark: SparkSession, base: str,
                                      out: str | None = None) -> DataFrame:
    """Delivered policyholders replace existing versions by customer_id."""
    return merge_into(spark, out or work_path(spark, "policyholders_upsert"), base, "policyholders")


def policies_upsert_from_landing(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Delivered policies replace existing versions by policy_id."""
    return merge_into(spark, out or work_path(spark, "policies_upsert"), base, "policies")


def policyholder_history_scd2(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Full policyholder history from the raw table and every delivered change. Files
    already applied (committed together with the history) are skipped on a rerun."""
    table = VersionedTable(spark, out or work_path(spark, "policyholder_history"))
    lines = read_table(spark, base, "landing_lines")
    changes = landing.loadable_rows(lines, "policyholders")
    files_done = changes.select("file_name").distinct()
    if table.exists():
        applied, current = table.read("applied_files"), table.read("history")
        files_done = files_done.unionByName(applied).distinct()
        changes = changes.join(applied, "file_name", "left_anti")
        initial = current.filter("is_current").select(
            "customer_id", "customer_age", "customer_region", "customer_tenure_days"
        )
        closed = current.filter(~F.col("is_current"))
        history = closed.unionByName(
            _reanchor(merge.scd2_history(initial, changes), current.filter("is_current"))
        )
    else:
        history = merge.scd2_history(read_table(spark, base, "policyholders"), changes)
    table.commit({"history": history, "applied_files": files_done})
    return table.read("history")


def _reanchor(history: DataFrame, current: DataFrame) -> DataFrame:
    """Restore the valid_from of versions that were current before this run (the merge
    treats them as initial versions with unknown start)."""
    keys = ["customer_id", "customer_age", "customer_region", "customer_tenure_days"]
    starts = current.select(*[F.col(k).alias(f"__{k}") for k in keys],
                            F.col("valid_from").alias("__from"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__{k}"))
    carried = history.filter(F.col("valid_from").isNull()).join(starts, cond, "left").select(
        *keys, F.col("__from").alias("valid_from"), "valid_to", "is_current"
    )
    return history.filter(F.col("valid_from").isNotNull()).unionByName(carried)


def incremental_fact_refresh(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge delivered claims, then recompute the fact rows of the touched policies only
    and re-key the rest to the rebuilt claim-type dimension. The refreshed fact and
    dimension are committed together; the fact equals a full rebuild on the merged claims.
    ``out`` holds the fact and dimension to refresh; they are built where there are none."""
    table = VersionedTable(spark, out or work_path(spark, "incremental_fact_refresh"))
    claims = read_table(spark, base, "claims")
    policies = read_table(spark, base, "policies")
    lines = read_table(spark, base, "landing_lines")
    if not table.exists():
        # Enriched claims have the types of the raw ones.
        dim = saved(star.dim_claim_type(claims), "claim_types")
        table.commit({"dim_claim_type": dim, "fact_claims": star.fact_claims(build_silver_claims(claims, policies), dim)})
    old_dim, old_fact = table.read("dim_claim_type"), table.read("fact_claims")
    winners = saved(merge.delivered_winners(lines, "claims", "claim_id"), "delivered_claims")
    merged = merge.upsert(claims, winners, "claim_id")
    touched = saved(merge.touched_policies(claims, winners), "touched_policies")
    fact, dim = merge.refresh_fact(old_fact, old_dim, merged, policies, touched, build_silver_claims)
    table.commit({"dim_claim_type": dim, "fact_claims": fact})
    return table.read("fact_claims")


def claims_with_policyholder_version(spark: SparkSession, base: str) -> DataFrame:
    """Each enriched claim with its policyholder's attributes as recorded on the claim date."""
    columns = ["claim_id", "policy_id", "customer_id", "claim_date", "claim_amount", "claim_status"]
    return with_version(silver_claims(spark, base).select(*columns), policyholder_history_scd2(spark, base))


def _monthly_fact(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """The claim fact with its type as text, which no new type renumbers, and its claim month."""
    columns = ["claim_type" if c == "claim_type_id" else c for c in FACT_CLAIMS_COLUMNS]
    return build_silver_claims(claims, policies).select(*columns, F.trunc("claim_date", "month").cast("date").alias("claim_month"))


def fact_by_month_refresh(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge delivered claims and bring the claim fact, stored by claim month, up to date.

    Only policies of replaced and inserted claims are computed again, and only months in which their
    rows differ are written. ``out`` holds the stored fact between runs; it is built from the raw
    tables where there is none."""
    table = MonthlyTable(spark, out or work_path(spark, "fact_by_month"), "claim_month")
    claims, policies = read_table(spark, base, "claims"), read_table(spark, base, "policies")
    if not table.exists():
        # The fact has the months of the raw claims, which are read much sooner.
        months = claims.select(F.trunc("claim_date", "month").cast("date")).distinct()
        table.replace(_monthly_fact(claims, policies), [r[0] for r in months.collect()])
    winners = saved(merge.delivered_winners(read_table(spark, base, "landing_lines"), "claims", "claim_id"), "delivered_claims")
    merged = merge.upsert(claims, winners, "claim_id")
    touched = saved(merge.touched_policies(claims, winners).withColumnRenamed("policy_id", "touched_id"), "touched_policies")
    of_touched = lambda rows, how: rows.join(touched, rows.policy_id.eqNullSafe(touched.touched_id), how)
    stored = table.read().drop("month_rewritten")
    fresh = saved(_monthly_fact(of_touched(merged, "left_semi"), of_touched(policies, "left_semi")), "refreshed_claims")
    signed = fresh.withColumn("sign", F.lit(1)).union(of_touched(stored, "left_semi").withColumn("sign", F.lit(-1)))
    differing = signed.groupBy(*fresh.columns).agg(F.sum("sign").alias("more")).where("more <> 0")
    # Months are few: the calendar bounds them.
    changed = [r[0] for r in differing.select("claim_month").distinct().collect()]
    in_changed = F.coalesce(F.col("claim_month").cast("string"), F.lit("none")).isin([str(m) if m else "none" for m in changed])
    table.replace(fresh.union(of_touched(stored, "left_anti")).where(in_changed), changed)
    return table.read()
