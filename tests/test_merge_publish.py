"""Merges equal a rebuild, are idempotent, and published tables survive restarts."""

import pyspark.sql.functions as F

from claimflow.operators import merge, star
from claimflow.plans import merge as merge_jobs
from claimflow.plans import publish
from claimflow.plans.star import build_silver_claims, build_star
from claimflow.sources.tables import raw_tables, read_table
from tests.helpers import as_multiset


def test_claims_upsert_idempotent(spark, sf001, scratch):
    root = f"{scratch}/claims"
    first = merge_jobs.claims_upsert_from_landing(spark, sf001, out=root)
    first_rows = as_multiset(first.collect())
    second = merge_jobs.claims_upsert_from_landing(spark, sf001, out=root)
    assert as_multiset(second.collect()) == first_rows
    winners = merge.delivered_winners(read_table(spark, sf001, "landing_lines"), "claims", "claim_id")
    # Every delivered claim id appears exactly once, with the winning values.
    merged_ids = first.join(winners.select("claim_id"), "claim_id", "left_semi")
    assert merged_ids.count() == winners.count()
    assert as_multiset(merged_ids.collect()) == as_multiset(winners.select(*first.columns).collect())


def test_incremental_refresh_equals_full_rebuild(spark, sf001, scratch):
    refreshed = merge_jobs.incremental_fact_refresh(spark, sf001, out=f"{scratch}/inc")
    claims = read_table(spark, sf001, "claims")
    policies = read_table(spark, sf001, "policies")
    winners = merge.delivered_winners(read_table(spark, sf001, "landing_lines"), "claims", "claim_id")
    merged = merge.upsert(claims, winners, "claim_id")
    silver = build_silver_claims(merged, policies)
    full = star.fact_claims(silver, star.dim_claim_type(silver))
    assert as_multiset(refreshed.collect()) == as_multiset(full.collect())


def test_scd2_rerun_changes_nothing(spark, sf001, scratch):
    root = f"{scratch}/scd2"
    first = merge_jobs.policyholder_history_scd2(spark, sf001, out=root)
    rows = as_multiset(first.collect())
    again = merge_jobs.policyholder_history_scd2(spark, sf001, out=root)
    assert as_multiset(again.collect()) == rows
    current = first.filter("is_current")
    # Exactly one current version for every id that received an effective change.
    changed = first.filter(F.col("valid_from").isNotNull()).select("customer_id").distinct()
    per_id = current.join(changed, "customer_id").groupBy("customer_id").count()
    assert per_id.filter("count != 1").count() == 0


def test_publish_restart_leaves_one_consistent_run(spark, sf001, scratch):
    out = f"{scratch}/star"
    fact = publish.publish_restart_after_failure(spark, sf001, out=out)
    raw = raw_tables(spark, sf001)
    clean = build_star(raw["policyholders"], raw["policies"], raw["claims"])
    assert as_multiset(fact.collect()) == as_multiset(clean.fact_claims.collect())
    published = publish.read_published(spark, out)
    for name, df in clean.tables().items():
        assert as_multiset(published[name].collect()) == as_multiset(df.collect()), name
    dim_ids = published["dim_claim_type"].select("claim_type_id")
    orphans = published["fact_claims"].filter(F.col("claim_type_id").isNotNull()).join(
        dim_ids, "claim_type_id", "left_anti")
    assert orphans.count() == 0


def test_export_without_database_still_writes_parquet(spark, sf001, scratch):
    result = publish.export_star(spark, sf001, f"{scratch}/export",
                                 jdbc_url="jdbc:unknown-driver://nowhere/db")
    assert result["jdbc"] is None and result["jdbc_error"]
    assert spark.read.parquet(f"{scratch}/export/fact_claims").count() > 0


def test_raw_csv_round_trip_and_overwrite(spark, sf001, scratch):
    out = f"{scratch}/csv"
    claims = read_table(spark, sf001, "claims")
    first = publish.write_raw_csv(spark, sf001, out=out).count()
    again = publish.write_raw_csv(spark, sf001, out=out)
    assert first == claims.count()
    assert as_multiset(again.collect()) == as_multiset(claims.collect())
