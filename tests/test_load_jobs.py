"""Loads from files: CSV folders to the star, the nightly delivery, and stops part-way."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.operators import cleaning
from claimflow.plans import jobs, merge, publish
from claimflow.plans.star import build_silver_claims, build_star
from claimflow.sources import files, sinks
from claimflow.sources.tables import raw_tables
from tests.helpers import as_multiset

DAY = dt.date(2024, 3, 1)


def test_csv_folders_give_the_same_star(spark, scratch):
    # Made-up rows whose texts need quoting, or are empty.
    holders = spark.createDataFrame([("C1", 40, "new\nyork, ny", 3), ("C2", None, "", 9), ("C3", 5, ' "ohio" ', None)], schemas.POLICYHOLDERS)
    policies = spark.createDataFrame([("P1", "C1", DAY, "Auto", " texas"), ("P2", "C2", None, "Home", "")], schemas.POLICIES)
    claims = spark.createDataFrame([
        ("K1", "P1", DAY, None, Decimal("10.50"), "Approved", 'a "b",\nc'),
        ("K2", "P1", None, DAY, None, "Denied", ""), ("K3", None, DAY, DAY, Decimal("-1.00"), None, " Fire "),
    ], schemas.CLAIMS)
    raw = {"policyholders": holders, "policies": policies, "claims": claims}
    folders = sinks.write_csv({name: df.repartition(2) for name, df in raw.items()}, f"{scratch}/csv")
    for _ in range(2):
        publish.csv_to_star(spark, folders, f"{scratch}/star")
    blank_as_null = {
        name: df.select([F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])
        for name, df in raw.items()
    }
    direct = build_star(*blank_as_null.values()).tables()
    for name, df in publish.read_published(spark, f"{scratch}/star").items():
        assert as_multiset(df.collect()) == as_multiset(direct[name].collect()), name


def test_csv_without_line_breaks_can_be_split(spark, sf001, scratch, monkeypatch):
    folders = sinks.write_csv({name: df.coalesce(1) for name, df in raw_tables(spark, sf001).items()}, f"{scratch}/csv")
    read, parts = sinks.read_csv, {}

    def counted(spark, path, *args, **kwargs):
        df = read(spark, path, *args, **kwargs)
        parts[path] = df.rdd.getNumPartitions()
        return df

    monkeypatch.setattr(sinks, "read_csv", counted)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        split = publish.csv_to_star(spark, folders, f"{scratch}/split", line_breaks=False)
        assert parts[folders["claims"]] > 1
        assert as_multiset(split.collect()) == as_multiset(publish.csv_to_star(spark, folders, f"{scratch}/whole").collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_nightly_delivery_survives_a_stop_and_a_rerun(spark, sf001, scratch, monkeypatch):
    def stopped(*args, **kwargs):
        raise publish.PublishInterrupted("stopped before publishing")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "publish_star", stopped)
        with pytest.raises(publish.PublishInterrupted):
            jobs.nightly_delivery_to_star(spark, sf001, out=scratch)
    with pytest.raises(FileNotFoundError):
        publish.read_published(spark, f"{scratch}/star")
    fact = as_multiset(jobs.nightly_delivery_to_star(spark, sf001, out=scratch).collect())
    claims = merge.claims_upsert_from_landing(spark, sf001)
    policies = merge.policies_upsert_from_landing(spark, sf001)
    holders = merge.policyholders_upsert_from_landing(spark, sf001)
    assert fact == as_multiset(build_star(holders, policies, claims).fact_claims.collect())


def test_history_is_complete_after_a_stop(spark, sf001, scratch, monkeypatch):
    clean = as_multiset(merge.policyholder_history_scd2(spark, sf001).collect())

    def stopped(*args, **kwargs):
        raise OSError("stopped before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(files, "write_text", stopped)
        with pytest.raises(OSError):
            merge.policyholder_history_scd2(spark, sf001, out=scratch)
    assert as_multiset(merge.policyholder_history_scd2(spark, sf001, out=scratch).collect()) == clean


def test_unfinished_star_is_not_read(spark, sf001, scratch):
    raw = raw_tables(spark, sf001)
    star = build_star(raw["policyholders"], raw["policies"], raw["claims"])
    publish.publish_star(star, scratch)
    with pytest.raises(publish.PublishInterrupted):
        publish.publish_star(star, scratch, stop_after=3)
    with pytest.raises(FileNotFoundError):
        publish.read_published(spark, scratch)


def test_claims_and_policies_are_joined_once(spark, sf001):
    raw = raw_tables(spark, sf001)
    plan = build_silver_claims(raw["claims"], raw["policies"])._jdf.queryExecution().optimizedPlan().toString()
    # Besides it, the history joins daily counts: to the policies' row counts, then to the claims.
    assert plan.count("Join LeftOuter") == 3


def test_keyed_dedup_keeps_the_chosen_row(spark):
    # Made-up versions of two claims and two policyholders.
    claims = spark.createDataFrame([
        ("K1", "P1", DAY, None, Decimal("1.00"), "Pending", "Fire"),
        ("K1", "P1", DAY, DAY, Decimal("2.00"), "Denied", "Fire"),
        ("K1", "P2", DAY, None, Decimal("3.00"), "Pending", "Fire"),
    ], schemas.CLAIMS)
    kept = cleaning.keep_latest_decision(claims).select("claim_id", "policy_id", "claim_amount").collect()
    assert sorted(map(tuple, kept)) == [("K1", "P1", Decimal("2.00")), ("K1", "P2", Decimal("3.00"))]
    holders = [("C1", 40, "Ohio", 3), ("C1", 41, "OHIO", 3), ("C2", None, None, None), ("C2", None, None, None)]
    rows = cleaning.dedup_by_key(spark.createDataFrame(holders, schemas.POLICYHOLDERS), ["customer_id"]).collect()
    assert sorted(r.customer_id for r in rows) == ["C1", "C2"] and all(tuple(r) in holders for r in rows)
