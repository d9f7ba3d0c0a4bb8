"""Defect planting is exact and partition-independent; sketches stay within their
tolerances; models meet their fixed-point and quality conditions."""

import math

import numpy as np
import pyspark.sql.functions as F
import pytest

from claimflow.operators import analytics, models, synthetic
from claimflow.plans import models as model_jobs
from claimflow.plans.star import silver_claims
from claimflow.sources.tables import read_table
from tests.helpers import as_multiset


@pytest.mark.parametrize("n", [0, 15, 10**9])
def test_inject_nulls_exact(spark, odd, n):
    claims = read_table(spark, odd, "claims")
    out = synthetic.inject_nulls(claims, "claim_amount", n)
    before = claims.filter(F.col("claim_amount").isNotNull()).count()
    after = out.filter(F.col("claim_amount").isNotNull()).count()
    assert out.count() == claims.count()
    assert before - after == min(n, before)
    key = [c for c in claims.columns if c != "claim_amount"]
    assert as_multiset(out.select(*key).collect()) == as_multiset(claims.select(*key).collect())


def test_planting_is_partition_independent(spark, odd):
    claims = read_table(spark, odd, "claims")
    a = synthetic.inject_nulls(claims.repartition(1), "claim_amount", 15)
    b = synthetic.inject_nulls(claims.repartition(7), "claim_amount", 15)
    assert as_multiset(a.collect()) == as_multiset(b.collect())
    c = synthetic.inject_duplicates(claims.repartition(1), 8)
    d = synthetic.inject_duplicates(claims.repartition(5), 8)
    assert as_multiset(c.collect()) == as_multiset(d.collect())
    assert c.count() == claims.count() + 8
    assert c.distinct().count() == claims.distinct().count()


def test_generation_is_repeatable(spark):
    from claimflow.plans.synthetic import generate_raw_dataset

    a = generate_raw_dataset(spark, 200, 500, 2000)
    b = generate_raw_dataset(spark, 200, 500, 2000)
    for name in a:
        assert as_multiset(a[name].collect()) == as_multiset(b[name].repartition(3).collect())
    claims = a["claims"]
    assert claims.count() == 2008 and claims.filter(F.col("claim_amount").isNull()).count() == 15
    assert a["policyholders"].count() == 205
    assert a["policies"].filter(F.col("policy_region").isNull()).count() == 10


def test_stratified_sample_bounds(spark, sf001):
    claims = read_table(spark, sf001, "claims").distinct()
    sample = analytics.stratified_sample(claims, "claim_status", 0.01, 42)
    again = analytics.stratified_sample(claims.repartition(5), "claim_status", 0.01, 42)
    assert as_multiset(sample.collect()) == as_multiset(again.collect())
    sizes = {r[0]: r[1] for r in claims.groupBy("claim_status").count().collect()}
    got = {r[0]: r[1] for r in sample.groupBy("claim_status").count().collect()}
    for stratum, n in sizes.items():
        k = got.get(stratum, 0)
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * 0.99 * n) + 1
        if n >= 100:
            assert k >= 1
    assert sample.exceptAll(claims).count() == 0


def test_approx_quantiles_rank_error(spark, sf001):
    claims = read_table(spark, sf001, "claims")
    approx = {r.claim_type: r for r in analytics.approx_claim_amount_quantiles(claims).collect()}
    data = claims.distinct().filter(F.col("claim_amount").isNotNull()).toPandas()
    data["claim_type"] = data["claim_type"].fillna("<null>")
    for ctype, grp in data.groupby("claim_type"):
        values = np.sort(grp.claim_amount.astype(float).values)
        n = len(values)
        row = approx[None if ctype == "<null>" else ctype]
        assert row.claims == n
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            target = math.ceil(q * n)
            ranks = np.nonzero(values == float(v))[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= 0.01 * n + 1e-9


def test_approx_distinct_and_heavy_hitters(spark, sf001):
    silver = silver_claims(spark, sf001)
    approx = analytics.approx_distinct_claimants_by_month(silver)
    exact = silver.filter(F.col("claim_date").isNotNull() & F.col("customer_id").isNotNull()).groupBy(
        F.trunc("claim_date", "month").alias("month")).agg(F.count_distinct("customer_id").alias("e"))
    for r in approx.join(exact, "month").collect():
        assert abs(r.approx_claimants - r.e) <= 0.05 * r.e
    claims = read_table(spark, sf001, "claims")
    hh = {r.policy_id: r.approx_claims for r in analytics.heavy_hitter_policies(claims).collect()}
    with_policy = claims.filter(F.col("policy_id").isNotNull())
    total = with_policy.count()
    for r in with_policy.groupBy("policy_id").count().collect():
        if r["count"] >= 0.001 * total:
            assert abs(hh[r.policy_id] - r["count"]) <= 0.0005 * total
        if r["count"] < 0.0005 * total:
            assert r.policy_id not in hh


def test_kmeans_fixed_point(spark, sf001):
    result = model_jobs.kmeans_claim_segments(spark, sf001).orderBy("cluster_id").collect()
    assert [r.cluster_id for r in result] == [0, 1, 2, 3, 4] and all(r.size > 0 for r in result)
    points = models.segment_features(silver_claims(spark, sf001)).toPandas().values
    centers = np.array([[r.c_log_amount, r.c_processing_days, r.c_policy_age_days] for r in result])
    dist = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    assign = dist.argmin(axis=1)
    for r in result:
        members = points[assign == r.cluster_id]
        assert len(members) == r.size
        assert np.allclose(members.mean(axis=0), centers[r.cluster_id], atol=1e-4)


def test_fraud_model_quality_and_scoring(spark, sf001, scratch):
    trained = model_jobs.fraud_model_training(spark, sf001, model_path=f"{scratch}/model")
    holdout = trained.filter("in_holdout").join(
        silver_claims(spark, sf001).groupBy("claim_id").agg(F.max("risk_score").alias("rs")), "claim_id")
    model_auc = models.area_under_roc(holdout, "fraud_probability")
    rule_auc = models.area_under_roc(holdout, "rs")
    assert model_auc >= rule_auc - 0.01
    scored = model_jobs.fraud_model_scoring(spark, sf001, model_path=f"{scratch}/model", out=f"{scratch}/scores")
    both = trained.filter("in_holdout").join(scored, "claim_id")
    diffs = both.select(F.max(F.abs(trained.fraud_probability - scored.fraud_probability))).first()[0]
    assert diffs is not None and diffs < 1e-12
    assert scored.count() == scored.select("claim_id").distinct().count()


def test_segment_values_are_read_from_storage(spark, sf001):
    files = models.segment_features(silver_claims(spark, sf001)).inputFiles()
    assert files and not any("claims.parquet" in file for file in files)
