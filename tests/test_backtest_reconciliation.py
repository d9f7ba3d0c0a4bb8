"""Rule backtest, model drift and the balance of the claim fact."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimflow.operators.backtest import greatest_distance
from claimflow.operators.reconciliation import check_balance, claim_balance
from claimflow.plans import models
from claimflow.plans.quality import claims_to_fact_reconciliation
from claimflow.plans.star import fact_claims, silver_claims
from claimflow.sources.tables import read_table


def test_rules_are_counted_by_claim(spark, odd):
    silver = silver_claims(spark, odd).collect()
    reviews = {}
    for row in sorted(read_table(spark, odd, "fraud_reviews").collect(), key=lambda r: (r.review_date, r.review_id)):
        reviews[row.claim_id] = row.is_fraud
    reviewed = {r.claim_id for r in silver} & reviews.keys()
    frauds = {c for c in reviewed if reviews[c]}
    found = {r.rule_id: r for r in models.risk_rule_backtest(spark, odd).collect()}
    rules = read_table(spark, odd, "risk_rules").collect()
    assert found.keys() == {r.rule_id for r in rules}
    for rule in rules:
        sign = 1 if rule.comparator == ">" else -1
        hits = {r.claim_id for r in silver if r[rule.feature] is not None and sign * float(r[rule.feature]) > sign * rule.threshold} & reviewed
        row, caught = found[rule.rule_id], len(hits & frauds)
        assert (row.hits, row.fraud_hits) == (len(hits), caught)
        precision = caught / len(hits) if hits else None
        assert row.precision == (pytest.approx(precision) if hits else None)
        assert row.recall == pytest.approx(caught / len(frauds))
        assert row.lift == (pytest.approx(precision * len(reviewed) / len(frauds)) if hits else None)


def test_greatest_distance_of_two_score_columns(spark):
    rows = [(0.1, 0.2), (0.1, 0.9), (0.5, 0.5), (0.7, 0.95)]
    shares = [abs(sum(a <= x for a, _ in rows) - sum(b <= x for _, b in rows)) / 4 for x in sum(rows, ())]
    assert greatest_distance(spark.createDataFrame(rows, "a double, b double"), "a", "b") == max(shares)


def test_last_model_version_equals_the_trained_model(spark, sf001, scratch):
    drift = models.fraud_model_scoring_drift(spark, sf001, out=f"{scratch}/versions").collect()
    trained = {r.claim_id: r for r in models.fraud_model_training(spark, sf001, f"{scratch}/model").where("in_holdout").collect()}
    cutoffs = sorted({r.model_cutoff for r in drift})
    last = {r.claim_id: r for r in drift if r.model_cutoff == cutoffs[-1]}
    assert last.keys() == trained.keys() and len(drift) == len(cutoffs) * len(trained) and cutoffs[:1] <= [date(2025, 12, 31)]
    assert all(r.label == trained[c].label and r.fraud_probability == pytest.approx(trained[c].fraud_probability, abs=1e-6) for c, r in last.items())
    before = {r.claim_id: r.fraud_probability for r in drift if r.model_cutoff == cutoffs[-2]}
    assert all(r.previous_probability == before[c] and 0 <= r.drift <= 1 for c, r in last.items())
    assert spark.read.parquet(f"{scratch}/versions/versions").count() == len(cutoffs)


def test_fact_balances_and_a_lost_row_is_noticed(spark, odd, scratch):
    balance = {r.stage: r for r in claims_to_fact_reconciliation(spark, odd, out=f"{scratch}/balance").collect()}
    fact = fact_claims(spark, odd)
    assert balance["fact"].row_count == fact.count() and balance["repeats_removed"].row_count < 0 < balance["policy_fan_out"].row_count
    claims, policies = read_table(spark, odd, "claims"), read_table(spark, odd, "policies")
    lost = fact.where(F.col("claim_id") != fact.where("claim_amount > 0").first()["claim_id"])
    with pytest.raises(ValueError, match="row_count"):
        check_balance(claim_balance(claims, policies, lost))
    changed = fact.withColumn("claim_amount", (F.col("claim_amount") + F.lit(Decimal("0.01"))).cast("decimal(12,2)"))
    with pytest.raises(ValueError, match="amount"):
        check_balance(claim_balance(claims, policies, changed))


def test_empty_tables_balance(spark, odd):
    claims, policies = read_table(spark, odd, "claims").limit(0), read_table(spark, odd, "policies")
    balance = claim_balance(claims, policies, claims)
    check_balance(balance)
    assert {(r.row_count, r.amount) for r in balance.collect()} == {(0, Decimal("0.00"))}
