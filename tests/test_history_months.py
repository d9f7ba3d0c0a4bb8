"""Versions as of a date, and the fact stored by month."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from claimflow.operators.history import with_version
from claimflow.plans import merge
from claimflow.plans.merge import claims_upsert_from_landing, fact_by_month_refresh
from claimflow.plans.star import build_silver_claims
from claimflow.sources.monthly import MonthlyTable
from claimflow.sources.tables import read_table
from tests.helpers import as_multiset

HISTORY = "customer_id string, customer_age int, customer_region string, customer_tenure_days int, valid_from date, valid_to date"


def test_version_on_the_claim_date(spark):
    draw, day = random.Random(2), lambda n: None if n is None else dt.date(2025, 1, 1) + dt.timedelta(days=n)
    history = [(f"c{draw.randrange(12)}", draw.choice([None, 20, 30]), draw.choice([None, "a", "B"]), draw.choice([None, 1, 2]), day(draw.choice([None, *range(0, 50, 5)])), day(draw.choice([None, *range(10, 60, 5)]))) for _ in range(60)]
    claims = [(f"k{i % 150}", draw.choice([None, *(f"c{k}" for k in range(14))]), day(draw.choice([None, *range(-5, 65)]))) for i in range(200)]
    low = lambda v: (v is not None, v if v is not None else 0)
    expected = []
    for claim, customer, at in claims:
        held = [h for h in history if customer and at and h[0] == customer and (h[4] is None or h[4] <= at) and (h[5] is None or at < h[5])]
        best = max(held, key=lambda h: (low(h[3]), low(h[1]), (h[2] is not None, h[2] or ""), (h[4] is not None, h[4] or at)), default=(None,) * 6)
        expected.append((claim, customer, at, best[1], best[2], best[3], best[4]))
    found = with_version(spark.createDataFrame(claims, "claim_id string, customer_id string, claim_date date"), spark.createDataFrame(history, HISTORY))
    assert as_multiset(found.collect()) == as_multiset(expected)


def test_refresh_rewrites_only_months_that_change(spark, odd, scratch):
    found = fact_by_month_refresh(spark, odd, out=f"{scratch}/fact")
    full = build_silver_claims(claims_upsert_from_landing(spark, odd, out=f"{scratch}/claims"), read_table(spark, odd, "policies"))
    columns = [c for c in found.columns if c not in ("claim_month", "month_rewritten")]
    assert as_multiset(found.select(columns).collect()) == as_multiset(full.select(columns).collect())
    assert found.where("NOT claim_month <=> trunc(claim_date, 'month')").isEmpty()

    before = build_silver_claims(read_table(spark, odd, "claims"), read_table(spark, odd, "policies")).select(columns)
    signed = before.withColumn("sign", F.lit(-1)).union(found.select(columns).withColumn("sign", F.lit(1)))
    differing = signed.groupBy(columns).agg(F.sum("sign").alias("more")).where("more <> 0").selectExpr("trunc(claim_date, 'month')").distinct()
    rewritten = found.where("month_rewritten").select("claim_month").distinct()
    assert {r[0] for r in rewritten.collect()} <= {r[0] for r in differing.collect()}
    table = MonthlyTable(spark, f"{scratch}/fact", "claim_month")
    assert table.state()["rewritten"] == sorted(str(r[0]) if r[0] else "none" for r in differing.collect())

    folders = table.state()["folders"]
    again = fact_by_month_refresh(spark, odd, out=f"{scratch}/fact")
    assert table.state() == {**table.state(), "folders": folders, "rewritten": []}
    assert again.where("month_rewritten").isEmpty() and again.count() == found.count()


def test_a_month_without_rows_disappears(spark, scratch):
    table = MonthlyTable(spark, scratch, "m")
    rows = spark.createDataFrame([(1, dt.date(2025, 1, 1)), (2, dt.date(2025, 2, 1)), (3, None)], "n int, m date")
    table.replace(rows, [dt.date(2025, 1, 1), dt.date(2025, 2, 1), None])
    kept = table.state()["folders"]["2025-02-01"]
    table.replace(rows.where("n = 3").withColumn("n", F.lit(4)), [dt.date(2025, 1, 1), None])
    assert sorted((r.n, r.month_rewritten) for r in table.read().collect()) == [(2, False), (4, True)]
    assert table.state()["folders"]["2025-02-01"] == kept


@pytest.mark.parametrize("refresh", ["fact_by_month_refresh", "incremental_fact_refresh"])
def test_a_first_build_enriches_each_claim_once(spark, odd, scratch, monkeypatch, refresh):
    enriched = spark.sparkContext.accumulator(0)
    met = F.udf(lambda: enriched.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(merge, "build_silver_claims", lambda *tables: build_silver_claims(*tables).where(met()))
    for name in ("claims", "policies"):
        read_table(spark, odd, name).write.parquet(f"{scratch}/{name}.parquet")
    read_table(spark, odd, "landing_lines").limit(0).write.parquet(f"{scratch}/landing_lines.parquet")
    rows = getattr(merge, refresh)(spark, scratch, out=f"{scratch}/fact").count()
    assert rows and enriched.value == rows
