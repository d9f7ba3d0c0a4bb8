"""Claim enrichment on a small hand-built fixture that hits each risk threshold, both
ends of the 365-day span, every reachable score and the NULL paths."""

import datetime as dt
from decimal import Decimal

import pytest

from claimflow import schemas
from claimflow.operators import reports, star
from claimflow.plans.star import build_silver_claims


def d(s):
    return dt.date.fromisoformat(s) if s else None


def amount(s):
    return Decimal(s) if s else None


CLAIMS = [
    ("K01", "POL1", "2023-01-02", "2023-01-05", "10000.00", "Approved", "Fire"),
    ("K01", "POL1", "2023-01-02", "2023-01-05", "10000.00", "Approved", "Fire"),
    ("K02", "POL1", "2023-01-10", "2023-01-14", "10000.01", "Approved", "Fire"),
    ("K03", "POL1", "2023-01-10", None, "500.00", "Pending", "Theft"),
    ("K04", "POL1", "2023-01-20", "2023-01-21", None, "Denied", "Theft"),
    ("K05", "POL1", "2023-01-30", "2023-02-09", "20000.00", "Denied", "Flood"),
    ("K06", "POL1", "2023-01-31", "2023-02-07", "15000.00", "Approved", "Flood"),
    ("K07", "POL1", "2023-03-01", "2023-03-04", "100.00", "Approved", "Wind"),
    ("K08", "POL2", "2022-11-06", "2022-11-10", "200.00", "Approved", "Wind"),
    ("K09", "POL2", "2023-11-06", "2023-11-08", "301.00", "Denied", "Wind"),
    ("K10", "POL2", "2023-11-07", None, "400.00", "Pending", "Wind"),
    ("K11", "POL3", "2023-05-05", "2023-05-06", "50.00", None, None),
    ("K12", "POL9", "2023-05-06", "2023-05-03", "12000.00", "Approved", "Collision"),
    ("K13", "POL2", None, None, "10.00", "Pending", "Fire"),
    ("K14", "POL2", None, None, "20.00", "Pending", "Fire"),
]
POLICIES = [
    ("POL1", "CUST1", "2023-01-01", "Auto", "NEW YORK"),
    ("POL2", "CUST2", "2022-01-01", "Home", "ohio"),
    ("POL3", "CUST3", None, "Life", "Ohio"),
    ("POL4", "CUST1", "2023-06-01", "Health", None),
]

# claim: (customer, type id, policy age, processing days, last 12m, score, category)
EXPECTED = {
    "K01": ("CUST1", 3, 1, 3, 0, 3, "Medium"),
    "K02": ("CUST1", 3, 9, 4, 1, 5, "High"),
    "K03": ("CUST1", 5, 9, None, 1, 3, "Medium"),
    "K04": ("CUST1", 5, 19, 1, 3, 3, "Medium"),
    "K05": ("CUST1", 4, 29, 10, 4, 7, "Critical"),
    "K06": ("CUST1", 4, 30, 7, 5, 4, "Medium"),
    "K07": ("CUST1", 6, 59, 3, 6, 2, "low"),
    "K08": ("CUST2", 6, 309, 4, 0, 0, "low"),
    "K09": ("CUST2", 6, 674, 2, 1, 0, "low"),
    "K10": ("CUST2", 6, 675, None, 1, 0, "low"),
    "K11": ("CUST3", None, None, 1, 0, 0, "low"),
    "K12": (None, 2, None, -3, 0, 2, "low"),
    "K13": ("CUST2", 3, None, None, 2, 0, "low"),
    "K14": ("CUST2", 3, None, None, 2, 0, "low"),
}


@pytest.fixture()
def fixture_tables(spark):
    claims = spark.createDataFrame(
        [(a, b, d(c), d(e), amount(f), g, h) for a, b, c, e, f, g, h in CLAIMS], schemas.CLAIMS
    )
    policies = spark.createDataFrame(
        [(a, b, d(c), e, f) for a, b, c, e, f in POLICIES], schemas.POLICIES
    )
    return claims, policies


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_fact_features(spark, fixture_tables, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        claims, policies = fixture_tables
        silver = build_silver_claims(claims, policies)
        dim = star.dim_claim_type(silver)
        fact = star.fact_claims(silver, dim)
        rows = {r.claim_id: r for r in fact.collect()}
        assert len(rows) == 14 and fact.count() == 14
        for claim_id, exp in EXPECTED.items():
            r = rows[claim_id]
            got = (r.customer_id, r.claim_type_id, r.policy_age_days, r.processing_time_days,
                   r.claims_last_12m, r.risk_score, r.risk_category)
            assert got == exp, claim_id
        types = {r.claim_type: r.claim_type_id for r in dim.collect()}
        assert types == {None: 1, "Collision": 2, "Fire": 3, "Flood": 4, "Theft": 5, "Wind": 6}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_reports_on_fixture(spark, fixture_tables):
    claims, policies = fixture_tables
    silver = build_silver_claims(claims, policies)
    dim = star.dim_claim_type(silver)
    fact = star.fact_claims(silver, dim)
    assert [tuple(r) for r in reports.approval_rate(fact).collect()] == [(6, 14, 42.86)]
    payout = {r.claim_status: int(r.avg_claim_amount) for r in reports.avg_payout_by_status(fact).collect()}
    assert payout == {"Approved": 7883, "Denied": 10151}
    counts = [tuple(r) for r in reports.risk_category_counts(fact).collect()]
    assert counts == [("low", 8), ("Medium", 4), ("Critical", 1), ("High", 1)]
    times = [tuple(r) for r in reports.avg_decision_time(fact, dim).collect()]
    assert times == [
        ("Collision", "Approved", -3), ("Fire", "Approved", 3), ("Flood", "Denied", 10),
        ("Flood", "Approved", 7), ("Theft", "Denied", 1), ("Wind", "Approved", 3), ("Wind", "Denied", 2),
    ]
    trend = [tuple(r) for r in reports.monthly_claim_trend(fact).collect()]
    assert trend == [(2, None), (1, "Nov-2022"), (6, "Jan-2023"), (1, "Mar-2023"), (2, "May-2023"), (2, "Nov-2023")]


def test_empty_input(spark):
    claims = spark.createDataFrame([], schemas.CLAIMS)
    policies = spark.createDataFrame([], schemas.POLICIES)
    silver = build_silver_claims(claims, policies)
    fact = star.fact_claims(silver, star.dim_claim_type(silver))
    assert [tuple(r) for r in reports.approval_rate(fact).collect()] == [(0, 0, None)]
    assert reports.avg_payout_by_status(fact).count() == 0
    assert reports.monthly_claim_trend(fact).count() == 0


def test_history_matches_brute_force(spark, sf001):
    """claims_last_12m equals a direct count over joined rows of the same policy."""
    import pandas as pd

    from claimflow.sources.tables import read_table

    claims = read_table(spark, sf001, "claims")
    policies = read_table(spark, sf001, "policies")
    silver = build_silver_claims(claims, policies).toPandas()
    got = silver[["policy_id", "claim_date", "claims_last_12m"]].drop_duplicates()
    s = silver.assign(k=silver.policy_id.fillna("<null>"))
    expected = {}
    for key, grp in s.groupby("k"):
        dates = grp.claim_date.tolist()
        has_id = grp.claim_id.notna().tolist()
        for day in set(dates):
            if day is None or pd.isna(day):
                n = sum(1 for x, h in zip(dates, has_id) if (x is None or pd.isna(x)) and h)
            else:
                n = sum(1 for x, h in zip(dates, has_id)
                        if h and x is not None and not pd.isna(x) and 1 <= (day - x).days <= 365)
            expected[(key, None if day is None or pd.isna(day) else day)] = n
    for r in got.itertuples():
        day = None if r.claim_date is None or pd.isna(r.claim_date) else r.claim_date
        assert expected[(r.policy_id if isinstance(r.policy_id, str) else "<null>", day)] == r.claims_last_12m
