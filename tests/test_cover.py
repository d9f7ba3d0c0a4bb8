"""Cover reports against a day-by-day count in plain Python."""

import datetime as dt
import random
from collections import defaultdict

from claimflow.operators import cover

START, AS_OF = dt.date(2023, 11, 1), dt.date(2024, 6, 30)
LAST = dt.date(2024, 12, 31)


def day(n):
    return START + dt.timedelta(days=n)


def made_up_tables(spark):
    """Small random policies, terms and claims, with repeats, overlaps, gaps and bad terms."""
    rng = random.Random(5)
    policies = [(f"P{i}", f"C{i % 7}", rng.choice([None, day(i)]), rng.choice(["Auto", "Home"])) for i in range(40)]
    policies += policies[:3] + [("P1", "C9", day(300), "Life"), ("P2", "C2", None, "Auto")]
    terms = []
    for i in range(45):
        for _ in range(rng.randrange(4)):
            start = rng.randrange(300)
            end = None if rng.random() < 0.1 else day(start + rng.choice([-5, 0, 1, 30, 90]))
            terms.append((f"P{i}", day(start), end))
            if end and rng.random() < 0.4:
                terms.append((f"P{i}", end, end + dt.timedelta(days=20)))
    claims = [(f"K{rng.randrange(250)}", rng.choice([None, *[f"P{i}" for i in range(48)]]), rng.choice([None, *map(day, range(0, 400, 3))])) for _ in range(600)]
    return policies, terms + terms[:4], claims + claims[:5]


def frames(spark, policies, terms, claims):
    return (
        spark.createDataFrame(policies, "policy_id string, customer_id string, policy_start_date date, policy_type string"),
        spark.createDataFrame(terms, "policy_id string, term_start date, term_end date"),
        spark.createDataFrame(claims, "claim_id string, policy_id string, claim_date date"),
    )


def test_cover_reports_equal_a_count_of_days(spark):
    policies, terms, claims = made_up_tables(spark)
    policy_rows, term_rows, claim_rows = frames(spark, policies, terms, claims)
    by_policy = defaultdict(list)
    for policy, start, end in terms:
        if end is None or end > start:
            by_policy[policy].append((start, end or dt.date.max))

    def covered(policy, d):
        return any(s <= d < e for s, e in by_policy[policy])

    outside = {
        (k, p, d, max((e for _, e in by_policy[p] if e <= d), default=None), min((s for s, _ in by_policy[p] if s > d), default=None))
        for k, p, d in claims if d and by_policy.get(p) and not covered(p, d)
    }
    found = [tuple(r) for r in cover.claims_outside_cover(claim_rows, term_rows).collect()]
    assert len(found) == len(set(found)) and set(found) == outside and outside

    lapsed = set()
    for policy, owner in {(p[0], p[1]) for p in policies}:
        spans = by_policy.get(policy)
        if spans and (end := max(e for _, e in spans)) <= AS_OF:
            starts = [s for s, _ in spans]
            lapsed.add((policy, owner, min(starts), max(starts), end, (AS_OF - end).days))
    found = [tuple(r) for r in cover.lapsed_policies(policy_rows, term_rows, AS_OF).collect()]
    assert len(found) == len(set(found)) and set(found) == lapsed and lapsed

    types = {}
    for policy in {p[0] for p in policies}:
        rows = [p for p in policies if p[0] == policy]
        latest = max(p[2] or dt.date.min for p in rows)
        types[policy] = min(p[3] for p in rows if (p[2] or dt.date.min) == latest)
    days, ids = defaultdict(int), defaultdict(set)
    for policy, kind in types.items():
        d = START
        while d <= AS_OF:
            days[kind, d.year] += covered(policy, d)
            d += dt.timedelta(days=1)
    for k, p, d in claims:
        if d and d <= AS_OF and p in types and covered(p, d):
            ids[types[p], d.year].add(k)
    expected = {(*g, round(n / 365.25, 9), len(ids[g]), round(len(ids[g]) / (n / 365.25), 9)) for g, n in days.items() if n}
    found = cover.claim_frequency(policy_rows, claim_rows, term_rows, AS_OF).collect()
    assert {(r[0], r[1], round(r[2], 9), r[3], round(r[4], 9)) for r in found} == expected
    assert len(found) == len(expected)


def test_no_terms_no_rows(spark):
    policy_rows, term_rows, claim_rows = frames(spark, [("P1", "C1", None, "Auto")], [], [("K1", "P1", START)])
    assert cover.claims_outside_cover(claim_rows, term_rows).count() == 0
    assert cover.lapsed_policies(policy_rows, term_rows, AS_OF).count() == 0
    assert cover.claim_frequency(policy_rows, claim_rows, term_rows, AS_OF).count() == 0
