"""Triangles, chain ladder, paths and arrival-time scores against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from claimflow.operators import development
from claimflow.operators.events import claim_status_as_of
from claimflow.operators.ranking import grouped_median, running_totals
from claimflow.plans.development import loss_development_triangle
from claimflow.sources.tables import read_table
from tests.helpers import norm_rows

UTC = dt.timezone.utc


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    ends, month = [], first.replace(day=1)
    while month <= last:
        month = (month + dt.timedelta(days=32)).replace(day=1)
        ends.append(month - dt.timedelta(days=1))
    return ends


def test_triangle_equals_the_state_at_every_month_end(spark, odd):
    events = read_table(spark, odd, "claim_events").where("event_time >= '2026-01-20'")
    origins = {r.claim_id: r.at.date().replace(day=1) for r in events.groupBy("claim_id").agg(F.min("event_time").alias("at")).collect()}
    expected = {(o, k): [0, Decimal(0)] for o in set(origins.values()) if o <= dt.date(2026, 6, 1) for k in range((6 - o.month) + 1)}
    for end in month_ends(dt.date(2026, 1, 1), dt.date(2026, 6, 30)):
        for row in claim_status_as_of(events, f"{end} 23:59:59.999999").collect():
            origin = origins[row.claim_id]
            cell = expected[origin, end.month - origin.month]
            cell[0] += 1
            cell[1] += 0 if row.latest_status == "Denied" else row.latest_amount or 0
    found = development.loss_triangle(events).collect()
    assert {(r.origin_month, r.development_month): [r.reported_claims, r.incurred] for r in found} == expected
    assert len(found) == len(expected) and sum(cell[0] for cell in expected.values()) > 100


def test_chain_ladder_equals_plain_products(spark, odd):
    triangle = loss_development_triangle(spark, odd)
    cells = {(r.origin_month, r.development_month): float(r.incurred) for r in triangle.collect()}
    oldest = max(k for _, k in cells)
    factors = []
    for k in range(oldest):
        both = [o for o, age in cells if age == k + 1]
        base = sum(cells[o, k] for o in both)
        factors.append(sum(cells[o, k + 1] for o in both) / base if base > 0 else 1.0)
    found = development.chain_ladder(triangle).collect()
    assert {r.origin_month for r in found} == {o for o, _ in cells} and len(found) == len({o for o, _ in cells})
    for row in found:
        age, product = max(k for o, k in cells if o == row.origin_month), 1.0
        for factor in factors[age:]:
            product *= factor
        assert row.development_month == age and float(row.latest_incurred) == cells[row.origin_month, age]
        assert (row.factor_to_ultimate, row.ultimate) == pytest.approx((product, cells[row.origin_month, age] * product))


def test_paths_and_medians(spark, odd):
    events = read_table(spark, odd, "claim_events")
    claims = defaultdict(dict)
    for row in events.collect():
        claims[row.claim_id][row.event_id] = row
    paths = defaultdict(list)
    for rows in claims.values():
        steps = sorted(rows.values(), key=lambda r: (r.event_time, r.event_id))
        path = " > ".join(r.event_type + (f":{r.claim_status}" if r.event_type == "decided" else "") for r in steps)
        paths[path].append((steps[-1].event_time - steps[0].event_time).total_seconds())
    found = development.process_paths(events.union(events.limit(50)).repartition(5)).collect()
    assert {r.path: r.claims for r in found} == {path: len(times) for path, times in paths.items()}
    assert all(r.median_seconds == pytest.approx(median(paths[r.path]), abs=1e-6) for r in found)


def test_medians_and_totals_of_any_order(spark):
    draw = random.Random(3)
    rows = [(g, draw.choice([0, 0, 5, draw.randrange(-50, 1000)])) for g in "abcd" for _ in range(draw.randrange(1, 60))]
    found = grouped_median(spark.createDataFrame(rows, "g string, v long"), "g", "v", 7).collect()
    assert {r.g: (r.n, r["median"]) for r in found} == {g: (len(vs), median(vs)) for g in "abcd" for vs in [[v for h, v in rows if h == g]]}
    totals = running_totals(spark.range(1000).repartition(7), ["id"], before=F.col("id"), count=F.lit(1)).collect()
    assert sorted(tuple(r) for r in totals) == [(i, i * (i - 1) // 2, i) for i in range(1000)]


def submission(event_id, claim, policy, day, arrived, amount=100):
    at = dt.datetime(2025, 1, 1, 23, 30, tzinfo=UTC) + dt.timedelta(days=day)
    return (event_id, claim, policy, "submitted", "Pending", Decimal(amount), at, dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=arrived), "web", None)


def invented_feed() -> list[tuple]:
    """Made-up submissions: late ones, ties, claims submitted again, and redelivered events."""
    draw = random.Random(5)
    rows = [submission(i, f"c{draw.randrange(90)}", f"p{draw.randrange(3)}", draw.choice([0, 10, 364, 365, 366, draw.randrange(800)]), i // 3, draw.choice([5, 20000])) for i in range(200)]
    return rows + [rows[k] for k in range(0, 200, 17)]
