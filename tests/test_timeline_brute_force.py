"""Timeline and quality queries against direct pandas computations."""

import datetime as dt
from itertools import combinations

import pandas as pd
import pytest

from claimflow.operators import quality, timeline
from claimflow.operators.events import claims_vs_events
from claimflow.plans.star import silver_claims
from claimflow.schemas import ID_COLUMN
from claimflow.sources.tables import raw_tables, read_table


def nn(v):
    return v is not None and not (isinstance(v, float) and pd.isna(v)) and v is not pd.NaT


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_cross_policy_pairs(spark, folder_name):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    silver = silver_claims(spark, folder)
    got = {r.customer_id: (r.close_pairs, r.policies_involved)
           for r in timeline.cross_policy_claim_pairs(silver).collect()}
    rows = silver.select("customer_id", "policy_id", "claim_date").toPandas()
    rows = rows[rows.customer_id.notna() & rows.policy_id.notna() & rows.claim_date.notna()]
    expected = {}
    for cust, grp in rows.groupby("customer_id"):
        recs = list(grp.itertuples(index=False))
        pairs, involved = 0, set()
        for a, b in combinations(recs, 2):
            if a.policy_id != b.policy_id and abs((a.claim_date - b.claim_date).days) <= 30:
                pairs += 1
                involved.update([a.policy_id, b.policy_id])
        if pairs:
            expected[cust] = (pairs, len(involved))
    assert got == expected


def test_backlog_and_survival(spark, sf001):
    claims = read_table(spark, sf001, "claims")
    policies = read_table(spark, sf001, "policies")
    c = claims.distinct().toPandas()
    c = c[c.claim_date.notna()]
    got = {r.month_end: (r.open_claims, r.filed_in_month)
           for r in timeline.decision_backlog_by_month(claims).collect()}
    start = min(c.claim_date).replace(day=1)
    month = start
    as_of = dt.date(2026, 6, 30)
    while month <= as_of:
        nxt = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        end = nxt - dt.timedelta(days=1)
        open_n = sum(1 for r in c.itertuples() if r.claim_date <= end and (not nn(r.decision_date) or r.decision_date > end))
        filed = sum(1 for r in c.itertuples() if month <= r.claim_date <= end)
        assert got.pop(end) == (open_n, filed)
        month = nxt
    assert not got

    p = policies.toPandas()
    p = p[p.policy_id.notna()]
    subjects = {}
    for pid, grp in p.groupby("policy_id"):
        starts = grp.policy_start_date
        if starts.notna().all() and len(set(starts)) == 1 and starts.iloc[0] <= as_of:
            subjects[pid] = starts.iloc[0]
    cc = claims.toPandas()
    times = {}
    for pid, s in subjects.items():
        dates = [d for d in cc[cc.policy_id == pid].claim_date if nn(d) and s <= d <= as_of]
        times[pid] = ((min(dates) - s).days, True) if dates else ((as_of - s).days, False)
    surv = 1.0
    expected = []
    for t in sorted({t for t, e in times.values() if e}):
        at_risk = sum(1 for x, _ in times.values() if x >= t)
        events = sum(1 for x, e in times.values() if e and x == t)
        surv *= 1 - events / at_risk
        expected.append((t, at_risk, events, round(surv, 9)))
    got_km = [(r.t, r.at_risk, r.events, round(r.survival, 9))
              for r in sorted(timeline.time_to_first_claim_survival(policies, claims).collect())]
    assert got_km == expected


def test_duplicate_submissions_and_versions(spark, odd):
    claims = read_table(spark, odd, "claims")
    c = claims.distinct().toPandas()
    keys = ["policy_id", "claim_date", "claim_amount", "claim_type"]
    c = c.dropna(subset=keys + ["claim_id"])
    expected = set()
    for k, grp in c.groupby(keys):
        ids = sorted(set(grp.claim_id))
        for a, b in combinations(ids, 2):
            expected.add((a, b) + tuple(k))
    got = {tuple(r) for r in timeline.possible_duplicate_submissions(claims).collect()}
    assert got == expected

    tables = raw_tables(spark, odd)
    got_v = {(r.table_name, r.id): (r.versions, tuple(r.differing_columns))
             for r in quality.conflicting_key_versions(tables, ID_COLUMN).collect()}
    expected_v = {}
    for name, df in tables.items():
        pdf = df.distinct().toPandas()
        key = ID_COLUMN[name]
        pdf = pdf[pdf[key].notna()]
        for ident, grp in pdf.groupby(key):
            if len(grp) >= 2:
                diff = tuple(sorted(col for col in pdf.columns if col != key
                                    and len({repr(v) if nn(v) else "NULL" for v in grp[col]}) > 1))
                expected_v[(name, ident)] = (len(grp), diff)
    assert got_v == expected_v


def test_reconciliation(spark, odd):
    claims = read_table(spark, odd, "claims")
    events = read_table(spark, odd, "claim_events")
    got = {r.claim_id: (r.issue, r.table_status, r.event_status)
           for r in claims_vs_events(claims, events).collect()}
    ev = events.dropDuplicates(["event_id"]).toPandas().sort_values(["event_time", "event_id"])
    latest = ev.groupby("claim_id").claim_status.last().to_dict()
    tab = claims.distinct().toPandas()
    statuses = {cid: [s for s in grp.claim_status] for cid, grp in tab.groupby("claim_id")}
    expected = {}
    for cid in set(latest) | set(statuses):
        table_vals = [s for s in statuses.get(cid, []) if nn(s)]
        table_status = min(table_vals) if table_vals else None
        if cid not in statuses:
            expected[cid] = ("missing_in_table", None, latest[cid])
        elif cid not in latest:
            expected[cid] = ("missing_in_events", table_status, None)
        elif latest[cid] not in statuses[cid]:
            expected[cid] = ("status_differs", table_status, latest[cid])
    assert got == expected
