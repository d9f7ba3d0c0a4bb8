"""Values of scheduled jobs and settings-driven scores against plain Python."""

from __future__ import annotations

from collections import defaultdict

from claimflow.plans import jobs
from claimflow.plans.quality import null_profile
from claimflow.plans.star import risk_score_from_rules, silver_claims
from claimflow.sources.tables import read_table
from tests.helpers import as_multiset


def test_scores_follow_the_settings_tables(spark, odd):
    rules = read_table(spark, odd, "risk_rules").where("active").collect()
    bands = sorted(read_table(spark, odd, "risk_bands").collect(), key=lambda b: (b.max_score is None, b.max_score))
    expected = []
    for row in silver_claims(spark, odd).collect():
        met = lambda r: row[r.feature] is not None and (float(row[r.feature]) > r.threshold if r.comparator == ">" else float(row[r.feature]) < r.threshold)
        score = sum(r.points for r in rules if met(r))
        band = next(b.risk_category for b in bands if b.max_score is None or score <= b.max_score)
        expected.append((row.claim_id, row.policy_id, row.claim_date, score, band))
    assert as_multiset(risk_score_from_rules(spark, odd).collect()) == as_multiset(expected)


def test_report_jobs_write_what_the_reports_return(spark, odd, scratch):
    counts = {r.report_name: r.row_count for r in jobs.quality_report_job(spark, odd, out=f"{scratch}/quality").collect()}
    assert len(counts) == 6 and all(spark.read.parquet(f"{scratch}/quality/{name}").count() == n for name, n in counts.items())
    assert as_multiset(spark.read.parquet(f"{scratch}/quality/null_profile").collect()) == as_multiset(null_profile(spark, odd).collect())
    counts = {r.report_name: r.row_count for r in jobs.claim_reports_job(spark, odd, out=f"{scratch}/claims").collect()}
    categories = defaultdict(int)
    for row in silver_claims(spark, odd).collect():
        categories[row.risk_category] += 1
    written = spark.read.parquet(f"{scratch}/claims/reports/risk_category_counts").collect()
    assert len(counts) == 5 and {r[0]: r[1] for r in written} == categories
