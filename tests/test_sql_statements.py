"""Every query that ships a SQL statement returns the same rows (and, for ordered
reports, the same order) as DuckDB running that statement over the same tables."""

import importlib

import pytest

from claimflow.plans.sql import statements
from tests.helpers import as_multiset, duckdb_rows, norm_rows

PLAN_MODULES = ["star", "analytics", "quality", "landing", "merge", "publish", "jobs", "models", "synthetic", "development"]
ORDERED = {"risk_category_counts", "avg_decision_time", "monthly_claim_trend", "status_distribution",
           "top_policies_by_claim_count", "top_policyholders_by_approved_amount"}


def query_function(name):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"claimflow.plans.{module}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(statements()))
def test_query_matches_statement(spark, name, folder_name):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    df = query_function(name)(spark, folder)
    cols, expected = duckdb_rows(folder, statements()[name])
    assert df.columns == cols
    got = df.collect()
    if name in ORDERED:
        assert norm_rows(got) == norm_rows(expected)
    else:
        assert as_multiset(got) == as_multiset(expected)
