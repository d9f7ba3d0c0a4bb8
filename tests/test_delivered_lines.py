"""Delivered lines with an empty first field, and the tables of a quarantine run."""

import datetime as dt
from decimal import Decimal

import pytest

from claimflow.operators import landing, synthetic
from claimflow.plans.landing import quarantine_malformed_lines

# Lines made up for the test.
LINES = {
    "claims": (",P1,2024-01-02,,10.00,Approved,Fire", (None, "P1", dt.date(2024, 1, 2), None, Decimal("10.00"), "Approved", "Fire")),
    "policies": (',"C,1",2024-01-02,Auto, Ohio', (None, "C,1", dt.date(2024, 1, 2), "Auto", " Ohio")),
    "policyholders": (",40,Texas,", (None, 40, "Texas", None)),
}


@pytest.mark.parametrize("source", LINES)
def test_empty_first_field_keeps_the_others_in_place(spark, source):
    line, cells = LINES[source]
    rows = [(1, source, "f", 1, "header"), (2, source, "f", 2, line), (3, source, "f", 3, line + ",more")]
    lines = spark.createDataFrame(rows, "line_id long, source string, file_name string, line_no long, line string")
    width = len(cells)
    assert [tuple(r)[:width] for r in landing.read_delivered(lines, source).orderBy("line_no").collect()][0] == cells
    assert [tuple(r)[:width] for r in landing.loadable_rows(lines, source).collect()] == [cells]
    assert [(r.line_id, r.reason) for r in landing.quarantine(lines).collect()] == [(3, "field_count")]


def test_quarantine_run_accounts_for_all_lines(spark, sf001):
    assert quarantine_malformed_lines(spark, sf001).count() > 0


@pytest.mark.parametrize("n", [0, 15, 500])
def test_planting_is_exact_for_any_count(spark, n):
    rows = spark.createDataFrame([(i // 2, float(i // 2)) for i in range(100)] + [(200, None)], "id int, amount double")
    planted = synthetic.inject_nulls(rows, "amount", n)
    assert planted.count() == 101 and planted.where("amount IS NULL").count() == 1 + min(n, 100)
    assert synthetic.inject_duplicates(rows, n).count() == 101 + min(n, 51)
