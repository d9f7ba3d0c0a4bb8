"""Delivered-line parsing against a line-by-line check built on Python's csv
module, on the shipped tables and on hand-made dirty lines."""

import csv
import datetime as dt
import re
from decimal import Decimal

import pytest

from claimflow.operators import landing
from claimflow.schemas import RAW
from claimflow.sources.tables import read_table

BOM = "﻿"


def ok_int(s):
    return re.fullmatch(r"[+-]?[0-9]+", s) is not None and -2**31 <= int(s) < 2**31


def ok_date(s):
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s) is None:
        return False
    try:
        dt.date.fromisoformat(s)
        return True
    except ValueError:
        return False


def ok_amount(s):
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})", s) is None:
        return False
    return abs(Decimal(s)) < Decimal(10) ** 10


CHECK = {"int": ok_int, "date": ok_date, "decimal": ok_amount}


def kind(field):
    name = field.dataType.typeName()
    return {"integer": "int", "date": "date", "decimal": "decimal"}.get(name)


def csv_module_quarantine(rows):
    headers = {}
    for r in rows:
        if r["line_no"] == 1:
            headers[r["file_name"]] = r["line"].rstrip("\r").removeprefix(BOM) if r["line"].endswith("\r") else r["line"].removeprefix(BOM)
    out = {}
    for r in rows:
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        norm = text.removeprefix(BOM)
        if r["line_no"] == 1 or norm == headers.get(r["file_name"]) or text == "":
            continue
        fields = next(csv.reader([text]))
        schema = RAW[r["source"]]
        if len(fields) != len(schema.fields):
            out[r["line_id"]] = "field_count"
            continue
        for value, field in zip(fields, schema.fields):
            k = kind(field)
            if k and value != "" and not CHECK[k](value):
                out[r["line_id"]] = "bad_value"
                break
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_quarantine_matches_csv_module(spark, folder_name):
    import os

    from tests.conftest import data_root

    lines = read_table(spark, os.path.join(data_root(), folder_name), "landing_lines")
    expected = csv_module_quarantine([r.asDict() for r in lines.collect()])
    got = {r.line_id: r.reason for r in landing.quarantine(lines).collect()}
    assert got == expected


DIRTY = [
    # Made-up delivery lines for the test, covering every kind of dirt.
    (1, "claims", "c_20260701.csv", 1, BOM + "claim_id,policy_id,claim_date,decision_date,claim_amount,claim_status,claim_type\r"),
    (2, "claims", "c_20260701.csv", 2, "K1,P1,2024-01-02,,1234.50,Approved,Fire\r"),
    (3, "claims", "c_20260701.csv", 3, "K2,P1,2024-13-45,n/a,abc,Denied,Theft"),
    (4, "claims", "c_20260701.csv", 4, ""),
    (5, "claims", "c_20260701.csv", 5, "K3,P2,2024-02-03"),
    (6, "claims", "c_20260701.csv", 6, 'K4,P2,2024-02-03,,10.00,Approved,"Flood, see notes"'),
    (7, "claims", "c_20260701.csv", 7, "K5,P3,2024-02-03,,1,234.50,Approved,Wind"),
    (8, "claims", "c_20260701.csv", 8, "claim_id,policy_id,claim_date,decision_date,claim_amount,claim_status,claim_type"),
    (9, "claims", "c_20260701.csv", 9, "K6,P3,2024-02-04,,-5.5,Pending ,Wind  ,extra" + "x" * 5000),
]


def test_dirty_lines(spark):
    from claimflow.schemas import LANDING_LINES

    lines = spark.createDataFrame(DIRTY, LANDING_LINES)
    rows = {r.line_no: r for r in landing.read_delivered(lines, "claims").collect()}
    assert sorted(rows) == [2, 3, 5, 6, 7, 8, 9]
    assert rows[2].claim_amount == Decimal("1234.50") and rows[2].decision_date is None
    assert rows[2].claim_type == "Fire"
    assert rows[3].claim_date is None and rows[3].decision_date is None and rows[3].claim_amount is None
    assert rows[5].claim_date == dt.date(2024, 2, 3) and rows[5].claim_type is None
    assert rows[6].claim_type == "Flood, see notes"
    assert rows[7].claim_amount == Decimal("1") and rows[7].claim_status == "234.50"
    assert rows[8].claim_id == "claim_id" and rows[8].claim_date is None
    assert rows[9].claim_amount == Decimal("-5.50") and rows[9].claim_status == "Pending "
    reasons = {r.line_no: r.reason for r in landing.quarantine(lines).collect()}
    assert reasons == {3: "bad_value", 5: "field_count", 7: "field_count", 9: "field_count"}
    audit = landing.file_audit(lines).collect()[0]
    assert (audit.total_lines, audit.header_lines, audit.blank_lines, audit.data_lines,
            audit.quarantined_lines, audit.has_bom, audit.crlf_lines) == (9, 2, 1, 6, 4, True, 2)


def test_no_line_is_lost(spark, scratch):
    """A file that comes without its first line loads; a line of an unknown source stops the job."""
    from claimflow.plans.landing import split_delivery
    from claimflow.schemas import LANDING_LINES

    lines = spark.createDataFrame([*DIRTY, (10, "claims", "d_20260702.csv", 2, "K9,P1,2024-01-02,,1.50,Approved,Fire"), (11, "claims", "d_20260702.csv", 3, "K8,P1")], LANDING_LINES)
    split = split_delivery(lines, f"{scratch}/split")
    assert {(r.claim_id, r.line_no) for r in split["claims"].collect()} == {("K1", 2), ("K4", 6), ("K9", 2)}
    assert {r.line_id for r in split["quarantine"].collect()} == {3, 5, 7, 9, 11}
    assert split["policies"].count() == 0
    audit = {r.file_name: (r.total_lines, r.data_lines) for r in landing.file_audit(lines).collect()}
    assert audit["d_20260702.csv"] == (2, 2)
    with pytest.raises(RuntimeError, match="12 lines were delivered"):
        split_delivery(lines.union(lines.limit(1).selectExpr("line_id", "'other'", "file_name", "line_no", "line")), f"{scratch}/lost")
