"""Physical plans: no report pairs up rows (no cartesian product or
nested-loop join), none runs row-at-a-time Python, and scans read only
the columns they need with the cleaning filters pushed to the reader."""

from __future__ import annotations

import contextlib
import io

import pytest

from skupulse.__main__ import report_jobs
from skupulse.operators.cleaning import clean_transactions
from skupulse.plans import jobs
from skupulse.sources import load_tables
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(report_jobs()))
def test_no_pairing_or_row_python(spark, name):
    text = plan_text(report_jobs()[name](spark, f"{data_dir()}/sf0.001"))
    assert not [op for op in FORBIDDEN if op in text], name


def test_audit_counts_read_three_columns(spark):
    text = plan_text(jobs.raw_audit_counts(spark, f"{data_dir()}/sf0.001"))
    schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert schema.split("struct<", 1)[1].count(":") == 3
    for column in ("customer_id", "quantity", "price"):
        assert column in schema


def test_cleaning_filters_reach_the_scan(spark):
    t = load_tables(spark, f"{data_dir()}/sf0.001")
    text = plan_text(clean_transactions(t.invoice_lines, t.admin_codes))
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    for f in ("IsNotNull(customer_id)", "GreaterThan(quantity,0)", "GreaterThan(price,0.0)"):
        assert f in pushed
    # Only the admin codes move; the lines stay where they are read.
    assert "SortMergeJoin" not in text and "RoundRobin" not in text
    assert all("_admin_code" in line for line in text.splitlines() if "hashpartitioning" in line)
    assert "loaded_at" not in next(line for line in text.splitlines()
                                   if line.startswith("ReadSchema"))
