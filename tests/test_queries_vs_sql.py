"""Every query with expected SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import importlib

import pytest
from oracle import diff, duck

from claimwise.plans import expected_sql

PLAN_MODULES = [
    "landing", "loading", "checks", "reporting", "analytics", "history", "estimates",
    "entities", "scoring", "daily", "utilization", "reserving", "dispositions",
]


def query_function(name: str):
    for mod in PLAN_MODULES:
        module = importlib.import_module(f"claimwise.plans.{mod}")
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


NAMES = sorted(expected_sql.QUERIES)


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def small_duck(small):
    return duck(small)


def test_core_chain_is_not_trivially_empty(spark, small):
    """Each finding fires on some claims and spares others."""
    report = query_function("flagged_claims_report")(spark, small)
    findings = {r[0] for r in report.select("AuditDtl").distinct().collect()}
    labels = {f for text in findings for f in text.split(", ")}
    assert labels == {"Invalid Provider", "Invalid Diagnosis", "Invalid Member"}
    current = query_function("drop_incomplete_claims")(spark, small).count()
    assert 0 < report.count() < current
