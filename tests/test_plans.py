"""Plan shape: the audit runs inside the JVM, prunes its scans, and never multiplies rows."""

from __future__ import annotations

import re

import pytest

from claimwise.plans import analytics, checks, reporting, silver
from claimwise.plans.churn import header_key_intervals
from claimwise.plans.reserving import header_months
from claimwise.plans.silver import AuditState, claim_lines
from claimwise.sources.feeds import Feeds


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_python_and_no_cartesian_product(spark, data_root):
    plan = _plan(AuditState.from_dir(spark, f"{data_root}/sf0.001").report())
    assert "Join" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(analytics.member_claim_summary(spark, f"{data_root}/sf0.001"))
    claim_scans = [line for line in plan.splitlines() if "claim_feed" in line and "ReadSchema" in line]
    assert claim_scans
    for scan in claim_scans:
        assert "Notes" not in scan.split("ReadSchema")[1]


def test_claims_are_shuffled_once_for_the_header_chain(spark, data_root):
    plan = _plan(AuditState.from_dir(spark, f"{data_root}/sf0.001").current_headers)
    assert plan.count("Exchange hashpartitioning") == 1


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from oracle import rows_of_spark

    base = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(rows_of_spark(reporting.flagged_claims_report(spark, base)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_claims_are_numbered_before_their_lists_are_split(spark, data_root):
    lines = claim_lines(Feeds(spark, f"{data_root}/sf0.001").claims, "ICD10Codes", "ICD10Code")
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate posexplode") < plan.index("Window [")  # parents come first


def test_lines_of_equal_claims_take_turns(spark):
    rows = [("c", "m", "p", None, codes, 1) for codes in ("A;B", "A;B", "Z", None, "")]  # made up
    claims = spark.createDataFrame(
        rows, "ClaimID string, MemberID string, ProviderID string, IngestTimestamp timestamp, ICD10Codes string, DeliveryDate int"
    )
    numbered = {r.ClaimLineID: r.ICD10Code for r in claim_lines(claims, "ICD10Codes", "ICD10Code").collect()}
    assert numbered == {1: "", 2: "A", 3: "A", 4: "B", 5: "B", 6: "Z"}


def test_header_months_sort_each_claim_once(spark, data_root):
    assert _plan(header_months(Feeds(spark, f"{data_root}/sf0.001").claims)).count("Sort [") == 1


@pytest.mark.parametrize("table", ["diagnosis_lines", "procedure_lines", "claim_headers", "current_headers"])
def test_more_claims_get_more_partitions(spark, data_root, monkeypatch, table):
    monkeypatch.setattr(silver, "CLAIMS_PER_TASK", 50)
    state = AuditState.from_dir(spark, f"{data_root}/sf0.001")
    wanted = -(-state.feeds.claims.count() // 50)
    assert wanted > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert re.search(rf"hashpartitioning\(ClaimID#\d+, {wanted}\)", _plan(getattr(state, table)))


def test_orphan_lines_are_matched_in_as_many_partitions_as_claims_need(spark, data_root, monkeypatch):
    monkeypatch.setattr(silver, "CLAIMS_PER_TASK", 50)
    base = f"{data_root}/sf0.001"
    wanted = -(-Feeds(spark, base).claims.count() // 50)
    by_ids = rf"hashpartitioning\(ClaimID#\d+, MemberID#\d+, ProviderID#\d+, {wanted}\)"
    assert len(re.findall(by_ids, _plan(checks.orphan_claim_lines(spark, base)))) == 2


def test_current_headers_carry_only_the_columns_read(spark, data_root):
    narrow = AuditState.from_dir(spark, f"{data_root}/sf0.001").current_headers.select("ClaimID", "Amount")
    shuffled = narrow._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1]
    assert "Notes" not in shuffled.split("Relation")[0]


def test_review_sample_reads_the_stored_report(spark, data_root):
    assert "claim_feed" not in _plan(reporting.audit_review_sample(spark, f"{data_root}/sf0.001"))


def test_churn_deals_claims_by_their_ids_alone(spark, data_root):
    plan = header_key_intervals(Feeds(spark, f"{data_root}/sf0.001").claims)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInPandas" in plan
    assert all("Notes" not in x.split("Relation")[0] for x in plan.split("RepartitionByExpression")[1:])
