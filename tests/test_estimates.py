"""Estimates and samples checked against exact answers within their stated error."""

from __future__ import annotations

import math
from collections import Counter

from claimwise.plans import estimates, reporting
from claimwise.plans.silver import AuditState


def test_distinct_members_per_provider(spark, data_root):
    base = f"{data_root}/sf0.1"
    headers = AuditState.from_dir(spark, base).current_headers.select("ProviderID", "MemberID").distinct()
    exact = Counter(r.ProviderID for r in headers.collect())
    got = {r.ProviderID: r.members_estimate for r in estimates.approx_distinct_members_per_provider(spark, base).collect()}
    assert set(got) == set(exact)
    for pid, n in exact.items():
        if n < 10:
            assert got[pid] == n
        else:
            assert abs(got[pid] - n) <= 0.1 * n


def test_amount_quantiles_rank_error(spark, data_root):
    base = f"{data_root}/sf0.1"
    amounts = {}
    for r in AuditState.from_dir(spark, base).current_headers.where("Amount IS NOT NULL").select(
            "ClaimType", "Amount").collect():
        amounts.setdefault(r.ClaimType, []).append(r.Amount)
    got = estimates.approx_amount_quantiles_by_claim_type(spark, base).collect()
    assert {r.ClaimType for r in got} == set(amounts)
    for r in got:
        values = amounts[r.ClaimType]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(x < v for x in values)
            at_or_below = sum(x <= v for x in values)
            assert below <= q * n + 0.01 * n
            assert at_or_below >= q * n - 0.01 * n


def test_review_sample_is_stratified_and_reproducible(spark, data_root):
    base = f"{data_root}/sf0.1"
    report = reporting.flagged_claims_report(spark, base)
    strata = Counter(r.AuditDtl for r in report.select("AuditDtl").collect())
    first = reporting.audit_review_sample(spark, base, seed=11).collect()
    second = reporting.audit_review_sample(spark, base, seed=11).collect()
    assert sorted(first) == sorted(second)
    assert len(set(first)) == len(first)
    report_rows = set(report.collect())
    assert set(first) <= report_rows
    sampled = Counter(r.AuditDtl for r in first)
    for stratum, n in strata.items():
        slack = 3 * math.sqrt(0.0475 * n) + 1
        assert abs(sampled.get(stratum, 0) - 0.05 * n) <= slack
    other = reporting.audit_review_sample(spark, base, seed=12).collect()
    assert set(other) != set(first)


def test_top_diagnosis_codes_within_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    tokens = AuditState.from_dir(spark, base).feeds.claims.select("ICD10Codes").collect()
    exact = Counter()
    for r in tokens:
        if r.ICD10Codes is None:
            continue
        for t in r.ICD10Codes.split(";"):
            t = t.strip()
            if t:
                exact[t] += 1
    got = {r.code: r.est_count for r in estimates.approx_top_diagnosis_codes(spark, base).collect()}
    assert len(got) == min(50, len(exact))
    fiftieth = sorted(exact.values(), reverse=True)[len(got) - 1]
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.05 * exact[code]
    for code, n in exact.items():
        if n > fiftieth * 1.05:
            assert code in got
