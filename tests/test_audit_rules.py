"""The audit rules on the hand-written fixture, with results worked out by hand."""

from __future__ import annotations

import pytest
from fixtures import DAY2, write_feeds

from claimwise.plans.churn import report_churn
from claimwise.plans.daily import DailyAuditJob, daily_audit_report
from claimwise.plans.silver import AuditState
from claimwise.sources.feeds import Feeds


@pytest.fixture(scope="module")
def day1(spark):
    return AuditState.from_dir(spark, write_feeds(spark, days=1))


def _flags(df, key):
    return {r[key]: r["RecordFlag"] for r in df.collect()}


def test_member_flags(day1):
    flags = _flags(day1.members_validated, "MemberID")
    assert flags == {
        "M1": "OK", "M2": "DUPLICATE NAMES FOUND", "M3": "DUPLICATE NAMES FOUND",
        "M4": "OK", "M5": "OK",  # NULL names are never duplicates
    }


def test_address_flags(day1):
    rows = {(r.ProviderID, r.address_line_id): r.RecordFlag for r in day1.addresses_validated.collect()}
    assert len(rows) == 7
    assert {k for k, v in rows.items() if v == "INVALID STATE"} == {("P3", 1), ("P4", 2)}
    assert rows[("P5", 1)] == "OK"  # a NULL state is not invalid


def test_provider_flags(day1):
    assert _flags(day1.providers_validated, "ProviderID") == {
        "P1": "OK", "P2": "DUPLICATE NAMES FOUND", "P3": "DUPLICATE NAMES FOUND, INVALID ADDRESS",
        "P4": "INVALID ADDRESS", "P5": "OK",
    }


def test_specialties_skip_empty_and_null_lists(day1):
    rows = day1.specialties.collect()
    assert len(rows) == 4
    assert {r.ProviderID for r in rows} == {"P1", "P2", "P3"}
    assert [r.Specialty for r in sorted(rows, key=lambda r: (r.ProviderID, r.spec_line_id))][:2] == [
        "Cardiology", "Oncology"]


def test_lines_split_exactly(day1):
    lines = day1.audited_lines.collect()
    assert len(lines) == 15  # C8 (NULL list) gives none; C9 gives 'A00', ' E11', ''
    invalid = sorted((r.ClaimID, r.ICD10Code) for r in lines if r.auditflag.endswith("Invalid Diagnosis"))
    assert invalid == [("C3", "X99"), ("C5", "X98"), ("C5", "X99"), ("C9", ""), ("C9", " E11")]
    assert all(r.auditflag in ("NEW", "NEW, Invalid Diagnosis") for r in lines)
    assert day1.procedure_lines.count() == 11


def test_purges(day1):
    assert day1.claim_headers.count() == 11
    current = {r.ClaimID for r in day1.current_headers.collect()}
    assert current == {"C1", "C2", "C3", "C4", "C5", "C8", "C9"}  # every C6 and C7 removed


def test_unparseable_values_become_null(day1):
    feeds = day1.feeds
    assert feeds.members.where("MemberID = 'M5'").first().DOB is None
    assert feeds.providers.where("ProviderID = 'P4'").first().LastVerified is None
    assert feeds.claims.where("ClaimID = 'C9'").first().Amount is None


def test_report(day1):
    report = {r.ClaimID: r.AuditDtl for r in day1.report().collect()}
    assert report == {
        "C2": "Invalid Provider",
        "C3": "Invalid Diagnosis",
        "C4": "Invalid Member",
        "C5": "Invalid Provider, Invalid Diagnosis, Invalid Member",
        "C9": "Invalid Diagnosis",
    }


def test_second_day_backfill(spark):
    st = AuditState.from_dir(spark, write_feeds(spark, days=2))
    members = _flags(st.members_validated, "MemberID")
    assert members["M2"] == "OK" and members["M3"] == "OK"  # a corrected name clears the flag
    providers = _flags(st.providers_validated, "ProviderID")
    assert providers["P4"] == "OK" and providers["P1"] == "OK"
    assert st.addresses.where("ProviderID = 'P4'").count() == 1
    assert st.specialties.where("ProviderID = 'P1'").count() == 0  # an empty list clears the rows
    c3 = st.providers.where("ProviderID = 'P1'").first()
    assert c3.Specialties == "[]"
    # Without pruning the old second line of C3 stays and C3 keeps its finding.
    report = {r.ClaimID: r.AuditDtl for r in st.report().collect()}
    assert report["C3"] == "Invalid Diagnosis"
    assert report["C5"] == "Invalid Provider, Invalid Diagnosis"


def test_daily_job_matches_backfill_and_prunes(spark, scratch):
    feeds_dir = write_feeds(spark, days=2)
    job = DailyAuditJob(spark, feeds_dir, f"{scratch}/daily-fixture")
    report = {r.ClaimID: r.AuditDtl for r in job.run().collect()}
    assert job.committed_days()[-1] == DAY2
    backfill = {r.ClaimID: r.AuditDtl for r in daily_audit_report(Feeds(spark, feeds_dir)).collect()}
    assert report == backfill
    assert "C3" not in report  # pruning removed the stale invalid line
    # C6 was purged on day 1 and delivered once more on day 2: it is back, clean.
    headers = spark.read.parquet(f"{scratch}/daily-fixture/days/{DAY2.isoformat()}/silver/claims_hdr")
    c6 = headers.where("ClaimID = 'C6'").collect()
    assert len(c6) == 1 and c6[0].Amount == 610.0 and c6[0].insertdate == DAY2
    # A rerun finds nothing left to do and changes nothing.
    again = {r.ClaimID: r.AuditDtl for r in job.run().collect()}
    assert again == report


def test_report_churn_follows_the_daily_reports(spark, scratch):
    feeds_dir = write_feeds(spark, days=2)
    root = f"{scratch}/daily-churn"
    job = DailyAuditJob(spark, feeds_dir, root)
    job.run()
    want, previous = [], {}
    for day in job.committed_days():
        gold = spark.read.parquet(f"{root}/days/{day.isoformat()}/gold/fraudulent_claims").collect()
        report = {(r.ClaimID, r.MemberID, r.ProviderID): r.AuditDtl for r in gold}
        want.append((
            day, len(report),
            sum(k not in previous for k in report),
            sum(k not in report for k in previous),
            sum(k in previous and previous[k] != v for k, v in report.items()),
        ))
        previous = report
    got = sorted(tuple(r) for r in report_churn(Feeds(spark, feeds_dir)).collect())
    assert got == want
    assert want[1][3] >= 1 and want[1][4] >= 1  # day 2 removes C3 and changes C5
