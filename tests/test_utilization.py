"""Queries on the use of care over hand-made deliveries with NULLs, repeats and late corrections, and the extract."""

from __future__ import annotations

import datetime as dt
import hmac

import duckdb
import pytest
from oracle import TABLES, diff, rows_of_spark, rows_of_sql
from test_queries_vs_sql import query_function

from claimwise.plans import expected_sql, extracts
from claimwise.plans.expected_sql import FULL_STATE
from claimwise.schemas import LOCATION_TYPE

NAMES = [
    "member_care_episodes", "provider_referral_flows", "double_billed_services", "claims_outside_coverage",
    "claim_runoff_triangle", "claim_row_dispositions", "provider_address_history",
]
CLAIM = "ClaimID MemberID ProviderID ClaimDate ServiceDate Amount Status ICD10Codes CPTCodes ClaimType SubmissionChannel Notes"


def _claims():
    """A made-up feed: many small claims over five months, with every kind of odd row."""
    rows = []

    def add(month, day, claim, member, provider, service, amount="10.50", procedures="99213; 99214;"):
        codes = "A01" if provider == "P3" else "A01;zz"
        values = [claim, member, provider, service, service, amount, "Paid", codes, procedures, "Professional", "EDI", None]
        rows.append((*values, dt.datetime(2024, month, day, 3), dt.date(2024, month, day)))

    for k in range(60):
        month, day = 1 + k % 5, 1 + k * 7 % 28
        add(month, day, f"C{k}", f"M{k % 4}", f"P{k * 5 % 7}", f"2024-{1 + k % 3:02}-{1 + k * 11 % 28:02}", f"{k}.25")
        if k % 6 == 0 and month < 5:  # corrected later, once with another provider
            add(month + 1, day, f"C{k}", f"M{k % 4}", f"P{k % 3}", f"2024-03-{1 + k % 28:02}", None)
    add(1, 1, "D1", "M1", "P1", "2024-01-01")
    add(1, 1, "D1", "M1", "P1", "2024-01-01")  # purged from the start
    add(1, 2, "D2", None, "P1", "2024-01-01")
    add(3, 2, "D2", None, "P1", "2024-01-01")  # purged from March on
    add(1, 3, "D2", "M2", "P1", "2024-01-02")
    add(1, 4, "D3", "M1", "P1", "2024-01-05")
    add(1, 4, "D3", "M1", "P2", "2024-01-05")  # one update makes the two alike
    add(4, 4, "D3", "M1", "P3", "2024-01-05", "7")
    add(2, 1, "D4", "M3", None, "2024-02-01")
    add(2, 1, None, "M3", "P1", "2024-02-01")
    add(2, 1, "D5", "M3", "P1", "junk", "x")
    add(2, 1, "D6", "M3", "P1", "2024-02-01", "-5", None)
    add(3, 1, "E1", "M2", "P3", "2024-03-01")
    add(3, 1, "E2", "M2", "P3", "2024-03-01", "3", " 99214;99214")
    add(3, 1, "E3", "M2", "P1", "2024-03-09")
    add(3, 1, "E3", "M2", "P2", "2024-03-09")  # one claim id alone is no double billing
    return rows


def _members():
    def row(member, born, active, effective, month, day=1):
        return (member, f"Name {member}{day}", born, "F", "North", "HMO", effective, None, active, None, dt.date(2024, month, day))

    return [
        row("M0", "1980-02-29", "1.0", "2024-02-10", 1), row("M0", "1980-02-29", "0.0", "2024-02-01", 2, 20),
        row("M1", "1930-01-05", "0.0", None, 1), row("M1", "1930-01-05", "1.0", None, 3),
        row("M2", "2025-01-01", None, "2023-01-01", 1), row("M3", "1990-07-01", "0", "junk", 1), row(None, None, "0.0", "2020-01-01", 1),
    ]


def _providers():
    def row(provider, places, month):
        return (provider, f"Practice {provider}", ["Surgery"], places, True, "1", None, dt.date(2024, month, 1))

    a, b, c = ("1 Way", "Town", "TX"), ("2 Way", None, "ZZ"), (None, None, None)
    return [
        row("P1", [a, b, b], 1), row("P1", [a], 2), row("P1", [a, b], 3), row("P1", [], 4), row("P1", [a, None], 5),
        row("P2", [c, None], 1), row("P2", None, 2), row("P3", [a], 1), row(None, [a], 1),
    ]


@pytest.fixture(scope="module")
def made_up(spark, scratch):
    folder = f"{scratch}/made-up"
    location = LOCATION_TYPE.simpleString()
    tables = {
        "claim_feed": (_claims(), ", ".join(f"{c} string" for c in CLAIM.split()) + ", IngestTimestamp timestamp, DeliveryDate date"),
        "member_feed": (_members(), "MemberID string, Name string, DOB string, Gender string, Region string, PlanType string,"
                        " EffectiveDate string, Email string, IsActive string, LastUpdated string, DeliveryDate date"),
        "provider_feed": (_providers(), f"ProviderID string, Name string, Specialties array<string>, Locations array<{location}>,"
                          " IsActive boolean, TIN string, LastVerified string, DeliveryDate date"),
        "diagnosis_feed": ([("A01", "x", dt.date(2024, 1, 1))], "Code string, Description string, DeliveryDate date"),
        "state_codes": ([("TX", "Texas")], "StateCode string, StateName string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def views(made_up):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{made_up}/{name}.parquet/*.parquet')")
    return con


def test_a_provider_without_an_id_disables_the_strict_check(spark, made_up, views):
    """SQL's NOT IN returns no row once the list holds a NULL."""
    name = "audit_claim_providers_strict"
    got = rows_of_spark(query_function(name)(spark, made_up))
    assert got == rows_of_sql(views, expected_sql.QUERIES[name]) and {x[3] for x in got} == {None}


def test_extract_tells_no_ids(spark, made_up, views, scratch):
    key = b"made up for the test"
    got = extracts.deidentified_claims_extract(spark, made_up, key=key, warehouse=f"{scratch}/extract")
    want = views.execute(FULL_STATE + """
        SELECT ClaimID, MemberID, ProviderID, year(ServiceDate),
               CASE WHEN born <= ServiceDate THEN least(date_sub('year', born, ServiceDate), 90) END,
               gender, ClaimType, Status, Amount, ICD10Codes, CPTCodes
        FROM current_headers LEFT JOIN (
          SELECT MemberID AS id, CASE WHEN count(DISTINCT coalesce(CAST(DOB AS VARCHAR), '-')) = 1 THEN min(DOB) END AS born,
                 CASE WHEN count(DISTINCT coalesce(Gender, '-')) = 1 THEN min(Gender) END AS gender
          FROM members_lst GROUP BY MemberID) ON id = MemberID""").fetchall()

    def token(kind, x):
        return hmac.digest(key, f"{kind}:{x}".encode(), "sha256").hex()[:40]

    expected = sorted((token("claim", c), token("member", m), token("provider", p), *map(str, rest)) for c, m, p, *rest in want)
    assert sorted((*x[:3], *map(str, x[3:])) for x in got.collect()) == expected and expected
    again = extracts.deidentified_claims_extract(spark, made_up)
    assert again.count() == got.count() and not {x[0] for x in again.collect()} & {x[0] for x in expected}
    assert key.decode() not in got._jdf.queryExecution().toString()
