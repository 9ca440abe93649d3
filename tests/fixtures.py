"""A tiny hand-written set of feeds that exercises every rule of the audit.

All names, ids, e-mail addresses and codes below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import types as T

DAY1 = dt.date(2024, 6, 1)
DAY2 = dt.date(2024, 6, 2)

CLAIM_RAW = T.StructType(
    [T.StructField(c, T.StringType()) for c in (
        "ClaimID", "MemberID", "ProviderID", "ClaimDate", "ServiceDate", "Amount", "Status",
        "ICD10Codes", "CPTCodes", "ClaimType", "SubmissionChannel", "Notes")]
    + [T.StructField("IngestTimestamp", T.TimestampType()), T.StructField("DeliveryDate", T.DateType())]
)
MEMBER_RAW = T.StructType(
    [T.StructField(c, T.StringType()) for c in (
        "MemberID", "Name", "DOB", "Gender", "Region", "PlanType", "EffectiveDate", "Email",
        "IsActive", "LastUpdated")]
    + [T.StructField("DeliveryDate", T.DateType())]
)
LOCATION = T.StructType([T.StructField(c, T.StringType()) for c in ("Address", "City", "State")])
PROVIDER_RAW = T.StructType([
    T.StructField("ProviderID", T.StringType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Specialties", T.ArrayType(T.StringType())),
    T.StructField("Locations", T.ArrayType(LOCATION)),
    T.StructField("IsActive", T.BooleanType()),
    T.StructField("TIN", T.StringType()),
    T.StructField("LastVerified", T.StringType()),
    T.StructField("DeliveryDate", T.DateType()),
])
DIAGNOSIS_RAW = T.StructType([
    T.StructField("Code", T.StringType()), T.StructField("Description", T.StringType()),
    T.StructField("DeliveryDate", T.DateType()),
])
STATES = [("CA", "California"), ("NY", "New York"), ("TX", "Texas"), ("WA", "Washington")]


def _ts(hour: int) -> dt.datetime:
    return dt.datetime(2024, 5, 31, hour, 0, 0)


def claim(cid, mid, pid, amount, icd, cpt="90001", status="Paid", hour=13, day=DAY1, claim_date="2024-05-02"):
    return (cid, mid, pid, claim_date, "2024-05-01", amount, status, icd, cpt, "Outpatient", "EDI", None,
            _ts(hour), day)


DAY1_CLAIMS = [
    claim("C1", "M1", "P1", "100.50", "A00;E11", "90001;90002"),
    claim("C2", "M1", "P2", "200.00", "I10"),            # provider shares a name
    claim("C3", "M1", "P1", "300.00", "A00;X99"),        # unknown code
    claim("C4", "M9", "P1", "400.00", "A00"),            # unknown member
    claim("C5", "M2", "P9", "500.00", "X98;X99"),        # all three findings
    claim("C6", "M1", "P1", "600.00", "A00"),            # duplicate key ...
    claim("C6", "M1", "P1", "601.00", "A00", hour=14),   # ... so every C6 goes,
    claim("C6", "M4", "P1", "602.00", "E11"),            # this one too (shares the id)
    claim("C7", None, "P1", "700.00", "A00"),            # NULL key
    claim("C8", "M4", "P5", "800.00", None, None),       # no codes
    claim("C9", "M1", "P1", "abc", "A00; E11;"),         # dirty tokens and amount
]
DAY1_MEMBERS = [
    ("M1", "Member One", "1980-01-31", "F", "West", "HMO", "2020-01-01", "m1@example.com", "1.0", "2024-05-01", DAY1),
    ("M2", "Member Twin", "1975-06-15", "M", "East", "PPO", "2021-03-01", "m2@example.com", "1.0", "2024-05-01", DAY1),
    ("M3", "Member Twin", "1990-12-01", "F", "East", "PPO", "2022-07-01", "m3@example.com", "0.0", "2024-05-01", DAY1),
    ("M4", None, "2000-02-29", "M", "South", "EPO", "2023-01-01", None, "1.0", "2024-05-01", DAY1),
    ("M5", None, "not-a-date", "F", "North", "HMO", "2023-01-01", "m5@example.com", None, "2024-05-01", DAY1),
]


def loc(a, c, s):
    return (a, c, s)


DAY1_PROVIDERS = [
    ("P1", "North Clinic", ["Cardiology", "Oncology"], [loc("1 A St", "Fresno", "CA"), loc("2 B St", "Albany", "NY")],
     True, "000000001", "2024-01-15", DAY1),
    ("P2", "Twin Care", ["Family"], [loc("3 C St", "Austin", "TX")], True, "000000002", "2024-02-15", DAY1),
    ("P3", "Twin Care", ["Family"], [loc("4 D St", "Nowhere", "ZZ")], True, "000000003", "2024-03-15", DAY1),
    ("P4", "East Lab", [], [loc("5 E St", "Tacoma", "WA"), loc("6 F St", "Washington", "DC")], True,
     "000000004", "soon", DAY1),
    ("P5", "West Lab", None, [loc("7 G St", "Reno", None)], False, "000000005", None, DAY1),
]
DAY1_DIAGNOSIS = [
    ("A00", "Cholera", DAY1), ("E11", "Type 2 diabetes", DAY1), ("I10", "Hypertension, essential", DAY1),
]

# Day 2: M3 renamed (clears the twin names), P4 re-sent with its WA site only,
# P1 re-sent with no specialties, C3 corrected to a known code, C6 delivered
# again once (it was purged, so it comes back as a new header).
DAY2_CLAIMS = [
    claim("C3", "M1", "P1", "300.00", "A00", day=DAY2),
    claim("C6", "M1", "P1", "610.00", "A00", day=DAY2),
]
DAY2_MEMBERS = [
    ("M3", "Member Three", "1990-12-01", "F", "East", "PPO", "2022-07-01", "m3@example.com", "0.0", "2024-06-01", DAY2),
]
DAY2_PROVIDERS = [
    ("P4", "East Lab", [], [loc("5 E St", "Tacoma", "WA")], True, "000000004", "2024-06-01", DAY2),
    ("P1", "North Clinic", [], [loc("1 A St", "Fresno", "CA"), loc("2 B St", "Albany", "NY")],
     True, "000000001", "2024-01-15", DAY2),
]


def write_feeds(spark: SparkSession, days: int = 1, extra_claims: list | None = None) -> str:
    """Write the fixture feeds (day 1, or days 1 and 2) as Parquet; returns the folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    claims = DAY1_CLAIMS + (DAY2_CLAIMS if days > 1 else []) + (extra_claims or [])
    members = DAY1_MEMBERS + (DAY2_MEMBERS if days > 1 else [])
    providers = DAY1_PROVIDERS + (DAY2_PROVIDERS if days > 1 else [])
    tables = {
        "claim_feed": (claims, CLAIM_RAW),
        "member_feed": (members, MEMBER_RAW),
        "provider_feed": (providers, PROVIDER_RAW),
        "diagnosis_feed": (DAY1_DIAGNOSIS, DIAGNOSIS_RAW),
        "state_codes": (STATES, "StateCode string, StateName string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
