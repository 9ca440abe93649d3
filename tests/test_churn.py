"""The inputs of the report churn as step functions over the days, on made-up deliveries with odd rows."""

from __future__ import annotations

import datetime as dt

from claimwise.plans import churn
from claimwise.plans.churn import FROM, TO
from claimwise.sources.feeds import Feeds

D1, D2, D3 = (dt.date(2024, 6, day) for day in (1, 2, 3))


def _spans(df, key, value):
    """Rows of a status from the first delivery on: (key, from, to, value)."""
    return sorted((str(r[key]), str(r[FROM]), str(r[TO]), r[value]) for r in df.collect() if D1 <= r[FROM] <= D3)


def test_every_input_is_prepared_once(spark, data_root):
    plan = churn.report_churn(Feeds(spark, f"{data_root}/sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("FlatMapGroupsInPandas") == 1
    assert plan.count("ICD10Codes") and plan.count("split(ICD10Codes") == 1


def test_lines_end_with_a_delivery_without_codes(spark):
    claims = spark.createDataFrame(
        [("C1", D1, "A01;zz"), ("C1", D2, None), ("C1", D3, "late"), ("C2", D1, ""), ("C3", D1, None), ("C4", D2, "late"),
         ("C4", D2, "A01"), (None, D1, "zz")],
        "ClaimID string, DeliveryDate date, ICD10Codes string",
    )
    codes = spark.createDataFrame([("A01", D1), ("late", D3), ("late", D3), (None, D1)], "Code string, DeliveryDate date")
    assert _spans(churn.diagnosis_status(claims, codes), "ClaimID", "bad") == [
        ("C1", str(D1), str(D2), True), ("C1", str(D2), str(D3), False), ("C1", str(D3), "None", False),
        ("C2", str(D1), "None", True), ("C3", str(D1), "None", False),
        ("C4", str(D2), str(D3), True), ("C4", str(D3), "None", False),
    ]


def test_names_count_every_row_of_a_repeated_member(spark):
    members = spark.createDataFrame(
        [("M1", "Ann", D1), ("M1", "Bea", D1), ("M1", "Cid", D2), ("M2", "Ann", D3), ("M3", None, D1), (None, "Dee", D2),
         ("M4", "Dee", D1)],
        "MemberID string, Name string, DeliveryDate date",
    )
    found = {(m, d): ok for m, start, end, ok in _spans(churn.member_status(members), "MemberID", "ok")
             for d in map(str, (D1, D2, D3)) if start <= d and (end == "None" or d < end)}
    # From the second day on both rows of M1 are named Cid, and Dee is shared with a row without an id.
    assert [found.get(("M1", str(d))) for d in (D1, D2, D3)] == [True, False, False]
    assert found["M2", str(D3)] and found["M3", str(D1)]
    assert [found["M4", str(d)] for d in (D1, D2)] == [True, False]


def test_rows_of_a_common_name_are_cut_only_where_it_becomes_shared(spark):
    days = [D1 + dt.timedelta(days=k) for k in range(30)]
    members = spark.createDataFrame([(f"M{k}", "Ann", day) for k, day in enumerate(days)], "MemberID string, Name string, DeliveryDate date")
    pieces = churn._row_name_status(churn._name_contributions(members, "MemberID"), "MemberID").collect()
    assert len(pieces) == 31 and [r[FROM] for r in pieces if not r.shared_name] == [D1]


def test_a_provider_without_locations_has_no_bad_address(spark):
    providers = spark.createDataFrame(
        [("P1", "A", [("1 Way", "Town", "ZZ"), None], D1), ("P1", "A", None, D2), ("P2", "B", [], D1), ("P3", "C", [("x", "y", None)], D1)],
        "ProviderID string, Name string, Locations array<struct<Address: string, City: string, State: string>>, DeliveryDate date",
    )
    states = spark.createDataFrame([("TX",)], "StateCode string")
    ok = {(p, start) for p, start, _, ok in _spans(churn.provider_status(providers, states), "ProviderID", "ok") if ok}
    assert ok == {("P1", str(D2)), ("P2", str(D1)), ("P3", str(D1))}
