"""The daily job's claim headers: the one-pass form against a day-by-day replay."""

from __future__ import annotations

import pandas as pd
import pytest
from oracle import rows_of_spark

from claimwise.operators.sequential import AmbiguousMatch, fold_daily_headers
from claimwise.plans.daily import daily_headers
from claimwise.schemas import CLAIM_ATTRIBUTES, SILVER_CLAIMS
from claimwise.sources.feeds import Feeds


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_daily_headers_equal_replay_of_every_day(spark, data_root, scale):
    claims = Feeds(spark, f"{data_root}/{scale}").claims
    pdf = claims.where("ClaimID IS NOT NULL").toPandas()
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    replayed = [
        fold_daily_headers(group, list(CLAIM_ATTRIBUTES), SILVER_CLAIMS.names)
        for _, group in pdf.groupby("ClaimID", sort=False)
    ]
    want = spark.createDataFrame(
        pd.concat([r for r in replayed if len(r)], ignore_index=True).astype(object), SILVER_CLAIMS
    )
    got = daily_headers(claims)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_replay_rules():
    day1, day2, day3 = (pd.Timestamp(f"2024-01-0{i}").date() for i in (1, 2, 3))
    cols = ["ClaimID", "MemberID", "ProviderID", *CLAIM_ATTRIBUTES[1:], "DeliveryDate"]

    def row(m, p, amount, day):
        values = {c: None for c in cols}
        values.update(ClaimID="C1", MemberID=m, ProviderID=p, Amount=amount, DeliveryDate=day)
        return values

    def fold(rows):
        return fold_daily_headers(pd.DataFrame(rows), list(CLAIM_ATTRIBUTES), SILVER_CLAIMS.names)

    # A repeated pair is purged on its day; a later single delivery comes back new.
    out = fold([row("M1", "P1", 1.0, day1), row("M1", "P1", 1.0, day1), row("M1", "P1", 2.0, day2)])
    assert out[["Amount", "insertdate", "updatedate"]].values.tolist() == [[2.0, day2, day2]]
    # Two members' rows updated to the same pair collapse and are purged.
    out = fold([row("M1", "P1", 1.0, day1), row("M1", "P2", 1.0, day1), row("M1", "P3", 5.0, day3)])
    assert len(out) == 0
    # A row missing its provider is dropped at the end of its day.
    out = fold([row("M1", None, 1.0, day1), row("M2", "P1", 1.0, day2)])
    assert out["MemberID"].tolist() == ["M2"]
    with pytest.raises(AmbiguousMatch):
        fold([row("M1", "P1", 1.0, day1), row("M1", "P1", 2.0, day2), row("M1", "P2", 3.0, day2)])


def _random_claim_rows(seed: int) -> list[dict]:
    """Claims with few members, providers and days, so repeats, purges and missing ids are common."""
    import random

    rnd = random.Random(seed)
    days = [pd.Timestamp(f"2024-02-{d:02d}").date() for d in range(1, 8)]
    rows = []
    for c in range(30):
        claim = f"C{seed}-{c}"
        for day in sorted(rnd.sample(days, rnd.randint(1, 5))):
            for _ in range(rnd.randint(1, 4)):
                values = {name: None for name in ["ClaimID", *CLAIM_ATTRIBUTES, "MemberID", "DeliveryDate"]}
                values.update(
                    ClaimID=claim,
                    MemberID=rnd.choice(["M1", "M2", "M3", None]) if rnd.random() < 0.9 else None,
                    ProviderID=rnd.choice(["P1", "P2", None]) if rnd.random() < 0.9 else None,
                    Amount=float(rnd.randint(1, 9)),
                    Status=rnd.choice(["Paid", "Denied"]),
                    DeliveryDate=day,
                )
                rows.append(values)
    return rows


@pytest.mark.parametrize("seed", range(4))
def test_member_spread_fold_equals_replay(spark, seed):
    from claimwise.operators.sequential import fold_daily_headers_spread
    from claimwise.schemas import BRONZE_CLAIMS

    pdf = pd.DataFrame(_random_claim_rows(seed))[BRONZE_CLAIMS.names].astype(object)
    pdf = pdf.where(pd.notna(pdf), None)
    replayed, failing = [], []
    for claim, group in pdf.groupby("ClaimID", sort=False):
        try:
            replayed.append(fold_daily_headers(group, list(CLAIM_ATTRIBUTES), SILVER_CLAIMS.names))
        except AmbiguousMatch:
            failing.append(claim)
    ok = pdf[~pdf["ClaimID"].isin(failing)]
    got = fold_daily_headers_spread(spark.createDataFrame(ok, BRONZE_CLAIMS), CLAIM_ATTRIBUTES, SILVER_CLAIMS)
    kept = [r for r in replayed if len(r)]
    want = pd.concat(kept, ignore_index=True).astype(object) if kept else pd.DataFrame(columns=SILVER_CLAIMS.names)
    assert rows_of_spark(got) == rows_of_spark(spark.createDataFrame(want, SILVER_CLAIMS))
    assert len(failing) < pdf["ClaimID"].nunique()
    for claim in failing[:2]:
        bad = spark.createDataFrame(pdf[pdf["ClaimID"] == claim], BRONZE_CLAIMS)
        with pytest.raises(Exception, match="ambiguous upsert"):
            fold_daily_headers_spread(bad, CLAIM_ATTRIBUTES, SILVER_CLAIMS).collect()


def _merge_touching(pieces: pd.DataFrame) -> set:
    """Join a key's consecutive intervals that touch, so day-cut and member-cut spans compare equal."""
    merged = set()
    for key, g in pieces.groupby(["ClaimID", "MemberID", "ProviderID"], dropna=False):
        spans = sorted(zip(g["valid_from"], g["valid_to"]), key=lambda s: s[0])
        start, end = spans[0]
        for s, e in spans[1:]:
            if s == end:
                end = e
            else:
                merged.add((*key, start, end))
                start, end = s, e
        merged.add((*key, start, end))
    return merged


@pytest.mark.parametrize("seed", range(3))
def test_member_spread_snapshots_equal_replay(spark, seed):
    from claimwise.operators.sequential import daily_header_snapshots, header_snapshots_spread
    from claimwise.schemas import BRONZE_CLAIMS

    pdf = pd.DataFrame(_random_claim_rows(seed))[BRONZE_CLAIMS.names].astype(object)
    pdf = pdf.where(pd.notna(pdf), None)
    pieces, failing = [], []
    for claim, group in pdf.groupby("ClaimID", sort=False):
        try:
            pieces.append(daily_header_snapshots(group))
        except AmbiguousMatch:
            failing.append(claim)
    ok = pdf[~pdf["ClaimID"].isin(failing)]
    got = header_snapshots_spread(spark.createDataFrame(ok, BRONZE_CLAIMS), CLAIM_ATTRIBUTES, SILVER_CLAIMS)
    got_rows = {tuple(r) for r in got.collect()}
    assert len(got_rows) == got.count()
    assert got_rows == _merge_touching(pd.concat(pieces, ignore_index=True))
