"""Claim ids routed through the aggregate path give exactly the window path's result."""

from __future__ import annotations

import pytest
from oracle import rows_of_spark
from test_folds import DAYS, SCHEMA, brute_force, random_deliveries

from claimwise.operators.folds import FIRST, LAST, fold_upserts_aggregated
from claimwise.plans.silver import AuditState


@pytest.mark.parametrize("seed", range(3))
def test_aggregated_fold_equals_day_by_day(spark, seed):
    rows = random_deliveries(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    folded = fold_upserts_aggregated(df, ["k"], ["v", "w"]).select("k", "v", "w", FIRST, LAST)
    want = spark.createDataFrame(brute_force(rows), f"k string, v string, w int, {FIRST} date, {LAST} date")
    assert rows_of_spark(folded) == rows_of_spark(want)


def test_aggregated_fold_rejects_an_ambiguous_later_delivery(spark):
    rows = [("K1", "a", 1, DAYS[0]), ("K1", "b", 2, DAYS[1]), ("K1", "c", 3, DAYS[1])]
    with pytest.raises(Exception, match="ambiguous upsert"):
        fold_upserts_aggregated(spark.createDataFrame(rows, SCHEMA), ["k"], ["v", "w"]).collect()


def test_hot_claim_ids_take_the_aggregate_path_with_the_same_result(spark, data_root):
    base = f"{data_root}/sf0.001"
    plain = AuditState.from_dir(spark, base)
    # A threshold of 4 rows makes every claim id with two or more rows "hot".
    forced = AuditState.from_dir(spark, base, hot_claim_rows=4)
    assert plain.hot_claims == []
    total = plain.feeds.claims.where("ClaimID IS NOT NULL").select("ClaimID").distinct().count()
    assert 0 < len(forced.hot_claims) < total
    for name in ("claim_headers", "current_headers", "diagnosis_lines", "procedure_lines"):
        assert rows_of_spark(getattr(forced, name)) == rows_of_spark(getattr(plain, name)), name
    assert rows_of_spark(forced.report()) == rows_of_spark(plain.report())


def test_hot_claim_ids_in_the_daily_backfill(spark, data_root):
    from claimwise.plans.daily import daily_headers

    claims = AuditState.from_dir(spark, f"{data_root}/sf0.01").feeds.claims
    forced = AuditState.from_dir(spark, f"{data_root}/sf0.01", hot_claim_rows=4).hot_claims
    assert forced
    plain = rows_of_spark(daily_headers(claims))
    assert rows_of_spark(daily_headers(claims, forced)) == plain


def test_hot_claim_ids_in_the_report_churn(spark, data_root):
    from claimwise.plans.churn import report_churn
    from claimwise.sources.feeds import Feeds

    feeds = Feeds(spark, f"{data_root}/sf0.001")
    forced = AuditState(feeds, hot_claim_rows=4).hot_claims
    assert forced
    assert rows_of_spark(report_churn(feeds, forced)) == rows_of_spark(report_churn(feeds))
