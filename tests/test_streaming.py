"""Stream jobs: files arriving in two waves with a stop in between give the batch answer once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from fixtures import CLAIM_RAW, DAY1_CLAIMS, DAY2_CLAIMS, claim
from oracle import rows_of_spark

from claimwise.plans.silver import fold_claim_headers
from claimwise.sources.feeds import type_claims
from claimwise.streaming import claims_stream

DAY3 = dt.date(2024, 6, 3)
DAY3_CLAIMS = [claim("C10", "M1", "P1", "42.00", "A00", day=DAY3), claim("C3", "M1", "P2", "301.00", "A00", day=DAY3)]


def _land(spark, landing, rows, day_offset):
    for day in sorted({r[-1] for r in rows}):
        path = os.path.join(landing, f"DeliveryDate={day.isoformat()}")
        spark.createDataFrame([r for r in rows if r[-1] == day], CLAIM_RAW).drop("DeliveryDate").coalesce(1) \
            .write.parquet(path)
        stamp = 1_700_000_000 + day_offset + day.toordinal() * 60
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (stamp, stamp))


@pytest.fixture()
def folders(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "checkpoint")


def _all_rows(spark):
    return spark.createDataFrame(DAY1_CLAIMS + DAY2_CLAIMS + DAY3_CLAIMS, CLAIM_RAW)


def test_ingest_stream_survives_a_stop(spark, folders):
    landing, out, chk = folders
    _land(spark, landing, DAY1_CLAIMS + DAY2_CLAIMS, 0)
    first = claims_stream.ingest_claim_stream(spark, landing, out, chk, files_per_batch=1)
    assert first.count() == len(DAY1_CLAIMS + DAY2_CLAIMS)
    _land(spark, landing, DAY3_CLAIMS, 10_000)
    final = claims_stream.ingest_claim_stream(spark, landing, out, chk, files_per_batch=1)
    assert rows_of_spark(final) == rows_of_spark(type_claims(_all_rows(spark)))


def test_header_upsert_stream_equals_the_batch_fold(spark, folders):
    landing, out, chk = folders
    _land(spark, landing, DAY1_CLAIMS, 0)
    claims_stream.header_upsert_stream(spark, landing, out, chk, files_per_batch=1)
    _land(spark, landing, DAY2_CLAIMS + DAY3_CLAIMS, 10_000)
    final = claims_stream.header_upsert_stream(spark, landing, out, chk, files_per_batch=2)
    assert rows_of_spark(final) == rows_of_spark(fold_claim_headers(type_claims(_all_rows(spark))))


def test_header_upsert_writes_only_the_claims_of_its_batch(spark, folders):
    landing, out, chk = folders
    _land(spark, landing, DAY1_CLAIMS, 0)
    claims_stream.header_upsert_stream(spark, landing, out, chk)
    _land(spark, landing, DAY3_CLAIMS, 10_000)
    final = claims_stream.header_upsert_stream(spark, landing, out, chk)
    written = spark.read.parquet(os.path.join(out, "keyed")).where("batch_id = 1")
    assert {r.ClaimID for r in written.collect()} == {"C3", "C10"}
    typed = type_claims(spark.createDataFrame(DAY1_CLAIMS + DAY3_CLAIMS, CLAIM_RAW))
    assert rows_of_spark(final) == rows_of_spark(fold_claim_headers(typed))


def test_first_seen_and_counts_streams(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, landing, DAY1_CLAIMS + DAY2_CLAIMS + DAY3_CLAIMS, 0)
    typed = type_claims(_all_rows(spark))
    first = claims_stream.first_seen_claims_stream(
        spark, landing, str(tmp_path / "first"), str(tmp_path / "chk1"), files_per_batch=1
    )
    keys = [(r.ClaimID, r.MemberID, r.ProviderID) for r in first.collect()]
    assert len(keys) == len(set(keys))
    assert set(keys) == {
        (r.ClaimID, r.MemberID, r.ProviderID) for r in typed.collect()
        if r.ClaimID and r.MemberID and r.ProviderID
    }
    c6 = [r for r in first.collect() if r.ClaimID == "C6" and r.MemberID == "M1"]
    assert len(c6) == 1 and c6[0].Amount == 600.0  # the earlier ingest time wins
    counts = {r.DeliveryDate: tuple(r)[1:] for r in claims_stream.delivery_counts_stream(
        spark, landing, str(tmp_path / "counts"), str(tmp_path / "chk2"), files_per_batch=2).collect()}
    assert counts[DAY3] == (2, 2, 0, 343.0)
    assert counts[dt.date(2024, 6, 1)][0] == len(DAY1_CLAIMS)


def test_daily_audit_stream_equals_the_daily_job(spark, tmp_path):
    from fixtures import write_feeds

    from claimwise.plans.daily import daily_audit_report
    from claimwise.sources.feeds import FEED_TABLES, Feeds
    from claimwise.streaming.audit_stream import daily_audit_stream

    source = write_feeds(spark, days=2)
    feeds_dir, markers = str(tmp_path / "feeds"), str(tmp_path / "markers")
    for name in FEED_TABLES:
        spark.read.parquet(f"{source}/{name}.parquet").write.partitionBy("DeliveryDate").parquet(
            f"{feeds_dir}/{name}.parquet")
    spark.read.parquet(f"{source}/state_codes.parquet").write.parquet(f"{feeds_dir}/state_codes.parquet")
    days = sorted(Feeds(spark, source).delivery_dates())
    for i, day in enumerate(days):
        path = f"{markers}/DeliveryDate={day.isoformat()}"
        spark.createDataFrame([(1,)], "marker int").coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_700_000_000 + i * 60,) * 2)
    got = daily_audit_stream(spark, feeds_dir, markers, str(tmp_path / "root"), str(tmp_path / "chk"))
    want = daily_audit_report(Feeds(spark, source))
    assert rows_of_spark(got) == rows_of_spark(want)
