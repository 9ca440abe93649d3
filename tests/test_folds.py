"""The one-pass folds equal applying every delivery in date order, one at a time."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from oracle import rows_of_spark
from pyspark.sql import functions as F

from claimwise.operators.changes import src, upsert
from claimwise.operators.folds import FIRST, LAST, fold_upserts
from claimwise.plans.increments import apply_claim_deliveries
from claimwise.plans.silver import fold_claim_headers
from claimwise.schemas import SILVER_CLAIMS
from claimwise.sources.feeds import Feeds

DAYS = [dt.date(2024, 1, d) for d in range(1, 7)]
SCHEMA = "k string, v string, w int, DeliveryDate date"


def random_deliveries(seed: int, keys: int = 12, rows: int = 60):
    """Made-up rows: repeats on a key's first day, single rows on later days, NULL keys."""
    rnd = random.Random(seed)
    first_day = {}
    out = []
    for _ in range(rows):
        k = rnd.choice([None] + [f"K{i}" for i in range(keys)])
        day = rnd.choice(DAYS)
        if k is not None:
            first = first_day.setdefault(k, day)
            if day < first:
                continue
            if day > first and any(r[0] == k and r[3] == day for r in out):
                continue
        out.append((k, rnd.choice(["a", "b", None]), rnd.randint(0, 3), day))
    return out


def brute_force(rows):
    state = []
    for day in DAYS:
        today = [r for r in rows if r[3] == day]
        existing = {s["k"] for s in state if s["k"] is not None}
        sent = {}
        for r in today:
            if r[0] is not None:
                sent.setdefault(r[0], []).append(r)
        for s in state:
            if s["k"] in sent:
                r = sent[s["k"]][0]
                s.update(v=r[1], w=r[2], last=day)
        for r in today:
            if r[0] is None or r[0] not in existing:
                state.append({"k": r[0], "v": r[1], "w": r[2], "first": day, "last": day})
    return [(s["k"], s["v"], s["w"], s["first"], s["last"]) for s in state]


@pytest.mark.parametrize("seed", range(4))
def test_fold_equals_day_by_day(spark, seed):
    rows = random_deliveries(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    folded = fold_upserts(df, ["k"], ["v", "w"]).select("k", "v", "w", FIRST, LAST)
    want = spark.createDataFrame(brute_force(rows), f"k string, v string, w int, {FIRST} date, {LAST} date")
    assert rows_of_spark(folded) == rows_of_spark(want)

    # The incremental MERGE-style operator, applied day by day, agrees too.
    state = spark.createDataFrame([], f"k string, v string, w int, {FIRST} date, {LAST} date")
    for day in DAYS:
        delivery = df.where(df.DeliveryDate == day)
        state = upsert(
            state, delivery, ["k"],
            on_update={"v": src("v"), "w": src("w"), LAST: src("DeliveryDate")},
            on_insert={"k": src("k"), "v": src("v"), "w": src("w"), FIRST: src("DeliveryDate"),
                       LAST: src("DeliveryDate")},
        )
    assert rows_of_spark(state) == rows_of_spark(want)


def test_fold_rejects_an_ambiguous_later_delivery(spark):
    rows = [("K1", "a", 1, DAYS[0]), ("K1", "b", 2, DAYS[1]), ("K1", "c", 3, DAYS[1])]
    with pytest.raises(Exception, match="ambiguous upsert"):
        fold_upserts(spark.createDataFrame(rows, SCHEMA), ["k"], ["v", "w"]).collect()


def test_repeats_on_the_first_day_are_all_inserted(spark):
    rows = [("K1", "a", 1, DAYS[0]), ("K1", "a", 1, DAYS[0]), ("K1", "z", 9, DAYS[2])]
    got = fold_upserts(spark.createDataFrame(rows, SCHEMA), ["k"], ["v", "w"]).collect()
    assert [(r.v, r.w, r[FIRST], r[LAST]) for r in got] == [("z", 9, DAYS[0], DAYS[2])] * 2


def test_headers_in_batches_equal_one_backfill(spark, data_root):
    """Applying the claim deliveries in a few multi-day batches equals the one-pass fold."""
    claims_dir = f"{data_root}/sf0.001"
    claims = Feeds(spark, claims_dir).claims
    state = spark.createDataFrame([], SILVER_CLAIMS)
    cuts = [dt.date(2024, 3, 1), dt.date(2024, 7, 1), dt.date(2025, 1, 1)]
    start = dt.date(2000, 1, 1)
    for cut in cuts:
        batch = claims.where((claims.DeliveryDate >= start) & (claims.DeliveryDate < cut))
        state = apply_claim_deliveries(state, batch)
        start = cut
    assert rows_of_spark(state) == rows_of_spark(fold_claim_headers(claims))


def test_history_applied_day_by_day_equals_one_pass(spark, data_root):
    from claimwise.operators.changes import extend_history
    from claimwise.plans.history import claim_header_history

    base = f"{data_root}/sf0.001"
    until = dt.date(2024, 1, 20)
    claims = Feeds(spark, base, until=until).claims
    keys = ["ClaimID", "MemberID"]
    # A version is a whole delivered row; the one-pass history projects it afterwards.
    version_cols = [c for c in claims.columns if c != "DeliveryDate"]
    history = spark.createDataFrame([], claims.select(*version_cols).schema.add("valid_from", "date")
                                    .add("valid_to", "date").add("is_current", "boolean"))
    days = sorted(r[0] for r in claims.select("DeliveryDate").distinct().collect())
    for day in days:
        history = extend_history(history, claims.where(claims.DeliveryDate == day), keys, day, version_cols)
        history = history.checkpoint()
    projected = history.select("ClaimID", "MemberID", "ProviderID", "Amount", "Status", "ClaimDate",
                               "valid_from", "valid_to", "is_current")
    want = claim_header_history(spark, base).where(f"valid_from <= DATE'{until}'").select(
        "ClaimID", "MemberID", "ProviderID", "Amount", "Status", "ClaimDate", "valid_from",
        F.when(F.col("valid_to") <= F.lit(until), F.col("valid_to")).alias("valid_to"),
        (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(until))).alias("is_current"),
    )
    assert rows_of_spark(projected) == rows_of_spark(want)
