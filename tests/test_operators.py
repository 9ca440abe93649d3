"""Row-change operators on tiny made-up tables, including NULLs and repeats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimwise.functions.codes import clean_tokens, split_exact
from claimwise.functions.flags import join_findings
from claimwise.functions.parsing import parse_iso_date, parse_number
from claimwise.operators.changes import (
    delete_where,
    purge_duplicates,
    replace_by_key,
    src,
    tgt,
    update_where,
    upsert,
)
from claimwise.operators.folds import number_rows_distributed

TARGET = "k string, v string, n int"


def test_upsert_branches(spark):
    target = spark.createDataFrame([("a", "old", 1), ("b", "keep", 2), (None, "loose", 3)], TARGET)
    source = spark.createDataFrame([("a", None, 9), ("c", "new", 7), (None, "null key", 8)], TARGET)
    out = upsert(
        target, source, ["k"],
        on_update={"v": src("v"), "n": tgt("n") + 100},
        on_insert={"k": src("k"), "v": src("v"), "n": src("n")},
    )
    # An update to NULL is applied, not mistaken for a missing row; NULL keys never match.
    got = {(r.k, r.v, r.n) for r in out.collect()}
    assert got == {("a", None, 101), ("b", "keep", 2), ("c", "new", 7), (None, "loose", 3), (None, "null key", 8)}


def test_upsert_rejects_two_rows_for_one_target(spark):
    target = spark.createDataFrame([("a", "x", 1)], TARGET)
    source = spark.createDataFrame([("a", "y", 2), ("a", "z", 3)], TARGET)
    with pytest.raises(Exception, match="ambiguous upsert"):
        upsert(target, source, ["k"], {"v": src("v")}, {"k": src("k"), "v": src("v"), "n": src("n")}).collect()


def test_upsert_inserts_every_unmatched_repeat(spark):
    target = spark.createDataFrame([], TARGET)
    source = spark.createDataFrame([("a", "y", 2), ("a", "y", 2)], TARGET)
    out = upsert(target, source, ["k"], {"v": src("v")}, {"k": src("k"), "v": src("v"), "n": src("n")})
    assert out.count() == 2


def test_replace_by_key_uses_the_unexploded_scope(spark):
    target = spark.createDataFrame([("p1", "x", 1), ("p1", "y", 2), ("p2", "z", 1)], TARGET)
    scope = spark.createDataFrame([("p1",), (None,)], "k string")  # p1 delivered with an empty list
    out = replace_by_key(target, spark.createDataFrame([], TARGET), scope, "k")
    assert {(r.k, r.v) for r in out.collect()} == {("p2", "z")}


def test_update_and_delete_leave_rows_on_null_conditions(spark):
    df = spark.createDataFrame([("a", "x", 1), ("b", None, 2)], TARGET)
    updated = update_where(df, F.col("v") == "x", {"n": F.lit(0)})
    assert {(r.k, r.n) for r in updated.collect()} == {("a", 0), ("b", 2)}
    kept = delete_where(df, F.col("v") == "x")
    assert {r.k for r in kept.collect()} == {"b"}


def test_purge_duplicates_treats_nulls_as_equal_and_keeps_null_ids(spark):
    df = spark.createDataFrame(
        [("c1", None, 1), ("c1", None, 1), ("c2", "m", 1), (None, "m", 1), (None, "m", 1)],
        "ClaimID string, MemberID string, n int",
    )
    out = purge_duplicates(df, ["ClaimID", "MemberID"], "ClaimID")
    assert sorted((r.ClaimID or "", r.MemberID) for r in out.collect()) == [("", "m"), ("", "m"), ("c2", "m")]


def test_parsing_and_codes(spark):
    df = spark.createDataFrame(
        [("2024-02-29", "12.50", "A00; E11;"), ("2023-02-29", "1,234.50", ""), ("2024-1-5", "-3", None),
         ("not-a-date", "abc", "  ;x")],
        "d string, a string, codes string",
    )
    out = df.select(
        parse_iso_date("d").alias("d"), parse_number("a").alias("a"),
        split_exact("codes").alias("raw"), clean_tokens("codes").alias("clean"),
    ).collect()
    assert [r.d.isoformat() if r.d else None for r in out] == ["2024-02-29", None, None, None]
    assert [r.a for r in out] == [12.5, None, -3.0, None]
    assert out[0].raw == ["A00", " E11", ""] and out[0].clean == ["A00", "E11"]
    assert out[1].raw == [""] and out[1].clean == []
    assert out[2].raw is None and out[2].clean == []
    assert out[3].clean == ["x"]


def test_join_findings(spark):
    df = spark.createDataFrame([(True, None), (False, False), (None, True)], "a boolean, b boolean")
    out = df.select(join_findings((F.col("a"), "A"), (F.col("b"), "B")).alias("f"),
                    join_findings((F.col("a"), "A"), empty="OK").alias("g")).collect()
    assert [(r.f, r.g) for r in out] == [("A", "A"), (None, "OK"), ("B", "OK")]


def test_distributed_numbering_matches_a_window(spark):
    data = [(d, i % 7, i) for d in ("x", "y") for i in range(500)]
    df = spark.createDataFrame(data, "g string, a int, b int").repartition(5)
    out = number_rows_distributed(df, "g", [F.col("a"), F.col("b")], "line").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append(((r.a, r.b), r.line))
    for group in by_group.values():
        ordered = sorted(group)
        assert [line for _, line in ordered] == list(range(1, len(group) + 1))
