"""Line numbers and groups that only show their faults on larger input."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimwise.operators.folds import number_rows_distributed
from claimwise.operators.graph import connected_components
from claimwise.plans.silver import audit_lines


def test_distributed_numbers_are_whole_on_large_input(spark, scratch):
    rows = spark.range(600_000).select(
        (F.xxhash64("id") % 16).alias("day"), F.xxhash64("id", F.lit(1)).alias("place")
    )
    rows.repartition(8).write.mode("overwrite").parquet(f"{scratch}/numbered")
    stored = spark.read.parquet(f"{scratch}/numbered")
    numbered = number_rows_distributed(stored, "day", [F.col("place")], "line")
    days = numbered.groupBy("day").agg(
        F.count("*").alias("n"), F.min("line").alias("first"), F.max("line").alias("last"), F.count_distinct("line").alias("distinct")
    ).collect()
    assert sum(x.n for x in days) == 600_000
    assert all(x.first == 1 and x.last == x.n == x.distinct for x in days)


def test_a_long_chain_is_one_group(spark):
    edges = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    nodes = spark.range(1003)
    groups = connected_components(nodes, edges).groupBy("component").count().collect()
    assert {tuple(x) for x in groups} == {(0, 1001), (1001, 1), (1002, 1)}


def test_lines_of_a_common_code_are_not_sorted(spark, capsys):
    lines = spark.createDataFrame([("A00", "NEW"), ("A00", "UPDATE"), ("a00", "NEW"), (None, "NEW")], "ICD10Code string, auditflag string")
    codes = spark.createDataFrame([("A00",), ("A00",), (None,), ("B01",)], "code string")
    audited = audit_lines(lines, codes, many_codes=True)
    audited.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort [" not in plan
    assert sorted(x.auditflag for x in audited.collect()) == ["NEW", "NEW", "NEW, Invalid Diagnosis", "UPDATE"]
