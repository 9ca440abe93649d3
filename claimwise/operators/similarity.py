"""Near-duplicate strings: pairs within a small edit distance, found exactly.

Comparing every pair of names is quadratic. Instead each string is expanded
into its deletion neighbourhood (every string obtained by deleting up to
``k`` characters). Two strings within edit distance ``k`` always share a
neighbour, so joining on neighbours finds every candidate; the JVM's
``levenshtein`` then confirms the distance. All of it stays in Spark SQL
expressions (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _deletions(s: Column) -> Column:
    """All strings made by deleting exactly one character of ``s`` (code points)."""
    n = F.length(s)
    return F.when(
        n > 0,
        F.transform(
            F.sequence(F.lit(1), n),
            lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, n)),
        ),
    ).otherwise(F.array().cast("array<string>"))


def deletion_neighbourhood(s: Column, k: int) -> Column:
    """``s`` and every string made by deleting up to ``k`` of its characters."""
    level = F.array(s)
    out = level
    for _ in range(k):
        level = F.array_distinct(F.flatten(F.transform(level, _deletions)))
        out = F.array_union(out, level)
    return out


def edit_distance_pairs(strings: DataFrame, col: str, k: int) -> DataFrame:
    """Unordered pairs of distinct strings of ``col`` within edit distance ``k``.

    Returns ``a`` (the smaller in code-point order), ``b`` and ``distance``.
    """
    distinct = strings.where(F.col(col).isNotNull()).select(F.col(col).alias("s")).distinct()
    keys = distinct.select("s", F.explode(deletion_neighbourhood(F.col("s"), k)).alias("_key")).distinct()
    left = keys.select(F.col("s").alias("a"), "_key")
    right = keys.select(F.col("s").alias("b"), "_key")
    candidates = left.join(right, "_key").where(F.col("a") < F.col("b")).select("a", "b").distinct()
    dist = F.levenshtein(F.col("a"), F.col("b"), k)
    return candidates.select("a", "b", dist.alias("distance")).where(
        (F.col("distance") >= 0) & (F.col("distance") <= k)
    )
