"""Sketch-based estimates that stay cheap at any scale.

Each estimate is one aggregate with mergeable per-task state (HyperLogLog++
registers, quantile summaries, partial counts), so a hot group costs no more
than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.plans.landing import code_tokens
from claimwise.plans.reporting import ranked_top
from claimwise.plans.silver import AuditState
from claimwise.sources.feeds import Feeds


def approx_distinct_members_per_provider(
    spark: SparkSession, base_dir: str, rsd: float = 0.02, exact_below: int = 100
) -> DataFrame:
    """Distinct members per provider: HyperLogLog++ (relative error ``rsd``), exact for small providers.

    Providers whose estimate is under ``exact_below`` are recounted exactly
    from their own (provider, member) pairs; that second pass only touches
    small providers, so it stays small however busy the largest one is.
    """
    headers = AuditState.from_dir(spark, base_dir).current_headers.select("ProviderID", "MemberID")
    estimates = headers.groupBy("ProviderID").agg(
        F.approx_count_distinct("MemberID", rsd).alias("_hll")
    )
    small = estimates.where(F.col("_hll") < exact_below).select("ProviderID")
    exact = (
        headers.join(small, "ProviderID", "left_semi")
        .groupBy("ProviderID")
        .agg(F.count_distinct("MemberID").alias("_exact"))
    )
    return estimates.join(exact, "ProviderID", "left").select(
        "ProviderID",
        F.coalesce(F.col("_exact"), F.col("_hll")).cast("double").alias("members_estimate"),
    )


def approx_top_diagnosis_codes(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` most frequent diagnosis codes over all delivered claim rows.

    Counts are partial aggregates combined map-side (each task sends one row
    per code it saw), which is both exact and as cheap as a sketch; a
    top-``n`` then keeps ``n`` rows.
    """
    tokens = code_tokens(Feeds(spark, base_dir).claims).where(F.col("code_type") == "ICD10")
    counts = tokens.groupBy("code").agg(F.count(F.lit(1)).cast("double").alias("est_count"))
    return ranked_top(counts, [F.col("est_count").desc(), F.col("code").asc()], n).select("code", "est_count")


def approx_amount_quantiles_by_claim_type(
    spark: SparkSession, base_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Median, 90th and 99th percentile Amount per claim type (rank error about 1/``accuracy``)."""
    headers = AuditState.from_dir(spark, base_dir).current_headers.where(F.col("Amount").isNotNull())
    q = F.percentile_approx("Amount", [0.5, 0.9, 0.99], accuracy)
    return headers.groupBy("ClaimType").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "ClaimType", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )
