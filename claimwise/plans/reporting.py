"""The gold report of flagged claims and the summaries built on it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.plans.silver import CLAIM_IDS, AuditState
from claimwise.schemas import FINDING_SEPARATOR, GOLD_REPORT
from claimwise.sources.tables import Warehouse

GOLD_TABLE = "gold/fraudulent_claims"


def flagged_claims_report(
    spark: SparkSession, base_dir: str, as_of: date | None = None, warehouse: str | None = None
) -> DataFrame:
    """Every current claim with at least one finding, its findings and the run date.

    Findings are recomputed from the current state (provider, diagnosis,
    member, in that order). ``as_of`` defaults to the latest claims delivery.
    The gold table is emptied and refilled, layout kept; without a warehouse a
    fresh one takes it.
    """
    report = AuditState.from_dir(spark, base_dir).report(as_of)
    wh = Warehouse(spark, warehouse) if warehouse else Warehouse.fresh(spark)
    wh.create_if_missing(GOLD_TABLE, GOLD_REPORT)
    return wh.overwrite(report.select(*GOLD_REPORT.names), GOLD_TABLE)


def _flagged(st: AuditState) -> DataFrame:
    """Current headers with a boolean: is the header in the gold report."""
    return st.audited_headers.withColumn(
        "_flagged", F.coalesce(F.col("AuditDtl").ilike("%invalid%"), F.lit(False))
    )


def flagged_amount_by_finding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per finding: report rows carrying it, their billed amount and NULL amounts."""
    report = AuditState.from_dir(spark, base_dir).report()
    return (
        report.select(F.explode(F.split("AuditDtl", FINDING_SEPARATOR)).alias("finding"), "Amount")
        .groupBy("finding")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.sum("Amount").alias("total_amount"),
            F.count_if(F.col("Amount").isNull()).alias("null_amounts"),
        )
    )


def flagged_by_provider(st: AuditState) -> DataFrame:
    """Per provider: current claims, flagged claims, their share and flagged amount.

    One aggregate with map-side combine, so the busiest provider is summed in
    every task before the shuffle.
    """
    flagged = F.col("_flagged")
    return (
        _flagged(st)
        .groupBy("ProviderID")
        .agg(
            F.count(F.lit(1)).alias("all_claims"),
            F.count_if(flagged).alias("flagged_claims"),
            F.coalesce(F.sum(F.when(flagged, F.col("Amount"))), F.lit(0.0)).alias("flagged_amount"),
        )
        .select(
            "ProviderID", "all_claims", "flagged_claims",
            (F.col("flagged_claims") / F.col("all_claims")).alias("flagged_share"),
            "flagged_amount",
        )
    )


def flagged_amount_by_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per billing provider: current claims, flagged claims, share and flagged amount."""
    return flagged_by_provider(AuditState.from_dir(spark, base_dir))


def ranked_top(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with rank 1..n.

    The limit is taken first (a top-k per task, then a merge of n rows per
    task), so the ranking window only ever sees ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_risk_providers(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` providers with the most flagged claims, ranked (ties by ProviderID)."""
    per_provider = flagged_by_provider(AuditState.from_dir(spark, base_dir)).where(
        F.col("flagged_claims") >= 1
    )
    order = [F.col("flagged_claims").desc(), F.col("ProviderID").asc()]
    return ranked_top(per_provider, order, n).select("rank", "ProviderID", "flagged_claims", "flagged_amount")


def monthly_flagged_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of claim date: current and flagged claims with their amounts."""
    flagged = F.col("_flagged")
    st = AuditState.from_dir(spark, base_dir)
    return (
        _flagged(st)
        .groupBy(F.trunc("ClaimDate", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.coalesce(F.sum("Amount"), F.lit(0.0)).alias("amount"),
            F.count_if(flagged).alias("flagged_claims"),
            F.coalesce(F.sum(F.when(flagged, F.col("Amount"))), F.lit(0.0)).alias("flagged_amount"),
        )
    )


def audit_review_sample(
    spark: SparkSession, base_dir: str, fraction: float = 0.05, seed: int = 17
) -> DataFrame:
    """A reproducible sample of report rows, ``fraction`` of each findings stratum.

    Each row gets a place by a hash of its ids and the seed, and a stratum's
    first rows are taken. Counts per range of places tell which ranges are
    taken whole; only the range where the sample ends is put in order, so no
    task sorts a whole stratum. A fraction of a row is rounded up or down by
    chance, so rare findings are reviewed now and then, depending on the seed.
    """
    # The rows are read several times, so they come from the stored report.
    report = flagged_claims_report(spark, base_dir)
    placed = report.withColumn("_place", F.pmod(F.xxhash64(*CLAIM_IDS, F.lit(seed)), F.lit(1 << 30))).withColumn(
        "_range", F.shiftright("_place", 18)
    )
    ranges = placed.groupBy("AuditDtl", "_range").agg(F.count(F.lit(1)).alias("_n"))
    stratum = Window.partitionBy("AuditDtl")
    until = F.sum("_n").over(stratum.orderBy("_range"))
    chance = F.pmod(F.xxhash64("AuditDtl", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    wanted = F.floor(F.sum("_n").over(stratum) * F.lit(fraction) + chance)
    ends = ranges.select(
        "AuditDtl", "_range", (wanted - until + F.col("_n")).alias("_take"), "_n"
    ).where(F.col("_take") > 0)
    joined = placed.join(ends, ["AuditDtl", "_range"])
    whole = joined.where(F.col("_take") >= F.col("_n"))
    in_order = Window.partitionBy("AuditDtl", "_range").orderBy("_place", *CLAIM_IDS, "insertdate")
    last = joined.where(F.col("_take") < F.col("_n")).withColumn("_row", F.row_number().over(in_order))
    return whole.select(*report.columns).unionByName(
        last.where(F.col("_row") <= F.col("_take")).select(*report.columns)
    )


def flagged_amount_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per member region and plan type: current claims, flagged claims and their amounts.

    A member's region and plan come from its member-list row with the latest
    update (ties broken by the larger region, then plan); claims of members
    missing from the list fall under a NULL region and plan.
    """
    st = AuditState.from_dir(spark, base_dir)
    latest = st.members.where(F.col("MemberID").isNotNull()).groupBy("MemberID").agg(
        F.max(F.struct("UpdateDate", "Region", "PlanType")).alias("_m")
    ).select("MemberID", F.col("_m.Region").alias("Region"), F.col("_m.PlanType").alias("PlanType"))
    flagged = F.col("_flagged")
    return (
        _flagged(st)
        .join(latest, "MemberID", "left")
        .groupBy("Region", "PlanType")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.coalesce(F.sum("Amount"), F.lit(0.0)).alias("amount"),
            F.count_if(flagged).alias("flagged_claims"),
            F.coalesce(F.sum(F.when(flagged, F.col("Amount"))), F.lit(0.0)).alias("flagged_amount"),
        )
    )
