"""How members use care: episodes, moves between providers, double billing and coverage.

All jobs start from the current claim headers. A very busy member is first summed or
ordered per day, so what follows per member is bounded by the calendar, not by its claims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.functions.codes import clean_tokens
from claimwise.plans.silver import CLAIM_IDS, AuditState

EPISODE_GAP_DAYS = 30
HANDOVER_DAYS = 30


def _served(spark: SparkSession, base_dir: str) -> tuple[AuditState, DataFrame]:
    state = AuditState.from_dir(spark, base_dir)
    return state, state.current_headers.where(F.col("ServiceDate").isNotNull())


def member_care_episodes(spark: SparkSession, base_dir: str, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Each member's claims grouped into episodes of care, parted by more than ``gap_days`` without a service."""
    served = _served(spark, base_dir)[1]
    in_order = Window.partitionBy("MemberID").orderBy("ServiceDate")
    days = served.select("MemberID", "ServiceDate").distinct()
    since = F.datediff("ServiceDate", F.lag("ServiceDate").over(in_order))
    begun = days.withColumn("_new", F.when(since <= gap_days, 0).otherwise(1))
    numbered = begun.select("MemberID", "ServiceDate", F.sum("_new").over(in_order).cast("int").alias("episode"))
    return served.join(numbered, ["MemberID", "ServiceDate"]).groupBy("MemberID", "episode").agg(
        F.min("ServiceDate").alias("first_service"),
        F.max("ServiceDate").alias("last_service"),
        F.count(F.lit(1)).alias("claims"),
        F.count_distinct("ProviderID").alias("providers"),
        F.sum("Amount").alias("total_amount"),
    )


def provider_referral_flows(spark: SparkSession, base_dir: str, within_days: int = HANDOVER_DAYS) -> DataFrame:
    """How often members go from one provider to the next within ``within_days``, per ordered pair of providers.

    A member's claims are ordered by service date, claim id and provider id. Steps within a day are
    found among that day's claims, steps between days from each day's first and last claim.
    """
    served = _served(spark, base_dir)[1]
    in_day = Window.partitionBy("MemberID", "ServiceDate").orderBy("ClaimID", "ProviderID")
    same_day = served.select(
        "MemberID", F.lag("ProviderID").over(in_day).alias("from_provider"), F.col("ProviderID").alias("to_provider"), "Amount"
    )
    claim = F.struct("ClaimID", "ProviderID", "Amount")
    days = served.groupBy("MemberID", "ServiceDate").agg(F.min(claim).alias("first"), F.max(claim).alias("last"))
    in_order = Window.partitionBy("MemberID").orderBy("ServiceDate")
    next_day = days.select(
        "MemberID", F.lag("last.ProviderID").over(in_order).alias("from_provider"),
        F.col("first.ProviderID").alias("to_provider"), F.col("first.Amount").alias("Amount"),
        F.datediff("ServiceDate", F.lag("ServiceDate").over(in_order)).alias("_days"),
    ).where(F.col("_days") <= within_days).drop("_days")
    steps = same_day.unionByName(next_day).where(F.col("from_provider") != F.col("to_provider"))
    return steps.groupBy("from_provider", "to_provider").agg(
        F.count(F.lit(1)).alias("handovers"),
        F.count_distinct("MemberID").alias("members"),
        F.sum("Amount").alias("total_amount"),
    )


def double_billed_services(spark: SparkSession, base_dir: str) -> DataFrame:
    """Procedures billed for one member and day under several claim ids; reversals don't count.

    Claims meet by member and day before their procedure lists are split. Days on which a member
    has one claim id go first, and the procedures of the others are counted where they are.
    """
    billed = _served(spark, base_dir)[1].where(F.col("Amount") > 0)
    in_day = Window.partitionBy("MemberID", "ServiceDate")
    several = F.min("ClaimID").over(in_day) < F.max("ClaimID").over(in_day)
    shared_days = billed.select(*CLAIM_IDS, "ServiceDate", "Amount", "CPTCodes", several.alias("_several")).where("_several")
    services = shared_days.select(
        *CLAIM_IDS, "ServiceDate", "Amount", F.explode(F.array_distinct(clean_tokens("CPTCodes"))).alias("procedure")
    )
    # Sizes of sets, since several distinct counts would copy and shuffle every service for each of them.
    return services.groupBy("MemberID", "ServiceDate", "procedure").agg(
        F.size(F.collect_set("ClaimID")).cast("bigint").alias("claims"),
        F.sort_array(F.collect_set("ClaimID")).alias("claim_ids"),
        F.size(F.collect_set("ProviderID")).cast("bigint").alias("providers"),
        F.sum("Amount").alias("total_amount"),
    ).where(F.col("claims") > 1)


def claims_outside_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current claims for services before the member's coverage began, or while the member was inactive.

    A member is inactive on a day if all rows of its last delivery up to that day say so. Each
    member's deliveries are gathered in a list, one entry per day, and looked up from the claim;
    no claim is joined with more than one row.
    """
    state, served = _served(spark, base_dir)
    inactive = F.coalesce(F.col("IsActive") == 0, F.lit(False))
    deliveries = state.feeds.members.where(F.col("MemberID").isNotNull()).groupBy("MemberID", "DeliveryDate").agg(
        F.min("EffectiveDate").alias("_effective"), F.bool_and(inactive).alias("_inactive")
    )
    known = deliveries.groupBy("MemberID").agg(
        F.min("_effective").alias("_effective"),
        F.sort_array(F.collect_list(F.struct("DeliveryDate", "_inactive"))).alias("_deliveries"),
    )
    until = F.filter("_deliveries", lambda x: x["DeliveryDate"] <= F.col("ServiceDate"))
    reasons = F.array_compact(F.array(
        F.when(F.col("ServiceDate") < F.col("_effective"), F.lit("before coverage")),
        F.when(F.try_element_at(until, F.lit(-1))["_inactive"], F.lit("inactive member")),
    ))
    return served.join(known, "MemberID").select(*CLAIM_IDS, "ServiceDate", "Amount", F.explode(reasons).alias("reason"))
