"""Claim analytics over the current headers: volumes, code frequencies, top lists.

All of them aggregate with map-side combine, so a hot member, provider or code
is reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.codes import clean_tokens
from claimwise.plans.reporting import ranked_top
from claimwise.plans.silver import CLAIM_IDS, AuditState


def _zero_sum(c: str):
    return F.coalesce(F.sum(c), F.lit(0.0))


def member_claim_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per member: current claims, billed amount, claim-date range, providers seen."""
    headers = AuditState.from_dir(spark, base_dir).current_headers
    return headers.groupBy("MemberID").agg(
        F.count(F.lit(1)).alias("claims"),
        _zero_sum("Amount").alias("total_amount"),
        F.min("ClaimDate").alias("first_claim_date"),
        F.max("ClaimDate").alias("last_claim_date"),
        F.count_distinct("ProviderID").alias("providers"),
    )


def provider_monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per provider and claim month: current claims, billed amount, distinct members."""
    headers = AuditState.from_dir(spark, base_dir).current_headers
    return headers.groupBy("ProviderID", F.trunc("ClaimDate", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("claims"),
        _zero_sum("Amount").alias("amount"),
        F.count_distinct("MemberID").alias("members"),
    )


def header_tokens(headers: DataFrame, list_col: str) -> DataFrame:
    """One row per clean token of each current header's code list."""
    return headers.select(*CLAIM_IDS, F.explode(clean_tokens(list_col)).alias("code"))


def diagnosis_code_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per diagnosis code on current claims: occurrences, claims, and whether the dimension knows it."""
    st = AuditState.from_dir(spark, base_dir)
    counts = header_tokens(st.current_headers, "ICD10Codes").groupBy("code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(*CLAIM_IDS).alias("claims"),
    )
    known = st.diagnosis_dim.where(F.col("code").isNotNull()).select("code").distinct().withColumn(
        "_known", F.lit(True)
    )
    return counts.join(known, "code", "left").select(
        "code", "lines", "claims", F.coalesce(F.col("_known"), F.lit(False)).alias("known")
    )


def procedure_code_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per procedure code on current claims: occurrences, claims and members."""
    st = AuditState.from_dir(spark, base_dir)
    return header_tokens(st.current_headers, "CPTCodes").groupBy("code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(*CLAIM_IDS).alias("claims"),
        F.count_distinct("MemberID").alias("members"),
    )


def top_diagnosis_pairs(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` diagnosis code pairs most often found together on one current claim.

    Pairs are formed within one header's own code set (sorted, distinct), so
    the work per header is bounded by its list length, never by a group.
    """
    headers = AuditState.from_dir(spark, base_dir).current_headers
    codes = headers.select(F.array_sort(F.array_distinct(clean_tokens("ICD10Codes"))).alias("_codes"))
    a = codes.select("_codes", F.posexplode("_codes").alias("_i", "code_a"))
    pairs = a.select("code_a", "_i", F.posexplode("_codes").alias("_j", "code_b")).where(
        F.col("_j") > F.col("_i")
    )
    counted = pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("claims"))
    order = [F.col("claims").desc(), F.col("code_a").asc(), F.col("code_b").asc()]
    return ranked_top(counted, order, n).select("rank", "code_a", "code_b", "claims")


def top_member_provider_pairs(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` member-provider pairs with the most current claims, ranked."""
    headers = AuditState.from_dir(spark, base_dir).current_headers
    counted = headers.groupBy("MemberID", "ProviderID").agg(
        F.count(F.lit(1)).alias("claims"), _zero_sum("Amount").alias("amount")
    )
    order = [F.col("claims").desc(), F.col("MemberID").asc(), F.col("ProviderID").asc()]
    return ranked_top(counted, order, n).select("rank", "MemberID", "ProviderID", "claims", "amount")


def amount_rollup_by_type_channel_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed amounts rolled up: type/channel/status, type/channel, type, and the total.

    ``level`` counts the grouping columns in use (from ``grouping_id``), which
    tells a rolled-up NULL apart from a NULL value in the data.
    """
    headers = AuditState.from_dir(spark, base_dir).current_headers
    cols = ["ClaimType", "SubmissionChannel", "Status"]
    return headers.rollup(*cols).agg(
        (F.lit(3) - F.bit_count(F.grouping_id())).cast("int").alias("level"),
        F.count(F.lit(1)).alias("claims"),
        F.sum("Amount").alias("total_amount"),
    )


def amount_outliers_by_procedure(
    spark: SparkSession, base_dir: str, factor: float = 10.0, min_claims: int = 20
) -> DataFrame:
    """Current claims billed above ``factor`` times the median of their main procedure.

    The median is exact (``percentile`` merges per-task value counts); it is
    computed per procedure in one aggregate and joined back, so no window
    holds a busy procedure's claims in one task.
    """
    headers = AuditState.from_dir(spark, base_dir).current_headers
    with_proc = headers.select(
        *CLAIM_IDS, "Amount", F.try_element_at(clean_tokens("CPTCodes"), F.lit(1)).alias("procedure")
    ).where((F.col("Amount") > 0) & F.col("procedure").isNotNull())
    medians = (
        with_proc.groupBy("procedure")
        .agg(F.count(F.lit(1)).alias("_n"), F.percentile("Amount", 0.5).alias("median_amount"))
        .where(F.col("_n") >= min_claims)
    )
    joined = with_proc.join(medians, "procedure")
    return joined.where(F.col("Amount") > F.lit(factor) * F.col("median_amount")).select(
        *CLAIM_IDS, "procedure", "Amount", "median_amount",
        (F.col("Amount") / F.col("median_amount")).alias("ratio"),
    )


def active_members_by_region_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct active members per region and plan type in the member list."""
    members = AuditState.from_dir(spark, base_dir).members
    return (
        members.where((F.col("IsActive") == 1.0) & F.col("MemberID").isNotNull())
        .groupBy("Region", "PlanType")
        .agg(F.count_distinct("MemberID").alias("members"))
    )


def provider_specialty_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored specialty text: rows and distinct providers."""
    specialties = AuditState.from_dir(spark, base_dir).specialties
    return specialties.groupBy("Specialty").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ProviderID").alias("providers")
    )


def members_without_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members in the member list with no current claim."""
    st = AuditState.from_dir(spark, base_dir)
    listed = st.members.where(F.col("MemberID").isNotNull()).select("MemberID").distinct()
    return listed.join(st.current_headers.select("MemberID"), "MemberID", "left_anti")


def providers_without_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Providers in the provider list that bill no current claim."""
    st = AuditState.from_dir(spark, base_dir)
    listed = st.providers.where(F.col("ProviderID").isNotNull()).select("ProviderID").distinct()
    return listed.join(st.current_headers.select("ProviderID"), "ProviderID", "left_anti")
