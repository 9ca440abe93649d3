"""Validations of members, providers and claims, and the duplicate/reference checks.

Validations recompute their flags from the current silver state every time, so
a corrected record clears its flag and a finding is never appended twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.functions.text import normalize_text
from claimwise.operators.folds import all_present
from claimwise.plans.silver import (
    CLAIM_IDS,
    AuditState,
    audit_headers,
    claim_partitions,
    claims_with_invalid_lines,
    ok_ids,
)
from claimwise.schemas import FLAG_INVALID_STATE, FLAG_OK, INVALID_PROVIDER
from claimwise.sources.feeds import Feeds
from claimwise.sources.tables import Warehouse, land


def validate_members(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Member list with RecordFlag recomputed: shared exact names are duplicates, the rest OK."""
    return land(AuditState.from_dir(spark, base_dir).members_validated, spark, warehouse, "silver/members_lst")


def validate_provider_addresses(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Address rows with RecordFlag recomputed: a state outside the 50 codes is invalid."""
    return land(AuditState.from_dir(spark, base_dir).addresses_validated, spark, warehouse, "silver/providers_addr")


def validate_providers(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Provider list with RecordFlag recomputed from shared names and invalid addresses."""
    return land(AuditState.from_dir(spark, base_dir).providers_validated, spark, warehouse, "silver/providers_lst")


def flag_counts(tables: dict[str, DataFrame], flag_col: str, out_col: str, count_col: str) -> DataFrame:
    """Rows per table and flag value, one small aggregate per table."""
    parts = [
        df.groupBy(F.col(flag_col).alias(out_col)).agg(F.count(F.lit(1)).alias(count_col))
        .select(F.lit(name).alias("table_name"), out_col, count_col)
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def dimension_flag_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per RecordFlag in the validated member, address and provider tables."""
    st = AuditState.from_dir(spark, base_dir)
    return flag_counts(
        {
            "members_lst": st.members_validated,
            "providers_addr": st.addresses_validated,
            "providers_lst": st.providers_validated,
        },
        "RecordFlag", "RecordFlag", "rowcount",
    )


def dedupe_claim_headers(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Claim headers without any ClaimID that has repeated (ClaimID, MemberID, ProviderID) rows."""
    return land(AuditState.from_dir(spark, base_dir).deduped_headers, spark, warehouse, "silver/claims_hdr")


def drop_incomplete_claims(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """The current headers: de-duplicated headers with all three ids present."""
    return land(AuditState.from_dir(spark, base_dir).current_headers, spark, warehouse, "silver/claims_hdr")


def _ids_and_findings(df: DataFrame) -> DataFrame:
    return df.select(*CLAIM_IDS, "AuditDtl")


def audit_claim_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current headers marked 'Invalid Provider' when the provider is unknown or not OK."""
    st = AuditState.from_dir(spark, base_dir)
    return _ids_and_findings(
        audit_headers(st.current_headers, ok_providers=ok_ids(st.providers_validated, "ProviderID"))
    )


def audit_claim_providers_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """The provider check with SQL ``NOT IN`` three-valued logic.

    ``x NOT IN (list)`` is TRUE when the list is empty, FALSE when x is in it,
    and otherwise NULL if the list holds a NULL. The two list-wide facts are
    one small aggregate; the membership test is a marker join.
    """
    st = AuditState.from_dir(spark, base_dir)
    ok_rows = st.providers_validated.where(F.col("RecordFlag") == FLAG_OK)
    stats = ok_rows.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("ProviderID").isNull()).alias("nulls")
    ).first()
    headers = st.current_headers
    listed = ok_rows.where(F.col("ProviderID").isNotNull()).select("ProviderID").distinct()
    marked = headers.join(listed.withColumn("_listed", F.lit(True)), "ProviderID", "left")
    if stats["n"] == 0:
        not_in = F.lit(True)
    else:
        not_in = F.when(F.col("_listed"), F.lit(False)).when(
            F.lit(stats["nulls"] > 0) | F.col("ProviderID").isNull(), F.lit(None)
        ).otherwise(F.lit(True))
    return marked.select(
        *CLAIM_IDS, F.when(not_in, F.lit(INVALID_PROVIDER)).alias("AuditDtl")
    )


def audit_diagnosis_lines(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Diagnosis lines with ', Invalid Diagnosis' appended to an unknown code's status."""
    return land(AuditState.from_dir(spark, base_dir).audited_lines, spark, warehouse, "silver/claims_icd10_dtl")


def audit_claim_diagnoses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current headers marked 'Invalid Diagnosis' when any line of their ClaimID is invalid."""
    st = AuditState.from_dir(spark, base_dir)
    return _ids_and_findings(
        audit_headers(st.current_headers, bad_diagnosis_claims=claims_with_invalid_lines(st.audited_lines))
    )


def audit_claim_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current headers marked 'Invalid Member' when the member is unknown or not OK."""
    st = AuditState.from_dir(spark, base_dir)
    return _ids_and_findings(
        audit_headers(st.current_headers, ok_members=ok_ids(st.members_validated, "MemberID"))
    )


def validate_claims_task(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """The claim-validation task: purge headers, write line flags and header findings, count the flags.

    The flagged lines are stored first and the headers' findings read from them.
    """
    wh = Warehouse(spark, warehouse) if warehouse else Warehouse.fresh(spark)
    st = AuditState.from_dir(spark, base_dir)
    lines = wh.overwrite(st.audited_lines, "silver/claims_icd10_dtl")
    headers = wh.overwrite(
        audit_headers(
            st.current_headers,
            ok_providers=ok_ids(st.providers_validated, "ProviderID"),
            bad_diagnosis_claims=claims_with_invalid_lines(lines),
            ok_members=ok_ids(st.members_validated, "MemberID"),
        ),
        "silver/claims_hdr",
    )
    return flag_counts(
        {"claims_hdr": headers.select(F.col("AuditDtl").alias("flag")),
         "claims_icd10_dtl": lines.select(F.col("auditflag").alias("flag"))},
        "flag", "flag", "rows",
    )


def duplicate_member_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact member names carried by two or more member-list rows."""
    members = AuditState.from_dir(spark, base_dir).members
    return (
        members.where(F.col("Name").isNotNull())
        .groupBy("Name")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("MemberID").alias("distinct_members"))
        .where(F.col("rows") > 1)
    )


def duplicate_provider_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact provider names carried by two or more provider-list rows."""
    providers = AuditState.from_dir(spark, base_dir).providers
    return (
        providers.where(F.col("Name").isNotNull())
        .groupBy("Name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("ProviderID").alias("distinct_providers"),
            F.count_distinct("TIN").alias("distinct_tins"),
        )
        .where(F.col("rows") > 1)
    )


def duplicate_claim_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """(ClaimID, MemberID, ProviderID) groups, NULL equal to NULL, with two or more headers."""
    headers = AuditState.from_dir(spark, base_dir).claim_headers
    return headers.groupBy(*CLAIM_IDS).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def duplicate_member_names_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names shared by different members once case, spacing and Unicode forms are ignored."""
    members = AuditState.from_dir(spark, base_dir).members
    named = members.where(all_present(["Name", "MemberID"])).select("MemberID", "Name").distinct()
    return (
        named.withColumn("normalized_name", normalize_text("Name"))
        .groupBy("normalized_name")
        .agg(
            F.count_distinct("MemberID").alias("distinct_members"),
            F.count_distinct("Name").alias("raw_variants"),
        )
        .where(F.col("distinct_members") > 1)
    )


def provider_tin_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax ids (compared by their nine digits) carried by providers with different names."""
    providers = AuditState.from_dir(spark, base_dir).providers
    digits = F.regexp_replace(F.col("TIN"), "[^0-9]", "")
    return (
        providers.where(F.col("TIN").isNotNull())
        .withColumn("tin", digits)
        .where(F.length("tin") == 9)
        .groupBy("tin")
        .agg(
            F.count_distinct("Name").alias("distinct_names"),
            F.count_distinct("ProviderID").alias("providers"),
        )
        .where(F.col("distinct_names") > 1)
    )


def invalid_address_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per invalid state text: address rows and distinct providers carrying it."""
    addresses = AuditState.from_dir(spark, base_dir).addresses_validated
    return (
        addresses.where(F.col("RecordFlag") == FLAG_INVALID_STATE)
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("address_rows"),
            F.count_distinct("ProviderID").alias("providers"),
        )
    )


def unknown_claim_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current headers whose member or provider was never delivered at all, per kind."""
    st = AuditState.from_dir(spark, base_dir)
    feeds = st.feeds
    headers = st.current_headers
    parts = []
    for kind, key, feed in (("member", "MemberID", feeds.members), ("provider", "ProviderID", feeds.providers)):
        known = feed.where(F.col(key).isNotNull()).select(key).distinct()
        unknown = headers.join(known, key, "left_anti")
        parts.append(unknown.agg(
            F.count(F.lit(1)).alias("headers"), F.count_distinct(key).alias("distinct_ids")
        ).select(F.lit(kind).alias("kind"), "headers", "distinct_ids"))
    return reduce(DataFrame.unionByName, parts)


def orphan_claim_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diagnosis lines whose three ids match no current header (NULL ids always orphan)."""
    st = AuditState.from_dir(spark, base_dir)
    # The join deals the lines into as many partitions as the headers are given here.
    keys = st.current_headers.select(*CLAIM_IDS).repartition(claim_partitions(st.feeds.claims), *CLAIM_IDS)
    return st.diagnosis_lines.join(keys, CLAIM_IDS, "left_anti").select(
        *CLAIM_IDS, "ClaimLineID", "ICD10Code"
    )


def shared_claim_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim ids delivered for two or more members, which the duplicate purge removes together."""
    claims = Feeds(spark, base_dir).claims.where(all_present(["ClaimID", "MemberID"]))
    return (
        claims.groupBy("ClaimID")
        .agg(
            F.count_distinct("MemberID").alias("members"),
            F.count(F.lit(1)).alias("rows"),
            F.min("DeliveryDate").alias("first_delivery"),
            F.max("DeliveryDate").alias("last_delivery"),
        )
        .where(F.col("members") > 1)
    )
