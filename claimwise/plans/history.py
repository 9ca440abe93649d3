"""Version history of claims, members and diagnosis codes across deliveries.

Type-2 history keeps every delivered version with the interval it was valid
for. Each interval ends at the key's next later delivery, found with a range
window over the key's delivery dates; no self-join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.operators.folds import all_present
from claimwise.schemas import CLAIM_FEED_COLUMNS
from claimwise.sources.feeds import Feeds
from claimwise.sources.tables import land


def validity_intervals(versions: DataFrame, keys: list[str], delivery_col: str = "DeliveryDate") -> DataFrame:
    """Add valid_from, valid_to (the key's next later delivery date) and is_current."""
    day = F.unix_date(F.col(delivery_col))
    later = Window.partitionBy(*keys).orderBy(day).rangeBetween(1, Window.unboundedFollowing)
    valid_to = F.min(F.col(delivery_col)).over(later)
    return versions.select(
        "*",
        F.col(delivery_col).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def claim_header_history(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every distinct delivered version of each (ClaimID, MemberID) with its validity interval."""
    claims = Feeds(spark, base_dir).claims
    versions = claims.where(all_present(["ClaimID", "MemberID"])).distinct()
    history = validity_intervals(versions, ["ClaimID", "MemberID"]).select(
        "ClaimID", "MemberID", "ProviderID", "Amount", "Status", "ClaimDate",
        "valid_from", "valid_to", "is_current",
    )
    return land(history, spark, warehouse, "silver/claims_hdr_history")


def member_history(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every distinct delivered version of each member with its validity interval."""
    members = Feeds(spark, base_dir).members
    versions = members.where(F.col("MemberID").isNotNull()).distinct()
    history = validity_intervals(versions, ["MemberID"]).select(
        "MemberID", "Name", "Email", "PlanType", "Region", "IsActive",
        "valid_from", "valid_to", "is_current",
    )
    return land(history, spark, warehouse, "silver/members_history")


def provider_address_history(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every site a provider ever delivered, with one interval for each unbroken run of deliveries that list it.

    A run ends at the provider's first delivery without the site. Deliveries without any
    location end runs too.
    """
    providers = Feeds(spark, base_dir).providers.where(F.col("ProviderID").isNotNull())
    in_order = Window.partitionBy("ProviderID").orderBy("DeliveryDate")
    deliveries = providers.select("ProviderID", "DeliveryDate").distinct().select(
        "*", F.row_number().over(in_order).alias("_n"), F.lead("DeliveryDate").over(in_order).alias("_next")
    )
    place = ["address", "city", "state"]
    sites = providers.select("ProviderID", "DeliveryDate", F.explode("Locations").alias("_loc")).select(
        "ProviderID", "DeliveryDate", *(F.col(f"_loc.{c.capitalize()}").alias(c) for c in place)
    ).distinct().join(deliveries, ["ProviderID", "DeliveryDate"])
    # Successive deliveries rise in step with the site's own count, so their difference names the run.
    own = F.row_number().over(Window.partitionBy("ProviderID", *place).orderBy("_n"))
    runs = sites.withColumn("_run", F.col("_n") - own).groupBy("ProviderID", *place, "_run").agg(
        F.min("DeliveryDate").alias("valid_from"), F.max_by("_next", "_n").alias("valid_to")
    )
    history = runs.select("ProviderID", *place, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))
    return land(history, spark, warehouse, "silver/providers_addr_history")


def claim_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often a claim's Status changes from one value to another between versions.

    Versions of a (ClaimID, MemberID) are ordered by delivery date, ingest
    time and status (NULLs first); a change is counted with NULL as a value.
    """
    claims = Feeds(spark, base_dir).claims
    keys = ["ClaimID", "MemberID"]
    versions = claims.where(all_present(keys)).distinct()
    order = Window.partitionBy(*keys).orderBy(
        F.col("DeliveryDate").asc(), F.col("IngestTimestamp").asc_nulls_first(), F.col("Status").asc_nulls_first()
    )
    steps = versions.select(F.lag("Status").over(order).alias("from_status"), F.col("Status").alias("to_status"),
                            F.row_number().over(order).alias("_n"))
    changed = steps.where((F.col("_n") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def _ordering_struct(first: list[Column], rest: list[str]) -> Column:
    return F.struct(*first, *[F.col(c) for c in rest])


_PAYLOAD = ["ClaimDate", "ServiceDate", "Amount", "Status", "ICD10Codes", "CPTCodes", "ClaimType",
            "SubmissionChannel", "Notes"]


def latest_claim_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (ClaimID, MemberID, ProviderID): the most recently ingested version.

    ``max`` over a struct orders by its fields in turn with NULL lowest, so
    one aggregate (combined map-side, safe for hot keys) picks the row.
    """
    claims = Feeds(spark, base_dir).claims
    keys = ["ClaimID", "MemberID", "ProviderID"]
    best = F.max(_ordering_struct([F.col("IngestTimestamp"), F.col("DeliveryDate")], _PAYLOAD)).alias("_v")
    picked = claims.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in CLAIM_FEED_COLUMNS if c not in keys])


def diagnosis_code_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diagnosis codes delivered with two or more descriptions, with the current text."""
    diagnosis = Feeds(spark, base_dir).diagnosis.where(F.col("Code").isNotNull())
    latest = F.max(F.struct("DeliveryDate", "Description"))
    return (
        diagnosis.groupBy("Code")
        .agg(
            (F.count_distinct("Description") + F.max(F.col("Description").isNull().cast("int"))).alias("descriptions"),
            F.count_distinct("DeliveryDate").alias("deliveries"),
            F.min("DeliveryDate").alias("first_delivery"),
            F.max("DeliveryDate").alias("last_delivery"),
            latest.alias("_latest"),
        )
        .where(F.col("descriptions") > 1)
        .select(
            "Code", F.col("descriptions").cast("bigint"), "deliveries", "first_delivery", "last_delivery",
            F.col("_latest.Description").alias("current_description"),
        )
    )
