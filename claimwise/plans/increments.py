"""Applying several deliveries to a stored state in one pass.

A micro-batch or a catch-up run may hold many delivery dates. Instead of one
upsert per date, the stored rows join the fold as the earliest delivery, so
all dates are applied with one shuffle and the same result as date by date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.operators.folds import FIRST, LAST, all_present, fold_upserts_clustered
from claimwise.schemas import CLAIM_ATTRIBUTES, SILVER_CLAIMS

STORED_DATE = "0001-01-01"


def _stored() -> Column:
    """Delivery date given to stored rows: earlier than any real delivery."""
    return F.lit(STORED_DATE).cast("date")


def upsert_headers_with_id(headers: DataFrame, deliveries: DataFrame, partitions: int | None = None) -> DataFrame:
    """:func:`apply_claim_deliveries` for rows with a ClaimID and stored headers with both keys.

    Claims are dealt by their id to ``partitions`` tasks, by default the session's number.
    """
    keys = ["ClaimID", "MemberID"]
    stored = headers.where(all_present(keys)).select(
        *keys, *CLAIM_ATTRIBUTES, "AuditDtl",
        F.col("insertdate").alias("_stored_insert"), F.col("updatedate").alias("_stored_update"),
        _stored().alias("DeliveryDate"),
    )
    delivered = deliveries.select(
        *keys, *CLAIM_ATTRIBUTES, F.lit(None).cast("string").alias("AuditDtl"),
        F.lit(None).cast("date").alias("_stored_insert"), F.lit(None).cast("date").alias("_stored_update"),
        "DeliveryDate",
    )
    both = stored.unionByName(delivered)
    keyed = fold_upserts_clustered(
        both.where(F.col("ClaimID").isNotNull()), keys, CLAIM_ATTRIBUTES, cluster_by=["ClaimID"],
        carry=["AuditDtl", "_stored_insert", "_stored_update"], partitions=partitions,
    )
    was_stored = F.col(FIRST) == _stored()
    return keyed.select(
        *keys, *CLAIM_ATTRIBUTES, "AuditDtl",
        F.when(was_stored, F.col("_stored_insert")).otherwise(F.col(FIRST)).alias("insertdate"),
        F.when(F.col(LAST) > F.col(FIRST), F.col(LAST))
        .when(was_stored, F.col("_stored_update"))
        .otherwise(F.col(FIRST)).alias("updatedate"),
    ).select(*SILVER_CLAIMS.names)


def headers_without_id(deliveries: DataFrame) -> DataFrame:
    """The headers of delivered rows without a ClaimID: they match nothing, so each is inserted."""
    return deliveries.where(F.col("ClaimID").isNull()).select(
        "ClaimID", "MemberID", *CLAIM_ATTRIBUTES, F.lit(None).cast("string").alias("AuditDtl"),
        F.col("DeliveryDate").alias("insertdate"), F.col("DeliveryDate").alias("updatedate"),
    ).select(*SILVER_CLAIMS.names)


def apply_claim_deliveries(headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Claim headers after upserting every delivery (any number of dates) in date order.

    Equal to applying the deliveries one date at a time: a stored header is
    matched by later rows on (ClaimID, MemberID) and keeps its insert date and
    AuditDtl; several rows of one date for one stored header fail the query.
    """
    # Stored rows that can never match stay as they are; new ones are inserted.
    stored_loose = headers.where(~all_present(["ClaimID", "MemberID"])).select(*SILVER_CLAIMS.names)
    return upsert_headers_with_id(headers, deliveries).unionByName(stored_loose).unionByName(headers_without_id(deliveries))
