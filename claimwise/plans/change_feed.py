"""Row-level changes of the claim headers per delivery day, for systems that follow the table.

Instead of comparing each day's table with the last one, every header's presence is an
interval of days, cut where its values change. Where one piece ends and no other begins,
a header is deleted; where one follows another with other values, it is updated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.operators.folds import all_present, hot_keys
from claimwise.plans.churn import FROM, TO, header_key_intervals
from claimwise.plans.silver import CLAIM_IDS, HOT_CLAIM_ROWS
from claimwise.sources.feeds import Feeds
from claimwise.sources.tables import Warehouse

TABLE = "silver/claims_hdr_changes"
VALUES = ["ClaimDate", "ServiceDate", "Amount", "Status", "ICD10Codes", "CPTCodes", "ClaimType", "SubmissionChannel", "Notes"]


def header_changes(claims: DataFrame, hot: list | None = None) -> DataFrame:
    """Inserts, updates and deletes of the daily job's claim headers; a date's rows depend on no later delivery."""
    delivered = claims.where(all_present(CLAIM_IDS)).select(*CLAIM_IDS, "DeliveryDate", F.struct(*VALUES).alias("_values"))
    later = Window.partitionBy("ClaimID", "MemberID").orderBy(F.unix_date("DeliveryDate")).rangeBetween(1, Window.unboundedFollowing)
    versions = delivered.withColumn("_until", F.min("DeliveryDate").over(later))
    # Where a day delivers one header twice, the claim is purged that day and in no interval.
    never = F.lit("9999-12-31").cast("date")
    present = header_key_intervals(claims, hot).withColumn(TO, F.coalesce(TO, never))
    start, end = F.greatest(FROM, "DeliveryDate"), F.least(TO, F.coalesce("_until", never))
    pieces = present.join(versions, CLAIM_IDS).where(start < end).select(*CLAIM_IDS, "_values", start.alias("_from"), end.alias("_to"))
    key = Window.partitionBy(*CLAIM_IDS).orderBy("_from")
    told = pieces.select(
        "*", F.lag("_to").over(key).eqNullSafe(F.col("_from")).alias("_goes_on"), F.lag("_values").over(key).alias("_before"),
        F.lead("_from").over(key).eqNullSafe(F.col("_to")).alias("_followed"),
    )
    begun = F.when(~F.col("_goes_on"), "insert").when(~F.col("_values").eqNullSafe(F.col("_before")), "update")
    gone = F.when(~F.col("_followed") & (F.col("_to") < never), "delete")
    events = F.array(
        F.struct(F.col("_from").alias("DeliveryDate"), begun.alias("change")), F.struct(F.col("_to").alias("DeliveryDate"), gone.alias("change"))
    )
    return told.select(*CLAIM_IDS, "_values", F.inline(events)).where("change is not null").select(
        "DeliveryDate", "change", *CLAIM_IDS, "_values.*"
    )


def claim_change_feed(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """The stored change feed after the changes of all new delivery dates were appended to it.

    Rows of earlier dates are not written again, and a date that the table has is not added twice.
    """
    wh = Warehouse(spark, warehouse) if warehouse else Warehouse.fresh(spark)
    claims = Feeds(spark, base_dir).claims
    changes = header_changes(claims, hot_keys(claims, "ClaimID", HOT_CLAIM_ROWS))
    if wh.exists(TABLE):
        last = wh.read(TABLE).agg(F.max("DeliveryDate")).first()[0]
        changes = changes.where(F.col("DeliveryDate") > F.lit(last)) if last else changes
    return wh.append(changes, TABLE)
