"""What became of every delivered claim row, so that the audit's books balance from file to report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.operators.folds import all_present
from claimwise.plans.silver import CLAIM_IDS, AuditState


def claim_row_dispositions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and amounts per delivery date: superseded, purged duplicate, incomplete, flagged or clean."""
    state = AuditState.from_dir(spark, base_dir)
    claims = state.feeds.claims.select(*CLAIM_IDS, "Amount", "DeliveryDate")
    latest = claims.where(all_present(CLAIM_IDS[:2])).groupBy("ClaimID", "MemberID").agg(F.max("DeliveryDate").alias("_latest"))
    repeated = state.claim_headers.groupBy(*CLAIM_IDS).count().where(F.col("count") > 1)
    purged = repeated.where(F.col("ClaimID").isNotNull()).select("ClaimID").distinct().withColumn("_purged", F.lit(True))
    flagged = state.report().select(*CLAIM_IDS).distinct().withColumn("_flagged", F.lit(True))
    traced = claims.join(latest, ["ClaimID", "MemberID"], "left").join(purged, "ClaimID", "left").join(flagged, CLAIM_IDS, "left")
    disposition = (
        F.when(F.col("DeliveryDate") < F.col("_latest"), "superseded")
        .when(F.col("_purged"), "purged duplicate")
        .when(~all_present(CLAIM_IDS), "incomplete")
        .when(F.col("_flagged"), "flagged")
        .otherwise("clean")
    )
    return traced.groupBy("DeliveryDate", disposition.alias("disposition")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("Amount").alias("total_amount")
    )
