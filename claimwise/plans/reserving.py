"""Claims as they were known at the end of each month, for reserving.

Nothing is replayed month by month. A header's values hold from the month of one delivery
to the month of its next one, and a claim id is purged in the months in which it holds a
repeated header. These intervals are summed before they are spread over the months, so
rows don't multiply with the length of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.operators.folds import all_present, guard
from claimwise.plans.silver import CLAIM_IDS
from claimwise.sources.feeds import Feeds

OPEN = 1 << 30  # the end of what still holds


def _month(day: str) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _month_start(month: str) -> Column:
    return F.make_date(F.floor(F.col(month) / 12).cast("int"), F.col(month) % 12 + 1, F.lit(1))


def header_months(claims: DataFrame) -> DataFrame:
    """Each header's values and the months in which they hold: ``from`` up to, not including, ``to``.

    ``copies`` headers share them: a later delivery updates every row of the first one.
    Headers without a member are never updated. Fails where a later delivery is ambiguous.
    """
    columns = [*CLAIM_IDS, "ServiceDate", "Amount"]
    rows = claims.where(F.col("ClaimID").isNotNull()).select(*columns, "DeliveryDate", _month("DeliveryDate").alias("from"))
    keyed = rows.where(F.col("MemberID").isNotNull())
    # All windows share one order, so each task sorts its rows once.
    key = Window.partitionBy("ClaimID", "MemberID").orderBy("DeliveryDate")
    same_day = key.rangeBetween(Window.currentRow, Window.currentRow)
    dated = keyed.withColumns({
        "_first": F.min("DeliveryDate").over(key),
        "_rows": F.count(F.lit(1)).over(same_day),
        "_next": F.lead("DeliveryDate").over(key),
    })
    later = F.col("DeliveryDate") > F.col("_first")
    counted = dated.withColumns({
        "_inserted": F.max(F.when(~later, F.col("_rows"))).over(key),
        "_next": F.max("_next").over(same_day),  # the day itself where no later one follows several rows
    })
    whole = counted.where(guard(later & (F.col("_rows") > 1), "ambiguous upsert: several delivered rows match one existing row"))
    followed = F.coalesce(F.col("_next") > F.col("DeliveryDate"), F.lit(False))
    held = whole.withColumn("to", F.when(followed, _month("_next")).otherwise(OPEN)).where(F.col("to") > F.col("from"))
    loose = rows.where(F.col("MemberID").isNull())
    return held.select(*columns, "from", "to", F.when(later, F.col("_inserted")).otherwise(1).alias("copies")).unionByName(
        loose.select(*columns, "from", F.lit(OPEN).alias("to"), F.lit(1).cast("long").alias("copies"))
    )


def purged_months(headers: DataFrame) -> DataFrame:
    """For each claim id that ever holds a repeated header the intervals of months in which it does."""
    with_member = headers.where(F.col("MemberID").isNotNull()).groupBy(*CLAIM_IDS, "from", "to").agg(F.sum("copies").alias("n"))
    repeated = with_member.where(F.col("n") > 1).select("ClaimID", "from", "to")
    # Headers without a member stay for good, so the second one begins the purge.
    months = headers.where(F.col("MemberID").isNull()).groupBy("ClaimID", "ProviderID", "from").agg(F.sum("copies").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("ClaimID", "ProviderID").orderBy("from"))
    loose = months.withColumn("n", so_far).where(F.col("n") > 1).groupBy("ClaimID", "ProviderID").agg(F.min("from").alias("from"))
    purges = repeated.unionByName(loose.select("ClaimID", "from", F.lit(OPEN).alias("to")))
    return purges.groupBy("ClaimID").agg(F.collect_set(F.struct("from", "to")).alias("_purged"))


def claim_runoff_triangle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims and amounts per service month as known at the end of each month with a claims delivery."""
    claims = Feeds(spark, base_dir).claims
    headers = header_months(claims)
    current = headers.where(all_present(CLAIM_IDS) & F.col("ServiceDate").isNotNull())
    marked = current.join(purged_months(headers), "ClaimID", "left")
    valuations = sorted(x[0] for x in claims.select(_month("DeliveryDate")).distinct().collect())  # at most one per month
    end = valuations[-1] + 1 if valuations else 0
    # A purged claim's interval is cut into its months outside the purges; other intervals stay whole.
    open_months = F.filter(
        F.sequence("from", F.least("to", F.lit(end)) - 1),
        lambda m: ~F.exists("_purged", lambda p: (m >= p["from"]) & (m < p["to"])),
    )
    whole = F.array(F.struct(F.col("from"), F.col("to")))
    single = F.transform(open_months, lambda m: F.struct(m.alias("from"), (m + 1).alias("to")))
    pieces = marked.select(
        _month("ServiceDate").alias("service"), "Amount", F.inline(F.when(F.col("_purged").isNull(), whole).otherwise(single))
    )
    summed = pieces.groupBy("service", "from", "to").agg(F.count(F.lit(1)).alias("claims"), F.sum("Amount").alias("total_amount"))
    held = F.filter(F.lit(valuations).cast("array<int>"), lambda m: (m >= F.col("from")) & (m < F.col("to")))
    return summed.withColumn("valuation", F.explode(held)).groupBy("valuation", "service").agg(
        F.sum("claims").alias("claims"), F.sum("total_amount").alias("total_amount")
    ).select(
        _month_start("valuation").alias("valuation_month"), _month_start("service").alias("service_month"),
        (F.col("valuation") - F.col("service")).cast("int").alias("lag_months"), "claims", "total_amount",
    )
