"""The daily audit driven by a stream: each arriving delivery date runs one day of the job.

Delivered files land per feed and date (``<feeds_dir>/<feed>.parquet/DeliveryDate=<day>/``);
with them a small marker file arrives in ``<markers_dir>/DeliveryDate=<day>/``. The
marker stream is read one file per micro-batch, and each batch runs the six
tasks of :class:`claimwise.plans.daily.DailyAuditJob` for its date, reading
that date's partition of every feed. The job's commit log makes a replayed
batch a no-op, and the stream's checkpoint makes a restart continue at the
next date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwise.plans.daily import DailyAuditJob

MARKER_SCHEMA = "marker int, DeliveryDate date"


def daily_audit_stream(
    spark: SparkSession, feeds_dir: str, markers_dir: str, root: str, checkpoint_dir: str
) -> DataFrame | None:
    """Run the daily job for every delivery date whose marker has arrived; return the last gold report."""
    job = DailyAuditJob(spark, feeds_dir, root)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # A batch holds the marker rows of one file: a handful of dates at most.
        dates = sorted({r[0] for r in batch.select("DeliveryDate").distinct().collect()})
        done = job.committed_days()
        last = done[-1] if done else None
        for day in dates:
            if last is not None and day <= last:
                continue
            job.run_day(day, last)
            last = day

    query = (
        spark.readStream.schema(MARKER_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .option("basePath", markers_dir)
        .parquet(markers_dir)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    done = job.committed_days()
    if not done:
        return None
    return spark.read.parquet(f"{root}/days/{done[-1].isoformat()}/gold/fraudulent_claims")
