"""Structured Streaming jobs over daily claims files.

Delivered files land in a folder (one sub-folder per delivery date) and are
picked up as a stream of micro-batches, oldest first. Every job keeps its
progress in a checkpoint folder, and every sink write is keyed by the batch
id, so a batch replayed after a crash overwrites its own output instead of
adding to it: restarts never lose or double-count rows.

All sinks use ``foreachBatch`` or the file sink, the exactly-once sinks of
Structured Streaming; the jobs run with ``availableNow`` (process what has
arrived, then stop), which suits a daily schedule and also works continuously.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.operators.folds import all_present
from claimwise.plans.increments import headers_without_id, upsert_headers_with_id
from claimwise.schemas import CLAIM_FEED_COLUMNS, SILVER_CLAIMS
from claimwise.sources.feeds import type_claims

# Layout of delivered claims files: the feed's text columns, the ingest time,
# and the delivery date taken from the sub-folder name.
CLAIM_FILE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CLAIM_FEED_COLUMNS if c not in ("IngestTimestamp", "DeliveryDate")]
    + [T.StructField("IngestTimestamp", T.TimestampType()), T.StructField("DeliveryDate", T.DateType())]
)
KEYS = ["ClaimID", "MemberID", "ProviderID"]
# Rows of the first batch in one bucket of the header table; later batches fill the same buckets.
FIRST_ROWS_PER_BUCKET = 50_000


def claim_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 64) -> DataFrame:
    """Typed claims rows from files arriving under ``landing_dir``, oldest first."""
    raw = (
        spark.readStream.schema(CLAIM_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("basePath", landing_dir)
        .parquet(landing_dir)
    )
    return type_claims(raw)


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows under ``batch_id=<id>``, replacing an earlier attempt."""
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def ingest_claim_stream(
    spark: SparkSession, landing_dir: str, bronze_dir: str, checkpoint_dir: str, files_per_batch: int = 64
) -> DataFrame:
    """Append every arriving claims row, typed, to the bronze claims table.

    The file sink's commit log makes each file land exactly once; reading the
    table back sees only committed batches.
    """
    query = (
        claim_file_stream(spark, landing_dir, files_per_batch)
        .writeStream.format("parquet")
        .option("path", bronze_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(bronze_dir)


def delivery_counts_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 64
) -> DataFrame:
    """Rows, distinct claims, NULL claim ids and billed amount per delivery date.

    Each batch stores its per-date partial counts and its distinct
    (date, ClaimID) pairs under its batch id; the running result merges the
    partials, so a date spread over several batches is still counted once.
    """
    partials, pairs = f"{out_dir}/partials", f"{out_dir}/pairs"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(
            batch.groupBy("DeliveryDate").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("ClaimID").isNull()).alias("null_claim_ids"),
                F.sum("Amount").alias("amount"),
            ),
            partials, batch_id,
        )
        _write_batch(
            batch.where(F.col("ClaimID").isNotNull()).select("DeliveryDate", "ClaimID").distinct(),
            pairs, batch_id,
        )

    query = (
        claim_file_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return current_delivery_counts(spark, out_dir)


def current_delivery_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-date counts merged from every committed batch so far."""
    totals = spark.read.parquet(f"{out_dir}/partials").groupBy("DeliveryDate").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("null_claim_ids").cast("bigint").alias("null_claim_ids"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
    )
    distinct = spark.read.parquet(f"{out_dir}/pairs").groupBy("DeliveryDate").agg(
        F.count_distinct("ClaimID").alias("distinct_claims")
    )
    return totals.join(distinct, "DeliveryDate", "left").select(
        "DeliveryDate", "rows",
        F.coalesce(F.col("distinct_claims"), F.lit(0)).cast("bigint").alias("distinct_claims"),
        "null_claim_ids", "total_amount",
    )


# Order that decides a claim's first version: delivery date, then ingest time
# (missing last), then the remaining columns (NULL lowest).
_PAYLOAD = ["ClaimDate", "ServiceDate", "Amount", "Status", "ICD10Codes", "CPTCodes", "ClaimType",
            "SubmissionChannel", "Notes"]


def first_seen_claims_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 64
) -> DataFrame:
    """Pass on only the first version of each (ClaimID, MemberID, ProviderID).

    Within a batch the first version per key is one ``min`` over an ordering
    struct (combined map-side); keys emitted by earlier batches are removed by
    an anti join against the emitted rows, read up to the previous batch, so
    a replayed batch sees the same history.
    """
    emitted_path = f"{out_dir}/emitted"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.where(all_present(KEYS))
        order = F.struct(
            F.col("DeliveryDate"), F.col("IngestTimestamp").isNull().alias("_no_ts"), F.col("IngestTimestamp"),
            *[F.col(c) for c in _PAYLOAD],
        )
        first = keyed.groupBy(*KEYS).agg(F.min(order).alias("_v")).select(
            *KEYS, *[F.col(f"_v.{c}").alias(c) for c in CLAIM_FEED_COLUMNS if c not in KEYS]
        )
        earlier = _read_or_none(spark, emitted_path)
        if earlier is not None:
            seen = earlier.where(F.col("batch_id") < batch_id).select(*KEYS)
            first = first.join(seen, KEYS, "left_anti")
        _write_batch(first, emitted_path, batch_id)

    query = (
        claim_file_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(emitted_path).drop("batch_id")


class _HeaderTable:
    """Claim headers kept as the changes of each batch, in buckets of claim ids.

    A batch adds only the headers that it inserts or updates. The rows of the last
    batch that has a key are the key's headers. All batches share their buckets, so
    neither an upsert nor a read shuffles the headers that are already stored. Rows
    without a ClaimID never match and would fill one bucket; they have their own folder.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        self.spark, self.buckets, self.loose = spark, buckets, f"{folder}/loose"
        # Spark reads buckets only through its catalog; the files are the table, and a new session names them again.
        self.name = f"claim_headers_{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex}_{buckets}"
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SILVER_CLAIMS.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}, batch_id BIGINT) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (batch_id) "
            f"CLUSTERED BY (ClaimID) INTO {buckets} BUCKETS LOCATION '{folder}/keyed'"
        )
        spark.catalog.refreshTable(self.name)

    def _latest(self, rows: DataFrame) -> DataFrame:
        last = F.max("batch_id").over(Window.partitionBy(*KEYS[:2]))
        current = F.col("MemberID").isNull() | (F.col("batch_id") == F.col("_last_batch"))
        return rows.withColumn("_last_batch", last).where(current).select(*SILVER_CLAIMS.names)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch to the headers of all earlier ones, replacing an earlier attempt."""
        ids = batch.select("ClaimID").repartition(self.buckets, "ClaimID").distinct()
        stored = self.spark.table(self.name).where((F.col("batch_id") < batch_id) & all_present(KEYS[:2]))
        touched = self._latest(stored.join(ids.hint("shuffle_hash"), "ClaimID", "left_semi"))
        changed = upsert_headers_with_id(touched, batch, self.buckets)
        changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.insertInto(self.name, overwrite=True)
        _write_batch(headers_without_id(batch), self.loose, batch_id)

    def read(self, last_batch: int) -> DataFrame:
        """The headers after ``last_batch``."""
        keyed = self._latest(self.spark.table(self.name).where(F.col("batch_id") <= last_batch))
        loose = _read_or_none(self.spark, self.loose)
        if loose is None:
            return keyed
        return keyed.unionByName(loose.where(F.col("batch_id") <= last_batch).select(*keyed.columns))


def header_upsert_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 64
) -> DataFrame:
    """Upsert each micro-batch of claims into the silver claim headers.

    Each batch writes the headers that it changes under its batch id and then
    records itself in a log; the next batch starts from the headers of the
    batches before its own id. A batch holding several delivery dates applies
    them in date order in one pass.
    """
    log = f"{table_dir}/_log"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        entries = _read_or_none(spark, log)
        done = entries and entries.first()
        buckets = done.buckets if done else _header_buckets(batch)
        _HeaderTable(spark, table_dir, buckets).upsert(batch, batch_id)
        spark.createDataFrame([(batch_id, buckets)], "batch_id long, buckets int").write.mode("append").parquet(log)

    query = (
        claim_file_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    last = spark.read.parquet(log).orderBy("batch_id", ascending=False).first()
    return _HeaderTable(spark, table_dir, last.buckets).read(last.batch_id)


def _header_buckets(first_batch: DataFrame) -> int:
    """Buckets for the headers: the session's number of partitions, or more after a large first batch."""
    usual = int(first_batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-first_batch.count() // FIRST_ROWS_PER_BUCKET))
