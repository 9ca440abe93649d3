"""Bronze landing: type each feed, write the bronze tables, and watch feed quality.

Landing never drops or fails a row: a field that does not parse becomes NULL,
and :func:`feed_parse_errors` counts how often that happened.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.functions.codes import clean_tokens
from claimwise.functions.parsing import parse_iso_date, parse_number, unparseable
from claimwise.sources.feeds import (
    CLAIM_FEED,
    DIAGNOSIS_FEED,
    FEED_KEYS,
    MEMBER_FEED,
    PROVIDER_FEED,
    Feeds,
    read_claims_csv,
    read_diagnosis_csv,
    read_members_csv,
    read_providers_json,
)
from claimwise.sources.tables import Warehouse, land

BRONZE_TABLES = {
    "claims": "bronze/claims",
    "members": "bronze/members",
    "providers": "bronze/providers",
    "diagnosis": "bronze/diagnosis",
}


def ingest_claim_feed(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every delivered claims row typed (dates, Amount); written as bronze claims when a warehouse is given."""
    return land(Feeds(spark, base_dir).claims, spark, warehouse, BRONZE_TABLES["claims"])


def ingest_member_feed(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every delivered member row typed (dates, IsActive); written as bronze members when a warehouse is given."""
    return land(Feeds(spark, base_dir).members, spark, warehouse, BRONZE_TABLES["members"])


def ingest_provider_feed(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every delivered provider object, lists intact, LastVerified typed.

    The bronze table is replaced as a whole (folder overwrite), so its layout
    may change between runs.
    """
    return land(Feeds(spark, base_dir).providers, spark, warehouse, BRONZE_TABLES["providers"])


def ingest_diagnosis_feed(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every delivered diagnosis reference row, copied exactly."""
    return land(Feeds(spark, base_dir).diagnosis, spark, warehouse, BRONZE_TABLES["diagnosis"])


def ingest_bronze_feeds(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """The landing task: write the four bronze tables and report the rows written.

    ``warehouse`` defaults to a new folder under the cluster's shared folder.
    A rerun replaces each table, so the counts do not grow.
    """
    wh = Warehouse(spark, warehouse) if warehouse else Warehouse.fresh(spark)
    feeds = Feeds(spark, base_dir)
    typed = {
        "claims": feeds.claims,
        "members": feeds.members,
        "providers": feeds.providers,
        "diagnosis": feeds.diagnosis,
    }
    counts = []
    for name, df in typed.items():
        stored = wh.overwrite(df, BRONZE_TABLES[name])
        counts.append((name, stored.count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def column_profile(table: DataFrame) -> DataFrame:
    """Per column of a table: its rows, how many hold a value, and how many different values there are.

    One pass turns each row into its columns' values as text and counts equal ones where they
    are read, so common values shrink before they are shuffled.
    """

    def as_text(name: str) -> Column:
        nested = isinstance(table.schema[name].dataType, (T.ArrayType, T.StructType, T.MapType))
        return F.to_json(name, {"ignoreNullFields": "false"}) if nested else F.col(name).cast("string")

    values = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value")) for c in table.columns)))
    counts = table.select(values.alias("_v")).groupBy("_v.column_name", "_v.value").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"),
    )


def land_delivered_files(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Land all delivered files as the four bronze tables and profile every landed column.

    ``folder`` holds ``claims``, ``members`` and ``diagnosis`` (CSV) and ``providers`` (JSON
    Lines), each with one folder ``DeliveryDate=yyyy-MM-dd`` per day. Fields that don't parse
    become NULL; no row is lost. A rerun replaces the tables. A table without rows has no profile.
    """
    wh = Warehouse(spark, warehouse) if warehouse else Warehouse.fresh(spark)
    readers = {
        "claims": read_claims_csv, "members": read_members_csv, "providers": read_providers_json, "diagnosis": read_diagnosis_csv,
    }
    profiles = []
    for name, read in readers.items():
        stored = wh.overwrite(read(spark, f"{folder}/{name}"), BRONZE_TABLES[name])
        profiles.append(column_profile(stored).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionAll, profiles)


def feed_parse_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and typed column: values sent (not blank) that failed to parse."""
    feeds = Feeds(spark, base_dir)
    specs = [
        (CLAIM_FEED, feeds.raw(CLAIM_FEED), [
            ("ClaimDate", parse_iso_date), ("ServiceDate", parse_iso_date), ("Amount", parse_number),
        ]),
        (MEMBER_FEED, feeds.raw(MEMBER_FEED), [
            ("DOB", parse_iso_date), ("EffectiveDate", parse_iso_date),
            ("LastUpdated", parse_iso_date), ("IsActive", parse_number),
        ]),
        (PROVIDER_FEED, feeds.raw(PROVIDER_FEED), [("LastVerified", parse_iso_date)]),
    ]
    parts = []
    for feed, raw, columns in specs:
        # One scan per feed computes every column's count; the stack turns the
        # single result row into one row per column.
        agg = raw.agg(*[
            F.count_if(unparseable(c, parse(c))).alias(c) for c, parse in columns
        ])
        stack = ", ".join(f"'{c}', `{c}`" for c, _ in columns)
        parts.append(agg.selectExpr(
            f"'{feed}' AS feed", f"stack({len(columns)}, {stack}) AS (`column`, bad_values)"
        ))
    return reduce(DataFrame.unionByName, parts)


def delivery_volume_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and delivery date: rows, distinct keys, NULL keys and exact repeats.

    Whole rows are grouped first (repeats combine map-side), then rolled up per
    delivery date, so no step holds a day's rows in one task.
    """
    feeds = Feeds(spark, base_dir)
    parts = []
    for feed in (CLAIM_FEED, MEMBER_FEED, PROVIDER_FEED, DIAGNOSIS_FEED):
        raw = feeds.raw(feed)
        key = FEED_KEYS[feed]
        distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            distinct_rows.groupBy("DeliveryDate").agg(
                F.sum("_n").alias("rows"),
                F.count_distinct(key).alias("distinct_keys"),
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
                (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
            ).select(
                F.lit(feed).alias("feed"), "DeliveryDate",
                F.col("rows").cast("bigint"), F.col("distinct_keys").cast("bigint"),
                F.col("null_keys").cast("bigint"), F.col("repeated_rows").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def code_tokens(claims: DataFrame) -> DataFrame:
    """Clean diagnosis and procedure tokens of claim rows, numbered from 1 per list."""
    def one(list_col: str, code_type: str) -> DataFrame:
        return claims.select(
            "ClaimID", "MemberID", "DeliveryDate",
            F.lit(code_type).alias("code_type"),
            F.posexplode(clean_tokens(list_col)).alias("_pos", "code"),
        ).select(
            "ClaimID", "MemberID", "DeliveryDate", "code_type",
            (F.col("_pos") + 1).cast("int").alias("position"), "code",
        )

    return one("ICD10Codes", "ICD10").unionByName(one("CPTCodes", "CPT"))


def claim_code_tokens_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered claim row's code lists as trimmed, non-empty tokens."""
    return code_tokens(Feeds(spark, base_dir).claims)


def claim_date_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim rows whose dates contradict each other, one row per broken rule."""
    claims = Feeds(spark, base_dir).claims
    rules = F.array_compact(F.array(
        F.when(F.col("ServiceDate") > F.col("ClaimDate"), F.lit("service after claim")),
        F.when(F.col("ClaimDate") > F.col("DeliveryDate"), F.lit("claim after delivery")),
    ))
    return claims.select(
        "ClaimID", "MemberID", "ClaimDate", "ServiceDate", "DeliveryDate",
        F.explode(rules).alias("anomaly"),
    )


def late_claim_deliveries(spark: SparkSession, base_dir: str, max_days: int = 90) -> DataFrame:
    """Claim rows delivered more than ``max_days`` after their claim date."""
    claims = Feeds(spark, base_dir).claims
    days = F.datediff("DeliveryDate", "ClaimDate")
    return claims.where(F.col("ClaimDate").isNotNull() & (days > max_days)).select(
        "ClaimID", "MemberID", "ProviderID", "ClaimDate", "DeliveryDate",
        days.cast("int").alias("days_late"),
    )
