"""Reading the four daily feeds and typing them for the bronze layer.

Feeds arrive as text: dates and amounts are not typed, and may hold other
layouts or junk. Typing keeps every row (a bad field becomes NULL) and keeps
text columns exactly as sent.

The feeds may be stored as Parquet tables (one folder holding
``claim_feed.parquet`` and friends, each row carrying its ``DeliveryDate``) or
as the raw files of one delivery (CSV for claims, members and diagnosis codes,
JSON Lines for providers); both paths end in the same typed layout.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.functions.parsing import parse_iso_date, parse_number
from claimwise.schemas import (
    BRONZE_CLAIMS,
    BRONZE_DIAGNOSIS,
    BRONZE_MEMBERS,
    BRONZE_PROVIDERS,
    LOCATION_TYPE,
)

CLAIM_FEED = "claim_feed"
MEMBER_FEED = "member_feed"
PROVIDER_FEED = "provider_feed"
DIAGNOSIS_FEED = "diagnosis_feed"
STATE_CODES = "state_codes"
FEED_TABLES = (CLAIM_FEED, MEMBER_FEED, PROVIDER_FEED, DIAGNOSIS_FEED)

# Key column of each feed, for volume and quality monitoring.
FEED_KEYS = {
    CLAIM_FEED: "ClaimID",
    MEMBER_FEED: "MemberID",
    PROVIDER_FEED: "ProviderID",
    DIAGNOSIS_FEED: "Code",
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored feed or lookup table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


# --- typing -----------------------------------------------------------------


def type_claims(raw: DataFrame) -> DataFrame:
    """Claims feed rows to the bronze claims layout (dates and Amount typed)."""
    return raw.select(
        "ClaimID", "MemberID", "ProviderID",
        parse_iso_date("ClaimDate").alias("ClaimDate"),
        parse_iso_date("ServiceDate").alias("ServiceDate"),
        parse_number("Amount").alias("Amount"),
        "Status", "ICD10Codes", "CPTCodes", "ClaimType", "SubmissionChannel", "Notes",
        F.col("IngestTimestamp").cast("timestamp").alias("IngestTimestamp"),
        F.col("DeliveryDate").cast("date").alias("DeliveryDate"),
    )


def type_members(raw: DataFrame) -> DataFrame:
    """Member feed rows to the bronze members layout (dates and IsActive typed)."""
    return raw.select(
        "MemberID", "Name",
        parse_iso_date("DOB").alias("DOB"),
        "Gender", "Region", "PlanType",
        parse_iso_date("EffectiveDate").alias("EffectiveDate"),
        "Email",
        parse_number("IsActive").alias("IsActive"),
        parse_iso_date("LastUpdated").alias("LastUpdated"),
        F.col("DeliveryDate").cast("date").alias("DeliveryDate"),
    )


def type_providers(raw: DataFrame) -> DataFrame:
    """Provider objects to the bronze providers layout; lists kept intact."""
    return raw.select(
        "ProviderID", "Name",
        F.col("Specialties").cast(T.ArrayType(T.StringType())).alias("Specialties"),
        F.col("Locations").cast(T.ArrayType(LOCATION_TYPE)).alias("Locations"),
        F.col("IsActive").cast("boolean").alias("IsActive"),
        "TIN",
        parse_iso_date("LastVerified").alias("LastVerified"),
        F.col("DeliveryDate").cast("date").alias("DeliveryDate"),
    )


def type_diagnosis(raw: DataFrame) -> DataFrame:
    """Diagnosis reference rows, copied exactly."""
    return raw.select(
        "Code", "Description", F.col("DeliveryDate").cast("date").alias("DeliveryDate")
    )


class Feeds:
    """Typed access to a folder of stored feeds.

    Every property is a lazy DataFrame; nothing is read until an action runs,
    and Catalyst prunes each scan to the columns and rows a job needs.
    """

    def __init__(self, spark: SparkSession, base_dir: str, until: date | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.until = until
        self._tables: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """One stored table; feeds are cut at ``until`` (inclusive) when given.

        Each table is opened once (file listing and footer reads happen on the
        driver), and every job built from this object shares that relation.
        """
        if name not in self._tables:
            df = read_table(self.spark, self.base_dir, name)
            if self.until is not None and name in FEED_TABLES:
                df = df.where(F.col("DeliveryDate") <= F.lit(self.until))
            self._tables[name] = df
        return self._tables[name]

    def delivery_dates(self) -> list[date]:
        """Every DeliveryDate of any feed, ascending (one small aggregate per feed)."""
        dates = None
        for name in FEED_TABLES:
            d = self.raw(name).select("DeliveryDate").distinct()
            dates = d if dates is None else dates.unionByName(d)
        return sorted(r[0] for r in dates.distinct().collect())

    @cached_property
    def claims(self) -> DataFrame:
        return type_claims(self.raw(CLAIM_FEED))

    @cached_property
    def members(self) -> DataFrame:
        return type_members(self.raw(MEMBER_FEED))

    @cached_property
    def providers(self) -> DataFrame:
        return type_providers(self.raw(PROVIDER_FEED))

    @cached_property
    def diagnosis(self) -> DataFrame:
        return type_diagnosis(self.raw(DIAGNOSIS_FEED))

    @cached_property
    def states(self) -> DataFrame:
        return self.raw(STATE_CODES).select("StateCode", "StateName")

    def latest_delivery(self, name: str = CLAIM_FEED) -> date | None:
        """The latest DeliveryDate of one feed (a one-row aggregate)."""
        return self.raw(name).agg(F.max("DeliveryDate")).first()[0]

    def latest_delivery_any(self) -> date | None:
        """The latest DeliveryDate of any feed, in one small job."""
        maxima = None
        for name in FEED_TABLES:
            m = self.raw(name).agg(F.max("DeliveryDate").alias("d"))
            maxima = m if maxima is None else maxima.unionByName(m)
        return maxima.agg(F.max("d")).first()[0]


# --- raw delivery files ----------------------------------------------------

_CLAIM_TEXT = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in BRONZE_CLAIMS.fields if f.name != "DeliveryDate"]
)
_MEMBER_TEXT = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in BRONZE_MEMBERS.fields if f.name != "DeliveryDate"]
)
_DIAGNOSIS_TEXT = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in BRONZE_DIAGNOSIS.fields if f.name != "DeliveryDate"]
)
# Provider objects as sent; LastVerified stays text until typed.
PROVIDER_JSON = T.StructType(
    [
        T.StructField(f.name, T.StringType() if f.name == "LastVerified" else f.dataType)
        for f in BRONZE_PROVIDERS.fields
        if f.name != "DeliveryDate"
    ]
)
CLAIM_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


# Stands for no value where a file has nothing between two commas; a quoted empty text stays one.
_NOTHING = "\x00\x00"


def _read_csv_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # Every field is read as text under a fixed header; enforceSchema=false makes
    # a file whose header does not match the layout fail instead of binding
    # columns by position. Texts may hold line breaks, so a file is read by one
    # task: large deliveries should come in several files.
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", _NOTHING)
        .csv(path)
    )


def _delivered(raw: DataFrame, delivery_date: date | None) -> DataFrame:
    """Rows with their delivery date; None takes it from the ``DeliveryDate=...`` folders of the files."""
    return raw if delivery_date is None else raw.withColumn("DeliveryDate", F.lit(delivery_date))


def read_claims_csv(spark: SparkSession, path: str, delivery_date: date | None = None) -> DataFrame:
    """Delivered claims CSV files to the bronze claims layout; their timestamps are in UTC."""
    text = _read_csv_text(spark, path, _CLAIM_TEXT)
    in_utc = F.concat("IngestTimestamp", F.lit(" +0000"))
    typed_ts = F.try_to_timestamp(in_utc, F.lit(f"{CLAIM_TIMESTAMP_FORMAT} xx"))
    return type_claims(_delivered(text.withColumn("IngestTimestamp", typed_ts), delivery_date))


def read_members_csv(spark: SparkSession, path: str, delivery_date: date | None = None) -> DataFrame:
    """Delivered members CSV files to the bronze members layout."""
    return type_members(_delivered(_read_csv_text(spark, path, _MEMBER_TEXT), delivery_date))


def read_diagnosis_csv(spark: SparkSession, path: str, delivery_date: date | None = None) -> DataFrame:
    """Delivered diagnosis reference CSV files, copied exactly."""
    return type_diagnosis(_delivered(_read_csv_text(spark, path, _DIAGNOSIS_TEXT), delivery_date))


def read_providers_json(
    spark: SparkSession, path: str, delivery_date: date | None = None, infer_schema: bool = False
) -> DataFrame:
    """Delivered providers JSON Lines files to the bronze providers layout.

    The declared nested layout is the default. ``infer_schema=True`` lets Spark
    infer it instead (an extra pass over the files); fields missing from them
    then come back NULL, and lists without any content keep their declared type.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    raw = reader.json(path) if infer_schema else reader.schema(PROVIDER_JSON).json(path)
    for field in PROVIDER_JSON.fields:
        if field.name not in raw.columns:
            raw = raw.withColumn(field.name, F.lit(None).cast(field.dataType))
    locations = raw.schema["Locations"].dataType
    if isinstance(locations, T.ArrayType):
        element = locations.elementType
        sent = element.names if isinstance(element, T.StructType) else []

        def whole(place: Column) -> Column:
            fields = (
                (place[f.name] if f.name in sent else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in LOCATION_TYPE.fields
            )
            return F.when(place.isNotNull(), F.struct(*fields))

        raw = raw.withColumn("Locations", F.transform("Locations", whole))
    raw = raw.withColumn("LastVerified", F.col("LastVerified").cast("string"))
    return type_providers(_delivered(raw, delivery_date))
