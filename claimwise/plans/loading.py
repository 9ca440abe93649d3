"""Silver loads: every delivery of each feed folded into the silver tables.

The ``load_*`` queries return a silver table's state after all deliveries in
date order (the backfill form, see :mod:`claimwise.operators.folds`). The
``*_to_silver`` tasks also write the tables. The daily job in
:mod:`claimwise.plans.daily` applies one delivery at a time instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.operators.folds import all_present
from claimwise.plans.silver import AuditState
from claimwise.schemas import AUDIT_TABLES
from claimwise.sources.feeds import Feeds
from claimwise.sources.tables import Warehouse, land

STATE_LOOKUP_TABLE = "silver/state_lookup"


def setup_audit_tables(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Create the empty silver and gold tables where missing; seed the state lookup once.

    Idempotent: an existing table is never dropped or changed, and the lookup
    is seeded only when it does not exist yet. Returns the lookup.
    """
    wh = Warehouse(spark, warehouse) if warehouse else Warehouse.fresh(spark)
    for table, schema in AUDIT_TABLES.items():
        wh.create_if_missing(table, schema)
    if not wh.exists(STATE_LOOKUP_TABLE):
        wh.overwrite(Feeds(spark, base_dir).states, STATE_LOOKUP_TABLE)
    return wh.read(STATE_LOOKUP_TABLE)


def load_diagnosis_dim(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Diagnosis dimension: each delivered code's rows replaced by its latest delivery."""
    return land(AuditState.from_dir(spark, base_dir).diagnosis_dim, spark, warehouse, "silver/diagnosis_dim")


def load_members(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Member list: upsert on MemberID, latest values win; fails on an ambiguous match."""
    return land(AuditState.from_dir(spark, base_dir).members, spark, warehouse, "silver/members_lst")


def load_providers(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Provider list: upsert on ProviderID, marked NEW or UPDATED."""
    return land(AuditState.from_dir(spark, base_dir).providers, spark, warehouse, "silver/providers_lst")


def load_provider_specialties(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Numbered specialty rows, all rows of a delivered provider replaced."""
    return land(AuditState.from_dir(spark, base_dir).specialties, spark, warehouse, "silver/providers_spec_dtl")


def load_provider_addresses(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Numbered flat address rows, all rows of a delivered provider replaced."""
    return land(AuditState.from_dir(spark, base_dir).addresses, spark, warehouse, "silver/providers_addr")


def load_claim_headers(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Claim headers: upsert on (ClaimID, MemberID); fails on an ambiguous match."""
    return land(AuditState.from_dir(spark, base_dir).claim_headers, spark, warehouse, "silver/claims_hdr")


def load_claim_diagnosis_lines(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Numbered diagnosis lines, upserted on the four line keys, never deleted."""
    return land(AuditState.from_dir(spark, base_dir).diagnosis_lines, spark, warehouse, "silver/claims_icd10_dtl")


def load_claim_procedure_lines(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Numbered procedure lines, upserted on the four line keys, never deleted."""
    return land(AuditState.from_dir(spark, base_dir).procedure_lines, spark, warehouse, "silver/claims_cpt_dtl")


def _write_and_count(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str | None) -> DataFrame:
    wh = Warehouse(spark, warehouse) if warehouse else Warehouse.fresh(spark)
    counts = []
    for name, df in tables.items():
        counts.append((name, wh.overwrite(df, f"silver/{name}").count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def load_dimensions_to_silver(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """The dimension-loading task: write the five silver dimension tables, report their rows."""
    st = AuditState.from_dir(spark, base_dir)
    return _write_and_count(spark, {
        "diagnosis_dim": st.diagnosis_dim,
        "members_lst": st.members,
        "providers_lst": st.providers,
        "providers_spec_dtl": st.specialties,
        "providers_addr": st.addresses,
    }, warehouse)


def load_claims_to_silver(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """The claim-loading task: write headers and both line tables, report their rows."""
    st = AuditState.from_dir(spark, base_dir)
    return _write_and_count(spark, {
        "claims_hdr": st.claim_headers,
        "claims_icd10_dtl": st.diagnosis_lines,
        "claims_cpt_dtl": st.procedure_lines,
    }, warehouse)


def claim_delivery_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per claims delivery: rows inserted, existing headers updated, existing headers untouched.

    Follows the header upsert: a key's first delivery inserts all its rows; a
    later delivery of the key updates those rows. Headers present before a
    delivery are the running total of earlier inserts (the load never
    deletes). Keys are aggregated per (key, day) first, then per day, so the
    final per-day table has one row per delivery date.
    """
    claims = Feeds(spark, base_dir).claims
    keys = ["ClaimID", "MemberID"]
    d = F.col("DeliveryDate")
    per_key_day = claims.where(all_present(keys)).groupBy(*keys, "DeliveryDate").agg(
        F.count(F.lit(1)).alias("_n")
    )
    first = Window.partitionBy(*keys)
    per_key_day = per_key_day.select(
        "DeliveryDate", "_n",
        F.min(d).over(first).alias("_first"),
        F.min_by("_n", "DeliveryDate").over(first).alias("_first_rows"),
    )
    keyed = per_key_day.groupBy("DeliveryDate").agg(
        F.coalesce(F.sum(F.when(d == F.col("_first"), F.col("_n"))), F.lit(0)).alias("_inserted_keyed"),
        F.coalesce(F.sum(F.when(d > F.col("_first"), F.col("_first_rows"))), F.lit(0)).alias("updated_headers"),
    )
    totals = claims.groupBy("DeliveryDate").agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.count_if(~all_present(keys)).alias("_inserted_loose"),
    )
    days = totals.join(keyed, "DeliveryDate", "left").select(
        "DeliveryDate", "delivered_rows",
        (F.col("_inserted_loose") + F.coalesce(F.col("_inserted_keyed"), F.lit(0))).alias("inserted_rows"),
        F.coalesce(F.col("updated_headers"), F.lit(0)).alias("updated_headers"),
    )
    # One row per delivery date: a running total over this small table.
    before = Window.orderBy("DeliveryDate").rowsBetween(Window.unboundedPreceding, -1)
    present = F.coalesce(F.sum("inserted_rows").over(before), F.lit(0))
    return days.select(
        "DeliveryDate",
        F.col("delivered_rows").cast("bigint"),
        F.col("inserted_rows").cast("bigint"),
        F.col("updated_headers").cast("bigint"),
        (present - F.col("updated_headers")).cast("bigint").alias("untouched_headers"),
    )
