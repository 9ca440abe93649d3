"""The daily audit: each delivery date through bronze, silver, validations and gold.

Two ways to run it, with the same result:

* :class:`DailyAuditJob` is the production job. It processes one delivery
  date at a time, in order, running the six tasks (land bronze, load
  dimensions, load claims, validate dimensions, validate claims, publish the
  report). Every day's tables are written to a new folder and a day counts as
  done only once its commit row is appended to the commit log, so a failed day
  leaves the previous state whole and a restart resumes at the first
  unfinished day. Reading the previous day's written tables also cuts Spark's
  lineage every day.
* :func:`daily_audit_run` computes the report after the last day in one pass
  (a backfill): every table except the claim headers folds each key's
  deliveries in closed form (see :mod:`claimwise.operators.folds`); the
  headers' daily purges need the previous day's state, so claims delivered on
  more than one day are folded per claim id in a grouped pandas function.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.operators.changes import (
    delete_where,
    purge_duplicates,
    purge_duplicates_aggregated,
    purge_duplicates_keyed,
    replace_by_key,
    src,
    upsert,
)
from claimwise.operators.folds import all_present, fold_upserts_aggregated, fold_upserts_clustered, number_rows
from claimwise.operators.sequential import fold_daily_headers, fold_daily_headers_spread
from claimwise.plans.silver import (
    CLAIM_IDS,
    LINE_KEYS,
    AuditState,
    claim_header_columns,
    audit_headers,
    audit_lines,
    claim_lines,
    claim_lines_without_id,
    claims_with_invalid_lines,
    drop_incomplete,
    flag_addresses,
    flag_members,
    flag_providers,
    ok_ids,
    report_rows,
    specialties_text,
)
from claimwise.schemas import (
    AUDIT_TABLES,
    BRONZE_CLAIMS,
    CLAIM_ATTRIBUTES,
    FLAG_EMPTY,
    FLAG_NEW,
    FLAG_UPDATED,
    LINE_NEW,
    LINE_UPDATE,
    MEMBER_ATTRIBUTES,
    PROVIDER_ATTRIBUTES,
    SILVER_CLAIMS,
)
from claimwise.sources.feeds import Feeds

# --- one day ------------------------------------------------------------------


def _lit_date(d: date) -> Column:
    return F.lit(d).cast("date")


def load_day_diagnosis(dim: DataFrame, delivery: DataFrame, as_of: date) -> DataFrame:
    """Replace every delivered code's rows; NULL codes are only ever added."""
    rows = delivery.select(
        F.col("Code").alias("code"), F.col("Description").alias("description"),
        _lit_date(as_of).alias("insertdate"), _lit_date(as_of).alias("updatedate"),
    )
    return replace_by_key(dim, rows, rows, "code")


def load_day_members(members: DataFrame, delivery: DataFrame, as_of: date) -> DataFrame:
    """Upsert one member delivery on MemberID."""
    d = _lit_date(as_of)
    return upsert(
        members, delivery, ["MemberID"],
        on_update={**{a: src(a) for a in MEMBER_ATTRIBUTES}, "UpdateDate": d},
        on_insert={"MemberID": src("MemberID"), **{a: src(a) for a in MEMBER_ATTRIBUTES},
                   "RecordFlag": F.lit(FLAG_EMPTY), "InsertDate": d, "UpdateDate": d},
    )


def load_day_providers(providers: DataFrame, delivery: DataFrame, as_of: date) -> DataFrame:
    """Upsert one provider delivery on ProviderID, marking NEW or UPDATED."""
    d = _lit_date(as_of)
    staged = delivery.withColumn("Specialties", specialties_text(F.col("Specialties")))
    return upsert(
        providers, staged, ["ProviderID"],
        on_update={**{a: src(a) for a in PROVIDER_ATTRIBUTES}, "RecordFlag": F.lit(FLAG_UPDATED), "UpdateDate": d},
        on_insert={"ProviderID": src("ProviderID"), **{a: src(a) for a in PROVIDER_ATTRIBUTES},
                   "RecordFlag": F.lit(FLAG_NEW), "InsertDate": d, "UpdateDate": d},
    )


def _child_rows(delivery: DataFrame, as_of: date, kind: str) -> DataFrame:
    d = _lit_date(as_of)
    if kind == "specialties":
        exploded = delivery.select("ProviderID", F.posexplode("Specialties").alias("_pos", "Specialty"))
        numbered = number_rows(exploded, ["ProviderID"], [F.col("_pos"), F.col("Specialty")], "spec_line_id")
        return numbered.select("ProviderID", "spec_line_id", "Specialty", F.lit(FLAG_NEW).alias("RecordFlag"),
                               d.alias("InsertDate"), d.alias("UpdateDate"))
    exploded = delivery.select("ProviderID", F.posexplode("Locations").alias("_pos", "_loc")).select(
        "ProviderID", "_pos", F.col("_loc.Address").alias("address"), F.col("_loc.City").alias("city"),
        F.col("_loc.State").alias("state"),
    )
    numbered = number_rows(exploded, ["ProviderID"],
                           [F.col("_pos"), F.col("address"), F.col("city"), F.col("state")], "address_line_id")
    return numbered.select("ProviderID", "address_line_id", "address", "city", "state",
                           F.lit(FLAG_NEW).alias("RecordFlag"), d.alias("InsertDate"), d.alias("UpdateDate"))


def load_day_children(current: DataFrame, delivery: DataFrame, as_of: date, kind: str) -> DataFrame:
    """Replace all specialty or address rows of every delivered provider."""
    return replace_by_key(current, _child_rows(delivery, as_of, kind), delivery, "ProviderID")


def load_day_headers(headers: DataFrame, delivery: DataFrame, as_of: date) -> DataFrame:
    """Upsert one claims delivery on (ClaimID, MemberID); AuditDtl and insertdate kept."""
    d = _lit_date(as_of)
    return upsert(
        headers, delivery, ["ClaimID", "MemberID"],
        on_update={**{a: src(a) for a in CLAIM_ATTRIBUTES}, "updatedate": d},
        on_insert={"ClaimID": src("ClaimID"), "MemberID": src("MemberID"),
                   **{a: src(a) for a in CLAIM_ATTRIBUTES},
                   "AuditDtl": F.lit(None).cast("string"), "insertdate": d, "updatedate": d},
    )


def load_day_lines(
    lines: DataFrame, delivery: DataFrame, as_of: date, list_col: str, code_col: str, prune: bool = True
) -> DataFrame:
    """Upsert one delivery's numbered lines on the four line keys.

    With ``prune`` an existing line whose ClaimID (NULL equal to NULL) occurs
    in the delivery but which no delivered line matched is deleted, so a
    shortened code list leaves no stale lines.
    """
    d = _lit_date(as_of)
    dated = delivery.withColumn("DeliveryDate", d)
    new = claim_lines(dated.where(F.col("ClaimID").isNotNull()), list_col, code_col).select(
        *LINE_KEYS, code_col
    ).unionByName(claim_lines_without_id(dated, list_col, code_col).select(*LINE_KEYS, code_col))
    kept = lines
    if prune:
        day_ids = delivery.select(F.col("ClaimID").alias("_day_claim")).distinct().withColumn("_in_day", F.lit(True))
        matched = new.where(all_present(LINE_KEYS)).select(*LINE_KEYS).withColumn("_matched", F.lit(True))
        marked = lines.join(day_ids, lines.ClaimID.eqNullSafe(day_ids._day_claim), "left").join(
            matched, LINE_KEYS, "left"
        )
        kept = delete_where(marked, F.col("_in_day") & F.col("_matched").isNull()).select(*lines.columns)
    return upsert(
        kept, new, LINE_KEYS,
        on_update={code_col: src(code_col), "auditflag": F.lit(LINE_UPDATE), "updatedate": d},
        on_insert={**{k: src(k) for k in LINE_KEYS}, code_col: src(code_col),
                   "auditflag": F.lit(LINE_NEW), "insertdate": d, "updatedate": d},
    )


# --- the resumable job ----------------------------------------------------------

_LOADED = ("members_lst", "providers_lst", "providers_addr", "claims_hdr", "claims_icd10_dtl")


class DailyAuditJob:
    """Runs the daily audit one delivery date at a time over a warehouse folder.

    Layout under ``root``: ``days/<as_of>/{bronze,loaded,silver,gold}/<table>``
    and the commit log ``_commits`` (one row per finished day). A day's
    ``silver`` tables are the next day's starting state.
    """

    def __init__(self, spark: SparkSession, feeds_dir: str, root: str):
        self.spark = spark
        self.feeds = Feeds(spark, feeds_dir)
        self.root = root.rstrip("/")

    def _day(self, as_of: date) -> str:
        return f"{self.root}/days/{as_of.isoformat()}"

    def committed_days(self) -> list[date]:
        try:
            rows = self.spark.read.parquet(f"{self.root}/_commits").select("as_of").collect()
        except AnalysisException:
            return []
        return sorted(r[0] for r in rows)

    def _write(self, df: DataFrame, as_of: date, layer: str, table: str) -> DataFrame:
        path = f"{self._day(as_of)}/{layer}/{table}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _state(self, as_of: date | None) -> dict[str, DataFrame]:
        if as_of is None:
            return {
                t.split("/")[1]: self.spark.createDataFrame([], schema)
                for t, schema in AUDIT_TABLES.items() if t.startswith("silver/")
            }
        return {
            t.split("/")[1]: self.spark.read.parquet(f"{self._day(as_of)}/{t}")
            for t in AUDIT_TABLES if t.startswith("silver/")
        }

    def run_day(self, as_of: date, previous: date | None) -> DataFrame:
        """The six tasks for one delivery date; returns that day's gold report."""
        prev = self._state(previous)

        def w(df: DataFrame, layer: str, table: str) -> DataFrame:
            return self._write(df, as_of, layer, table)

        on_day = F.col("DeliveryDate") == _lit_date(as_of)

        # 1. land the day's deliveries
        bronze = {
            "claims": w(self.feeds.claims.where(on_day), "bronze", "claims"),
            "members": w(self.feeds.members.where(on_day), "bronze", "members"),
            "providers": w(self.feeds.providers.where(on_day), "bronze", "providers"),
            "diagnosis": w(self.feeds.diagnosis.where(on_day), "bronze", "diagnosis"),
        }
        # 2. dimensions
        w(load_day_diagnosis(prev["diagnosis_dim"], bronze["diagnosis"], as_of), "silver", "diagnosis_dim")
        w(load_day_members(prev["members_lst"], bronze["members"], as_of), "loaded", "members_lst")
        w(load_day_providers(prev["providers_lst"], bronze["providers"], as_of), "loaded", "providers_lst")
        w(load_day_children(prev["providers_spec_dtl"], bronze["providers"], as_of, "specialties"),
          "silver", "providers_spec_dtl")
        w(load_day_children(prev["providers_addr"], bronze["providers"], as_of, "addresses"),
          "loaded", "providers_addr")
        # 3. claims
        w(load_day_headers(prev["claims_hdr"], bronze["claims"], as_of), "loaded", "claims_hdr")
        w(load_day_lines(prev["claims_icd10_dtl"], bronze["claims"], as_of, "ICD10Codes", "ICD10Code"),
          "loaded", "claims_icd10_dtl")
        w(load_day_lines(prev["claims_cpt_dtl"], bronze["claims"], as_of, "CPTCodes", "CPTCode"),
          "silver", "claims_cpt_dtl")
        loaded = {t: self.spark.read.parquet(f"{self._day(as_of)}/loaded/{t}") for t in _LOADED}
        # 4. validate dimensions
        members = w(flag_members(loaded["members_lst"]), "silver", "members_lst")
        addresses = w(flag_addresses(loaded["providers_addr"], self.feeds.states), "silver", "providers_addr")
        providers = w(flag_providers(loaded["providers_lst"], addresses), "silver", "providers_lst")
        # 5. validate claims: purge, then recompute line and header findings
        dim = self.spark.read.parquet(f"{self._day(as_of)}/silver/diagnosis_dim")
        lines = w(audit_lines(loaded["claims_icd10_dtl"], dim), "silver", "claims_icd10_dtl")
        current = drop_incomplete(purge_duplicates(loaded["claims_hdr"], CLAIM_IDS, "ClaimID"))
        headers = w(
            audit_headers(current, ok_providers=ok_ids(providers, "ProviderID"),
                          bad_diagnosis_claims=claims_with_invalid_lines(lines),
                          ok_members=ok_ids(members, "MemberID")),
            "silver", "claims_hdr",
        )
        # 6. publish
        report = w(report_rows(headers, as_of), "gold", "fraudulent_claims")
        commit = self.spark.createDataFrame(
            [(as_of, datetime.now(timezone.utc))], "as_of date, committed_at timestamp"
        )
        commit.write.mode("append").parquet(f"{self.root}/_commits")
        return report

    def run(self, until: date | None = None, max_days: int | None = None) -> DataFrame | None:
        """Process every unfinished delivery date up to ``until``, in order.

        Returns the gold report of the last finished day.
        """
        done = self.committed_days()
        last = done[-1] if done else None
        todo = [d for d in self.feeds.delivery_dates() if (last is None or d > last) and (until is None or d <= until)]
        if max_days is not None:
            todo = todo[:max_days]
        for as_of in todo:
            self.run_day(as_of, last)
            last = as_of
        if last is None:
            return None
        return self.spark.read.parquet(f"{self._day(last)}/gold/fraudulent_claims")


# --- the one-pass backfill ----------------------------------------------------------


def daily_headers(claims: DataFrame, hot: list | None = None) -> DataFrame:
    """Claim headers after the last day of the daily job (upserts with daily purges).

    A claim id whose every delivery holds at most one row per member, all
    with both ids present, can never be purged on any day: each member keeps
    exactly one row, so no (member, provider) pair repeats. For those (and for
    claim ids delivered on a single day) the daily result is the closed-form
    fold followed by one purge. Only the remaining claim ids (several days
    and a repeated or incomplete row) go through the per-claim sequential
    fold. Everything stays partitioned by ClaimID after one shuffle; claim ids
    listed in ``hot`` are classified and folded with aggregates and joins
    instead (see :func:`_hot_daily_headers`).
    """
    keyed = claims.where(F.col("ClaimID").isNotNull())
    heavy = None
    if hot:
        is_hot = F.col("ClaimID").isin(hot)
        keyed, heavy = keyed.where(~is_hot), keyed.where(is_hot)
    keyed = keyed.repartition("ClaimID")
    d = F.col("DeliveryDate")
    per_claim = Window.partitionBy("ClaimID")
    per_member_day = Window.partitionBy("ClaimID", "MemberID", "DeliveryDate")
    marked = keyed.withColumn(
        "_messy_row",
        (F.count(F.lit(1)).over(per_member_day) > 1)
        | F.col("MemberID").isNull() | F.col("ProviderID").isNull(),
    ).withColumn(
        "_sequential",
        (F.min(d).over(per_claim) < F.max(d).over(per_claim)) & F.max("_messy_row").over(per_claim),
    )

    closed = fold_upserts_clustered(
        marked.where(~F.col("_sequential")), ["ClaimID", "MemberID"], CLAIM_ATTRIBUTES, cluster_by=["ClaimID"]
    )
    closed_final = drop_incomplete(purge_duplicates_keyed(claim_header_columns(closed), CLAIM_IDS, "ClaimID"))

    columns = SILVER_CLAIMS.names
    attributes = list(CLAIM_ATTRIBUTES)

    def fold(pdf):
        return fold_daily_headers(pdf, attributes, columns)

    sequential_final = (
        marked.where(F.col("_sequential"))
        .select(*BRONZE_CLAIMS.names)
        .groupBy("ClaimID")
        .applyInPandas(fold, SILVER_CLAIMS)
    )
    result = closed_final.unionByName(sequential_final)
    if heavy is not None:
        result = result.unionByName(_hot_daily_headers(heavy))
    return result


def _hot_daily_headers(heavy: DataFrame) -> DataFrame:
    """:func:`daily_headers` for huge claim ids, classified by aggregates instead of windows.

    Per-claim facts (several delivery days, a repeated member on one day, a
    missing id) come from aggregates combined map-side; the closed-form part
    is folded and purged by aggregates and joins. A claim id that needs the
    sequential fold is replayed per member, with only its purge days
    followed per claim id (:func:`fold_daily_headers_spread`).
    """
    d = F.col("DeliveryDate")
    repeated = (
        heavy.groupBy("ClaimID", "MemberID", "DeliveryDate").count().where(F.col("count") > 1)
        .select("ClaimID").distinct().withColumn("_repeated", F.lit(True))
    )
    facts = heavy.groupBy("ClaimID").agg(
        (F.min(d) < F.max(d)).alias("_many_days"),
        F.max(F.col("MemberID").isNull() | F.col("ProviderID").isNull()).alias("_missing"),
    ).join(repeated, "ClaimID", "left")
    sequential_ids = facts.where(
        F.col("_many_days") & (F.col("_missing") | F.coalesce(F.col("_repeated"), F.lit(False)))
    ).select("ClaimID").withColumn("_sequential", F.lit(True))
    marked = heavy.join(sequential_ids, "ClaimID", "left")
    closed = fold_upserts_aggregated(
        marked.where(F.col("_sequential").isNull()), ["ClaimID", "MemberID"], CLAIM_ATTRIBUTES
    )
    closed_final = drop_incomplete(purge_duplicates_aggregated(claim_header_columns(closed), CLAIM_IDS, "ClaimID"))
    sequential_final = fold_daily_headers_spread(
        marked.where(F.col("_sequential")).select(*BRONZE_CLAIMS.names), CLAIM_ATTRIBUTES, SILVER_CLAIMS
    )
    return closed_final.unionByName(sequential_final)


def daily_bad_diagnosis_claims(claims: DataFrame, diagnosis_dim: DataFrame) -> DataFrame:
    """Claim ids whose lines (those of the claim's last delivery, as pruning leaves them) hold an unknown code."""
    keyed = claims.where(F.col("ClaimID").isNotNull())
    d = F.col("DeliveryDate")
    last_rows = keyed.withColumn("_last", F.max(d).over(Window.partitionBy("ClaimID"))).where(d == F.col("_last"))
    lines = last_rows.select(
        "ClaimID", F.explode(F.split(F.col("ICD10Codes"), ";", -1)).alias("ICD10Code")
    )
    known = diagnosis_dim.where(F.col("code").isNotNull()).select(F.col("code").alias("ICD10Code")).distinct()
    return lines.join(known, "ICD10Code", "left_anti").select("ClaimID").distinct()


def daily_audit_report(feeds: Feeds, as_of: date | None = None) -> DataFrame:
    """The daily job's gold report after its last day, computed in one pass."""
    st = AuditState(feeds)
    claims = feeds.claims
    headers = daily_headers(claims, st.hot_claims)
    audited = audit_headers(
        headers,
        ok_providers=ok_ids(st.providers_validated, "ProviderID"),
        bad_diagnosis_claims=daily_bad_diagnosis_claims(claims, st.diagnosis_dim),
        ok_members=ok_ids(st.members_validated, "MemberID"),
    )
    if as_of is None:
        as_of = feeds.latest_delivery_any()
    return report_rows(audited, as_of)


def daily_audit_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gold report after the daily job has processed every delivery date in order."""
    return daily_audit_report(Feeds(spark, base_dir))
