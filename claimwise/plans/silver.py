"""Silver tables, validations and claim findings as DataFrame functions.

Each ``fold_*`` gives a silver table's state after every delivery of its feed
has been applied in date order (see :mod:`claimwise.operators.folds`). Each
``flag_*``/``audit_*`` recomputes a validation from the current state, so a
finding never repeats and clears once its cause is corrected.

:class:`AuditState` wires them together lazily from a :class:`Feeds` folder;
building it runs nothing.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.codes import split_exact
from claimwise.functions.flags import join_findings
from claimwise.operators.changes import purge_duplicates, purge_duplicates_aggregated, purge_duplicates_keyed, update_where
from claimwise.operators.folds import (
    FIRST,
    LAST,
    all_present,
    fold_line_upserts,
    fold_upserts,
    fold_upserts_aggregated,
    fold_upserts_clustered,
    hot_keys,
    latest_delivery_rows,
    number_rows,
    number_rows_distributed,
)
from claimwise.schemas import (
    CLAIM_ATTRIBUTES,
    FINDING_SEPARATOR,
    FLAG_DUPLICATE_NAMES,
    FLAG_EMPTY,
    FLAG_INVALID_ADDRESS,
    FLAG_INVALID_STATE,
    FLAG_NEW,
    FLAG_OK,
    FLAG_UPDATED,
    INVALID_DIAGNOSIS,
    INVALID_MEMBER,
    INVALID_PROVIDER,
    LINE_NEW,
    LINE_UPDATE,
    MEMBER_ATTRIBUTES,
    PROVIDER_ATTRIBUTES,
)
from claimwise.sources.feeds import Feeds

CLAIM_IDS = ["ClaimID", "MemberID", "ProviderID"]
# Rows under one ClaimID above which the claim is folded with aggregates and
# joins (spread over many tasks) instead of windows (one task per claim).
HOT_CLAIM_ROWS = 1_000_000
# Delivered claims that one task sorts at a time, about; more of them get more tasks.
CLAIMS_PER_TASK = 100_000
# Diagnosis codes up to which Spark may send the whole list to every task.
CODES_PER_TASK = 200_000
LINE_KEYS = ["ClaimID", "ClaimLineID", "MemberID", "ProviderID"]


# --- loads ------------------------------------------------------------------


def fold_diagnosis_dim(diagnosis: DataFrame) -> DataFrame:
    """Diagnosis dimension: each code holds the rows of its last delivery."""
    kept = latest_delivery_rows(diagnosis, "Code")
    return kept.select(
        F.col("Code").alias("code"),
        F.col("Description").alias("description"),
        F.col("DeliveryDate").alias("insertdate"),
        F.col("DeliveryDate").alias("updatedate"),
    )


def fold_members(members: DataFrame) -> DataFrame:
    """Member list: upsert on MemberID, latest values win (type 1)."""
    folded = fold_upserts(members, ["MemberID"], MEMBER_ATTRIBUTES)
    return folded.select(
        "MemberID",
        *MEMBER_ATTRIBUTES,
        F.lit(FLAG_EMPTY).alias("RecordFlag"),
        F.col(FIRST).alias("InsertDate"),
        F.col(LAST).alias("UpdateDate"),
    )


def specialties_text(c: Column) -> Column:
    """A specialty list stored as text: ``[a, b]``, ``[]`` when empty, NULL for NULL."""
    return F.when(
        c.isNotNull(), F.concat(F.lit("["), F.array_join(c, ", ", "null"), F.lit("]"))
    )


def fold_providers(providers: DataFrame) -> DataFrame:
    """Provider list: upsert on ProviderID; ``NEW`` once, ``UPDATED`` when re-delivered."""
    staged = providers.withColumn("Specialties", specialties_text(F.col("Specialties")))
    folded = fold_upserts(staged, ["ProviderID"], PROVIDER_ATTRIBUTES)
    return folded.select(
        "ProviderID",
        *PROVIDER_ATTRIBUTES,
        F.when(F.col(LAST) > F.col(FIRST), F.lit(FLAG_UPDATED)).otherwise(F.lit(FLAG_NEW)).alias("RecordFlag"),
        F.col(FIRST).alias("InsertDate"),
        F.col(LAST).alias("UpdateDate"),
    )


def fold_provider_specialties(providers: DataFrame) -> DataFrame:
    """Numbered specialty rows; a delivered provider's rows are all replaced."""
    kept = latest_delivery_rows(providers, "ProviderID")
    exploded = kept.select(
        "ProviderID", "DeliveryDate", F.posexplode("Specialties").alias("_pos", "Specialty")
    )
    numbered = number_rows(
        exploded, ["ProviderID", "DeliveryDate"], [F.col("_pos"), F.col("Specialty")], "spec_line_id"
    )
    return numbered.select(
        "ProviderID", "spec_line_id", "Specialty",
        F.lit(FLAG_NEW).alias("RecordFlag"),
        F.col("DeliveryDate").alias("InsertDate"),
        F.col("DeliveryDate").alias("UpdateDate"),
    )


def fold_provider_addresses(providers: DataFrame) -> DataFrame:
    """Numbered flat address rows; a delivered provider's rows are all replaced."""
    kept = latest_delivery_rows(providers, "ProviderID")
    exploded = kept.select(
        "ProviderID", "DeliveryDate", F.posexplode("Locations").alias("_pos", "_loc")
    ).select(
        "ProviderID", "DeliveryDate", "_pos",
        F.col("_loc.Address").alias("address"),
        F.col("_loc.City").alias("city"),
        F.col("_loc.State").alias("state"),
    )
    numbered = number_rows(
        exploded,
        ["ProviderID", "DeliveryDate"],
        [F.col("_pos"), F.col("address"), F.col("city"), F.col("state")],
        "address_line_id",
    )
    return numbered.select(
        "ProviderID", "address_line_id", "address", "city", "state",
        F.lit(FLAG_NEW).alias("RecordFlag"),
        F.col("DeliveryDate").alias("InsertDate"),
        F.col("DeliveryDate").alias("UpdateDate"),
    )


def claim_header_columns(folded: DataFrame) -> DataFrame:
    return folded.select(
        *CLAIM_IDS[:2],
        *CLAIM_ATTRIBUTES,
        F.lit(None).cast("string").alias("AuditDtl"),
        F.col(FIRST).alias("insertdate"),
        F.col(LAST).alias("updatedate"),
    )


def _split_claims(claims: DataFrame, hot: list | None) -> tuple[DataFrame, DataFrame | None]:
    """Rows with a ClaimID, split into ordinary claims and the given hot claim ids."""
    keyed = claims.where(F.col("ClaimID").isNotNull())
    if not hot:
        return keyed, None
    is_hot = F.col("ClaimID").isin(hot)
    return keyed.where(~is_hot), keyed.where(is_hot)


def claim_partitions(claims: DataFrame) -> int:
    """Partitions for claims dealt by id: the session's number, or more where tasks would grow with the input."""
    usual = int(claims.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-claims.count() // CLAIMS_PER_TASK))


def _fold_by_claim(ordinary: DataFrame, claims: DataFrame) -> DataFrame:
    """Headers of ordinary claim ids, partitioned on ClaimID."""
    return fold_upserts_clustered(
        ordinary, ["ClaimID", "MemberID"], CLAIM_ATTRIBUTES, cluster_by=["ClaimID"], partitions=claim_partitions(claims)
    )


def fold_claim_headers_with_id(claims: DataFrame, hot: list | None = None) -> DataFrame:
    """Claim headers with a ClaimID: upsert on (ClaimID, MemberID).

    The rows are hash-partitioned on ClaimID once; de-duplication and the line
    loads key on ClaimID too and reuse that partitioning. Claim ids listed in
    ``hot`` are folded with aggregates and joins instead, so one huge claim id
    is spread over many tasks.
    """
    ordinary, heavy = _split_claims(claims, hot)
    folded = _fold_by_claim(ordinary, claims)
    if heavy is not None:
        folded = folded.unionByName(fold_upserts_aggregated(heavy, ["ClaimID", "MemberID"], CLAIM_ATTRIBUTES))
    return claim_header_columns(folded)


def current_claim_headers(claims: DataFrame, hot: list | None = None) -> DataFrame:
    """Headers after the fold, the duplicate purge and the NULL-id purge.

    Rows without a ClaimID can never survive the NULL-id purge, so only rows
    with one are folded; ordinary claims keep their ClaimID partitioning
    through the purge windows, hot claim ids are purged by aggregate and anti
    join.
    """
    ordinary, heavy = _split_claims(claims, hot)
    folded = claim_header_columns(_fold_by_claim(ordinary, claims))
    current = drop_incomplete(purge_duplicates_keyed(folded, CLAIM_IDS, "ClaimID"))
    if heavy is None:
        return current
    heavy_folded = claim_header_columns(fold_upserts_aggregated(heavy, ["ClaimID", "MemberID"], CLAIM_ATTRIBUTES))
    return current.unionByName(drop_incomplete(purge_duplicates_aggregated(heavy_folded, CLAIM_IDS, "ClaimID")))


def fold_claim_headers(claims: DataFrame, hot: list | None = None) -> DataFrame:
    """All claim headers: the keyed fold plus rows without a ClaimID (always inserted)."""
    loose = claims.where(F.col("ClaimID").isNull()).select(
        *CLAIM_IDS[:2], *CLAIM_ATTRIBUTES,
        F.col("DeliveryDate").alias(FIRST), F.col("DeliveryDate").alias(LAST),
    )
    return fold_claim_headers_with_id(claims, hot).unionByName(claim_header_columns(loose))


def _exploded_lines(claims: DataFrame, list_col: str, code_col: str) -> DataFrame:
    return claims.select(
        "ClaimID", "MemberID", "ProviderID", "IngestTimestamp", list_col, "DeliveryDate",
        F.posexplode(split_exact(list_col)).alias("_pos", code_col),
    )


def _line_order(list_col: str) -> list[Column]:
    return [F.col(c) for c in ("MemberID", "ProviderID", "IngestTimestamp", list_col, "_pos")]


def claim_lines(claims: DataFrame, list_col: str, code_col: str) -> DataFrame:
    """One numbered line per token of a delivered claim's code list, split exactly.

    ClaimLineID numbers each ClaimID's lines within its delivery from 1,
    ordered by MemberID, ProviderID, IngestTimestamp, list text and token
    position (NULLs first); rows without a ClaimID are numbered together.

    Rows are placed before their lists are split, so the sort holds one row per
    delivered claim, not one per line. Rows equal in all of the order take turns
    at each token position.
    """
    order = Window.partitionBy("ClaimID", "DeliveryDate").orderBy("MemberID", "ProviderID", "IngestTimestamp", list_col)
    placed = claims.select(
        "ClaimID", "MemberID", "ProviderID", "IngestTimestamp", list_col, "DeliveryDate",
        F.greatest(F.size(split_exact(list_col)), F.lit(0)).alias("_codes"),
    ).withColumns({
        "_rank": F.rank().over(order),
        "_turn": F.row_number().over(order) - F.rank().over(order),
        "_rows_so_far": F.count(F.lit(1)).over(order),
        "_lines_so_far": F.sum("_codes").over(order),
    })
    copies = F.col("_rows_so_far") - F.col("_rank") + 1
    return placed.select(
        "ClaimID", "MemberID", "ProviderID", "IngestTimestamp", list_col, "DeliveryDate",
        copies.alias("_copies"), (F.col("_lines_so_far") - copies * F.col("_codes") + F.col("_turn") + 1).alias("_start"),
        F.posexplode(split_exact(list_col)).alias("_pos", code_col),
    ).withColumn("ClaimLineID", (F.col("_start") + F.col("_pos") * F.col("_copies")).cast("int")).drop("_copies", "_start")


def claim_lines_without_id(claims: DataFrame, list_col: str, code_col: str) -> DataFrame:
    """:func:`claim_lines` for rows without a ClaimID: one group per delivery date.

    That group can be large, so it is numbered with a range-partitioned sort
    instead of a window that would put the whole day into one task.
    """
    exploded = _exploded_lines(claims.where(F.col("ClaimID").isNull()), list_col, code_col)
    return number_rows_distributed(exploded, "DeliveryDate", _line_order(list_col), "ClaimLineID")


def _hot_claim_lines(claims: DataFrame, list_col: str, code_col: str) -> DataFrame:
    """:func:`claim_lines` for hot claim ids: numbered by a range-partitioned sort."""
    exploded = _exploded_lines(claims, list_col, code_col).withColumn(
        "_claim_day", F.struct("ClaimID", "DeliveryDate")
    )
    return number_rows_distributed(exploded, "_claim_day", _line_order(list_col), "ClaimLineID").drop("_claim_day")


def fold_claim_lines(claims: DataFrame, list_col: str, code_col: str, hot: list | None = None) -> DataFrame:
    """Claim detail lines after every delivery: upsert on the four line keys, never deleting."""
    ordinary, heavy = _split_claims(claims, hot)
    # With a number given, adaptive execution doesn't merge partitions that splitting the lists makes much larger.
    keyed = ordinary.repartition(claim_partitions(claims), "ClaimID")
    loose = claims.where(F.col("ClaimID").isNull())
    lines = fold_line_upserts(claim_lines(keyed, list_col, code_col), LINE_KEYS, code_col)
    if heavy is not None:
        lines = lines.unionByName(fold_line_upserts(_hot_claim_lines(heavy, list_col, code_col), LINE_KEYS, code_col))
    # Lines without a ClaimID never match: each is inserted as delivered.
    folded = lines.unionByName(
        claim_lines_without_id(loose, list_col, code_col).select(
            *LINE_KEYS, code_col, F.col("DeliveryDate").alias(FIRST), F.col("DeliveryDate").alias(LAST)
        )
    )
    return folded.select(
        "ClaimID", "MemberID", "ProviderID", "ClaimLineID", code_col,
        F.when(F.col(LAST) > F.col(FIRST), F.lit(LINE_UPDATE)).otherwise(F.lit(LINE_NEW)).alias("auditflag"),
        F.col(FIRST).alias("insertdate"),
        F.col(LAST).alias("updatedate"),
    )


# --- validations ------------------------------------------------------------


def _marker(keys: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct non-NULL keys with a TRUE marker, safe to left-join without duplicating rows."""
    return keys.where(F.col(key).isNotNull()).select(key).distinct().withColumn(name, F.lit(True))


def _shared_names(df: DataFrame) -> DataFrame:
    # Partial aggregation combines a hot name map-side before the shuffle.
    return (
        df.where(F.col("Name").isNotNull())
        .groupBy("Name").count()
        .where(F.col("count") > 1)
        .select("Name", F.lit(True).alias("_shared_name"))
    )


def flag_members(members: DataFrame) -> DataFrame:
    """RecordFlag recomputed: a non-NULL name carried by two or more rows is a duplicate."""
    joined = members.join(_shared_names(members), "Name", "left")
    flag = F.when(F.col("_shared_name"), F.lit(FLAG_DUPLICATE_NAMES)).otherwise(F.lit(FLAG_OK))
    return joined.select(*[flag.alias(c) if c == "RecordFlag" else F.col(c) for c in members.columns])


def flag_addresses(addresses: DataFrame, states: DataFrame) -> DataFrame:
    """RecordFlag recomputed: a non-NULL state that equals no state code exactly is invalid.

    The state lookup is a tiny file, so Spark broadcasts it by its size.
    """
    codes = states.select(F.col("StateCode").alias("state")).where(F.col("state").isNotNull()).distinct()
    joined = addresses.join(codes.withColumn("_known_state", F.lit(True)), "state", "left")
    invalid = F.col("state").isNotNull() & F.col("_known_state").isNull()
    reset = joined.withColumn("RecordFlag", F.lit(FLAG_OK))
    return update_where(reset, invalid, {"RecordFlag": F.lit(FLAG_INVALID_STATE)}).select(*addresses.columns)


def flag_providers(providers: DataFrame, flagged_addresses: DataFrame) -> DataFrame:
    """RecordFlag recomputed from shared names and invalid addresses, else ``OK``."""
    bad_address = _marker(
        flagged_addresses.where(F.col("RecordFlag") == FLAG_INVALID_STATE), "ProviderID", "_bad_address"
    )
    joined = providers.join(_shared_names(providers), "Name", "left").join(bad_address, "ProviderID", "left")
    flag = join_findings(
        (F.col("_shared_name"), FLAG_DUPLICATE_NAMES),
        (F.col("_bad_address"), FLAG_INVALID_ADDRESS),
        empty=FLAG_OK,
    )
    return joined.select(*[flag.alias(c) if c == "RecordFlag" else F.col(c) for c in providers.columns])


def dedupe_headers(headers: DataFrame, hot: list | None = None) -> DataFrame:
    """Remove every header whose ClaimID has a repeated (ClaimID, MemberID, ProviderID) group.

    Claim ids listed in ``hot`` are counted by aggregates, so none sits whole in one task.
    """
    if not hot:
        return purge_duplicates(headers, CLAIM_IDS, "ClaimID")
    is_hot = F.coalesce(F.col("ClaimID").isin(hot), F.lit(False))
    heavy = purge_duplicates_aggregated(headers.where(is_hot), CLAIM_IDS, "ClaimID")
    return purge_duplicates(headers.where(~is_hot), CLAIM_IDS, "ClaimID").unionByName(heavy)


def drop_incomplete(headers: DataFrame) -> DataFrame:
    """Keep headers with all three ids present ('' counts as present)."""
    return headers.where(all_present(CLAIM_IDS))


def audit_lines(lines: DataFrame, diagnosis_dim: DataFrame, many_codes: bool = False) -> DataFrame:
    """A line keeps its load status and gets ', Invalid Diagnosis' for an unknown code.

    Any earlier finding is removed first, so the check can run any number of times.
    With ``many_codes`` lines are dealt by their code, and a task keeps its codes in
    memory and not its lines: a common code may have any number of these.
    """
    known = _marker(diagnosis_dim.select(F.col("code").alias("ICD10Code")), "ICD10Code", "_known_code")
    if many_codes:
        known = known.hint("shuffle_hash")
    joined = lines.join(known, "ICD10Code", "left")
    status = F.regexp_replace(F.col("auditflag"), FINDING_SEPARATOR + INVALID_DIAGNOSIS + "$", "")
    invalid = F.col("ICD10Code").isNotNull() & F.col("_known_code").isNull()
    flag = F.when(invalid, F.concat_ws(FINDING_SEPARATOR, status, F.lit(INVALID_DIAGNOSIS))).otherwise(status)
    return joined.select(*[flag.alias(c) if c == "auditflag" else F.col(c) for c in lines.columns])


def ok_ids(validated: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL ids whose RecordFlag is ``OK``."""
    return validated.where(F.col("RecordFlag") == FLAG_OK).select(key)


def claims_with_invalid_lines(audited_lines: DataFrame) -> DataFrame:
    return audited_lines.where(F.col("auditflag").contains(INVALID_DIAGNOSIS)).select("ClaimID")


def audit_headers(
    headers: DataFrame,
    ok_providers: DataFrame | None = None,
    bad_diagnosis_claims: DataFrame | None = None,
    ok_members: DataFrame | None = None,
) -> DataFrame:
    """Recompute AuditDtl: the findings of the given checks, in provider, diagnosis, member order.

    Each check is a left join to distinct ids with a marker, so no header is
    duplicated, and NULL ids in a lookup never disable a check. A check left
    out (None) adds nothing.
    """
    checks: list[tuple[Column, str]] = []
    out = headers
    # The ClaimID check joins first: headers and lines are both partitioned on
    # ClaimID, so that join needs no new shuffle of the headers.
    if bad_diagnosis_claims is not None:
        out = out.join(_marker(bad_diagnosis_claims, "ClaimID", "_bad_codes"), "ClaimID", "left")
    if ok_providers is not None:
        out = out.join(_marker(ok_providers, "ProviderID", "_provider_ok"), "ProviderID", "left")
        checks.append((F.col("_provider_ok").isNull(), INVALID_PROVIDER))
    if bad_diagnosis_claims is not None:
        checks.append((F.col("_bad_codes"), INVALID_DIAGNOSIS))
    if ok_members is not None:
        out = out.join(_marker(ok_members, "MemberID", "_member_ok"), "MemberID", "left")
        checks.append((F.col("_member_ok").isNull(), INVALID_MEMBER))
    findings = join_findings(*checks)
    return out.select(*[findings.alias(c) if c == "AuditDtl" else F.col(c) for c in headers.columns])


def report_rows(audited_headers: DataFrame, as_of: date | Column) -> DataFrame:
    """The gold report: every header with a finding, matched in any letter case."""
    run_date = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return audited_headers.where(F.col("AuditDtl").ilike("%invalid%")).select(
        *CLAIM_IDS, "ClaimDate", "ServiceDate", "Amount", "AuditDtl",
        run_date.cast("date").alias("insertdate"),
    )


# --- the whole state --------------------------------------------------------


class AuditState:
    """Every silver and gold table of the audit after all deliveries, lazily.

    Properties are DataFrames; Spark reuses a shared sub-plan's shuffle when a
    query touches it twice.
    """

    def __init__(self, feeds: Feeds, hot_claim_rows: int = HOT_CLAIM_ROWS):
        self.feeds = feeds
        self.hot_claim_rows = hot_claim_rows

    @classmethod
    def from_dir(cls, spark, base_dir: str, hot_claim_rows: int = HOT_CLAIM_ROWS) -> "AuditState":
        return cls(Feeds(spark, base_dir), hot_claim_rows)

    @cached_property
    def hot_claims(self) -> list:
        """Claim ids with about ``hot_claim_rows`` rows or more (from a sample; usually none)."""
        return hot_keys(self.feeds.claims, "ClaimID", self.hot_claim_rows)

    # loads
    @cached_property
    def diagnosis_dim(self) -> DataFrame:
        return fold_diagnosis_dim(self.feeds.diagnosis)

    @cached_property
    def members(self) -> DataFrame:
        return fold_members(self.feeds.members)

    @cached_property
    def providers(self) -> DataFrame:
        return fold_providers(self.feeds.providers)

    @cached_property
    def specialties(self) -> DataFrame:
        return fold_provider_specialties(self.feeds.providers)

    @cached_property
    def addresses(self) -> DataFrame:
        return fold_provider_addresses(self.feeds.providers)

    @cached_property
    def claim_headers(self) -> DataFrame:
        return fold_claim_headers(self.feeds.claims, self.hot_claims)

    @cached_property
    def diagnosis_lines(self) -> DataFrame:
        return fold_claim_lines(self.feeds.claims, "ICD10Codes", "ICD10Code", self.hot_claims)

    @cached_property
    def procedure_lines(self) -> DataFrame:
        return fold_claim_lines(self.feeds.claims, "CPTCodes", "CPTCode", self.hot_claims)

    # validations
    @cached_property
    def members_validated(self) -> DataFrame:
        return flag_members(self.members)

    @cached_property
    def addresses_validated(self) -> DataFrame:
        return flag_addresses(self.addresses, self.feeds.states)

    @cached_property
    def providers_validated(self) -> DataFrame:
        return flag_providers(self.providers, self.addresses_validated)

    @cached_property
    def deduped_headers(self) -> DataFrame:
        return dedupe_headers(self.claim_headers, self.hot_claims)

    @cached_property
    def current_headers(self) -> DataFrame:
        """Headers after the duplicate and NULL-id purges."""
        return current_claim_headers(self.feeds.claims, self.hot_claims)

    @cached_property
    def audited_lines(self) -> DataFrame:
        many_codes = self.feeds.diagnosis.select("Code").distinct().count() > CODES_PER_TASK
        return audit_lines(self.diagnosis_lines, self.diagnosis_dim, many_codes)

    @cached_property
    def audited_headers(self) -> DataFrame:
        return audit_headers(
            self.current_headers,
            ok_providers=ok_ids(self.providers_validated, "ProviderID"),
            bad_diagnosis_claims=claims_with_invalid_lines(self.audited_lines),
            ok_members=ok_ids(self.members_validated, "MemberID"),
        )

    def report(self, as_of: date | None = None) -> DataFrame:
        """The gold report; ``as_of`` defaults to the latest claims delivery."""
        if as_of is None:
            as_of = self.feeds.latest_delivery()
        return report_rows(self.audited_headers, as_of)
