"""How the daily gold report changes from one processing day to the next.

Rebuilding the report for every day and comparing neighbours costs one full
report per day. Instead, every input of a report row is written as a step
function over the processing days:

* the claim header's existence under a (ClaimID, MemberID, ProviderID) key;
* the provider's and the member's validation status (name counts move when a
  record with the same name arrives or changes; a provider's addresses change
  with its deliveries);
* the claim's diagnosis status (its lines are those of its last delivery; a
  code counts as known from the day it is first delivered).

A report row's findings are constant between change points of those inputs,
so each key's existence interval is cut at them (equi-joins on the id with an
overlap condition) and the pieces yield the per-day events: a row added,
removed or given other findings. Work grows with the number of changes, not
with days times report size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.functions.codes import split_exact
from claimwise.functions.flags import join_findings
from claimwise.operators.folds import all_present, guard, hot_keys
from claimwise.operators.sequential import daily_header_snapshots, header_snapshots_spread
from claimwise.plans.silver import HOT_CLAIM_ROWS
from claimwise.schemas import (
    BRONZE_CLAIMS,
    CLAIM_ATTRIBUTES,
    INVALID_DIAGNOSIS,
    INVALID_MEMBER,
    INVALID_PROVIDER,
    SILVER_CLAIMS,
)
from claimwise.sources.feeds import FEED_TABLES, Feeds

FROM, TO = "valid_from", "valid_to"


def processing_days(feeds: Feeds) -> DataFrame:
    """Every delivery date of any feed, one row each."""
    days = None
    for name in FEED_TABLES:
        d = feeds.raw(name).select("DeliveryDate")
        days = d if days is None else days.unionByName(d)
    return days.distinct()


def _next_delivery(df: DataFrame, key: list[str]) -> Column:
    """The key's next later delivery date (NULL after the last), from a range window."""
    day = F.unix_date(F.col("DeliveryDate"))
    later = Window.partitionBy(*key).orderBy(day).rangeBetween(1, Window.unboundedFollowing)
    return F.min("DeliveryDate").over(later)


def _overlap(left_from: Column, left_to: Column, right_from: Column, right_to: Column) -> Column:
    """Half-open intervals [from, to) overlap; a NULL end means open-ended."""
    return (F.coalesce(right_to, F.lit("9999-12-31").cast("date")) > left_from) & (
        F.coalesce(left_to, F.lit("9999-12-31").cast("date")) > right_from
    )


def _cut(a_from: Column, a_to: Column, b_from: Column, b_to: Column) -> tuple[Column, Column]:
    """The intersection of two overlapping intervals."""
    start = F.greatest(a_from, b_from)
    end = F.when(a_to.isNull(), b_to).when(b_to.isNull(), a_to).otherwise(F.least(a_to, b_to))
    return start, end


# --- header keys ------------------------------------------------------------------


def header_key_intervals(claims: DataFrame, hot: list | None = None) -> DataFrame:
    """When each (ClaimID, MemberID, ProviderID) key is among the daily job's current headers.

    Claim ids listed in ``hot`` are classified by aggregates and their
    replays spread over members (:func:`_hot_header_key_intervals`), so no
    window or group holds one of them whole.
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
    per_key_day = Window.partitionBy("ClaimID", "MemberID", "ProviderID", "DeliveryDate")
    marked = keyed.withColumn(
        "_messy_row",
        (F.count(F.lit(1)).over(per_member_day) > 1) | F.col("MemberID").isNull() | F.col("ProviderID").isNull(),
    ).withColumn("_many_days", F.min(d).over(per_claim) < F.max(d).over(per_claim)).withColumn(
        "_sequential", F.col("_many_days") & F.max("_messy_row").over(per_claim)
    ).withColumn(
        # A single-day claim loses every row when a (MemberID, ProviderID) pair repeats.
        "_purged", ~F.col("_many_days") & (F.max(F.count(F.lit(1)).over(per_key_day)).over(per_claim) > 1)
    )
    closed = marked.where(~F.col("_sequential") & ~F.col("_purged") & all_present(["MemberID", "ProviderID"]))
    closed_keys = closed.select(
        "ClaimID", "MemberID", "ProviderID", d.alias(FROM), _next_delivery(closed, ["ClaimID", "MemberID"]).alias(TO)
    )
    sequential = (
        marked.where(F.col("_sequential"))
        .select("ClaimID", "MemberID", "ProviderID", "DeliveryDate")
        .groupBy("ClaimID")
        .applyInPandas(daily_header_snapshots,
                       "ClaimID string, MemberID string, ProviderID string, valid_from date, valid_to date")
    )
    result = closed_keys.unionByName(sequential)
    if heavy is not None:
        result = result.unionByName(_hot_header_key_intervals(heavy))
    return result


def _hot_header_key_intervals(heavy: DataFrame) -> DataFrame:
    """:func:`header_key_intervals` for huge claim ids: per-claim facts from aggregates.

    The closed form needs windows per (ClaimID, MemberID) only; claim ids
    that need the sequential replay are replayed per member against their
    purge days (:func:`header_snapshots_spread`).
    """
    d = F.col("DeliveryDate")

    def repeated(keys: list[str], flag: str) -> DataFrame:
        return (
            heavy.groupBy(*keys, "DeliveryDate").count().where(F.col("count") > 1)
            .select("ClaimID").distinct().withColumn(flag, F.lit(True))
        )

    facts = (
        heavy.groupBy("ClaimID").agg(
            (F.min(d) < F.max(d)).alias("_many_days"),
            F.max(F.col("MemberID").isNull() | F.col("ProviderID").isNull()).alias("_missing"),
        )
        .join(repeated(["ClaimID", "MemberID"], "_repeated_member"), "ClaimID", "left")
        .join(repeated(["ClaimID", "MemberID", "ProviderID"], "_repeated_key"), "ClaimID", "left")
        .select(
            "ClaimID",
            (F.col("_many_days") & (F.col("_missing") | F.coalesce(F.col("_repeated_member"), F.lit(False))))
            .alias("_sequential"),
            # A single-day claim loses every row when a (MemberID, ProviderID) pair repeats.
            (~F.col("_many_days") & F.coalesce(F.col("_repeated_key"), F.lit(False))).alias("_purged"),
        )
    )
    marked = heavy.join(facts, "ClaimID")
    closed = marked.where(~F.col("_sequential") & ~F.col("_purged") & all_present(["MemberID", "ProviderID"]))
    closed_keys = closed.select(
        "ClaimID", "MemberID", "ProviderID", d.alias(FROM), _next_delivery(closed, ["ClaimID", "MemberID"]).alias(TO)
    )
    sequential = header_snapshots_spread(
        marked.where(F.col("_sequential")).select(*BRONZE_CLAIMS.names), CLAIM_ATTRIBUTES, SILVER_CLAIMS
    )
    return closed_keys.unionByName(sequential)


# --- validation status ----------------------------------------------------------


def _name_contributions(records: DataFrame, key: str) -> DataFrame:
    """Rows of a list (members or providers) as (key, Name, rows, valid_from, valid_to).

    A key's first delivery inserts all its rows, each with its own name; every
    later delivery gives all of them the delivered name, and fails the query if
    it has several rows for the key. Rows without a key stay from their delivery on.
    """
    keyed = records.where(F.col(key).isNotNull())
    w = Window.partitionBy(key)
    staged = keyed.select(
        key, "Name", "DeliveryDate",
        F.min("DeliveryDate").over(w).alias("_first"),
        F.count(F.lit(1)).over(Window.partitionBy(key, "DeliveryDate")).alias("_sent"),
        _next_delivery(keyed, [key]).alias(TO),
    ).withColumn("_n_first", F.min_by("_sent", "DeliveryDate").over(w))
    updates = F.col("DeliveryDate") > F.col("_first")
    ambiguous = guard(
        updates & (F.col("_sent") > 1), f"ambiguous upsert: several delivered rows match one existing {key}"
    )
    listed = staged.where(ambiguous).select(
        key, "Name", F.when(updates, F.col("_n_first")).otherwise(1).alias("rows"), F.col("DeliveryDate").alias(FROM), TO
    )
    loose = records.where(F.col(key).isNull()).select(
        key, "Name", F.lit(1).cast("bigint").alias("rows"), F.col("DeliveryDate").alias(FROM),
        F.lit(None).cast("date").alias(TO),
    )
    return listed.unionByName(loose)


def _name_counts(contributions: DataFrame) -> DataFrame:
    """Intervals in which each name is held by several rows, or not, from +rows/-rows events and a running sum.

    A name that thousands share has a new count with each of them; only days on which it
    starts or ceases to be shared begin an interval, so each of its rows meets few of these.
    """
    named = contributions.where(F.col("Name").isNotNull())
    events = named.select(
        "Name", F.stack(F.lit(2), F.col(FROM), F.col("rows"), F.col(TO), -F.col("rows")).alias("day", "delta")
    ).where(F.col("day").isNotNull()).groupBy("Name", "day").agg(F.sum("delta").alias("delta"))
    by_day = Window.partitionBy("Name").orderBy("day")
    shared = F.sum("delta").over(by_day.rowsBetween(Window.unboundedPreceding, 0)) > 1
    turns = events.select("Name", "day", shared.alias("shared")).withColumn(
        "_before", F.lag("shared").over(by_day)
    ).where(F.col("_before").isNull() | (F.col("_before") != F.col("shared")))
    return turns.select("Name", F.col("day").alias(FROM), F.lead("day").over(by_day).alias(TO), "shared")


def _status_intervals(pieces: DataFrame, key: str, ok: Column) -> DataFrame:
    """Per key, intervals of 'some row is OK' from per-row pieces, covering all days."""
    # Every key is known from the start: not OK before its first row.
    start = F.lit("0001-01-01").cast("date")
    events = pieces.select(
        key,
        F.stack(
            F.lit(3), start, F.lit(0), F.when(ok, F.col(FROM)), F.lit(1), F.when(ok, F.col(TO)), F.lit(-1)
        ).alias("day", "delta"),
    ).where(F.col("day").isNotNull()).groupBy(key, "day").agg(F.sum("delta").alias("delta"))
    # A day on which as many rows become OK as cease to be changes nothing.
    events = events.where((F.col("delta") != 0) | (F.col("day") == start))
    by_day = Window.partitionBy(key).orderBy("day")
    return events.select(
        key, F.col("day").alias(FROM), F.lead("day").over(by_day).alias(TO),
        (F.sum("delta").over(by_day.rowsBetween(Window.unboundedPreceding, 0)) > 0).alias("ok"),
    )


def _row_name_status(contributions: DataFrame, key: str) -> DataFrame:
    """Per list row and interval: does its name have two or more rows."""
    counts = _name_counts(contributions).select(
        F.col("Name").alias("_cn"), F.col(FROM).alias("_cf"), F.col(TO).alias("_ct"), "shared"
    )
    rows = contributions.where(F.col(key).isNotNull())
    joined = rows.join(
        counts, (rows.Name == F.col("_cn")) & _overlap(rows[FROM], rows[TO], F.col("_cf"), F.col("_ct")), "left"
    )
    start, end = _cut(rows[FROM], rows[TO], F.col("_cf"), F.col("_ct"))
    has_count = F.col("_cf").isNotNull()
    return joined.select(
        key,
        F.when(has_count, start).otherwise(rows[FROM]).alias(FROM),
        F.when(has_count, end).otherwise(rows[TO]).alias(TO),
        F.coalesce(F.col("shared"), F.lit(False)).alias("shared_name"),
    )


def member_status(members: DataFrame) -> DataFrame:
    """Intervals in which each MemberID has a validated-OK row."""
    contributions = _name_contributions(members, "MemberID")
    pieces = _row_name_status(contributions, "MemberID")
    return _status_intervals(pieces, "MemberID", ~F.col("shared_name"))


def provider_status(providers: DataFrame, states: DataFrame) -> DataFrame:
    """Intervals in which each ProviderID has a validated-OK row (no shared name, no bad address)."""
    contributions = _name_contributions(providers, "ProviderID")
    pieces = _row_name_status(contributions, "ProviderID")
    codes = states.select(F.col("StateCode").alias("_state")).distinct()
    located = providers.where(F.col("ProviderID").isNotNull()).select(
        "ProviderID", "DeliveryDate", F.explode_outer("Locations").alias("_loc")
    ).select("ProviderID", "DeliveryDate", F.col("_loc.State").alias("_state"))
    unknown_state = F.col("_state").isNotNull() & F.col("_known").isNull()
    deliveries = located.join(codes.withColumn("_known", F.lit(True)), "_state", "left").groupBy(
        "ProviderID", "DeliveryDate"
    ).agg(F.bool_or(unknown_state).alias("_bad_address"))
    address = deliveries.select(
        F.col("ProviderID").alias("_ap"), F.col("DeliveryDate").alias("_af"),
        _next_delivery(deliveries, ["ProviderID"]).alias("_at"), "_bad_address",
    )
    joined = pieces.join(
        address, (pieces.ProviderID == F.col("_ap")) & _overlap(pieces[FROM], pieces[TO], F.col("_af"), F.col("_at"))
    )
    start, end = _cut(pieces[FROM], pieces[TO], F.col("_af"), F.col("_at"))
    cut = joined.select("ProviderID", start.alias(FROM), end.alias(TO), "shared_name", "_bad_address")
    return _status_intervals(cut, "ProviderID", ~F.col("shared_name") & ~F.col("_bad_address"))


def diagnosis_status(claims: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Intervals in which a claim id's current lines hold a code not yet delivered to the dimension."""
    known_from = diagnosis.where(F.col("Code").isNotNull()).groupBy("Code").agg(
        F.min("DeliveryDate").alias("_known_from")
    )
    # A claim without codes keeps a row, so that its delivery still ends its earlier lines.
    codes = claims.where(F.col("ClaimID").isNotNull()).select(
        "ClaimID", "DeliveryDate", F.explode_outer(split_exact("ICD10Codes")).alias("Code")
    )
    never = F.lit("9999-12-31").cast("date")
    unknown = F.col("Code").isNotNull() & F.col("_known_from").isNull()
    deliveries = codes.join(known_from, "Code", "left").groupBy("ClaimID", "DeliveryDate").agg(
        # The lines turn valid once their last unknown code arrives; never if a code never does.
        F.when(F.count_if(unknown) > 0, never).otherwise(F.max("_known_from")).alias("_valid_from")
    )
    d = F.col("DeliveryDate")
    staged = deliveries.select("ClaimID", d, "_valid_from", _next_delivery(deliveries, ["ClaimID"]).alias("_next"))
    valid_from = F.greatest(d, F.col("_valid_from"))
    bad_end = F.least(valid_from, F.col("_next"))
    return staged.select(
        "ClaimID", F.stack(F.lit(2), d, bad_end, F.lit(True), bad_end, F.col("_next"), F.lit(False)).alias(FROM, TO, "bad")
    ).where(F.col(FROM) < F.coalesce(F.col(TO), never)).withColumn(TO, F.nullif(F.col(TO), never))


# --- putting it together -----------------------------------------------------------


def _cut_by(pieces: DataFrame, status: DataFrame, key: str, value: str) -> DataFrame:
    s = status.select(F.col(key).alias("_sk"), F.col(FROM).alias("_sf"), F.col(TO).alias("_st"), F.col(value))
    joined = pieces.join(s, (pieces[key] == F.col("_sk")) & _overlap(pieces[FROM], pieces[TO], F.col("_sf"), F.col("_st")),
                         "left")
    start, end = _cut(pieces[FROM], pieces[TO], F.col("_sf"), F.col("_st"))
    matched = F.col("_sk").isNotNull()
    return joined.select(
        *[c for c in pieces.columns if c not in (FROM, TO)],
        F.when(matched, start).otherwise(pieces[FROM]).alias(FROM),
        F.when(matched, end).otherwise(pieces[TO]).alias(TO),
        F.col(value),
    )


def report_pieces(feeds: Feeds, hot: list | None = None) -> DataFrame:
    """Report findings per key over intervals of constant findings (NULL: not reported)."""
    keys = header_key_intervals(feeds.claims, hot)
    cut = _cut_by(keys, provider_status(feeds.providers, feeds.states), "ProviderID", "ok")
    cut = cut.withColumnRenamed("ok", "_provider_ok")
    cut = _cut_by(cut, member_status(feeds.members), "MemberID", "ok").withColumnRenamed("ok", "_member_ok")
    cut = _cut_by(cut, diagnosis_status(feeds.claims, feeds.diagnosis), "ClaimID", "bad")
    findings = join_findings(
        (~F.coalesce(F.col("_provider_ok"), F.lit(False)), INVALID_PROVIDER),
        (F.coalesce(F.col("bad"), F.lit(False)), INVALID_DIAGNOSIS),
        (~F.coalesce(F.col("_member_ok"), F.lit(False)), INVALID_MEMBER),
    )
    return cut.select("ClaimID", "MemberID", "ProviderID", FROM, TO, findings.alias("AuditDtl")).where(
        F.col(FROM) < F.coalesce(F.col(TO), F.lit("9999-12-31").cast("date"))
    )


def report_churn(feeds: Feeds, hot: list | None = None) -> DataFrame:
    """Per processing day: report size and the rows added, removed and changed since the previous day."""
    keys = ["ClaimID", "MemberID", "ProviderID"]
    pieces = report_pieces(feeds, hot).where(F.col("AuditDtl").isNotNull())
    per_key = Window.partitionBy(*keys).orderBy(FROM)
    staged = pieces.select(
        *keys, FROM, TO, "AuditDtl",
        F.lag(TO).over(per_key).alias("_prev_to"), F.lag("AuditDtl").over(per_key).alias("_prev_text"),
        F.lead(FROM).over(per_key).alias("_next_from"),
    )
    touching = F.coalesce(F.col("_prev_to") == F.col(FROM), F.lit(False))
    followed = F.coalesce(F.col("_next_from") == F.col(TO), F.lit(False))
    other_text = F.col("_prev_text") != F.col("AuditDtl")
    none = F.lit(0)
    # Each piece counts on the day it starts and on the day it ends.
    events = staged.select(F.stack(
        F.lit(2),
        F.col(FROM), (~touching).cast("int"), none, (touching & other_text).cast("int"), F.lit(1),
        F.col(TO), none, (~followed).cast("int"), none, F.lit(-1),
    ).alias("DeliveryDate", "added", "removed", "changed", "delta")).where(F.col("DeliveryDate").isNotNull())
    per_day = events.groupBy("DeliveryDate").agg(
        F.sum("added").alias("added"), F.sum("removed").alias("removed"),
        F.sum("changed").alias("changed"), F.sum("delta").alias("delta"),
    )
    days = processing_days(feeds).join(per_day, "DeliveryDate", "left")
    # One row per processing day: the running total runs over a table bounded by the days.
    running = Window.orderBy("DeliveryDate").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "DeliveryDate",
        F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running).cast("bigint").alias("report_rows"),
        F.coalesce(F.col("added"), F.lit(0)).cast("bigint").alias("added"),
        F.coalesce(F.col("removed"), F.lit(0)).cast("bigint").alias("removed"),
        F.coalesce(F.col("changed"), F.lit(0)).cast("bigint").alias("changed"),
    )


def report_churn_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per processing day of the daily audit: report rows, and rows added, removed or changed."""
    feeds = Feeds(spark, base_dir)
    return report_churn(feeds, hot_keys(feeds.claims, "ClaimID", HOT_CLAIM_ROWS))
