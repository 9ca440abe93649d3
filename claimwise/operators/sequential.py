"""Per-key sequential folds for the rare state changes no closed form expresses.

The daily audit purges claim headers after every day's upsert. Whether a
later delivery matches, inserts or is purged then depends on what earlier
days left behind, one claim id at a time. That recursion runs here as a
grouped pandas function (Arrow batches, one group per claim id); callers send
only the claim ids delivered on more than one day. Claim ids too large for one
task take :func:`fold_daily_headers_spread`, which groups by member instead.
"""

from __future__ import annotations

import sys
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with the function, so Python workers need no copy
# of the package installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class AmbiguousMatch(ValueError):
    """Several delivered rows match one existing row in a single delivery."""


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and v != v)


def fold_daily_headers(
    rows: pd.DataFrame,
    attributes: list[str],
    output_columns: list[str],
) -> pd.DataFrame:
    """Claim headers of one ClaimID after each day's upsert and purges, in date order.

    Each day: a delivered row whose MemberID equals existing rows' overwrites
    their ``attributes`` and update date (two delivered rows for one existing
    member fail); other rows are inserted. Then, if any (MemberID,
    ProviderID) pair occurs twice (NULL equal to NULL), every row of the claim
    is removed; otherwise rows missing MemberID or ProviderID are removed.
    """
    state: list[dict] = []
    for day, delivered in rows.groupby("DeliveryDate", sort=True):
        recs = delivered.to_dict("records")
        by_member: dict = {}
        for r in recs:
            if not _missing(r["MemberID"]):
                by_member.setdefault(r["MemberID"], []).append(r)
        existing = {s["MemberID"] for s in state}
        for s in state:
            sent = by_member.get(s["MemberID"])
            if sent:
                if len(sent) > 1:
                    raise AmbiguousMatch(
                        f"ambiguous upsert on {day}: {len(sent)} rows for one existing claim header"
                    )
                for a in attributes:
                    s[a] = sent[0][a]
                s["updatedate"] = day
        for r in recs:
            if _missing(r["MemberID"]) or r["MemberID"] not in existing:
                new = {c: r.get(c) for c in output_columns}
                new["AuditDtl"] = None
                new["insertdate"] = day
                new["updatedate"] = day
                state.append(new)
        pairs = Counter(
            (None if _missing(s["MemberID"]) else s["MemberID"], None if _missing(s["ProviderID"]) else s["ProviderID"])
            for s in state
        )
        if any(n > 1 for n in pairs.values()):
            state = []
        else:
            state = [s for s in state if not _missing(s["MemberID"]) and not _missing(s["ProviderID"])]
    return pd.DataFrame(state, columns=output_columns)


def daily_header_snapshots(rows: pd.DataFrame) -> pd.DataFrame:
    """The (MemberID, ProviderID) pairs of one ClaimID after each of its delivery days.

    Same rules as :func:`fold_daily_headers`; one output row per pair present
    after a delivery day, with ``valid_from`` that day and ``valid_to`` the
    claim id's next delivery day (None after the last).
    """
    days = sorted(rows["DeliveryDate"].unique())
    out = []
    state: list[dict] = []
    for i, (day, delivered) in enumerate(rows.groupby("DeliveryDate", sort=True)):
        recs = delivered.to_dict("records")
        by_member: dict = {}
        for r in recs:
            if not _missing(r["MemberID"]):
                by_member.setdefault(r["MemberID"], []).append(r)
        existing = {s["MemberID"] for s in state}
        for s in state:
            sent = by_member.get(s["MemberID"])
            if sent:
                if len(sent) > 1:
                    raise AmbiguousMatch(
                        f"ambiguous upsert on {day}: {len(sent)} rows for one existing claim header"
                    )
                s["ProviderID"] = sent[0]["ProviderID"]
        for r in recs:
            if _missing(r["MemberID"]) or r["MemberID"] not in existing:
                state.append({"MemberID": r["MemberID"], "ProviderID": r["ProviderID"]})
        pairs = Counter(
            (None if _missing(s["MemberID"]) else s["MemberID"], None if _missing(s["ProviderID"]) else s["ProviderID"])
            for s in state
        )
        if any(n > 1 for n in pairs.values()):
            state = []
        else:
            state = [s for s in state if not _missing(s["MemberID"]) and not _missing(s["ProviderID"])]
        valid_to = days[i + 1] if i + 1 < len(days) else None
        for s in state:
            out.append({"ClaimID": rows["ClaimID"].iloc[0], "MemberID": s["MemberID"], "ProviderID": s["ProviderID"],
                        "valid_from": day, "valid_to": valid_to})
    return pd.DataFrame(out, columns=["ClaimID", "MemberID", "ProviderID", "valid_from", "valid_to"])


# --- the same fold spread over members ----------------------------------------------
#
# Within one claim id, each member's rows evolve on their own: an update, an
# insert, the repeated-pair test and the removal of incomplete rows all look at
# one MemberID only. Members meet only through a purge, which empties the
# whole claim. So a huge claim id is folded without holding it in one task:
#
# 1. per (ClaimID, MemberID), replay the member from every one of its delivery
#    days and note the first day that purges (or fails), as an interval of
#    "last purge day" values for which that replay applies;
# 2. per ClaimID, follow the chain of purges over those intervals; this group
#    holds at most one row per pair of delivery days, bounded by the calendar,
#    not by the claim's rows;
# 3. per (ClaimID, MemberID) again, replay the days after the last purge.
#
# Rows with no MemberID never survive a day (they are inserted, then purged
# or dropped as incomplete); they only contribute purge days, found by an
# aggregate.

PURGE = "purge"
ERROR = "error"
EVENT_SCHEMA = "ClaimID string, after date, until date, event_day date, is_error boolean"
PURGE_DAY_SCHEMA = "ClaimID string, purge_day date"
SNAPSHOT_SCHEMA = "ClaimID string, MemberID string, ProviderID string, valid_from date, valid_to date"


def _new_header(r: dict, day, output_columns: list[str]) -> dict:
    new = {c: r.get(c) for c in output_columns}
    new["AuditDtl"] = None
    new["insertdate"] = day
    new["updatedate"] = day
    return new


def _member_step(state: list[dict], recs: list[dict], day, attributes: list[str], output_columns: list[str]):
    """One delivery day of one member's rows: (rows after the day, None | PURGE | ERROR)."""
    if state:
        if len(recs) > 1:
            return state, ERROR
        for s in state:
            for a in attributes:
                s[a] = recs[0][a]
            s["updatedate"] = day
    else:
        state = [_new_header(r, day, output_columns) for r in recs]
    providers = Counter(None if _missing(s["ProviderID"]) else s["ProviderID"] for s in state)
    if any(n > 1 for n in providers.values()):
        return [], PURGE
    return [s for s in state if not _missing(s["ProviderID"])], None


def _days(rows: pd.DataFrame) -> list:
    return [(day, g.to_dict("records")) for day, g in rows.groupby("DeliveryDate", sort=True)]


def member_purge_events(rows: pd.DataFrame, attributes: list[str], output_columns: list[str]) -> pd.DataFrame:
    """First purge (or ambiguous update) of one member's replay, started after each possible last purge.

    One output row per delivery day ``d_i`` of the member whose replay,
    started empty on ``d_i``, reaches an event: that replay applies when the
    claim's last purge fell in ``[after, until)`` with ``after = d_(i-1)``
    (None for the first day) and ``until = d_i``.
    """
    days = _days(rows)
    claim = rows["ClaimID"].iloc[0]
    # What a replay meets next depends only on the day reached and the set of
    # providers it holds, so replays that meet share the rest of the walk:
    # each (day, providers) state is walked once, from the latest start back.
    outcome: dict = {}
    out = []
    for i in range(len(days) - 1, -1, -1):
        state: list[dict] = []
        walked = []
        result = None
        for j in range(i, len(days)):
            day, recs = days[j]
            state, event = _member_step(state, recs, day, attributes, output_columns)
            if event:
                result = (day, event == ERROR)
                break
            reached = (j, frozenset(s["ProviderID"] for s in state))
            if reached in outcome:
                result = outcome[reached]
                break
            walked.append(reached)
        for reached in walked:
            outcome[reached] = result
        if result:
            after = days[i - 1][0] if i else None
            out.append((claim, after, days[i][0], *result))
    return pd.DataFrame(out, columns=["ClaimID", "after", "until", "event_day", "is_error"])


def purge_days(events: pd.DataFrame) -> pd.DataFrame:
    """Follow one claim id's purges: from an empty claim, the earliest event that applies is next.

    One output row per day on which the claim is purged. An ambiguous update
    that comes first (or on the day of the purge) fails the job, as the
    day-by-day replay would.
    """
    after = pd.to_datetime(events["after"])
    until = pd.to_datetime(events["until"])
    event_day = pd.to_datetime(events["event_day"])
    is_error = events["is_error"].astype(bool)
    chain = []
    live = after.isna()
    while live.any():
        first = event_day[live].min()
        if is_error[live & (event_day == first)].any():
            raise AmbiguousMatch(f"ambiguous upsert on {first.date()}: several rows for one existing claim header")
        chain.append(first.date())
        live = (after.isna() | (after <= first)) & (until > first)
    return pd.DataFrame({"ClaimID": events["ClaimID"].iloc[0], "purge_day": chain}, columns=["ClaimID", "purge_day"])


def replay_member(rows: pd.DataFrame, attributes: list[str], output_columns: list[str]) -> pd.DataFrame:
    """One member's rows of a claim after the days that follow the claim's last purge."""
    state: list[dict] = []
    for day, recs in _days(rows):
        state, event = _member_step(state, recs, day, attributes, output_columns)
        if event:
            raise RuntimeError(f"unexpected {event} on {day} after the claim's last purge")
    return pd.DataFrame(state, columns=output_columns)


def claim_purge_days(rows: DataFrame, attributes: list[str], output_columns: list[str]) -> DataFrame:
    """(ClaimID, purge_day) for every day the daily fold empties a claim id of ``rows``.

    Work is grouped by (ClaimID, MemberID); the per-claim group holds purge
    intervals only, at most one per pair of the claim's delivery days.
    """
    attributes = list(attributes)

    def events_of(pdf):
        return member_purge_events(pdf, attributes, output_columns)

    member_events = (
        rows.where(F.col("MemberID").isNotNull())
        .groupBy("ClaimID", "MemberID").applyInPandas(events_of, EVENT_SCHEMA)
    )
    loose_purges = (
        rows.where(F.col("MemberID").isNull())
        .groupBy("ClaimID", "DeliveryDate", "ProviderID").count()
        .where(F.col("count") > 1)
        .select("ClaimID", "DeliveryDate").distinct()
        .select(
            "ClaimID",
            F.lit(None).cast("date").alias("after"),
            F.col("DeliveryDate").alias("until"),
            F.col("DeliveryDate").alias("event_day"),
            F.lit(False).alias("is_error"),
        )
    )
    # Per interval only the earliest event matters (an error before a purge on the same day).
    earliest = (
        member_events.unionByName(loose_purges)
        .groupBy("ClaimID", "after", "until")
        .agg(F.min(F.struct("event_day", (~F.col("is_error")).alias("_purge"))).alias("_e"))
        .select("ClaimID", "after", "until", "_e.event_day", (~F.col("_e._purge")).alias("is_error"))
    )
    return earliest.groupBy("ClaimID").applyInPandas(purge_days, PURGE_DAY_SCHEMA)


def fold_daily_headers_spread(rows: DataFrame, attributes: list[str], output_schema) -> DataFrame:
    """:func:`fold_daily_headers` for every ClaimID of ``rows``, without one task per claim id.

    ``rows`` are delivered claim rows with a ClaimID; the result has
    ``output_schema``. Each member is replayed over the days after its
    claim's last purge.
    """
    columns = output_schema.names
    attributes = list(attributes)

    def replay(pdf):
        return replay_member(pdf, attributes, columns)

    last_purges = claim_purge_days(rows, attributes, columns).groupBy("ClaimID").agg(
        F.max("purge_day").alias("_last_purge")
    )
    remaining = (
        rows.where(F.col("MemberID").isNotNull())
        .join(last_purges, "ClaimID", "left")
        .where(F.col("_last_purge").isNull() | (F.col("DeliveryDate") > F.col("_last_purge")))
        .drop("_last_purge")
    )
    return remaining.groupBy("ClaimID", "MemberID").applyInPandas(replay, output_schema)


def member_snapshots(rows: pd.DataFrame, output_columns: list[str]) -> pd.DataFrame:
    """When each (MemberID, ProviderID) pair of one member is among its claim's headers.

    ``rows`` hold one member's deliveries of one claim id and, in
    ``purges``, the days its claim is purged. Output rows are half-open
    intervals ``[valid_from, valid_to)`` (``valid_to`` None while the pair
    lasts), the same spans :func:`daily_header_snapshots` cuts at every
    delivery day of the claim.
    """
    by_day = dict(_days(rows.drop(columns=["purges"])))
    purges = set(rows["purges"].iloc[0]) if rows["purges"].iloc[0] is not None else set()
    claim, member = rows["ClaimID"].iloc[0], rows["MemberID"].iloc[0]
    state: list[dict] = []
    open_since: dict = {}
    out = []
    for day in sorted(set(by_day) | purges):
        if day in by_day:
            state, event = _member_step(state, by_day[day], day, ["ProviderID"], output_columns)
            if event == ERROR:
                raise AmbiguousMatch(f"ambiguous upsert on {day}: several rows for one existing claim header")
        if day in purges:
            state = []
        now = {s["ProviderID"] for s in state}
        for provider in [p for p in open_since if p not in now]:
            out.append((claim, member, provider, open_since.pop(provider), day))
        for provider in now:
            open_since.setdefault(provider, day)
    out.extend((claim, member, provider, since, None) for provider, since in open_since.items())
    return pd.DataFrame(out, columns=["ClaimID", "MemberID", "ProviderID", "valid_from", "valid_to"])


def header_snapshots_spread(rows: DataFrame, attributes: list[str], output_schema) -> DataFrame:
    """:func:`daily_header_snapshots` for every ClaimID of ``rows``, grouped by member, not by claim id."""
    columns = output_schema.names
    purges = claim_purge_days(rows, attributes, columns).groupBy("ClaimID").agg(
        F.collect_list("purge_day").alias("purges")
    )

    def snapshots(pdf):
        return member_snapshots(pdf, columns)

    return (
        rows.where(F.col("MemberID").isNotNull())
        .join(purges, "ClaimID", "left")
        .groupBy("ClaimID", "MemberID").applyInPandas(snapshots, SNAPSHOT_SCHEMA)
    )
