"""The state after applying every delivery in date order, computed in one pass.

Applying daily deliveries one at a time (a MERGE per day) costs one full join of
the table per day. Because every change here is keyed, the result after all
days is a function of each key's own deliveries, so it can be computed at once
with window functions and aggregates partitioned by the key: one shuffle for
any number of days. The incremental operators in
:mod:`claimwise.operators.changes` give the same result day by day; the tests
check the two against each other.

Rows whose key is NULL never match anything. They bypass the keyed windows
entirely, so a pile of NULL keys never lands in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.session import ensure_checkpoint_dir

FIRST = "_first_delivery"
LAST = "_last_delivery"


def all_present(columns: list[str]) -> Column:
    """True when every listed column is non-NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def guard(condition: Column, message: str) -> Column:
    """A filter term that is TRUE, or fails the query on a row where ``condition`` holds.

    Placed in a filter (not a projection) so column pruning cannot drop it.
    """
    return F.when(condition, F.raise_error(F.lit(message)).cast("boolean")).otherwise(F.lit(True))


def fold_upserts(
    deliveries: DataFrame,
    keys: list[str],
    attributes: list[str],
    delivery_col: str = "DeliveryDate",
    cluster_by: list[str] | None = None,
    ambiguity_message: str = "ambiguous upsert: several delivered rows match one existing row",
) -> DataFrame:
    """Final rows of an upsert applied once per delivery date, in date order.

    Semantics of one delivery: a row whose keys (all non-NULL) equal those of
    existing rows overwrites their ``attributes`` (NULLs included); every other
    delivered row is inserted, repeats included. Several delivered rows matching
    an existing row fail the query.

    Closed form per key: the rows of its first delivery are the inserted rows;
    if the key is delivered again later, each later delivery holds exactly one
    row (otherwise the guard fails the query) and the last one's values win.

    Returns ``keys + attributes`` plus ``_first_delivery`` (insert date) and
    ``_last_delivery`` (date of the last update, equal to the insert date when
    never updated). Rows with a NULL in ``cluster_by`` (default: the keys) can
    never match; they skip the shuffle and are inserted as delivered.
    """
    d = F.col(delivery_col)
    cluster_by = cluster_by or keys
    columns = list(dict.fromkeys(keys + attributes))
    bypass = deliveries.where(~all_present(cluster_by)).select(
        *columns, d.alias(FIRST), d.alias(LAST)
    )
    keyed = fold_upserts_clustered(
        deliveries.where(all_present(cluster_by)),
        keys, attributes, delivery_col, cluster_by, ambiguity_message,
    )
    return keyed.unionByName(bypass)


def fold_upserts_clustered(
    deliveries: DataFrame,
    keys: list[str],
    attributes: list[str],
    delivery_col: str = "DeliveryDate",
    cluster_by: list[str] | None = None,
    ambiguity_message: str = "ambiguous upsert: several delivered rows match one existing row",
    carry: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """:func:`fold_upserts` for rows whose ``cluster_by`` columns are all present.

    The rows are hash-partitioned on ``cluster_by`` (a prefix of ``keys``) once,
    and the result keeps that partitioning, so later steps keyed on the same
    columns (windows, aggregates, joins) add no shuffle. ``partitions`` sets their
    number, by default the session's. ``carry`` columns are
    kept from the inserted row and never overwritten (for instance the stored
    columns of existing rows when a state is folded together with new
    deliveries, the state being the earliest delivery).
    """
    d = F.col(delivery_col)
    cluster_by = cluster_by or keys
    carry = carry or []
    columns = list(dict.fromkeys(keys + attributes + carry))
    keyed = deliveries.repartition(partitions, *cluster_by) if partitions else deliveries.repartition(*cluster_by)

    matchable = all_present(keys)
    per_key = Window.partitionBy(*keys)
    per_day = Window.partitionBy(*keys, delivery_col)
    staged = keyed.select(
        *columns,
        d,
        matchable.alias("_matchable"),
        F.min(d).over(per_key).alias("_key_first"),
        F.max(d).over(per_key).alias("_key_last"),
        F.count(F.lit(1)).over(per_day).alias("_rows_that_day"),
        # One column each, so that a query carries only the attributes it reads.
        *[F.max_by(a, d).over(per_key).alias(f"_latest_{a}") for a in attributes],
    )
    m = F.col("_matchable")
    repeat_match = m & (d > F.col("_key_first")) & (F.col("_rows_that_day") > 1)
    kept = staged.where(guard(repeat_match, ambiguity_message) & (~m | (d == F.col("_key_first"))))
    updated = m & (F.col("_key_last") > F.col("_key_first"))
    return kept.select(
        *[F.col(k) for k in keys],
        *[
            F.when(updated, F.col(f"_latest_{a}")).otherwise(F.col(a)).alias(a)
            for a in attributes
            if a not in keys
        ],
        *[F.col(c) for c in carry],
        F.when(m, F.col("_key_first")).otherwise(d).alias(FIRST),
        F.when(m, F.col("_key_last")).otherwise(d).alias(LAST),
    )


def latest_delivery_rows(
    deliveries: DataFrame, key: str, delivery_col: str = "DeliveryDate"
) -> DataFrame:
    """Rows that survive keyed replacement applied once per delivery date.

    One delivery deletes every row of each non-NULL key it contains and inserts
    its own rows, so a key ends up with exactly the rows of the last delivery
    that carried it. Rows with a NULL key are never deleted: all of them stay.
    """
    d = F.col(delivery_col)
    keyed = deliveries.where(F.col(key).isNotNull())
    last = keyed.select(
        "*", F.max(d).over(Window.partitionBy(key)).alias("_key_last")
    ).where(d == F.col("_key_last")).drop("_key_last")
    return last.unionByName(deliveries.where(F.col(key).isNull()))


def number_rows(df: DataFrame, partition_by: list[str], order_by: list[Column], name: str) -> DataFrame:
    """Number rows from 1 within each partition, in the given order (NULLs first)."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def fold_line_upserts(
    lines: DataFrame,
    keys: list[str],
    value: str,
    delivery_col: str = "DeliveryDate",
) -> DataFrame:
    """Final rows of a line upsert applied once per delivery, never deleting.

    A line whose keys (all non-NULL) equal an existing line's updates its value;
    any other line is inserted. Keys are unique within one delivery (the line
    number restarts per claim and delivery), so each key folds to one row: the
    row of its last delivery, inserted on its first. Lines with a NULL key are
    all inserted. One pass of windows: an input already partitioned on a
    prefix of ``keys`` is not shuffled again. Returns ``keys + [value]`` plus
    ``_first_delivery`` and ``_last_delivery``.
    """
    d = F.col(delivery_col)
    per_key = Window.partitionBy(*keys)
    staged = lines.select(
        *keys, value, d,
        all_present(keys).alias("_matchable"),
        F.min(d).over(per_key).alias("_key_first"),
        F.max(d).over(per_key).alias("_key_last"),
    )
    m = F.col("_matchable")
    return staged.where(~m | (d == F.col("_key_last"))).select(
        *keys, value,
        F.when(m, F.col("_key_first")).otherwise(d).alias(FIRST),
        F.when(m, F.col("_key_last")).otherwise(d).alias(LAST),
    )


def number_rows_distributed(df: DataFrame, group: str, order_by: list[Column], name: str) -> DataFrame:
    """:func:`number_rows` for groups that may be too large for one task.

    The rows are range-partitioned by ``(group, order_by)`` (Spark samples
    the keys, so one huge group spreads over many tasks), each row gets its
    position in its partition, and a partition's rows of a group are offset by
    the group's row count in the partitions before it. The offsets come from
    one row per (partition, group), a table bounded by the partition count
    times the groups per partition, never by the group size. The placed rows
    are stored once in the shared folder: range bounds are drawn anew by each
    run of a plan, so offsets and rows must not come from two of them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = df.repartitionByRange(F.col(group), *order_by).sortWithinPartitions(F.col(group), *order_by)
    idx = F.monotonically_increasing_id()
    staged = sorted_rows.select(
        "*", F.spark_partition_id().alias("_part"), (idx.bitwiseAND(F.lit((1 << 33) - 1))).alias("_pos_in_part")
    ).checkpoint()
    starts = staged.groupBy("_part", group).agg(
        F.min("_pos_in_part").alias("_first_pos"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.select(
        "_part", group, "_first_pos", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    numbered = staged.join(offsets, ["_part", group])
    return numbered.withColumn(
        name, (F.col("_offset") + F.col("_pos_in_part") - F.col("_first_pos") + 1).cast("int")
    ).drop("_part", "_pos_in_part", "_first_pos", "_offset")


def hot_keys(df: DataFrame, key: str, min_rows: int, seed: int = 7) -> list:
    """Keys that probably hold at least ``min_rows`` rows, found from a small sample.

    About 20 sampled rows are expected from a key at the threshold, so a
    third of all rows under one key is always caught; a missed key only takes
    the ordinary path, which gives the same result. The list holds at most
    (rows / min_rows) keys.
    """
    fraction = min(1.0, 20.0 / max(min_rows, 1))
    sampled = df.where(F.col(key).isNotNull()).select(key)
    if fraction < 1.0:
        sampled = sampled.sample(withReplacement=False, fraction=fraction, seed=seed)
    floor = max(1.0, min_rows * fraction / 2)
    counts = sampled.groupBy(key).count().where(F.col("count") >= floor)
    return [r[0] for r in counts.collect()]


def fold_upserts_aggregated(
    deliveries: DataFrame,
    keys: list[str],
    attributes: list[str],
    delivery_col: str = "DeliveryDate",
    ambiguity_message: str = "ambiguous upsert: several delivered rows match one existing row",
) -> DataFrame:
    """:func:`fold_upserts` for keys too large for one task.

    Per-key facts (first and last delivery, the last delivery's values, rows
    per later day) come from aggregates combined map-side, and the
    first-delivery rows are joined back to them; adaptive execution splits
    the skewed side of that join. Same result as the window form.
    """
    d = F.col(delivery_col)
    matchable = all_present(keys)
    keyed = deliveries.where(matchable)
    stats = keyed.groupBy(*keys).agg(
        F.min(d).alias("_key_first"),
        F.max(d).alias("_key_last"),
        F.max_by(F.struct(*attributes), d).alias("_latest"),
    )
    per_day = keyed.groupBy(*keys, delivery_col).agg(F.count(F.lit(1)).alias("_rows_that_day"))
    repeated = (
        per_day.join(stats.select(*keys, "_key_first"), keys)
        .where((F.col(delivery_col) > F.col("_key_first")) & (F.col("_rows_that_day") > 1))
        .select(*keys).distinct().withColumn("_repeated", F.lit(True))
    )
    checked = stats.join(repeated, keys, "left").where(guard(F.col("_repeated").isNotNull(), ambiguity_message))
    first_rows = keyed.join(checked.drop("_repeated"), keys).where(d == F.col("_key_first"))
    updated = F.col("_key_last") > F.col("_key_first")
    folded = first_rows.select(
        *keys,
        *[F.when(updated, F.col("_latest")[a]).otherwise(F.col(a)).alias(a) for a in attributes if a not in keys],
        F.col("_key_first").alias(FIRST),
        F.col("_key_last").alias(LAST),
    )
    loose = deliveries.where(~matchable).select(
        *keys, *[a for a in attributes if a not in keys], d.alias(FIRST), d.alias(LAST)
    )
    return folded.unionByName(loose)
