"""Row-level changes as pure functions: ``next_state = f(state, delivery)``.

Parquet tables take no MERGE, UPDATE or DELETE, so each statement of a daily
load becomes a DataFrame function over the current state; the caller writes the
result as the next version. None of these knows about claims.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.operators.folds import all_present, guard


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    on_update: dict[str, Column],
    on_insert: dict[str, Column],
    ambiguity_message: str = "ambiguous upsert: several delivered rows match one existing row",
) -> DataFrame:
    """MERGE-style upsert of ``source`` into ``target`` on ``keys``.

    * matched (keys all non-NULL and equal): the columns in ``on_update`` take
      the given expressions; every other target column is kept;
    * source-only rows are inserted with the ``on_insert`` expressions;
    * target-only rows stay unchanged;
    * several source rows matching one target row fail the query.

    Expressions refer to source columns as ``src.<name>`` and target columns as
    ``tgt.<name>``. A full outer join with a presence marker on each side picks
    the branch, so an update to NULL is not mistaken for a missing row and
    NULL-key rows are never matched.
    """
    tgt_cols = target.columns
    t = target.select(*[F.col(c).alias(f"tgt.{c}") for c in tgt_cols]).withColumn("_in_t", F.lit(True))
    s = source.select(*[F.col(c).alias(f"src.{c}") for c in source.columns]).withColumn("_in_s", F.lit(True))
    t_keyed = all_present([f"`tgt.{k}`" for k in keys])
    s_keyed = all_present([f"`src.{k}`" for k in keys])

    matchable_t = t.where(t_keyed)
    matchable_s = s.where(s_keyed).withColumn(
        "_src_rows", F.count(F.lit(1)).over(_window([f"`src.{k}`" for k in keys]))
    )
    cond = [F.col(f"`tgt.{k}`") == F.col(f"`src.{k}`") for k in keys]
    joined = matchable_t.join(matchable_s, on=_and(cond), how="full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    joined = joined.where(guard(in_t & in_s & (F.col("_src_rows") > 1), ambiguity_message))

    def resolve(expr_map: dict[str, Column], c: str) -> Column:
        return expr_map[c] if c in expr_map else F.col(f"`tgt.{c}`")

    matched_or_kept = joined.where(in_t).select(
        *[
            F.when(in_s, resolve(on_update, c)).otherwise(F.col(f"`tgt.{c}`")).alias(c)
            for c in tgt_cols
        ]
    )
    inserted = joined.where(~in_t).select(*[on_insert[c].alias(c) for c in tgt_cols])
    loose_t = t.where(~t_keyed).select(*[F.col(f"`tgt.{c}`").alias(c) for c in tgt_cols])
    loose_s = s.where(~s_keyed).select(*[on_insert[c].alias(c) for c in tgt_cols])
    return matched_or_kept.unionByName(inserted).unionByName(loose_t).unionByName(loose_s)


def src(name: str) -> Column:
    """A source column inside :func:`upsert` expressions."""
    return F.col(f"`src.{name}`")


def tgt(name: str) -> Column:
    """A target column inside :func:`upsert` expressions."""
    return F.col(f"`tgt.{name}`")


def replace_by_key(target: DataFrame, rows: DataFrame, scope: DataFrame, key: str) -> DataFrame:
    """Delete every target row whose ``key`` occurs in ``scope``, then add ``rows``.

    ``scope`` is the unexploded delivery, so a delivered parent with an empty
    list still clears its children. NULL keys in the scope delete nothing.
    """
    delivered = scope.where(F.col(key).isNotNull()).select(key).distinct()
    return target.join(delivered, key, "left_anti").unionByName(rows.select(*target.columns))


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns where ``condition`` is true; false or NULL leaves the row alone."""
    cond = F.coalesce(condition, F.lit(False))
    return df.select(
        *[
            F.when(cond, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
            for c in df.columns
        ]
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where ``condition`` is true; NULL keeps the row."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def purge_duplicates(df: DataFrame, keys: list[str], purge_by: str) -> DataFrame:
    """Remove every row sharing ``purge_by`` with a group duplicated on ``keys``.

    Groups compare NULL equal to NULL; ``purge_by`` must be one of ``keys``.
    Rows with a NULL ``purge_by`` mark nothing and are kept without entering
    the windows, so they never pile up in one task.
    """
    by = F.col(purge_by)
    kept = purge_duplicates_keyed(df.where(by.isNotNull()), keys, purge_by)
    return kept.unionByName(df.where(by.isNull()))


def purge_duplicates_keyed(df: DataFrame, keys: list[str], purge_by: str) -> DataFrame:
    """:func:`purge_duplicates` for rows whose ``purge_by`` is never NULL.

    Both windows are partitioned on ``purge_by`` (a member of ``keys``), so an
    input already hash-partitioned on it is not shuffled again.
    """
    group_rows = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    marked = df.withColumn("_group_rows", group_rows).withColumn(
        "_purge", F.max(F.col("_group_rows") > 1).over(Window.partitionBy(purge_by))
    )
    return marked.where(~F.col("_purge")).select(*df.columns)


def _window(cols: list[str]) -> Window:
    return Window.partitionBy(*cols)


def _and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def extend_history(
    history: DataFrame, delivery: DataFrame, keys: list[str], as_of, columns: list[str]
) -> DataFrame:
    """Apply one delivery to a type-2 history (``valid_from``, ``valid_to``, ``is_current``).

    Open versions of every key the delivery carries end at ``as_of``; the
    delivery's distinct rows become the key's new open versions from
    ``as_of``. Rows with a NULL key are not versioned.
    """
    day = F.lit(as_of).cast("date")
    delivered = delivery.where(all_present(keys)).select(*columns).distinct()
    touched = delivered.select(*keys).distinct().withColumn("_touched", F.lit(True))
    marked = history.join(touched, keys, "left")
    closing = F.coalesce(F.col("_touched"), F.lit(False)) & F.col("valid_to").isNull()
    kept = marked.select(
        *columns,
        "valid_from",
        F.when(closing, day).otherwise(F.col("valid_to")).alias("valid_to"),
        (F.col("is_current") & ~closing).alias("is_current"),
    )
    new = delivered.select(
        *columns, day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current")
    )
    return kept.unionByName(new)


def purge_duplicates_aggregated(df: DataFrame, keys: list[str], purge_by: str) -> DataFrame:
    """:func:`purge_duplicates` for groups too large for one task.

    The duplicate groups come from an aggregate combined map-side; the rows
    are removed by an anti join on ``purge_by`` (a NULL ``purge_by`` marks
    nothing and its rows are kept).
    """
    marked = (
        df.groupBy(*keys).count()
        .where((F.col("count") > 1) & F.col(purge_by).isNotNull())
        .select(purge_by).distinct()
    )
    return df.join(marked, purge_by, "left_anti")
