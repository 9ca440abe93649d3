"""Mix documents of several sources so that each source has its share of the words.

A source's documents are dealt into blocks by a hash, which also puts the blocks in
random order. The mix takes whole blocks: as many full passes over the source as its
target holds, then blocks in order that still fit what is left of the target. One or two
blocks are swapped where that ends far from the target. The blocks taken are shared among output shards by a tree of multivariate hypergeometric draws, so every
shard gets its exact number of blocks and each source is spread as by a full shuffle.

The driver sees one row for each source, not documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SHARD_WORDS = 4_000_000
MOST_QUOTAS = 1 << 22  # shards times sources, which the driver holds
BLOCKS = 1 << 16
LEAST_BLOCKS = 1 << 10
CLOSE = 0.001  # a miss of the target, as a share of it, that needs no swap


def word_count(text: str):
    """Number of runs of characters other than ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share the sum of sizes by weight, none above ``most`` times its size; the excess is shared again."""
    limit, weight = most * np.array(sizes, float), np.array(weights, float)
    target, open_ = np.zeros(len(sizes)), weight > 0
    while open_.any():
        level = (sum(sizes) - target[~open_].sum()) * weight / weight[open_].sum()
        above = open_ & (level > limit)
        if not above.any():
            target[open_] = level[open_]
            break
        target[above] = limit[above]
        open_ &= ~above
    return target.tolist()


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many blocks of each source (columns) each shard (rows) gets."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    part = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate((split_quotas(part, left, rng), split_quotas(quotas - part, shards - left, rng)))


def fill_target(sizes: np.ndarray, target: float) -> np.ndarray:
    """Which blocks to take so that their sizes add up to nearly ``target``.

    Blocks are taken in order, without those too large for what is left. Where that misses
    the target, blocks are left out in the same way, from the end. If that misses it too, up
    to two times the swap of a taken block for another that comes nearest is made.
    """

    def fill(order: range, room: float) -> np.ndarray:
        taken = np.zeros(len(sizes), bool)
        for k in order:
            if size[k] <= room:
                taken[k] = True
                room -= size[k]
        return taken

    def missing(taken: np.ndarray) -> float:
        return target - float(sizes[taken].sum())

    size = sizes.tolist()
    taken = fill(range(len(size)), target)
    if abs(missing(taken)) > CLOSE * target:
        taken = min(taken, ~fill(range(len(size) - 1, -1, -1), sum(size) - target), key=lambda x: abs(missing(x)))
    room = missing(taken)
    for _ in range(2):
        if abs(room) <= CLOSE * target:
            break
        inside, outside = (np.append(np.flatnonzero(x), -1) for x in (taken, ~taken))  # the last is no block
        out, come = (np.where(x < 0, 0, sizes[x]) for x in (inside, outside))
        order = np.argsort(come, kind="stable")
        after = np.searchsorted(come[order], out + room)
        nearest = np.stack([order[np.clip(after - k, 0, len(order) - 1)] for k in (0, 1)])
        miss = np.abs(room + out - come[nearest])
        side, k = np.unravel_index(miss.argmin(), miss.shape)
        if miss[side, k] >= abs(room):
            break
        room += out[k] - come[nearest[side, k]]
        for block, state in ((inside[k], False), (outside[nearest[side, k]], True)):
            if block >= 0:
                taken[block] = state
    return taken


def plan_mix(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    shards: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """The documents with ``size`` (words), ``source_size``, ``target`` (words of the source in the
    mix), ``times`` (how often the mix takes the document) and ``shards`` (the shard of each time).

    These replace columns of that name. Sources in order of their names, NULL last, have
    the weights in turn. No document is taken more than ``max_repeats`` times. The number of
    shards grows with the mix unless given. The same rows give the same mix on every run.
    """
    spark = docs.sparkSession
    sized = docs.withColumns({"size": word_count(text), "_source": F.col(source)})
    narrow = sized.select("_source", "size", F.xxhash64(F.lit(seed), F.col(doc_id), "size").alias("_place"))
    dealt = narrow.select("_source", "size", F.pmod("_place", F.lit(BLOCKS)).alias("_slot"))
    slots = dealt.groupBy("_source", "_slot").agg(F.sum("size").alias("size")).checkpoint()
    totals = sorted(
        ((x._source, int(x.size_)) for x in slots.groupBy("_source").agg(F.sum("size").alias("size_")).collect()),
        key=lambda x: (x[0] is None, x[0] or ""),
    )
    targets = share_targets([n for _, n in totals], [weights[k % len(weights)] for k in range(len(totals))], max_repeats)
    whole = sum(n for _, n in totals)
    sources = spark.createDataFrame(
        [
            (name, n, target, max(LEAST_BLOCKS, 1 << int(BLOCKS * n / whole).bit_length()) if whole else LEAST_BLOCKS)
            for (name, n), target in zip(totals, targets)
        ],
        "_name string, source_size long, target double, _blocks long",
    )
    sources = sources.withColumns({
        "_blocks": F.least("_blocks", F.lit(BLOCKS)),
        "_passes": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0),
    })
    blocks = (
        slots.join(sources, F.col("_source").eqNullSafe(F.col("_name")))
        .groupBy("_name", "_passes", "target", "source_size", "_blocks", F.pmod("_slot", "_blocks").alias("_block"))
        .agg(F.sum("size").alias("size"))
    )

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        """The blocks of a source's last, partial pass: a bit for each, in words of 64, and how many come before each word."""
        rows, one = rows.sort_values("_block"), rows.iloc[0]
        taken = fill_target(rows["size"].to_numpy(), one["target"] - one["_passes"] * one["source_size"])
        # Blocks without documents come along in proportion, so that shards of as many blocks hold as many documents.
        bits = (np.arange(one["_blocks"]) < taken.mean() * one["_blocks"]).astype(np.uint8)
        bits[rows["_block"].to_numpy()] = taken
        ends = bits.reshape(-1, 64).sum(axis=1, dtype=np.int64).cumsum()
        out = rows[["_name", "_passes", "target", "source_size", "_blocks"]].head(1)
        return out.assign(
            _taken=[np.packbits(bits, bitorder="little").view("<i8")], _before=[np.append(0, ends)],
        )

    chosen_schema = (
        "_name string, _passes long, target double, source_size long, _blocks long, _taken array<long>, _before array<long>"
    )
    cuts = blocks.groupBy("_name").applyInPandas(choose, chosen_schema)
    plan = sorted(cuts.collect(), key=lambda x: (x._name is None, x._name or ""))
    quotas = np.array([x._passes * x._blocks + x._before[-1] for x in plan], np.int64)
    shards = shards or max(1, min(-(-int(sum(targets)) // SHARD_WORDS), MOST_QUOTAS // max(1, len(plan))))
    split = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(seed)), axis=0) if plan else None
    bounds = {x._name: split[:, k] for k, x in enumerate(plan)}
    chosen = spark.createDataFrame(plan, chosen_schema)

    @F.pandas_udf("array<int>")
    def shard_of(sources: pd.Series, places: pd.Series) -> pd.Series:
        found = [None if x is None else np.searchsorted(bounds[name], x, "right") for name, x in zip(sources, places)]
        return pd.Series(found, dtype=object)

    block = F.pmod(F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), "size"), F.lit(BLOCKS)), "_blocks")
    # The taken blocks of a word up to the block's own, which is the last of them if it is taken.
    upto = F.expr("shiftleft(_taken[int(_block div 64)], 63 - int(_block % 64))")
    own = [c for c in sized.columns if c not in ("source_size", "target", "times", "shards")]
    taken = (
        sized.select(*own)
        .join(chosen, F.col("_source").eqNullSafe(F.col("_name")), "left")
        .withColumn("_block", block)
        .withColumn("_place", F.expr("_before[int(_block div 64)] - 1") + F.bit_count(upto))
        .withColumn("times", F.col("_passes") + F.when(upto < 0, 1).otherwise(0))
    )
    places = F.expr("transform(sequence(0L, times - 1, 1L), p -> p * _blocks + if(p = _passes, _place, _block))")
    dealt = shard_of("_name", F.when(F.col("times") > 0, places))
    return taken.withColumn("shards", dealt).drop(
        "_source", "_name", "_passes", "_blocks", "_taken", "_before", "_block", "_place"
    )


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", seed: int = 0, **options) -> DataFrame:
    """The mixed documents, as often as the mix takes them, in shards and shuffled within each.

    Takes the options of ``plan_mix``; columns are those of ``docs``.
    """
    planned = plan_mix(docs.select(F.struct("*").alias("_row"), "*"), doc_id, seed=seed, **options)
    rows = planned.where(F.col("times") > 0).select("_row", F.posexplode("shards").alias("_time", "_shard"))
    order = F.xxhash64(F.lit(seed + 1), f"_row.{doc_id}", "_time")
    return rows.repartition("_shard").sortWithinPartitions("_shard", order).select("_row.*")
