"""Find stretches of text that repeat a passage over and over, and keep one copy of each.

A run is a stretch of words with a period: words that far apart are the same, and no
neighbouring word goes on with it. The end of every run shows in the suffix array: the
last two copies of the period stand at suffixes that share exactly one period of words,
so they part at an interval of that depth. For each such interval only the suffixes of
its smaller side look for their partner one period before or behind them, by its rank;
the squares found are then rotated to the left as far as the period goes.

Runs repeat long stretches of words. Only stretches whose hashes recur in their own text
enter the suffix array, so ordinary prose costs one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.texts import Words, bound_batches, covered, pack_words, run_hashes, slices

MIN_LENGTH = 24
MIN_COPIES = 3
_PAIRS = 1 << 20  # suffixes compared at once


class Runs(NamedTuple):
    """Runs of words: where each starts, its length and its smallest period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _prefix_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... words the rank of what stands at each place, until all ranks differ."""
    ranks = [np.unique(codes, return_inverse=True)[1].astype(np.int32)]
    size = 1
    while ranks[-1].max() + 1 < len(codes):
        behind = np.zeros(len(codes), np.int64)
        behind[:-size] = ranks[-1][size:] + 1
        ranks.append(np.unique(ranks[-1] * np.int64(len(codes) + 1) + behind, return_inverse=True)[1].astype(np.int32))
        size *= 2
    return ranks


def _intervals(shared: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each place in the suffix array the range of suffixes that share as much as it does with the one before."""
    left, right, open_ = [0] * len(shared), [len(shared)] * len(shared), [0]
    for k in range(1, len(shared)):
        depth = shared[k]
        while len(open_) > 1 and shared[open_[-1]] >= depth:
            right[open_.pop()] = k
        left[k] = open_[-1]
        open_.append(k)
    return np.array(left), np.array(right)


def _squares(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square whose period ends with it."""
    place = ranks[-1]
    suffix = np.argsort(place)
    shared = np.zeros(len(suffix), np.int64)
    a, b = suffix[:-1], suffix[1:]
    for k in range(len(ranks) - 2, -1, -1):
        at = shared[1:]
        at[ranks[k][a + at] == ranks[k][b + at]] += 1 << k
    left, right = _intervals(shared.tolist())
    split = np.flatnonzero(shared)
    left, right, depth = left[split], right[split], shared[split]
    on_left = split - left <= right - split
    first = np.where(on_left, left, split)
    count = np.where(on_left, split - left, right - split)
    low, high = np.where(on_left, split, left), np.where(on_left, right, split)
    parts = np.searchsorted(np.cumsum(count), np.arange(_PAIRS, count.sum(), _PAIRS)) if len(count) else []
    starts, periods = [], []
    for part in np.split(np.arange(len(split)), parts):
        n = count[part]
        own = np.repeat(part, n)
        i = suffix[np.repeat(first[part] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        for begin, partner in ((i, i + depth[own]), (i - depth[own], i - depth[own])):
            rank = place[np.maximum(partner, 0)]
            found = (partner >= 0) & (rank >= low[own]) & (rank < high[own])
            starts.append(begin[found])
            periods.append(depth[own][found])
    return np.concatenate(starts), np.concatenate(periods)


def runs_of_codes(codes: np.ndarray, min_length: int = MIN_LENGTH, min_copies: int = MIN_COPIES) -> Runs:
    """The runs in an array of numbers whose last number is unlike all others, by start and period."""
    ranks = _prefix_ranks(codes)
    square, period = _squares(ranks)
    start = square.copy()
    for k in range(len(ranks) - 2, -1, -1):
        before = start - (1 << k)
        same = (before >= 0) & (ranks[k][before] == ranks[k][before + period])
        start[same] = before[same]
    length = square + 2 * period - start
    long = length >= np.maximum(min_length, min_copies * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))  # multiples of a period give the same stretch
    start, length, period = start[order], length[order], period[order]
    fresh = np.ones(len(start), bool)
    fresh[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    found = Runs(start[fresh], length[fresh], period[fresh])
    order = np.lexsort((found.period, found.start))
    return Runs(*(x[order] for x in found))


def runs_of_words(words: Words, min_length: int = MIN_LENGTH, min_copies: int = MIN_COPIES) -> Runs:
    """The runs within each text, by start in all words."""
    nothing = Runs(*(np.zeros(0, np.int64) for _ in Runs._fields))
    size = min_length - min_length // min_copies  # a run recurs one period further on, but for one period
    keys, at = run_hashes(words, size, 2)
    if not len(at):
        return nothing
    order = np.lexsort((at, keys))
    same = (keys[order][1:] == keys[order][:-1]) & (words.row[at[order]][1:] == words.row[at[order]][:-1])
    again = order[np.append(same, False) | np.append(False, same)]
    if not len(again):
        return nothing
    kept = np.flatnonzero(covered(at[again], size, len(words.row)))
    breaks = np.flatnonzero((np.diff(kept) > 1) | (np.diff(words.row[kept]) > 0)) + 1
    breaks = np.append(breaks, len(kept))
    codes = np.unique(run_hashes(words, 1, 3)[0][kept], return_inverse=True)[1]
    codes = np.insert(codes, breaks, len(codes) + np.arange(len(breaks)))  # a mark of its own ends each stretch
    found = runs_of_codes(codes, min_length, min_copies)
    origin = np.insert(kept, breaks, -1)
    return found._replace(start=origin[found.start])


def collapse_runs(
    docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_copies: int = MIN_COPIES
) -> DataFrame:
    """The documents with ``runs`` and ``collapsed_text``; these replace columns of that name.

    ``runs`` lists ``start`` (a word's number, from 0), ``length`` and ``period`` of every
    run of at least ``min_length`` words and ``min_copies`` periods, by start, then period.
    ``collapsed_text`` is the text without the words that any run repeats after its first
    period, the kept words joined by single spaces, or the text as it came if it has no run.
    A NULL or empty text has no runs. Every row is judged by itself, so repeated rows agree.
    """

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [x or "" for x in batch]
            runs, collapsed = [[] for _ in texts], [None] * len(texts)
            for a, b in slices(texts):
                split = [x.encode().split() for x in texts[a:b]]
                words = pack_words(split)
                got = runs_of_words(words, min_length, min_copies)
                if not len(got.start):
                    continue
                edges = np.zeros(len(words.row) + 1, np.int64)
                np.add.at(edges, got.start + got.period, 1)
                np.add.at(edges, got.start + got.length, -1)
                dropped = np.cumsum(edges) > 0
                row = words.row[got.start]
                for k, *run in zip(row.tolist(), (got.start - words.first[row]).tolist(), *(x.tolist() for x in got[1:])):
                    runs[a + k].append(dict(zip(Runs._fields, run)))
                for k in set(row.tolist()):
                    kept = np.flatnonzero(~dropped[words.first[k] : words.first[k + 1]])
                    collapsed[a + k] = b" ".join([split[k][i] for i in kept]).decode()
            yield pd.DataFrame({"runs": runs, "collapsed": collapsed})

    bound_batches(docs.sparkSession)
    return docs.withColumn("_found", found(F.col(text))).withColumns(
        {"runs": F.col("_found.runs"), "collapsed_text": F.coalesce("_found.collapsed", text)}
    ).drop("_found")


def strongest_run(runs: str):
    """The run with the most copies of its period; of equals the first, then the one with the shorter period."""
    return F.expr(
        f"aggregate({runs}, cast(null as struct<start:long,length:long,period:long>),"
        " (best, x) -> if(best is null or x.length * best.period > best.length * x.period, x, best))"
    )
