"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

A fingerprint bit is the majority of that bit over the hashes of a document's
word shingles. Equal fingerprints collapse first, so a text that a third of all
documents copy is one row from there on. Different fingerprints meet at anchors:
the words of a code that covers all 64-bit values. Two fingerprints at most two
bits apart have a value between them that is at most one bit from either, and
that value has an anchor within the covering radius. So each fingerprint goes to
every anchor within the radius plus its half of the threshold, and is compared
there only with what else came to that anchor.

The code is a product of four perfect codes (Golay 23, Golay 23, Hamming 15 and
Hamming 3 bits long): 2**36 anchors, about 17 of them for each fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.texts import bound_batches, pack_words, slices
from claimwise.operators.graph import connected_components
from claimwise.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
_CHUNK = 1 << 18
GOLAY_POLYNOMIAL = 0b101011100011


def _simhash(texts: list[str | None], shingle: int) -> np.ndarray:
    split = [(text or "").encode().lower().split() for text in texts]  # bytes: only A-Z change
    words = pack_words(split)
    data, last = words.data.tobytes(), len(words.row) - 1
    at = np.arange(len(words.row))
    until = np.minimum(at + shingle - 1, last)
    short = np.diff(words.first)[words.row] < shingle
    whole = (words.row[at] == words.row[until]) & (at + shingle - 1 <= last) & ~short
    until = np.where(short, words.first[words.row + 1] - 1, until)
    taken = np.flatnonzero(whole | (short & (at == words.first[words.row])))
    row, begin, end = words.row[taken], words.start[taken], words.end[until[taken]]
    ones, total = np.zeros((len(texts), 64), np.int64), np.bincount(row, minlength=len(texts))
    for k in range(0, len(taken), _CHUNK):
        spans = zip(begin[k : k + _CHUNK].tolist(), end[k : k + _CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(data[b:e], HASH_SEED) for b, e in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        part = row[k : k + _CHUNK]
        heads = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        ones[part[heads]] += np.add.reduceat(bits, heads, axis=0, dtype=np.int32)
    set_bits = (2 * ones > total[:, None]).astype(np.uint8)
    return np.packbits(set_bits, axis=1, bitorder="little").view("<i8").ravel()


def fingerprint(text: str, shingle: int = SHINGLE_WORDS):
    """Column with the SimHash of a text column, as a long.

    Shingles are runs of ``shingle`` words with A-Z in lower case, repeats included;
    a shorter text is one shingle, and one without words (or NULL) has fingerprint 0.
    """

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series(
                np.concatenate([np.zeros(0, np.int64), *(_simhash(texts[a:b], shingle) for a, b in slices(texts))])
            )

    return hashed(F.col(text))


@lru_cache(maxsize=1)
def _anchor_code() -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each perfect code: its first bit, the syndrome of each bit, and by syndrome the
    error within the radius and the errors one beyond it (padded with -1)."""

    def remainder(power: int) -> int:
        value = 1
        for _ in range(power):
            value <<= 1
            value ^= GOLAY_POLYNOMIAL if value >> 11 else 0
        return value

    golay = [remainder(i) for i in range(23)]
    parts, first = [], 0
    for columns, radius in ((golay, 3), (golay, 3), (range(1, 16), 1), (range(1, 4), 1)):
        near: dict[int, int] = {}
        far: dict[int, list[int]] = {}
        for weight in range(radius + 2):
            for bits in combinations(range(len(columns)), weight):
                syndrome = 0
                for b in bits:
                    syndrome ^= columns[b]
                error = sum(1 << b for b in bits)
                if weight <= radius:
                    near[syndrome] = error
                else:
                    far.setdefault(syndrome, []).append(error)
        beyond = np.full((len(near), max(map(len, far.values()))), -1, np.int64)
        for syndrome, errors in far.items():
            beyond[syndrome, : len(errors)] = errors
        parts.append((first, np.array(columns), np.array([near[s] for s in range(len(near))]), beyond))
        first += len(columns)
    return parts


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor within the covering radius plus one bit of some fingerprints (uint64),
    and the fingerprint's place in ``prints``."""
    nearest, syndromes = prints.copy(), []
    for first, columns, near, _ in _anchor_code():
        syndrome = np.zeros(len(prints), np.int64)
        for i, column in enumerate(columns):
            syndrome ^= np.where(prints >> np.uint64(first + i) & np.uint64(1), column, 0)
        nearest ^= near[syndrome].astype(np.uint64) << np.uint64(first)
        syndromes.append(syndrome)
    found, owner = [nearest], [np.arange(len(prints))]
    for (first, _, near, beyond), syndrome in zip(_anchor_code(), syndromes):
        who, which = np.nonzero(beyond[syndrome] >= 0)
        moved = near[syndrome[who]] ^ beyond[syndrome[who], which]
        found.append(nearest[who] ^ moved.astype(np.uint64) << np.uint64(first))
        owner.append(who)
    return np.concatenate(found), np.concatenate(owner)


def star_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join what is connected among some fingerprints: each to the first of its group."""
    links, rest = [], np.unique(prints)
    while len(rest) > 1:
        head, queue, rest = rest[0], [rest[0]], rest[1:]
        while queue and len(rest):
            close = np.bitwise_count(rest ^ queue.pop()) <= max_bits
            links += [(int(x), int(head)) for x in rest[close]]
            queue += list(rest[close])
            rest = rest[~close]
    return links


def fingerprint_groups(prints: DataFrame, column: str, max_bits: int = MAX_BITS) -> DataFrame:
    """Each distinct fingerprint with the group of those reachable in steps of ``max_bits`` bits.

    Returns ``column`` and ``group``. An anchor gets distinct fingerprints only,
    each compared with all others there, so no link is lost however many come.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the anchors cover thresholds of up to two bits")

    @F.pandas_udf("array<struct<anchor:long>>")
    def around(batch: pd.Series) -> pd.Series:
        found, owner = anchors(batch.to_numpy(np.int64).view(np.uint64))
        order = np.argsort(owner, kind="stable")
        parts = np.split(found.view(np.int64)[order], np.cumsum(np.bincount(owner, minlength=len(batch)))[:-1])
        return pd.Series([[{"anchor": x} for x in part.tolist()] for part in parts])

    @F.pandas_udf("array<struct<src:long,dst:long>>")
    def linked(batch: pd.Series) -> pd.Series:
        groups = (star_links(np.asarray(x, np.int64), max_bits) for x in batch)
        return pd.Series([[{"src": a, "dst": b} for a, b in links] for links in groups])

    nodes = prints.select(F.col(column).alias("id")).distinct()
    met = nodes.select("id", F.inline(around("id"))).groupBy("anchor").agg(F.collect_list("id").alias("ids"))
    edges = met.where(F.size("ids") > 1).select(F.inline(linked("ids")))
    return connected_components(nodes, edges).select(F.col("id").alias(column), F.col("component").alias("group"))


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle: int, max_bits: int) -> DataFrame:
    """Each document's id, ``text_key`` (a hash of its text), fingerprint and group."""
    ensure_checkpoint_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    signed = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"),
        fingerprint(text, shingle).alias("fingerprint"),
    ).checkpoint()
    classes = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = classes.join(fingerprint_groups(signed, "fingerprint", max_bits), "fingerprint")
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return signed.join(grouped.join(smallest, "group").select("fingerprint", "component_id"), "fingerprint")


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id among all documents reachable over links of
    at most ``max_bits`` differing bits, itself included. Repeated rows stay repeated.
    A NULL id is never chosen; a group without any other id has component NULL.
    """
    return _grouped(docs, doc_id, text, shingle, max_bits).select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays.

    Of repeated rows with that id one stays. Rows without an id cannot be chosen
    between and all stay. Columns are those of ``docs``.
    """
    chosen = (
        _grouped(docs, doc_id, text, shingle, max_bits)
        .where(F.col("doc_id") == F.col("component_id"))
        .groupBy(F.col("doc_id").alias("_chosen_id"), "fingerprint")
        .agg(F.min("text_key").alias("_chosen_key"))
    )
    named = docs.where(F.col(doc_id).isNotNull()).withColumn("_key", F.xxhash64(text))
    kept = named.join(
        chosen, (named[doc_id] == chosen["_chosen_id"]) & (named["_key"] == chosen["_chosen_key"]), "left_semi"
    ).dropDuplicates([doc_id, "_key"])
    return kept.drop("_key").unionByName(docs.where(F.col(doc_id).isNull()))
