"""Remove passages that an earlier document already has, word for word.

Each document's text is cut into reference blocks of half a window. Any window
of 13 words that stands in two documents holds a whole block of either, so the
blocks are indexed and probed with every rolling run of the same length. Only
around such hits are whole windows compared, and consecutive repeated windows
make up the maximal repeat that is removed.

Keys travel packed: one row for each bucket of keys and batch of documents holds
arrays, not one row for each word. A bucket gets a share of the distinct keys
that shrinks as ``spark.sql.shuffle.partitions`` grows with the data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.texts import Words, bound_batches, covered, pack_words, return_memory, run_hashes, slices

WINDOW = 13
_BLOCK_SEED, _WINDOW_SEED, _BUCKET_SEED = 1, 2, 3
_SENT_KEYS = 1 << 19
_COMPARED_PARTS = 8


def _split(texts: list[str | None]) -> list[list[bytes]]:
    return [(text or "").encode().split() for text in texts]


def _block_keys(words: Words, block: int) -> tuple[np.ndarray, np.ndarray]:
    """The key of each rolling run of ``block`` words and its first word. Keys have 31 bits,
    as a false hit only costs a comparison."""
    found, at = run_hashes(words, block, _BLOCK_SEED)
    return (found >> np.uint64(33)).astype(np.int32), at


def _buckets(words: Words, at: np.ndarray, size: int, buckets: int) -> np.ndarray:
    """The bucket of each run: that of the smallest hash of few words in it, which the next runs mostly share."""
    few = min(3, size)
    found, start = run_hashes(words, few, _BUCKET_SEED)
    hashes = np.zeros(len(words.row), np.uint64)
    hashes[start] = found
    least = hashes[at]
    for k in range(1, size - few + 1):
        np.minimum(least, hashes[at + k], out=least)
    least *= np.uint64(0xD6E8FEB86659FD93)  # a smallest hash has few high bits
    return ((least >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _packed(parts: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Buckets, ids and keys as one row for each bucket and about ``_SENT_KEYS`` keys."""
    waiting, size = [], 0
    for part in parts:
        if part is not None:
            waiting.append(part)
            size += len(part[0])
        if size >= _SENT_KEYS or (part is None and size):
            bucket, ids, keys = map(np.concatenate, zip(*waiting))
            waiting, size = [], 0
            order = np.argsort(bucket, kind="stable")
            bucket, ids, keys = bucket[order], ids[order], keys[order]
            heads = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
            offsets = pa.array(np.append(heads, len(bucket)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (ids, keys)]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[heads].astype(np.int32)), *lists], ["bucket", "ids", "keys"])


def _heads(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)


def _split_at(values: np.ndarray, heads: np.ndarray) -> list[np.ndarray]:
    return np.split(values, heads[1:]) if len(heads) else []


def _to_groups(ids: np.ndarray, keys: np.ndarray, groups: int) -> pd.DataFrame:
    """Keys packed as one row for each group of documents: its documents, their numbers of keys, and the keys."""
    group = ((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(groups)
    order = np.lexsort((ids, group))
    ids, keys, group = ids[order], keys[order], group[order].astype(np.int32)
    docs, rows = _heads(ids), _heads(group)
    first_doc = np.searchsorted(docs, rows)
    return pd.DataFrame({
        "group": group[rows],
        "ids": _split_at(ids[docs], first_doc),
        "sizes": _split_at(np.diff(np.append(docs, len(ids))), first_doc),
        "keys": _split_at(keys, rows),
    })


def _of_documents(rows: pd.DataFrame) -> pd.DataFrame:
    """Each document of a group with all its keys."""
    ids, sizes, keys = (np.concatenate(rows[c].to_list()) for c in ("ids", "sizes", "keys"))
    ids = np.repeat(ids, sizes)
    order = np.argsort(ids, kind="stable")
    ids, keys = ids[order], keys[order]
    heads = _heads(ids)
    return pd.DataFrame({"_id": ids[heads], "_found": _split_at(keys, heads)})


def _matches(packed: DataFrame, buckets: int, decide: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """For each document the keys that ``decide`` picks where all holders of a key are together.

    A document has keys in many buckets. They come back packed by groups of documents, as
    a row for each document and bucket would mean more rows the more buckets there are.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, keys = np.concatenate(rows["ids"].to_list()), np.concatenate(rows["keys"].to_list())
        part, hit = (keys >> 8) % _COMPARED_PARTS, np.zeros(len(keys), bool)
        for k in range(_COMPARED_PARTS):
            own = np.flatnonzero(part == k)
            hit[own] = decide(ids[own], keys[own])
        out = _to_groups(ids[hit], keys[hit].astype(np.int64), buckets)
        return_memory()
        return out

    placed = packed.repartitionById(buckets, F.col("bucket"))  # one bucket for each task, without collisions
    hits = placed.groupBy("bucket").applyInPandas(
        compare, "group int, ids array<long>, sizes array<long>, keys array<long>"
    )
    return hits.repartitionById(buckets, F.col("group")).groupBy("group").applyInPandas(
        _of_documents, "_id long, _found array<long>"
    )


def _holders(ids: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """An order by key, where each key begins in it, and each key's smallest and largest document."""
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return order, heads, np.minimum.reduceat(ids, heads), np.maximum.reduceat(ids, heads)


def _spread(order: np.ndarray, heads: np.ndarray, of_key: np.ndarray) -> np.ndarray:
    out = np.empty(len(order), of_key.dtype)
    out[order] = np.repeat(of_key, np.diff(np.append(heads, len(order))))
    return out


def _in_several_documents(ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Blocks that another document's rolling runs hit. The lowest bit tells a block from a run."""
    if not len(keys):
        return np.zeros(0, bool)
    order, heads, smallest, largest = _holders(ids, keys >> 1)
    indexed = np.maximum.reduceat(keys[order] & 1, heads) > 0
    return _spread(order, heads, indexed & (smallest != largest))


def _in_earlier_document(ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(0, bool)
    order, heads, smallest, _ = _holders(ids, keys)
    return _spread(order, heads, smallest) < ids


def _judged(docs: DataFrame, doc_id: str, text: str, window: int) -> DataFrame:
    """The documents with a struct ``_kept``: ``kept_text``, ``n_words`` and ``n_removed``."""
    spark = docs.sparkSession
    bound_batches(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    block = (window + 1) // 2

    def slices_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            if "_found" in batch.schema.names:
                batch = batch.filter(pc.is_valid(batch.column("_found")))
            texts, ids = batch.column("_text").to_pylist(), batch.column("_id").to_numpy(zero_copy_only=False)
            for a, b in slices(texts):
                found = batch.column("_found")[a:b].to_pylist() if "_found" in batch.schema.names else None
                yield ids[a:b], pack_words(_split(texts[a:b])), found

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for ids, words, _ in slices_of(batches):
                keys, at = _block_keys(words, block)
                row = words.row[at]
                is_block = (at - words.first[row]) % block == 0
                yield _buckets(words, at, block, buckets), ids[row], keys << 1 | is_block
            yield None

        return _packed(parts())

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for ids, words, hits in slices_of(batches):
                keys, at = _block_keys(words, block)
                hit = np.zeros(len(words.row), bool)
                hit[at] = _member(keys << 1, words.row[at], [np.asarray(x, np.int32) & -2 for x in hits])
                near = np.convolve(hit, np.ones(window - block + 1))[window - block :] > 0 if len(hit) else hit
                found, at = run_hashes(words, window, _WINDOW_SEED)
                found, at = found[near[at]], at[near[at]]
                yield _buckets(words, at, window, buckets), ids[words.row[at]], found.view(np.int64)
            yield None

        return _packed(parts())

    @F.pandas_udf("kept_text string, n_words long, n_removed long")
    def without(text: pd.Series, found: pd.Series) -> pd.DataFrame:
        texts, hits, out = text.tolist(), found.tolist(), []
        for a, b in slices(texts):
            split = _split(texts[a:b])
            words = pack_words(split)
            keys, at = run_hashes(words, window, _WINDOW_SEED)
            starts = at[_member(keys.view(np.int64), words.row[at], [() if x is None else x for x in hits[a:b]])]
            gone = covered(starts, window, len(words.row))
            for k, own in enumerate(split):
                drop = gone[words.first[k] : words.first[k + 1]]
                kept = texts[a + k]
                if drop.any():
                    kept = b" ".join(own[i] for i in np.flatnonzero(~drop)).decode()
                out.append((kept, len(own), int(drop.sum())))
        return pd.DataFrame(out, columns=["kept_text", "n_words", "n_removed"])

    named = docs.withColumnsRenamed({doc_id: "_id", text: "_text"})
    keyed = named.select("_id", "_text").where(F.col("_id").isNotNull())
    hits = _matches(keyed.mapInArrow(blocks, "bucket int, ids array<long>, keys array<int>"), buckets, _in_several_documents)
    # Both joins take whole rows and keep all of them, so Spark shuffles the texts once for the two.
    near_hits = named.join(hits, "_id", "left")
    repeated = _matches(
        near_hits.mapInArrow(windows, "bucket int, ids array<long>, keys array<long>"), buckets, _in_earlier_document
    )
    return (
        named.join(repeated, "_id", "left").withColumn("_kept", without("_text", "_found")).drop("_found")
        .withColumnsRenamed({"_id": doc_id, "_text": text})
    )


def remove_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """The documents with ``kept_text``, ``n_words`` and ``n_removed`` (these replace columns of that name).

    A word goes if a run of ``window`` words that covers it also starts in a document
    with a smaller id. Runs are judged on the texts as they came. ``kept_text`` is the
    text itself where nothing was removed, else the kept words joined by single spaces.
    NULL texts have no words and stay NULL. Documents without an id are compared with
    none and kept; rows that share an id are one document and keep their words.
    """
    judged = _judged(docs, doc_id, text, window)
    return judged.withColumns({c: F.col(f"_kept.{c}") for c in ("kept_text", "n_words", "n_removed")}).drop("_kept")


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents with only the words that no earlier document has; those left without any go."""
    judged = _judged(docs, doc_id, text, window)
    rest = judged.where((F.col("_kept.n_removed") == 0) | (F.col("_kept.n_removed") < F.col("_kept.n_words")))
    return rest.withColumn(text, F.col("_kept.kept_text")).select(*docs.columns)


def _member(keys: np.ndarray, row: np.ndarray, sets: list) -> np.ndarray:
    """Which keys are in the set of their own text."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    if not len(keys) or not sizes.sum():
        return np.zeros(len(keys), bool)
    wanted = np.concatenate([np.asarray(x, np.int64) for x in sets if len(x)])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, codes = np.unique(np.concatenate((keys, wanted)), return_inverse=True)
    return np.isin(codes[: len(keys)] * len(sets) + row, codes[len(keys) :] * len(sets) + owner)


def word_digest(text: str):
    """SHA-256 of a text's words joined by single spaces, in lower-case hexadecimal."""

    @F.pandas_udf("string")
    def digest(batch: pd.Series) -> pd.Series:
        return batch.map(lambda x: hashlib.sha256(b" ".join((x or "").encode().split())).hexdigest())

    return digest(F.col(text))
