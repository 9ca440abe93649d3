"""Words of many texts in flat arrays, and hashes of runs of words.

Words are runs of bytes other than ASCII white space, which for UTF-8 text is
``[^\\x20\\x09-\\x0D]+``. Python code works on slices of a batch, so one
batch of long documents never needs many times its size in memory.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 19
BATCH_ROWS = 1000
_BASE = 0xD1342543DE82EF95


class Words(NamedTuple):
    """The words of some texts, joined by single spaces into one array of bytes."""

    data: np.ndarray  # uint8
    start: np.ndarray  # of each word in data
    end: np.ndarray
    row: np.ndarray  # the text that each word belongs to
    first: np.ndarray  # the first word of each text, and at last the number of words


def bound_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python in batches of at most ``BATCH_ROWS`` rows, as texts may be long."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def return_memory() -> None:
    """Hand freed memory back to the system, where its C library can; Python workers stay for later tasks."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs of about ``SLICE_BYTES``, at least one text each."""
    begin, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= SLICE_BYTES:
            yield begin, k + 1
            begin, size = k + 1, 0
    if begin < len(texts):
        yield begin, len(texts)
    return_memory()


def pack_words(split: list[list[bytes]]) -> Words:
    """Flat arrays of texts given as lists of words."""
    counts = np.fromiter(map(len, split), np.int64, len(split))
    joined = b" ".join(b" ".join(words) for words in split if words)
    data = np.frombuffer(joined, np.uint8)
    spaces = np.flatnonzero(data == 32)
    any_word = bool(len(data))
    start = np.concatenate(([0], spaces + 1)) if any_word else np.zeros(0, np.int64)
    end = np.concatenate((spaces, [len(data)])) if any_word else np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(split)), counts)
    return Words(data, start, end, row, np.concatenate(([0], np.cumsum(counts))))


@lru_cache(maxsize=4)
def _byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    return tuple(np.full(length, x, np.uint64).cumprod() for x in (_BASE, pow(_BASE, -1, 1 << 64)))


def run_hashes(words: Words, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every run of ``size`` words within one text, and its first word.

    The hash is a difference of prefix sums over the bytes, so its cost does not
    depend on ``size``; equal runs have equal hashes wherever they stand.
    """
    at = np.arange(max(0, len(words.row) - size + 1))
    at = at[words.row[at] == words.row[at + size - 1]]
    if not len(at):
        return np.zeros(0, np.uint64), at
    room = SLICE_BYTES * 2
    while room < len(words.data):
        room *= 2
    power, inverse = _powers(room)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_byte_values(seed)[words.data] * power[: len(words.data)])))
    begin, end = words.start[at], words.end[at + size - 1]
    found = (sums[end] - sums[begin]) * inverse[begin]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0x9E3779B97F4A7C15)
    return found ^ (found >> np.uint64(29)), at


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a run of ``size`` words that begins at one of ``starts``."""
    edges = np.zeros(total + size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return np.cumsum(edges)[:total] > 0
