"""Find phrases whose words stand together far more often than chance would have them.

Phrases are counted by dynamic itemset counting. The corpus is dealt into shards that are
scanned in turn, over and over. All single words are counted from the start; a longer
phrase is counted from the first scan on that finds both phrases it is made of, all but
its last and all but its first word, to be frequent, and until every shard has been
scanned once since. So lengths mix: longer phrases begin before shorter ones are done.
After each cycle of scans one more length is complete, and texts are cut down to the
stretches where longer phrases can still lie.

A phrase is taken for frequent once one shard has its share of the least count. Every
phrase frequent in the whole corpus reaches that somewhere, so none is missed. Most phrases
are rare, so scans count short keys instead of texts, and tasks look phrases up in a bit
table of fixed size. Phrases that share a key or hit the table by chance only cost time:
at the end all listed phrases are counted by their text, and these exact totals decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.llm.texts import Words, bound_batches, covered, run_hashes, slices
from claimwise.session import scratch_path

LEAST_COUNT = 100
LONGEST = 5
TOP = 2000
SHARDS = 3
TABLE_BITS = 1 << 25
KEPT_PHRASES = 1 << 20  # that a task sums before it hands them on
NO_LANGUAGE = "und"
_TEXTS = "lang string, text string, words int, shard int"
_COUNTS = "lang string, phrase string, n long"
_BUCKETS = 1 << 8
_KEY_BITS = 40  # of a phrase's hash; one more bit marks the longest phrases
# ASCII letters in lower case; a sign that ends a piece becomes a line feed, a tab a space.
_PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")


def words_of_pieces(texts: list[str]) -> tuple[Words, np.ndarray]:
    """The words of some texts, with each piece as a row of its own, and the text of each word."""
    encoded = [x.encode().translate(_PIECES) + b"\n" for x in texts]
    whole = np.frombuffer(b"".join(encoded), np.uint8)
    letter = (whole != 32) & (whole != 10)
    behind = np.append(False, letter[:-1])
    data = whole[letter | behind]  # words with one separator after each
    end = np.flatnonzero((data == 32) | (data == 10))
    first = np.flatnonzero(letter & ~behind)
    owner = np.searchsorted(np.cumsum([len(x) for x in encoded]), first, "right")
    words = Words(data, np.append(0, end + 1)[:-1], end, np.cumsum(whole == 10)[first], np.zeros(0, np.int64))
    return words, owner


def _slots(keys):
    """Two places in the bit table for each key."""
    return keys & (TABLE_BITS - 1), (keys >> 15) & (TABLE_BITS - 1)


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _KEY_BITS)).view(np.int64)


def _listed(table: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    if table is None:
        return np.zeros(len(hashes), bool)
    found = np.ones(len(hashes), bool)
    for slot in _slots(_short(hashes)):
        found &= (table[slot >> 6] >> (slot & 63)) & 1 == 1
    return found


def _phrases(words: Words, language: np.ndarray, frequent, before, longest: int, all_words: bool):
    """Sizes, places and hashes of the phrases that a scan counts: those begun since the shard was last scanned.

    ``frequent`` is the table of frequent phrases now and ``before`` the one at that last scan.
    """
    total = len(words.row)
    now, then = np.ones(total, bool), np.ones(total, bool)  # which phrases of the size before are frequent
    for size in range(1, longest + 1):
        hashes, at = run_hashes(words, size, 4)
        hashes ^= language[at]
        begun, counted = (x[at] & x[at + min(1, size - 1)] for x in (now, then))
        new = begun & ~counted if size > 1 else np.full(len(at), all_words)
        if new.any():
            yield size, at[new], hashes[new]
        now, then = np.zeros(total, bool), np.zeros(total, bool)
        now[at[begun]], then[at[counted]] = _listed(frequent, hashes[begun]), _listed(before, hashes[counted])
        if not now.any():
            return


def _summed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts with fewer repeated phrases: those of up to ``KEPT_PHRASES`` rows are added up."""
    kept, rows = [], 0

    def together() -> pa.RecordBatch:
        table = pa.Table.from_batches(kept).combine_chunks()
        _, first, place = np.unique(table["key"].to_numpy(), return_index=True, return_inverse=True)
        total = np.bincount(place, table["n"].to_numpy()).astype(np.int64)
        return table.take(first).set_column(3, "n", pa.array(total)).combine_chunks().to_batches()[0]

    for part in parts:
        kept.append(part)
        rows += len(part)
        if rows > KEPT_PHRASES:
            kept = [together()]
            rows = len(kept[0])
            if 2 * rows > KEPT_PHRASES:
                yield kept.pop()
                rows = 0
    if rows:
        yield together()


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray, np.ndarray, pa.Array]]:
    """The words of slices of texts, with the language of each as a hash and as a place in a list of names."""
    for batch in batches:
        codes = batch.column("lang").dictionary_encode()
        seeds = _language_keys(codes.dictionary.to_pylist())
        lang, content = codes.indices.to_numpy(), batch.column("text").to_pylist()
        for a, b in slices(content):
            words, owner = words_of_pieces(content[a:b])
            own = lang[a:b][owner]
            yield words, seeds[own], own, codes.dictionary


def _packed_numbers(numbers: np.ndarray, heads: np.ndarray) -> pa.Array:
    """Runs of numbers below 2**32, beginning at ``heads``, as bytes."""
    offsets = pa.py_buffer((np.append(heads, len(numbers)) * 4).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(heads), [None, offsets, pa.py_buffer(numbers.astype(np.uint32))])


def _scan(texts: DataFrame, frequent, before, longest: int, all_words: bool, share: int) -> DataFrame:
    """Keys of the phrases that this scan counts and finds ``share`` times or more."""
    tables = texts.sparkSession.sparkContext.broadcast((frequent, before))

    def packed(keys: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(keys), return_counts=True)
        bucket = found >> 32
        heads = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        lists = [_packed_numbers(x, heads) for x in (found & 0xFFFFFFFF, n)]
        return pa.RecordBatch.from_arrays([pa.array(bucket[heads]), *lists], ["bucket", "keys", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, rows = [], 0
        for words, language, _, _ in _parsed(batches):
            for size, _, hashes in _phrases(words, language, *tables.value, longest, all_words):
                kept.append(_short(hashes) | (int(size == longest) << _KEY_BITS))
                rows += len(hashes)
            if rows > 2 * KEPT_PHRASES:
                yield packed(kept)
                kept, rows = [], 0
        if rows:
            yield packed(kept)

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        keys, n = (np.frombuffer(b"".join(rows[x]), np.uint32) for x in ("keys", "n"))
        order = np.argsort(keys)
        keys = keys[order]
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        often = np.add.reduceat(n[order], heads, dtype=np.int64) >= share
        return pd.DataFrame({"key": keys[heads[often]].astype(np.int64) | (int(rows["bucket"].iloc[0]) << 32)})

    return texts.mapInArrow(count, "bucket long, keys binary, n binary").groupBy("bucket").applyInPandas(total, "key long")


def _count(texts: DataFrame, listed: np.ndarray | None, longest: int, least: int) -> DataFrame:
    """The phrases of the table that occur ``least`` times or more, told apart by their text.

    Tasks hand on their counts in packs, as a frequent phrase is found by nearly all of them.
    """
    table = texts.sparkSession.sparkContext.broadcast(listed)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, language, own, names in _parsed(batches):
            blob = words.data.tobytes()
            for size, at, hashes in _phrases(words, language, table.value, None, longest, True):
                known = _listed(table.value, hashes)
                keys, first, n = np.unique(hashes[known].view(np.int64), return_index=True, return_counts=True)
                at = at[known][first]
                spans = zip(words.start[at].tolist(), words.end[at + size - 1].tolist())
                phrases = pa.array([blob[x:y] for x, y in spans], pa.binary()).cast(pa.string())
                columns = [names.take(pa.array(own[at])), phrases, pa.array(keys), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "key", "n"])

    def packed(counts: pa.RecordBatch) -> pa.RecordBatch:
        names = counts.column("lang").dictionary_encode()
        group = names.indices.to_numpy().astype(np.int64) * _BUCKETS + counts.column("key").to_numpy() % _BUCKETS
        order = np.argsort(group, kind="stable")
        group = group[order]
        heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        bounds = pa.array(np.append(heads, len(group)), pa.int32())
        phrases = pc.binary_join(pa.ListArray.from_arrays(bounds, counts.column("phrase").take(pa.array(order))), "\n")
        lang, bucket = np.divmod(group[heads], _BUCKETS)
        columns = [names.dictionary.take(pa.array(lang)), pa.array(bucket), phrases]
        numbers = _packed_numbers(counts.column("n").to_numpy()[order], heads)
        return pa.RecordBatch.from_arrays([*columns, numbers], ["lang", "bucket", "phrases", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(packed, _summed(parts(batches)))

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        n = np.frombuffer(b"".join(rows["n"]), np.uint32).astype(np.int64)
        sums = pd.Series(n).groupby(np.array("\n".join(rows["phrases"]).split("\n"), object)).sum()
        sums = sums[sums >= least]
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "phrase": sums.index, "n": sums.to_numpy()})

    counts = texts.mapInArrow(count, "lang string, bucket long, phrases string, n binary")
    return counts.groupBy("lang", "bucket").applyInPandas(total, _COUNTS)


def _language_keys(names: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(x) for x in names], np.uint64)


def _cut_down(texts: DataFrame, frequent: np.ndarray | None, size: int) -> DataFrame:
    """The texts with only the stretches of more than ``size`` words whose every ``size`` words are a frequent phrase.

    For single words every frequent one is kept. ``words`` tells how many words a text had before.
    """
    table = texts.sparkSession.sparkContext.broadcast(frequent)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, out, total = batch.column("text").to_pylist(), [], []
            seeds = _language_keys(batch.column("lang").to_pylist())
            for a, b in slices(content):
                words, owner = words_of_pieces(content[a:b])
                hashes, at = run_hashes(words, size, 4)
                starts = np.zeros(len(words.row) + 1, bool)
                starts[at] = _listed(table.value, hashes ^ seeds[a:b][owner[at]])
                # Two in a row make a longer phrase; both lie in one piece, as the first reaches into the second.
                pair = np.flatnonzero(starts[:-1] & starts[1:])
                pair = pair[words.row[pair] == words.row[np.minimum(pair + size, len(words.row) - 1)]]
                kept = covered(pair, size + 1, len(words.row)) if size > 1 else starts[:-1]
                joined = np.zeros(len(words.row) + 1, bool)
                joined[1:-1] = kept[1:] & (words.row[1:] == words.row[:-1])
                blob, bounds = words.data.tobytes(), np.searchsorted(owner, np.arange(b - a + 1))
                total.append(np.diff(bounds))
                for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    rest = first + np.flatnonzero(kept[first:last])
                    ends = zip(words.start[rest].tolist(), words.end[rest].tolist(), joined[rest + 1].tolist())
                    out.append(b"".join([blob[x:y] + (b" " if more else b"\n") for x, y, more in ends]).decode())
            number = pa.array(np.concatenate(total).astype(np.int32)) if total else pa.array([], pa.int32())
            columns = [batch.column("lang"), pa.array(out, pa.string()), number, batch.column("shard")]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "text", "words", "shard"])

    return texts.where("text <> ''").mapInArrow(cut, _TEXTS)


def _with_listed(table: np.ndarray | None, keys: DataFrame) -> np.ndarray | None:
    """The bit table with more keys; the driver gets at most ``TABLE_BITS`` / 64 numbers."""
    slot = F.explode(F.array(*(x.bitwiseAND(F.lit(TABLE_BITS - 1)) for x in (F.col("key"), F.shiftright("key", 15)))))
    bits = keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("place")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits")
    ).toPandas()
    if not len(bits):
        return table
    more = np.zeros(TABLE_BITS // 64, np.int64) if table is None else table.copy()
    more[bits["place"].to_numpy()] |= bits["bits"].to_numpy()
    return table if table is not None and np.array_equal(table, more) else more


def count_phrases(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT, longest: int = LONGEST,
    shards: int = SHARDS,
) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words found ``least`` times or more in a language, and each language's words.

    Returns ``lang``, ``size``, ``phrase`` and ``n``, and a table of ``lang`` and ``n``. Both are stored.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    folder = scratch_path(spark, "phrases")
    texts = docs.select(
        F.coalesce(lang, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"), F.lit(0).alias("words"),
        F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard"),
    ).where("text <> ''")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.partitionBy("shard").parquet(f"{folder}/{name}")
        return spark.read.schema(_TEXTS).parquet(f"{folder}/{name}")

    share = -(-least // shards)
    tables: list[np.ndarray | None] = [None] * (shards + 1)  # after each scan, the last one at the end
    found: list[DataFrame] = []
    number = 0
    while number <= shards or any(x is not tables[-1] for x in tables):
        frequent, before, cycle = tables[-1], tables.pop(0), number // shards
        if number % shards == 0:
            texts = stored(_cut_down(texts, frequent, cycle) if cycle else texts, f"texts-{cycle}")
        tables.append(frequent)
        if number < shards or frequent is not before:
            part = texts.where((F.col("shard") == number % shards) & (F.col("text") != ""))
            _scan(part, frequent, before, longest, number < shards, share).write.parquet(f"{folder}/found-{number}")
            found.append(spark.read.schema("key long").parquet(f"{folder}/found-{number}"))
            tables[-1] = _with_listed(frequent, found[-1].where(F.col("key") < 1 << _KEY_BITS))
        number += 1
    # All frequent words are still in the texts after the first cycle, and so is every phrase made of them.
    texts = spark.read.schema(_TEXTS).parquet(f"{folder}/texts-1")
    texts.groupBy("lang").agg(F.sum("words").alias("n")).write.parquet(f"{folder}/words")
    listed = _with_listed(tables[-1], reduce(DataFrame.unionAll, found).where(F.col("key") >= 1 << _KEY_BITS))
    total = _count(texts.where("text <> ''"), listed, longest, least)
    total.withColumn("size", _size()).write.parquet(f"{folder}/frequent")
    return spark.read.parquet(f"{folder}/frequent"), spark.read.parquet(f"{folder}/words")


def _size() -> Column:
    return F.size(F.split("phrase", " "))


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def attraction() -> Column:
    """floor(1000 a n / (l r)) for whole numbers, exact where the products pass 64 bits."""
    a, left, right, n = (F.col(x).cast("decimal(16,0)") for x in "alrn")
    return F.call_function("div", (1000 * a).cast("decimal(19,0)") * n, left * right)


def find_collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT, longest: int = LONGEST,
    top: int = TOP, shards: int = SHARDS,
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how much their parts attract each other.

    ASCII letters are lower-cased; ``. , ; : ! ?`` and line ends part pieces, spaces and
    tabs part words. A phrase found ``a`` times is cut in two parts, found ``l`` and ``r``
    times, where ``score`` = floor(1000 a n / (l r)) is lowest, n being the language's words.
    A phrase within a longer one that is found as often is left out. Ties go to the more
    frequent phrase, then to the first by its bytes. A missing language is ``und``; NULL and
    empty texts have no words. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.
    """
    frequent, words = count_phrases(docs, text, lang, least, longest, shards)
    several = frequent.where("size > 1").withColumnRenamed("n", "a")
    cut = several.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.withColumns({"left": _part(1, F.col("k")), "right": _part(F.col("k") + 1, F.col("size"))})
    left = frequent.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    scored = cut.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(words, "lang").withColumn("score", attraction())
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = several.where("size > 2").select(
        "lang", "a", "phrase", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")
    ).withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    covered = inner.select("lang", _part(F.col("first"), F.col("length")).alias("phrase"), "a").distinct()
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        weakest.join(covered, ["lang", "phrase", "a"], "left_anti")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
