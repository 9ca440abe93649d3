"""Pack tokenised documents into training sequences of fixed length with little padding.

Documents are cut at the sequence length; what remains of each is placed by
first-fit decreasing: longest first, each into the first sequence with room for
it. A tournament tree over the free room finds that sequence in logarithmic time.
Documents are dealt at random into groups of bounded size that pack on their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from claimwise.llm.texts import bound_batches, slices
from claimwise.llm.tokens import KEPT_PIECES, load

SEQUENCE = 4096
GROUP_DOCUMENTS = 20_000
END_OF_TEXT = 2
SIGNS = ".,;:!?*#$%&|)]}"  # after letters, these begin a new piece
_PIECES = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")])


class _ByteLetters(dict):
    """The letters that stand for a character's bytes in a byte-level vocabulary, by its code point."""

    def __missing__(self, code: int) -> str:
        found = self[code] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return found


class WordIds(dict):
    """What each word encodes to, as little-endian 32-bit numbers, found when a word is first looked up.

    The tokenizer drops white space, so words are independent. It also parts letters from
    signs, so most words are known once their letters are. Only its merges are run on letters;
    anything else goes through the whole tokenizer.
    """

    def __init__(self, path: str, limit: int = KEPT_PIECES):
        self.tokenizer, self.limit = load(path), limit
        self.merge = self.tokenizer.model.tokenize
        self.codes = [x.to_bytes(4, "little") for x in range(self.tokenizer.get_vocab_size())]
        self.byte_letters = _ByteLetters()
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        if len(self.parts) >= self.limit // 4:  # most words are plain letters and need no parts
            self.parts.clear()
        text = word.decode()
        core = text.rstrip(SIGNS)
        small = self._normal(core) if core.isalpha() else ""
        if small.isalpha():
            rest = text[len(core) :]
            found = self._letters(small) + (self._whole(rest) if rest else b"")
        else:  # also where a letter comes apart into a letter and a mark, which joins the signs
            found = self._whole(text)
        self[word] = found
        return found

    def _normal(self, letters: str) -> str:
        if max(letters) < "\u0250":  # Latin letters have one form
            return letters.lower()
        return self.tokenizer.normalizer.normalize_str(letters)

    def _letters(self, text: str) -> bytes:
        # Small plain letters are a word themselves, so they are kept once, among the words.
        known, key = (self, text.encode()) if text.isascii() else (self.parts, text)
        found = known.get(key)
        if found is None:
            merged = self.merge(text if text.isascii() else text.translate(self.byte_letters))
            found = known[key] = b"".join([self.codes[x.id] for x in merged])
        return found

    def _whole(self, text: str) -> bytes:
        found = self.parts.get(text)
        if found is None:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            found = self.parts[text] = b"".join([self.codes[x] for x in ids])
        return found


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, doc_id: str, text: str, length: int, end: int) -> DataFrame:
    """Each document's ids, with ``end`` after them, cut at ``length``: one row for each piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, last = _word_ids(tokenizer), end.to_bytes(4, "little")
        for batch in batches:
            texts, rows = [x or "" for x in batch.column(1).to_pylist()], []
            owners = batch.column(0).to_pylist()
            for a, b in slices(texts):
                split = [x.encode().split() for x in texts[a:b]]
                for owner, words in zip(owners[a:b], split):
                    data = b"".join(map(ids.__getitem__, words)) + last
                    total = len(data) // 4
                    for start in range(0, total, length):
                        piece = data[4 * start : 4 * (start + length)]
                        rows.append((owner, start, len(piece) // 4, zlib.crc32(piece), total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [[]] * len(_PIECES))], schema=_PIECES
            )

    bound_batches(docs.sparkSession)
    columns = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return columns.mapInArrow(cut, ", ".join(f"{n} long" for n in _PIECES.names))


def first_fit_decreasing(lengths: list[int], room: int) -> list[tuple[int, int]]:
    """The bin of each length and its offset there."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [room] * (2 * leaves)  # a node has the most room of the bins below it; leaves are bins
    placed = [(0, 0)] * len(lengths)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        size, node = lengths[k], 1
        while node < leaves:
            node = 2 * node + (free[2 * node] < size)
        placed[k] = (node - leaves, room - free[node])
        free[node] -= size
        while node > 1:
            node >>= 1
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
    return placed


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = SEQUENCE,
    end: int = END_OF_TEXT,
    group_documents: int = GROUP_DOCUMENTS,
) -> DataFrame:
    """Where each piece of each document lies in sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer file that drops white space, readable on
    every machine. Returns one row per piece: ``doc_id``, ``start`` (its document's ids
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset``. A NULL or empty text has the end
    token alone. Repeated rows are packed as often as they come.
    """
    groups = max(1, -(-docs.count() // group_documents))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        placed = first_fit_decreasing(rows["length"].tolist(), length)
        rows["sequence_id"] = [(int(group) << 32) + bin for group, (bin, _) in zip(rows["group"], placed)]
        rows["offset"] = [offset for _, offset in placed]
        return rows.drop(columns="group")

    pieces = token_pieces(docs, tokenizer, doc_id, text, length, end)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(
        pack, ", ".join(f"{n} long" for n in (*_PIECES.names, "sequence_id", "offset"))
    )
