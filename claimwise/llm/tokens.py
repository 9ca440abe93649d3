"""Tokenising whole texts: each distinct piece of text is encoded once in a task and looked up after that.

Tokenizers split a text into pieces before they merge, so pieces can be encoded
on their own. A task keeps what it has encoded up to a fixed number of pieces,
then begins anew; the counts and ids are those of the tokenizer on the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimwise.llm.texts import bound_batches, slices

KEPT_PIECES = 1 << 19
LONG_TEXT = 1024
# White space in Unicode's sense, as a tokenizer's \s has it.
SPACE = "\t-\r \x85\xa0  -     　"
# A word with the one space before it, or white space up to that space.
PIECE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


@lru_cache(maxsize=2)
def load(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Tokenizer.from_file(path)


class Pieces(dict):
    """What each piece encodes to, filled as pieces come."""

    def __init__(self, encode: Callable[[list], list], known: dict | None = None, limit: int = KEPT_PIECES):
        self.encode, self.known, self.limit = encode, known or {}, limit
        super().__init__(self.known)

    def learn(self, texts: list[list]) -> None:
        new = list({piece for pieces in texts for piece in pieces if piece not in self})
        if len(self) + len(new) > self.limit:
            self.clear()
            self.update(self.known)
            new = list({piece for pieces in texts for piece in pieces if piece not in self})
        self.update(zip(new, self.encode(new)))


@lru_cache(maxsize=1)
def single_tokens(path: str) -> dict[str, int]:
    """The strings of the vocabulary that the tokenizer encodes alone as that one token."""
    tokenizer = load(path)
    ids = list(tokenizer.get_vocab().values())
    texts = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    alone = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return {text: 1 for i, text, found in zip(ids, texts, alone) if found.ids == [i]}


@lru_cache(maxsize=1)
def _counts(path: str) -> Pieces:
    tokenizer = load(path)
    return Pieces(
        lambda new: [len(x) for x in tokenizer.encode_batch_fast(new, add_special_tokens=False)], single_tokens(path)
    )


def _count(texts: list[str], path: str) -> Iterator[int]:
    counts, tokenizer = _counts(path), load(path)
    special = [x.content for x in tokenizer.get_added_tokens_decoder().values()]
    # A special token cuts the white space around it, so such a text is not split into pieces.
    split = [None if any(x in text for x in special) else PIECE.findall(text) for text in texts]
    counts.learn([x for x in split if x])
    for text, pieces in zip(texts, split):
        if pieces is None:
            yield len(tokenizer.encode(text, add_special_tokens=False))
        else:
            yield sum(map(counts.__getitem__, pieces))


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", limit: int = LONG_TEXT) -> DataFrame:
    """The documents with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``; these replace columns of that name.

    ``tokenizer`` is the path of a byte-level BPE file, readable on every machine. No
    begin or end tokens are added. Pieces that the vocabulary holds as one token count
    at once, only the rest is merged. A NULL text counts as empty.
    """

    @F.pandas_udf("n_bytes long, n_tokens long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [x or "" for x in batch]
            tokens = [n for a, b in slices(texts) for n in _count(texts[a:b], tokenizer)]
            yield pd.DataFrame({"n_bytes": [len(x.encode()) for x in texts], "n_tokens": tokens}, dtype="int64")

    bound_batches(docs.sparkSession)
    found = docs.withColumn("_tokens", counted(F.col(text)))
    return found.withColumns({
        "n_bytes": F.col("_tokens.n_bytes"), "n_tokens": F.col("_tokens.n_tokens"),
        "over_limit": F.col("_tokens.n_tokens") > limit,
    }).drop("_tokens")
