"""Quality rules for documents: boilerplate lines of a host, and documents that they leave depleted.

Lines that many documents of one host share are menus, notices and the like. Each
document's distinct lines are normalised and hashed, and the distinct documents of
each host's lines are counted. Copies of one text are one document. Documents that differ
in a few words only are several, as pages that are nearly all boilerplate do just that.
Lines above the limit are removed; a document with little left is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.llm.texts import bound_batches, covered, pack_words, run_hashes, slices
from claimwise.session import ensure_checkpoint_dir

MAX_DOCUMENTS = 10
MIN_WORDS = 10
MIN_SHARE = 0.3
MAX_REPEAT_PERCENT = 20
REPEAT_WORDS = 5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _line_key(line: str) -> int:
    """Case and spacing do not tell lines apart."""
    return xxhash.xxh3_64_intdigest(" ".join(line.lower().split())) - (1 << 63)


def _repeated_words(split: list[list[bytes]]) -> np.ndarray:
    """For each text the words that lie in runs found twice or more in it."""
    words = pack_words(split)
    keys, at = run_hashes(words, REPEAT_WORDS, 1)
    if not len(at):
        return np.zeros(len(split), np.int64)
    row = words.row[at]
    order = np.lexsort((keys, row))
    same = (keys[order][1:] == keys[order][:-1]) & (row[order][1:] == row[order][:-1])
    twice = np.concatenate((same, [False])) | np.concatenate(([False], same))
    found = covered(at[order[twice]], REPEAT_WORDS, len(words.row))
    return np.bincount(words.row[found], minlength=len(split))


def _measured(text: str) -> Column:
    @F.pandas_udf(f"{_MEASURES}, lines array<struct<line:long,words:long>>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, rows = [x or "" for x in batch], []
            for a, b in slices(texts):
                split = [x.encode().split() for x in texts[a:b]]
                for x, words, repeated in zip(texts[a:b], split, _repeated_words(split).tolist()):
                    full = [line for line in x.split("\n") if line.strip(SPACES)]
                    keys: dict[int, int] = {}
                    for line in full:
                        key = _line_key(line)
                        keys[key] = keys.get(key, 0) + len(line.encode().split())
                    rows.append((
                        len(words), len(x) - sum(map(x.count, SPACES)), sum(map(x.count, SYMBOLS)),
                        len(full) - len(set(full)), repeated, [{"line": k, "words": n} for k, n in keys.items()],
                    ))
            yield pd.DataFrame(rows, columns=[*(c.split()[0] for c in _MEASURES.split(", ")), "lines"])

    return measure(F.col(text))


def judge_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    max_documents: int = MAX_DOCUMENTS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, the measures of its text, ``base_failed``,
    ``kept`` and ``removed`` (the hashes of its lines above the limit, NULL if none).

    A line is above the limit if more than ``max_documents`` distinct documents of the host
    have it; rows with the same text are one document. A document is kept
    unless it has fewer than ten words, more than a fifth of its words in repeated runs, or
    fewer than ten words or ``min_share`` of its words outside such lines. A NULL text has
    no words; documents without a host are one host.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), F.xxhash64(text).alias("text_key"), _measured(text).alias("m"),
    ).select("doc_id", "host", "text_key", "m.*").checkpoint()
    rows = rows.withColumn("row", F.monotonically_increasing_id())  # stable: the rows are stored
    lines = rows.select(
        "row", F.coalesce(F.concat(F.lit("="), "host"), F.lit("")).alias("host"), "text_key", F.inline("lines")
    )
    counts = lines.groupBy("host", "line").agg(F.countDistinct("text_key").alias("documents"))
    common = counts.where(F.col("documents") > max_documents).drop("documents")
    hits = lines.join(common, ["host", "line"]).groupBy("row").agg(
        F.sum("words").alias("lost"), F.collect_list("line").alias("removed")
    )
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        rows.drop("lines").join(hits, "row", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= MIN_WORDS) & (left >= min_share * F.col("n_words")))
        .drop("row", "lost")
    )


def apply_quality_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", **limits) -> DataFrame:
    """The documents that ``judge_documents`` keeps, without their lines above the limit; columns as in ``docs``."""

    @F.pandas_udf("string")
    def without(text: pd.Series, removed: pd.Series) -> pd.Series:
        def clean(x: str, gone) -> str:
            if gone is None:
                return x
            gone = set(gone)
            return "\n".join(line for line in x.split("\n") if not line.strip(SPACES) or _line_key(line) not in gone)

        return pd.Series([clean(*x) for x in zip(text, removed)], dtype=object)

    verdicts = judge_documents(docs, doc_id, text, host, **limits).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("host").alias("_host"), F.col("text_key").alias("_key"), "removed"
    ).dropDuplicates(["_id", "_host", "_key"]).withColumnRenamed("removed", "_removed")
    same = (
        F.col(doc_id).eqNullSafe(F.col("_id")) & F.col(host).eqNullSafe(F.col("_host"))
        & (F.xxhash64(text) == F.col("_key"))
    )
    return docs.join(verdicts, same).withColumn(text, without(text, "_removed")).select(*docs.columns)
