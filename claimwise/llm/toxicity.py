"""Score how toxic texts are, by boosted trees over a few dense measures of each text.

The words that mark toxic texts are learned from the labelled texts, not given. A text's
measures are how densely such words stand in it, plainly or in disguise, how often they
stand near a word that addresses the reader, and its capitals, punctuation and words with
signs or digits inside. Trees fitted without a text tell how their odds relate to the
labels; isotonic regression on these turns odds into probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.boosting import BoostedTrees, fit_trees
from claimwise.llm.texts import bound_batches, return_memory

SAMPLE_PER_LABEL = 10_000
LEXICON_WORDS = 1000
MIN_TEXTS = 4  # toxic texts that have a word of the lexicon, and their least share
MIN_SHARE = 0.02
MIN_LIFT = 4.0  # how much more often than in other texts
THRESHOLD = 0.3
FOLDS = 5
NEAR = 5
MARKS = ".,;:!?\"'()[]{}<>*#%&|-_…“”„«»¿¡"
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine deiner ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes".split()
)
# Signs and digits that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!|", "oieastasil")


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]  # log of how much more often a word is found in toxic texts
    trees: BoostedTrees
    odds: np.ndarray  # rising, with the probability at each
    chance: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        rows = np.array([_measures(x, self.lexicon) for x in texts])
        return np.interp(self.trees.log_odds(rows), self.odds, self.chance)


def _words(text: str) -> list[str]:
    return [x.strip(MARKS) for x in text.lower().split()]


def _plain(word: str) -> str:
    """A word with the letters that its signs and digits stand for."""
    return "".join(x for x in word.translate(DISGUISE) if x.isalpha())


def _measures(text: str, lexicon: dict[str, float]) -> list[float]:
    words = _words(text)
    n = len(words) or 1
    hits = [k for k, x in enumerate(words) if x in lexicon]
    odd = [k for k, x in enumerate(words) if x and not x.isalpha() and any(map(str.isalpha, x))]
    hidden = [k for k in odd if words[k] not in lexicon and _plain(words[k]) in lexicon]
    found = hits + hidden
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, k - NEAR) : k + NEAR + 1]) for k in found)
    weights = [lexicon[words[k]] for k in hits] + [lexicon[_plain(words[k])] for k in hidden]
    size = len(text) or 1
    capitals = sum(x.isupper() and len(x) > 2 for x in text.split())
    letters = np.frombuffer(text.encode(), np.uint8)
    return [
        len(found) / n, sum(weights) / n, max(weights, default=0.0), math.log1p(len(found)), len(hidden) / n, near / n,
        len(odd) / n, capitals / n, float(((letters > 64) & (letters < 91)).sum()) / size,
        (text.count("!") + text.count("?")) / n, sum(map(text.count, "#$%&*")) / n, math.log1p(len(words)),
    ]


def _rising(odds: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: neighbours out of order are pooled until the shares rise with the odds."""
    levels, place = np.unique(odds, return_inverse=True)
    pools: list[list[float]] = []  # positives, rows, first and last level
    for k, (good, n) in enumerate(zip(np.bincount(place, truth), np.bincount(place))):
        pools.append([good, n, k, k])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            good, n, _, last = pools.pop()
            pools[-1] = [pools[-1][0] + good, pools[-1][1] + n, pools[-1][2], last]
    ends = [(levels[int(k)], good / n) for good, n, first, last in pools for k in (first, last)]
    return np.array([x for x, _ in ends]), np.array([y for _, y in ends])


def _lexicon(rows: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Words that enough toxic texts have, far more often than clean ones and not by chance."""

    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: [w for w in set(_words(x)) if w])

    counts = rows.select("label", F.explode(distinct_words("text")).alias("word")).groupBy("word").agg(
        F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good")
    )
    lift = (F.col("bad") / toxic) / ((F.col("good") + 0.5) / (clean + 1))
    expected = (F.col("bad") + F.col("good")) * toxic / (toxic + clean)
    marked = counts.where(
        (F.col("bad") >= max(MIN_TEXTS, MIN_SHARE * toxic)) & (lift >= MIN_LIFT) & (F.col("bad") - expected >= 3 * F.sqrt(expected))
    )
    best = marked.orderBy(((F.col("bad") - expected) / F.sqrt(expected)).desc(), "word").limit(LEXICON_WORDS)
    return {x["word"]: math.log(x["lift"]) for x in best.select("word", lift.alias("lift")).collect()}


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    per_label: int = SAMPLE_PER_LABEL,
    seed: int = 0,
) -> ToxicityModel | None:
    """A model of what ``labels`` (``doc_id`` and 0 or 1) calls toxic among ``docs``.

    About ``per_label`` documents of each label are drawn by a hash of their ids; copies
    of a text with one label count once. The driver gets a dozen numbers for each and at
    most ``LEXICON_WORDS`` words. Rows without a label or text are left out. Returns None
    if either label is missing.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    counts = {x["label"]: x["count"] for x in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    place = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    drawn = known.where(place < F.when(F.col("label") == 1, per_label / counts[1]).otherwise(per_label / counts[0]))
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(drawn), "id").select("text", "label").dropDuplicates()  # the sample has a bound
    rows = rows.persist()
    totals = {x["label"]: x["count"] for x in rows.groupBy("label").count().collect()}
    if len(totals) < 2:
        return None
    lexicon = _lexicon(rows, totals[1], totals[0])

    @F.pandas_udf("array<double>")
    def measured(batch: pd.Series) -> pd.Series:
        return batch.map(lambda x: _measures(x, lexicon))

    got = rows.select("label", F.xxhash64("text").alias("key"), measured("text").alias("row")).toPandas()
    rows.unpersist()
    got = got.sort_values(["key", "label"], kind="stable")
    table, truth = np.stack(got["row"].to_list()), got["label"].to_numpy(float)
    fold = np.random.default_rng(seed).permutation(len(truth)) % FOLDS
    odds = np.zeros(len(truth))
    for k in range(FOLDS):
        seen = fold != k
        odds[~seen] = fit_trees(table[seen], truth[seen], depth=3, rate=0.2).log_odds(table[~seen])
    return ToxicityModel(lexicon, fit_trees(table, truth, depth=3, rate=0.2), *_rising(odds, truth))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None, text: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """The documents with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on); these replace columns of that name.

    The whole text counts; a NULL text is scored as an empty one. Without a model all scores are 0.
    """

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = [x or "" for x in batch]
            yield pd.Series(model.scores(texts) if model else np.zeros(len(texts)))
            return_memory()

    bound_batches(docs.sparkSession)
    return docs.withColumn("score", scored(F.col(text))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
