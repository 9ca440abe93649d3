"""Identify the language of texts by averaged embeddings of hashed subwords.

The model is linear: the mean embedding of a text's byte n-grams goes through a
softmax over the languages. It is trained by stochastic gradient descent on a
bounded sample of labelled texts, each stood for by a bounded number of its
n-grams. A part of the sample is held back to set the softmax's temperature and
the score below which a prediction is not to be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.texts import bound_batches, slices

UNKNOWN = "und"
BUCKETS = 1 << 17
DIMENSIONS = 16
SAMPLE_PER_LANGUAGE = 1500
SAMPLE_GRAMS = 192
TRUSTED_ACCURACY = 0.99


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # of each bucket for each language, embedding and softmax weights in one
    temperature: float
    least_score: float


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all n-grams of 3 and 4 bytes, and each one's text."""
    data = [f" {text.lower()} ".encode() + b"\0\0\0" for text in texts]
    flat = np.frombuffer(b"".join(data), np.uint8).astype(np.uint32)
    row = np.repeat(np.arange(len(data)), [len(x) for x in data])[:-3]
    three = flat[:-3] | flat[1:-2] << np.uint32(8) | flat[2:-1] << np.uint32(16)
    four = three | flat[3:] << np.uint32(24)
    inside = flat[2:-1] > 0
    shift = np.uint32(32 - (BUCKETS.bit_length() - 1))
    found = [(x * np.uint32(2654435769) ^ x >> np.uint32(15)) * np.uint32(2246822519) >> shift for x in (three, four)]
    both = inside & (flat[3:] > 0)
    return np.concatenate((found[0][inside], found[1][both])).astype(np.int64), np.concatenate((row[inside], row[both]))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _fit(grams: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int, seed: int) -> LanguageModel:
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights = np.zeros((DIMENSIONS, len(languages)))
    order = rng.permutation(len(grams))
    back, train = order[: len(order) // 5], order[len(order) // 5 :]
    for epoch in range(epochs):
        rate = 2.0 * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(train), max(1, len(train) // 16)):
            mean = embedding[grams[batch]].mean(axis=1)
            error = _softmax(mean @ weights)
            error[np.arange(len(batch)), labels[batch]] -= 1
            step = rate / max(1, len(batch))
            change = (error @ weights.T) * step * 8
            weights -= step * 8 * mean.T @ error
            np.subtract.at(embedding, grams[batch], (change / grams.shape[1] * 16)[:, None, :])
    scores = embedding @ weights
    held, truth = scores[grams[back]].mean(axis=1), labels[back]
    if not len(back):
        return LanguageModel(languages, scores.astype(np.float32), 1.0, 0.0)
    loss = {t: -np.log(_softmax(held / t)[np.arange(len(back)), truth] + 1e-12).mean() for t in np.geomspace(0.05, 5, 40)}
    temperature = float(min(loss, key=loss.get))
    sure = _softmax(held / temperature)
    right, top = sure.argmax(axis=1) == truth, sure.max(axis=1)
    down = np.argsort(-top)
    good = np.flatnonzero(np.cumsum(right[down]) >= TRUSTED_ACCURACY * np.arange(1, len(down) + 1))
    return LanguageModel(languages, scores.astype(np.float32), temperature, float(top[down][good[-1]]) if len(good) else 1.0)


def train_language_model(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
    epochs: int = 6,
    seed: int = 0,
) -> LanguageModel:
    """A model of the languages in ``labelled``; rows without a text or language are left out.

    The sample holds about ``per_language`` distinct texts of each language, chosen by a hash of
    the text, and ``SAMPLE_GRAMS`` n-grams of each, so the driver never gets more than that.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
    distinct = rows.select("lang", F.xxhash64("text")).distinct()
    counts = {x["lang"]: x["count"] for x in distinct.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), 1.0, 0.0)

    @F.pandas_udf("array<int>")
    def sampled(texts: pd.Series) -> pd.Series:
        def some(x: str) -> np.ndarray:
            found = _grams([x])[0]
            rng = np.random.default_rng(len(x))
            return rng.choice(found, SAMPLE_GRAMS) if len(found) else np.zeros(SAMPLE_GRAMS, np.int64)

        return pd.Series([some(x) for x in texts])

    share = F.create_map(*(F.lit(v) for x, n in counts.items() for v in (x, min(1.0, per_language / n))))
    place = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    got = rows.where(place < share[F.col("lang")]).dropDuplicates().select("lang", sampled("text").alias("grams")).toPandas()
    got = got.sort_values("lang", kind="stable").reset_index(drop=True)
    if not len(got):
        return LanguageModel(languages, np.zeros((BUCKETS, len(languages)), np.float32), 1.0, 1.0)
    labels = got["lang"].map(languages.index).to_numpy()
    return _fit(np.stack(got["grams"].to_list()).astype(np.int64), labels, languages, epochs, seed)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents with ``lang_pred``, ``score`` (0 to 1) and ``trusted``; these replace columns of that name.

    The whole text counts. A NULL text or one without letters is ``und`` with score 0.
    ``trusted`` is false where predictions of that score were too often wrong in training.
    """

    def predict(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        grams, row = _grams([x or "" for x in texts])
        total = np.stack(
            [np.bincount(row, column[grams], len(texts)) for column in model.scores.T], axis=1
        ) / np.maximum(np.bincount(row, minlength=len(texts)), 1)[:, None]
        sure = _softmax(total / model.temperature)
        return sure.argmax(axis=1), sure.max(axis=1)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, rows = batch.tolist(), []
            for a, b in slices(texts):
                found = zip(*predict(texts[a:b])) if model.languages else [(0, 0.0)] * (b - a)
                for x, (best, score) in zip(texts[a:b], found):
                    known = model.languages and x is not None and any(map(str.isalpha, x))
                    rows.append((model.languages[best], float(score)) if known else (UNKNOWN, 0.0))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    bound_batches(docs.sparkSession)
    return docs.withColumn("_found", predicted(F.col(text))).withColumns({
        "lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score"),
        "trusted": (F.col("_found.lang_pred") != UNKNOWN) & (F.col("_found.score") >= model.least_score),
    }).drop("_found")
