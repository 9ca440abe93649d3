"""Find licence notices in texts through a positional index of rare licence words.

A template is a notice with a key phrase that must stand in the text word for word.
The corpus tells how rare each template word is. In each text the places of every
template's rarest phrase words are looked up, shifted by the word's place in the
phrase and intersected; where they agree the whole phrase is verified. All of it
runs in built-in functions, one text at a time, without a shuffle of texts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Label, notice, and the key phrase within the notice.
TEMPLATES = (
    ("cc-by", "licensed under cc by", "cc by"),
    ("gpl", "licensed under the gnu general public license", "general public license"),
    ("reserved", "copyright all rights reserved", "all rights reserved"),
    ("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-nd", "licensed under cc by nd", "cc by nd"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy",
     "permission is hereby granted free of charge"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
)
BASE_LABELS = ("cc-by", "gpl", "reserved")
RARE_WORDS = 2
# Everything in ASCII but digits and letters, for text in lower case.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), BETWEEN_WORDS), "")


def word_rarity(docs: DataFrame, text: str, words: Sequence[str]) -> dict[str, float]:
    """The inverse document frequency of some words over all texts; one number for each word."""
    found = docs.select(F.explode(F.array_intersect(_words(text), F.array(*map(F.lit, words)))).alias("word"))
    holders = {x["word"]: x["count"] for x in found.groupBy("word").count().collect()}
    total = docs.count()
    return {w: math.log((total + 1) / (holders.get(w, 0) + 1)) + 1 for w in words}


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[tuple[str, str, str]] = TEMPLATES,
    base: Sequence[str] = BASE_LABELS,
) -> DataFrame:
    """The documents with what licence notices they hold; the new columns replace columns of that name.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (number of places of the ``base``
    templates' phrases, smallest and largest first word, counted from 0, NULL if none);
    ``base_labels`` and ``labels`` (distinct, sorted, joined by commas); ``score`` (the part of
    the best-matching notice that stands around its phrase, weighted by rarity; 0 if none).
    Case does not matter. A NULL text is empty.
    """
    rarity = word_rarity(docs, text, sorted({w for _, notice, phrase in templates for w in f"{notice} {phrase}".split()}))
    rare = {
        label: sorted(enumerate(phrase.split()), key=lambda x: (-rarity[x[1]], x[0]))[:RARE_WORDS]
        for label, _, phrase in templates
    }
    indexed = sorted({word for words in rare.values() for _, word in words})

    def places(label: str, phrase: list[str]) -> Column:
        def starts(offset: int, word: str) -> Column:
            return F.transform(F.filter("_index", lambda x: x["word"] == word), lambda x: x["at"] - offset)

        shifted = [starts(*x) for x in rare[label]]
        agreed = shifted[0]
        for more in shifted[1:]:
            agreed = F.array_intersect(agreed, more)
        whole = F.array(*map(F.lit, phrase))
        return F.filter(agreed, lambda s: (s >= 0) & (F.slice("_words", F.greatest(s, F.lit(0)) + 1, len(phrase)) == whole))

    def match(label: str, notice: list[str], phrase: list[str]) -> Column:
        begin = next(i for i in range(len(notice)) if notice[i : i + len(phrase)] == phrase)
        around = F.array(*(
            F.struct(F.lit(i - begin).alias("at"), F.lit(w).alias("word"), F.lit(rarity[w]).alias("weight"))
            for i, w in enumerate(notice)
        ))

        def share(s: Column) -> Column:
            same = F.aggregate(
                around, F.lit(0.0),
                lambda total, x: total + F.when(F.get("_words", s + x["at"]) == x["word"], x["weight"]).otherwise(0.0),
            )
            return F.least(same / sum(rarity[w] for w in notice), F.lit(1.0))

        return F.array_max(F.transform(F.col("_places")[label], share))

    def joined(labels: Sequence[str]) -> Column:
        return F.concat_ws(",", *(F.when(F.size(F.col("_places")[x]) > 0, F.lit(x)) for x in sorted(labels)))

    found = F.filter(
        F.transform("_words", lambda w, i: F.when(w.isin(indexed), F.struct(i.alias("at"), w.alias("word")))),
        lambda x: x.isNotNull(),
    )
    all_base = F.flatten(F.array(*(F.col("_places")[x] for x in base)))
    scores = [match(label, notice.split(), phrase.split()) for label, notice, phrase in templates]
    return (
        docs.withColumn("_words", _words(text))
        .withColumn("_index", found)
        .withColumn("_places", F.struct(*(places(label, phrase.split()).alias(label) for label, _, phrase in templates)))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "n_base": F.size(all_base).cast("long"),
            "first_word": F.array_min(all_base).cast("long"),
            "last_word": F.array_max(all_base).cast("long"),
            "base_labels": joined(base),
            "labels": joined([label for label, _, _ in templates]),
            "score": F.coalesce(F.greatest(*scores), F.lit(0.0)),
        })
        .drop("_words", "_index", "_places")
    )
