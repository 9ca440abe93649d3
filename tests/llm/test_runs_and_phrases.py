"""Runs of repeated passages, phrases and toxicity, against brute force and held-out labels. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimwise.llm import collocations, periodic_runs, queries, toxicity
from claimwise.llm.texts import pack_words


def all_runs(words, min_length, min_copies):
    """Runs by comparing each word with the one a period later, for every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        k = 0
        while k < len(words) - period:
            start = k
            while k < len(words) - period and words[k] == words[k + period]:
                k += 1
            length = k + period - start
            if k > start and length >= 2 * period:
                found.setdefault((start, length), period)
            k += k == start
    return sorted((s, p, n) for (s, n), p in found.items() if n >= max(min_length, min_copies * p))


def repetitive(rng, letters):
    middle = rng.choices(letters, k=rng.randint(1, 9)) * 20
    return rng.choices(letters, k=rng.randint(0, 30)) + middle[: rng.randint(0, 70)] + rng.choices(letters, k=rng.randint(0, 20))


@pytest.mark.parametrize("limits", [(24, 3), (6, 3), (4, 2)])
def test_runs_equal_brute_force(limits):
    rng = random.Random(3)
    for _ in range(150):
        texts = [repetitive(rng, "abcd"[: rng.randint(1, 4)]) for _ in range(4)]
        words = pack_words([[x.encode() for x in text] for text in texts])
        got = [[] for _ in texts]
        for start, length, period in zip(*periodic_runs.runs_of_words(words, *limits)):
            row = words.row[start]
            got[row].append((start - words.first[row], period, length))
        assert got == [all_runs(text, *limits) for text in texts]


def test_collapsed_texts(spark, docs, rows, empty):
    rng = random.Random(4)
    texts = [None, "", " \n", "one  two\tthree", "a " * 40, "x y z\n" * 30 + "end", *(" ".join(repetitive(rng, "ab")) for _ in range(40))]
    table = spark.createDataFrame([(k, x, "-") for k, x in enumerate([*texts, texts[5]])], "doc_id long, text string, runs string")
    got = {x.doc_id: x for x in periodic_runs.collapse_runs(table).collect()}
    for k, text in enumerate(texts):
        words = (text or "").split()
        runs = all_runs(words, 24, 3)
        assert [(x.start, x.period, x.length) for x in got[k].runs] == runs
        gone = {i for start, period, length in runs for i in range(start + period, start + length)}
        assert got[k].collapsed_text == (" ".join(x for i, x in enumerate(words) if i not in gone) if runs else text)
    assert got[len(texts)].runs == got[5].runs
    assert periodic_runs.collapse_runs(docs).count() == len(rows) and periodic_runs.collapse_runs(empty).count() == 0
    best = {x.doc_id: x for x in queries.run_summary(table.select("doc_id", "text")).collect()}
    assert best[5][1:6] == (1, 0, 90, 3, 30_000) and best[0][1:6] == (0, None, None, None, None)
    assert best[0].runs_sha256 == best[0].collapsed_sha256 == best[1].collapsed_sha256


def phrases_by_hand(rows, least, longest, top):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")):
            words = [x for x in re.split("[ \t]", piece) if x]
            total[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    frequent = {k: n for k, n in counts.items() if n >= least}
    inner = {
        (k[0], *k[i:j]) for k, n in frequent.items() for i in range(1, len(k)) for j in range(i + 2, len(k) + 1)
        if j - i < len(k) - 1 and n >= frequent[k[0], *k[i:j]]
    }
    out = []
    for lang, n in total.items():
        ranked = []
        for key, a in frequent.items():
            if key[0] == lang and len(key) > 2 and key not in inner:
                cuts = [(frequent[key[:k]], frequent[lang, *key[k:]]) for k in range(2, len(key))]
                score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
                ranked.append((-score, -a, " ".join(key[1:]).encode(), left, right))
        out += [(lang, k, x[2].decode(), -x[1], x[3], x[4], n, -x[0]) for k, x in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shards", [1, 3])
def test_collocations_equal_brute_force(spark, empty, shards):
    rng = random.Random(6)
    words = ["the", "Of", "new", "york", "city", "hall", "é", "ÉCOLE", "a", "b", "c\x85d"]
    texts = [
        "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", " ", ", ", ".\n", "\n"]) for _ in range(rng.randint(1, 60)))
        + rng.choice(["", "new york city hall ", "New  York\tcity hall opens late"]) for _ in range(150)
    ]
    rows = [(x, rng.choice(["en", "fr", None, "und", ""]), "-") for x in [*texts, *texts[:1] * 40, None, "", " .\n"]]
    table = spark.createDataFrame(rows, "text string, lang string, n string")
    got = collocations.find_collocations(table, least=12, top=30, shards=shards)
    want = phrases_by_hand([(x, "und" if lang is None else lang) for x, lang, _ in rows], 12, 5, 30)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 50
    assert collocations.find_collocations(empty).count() == 0


def test_scans_hand_on_only_frequent_phrases(spark):
    texts = [("en", " ".join(f"common rare{k}x{i}" for i in range(200)), 0, 0) for k in range(20)]
    table = spark.createDataFrame(texts, collocations._TEXTS)
    assert collocations._scan(table, None, None, 5, True, 10).count() == 1


def test_scores_of_very_frequent_phrases_are_exact(spark):
    big = 4_000_000_000_000
    row = spark.range(1).select(*(F.lit(x).alias(n) for n, x in (("a", big - 1), ("l", big + 3), ("r", big), ("n", 9 * big))))
    assert row.select(collocations.attraction()).first()[0] == 1000 * (big - 1) * 9 * big // ((big + 3) * big)


def test_toxicity_of_held_out_texts(spark, empty):
    rng = random.Random(8)
    plain = ["".join(rng.choices("aeilnorst", k=5)) for _ in range(300)]
    insults = ["zorb", "quaxil", "vribble"]  # stand for insults

    def text(toxic):
        words = rng.choices(plain, k=rng.randint(20, 80))
        for _ in range(3 * toxic):
            words.insert(rng.randint(0, len(words)), rng.choice(insults))
        return " ".join(words)

    rows = [(k, text(k % 5 == 0), int(k % 5 == 0)) for k in range(600)]
    docs = spark.createDataFrame([(k, x, "-") for k, x, _ in rows] + [(-1, None, "-"), (-2, "", "-"), (-3, "you Z0RB, you vr1bble!", "-")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, x) for k, _, x in rows] + [(-2, None), (None, 1), (9999, 1)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(docs, labels.where("doc_id % 3 <> 0"))
    got = {x.doc_id: x for x in toxicity.score_toxicity(docs, model).collect()}
    held = [(k, x) for k, _, x in rows if k % 3 == 0]
    assert sum(got[k].predicted == x for k, x in held) >= 0.98 * len(held)
    assert got[-1].score == got[-2].score and got[-1].predicted == 0 and got[-3].predicted == 1
    assert all(0 <= x.score <= 1 for x in got.values())
    none = toxicity.train_toxicity_model(docs, labels.where("toxic = 0"))
    assert none is None and toxicity.score_toxicity(docs, none).where("predicted = 1").count() == 0
    assert toxicity.score_toxicity(empty, model).count() == 0


def test_pooled_shares_rise():
    rng = np.random.default_rng(0)
    odds = np.round(rng.normal(size=400), 1)
    at, share = toxicity._rising(odds, (rng.random(400) < 1 / (1 + np.exp(-odds))).astype(float))
    assert (np.diff(at) >= 0).all() and (np.diff(share) >= 0).all() and share[0] < 0.3 < 0.7 < share[-1]
