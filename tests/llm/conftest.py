"""Made-up documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


@pytest.fixture(scope="session")
def rows():
    """Prose from a small vocabulary with copies, near copies, shared passages and odd rows; all made up."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeilnorstuéß", k=rng.randint(2, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(n))

    texts = [prose(rng.randint(12, 160)) for _ in range(90)]
    passage = prose(40)
    texts += [texts[3], texts[3], texts[7].upper()]
    texts += [" ".join([*texts[k].split(" ")[:-1], "changed"]) for k in range(20, 30)]
    texts += [f"{prose(20)} {passage}\t{prose(9)}" for _ in range(6)]
    texts += [None, "", " \n ", "one", "two words", "same line\nsame line\n\n***", "x " * 3000, "   　 a  b"]
    found = [(2 * k, t, "en", f"s{k % 4}" if k % 9 else None, "-") for k, t in enumerate(texts)]
    return [*found, found[5], (None, texts[8], None, "s1", "-")]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
