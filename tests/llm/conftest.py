"""Small made-up documents: copies, repeats, empty and null texts, one long text."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, digest string, n_words int"


def made_texts(seed: int = 5, count: int = 250) -> list[str | None]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdéñßXY") for _ in range(rng.randint(1, 7)))
    bases = [[word() + rng.choice(("", "", ".", ",")) for _ in range(n)] for n in (1, 3, 6, 25, 60, 200)
             for _ in range(4)]
    texts: list[str | None] = [None, "", " \n\t ", "  two  spaces\n\n", "▁ marker", "x" * 30_000, "a  b"]
    for _ in range(count):
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(0, max(2, len(words) // 20))):
            words[rng.randrange(len(words))] = word()
        text = rng.choice((" ", " ", "\n")).join(words)
        texts.append(text.upper() if rng.random() < 0.05 else text)
    return texts


@pytest.fixture(scope="session")
def texts():
    return dict(enumerate(made_texts()))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents, with extra columns whose names operators use themselves."""
    rows = [(i, t, None, "s", len(t or ""), "x", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3, "doc_id")


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)
