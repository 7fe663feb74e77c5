"""The session of the surrounding tests, and small made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, secrets int, slot int"


def sentence(rng: random.Random, words: int) -> str:
    """Invented words; the seed decides."""
    return " ".join("".join(rng.choice("abdegilmnorstu") for _ in range(rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Clean texts, exact and near copies, and odd rows: nulls, empty, very long, one word, repeated."""
    rng = random.Random(5)
    texts: list[str | None] = [sentence(rng, rng.randint(5, 120)) + ".\n" + sentence(rng, 30) for _ in range(60)]
    for i in range(12):
        words = texts[i].split(" ")
        words[3] = "Changed"
        texts += [texts[i], " ".join(words), f"{sentence(rng, 9)} {texts[i + 20][:90]}"]
    texts += [None, "", "   ", "word", "\x00 ü 😀 ▁ x", "same same same same same " * 30, sentence(rng, 20_000)]
    found = [(i, t, "xx", f"host{i % 3}", len(t or ""), "clash", 1, 2) for i, t in enumerate(texts)]
    found[7] = (7, texts[7], None, None, None, None, None, None)
    return found


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd(spark, rows):
    """The same with a null key and repeated rows."""
    return spark.createDataFrame([*rows, rows[0], rows[1], (None, "a b c", None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
