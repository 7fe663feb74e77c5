"""The most random window of a key run, against counting every window anew. All strings are made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from equiscore.llm.secret_scan import find_secrets, top_window_entropy


def entropy(window: str) -> float:
    return -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())


def test_top_entropy_equals_a_count_of_every_window(spark):
    rng = random.Random(3)
    texts = ["", "a", "abcdefg", "aaaaaaaa", "abababab"] + [
        "".join(rng.choice("ab1+/=-_XYZ"[: rng.randint(1, 11)]) for _ in range(rng.randint(8, 60))) for _ in range(80)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r[0]: r[1] for r in rows.select("text", top_window_entropy(rows.text, 8)).collect()}
    for text in texts:
        windows = [text[i:i + 8] for i in range(len(text) - 7)]
        assert found[text] == pytest.approx(max(map(entropy, windows), default=0.0), abs=1e-9)


def test_long_runs_are_searched_whole(spark):
    rng = random.Random(5)
    harmless = "ab/cd/12/" * 10_000
    noise = "".join(rng.choice("abcdefghjkmnpqrstuvwxyzABCDEFGHJKLMN123456789") for _ in range(30))
    rows = spark.createDataFrame([(1, harmless), (2, "x " + "g1" * 20_000 + noise), (3, "g1" * 20_000)], "id int, text string")
    found = {r.id: [(s.start, s.end) for s in r.secrets] for r in find_secrets(rows).collect()}
    assert found == {1: [], 2: [(2, 40_032)], 3: []}
