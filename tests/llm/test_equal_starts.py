"""Groups of equal byte strings, found by sorted suffixes, against a plain dictionary."""

from __future__ import annotations

import numpy as np

from equiscore.llm.repeated_passages import groups_of_equal_starts, suffix_ranks


def test_groups_are_those_of_equal_strings():
    rng = np.random.default_rng(3)
    for least in (16, 20, 50, 62, 79):
        text = rng.integers(97, 99 + least % 5, 400).astype(np.uint8)
        lengths = rng.integers(least, least + 35, 20)
        contexts = [text[a : a + n] for a, n in zip(rng.integers(0, 280, 20), lengths)]
        groups, at, found = groups_of_equal_starts(np.concatenate(contexts), lengths, least), 0, set()
        for context in contexts:
            found |= {(context[i : i + least].tobytes(), int(groups[at + i])) for i in range(len(context) - least + 1)}
            at += len(context)
        assert len(found) == len({s for s, _ in found}) == len({g for _, g in found})


def test_the_sort_already_tells_borders_within_21_symbols():
    symbols = np.random.default_rng(4).integers(1, 3, 500)
    rank, borders, known = suffix_ranks(symbols, 51)
    assert known == 21
    suffixes = np.argsort(rank)
    starts = [symbols[s : s + known].tolist() for s in suffixes]
    assert borders.tolist() == [True] + [a != b for a, b in zip(starts, starts[1:])]
