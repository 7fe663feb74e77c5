"""Links between components of a crowded band against all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from equiscore.llm import near_duplicates
from equiscore.llm.near_duplicates import crossing_links


def components(ids: range, links: list[tuple[int, int]]) -> dict[int, int]:
    group = {i: i for i in ids}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_links_join_what_all_pairs_join():
    random = np.random.default_rng(3)
    ids = range(60)
    # Subsets of one base of 40 shingles, so that pairs lie on both sides of the threshold.
    sets = [np.sort(random.choice(40, random.integers(28, 39), replace=False)).astype(np.uint64) for _ in ids]
    rows = [(i, i, visits, sets[i].tobytes()) for i in ids for visits in (0, 1)]
    links = crossing_links(pd.DataFrame(rows, columns=["id", "component", "visits", "set"]), 75)
    pairs = [(a, b) for a in ids for b in range(a)
             if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))]
    assert 0 < len(pairs) < 60 * 59 / 2 and set(links) <= {(b, a) for a, b in pairs}
    assert len(links) < 60 and components(ids, links) == components(ids, pairs)


def test_long_texts_of_a_crowded_band_join_like_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK", 4)
    random = np.random.default_rng(8)
    # Edited copies of invented texts; the number of edits puts pairs on both sides of the threshold.
    texts = []
    for family in range(4):
        base = [f"w{family}x{i}" for i in range(1500)]
        for copy in range(30):
            words = list(base)
            for i in random.choice(1500, random.integers(17, 26), replace=False):
                words[i] = f"e{copy}x{i}"
            texts.append(" ".join(words))
    sets = [near_duplicates.shingles(t, 5) for t in texts]
    pairs = []
    for a in range(len(sets)):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                pairs.append((a, b))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == components(range(len(texts)), pairs)


def test_signatures_of_long_unrelated_texts_differ(spark):
    texts = [(i, " ".join(f"w{i}x{k}" for k in range(3000))) for i in range(2)]
    signed = near_duplicates.signed_documents(spark.createDataFrame(texts, "doc_id int, text string"), "doc_id", "text", 5)
    one, other = (np.frombuffer(r.signature, np.uint8) for r in signed.collect())
    assert (one == other).mean() < 0.03
