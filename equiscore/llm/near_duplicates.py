"""Near-duplicate documents by MinHash bands, Bayesian pruning of candidates and exact verification.

A document is the set of its distinct five-word shingles. Documents with equal sets are one class
and go on as one representative. The first 128 of 512 minima are cut into 32 bands; classes that share
a band are candidates. At a similarity of 0.75, a pair misses all bands once in 200,000.

Candidates are compared batch by batch of their signatures. After each batch, a pair is dropped
when the posterior chance that it reaches the threshold falls below ``miss``. Survivors are
verified on their full sets. Not all pairs of a crowded band are looked at. Two passes keep every
link that matters for the components:

1. Within chunks of a band, each class is tied to the most similar one seen (a spanning tree).
2. Where a band still holds several components, every class outside the largest one meets all others
   there, chunk by chunk. Classes with a surviving partner in another component meet again with their
   full sets, and one verified link per pair of components is kept. Pairs are never written out.

Crowded bands are cut into chunks, by classes and by shingles, so no task holds a whole group.

Defined results for odd input: a null or empty text has no shingles, links with nothing and is its
own component; a text of fewer words than a shingle is one shingle; a null key counts as larger than any
other and stays null; repeated rows are copies; extra
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscore.llm.components import connected_components
from equiscore.llm.hashing import mixed, windows, word_hashes
from equiscore.llm.routing import NO_KEY, set_apart
from equiscore.session import cut_lineage

BANDS, ROWS = 32, 4
HASHES, BATCH = 512, 64
CHUNK, CHUNK_SHINGLES = 1000, 5_000_000
ROWS_PER_TASK, SHINGLES_PER_TASK = 20_000, 10_000_000
FACTORS = np.random.default_rng(7).integers(1, 2**63, (HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, n: int) -> np.ndarray:
    """The sorted distinct hashes of the text's ``n``-word shingles."""
    return np.unique(windows(word_hashes(text), n))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    least = np.full(len(FACTORS), np.uint64(2**64 - 1))
    for i in range(0, len(hashes), 512):
        least = np.minimum(least, (FACTORS * hashes[None, i : i + 512]).min(axis=1))
    return least


def compact(least: np.ndarray) -> bytes:
    """Eight bits of each minimum. Minima of large sets all begin with zeros, so their bits are mixed first."""
    return mixed(least).astype(np.uint8).tobytes()


def band_keys(least: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least[: BANDS * ROWS].reshape(BANDS, ROWS).T:
        keys = mixed(keys * np.uint64(0xD6E8FEB86659FD93) + column)
    return keys.view(np.int64)


def least_matches(threshold: float, miss: float) -> list[int]:
    """For each number of compared batches, the fewest equal minima with which a pair goes on.

    With a uniform prior, the similarity after m of n equal minima follows Beta(m + 1, n - m + 1).
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    bounds = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(s) + (n - m) * np.log1p(-s)
            density = np.exp(log - log.max())
            if density[s >= threshold].sum() >= miss * density.sum():
                bounds.append(m)
                break
    return bounds


def surviving(one: np.ndarray, others: np.ndarray, bounds: list[int]) -> np.ndarray:
    """Equal minima of one signature with each of the others, -1 where a batch ruled the pair out."""
    matches, alive = np.zeros(len(others), dtype=np.int64), np.arange(len(others))
    for i, bound in enumerate(bounds):
        part = slice(i * BATCH, (i + 1) * BATCH)
        matches[alive] += (others[alive, part] == one[part]).sum(axis=1)
        low = matches[alive] < bound
        matches[alive[low]] = -1
        alive = alive[~low]
    return matches


def stacked(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), dtype=np.uint8).reshape(len(signatures), -1)


def spanning_pairs(group: pd.DataFrame, bounds: list[int]) -> list[tuple[int, int]]:
    """A spanning forest of most similar pairs: grow a tree by the best edge, start anew where none survives."""
    ids, signatures = group["id"].to_numpy(), stacked(group["signature"])
    pairs, best, partner = [], np.full(len(ids), -1), np.zeros(len(ids), dtype=np.int64)
    left = np.arange(len(ids))
    while len(left):
        at = int(np.argmax(best[left]))
        node = left[at]
        if best[node] >= 0:
            pairs.append(tuple(sorted((int(ids[node]), int(ids[partner[node]])))))
        left = np.delete(left, at)
        found = surviving(signatures[node], signatures[left], bounds)
        better = found > best[left]
        best[left[better]], partner[left[better]] = found[better], node
    return pairs


def crossing_rows(group: pd.DataFrame, bounds: list[int]) -> list[list[int]]:
    """The rows of visiting classes and others that form a surviving pair across components.

    A pair that shares several bands counts in the first of them only.
    """
    components, visits, signatures = group["component"].to_numpy(), group["visits"].to_numpy(), stacked(group["signature"])
    homes, band = np.flatnonzero(visits == 0), int(group["number"].iloc[0])
    earlier = np.stack(group["bands"].to_numpy())[:, :band]
    used = np.zeros(len(group), dtype=bool)
    for node in np.flatnonzero(visits):
        there = homes[components[homes] != components[node]]
        there = there[surviving(signatures[node], signatures[there], bounds) >= 0]
        there = there[~(earlier[there] == earlier[node]).any(axis=1)]
        used[there] = True
        used[node] |= len(there) > 0
    return group.loc[used, ["band", "chunk", "id", "component", "visits"]].to_numpy().tolist()


def crossing_links(group: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links between components, verified on full sets; components that a link joins are one from then on."""
    ids, labels, visits = group["id"].to_numpy(), group["component"].to_numpy(copy=True), group["visits"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in group["set"]]
    homes, sizes = np.flatnonzero(visits == 0), np.array([len(x) for x in sets])
    known, codes = np.unique(np.concatenate([sets[i] for i in homes]), return_inverse=True)
    starts = np.r_[0, np.cumsum(sizes[homes])[:-1]]
    links = []
    for node in np.flatnonzero(visits):
        shared = np.isin(known, sets[node], assume_unique=True)
        common = np.add.reduceat(shared[codes], starts, dtype=np.int64)
        similar = 100 * common >= percent * (sizes[node] + sizes[homes] - common)
        there = homes[similar & (labels[homes] != labels[node])]
        joined, first = np.unique(labels[there], return_index=True)
        links += [tuple(sorted((int(ids[node]), int(x)))) for x in ids[there[first]]]
        labels[np.isin(labels, joined)] = labels[node]
    return links


def in_groups(rows: DataFrame, find: Callable, calls: int, columns: list[str]) -> DataFrame:
    """Apply ``find`` to the rows of each (band, chunk); many small groups share one of the ``calls``."""

    def found(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["band", "chunk", "id"], ignore_index=True)
        groups = part[["band", "chunk"]].to_numpy()
        cuts = np.flatnonzero((groups[1:] != groups[:-1]).any(axis=1)) + 1
        out = [x for a, b in zip([0, *cuts], [*cuts, len(part)]) if b - a > 1 for x in find(part.iloc[a:b])]
        return pd.DataFrame(out, columns=columns, dtype="int64").drop_duplicates()

    spread = F.pmod(F.xxhash64("band", "chunk"), F.lit(max(1, calls)))
    return rows.groupBy(spread).applyInPandas(found, ", ".join(f"{c} bigint" for c in columns)).distinct()


def signed_documents(docs: DataFrame, key: str, text: str, n: int) -> DataFrame:
    """id, n_shingles, set_id (128 bits of the set), signature (8 bits of each minimum) and bands."""

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text_ in batch["body"]:
                own = shingles(text_, n)
                least = signature(own)
                name = np.array([own.sum(), mixed(own ^ np.uint64(99)).sum()], dtype=np.uint64).tobytes()
                rows.append((len(own), name, compact(least), band_keys(least)))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_id", "signature", "bands"])
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("body")).mapInPandas(
        signed, "id bigint, n_shingles bigint, set_id binary, signature binary, bands array<bigint>")


def shingle_sets(docs: DataFrame, ids: DataFrame, key: str, text: str, n: int) -> DataFrame:
    """id and set (its sorted shingle hashes) of the documents with one of the ids."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "set": [shingles(t, n).tobytes() for t in batch["body"]]})

    bodies = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("body"))
    _, likely = set_apart(bodies, ids, "id")
    return likely.join(ids.distinct(), "id", "left_semi").mapInPandas(packed, "id bigint, set binary")


def verified_links(pairs: DataFrame, docs: DataFrame, key: str, text: str, n: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap by at least ``percent``."""

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.loc[np.array(keep, dtype=bool), ["a", "b"]]

    sets = shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), key, text, n)
    joined = pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b")
    return joined.select("a", "b", "set_a", "set_b").mapInPandas(similar, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75,
                    miss: float = 1e-6) -> DataFrame:
    """Per document: its key, n_shingles and component_id, the smallest key reachable over links."""
    bounds = least_matches(percent / 100, miss)
    docs = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias(key), text)
    signed = cut_lineage(signed_documents(docs, key, text, words))
    classes = cut_lineage(signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct("id", "n_shingles", "signature", "bands")).alias("c")).select("set_id", "c.*"))

    banded = classes.select("id", "n_shingles", F.posexplode("bands").alias("number", "band"))
    crowds = banded.groupBy("band").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size")).where("n > 1")
    crowds = crowds.select("band", F.greatest(F.ceil(F.col("n") / CHUNK), F.ceil(F.col("size") / CHUNK_SHINGLES)).alias("chunks"))
    crowded = cut_lineage(banded.join(crowds, "band").withColumn("part", F.pmod(F.xxhash64("id", "band"), "chunks")))
    signatures = classes.select("id", "signature")

    near = crowded.select("band", F.col("part").alias("chunk"), "id").join(signatures, "id")
    tried = cut_lineage(in_groups(near, lambda g: spanning_pairs(g, bounds), crowded.count() // ROWS_PER_TASK, ["a", "b"]))
    links = cut_lineage(verified_links(tried, docs, key, text, words, percent))
    parts = connected_components(links)

    placed = crowded.join(parts.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("m"))
    largest = sizes.groupBy("band").agg(
        F.max_by("component", "m").alias("largest"), (F.sum("m") - F.max("m")).alias("outside")).where("outside > 0")
    # Each of the band's chunks meets each share of the classes outside its largest component.
    open_bands = placed.join(largest, "band").withColumn("shares", F.least("chunks", F.ceil(F.col("outside") / CHUNK)))
    homes = open_bands.withColumn("share", F.explode(F.expr("sequence(0L, shares - 1)"))).withColumn("visits", F.expr("0L"))
    visitors = open_bands.where("component <> largest").withColumn("share", F.expr("part % shares")).withColumn(
        "part", F.explode(F.expr("sequence(0L, chunks - 1)"))).withColumn("visits", F.expr("1L"))
    meeting = cut_lineage(homes.union(visitors.select(homes.columns)).select(
        "number", "band", F.expr("part * shares + share").alias("chunk"), "id", "component", "visits"))
    crossing = cut_lineage(in_groups(
        meeting.join(classes.select("id", "signature", "bands"), "id"), lambda g: crossing_rows(g, bounds), meeting.count() // ROWS_PER_TASK,
        ["band", "chunk", "id", "component", "visits"]))
    load = crossing.join(classes.select("id", "n_shingles"), "id").agg(F.sum("n_shingles")).first()[0] or 0
    sets = shingle_sets(docs, crossing.select("id"), key, text, words)
    more = in_groups(crossing.join(sets, "id"), lambda g: crossing_links(g, percent), load // SHINGLES_PER_TASK, ["a", "b"])
    components = connected_components(links.union(more))

    of_class = classes.select("set_id", "id").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "set_id", F.coalesce("component", "id").alias("component"))
    linked = signed.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))

    def named(id_: Column) -> Column:
        return F.when(id_ != NO_KEY, id_)

    return linked.join(of_class, "set_id", "left").select(
        named(F.col("id")).alias(key), "n_shingles", named(F.coalesce("component", "id")).alias("component_id"))
