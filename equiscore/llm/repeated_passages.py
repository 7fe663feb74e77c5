"""Remove passages that an earlier document already has, byte for byte.

A byte goes if it lies in a string of ``least`` bytes that also starts in a document with a smaller
key. Strings are judged on the input, overlaps count, and matches never cross documents.

Every such string holds an anchor: the 16-byte piece with the smallest hash in it. Equal strings have
equal anchors, so only texts around anchors that several documents share can repeat. These contexts
go to the bucket of their anchor. There a Burrows-Wheeler transform of the distinct contexts is built,
and intervals are extended backward breadth first. The sort tells where neighbouring suffixes differ
within their first characters. From there each turn gives the places where they share one character
more, and it stops at ``least``. What is still joined then shares at least that many, and the
smallest key of each such group decides.

Documents are packed into blocks once. A block sends each distinct anchor and each distinct context
once, with the smallest key that has it, so a passage in most documents costs one entry per block.

Defined results for odd input: a null or empty text has no bytes; a null key counts as larger than
any other; rows with the same key never take bytes from each other; extra columns are ignored; an
empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscore.llm.hashing import BYTE_VALUES, POWERS, mixed
from equiscore.llm.routing import NO_KEY, bucket_bits, in_blocks, joined_answer, new_block_name, slices_by_bucket, stored_blocks, text_size, with_answers
from equiscore.session import cut_lineage

PIECE = 16
PLACE_BITS = 30
BYTES_PER_BUCKET = 6_000_000
# A bucket's contexts are worked on in 2**3 parts by anchor, which fit a processor's cache better.
PART_BITS = 3


def packed_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of documents with their texts as compressed UTF-8."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in in_blocks(batch, "body"):
                texts = [t.encode("utf-8", "surrogatepass") for t in rows["body"]]
                yield pd.DataFrame({"block": [new_block_name()], "ids": [rows["id"].to_numpy()],
                                    "sizes": [np.array([len(t) for t in texts])], "bytes": [zlib.compress(b"".join(texts), 1)]})

    return docs.mapInPandas(packed, "block bigint, ids array<bigint>, sizes array<bigint>, bytes binary")


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    span, out = 1, values
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    return np.minimum(out[: len(values) - width + 1], out[width - span :]) if width > span else out


class Contexts:
    """The anchors of a block: runs of strings that share an anchor, with the text they cover."""

    def __init__(self, row, least: int):
        self.sizes, self.raw = np.asarray(row.sizes), np.frombuffer(zlib.decompress(row.bytes), np.uint8)
        n, ids = len(self.raw), np.asarray(row.ids)
        self.starts = self.stops = np.empty(0, np.int64)
        self.hashes, self.keys = np.empty(0, np.uint64), np.empty(0, np.int64)
        if n < least:
            return
        pieces, factor = BYTE_VALUES[self.raw], 0x9E3779B97F4A7C15
        for span in (1, 2, 4, 8):
            pieces = pieces[:-span] * np.uint64(factor) + pieces[span:]
            factor = factor * factor % 2**64
        pieces = mixed(pieces)
        places = np.arange(len(pieces), dtype=np.uint64)
        # Hash above, place below: the minimum is the anchor, the leftmost of equals.
        smallest = sliding_min(pieces >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | places, least - PIECE + 1)
        ends = np.repeat(np.cumsum(self.sizes), self.sizes)
        inside = np.flatnonzero(ends[: len(smallest)] - np.arange(len(smallest)) >= least)
        if not len(inside):
            return
        anchors = (smallest[inside] & np.uint64(2**PLACE_BITS - 1)).astype(np.int64)
        new = np.r_[True, (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1] + 1)]
        self.starts, self.stops = inside[new], inside[np.r_[np.flatnonzero(new)[1:] - 1, len(inside) - 1]] + least
        # Anchors have small hashes by choice; hashed again they spread over all buckets.
        self.hashes, self.keys = mixed(pieces[anchors[new]] ^ np.uint64(PIECE)), np.repeat(ids, self.sizes)[self.starts]

    def distinct_anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct hashes, whether several keys have each, and each run's number among them."""
        hashes, where = np.unique(self.hashes, return_inverse=True)
        low, high = np.full(len(hashes), NO_KEY), np.full(len(hashes), -(2**63))
        np.minimum.at(low, where, self.keys)
        np.maximum.at(high, where, self.keys)
        return hashes, low < high, where

    def keep(self, chosen: np.ndarray) -> None:
        self.starts, self.stops, self.hashes, self.keys = (
            x[chosen] for x in (self.starts, self.stops, self.hashes, self.keys))

    def distinct(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct contexts by their anchor's bucket: a run that shows each, its hash and smallest key; each run's number."""
        POWERS.to(len(self.raw) + 1)
        sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[self.raw] * POWERS.up[: len(self.raw)])]
        names = mixed((sums[self.stops] - sums[self.starts]) * POWERS.down[self.starts] + self.stops.astype(np.uint64) - self.starts.astype(np.uint64))
        # Small numbers are sorted faster.
        buckets = (self.hashes >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.min_scalar_type(1 << bits))
        first, where = distinct_by(buckets, names)
        keys = np.full(len(first), NO_KEY)
        np.minimum.at(keys, where, self.keys)
        return first, names[first], keys, where


def distinct_by(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct pair of values, in sorted order, and every pair's number among them."""
    order = np.argsort(minor)
    order = order[np.argsort(major[order], kind="stable")]
    one, two = major[order], minor[order]
    new = np.r_[True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])][: len(order)]
    where = np.empty(len(order), np.int64)
    where[order] = np.cumsum(new) - 1
    return order[new], where


def expanded(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for each start as many as its length."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def suffix_ranks(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The rank of every suffix by its first ``least`` symbols or more: sort by 7 symbols, then by runs of ranks.

    Below 2**21 suffixes three ranks fit into one sort key (7, 21, 63 symbols), else two. The last key begins with what
    the sort before it found, so it also tells which neighbours differ within fewer symbols: these borders and that number.
    """
    n, reach, known, top = len(symbols), 7, 1, 54
    padded, key = np.r_[symbols, np.zeros(reach, np.int64)], np.zeros(n, np.int64)
    for i in range(reach):
        key = key << 9 | padded[i : n + i]
    joined, width = (3, 21) if n < 2**21 else (2, 31)
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.int64)
        if reach >= least:
            rank[order] = np.arange(n)
            ordered >>= top
            return rank, np.r_[True, ordered[1:] != ordered[:-1]], known
        rank[order] = np.cumsum(np.r_[1, ordered[1:] != ordered[:-1]])
        key = rank.copy()
        for i in range(1, joined):
            key <<= width
            key[: max(0, n - i * reach)] |= rank[i * reach :]
        known, top, reach = reach, width * (joined - 1), reach * joined


def groups_of_equal_starts(contexts: np.ndarray, lengths: np.ndarray, least: int) -> np.ndarray:
    """For every byte of the contexts a number; equal numbers share the next ``least`` bytes.

    ``contexts`` are the bytes of all contexts in a row. An end mark follows each. Bytes less than
    ``least`` before an end get numbers of no meaning.
    """
    total = len(contexts) + len(lengths)
    places = expanded(np.cumsum(lengths + 1) - lengths - 1, lengths)
    symbols = np.zeros(total, np.int64)
    symbols[places] = contexts.astype(np.int64) + 1
    rank, fresh, known = suffix_ranks(symbols, least + 1)
    suffixes = np.empty(total, np.int64)
    suffixes[rank] = np.arange(total)
    # The transform: ``back[r]`` is the place, among sorted suffixes, of suffix r without its first symbol.
    back = np.r_[rank[1:], rank[:1]][suffixes].astype(np.int32)
    joined = np.flatnonzero(~fresh)
    before, after = back[joined - 1], back[joined]
    for _ in range(known, least):
        # A new border inside (back[r - 1], back[r]] moves one symbol to the front: r is a border too.
        count = np.cumsum(fresh, dtype=np.int32)
        opened = count[after] > count[before]
        fresh[:] = False
        fresh[joined[opened]] = True
        joined, before, after = joined[~opened], before[~opened], after[~opened]
    border = np.ones(total, dtype=np.int32)
    border[joined] = 0
    return np.cumsum(border)[rank[places]] - 1


def ask_anchors(blocks: DataFrame, bits: int, least: int) -> DataFrame:
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                hashes, several, _ = Contexts(row, least).distinct_anchors()
                short = (hashes << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
                yield pd.DataFrame([(b, row.block, short[s].tobytes(), several[s].tobytes())
                                    for b, s in slices_by_bucket(hashes, bits)], columns=["bucket", "block", "anchors", "several"])

    return blocks.mapInPandas(ask, "bucket int, block bigint, anchors binary, several binary")


def answer_anchors(part: pd.DataFrame) -> pd.DataFrame:
    """For each anchor of each block whether any other document has it."""
    anchors = np.frombuffer(b"".join(part["anchors"]), np.uint32)
    several = np.frombuffer(b"".join(part["several"]), bool)
    _, where = np.unique(anchors, return_inverse=True)
    repeated = (np.bincount(where) + np.bincount(where, weights=several) > 1)[where]
    ends = np.cumsum(part["several"].str.len().to_numpy())
    return pd.DataFrame({"block": part["block"], "bucket": part["bucket"],
                         "answer": [repeated[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)]})


def repeated_contexts(row, least: int) -> Contexts:
    own = Contexts(row, least)
    own.keep(joined_answer(row.answer, bool)[own.distinct_anchors()[2]])
    return own


def ask_contexts(blocks: DataFrame, bits: int, least: int) -> DataFrame:
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                own = repeated_contexts(row, least)
                first, names, keys, _ = own.distinct(bits)
                lengths, anchors = own.stops[first] - own.starts[first], own.hashes[first]
                # The part of its bucket in which a context is worked on follows from its anchor too.
                parts = (anchors << np.uint64(bits) >> np.uint64(64 - PART_BITS)).astype(np.uint8)
                yield pd.DataFrame(
                    [(b, row.block, parts[s].tobytes(), names[s].tobytes(), keys[s].tobytes(), lengths[s].astype(np.uint8).tobytes(),
                      zlib.compress(own.raw[expanded(own.starts[first[s]], lengths[s])].tobytes(), 1))
                     for b, s in slices_by_bucket(anchors, bits)],
                    columns=["bucket", "block", "parts", "names", "keys", "lengths", "bytes"])

    return blocks.mapInPandas(
        ask, "bucket int, block bigint, parts binary, names binary, keys binary, lengths binary, bytes binary")


def answer_contexts(part: pd.DataFrame, least: int) -> pd.DataFrame:
    """For each context of each block one bit per string in it: whether a smaller key has the string."""
    parts_, names, keys, lengths = (
        np.frombuffer(b"".join(part[c]), kind)
        for c, kind in (("parts", np.uint8), ("names", np.uint64), ("keys", np.int64), ("lengths", np.uint8)))
    raw = np.frombuffer(b"".join(map(zlib.decompress, part["bytes"])), np.uint8)
    lengths = lengths.astype(np.int64)
    first, where = distinct_by(parts_, names)
    smallest = np.full(len(first), NO_KEY)
    np.minimum.at(smallest, where, keys)
    own = lengths[first]
    offsets, parts, n_groups = (np.cumsum(lengths) - lengths)[first], [], 0
    for _, s in slices_by_bucket(parts_[first].astype(np.uint64) << np.uint64(64 - PART_BITS), PART_BITS):
        parts.append(groups_of_equal_starts(raw[expanded(offsets[s], own[s])], own[s], least) + n_groups)
        n_groups = int(parts[-1].max()) + 1
    groups, strings = np.concatenate(parts), own - least + 1
    groups = groups[expanded(np.cumsum(own) - own, strings)]
    group_key = np.full(n_groups, NO_KEY)
    np.minimum.at(group_key, groups, np.repeat(smallest, strings))
    # Back to the contexts as the blocks sent them.
    counts = strings[where]
    begin = np.cumsum(counts) - counts
    taken = group_key[groups[expanded((np.cumsum(strings) - strings)[where], counts)]] < np.repeat(keys, counts)
    bit = (np.arange(len(taken)) - np.repeat(begin, counts)).astype(np.uint64)
    masks = np.add.reduceat(taken.astype(np.uint64) << bit, begin)
    ends = np.cumsum(part["names"].str.len().to_numpy() // 8)
    return pd.DataFrame({"block": part["block"], "bucket": part["bucket"],
                         "answer": [masks[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)]})


def removed_bytes(row, bits: int, least: int) -> np.ndarray:
    """Which bytes of a block go, from the answers on its contexts."""
    own = repeated_contexts(row, least)
    covered = np.zeros(len(own.raw) + 1, np.int64)
    if len(own.starts):
        _, _, keys, where = own.distinct(bits)
        counts = own.stops - own.starts - least + 1
        masks = joined_answer(row.masks, np.uint64)[where]
        bit = (np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.uint64)
        # Within the block a smaller key may have the very same context.
        taken = (np.repeat(masks, counts) >> bit & np.uint64(1) == 1) | np.repeat(own.keys > keys[where], counts)
        at = expanded(own.starts, counts)[taken]
        covered += np.bincount(at, minlength=len(covered)) - np.bincount(at + least, minlength=len(covered))
    return np.cumsum(covered[:-1]) > 0


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 50) -> DataFrame:
    """Per document: its key, n_bytes, n_removed, n_spans (removed runs) and ``kept``, the remaining bytes."""
    if not PIECE <= least <= PIECE + 63:
        raise ValueError(f"least must lie between {PIECE} and {PIECE + 63} bytes")
    bits = bucket_bits(text_size(docs, text), BYTES_PER_BUCKET)
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    blocks = stored_blocks(packed_blocks(rows))
    shared = cut_lineage(ask_anchors(blocks, bits, least).groupBy("bucket").applyInPandas(
        answer_anchors, "block bigint, bucket int, answer binary"))
    blocks = with_answers(blocks, shared)
    masks = ask_contexts(blocks, bits, least).groupBy("bucket").applyInPandas(
        lambda part: answer_contexts(part, least), "block bigint, bucket int, answer binary")
    judged = with_answers(blocks.withColumnRenamed("answer", "shared"), masks).withColumnsRenamed({"answer": "masks", "shared": "answer"})

    def cleaned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                raw, gone = np.frombuffer(zlib.decompress(row.bytes), np.uint8), removed_bytes(row, bits, least)
                ends, out = np.cumsum(row.sizes), []
                for id_, a, b in zip(row.ids, [0, *ends[:-1]], ends):
                    lost = gone[a:b]
                    spans = int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum())
                    out.append((id_, b - a, int(lost.sum()), spans, raw[a:b][~lost].tobytes()))
                yield pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return judged.mapInPandas(cleaned, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").select(
        F.when(F.col("id") != NO_KEY, F.col("id")).alias(key), "n_bytes", "n_removed", "n_spans", "kept")
