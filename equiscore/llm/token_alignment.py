"""Align the tokens of two tokenizers over the same bytes, and count which ids meet across a corpus.

A text is encoded twice: by a byte-level BPE vocabulary (side A, with a space put before the text) and
by a SentencePiece model (side B, which puts that space itself). Both token rows cover the same bytes.
For every token start, ``pandas.merge_asof``, keyed by document, finds the token of the other side
that covers it; both directions together give all overlaps. Where overlapping tokens end at the
same byte, a group of tokens ends. Within a group, every A token is linked to every B token.

How many documents hold a pair of linked ids is counted over the whole corpus. Documents are packed
into blocks of bounded text. A block lists each pair once, so the counts are a plain aggregation with
partial sums, and a common pair sends one row per block. The counts go back to the blocks by a join.
A group's links are worked out from its distinct ids and their numbers, never one by one.

Defined results for odd input: a text that is null, empty, or whose tokens on either side don't add
up to its bytes (a literal "▁" for instance) has no tokens: its counts are 0 and its groups are ''.
A null key stays null; repeated rows count as a document each; extra columns are ignored; an
empty table gives an empty result.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from equiscore.llm.pieces import BLANK, read_model
from equiscore.llm.repeated_passages import expanded
from equiscore.llm.routing import NO_KEY, in_blocks, new_block_name
from equiscore.session import cut_lineage

# How the byte-level vocabulary splits a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder's pattern engine gives up on longer runs of white space.
LONG_BLANK = re.compile(r"\s{2000}")
# Small enough for a block's arrays to stay in a processor's cache.
BLOCK_CHARACTERS = 1_000_000
ID = np.int64(2**32 - 1)
BLOCKS = ("block bigint, ids array<bigint>, sizes_a array<bigint>, sizes_b array<bigint>, tokens_a binary, tokens_b binary, "
          "pairs array<bigint>, holders array<bigint>")
ALIGNED = "id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: a printable one for itself, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelTokens:
    """Side A: a byte-level BPE vocabulary in the JSON format of ``tokenizers``.

    Where the ids follow the order of merges, ``tiktoken`` gives the same tokens in a fraction of the time.
    """

    def __init__(self, file: bytes):
        self.slow = Tokenizer.from_str(file.decode())
        self.slow.encode_special_tokens = True
        characters, model = byte_characters(), json.loads(file)
        vocabulary = model["model"]["vocab"]
        added = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(map(characters.__getitem__, token)): i for token, i in vocabulary.items() if token not in added}
        self.content = [b""] * self.slow.get_vocab_size()
        for token, i in ranks.items():
            self.content[i] = token
        merged = [vocabulary["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["model"]["merges"]]
        self.fast = None
        if merged == sorted(merged):
            self.fast = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        text = " " + text
        if self.fast is None or LONG_BLANK.search(text):
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, dtype=np.int64)
        return np.array(self.fast.encode_ordinary(text), dtype=np.int64)


class PieceTokens:
    """Side B: a SentencePiece model."""

    def __init__(self, file: bytes):
        self.model = SentencePieceProcessor(model_proto=file)
        pieces = ((i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size()))
        self.content = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_unknown(i) or self.model.is_control(i)
                        else p.replace(BLANK, " ").encode() for i, p in pieces]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), dtype=np.int64)


@lru_cache(maxsize=2)
def load_tokenizers(byte_level: bytes, pieces: bytes) -> tuple[ByteLevelTokens, PieceTokens]:
    return ByteLevelTokens(byte_level), PieceTokens(pieces)


class Side:
    """The tokens of one tokenizer over the documents of a block, with the bytes where each starts and ends.

    Bytes are counted on from document to document.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, lengths: np.ndarray):
        self.tokens, self.document = tokens, np.repeat(np.arange(len(sizes)), sizes)
        self.ends = np.cumsum(lengths[tokens])
        self.starts = self.ends - lengths[tokens]
        self.group = np.empty(0, np.int64)

    def frame(self, name: str) -> pd.DataFrame:
        return pd.DataFrame({"start": self.starts, "document": self.document, name: self.ends})


def cut_into_groups(a: Side, b: Side) -> np.ndarray:
    """Set the group of every token: a group ends where a token of either side ends together with one of the other.

    Returns the document of each group.
    """
    left, right = a.frame("a"), b.frame("b")
    closed = np.zeros(int(a.ends[-1]) + 1 if len(a.ends) else 1, dtype=bool)
    for one, other in ((left, right), (right, left)):
        overlaps = pd.merge_asof(one, other, on="start", by="document")
        closed[overlaps["a"].to_numpy()[(overlaps["a"] == overlaps["b"]).to_numpy()]] = True
    for side in (a, b):
        last = closed[side.ends]
        side.group = np.cumsum(last) - last
    return a.document[closed[a.ends]]


def linked_ids(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, pair, links) for each pair of distinct ids in a group; a pair holds the A id above, the B id below."""
    (ids_a, n_a), (ids_b, n_b) = (np.unique(s.group << 32 | s.tokens, return_counts=True) for s in (a, b))
    group, others = ids_a >> 32, np.bincount(ids_b >> 32)
    first, others = (np.cumsum(others) - others)[group], others[group]
    own, other = np.repeat(np.arange(len(ids_a)), others), expanded(first, others)
    return group[own], (ids_a[own] & ID) << 32 | ids_b[other] & ID, n_a[own] * n_b[other]


def documents_with(pair: np.ndarray, document: np.ndarray, pairs: int) -> np.ndarray:
    """How many documents each pair, given by its number, occurs in."""
    both = np.sort(pair << 32 | document)
    return np.bincount(both[np.r_[True, both[1:] != both[:-1]][: len(both)]] >> 32, minlength=pairs)


def group_texts(a: Side, b: Side, names: np.ndarray, documents: int) -> list[str]:
    """Each document's groups as text, "a1,a2|b1;a3|b2,b3": decimal ids, A before B.

    ``names`` has every id followed by ",", then every id followed by "|" and by ";".
    """
    kinds = len(names) // 3
    order = np.argsort(np.r_[a.group * 2, b.group * 2 + 1], kind="stable")
    parts = []
    for side, mark in ((a, 1), (b, 2)):
        last = np.r_[side.group[1:] != side.group[:-1], True] if len(side.group) else np.empty(0, bool)
        parts.append(side.tokens + np.where(last, mark * kinds, 0))
    words = names[np.concatenate(parts)[order]].tolist()
    ends = np.cumsum(np.bincount(np.r_[a.document, b.document], minlength=documents)).tolist()
    return ["".join(words[start:end])[:-1] for start, end in zip([0, *ends[:-1]], ends)]


def packed_blocks(docs: DataFrame, files: object) -> DataFrame:
    """Blocks of documents: their tokens on both sides, and each pair of linked ids with the number of documents that hold it."""

    def both(text: str, a: ByteLevelTokens, b: PieceTokens) -> tuple[np.ndarray, np.ndarray]:
        sides, raw = (a.encode(text), b.encode(text)), b" " + text.encode()
        if any(b"".join(map(s.content.__getitem__, t.tolist())) != raw for s, t in zip((a, b), sides)):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return sides

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = load_tokenizers(*files.value)
        lengths = [np.array([len(c) for c in s.content]) for s in (a, b)]
        kinds = [np.min_scalar_type(len(x)) for x in lengths]
        for batch in batches:
            for rows in in_blocks(batch, "body", BLOCK_CHARACTERS):
                tokens = list(zip(*[both(t, a, b) if t else (np.empty(0, np.int64),) * 2 for t in rows["body"]]))
                sizes = [np.array([len(t) for t in side]) for side in tokens]
                one, two = (Side(np.concatenate(t), n, own) for t, n, own in zip(tokens, sizes, lengths))
                of_group = cut_into_groups(one, two)
                group, pair, _ = linked_ids(one, two)
                pairs, where = np.unique(pair, return_inverse=True)
                yield pd.DataFrame({
                    "block": [new_block_name()], "ids": [rows["id"].to_numpy()], "sizes_a": [sizes[0]], "sizes_b": [sizes[1]],
                    **{f"tokens_{n}": [zlib.compress(s.tokens.astype(k).tobytes(), 1)] for n, s, k in (("a", one, kinds[0]), ("b", two, kinds[1]))},
                    "pairs": [pairs], "holders": [documents_with(where, of_group[group], len(pairs))]})

    return docs.mapInPandas(packed, BLOCKS)


def counted_pairs(asked: DataFrame) -> DataFrame:
    """pair, n (documents that hold it), best (whether no pair of the same A id is held by more)."""
    counts = asked.groupBy("pair").agg(F.sum("holders").alias("n")).withColumn("a", F.shiftright("pair", 32))
    # One row per id of the A vocabulary at most.
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its key, n_a, n_b, n_groups, n_links, n_best, count_sum and ``groups`` (see ``group_texts``).

    ``count_sum`` adds up, over all links, how many documents hold the linked ids; ``n_best`` counts the
    links whose number is the highest of their A id.
    """
    files = docs.sparkSession.sparkContext.broadcast([read_model(docs, f) for f in (byte_level_file, piece_file)])
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("id"), F.col(text).alias("body"))
    blocks = cut_lineage(packed_blocks(rows, files))
    asked = blocks.select("block", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("holders").alias("holders"))))
    answers = asked.select("block", "pair").join(counted_pairs(asked), "pair").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("pair", "n", "best"))).alias("found")
    ).select("block", F.col("found.n").alias("n"), F.col("found.best").alias("best"))

    def aligned(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths = [np.array([len(c) for c in s.content]) for s in load_tokenizers(*files.value)]
        names = np.array([f"{i}{mark}" for mark in ",|;" for i in range(max(map(len, lengths)))], dtype=object)
        for batch in batches:
            for row in batch.itertuples():
                one, two = (Side(np.frombuffer(zlib.decompress(t), np.min_scalar_type(len(own))).astype(np.int64), np.asarray(n), own)
                            for t, n, own in ((row.tokens_a, row.sizes_a, lengths[0]), (row.tokens_b, row.sizes_b, lengths[1])))
                yield summary(row, one, two, names)

    def summary(row, one: Side, two: Side, names: np.ndarray) -> pd.DataFrame:
        of_group, n = cut_into_groups(one, two), len(row.ids)
        group, pair, links = linked_ids(one, two)
        at = np.searchsorted(np.asarray(row.pairs), pair)

        def total(weights: np.ndarray) -> np.ndarray:
            sums = np.zeros(n, np.int64)
            np.add.at(sums, of_group[group], weights)
            return sums

        held, best = (np.asarray(x if x is not None else [], dtype=np.int64)[at] for x in (row.n, row.best))
        return pd.DataFrame({
            "id": row.ids, "n_a": row.sizes_a, "n_b": row.sizes_b, "n_groups": np.bincount(of_group, minlength=n),
            "n_links": total(links), "n_best": total(links * best), "count_sum": total(links * held),
            "groups": group_texts(one, two, names, n)})

    return blocks.drop("holders").join(answers, "block", "left").mapInPandas(aligned, ALIGNED).select(
        F.when(F.col("id") != NO_KEY, F.col("id")).alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
