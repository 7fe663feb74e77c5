"""Score texts with a word-pair model held in a log-frequency Bloom filter.

Word counts are exact. Counts of word pairs are quantised on a logarithmic scale: a pair of level q
is put into a Bloom filter q times, once with each number up to q. A reader gets the level back by
probing 1, 2, ... until a probe fails. The probability of a word is the pair's discounted count over the
counts of all pairs with that context, plus the word's own probability times exactly what the discounts
took from that context. So the chances of all next words, one unknown word included, add up to 1.

All training documents are counted. The filter is sent to every task, so its size has a bound
(``filter_bits``) and it holds the frequent pairs only. From which level on follows from the number of
training words. Levels below that come from the buckets in which the pairs are counted, so every pair
counts at any size of input. A pair that was never seen passes the filter once in 1,000 times.

Documents are packed into blocks of word numbers once. Blocks ask buckets of pairs for levels. For every pair,
one block that has it is told so and adds it to its context's sums, which the buckets of words then total and
give back with the words' own counts.

Defined results for odd input: a null or empty text has one token, its end; a null key stays null; repeated rows count and
score one by one; extra columns are ignored; without training documents every word has count 0; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscore.llm.hashing import mixed, word_hashes
from equiscore.llm.routing import (
    NO_KEY, bucket_bits, in_blocks, new_block_name, packed, packed_sorted, slices_by_bucket, stored_blocks, text_size, unpacked,
    unpacked_sorted, with_answers,
)
from equiscore.session import cut_lineage

END = np.uint64(0xA5A5A5A55A5A5A5B)
DISCOUNT = 0.75
# With so many probes and bits an entry, 0.07% of absent entries pass.
PROBES, ENTRY_BITS = 10, 15
LEVELS = 40
# The middle count of every level is a whole number of fifths, so sums of fifths are exact and take little room.
PARTS = 5
# Marks, in an answer, the block that counts a pair for its context.
OWN = np.uint8(128)
BYTES_PER_BUCKET = 64_000_000
BLOCKS = "block bigint, ids array<bigint>, train array<boolean>, sizes array<bigint>, words binary, tokens binary"


def level(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, 2 for 2 and 3, 3 for 4 to 7, and so on; 0 for 0."""
    return np.frexp(counts.astype(np.float64))[1]


def count_of(levels: np.ndarray) -> np.ndarray:
    """The middle count of a level."""
    return np.where(levels > 1, 1.4 * 2.0 ** (levels - 1.0), levels)


def packed_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of documents: their distinct word hashes and their tokens as numbers into those."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in in_blocks(batch, "body"):
                each = [np.append(word_hashes(t), END) for t in rows["body"]]
                words, tokens, n = np.unique(np.concatenate(each), return_inverse=True, return_counts=True)
                # Frequent words come first, so most tokens are small numbers.
                order = np.argsort(-level(n), kind="stable")
                yield pd.DataFrame({
                    "block": [new_block_name()], "ids": [rows["id"].to_numpy()], "train": [rows["train"].to_numpy()],
                    "sizes": [np.array([len(x) for x in each])], "words": [packed_sorted(words[order])],
                    "tokens": [packed(np.argsort(order).astype(np.uint32)[tokens])],
                })

    return docs.mapInPandas(pack, BLOCKS)


class Block:
    """The tokens of one block's documents."""

    def __init__(self, row):
        self.ids, self.sizes = row.ids, np.asarray(row.sizes)
        words = unpacked_sorted(row.words, np.uint64)
        order = np.argsort(words)
        self.words, self.tokens = words[order], np.argsort(order).astype(np.uint32)[unpacked(row.tokens, np.uint32)]
        self.in_training = np.repeat(np.asarray(row.train, dtype=bool), self.sizes)
        # Each token's context: the word before it, a document's end before its first word.
        self.before = np.r_[np.uint32(0), self.tokens[:-1]]
        self.before[np.cumsum(self.sizes) - self.sizes] = np.searchsorted(self.words, END)

    def pairs(self, chosen: np.ndarray | slice) -> np.ndarray:
        return mixed(self.words[self.before[chosen]] * np.uint64(0xD6E8FEB86659FD93) + self.words[self.tokens[chosen]])


def packed_facts(facts: np.ndarray) -> bytes:
    """Per word its training count, and counts (in fifths) and number of the pairs after it; one line for each.

    Most words have as many pairs as occurrences, each seen once, so what goes beyond the number of pairs is small.
    """
    count, context, followers = facts
    return packed(np.stack([count - followers, context - PARTS * followers, followers]))


def joined_facts(parts: Iterable[bytes]) -> np.ndarray:
    beyond, context, followers = np.concatenate([unpacked(x, np.int64).reshape(3, -1) for x in parts], axis=1)
    return np.stack([beyond + followers, context + PARTS * followers, followers])


def word_counts(blocks: DataFrame, bits: int) -> DataFrame:
    """Per block and bucket, for each of the block's words: its training count, and counts and number of the pairs after it.

    ``blocks`` have the answers of ``pair_counts``. Per bucket, ``distinct`` is its number of training words.
    """

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                own = Block(row)
                counts = np.bincount(own.tokens[own.in_training], minlength=len(own.words))
                _, first = np.unique(own.pairs(slice(None)), return_index=True)
                found = np.concatenate([unpacked(x, np.uint8) for x in row.answer])
                mine = found >= OWN
                contexts, seen = own.before[first[mine]], np.rint(PARTS * count_of((found[mine] - OWN).astype(np.int64)))
                facts = np.stack([counts, np.bincount(contexts, weights=seen, minlength=len(own.words)),
                                  np.bincount(contexts, minlength=len(own.words))]).astype(np.int64)
                yield pd.DataFrame(
                    [(b, row.block, packed_sorted(own.words[s]), packed_facts(facts[:, s])) for b, s in slices_by_bucket(own.words, bits)],
                    columns=["bucket", "block", "words", "facts"])

    def answer(part: pd.DataFrame) -> pd.DataFrame:
        words = [unpacked_sorted(x, np.uint64) for x in part["words"]]
        ends = np.cumsum([len(x) for x in words])
        _, where = np.unique(np.concatenate(words), return_inverse=True)
        totals = np.stack([np.bincount(where, weights=x) for x in joined_facts(part["facts"])]).astype(np.int64)
        return pd.DataFrame({
            "block": part["block"], "bucket": part["bucket"],
            "answer": [packed_facts(totals[:, where[a:b]]) for a, b in zip([0, *ends[:-1]], ends)],
            # The bucket's own number stands in its first row.
            "distinct": [int((totals[0] > 0).sum())] + [0] * (len(part) - 1),
        })

    asked = blocks.mapInPandas(ask, "bucket int, block bigint, words binary, facts binary")
    return asked.groupBy("bucket").applyInPandas(answer, "block bigint, bucket int, answer binary, distinct bigint")


def pair_counts(blocks: DataFrame, bits: int, lowest: int) -> DataFrame:
    """Per block and bucket one byte for each of the block's pairs: its level below ``lowest``, 0 for all others.

    The first block with a pair seen in training gets its level whatever it is, plus OWN. A bucket's first row also has
    its pairs from ``lowest`` on. Within a bucket 32 further bits name a pair, so a chance collision stays as rare at any size.
    """

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                own = Block(row)
                pairs, where = np.unique(own.pairs(slice(None)), return_inverse=True)
                n = np.bincount(where[own.in_training], minlength=len(pairs)).astype(np.uint32)
                short = (pairs << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
                yield pd.DataFrame([(b, row.block, packed_sorted(short[s]), packed(n[s])) for b, s in slices_by_bucket(pairs, bits)],
                                   columns=["bucket", "block", "pairs", "n"])

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        pairs = [unpacked_sorted(x, np.uint32) for x in part["pairs"]]
        n = np.concatenate([unpacked(x, np.uint32) for x in part["n"]])
        found, first, where = np.unique(np.concatenate(pairs), return_index=True, return_inverse=True)
        levels = level(np.bincount(where, weights=n)).astype(np.uint8)
        answers = np.where(levels < lowest, levels, 0).astype(np.uint8)[where]
        answers[first] = np.where(levels > 0, levels + OWN, 0)
        frequent, ends, others = levels >= lowest, np.cumsum([len(x) for x in pairs]), [None] * (len(part) - 1)
        return pd.DataFrame({
            "block": part["block"], "bucket": part["bucket"],
            "answer": [packed(answers[a:b]) for a, b in zip([0, *ends[:-1]], ends)],
            "pairs": [found[frequent].tobytes(), *others], "levels": [levels[frequent].tobytes(), *others],
            "sizes": [np.bincount(levels[frequent], minlength=LEVELS), *others],
        })

    asked = blocks.mapInPandas(ask, "bucket int, block bigint, pairs binary, n binary")
    return asked.groupBy("bucket").applyInPandas(
        merge, "block bigint, bucket int, answer binary, pairs binary, levels binary, sizes array<bigint>")


def lowest_stored_level(n_train: int, filter_bits: int) -> int:
    """The lowest level from which on the entries of all pairs are sure to find room.

    A pair of count c has at most c / 2**(lowest - 1) entries, and the counts add up to ``n_train``.
    """
    lowest = 2
    while n_train * ENTRY_BITS > filter_bits << (lowest - 1):
        lowest += 1
    return lowest


def probe_steps(short: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """First place and step width of the probes for pairs with the given number."""
    key = mixed(short.astype(np.uint64) + np.uint64(number << 32))
    return key, (key >> np.uint64(32)) | np.uint64(1)


def bucket_filter(short: np.ndarray, levels: np.ndarray, lowest: int, size: int) -> bytes:
    """The filter of one bucket: pairs of at least the lowest stored level, once for each number up to theirs."""
    bits = np.zeros(size, dtype=bool)
    for number in range(lowest, int(levels.max(initial=0)) + 1):
        key, step = probe_steps(short[levels >= number], number)
        for i in range(PROBES):
            bits[(key + step * np.uint64(i)) % np.uint64(size)] = True
    return np.packbits(bits).tobytes()


class PairModel:
    """The filter of all buckets."""

    def __init__(self, filters: np.ndarray, bits: int, size: int, lowest: int):
        self.filters, self.bits, self.size, self.lowest = filters, bits, size, lowest

    def levels(self, pairs: np.ndarray) -> np.ndarray:
        """The level of each pair, 0 where it isn't stored: probe rising numbers until one fails."""
        bucket = (pairs >> np.uint64(64 - self.bits)).astype(np.int64) if self.bits else np.zeros(len(pairs), np.int64)
        short = (pairs << np.uint64(self.bits) >> np.uint64(32)).astype(np.uint32)
        found, alive = np.zeros(len(pairs), np.int64), np.arange(len(pairs))
        for number in range(self.lowest, LEVELS):
            alive = self._passing(short, bucket, alive, number)
            if not len(alive):
                break
            found[alive] = number
        return found

    def _passing(self, short: np.ndarray, bucket: np.ndarray, alive: np.ndarray, number: int) -> np.ndarray:
        """Those of ``alive`` that pass all probes of a number; each probe looks only at what is left."""
        key, step = probe_steps(short[alive], number)
        for i in range(PROBES):
            at = ((key + step * np.uint64(i)) % np.uint64(self.size)).astype(np.int64)
            hit = (self.filters[bucket[alive] * (self.size // 8) + (at >> 3)] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
            alive, key, step = alive[hit], key[hit], step[hit]
        return alive


def score_texts(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text",
                filter_bits: int = 1 << 29) -> DataFrame:
    """Per document: its key, n_tokens, n_known, train_tokens, base_score and score (log10 probabilities).

    ``train`` marks the documents to learn from. ``filter_bits`` bounds the filter, 64 MB by default.
    """
    spark = docs.sparkSession
    bits = bucket_bits(text_size(docs, text), BYTES_PER_BUCKET)
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("id"), F.coalesce(train, F.lit(False)).alias("train"),
                       F.coalesce(F.col(text), F.lit("")).alias("body"))
    blocks = stored_blocks(packed_blocks(rows))
    trained = blocks.select(F.inline(F.arrays_zip(F.col("sizes").alias("size"), F.col("train").alias("train")))).where("train")
    n_train = trained.agg(F.sum("size")).first()[0] or 0

    lowest = lowest_stored_level(n_train, filter_bits)
    pairs = cut_lineage(pair_counts(blocks, bits, lowest))
    stored = pairs.agg(*[F.sum(F.get("sizes", F.lit(i))) for i in range(LEVELS)]).first()
    entries = sum((stored[q] or 0) * (q - lowest + 1) for q in range(lowest, LEVELS))
    size = int(max(64.0, entries * ENTRY_BITS) / 2**bits) // 8 * 8 + 8
    paired = with_answers(blocks, pairs.select("block", "bucket", "answer"))
    words = cut_lineage(word_counts(paired, bits))
    distinct = words.agg(F.sum("distinct")).first()[0] or 0

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"bucket": batch["bucket"], "filter": [
                bucket_filter(np.frombuffer(p, np.uint32), np.frombuffer(q, np.uint8), lowest, size)
                for p, q in zip(batch["pairs"], batch["levels"])]})

    # All filters together have about filter_bits bits at most, so the driver can hold and send them.
    filters = np.zeros((2**bits, size // 8), dtype=np.uint8)
    for row in pairs.where("pairs is not null").select("bucket", "pairs", "levels").mapInPandas(build, "bucket int, filter binary").toLocalIterator():
        filters[row.bucket] = np.frombuffer(row.filter, np.uint8)
    model = spark.sparkContext.broadcast(PairModel(filters.ravel(), bits, size, lowest))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                levels = np.concatenate([unpacked(x, np.uint8) for x in row.levels])
                yield block_scores(Block(row), joined_facts(row.answer), levels, model.value, n_train, distinct)

    return with_answers(paired.withColumnRenamed("answer", "levels"), words.select("block", "bucket", "answer")).mapInPandas(
        scored, "id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    ).select(F.when(F.col("id") != NO_KEY, F.col("id")).alias(key), "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"),
             "base_score", "score")


def block_scores(own: Block, facts: np.ndarray, found: np.ndarray, model: PairModel, n_train: int, distinct: int) -> pd.DataFrame:
    """Scores of one block's documents, from the facts about its words, the answers on its pairs and the pair model."""
    count, context, followers = facts[0][own.tokens], facts[1][own.before] / PARTS, facts[2][own.before]
    word = (count + 0.1) / (n_train + 0.1 * (distinct + 1))
    pairs, where = np.unique(own.pairs(slice(None)), return_inverse=True)
    levels = np.where(found >= OWN, found - OWN, found).astype(np.int64)
    levels[found == 0] = model.levels(pairs[found == 0])
    levels = levels[where]
    known = np.where(levels > 0, np.minimum(count_of(levels), context) - DISCOUNT, 0)
    likely = np.where(context > 0, (known + DISCOUNT * followers * word) / np.maximum(context, 1), word)
    starts = np.cumsum(own.sizes) - own.sizes
    return pd.DataFrame({
        "id": own.ids, "n_tokens": own.sizes, "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
        "base_score": np.add.reduceat(np.log10(word), starts), "score": np.add.reduceat(np.log10(likely), starts),
    })
