"""Questions from blocks of documents to buckets of keys, and the answers back.

Some operators need a corpus-wide fact about every word or passage of every document. Sending one
row per word is wasteful. Instead documents are packed into blocks of bounded size, a block asks
each bucket (a range of hash values) about its distinct keys in one row, and the bucket's answer
comes back in the order of the question. Block and bucket counts grow with the input.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscore.session import cut_lineage

# Bounds the arrays over a block's text, of which a task holds several.
BLOCK_CHARACTERS = 1_500_000
# Stands for a null key inside an operator.
NO_KEY = 2**63 - 1
# A bitmap of keys has at most this many 64-bit words.
BITMAP_WORDS = 2**18
ADAPTIVE = "spark.sql.adaptive.enabled"


def text_size(docs: DataFrame, text: str) -> int:
    """Bytes of text in all documents."""
    return docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0


def bucket_bits(size: int, per_bucket: int) -> int:
    """How many leading hash bits name a bucket, for about ``per_bucket`` bytes of text each."""
    return max(0, (size // per_bucket).bit_length())


def in_blocks(batch: pd.DataFrame, text: str, characters: int = BLOCK_CHARACTERS) -> Iterator[pd.DataFrame]:
    """Cut a batch of documents into consecutive blocks of bounded text; a longer text is a block of its own."""
    sizes = batch[text].str.len().fillna(0).to_numpy()
    names = (np.cumsum(sizes) // characters).astype(int)
    for _, rows in batch.groupby(names, sort=False):
        yield rows


def new_block_name() -> int:
    """A random name; the blocks are written once before anything refers to them."""
    return int(np.random.default_rng().integers(0, 2**62))


def stored_blocks(blocks: DataFrame) -> DataFrame:
    """The blocks written once, dealt out by name, so that answers join them without another shuffle of the texts.

    An adaptive plan doesn't tell how its rows are dealt out, so this one write is planned without.
    """
    conf = blocks.sparkSession.conf
    adaptive = conf.get(ADAPTIVE)
    conf.set(ADAPTIVE, "false")
    try:
        return cut_lineage(blocks.repartition("block"))
    finally:
        conf.set(ADAPTIVE, adaptive)


def slices_by_bucket(hashes: np.ndarray, bits: int) -> list[tuple[int, slice]]:
    """(bucket, slice) of each bucket that occurs in the sorted hashes."""
    if not len(hashes):
        return []
    buckets = (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(hashes)]
    return [(int(buckets[a]), slice(a, b)) for a, b in zip(cuts, cuts[1:])]


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in little room: first the lowest byte of each, then the next ones, of which most are 0."""
    places = np.ascontiguousarray(numbers).reshape(-1, 1).view(np.uint8)
    return zlib.compress(places.T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    places = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def packed_sorted(numbers: np.ndarray) -> bytes:
    """Sorted numbers, or a few sorted runs, as differences, which are smaller."""
    return packed(np.diff(numbers, prepend=numbers.dtype.type(0)))


def unpacked_sorted(data: bytes, kind: type) -> np.ndarray:
    return np.cumsum(unpacked(data, kind), dtype=kind)


def with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Blocks beside ``answer``: the binary answers of all buckets, in bucket order."""
    parts = F.transform(F.sort_array(F.collect_list(F.struct("bucket", "answer"))), lambda x: x["answer"])
    return blocks.join(answers.groupBy("block").agg(parts.alias("answer")), "block", "left")


def joined_answer(parts: list | None, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(parts if parts is not None else []), dtype=kind)


def set_apart(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose key is surely not among ``keys``, and the others, which an exact join must decide.

    Keeps the texts of most documents out of that join's shuffle. The hashed keys are broadcast as
    a bitmap of bounded size; the more keys there are, the more rows are left to the join.
    """
    bit = "shiftleft(1L, cast(shiftrightunsigned(_hash, 58) as int))"

    def hashed(table: DataFrame) -> DataFrame:
        return table.withColumn("_hash", F.xxhash64(F.col(key).cast("string"))).withColumn(
            "_word", F.pmod("_hash", F.lit(BITMAP_WORDS)))

    bitmap = hashed(keys.select(key)).groupBy("_word").agg(F.expr(f"bit_or({bit})").alias("_bits"))
    looked_up = hashed(rows).join(F.broadcast(bitmap), "_word", "left")
    found = F.expr(f"coalesce(_bits & {bit}, 0L) <> 0")
    return looked_up.where(~found).select(rows.columns), looked_up.where(found).select(rows.columns)
