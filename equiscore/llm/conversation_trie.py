"""Which beginnings conversations share, as a trie built by bursting.

A node stands for a sequence of first turns; the conversations that begin with it are its members. Training
or caching a shared beginning once saves its tokens for all members but one.

Every turn gets the fingerprint of the conversation up to it (128 bits), which names its node. The turns that
follow a node are its container. A container of more than ``container_turns`` turns bursts: its node becomes a
trie head, and its suffixes are dealt out to smaller containers by their next turn. Sizes are counted for all
nodes in one aggregation, so all bursts are known at once. The containers that remain are spread over
shards. There each one's suffixes are sorted and swept into nodes: neighbours share their beginnings.

Heads hold the popular beginnings. Their members are only ever counted by partial sums. What lies
below a head is added up along conversations: a node belongs to its smallest member, and a running sum from
the last turn up gives each head on that member's way what lies below it.

Defined results for odd input: turns with a null number come first, turns with equal numbers follow each
other in a fixed order; a null role or text counts as an empty one; rows with a null key form one
conversation, which counts as larger than any other, is null as a smallest member and is left out of a
digest; repeated turns are turns of their own; extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscore.llm.routing import NO_KEY
from equiscore.session import cut_lineage

TURNS_PER_SHARD = 100_000
IDS_PER_RUN = 50_000
SWEPT = ("node binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
         "n_leaves bigint, saved_tokens bigint")
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def as_binary(*numbers: Column) -> Column:
    """64-bit numbers as one binary value."""
    return F.unhex(F.concat(*[F.lpad(F.hex(n), 16, "0") for n in numbers]))


def conversation_paths(turns: DataFrame, ids: DataFrame | None, key: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation and depth, from the root at depth 0: conv, depth, node, parent, words, left (turns from here on)."""
    spoken = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    conv = F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("conv")
    said = turns.select(
        conv, F.lit(1).alias("kind"), F.col(turn).cast("long").alias("number"), *(F.xxhash64(F.lit(i), *spoken).alias(f"h{i}") for i in (1, 2)),
        F.regexp_count(spoken[1], F.lit("[^\\x20\\x09-\\x0D]+")).cast("long").alias("words"))
    known = turns.select(conv) if ids is None else turns.select(conv).union(ids.select(conv))
    zero = F.lit(0).cast("long")
    roots = known.distinct().select("conv", F.lit(0).alias("kind"), zero.alias("number"), zero.alias("h1"), zero.alias("h2"), zero.alias("words"))

    by_conversation = Window.partitionBy("conv")
    in_order = by_conversation.orderBy("kind", F.asc_nulls_first("number"), "h1", "h2")
    placed = roots.union(said).withColumn("depth", (F.row_number().over(in_order) - 1).cast("long"))
    # A turn's hash depends on its depth, so the combined hash of all turns up to it depends on their order.
    turn_hash = [F.when(F.col("depth") > 0, F.xxhash64("depth", *names)).otherwise(0) for names in (("h1", "h2"), ("h2", "h1"))]
    node = as_binary(*[F.bit_xor(h).over(in_order) for h in turn_hash])
    return placed.withColumn("node", node).select(
        "conv", "depth", "node", F.lag("node").over(in_order).alias("parent"), "words",
        (F.count("*").over(by_conversation) - F.col("depth")).alias("left"))


class Open:
    """A node on the way to the suffix that is being read."""

    __slots__ = ("node", "parent", "conv", "depth", "words", "members", "leaves", "saved", "children")

    def __init__(self, node: bytes, parent: bytes | None, depth: int, words: int):
        self.node, self.parent, self.depth, self.words = node, parent, depth, words
        self.conv, self.members, self.leaves, self.saved, self.children = NO_KEY, 0, 0, 0, []


def swept(suffixes: list[tuple[list[bytes], int, list[tuple]]]) -> Iterator[tuple]:
    """The nodes of one container from its suffixes (nodes, conversation, and each node's parent, depth and words)."""
    way: list[Open] = []

    def close() -> Iterator[tuple]:
        done = way.pop()
        done.saved += (done.members - 1) * done.words
        done.leaves = done.leaves or 1
        for child in done.children:
            yield (child.node, None, child.conv, child.depth, done.conv, child.members, len(child.children), child.leaves, child.saved)
        if way:
            above = way[-1]
            above.conv, above.members = min(above.conv, done.conv), above.members + done.members
            above.leaves, above.saved = above.leaves + done.leaves, above.saved + done.saved
            above.children.append(done)
        else:
            yield (done.node, done.parent, done.conv, done.depth, None, done.members, len(done.children), done.leaves, done.saved)

    for nodes, conv, details in sorted(suffixes, key=lambda s: s[0]):
        shared = 0
        while shared < min(len(way), len(nodes)) and way[shared].node == nodes[shared]:
            shared += 1
        while len(way) > shared:
            yield from close()
        way += [Open(node, *own) for node, own in zip(nodes[shared:], details[shared:])]
        way[-1].members += 1
        way[-1].conv = min(way[-1].conv, conv)
    while way:
        yield from close()


def sweep_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of all containers of a shard."""
    rows = rows.sort_values(["container", "conv", "depth"])
    containers: dict[bytes, dict[int, tuple]] = {}
    for container, conv, node, *own in zip(*(rows[c] for c in ("container", "conv", "node", "parent", "depth", "words"))):
        nodes, _, details = containers.setdefault(container, {}).setdefault(conv, ([], conv, []))
        nodes.append(node)
        details.append(own)
    found = [node for suffixes in containers.values() for node in swept(list(suffixes.values()))]
    return pd.DataFrame(found, columns=[c.split(" ")[0] for c in SWEPT.split(", ")]).astype({"parent_conv_id": "Int64"})


def build_trie(turns: DataFrame, ids: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role",
               text: str = "text", container_turns: int = 5_000) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and which conversation ends at which node.

    Nodes: node (its fingerprint), conv_id (smallest member), depth, parent_conv_id (the parent's), n_convs,
    n_children, n_leaves (childless nodes in its subtree), saved_tokens (over its subtree, the words of a
    node's last turn times its members but one). Ends: node, conv_id. ``ids`` may name conversations
    that have no turn; they end at the root.
    """
    paths = cut_lineage(conversation_paths(turns, ids, key, turn, role, text))
    heads = cut_lineage(
        paths.groupBy("node").agg(
            F.min("conv").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.count("*").alias("n_convs"),
            F.min("words").alias("words"), F.sum("left").alias("below")).where(F.col("below") > container_turns))
    placed = cut_lineage(paths.drop("left").join(heads.select("node", F.lit(True).alias("is_head")), "node", "left"))
    way_down = Window.partitionBy("conv").orderBy("depth")
    contained = placed.withColumn("container", F.first(F.when(F.col("is_head").isNull(), F.col("node")), ignorenulls=True).over(way_down))
    shards = paths.count() // TURNS_PER_SHARD + 1
    small = cut_lineage(
        contained.where("is_head is null").select("container", "conv", "node", "parent", "depth", "words")
        .groupBy(F.pmod(F.xxhash64("container"), F.lit(shards))).applyInPandas(sweep_shard, SWEPT))

    tops = small.where("parent is not null")
    children = heads.select("parent").union(tops.select("parent")).groupBy("parent").agg(F.count("*").alias("n_children"))
    counted = heads.join(children.withColumnRenamed("parent", "node"), "node", "left").fillna(0, ["n_children"])
    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("words")
    # What each conversation owns, heads and whole containers, beside the heads on its way.
    owned = counted.select("conv_id", "depth", leaf.alias("leaves"), saved.alias("saved")).union(
        tops.select("conv_id", "depth", "n_leaves", "saved_tokens"))
    ways = placed.where("is_head").select("conv", "depth", "node", F.lit(0).alias("leaves"), F.lit(0).alias("saved")).union(
        owned.select("conv_id", "depth", F.lit(None).cast("binary"), "leaves", "saved"))
    way_up = Window.partitionBy("conv").orderBy(F.desc("depth"))
    sums = (
        ways.select("node", F.sum("leaves").over(way_up).alias("leaves"), F.sum("saved").over(way_up).alias("saved"))
        .where("node is not null").groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    large = counted.join(sums, "node").select(
        "node", "parent", "conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens")
    above = heads.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    nodes = large.union(small).join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    ends = paths.where(F.col("left") == 1).select("node", F.col("conv").alias("conv_id"))
    unnamed = [F.when(F.col(c) != NO_KEY, F.col(c)).alias(c) for c in ("conv_id", "parent_conv_id")]
    return nodes.select("node", unnamed[0], "depth", unnamed[1], *NODE_COLUMNS[3:]), ends.select("node", unnamed[0])


def ids_digest(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 digest of its conversations' decimal ids, ascending, joined with commas.

    A digest reads its input in order. So ids are first joined to runs of text by many tasks; then each node's
    runs pass one by one through the task that holds its digest.
    """

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, ids, rows, start = batch["node"].tolist(), batch["conv_id"].tolist(), [], 0
            for stop in range(1, len(ids) + 1):
                if stop == len(ids) or names[stop] != names[start] or stop - start == IDS_PER_RUN:
                    rows.append((names[start], ids[start], ",".join(map(str, ids[start:stop]))))
                    start = stop
            yield pd.DataFrame(rows, columns=["node", "first", "run"])

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for own, run in zip(batch["node"], batch["run"]):
                if own == node:
                    digest.update(b"," + run.encode())
                    continue
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = own, sha256(run.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if digest:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    joined = ends.where("conv_id is not null").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInPandas(
        runs, "node binary, first bigint, run string")
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInPandas(digests, "node binary, ends_sha256 string")


def shared_beginnings(turns: DataFrame, ids: DataFrame | None = None, **settings: str | int) -> DataFrame:
    """The nodes of the trie with ``ends_sha256``, the digest of the conversations that end there."""
    nodes, ends = build_trie(turns, ids, **settings)
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.join(ids_digest(ends), "node", "left").select(*NODE_COLUMNS, digest)
