"""Interleave sources so that every prefix of the output follows target weights.

Each source is cut into blocks of documents. Its k-th block may not start before the slot
``floor(k / weight)`` and must be placed by the slot ``ceil((k + 1) / weight)``. Placing, slot
by slot, the released block with the earliest deadline keeps every source within one block of
its ideal share at any point (Pfair scheduling on one processor).

Weights are whole shares of a period, so the schedule repeats. One period is worked out once
from the list of sources. A document's slot then follows from its block number alone, which
needs no pass over the sequence. Sources that run out start again, as a further epoch, until
every source has been read in full; no document is left out.

Everything is a DataFrame expression. Documents are numbered inside small shards of a source,
so a source with a third of all rows is spread over many tasks.

Defined results for odd input: a null source counts as the source with the empty name;
repeated rows are placed one by one; other columns are kept, and a column named like a result
is replaced by it; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SHARD = 500
RESULTS = ["slot", "place", "epoch", "share"]


def tempered_shares(docs: DataFrame, source: str, temperature: float = 0.7, resolution: int = 1000) -> DataFrame:
    """(source, shares): each source's row count to the power ``temperature``, in parts of about ``resolution``.

    A temperature below 1 raises small sources. Every source gets at least one share.
    """
    sizes = docs.groupBy(_name(source).alias("source")).agg(F.count("*").alias("n"))
    total = sizes.agg(F.sum(F.pow("n", F.lit(temperature))).alias("total"))
    shares = F.greatest(F.lit(1), F.round(resolution * F.pow("n", F.lit(temperature)) / F.col("total")).cast("int"))
    return sizes.join(F.broadcast(total)).select("source", shares.alias("shares"))


def period_slots(shares: DataFrame) -> DataFrame:
    """One period of the schedule: (source, shares, period, slots), slots being the source's own, ascending.

    The list of sources is a small setting: one row per source, all handled together.
    """
    listed = shares.agg(F.sort_array(F.collect_list(F.struct("source", "shares"))).alias("all"),
                        F.sum("shares").cast("int").alias("period"))
    period = F.col("period")

    def step(state: Column, slot: Column) -> Column:
        def window_of(s: Column, i: Column) -> Column:
            placed, weight = F.get(state["placed"], i), s["shares"]
            released = F.floor(placed * period / weight) <= slot
            return F.when(released, F.struct(F.ceil((placed + 1) * period / weight).alias("deadline"), i.alias("i")))

        first = F.array_min(F.transform("all", window_of))["i"]
        placed = F.transform(state["placed"], lambda n, i: F.when(i == first, n + 1).otherwise(n))
        return F.struct(placed.alias("placed"), F.concat(state["order"], F.array(first)).alias("order"))

    start = F.struct(F.transform("all", lambda _: F.lit(0)).alias("placed"), F.array().cast("array<int>").alias("order"))
    order = F.aggregate(F.sequence(F.lit(0), period - 1), start, step, lambda s: s["order"])
    return (
        listed.where("period > 0")
        .select("all", "period", F.posexplode(order).alias("slot", "i"))
        .groupBy("i", "period").agg(F.sort_array(F.collect_list("slot")).alias("slots"), F.first(F.get("all", F.col("i"))).alias("s"))
        .select("s.source", "s.shares", "period", "slots")
    )


def mix_sources(docs: DataFrame, shares: DataFrame, source: str = "source", key: str = "doc_id",
                block_rows: int = 16) -> DataFrame:
    """Place every document in the mix; adds slot, place in the slot's block, epoch and share (target weight).

    Reading by (slot, place) gives the mixed order. ``shares`` has one row per source.
    """
    kept = [c for c in docs.columns if c not in RESULTS]
    # The number of shards follows the row count, so that no shard outgrows a task.
    shards = max(1, docs.select(key).count() // ROWS_PER_SHARD)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        _name(source).alias("_source"),
        F.xxhash64(F.col(key)).alias("_order"),
    ).withColumn("_shard", F.pmod("_order", F.lit(shards)))
    in_shard = Window.partitionBy("_source", "_shard").orderBy("_order", F.col(f"row.`{key}`"))
    before = Window.partitionBy("_source").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_source", "_shard").agg(F.count("*").alias("n")).select(
        "_source", "_shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    blocks = rows.groupBy("_source").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    plan = period_slots(shares).join(F.broadcast(blocks), F.col("source") == F.col("_source"))
    length = plan.agg(F.max(_slot(F.col("blocks") - 1)).alias("last_slot"))
    plan = plan.join(F.broadcast(length)).drop("source")
    numbered = (
        rows.withColumn("_n", F.row_number().over(in_shard) - 1)
        .join(sizes, ["_source", "_shard"])
        .withColumn("_n", F.col("_n") + F.col("_before"))
        .join(F.broadcast(plan), "_source")
    )
    own_block = F.floor(F.col("_n") / block_rows)
    epochs = F.ceil((F.col("last_slot") + 1) / F.col("period")) * F.col("shares") / F.col("blocks")
    return (
        numbered.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil(epochs).cast("int"))))
        .withColumn("slot", _slot(own_block + F.col("epoch") * F.col("blocks")))
        .where("slot <= last_slot")
        .select("row.*", "slot", (F.col("_n") % block_rows).cast("int").alias("place"), "epoch",
                (F.col("shares") / F.col("period")).alias("share"))
    )


def _name(source: str) -> Column:
    return F.coalesce(F.col(source).cast("string"), F.lit(""))


def _slot(block: Column) -> Column:
    """The slot of a source's block, from its number over all periods."""
    block = block.cast("long")
    return F.floor(block / F.col("shares")) * F.col("period") + F.get("slots", (block % F.col("shares")).cast("int"))
