"""Rule-based quality filter that also knows which lines are boilerplate of their host.

Two sets of rules decide about a document:

* Rules on the text alone: too few words, or too many words inside repeated three-word
  windows.
* Line frequency across documents: lines are normalised (lower case, outer white
  space trimmed) and hashed, and the documents holding a line are counted per host. A line held by
  more documents than the limit is boilerplate and is removed everywhere but in the first
  document of the host that has it. A document that keeps too little of its text is depleted
  and rejected.

Everything is a DataFrame expression. Counts are pre-aggregated before the shuffle, so a line
that sits in most documents sends one partial row per task.

Defined results for odd input: a null or empty text has no words and is rejected by the word
minimum; a null host is a host of its own; repeated rows are judged alike; extra columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscore.llm.routing import set_apart
from equiscore.session import cut_lineage

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"


def with_words(docs: DataFrame, *others: str) -> DataFrame:
    """doc_id, the text ``t``, its words ``w`` (runs of other than ASCII white space), ``n_words`` and other columns."""
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim("t", F.lit(" \t\n\x0b\x0c\r"))
    return (
        docs.select("doc_id", text.alias("t"), *others)
        .withColumn("w", F.split(trimmed, WHITE_SPACE))
        .withColumn("n_words", F.when(F.get("w", F.lit(0)) == "", 0).otherwise(F.size("w")).cast("long"))
    )


def with_repeated_window_words(words: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in a three-word window that occurs at least twice in the text.

    Takes an array column ``w`` and its size ``n_words``. Each window becomes one long: its
    hash above, its position in the low bits (as many bits as the text needs). Sorting the
    longs puts equal windows side by side. The hash keeps at least 44 bits for texts of up to
    a million words. Each step is a column of its own, so that no lambda evaluates it anew.
    """
    hash_bits, size = F.col("hash_bits"), F.col("n_words").cast("int")
    zero = F.lit(0).cast("long")
    position_bits = F.ceil(F.log2(F.col("n_words") + 1)).cast("int")
    three = F.arrays_zip(
        F.slice("w", F.lit(1), F.greatest(size - 2, F.lit(0))),
        F.slice("w", F.lit(2), F.greatest(size - 2, F.lit(0))),
        F.slice("w", F.lit(3), F.greatest(size - 2, F.lit(0))),
    )
    packed = F.transform(three, lambda x, i: F.xxhash64(x).bitwiseAND(hash_bits).bitwiseOR(i.cast("long")))
    pairs = F.zip_with(
        "windows",
        F.slice("windows", F.lit(2), F.greatest(size, F.lit(0))),
        lambda x, after: F.when(x.bitwiseXOR(after).bitwiseAND(hash_bits) == 0, F.array(x, after)),
    )
    starts = F.transform(F.flatten(F.array_compact(pairs)), lambda x: x.bitwiseAND(F.bitwise_not(hash_bits)))
    covered = F.aggregate(
        F.sort_array(starts),
        F.struct(zero.alias("n"), F.lit(-3).cast("long").alias("last")),
        lambda s, p: F.struct((s["n"] + F.least(F.lit(3).cast("long"), p - s["last"])).alias("n"), p.alias("last")),
        lambda s: s["n"],
    )
    return (
        words.withColumn("hash_bits", -F.call_function("shiftleft", F.lit(1).cast("long"), position_bits))
        .withColumn("windows", F.sort_array(packed))
        .withColumn("n_repeat_words", covered)
        .drop("hash_bits", "windows")
    )


def text_rules(docs: DataFrame, *others: str) -> DataFrame:
    """Per document the counts of the rules on the text alone, beside other columns."""
    filled = F.filter(F.split("t", "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    counted = with_words(docs, *others).withColumn("filled", filled).select(
        "doc_id",
        "w",
        "n_words",
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        *others,
    )
    return with_repeated_window_words(counted).drop("w")


def host_lines(docs: DataFrame, host: str) -> DataFrame:
    """One row per line with a character: host, doc_id, text hash, hash of the normalised line, length."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (
        docs.select(
            F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
            "doc_id",
            F.xxhash64(text).alias("text_hash"),
            F.explode(F.split(F.lower(text), "\n")).alias("line"),
        )
        .withColumn("line", F.btrim("line", F.lit(" \t\r")))
        .where("line != ''")
        .select("host", "doc_id", "text_hash", F.xxhash64("line").alias("line_hash"), F.length("line").alias("chars"))
    )


def boilerplate_lines(docs: DataFrame, host: str, max_documents: int) -> DataFrame:
    """Per document (host, doc_id, text hash) the hashes of its lines that are to be removed.

    Documents without an id are told apart by their text.
    """
    lines = host_lines(docs, host)
    unnamed = F.when(F.col("doc_id").isNull(), F.col("text_hash"))
    frequent = (
        lines.groupBy("host", "line_hash", "doc_id", unnamed.alias("unnamed")).agg(F.lit(1).alias("one"))
        .groupBy("host", "line_hash")
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc"), F.min("unnamed").alias("first_unnamed"))
        .where(F.col("documents") > max_documents)
    )
    first = F.when(F.col("first_doc").isNull(), F.col("text_hash") == F.col("first_unnamed")).otherwise(
        F.col("doc_id").eqNullSafe(F.col("first_doc")))
    return (
        lines.join(frequent, ["host", "line_hash"]).where(~first)
        .groupBy("host", "doc_id", "text_hash").agg(F.collect_set("line_hash").alias("gone"))
    )


def line_characters(text: Column) -> Column:
    """Characters of a text's lines without the white space around them."""
    return F.aggregate(F.split(text, "\n"), F.lit(0), lambda n, x: n + F.length(F.btrim(x, F.lit(" \t\r"))))


def without_boilerplate(docs: DataFrame, host: str, max_documents: int) -> DataFrame:
    """doc_id, text, left_text (the text without boilerplate lines) and left_share, its share of the characters."""
    gone = cut_lineage(boilerplate_lines(docs, host, max_documents))
    rows = docs.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    whole, unsure = set_apart(rows, gone, "text_hash")
    same = (unsure["doc_id"].eqNullSafe(gone["doc_id"]) & (unsure["text_hash"] == gone["text_hash"])
            & (unsure["host"] == gone["host"]))
    kept = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains(
        "gone", F.xxhash64(F.btrim(F.lower(x), F.lit(" \t\r")))))
    cut = (
        unsure.join(gone, same, "left").select(unsure["doc_id"], "text", "gone")
        .withColumn("left_text", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn("left_share", F.when(F.col("gone").isNull(), 1.0).otherwise(
            line_characters(F.col("left_text")) / line_characters(F.col("text"))))
    )
    return whole.select("doc_id", "text", F.col("text").alias("left_text"), F.lit(1.0).alias("left_share")).union(cut.drop("gone"))


def judge_documents(docs: DataFrame, host: str = "source", min_words: int = 50, max_repeat_percent: int = 50,
                    max_documents: int = 20, min_left: float = 0.5) -> DataFrame:
    """The counts of every document, its text without boilerplate (``left_text``), and whether it is kept.

    ``max_documents``: documents of one host that may share a line before it counts as
    boilerplate. ``min_left``: share of a document's characters that must lie outside removed
    boilerplate. The counts and the text rules are about the text as it came.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (
        text_rules(without_boilerplate(docs, host, max_documents), "left_text", "left_share")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("left_share") >= min_left))
    )
