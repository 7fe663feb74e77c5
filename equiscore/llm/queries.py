"""The text operators applied to a folder of Parquet tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscore.llm.language_model import score_texts
from equiscore.llm.line_quality import judge_documents
from equiscore.llm.mixing import mix_sources, tempered_shares
from equiscore.llm.near_duplicates import near_duplicates
from equiscore.llm.pieces import encode_documents
from equiscore.llm.repeated_passages import without_repeats
from equiscore.llm.secret_scan import KINDS, find_secrets, span_names
from equiscore.llm.site_quality import score_quality
from equiscore.llm.token_alignment import align_tokenizers
from equiscore.llm.top_k import top_k
from equiscore.llm.toxicity import score_toxicity
from equiscore.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"


def fold(parts: int) -> Column:
    """The fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def tokenizer_path(name: str = PIECE_MODEL) -> str:
    """The file ``name`` in the folder that the environment variable TOKENIZER_DIR gives."""
    return f"file://{os.path.join(os.environ['TOKENIZER_DIR'], name)}"


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside fold 0 of 5."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(fold(5) != 0)
    return score_toxicity(docs, labels).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "clause_weight",
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")
    entropy = F.lit(KINDS.index("entropy"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    fixed = span_names(F.filter("secrets", lambda s: s["rank"] != entropy))
    return found.select(
        "doc_id", *[count(k) for k in KINDS[:3]], F.sha2(fixed, 256).alias("base_sha256"),
        span_names(F.col("secrets")).alias("spans"), count("entropy"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from its text and the record of its source and language."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches by inner product of every fiftieth vector."""
    return top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in a mix whose small sources are raised by a temperature of 0.7."""
    docs = read_table(spark, root, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_shares(docs, "source"))


def document_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document, whether the rules keep it, and length and digest of its text without boilerplate."""
    judged = judge_documents(read_table(spark, root, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "left_share",
        F.length("left_text").cast("long").alias("n_left_chars"), F.sha2("left_text", 256).alias("left_sha256"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as subword pieces with merge-dropout, and whether they decode to its text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return encode_documents(docs, tokenizer_path())


def document_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, by word counts and by a pair model learned outside fold 0 of 10."""
    scores = score_texts(read_table(spark, root, "documents"), fold(10) != 0)
    return scores.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of an earlier one, and a digest of the rest."""
    found = without_repeats(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document, and whether it is the one that stays."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and a digest of their groups."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = align_tokenizers(docs, tokenizer_path(BYTE_LEVEL_VOCABULARY), tokenizer_path())
    return found.withColumn("groups_sha256", F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")).drop("groups")
