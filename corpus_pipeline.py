"""Turn raw documents into a training corpus: filter, deduplicate, redact, mix and encode.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. The result is written as
Parquet and read again as the next stage's documents, so a lost executor costs one stage at most.

    python corpus_pipeline.py /data/tables
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscore.llm.mixing import mix_sources, tempered_shares
from equiscore.llm.near_duplicates import near_duplicates
from equiscore.llm.pieces import encode_documents
from equiscore.llm.queries import tokenizer_path
from equiscore.llm.routing import set_apart
from equiscore.llm.secret_scan import redact_secrets
from equiscore.llm.site_quality import score_quality
from equiscore.session import cut_lineage, fresh_folder, local_session
from equiscore.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_row_key(docs: DataFrame) -> DataFrame:
    """The documents with a key of their own: ids may be null or repeated, so it is made of id and text."""
    return docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("row_key"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Rows with a null or repeated id are judged by their own text. Null texts count as empty; equal rows are judged
    alike; an empty table stays empty.
    """
    docs = with_row_key(docs)
    labels = docs.select("doc_id", "row_key").join(read_table(spark, root, "labels").select("doc_id", "quality"), "doc_id")
    rejected = cut_lineage(score_quality(docs, labels, key="row_key").where("not kept").select("row_key").distinct())
    good, unsure = set_apart(docs, rejected, "row_key")
    return good.union(unsure.join(rejected, "row_key", "left_anti").select(docs.columns)).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Ids may be null or repeated, so rows are told apart by id and text; rows equal in both are copies. Documents
    without words have no copies but such rows; an empty table stays empty.
    """
    docs = with_row_key(docs)
    found = near_duplicates(docs, "row_key").groupBy("row_key").agg(F.max("component_id").alias("group"), F.count("*").alias("n"))
    ids = docs.groupBy("row_key").agg(F.min("doc_id").alias("doc_id"))
    placed = cut_lineage(found.join(ids, "row_key"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = placed.groupBy("group").agg(F.min_by("row_key", order).alias("row_key")).select("row_key")
    copies = cut_lineage(placed.join(first, "row_key", "left_anti").select("row_key"))
    single, unsure = set_apart(docs, copies.union(placed.where("n > 1").select("row_key")), "row_key")
    return single.union(unsure.join(copies, "row_key", "left_anti").select(docs.columns).dropDuplicates(["row_key"])).select(COLUMNS)


def remove_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace every secret in the texts with a mark. Null texts stay null; equal rows stay equal."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Bring the sources to their target weights, in mixed order; documents of raised sources recur.

    Null sources form one of their own; equal rows have a place each; an empty table stays empty.
    """
    docs = docs.select(*COLUMNS, F.xxhash64(*COLUMNS).alias("row_key"))
    places = mix_sources(docs.select("row_key", "source"), tempered_shares(docs, "source"), key="row_key")
    # Equal rows have a place each, but the text is joined to them once.
    repeated = cut_lineage(docs.groupBy("row_key").count().where("count > 1").select("row_key"))
    single, unsure = set_apart(docs, repeated, "row_key")
    placed = single.union(unsure.dropDuplicates(["row_key"])).join(places.select("row_key", "slot", "place"), "row_key")
    return placed.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place").select(COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode every text as subword pieces; those of a null text are null, an empty one has none."""
    return encode_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_each_group),
    ("secret redaction", remove_secrets),
    ("source mixing", mix_to_weights),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, root, "documents")
    folder = fresh_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(local_session(), sys.argv[1]).show()
