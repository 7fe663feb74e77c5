"""Writers for the observation table and the published CSV tables.

The observation table is Parquet partitioned by ``indicator_id``. Writes use dynamic
partition overwrite: a run replaces exactly the partitions of the indicators it produces
and keeps the others, and rerunning a stopped run rewrites the same partitions with the
same rows. Rows written per indicator are counted from the table itself after the write,
restricted to files committed by this write.

Before writing, rows are rebalanced on ``indicator_id``: adaptive execution clusters each
indicator's rows into few tasks, splits an indicator that holds a large share of the panel
across several, and merges small ones, so each partition gets a few files of the advisory
size instead of one small file per task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscore.session import small_splits
from equiscore.tables import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA

PARTITION_COLUMN = "indicator_id"


def _run_started(spark: SparkSession, table: str) -> object:
    """The storage's clock at the start of a write: the time of a marker file it stamps."""
    marker = f"{table.rstrip('/')}_runs/{uuid.uuid4().hex}"
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(marker)
    return spark.read.parquet(marker).agg(F.min("_metadata.file_modification_time")).first()[0]


def overwrite_partitions(df: DataFrame, table: str, *partitions: str) -> None:
    """Write ``df`` into a partitioned table, replacing exactly the partitions it has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(table)


def write_observations(df: DataFrame, table: str) -> DataFrame:
    """Write observations partitioned by indicator, replacing only the partitions produced.

    Returns ``indicator_id, n_rows`` for the partitions this write replaced, counted from the
    committed files (Parquet footers only; no data pages are read).
    """
    spark = df.sparkSession
    started = _run_started(spark, table)
    overwrite_partitions(df.select(*OBSERVATION_COLUMNS).hint("rebalance", PARTITION_COLUMN), table, PARTITION_COLUMN)
    return (
        read_observations(spark, table)
        .where(F.col("_metadata.file_modification_time") >= F.lit(started))
        .groupBy(PARTITION_COLUMN)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def read_observations(spark: SparkSession, table: str) -> DataFrame:
    """The observation table in its 11-column order."""
    schema = OBSERVATION_SCHEMA
    return spark.read.schema(schema).parquet(table).select(*OBSERVATION_COLUMNS)


def _is_ready(spark: SparkSession, mark: str) -> bool:
    try:
        return spark.read.schema("id BIGINT").parquet(mark).count() > 0
    except AnalysisException:  # nothing was ever written there
        return False


def update_observations(spark: SparkSession, table: str, changed: Callable[[DataFrame], DataFrame]) -> None:
    """Replace partitions of a stored panel by rows worked out from the panel itself.

    ``changed`` gets the panel and returns all rows of the partitions to replace; the others keep their files.
    The rows are staged beside the table (``<table>_update``) and marked as ready before they are published. Publishing
    replaces a partition's files, so the old rows are gone by then. A run that was stopped there is finished first,
    from its staged rows. So ``changed`` always sees either the old or the new panel, never a half of each.
    """
    staged, ready = f"{table.rstrip('/')}_update/staged", f"{table.rstrip('/')}_update/ready"

    def publish() -> None:
        with small_splits(spark):  # each task sorts what it reads by partition
            overwrite_partitions(read_observations(spark, staged), table, PARTITION_COLUMN)
        spark.range(0).write.mode("overwrite").parquet(ready)

    if _is_ready(spark, ready):
        publish()
    rows = changed(read_observations(spark, table)).select(*OBSERVATION_COLUMNS)
    rows.hint("rebalance", PARTITION_COLUMN).write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(staged)
    spark.range(1).write.mode("overwrite").parquet(ready)
    publish()


def write_csv(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Replace ``path`` with a headed UTF-8 CSV table.

    Fields holding commas or quotes are quoted with inner quotes doubled; missing values are
    empty fields. ``sort_by`` orders the rows across the part files.
    """
    if sort_by:
        df = df.orderBy(*sort_by)
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written by ``write_csv``, typed by ``schema``."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )
