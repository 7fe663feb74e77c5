"""Session settings and shared locations for jobs.

Jobs cut lineage and keep progress in the shared folder the cluster names in
``spark.checkpoint.dir``. The setting is read from the session and can't change once it runs;
``local_session`` gives a local run its own.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
SPLIT_KEY = "spark.sql.files.maxPartitionBytes"
# Observations take 6 bytes each in Parquet and 200 or more in a task that sorts or groups them.
SPLIT_BYTES = 8 * 2**20


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "equiscore",
                  checkpoint_dir: str = "spark-checkpoints") -> SparkSession:
    """A local session for command-line runs and tests: AQE on, UI off, UTC."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config(CHECKPOINT_KEY, os.path.abspath(checkpoint_dir))
        .config("spark.driver.memory", os.environ.get("EQUISCORE_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, which must be set when the session is built."""
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if not current:
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder when building the session")
    return current.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused location under the checkpoint folder for one run's outputs."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """What runs in here reads tables in small splits, so that tasks which sort or group their rows need little memory."""
    before = spark.conf.get(SPLIT_KEY)
    spark.conf.set(SPLIT_KEY, str(SPLIT_BYTES))
    try:
        yield
    finally:
        spark.conf.set(SPLIT_KEY, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return it with a short lineage.

    Used where a small intermediate table feeds several branches of one plan, so each branch
    reads the written rows instead of recomputing them, and a lost executor re-reads them.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")
    return df.checkpoint(eager=True)
