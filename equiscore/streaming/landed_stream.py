"""Continuous harmonization of landed files with Structured Streaming.

Landed-file rows (``file_id, path, landed_at, size_bytes, content``) arrive as Parquet files
in a landing folder; a file stream source reads them in arrival order. The published ``observations`` are
partitioned by indicator and by delivery: the place in a delivery folder that one file fills, such as a UNESCO
folder's file for one indicator. Each micro-batch:

1. records the batch's files (no content) in ``_state/listing`` and its unreadable files in
   ``_state/quarantine``;
2. chooses again, in the folders of the batch only, the file that fills each place, over all files
   seen so far (a workbook that lands after its CSV replaces it, a CSV after its workbook changes nothing);
3. decodes the chosen files of the batch and replaces their partitions. All other files stay as they are.

All writes are keyed by batch id or delivery and overwrite, so a batch replayed after a restart gives the
same tables. Progress lives in the checkpoint folder; a restart neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from equiscore.operators.layouts import tidy_landed_records
from equiscore.sources import landed as L
from equiscore.sources.sinks import PARTITION_COLUMN, overwrite_partitions, read_observations
from equiscore.tables import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA

LANDED_SCHEMA = "file_id BIGINT, path STRING, landed_at TIMESTAMP_NTZ, size_bytes BIGINT, content BINARY"
READABLE = ["csv", "xlsx", "zip"]
# Partition column beside the indicator: a digest of the place that a file fills.
DELIVERY = "delivery"
# Landing files that one micro-batch takes, unless their number is limited.
BATCH_BYTES = 1_000_000_000


class LandedHarmonizer:
    """The per-batch work of the stream, over one output folder."""

    def __init__(self, output: str, aliases: DataFrame, catalog: DataFrame):
        self.output = output.rstrip("/")
        self.aliases = aliases
        self.catalog = catalog

    def _path(self, name: str) -> str:
        return f"{self.output}/{name}"

    def _clear(self, spark: SparkSession, indicator: str, delivery: str) -> None:
        """Empty a partition whose new file has no rows; it can't replace what it doesn't write."""
        escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
        target = f"{self._path('observations')}/{PARTITION_COLUMN}={escape(indicator)}/{DELIVERY}={delivery}"
        path = spark._jvm.org.apache.hadoop.fs.Path(target)
        if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
            schema = T.StructType([f for f in OBSERVATION_SCHEMA.fields if f.name != PARTITION_COLUMN])
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(target)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        files = batch.persist()
        try:
            self._process(batch.sparkSession, files, batch_id)
        finally:
            files.unpersist()

    def _process(self, spark: SparkSession, files: DataFrame, batch_id: int) -> None:
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        listing = L.landed_listing(files)
        overwrite_partitions(listing.select("*", tag), self._path("_state/listing"), "batch_id")
        status = L.validate_landed_files(files).where(F.col("status") != "ok").select("*", tag)
        overwrite_partitions(status, self._path("_state/quarantine"), "batch_id")

        # Batches without any file leave no schema to read.
        schema = T.StructType([*listing.schema.fields, T.StructField("batch_id", T.LongType())])
        seen = spark.read.schema(schema).parquet(self._path("_state/listing")).join(listing.select("folder").distinct(), "folder", "left_semi")
        place = F.md5(F.concat_ws("/", "folder", "stem"))
        chosen = L.select_source_files(seen).select("file_id", "stem", place.alias(DELIVERY)).unionByName(
            listing.where("suffix = 'zip'").select("file_id", F.lit(None).cast("string").alias("stem"), F.md5("path").alias(DELIVERY)))
        # At most one row per file of the batch.
        fresh = chosen.join(listing.select("file_id"), "file_id", "left_semi").persist()
        try:
            records = L.landed_records(L.restrict_to_files(files, fresh), READABLE)
            rows = tidy_landed_records(records, self.aliases, self.catalog, keep_file_id=True).join(fresh, "file_id")
            rows = rows.select(*OBSERVATION_COLUMNS, DELIVERY).persist()
            try:
                overwrite_partitions(rows.hint("rebalance", PARTITION_COLUMN, DELIVERY), self._path("observations"), PARTITION_COLUMN, DELIVERY)
                # Only a place that an earlier batch filled can still hold rows, so few places are left to look at.
                filled = seen.where(F.col("batch_id") < batch_id).select(place.alias(DELIVERY))
                empty = fresh.where("stem IS NOT NULL").join(rows.select(DELIVERY).distinct(), DELIVERY, "left_anti")
                for row in empty.join(filled, DELIVERY, "left_semi").collect():
                    self._clear(spark, row.stem, row[DELIVERY])
            finally:
                rows.unpersist()
        finally:
            fresh.unpersist()


def start_landed_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    aliases: DataFrame,
    catalog: DataFrame,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start harmonizing the landing folder into ``output``; returns the running query.

    A micro-batch takes up to ``BATCH_BYTES`` of landing files, however many they are, since each batch has a
    fixed cost. ``files_per_trigger`` limits it by their number instead.
    ``available_now`` processes what has landed and stops (a scheduled run); otherwise the
    query polls every ``processing_time``.
    """
    harmonizer = LandedHarmonizer(output, aliases, catalog)
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    stream = spark.readStream.schema(LANDED_SCHEMA).option(*limit).parquet(landing)
    writer = stream.writeStream.foreachBatch(harmonizer.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.queryName(f"landed-harmonizer-{abs(hash(output)) % 10**8}").start()


def published_observations(spark: SparkSession, output: str) -> DataFrame:
    """The observation panel the stream keeps current."""
    return read_observations(spark, f"{output.rstrip('/')}/observations")


def main(argv: list[str] | None = None) -> None:
    """Run the harmonizer over a landing folder until stopped, or once with ``--once``."""
    import argparse

    from equiscore.session import checkpoint_root
    from equiscore.tables import read_table

    parser = argparse.ArgumentParser(description="Harmonize landed files continuously.")
    parser.add_argument("landing", help="folder receiving landed-file rows as Parquet files")
    parser.add_argument("tables", help="folder with the area_aliases and indicator_catalog tables")
    parser.add_argument("output", help="folder of the published observations and the stream state")
    parser.add_argument("--checkpoint", help="stream checkpoint; default: under spark.checkpoint.dir")
    parser.add_argument("--once", action="store_true", help="process what has landed, then stop")
    parser.add_argument("--files-per-trigger", type=int, help="landing files in a batch; default: by their size")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("equiscore-landed-stream").getOrCreate()
    checkpoint = args.checkpoint or f"{checkpoint_root(spark)}/landed-stream"
    query = start_landed_stream(
        spark, args.landing, args.output,
        read_table(spark, args.tables, "area_aliases"), read_table(spark, args.tables, "indicator_catalog"),
        checkpoint, files_per_trigger=args.files_per_trigger, available_now=args.once,
    )
    query.awaitTermination()


if __name__ == "__main__":
    main()
