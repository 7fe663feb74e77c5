"""A bounded sample of labelled rows, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASHES = 2**40


def sample_labels(labels: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """(key, label) of at most ``most`` labelled keys, always the same ones: those with the smallest hashes.

    Keys beyond a threshold, set with room to spare, are dropped where they are read, so the final choice sees few
    rows at any number of labels. Of repeated keys the highest label counts; null keys and labels take no part.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.max(label).cast("int").alias("label"))
    order = F.pmod(F.xxhash64("key"), F.lit(HASHES))
    share = min(1.0, (1.5 * most + 100) / max(1, known.count()))
    return known.where(order < int(share * HASHES)).orderBy(order, "key").limit(most)
