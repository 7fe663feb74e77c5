"""The indicator catalog: which indicators the index reads, their bucket, alias and weight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PANEL_COLUMNS = ["country_iso3", "country_name", "year", "indicator_id", "value"]


def bucketed_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows that take part in the index (those with a bucket)."""
    return catalog.where(F.col("bucket").isNotNull())


def catalog_ids(catalog: DataFrame, where=None) -> list[str]:
    """The catalog's indicator ids as a sorted list, for scan filters, columns and expected files.

    Only the distinct ids of the configuration table travel to the Spark driver.
    """
    df = catalog if where is None else catalog.where(where)
    return sorted(r[0] for r in df.select("indicator_id").distinct().collect() if r[0] is not None)


def attach_catalog(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Observations of catalog indicators with bucket, alias and weight; others drop.

    Values are unchanged (NaN stays NaN) and repeated rows stay repeated.
    """
    cat = catalog.select("indicator_id", "bucket", "alias", "weight")
    return observations.select(*PANEL_COLUMNS).join(cat, "indicator_id").select(
        *PANEL_COLUMNS, "bucket", "alias", "weight"
    )


def load_indicator_observations(
    observations: DataFrame, catalog: DataFrame | None = None, ids: Sequence[str] | None = None
) -> DataFrame:
    """The five panel columns the index needs, for the chosen indicators.

    With explicit ``ids`` the filter is an ``IN`` list that reaches the Parquet scan (and
    prunes partitions of a panel partitioned by indicator). Without them the bucketed
    catalog rows choose, through a semi join.
    """
    panel = observations.select(*PANEL_COLUMNS)
    if ids is not None:
        return panel.where(F.col("indicator_id").isin(list(ids)))
    if catalog is None:
        raise ValueError("give either the catalog or explicit indicator ids")
    wanted = bucketed_catalog(catalog).select("indicator_id")
    return panel.join(wanted, "indicator_id", "left_semi").select(*PANEL_COLUMNS)


def only_index_indicators(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Observations of the bucketed catalog indicators, filtered by a literal id list.

    The ids of the configuration table are read and become an ``IN`` filter
    on ``indicator_id``. On a panel partitioned by indicator, this prunes the partitions
    of other indicators before any file is opened. On a flat table it is a pushed Parquet
    filter. Joins that add bucket and weight still follow.
    """
    ids = catalog_ids(catalog, where=F.col("bucket").isNotNull())
    return observations.where(F.col("indicator_id").isin(ids))
