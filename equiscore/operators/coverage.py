"""Coverage of the index indicators: presence flags, counts per year and per country-year.

Every operator here is one or two hash aggregations with map-side partial aggregation, so
a country or indicator holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscore.functions import finite_or_null
from equiscore.operators.areas import keep_countries
from equiscore.operators.catalog import only_index_indicators
from equiscore.tables import INDEX_KEY


def _index_indicator_rows(observations: DataFrame, catalog: DataFrame, *cols: str) -> DataFrame:
    return only_index_indicators(observations.select(*cols), catalog)


def _has_number(c: str = "value"):
    """Not NULL and not NaN; infinities count as values."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def indicator_presence(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per area-year and index indicator: does any row carry a value (NaN does not)."""
    rows = _index_indicator_rows(observations, catalog, *INDEX_KEY, "indicator_id", "value")
    rows = rows.where(
        F.col("country_iso3").isNotNull() & F.col("country_name").isNotNull() & F.col("year").isNotNull()
    )
    return rows.groupBy(*INDEX_KEY, "indicator_id").agg(F.bool_or(_has_number()).alias("has_value"))


def coverage_matrix(observations: DataFrame, catalog: DataFrame, indicator_ids: list[str]) -> DataFrame:
    """One 0/1 column per index indicator per area-year, and ``available_count``.

    Sorted by year, then available count, both descending, then the key.
    """
    presence = indicator_presence(observations, catalog)
    flags = [
        F.max(F.when((F.col("indicator_id") == i) & F.col("has_value"), 1).otherwise(0)).alias(i)
        for i in indicator_ids
    ]
    wide = presence.groupBy(*INDEX_KEY).agg(*flags)
    total = sum((F.col(f"`{i}`") for i in indicator_ids), F.lit(0))
    return wide.withColumn("available_count", total).orderBy(
        F.desc("year"), F.desc("available_count"), "country_iso3", "country_name"
    )


def indicator_coverage_by_year(observations: DataFrame, catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """Per index indicator and year: rows, usable values and countries reporting one."""
    rows = keep_countries(
        _index_indicator_rows(observations, catalog, "country_iso3", "year", "indicator_id", "value"), areas
    ).where(F.col("year").isNotNull())
    x = finite_or_null("value")
    return rows.groupBy("indicator_id", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(x).alias("n_values"),
        F.count_distinct(F.when(x.isNotNull(), F.col("country_iso3"))).alias("n_countries"),
    )


def observation_counts(observations: DataFrame, catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """Rows with a value per country-year across the index indicators (NULL name or year
    forms its own group); rows are counted, so one indicator can count several times."""
    rows = keep_countries(
        _index_indicator_rows(observations, catalog, *INDEX_KEY, "indicator_id", "value"), areas
    ).where(_has_number())
    return rows.groupBy(*INDEX_KEY).agg(F.count(F.lit(1)).alias("available"))


def latest_indicator_values(observations: DataFrame, catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """Each country's latest usable value per index indicator (mean over that year's rows).

    Two aggregations, no window: first per (code, indicator, year), then the greatest year
    per (code, indicator) picked with ``max`` over a struct led by the year.
    """
    rows = keep_countries(
        _index_indicator_rows(observations, catalog, "country_iso3", "year", "indicator_id", "value"), areas
    )
    x = finite_or_null("value")
    per_year = rows.where(F.col("year").isNotNull() & x.isNotNull()).groupBy(
        "country_iso3", "indicator_id", "year"
    ).agg(F.sum("value").alias("s"), F.count(F.lit(1)).alias("n"))
    latest = per_year.groupBy("country_iso3", "indicator_id").agg(
        F.max(F.struct("year", "s", "n")).alias("m")
    )
    return latest.select(
        "country_iso3",
        "indicator_id",
        F.col("m.year").alias("latest_year"),
        (F.col("m.s") / F.col("m.n")).alias("value"),
        F.col("m.n").alias("n_values"),
    )
