"""Published tables for BI tools: names and rounding of the public files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscore.functions import round_half_even
from equiscore.operators.areas import keep_countries
from equiscore.operators.catalog import bucketed_catalog, only_index_indicators
from equiscore.operators.coverage import observation_counts
from equiscore.operators.ranking import latest_per_code

LONG_EXPORT_YEARS = (2010, 2024)


def export_index(index: DataFrame) -> DataFrame:
    """``ISO3, Country, Year, InequityIndex`` with the score rounded to three decimals."""
    return index.select(
        F.col("country_iso3").alias("ISO3"),
        F.col("country_name").alias("Country"),
        F.col("year").alias("Year"),
        round_half_even("inequity_index").alias("InequityIndex"),
    )


def export_latest_index(exported_index: DataFrame) -> DataFrame:
    """One row per ISO3: the latest year, the smallest spelling on a tie."""
    return latest_per_code(exported_index, "ISO3", "Year", "Country")


def export_indicators_long(
    observations: DataFrame,
    catalog: DataFrame,
    areas: DataFrame,
    years: tuple[int, int] = LONG_EXPORT_YEARS,
) -> DataFrame:
    """Raw index-indicator values of countries in long form with bucket and alias.

    Repeated rows, NULL names and NULL values stay; NaN becomes NULL, infinities stay.
    """
    cat = bucketed_catalog(catalog).select("indicator_id", "bucket", "alias")
    rows = only_index_indicators(
        observations.select("country_iso3", "country_name", "year", "indicator_id", "value"), catalog
    ).where(F.col("year").between(years[0], years[1]))
    rows = keep_countries(rows.join(cat, "indicator_id"), areas)
    value = F.when(~F.isnan("value"), round_half_even("value"))
    return rows.select(
        F.col("country_iso3").alias("ISO3"),
        F.col("country_name").alias("Country"),
        F.col("year").alias("Year"),
        F.col("bucket").alias("Bucket"),
        F.col("alias").alias("Indicator"),
        F.col("indicator_id").alias("IndicatorID"),
        value.alias("Value"),
    )


def export_coverage(observations: DataFrame, catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """``ISO3, Country, Year, AvailableIndicators``: rows with a value per country-year."""
    return observation_counts(observations, catalog, areas).select(
        F.col("country_iso3").alias("ISO3"),
        F.col("country_name").alias("Country"),
        F.col("year").alias("Year"),
        F.col("available").alias("AvailableIndicators"),
    )
