"""Data-quality reports on the panel: profiles, repeated keys, units and name spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscore.functions import finite_or_null
from equiscore.operators.areas import country_areas, keep_countries
from equiscore.tables import OBSERVATION_COLUMNS

_DUP_KEY = ["country_iso3", "country_name", "year", "indicator_id"]


def observation_profile(observations: DataFrame, catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """Per indicator of the panel: missing, non-finite and unplaceable rows, and year span."""
    codes = country_areas(areas).select(F.col("area_code").alias("__code"), F.lit(True).alias("__is_country"))
    rows = observations.select("indicator_id", "country_iso3", "year", "value")
    flagged = rows.join(codes, rows["country_iso3"] == codes["__code"], "left")
    v = F.col("value")
    is_inf = F.abs(v) == F.lit(float("inf"))
    prof = flagged.groupBy("indicator_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v.isNull()).alias("n_null_value"),
        F.count_if(F.isnan(v)).alias("n_nan_value"),
        F.count_if(F.coalesce(is_inf, F.lit(False))).alias("n_infinite_value"),
        F.count_if(F.col("year").isNull()).alias("n_null_year"),
        F.count_if(F.col("country_iso3").isNull()).alias("n_null_code"),
        F.count_if(F.col("__is_country").isNull()).alias("n_non_country"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )
    known = catalog.select("indicator_id", F.lit(True).alias("__known"))
    return prof.join(known, "indicator_id", "left").select(
        *[c for c in prof.columns], F.coalesce("__known", F.lit(False)).alias("in_catalog")
    )


def duplicate_observation_report(observations: DataFrame) -> DataFrame:
    """Panel keys with two or more rows: how many, how many exact repeats, value spread.

    First one aggregation over all 11 columns collapses exact repeats (NULL equals NULL and
    NaN equals NaN in grouping), then a second per key; both pre-aggregate map-side.
    """
    distinct_rows = observations.groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    x = finite_or_null("value")
    per_key = distinct_rows.groupBy(*_DUP_KEY).agg(
        F.sum("c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum(F.when(x.isNotNull(), F.col("c")).otherwise(0)).alias("n_values"),
        F.min(x).alias("min_value"),
        F.max(x).alias("max_value"),
    )
    return per_key.where(F.col("n_rows") >= 2).select(
        *_DUP_KEY,
        F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("n_exact_repeats"),
        F.col("n_values").cast("bigint").alias("n_values"),
        "min_value",
        "max_value",
    )


def unit_consistency_report(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog indicator and unit found: rows, and whether the unit is the catalog's."""
    cat = catalog.select("indicator_id", F.col("unit").alias("catalog_unit"))
    counts = (
        observations.select("indicator_id", "unit")
        .join(cat.select("indicator_id"), "indicator_id", "left_semi")
        .groupBy("indicator_id", "unit")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return counts.join(cat, "indicator_id").select(
        "indicator_id",
        "unit",
        "catalog_unit",
        "n_rows",
        F.coalesce(F.col("unit") == F.col("catalog_unit"), F.lit(False)).alias("matches"),
    )


def name_variants_per_code(observations: DataFrame, areas: DataFrame) -> DataFrame:
    """Per country code: its short name and the spellings it appears under in the panel."""
    rows = keep_countries(observations.select("country_iso3", "country_name"), areas).where(
        F.col("country_name").isNotNull()
    )
    per_name = rows.groupBy("country_iso3", "country_name").agg(F.count(F.lit(1)).alias("c"))
    per_code = per_name.groupBy("country_iso3").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.sort_array(F.collect_list("country_name")).alias("names"),
        F.sum("c").alias("n_rows"),
    )
    names = areas.select(F.col("area_code").alias("country_iso3"), "short_name")
    return per_code.join(names, "country_iso3").select(
        "country_iso3", "short_name", "n_names", "names", F.col("n_rows").cast("bigint").alias("n_rows")
    )
