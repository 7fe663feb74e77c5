"""The area dimension: which codes are countries, and how publishers' names map to codes.

Both dimensions are small reference tables (a few hundred areas, about a thousand aliases)
joined against the panel. No broadcast hint is given: Spark broadcasts them because their
scanned size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a
sort-merge join if a dimension ever outgrows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscore.functions import normalize_name


def country_areas(areas: DataFrame) -> DataFrame:
    """Areas that are countries (not World, income groups or regions)."""
    return areas.where(~F.col("is_aggregate"))


def keep_countries(df: DataFrame, areas: DataFrame, code_col: str = "country_iso3") -> DataFrame:
    """Rows whose code equals, exactly, the code of a country area.

    NULL, empty, numeric and aggregate codes drop. A semi join never repeats a row, so the
    result is a sub-multiset of the input with the same multiplicities.
    """
    codes = country_areas(areas).select(F.col("area_code").alias("__area_code"))
    return df.join(codes, df[code_col] == codes["__area_code"], "left_semi")


def alias_resolution(aliases: DataFrame) -> DataFrame:
    """One row per normalized alias: the code it names, or NULL when it names several.

    Columns: ``name_key``, ``area_code`` (NULL if ambiguous), ``n_codes``. Repeated alias rows
    and trailing blanks do not matter.
    """
    return (
        aliases.select(normalize_name("alias").alias("name_key"), "area_code")
        .groupBy("name_key")
        .agg(
            F.count_distinct("area_code").alias("n_codes"),
            F.min("area_code").alias("first_code"),
        )
        .select(
            "name_key",
            F.when(F.col("n_codes") == 1, F.col("first_code")).alias("area_code"),
            "n_codes",
        )
    )


def resolve_names(
    df: DataFrame, aliases: DataFrame, name_col: str, out_col: str = "resolved_code"
) -> DataFrame:
    """Add ``out_col``: the code ``name_col`` resolves to through the aliases, else NULL."""
    lookup = alias_resolution(aliases).select(
        F.col("name_key").alias("__name_key"), F.col("area_code").alias(out_col)
    )
    keyed = df.withColumn("__name_key", normalize_name(name_col))
    return keyed.join(lookup, "__name_key", "left").drop("__name_key")


def distinct_raw_names(portal_wide: DataFrame, long_rows: DataFrame, bulk_wide: DataFrame) -> DataFrame:
    """Area names of the three raw layouts with their row counts (``name``, ``n_rows``).

    Each table is pre-aggregated before the union, so a hot name costs one row per task.
    """
    parts = [
        portal_wide.groupBy(F.col("GeoAreaName").alias("name")).count(),
        long_rows.groupBy(F.col("LOCATION_NAME").alias("name")).count(),
        bulk_wide.groupBy(F.col("Country_Name").alias("name")).count(),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (
        union.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.sum("count").alias("n_rows"))
    )


def resolve_country_names(portal_wide: DataFrame, long_rows: DataFrame, bulk_wide: DataFrame,
                          aliases: DataFrame) -> DataFrame:
    """Each distinct raw area name, as spelled, with the code the aliases give it (or NULL)."""
    names = distinct_raw_names(portal_wide, long_rows, bulk_wide).select("name")
    return resolve_names(names, aliases, "name", "area_code")


def unresolved_area_names(portal_wide: DataFrame, long_rows: DataFrame, bulk_wide: DataFrame,
                          aliases: DataFrame) -> DataFrame:
    """Raw names that resolve to no single code: 'ambiguous' or 'no_alias', with row counts."""
    names = distinct_raw_names(portal_wide, long_rows, bulk_wide)
    lookup = alias_resolution(aliases)
    joined = names.withColumn("name_key", normalize_name("name")).join(lookup, "name_key", "left")
    return joined.where(F.col("area_code").isNull()).select(
        "name",
        F.when(F.col("n_codes") >= 2, F.lit("ambiguous")).otherwise(F.lit("no_alias")).alias("reason"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def suggest_area_aliases(portal_wide: DataFrame, long_rows: DataFrame, bulk_wide: DataFrame,
                         aliases: DataFrame) -> DataFrame:
    """Raw names without an alias, with the areas whose known spellings are the fewest edits away.

    The alias table, a dimension kept by hand, travels as a single row. Each name goes through it once and keeps the
    areas at the least distance so far, so no pairs of names and aliases are shuffled. Without any alias the distance is
    NULL and there are no candidates.
    """
    unknown = unresolved_area_names(portal_wide, long_rows, bulk_wide, aliases).where("reason = 'no_alias'")
    known = (
        aliases.groupBy(normalize_name("alias").alias("spelling")).agg(F.collect_set("area_code").alias("codes"))
        .where("spelling IS NOT NULL").agg(F.collect_list(F.struct("spelling", "codes")).alias("known"))
    )
    measured = F.transform("known", lambda a: F.struct(
        F.levenshtein(normalize_name("name"), a["spelling"]).alias("distance"), a["codes"].alias("codes")))

    def closer(best: Column, other: Column) -> Column:
        both = F.struct(best["distance"].alias("distance"), F.array_union(best["codes"], other["codes"]).alias("codes"))
        return F.when(best["distance"] < other["distance"], best).when(best["distance"] == other["distance"], both).otherwise(other)

    none = F.struct(F.lit(None).cast("int").alias("distance"), F.array().cast("array<string>").alias("codes"))
    nearest = unknown.crossJoin(known).select("name", "n_rows", F.aggregate(measured, none, closer).alias("nearest"))
    return nearest.select("name", "n_rows", "nearest.distance", F.array_sort("nearest.codes").alias("candidates"))


def code_name_mismatches(bulk_wide: DataFrame, long_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw rows whose given code differs from the code their name resolves to.

    Rows are first counted per (name, given code) in each table, so the alias join sees one
    row per distinct pair however hot an area is.
    """
    pairs = (
        bulk_wide.select(F.col("Country_Name").alias("name"), F.col("Country_Code").alias("given_code"))
        .unionByName(
            long_rows.select(F.col("LOCATION_NAME").alias("name"), F.col("REF_AREA").alias("given_code"))
        )
        .where(F.col("given_code").isNotNull() & F.col("name").isNotNull())
        .groupBy("name", "given_code")
        .count()
    )
    resolved = resolve_names(pairs, aliases, "name", "resolved_code")
    return resolved.where(
        F.col("resolved_code").isNotNull() & (F.col("resolved_code") != F.col("given_code"))
    ).select("name", "given_code", "resolved_code", F.col("count").cast("bigint").alias("n_rows"))
