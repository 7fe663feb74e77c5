"""Dashboard queries over the composite index: years, default year, slices and rankings.

The index holds at most one row per area, spelling and year, so it is small whatever the
size of the panel; still, every ordering is total (score, then code and name in code-point
order) so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscore.functions import parse_number, parse_whole_year
from equiscore.operators.areas import country_areas

DASHBOARD_YEARS = (2015, 2024)


def _best_first() -> list:
    """Score descending, then code and name ascending (code-point order)."""
    return [F.desc("inequity_index"), F.asc("country_iso3"), F.asc("country_name")]


def _worst_first() -> list:
    """The exact reverse of ``_best_first``."""
    return [F.asc("inequity_index"), F.desc("country_iso3"), F.desc("country_name")]


def clean_index(index: DataFrame, code: str = "country_iso3", score: str = "inequity_index",
                year: str = "year") -> DataFrame:
    """Index rows a dashboard can place: a code, a numeric score and a whole-number year.

    Works on an index read back from a published table, where year and score may be text
    ('2021.0' is 2021); the year becomes an integer and the score a double. Columns that
    are already numeric are only checked, so the filter stays cheap wherever Catalyst
    pushes it.
    """
    types = dict(index.dtypes)
    y = parse_whole_year(year) if types[year] == "string" else F.col(year).cast("int")
    s = parse_number(score) if types[score] == "string" else F.col(score).cast("double")
    cleaned = index.withColumn(year, y).withColumn(score, s)
    return cleaned.where(
        F.col(code).isNotNull() & F.col(score).isNotNull() & ~F.isnan(score) & F.col(year).isNotNull()
    )


def index_years(index: DataFrame) -> DataFrame:
    """The distinct years of the index."""
    return index.select("year").distinct()


def default_year(index: DataFrame, years: tuple[int, int] = DASHBOARD_YEARS) -> DataFrame:
    """Exactly one row: the latest year within ``years``, else the latest of all, else NULL."""
    in_range = F.col("year").between(years[0], years[1])
    return index.agg(
        F.coalesce(F.max(F.when(in_range, F.col("year"))), F.max("year")).alias("default_year")
    )


def _of_year(index: DataFrame, year: int | None) -> DataFrame:
    """Index rows of ``year``; ``None`` takes the default year.

    The default year is a one-row aggregate, joined on equality, so nothing is collected.
    """
    if year is not None:
        return index.where(F.col("year") == F.lit(year))
    chosen = F.broadcast(default_year(index))  # a global aggregate: exactly one row
    return index.join(chosen, index["year"] == chosen["default_year"]).drop("default_year")


def year_slice(index: DataFrame, year: int | None = None) -> DataFrame:
    """One year's ``country_iso3, country_name, inequity_index``: the table behind a map."""
    return _of_year(index, year).select("country_iso3", "country_name", "inequity_index")


def top_k(index: DataFrame, year: int | None = None, k: int = 10) -> DataFrame:
    """The ``k`` best scores of a year, ranked 1..k (fewer if the year has fewer rows)."""
    best = _of_year(index, year).orderBy(*_best_first()).limit(k)
    rank = F.row_number().over(Window.orderBy(*_best_first()))  # over at most k rows
    return best.select(rank.alias("rank"), "country_iso3", "country_name", "inequity_index")


def bottom_k(index: DataFrame, year: int | None = None, k: int = 10) -> DataFrame:
    """The ``k`` lowest scores of a year, still listed best first; rank k is the lowest."""
    worst = _of_year(index, year).orderBy(*_worst_first()).limit(k)
    rank = F.row_number().over(Window.orderBy(*_best_first()))  # over at most k rows
    return worst.select(rank.alias("rank"), "country_iso3", "country_name", "inequity_index")


def top_recent(index: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows by year, then score, both descending; may span years."""
    order = [F.desc("year"), *_best_first()]
    first = index.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))  # over at most k rows
    return first.select(rank.alias("rank"), "country_iso3", "country_name", "year", "inequity_index")


def ranked_by_year(index: DataFrame) -> DataFrame:
    """Every index row with its gap-free rank within its year and the year's row count."""
    by_year = Window.partitionBy("year")
    return index.select(
        "country_iso3",
        "country_name",
        "year",
        "inequity_index",
        F.row_number().over(by_year.orderBy(*_best_first())).alias("rank"),
        F.count(F.lit(1)).over(by_year).alias("n_in_year"),
    )


def latest_per_code(table: DataFrame, code: str, year: str, name: str) -> DataFrame:
    """The row with the greatest year per code; ties on year go to the smallest name."""
    w = Window.partitionBy(code).orderBy(F.desc(year), F.asc(name))
    return table.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def countries_missing_from_map(
    index: DataFrame, bucket_scores: DataFrame, areas: DataFrame, year: int | None = None
) -> DataFrame:
    """Countries with no index row in the year, and the most buckets any spelling reached."""
    if year is None:
        chosen = F.broadcast(default_year(index))  # exactly one row
    else:
        chosen = index.sparkSession.range(1).select(F.lit(year).cast("int").alias("default_year"))
    scored = index.join(chosen, index["year"] == chosen["default_year"]).select(
        F.col("country_iso3").alias("area_code")
    )
    near = (
        bucket_scores.join(chosen, bucket_scores["year"] == chosen["default_year"])
        .groupBy(F.col("country_iso3").alias("area_code"))
        .agg(F.max("n_buckets").alias("best_buckets"))
    )
    countries = country_areas(areas).select("area_code", "short_name")
    return (
        countries.join(scored, "area_code", "left_anti")
        .join(near, "area_code", "left")
        .select("area_code", "short_name", F.coalesce("best_buckets", F.lit(0)).cast("bigint").alias("best_buckets"))
    )


def rank_changes(ranked: DataFrame) -> DataFrame:
    """Each ranked index row with the rank of the same key's previous scored year.

    ``rank_change`` is the previous rank minus the current one, so moving up the table is
    positive; NULL in a key's first scored year. The window is partitioned by the index key,
    a few rows per country and spelling.
    """
    by_key = Window.partitionBy("country_iso3", "country_name").orderBy("year")
    return ranked.select(
        "country_iso3",
        "country_name",
        "year",
        "rank",
        F.lag("year").over(by_key).alias("previous_year"),
        F.lag("rank").over(by_key).alias("previous_rank"),
    ).withColumn("rank_change", F.col("previous_rank") - F.col("rank"))


def regional_summary(index: DataFrame, areas: DataFrame) -> DataFrame:
    """Per region and year: countries, scored ones, and the mean, least and greatest index.

    ``index`` has one row per country and year. Countries without a region form a group of their own.
    """
    countries = country_areas(areas).select("area_code", "region_name")
    sizes = countries.groupBy(F.col("region_name").alias("__region")).agg(F.count(F.lit(1)).alias("n_countries"))
    scored = index.join(countries, index["country_iso3"] == countries["area_code"]).groupBy("region_name", "year").agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg("inequity_index").alias("mean_index"),
        F.min("inequity_index").alias("min_index"), F.max("inequity_index").alias("max_index"))
    return scored.join(sizes, F.col("region_name").eqNullSafe(F.col("__region"))).select(
        "region_name", "year", "n_countries", "n_scored", "mean_index", "min_index", "max_index")


def compared_indexes(old: DataFrame, new: DataFrame, areas: DataFrame) -> DataFrame:
    """Score and rank of every country and year in two indexes keyed by code and year; NULL where one has no score.

    Scores that are equal after rounding to nine decimals share a rank.
    """
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.desc(F.round("inequity_index", 9))))
    old, new = (
        index.select("country_iso3", "year", F.col("inequity_index").alias(f"{name}_index"), rank.alias(f"{name}_rank"))
        for name, index in (("old", old), ("new", new)))
    names = areas.select(F.col("area_code").alias("country_iso3"), F.col("short_name").alias("country_name"))
    return old.join(new, ["country_iso3", "year"], "full").join(names, "country_iso3").select(
        "country_iso3", "country_name", "year", "old_index", "new_index", "old_rank", "new_rank")
