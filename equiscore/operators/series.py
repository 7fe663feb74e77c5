"""Figures per country, indicator and year: series without gaps, their outlook, and gaps between sexes and between countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscore.functions import finite_or_null, round_computed
from equiscore.operators.areas import keep_countries
from equiscore.operators.catalog import only_index_indicators
from equiscore.operators.reshape import tidy_long, tidy_portal_wide

SERIES_KEY = ["country_iso3", "indicator_id"]
FEMALE, MALE = "female", "male"


def reported_values(observations: DataFrame, areas: DataFrame) -> DataFrame:
    """country_iso3, indicator_id, year and value: the mean of a country's finite values, under whatever name."""
    rows = keep_countries(observations.select(*SERIES_KEY, "year", finite_or_null("value").alias("value")), areas)
    return rows.where("year IS NOT NULL AND value IS NOT NULL").groupBy(*SERIES_KEY, "year").agg(F.avg("value").alias("value"))


def fill_reporting_gaps(observations: DataFrame, catalog: DataFrame, areas: DataFrame,
                        years: tuple[int, int] = (2015, 2024)) -> DataFrame:
    """Each country's index indicators for every year of ``years`` between its first and last reported one.

    A year without a report lies on the straight line between its neighbours and is marked ``is_imputed``. Reports
    outside ``years`` count as neighbours too; nothing is extended past the first or last report.
    """
    reported = reported_values(only_index_indicators(observations, catalog), areas)
    by_year = Window.partitionBy(*SERIES_KEY).orderBy("year")
    spans = reported.select(
        *SERIES_KEY, F.col("year").alias("from_year"), F.col("value").alias("from_value"),
        F.lead("year").over(by_year).alias("to_year"), F.lead("value").over(by_year).alias("to_value"))
    first = F.greatest("from_year", F.lit(years[0]))
    # A span reaches up to the year before the next report; the last report is a span of its own.
    last = F.least(F.coalesce(F.col("to_year") - 1, "from_year"), F.lit(years[1]))
    filled = spans.where(first <= last).withColumn("year", F.explode(F.sequence(first, last)))
    is_imputed = F.col("year") > F.col("from_year")
    way = (F.col("year") - F.col("from_year")) / (F.col("to_year") - F.col("from_year"))
    value = F.when(is_imputed, F.col("from_value") + way * (F.col("to_value") - F.col("from_value"))).otherwise(F.col("from_value"))
    return filled.select(*SERIES_KEY, "year", value.alias("value"), is_imputed.alias("is_imputed"))


def indicator_outlook(observations: DataFrame, catalog: DataFrame, areas: DataFrame, target_year: int = 2030,
                      years: tuple[int, int] = (2015, 2024)) -> DataFrame:
    """Where each country's index indicators will stand in ``target_year`` if their trend over ``years`` continues.

    The trend is the least-squares line through the reported years, each counting once; a country needs two of them.
    Projections are not clipped to an indicator's possible values.
    """
    reported = reported_values(only_index_indicators(observations, catalog).where(F.col("year").between(*years)), areas)
    return reported.groupBy(*SERIES_KEY).agg(
        F.count("value").alias("n_years"), F.max("year").alias("last_year"), F.max_by("value", "year").alias("last_value"),
        # Years are counted from the target, so the line's intercept is its value there.
        round_computed(F.regr_intercept("value", F.col("year") - target_year), 6).alias("projected_value"),
    ).where("n_years >= 2")


def cross_country_inequality(observations: DataFrame, catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """Mean and Gini coefficient of each index indicator over the countries that report it, per year.

    With values in ascending order, the sum of differences over all pairs follows from each value's place, so no pairs
    are formed. The coefficient is NULL where a value is negative or the mean is 0.
    """
    group = ["indicator_id", "year"]
    reported = reported_values(only_index_indicators(observations, catalog), areas)
    # One row per country: a window holds no more rows than there are countries.
    placed = reported.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy("value")))
    n, total = F.count("value"), F.sum("value")
    differences = 2 * F.sum(F.col("place") * F.col("value")) - (n + 1) * total
    gini = F.when(F.min("value") >= 0, round_computed(F.try_divide(differences, n * total), 9))
    return placed.groupBy(*group).agg(n.alias("n_countries"), F.avg("value").alias("mean_value"), gini.alias("gini"))


def gender_parity(portal_wide: DataFrame, long_rows: DataFrame, aliases: DataFrame, catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """Female and male mean of each percent indicator per country and year, and their ratio.

    Only countries, indicators and years with a value of both take part. The ratio is NULL where the male mean is 0.
    """
    def sex(column: str, female: str, male: str):
        return F.when(F.col(column) == female, FEMALE).when(F.col(column) == male, MALE).alias("sex")

    columns = [*SERIES_KEY, "year", "value"]
    by_sex = tidy_portal_wide(portal_wide.where("Sex IN ('FEMALE', 'MALE')"), aliases, keep=("Sex",)).select(
        sex("Sex", "FEMALE", "MALE"), *columns
    ).unionByName(tidy_long(long_rows.where("SEX IN ('F', 'M')"), catalog, keep=("SEX",)).select(sex("SEX", "F", "M"), *columns))
    percents = catalog.where("unit = 'percent'").select("indicator_id")
    rows = keep_countries(by_sex.join(percents, "indicator_id", "left_semi"), areas).where("year IS NOT NULL")
    value = finite_or_null("value")
    means = rows.groupBy(*SERIES_KEY, "year").agg(*[
        F.avg(F.when(F.col("sex") == s, value)).alias(f"{s}_value") for s in (FEMALE, MALE)])
    return means.where("female_value IS NOT NULL AND male_value IS NOT NULL").withColumn(
        "parity", F.try_divide("female_value", "male_value"))
