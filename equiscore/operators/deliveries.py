"""What a new delivery of observations changes: merged panels, differences and revisions of past figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscore.functions import finite_or_null
from equiscore.tables import OBSERVATION_COLUMNS

FIGURE_KEY = ["country_iso3", "year", "indicator_id"]


def delivered_rows(delivery: DataFrame) -> DataFrame:
    """The rows of a delivery that carry a figure: code, year and value are present.

    An empty cell says nothing, so it replaces nothing.
    """
    return delivery.select(*OBSERVATION_COLUMNS).where("country_iso3 IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL")


def merge_delivery(panel: DataFrame, delivery: DataFrame) -> DataFrame:
    """The panel with the delivered figures: they replace all panel rows of their code, year and indicator.

    Nothing is deduplicated, and panel rows without a code or year always stay. Merging the same delivery into
    the result changes nothing.
    """
    rows = delivered_rows(delivery)
    replaced = rows.select(*FIGURE_KEY).distinct()
    return panel.select(*OBSERVATION_COLUMNS).join(replaced, FIGURE_KEY, "left_anti").select(*OBSERVATION_COLUMNS).unionByName(rows)


def of_indicators_in(panel: DataFrame, rows: DataFrame) -> DataFrame:
    """Panel rows of the indicators that ``rows`` holds; on a panel partitioned by indicator, only their partitions are read."""
    ids = rows.select(F.col("indicator_id").alias("__id")).distinct()
    return panel.join(ids, F.col("indicator_id").eqNullSafe(F.col("__id")), "left_semi")


def lacking_rows(left: DataFrame, right: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Rows that occur more often on one side: the observation columns, ``side`` (who has them) and ``n_lacking``.

    Both panels are compared as multisets over all columns; NULL equals NULL, NaN equals NaN and 0 equals −0. Every
    row counts +1 on the left and −1 on the right, so one aggregation with partial sums compares them, without a join.
    """
    signed = left.select(*OBSERVATION_COLUMNS, F.lit(1).alias("sign")).unionByName(
        right.select(*OBSERVATION_COLUMNS, F.lit(-1).alias("sign")))
    balance = signed.groupBy(*OBSERVATION_COLUMNS).agg(F.sum("sign").alias("balance")).where("balance <> 0")
    return balance.select(
        *OBSERVATION_COLUMNS, F.when(F.col("balance") > 0, names[0]).otherwise(names[1]).alias("side"),
        F.abs("balance").alias("n_lacking"))


def difference_by_indicator(left: DataFrame, right: DataFrame, lacking: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Per indicator the rows on each side (n_<name>) and how many of them the other side lacks (n_only_<name>)."""

    def counted(rows: DataFrame, **values: Column) -> DataFrame:
        columns = [f"n_{names[0]}", f"n_{names[1]}", f"n_only_{names[0]}", f"n_only_{names[1]}"]
        return rows.groupBy("indicator_id").agg(*[F.sum(values.get(c, F.lit(0))).alias(c) for c in columns])

    parts = [counted(rows, **{f"n_{name}": F.lit(1)}) for rows, name in zip((left, right), names)]
    parts.append(counted(lacking, **{f"n_only_{n}": F.when(F.col("side") == n, F.col("n_lacking")).otherwise(0) for n in names}))
    total = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return total.groupBy("indicator_id").agg(*[F.sum(c).alias(c) for c in total.columns[1:]])


def observation_revisions(rows: DataFrame, files: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Each figure that changed from one landed file to the next that carries it.

    ``rows`` are observations with the ``file_id`` they came from, ``files`` the landed files with ``landed_at``. A
    file's figure is the mean of its finite values for a code, indicator and year. Files without one are passed over.
    ``tolerance`` is relative to the larger absolute value.
    """
    key = ["country_iso3", "indicator_id", "year"]
    figures = (
        rows.select("file_id", *key, finite_or_null("value").alias("value"))
        .where("country_iso3 IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL")
        .groupBy(*key, "file_id").agg(F.avg("value").alias("new_value"))
        .join(files.select("file_id", "landed_at"), "file_id")
    )
    in_landing_order = Window.partitionBy(*key).orderBy("landed_at", "file_id")
    compared = figures.select(
        *key, F.lag("file_id").over(in_landing_order).alias("previous_file_id"), "file_id",
        F.lag("new_value").over(in_landing_order).alias("old_value"), "new_value")
    larger = F.greatest(F.abs("old_value"), F.abs("new_value"))
    return compared.where(F.abs(F.col("new_value") - F.col("old_value")) > tolerance * larger)


def newest_figures(rows: DataFrame, files: DataFrame) -> DataFrame:
    """For each code, year and indicator all rows of the newest file that has any.

    ``rows`` and ``files`` are as for ``observation_revisions``. The newest file landed last; of files landed at
    the same moment it has the greatest id. Rows without a code, year or value are left out.
    """
    dated = rows.where("country_iso3 IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL").join(
        files.select("file_id", "landed_at"), "file_id").withColumn("age", F.struct("landed_at", "file_id"))
    newest = F.max("age").over(Window.partitionBy(*FIGURE_KEY))
    return dated.withColumn("newest", newest).where("age = newest").select(*OBSERVATION_COLUMNS)
