"""The composite equity index and its intermediate tables.

Plan shape (one lazy plan, one scan of the panel):

1. ``scoring_rows``: bucketed catalog indicators, optionally countries only; ``x`` is the
   finite value, or its parity score.
2. ``bucket_means``: count, sum, least and greatest ``x`` per (key, indicator), with
   map-side partial aggregation, so a country holding a large share of the rows sends one
   row per task to the shuffle. The per-indicator statistics are aggregated from these
   rows and broadcast back to them, and min-max scaling, being affine, turns each group's sums into the
   sum of its scaled values.
3. ``composite_index``: a second, small aggregation per key computes the coverage gate
   and the weighted mean together.

``normalized_observations`` scales row by row instead, since it returns every row. The
year range is applied after scaling, so minimum and maximum pool every year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscore.functions import finite_or_null, parity_score
from equiscore.operators.areas import keep_countries
from equiscore.operators.catalog import bucketed_catalog, only_index_indicators
from equiscore.tables import INDEX_KEY

DEFAULT_YEARS = (2015, 2024)
DEFAULT_MIN_BUCKETS = 2


def scoring_rows(
    observations: DataFrame,
    catalog: DataFrame,
    areas: DataFrame | None = None,
    canonical_names: bool = False,
) -> DataFrame:
    """Rows that take part in scaling, with ``bucket``, ``transform``, ``weight`` and ``x``.

    ``areas`` keeps only rows whose code is a country; ``None`` keeps every code.
    ``canonical_names`` replaces each name by the area's short name before anything else.
    """
    cat = bucketed_catalog(catalog).select("indicator_id", "bucket", "transform", "weight")
    panel = only_index_indicators(observations.select(*INDEX_KEY, "indicator_id", "value"), catalog)
    rows = panel.join(cat, "indicator_id")
    if areas is not None:
        rows = keep_countries(rows, areas)
    if canonical_names:
        if areas is None:
            raise ValueError("canonical names need the area dimension")
        names = areas.select(F.col("area_code").alias("country_iso3"), F.col("short_name"))
        rows = rows.join(names, "country_iso3").withColumn("country_name", F.col("short_name")).drop(
            "short_name"
        )
    x = finite_or_null("value")
    x = F.when(F.col("transform") == "parity", parity_score(x)).otherwise(x)
    return rows.withColumn("x", x)


def indicator_value_stats(rows: DataFrame) -> DataFrame:
    """Per indicator: kept rows, rows with ``x`` present, and the least and greatest ``x``."""
    return rows.groupBy("indicator_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("x").alias("n_values"),
        F.min("x").alias("min_value"),
        F.max("x").alias("max_value"),
    )


def normalize(rows: DataFrame) -> DataFrame:
    """Add ``norm`` in [0, 1] and drop rows without one.

    With fewer than two present values, or min = max, every row of the indicator gets 0,
    even a row whose value is missing; otherwise ``(x - min) / (max - min)``, reversed for
    transform ``lower``.
    """
    # One row per catalog indicator at most: a proven small side.
    stats = F.broadcast(indicator_value_stats(rows).drop("n_rows"))
    scaled = rows.join(stats, "indicator_id")
    degenerate = (F.col("n_values") < 2) | (F.col("min_value") == F.col("max_value"))
    unit = (F.col("x") - F.col("min_value")) / (F.col("max_value") - F.col("min_value"))
    norm = (
        F.when(degenerate, F.lit(0.0))
        .when(F.col("x").isNull(), F.lit(None).cast("double"))
        .when(F.col("transform") == "lower", F.lit(1.0) - unit)
        .otherwise(unit)
    )
    return scaled.withColumn("norm", norm).where(F.col("norm").isNotNull()).drop(
        "n_values", "min_value", "max_value"
    )


def normalized_observations(
    observations: DataFrame, catalog: DataFrame, areas: DataFrame | None = None
) -> DataFrame:
    """Scaled rows of every year (NULL years included); ``value`` NULL when not finite."""
    rows = normalize(scoring_rows(observations, catalog, areas))
    return rows.select(
        *INDEX_KEY, "indicator_id", "bucket", finite_or_null("value").alias("value"), "norm"
    )


def _in_scope(years: tuple[int, int] | None):
    """Key parts all present and the year within ``years`` (never NULL)."""
    keep = F.col("country_iso3").isNotNull() & F.col("country_name").isNotNull() & F.col("year").isNotNull()
    if years is not None:
        keep = keep & F.col("year").between(years[0], years[1])
    return F.coalesce(keep, F.lit(False))


def bucket_means(rows: DataFrame, years: tuple[int, int] | None = DEFAULT_YEARS) -> DataFrame:
    """Mean scaled score per key and bucket, with the bucket's catalog weight.

    ``rows`` are scoring rows (with ``x``), not yet scaled. Scaling is affine per indicator,
    so the mean of scaled values over a key's rows of one indicator follows from the count,
    sum, least and greatest ``x`` of those rows: one partial aggregation per (key,
    indicator) replaces a per-row pass. The per-indicator statistics come from the same
    sums and are broadcast back to them, so the panel is scanned once. Keys with NULL
    parts and years outside ``years`` take part in the statistics and are dropped
    afterwards.
    """
    group = [*INDEX_KEY, "indicator_id", "bucket", "transform", "weight"]
    # In one struct, so that both readers of the sums need the same columns and share one shuffle.
    sums = rows.groupBy(*group).agg(F.struct(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("x").alias("n_x"),
        F.sum("x").alias("sum_x"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
    ).alias("s"))
    # One row per index indicator: a proven small side.
    stats = sums.groupBy("indicator_id").agg(
        F.sum("s.n_x").alias("n_values"), F.min("s.min_x").alias("min_value"), F.max("s.max_x").alias("max_value"))
    kept = sums.join(F.broadcast(stats), "indicator_id").select(*group, "s.*", "n_values", "min_value", "max_value")
    degenerate = (F.col("n_values") < 2) | (F.col("min_value") == F.col("max_value"))
    # Rounding can put a mean just outside its own values; clipped, scores stay in [0, 1].
    mean = F.greatest(F.col("min_x"), F.least(F.col("max_x"), F.col("sum_x") / F.col("n_x")))
    unit = (mean - F.col("min_value")) / (F.col("max_value") - F.col("min_value"))
    norm_sum = (
        F.when(degenerate, F.lit(0.0))
        .when(F.col("n_x") == 0, F.lit(0.0))
        .when(F.col("transform") == "lower", F.col("n_x") * (1 - unit))
        .otherwise(F.col("n_x") * unit)
    )
    # A degenerate indicator scores 0 on every row, even rows without a value. Keys out of
    # scope count no rows; the scope is part of the expression, not a filter, so it is not
    # pushed below the aggregation, where it would hide rows from the statistics.
    norm_n = (
        F.when(~_in_scope(years), F.lit(0))
        .when(degenerate, F.col("n_rows"))
        .otherwise(F.col("n_x"))
    )
    parts = kept.select(*INDEX_KEY, "bucket", "weight", norm_sum.alias("norm_sum"), norm_n.alias("norm_n"))
    return (
        parts.where(F.col("norm_n") > 0)
        .groupBy(*INDEX_KEY, "bucket")
        .agg((F.sum("norm_sum") / F.sum("norm_n")).alias("bucket_score"), F.max("weight").alias("weight"))
    )


def bucket_scores(
    observations: DataFrame,
    catalog: DataFrame,
    areas: DataFrame | None = None,
    years: tuple[int, int] | None = DEFAULT_YEARS,
) -> DataFrame:
    """Bucket score per key and bucket, with the key's number of buckets on every row."""
    means = bucket_means(scoring_rows(observations, catalog, areas), years)
    n_buckets = F.count(F.lit(1)).over(Window.partitionBy(*INDEX_KEY))
    return means.select(*INDEX_KEY, "bucket", "bucket_score", n_buckets.alias("n_buckets"))


def _index_from_means(means: DataFrame, min_buckets: int) -> DataFrame:
    agg = means.groupBy(*INDEX_KEY).agg(
        F.count(F.lit(1)).alias("n_buckets"),
        F.try_divide(F.sum(F.col("bucket_score") * F.col("weight")), F.sum("weight")).alias(
            "inequity_index"
        ),
    )
    return agg.where(F.col("n_buckets") >= min_buckets)


def coverage_gate(
    observations: DataFrame,
    catalog: DataFrame,
    areas: DataFrame | None = None,
    years: tuple[int, int] | None = DEFAULT_YEARS,
    min_buckets: int = DEFAULT_MIN_BUCKETS,
) -> DataFrame:
    """Per key of the bucket scores: its number of buckets and whether it is scored."""
    means = bucket_means(scoring_rows(observations, catalog, areas), years)
    return (
        means.groupBy(*INDEX_KEY)
        .agg(F.count(F.lit(1)).alias("n_buckets"))
        .withColumn("passes", F.col("n_buckets") >= min_buckets)
    )


def composite_index(
    observations: DataFrame,
    catalog: DataFrame,
    areas: DataFrame | None = None,
    years: tuple[int, int] | None = DEFAULT_YEARS,
    min_buckets: int = DEFAULT_MIN_BUCKETS,
    canonical_names: bool = False,
) -> DataFrame:
    """The composite index: ``country_iso3, country_name, year, inequity_index``.

    Defaults give the published index: countries only, 2015-2024, at least two buckets.
    ``areas=None, years=None, min_buckets=1`` gives the ungated variant; ``areas=None``
    alone scores aggregates and junk codes as well; ``canonical_names=True`` keys rows by
    code and the area's short name.
    """
    if canonical_names and areas is None:
        raise ValueError("canonical names need the area dimension")
    rows = scoring_rows(observations, catalog, areas, canonical_names)
    index = _index_from_means(bucket_means(rows, years), min_buckets)
    return index.select(*INDEX_KEY, "inequity_index")


def bucket_scores_wide(
    observations: DataFrame,
    catalog: DataFrame,
    areas: DataFrame,
    buckets: list[str],
    years: tuple[int, int] | None = DEFAULT_YEARS,
    min_buckets: int = DEFAULT_MIN_BUCKETS,
) -> DataFrame:
    """Scored keys with one column per bucket beside the index.

    The pivot is a conditional aggregate over a known bucket list, fused with the gate and
    the weighted mean in a single aggregation over the bucket means.
    """
    means = bucket_means(scoring_rows(observations, catalog, areas), years)
    cols = [F.max(F.when(F.col("bucket") == b, F.col("bucket_score"))).alias(b) for b in buckets]
    agg = means.groupBy(*INDEX_KEY).agg(
        *cols,
        F.count(F.lit(1)).alias("n_buckets"),
        F.try_divide(F.sum(F.col("bucket_score") * F.col("weight")), F.sum("weight")).alias(
            "inequity_index"
        ),
    )
    return agg.where(F.col("n_buckets") >= min_buckets).select(
        *INDEX_KEY, *buckets, "n_buckets", "inequity_index"
    )


def bucket_contributions(
    observations: DataFrame,
    catalog: DataFrame,
    areas: DataFrame | None = None,
    years: tuple[int, int] | None = DEFAULT_YEARS,
    min_buckets: int = DEFAULT_MIN_BUCKETS,
) -> DataFrame:
    """Each bucket's part of a scored key's index: score, weight share and contribution.

    ``weight_share`` is the bucket's weight over the weights of the key's present buckets,
    and the contributions of a key add up to its index. The window runs over the bucket
    means, a few rows per key.
    """
    means = bucket_means(scoring_rows(observations, catalog, areas), years)
    by_key = Window.partitionBy(*INDEX_KEY)
    share = F.col("weight") / F.sum("weight").over(by_key)
    scored = means.select(
        *INDEX_KEY,
        "bucket",
        "bucket_score",
        share.alias("weight_share"),
        F.count(F.lit(1)).over(by_key).alias("n_buckets"),
    ).where(F.col("n_buckets") >= min_buckets)
    return scored.select(
        *INDEX_KEY, "bucket", "bucket_score", "weight_share",
        (F.col("bucket_score") * F.col("weight_share")).alias("contribution"),
    )


def gate_sensitivity(
    observations: DataFrame,
    catalog: DataFrame,
    areas: DataFrame | None = None,
    years: tuple[int, int] | None = DEFAULT_YEARS,
) -> DataFrame:
    """For each bucket minimum from 1 to the catalog's number of buckets: how many keys and
    how many codes the index would score.

    Keys are counted once per bucket count, and codes once at their best bucket count, then
    running totals from the top threshold down give "at least t". Every step after the
    bucket means works on at most one row per bucket count.
    """
    gate = bucket_means(scoring_rows(observations, catalog, areas), years).groupBy(*INDEX_KEY).agg(
        F.count(F.lit(1)).alias("n_buckets")
    )
    keys = gate.groupBy("n_buckets").agg(F.count(F.lit(1)).alias("keys"))
    codes = (
        gate.groupBy("country_iso3").agg(F.max("n_buckets").alias("n_buckets"))
        .groupBy("n_buckets").agg(F.count(F.lit(1)).alias("codes"))
    )
    thresholds = bucketed_catalog(catalog).agg(F.count_distinct("bucket").alias("n")).select(
        F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("n_buckets")
    )
    per_count = thresholds.join(keys, "n_buckets", "left").join(codes, "n_buckets", "left")
    from_top = Window.orderBy(F.desc("n_buckets")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_count.select(
        F.col("n_buckets").cast("int").alias("min_buckets"),
        F.sum(F.coalesce("keys", F.lit(0))).over(from_top).cast("bigint").alias("n_country_years"),
        F.sum(F.coalesce("codes", F.lit(0))).over(from_top).cast("bigint").alias("n_countries"),
    )


def rank_robustness(
    observations: DataFrame,
    catalog: DataFrame,
    areas: DataFrame | None = None,
    years: tuple[int, int] | None = DEFAULT_YEARS,
    min_buckets: int = DEFAULT_MIN_BUCKETS,
) -> DataFrame:
    """Each scored key's rank within its year, and its best and worst rank when one bucket at a time is left out.

    All scorings come from one aggregation of the bucket means: a key gives one score per bucket of the catalog,
    over its other buckets, beside the full score. Scores are compared after rounding to nine decimals.
    """
    if min_buckets < 2:
        raise ValueError("a key needs a second bucket to be scored without one")
    means = bucket_means(scoring_rows(observations, catalog, areas), years)
    buckets = [r[0] for r in bucketed_catalog(catalog).select("bucket").distinct().orderBy("bucket").collect()]

    def score(kept: Column) -> Column:
        weight = F.when(kept, F.col("weight"))
        return F.round(F.try_divide(F.sum(F.col("bucket_score") * weight), F.sum(weight)), 9)

    scorings = F.array(score(F.lit(True)), *[score(F.col("bucket") != b) for b in buckets])
    scored = means.groupBy(*INDEX_KEY).agg(F.count(F.lit(1)).alias("n"), scorings.alias("scores")).where(F.col("n") >= min_buckets)
    each = scored.select(*INDEX_KEY, F.posexplode("scores").alias("left_out", "score"))
    rank = F.rank().over(Window.partitionBy("year", "left_out").orderBy(F.desc("score")))
    return each.withColumn("rank", rank).groupBy(*INDEX_KEY).agg(
        F.min(F.when(F.col("left_out") == 0, F.col("rank"))).alias("full_rank"),
        F.min("rank").alias("best_rank"), F.max("rank").alias("worst_rank"))


def confidence_bounds(
    observations: DataFrame,
    catalog: DataFrame,
    areas: DataFrame | None = None,
    years: tuple[int, int] | None = DEFAULT_YEARS,
    min_buckets: int = DEFAULT_MIN_BUCKETS,
) -> DataFrame:
    """Each scored key's index beside the lowest and highest it could have if the buckets it lacks were reported.

    A missing bucket scores 0 for the lowest and 1 for the highest index, with its catalog weight. Without a missing
    bucket all three are equal.
    """
    means = bucket_means(scoring_rows(observations, catalog, areas), years)
    buckets = bucketed_catalog(catalog).groupBy("bucket").agg(F.max("weight").alias("weight")).orderBy("bucket").collect()
    missing = F.lit(0.0)
    for b in buckets:
        missing = missing + F.when(F.array_contains("has", b["bucket"]), 0.0).otherwise(b["weight"] or 0.0)
    keys = means.groupBy(*INDEX_KEY).agg(
        F.collect_set("bucket").alias("has"), F.sum(F.col("bucket_score") * F.col("weight")).alias("score"), F.sum("weight").alias("weight"))
    return keys.where(F.size("has") >= min_buckets).withColumn("missing", missing).select(
        *INDEX_KEY,
        F.try_divide("score", "weight").alias("inequity_index"),
        F.try_divide("score", F.col("weight") + F.col("missing")).alias("lowest_index"),
        F.try_divide(F.col("score") + F.col("missing"), F.col("weight") + F.col("missing")).alias("highest_index"),
        (F.lit(len(buckets)) - F.size("has")).cast("bigint").alias("n_missing"),
    )
