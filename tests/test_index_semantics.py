"""The composite index on a hand-computed panel, and the semantics that are easy to get wrong."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from equiscore.operators import exports as X
from equiscore.operators import scoring as S
from equiscore.tables import OBSERVATION_SCHEMA

CATALOG = [
    ("SE.PRM.CMPT.ZS", "Participation", "Participation_completion", "percent", "WorldBank", "higher", 1 / 6),
    ("SDG_4.5.1_GPI_SEC", "Equity", "Equity_gender_parity", "ratio", "UNESCO", "parity", 1 / 6),
    ("SDG_4.c.1_prim", "Teachers", "Teachers_trained", "percent", "UNESCO", "higher", 1 / 6),
    ("OTHER", None, None, "percent", "UNESCO", "higher", None),
]
AREAS = [
    ("KEN", 404, "Kenya", "Republic of Kenya", False, "Africa"),
    ("PER", 604, "Peru", "Republic of Peru", False, "Americas"),
    ("NPL", 524, "Nepal", "Nepal", False, "Asia"),
    ("WLD", 1, "World", "World", True, None),
]
NAMES = {"KEN": "Kenya", "PER": "Peru", "NPL": "Nepal", "WLD": "World"}
P, E, T = "SE.PRM.CMPT.ZS", "SDG_4.5.1_GPI_SEC", "SDG_4.c.1_prim"
# Values made up for the test, chosen so that every score can be computed by hand.
PANEL = [
    (P, "KEN", 2010, 20.0),  # outside the years, but sets the minimum
    (P, "KEN", 2020, 60.0),
    (P, "PER", 2020, 100.0),
    (P, "PER", 2021, 70.0),
    (P, "NPL", 2020, 80.0),
    (P, "NPL", 2021, 40.0),  # one bucket only: gated out
    (P, "WLD", 2020, 120.0),  # an aggregate must not set the maximum
    (E, "KEN", 2020, 0.75),
    (E, "KEN", 2020, 1.0),  # repeated key: averaged
    (E, "PER", 2020, 1.25),
    (E, "PER", 2021, 0.5),
    (T, "KEN", 2020, 70.0),  # constant indicator
    (T, "PER", 2020, 70.0),
    (T, "NPL", 2020, None),  # missing, yet counts as a bucket
    (T, "KEN", 2020, float("nan")),  # NaN is missing, never a value
    ("OTHER", "KEN", 2020, 1e9),  # outside the index
]


@pytest.fixture(scope="module")
def tables(spark):
    obs = spark.createDataFrame(
        [(c, NAMES[c], y, i, v, None, "UNESCO", None, None, False, None) for i, c, y, v in PANEL],
        OBSERVATION_SCHEMA,
    )
    catalog = spark.createDataFrame(
        CATALOG, "indicator_id STRING, bucket STRING, alias STRING, unit STRING, source STRING, "
        "transform STRING, weight DOUBLE",
    )
    areas = spark.createDataFrame(
        AREAS, "area_code STRING, m49 INT, short_name STRING, official_name STRING, is_aggregate BOOLEAN, "
        "region_name STRING",
    )
    return obs, catalog, areas


def test_hand_computed_index(tables):
    obs, catalog, areas = tables
    got = {(r.country_iso3, r.year): r.inequity_index for r in S.composite_index(obs, catalog, areas).collect()}
    want = {
        ("KEN", 2020): (0.5 + 0.75 + 0) / 3,
        ("NPL", 2020): (0.75 + 0) / 2,
        ("PER", 2020): (1 + 0.5 + 0) / 3,
        ("PER", 2021): (0.625 + 0) / 2,
    }
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert math.isclose(got[key], value, rel_tol=1e-12), key


def test_export_rounds_half_to_even(tables):
    obs, catalog, areas = tables
    exported = {(r.ISO3, r.Year): r.InequityIndex for r in X.export_index(S.composite_index(obs, catalog, areas)).collect()}
    assert exported[("PER", 2021)] == 0.312
    assert exported[("KEN", 2020)] == 0.417


def test_scores_lie_in_unit_interval(spark, small_dir, odd_dir):
    from equiscore.plans.queries import build_composite_index

    for root in (small_dir, odd_dir):
        bad = build_composite_index(spark, root).where(
            (F.col("inequity_index") < 0) | (F.col("inequity_index") > 1) | F.isnan("inequity_index")
        )
        assert bad.count() == 0


def test_affine_change_of_an_indicator_leaves_index_unchanged(tables):
    obs, catalog, areas = tables
    base = {(r.country_iso3, r.year): r.inequity_index for r in S.composite_index(obs, catalog, areas).collect()}
    moved = obs.withColumn(
        "value", F.when(F.col("indicator_id") == P, F.col("value") * 3 + 7).otherwise(F.col("value"))
    )
    after = {(r.country_iso3, r.year): r.inequity_index for r in S.composite_index(moved, catalog, areas).collect()}
    assert base.keys() == after.keys()
    for k in base:
        assert math.isclose(base[k], after[k], rel_tol=1e-12)


def test_common_weight_factor_does_not_matter(tables):
    obs, catalog, areas = tables
    base = {(r.country_iso3, r.year): r.inequity_index for r in S.composite_index(obs, catalog, areas).collect()}
    heavier = catalog.withColumn("weight", F.col("weight") * 5)
    after = {(r.country_iso3, r.year): r.inequity_index for r in S.composite_index(obs, heavier, areas).collect()}
    for k in base:
        assert math.isclose(base[k], after[k], rel_tol=1e-12)


def test_ungated_variant_scores_aggregates_and_single_buckets(tables):
    obs, catalog, areas = tables
    rows = S.composite_index(obs, catalog, areas=None, years=None, min_buckets=1).collect()
    keys = {(r.country_iso3, r.year) for r in rows}
    assert ("WLD", 2020) in keys and ("NPL", 2021) in keys and ("KEN", 2010) in keys


def test_contributions_add_up_to_the_index(tables):
    obs, catalog, areas = tables
    index = {(r.country_iso3, r.year): r.inequity_index for r in S.composite_index(obs, catalog, areas).collect()}
    sums: dict = {}
    for r in S.bucket_contributions(obs, catalog, areas).collect():
        sums[(r.country_iso3, r.year)] = sums.get((r.country_iso3, r.year), 0.0) + r.contribution
    assert sums.keys() == index.keys()
    for k in index:
        assert math.isclose(sums[k], index[k], rel_tol=1e-12)


def test_row_order_and_partitioning_do_not_matter(spark, small_dir):
    obs = spark.read.parquet(f"{small_dir}/observations.parquet")
    catalog = spark.read.parquet(f"{small_dir}/indicator_catalog.parquet")
    areas = spark.read.parquet(f"{small_dir}/geo_areas.parquet")
    base = {tuple(r)[:3]: r.inequity_index for r in S.composite_index(obs, catalog, areas).collect()}
    shuffled = obs.repartition(7).orderBy(F.rand(seed=3))
    moved = {tuple(r)[:3]: r.inequity_index for r in S.composite_index(shuffled, catalog, areas).collect()}
    assert base.keys() == moved.keys()
    for k in base:
        assert math.isclose(base[k], moved[k], rel_tol=1e-12, abs_tol=1e-15)
