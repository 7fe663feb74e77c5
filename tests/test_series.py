"""Filled series, parity of women and men, regions and rank robustness on small made-up tables."""

from __future__ import annotations

import random

import pytest

from equiscore.operators.ranking import compared_indexes, regional_summary
from equiscore.operators.scoring import composite_index, confidence_bounds, rank_robustness
from equiscore.operators.series import cross_country_inequality, fill_reporting_gaps, gender_parity, indicator_outlook

AREAS = [("AAA", "Aland", False, "East"), ("BBB", "Bland", False, "East"), ("CCC", "Cland", False, None), ("WLD", "World", True, None)]


@pytest.fixture(scope="module")
def areas(spark):
    return spark.createDataFrame(AREAS, "area_code string, short_name string, is_aggregate boolean, region_name string")


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [(f"i{n}", f"bucket{n}", "higher", "percent", n / 10) for n in range(1, 5)] + [("other", None, "higher", "ratio", None)]
    return spark.createDataFrame(rows, "indicator_id string, bucket string, transform string, unit string, weight double")


def test_gaps_are_filled_between_neighbours_only(spark, areas, catalog):
    values = [
        ("AAA", 2013, 10.0), ("AAA", 2016, 40.0), ("AAA", 2016, 60.0), ("AAA", 2018, 0.0), ("AAA", 2030, 12.0), ("AAA", 2020, float("nan")),
        ("BBB", 2010, 1.0), ("BBB", 2014, 2.0), ("CCC", 2024, 3.0), ("WLD", 2020, 4.0), ("AAA", None, 5.0),
    ]
    panel = spark.createDataFrame([(c, "N", y, "i1", v) for c, y, v in values] + [("CCC", "N", 2020, "other", 1.0)],
                                  "country_iso3 string, country_name string, year int, indicator_id string, value double")
    found = {(r.country_iso3, r.year): (r.value, r.is_imputed) for r in fill_reporting_gaps(panel, catalog, areas).collect()}
    line = {2015: 10 + 40 * 2 / 3, 2016: 50.0, 2017: 25.0, **{y: float(y - 2018) for y in range(2018, 2025)}}
    assert found.keys() == {("AAA", y) for y in line} | {("CCC", 2024)}
    for year, value in line.items():
        assert found["AAA", year] == (pytest.approx(value), year not in (2016, 2018))
    assert found["CCC", 2024] == (3.0, False)


def test_parity_needs_values_of_both_and_a_male_value_other_than_zero(spark, areas, catalog):
    aliases = spark.createDataFrame([("Aland", "AAA"), ("Bland", "BBB"), ("World", "WLD")], "alias string, area_code string")
    portal = spark.createDataFrame([
        ("x/i1.csv", "Aland", "FEMALE", "%", "10", "5"), ("x/i1.csv", "ALAND ", "FEMALE", "%", "20", ""), ("x/i1.csv", "Aland", "MALE", "%", "30", "0"),
        ("x/i1.csv", "Aland", "BOTHSEX", "%", "99", "99"), ("x/i1.csv", "Bland", "FEMALE", "%", "7", "7"), ("x/i1.csv", "World", "MALE", "%", "7", "7"),
        ("x/other.csv", "Aland", "FEMALE", "%", "1", "1"), ("x/other.csv", "Aland", "MALE", "%", "1", "1"),
    ], "source_file string, GeoAreaName string, Sex string, Units string, y2019 string, y2020 string")
    long = spark.createDataFrame([
        ("x/i1.csv", "Aland", "AAA", "2019", "30", "F"), ("x/i1.csv", "Bland", "BBB", "2020.0", "14", "M"), ("x/i1.csv", "Bland", "BBB", "2019", "..", "M"),
        ("x/i1.csv", "Aland", "AAA", "2020", "50", "_T"), ("x/i1.csv", "Aland", "AAA", "2020", "50", None),
    ], "source_file string, LOCATION_NAME string, REF_AREA string, TIME_PERIOD string, OBS_VALUE string, SEX string")
    found = {tuple(r) for r in gender_parity(portal, long, aliases, catalog, areas).collect()}
    assert found == {("AAA", "i1", 2019, 20.0, 30.0, 20 / 30), ("AAA", "i1", 2020, 5.0, 0.0, None), ("BBB", "i1", 2020, 7.0, 14.0, 0.5)}


def test_regions_without_a_name_form_one_group(spark, areas):
    index = spark.createDataFrame([("AAA", 2020, 0.2), ("BBB", 2020, 0.6), ("AAA", 2021, 0.5), ("CCC", 2021, 0.1)],
                                  "country_iso3 string, year int, inequity_index double")
    assert {tuple(r) for r in regional_summary(index, areas).collect()} == {
        ("East", 2020, 2, 2, 0.4, 0.2, 0.6), ("East", 2021, 2, 1, 0.5, 0.5, 0.5), (None, 2021, 1, 1, 0.1, 0.1, 0.1)}


def test_ranks_without_a_bucket_equal_a_new_scoring_without_it(spark, catalog):
    rng = random.Random(4)
    # Few distinct values make ties; some countries lack some buckets.
    rows = [(f"C{c}", f"C{c}", y, f"i{i}", float(rng.randint(0, 3))) for c in range(9) for y in (2020, 2021) for i in range(1, 5) if rng.random() < 0.8]
    panel = spark.createDataFrame(rows, "country_iso3 string, country_name string, year int, indicator_id string, value double")
    full = {(r.country_iso3, r.year): r.inequity_index for r in composite_index(panel, catalog).collect()}
    ranks: dict[tuple, list[int]] = {key: [] for key in full}
    for left_out in (None, 1, 2, 3, 4):
        kept = panel.where(f"indicator_id <> 'i{left_out}'")
        scores = {(r.country_iso3, r.year): round(r.inequity_index, 9) for r in composite_index(kept, catalog, min_buckets=1).collect()}
        for key in full:
            ranks[key].append(1 + sum(scores[other] > scores[key] for other in full if other[1] == key[1]))
    found = {(r.country_iso3, r.year): (r.full_rank, r.best_rank, r.worst_rank) for r in rank_robustness(panel, catalog).collect()}
    assert found == {key: (own[0], min(own), max(own)) for key, own in ranks.items()}
    with pytest.raises(ValueError, match="second bucket"):
        rank_robustness(panel, catalog, min_buckets=1)


def test_compared_indexes_keep_years_that_only_one_scores(spark, areas):
    schema = "country_iso3 string, country_name string, year int, inequity_index double"
    old = spark.createDataFrame([("AAA", "x", 2020, 0.5), ("BBB", "x", 2020, 0.5 + 1e-12), ("CCC", "x", 2020, 0.1)], schema)
    new = spark.createDataFrame([("AAA", "x", 2020, 0.4), ("BBB", "x", 2020, 0.6), ("CCC", "x", 2021, 0.1)], schema)
    assert {tuple(r) for r in compared_indexes(old, new, areas).collect()} == {
        ("AAA", "Aland", 2020, 0.5, 0.4, 1, 2), ("BBB", "Bland", 2020, 0.5 + 1e-12, 0.6, 1, 1), ("CCC", "Cland", 2020, 0.1, None, 3, None),
        ("CCC", "Cland", 2021, None, 0.1, None, 1)}


def test_outlook_follows_the_line_through_each_reported_year(spark, areas, catalog):
    values = [
        ("AAA", 2015, 10.0), ("AAA", 2016, 10.0), ("AAA", 2016, 14.0), ("AAA", 2018, 16.0), ("AAA", 2014, 900.0), ("AAA", 2019, float("inf")),
        ("BBB", 2015, 0.1), ("BBB", 2020, 0.1), ("BBB", 2024, 0.1), ("CCC", 2020, 5.0), ("CCC", 2020, 7.0), ("WLD", 2015, 1.0), ("WLD", 2016, 1.0),
    ]
    panel = spark.createDataFrame([(c, f"N{v}", y, "i1", v) for c, y, v in values],
                                  "country_iso3 string, country_name string, year int, indicator_id string, value double")
    # The reported points 10, 12 and 16 lie on the line 10 + 2 * (year - 2015).
    assert {tuple(r) for r in indicator_outlook(panel, catalog, areas).collect()} == {
        ("AAA", "i1", 3, 2018, 16.0, 40.0), ("BBB", "i1", 3, 2024, 0.1, 0.1)}


def test_inequality_equals_the_sum_over_all_pairs(spark, catalog):
    rng = random.Random(8)
    codes = [f"C{n}" for n in range(12)]
    areas = spark.createDataFrame([(c, False) for c in codes], "area_code string, is_aggregate boolean")
    values = {("i1", y): [rng.choice([0.0, 1.5, rng.random() * 100]) for _ in codes[:n]] for y, n in ((2001, 12), (2002, 7), (2003, 1))}
    values |= {("i2", 2001): [3.3] * 9, ("i2", 2002): [0.0, 0.0], ("i2", 2003): [-1.0, 5.0]}
    values |= {("i3", y): [7 * v for v in values["i1", y]] for y in (2001, 2002)}
    panel = spark.createDataFrame([(codes[n], y, i, v) for (i, y), each in values.items() for n, v in enumerate(each)],
                                  "country_iso3 string, year int, indicator_id string, value double")
    found = {(r.indicator_id, r.year): (r.n_countries, r.mean_value, r.gini) for r in cross_country_inequality(panel, catalog, areas).collect()}
    assert found.keys() == values.keys()
    for key, each in values.items():
        mean = sum(each) / len(each)
        gini = sum(abs(a - b) for a in each for b in each) / (2 * len(each) ** 2 * mean) if mean and min(each) >= 0 else None
        assert found[key] == (len(each), pytest.approx(mean), gini if gini is None else pytest.approx(gini, abs=1e-8))
    assert found["i2", 2001][2] == 0
    assert found["i3", 2001][2] == found["i1", 2001][2]


def test_bounds_equal_a_scoring_with_the_missing_buckets_at_0_and_1(spark, areas, catalog):
    # Least and greatest value of every indicator are 0 and 10, so a value of v scores v / 10.
    full = [("BBB", 2020, f"i{i}", 0.0) for i in range(1, 5)] + [("CCC", 2020, f"i{i}", 10.0) for i in range(1, 5)]
    rows = [*full, ("AAA", 2020, "i1", 5.0), ("AAA", 2020, "i4", 2.0), ("AAA", 2021, "i2", 5.0)]
    panel = spark.createDataFrame([(c, c, y, i, v) for c, y, i, v in rows],
                                  "country_iso3 string, country_name string, year int, indicator_id string, value double")
    found = {(r.country_iso3, r.year): tuple(r)[3:] for r in confidence_bounds(panel, catalog, areas).collect()}
    # Weights are 0.1 to 0.4; the buckets of i2 and i3 weigh half of all.
    known = 0.5 * 0.1 + 0.2 * 0.4
    assert found == {("AAA", 2020): (pytest.approx(known / 0.5), pytest.approx(known), pytest.approx(known + 0.5), 2),
                     ("BBB", 2020): (0.0, 0.0, 0.0, 0), ("CCC", 2020): (pytest.approx(1.0),) * 3 + (0,)}
