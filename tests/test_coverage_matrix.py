"""The coverage matrix against a brute-force pandas computation over the same tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from equiscore.plans.queries import coverage_matrix


@pytest.mark.parametrize("which", ["small", "odd"])
def test_coverage_matrix_brute_force(spark, small_dir, odd_dir, which):
    root = small_dir if which == "small" else odd_dir
    obs = pd.read_parquet(f"{root}/observations.parquet")
    cat = pd.read_parquet(f"{root}/indicator_catalog.parquet")
    ids = sorted(cat.loc[cat.bucket.notna(), "indicator_id"])
    rows = obs[obs.indicator_id.isin(ids)].dropna(subset=["country_iso3", "country_name", "year"])
    flags: dict[tuple, dict[str, int]] = {}
    for r in rows.itertuples(index=False):
        key = (r.country_iso3, r.country_name, int(r.year))
        has = r.value is not None and not (isinstance(r.value, float) and math.isnan(r.value))
        cell = flags.setdefault(key, {i: 0 for i in ids})
        cell[r.indicator_id] = max(cell[r.indicator_id], int(has))
    want = sorted((k + tuple(v[i] for i in ids) + (sum(v.values()),) for k, v in flags.items()))

    df = coverage_matrix(spark, root)
    assert df.columns == ["country_iso3", "country_name", "year", *ids, "available_count"]
    got_rows = [tuple(r) for r in df.collect()]
    assert sorted(got_rows) == want
    order = [(-r[2], -r[-1], r[0], r[1]) for r in got_rows]
    assert order == sorted(order)
