"""Damaged and unusual input: files, CSV fields with outer blanks, scores at the ends of the range."""

from __future__ import annotations

import io
import zipfile

from equiscore.operators.scoring import bucket_means
from equiscore.plans.jobs import harmonize_landed
from equiscore.sources.sinks import read_csv, write_csv


def archive(members: dict[str, str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return out.getvalue()


def test_names_keep_their_outer_blanks_in_csv(spark, tmp_path):
    rows = [("A", " Norland "), ("B", 'Isle, "Old" '), ("C", "x")]
    write_csv(spark.createDataFrame(rows, "code string, name string"), str(tmp_path / "t"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "t"), "code string, name string").collect())) == rows


def test_scores_of_the_lowest_and_highest_groups_are_exact(spark):
    rows = [(c, c, 2020, "i", "b", "higher", 1.0, x) for c, x in [("A", 0.1), ("B", 0.7)] for _ in range(10)]
    schema = "country_iso3 string, country_name string, year int, indicator_id string, bucket string, transform string, weight double, x double"
    found = {r.country_iso3: r.bucket_score for r in bucket_means(spark.createDataFrame(rows, schema), None).collect()}
    assert found == {"A": 0.0, "B": 1.0}
