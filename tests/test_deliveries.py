"""New deliveries: merging, revisions, moments, and what they change. All figures and names are made up."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from equiscore.operators.deliveries import difference_by_indicator, lacking_rows, merge_delivery, newest_figures, observation_revisions
from equiscore.plans import jobs as J
from equiscore.sources import sinks
from equiscore.sources.sinks import read_observations, update_observations, write_observations
from equiscore.tables import OBSERVATION_SCHEMA

from compare import canonical_rows
from landed_samples import dimension_frames, landed_frame

NAN = float("nan")


def row(code, year, indicator, value, name="N", unit=None):
    return (code, name, year, indicator, value, unit, "S", None, None, False, None)


def frame(spark, rows):
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def found(df):
    return canonical_rows(tuple(r) for r in df.collect())


PANEL = [
    row("A", 2020, "i", 1.0), row("A", 2020, "i", 1.5, "other name"), row("a", 2020, "i", 2.0), row("A", 2021, "i", 3.0),
    row("A", 2020, "j", 4.0), row(None, 2020, "i", 5.0), row("A", None, "i", 6.0), row("A", 2020, "k", 7.0), row("A", 2020, "k", 7.0),
]
DELIVERY = [
    row("A", 2020, "i", 9.0), row("A", 2020, "i", 9.0), row("A", 2021, "i", None), row("A", 2020, "j", NAN), row(None, 2020, "k", 8.0),
    row("B", 2020, "new", 1.0),
]
MERGED = [*PANEL[2:4], *PANEL[5:], *DELIVERY[:2], DELIVERY[3], DELIVERY[5]]


def test_delivered_figures_replace_old_ones_and_nothing_else(spark):
    once = merge_delivery(frame(spark, PANEL), frame(spark, DELIVERY))
    assert found(once) == canonical_rows(MERGED)
    assert found(merge_delivery(once, frame(spark, DELIVERY))) == canonical_rows(MERGED)


@pytest.fixture
def stored(spark, tmp_path):
    """A stored panel and a stored delivery."""
    panel, delivery = str(tmp_path / "panel"), str(tmp_path / "delivery")
    write_observations(frame(spark, PANEL), panel)
    write_observations(frame(spark, DELIVERY), delivery)
    return panel, delivery


def files_of(table: str, indicator: str) -> list[tuple[str, int]]:
    return sorted((p, os.stat(p).st_mtime_ns) for p in glob.glob(f"{table}/indicator_id={indicator}/*.parquet"))


def test_merging_in_place_leaves_other_partitions_alone(spark, stored, tmp_path):
    panel, delivery = stored
    before, changed = files_of(panel, "k"), files_of(panel, "i")
    assert found(J.merge_delivery_job(spark, panel, panel, delivery)) == canonical_rows(MERGED)
    assert before and files_of(panel, "k") == before and files_of(panel, "i") != changed
    assert found(J.merge_delivery_job(spark, panel, panel, delivery)) == canonical_rows(MERGED)
    elsewhere = str(tmp_path / "merged")
    assert found(J.merge_delivery_job(spark, panel, elsewhere, delivery)) == canonical_rows(MERGED)


def test_a_run_stopped_while_publishing_can_be_repeated(spark, stored, monkeypatch):
    panel, delivery = stored
    whole = sinks.overwrite_partitions

    def stops_halfway(df, table, *partitions):
        """One partition is published, another has lost its old files already."""
        whole(df.where("indicator_id = 'j'"), table, *partitions)
        for path in glob.glob(f"{table}/indicator_id=i/*"):
            os.rename(path, path.replace("indicator_id=i/", "_lost_"))
        raise RuntimeError("stopped")

    monkeypatch.setattr(sinks, "overwrite_partitions", stops_halfway)
    with pytest.raises(RuntimeError, match="stopped"):
        J.merge_delivery_job(spark, panel, panel, delivery)
    assert found(read_observations(spark, panel)) != canonical_rows(MERGED)
    monkeypatch.setattr(sinks, "overwrite_partitions", whole)
    assert found(J.merge_delivery_job(spark, panel, panel, delivery)) == canonical_rows(MERGED)


def test_a_run_stopped_before_publishing_leaves_the_panel_as_it_was(spark, stored):
    panel, _ = stored
    with pytest.raises(Exception, match="stopped"):
        update_observations(spark, panel, lambda old: old.withColumn("value", F.raise_error(F.lit("stopped")).cast("double")))
    assert found(read_observations(spark, panel)) == canonical_rows(PANEL)


def test_differences_are_those_of_multisets(spark):
    left = [row("A", 1, "i", NAN)] * 3 + [row("A", 1, "i", 0.0), row(None, None, "i", None), row("é", 1, "i", 1.0)]
    right = [row("A", 1, "i", NAN), row("A", 1, "i", -0.0), row(None, None, "i", None), row("é ", 1, "i", 1.0), row("A", 1, "j", 1.0)]
    sides, names = (frame(spark, left), frame(spark, right)), ("old", "new")
    lacking = lacking_rows(*sides, names)
    assert Counter({(r.country_iso3, r.indicator_id, r.side): r.n_lacking for r in lacking.collect()}) == {
        ("A", "i", "old"): 2, ("é", "i", "old"): 1, ("é ", "i", "new"): 1, ("A", "j", "new"): 1}
    assert {tuple(r) for r in difference_by_indicator(*sides, lacking, names).collect()} == {("i", 6, 4, 3, 1), ("j", 0, 1, 0, 1)}


def test_revisions_compare_each_file_with_the_last_one_that_has_the_figure(spark):
    # By landing: files 5, 4, 1, 2, 3; 1 and 2 landed at the same moment.
    landed = {5: 1, 4: 2, 1: 3, 2: 3, 3: 4}
    files = spark.createDataFrame([(i, dt.datetime(2025, 1, d)) for i, d in landed.items()], "file_id bigint, landed_at timestamp")
    values = [
        (5, "A", 2020, 10.0), (5, "A", 2020, 20.0),  # mean 15
        (4, "A", 2020, None), (4, "A", 2020, NAN), (4, "A", 2020, float("inf")),  # passed over
        (1, "A", 2020, 15.0 + 1e-9),  # equal within the tolerance
        (2, "A", 2020, 16.0), (3, "A", 2020, 15.0), (3, "B", 2020, 1.0), (3, None, 2020, 1.0), (2, "a", 2020, 3.0),
    ]
    rows = spark.createDataFrame([(f, *row(c, y, "i", v)) for f, c, y, v in values], f"file_id bigint, {ddl()}")
    assert {tuple(r) for r in observation_revisions(rows, files).collect()} == {
        ("A", "i", 2020, 1, 2, 15.0 + 1e-9, 16.0), ("A", "i", 2020, 2, 3, 16.0, 15.0)}
    newest = {(r.country_iso3, r.value) for r in newest_figures(rows, files).collect()}
    assert newest == {("A", 15.0), ("B", 1.0), ("a", 3.0)}


def ddl() -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OBSERVATION_SCHEMA.fields)


def test_the_panel_of_a_moment_ignores_later_files(spark, tmp_path):
    aliases, catalog = dimension_frames(spark)
    source = str(tmp_path / "tables")
    # File i lands at hour i; the workbook (2) supersedes the CSV (1) only once it has landed.
    landed_frame(spark).write.parquet(f"{source}/landed_files.parquet")
    aliases.write.parquet(f"{source}/area_aliases.parquet")
    catalog.write.parquet(f"{source}/indicator_catalog.parquet")
    out = f"{spark.conf.get('spark.checkpoint.dir')}/moment-{uuid.uuid4().hex[:8]}"
    early = {(r.country_iso3, r.year, r.value) for r in J.panel_as_of_job(spark, source, out, "2025-01-01 01:30:00").collect()}
    assert early == {("KEN", 2019, 51.0), ("KEN", 2019, 49.0), ("KEN", 2020, 50.0), ("KOR", 2019, 95.0), ("WLD", 2019, 70.0), ("WLD", 2020, 71.0)}
    late = [r for r in J.panel_as_of_job(spark, source, out).collect() if r.indicator_id == "SDG_4.2.2"]
    assert {(r.country_iso3, r.year, r.value) for r in late} == {("NPL", 2019, 61.5), ("NPL", 2020, 62.0)}
    assert spark.read.parquet(f"{out}/file_status").count() == 12
