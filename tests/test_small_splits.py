"""Steps that sort or group whole observation rows read them in small splits, so a task's memory has a bound."""

from __future__ import annotations

from equiscore.operators import quality
from equiscore.plans import jobs, queries
from equiscore.session import SPLIT_BYTES, SPLIT_KEY
from equiscore.sources import sinks
from equiscore.tables import OBSERVATION_SCHEMA

ROWS = [("KEN", "Kenya", 2020, "A", value, None, "UNESCO", None, None, False, None) for value in (1.0, 1.0, 2.0)]


def _watch(monkeypatch, spark, module, name):
    """The split size in force at each call of a function."""
    seen, original = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda *args: (seen.append(spark.conf.get(SPLIT_KEY)), original(*args))[1])
    return seen


def test_publishing_an_updated_panel_reads_small_splits(spark, tmp_path, monkeypatch):
    table, before = str(tmp_path / "panel"), spark.conf.get(SPLIT_KEY)
    sinks.write_observations(spark.createDataFrame(ROWS, OBSERVATION_SCHEMA), table)
    seen = _watch(monkeypatch, spark, sinks, "overwrite_partitions")
    sinks.update_observations(spark, table, lambda old: old.where("value = 1"))
    assert seen == [str(SPLIT_BYTES)] and spark.conf.get(SPLIT_KEY) == before
    assert sinks.read_observations(spark, table).count() == 2


def test_duplicate_report_reads_small_splits(spark, tmp_path, monkeypatch):
    before = spark.conf.get(SPLIT_KEY)
    spark.createDataFrame(ROWS, OBSERVATION_SCHEMA).write.parquet(str(tmp_path / "observations.parquet"))
    seen = _watch(monkeypatch, spark, quality, "duplicate_observation_report")
    report = queries.duplicate_observation_report(spark, str(tmp_path)).collect()
    assert seen == [str(SPLIT_BYTES)] and spark.conf.get(SPLIT_KEY) == before
    assert [tuple(r) for r in report] == [("KEN", "Kenya", 2020, "A", 3, 1, 3, 1.0, 2.0)]


def test_comparing_panels_reads_small_splits(spark, tmp_path, monkeypatch):
    before = spark.conf.get(SPLIT_KEY)
    tables = {
        "portal_wide": [{"source_file": "A.csv", "line_no": 1, "GeoAreaName": "Kenya", "Units": "", "y2020": "1"}],
        "bulk_wide": [{"Country_Name": "Kenya", "Country_Code": "KEN", "Indicator_Code": "B", "y2020": "5"}],
        "long_rows": [{"source_file": "A.csv", "LOCATION_NAME": "Kenya", "REF_AREA": "KEN", "TIME_PERIOD": "2020", "OBS_VALUE": "3"}],
        "area_aliases": [{"alias": "Kenya", "area_code": "KEN"}],
        "indicator_catalog": [{"indicator_id": "B", "unit": "percent"}],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.createDataFrame(ROWS, OBSERVATION_SCHEMA).write.parquet(str(tmp_path / "observations.parquet"))
    seen = _watch(monkeypatch, spark, jobs, "lacking_rows")
    report = jobs.compare_panels_job(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert seen == [str(SPLIT_BYTES)] and spark.conf.get(SPLIT_KEY) == before
    assert {tuple(r) for r in report} == {("A", 2, 3, 1, 2), ("B", 1, 0, 1, 0)}
