"""Jobs write partitioned tables that reruns reproduce and that keep untouched partitions."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from equiscore.plans import jobs as J
from equiscore.sources.sinks import read_observations, write_observations
from equiscore.tables import OBSERVATION_COLUMNS

from compare import canonical_rows
from landed_samples import dimension_frames, landed_frame


def _rows(df):
    return canonical_rows(tuple(r) for r in df.collect())


def _folder(spark, name):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{name}-{uuid.uuid4().hex[:8]}"


def test_rewrite_replaces_only_produced_partitions_and_reruns_identically(spark, small_dir):
    out = _folder(spark, "rewrite")
    obs = spark.read.parquet(f"{small_dir}/observations.parquet")
    first = obs.where(F.col("indicator_id").isin("SE.PRM.CMPT.ZS", "SDG_4.2.2"))
    write_observations(first, f"{out}/observations").collect()
    second = obs.where(F.col("indicator_id") == "SDG_4.2.2")
    report = {r.indicator_id: r.n_rows for r in write_observations(second, f"{out}/observations").collect()}
    assert report == {"SDG_4.2.2": second.count()}
    table = read_observations(spark, f"{out}/observations")
    assert table.columns == OBSERVATION_COLUMNS
    assert _rows(table) == _rows(first.select(*OBSERVATION_COLUMNS))
    write_observations(second, f"{out}/observations").collect()
    assert _rows(read_observations(spark, f"{out}/observations")) == _rows(first.select(*OBSERVATION_COLUMNS))


def test_rewrite_job_reports_rows_per_indicator(spark, small_dir):
    out = _folder(spark, "rewrite-job")
    report = {r.indicator_id: r.n_rows for r in J.rewrite_observations_job(spark, small_dir, out).collect()}
    obs = spark.read.parquet(f"{small_dir}/observations.parquet")
    want = {r.indicator_id: r["count"] for r in obs.groupBy("indicator_id").count().collect()}
    assert report == want


def test_publish_exports_counts_written_rows(spark, small_dir):
    out = _folder(spark, "publish")
    report = {r.table_name: r.n_rows for r in J.publish_exports_job(spark, small_dir, out).collect()}
    assert set(report) == {"inequity_index", "inequity_index_latest", "indicators_long", "coverage"}
    again = {r.table_name: r.n_rows for r in J.publish_exports_job(spark, small_dir, out).collect()}
    assert again == report
    latest = spark.read.option("header", True).csv(f"{out}/inequity_index_latest")
    years = [int(r.Year) for r in latest.collect()]
    assert years == sorted(years)


def test_harmonize_landed_files_job_quarantines_and_reruns(spark, tmp_path):
    aliases, catalog = dimension_frames(spark)
    source = str(tmp_path / "tables")
    landed_frame(spark).write.parquet(f"{source}/landed_files.parquet")
    aliases.write.parquet(f"{source}/area_aliases.parquet")
    catalog.write.parquet(f"{source}/indicator_catalog.parquet")
    out = _folder(spark, "landed")
    first = {r.indicator_id: r.n_rows for r in J.harmonize_landed_files_job(spark, source, out).collect()}
    assert first == {"SDG_4.2.2": 4, "SDG_4.c.1_prim": 6, "SDG_4.a.1_elec": 3, "SE.PRM.CMPT.ZS": 6}
    rows = _rows(read_observations(spark, f"{out}/observations"))
    J.harmonize_landed_files_job(spark, source, out).collect()
    assert _rows(read_observations(spark, f"{out}/observations")) == rows
    report = spark.read.parquet(f"{out}/file_status").collect()
    status = {r.file_id: r.status for r in report}
    assert status[11] == "no_data_member" and status[5] == "legacy_workbook" and status[6] == "unsupported_suffix"
    problems = {r.file_id: r.header_problem for r in report if r.layout is not None}
    assert problems == {2: None, 3: None, 4: None, 7: None, 9: "missing year columns", 10: None}


def test_stored_index_is_published_as_it_is(spark, small_dir):
    out = _folder(spark, "stored")
    with pytest.raises(FileNotFoundError, match="no index is stored"):
        J.publish_stored_index_job(spark, small_dir, out)
    code, other = [r[0] for r in spark.read.parquet(f"{small_dir}/geo_areas.parquet").where(
        "NOT is_aggregate").orderBy("area_code").select("area_code").take(2)]
    # Made-up scores and names.
    spark.createDataFrame([
        (code, " B ", 2021, 0.12345), (code, "A", 2021, 0.5), (code, "A", 2014, 0.9), (code, "A", 2016, 0.7),
        (other, "C", 2020, float("nan")), (other, "C", 2019, 0.5), ("none", "D", 2021, 0.5), (None, "E", 2021, 0.5),
    ], "country_iso3 STRING, country_name STRING, year INT, inequity_index DOUBLE").write.parquet(f"{out}/index")
    rows = J.publish_stored_index_job(spark, small_dir, out, f"{out}/index")
    assert sorted(tuple(r) for r in rows.collect()) == [
        # A blank sorts before letters, so " B " is the smallest name of the latest year.
        (code, " B ", 2021, 0.12345, True), (code, "A", 2016, 0.7, False), (code, "A", 2021, 0.5, False),
        (other, "C", 2019, 0.5, True)]
    top = spark.read.parquet(f"{out}/dashboard/top_ten").orderBy("rank").collect()
    assert [(r["rank"], r.country_name) for r in top] == [(1, "A"), (2, " B ")]
    published = J.read_csv(spark, f"{out}/inequity_index", J.INDEX_CSV_SCHEMA).where("Year = 2021")
    assert {(r.Country, r.InequityIndex) for r in published.collect()} == {(" B ", 0.123), ("A", 0.5)}
    assert J.score_index_job(spark, small_dir, out).columns == J.stored_index(
        spark, f"{out}/inequity_index_table").columns
