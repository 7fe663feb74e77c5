"""Plans: filters reach the scans, dimensions are broadcast, scoring stays in the JVM."""

from __future__ import annotations

from equiscore.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_runs_without_python(spark, small_dir):
    plan = _plan(queries.build_composite_index(spark, small_dir))
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_scoring_reads_the_panel_once_and_has_no_window_by_indicator(spark, small_dir):
    index = queries.build_composite_index(spark, small_dir)
    index.collect()
    final = _plan(index).split("Initial Plan")[0]
    assert "Window" not in final
    assert "ReusedExchange" in final
    assert sum("FileScan" in line and "observations.parquet" in line for line in final.splitlines()) == 1


def test_scoring_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(queries.build_composite_index(spark, small_dir))
    for unused in ("disagg_type", "obs_status", "source:", "unit:"):
        assert f"ReadSchema: struct<{unused}" not in plan
    assert "obs_status" not in plan


def test_dimension_joins_are_broadcast(spark, small_dir):
    plan = _plan(queries.export_coverage(spark, small_dir))
    assert "Broadcast" in plan
    assert "SortMergeJoin" not in plan


def test_long_export_pushes_year_filter_to_scan(spark, small_dir):
    plan = _plan(queries.export_indicators_long(spark, small_dir))
    assert "PushedFilters" in plan and "year" in plan.split("PushedFilters")[1][:300]
WRITING = {"harmonize_layout_tables", "end_to_end_index_from_layouts", "rewrite_observations_by_indicator",
           "publish_exports"}


def test_index_reads_only_index_indicator_partitions(spark, small_dir):
    import uuid

    from equiscore.operators import scoring as S
    from equiscore.sources.sinks import read_observations, write_observations

    table = f"{spark.conf.get('spark.checkpoint.dir')}/pruning-{uuid.uuid4().hex[:8]}/observations"
    write_observations(spark.read.parquet(f"{small_dir}/observations.parquet"), table).collect()
    catalog = spark.read.parquet(f"{small_dir}/indicator_catalog.parquet")
    areas = spark.read.parquet(f"{small_dir}/geo_areas.parquet")
    plan = _plan(S.composite_index(read_observations(spark, table), catalog, areas))
    scan = next(line for line in plan.splitlines() if "FileScan" in line and table.split("/")[-2] in line)
    partition_filters = scan.split("PartitionFilters:")[1].split("PushedFilters")[0]
    assert "indicator_id" in partition_filters and " IN (" in partition_filters
