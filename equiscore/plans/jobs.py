"""Batch jobs with input and output locations: harmonize, rewrite, score and publish.

Each job reads the tables of an input folder (one Parquet dataset per table), writes its
outputs under an output folder and returns a small report DataFrame. Outputs are replaced,
never appended, so rerunning a stopped job gives the same tables.

Run from the command line::

    python -m equiscore.plans.jobs harmonize_layout_tables INPUT OUTPUT
    python -m equiscore.plans.jobs harmonize_landed_files INPUT OUTPUT
    python -m equiscore.plans.jobs rewrite_observations INPUT OUTPUT
    python -m equiscore.plans.jobs publish_exports INPUT OUTPUT
    python -m equiscore.plans.jobs end_to_end_index INPUT OUTPUT
    python -m equiscore.plans.jobs score_index INPUT OUTPUT
    python -m equiscore.plans.jobs publish_stored_index INPUT OUTPUT [--index TABLE]
    python -m equiscore.plans.jobs compare_panels INPUT OUTPUT
    python -m equiscore.plans.jobs merge_delivery PANEL OUTPUT --delivery TABLE
    python -m equiscore.plans.jobs preview_delivery INPUT OUTPUT --delivery TABLE [--panel TABLE]
    python -m equiscore.plans.jobs panel_as_of INPUT OUTPUT [--as-of TIMESTAMP]
"""

from __future__ import annotations

import argparse
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscore.operators import exports as X
from equiscore.operators import ranking as R
from equiscore.operators import scoring as S
from equiscore.operators.areas import keep_countries
from equiscore.operators.catalog import catalog_ids
from equiscore.operators.coverage import coverage_matrix
from equiscore.operators.deliveries import (
    delivered_rows, difference_by_indicator, lacking_rows, merge_delivery, newest_figures, of_indicators_in,
)
from equiscore.operators.layouts import header_problem, layout_roles, tidy_landed_records
from equiscore.operators.reshape import harmonize_layouts
from equiscore.session import small_splits
from equiscore.sources import landed as L
from equiscore.sources.sinks import read_csv, read_observations, update_observations, write_csv, write_observations
from equiscore.tables import read_table

INDEX_CSV_SCHEMA = "ISO3 STRING, Country STRING, Year INT, InequityIndex DOUBLE"
LONG_CSV_SCHEMA = (
    "ISO3 STRING, Country STRING, Year INT, Bucket STRING, Indicator STRING, IndicatorID STRING, Value DOUBLE"
)
COVERAGE_CSV_SCHEMA = "ISO3 STRING, Country STRING, Year INT, AvailableIndicators BIGINT"


def _out(output: str, name: str) -> str:
    return f"{output.rstrip('/')}/{name}"


def harmonize_landed(landed: DataFrame, aliases: DataFrame, catalog: DataFrame, keep_file_id: bool = False) -> DataFrame:
    """Observations of every readable archive and every chosen UNESCO file, as one panel.

    ``keep_file_id`` puts the id of the file that each row came from in front.
    """
    records = L.landed_records(L.chosen_landed_files(landed), ["csv", "xlsx", "zip"])
    return tidy_landed_records(records, aliases, catalog, keep_file_id)


def harmonize_layout_tables_job(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Portal, bulk and long layout rows -> ``observations`` partitioned by indicator."""
    panel = harmonize_layouts(
        read_table(spark, source, "portal_wide"),
        read_table(spark, source, "bulk_wide"),
        read_table(spark, source, "long_rows"),
        read_table(spark, source, "area_aliases"),
        read_table(spark, source, "indicator_catalog"),
    )
    return write_observations(panel, _out(output, "observations"))


def harmonize_landed_files_job(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Landed files -> ``observations`` partitioned by indicator, plus a file report.

    ``file_status`` lists every landed file with its status, and for the files read their
    layout, role columns and ``header_problem`` (NULL when the header carries what the
    layout reads). Files that are not 'ok' (legacy workbooks, unsupported suffixes, archives
    without a data member) are skipped without failing the job, and ``legacy_only`` names
    stems that only a legacy workbook delivers.
    """
    landed = read_table(spark, source, "landed_files")
    header, kind = F.col("header"), F.col("suffix")
    details = layout_roles(header, kind) | {"header_problem": header_problem(header, kind)}
    is_read = F.col("chosen") & header.isNotNull()
    chosen = L.chosen_file_ids(landed).distinct().withColumn("chosen", F.lit(True))
    L.landed_file_reports(landed).join(chosen, "file_id", "left").select(
        "file_id", "path", "suffix", "status", *[F.when(is_read, c).alias(name) for name, c in details.items()]
    ).write.mode("overwrite").parquet(_out(output, "file_status"))
    L.legacy_only_stems(landed).write.mode("overwrite").parquet(_out(output, "legacy_only"))
    panel = harmonize_landed(
        landed, read_table(spark, source, "area_aliases"), read_table(spark, source, "indicator_catalog")
    )
    return write_observations(panel, _out(output, "observations"))


def rewrite_observations_job(spark: SparkSession, source: str, output: str) -> DataFrame:
    """The panel as a table partitioned by indicator; rows per indicator written."""
    return write_observations(read_table(spark, source, "observations"), _out(output, "observations"))


def publish_exports_job(spark: SparkSession, source: str, output: str,
                        observations: DataFrame | None = None) -> DataFrame:
    """Write the four BI tables as CSV and report the rows each written table holds.

    The index is scored once and persisted for the two index tables; each output folder
    is replaced in full.
    """
    obs = observations if observations is not None else read_table(spark, source, "observations")
    catalog = read_table(spark, source, "indicator_catalog")
    areas = read_table(spark, source, "geo_areas")
    index = X.export_index(S.composite_index(obs, catalog, areas)).persist()
    try:
        write_csv(index, _out(output, "inequity_index"), sort_by=["ISO3", "Country", "Year"])
        write_csv(X.export_latest_index(index), _out(output, "inequity_index_latest"), sort_by=["Year", "ISO3"])
    finally:
        index.unpersist()
    write_csv(X.export_indicators_long(obs, catalog, areas), _out(output, "indicators_long"))
    write_csv(X.export_coverage(obs, catalog, areas), _out(output, "coverage"))
    counts = []
    for name, schema in (
        ("inequity_index", INDEX_CSV_SCHEMA),
        ("inequity_index_latest", INDEX_CSV_SCHEMA),
        ("indicators_long", LONG_CSV_SCHEMA),
        ("coverage", COVERAGE_CSV_SCHEMA),
    ):
        table = read_csv(spark, _out(output, name), schema)
        counts.append(table.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows"))
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return report


def end_to_end_index_job(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Layout rows -> observations -> index table -> published index CSV, in one job.

    The harmonized panel is written first and scored from the written table, which cuts the
    lineage: a lost executor re-reads Parquet instead of reshaping the layouts again.
    """
    harmonize_layout_tables_job(spark, source, output)
    obs = read_observations(spark, _out(output, "observations"))
    catalog = read_table(spark, source, "indicator_catalog")
    areas = read_table(spark, source, "geo_areas")
    S.composite_index(obs, catalog, areas).write.mode("overwrite").parquet(_out(output, "inequity_index_table"))
    index = spark.read.parquet(_out(output, "inequity_index_table"))
    write_csv(X.export_index(index), _out(output, "inequity_index"), sort_by=["ISO3", "Country", "Year"])
    return index


def score_index_job(spark: SparkSession, source: str, output: str) -> DataFrame:
    """The composite index of the panel, stored as the table ``inequity_index_table``."""
    index = S.composite_index(
        read_table(spark, source, "observations"), read_table(spark, source, "indicator_catalog"),
        read_table(spark, source, "geo_areas"))
    index.write.mode("overwrite").parquet(_out(output, "inequity_index_table"))
    return spark.read.parquet(_out(output, "inequity_index_table"))


def stored_index(spark: SparkSession, path: str) -> DataFrame:
    """An index table that an earlier run wrote."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        raise FileNotFoundError(f"no index is stored at {path}; the job score_index writes one") from error


def publish_stored_index_job(spark: SparkSession, source: str, output: str, index: str | None = None) -> DataFrame:
    """Publish an index stored earlier, at ``index`` or in the output folder, without scoring again.

    Writes the index, its latest rows and the indicator coverage of the panel as CSV, and the
    dashboard's year list, default year, year slice, top and bottom ten as tables under
    ``dashboard``. Returns the published rows, scores unrounded; ``is_latest`` marks one row per
    code: its latest year, and the smallest name in it.
    """
    areas, catalog = read_table(spark, source, "geo_areas"), read_table(spark, source, "indicator_catalog")
    stored = R.clean_index(stored_index(spark, index or _out(output, "inequity_index_table")))
    kept = keep_countries(stored.where(F.col("year").between(*S.DEFAULT_YEARS)), areas)
    latest_first = Window.partitionBy("country_iso3").orderBy(F.desc("year"), "country_name")
    rows = kept.select(
        "country_iso3", "country_name", "year", "inequity_index",
        (F.row_number().over(latest_first) == 1).alias("is_latest"))
    rows.write.mode("overwrite").parquet(_out(output, "published_index"))
    rows = spark.read.parquet(_out(output, "published_index"))
    write_csv(X.export_index(rows), _out(output, "inequity_index"), sort_by=["ISO3", "Country", "Year"])
    write_csv(X.export_index(rows.where("is_latest")), _out(output, "inequity_index_latest"), sort_by=["Year", "ISO3"])
    for name, table in {
        "index_years": R.index_years, "default_year": R.default_year, "year_slice": R.year_slice,
        "top_ten": R.top_k, "bottom_ten": R.bottom_k,
    }.items():
        table(rows).write.mode("overwrite").parquet(_out(output, f"dashboard/{name}"))
    indicators = catalog_ids(catalog, where=F.col("bucket").isNotNull())
    coverage = coverage_matrix(read_table(spark, source, "observations"), catalog, indicators)
    write_csv(coverage, _out(output, "coverage_by_country_year"))
    return rows


def merge_delivery_job(spark: SparkSession, panel: str, output: str, delivery: str) -> DataFrame:
    """Update a stored panel, partitioned by indicator, with the observations stored at ``delivery``.

    With ``output`` equal to ``panel`` only partitions of delivered indicators are replaced, and a run that was
    stopped can be repeated. Elsewhere the whole merged panel is written. Returns the merged panel.
    """
    rows = read_observations(spark, delivery)
    if output.rstrip("/") == panel.rstrip("/"):
        update_observations(spark, panel, lambda old: merge_delivery(of_indicators_in(old, delivered_rows(rows)), rows))
    else:
        merged = merge_delivery(read_observations(spark, panel), rows)
        merged.hint("rebalance", "indicator_id").write.mode("overwrite").partitionBy("indicator_id").parquet(output)
    return read_observations(spark, output)


def preview_delivery_job(spark: SparkSession, source: str, output: str, delivery: str, panel: str | None = None) -> DataFrame:
    """Score the panel with and without a delivery, and write both scores and ranks as ``delivery_impact``.

    The panel is the table ``observations`` of ``source`` unless ``panel`` names another; it stays as it is.
    """
    old = read_observations(spark, panel) if panel else read_table(spark, source, "observations")
    catalog, areas = read_table(spark, source, "indicator_catalog"), read_table(spark, source, "geo_areas")
    impact = R.compared_indexes(*[S.composite_index(rows, catalog, areas, canonical_names=True) for rows in (
        old, merge_delivery(old, read_observations(spark, delivery)))], areas)
    impact.write.mode("overwrite").parquet(_out(output, "delivery_impact"))
    return spark.read.parquet(_out(output, "delivery_impact"))


def compare_panels_job(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Compare the harmonized layout tables with the panel; write the rows that either lacks as ``lacking_rows``.

    Returns one row per indicator with the number of rows on each side and of those only there.
    """
    harmonized = harmonize_layouts(*[read_table(spark, source, name) for name in (
        "portal_wide", "bulk_wide", "long_rows", "area_aliases", "indicator_catalog")])
    sides = (harmonized, read_table(spark, source, "observations"))
    names = ("harmonized", "panel")
    with small_splits(spark):  # each task groups the whole rows that it reads
        lacking_rows(*sides, names).write.mode("overwrite").parquet(_out(output, "lacking_rows"))
    return difference_by_indicator(*sides, spark.read.parquet(_out(output, "lacking_rows")), names)


def panel_as_of_job(spark: SparkSession, source: str, output: str, as_of: str | None = None) -> DataFrame:
    """The panel from the files landed by ``as_of`` (default: all), each figure from the newest file that has it.

    Writes ``observations`` partitioned by indicator, replaced in full, and ``file_status`` with the status of
    every file landed by then. An unreadable file is reported there and gives no rows.
    """
    landed = read_table(spark, source, "landed_files")
    if as_of is not None:
        landed = landed.where(F.col("landed_at") <= F.lit(as_of).cast(landed.schema["landed_at"].dataType))
    L.validate_landed_files(landed).write.mode("overwrite").parquet(_out(output, "file_status"))
    rows = harmonize_landed(landed, read_table(spark, source, "area_aliases"), read_table(spark, source, "indicator_catalog"), True)
    newest = newest_figures(rows, landed)
    newest.hint("rebalance", "indicator_id").write.mode("overwrite").partitionBy("indicator_id").parquet(_out(output, "observations"))
    return read_observations(spark, _out(output, "observations"))


JOBS = {
    "harmonize_layout_tables": harmonize_layout_tables_job,
    "harmonize_landed_files": harmonize_landed_files_job,
    "rewrite_observations": rewrite_observations_job,
    "publish_exports": publish_exports_job,
    "end_to_end_index": end_to_end_index_job,
    "score_index": score_index_job,
    "publish_stored_index": publish_stored_index_job,
    "compare_panels": compare_panels_job,
    "merge_delivery": merge_delivery_job,
    "preview_delivery": preview_delivery_job,
    "panel_as_of": panel_as_of_job,
}
# Options that a job takes beside its input and output.
OPTIONS = {
    "publish_stored_index": ["index"], "merge_delivery": ["delivery"], "preview_delivery": ["delivery", "panel"], "panel_as_of": ["as_of"],
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one batch job of the equity-index pipeline.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source", help="folder with one Parquet dataset per input table; merge_delivery: the stored panel")
    parser.add_argument("output", help="folder that receives the job's tables; merge_delivery: the merged panel")
    parser.add_argument("--index", help="stored index table that publish_stored_index reads")
    parser.add_argument("--delivery", help="stored observations of a delivery")
    parser.add_argument("--panel", help="stored panel, if it isn't the input folder's table observations")
    parser.add_argument("--as-of", help="moment up to which landed files count, such as '2025-06-30 12:00:00'")
    args = parser.parse_args(argv)
    options = {name: value for name in ("index", "delivery", "panel", "as_of") if (value := getattr(args, name)) is not None}
    if unknown := options.keys() - OPTIONS.get(args.job, []):
        parser.error(f"{args.job} takes no --{sorted(unknown)[0].replace('_', '-')}")
    if args.job in ("merge_delivery", "preview_delivery") and not args.delivery:
        parser.error(f"{args.job} needs --delivery")
    spark = SparkSession.builder.appName(f"equiscore-{args.job}").getOrCreate()
    report = JOBS[args.job](spark, args.source, args.output, **options)
    for row in report.toLocalIterator():
        print(json.dumps(row.asDict(), default=str))


if __name__ == "__main__":
    main()
