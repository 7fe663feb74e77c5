"""Named queries: each takes a SparkSession and the folder holding the tables.

The folder holds one Parquet dataset per table (``observations``, ``indicator_catalog``,
``geo_areas``, ``area_aliases``, the raw layout tables and ``landed_files``). Every query
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscore.operators import areas as A
from equiscore.operators import catalog as C
from equiscore.operators import coverage as V
from equiscore.operators import deliveries as D
from equiscore.operators import exports as X
from equiscore.operators import quality as Q
from equiscore.operators import ranking as R
from equiscore.operators import reshape as H
from equiscore.operators import patterns as P
from equiscore.operators import scoring as S
from equiscore.operators import series as T
from equiscore.plans import jobs as J
from equiscore.session import fresh_folder, small_splits
from equiscore.sources.sinks import read_observations
from equiscore.tables import BUCKETS, read_table


class Tables:
    """Lazy readers for the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


# ---- the index and its steps ------------------------------------------------------------

def composite_index_of(t: Tables) -> DataFrame:
    return S.composite_index(t.observations, t.indicator_catalog, t.geo_areas)


def build_composite_index(spark: SparkSession, root: str) -> DataFrame:
    """The composite equity index per country, spelling and year, 2015-2024."""
    return composite_index_of(Tables(spark, root))


def composite_index_ungated(spark: SparkSession, root: str) -> DataFrame:
    """The index without country filter, year range or coverage gate."""
    t = Tables(spark, root)
    return S.composite_index(t.observations, t.indicator_catalog, areas=None, years=None, min_buckets=1)


def composite_index_canonical_names(spark: SparkSession, root: str) -> DataFrame:
    """The index keyed by code and the area's short name, spellings merged."""
    t = Tables(spark, root)
    return S.composite_index(t.observations, t.indicator_catalog, t.geo_areas, canonical_names=True)


def composite_index_all_areas(spark: SparkSession, root: str) -> DataFrame:
    """The gated 2015-2024 index over every code, aggregates and junk codes included."""
    t = Tables(spark, root)
    return S.composite_index(t.observations, t.indicator_catalog, areas=None)


def keep_countries(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows of countries of the area dimension, all 11 columns unchanged."""
    t = Tables(spark, root)
    return A.keep_countries(t.observations, t.geo_areas)


def attach_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Observations of catalog indicators with bucket, alias and weight."""
    t = Tables(spark, root)
    return C.attach_catalog(t.observations, t.indicator_catalog)


def load_indicator_observations(spark: SparkSession, root: str) -> DataFrame:
    """The five index columns of the bucketed catalog indicators."""
    t = Tables(spark, root)
    return C.load_indicator_observations(t.observations, t.indicator_catalog)


def indicator_value_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, min and max of each index indicator's usable values."""
    t = Tables(spark, root)
    return S.indicator_value_stats(S.scoring_rows(t.observations, t.indicator_catalog, t.geo_areas))


def normalized_observations(spark: SparkSession, root: str) -> DataFrame:
    """Usable observations of index indicators scaled to [0, 1]."""
    t = Tables(spark, root)
    return S.normalized_observations(t.observations, t.indicator_catalog, t.geo_areas)


def bucket_scores_of(t: Tables) -> DataFrame:
    return S.bucket_scores(t.observations, t.indicator_catalog, t.geo_areas)


def bucket_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean scaled score per country-year and bucket, with the key's bucket count."""
    return bucket_scores_of(Tables(spark, root))


def coverage_gate(spark: SparkSession, root: str) -> DataFrame:
    """Which country-years reach the two-bucket minimum."""
    t = Tables(spark, root)
    return S.coverage_gate(t.observations, t.indicator_catalog, t.geo_areas)


def bucket_scores_wide(spark: SparkSession, root: str) -> DataFrame:
    """Per scored country-year, each bucket's score beside the index."""
    t = Tables(spark, root)
    return S.bucket_scores_wide(t.observations, t.indicator_catalog, t.geo_areas, BUCKETS)


# ---- dashboard queries over the index ----------------------------------------------------

def dashboard_index(spark: SparkSession, root: str) -> DataFrame:
    """The index as a dashboard loads it: rows with a code, a score and a whole year."""
    return R.clean_index(build_composite_index(spark, root))


def top_ten_countries(spark: SparkSession, root: str) -> DataFrame:
    """The ten best index scores of the dashboard's default year."""
    return R.top_k(dashboard_index(spark, root))


def bottom_ten_countries(spark: SparkSession, root: str) -> DataFrame:
    """The ten lowest index scores of the default year, listed best first."""
    return R.bottom_k(dashboard_index(spark, root))


def ranked_index_all_years(spark: SparkSession, root: str) -> DataFrame:
    """Every index row with its rank within its year."""
    return R.ranked_by_year(build_composite_index(spark, root))


def top_recent_scores(spark: SparkSession, root: str) -> DataFrame:
    """The first ten index rows by most recent year, then score."""
    return R.top_recent(dashboard_index(spark, root))


def index_years(spark: SparkSession, root: str) -> DataFrame:
    """Distinct years of the index."""
    return R.index_years(dashboard_index(spark, root))


def default_index_year(spark: SparkSession, root: str) -> DataFrame:
    """The year a dashboard opens on."""
    return R.default_year(dashboard_index(spark, root))


def index_year_slice(spark: SparkSession, root: str) -> DataFrame:
    """The default year's index per country: the table behind the map."""
    return R.year_slice(dashboard_index(spark, root))


def countries_missing_from_map(spark: SparkSession, root: str) -> DataFrame:
    """Countries without a score in the default year, with their best bucket count."""
    t = Tables(spark, root)
    return R.countries_missing_from_map(composite_index_of(t), bucket_scores_of(t), t.geo_areas)


# ---- coverage and quality -----------------------------------------------------------------

def indicator_presence(spark: SparkSession, root: str) -> DataFrame:
    """Per area-year and index indicator, whether any row has a value."""
    t = Tables(spark, root)
    return V.indicator_presence(t.observations, t.indicator_catalog)


def indicator_coverage_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Rows, values and reporting countries per index indicator and year."""
    t = Tables(spark, root)
    return V.indicator_coverage_by_year(t.observations, t.indicator_catalog, t.geo_areas)


def latest_indicator_values(spark: SparkSession, root: str) -> DataFrame:
    """Each country's latest value of each index indicator."""
    t = Tables(spark, root)
    return V.latest_indicator_values(t.observations, t.indicator_catalog, t.geo_areas)


def observation_profile(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality profile per indicator of the panel."""
    t = Tables(spark, root)
    return Q.observation_profile(t.observations, t.indicator_catalog, t.geo_areas)


def duplicate_observation_report(spark: SparkSession, root: str) -> DataFrame:
    """Panel keys with repeated observations and their value spread, worked out in small splits and stored."""
    out = fresh_folder(spark, "duplicate-observations")
    with small_splits(spark):
        Q.duplicate_observation_report(Tables(spark, root).observations).write.parquet(out)
    return spark.read.parquet(out)


def unit_consistency_report(spark: SparkSession, root: str) -> DataFrame:
    """Units found per catalog indicator against the catalog's unit."""
    t = Tables(spark, root)
    return Q.unit_consistency_report(t.observations, t.indicator_catalog)


def name_variants_per_code(spark: SparkSession, root: str) -> DataFrame:
    """Spellings under which each country code appears."""
    t = Tables(spark, root)
    return Q.name_variants_per_code(t.observations, t.geo_areas)


# ---- exports --------------------------------------------------------------------------------

def export_index(spark: SparkSession, root: str) -> DataFrame:
    """The published index table, rounded to three decimals."""
    return X.export_index(build_composite_index(spark, root))


def export_latest_index(spark: SparkSession, root: str) -> DataFrame:
    """The latest published index row per country code."""
    return X.export_latest_index(export_index(spark, root))


def export_indicators_long(spark: SparkSession, root: str) -> DataFrame:
    """Raw index-indicator values in long form, 2010-2024."""
    t = Tables(spark, root)
    return X.export_indicators_long(t.observations, t.indicator_catalog, t.geo_areas)


def export_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a value per country-year across the index indicators."""
    t = Tables(spark, root)
    return X.export_coverage(t.observations, t.indicator_catalog, t.geo_areas)


# ---- raw layout tables ------------------------------------------------------------------------

def parse_raw_values(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw value cell with the number it parses to."""
    t = Tables(spark, root)
    return H.parse_raw_values(t.portal_wide, t.bulk_wide, t.long_rows)


def raw_value_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per raw source file, the classes of its value cells."""
    t = Tables(spark, root)
    return H.raw_value_parse_audit(t.portal_wide, t.bulk_wide, t.long_rows)


def resolve_country_names(spark: SparkSession, root: str) -> DataFrame:
    """Each raw area name with the code the aliases give it."""
    t = Tables(spark, root)
    return A.resolve_country_names(t.portal_wide, t.long_rows, t.bulk_wide, t.area_aliases)


def unresolved_area_names(spark: SparkSession, root: str) -> DataFrame:
    """Raw area names that resolve to no single code."""
    t = Tables(spark, root)
    return A.unresolved_area_names(t.portal_wide, t.long_rows, t.bulk_wide, t.area_aliases)


def suggest_area_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Areas with the closest known spelling for each raw name that no alias knows."""
    t = Tables(spark, root)
    return A.suggest_area_aliases(t.portal_wide, t.long_rows, t.bulk_wide, t.area_aliases)


def code_name_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose given code disagrees with their name's code."""
    t = Tables(spark, root)
    return A.code_name_mismatches(t.bulk_wide, t.long_rows, t.area_aliases)


def unpivot_year_columns(spark: SparkSession, root: str) -> DataFrame:
    """Portal rows melted to one row per line and year."""
    return H.unpivot_year_columns(Tables(spark, root).portal_wide)


def tidy_portal_wide(spark: SparkSession, root: str) -> DataFrame:
    """Portal layout rows as observations."""
    t = Tables(spark, root)
    return H.tidy_portal_wide(t.portal_wide, t.area_aliases)


def tidy_bulk_wide(spark: SparkSession, root: str) -> DataFrame:
    """Bulk layout rows as observations."""
    t = Tables(spark, root)
    return H.tidy_bulk_wide(t.bulk_wide, t.indicator_catalog)


def tidy_long(spark: SparkSession, root: str) -> DataFrame:
    """Long layout rows as observations."""
    t = Tables(spark, root)
    return H.tidy_long(t.long_rows, t.indicator_catalog)


def harmonized_layouts_of(t: Tables) -> DataFrame:
    return H.harmonize_layouts(t.portal_wide, t.bulk_wide, t.long_rows, t.area_aliases, t.indicator_catalog)


def harmonize_layout_tables(spark: SparkSession, root: str) -> DataFrame:
    """The three layout tables harmonized and written per indicator; the written panel."""
    out = fresh_folder(spark, "harmonize-layout-tables")
    J.harmonize_layout_tables_job(spark, root, out)
    return read_observations(spark, f"{out}/observations")


def end_to_end_index_from_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Layout rows harmonized, scored and published in one job; the written index."""
    out = fresh_folder(spark, "end-to-end-index")
    return J.end_to_end_index_job(spark, root, out)


def rewrite_observations_by_indicator(spark: SparkSession, root: str) -> DataFrame:
    """The panel rewritten partitioned by indicator; rows written per indicator."""
    out = fresh_folder(spark, "rewrite-observations")
    return J.rewrite_observations_job(spark, root, out)


def publish_exports(spark: SparkSession, root: str) -> DataFrame:
    """The four BI tables written as CSV; rows each written table holds."""
    out = fresh_folder(spark, "publish-exports")
    return J.publish_exports_job(spark, root, out)


# ---- landed files -----------------------------------------------------------------------------


def harmonize_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files harmonized and written per indicator; the written panel."""
    out = fresh_folder(spark, "harmonize-landed-files")
    J.harmonize_landed_files_job(spark, root, out)
    return read_observations(spark, f"{out}/observations")


def resolve_country_names_by_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Each raw area name resolved by name patterns of the area dimension."""
    t = Tables(spark, root)
    return P.resolve_country_names_by_pattern(t.portal_wide, t.long_rows, t.bulk_wide, t.geo_areas, t.area_aliases)


def index_rank_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each country-year's rank movement since its previous scored year."""
    return R.rank_changes(ranked_index_all_years(spark, root))


def coverage_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per area-year, a 0/1 flag per index indicator and how many carry a value."""
    t = Tables(spark, root)
    ids = C.catalog_ids(t.indicator_catalog, where=F.col("bucket").isNotNull())
    return V.coverage_matrix(t.observations, t.indicator_catalog, ids)


def bucket_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Each bucket's weighted part of every scored country-year's index."""
    t = Tables(spark, root)
    return S.bucket_contributions(t.observations, t.indicator_catalog, t.geo_areas)


def index_sensitivity_to_gate(spark: SparkSession, root: str) -> DataFrame:
    """How many country-years and countries each bucket minimum would score."""
    t = Tables(spark, root)
    return S.gate_sensitivity(t.observations, t.indicator_catalog, t.geo_areas)


def index_rank_robustness(spark: SparkSession, root: str) -> DataFrame:
    """Each country-year's rank, and its best and worst when one bucket at a time is left out."""
    t = Tables(spark, root)
    return S.rank_robustness(t.observations, t.indicator_catalog, t.geo_areas)


def index_confidence_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Each published score with the lowest and highest it could have if missing buckets were reported."""
    t = Tables(spark, root)
    return S.confidence_bounds(t.observations, t.indicator_catalog, t.geo_areas)


def regional_index_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, spread and coverage of the index per world region and year."""
    return R.regional_summary(composite_index_canonical_names(spark, root), Tables(spark, root).geo_areas)


def fill_reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each country's index indicators from 2015 to 2024, years without a report filled in between."""
    t = Tables(spark, root)
    return T.fill_reporting_gaps(t.observations, t.indicator_catalog, t.geo_areas)


def indicator_outlook_2030(spark: SparkSession, root: str) -> DataFrame:
    """Each country's index indicators in 2030 if their trend since 2015 continues."""
    t = Tables(spark, root)
    return T.indicator_outlook(t.observations, t.indicator_catalog, t.geo_areas, target_year=2030)


def cross_country_inequality(spark: SparkSession, root: str) -> DataFrame:
    """How unequally each index indicator is spread over countries, per year."""
    t = Tables(spark, root)
    return T.cross_country_inequality(t.observations, t.indicator_catalog, t.geo_areas)


def gender_parity_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Female-to-male ratio of each percent indicator per country and year."""
    t = Tables(spark, root)
    return T.gender_parity(t.portal_wide, t.long_rows, t.area_aliases, t.indicator_catalog, t.geo_areas)


def observation_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Each figure that changed from one landed file to the next, worked out once and stored."""
    t = Tables(spark, root)
    out = fresh_folder(spark, "observation-revisions")
    rows = J.harmonize_landed(t.landed_files, t.area_aliases, t.indicator_catalog, True)
    D.observation_revisions(rows, t.landed_files).write.parquet(out)
    return spark.read.parquet(out)


def harmonize_vs_panel_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per indicator, how many rows the harmonized layout tables and the panel lack of each other."""
    return J.compare_panels_job(spark, root, fresh_folder(spark, "compare-panels"))


def panel_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The panel from all files landed so far, each figure from the newest one that has it."""
    return J.panel_as_of_job(spark, root, fresh_folder(spark, "panel-as-of"))
