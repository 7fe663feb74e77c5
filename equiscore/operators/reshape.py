"""Reshape raw publisher layouts into the 11-column observation schema.

Three layouts arrive as all-string rows:

* portal wide (``GeoAreaName``, ``Units``, one column per year ``yYYYY``): names resolve
  to codes through the aliases;
* bulk wide (``Country_Code``, ``Country_Name``, ``Indicator_Code``, year columns);
* long (``LOCATION_NAME``, ``REF_AREA``, ``TIME_PERIOD``, ``OBS_VALUE``).

Wide rows are melted with ``DataFrame.unpivot`` (an ``Expand`` inside whole-stage codegen,
no shuffle). Name resolution joins the small alias table once per line, before the melt,
so it costs one lookup per line rather than one per cell.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscore.functions import file_stem, is_blank, is_numeric_text, parse_number, parse_whole_year
from equiscore.operators.areas import resolve_names
from equiscore.tables import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA

# Year columns of the layout tables are named 'y' and four digits.
_YEAR_COLUMN = re.compile(r"^y(\d{4})$")


def year_columns(df: DataFrame) -> list[str]:
    """Columns named ``y`` followed by exactly four digits."""
    return [c for c in df.columns if _YEAR_COLUMN.match(c)]


def conform(df: DataFrame, keep: tuple[str, ...] = (), **cols: Column) -> DataFrame:
    """Project to the observation schema: given columns cast, the rest NULL or constant.

    ``keep`` names input columns carried in front of the observation columns.
    """
    defaults = {
        "disagg_type": F.lit(None),
        "disagg_value": F.lit(None),
        "is_imputed": F.lit(False),
        "obs_status": F.lit(None),
    }
    exprs = []
    for field in OBSERVATION_SCHEMA.fields:
        expr = cols.get(field.name, defaults.get(field.name, F.lit(None)))
        exprs.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*keep, *exprs)


def melt_years(df: DataFrame, ids: list[str], years: list[str] | None = None) -> DataFrame:
    """One row per input row and year column: ``year`` (int) and ``raw`` (the cell as given).

    Empty and NULL cells still give rows. With no year columns the result is empty.
    """
    years = year_columns(df) if years is None else years
    if not years:
        return df.select(*ids, F.lit(None).cast("int").alias("year"), F.lit(None).cast("string").alias("raw")).limit(0)
    long = df.unpivot(ids, years, "__year_col", "raw")
    return long.select(*ids, F.substring("__year_col", 2, 4).cast("int").alias("year"), "raw")


def raw_value_cells(portal_wide: DataFrame, bulk_wide: DataFrame, long_rows: DataFrame) -> DataFrame:
    """Every value cell of the three layout tables as ``raw``."""
    portal = portal_wide.unpivot([], year_columns(portal_wide), "c", "raw").select("raw")
    bulk = bulk_wide.unpivot([], year_columns(bulk_wide), "c", "raw").select("raw")
    return portal.unionByName(bulk).unionByName(long_rows.select(F.col("OBS_VALUE").alias("raw")))


def parse_raw_values(portal_wide: DataFrame, bulk_wide: DataFrame, long_rows: DataFrame) -> DataFrame:
    """Each distinct non-NULL raw cell with the number it parses to (NULL for junk)."""
    cells = raw_value_cells(portal_wide, bulk_wide, long_rows).where(F.col("raw").isNotNull()).distinct()
    return cells.select("raw", parse_number("raw").alias("value"))


def unpivot_year_columns(portal_wide: DataFrame) -> DataFrame:
    """Portal rows melted to one row per line and year column, with the parsed value."""
    long = melt_years(portal_wide, ["source_file", "line_no", "GeoAreaName", "Sex"])
    return long.withColumn("value", parse_number("raw"))


def _catalog_units(catalog: DataFrame, key: str) -> DataFrame:
    return catalog.select(F.col("indicator_id").alias(key), F.col("unit").alias("__catalog_unit"))


def tidy_portal_wide(portal_wide: DataFrame, aliases: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Portal layout rows as observations; the code comes from the name, not the M49 code.

    ``keep`` names columns of the raw lines carried in front of the observation columns.
    """
    lines = resolve_names(
        portal_wide.select("source_file", "GeoAreaName", "Units", *keep, *year_columns(portal_wide)),
        aliases,
        "GeoAreaName",
        "__code",
    )
    long = melt_years(lines, ["source_file", "GeoAreaName", "Units", "__code", *keep], year_columns(portal_wide))
    return conform(
        long,
        keep=keep,
        country_iso3=F.col("__code"),
        country_name=F.col("GeoAreaName"),
        year=F.col("year"),
        indicator_id=file_stem("source_file"),
        value=parse_number("raw"),
        unit=F.when(F.col("Units") != "", F.col("Units")),
        source=F.lit("UNESCO"),
    )


def tidy_bulk_wide(bulk_wide: DataFrame, catalog: DataFrame) -> DataFrame:
    """Bulk layout rows as observations; unit from the catalog, aggregates kept."""
    lines = bulk_wide.select("Country_Code", "Country_Name", "Indicator_Code", *year_columns(bulk_wide)).join(
        _catalog_units(catalog, "Indicator_Code"), "Indicator_Code", "left"
    )
    long = melt_years(
        lines, ["Country_Code", "Country_Name", "Indicator_Code", "__catalog_unit"], year_columns(bulk_wide)
    )
    return conform(
        long,
        country_iso3=F.col("Country_Code"),
        country_name=F.col("Country_Name"),
        year=F.col("year"),
        indicator_id=F.col("Indicator_Code"),
        value=parse_number("raw"),
        unit=F.col("__catalog_unit"),
        source=F.lit("WorldBank"),
    )


def tidy_long(long_rows: DataFrame, catalog: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Long layout rows as observations: codes as given, no name lookup, whole years only.

    ``keep`` names columns of the raw lines carried in front of the observation columns.
    """
    rows = long_rows.select(
        "LOCATION_NAME", "REF_AREA", "TIME_PERIOD", "OBS_VALUE", *keep, file_stem("source_file").alias("__stem")
    ).join(_catalog_units(catalog, "__stem"), "__stem", "left")
    return conform(
        rows,
        keep=keep,
        country_iso3=F.col("REF_AREA"),
        country_name=F.col("LOCATION_NAME"),
        year=parse_whole_year("TIME_PERIOD"),
        indicator_id=F.col("__stem"),
        value=parse_number("OBS_VALUE"),
        unit=F.col("__catalog_unit"),
        source=F.lit("UNESCO"),
    )


def harmonize_layouts(
    portal_wide: DataFrame, bulk_wide: DataFrame, long_rows: DataFrame, aliases: DataFrame, catalog: DataFrame
) -> DataFrame:
    """UNION ALL of the three tidy layouts; nothing deduplicated or filtered."""
    return (
        tidy_portal_wide(portal_wide, aliases)
        .unionByName(tidy_bulk_wide(bulk_wide, catalog))
        .unionByName(tidy_long(long_rows, catalog))
        .select(*OBSERVATION_COLUMNS)
    )


def _cell_class_counts(cells: list[Column]) -> dict[str, Column]:
    """Per-row counts of empty, marker and numeric cells among ``cells`` (no melt needed)."""

    def total(pred) -> Column:
        return reduce(lambda a, b: a + b, [F.when(pred(c), 1).otherwise(0) for c in cells], F.lit(0))

    empty = total(is_blank)
    marker = total(lambda c: c == "..")
    numeric = total(is_numeric_text)
    return {"empty": empty, "marker": marker, "numeric": numeric}


def raw_value_parse_audit(portal_wide: DataFrame, bulk_wide: DataFrame, long_rows: DataFrame) -> DataFrame:
    """Per raw source file: lines, value cells, and how many are empty, '..', numbers or junk.

    Cells are classified within each row (a sum over its year columns), so wide rows are
    never melted; the per-file aggregation pre-aggregates map-side.
    """
    parts = []
    for layout, df, cells in (
        ("portal", portal_wide, [F.col(c) for c in year_columns(portal_wide)]),
        ("bulk", bulk_wide, [F.col(c) for c in year_columns(bulk_wide)]),
        ("long", long_rows, [F.col("OBS_VALUE")]),
    ):
        k = _cell_class_counts(cells)
        parts.append(
            df.select(
                "source_file",
                F.lit(layout).alias("layout"),
                F.lit(len(cells)).alias("cells"),
                k["empty"].alias("empty"),
                k["marker"].alias("marker"),
                k["numeric"].alias("numeric"),
            )
        )
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    agg = rows.groupBy("source_file", "layout").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("cells").cast("bigint").alias("n_cells"),
        F.sum("empty").cast("bigint").alias("n_empty"),
        F.sum("marker").cast("bigint").alias("n_marker"),
        F.sum("numeric").cast("bigint").alias("n_numeric"),
    )
    return agg.withColumn("n_junk", F.col("n_cells") - F.col("n_empty") - F.col("n_marker") - F.col("n_numeric"))
