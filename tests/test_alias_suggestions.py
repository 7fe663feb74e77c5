"""Suggested areas for names without an alias, against a plain edit distance over all aliases."""

from __future__ import annotations

import pytest

from equiscore.operators.areas import suggest_area_aliases, unresolved_area_names
from equiscore.plans.queries import Tables


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def key(name: str) -> str:
    return name.strip(" \t\n\v\f\r").lower()


def suggested(unknown, aliases) -> dict:
    found = {}
    for name in unknown:
        near = [(edits(key(name), key(alias)), code) for alias, code in aliases]
        least = min(near)[0] if near else None
        found[name] = (least, sorted({code for distance, code in near if distance == least}))
    return found


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_tables_give_the_nearest_aliases(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    raw = (t.portal_wide, t.long_rows, t.bulk_wide, t.area_aliases)
    unknown = {r.name: r.n_rows for r in unresolved_area_names(*raw).where("reason = 'no_alias'").collect()}
    found = suggest_area_aliases(*raw).collect()
    assert {r.name: r.n_rows for r in found} == unknown and len(found) == len(unknown)
    aliases = {(r.alias, r.area_code) for r in t.area_aliases.collect()}
    assert {r.name: (r.distance, r.candidates) for r in found} == suggested(unknown, aliases)


def test_ties_accents_blanks_and_an_empty_alias_table(spark):
    names = ["Bland", "Aland", " bLAND\t", "Côte", "", "a name far from all others", "Known"]
    portal = spark.createDataFrame([(n,) for n in names], "GeoAreaName string")
    long, bulk = (spark.createDataFrame([(None,)], f"{c} string") for c in ("LOCATION_NAME", "Country_Name"))
    rows = [("Eland", "ELD"), ("ELAND ", "ELD"), ("Gland", "GLD"), ("Cote", "CTE"), ("cöte", "AAA"), ("known", "KNO")]
    aliases = spark.createDataFrame(rows, "alias string, area_code string")
    found = {r.name: (r.distance, r.candidates) for r in suggest_area_aliases(portal, long, bulk, aliases).collect()}
    assert found == suggested([n for n in names if n != "Known"], rows)
    assert found["Bland"] == found[" bLAND\t"] == (1, ["ELD", "GLD"]) and found["Côte"] == (1, ["AAA", "CTE"])
    none = suggest_area_aliases(portal, long, bulk, aliases.where("false")).collect()
    assert {(r.name, r.distance, tuple(r.candidates)) for r in none} == {(n, None, ()) for n in names}
