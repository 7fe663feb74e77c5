"""Landed files: decoding, validation, source choice, layouts and harmonization."""

from __future__ import annotations

import pytest
from equiscore.plans.jobs import harmonize_landed
from landed_samples import LANDED, dimension_frames, landed_frame


@pytest.fixture(scope="module")
def landed(spark):
    return landed_frame(spark)


def cells(df, file_id):
    return sorted(
        (r.line_no, r.position, r.column, r.cell) for r in df.where(df.file_id == file_id).collect()
    )


def observations(df):
    return sorted(
        ((r.country_iso3, r.country_name, r.year, r.indicator_id, r.value, r.unit, r.source) for r in df.collect()),
        key=repr,
    )


def test_harmonize_landed_by_layout(spark, landed):
    aliases, catalog = dimension_frames(spark)
    got = observations(harmonize_landed(landed, aliases, catalog))
    p, u, w = "percent", "UNESCO", "WorldBank"
    want = sorted(
        [
            ("NPL", "Nepal", 2019, "SDG_4.2.2", 61.5, p, u), ("NPL", "Nepal", 2020, "SDG_4.2.2", 62.0, p, u),
            ("PER", "Peru", 2019, "SDG_4.2.2", None, p, u), ("PER", "Peru", 2020, "SDG_4.2.2", None, p, u),
            ("PER", "Peru", 2019, "SDG_4.c.1_prim", 80.0, p, u), ("PER", "Peru", 2020, "SDG_4.c.1_prim", None, p, u),
            ("NPL", "Nepal", 2020, "SDG_4.a.1_elec", 80.0, p, u), ("NPL", "Nepal", 2021, "SDG_4.a.1_elec", None, p, u),
            ("NPL", "Nepal", None, "SDG_4.a.1_elec", 75.0, p, u),
            ("PER", "Peru", 2019, "SDG_4.c.1_prim", 80.0, p, u), ("PER", "Peru", 2020, "SDG_4.c.1_prim", None, p, u),
            (None, "Atlantis", 2019, "SDG_4.c.1_prim", 1.0, p, u), (None, "Atlantis", 2020, "SDG_4.c.1_prim", 2.0, p, u),
            ("KEN", "Kenya", 2019, "SE.PRM.CMPT.ZS", None, p, w), ("KEN", "Kenya", 2020, "SE.PRM.CMPT.ZS", 60.0, p, w),
            ("KOR", "Korea, Rep.", 2019, "SE.PRM.CMPT.ZS", 99.5, p, w),
            ("KOR", "Korea, Rep.", 2020, "SE.PRM.CMPT.ZS", None, p, w),
            ("WLD", "World", 2019, "SE.PRM.CMPT.ZS", 89.0, p, w), ("WLD", "World", 2020, "SE.PRM.CMPT.ZS", 90.0, p, w),
        ],
        key=repr,
    )
    assert got == want


def test_portal_csv_units_and_repeated_sex_lines(spark):
    aliases, catalog = dimension_frames(spark)
    landed = landed_frame(spark, [r for r in LANDED if r[0] == 1])
    got = observations(harmonize_landed(landed, aliases, catalog))
    u, i = "UNESCO", "SDG_4.2.2"
    assert got == sorted(
        [
            ("KEN", "Kenya", 2019, i, 51.0, "PERCENT", u), ("KEN", "Kenya", 2020, i, None, "PERCENT", u),
            ("KEN", "Kenya", 2019, i, 49.0, None, u), ("KEN", "Kenya", 2020, i, 50.0, None, u),
            ("KOR", "Korea, Rep.", 2019, i, 95.0, "PERCENT", u), ("KOR", "Korea, Rep.", 2020, i, None, "PERCENT", u),
            ("WLD", "World", 2019, i, 70.0, "PERCENT", u), ("WLD", "World", 2020, i, 71.0, "PERCENT", u),
        ],
        key=repr,
    )
