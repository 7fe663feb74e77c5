"""Pattern resolution of free-text area names. All names and codes are made up."""

from __future__ import annotations

from itertools import product

from equiscore.operators.patterns import close_patterns, resolve_by_pattern

AREAS = [
    ("KOV", "Koveluay", "Republic of Koveluay"),
    ("KDR", "Koveluay, Dem. Rep.", "Democratic Republic of Koveluay"),
    ("SRL", "Sörlobraesh", "United Republic of Sörlobraesh"),
    ("VAR", "Varcalhaline", "Varcalhaline"),
    ("FEN", "Fenzena", "Fenzena, Islamic Republic of and the Mivorzen Islands"),
    ("MIV", "Mivorzen", "Mivorzen"),
    ("MAU", "Mauritania", "Islamic Republic of Mauritania"),
    ("CIV", "Côte d'Ivoire", "Côte d'Ivoire"),
    ("STP", "São Tomé", "One Two Three Four Five Six Seven Eight Nine Ten Eleven Twelve Thirteen"),
]
NAMES = {
    "Koveluay": ("KOV", "pattern"),
    "KOVELUAY, Dem. Rep.": ("KDR", "pattern"),
    "Democratic Republic of Koveluay": ("KDR", "pattern"),
    "The Koveluay": ("KOV", "pattern"),
    "Sorlobraesh": ("SRL", "pattern"),
    "United Republic of Sörlobraesh ": ("SRL", "pattern"),
    "Varcalhalne": ("VAR", "edit_distance"),
    "Former Varcalhaline Territory": (None, "retired"),
    "Fenzena, Islamic Republic of and the Mivorzen Islands": ("FEN", "pattern"),
    "Fenzena and Mivorzen": (None, "pattern"),
    "Atlantis": (None, "none"),
    "Maritanie": ("MAU", "edit_distance"),
    "Cote d'Ivoire": ("CIV", "pattern"),
    "Sa\u0303o Tome": ("STP", "pattern"),
    "The old one two three four five six seven eight nine ten eleven twelve thirteen": ("STP", "pattern"),
}


def test_resolve_by_pattern(spark):
    areas = spark.createDataFrame(AREAS, "area_code STRING, short_name STRING, official_name STRING")
    names = spark.createDataFrame([(n,) for n in NAMES], "name STRING")
    got = {r.name: (r.area_code, r.method) for r in resolve_by_pattern(names, areas).collect()}
    assert got == NAMES


def test_every_pair_within_the_distance_is_found(spark):
    words = ["".join(w) for n in range(1, 6) for w in product("ab", repeat=n)]
    names = spark.createDataFrame([(w, w) for w in words], "name STRING, folded STRING")
    patterns = spark.createDataFrame([(w,) for w in words], "pattern STRING")
    found = {(r.name, r.pattern) for r in close_patterns(names, patterns, 2).collect()}

    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    assert found == {(a, b) for a in words for b in words if distance(a, b) <= 2}
