"""Pattern-based resolution of free-text area names, as a set of joins.

The exact alias table misses spellings it does not list. Here each area gets name patterns
built by rule from the area dimension: its short and official names, folded (lower case,
accents removed, punctuation as blanks, a leading 'the' dropped). A raw name matches an
area when one of the area's patterns occurs in it as a run of whole words, as a word-bounded
regular expression would; of several matches the one of most words wins, and a tie between different
areas leaves the name unresolved. Names with a word that marks retired areas ('Former ... Territory')
never resolve. Names that match no pattern are compared with the patterns by edit distance. That
step can take a similar name for an area the dimension lacks, so ``method`` tells the two apart.

Both steps are equi-joins, never a product of names and patterns. A name's word runs, up to the
longest pattern, are exploded and joined to the patterns. For the edit distance, a pattern is cut
into one piece more than the edits allowed: one piece must occur unchanged in the name, shifted by
at most that many letters. Joining on pieces therefore finds every pair within the distance.
"""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscore.operators.areas import distinct_raw_names, resolve_names
from equiscore.session import cut_lineage

# Latin letters that don't decompose into a plain letter and an accent, and what they fold to.
WHOLE_LETTERS = {"æ": "a", "ð": "d", "ø": "o", "þ": "t", "ß": "s", "đ": "d", "ħ": "h", "ı": "i", "ł": "l", "œ": "o"}
# All small Latin letters with accents fold to their base letter.
PLAIN_LETTERS = WHOLE_LETTERS | {
    c: unicodedata.normalize("NFD", c)[0]
    for c in map(chr, [*range(0xE0, 0x250), *range(0x1E00, 0x1F00)])
    if c.islower() and unicodedata.normalize("NFD", c)[0] in string.ascii_lowercase
}


def fold(c: Column | str) -> Column:
    """Lower-case, accent-free, words separated by single blanks, no leading 'the'."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(F.lower(c), r"\p{M}+", "")
    text = F.translate(text, "".join(PLAIN_LETTERS), "".join(PLAIN_LETTERS.values()))
    text = F.trim(F.regexp_replace(text, r"[^a-z0-9]+", " "))
    return F.regexp_replace(text, r"^the ", "")


def area_patterns(areas: DataFrame) -> DataFrame:
    """``pattern, area_code, n_words`` for each distinct folded short and official name."""
    names = areas.select("area_code", F.explode(F.array("short_name", "official_name")).alias("name"))
    return (
        names.select(fold("name").alias("pattern"), "area_code")
        .where(F.col("pattern") != "")
        .distinct()
        .withColumn("n_words", F.size(F.split("pattern", " ")))
    )


def word_runs(folded: Column, longest: int) -> Column:
    """Every run of 1..``longest`` consecutive words of a folded name."""
    words = F.split(folded, " ")
    n = F.size(words)
    runs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n),
            lambda i: F.transform(
                F.sequence(i, F.least(n, i + (longest - 1))),
                lambda j: F.array_join(F.slice(words, i, j - i + 1), " "),
            ),
        )
    )
    return F.array_distinct(runs)


def _single_best(matches: DataFrame, order: list[Column]) -> DataFrame:
    """Per name, the best match by ``order``; NULL code when the best ties between areas."""
    w = Window.partitionBy("name").orderBy(*order)
    ranked = matches.withColumn("rank", F.rank().over(w)).where(F.col("rank") == 1)
    return ranked.groupBy("name").agg(
        F.when(F.count_distinct("area_code") == 1, F.min("area_code")).alias("area_code"),
        F.min("pattern").alias("matched_pattern"),
    )


def _piece(text: Column, length: Column, number: Column, pieces: int, shift: Column | int = 0) -> Column:
    """Piece ``number`` of a text of ``length`` letters cut into even ``pieces``, read ``shift`` letters on."""
    start = F.floor(length * number / pieces).cast("int")
    end = F.floor(length * (number + 1) / pieces).cast("int")
    at = start + shift
    return F.when((at >= 0) & (at + end - start <= F.length(text)), F.substring(text, at + 1, end - start))


def close_patterns(names: DataFrame, patterns: DataFrame, edits: int) -> DataFrame:
    """Names beside every pattern within ``edits`` of them, with the ``distance``."""

    def each(low: int, high: int) -> Column:
        return F.explode(F.sequence(F.lit(low), F.lit(high)))

    cut = patterns.withColumn("length", F.length("pattern")).withColumn("number", each(0, edits)).withColumn(
        "piece", _piece(F.col("pattern"), F.col("length"), F.col("number"), edits + 1))
    read = (
        names.withColumn("longer", each(-edits, edits)).withColumn("length", F.length("folded") + F.col("longer"))
        .withColumn("number", each(0, edits)).withColumn("shift", each(-edits, edits))
        .withColumn("piece", _piece(F.col("folded"), F.col("length"), F.col("number"), edits + 1, F.col("shift")))
        .select("name", "folded", "length", "number", "piece").distinct()
    )
    pairs = read.join(cut, ["length", "number", "piece"]).select("name", "folded", *patterns.columns).distinct()
    return pairs.withColumn("distance", F.levenshtein("folded", "pattern")).where(F.col("distance") <= edits)


def resolve_by_pattern(names: DataFrame, areas: DataFrame, edits: int = 2, short_name: int = 6,
                       retired_word: str = "former") -> DataFrame:
    """``name, area_code, method, matched_pattern`` for each distinct name.

    ``method`` is 'pattern', 'edit_distance', 'retired' (never resolved) or 'none'. Up to ``edits``
    letters may differ in the edit-distance step, but only one in names of at most ``short_name``
    letters. Names with the word ``retired_word`` are retired.
    """
    patterns = area_patterns(areas)
    longest = patterns.agg(F.max("n_words")).first()[0] or 1
    # The distinct names feed four branches below; they are written once and read back.
    keyed = cut_lineage(names.select("name").distinct().withColumn("folded", fold("name")))
    is_retired = F.array_contains(F.split("folded", " "), retired_word)
    retired, live = keyed.where(is_retired), keyed.where(~is_retired)

    runs = live.select("name", F.explode(word_runs(F.col("folded"), longest)).alias("pattern"))
    pattern_hits = runs.join(patterns, "pattern")
    by_pattern = _single_best(pattern_hits, [F.desc("n_words")])

    unmatched = live.join(by_pattern.select("name"), "name", "left_anti")
    near = close_patterns(unmatched, patterns, edits).where(
        (F.col("distance") <= 1) | (F.length("folded") > short_name))
    by_distance = _single_best(near, [F.col("distance")])

    return (
        by_pattern.withColumn("method", F.lit("pattern"))
        .unionByName(by_distance.withColumn("method", F.lit("edit_distance")))
        .unionByName(
            unmatched.join(by_distance.select("name"), "name", "left_anti").select(
                "name",
                F.lit(None).cast("string").alias("area_code"),
                F.lit(None).cast("string").alias("matched_pattern"),
                F.lit("none").alias("method"),
            )
        )
        .unionByName(
            retired.select(
                "name",
                F.lit(None).cast("string").alias("area_code"),
                F.lit(None).cast("string").alias("matched_pattern"),
                F.lit("retired").alias("method"),
            )
        )
        .select("name", "area_code", "method", "matched_pattern")
    )


def resolve_country_names_by_pattern(
    portal_wide: DataFrame, long_rows: DataFrame, bulk_wide: DataFrame, areas: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Each raw area name with its pattern-resolved code, the alias code and its row count.

    Columns: ``name, area_code, method, matched_pattern, alias_code, n_rows``.
    """
    names = cut_lineage(distinct_raw_names(portal_wide, long_rows, bulk_wide))
    resolved = resolve_by_pattern(names, areas)
    with_alias = resolve_names(resolved, aliases, "name", "alias_code")
    return with_alias.join(names, "name").select(
        "name", "area_code", "method", "matched_pattern", "alias_code", F.col("n_rows").cast("bigint").alias("n_rows")
    )
