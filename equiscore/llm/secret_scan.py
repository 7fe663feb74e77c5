"""Find and redact secrets: named assignments, access keys, long hex strings, random-looking strings.

Three kinds of span follow fixed patterns. A fourth, ``entropy``, looks at every other long run
of key characters that mixes letters and digits. A window slides over the run, and the Shannon
entropy of the window is kept up to date from the counts of the one character that enters and
the one that leaves. A run is reported where its most random window reaches the bound of its
character class (hex digits or the wider key alphabet). Runs of a known harmless form (UUIDs,
counting sequences, placeholders) are suppressed by an allow-list. Where a run isn't reported, its
parts between separators are judged in the same way, so a key at the end of a path is found.

Everything is a DataFrame expression on one row, so nothing is shuffled. Positions are code
points from 0, ends exclusive.

Defined results for odd input: a null or empty text has no spans; repeated rows give equal
results; other columns are kept, and a column named like a result is replaced by it; an empty
table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The kinds of span in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "entropy"]
ASSIGN = (
    "(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
# Key characters of a whole run, of its parts between "/" and "=", and of those between any separators.
RUN_CHARACTERS = ("A-Za-z0-9+/_=-", "A-Za-z0-9+_-", "A-Za-z0-9+")
KEY_RUNS = [f"(?<![{c}])(?=[{c}]*[0-9])[{c}]{{20,}}" for c in RUN_CHARACTERS]

WINDOW = 20
# Least entropy in bits of the most random window, by character class.
HEX_BITS = 3.0
KEY_BITS = 3.75
# Harmless forms: UUIDs, plain counting sequences, placeholders.
ALLOWED = "(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|0123456789|123456789|abcdefgh|example|placeholder|xxxxx"
# Paths of words and numbers between single separators are harmless too. This finds where a run isn't one, as a pattern
# for the whole path would need a stack that grows with its length.
NOT_A_PATH = "(?i)[a-z][0-9]|[0-9][a-z]|[a-z0-9][-_/=]{2,}[a-z0-9]|^[-_/=]*[0-9]|[^-_/=a-z0-9]"


def matches_with_positions(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` as structs (start, rank, end, value)."""
    span = "struct<start:int,rank:int,end:int,value:string>"
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit")
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["hit"])
        found = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                         part["hit"].alias("value"))
        return F.when(part["hit"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(found)).cast(f"array<{span}>").alias("spans"))
        )

    none = F.array().cast(f"array<{span}>")
    walked = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(none)


def top_window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any window of the string, from incremental counts.

    A window's entropy is log2(window) less the mean of count * log2(count) over its characters. Only the counts of the
    character that enters and the one that leaves change that sum, so each step reads those two from the window.
    """
    weighted = F.array(*[F.lit(0.0 if c < 2 else c * math.log2(c)) for c in range(window + 2)])
    start = F.struct(F.lit("").alias("last"), F.lit(0.0).alias("sum"), F.lit(None).cast("double").alias("least"))

    def least_sum(state: Column) -> Column:
        return F.when(F.length(state["last"]) == window, F.least(state["least"], state["sum"]))

    def changed(last: Column, character: Column, by: int) -> Column:
        count = F.length(last) - F.length(F.replace(last, character, F.lit("")))
        return F.element_at(F.transform(F.array(count), lambda n: F.get(weighted, n + by) - F.get(weighted, n)), 1)

    def step(state: Column, entering: Column) -> Column:
        last = state["last"]
        is_full = F.length(last) == window
        leaving = F.substring(last, 1, 1)
        total = (
            F.when(~is_full, state["sum"] + changed(last, entering, 1))
            .when(leaving == entering, state["sum"])
            .otherwise(state["sum"] + changed(last, entering, 1) + changed(last, leaving, -1))
        )
        kept = F.when(is_full, F.substring(last, 2, window)).otherwise(last)
        return F.struct(F.concat(kept, entering).alias("last"), total.alias("sum"), least_sum(state).alias("least"))

    least = F.aggregate(F.split(value, ""), start, step, least_sum)
    return F.coalesce(F.lit(math.log2(window)) - least / window, F.lit(0.0))


def is_random(value: Column) -> Column:
    """Whether a run of key characters looks random for its character class and isn't allow-listed."""
    bits = F.when(value.rlike("^[0-9a-fA-F-]+$"), HEX_BITS).otherwise(KEY_BITS)
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.when(mixed & value.rlike(NOT_A_PATH) & ~value.rlike(ALLOWED), top_window_entropy(value) >= bits).otherwise(False)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: an array of (start, rank, end, value), by start and then kind; rank indexes KINDS."""
    body = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(
        matches_with_positions(body, ASSIGN, "assign"),
        lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 8,
    )
    found = docs.withColumn(
        "secrets",
        F.concat(assigned, matches_with_positions(body, ACCESS, "access"), matches_with_positions(body, HEX, "hex")),
    )
    for pattern in KEY_RUNS:
        fresh = F.filter(
            "_runs",
            lambda r: ~F.exists("secrets", lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])) & is_random(r["value"]),
        )
        found = found.withColumn("_runs", matches_with_positions(body, pattern, "entropy")).withColumn(
            "secrets", F.concat("secrets", fresh))
    return found.withColumn("secrets", F.sort_array("secrets")).drop("_runs")


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every found span of the text with ``mark``; a null text stays null."""

    def step(state: Column, span: Column) -> Column:
        keep = F.substring(F.col(text), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        put = F.when(span["start"] >= state["at"], F.concat(state["out"], keep, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), put.alias("out"))

    rest = F.aggregate(
        "secrets",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        step,
        lambda s: F.concat(s["out"], F.substring(F.col(text), s["at"] + 1, F.length(text))),
    )
    redacted = F.when(F.size("secrets") > 0, rest).otherwise(F.col(text))
    return find_secrets(docs, text).withColumn(text, redacted).drop("secrets")


def span_names(spans: Column) -> Column:
    """The spans as text: kind:start:end, joined with commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ","
    )
