"""Column expressions shared by the operators; all stay inside the JVM."""

from equiscore.functions.paths import file_folder, file_name, file_stem, file_suffix
from equiscore.functions.values import (
    NUMERIC_PATTERN,
    finite_or_null,
    is_blank,
    is_numeric_text,
    normalize_name,
    parity_score,
    parse_number,
    parse_whole_year,
    round_computed,
    round_half_even,
)

__all__ = [
    "NUMERIC_PATTERN",
    "file_folder",
    "file_name",
    "file_stem",
    "file_suffix",
    "finite_or_null",
    "is_blank",
    "is_numeric_text",
    "normalize_name",
    "parity_score",
    "parse_number",
    "parse_whole_year",
    "round_computed",
    "round_half_even",
]
