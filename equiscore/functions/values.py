"""Value-level expressions: lenient number parsing, finiteness, scoring transforms, rounding.

Spark runs with ANSI mode on, where ``CAST('..' AS DOUBLE)`` raises; every parse here is
guarded by a pattern and uses ``try_cast``. NaN is not NULL in Spark (it is counted and it
wins ``max``), so the helpers turn it into NULL where missing is meant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A numeric cell, after trimming: optional sign, digits with an optional fraction or a
# fraction alone, then an optional exponent. Anything else ('..', 'NaN', '<5', '1,234.5',
# '0x1p3', '1d', ...) is not a number.
NUMERIC_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space removed from both ends of a cell: space, tab, line feed, vertical tab, form
# feed and carriage return (the characters of the regular-expression class \s).
_EDGE_BLANKS = " \t\n\u000b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text without leading and trailing white space (a plain trim, no regular expression)."""
    return F.btrim(_col(c), F.lit(_EDGE_BLANKS))


def is_blank(c: Column | str) -> Column:
    """NULL, or empty after trimming."""
    c = _col(c)
    return c.isNull() | (trimmed(c) == "")


def is_numeric_text(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number (NULL input gives false)."""
    return F.coalesce(trimmed(c).rlike(NUMERIC_PATTERN), F.lit(False))


def parse_number(c: Column | str) -> Column:
    """Text to double: the nearest double of a numeric cell, NULL for markers and junk."""
    t = trimmed(c)
    return F.when(t.rlike(NUMERIC_PATTERN), t.try_cast("double"))


def parse_whole_year(c: Column | str) -> Column:
    """Text to an integer year when it parses to a whole number ('2021.0' is 2021)."""
    d = parse_number(c)
    return F.when((d == F.floor(d)) & (F.abs(d) < 2**31), d.cast("int"))


def finite_or_null(c: Column | str) -> Column:
    """The value when it is a finite number; NaN and +-infinity become NULL."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def parity_score(c: Column | str) -> Column:
    """Closeness to parity: 1 - |x - 1|, symmetric around 1 and unclipped."""
    return F.lit(1.0) - F.abs(_col(c) - F.lit(1.0))


def round_half_even(c: Column | str, digits: int = 3) -> Column:
    """Round on the double value, an exact half going to the even neighbour (0.3125 -> 0.312)."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def round_computed(c: Column | str, digits: int) -> Column:
    """Round a computed value, an exact half going up even where sums in another order miss it by a last bit."""
    return F.round(F.round(_col(c), digits + 3), digits)


def normalize_name(c: Column | str) -> Column:
    """Matching form of an area name: trimmed and lower-cased; accents and inner spaces kept."""
    return F.lower(trimmed(c))
