"""Parts of a landed file path: folder, file name, stem and suffix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """The part after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def file_folder(path: Column | str) -> Column:
    """The path up to its last '/' (empty when there is none)."""
    return F.regexp_extract(_col(path), r"^(.*)/[^/]*$", 1)


def file_stem(path: Column | str) -> Column:
    """The file name without its last '.' suffix."""
    name = file_name(path)
    return F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def file_suffix(path: Column | str) -> Column:
    """The lower-cased text after the file name's last '.', NULL when it has none."""
    name = file_name(path)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))
