"""Multiset comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from pathlib import Path

import duckdb


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; given by TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``root`` registered as a view under its own name."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(value):
    if value is None:
        return ("null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        # Rounded in two steps, so that a last bit can't decide where an exact half goes.
        return ("num", round(round(value, 12), 9))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_canon(v) for v in value))
    if hasattr(value, "tolist"):
        return _canon(value.tolist())
    return ("val", value)


def canonical_rows(rows) -> list:
    return sorted((tuple(_canon(v) for v in row) for row in rows), key=repr)


def spark_rows(df) -> tuple[list[str], list]:
    return df.columns, canonical_rows(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, canonical_rows(cur.fetchall())
