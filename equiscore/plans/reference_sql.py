"""Reference SQL for the named queries, as an independent statement of their results.

Each ``sql/<query>.sql`` file is plain SQL over the tables registered as views under their
own names (``observations``, ``indicator_catalog``, ``geo_areas``, ...). It is written for
DuckDB and used by the tests to check the Spark plans on small tables.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()
