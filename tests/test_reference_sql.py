"""Every query with reference SQL returns the same multiset of rows as DuckDB."""

from __future__ import annotations

import pytest

from equiscore.plans import queries
from equiscore.plans.reference_sql import reference_sql, reference_sql_names

from compare import duck_connection, duck_rows, spark_rows

NAMES = [n for n in reference_sql_names() if hasattr(queries, n)]


@pytest.fixture(scope="module")
def connections(small_dir, odd_dir):
    return {small_dir: duck_connection(small_dir), odd_dir: duck_connection(odd_dir)}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, connections, small_dir, odd_dir, name, which):
    root = small_dir if which == "small" else odd_dir
    got_cols, got = spark_rows(getattr(queries, name)(spark, root))
    want_cols, want = duck_rows(connections[root], reference_sql(name))
    assert got_cols == want_cols
    assert len(got) == len(want)
    assert got == want
