"""Each query with a SQL statement of what it returns gives the same rows as that SQL."""

import os

import pytest

from furlong.analysis import queries as analyses
from furlong.plans import queries
from furlong.plans.oracle import oracle_queries
from tests.compare import compare, duck

SQL = oracle_queries()
DIRS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", DIRS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, root, name, folder):
    data_dir = os.path.join(root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(root.rstrip("/")), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    df = getattr(queries if hasattr(queries, f"q_{name}") else analyses, f"q_{name}")(spark, data_dir)
    s_rows, d_rows, s_cols, d_cols = compare(df, duck(data_dir), SQL[name])
    assert s_cols == d_cols
    assert len(s_rows) == len(d_rows)
    diff = [(a, b) for a, b in zip(s_rows, d_rows) if a != b]
    assert not diff, diff[:3]
