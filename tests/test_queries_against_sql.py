"""Tests that each query with a reference SQL statement matches that statement's DuckDB result."""

import importlib
import os

import pytest

from reviewloom.plans.registry import QUERY_MODULES, collect_queries
from tests.comparison import assert_tables_equal, connect_duckdb


def _query_cases():
    for query_module in QUERY_MODULES:
        sql_module = importlib.import_module(f"{query_module.__name__}_sql")
        for name, query in collect_queries(query_module).items():
            if hasattr(sql_module, name.upper()):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(
    "folder", ["sf0.01", pytest.param("odd", marks=pytest.mark.odd)]
)
@pytest.mark.parametrize(("query", "sql"), list(_query_cases()))
def test_query_matches_reference_sql(spark, folder, query, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert expected.num_rows > 0 or folder == "odd"
    assert_tables_equal(query(spark, data_dir).toArrow(), expected)
