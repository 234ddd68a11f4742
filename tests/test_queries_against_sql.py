"""Tests that check every built-in query with a SQL equivalent against DuckDB."""

import pytest

from boletim.cli import get_builtin_queries
from boletim.queries.sql import statement_for
from tests.support import assert_same_rows, connect_duckdb

QUERIES_WITH_SQL = {
    name: query for name, query in get_builtin_queries().items() if statement_for(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, tables, name):
    expected = (
        connect_duckdb(tables)
        .sql(statement_for(QUERIES_WITH_SQL[name]))
        .to_arrow_table()
    )
    assert_same_rows(QUERIES_WITH_SQL[name](spark, tables), expected)
