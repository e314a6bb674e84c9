"""Check each query that has an SQL file against the result of running that file in DuckDB."""

import pytest

from shelfgauge.queries.definitions import render_sql, sql_files
from shelfgauge.queries.lookup import all_queries
from tests.support.compare import assert_rows_equal, connect_duckdb, fetch_sql_rows


@pytest.mark.parametrize("name", sorted(all_queries().keys() & sql_files().keys()))
def test_query_matches_sql_reference(answers, name):
    with connect_duckdb(answers.path) as connection:
        assert answers[name].columns == connection.sql(render_sql(name)).columns
        assert_rows_equal(answers[name], fetch_sql_rows(connection, render_sql(name)))
