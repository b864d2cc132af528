"""Test each catalog query on typical, edge-case and empty tables against its SQL, if it has any."""

import pytest

from tests.compare import assert_matches_sql
from vitalmart.queries.catalog import discover_queries, get_sql_statement

SQL_STATEMENTS = {
    name: get_sql_statement(query) for name, query in discover_queries().items()
}


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
@pytest.mark.parametrize("query", [name for name, sql in SQL_STATEMENTS.items() if sql])
def test_query_matches_reference_sql(result, data, query, tables):
    assert_matches_sql(result, SQL_STATEMENTS[query], data[tables])
    assert tables == "empty" or result.num_rows > 0


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "query", [name for name, sql in SQL_STATEMENTS.items() if not sql]
)
def test_query_without_sql_returns_no_rows_for_empty_input(result):
    assert result.num_rows == 0
