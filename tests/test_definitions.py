"""Run every query on every dataset and compare the result with its SQL definition, if it has one."""

import pytest

from staymix.catalog import QUERIES
from staymix.definitions import get_sql_definition
from tests.support import assert_same_rows, connect_duckdb

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module", autouse=True)
def start_selected_cases(request, results):
    for item in request.session.items:
        if item.module is request.module:
            results.start(**item.callspec.params)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(query, tables, results, folders):
    expected = (
        connect_duckdb(folders[tables])
        .sql(get_sql_definition(QUERIES[query]))
        .to_arrow_table()
    )
    assert_same_rows(results.table(query, tables), expected)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_rows_unless_input_is_empty(query, tables, results):
    assert (results.table(query, tables).num_rows == 0) == (tables == "empty")
