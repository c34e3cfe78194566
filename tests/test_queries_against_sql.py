"""Test that every query with a SQL definition returns the same results as that SQL."""

import pytest

from kinrate.plans.catalog import all_queries, sql_definition

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if sql_definition(query)
}

pytestmark = pytest.mark.parametrize(
    "query", list(QUERIES_WITH_SQL.values()), ids=list(QUERIES_WITH_SQL)
)


@pytest.mark.parametrize("dataset", ["stored", "awkward"], indirect=True)
def test_query_matches_sql_definition(dataset, query):
    dataset.assert_matches_sql(query, sql_definition(query))
    assert dataset.run(query).num_rows > 0


@pytest.mark.parametrize("dataset", ["empty"], indirect=True)
def test_query_matches_sql_definition_on_empty_input(dataset, query):
    dataset.assert_matches_sql(query, sql_definition(query))
