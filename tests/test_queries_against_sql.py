"""Test every query that has a SQL equivalent against its reference SQL statement."""

import pytest

from caudal.queries.catalog import discover_queries
from caudal.queries.statements import list_statements
from tests.helpers import assert_results_equal, get_sample_folder, run_reference_query

QUERIES = discover_queries()
QUERIES_WITH_REFERENCE_SQL = sorted(set(QUERIES) & set(list_statements()))


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_sample_data(spark, name):
    folder = get_sample_folder("sf0.01")
    assert_results_equal(
        QUERIES[name](spark, folder), run_reference_query(folder, name)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases_without_broadcast_joins(
    cluster, awkward, name
):
    expected = run_reference_query(awkward, name)
    assert expected.num_rows > 0
    assert_results_equal(QUERIES[name](cluster, awkward), expected)
