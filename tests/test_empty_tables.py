"""Test that every query handles empty tables and that summaries report zeros for them."""

import pytest

from caudal.queries.catalog import discover_queries
from caudal.queries.statements import list_statements
from tests.helpers import assert_results_equal, run_reference_query, to_sorted_tuples

EXPECTED_WITHOUT_ZONES = {
    "ols_fit": [(0, None, None, None)],
    "refresh_all": [(0, 0, 0, 0.0, 0.0, 0.0)],
    "elbow_curve": [(k, 0, 0.0) for k in range(1, 11)],
    "contamination_sweep": [
        (contamination_pct, 0, None, None, 0, 0, 0, 0.0)
        for contamination_pct in range(5, 35, 5)
    ],
    "approx_active_meters": [("total", "", 0, 0)],
}


@pytest.mark.parametrize("name", discover_queries())
def test_query_handles_empty_tables(spark, empty, name):
    result_df = discover_queries()[name](spark, empty)
    assert "void" not in dict(result_df.dtypes).values()
    if name in list_statements() and name not in EXPECTED_WITHOUT_ZONES:
        assert_results_equal(result_df, run_reference_query(empty, name))
    else:
        assert to_sorted_tuples(result_df) == EXPECTED_WITHOUT_ZONES.get(name, [])
