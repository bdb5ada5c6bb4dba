"""Check each exact query against its reference SQL, and run every query on empty tables."""

import pytest

from orderloom.definitions import list_definition_names
from orderloom.errors import EmptyInput, NoSnapshot
from orderloom.registry import all_queries
from tests.support import assert_tables_equal, run_reference_sql

EXACT_QUERIES = [name for name in all_queries() if name in list_definition_names()]

EMPTY_INPUT_ERRORS = {
    "etl_latest_upload": NoSnapshot,
    "orders_transformed": EmptyInput,
    "restart_stopped_run": EmptyInput,
    "preview_published": EmptyInput,
    "published_statuses": EmptyInput,
    "revenue_by_city": EmptyInput,
    "top_cities_by_revenue": EmptyInput,
}
EMPTY_INPUT_ROW_COUNTS = {"run_metrics": 1, "quality_report": 17, "column_profile": 20}


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_query_matches_reference_sql(result, data_dir, name):
    expected = run_reference_sql(data_dir, name)
    assert expected.num_rows > 0
    assert_tables_equal(result, expected)


@pytest.mark.parametrize("name", all_queries())
@pytest.mark.parametrize("dataset", ["empty"])
def test_query_on_empty_tables(outcome, name):
    if name in EMPTY_INPUT_ERRORS:
        with pytest.raises(EMPTY_INPUT_ERRORS[name]):
            outcome.result()
    else:
        assert outcome.result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
