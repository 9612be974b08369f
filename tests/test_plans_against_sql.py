"""Compare every query that has a SQL equivalent with the DuckDB result."""

import pytest

from adweir.plans import (
    audits_sql,
    cleaning_sql,
    insights_sql,
    raw_sql,
    reports_sql,
    serving_sql,
    streams_sql,
)
from adweir.plans.catalog import all_queries
from tests.support import assert_same_rows, run_sql

MODULES = (
    raw_sql,
    cleaning_sql,
    reports_sql,
    audits_sql,
    streams_sql,
    serving_sql,
    insights_sql,
)
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in MODULES
    for name in all_queries()
    if hasattr(module, name.upper())
}

# These queries round means to four decimal places, and ties may round in either direction.
ROUNDED_MEAN_QUERIES = ("campaign_summary", "top_campaigns")


@pytest.mark.parametrize("query", [all_queries()[name] for name in STATEMENTS])
def test_query_matches_reference_sql(query, data_dir, result):
    expected = run_sql(data_dir, STATEMENTS[query.__name__])

    assert expected
    assert result.column_names == list(expected[0])
    assert_same_rows(
        result, expected, 1.001e-4 if query.__name__ in ROUNDED_MEAN_QUERIES else 1e-9
    )
