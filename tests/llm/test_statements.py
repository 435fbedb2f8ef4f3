"""Test that queries expressible in SQL return the same results as their reference SQL."""

import pytest

from riskwatch.llm import queries
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copy_report,
        queries.near_duplicate_report,
        queries.repeated_passage_report,
    ],
)
def test_query_matches_reference_sql(spark, small_tables, query):
    expected = run_sql(queries.read_query_sql(query.__name__), small_tables)
    actual = query(spark, small_tables).toArrow()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
