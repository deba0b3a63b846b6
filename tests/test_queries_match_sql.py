"""Check that each query expressible in SQL matches the result of its reference SQL in DuckDB."""

import pytest

from offerlake.queries.expected import load_expected_sql
from tests.support import (
    assert_same_rows,
    parametrize_queries,
    large_input_paths,
    run_duckdb,
    submit_selected_queries,
)

EXPECTED_SQL = load_expected_sql()

SORTED_QUERIES = [
    name for name in EXPECTED_SQL if name.startswith(("offers_by_", "distinct_"))
]
SORTED_QUERIES += ["preview_offers", "technology_levels"]

# Queries whose execution plans depend on input size.
SIZE_ADAPTIVE_QUERIES = [
    "facet_values",
    "frequent_stacks",
    "multi_location_offers",
    "offer_history",
    "offer_identity_clusters",
    "remove_older_duplicates",
    "salary_changes",
    "salary_outliers",
    "salary_percentiles",
    "technology_monthly_trend",
    "technology_spellings",
    "upsert_outcomes",
    "write_links",
]


@pytest.fixture(scope="module")
def split_results(request, spark, data_dir) -> dict:
    with large_input_paths(spark):
        return submit_selected_queries(request, spark, data_dir)


@parametrize_queries(*SIZE_ADAPTIVE_QUERIES)
def test_query_matches_reference_sql_when_hot_keys_are_split(
    split_results, data_dir, name
):
    assert_same_rows(
        split_results[name].result(), run_duckdb(data_dir, EXPECTED_SQL[name])
    )
