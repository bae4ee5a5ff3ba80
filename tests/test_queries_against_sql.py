"""Check every query that has a SQL equivalent against its DuckDB reference statement."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from chartwatch.queries import datasets, messages, scores
from chartwatch.queries.catalog import all_queries
from tests.compare import assert_matches_sql, fetch_sql_rows

SHARED_STATEMENTS = {
    "pair_series_labels": datasets.EXAMPLES_SQL,
    "import_numbered_files": datasets.EXAMPLES_SQL,
    "publish_series": messages.PUBLISHED_MESSAGES_SQL,
    "write_topic_stream": messages.PUBLISHED_MESSAGES_SQL,
    "classify_sql": scores.CLASSIFIED_FEED_SQL,
}
STATEMENTS = SHARED_STATEMENTS | {
    name: statement
    for name, query in all_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def compare(spark, data_dir: str, name: str) -> None:
    assert_matches_sql(all_queries()[name](spark, data_dir), data_dir, STATEMENTS[name])


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def comparisons(spark, request):
    """Run the selected comparisons on one dataset concurrently, as each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    query_names = {test.callspec.params["name"] for test in selected_tests}
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(compare, spark, data_dir, name)
            for name in sorted(query_names)
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_reference_sql_returns_rows_for_edge_case_tables(odd_dir, name):
    assert fetch_sql_rows(odd_dir, STATEMENTS[name])


@pytest.mark.parametrize(
    "name",
    [
        "audit_numbered_files",
        "evaluate_corpora",
        "export_series_csv",
        "merge_refetched_corpora",
        "stream_import_files",
    ],
)
def test_query_matches_reference_sql_with_auto_broadcast_disabled(
    spark, odd_dir, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    compare(spark, odd_dir, name)
