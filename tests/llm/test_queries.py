import pytest

from shelfgauge.llm import queries
from tests.support.compare import assert_rows_equal, connect_duckdb, fetch_sql_rows

QUERIES_WITH_SQL = (
    queries.url_verdicts,
    queries.benchmark_overlap,
    queries.near_duplicate_groups,
    queries.archived_pages,
    queries.repeated_passages,
    queries.nearest_vectors,
)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    dataset_path = str(data_dir / "sf0.01")
    expected = fetch_sql_rows(
        connect_duckdb(dataset_path), queries.get_reference_sql(query.__name__)
    )
    result_df = query(spark, dataset_path)
    assert result_df.columns == list(expected[0])
    assert_rows_equal(result_df, expected)
