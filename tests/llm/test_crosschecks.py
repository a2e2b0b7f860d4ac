import pytest

from gridrisk.llm import crosscheck, queries
from tests.support import assert_same_rows, connect_duckdb


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_duplicates, crosscheck.EXACT_DEDUP_SQL),
        (queries.benchmark_overlap, crosscheck.BENCHMARK_OVERLAP_SQL),
        (queries.deduplicated_lines, crosscheck.LINE_DEDUP_SQL),
    ],
    ids=["exact_duplicates", "benchmark_overlap", "deduplicated_lines"],
)
def test_query_matches_duckdb_reference(spark, medium_data, query, sql):
    expected = connect_duckdb(medium_data).sql(sql).to_arrow_table()
    assert_same_rows(query(spark, medium_data).toArrow(), expected)
