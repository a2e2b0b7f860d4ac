"""Cross-check every query expressible in SQL against its reference SQL in DuckDB.

Checks run on sample tables, edge-case tables with broadcast joins disabled, and empty tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gridrisk.queries.catalog import get_all_queries
from gridrisk.queries.crosscheck import get_crosscheck_sql, has_crosscheck
from tests.awkward import write_tables
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, connect_duckdb

QUERIES = get_all_queries()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def running(request, spark, medium_data, tmp_path_factory):
    """Submit the selected queries to a thread pool, since one small job leaves most cores idle."""
    session, data_dir = spark.newSession(), medium_data
    if request.param != "sample":
        tmp_dir = tmp_path_factory.mktemp(request.param)
        write_tables(tmp_dir, empty=request.param == "empty")
        data_dir = str(tmp_dir)
    if request.param == "awkward":
        for key, value in (
            LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "3"}
        ).items():
            session.conf.set(key, value)

    def run_query(name):
        return QUERIES[name](session, data_dir).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    query_names = [
        params["name"]
        for params in selected_params
        if params["running"] == request.param
    ]
    pool = ThreadPoolExecutor(4)
    yield data_dir, {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_crosscheck(name)])
def test_query_matches_reference_sql(running, name):
    data_dir, futures = running
    expected = connect_duckdb(data_dir).sql(get_crosscheck_sql(name)).to_arrow_table()
    assert_same_rows(futures[name].result(), expected)
