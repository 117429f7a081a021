"""Tests that compare catalog queries with their DuckDB reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_sql
from wakeline import scratch
from wakeline.queries import (
    dashboard_sql,
    feed_sql,
    live_sql,
    loads_sql,
    movement_sql,
    places_sql,
    quality_sql,
)
from wakeline.queries.catalog import all_queries

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        feed_sql,
        loads_sql,
        dashboard_sql,
        quality_sql,
        movement_sql,
        places_sql,
        live_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected queries, run concurrently because one small query leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)

    def submit_query(name: str, tables: str) -> Future:
        data_dir = request.getfixturevalue(tables)
        return pool.submit(lambda: QUERIES[name](spark, data_dir).toArrow())

    yield {
        (case["name"], case["tables"]): submit_query(**case) for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, request, name, tables):
    expected = run_sql(SQL_STATEMENTS[name], request.getfixturevalue(tables))
    assert expected.num_rows or tables != "awkward_data"
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_STATEMENTS.keys()))
def test_query_without_reference_sql_handles_edge_case_and_empty_tables(
    spark, awkward_data, empty_data, name
):
    result_df = QUERIES[name](spark, awkward_data)
    empty_result_df = QUERIES[name](spark, empty_data)
    assert result_df.toArrow().num_rows > 0
    assert empty_result_df.collect() == []
    assert empty_result_df.dtypes == result_df.dtypes


@pytest.mark.parametrize(
    "name", ["ingest_csv_files", "stream_ingest_folder", "stream_density_grid"]
)
def test_jobs_run_on_shared_file_system_without_local_mount(
    spark, awkward_data, tmp_path, monkeypatch, name
):
    cluster = name.replace("_", "-")
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{cluster}.link./shared", tmp_path.as_uri()
    )
    monkeypatch.setattr(scratch, "shared_root", lambda _: f"viewfs://{cluster}/shared")
    assert_same_rows(
        QUERIES[name](spark, awkward_data), run_sql(SQL_STATEMENTS[name], awkward_data)
    )
