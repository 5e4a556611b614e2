"""Parity tests between Spark jobs and their reference SQL, where it exists, on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from monthbook.cli import discover_jobs
from monthbook.statements import render_statement, list_statement_names
from tests.support import to_multiset, connect_duckdb

JOBS = {
    name: job for name, job in discover_jobs().items() if name in list_statement_names()
}

# Map DuckDB type names to Spark type names where they differ.
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def results(request, spark):
    """Yield futures of Spark and SQL results by selected job. Small jobs mostly wait, so they run concurrently."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")

    def run_job_and_sql(name: str):
        actual_df = JOBS[name](spark, data_dir)
        with connect_duckdb(data_dir) as connection:
            expected = connection.sql(render_statement(name))
            types = [
                SPARK_TYPES.get(str(dtype), str(dtype).lower())
                for dtype in expected.types
            ]
            return (actual_df.dtypes, to_multiset(actual_df)), (
                list(zip(expected.columns, types)),
                to_multiset(_unwrap_single_values(expected.fetchall())),
            )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            case["name"]: pool.submit(run_job_and_sql, case["name"])
            for case in cases
            if case["results"] == request.param
        }
        pool.shutdown(cancel_futures=True)


def _unwrap_single_values(rows: list[tuple]) -> list:
    return [row if len(row) > 1 else row[0] for row in rows]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(results, name):
    (actual_schema, actual_rows), (expected_schema, expected_rows) = results[
        name
    ].result()
    assert actual_schema == expected_schema
    assert (list(actual_rows - expected_rows), list(expected_rows - actual_rows)) == (
        [],
        [],
    )
