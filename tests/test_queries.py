"""Run every query on generated, edge-case and empty tables, and compare with its expected SQL if defined."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from unittest import mock

import pytest

from lensmill.catalog import QUERIES, requires_output_dir
from lensmill.expected_sql import load_expected_sql
from tests.awkward_tables import edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    write_table,
)

# These operators serialize rows to Python workers or evaluate a Cartesian product.
FORBIDDEN_OPERATORS = ("Python", "CartesianProduct", "BroadcastNestedLoopJoin")


# These queries evaluate each record once, against the history or lookup table as of its arrival,
# so that table must stay static between runs.
STATIC_TABLES = {
    "rejected_jobs_recovery": "labs",
    "stream_view_lookup": "master_jobs",
    "unusual_prescription_scores": "master_jobs",
    "view_upsert_increment": "master_jobs",
}


def assert_no_forbidden_operators(df) -> None:
    plan = physical_plan(df)
    assert [operator for operator in FORBIDDEN_OPERATORS if operator in plan] == []


@contextmanager
def checking_writes(spark):
    """Make every batch or streaming write fail if its plan contains a forbidden operator."""
    dataframe_class = type(spark.range(0))

    def with_plan_check(writer: property) -> property:
        return property(lambda df: assert_no_forbidden_operators(df) or writer.fget(df))

    writers = {
        name: with_plan_check(getattr(dataframe_class, name))
        for name in ("write", "writeStream")
    }
    with mock.patch.multiple(dataframe_class, **writers):
        yield


def is_in_initial_load(table: str, row_index: int, row: tuple) -> bool:
    """Return whether a row belongs to the initial load.

    The remaining rows add a new file to existing directories, runs whose names sort earlier,
    and more rows for an existing run.
    """
    if table == "landing_lines":
        return row[0] != "20240409_124801" and row[1] != "part-00001"
    if table == "master_jobs":
        return row[-1] > "20240409" or (
            row[-1] == "20240408_060000" and row_index % 2 == 0
        )
    if table in ("raw_messages", "job_messages"):
        return row[-1].hour < 14 and row_index % 3 > 0
    return row_index % 2 == 0


@contextmanager
def run_ahead(request, test, run):
    """Submit ``run`` for every query selected for ``test`` and yield the futures by query name.

    Each query uses few cores, so they run concurrently.
    """
    cases = (
        item
        for item in request.session.items
        if getattr(item, "function", None) is test
    )
    names = dict.fromkeys(case.callspec.params["name"] for case in cases)
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {name: pool.submit(run, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module", params=["generated_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir, awkward_dir):
    def run_query(name: str):
        result_df = QUERIES[name](spark, data_dir)
        assert_no_forbidden_operators(result_df)
        return result_df.toArrow()

    write_checks = checking_writes(spark) if data_dir == awkward_dir else nullcontext()
    with write_checks, run_ahead(request, test_query, run_query) as futures:
        yield futures


@pytest.fixture(scope="module")
def results_of_reruns(request, spark, tmp_path_factory):
    """Yield futures for each query's results after an incremental load and after a rerun with no new data."""
    root = tmp_path_factory.mktemp("reruns")
    tables = edge_case_tables()

    def run_incrementally(name: str):
        query_dir, run_results = root / name, []
        query_dir.mkdir()
        for is_initial in (True, False, None):
            for table, rows in tables.items() if is_initial is not None else ():
                is_static = STATIC_TABLES.get(name) == table
                batch = [
                    row
                    for i, row in enumerate(rows)
                    if (is_static or is_in_initial_load(table, i, row)) == is_initial
                ]
                write_table(query_dir, table, batch)
            run_results.append(
                QUERIES[name](
                    spark, str(query_dir), str(query_dir / "output")
                ).toArrow()
            )
        assert (query_dir / "output").is_dir()
        return run_results[1:]

    with run_ahead(
        request,
        test_running_again_in_the_same_folder_equals_a_fresh_run,
        run_incrementally,
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_query(results, data_dir, name):
    result = results[name].result()
    if name in load_expected_sql():
        assert_matches_sql(result, name, data_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if requires_output_dir(name)]
)
def test_running_again_in_the_same_folder_equals_a_fresh_run(
    spark, awkward_dir, results_of_reruns, name
):
    incremental_result, rerun_result = results_of_reruns[name].result()
    assert_same_rows(rerun_result, incremental_result)
    if name in load_expected_sql():
        assert_matches_sql(incremental_result, name, awkward_dir)
    else:
        assert_same_rows(
            incremental_result, QUERIES[name](spark, awkward_dir).toArrow()
        )


def test_write_with_forbidden_operator_fails(spark):
    with checking_writes(spark), pytest.raises(AssertionError):
        spark.range(2).crossJoin(spark.range(2)).write.format("noop").mode(
            "append"
        ).save()


def test_every_expected_sql_statement_has_a_query():
    assert load_expected_sql().keys() <= QUERIES.keys()


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
