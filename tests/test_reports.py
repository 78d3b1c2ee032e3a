"""Tests comparing every report that has an exact result with its reference SQL query."""

from concurrent.futures import Future
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from laketrail.plans import get_reports
from laketrail.session import settings
from laketrail.sources.scratch import materialize
from tests.building import write_tables
from tests.comparing import STATEMENTS, assert_matches_sql, records, run_concurrently

REPORTS = get_reports()
EXACT_REPORTS = [name for name in REPORTS if name in STATEMENTS]
PARAMETERS = {"job_table_map_upsert": {"load_ends": ["2023-06-14", "2023-06-18"]}}
SLOW_OPERATORS = ["EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def assert_no_slow_operators(df) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.fixture(scope="module", autouse=True)
def checking_stored_stages():
    """Also check every intermediate DataFrame that a report writes for slow operators."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_no_slow_operators(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


def check_report(spark, folder, name) -> int:
    """Check a report's plan and, if it has a reference query, its rows. Return the row count."""
    report_df = REPORTS[name](spark, folder, **PARAMETERS.get(name, {}))
    assert_no_slow_operators(report_df)
    return (
        assert_matches_sql(report_df, name, folder)
        if name in EXACT_REPORTS
        else len(records(report_df))
    )


def submit_selected_report_checks(request, spark, folder) -> dict[str, Future]:
    """Run ``check_report`` concurrently for each selected test that uses the calling fixture."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    report_names = [test.callspec.params["name"] for test in tests]
    return run_concurrently(partial(check_report, spark, folder), report_names)


@pytest.fixture(scope="module")
def on_sample(request, spark, sample):
    return submit_selected_report_checks(request, spark, sample)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return submit_selected_report_checks(request, spark, awkward)


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    return submit_selected_report_checks(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", EXACT_REPORTS)
def test_sample_tables(on_sample, name):
    assert on_sample[name].result() > 0


@pytest.mark.parametrize("name", EXACT_REPORTS)
def test_edge_case_tables_without_broadcasts(on_awkward, name):
    assert on_awkward[name].result() > 0


@pytest.mark.parametrize("name", REPORTS)
def test_empty_tables(on_empty, name):
    expected_row_counts = {"lookup_table_checks": 4, "storage_traffic_rollup": 1}
    assert on_empty[name].result() == expected_row_counts.get(name, 0)


def test_detects_slow_operator_in_materialized_stage(spark):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
