"""Tests for the job-to-table mapping, using a dataset small enough to verify by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from laketrail.operators import logs as log_operators
from laketrail.operators.mapping import job_cluster_usage
from laketrail.plans import logs, mapping, upgrade
from laketrail.plans.tables import TableReader
from laketrail.session import settings
from laketrail.sources.inputs import CatalogInputs, FolderInputs
from laketrail.sources.warehouse import Warehouse
from tests.building import make_cluster_id, log_row, run, table, write_tables
from tests.comparing import multiset, run_named_sql, tuples

EIGHT = datetime(2023, 6, 7, 8)
NINE = datetime(2023, 6, 7, 9)

TABLES = {
    "read_logs": [
        log_row("db/t1/part-0.parquet", by=1),
        log_row("db/t1/dt=1/part-1.parquet", by=2, time="2023-06-07T09:00:00Z"),
        log_row("db/t1/part-0.parquet", by=3),
        log_row("db/t2/part-0.parquet", by=1, operation="GetPathStatus"),
        log_row("db/unknown/part-0.parquet", by=1),
    ],
    "write_logs": [
        log_row("db/t2/_delta_log/0.json", by=1, time="never", operation="AppendFile")
    ],
    "job_runs": [
        run(10, on=1),
        run(10, on=2),
        run(11, on=3, result="FAILED"),
        run(None, on=3),
    ],
    "metastore_inventory": [table(1), table(2, "db/t2/"), table(3, Location=None)],
}
EXPECTED_MAPPING = {
    (10, 1, "READ", "db", "t1", 2, 2, EIGHT, NINE): 1,
    (10, 2, "WRITE", "db", "t2", 1, 1, None, None): 1,
}


@pytest.fixture
def example(tmp_path):
    return write_tables(tmp_path / "example", **TABLES)


def test_maps_jobs_to_tables_via_clusters_of_successful_runs(spark, example):
    assert tuples(mapping.job_table_map(spark, example)) == EXPECTED_MAPPING


def test_rerun_overwrites_table_and_duplicates_change_only_event_counts(spark, example):
    output = Warehouse.temporary(spark).table("job_table_map")
    assert tuples(mapping.job_table_map(spark, example, output)) == EXPECTED_MAPPING
    write_tables(example, read_logs=TABLES["read_logs"], job_runs=TABLES["job_runs"])
    mapping.job_table_map(spark, example, output)
    assert tuples(spark.table(output.full_name)) == {
        (10, 1, "READ", "db", "t1", 4, 2, EIGHT, NINE): 1,
        (10, 2, "WRITE", "db", "t2", 1, 1, None, None): 1,
    }


def test_planning_reports_use_a_published_mapping_instead_of_the_logs(
    spark, example, tmp_path
):
    output = Warehouse.temporary(spark).table("job_table_map")
    mapping.job_table_map(spark, example, output)
    source = FolderInputs(
        str(tmp_path / "no tables here"), mapping_table=output.full_name
    )
    assert tuples(upgrade.table_edges(spark, source)) == {(1, 2, 1): 1}


def test_catalog_inputs_support_custom_table_names(spark, example):
    schema = Warehouse.temporary(spark).schema
    table_names = {name: f"{schema}.{name}" for name in TABLES} | {
        "job_runs": f"{schema}.runs"
    }
    for name, full_name in table_names.items():
        folder = str(example / f"{name}.parquet")
        spark.catalog.createTable(
            full_name, folder, "parquet", TableReader(spark, example)[name].schema
        )
    source = CatalogInputs(schema, {"job_runs": table_names["job_runs"]})
    assert tuples(mapping.job_table_map(spark, source)) == EXPECTED_MAPPING


def test_access_mode_mapping_is_configurable(spark, example):
    access_df = log_operators.parsed_access(
        TableReader(spark, example).logs,
        "table_path",
        "access_mode",
        modes={"GetPathStatus": "READ"},
    )
    assert tuples(access_df) == {("db/t2", "READ"): 1}


def test_plan_pushes_down_filters_prunes_columns_and_parses_uri_once(
    spark, example, capsys
):
    TableReader(spark, example).mapping().explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("PushedFilters: [In(operationName, [AppendFile,ReadFile])]") == 2
    assert (
        plan.count("properties:struct<clientRequestId:string,userAgentHeader:string>")
        == 2
    )
    assert plan.count("://([^./?#]*)") == 1


def test_start_date_pushdown_handles_timezone_offsets(spark, tmp_path, capsys):
    times = ["2023-06-06T07:00:00-17:00", " 2023-06-07", "2023-06-07T01:00:00+02:00"]
    write_tables(
        tmp_path, read_logs=[log_row(by=n, time=time) for n, time in enumerate(times)]
    )
    recent_df = logs.cluster_id_check(spark, tmp_path, since="2023-06-07")
    assert tuples(recent_df.select("cluster_id")) == {
        (make_cluster_id(0),): 1,
        (make_cluster_id(1),): 1,
    }
    recent_df.explain("formatted")
    assert "GreaterThanOrEqual(time,2023-06-06)" in capsys.readouterr().out


def test_preview_returns_100_rows_from_parsed_reads(spark, awkward):
    preview = tuples(logs.parsed_read_preview(spark, awkward))
    assert preview.total() == 100
    assert preview <= multiset(run_named_sql("parsed_reads", awkward))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_cluster_with_many_jobs_and_tables_is_spread_across_partitions(
    spark, tmp_path, broadcast_limit
):
    n = 1500
    reads = [log_row(f"db/t{table_id}/part-0.parquet") for table_id in range(n)]
    runs = [*(run(job, on=1) for job in range(n)), run(n, on=2)]
    tables = {"job_runs": runs, "metastore_inventory": map(table, range(n))}
    write_tables(tmp_path, read_logs=[*reads, log_row(by=2)], **tables)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        usage_df = job_cluster_usage(*TableReader(spark, tmp_path).lineage)
        partition_sizes = [
            size for _, size in tuples(usage_df.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == n * n + 1 > 3 * max(partition_sizes)
    assert not [file for file in usage_df.inputFiles() if "_logs" in file]


def test_inventory_job_map_requires_only_location_and_preserves_columns(spark, example):
    def map_inventory(rows, schema):
        inventory_df = spark.createDataFrame(rows, schema)
        return mapping.inventory_job_map(spark, example, inventory_df, output)

    output = Warehouse.temporary(spark).table("dump_map")
    location = table(1)["Location"]
    expected_usage = (10, "READ", "lake", "raw", "db/t1", 2)
    assert tuples(
        map_inventory([(location,), (location,), (None,)], "Location string")
    ) == {(*expected_usage, location): 2}
    wide_df = map_inventory(
        [(7, location, ["b", "a"])], "Job_Id int, Location string, `a.b` array<string>"
    )
    assert wide_df.columns[6:] == ["inventory_Job_Id", "location", "a.b"]
    assert tuples(wide_df) == {(*expected_usage, 7, location, ("b", "a")): 1}
