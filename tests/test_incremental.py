"""Stored results don't depend on the order of arrival, on batches, or on restarts."""

import json
import os
import shutil
import time
from datetime import date, datetime

import pytest

from laketrail.plans import incremental
from laketrail.plans.tables import TableReader
from laketrail.sources.inputs import CatalogInputs
from laketrail.sources.schemas import INPUT_TABLES
from laketrail.sources.stores import RevisedTable
from laketrail.sources.warehouse import Warehouse
from laketrail.streaming.access_store import AccessStore
from laketrail.streaming.live_mapping import LiveMapping
from laketrail.streaming.mapping_store import MappingStore
from laketrail.streaming.runner import finish
from tests.awkward import generate_edge_case_tables
from tests.building import (
    make_cluster_id,
    to_json_line,
    log_row,
    run,
    table,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    records,
    run_concurrently,
    run_named_sql,
    tuples,
)


def run_in_three_batches(spark, report, folder, names=("read_logs", "write_logs")):
    """Stream some awkward tables part by part, losing the record of the second batch's end."""
    tables = generate_edge_case_tables()
    inputs = folder / "inputs"
    streamed = {name: tables.pop(name) for name in names}
    write_tables(inputs, **tables)

    def run_part(part, location):
        write_tables(inputs, **{name: rows[part::3] for name, rows in streamed.items()})
        return report(spark, inputs, str(location))

    def last_commit(parent, names):
        return ["1", ".1.crc"] if parent.endswith("commits") else []

    run_part(0, folder / "store")
    run_part(1, folder / "store")
    crashed = shutil.copytree(folder / "store", folder / "crashed", ignore=last_commit)
    assert not (crashed / "checkpoint/commits/1").exists()
    return run_part(2, crashed)


@pytest.mark.parametrize(
    "report",
    [
        incremental.stream_job_table_map,
        incremental.stream_hourly_table_activity,
        incremental.stream_cluster_sessions,
        incremental.stream_write_read_handoffs,
    ],
)
def test_streams_give_the_result_of_one_batch(spark, awkward, tmp_path, report):
    assert_matches_sql(
        run_in_three_batches(spark, report, tmp_path), report.__name__, awkward
    )


def test_each_new_dependency_is_raised_once(spark, awkward, tmp_path):
    tables = generate_edge_case_tables()
    good_lines = [
        row["line_text"]
        for row in run_named_sql("checked_lines", awkward)
        if row["is_good"]
    ]
    tables |= {"read_logs": map(json.loads, good_lines), "write_logs": []}
    incoming = write_tables(tmp_path / "incoming", **tables)
    shown, known = (
        {tuple(row.values())[:3] for row in run_named_sql("job_table_map", folder)}
        for folder in (incoming, awkward)
    )
    known_jobs = {job_id for job_id, _, _ in known}
    evidence = {
        (row["table_id"], row["uri"])
        for row in run_named_sql("table_access_events", incoming)
    }

    report = incremental.stream_new_dependencies
    alerts = run_in_three_batches(spark, report, tmp_path, ["feed_lines"])
    expected = {(*key, key[0] not in known_jobs): 1 for key in shown - known}
    assert tuples(alerts.drop("evidence_uri")) == expected != {}
    assert set(tuples(alerts.select("table_id", "evidence_uri"))) <= evidence


def test_a_late_access_unites_two_sessions_across_midnight(spark, tmp_path):
    def sessions_after(*times):
        write_tables(
            tmp_path / "inputs", read_logs=[log_row(time=time) for time in times]
        )
        found = incremental.stream_cluster_sessions(
            spark, tmp_path / "inputs", f"{tmp_path}/store"
        )
        return sorted(row["n_reads"] for row in records(found))

    assert sessions_after("2023-06-07 23:20:00", "2023-06-08 00:20:00") == [1, 1]
    assert sessions_after("2023-06-07 23:50:00", "2023-06-08 00:50:00.000001") == [1, 3]


def test_a_late_write_finds_the_reads_of_the_next_24_hours(spark, tmp_path):
    times = {
        2: "2023-06-08 08:00:00",
        3: "2023-06-08 08:00:00.000001",
        4: "2023-06-07 07:59:59",
    }
    reads = [log_row(by=number, time=time) for number, time in times.items()]
    inputs = write_tables(
        tmp_path / "inputs", read_logs=reads, metastore_inventory=[table(1)]
    )
    assert not records(
        incremental.stream_write_read_handoffs(spark, inputs, f"{tmp_path}/store")
    )
    write_tables(
        inputs, write_logs=[log_row(time="2023-06-07 08:00:00", operation="AppendFile")]
    )
    assert tuples(
        incremental.stream_write_read_handoffs(spark, inputs, f"{tmp_path}/store")
    ) == {(1, make_cluster_id(1), make_cluster_id(2), 1, datetime(2023, 6, 8, 8)): 1}


def test_the_stored_mapping_survives_interrupted_and_repeated_loads(
    spark, awkward, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("storage is away")

    store = MappingStore(spark, str(tmp_path))
    lineage = TableReader(spark, awkward).lineage
    store.catch_up(*lineage, "2023-06-14")
    for until in ("2023-06-15", "2023-06-18"):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(RevisedTable, "revise", fail)
            store.catch_up(*lineage, until)
    for until in ("2023-06-18", "2023-06-14", None, None):
        store.catch_up(*lineage, until)
    assert_matches_sql(store.read(), "job_table_map_upsert", awkward)


def test_a_backfill_rewrites_only_the_dates_it_touches(spark, tmp_path):
    early = [log_row(time=time) for time in ("2023-06-06", "2023-06-07", None)]
    late = [
        log_row(time=time, processing_time=datetime(2023, 6, 14))
        for time in ("2023-06-07", "2023-06-08", None)
    ]
    inputs = write_tables(tmp_path / "inputs", read_logs=early + late)
    store = AccessStore(spark, f"{tmp_path}/store")
    logs = TableReader(spark, inputs).logs
    store.backfill(logs, until="2023-06-14")
    untouched = store.read([date(2023, 6, 6)]).inputFiles()
    assert set(tuples(store.backfill_and_report(logs, "2023-06-14"))) == {
        (date(2023, 6, 6), 1, 1, "untouched"),
        (date(2023, 6, 7), 1, 2, "replaced"),
        (date(2023, 6, 8), 0, 1, "new"),
        (None, 1, 2, "replaced"),
    }
    store.backfill(logs, since="2023-06-14")
    assert store.read([date(2023, 6, 6)]).inputFiles() == untouched != []
    assert_matches_sql(
        store.read().drop("processing_time", "event_date"), "parsed_access", inputs
    )


def test_a_load_retried_with_other_bounds_counts_nothing_twice(
    spark, tmp_path, monkeypatch
):
    rows = [log_row(processing_time=datetime(2023, 6, day)) for day in (13, 15, 17)]
    lookups = {"job_runs": [run(10, on=1)], "metastore_inventory": [table(1)]}
    lineage = TableReader(
        spark, write_tables(tmp_path / "inputs", read_logs=rows, **lookups)
    ).lineage
    store = MappingStore(spark, f"{tmp_path}/store")
    store.catch_up(*lineage, "2023-06-14")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(RevisedTable, "revise")
        store.catch_up(*lineage, "2023-06-18")
    for until in ("2023-06-16", "2023-06-18"):
        store.catch_up(*lineage, until)
    assert tuples(store.read().select("n_events", "n_clusters", "last_load")) == {
        (3, 1, 3): 1
    }


@pytest.mark.parametrize("in_catalog", [False, True])
def test_a_file_with_an_old_date_is_streamed_like_any_other(
    spark, tmp_path, in_catalog
):
    def arriving(number):
        new_use = {
            "feed": "read",
            "line_text": to_json_line(log_row(f"db/t{number + 1}/part-0.parquet")),
        }
        return {"read_logs": [log_row(by=number)], "feed_lines": [new_use]}

    runs = [run(10, on=1), run(11, on=2)]
    tables = map(table, (1, 2, 3))
    source = inputs = tmp_path / "inputs"
    write_tables(inputs, job_runs=runs, metastore_inventory=tables, **arriving(1))
    if in_catalog:
        source = CatalogInputs(Warehouse.temporary(spark).schema)
        for name in INPUT_TABLES:
            columns = TableReader(spark, inputs)[name].schema
            folder = f"{inputs}/{name}.parquet"
            spark.catalog.createTable(
                f"{source.schema}.{name}", folder, "parquet", columns
            )

    def rows_of(name):
        return records(
            getattr(incremental, f"stream_{name}")(spark, source, f"{tmp_path}/{name}")
        )

    expected = {
        "job_table_map": 2,
        "hourly_table_activity": 2,
        "cluster_sessions": 3,
        "write_read_handoffs": 2,
        "new_dependencies": 2,
    }
    assert not any(
        future.exception() for future in run_concurrently(rows_of, expected).values()
    )
    earlier = set(inputs.rglob("*"))
    month_ago = time.time() - 30 * 86400
    write = log_row(by=3, time="2023-06-07T07:00:00Z", operation="AppendFile")
    for file in (
        set(write_tables(inputs, write_logs=[write], **arriving(2)).rglob("*"))
        - earlier
    ):
        os.utime(file, (month_ago, month_ago))
    found = run_concurrently(rows_of, expected)
    assert {name: len(future.result()) for name, future in found.items()} == expected


def test_times_beyond_the_years_1_to_9999_pass_through_every_batch(spark, tmp_path):
    times = ["0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59-01:00"]
    inputs = write_tables(tmp_path / "inputs", metastore_inventory=[table(1)])
    totals = {
        incremental.stream_hourly_table_activity: ("sum(n_reads + n_writes)", 4),
        incremental.stream_cluster_sessions: ("count(*)", 4),
        incremental.stream_write_read_handoffs: ("count(*)", 2),
        incremental.parsed_access_backfill: ("sum(rows_after)", 4),
    }

    def total(report):
        rows = report(spark, inputs, f"{tmp_path}/{report.__name__}")
        return totals[report][0], rows.selectExpr(totals[report][0]).first()[0]

    for name, operation, day in [
        ("write_logs", "AppendFile", 8),
        ("read_logs", "ReadFile", 15),
    ]:
        fields = {"operation": operation, "processing_time": datetime(2023, 6, day)}
        rows = [
            log_row(by=day + i, time=moment, **fields) for i, moment in enumerate(times)
        ]
        write_tables(inputs, **{name: rows})
        found = {
            report: future.result()
            for report, future in run_concurrently(total, totals).items()
        }
    assert found == totals


def test_the_live_mapping_remembers_a_request_once_for_all_its_jobs(spark, tmp_path):
    runs = [*(run(job, on=1) for job in range(100)), run(0, on=2), run(100, on=2)]
    inputs = write_tables(
        tmp_path / "inputs", job_runs=runs, metastore_inventory=[table(1)]
    )
    mapping = LiveMapping(spark, f"{tmp_path}/store")
    for by, ids in [(1, range(1000)), (2, range(990, 1005))]:
        write_tables(
            inputs, read_logs=[log_row(by=by, correlationId=str(i)) for i in ids]
        )
        tables = TableReader(spark, inputs)
        finish(
            [query := mapping.start(tables.log_stream(), tables.runs, tables.inventory)]
        )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1005
    counts = dict(tuples(mapping.read().select("job_id", "n_requests")).keys())
    assert counts == dict.fromkeys(range(100), 1000) | {0: 1005, 100: 15}


def test_an_id_that_very_many_clusters_reuse_counts_once_for_each_job(spark, tmp_path):
    runs = [run(10, on=0), run(10, on=20_000), run(11, on=1), run(12, on=20_000)]
    inputs = write_tables(
        tmp_path / "inputs", job_runs=runs, metastore_inventory=[table(1)]
    )
    for numbers in (range(20_000), [1, 20_000]):
        write_tables(
            inputs, read_logs=[log_row(by=by, correlationId="0") for by in numbers]
        )
        mapping = incremental.stream_job_table_map(spark, inputs, f"{tmp_path}/store")
    assert tuples(mapping.select("job_id", "n_requests")) == {
        (job, 1): 1 for job in (10, 11, 12)
    }
