"""Tests for ingesting JSON log feeds. All log lines, including malformed ones, are synthetic."""

import os
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from laketrail.operators.logs import filter_by_load_time
from laketrail.plans.tables import TableReader
from laketrail.session import settings
from laketrail.sources import folders
from laketrail.sources.feeds import Feed, account_feeds
from laketrail.sources.inputs import FolderInputs
from laketrail.sources.schemas import LOG_TABLE_SCHEMA
from laketrail.sources.warehouse import Warehouse
from laketrail.streaming import growing_files, ingest, jobs, log_loads, redelivery
from tests.building import (
    HOST,
    make_cluster_id,
    to_json_line,
    log_row,
    run,
    table,
    write_tables,
)
from tests.comparing import records, tuples

READ = to_json_line(log_row())
WRITE = to_json_line(log_row("db/t2/part-0.parquet", operation="AppendFile"))
EIGHT_AM = datetime(2023, 6, 7, 8)


def file_path(hour: int) -> str:
    return f"resourceId=/my group/é%20[1]/y=2023/m=06/d=07/h={hour:02}/m=00/PT1H.json"


def write_feed_file(feed: Feed, hour: int, *lines: str) -> Path:
    file = Path(feed.folder, file_path(hour))
    file.parent.mkdir(parents=True)
    file.write_text("\n".join(lines), encoding="utf-8")
    return file


@contextmanager
def failing_moves(monkeypatch, feed: Feed):
    """Make a load fail on its final move, after its quarantined rows have been written."""
    original_move = folders.move

    def fail_log_table_move(spark, folder, target):
        if target.startswith(feed.table.location):
            raise OSError("storage is away")
        original_move(spark, folder, target)

    with monkeypatch.context() as patch:
        patch.setattr(folders, "move", fail_log_table_move)
        yield


def overwrite_preserving_size_and_mtime(file: Path) -> None:
    """Overwrite a file with different records, preserving its size and modification time."""
    original_stat = file.stat()
    file.write_text(('{"uri":"x"}\n' * original_stat.st_size)[: original_stat.st_size])
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture
def feeds(warehouse, tmp_path):
    for name in ("read", "write"):
        (tmp_path / name).mkdir()
    return [
        Feed.into(warehouse, name, str(tmp_path / name)) for name in ("read", "write")
    ]


def test_parses_line_into_string_columns_with_source_metadata(spark, feeds):
    line = '{"statusCode":200,"identity":{"type":"OAuth"},"URI":"x","properties":{"etag":7,"x":1}}'
    file = write_feed_file(feeds[0], 9, line)
    ingest.ingest(spark, feeds)
    (row,) = records(spark.table(feeds[0].table.full_name))
    assert list(row) == [*LOG_TABLE_SCHEMA.names, "load", "load_day", "event_day"]
    assert row.pop("load") and row.pop("load_day") == str(
        row.pop("processing_time").date()
    )
    assert {name: value for name, value in row.pop("properties").items() if value} == {
        "etag": "7"
    }
    assert {name: value for name, value in row.items() if value} == {
        "statusCode": "200",
        "identity": '{"type":"OAuth"}',
        **{"y": "2023", "m": "06", "d": "07", "h": "09", "min": "00"},
        "source_file": f"file:{file}",
        "event_day": "0001-01-01",
    }
    assert spark.table(feeds[1].table.full_name).count() == 0


def test_quarantines_malformed_lines_once_and_skips_blank_lines(spark, feeds):
    bad_lines = dict.fromkeys([READ[:-5], READ * 2, f"[{READ}]"], "not_json_object")
    bad_lines['{"properties":"none"}'] = "bad_properties"
    write_feed_file(feeds[0], 9, READ, "", " \t", *bad_lines, READ)
    for _ in range(2):
        ingest.ingest(spark, feeds)
        assert tuples(ingest.read_quarantined_lines(spark, feeds)) == {
            ("read", file_path(9), line, reason): 1
            for line, reason in bad_lines.items()
        }
        assert tuples(ingest.read_loaded_rows(spark, feeds).select("file_path")) == {
            (file_path(9),): 2
        }


def test_loads_each_file_once_including_late_files_with_old_mtime(spark, feeds):
    write_feed_file(feeds[0], 9, READ, READ)
    first_df = ingest.ingest_and_count(spark, feeds)
    os.utime(
        write_feed_file(feeds[0], 3, READ), (EIGHT_AM.timestamp(), EIGHT_AM.timestamp())
    )
    write_feed_file(feeds[1], 3, WRITE)
    write_feed_file(feeds[1], 4, "no good line")
    second_df = ingest.ingest_and_count(spark, feeds)
    third_df = ingest.ingest_and_count(spark, feeds)
    assert set(tuples(first_df)) == {("read", 1, 2, 2), ("write", 0, 0, 0)}
    assert set(tuples(second_df)) == {("read", 1, 1, 3), ("write", 1, 1, 1)}
    assert set(tuples(third_df)) == {("read", 0, 0, 3), ("write", 0, 0, 1)}


def test_loads_backlog_in_size_limited_batches(spark, feeds):
    for hour in range(3):
        write_feed_file(feeds[0], hour, READ)
    small_batch_feed = replace(feeds[0], bytes_per_batch=len(READ))
    assert tuples(ingest.ingest_and_count(spark, [small_batch_feed])) == {
        ("read", 3, 3, 3): 1
    }
    assert len(folders.list_children(spark, small_batch_feed.table.location)) == 3


def test_running_stream_picks_up_new_files(spark, feeds):
    query = ingest.start_feed(spark, feeds[0], every="100 milliseconds")
    try:
        for hour in (1, 2):
            staging_file = Path(feeds[0].folder, "_arriving")
            staging_file.write_text(READ)
            staging_file.rename(staging_file.with_name(f"{hour}.json"))
            # The first wait may return early if a listing started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert log_loads.register(spark, feeds[0]).count() == hour
    finally:
        query.stop()


def test_retry_after_partial_batch_commit_writes_no_duplicates(
    spark, feeds, monkeypatch
):
    write_feed_file(feeds[0], 9, READ, "broken")
    with failing_moves(monkeypatch, feeds[0]), pytest.raises(StreamingQueryException):
        ingest.ingest(spark, feeds)
    assert folders.list_children(spark, feeds[0].quarantine.location)
    assert spark.streams.active == []
    ingest.ingest(spark, feeds)
    assert ingest.read_loaded_rows(spark, feeds).count() == 1
    assert ingest.read_quarantined_lines(spark, feeds).count() == 1


def test_existing_data_raises_until_moved_to_undated_partition(spark, feeds):
    location = Path(feeds[0].table.location)
    spark.createDataFrame([log_row()], LOG_TABLE_SCHEMA).write.parquet(
        f"{location}/old"
    )
    with pytest.raises(ValueError, match="move old"):
        ingest.ingest(spark, feeds)
    folders.move(
        spark, f"{location}/old", f"{location}/load=old/load_day=any/event_day=any"
    )
    assert jobs.run_access_times_job(spark, feeds, since="2023-06-07").rows.count() == 1


def test_dry_run_writes_no_tables_or_checkpoints(spark, feeds, warehouse):
    write_feed_file(feeds[0], 9, READ, "{}", "broken")
    write_feed_file(feeds[1], 9, "broken")
    assert tuples(ingest.dry_run(spark, feeds)) == {
        ("read", file_path(9), 2, 1, EIGHT_AM, EIGHT_AM): 1
    }
    assert list(Path(warehouse.root).iterdir()) == []


def test_merge_inserts_each_new_request_once(spark, feeds, warehouse, tmp_path):
    write_feed_file(feeds[0], 8, READ, READ, "{}")
    ingest.ingest(spark, feeds)
    feeds.append(Feed.into(warehouse, "read", str(tmp_path / "second account")))
    new_line = to_json_line(log_row(by=2))
    unchanged_file = write_feed_file(feeds[0], 9, new_line, new_line)
    changed_file = write_feed_file(feeds[2], 9, new_line, READ, "{}")
    day = date(2023, 6, 7)
    first_merge = tuples(redelivery.merge_deliveries(spark, feeds))
    assert set(first_merge) == {("read", day, 2, 1, 5, 3), ("read", None, 1, 0, 2, 1)}
    overwrite_preserving_size_and_mtime(unchanged_file)
    second_merge = tuples(redelivery.merge_deliveries(spark, feeds))
    assert set(second_merge) == {("read", day, 3, 0, 0, 3), ("read", None, 1, 0, 0, 1)}
    changed_file.write_text(
        "\n".join([new_line, READ, "{}", to_json_line(log_row(by=3))])
    )
    third_merge = tuples(redelivery.merge_deliveries(spark, feeds))
    assert set(third_merge) == {("read", day, 3, 1, 2, 4), ("read", None, 1, 0, 1, 1)}


def test_preserves_raw_json_text_of_numbers_and_objects(spark, feeds):
    identity = (
        '{ "type" :\t"OAuth", "upn": "\\u00e9\\/é😀 \\"}]", "n": [1.0, {"a": []}] }'
    )
    values = ["1.50", "2e2", "-0", "12345678901234567890.5", "true", "[ ]", identity]
    template = '{"time":"{","identity": @ ,"properties" : {"etag":@},"uri":@}'
    valid_lines = [template.replace("@", value) for value in values]
    bad_lines = [
        '{"uri":1.}',
        '{"uri":{"a":01}}',
        '{"uri":[}}',
        '{"uri":1.5 2}',
        '{"a":"\x01\x01"}',
    ]
    write_feed_file(
        feeds[0],
        9,
        *valid_lines,
        *bad_lines,
        '{"properties":[1.5]}',
        '{"uri":1.5,"uri":null}',
    )
    ingest.ingest(spark, feeds)
    loaded_df = spark.table(feeds[0].table.full_name).select(
        "identity", "properties.etag", "uri"
    )
    assert tuples(loaded_df) == {(value,) * 3: 1 for value in [*values, None]}
    quarantined_rows = tuples(
        ingest.read_quarantined_lines(spark, feeds).select("line_text", "reason")
    )
    assert dict(quarantined_rows.keys()) == {
        **dict.fromkeys(bad_lines, "not_json_object"),
        '{"properties":[1.5]}': "bad_properties",
    }


def test_date_and_load_filters_prune_earlier_partitions(spark, feeds):
    times = [
        None,
        "0001-01-01T00:00:00+01:00",
        "2023-06-06",
        "2023-06-06T23:30:00-01:00",
    ]
    write_feed_file(
        feeds[0],
        9,
        *(to_json_line(log_row(time=t)) for t in [*times, "9999-12-31T23:59:59-01:00"]),
    )
    ingest.ingest(spark, feeds)
    # Corrupt the files that should be pruned so that scanning either one fails.
    data_files = sorted(Path(feeds[0].table.location).rglob("*.parquet"))
    for file in data_files[:2]:
        file.write_bytes(b"broken")
    access_times_df, checks = jobs.run_access_times_job(
        spark, feeds, since="2023-06-07"
    )
    assert checks == [("read", 2, 2)]
    assert tuples(access_times_df.selectExpr("size(access_times)")) == {(2,): 1}
    assert ("read", 0, 0, 5) in tuples(ingest.ingest_and_count(spark, feeds))
    logs_df = ingest.read_log_snapshot(spark, feeds, "read")
    assert filter_by_load_time(logs_df, "9000-01-01", None).count() == 0


def test_lines_appended_to_a_loaded_file_are_loaded_once(spark, feeds, monkeypatch):
    def ingest_and_get_ids():
        growing_files.ingest_growing(spark, feeds)
        ids = tuples(ingest.read_loaded_rows(spark, feeds).select("correlation_id"))
        return sorted(int(correlation_id) for (correlation_id,) in ids.elements())

    def make_lines(*ids):
        return "".join(
            f'{{"correlationId":{correlation_id}}}\n' for correlation_id in ids
        )

    growing_file = write_feed_file(feeds[0], 9, make_lines(*range(30)) + "broken\n\n")
    empty_file = write_feed_file(feeds[1], 9)
    complete_file = write_feed_file(feeds[0], 8, make_lines(99))
    # Use a small partition size so that files are read in multiple splits.
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert ingest_and_get_ids() == [*range(30), 99]
        overwrite_preserving_size_and_mtime(complete_file)
        growing_file.write_text(
            growing_file.read_text() + make_lines(29, 30) + "broken\n"
        )
        with failing_moves(monkeypatch, feeds[0]), pytest.raises(OSError):
            ingest_and_get_ids()
    growing_file.write_text(growing_file.read_text() + make_lines(31))
    empty_file.write_text(make_lines(50))
    assert (
        ingest_and_get_ids() == ingest_and_get_ids() == [*range(30), 29, 30, 31, 50, 99]
    )
    assert ingest.read_quarantined_lines(spark, feeds).count() == 2


@pytest.mark.parametrize("table_format", ["orc", "json"])
def test_planning_job_publishes_tables_in_configured_format(
    spark, tmp_path, table_format
):
    warehouse = Warehouse.temporary(spark, table_format)
    feeds = [
        Feed.into(warehouse, name, str(tmp_path / name)) for name in ("read", "write")
    ]
    subsecond_line = to_json_line(
        log_row("db/t2/part-0.parquet", by=2, time="2023-06-07T08:00:00.1234567Z")
    )
    write_feed_file(feeds[0], 9, READ, subsecond_line)
    write_feed_file(feeds[1], 9, WRITE)
    tables = [
        table(1),
        table(2, table_name="é"),
        table(3, table_name="", Location=None),
    ]
    runs = [run(10, on=1), run(11, on=2)]
    lookup_dir = write_tables(
        tmp_path / "lookups", job_runs=runs, metastore_inventory=tables
    )
    outputs = jobs.PlanTables.of(warehouse)
    plan_df = jobs.run_planning_job(
        spark, feeds, FolderInputs(str(lookup_dir)), outputs
    ).rows
    assert set(tuples(plan_df)) == {
        (1, "db", "t1", 1, 0, None, 0, ()),
        (2, "db", "é", 2, 0, 0, 1, ()),
        (3, "db", "", 0, None, None, None, ("no_storage_location",)),
    }
    mapping_rows = tuples(spark.table(outputs.mapping.full_name))
    assert EIGHT_AM.replace(microsecond=123456) in {row[-1] for row in mapping_rows}
    rerun_df = jobs.run_mapping_job(
        spark, feeds, FolderInputs(str(lookup_dir)), outputs.mapping
    ).rows
    assert tuples(rerun_df) == mapping_rows
    for output in [*outputs, *(feed.table for feed in feeds)]:
        assert output.recorded_format(spark) == table_format
        files = Path(output.location).rglob("part-*")
        assert {file.suffix for file in files} == {f".{table_format}"}


def test_access_times_job_is_idempotent(spark, feeds):
    write_feed_file(
        feeds[0], 9, READ, READ, to_json_line(log_row(time="2023-06-06T23:59:59Z"))
    )
    table_url = f"{HOST}/raw/db/t1"
    for _ in range(2):
        access_times_df, checks = jobs.run_access_times_job(
            spark, feeds, since="2023-06-07"
        )
        assert checks == [("read", 2, 2)]
        assert tuples(
            access_times_df.select("cluster_id", "table_url_prefix", "access_times")
        ) == {(make_cluster_id(1), table_url, (EIGHT_AM,)): 1}


def test_mapping_job_publishes_cumulative_results(spark, feeds, warehouse, tmp_path):
    lookup_dir = write_tables(
        tmp_path / "lookups",
        job_runs=[run(10, on=1), run(11, on=2, cluster_instance=None)],
        metastore_inventory=[table(1), table(2), table(3, Location="dbfs:/mnt/t")],
    )
    output = warehouse.table("job_table_map")
    expected = {}
    for feed, line, row in zip(
        feeds, [READ, WRITE], [(10, 1, "READ", 1), (10, 2, "WRITE", 1)]
    ):
        write_feed_file(feed, 9, line)
        expected[row] = 1
        checks = jobs.run_mapping_job(
            spark, feeds, FolderInputs(str(lookup_dir)), output
        ).checks
        published_df = spark.table(output.full_name)
        assert (
            tuples(published_df.select("job_id", "table_id", "access_mode", "n_events"))
            == expected
        )
        defects = {check.defect for check in checks if check.n_found}
        assert defects == {
            "location_does_not_parse",
            "successful_run_without_cluster_id",
        }


def test_accounts_share_tables_but_not_checkpoints(spark, awkward, warehouse):
    feeds = account_feeds(TableReader(spark, awkward)["monitored_accounts"], warehouse)
    assert (
        len({feed.folder for feed in feeds})
        == len({feed.checkpoint for feed in feeds})
        == 6
    )
    assert {feed.table.name for feed in feeds} == {"read_logs", "write_logs"}
