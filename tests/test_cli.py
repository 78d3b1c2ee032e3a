"""Test the CLI end to end, from argument parsing to written output."""

import pytest

from laketrail.cli import main
from laketrail.plans import get_reports
from tests.building import to_json_line, log_row, run, table, write_tables
from tests.comparing import tuples


def test_list_describes_every_report(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(get_reports())


def test_report_accepts_parameters(spark, awkward, tmp_path):
    output = f"{tmp_path}/preview"
    main(
        f"report parsed_read_preview --folder {awkward} --set n_rows=7 --output {output}".split()
    )
    assert spark.read.parquet(output).count() == 7


def test_report_requires_folder_or_schema(spark):
    with pytest.raises(SystemExit, match="--folder or --schema"):
        main(["report", "job_table_map"])


def test_ad_hoc_sql_can_call_parsing_functions(spark, tmp_path):
    inputs = write_tables(tmp_path / "inputs", read_logs=[log_row()])
    query = "SELECT parse_table_path(uri) AS path FROM read_logs"
    main(
        [
            "sql",
            query,
            *f"--folder {inputs} --output {tmp_path}/paths --format orc".split(),
        ]
    )
    assert tuples(spark.read.orc(f"{tmp_path}/paths")) == {("db/t1",): 1}


def test_feed_urls_default_to_public_cloud_endpoint(spark, tmp_path):
    account = dict.fromkeys(
        "account_name subscription_id resource_group log_account".split(), "a"
    )
    inputs = write_tables(tmp_path / "inputs", monitored_accounts=[account])
    main(f"report feed_coverage --folder {inputs} --output {tmp_path}/feeds".split())
    feed_urls = tuples(spark.read.parquet(f"{tmp_path}/feeds").select("feed_url"))
    assert ["@a.dfs.core.windows.net/" in url for (url,) in feed_urls] == [True, True]


def test_pipeline_ingests_feeds_publishes_mapping_and_runs_reports(
    spark, tmp_path, capsys
):
    rows = {"read": log_row(), "write": log_row("db/t2/f.csv", operation="AppendFile")}
    for feed, row in rows.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "PT1H.json").write_text(to_json_line(row))
    lookups = tmp_path / "lookups"
    write_tables(
        lookups, job_runs=[run(10, on=1)], metastore_inventory=[table(1), table(2)]
    )
    feed_args = f"--read-feed {tmp_path}/read --write-feed {tmp_path}/write"
    feed_args += f" --warehouse cli {tmp_path}/warehouse"
    mapping_args = "--schema cli --mapping cli.job_table_map"

    main(f"ingest {feed_args} --mode dry-run".split())
    assert "PT1H.json" in capsys.readouterr().out
    main(f"map {feed_args} --folder {lookups}".split())
    main(
        f"access-times {feed_args} --since 2023-06-01 --output {tmp_path}/times".split()
    )
    main(f"report table_edges {mapping_args} --output {tmp_path}/edges".split())
    main(
        f"report stream_cluster_sessions --schema cli --output {tmp_path}/sessions".split()
    )

    assert spark.read.parquet(f"{tmp_path}/times").count() == 2
    assert tuples(spark.read.parquet(f"{tmp_path}/edges")) == {(1, 2, 1): 1}
    sessions_df = spark.read.parquet(f"{tmp_path}/sessions")
    assert tuples(sessions_df.select("n_reads", "n_writes")) == {(1, 1): 1}
