"""Test that sketch-based reports stay within their error bounds."""

from bisect import bisect_left, bisect_right
from random import Random

import pytest

from laketrail.plans import logs, table_usage
from tests.building import log_row, table, write_tables
from tests.comparing import STATEMENTS, records, run_sql


@pytest.fixture(scope="module")
def busy(tmp_path_factory):
    """Write logs with too many distinct files, clusters and durations for sketches to be exact."""
    rng = Random(17)
    file_names = [f"part-{i}" for i in range(40_000)]
    file_names += [
        f"part-hot{n_reads}"
        for n_reads in (200, 260, 600, 20_000)
        for _ in range(n_reads)
    ]
    rng.shuffle(file_names)
    reads = [
        log_row(f"db/t1/{name}", rng.randrange(9000), durationMs=str(duration))
        for name, duration in zip(file_names, rng.sample(range(10**6), len(file_names)))
    ]
    folder = tmp_path_factory.mktemp("busy")
    return write_tables(folder, read_logs=reads, metastore_inventory=[table(1)])


@pytest.fixture(params=["sample", "awkward", "busy"])
def folder(request):
    return request.getfixturevalue(request.param)


def _compute_exact_results(folder, query_name, keys, aggregates, where="true"):
    sql = f"SELECT {keys}, {aggregates} FROM ({STATEMENTS[query_name]}) WHERE {where} GROUP BY ALL"
    return _index_by_key(run_sql(sql, folder).to_pylist(), keys)


def _index_by_key(rows, keys):
    rows_by_key = {
        tuple(row.pop(key) for key in keys.split(", ")): tuple(row.values())
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_approx_distinct_counts_are_within_error_bound(spark, folder):
    aggregates = "count(*), count(DISTINCT file_path), count(DISTINCT cluster_id)"
    exact = _compute_exact_results(
        folder, "table_access_events", "table_id", aggregates
    )
    actual = _index_by_key(
        records(table_usage.approx_table_distincts(spark, folder)), "table_id"
    )
    assert actual.keys() == exact.keys()
    for key, (n_events, *distinct_counts) in exact.items():
        assert actual[key][0] == n_events
        assert list(actual[key][1:]) == pytest.approx(distinct_counts, rel=0.05)


def test_approx_latency_percentiles_are_within_rank_error_bound(spark, folder):
    keys = "storage_account, operation_name"
    predicate = "uri IS NOT NULL AND duration_ms IS NOT NULL"
    exact = _compute_exact_results(
        folder, "located_rows", keys, "list_sort(list(duration_ms))", predicate
    )
    actual = _index_by_key(
        records(logs.approx_latency_percentiles(spark, folder)), keys
    )
    assert actual.keys() == exact.keys()
    for key, (durations,) in exact.items():
        n, *estimates = actual[key]
        assert n == len(durations)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            n_below = bisect_left(durations, estimate)
            n_at_or_below = bisect_right(durations, estimate)
            ranks = range(n_below + 1, n_at_or_below + 1)
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.005 * n + 1


def test_approx_hot_files_are_within_error_bound(spark, folder):
    day_keys = "storage_account, event_date"
    file_keys = "storage_account, event_date, file_path"
    predicate = "feed = 'read' AND access_mode = 'READ' AND uri IS NOT NULL AND event_date IS NOT NULL"
    totals = _compute_exact_results(
        folder, "located_rows", day_keys, "count(*)", predicate
    )
    exact = _compute_exact_results(
        folder, "located_rows", file_keys, "count(*)", predicate
    )
    actual = _index_by_key(records(logs.approx_hot_files(spark, folder)), file_keys)
    shares = {key: n_reads / totals[key[:2]][0] for key, (n_reads,) in exact.items()}
    assert {key for key, share in shares.items() if share >= 0.01} <= actual.keys()
    for key, (estimate, total) in actual.items():
        assert (total,) == totals[key[:2]]
        assert shares[key] >= 0.005
        assert estimate / total == pytest.approx(shares[key], abs=0.005)
