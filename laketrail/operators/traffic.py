"""Storage request volume, operation mix and latency across all clients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.functions import requests, uris
from laketrail.operators.logs import field, select_typed
from laketrail.relational.projection import compute_once

ROLLUP_LEVELS = ["total", "account", "container", "day"]

# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def operation_mix(logs: DataFrame) -> DataFrame:
    """Count requests, failures and distinct clusters by feed, operation and client type."""
    group_keys = ["feed", "category", "operation_name", "is_platform"]
    return (
        select_typed(logs, *group_keys, "status_code", "cluster_id")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(requests.is_failure(F.col("status_code"))).alias("n_failed"),
            F.count_distinct("cluster_id").alias("n_clusters"),
        )
    )


def storage_traffic_rollup(logs: DataFrame) -> DataFrame:
    """Aggregate requests, failures and bytes by account, container and day, with subtotals.

    Subtotals are computed from the daily aggregates rather than the raw requests.
    """
    group_keys = ["storage_account", "storage_container", "event_date"]
    measures = {
        "n_requests": F.count("*"),
        "n_failed": F.count_if(requests.is_failure(field("status_code"))),
        "bytes_out": F.sum(field("response_body_size")),
        "bytes_in": F.sum(field("request_body_size")),
    }
    daily_totals = logs.groupBy(
        uris.storage_account(F.col("uri")).alias("storage_account"),
        uris.storage_container(field("file_path")).alias("storage_container"),
        field("event_date").alias("event_date"),
    ).agg(*[measure.alias(name) for name, measure in measures.items()])
    exploded = daily_totals.select(
        "*", F.posexplode(F.lit(ROLLUP_LEVELS)).alias("depth", "level")
    )
    # Unlike ``rollup``, this guarantees a grand total row even when the input is empty.
    total_row = logs.sparkSession.range(1, numPartitions=1).select(
        F.lit("total").alias("level")
    )
    rollup_keys = [
        F.when(F.col("depth") > i, F.col(key)).alias(key)
        for i, key in enumerate(group_keys)
    ]
    return (
        exploded.unionByName(total_row, allowMissingColumns=True)
        .groupBy("level", *rollup_keys)
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures])
    )


def latency_percentiles(logs: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 request latency by account and operation in a single pass."""
    with_duration = compute_once(
        logs.filter(F.col("uri").isNotNull()), duration_ms=field("duration_ms")
    )
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = F.percentile_approx(
        "duration_ms", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        with_duration.filter(F.col("duration_ms").isNotNull())
        .groupBy(
            uris.storage_account(F.col("uri")).alias("storage_account"),
            field("operation_name").alias("operation_name"),
        )
        .agg(
            F.count("*").alias("n_requests"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def hot_files(read_logs: DataFrame, share: float = 0.01) -> DataFrame:
    """Find files that receive at least ``share`` of a storage account's daily reads.

    Uses a fixed-size frequent-items sketch instead of exact per-file counts. The sketch's error is
    below ``0.1 * share`` of total reads, so a threshold of ``0.75 * share`` includes every hot file
    and excludes all files below ``0.5 * share``.
    """
    top_k = int(2 / share)
    is_file_read = field("operation_name") == requests.READ_OPERATION
    reads = compute_once(
        read_logs.filter(is_file_read & F.col("uri").isNotNull()),
        event_date=field("event_date"),
        storage_account=uris.storage_account(F.col("uri")),
        file_path=field("file_path"),
    )
    top_files = F.call_function(
        "approx_top_k", F.col("file_path"), F.lit(top_k), F.lit(20 * top_k)
    )
    return (
        reads.filter(F.col("event_date").isNotNull())
        .groupBy("storage_account", "event_date")
        .agg(top_files.alias("frequent"), F.count("*").alias("total_reads"))
        .select(
            "storage_account",
            "event_date",
            F.inline("frequent").alias("file_path", "approx_reads"),
            "total_reads",
        )
        .filter(F.col("approx_reads") >= 0.75 * share * F.col("total_reads"))
    )
