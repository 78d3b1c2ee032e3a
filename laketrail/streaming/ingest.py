"""Ingest the JSON log feeds into log tables, loading each file exactly once."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laketrail.operators import feed_lines
from laketrail.operators.logs import select_typed
from laketrail.sources import scratch
from laketrail.sources.feeds import Feed, limit_listing_parallelism
from laketrail.sources.stores import AppendOnlyTable
from laketrail.streaming import log_loads, runner

_FEED_COUNTS_SCHEMA = (
    "feed string, files_added bigint, rows_added bigint, rows_total bigint"
)
_FILE_SUMMARY_SCHEMA = """
    feed string, file_path string, n_rows bigint, n_with_cluster bigint,
    first_event timestamp_ntz, last_event timestamp_ntz
"""


def start_feed(
    spark: SparkSession, feed: Feed, every: str | None = None
) -> StreamingQuery:
    """Stream a feed's new files into its log table, quarantining invalid lines.

    Files are tracked by name, so late-arriving files are still loaded. Each file is read once and
    must be complete when it appears; use ``growing_files`` for files that are appended to.
    """
    lines = feed_lines.classify_lines(feed.stream_lines(spark))
    return runner.start(lines, feed.checkpoint, partial(log_loads.store, feed), every)


def ingest(spark: SparkSession, feeds: Sequence[Feed]) -> None:
    """Ingest new files from all feeds concurrently, then register their tables."""
    with limit_listing_parallelism(spark):
        runner.finish(start_feed(spark, feed) for feed in feeds)
    for feed in feeds:
        log_loads.register(spark, feed)


def ingest_and_count(
    spark: SparkSession,
    feeds: Sequence[Feed],
    load: Callable[[SparkSession, Sequence[Feed]], None] = ingest,
) -> DataFrame:
    """Run ``load`` and return ``files_added``, ``rows_added`` and ``rows_total`` per ``feed`` name.

    Counts are recorded when each load is written, so no table scan is needed.
    """
    tables = {(feed.name, feed.table.location) for feed in feeds}
    previous_loads = {
        location: log_loads.read_load_counts(spark, location) for _, location in tables
    }
    load(spark, feeds)
    totals = {
        name: {"files_added": 0, "rows_added": 0, "rows_total": 0} for name, _ in tables
    }
    for name, location in tables:
        for label, (n_files, n_rows) in log_loads.read_load_counts(
            spark, location
        ).items():
            totals[name]["rows_total"] += n_rows
            if label not in previous_loads[location]:
                totals[name]["files_added"] += n_files
                totals[name]["rows_added"] += n_rows
    rows = [{"feed": name, **counts} for name, counts in sorted(totals.items())]
    return spark.createDataFrame(rows, _FEED_COUNTS_SCHEMA)


def read_log_snapshot(
    spark: SparkSession, feeds: Sequence[Feed], feed_name: str
) -> DataFrame:
    """Return a snapshot of the registered log tables of the ``read`` or ``write`` feeds.

    Later loads are excluded, even if the DataFrame is evaluated again.
    """
    tables = {
        feed.table.full_name: feed.table.location
        for feed in feeds
        if feed.name == feed_name
    }
    if not tables:
        raise ValueError(f"there is no {feed_name} feed")
    snapshots = [
        spark.table(table).filter(log_loads.in_current_loads(spark, location))
        for table, location in sorted(tables.items())
    ]
    return reduce(DataFrame.unionByName, snapshots)


def read_loaded_rows(spark: SparkSession, feeds: Sequence[Feed]) -> DataFrame:
    """Return the main fields and source file of each row loaded by the feeds."""
    return _per_feed(feeds, lambda feed: spark.table(feed.table.full_name)).select(
        "feed",
        "file_path",
        "source_file",
        "processing_time",
        F.col("time").alias("time_text"),
        "category",
        F.col("operationName").alias("operation_name"),
        F.col("correlationId").alias("correlation_id"),
        F.col("statusCode").alias("status_code"),
        F.col("identity").alias("identity_text"),
        "uri",
        F.col("properties.clientRequestId").alias("client_request_id"),
        F.col("properties.responseBodySize").alias("response_body_size"),
    )


def summarize_loaded_files(spark: SparkSession, feeds: Sequence[Feed]) -> DataFrame:
    """Return the row count and first and last event times for each file with loaded rows."""
    logs = _per_feed(feeds, lambda feed: spark.table(feed.table.full_name))
    return (
        select_typed(logs, "feed", "file_path", "event_time")
        .groupBy("feed", "file_path")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def read_quarantined_lines(spark: SparkSession, feeds: Sequence[Feed]) -> DataFrame:
    """Return the feeds' quarantined lines with their source file and rejection reason."""
    quarantined = _per_feed(feeds, lambda feed: spark.table(feed.quarantine.full_name))
    return quarantined.select("feed", "file_path", "line_text", "reason")


def _per_feed(
    feeds: Sequence[Feed], read_feed: Callable[[Feed], DataFrame]
) -> DataFrame:
    return reduce(
        DataFrame.unionByName, [feed.own_rows(read_feed(feed)) for feed in feeds]
    )


def dry_run(spark: SparkSession, feeds: Sequence[Feed]) -> DataFrame:
    """Stream the feeds into per-file summaries without modifying their tables or checkpoints."""
    scratch_path = scratch.new_scratch_path(spark)
    summaries = AppendOnlyTable(spark, f"{scratch_path}/files", _FILE_SUMMARY_SCHEMA)

    def summarize_batch(label: str, batch_df: DataFrame) -> None:
        file_stats = batch_df.groupBy("feed", "file_path").agg(
            F.count("*").alias("n_rows"),
            F.count("cluster_id").alias("n_with_cluster"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
        summaries.add(label, file_stats)

    lines = _per_feed(feeds, lambda feed: feed.stream_lines(spark))
    records = feed_lines.parse_valid_records(lines, feed_lines.ACCESS_RECORD_SCHEMA)
    typed_records = select_typed(
        records, "feed", "file_path", "cluster_id", "event_time"
    )
    with limit_listing_parallelism(spark):
        runner.finish(
            [runner.start(typed_records, f"{scratch_path}/checkpoint", summarize_batch)]
        )
    return summaries.read()
