"""Reports that incrementally update and return a stored result.

Each report stores its tables and checkpoints at ``location``. Rerunning with the same location
processes only new data. If no location is given, the report starts over in a new scratch directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from laketrail.operators.feed_lines import filter_known_feeds
from laketrail.plans.tables import Source, TableReader
from laketrail.sources.scratch import new_scratch_path
from laketrail.streaming.access_store import AccessStore
from laketrail.streaming.alerts import DependencyAlerts
from laketrail.streaming.handoffs import WriteReadHandoffs
from laketrail.streaming.hourly_activity import HourlyTableActivity
from laketrail.streaming.live_mapping import LiveMapping
from laketrail.streaming.mapping_store import MappingStore
from laketrail.streaming.runner import finish
from laketrail.streaming.sessions import ClusterSessions


def job_table_map_upsert(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    load_ends: Sequence[str] = (),
) -> DataFrame:
    """Upsert the mapping in batches: one per cutoff in ``load_ends``, then the remaining rows."""
    reader = TableReader(spark, source)
    store = MappingStore(spark, location or new_scratch_path(spark))
    for cutoff in [*load_ends, None]:
        store.catch_up(*reader.lineage, cutoff)
    return store.read()


def parsed_access_backfill(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    since: str = "2023-06-14",
) -> DataFrame:
    """Backfill the access store with rows loaded from ``since`` onward and report changes by date.

    A new store is first initialized with the rows loaded before ``since``.
    """
    logs = TableReader(spark, source).logs
    store = AccessStore(spark, location or new_scratch_path(spark))
    if store.is_new():
        store.backfill(logs, until=since)
    return store.backfill_and_report(logs, since)


def stream_job_table_map(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Build the mapping from the read and write log streams, deduplicating redelivered requests."""
    reader = TableReader(spark, source)
    mapping = LiveMapping(spark, location or new_scratch_path(spark))
    finish([mapping.start(reader.log_stream(), reader.runs, reader.inventory)])
    return mapping.read()


def stream_new_dependencies(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Emit one alert per dependency found in incoming feed lines but not in the loaded logs."""
    reader = TableReader(spark, source)
    alerts = DependencyAlerts(spark, location or new_scratch_path(spark))
    feed_lines = filter_known_feeds(reader.stream("feed_lines"))
    finish(
        [alerts.start(feed_lines, reader.dependencies(), reader.runs, reader.inventory)]
    )
    return alerts.read()


def stream_hourly_table_activity(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Count reads, writes and rejected requests by table and hour, updating as late data arrives."""
    reader = TableReader(spark, source)
    activity = HourlyTableActivity(spark, location or new_scratch_path(spark))
    finish([activity.start(reader.log_stream(), reader.inventory)])
    return activity.read()


def stream_cluster_sessions(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each cluster's activity to approximate runs on clusters with no recorded runs."""
    sessions = ClusterSessions(spark, location or new_scratch_path(spark), gap_minutes)
    finish([sessions.start(TableReader(spark, source).log_stream())])
    return sessions.read()


def stream_write_read_handoffs(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Find clusters that read a file within 24 hours after another cluster wrote it."""
    reader = TableReader(spark, source)
    handoffs = WriteReadHandoffs(spark, location or new_scratch_path(spark))
    finish([handoffs.start(reader.log_stream(), reader.inventory)])
    return handoffs.read()
