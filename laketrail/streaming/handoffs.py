"""Detect handoffs by matching the write stream to the read stream, regardless of arrival order."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laketrail.functions.requests import is_read, is_write
from laketrail.operators.handoffs import file_handoffs, table_handoffs
from laketrail.operators.mapping import table_access_events
from laketrail.relational.joins import join_lookup
from laketrail.sources.scratch import materialize
from laketrail.sources.stores import AppendOnlyTable, RevisedTable, partition_by_day
from laketrail.streaming import runner

_FILE_KEY = ["table_id", "file_path"]
_EVENTS_SCHEMA = """
    table_id bigint, file_path string, access_mode string, cluster_id string,
    event_time timestamp_ntz
"""
_HANDOFFS_SCHEMA = """
    table_id bigint, file_path string, read_date date, writer_cluster_id string,
    reader_cluster_id string, first_read timestamp_ntz
"""


class WriteReadHandoffs:
    """Stored write-to-read handoffs between clusters, plus access events kept for later matching.

    A stream-stream join without a watermark would keep every event in state and cross-join all
    requests to a hot file. Instead, events are partitioned by day, and each micro-batch recomputes
    handoffs only for the files and days it can affect.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._events = AppendOnlyTable(
            spark, f"{location}/events", _EVENTS_SCHEMA, partition_by_day("event_time")
        )
        self._handoffs = RevisedTable(
            spark,
            f"{location}/handoffs",
            _HANDOFFS_SCHEMA,
            partition_by_day("read_date"),
            editions=runner.RETAINED_VERSIONS,
        )
        self._checkpoint = f"{location}/checkpoint"

    def read(self) -> DataFrame:
        """Return one row per table, writer cluster and reader cluster."""
        return table_handoffs(self._handoffs.read())

    def start(
        self, logs: DataFrame, inventory: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Process the ``logs`` stream, resuming from the checkpoint. See ``runner.start``."""
        columns = ["file_path", "access_mode", "cluster_id", "event_time"]
        events = table_access_events(logs, inventory, *columns)
        return runner.start(events, self._checkpoint, self._store, every)

    def _store(self, label: str, events: DataFrame) -> None:
        self._events.add(label, events.filter(F.col("event_time").isNotNull()))
        affected_files = materialize(
            self._events.read_loads([label]).select(*_FILE_KEY).distinct()
        )

        def read_file_events(days: set[int]) -> DataFrame:
            return join_lookup(
                self._events.read(days), affected_files, _FILE_KEY, "left_semi"
            )

        read_days = _add_adjacent_days(self._events.parts(label), by=1)
        writes = read_file_events(_add_adjacent_days(read_days, by=-1)).filter(
            is_write()
        )
        handoffs = file_handoffs(writes, read_file_events(read_days).filter(is_read()))
        self._handoffs.merge(label, handoffs, _keep_earliest_reads)


def _add_adjacent_days(days: Iterable[int], by: int) -> set[int]:
    """Return the given days plus each day offset by ``by``."""
    return {day + offset for day in days for offset in (0, by)}


def _keep_earliest_reads(handoffs: DataFrame) -> DataFrame:
    """Deduplicate handoffs, keeping the earliest ``first_read``.

    New events can add a handoff or move its first read earlier, but never invalidate one.
    """
    keys = [name for name in handoffs.columns if name != "first_read"]
    return handoffs.groupBy(*keys).agg(F.min("first_read").alias("first_read"))
