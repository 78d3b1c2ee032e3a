"""Sessionize cluster activity to approximate job runs where none are recorded."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laketrail.functions import requests, times
from laketrail.operators.logs import parsed_access
from laketrail.sources.stores import RevisedTable, partition_by_day
from laketrail.streaming import runner

_PARTIAL_SESSIONS_SCHEMA = """
    cluster_id string, session_start timestamp_ntz, session_end timestamp_ntz,
    n_reads bigint, n_writes bigint
"""


class ClusterSessions:
    """Per-cluster sessions, separated by more than ``gap_minutes`` of inactivity.

    Late data can merge two sessions at any time, so none is ever finalized. Sessions are stored
    split at midnight: a batch rewrites only the affected days, and the parts are merged on read.
    """

    def __init__(self, spark: SparkSession, location: str, gap_minutes: int = 30):
        self._pieces = RevisedTable(
            spark,
            f"{location}/pieces",
            _PARTIAL_SESSIONS_SCHEMA,
            partition_by_day("session_start"),
            editions=runner.RETAINED_VERSIONS,
        )
        self._checkpoint = f"{location}/checkpoint"
        self._gap_minutes = gap_minutes

    def read(self) -> DataFrame:
        """Return one row per session, with its start and end times and read and write counts."""
        return self._unite(self._pieces.read())

    def start(
        self, logs_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Sessionize the ``logs_df`` stream, resuming from the checkpoint. See ``runner.start``."""
        access_df = parsed_access(logs_df, "cluster_id", "event_time", "access_mode")
        return runner.start(access_df, self._checkpoint, self._store, trigger_interval)

    def _store(self, batch_label: str, access_df: DataFrame) -> None:
        # Accesses in the same gap-sized time bucket always share a session. Pre-aggregating them
        # reduces even the busiest cluster to a few rows per day before any shuffle or sort.
        event_time = F.col("event_time")
        buckets_df = (
            access_df.filter(event_time.isNotNull())
            .groupBy(
                "cluster_id",
                event_time.cast("date"),
                times.time_bucket(event_time, 60 * self._gap_minutes),
            )
            .agg(
                F.min(event_time).alias("session_start"),
                F.max(event_time).alias("session_end"),
                F.count_if(requests.is_read()).alias("n_reads"),
                F.count_if(requests.is_write()).alias("n_writes"),
            )
            .select("cluster_id", "session_start", "session_end", "n_reads", "n_writes")
        )
        session_date = F.col("session_start").cast("date")
        self._pieces.merge(
            batch_label, buckets_df, lambda df: self._unite(df, session_date)
        )

    def _unite(
        self, partial_sessions_df: DataFrame, *partition_cols: Column
    ) -> DataFrame:
        """Merge each cluster's partial sessions that overlap or fall within the inactivity gap."""
        window = Window.partitionBy("cluster_id", *partition_cols).orderBy(
            "session_start", "session_end"
        )
        max_previous_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = F.make_dt_interval(mins=F.lit(self._gap_minutes))
        is_same_session = F.col("session_start") <= max_previous_end + gap
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            partial_sessions_df.withColumn(
                "opens", F.when(is_same_session, None).otherwise(F.col("session_start"))
            )
            .withColumn("session_start", F.max("opens").over(running_window))
            .groupBy("cluster_id", "session_start")
            .agg(
                F.max("session_end").alias("session_end"),
                F.sum("n_reads").alias("n_reads"),
                F.sum("n_writes").alias("n_writes"),
            )
        )
