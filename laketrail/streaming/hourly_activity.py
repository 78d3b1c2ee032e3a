"""Hourly read, write and access-denied counts per table, for monitoring tables during cutover."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laketrail.functions import requests, times
from laketrail.functions.locations import LOCATION_KEY
from laketrail.operators.inventory import join_tables_by_location
from laketrail.operators.logs import parsed_access
from laketrail.sources.stores import RevisedTable, partition_by_day
from laketrail.streaming import runner

_COUNT_COLUMNS = ["n_reads", "n_writes", "n_denied"]
_HOURLY_SCHEMA = """
    table_id bigint, hour_start timestamp_ntz, n_reads bigint, n_writes bigint, n_denied bigint
"""


class HourlyTableActivity:
    """Stored hourly counts. A batch rewrites only the day partitions it affects, however old."""

    def __init__(self, spark: SparkSession, location: str):
        self._hours = RevisedTable(
            spark,
            f"{location}/hours",
            _HOURLY_SCHEMA,
            partition_by_day("hour_start"),
            editions=runner.RETAINED_VERSIONS,
        )
        self._checkpoint = f"{location}/checkpoint"

    def read(self) -> DataFrame:
        """Return one row per table and hour with at least one access."""
        return self._hours.read()

    def start(
        self, logs: DataFrame, inventory: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Process the ``logs`` stream, resuming from the checkpoint. See ``runner.start``."""
        events = parsed_access(
            logs, *LOCATION_KEY, "event_time", "access_mode", "status_code"
        )
        return runner.start(
            events, self._checkpoint, partial(self._store, inventory), every
        )

    def _store(self, inventory: DataFrame, label: str, events: DataFrame) -> None:
        counts = (
            events.filter(F.col("event_time").isNotNull())
            .groupBy(
                *LOCATION_KEY,
                times.truncate_to_hour(F.col("event_time")).alias("hour_start"),
            )
            .agg(
                F.count_if(requests.is_read()).alias("n_reads"),
                F.count_if(requests.is_write()).alias("n_writes"),
                F.count_if(requests.is_access_denied(F.col("status_code"))).alias(
                    "n_denied"
                ),
            )
        )
        self._hours.merge(
            label, join_tables_by_location(counts, inventory), _sum_hourly_counts
        )


def _sum_hourly_counts(rows: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return rows.groupBy("table_id", "hour_start").agg(*totals)
