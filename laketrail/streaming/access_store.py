"""Storage for parsed access events, partitioned by event date."""

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.operators.logs import (
    ACCESS_COLUMNS,
    loaded_between,
    parsed_access,
    filter_by_load_time,
)
from laketrail.sources import scratch
from laketrail.sources.stores import RevisedTable, partition_by_day

_COLUMNS = [*ACCESS_COLUMNS, "processing_time", "event_date"]
_TYPES = {
    "event_time": "timestamp_ntz",
    "processing_time": "timestamp_ntz",
    "event_date": "date",
}
_SCHEMA = ", ".join(f"{name} {_TYPES.get(name, 'string')}" for name in _COLUMNS)


class AccessStore:
    """A versioned table with one partition per event date and one for unparseable timestamps.

    Queries for specific days read only those partitions and do not need to parse the logs again.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._dates = RevisedTable(
            spark, location, _SCHEMA, partition_by_day("event_date")
        )

    def read(self, days: Iterable[date | None] | None = None) -> DataFrame:
        """Return the ``parsed_access`` columns plus ``processing_time`` and ``event_date``."""
        if days is None:
            return self._dates.read()
        return self._dates.read(day and (day - date(1970, 1, 1)).days for day in days)

    def is_new(self) -> bool:
        """Return True if nothing has been loaded yet."""
        return not self._dates.labels()

    def backfill(
        self, logs: DataFrame, since: str | None = None, until: str | None = None
    ) -> None:
        """Backfill the log rows with a load time in ``[since, until)``.

        Only the affected event date partitions are overwritten, in one atomic commit. Stored rows
        from the same load time range are replaced in those partitions, so backfills are idempotent.
        """
        in_load_range = loaded_between(since, until)
        parsed = parsed_access(filter_by_load_time(logs, since, until), *_COLUMNS)
        with scratch.scope():
            incoming, existing = self._dates.beside_stored(parsed)
            self._dates.revise(
                uuid.uuid4().hex, incoming.unionByName(existing.filter(~in_load_range))
            )

    def backfill_and_report(self, logs: DataFrame, since: str) -> DataFrame:
        """Run ``backfill`` and return each date's outcome and row counts before and after."""
        before = self.read().withColumn("is_after", F.lit(False))
        self.backfill(logs, since)
        n_before = F.count_if(~F.col("is_after"))
        n_after = F.count_if("is_after")
        outcome = F.when(n_before == 0, "new").when(n_after > n_before, "replaced")
        return (
            before.unionByName(self.read().withColumn("is_after", F.lit(True)))
            .groupBy("event_date")
            .agg(
                n_before.alias("rows_before"),
                n_after.alias("rows_after"),
                outcome.otherwise("untouched").alias("outcome"),
            )
        )
