"""A stored job-to-table mapping, updated by merging incremental loads of log rows."""

from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.operators.inventory import TABLE_NAME_COLUMNS
from laketrail.operators.logs import filter_by_load_time
from laketrail.operators.mapping import DEPENDENCY_KEY, job_cluster_usage
from laketrail.relational.joins import flag_matches, join_lookup
from laketrail.sources import scratch
from laketrail.sources.stores import AppendOnlyTable, RevisedTable, partition_by_bucket

_KEY_SCHEMA = "job_id bigint, table_id bigint, access_mode string, database_name string, table_name string"
_ACCESS_TIMES_SCHEMA = "first_access timestamp_ntz, last_access timestamp_ntz"
_USAGE_SCHEMA = (
    f"{_KEY_SCHEMA}, cluster_id string, n_events bigint, {_ACCESS_TIMES_SCHEMA}"
)
_MAPPING_SCHEMA = f"{_KEY_SCHEMA}, n_events bigint, n_clusters bigint, {_ACCESS_TIMES_SCHEMA}, first_load int, last_load int"

# A load's label is the exclusive upper bound of its processing time range.
_LABEL_FORMAT = "%Y%m%dT%H%M%S%f"


class MappingStore:
    """The stored mapping and each load's per-cluster usage. Each log row is processed only once.

    The usage history shows whether a cluster is new to a dependency, keeping ``n_clusters`` exact.
    A load reads only the history of its own clusters and rewrites only the buckets of its jobs.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._usage = AppendOnlyTable(
            spark,
            f"{location}/usage",
            _USAGE_SCHEMA,
            partition_by_bucket(["cluster_id"]),
        )
        self._mapping = RevisedTable(
            spark,
            f"{location}/mapping",
            _MAPPING_SCHEMA,
            partition_by_bucket(["job_id"]),
        )

    def read(self) -> DataFrame:
        """Return the merged mapping, with the first and last load that contributed to each row."""
        return self._mapping.read()

    def catch_up(
        self,
        logs: DataFrame,
        runs: DataFrame,
        inventory: DataFrame,
        until: str | None = None,
    ) -> None:
        """Merge the rows ingested from the end of the previous load up to ``until`` (exclusive).

        Without ``until``, all available rows are included, so ingestion must not run concurrently.
        Loads that are already merged are skipped. The mapping is committed last and atomically, so
        an interrupted merge is safe to retry.
        """
        merged_labels = self._mapping.labels()
        start = (
            datetime.strptime(merged_labels[-1], _LABEL_FORMAT)
            if merged_labels
            else None
        )
        end = datetime.fromisoformat(until) if until else _exclusive_end_time(logs)
        if end is None or (start and end <= start):
            return
        # Usage labels include both bounds, since an interrupted load may be retried with new ones.
        label = end.strftime(_LABEL_FORMAT)
        *previous_usage_labels, usage_label = [
            f"{a}-{b}" for a, b in pairwise(["start", *merged_labels, label])
        ]
        new_logs = filter_by_load_time(logs, start and str(start), str(end))
        with scratch.scope():
            self._usage.add(usage_label, job_cluster_usage(new_logs, runs, inventory))
            self._mapping.merge(
                label,
                self._changes(usage_label, previous_usage_labels),
                _merge_mapping_rows,
            )

    def _changes(self, usage_label: str, previous_usage_labels: list[str]) -> DataFrame:
        """Compute the mapping updates from one load's usage, relative to the previous loads."""
        usage = self._usage.read_loads([usage_label])
        load_number = F.lit(len(previous_usage_labels) + 1)
        clusters, buckets = self._usage.parts_of(usage.select("cluster_id").distinct())
        history = self._usage.read_loads(previous_usage_labels, buckets)
        cluster_history = join_lookup(history, clusters, ["cluster_id"], "left_semi")
        flagged = flag_matches(
            usage, cluster_history, [*DEPENDENCY_KEY, "cluster_id"], "seen_before"
        )
        is_new_cluster = (~F.col("seen_before")).cast("long")
        updates = flagged.withColumns(
            {
                "n_clusters": is_new_cluster,
                "first_load": load_number,
                "last_load": load_number,
            }
        )
        return updates.drop("cluster_id", "seen_before")


def _exclusive_end_time(logs: DataFrame) -> datetime | None:
    (max_processing_time,) = logs.agg(F.max("processing_time")).first()
    return max_processing_time and max_processing_time + timedelta(microseconds=1)


def _merge_mapping_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DEPENDENCY_KEY).agg(
        *[F.max_by(name, "last_load").alias(name) for name in TABLE_NAME_COLUMNS],
        F.sum("n_events").alias("n_events"),
        F.sum("n_clusters").alias("n_clusters"),
        F.min("first_access").alias("first_access"),
        F.max("last_access").alias("last_access"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )
