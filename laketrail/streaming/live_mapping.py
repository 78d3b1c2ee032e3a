"""Incrementally maintain the job-to-table mapping from the log streams."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laketrail.operators.mapping import (
    DEPENDENCY_KEY,
    table_access_events,
    join_jobs_by_cluster,
)
from laketrail.relational.projection import compute_once
from laketrail.session import settings
from laketrail.sources.scratch import materialize
from laketrail.sources.stores import RevisedTable, partition_by_bucket
from laketrail.streaming import runner

_MAPPING_SCHEMA = """
    job_id bigint, table_id bigint, access_mode string, n_requests bigint,
    first_access timestamp_ntz, last_access timestamp_ntz
"""
_USAGE_KEY = ["table_id", "access_mode"]

# The state store holds one entry per request, far too many to fit on the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveMapping:
    """A stored mapping that counts each request once, despite duplicate or late delivery.

    Streaming state tracks the clusters seen for each request and table. Jobs are joined only after
    a batch is aggregated, and only the changed mapping buckets are rewritten. Rows without a
    correlation ID cannot be deduplicated and are always counted.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._mapping = RevisedTable(
            spark,
            f"{location}/mapping",
            _MAPPING_SCHEMA,
            partition_by_bucket(["job_id"]),
            editions=runner.RETAINED_VERSIONS,
        )
        self._checkpoint = f"{location}/checkpoint"

    def read(self) -> DataFrame:
        """Return the request count and first and last access per job, table and access mode."""
        return self._mapping.read()

    def start(
        self,
        logs: DataFrame,
        runs: DataFrame,
        inventory: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Process the ``logs`` stream, resuming from the checkpoint. See ``runner.start``."""
        columns = ["access_mode", "cluster_id", "event_time", "correlation_id"]
        events = table_access_events(logs, inventory, *columns)
        updates = _track_request_clusters(events).unionByName(
            _stateless_metrics(events), allowMissingColumns=True
        )
        write_batch = partial(self._store, runs)
        with settings(logs.sparkSession, _ROCKSDB_STATE_SETTINGS):
            return runner.start(
                updates, self._checkpoint, write_batch, every, output_mode="update"
            )

    def _store(self, runs: DataFrame, label: str, updates: DataFrame) -> None:
        # Materializing also fully consumes a replayed batch, which Spark needs to commit its state.
        usage = materialize(
            _aggregate_usage(updates, [*_USAGE_KEY, "clusters", "earlier_clusters"])
        )
        self._mapping.merge(
            label,
            _attribute_to_jobs(usage, runs),
            partial(_aggregate_usage, keys=DEPENDENCY_KEY),
        )


def _track_request_clusters(events: DataFrame) -> DataFrame:
    """Return each request in a batch with all its ``clusters`` and those seen in earlier batches.

    In a streaming query, ``current_timestamp`` is constant within a micro-batch and across its
    replays, so it serves as a batch ID.
    """
    requests = (
        events.filter(F.col("correlation_id").isNotNull())
        .withColumn("batch", F.current_timestamp())
        .groupBy(*_USAGE_KEY, "correlation_id")
        .agg(F.collect_set(F.struct("batch", "cluster_id")).alias("seen"))
    )
    previously_seen = F.filter("seen", lambda entry: entry["batch"] < F.col("latest"))
    # Without compute_once, Spark would inline the max into the filter and evaluate it per element.
    return compute_once(requests, latest=F.array_max("seen.batch")).select(
        *_USAGE_KEY,
        F.sort_array(F.array_distinct("seen.cluster_id")).alias("clusters"),
        F.sort_array(F.array_distinct(previously_seen["cluster_id"])).alias(
            "earlier_clusters"
        ),
        F.lit(1).alias("n_requests"),
    )


def _stateless_metrics(events: DataFrame) -> DataFrame:
    """Return stateless metrics: all event times, and counts for events without a correlation ID."""
    return events.select(
        *_USAGE_KEY,
        F.array("cluster_id").alias("clusters"),
        F.array().cast("array<string>").alias("earlier_clusters"),
        F.col("correlation_id").isNull().cast("int").alias("n_requests"),
        F.col("event_time").alias("first_access"),
        F.col("event_time").alias("last_access"),
    )


def _attribute_to_jobs(usage: DataFrame, runs: DataFrame) -> DataFrame:
    """Attribute each usage count once to its clusters' jobs, unless a job already counted it."""

    def flag_clusters(column: str, already_counted: bool) -> Column:
        flag = F.lit(already_counted).alias("had")
        return F.transform(
            column, lambda cluster: F.struct(cluster.alias("cluster_id"), flag)
        )

    # Append the earlier clusters again, since a membership check per cluster would be quadratic.
    flagged_clusters = F.concat(
        flag_clusters("clusters", False), flag_clusters("earlier_clusters", True)
    )
    clusters_hash = F.xxhash64("clusters", F.size("clusters"), "earlier_clusters")
    by_cluster = compute_once(usage, sum_id=clusters_hash).select(
        "*", F.inline(flagged_clusters)
    )
    with_jobs = join_jobs_by_cluster(
        by_cluster.drop("clusters", "earlier_clusters"), runs
    )
    deduplicated = with_jobs.groupBy(
        *DEPENDENCY_KEY, "sum_id", "first_access", "last_access"
    ).agg(F.when(F.max("had"), 0).otherwise(F.max("n_requests")).alias("n_requests"))
    return deduplicated.drop("sum_id")


def _aggregate_usage(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("n_requests").alias("n_requests"),
        F.min("first_access").alias("first_access"),
        F.max("last_access").alias("last_access"),
    )
