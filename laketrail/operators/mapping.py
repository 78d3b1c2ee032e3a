"""Map jobs, runs and tasks to the tables that they read and write.

The request logs are orders of magnitude larger than the other inputs and are skewed toward a few
files and clusters. They are therefore pre-aggregated map-side to one row per cluster, location and
access mode, and only that aggregate is shuffled and joined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.functions import paths, times, uris
from laketrail.functions.locations import LOCATION_KEY
from laketrail.operators import runs as listing
from laketrail.operators.inventory import (
    TABLE_NAME_COLUMNS,
    resolved_locations,
    with_location_key,
    join_tables_by_location,
)
from laketrail.operators.logs import cluster_transfers, parsed_access
from laketrail.relational.joins import (
    flag_matches,
    join_fanout,
    join_lookup,
    range_join,
)
from laketrail.relational.windows import with_group_totals
from laketrail.sources.scratch import materialize

DEPENDENCY_KEY = ["job_id", "table_id", "access_mode"]
EVENT_COLUMNS = [
    "access_mode",
    "cluster_id",
    "event_time",
    "uri",
    "file_path",
    "status_code",
]


def table_access_events(
    logs: DataFrame, inventory: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per access and matching table. See ``parsed_access`` for ``columns``."""
    output_columns = columns or EVENT_COLUMNS
    events = parsed_access(logs, *output_columns, *LOCATION_KEY)
    return join_tables_by_location(events, inventory).select(
        "table_id", *output_columns
    )


def location_usage(logs: DataFrame, **measures: Column) -> DataFrame:
    """Compute the event count and first and last access time per cluster, mode and location.

    ``measures`` are additional aggregates, which may reference ``event_time``.
    """
    keys = ["cluster_id", "access_mode", *LOCATION_KEY]
    extra_aggs = [measure.alias(name) for name, measure in measures.items()]
    return (
        parsed_access(logs, *keys, "event_time")
        .groupBy(*keys)
        .agg(*_event_aggregates(), *extra_aggs)
    )


def join_jobs_by_cluster(usage: DataFrame, runs: DataFrame) -> DataFrame:
    """Join each row to every job associated with its cluster, dropping unmatched rows."""
    return join_fanout(usage, listing.job_clusters(runs), ["cluster_id"])


def job_cluster_usage(
    logs: DataFrame, runs: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Build the mapping at its finest grain: one row per job, table, access mode and cluster."""
    return join_jobs_by_cluster(
        join_tables_by_location(location_usage(logs), inventory, *TABLE_NAME_COLUMNS),
        runs,
    )


def job_table_map(logs: DataFrame, runs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one row per job, table and access mode, with access statistics.

    A cluster is attributed to every job that ever had a successful run on it, so jobs that share a
    cluster are also mapped to each other's tables. Use ``run_table_map`` to distinguish them.
    """
    usage = job_cluster_usage(logs, runs, inventory)
    return usage.groupBy(*DEPENDENCY_KEY, *TABLE_NAME_COLUMNS).agg(
        *_cluster_aggregates()
    )


def dependencies(logs: DataFrame, runs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return only the keys of ``job_table_map``, avoiding the cost of timestamps and names."""
    usage = join_jobs_by_cluster(
        join_tables_by_location(location_usage(logs), inventory), runs
    )
    return usage.select(*DEPENDENCY_KEY).distinct()


def inventory_job_map(
    logs: DataFrame, runs: DataFrame, raw_inventory: DataFrame
) -> DataFrame:
    """Map jobs to the rows of a raw inventory export, which only needs a ``Location`` column.

    Each inventory row, including duplicates, appears once per job and access mode with events at
    its location. All inventory columns follow ``n_events``; conflicting names are prefixed with
    ``inventory_``.
    """
    packed = raw_inventory.select(
        F.struct("*").alias("entry"), F.col("Location").alias("location")
    )
    entries = (
        with_location_key(packed).filter("matchable").select(*LOCATION_KEY, "entry")
    )
    locations = entries.select(*LOCATION_KEY).distinct()
    usage = join_lookup(location_usage(logs), locations, LOCATION_KEY, "left_semi")
    by_job = join_jobs_by_cluster(usage, runs).groupBy(
        "job_id", "access_mode", *LOCATION_KEY
    )
    totals = by_job.agg(F.sum("n_events").alias("n_events"))

    def unpack_column(name: str) -> Column:
        output_name = "location" if name.lower() == "location" else name
        if output_name.lower() in totals.columns:
            while output_name.lower() in [
                *totals.columns,
                *map(str.lower, raw_inventory.columns),
            ]:
                output_name = f"inventory_{output_name}"
        return F.col("entry")[name].alias(output_name)

    joined = join_fanout(totals, entries, LOCATION_KEY)
    return joined.select(*totals.columns, *map(unpack_column, raw_inventory.columns))


def task_table_map(logs: DataFrame, runs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Map tasks to tables for multi-task runs, which specify a cluster per task."""
    usage = join_tables_by_location(location_usage(logs), inventory)
    return (
        join_fanout(usage, listing.task_clusters(runs), ["cluster_id"])
        .groupBy("job_id", "task_key", "table_id", "access_mode")
        .agg(*_cluster_aggregates())
        .drop("first_access", "last_access")
    )


def run_table_map(logs: DataFrame, runs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Map each successful run to the tables its cluster accessed during the run."""
    events = parsed_access(
        logs, "cluster_id", "event_time", "access_mode", *LOCATION_KEY
    )
    run_windows = materialize(listing.run_windows(runs))
    usage = (
        range_join(
            events, run_windows, ["cluster_id"], "event_time", "start_time", "end_time"
        )
        .groupBy("run_id", "job_id", "access_mode", *LOCATION_KEY)
        .agg(*_event_aggregates())
    )
    return join_tables_by_location(usage, inventory).select(
        "run_id", *DEPENDENCY_KEY, "n_events", "first_access", "last_access"
    )


def failed_run_only_lineage(
    logs: DataFrame, runs: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return dependencies observed only on clusters where the job had no successful run."""
    job_clusters = (
        runs.select(
            "job_id",
            listing.run_cluster_id(),
            listing.is_successful().alias("successful"),
        )
        .dropna()
        .groupBy("job_id", "cluster_id")
        .agg(F.max("successful").alias("confirmed"))
    )
    return (
        join_fanout(
            join_tables_by_location(location_usage(logs), inventory),
            job_clusters,
            ["cluster_id"],
        )
        .groupBy(*DEPENDENCY_KEY)
        .agg(*_cluster_aggregates(), F.max("confirmed").alias("confirmed"))
        .filter(~F.col("confirmed"))
        .drop("first_access", "confirmed")
    )


def lineage_drift(
    logs: DataFrame, runs: DataFrame, inventory: DataFrame, cutoff: str
) -> DataFrame:
    """Classify dependencies as ``added``, ``dropped`` or ``kept`` relative to a UTC cutoff.

    Jobs observed on only one side of the cutoff can't be compared and are excluded.
    """
    is_before = F.col("event_time") < times.utc_literal(cutoff)
    usage = location_usage(
        logs, n_before=F.count_if(is_before), n_after=F.count_if(~is_before)
    )
    n_before = F.col("n_before")
    n_after = F.col("n_after")
    period_counts = materialize(
        join_jobs_by_cluster(join_tables_by_location(usage, inventory), runs)
        .groupBy(*DEPENDENCY_KEY)
        .agg(F.sum(n_before).alias("n_before"), F.sum(n_after).alias("n_after"))
        .filter(n_before + n_after > 0)
    )
    change = (
        F.when(n_before == 0, "added").when(n_after == 0, "dropped").otherwise("kept")
    )
    return (
        with_group_totals(
            period_counts,
            ["job_id"],
            comparable=F.least(F.max(n_before), F.max(n_after)) > 0,
        )
        .filter("comparable")
        .select(*DEPENDENCY_KEY, n_before, n_after, change.alias("change"))
    )


def decoded_path_matches(logs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count accesses to percent-encoded table paths and match the decoded paths to tables."""
    logged_path = F.col("logged_path")
    decoded = (
        parsed_access(
            logs.filter(F.col("uri").contains("%")), "access_mode", *LOCATION_KEY
        )
        .groupBy("access_mode", *LOCATION_KEY)
        .agg(F.count("*").alias("n_events"))
        .withColumnRenamed("table_path", "logged_path")
        .withColumn("decoded_path", paths.percent_decoded(logged_path))
        .filter(F.col("decoded_path") != logged_path)
        .withColumn("table_path", F.col("decoded_path"))
    )
    return join_tables_by_location(decoded, inventory).select(
        "table_id", logged_path, "access_mode", "decoded_path", "n_events"
    )


def job_table_map_by_location(
    logs: DataFrame, runs: DataFrame, inventory: DataFrame, mounts: DataFrame
) -> DataFrame:
    """Map jobs to tables by longest-prefix match on each file's folder instead of path markers.

    This also handles mounts, encoded names and unknown file types. ``in_plain_map`` flags
    dependencies that ``job_table_map`` also finds; both are computed in one pass over the logs.
    """
    folder = paths.parent(
        paths.percent_decoded(uris.extract_file_key(F.col("file_path")))
    )
    by_cluster = (
        cluster_transfers(logs)
        .groupBy("cluster_id", "access_mode", *LOCATION_KEY, folder.alias("folder"))
        .count()
    )
    by_job = materialize(
        join_jobs_by_cluster(by_cluster, runs)
        .groupBy("job_id", "access_mode", *LOCATION_KEY, "folder")
        .agg(F.sum("count").alias("n_events"))
    )
    folder_usage = by_job.drop("table_path").withColumns(
        {name: F.lower(name) for name in ("storage_account", "storage_container")}
    )
    folder_key = ["storage_account", "storage_container", "folder"]
    tables = materialize(
        resolved_locations(inventory, mounts)
        .filter(F.col("table_path") != "")
        .select("table_id", *LOCATION_KEY)
    )
    folder_tables = match_tables_by_longest_prefix(
        folder_usage.select(*folder_key).distinct(), tables
    )
    mapping = (
        join_fanout(folder_usage, materialize(folder_tables), folder_key)
        .groupBy(*DEPENDENCY_KEY)
        .agg(F.sum("n_events").alias("n_events"))
    )
    return flag_matches(
        mapping,
        join_tables_by_location(by_job, inventory),
        DEPENDENCY_KEY,
        "in_plain_map",
    )


def match_tables_by_longest_prefix(folders: DataFrame, tables: DataFrame) -> DataFrame:
    """Match each account, container and ``folder`` to tables by longest path prefix."""
    ancestors = folders.withColumn(
        "table_path", F.explode(paths.prefixes(F.col("folder")))
    )
    # Prefixes of the same string sort by length, so max() returns the longest.
    longest_matches = (
        join_lookup(ancestors, tables, LOCATION_KEY, "left_semi")
        .groupBy(*folders.columns)
        .agg(F.max("table_path").alias("table_path"))
    )
    return join_fanout(longest_matches, tables, LOCATION_KEY)


def _event_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_events"),
        F.min("event_time").alias("first_access"),
        F.max("event_time").alias("last_access"),
    ]


def _cluster_aggregates() -> list[Column]:
    """Return aggregates for groups with one row per cluster, so no distinct count is needed."""
    return [
        F.sum("n_events").alias("n_events"),
        F.count("*").alias("n_clusters"),
        F.min("first_access").alias("first_access"),
        F.max("last_access").alias("last_access"),
    ]
