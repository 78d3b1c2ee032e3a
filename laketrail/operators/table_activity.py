"""Table access patterns, used to plan each table's cutover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.functions import requests, times, uris
from laketrail.functions.aggregates import sum_if
from laketrail.functions.locations import LOCATION_KEY
from laketrail.functions.requests import is_read, is_write
from laketrail.operators.inventory import join_tables_by_location
from laketrail.operators.logs import field, requests_with_location, parsed_access
from laketrail.operators.mapping import location_usage, join_jobs_by_cluster
from laketrail.relational.joins import join_pairs, range_join
from laketrail.relational.projection import compute_once
from laketrail.relational.windows import with_last_preceding_value
from laketrail.sources.scratch import materialize

COMMIT_FILE_PATTERN = r"/_delta_log/([0-9]{20})\.json\z"


def table_usage_profile(
    logs: DataFrame, runs: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return traffic metrics, reader and writer job counts, and the lineage role of each table."""
    usage = materialize(
        join_tables_by_location(location_usage(logs), inventory).drop("first_access")
    )
    traffic = usage.groupBy("table_id").agg(
        sum_if(is_read(), "n_events").alias("n_reads"),
        sum_if(is_write(), "n_events").alias("n_writes"),
        F.max(F.when(is_read(), F.col("last_access"))).alias("last_read"),
        F.max(F.when(is_write(), F.col("last_access"))).alias("last_write"),
    )
    job_counts = (
        join_jobs_by_cluster(usage, runs)
        .select("table_id", "job_id", "access_mode")
        .distinct()
        .groupBy("table_id")
        .agg(
            F.count_if(is_read()).alias("n_reader_jobs"),
            F.count_if(is_write()).alias("n_writer_jobs"),
        )
    )
    has_readers = F.col("n_reader_jobs") > 0
    has_writers = F.col("n_writer_jobs") > 0
    role = (
        F.when(has_readers & has_writers, "intermediate")
        .when(has_readers, "source")
        .when(has_writers, "sink")
    )
    return (
        inventory.select("table_id")
        .join(traffic, "table_id", "left")
        .join(job_counts, "table_id", "left")
        .fillna(0, ["n_reads", "n_writes", "n_reader_jobs", "n_writer_jobs"])
        .withColumn("role", role.otherwise("no_job"))
    )


def partition_access(logs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count reads and writes per table partition, parsed from Hive-style ``name=value`` paths."""
    events = parsed_access(
        logs, *LOCATION_KEY, "file_path", "access_mode", "event_time"
    )
    relative_path = F.substr(
        uris.extract_file_key(F.col("file_path")), F.length("table_path") + 1
    )
    decoded_path = F.replace(relative_path, F.lit("%3D"), F.lit("="))
    partition_dirs = F.regexp_extract_all(
        decoded_path, F.lit("/([^/=]*=[^/]*+)(?=/)"), 1
    )
    partition_stats = (
        compute_once(events, partition_path=F.array_join(partition_dirs, "/"))
        .filter(F.col("partition_path") != "")
        .groupBy(*LOCATION_KEY, "partition_path")
        .agg(
            F.count_if(is_read()).alias("n_reads"),
            F.count_if(is_write()).alias("n_writes"),
            F.max("event_time").alias("last_access"),
        )
    )
    return join_tables_by_location(partition_stats, inventory).select(
        "table_id", "partition_path", "n_reads", "n_writes", "last_access"
    )


def table_commit_history(write_logs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Reconstruct table versions from the first successful write to each Delta commit file."""
    version = F.col("version")
    cluster_id = F.col("cluster_id")
    delta_log_writes = write_logs.filter(
        F.col("uri").contains("/_delta_log/")
        & requests.is_success(field("status_code"))
    )
    parsed_version = F.regexp_extract("file_path", COMMIT_FILE_PATTERN, 1).try_cast(
        "long"
    )
    log_entries = requests_with_location(
        delta_log_writes, "event_time", "cluster_id", version=parsed_version
    )
    first_write = F.min(F.struct("event_time", cluster_id.isNull(), cluster_id))
    commits = (
        log_entries.dropna(subset=["version", "event_time"])
        .groupBy(*LOCATION_KEY, version)
        .agg(
            first_write["event_time"].alias("committed_at"),
            first_write["cluster_id"].alias("cluster_id"),
        )
    )
    table_versions = join_tables_by_location(commits, inventory)
    history = with_last_preceding_value(
        table_versions, ["table_id"], [version], version, "previous"
    )
    version_gap = version - F.col("previous") - 1
    return history.select(
        "table_id",
        version,
        "committed_at",
        cluster_id,
        version_gap.alias("versions_missed"),
    )


def concurrent_writers(logs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Find cluster pairs whose write intervals overlap on the same table and day.

    An interval runs from a cluster's first write to its last. Two intervals overlap if and only if
    the later start falls within the other interval, so a range join finds the pairs without
    comparing every pair of a table's writers.
    """
    write_modes = {requests.WRITE_OPERATION: requests.WRITE}
    writes = parsed_access(
        logs, *LOCATION_KEY, "cluster_id", "event_time", modes=write_modes
    )
    event_date = F.col("event_time").cast("date").alias("event_date")
    daily_intervals = writes.groupBy(*LOCATION_KEY, event_date, "cluster_id").agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("end")
    )
    intervals = materialize(
        join_tables_by_location(
            daily_intervals.filter(F.col("start").isNotNull()), inventory
        )
    )
    later_intervals = intervals.withColumnsRenamed(
        {"cluster_id": "later_cluster_id", "start": "later_start", "end": "later_end"}
    )
    join_keys = ["table_id", "event_date"]
    cluster_ids = F.col("cluster_id"), F.col("later_cluster_id")
    return (
        range_join(
            later_intervals,
            intervals,
            join_keys,
            "later_start",
            "start",
            "end",
            join=join_pairs,
        )
        .filter(
            (F.col("start") < F.col("later_start")) | (cluster_ids[0] < cluster_ids[1])
        )
        .select(
            *join_keys,
            F.least(*cluster_ids).alias("cluster_a"),
            F.greatest(*cluster_ids).alias("cluster_b"),
            F.col("later_start").alias("overlap_start"),
            F.least("end", "later_end").alias("overlap_end"),
        )
    )


def read_provenance(logs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Find the latest write at or before each cluster's first read of each table."""
    time_col = F.col("time")
    # Keep only the first read per location and cluster, but every distinct write timestamp.
    events = (
        parsed_access(logs, *LOCATION_KEY, "access_mode", "cluster_id", "event_time")
        .groupBy(
            *LOCATION_KEY,
            "access_mode",
            "cluster_id",
            F.when(is_write(), F.col("event_time")).alias("instant"),
        )
        .agg(F.min("event_time").alias("time"))
        .filter(time_col.isNotNull())
        .drop("instant")
    )
    timeline = (
        join_tables_by_location(events, inventory)
        .groupBy(
            "table_id", time_col, F.when(is_read(), F.col("cluster_id")).alias("reader")
        )
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    is_read_event = F.col("reader").isNotNull()
    write_event = F.when(~is_read_event, F.struct(time_col, "cluster_id"))
    with_last_write = with_last_preceding_value(
        timeline, ["table_id"], [time_col, is_read_event], write_event, "write"
    )
    return with_last_write.filter(is_read_event).select(
        "table_id",
        F.col("reader").alias("reader_cluster_id"),
        time_col.alias("first_read"),
        F.col("write.time").alias("written_at"),
        F.col("write.cluster_id").alias("writer_cluster_id"),
        times.seconds_between(F.col("write.time"), time_col).alias("age_seconds"),
    )


def cutover_quiet_hours(logs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Find each table's longest daily window of consecutive UTC hours with no logged access."""
    hour_bit = F.call_function("shiftleft", F.lit(1), 23 - F.hour("event_time"))
    busy_hour_masks = (
        parsed_access(logs, *LOCATION_KEY, "event_time")
        .groupBy(*LOCATION_KEY)
        .agg(F.bit_or(hour_bit).alias("busy"))
        .filter(F.col("busy").isNotNull())
    )
    # Repeat the bit string (one bit per hour) so that a window spanning midnight is contiguous.
    two_day_bits = F.repeat(F.lpad(F.bin("busy"), 24, "0"), 2)
    longest_idle_window = F.array_max(F.split(two_day_bits, "1"))
    start_hour = F.when(
        longest_idle_window != "", F.position(longest_idle_window, two_day_bits) - 1
    )
    return join_tables_by_location(busy_hour_masks, inventory).select(
        "table_id",
        F.bit_count("busy").alias("busy_hours"),
        start_hour.alias("quiet_start_hour"),
        F.length(longest_idle_window).alias("quiet_hours"),
    )
