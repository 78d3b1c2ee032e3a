"""Write parsed lines to a feed's log table and quarantine table.

Log tables are partitioned as ``load=<label>/load_day=<date>/event_day=<date>``. A load is committed
with a single rename, and queries with a start date or load time prune the earlier partitions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from laketrail.functions.times import sortable_date_string
from laketrail.operators import feed_lines
from laketrail.operators.logs import field
from laketrail.sources import folders
from laketrail.sources.feeds import Feed
from laketrail.sources.schemas import (
    EVENT_DAY,
    LOAD,
    LOAD_DAY,
    LOG_TABLE_SCHEMA,
    QUARANTINE_TABLE_SCHEMA,
    UNDATED,
)

_DAY_COLUMNS = [LOAD_DAY, EVENT_DAY]

# Prefix of an empty marker folder in each load, whose name encodes the file and row counts.
_COUNTS = "_counts"


class Load(NamedTuple):
    """The source file count and row count of a load."""

    n_files: int
    n_rows: int


def store(feed: Feed, label: str, sorted_lines: DataFrame) -> None:
    """Write the output of ``feed_lines.classify_lines`` as one load, unless the label exists.

    Valid and invalid lines are staged in a single pass, then moved to their tables. The log table
    is committed last, so any load it contains is complete and any other can be retried.
    """
    spark = sorted_lines.sparkSession
    load_partition = f"{LOAD}={label}"
    if not is_stored(spark, feed, label):
        with folders.draft(spark, feed.table.location) as staging_path:
            counts = _write(sorted_lines, staging_path, feed.table.table_format)
            folders.create_folder(
                spark,
                f"{staging_path}/good=true/{_COUNTS}-{counts.n_files}-{counts.n_rows}",
            )
            invalid_path = f"{staging_path}/good=false"
            quarantine_path = f"{feed.quarantine.location}/{label}"
            if folders.exists(spark, invalid_path) and not folders.exists(
                spark, quarantine_path
            ):
                folders.move(spark, invalid_path, quarantine_path)
            folders.move(
                spark,
                f"{staging_path}/good=true",
                f"{feed.table.location}/{load_partition}",
            )
    publish_load(spark, feed, label)


def publish_load(spark: SparkSession, feed: Feed, label: str) -> None:
    """Add a stored load's partitions to the catalog if the log table is registered."""
    pattern = "/".join([f"{LOAD}={label}", *(f"{name}=*" for name in _DAY_COLUMNS)])
    feed.table.add_partitions(
        spark, folders.list_children(spark, feed.table.location, pattern)
    )


def is_stored(spark: SparkSession, feed: Feed, label: str) -> bool:
    """Return whether the load is committed to both the log and quarantine tables."""
    return folders.exists(spark, f"{feed.table.location}/{LOAD}={label}")


def in_current_loads(spark: SparkSession, location: str) -> Column:
    """Return a predicate matching rows from the loads present in the log table at call time."""
    partitions = folders.list_children(spark, location, f"{LOAD}=*")
    return F.col(LOAD).isin(
        [partition.removeprefix(f"{LOAD}=") for partition in partitions]
    )


def read_load_counts(spark: SparkSession, location: str) -> dict[str, Load]:
    """Read each load's file and row counts from its marker folder, without scanning the table."""
    marker_paths = folders.list_children(
        spark, location, f"{LOAD}=*/{_COUNTS}-*", hidden=True
    )
    pairs = (path.split(f"/{_COUNTS}-") for path in marker_paths)
    return {
        load_partition: Load(*map(int, counts.split("-")))
        for load_partition, counts in pairs
    }


def register(spark: SparkSession, feed: Feed) -> DataFrame:
    """Register the feed's log and quarantine tables if needed, and return the log table."""
    names = folders.list_children(spark, feed.table.location)
    if unpartitioned := [name for name in names if not name.startswith(f"{LOAD}=")]:
        expected_path = "/".join(
            [f"{LOAD}=<name>", *(f"{column}={UNDATED}" for column in _DAY_COLUMNS)]
        )
        raise ValueError(
            f"move {unpartitioned[0]} in {feed.table.location} to {expected_path}, or it isn't read"
        )
    feed.quarantine.register(spark, QUARANTINE_TABLE_SCHEMA)
    return feed.table.register(spark, LOG_TABLE_SCHEMA, [LOAD, *_DAY_COLUMNS])


def _write(sorted_lines: DataFrame, folder: str, table_format: str) -> Load:
    is_valid = F.col("reason").isNull()
    observation = Observation()
    partition_times = {
        LOAD_DAY: F.col("processing_time"),
        EVENT_DAY: field("event_time"),
    }
    df = feed_lines.to_table_rows(sorted_lines).withColumns(
        {"good": is_valid}
        | {name: sortable_date_string(time) for name, time in partition_times.items()}
    )
    # The batch's file set is small enough to collect: Spark has already listed it on the driver.
    file_hashes = F.collect_set(F.when(is_valid, F.xxhash64("source_file")))
    observed_df = df.observe(
        observation,
        F.size(file_hashes).alias("n_files"),
        F.count_if(is_valid).alias("n_rows"),
    )
    folders.write(observed_df, folder, ["good", *_DAY_COLUMNS], table_format)
    return Load(**observation.get)
