"""Detect file handoffs: dependencies where one cluster reads a file another recently wrote."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.functions import times
from laketrail.relational.joins import join_lookup, join_pairs
from laketrail.relational.windows import with_last_preceding_value
from laketrail.sources.scratch import materialize, materialize_and_count

_FILE_DAY_KEY = ["table_id", "file_path", "read_date"]
_HANDOFF_KEY = [*_FILE_DAY_KEY, "writer_cluster_id", "reader_cluster_id"]


def file_handoffs(writes: DataFrame, reads: DataFrame) -> DataFrame:
    """Return the first read within 24 hours of a write, per file, read date, writer and reader.

    Both inputs have ``table_id``, ``file_path``, ``cluster_id`` and ``event_time``. The reader and
    writer must be different clusters. Individual requests are never joined: a cluster's writes to
    a file on one day are less than 24 hours apart, so they merge into one contiguous interval,
    which is checked for overlap with each reader's daily read interval.
    """
    candidate_dates = F.explode(F.array("event_date", F.date_add("event_date", 1)))
    write_intervals = _daily_access_intervals(writes, "writer", "write").withColumn(
        "read_date", candidate_dates
    )
    read_intervals = _daily_access_intervals(reads, "reader", "read").withColumnRenamed(
        "event_date", "read_date"
    )
    overlaps = (
        join_pairs(read_intervals, write_intervals, _FILE_DAY_KEY)
        .filter(F.col("writer_cluster_id") != F.col("reader_cluster_id"))
        .filter(F.col("last_read") >= F.col("first_write"))
        .filter(
            F.col("first_read") <= F.col("last_write") + F.expr("INTERVAL 24 HOURS")
        )
        .select(*_HANDOFF_KEY, "first_write", "first_read")
    )
    read_before_write = F.col("first_read") < F.col("first_write")
    overlaps, n_read_before_write = materialize_and_count(overlaps, read_before_write)
    handoffs = overlaps.filter(~read_before_write).drop("first_write")
    if n_read_before_write == 0:
        return handoffs
    return handoffs.unionByName(
        _with_next_read(overlaps.filter(read_before_write), reads)
    )


def table_handoffs(handoffs: DataFrame) -> DataFrame:
    """Aggregate ``file_handoffs`` to a file count and first read per table, writer and reader."""
    return handoffs.groupBy("table_id", "writer_cluster_id", "reader_cluster_id").agg(
        F.count_distinct("file_path").alias("n_files"),
        F.min("first_read").alias("first_read"),
    )


def _event_date() -> Column:
    return F.col("event_time").cast("date")


def _daily_access_intervals(events: DataFrame, role: str, action: str) -> DataFrame:
    cluster_id = F.col("cluster_id").alias(f"{role}_cluster_id")
    intervals = events.groupBy(
        "table_id", "file_path", _event_date().alias("event_date"), cluster_id
    ).agg(
        F.min("event_time").alias(f"first_{action}"),
        F.max("event_time").alias(f"last_{action}"),
    )
    return materialize(intervals)


def _with_next_read(overlaps: DataFrame, reads: DataFrame) -> DataFrame:
    """Find the next read after the write for readers whose first read preceded it (as-of join)."""
    reader_key = [*_FILE_DAY_KEY, "reader_cluster_id"]
    event_time = F.col("event_time")
    is_write = F.col("writer_cluster_id").isNotNull()
    dated_reads = reads.withColumns(
        {"read_date": _event_date(), "reader_cluster_id": reads.cluster_id}
    )
    write_events = overlaps.select(
        *_HANDOFF_KEY, F.col("first_write").alias("event_time")
    )
    matched_reads = join_lookup(
        dated_reads, overlaps.select(*reader_key).distinct(), reader_key, "left_semi"
    )
    timeline = matched_reads.select(*reader_key, event_time).unionByName(
        write_events, allowMissingColumns=True
    )
    time_desc = -times.epoch_micros(event_time)
    read_event = F.when(~is_write, F.struct(time_desc, event_time))
    filled_timeline = with_last_preceding_value(
        timeline, reader_key, [time_desc, is_write], read_event, "next_read"
    )
    return filled_timeline.filter(is_write).select(
        *_HANDOFF_KEY, F.col("next_read.event_time").alias("first_read")
    )
