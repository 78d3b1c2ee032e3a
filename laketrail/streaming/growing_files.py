"""Ingest log files that are still being appended to, loading each line exactly once.

Each feed has a progress table that records the line range per file and load. It acts as a
write-ahead log, so an interrupted load is replayed from exactly the same lines.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laketrail.operators import feed_lines
from laketrail.relational.joins import join_lookup
from laketrail.sources import scratch
from laketrail.sources.feeds import FILE_STATE_SCHEMA, Feed
from laketrail.sources.stores import AppendOnlyTable
from laketrail.streaming import log_loads

_PROGRESS_SCHEMA = f"{FILE_STATE_SCHEMA}, first_line bigint, end_line bigint"


def ingest_growing(spark: SparkSession, feeds: Sequence[Feed]) -> None:
    """Ingest unprocessed lines from new and appended files, then register the tables.

    Only complete lines may be appended. Files whose size and modification time match are skipped.
    """
    for feed in feeds:
        progress = AppendOnlyTable(spark, f"{feed.checkpoint}-lines", _PROGRESS_SCHEMA)
        with scratch.scope():
            _recover_last_load(spark, feed, progress)
        for files in feed.changed_files(progress.read()):
            with scratch.scope():
                lines = _snapshot_with_line_numbers(feed.read_lines(files))
                label = f"{len(progress.labels()):010d}-{uuid.uuid4().hex}"
                progress.add(
                    label, _find_new_line_ranges(files, lines, progress.read())
                )
                _store(feed, label, lines, progress.read_loads([label]))
        log_loads.register(spark, feed)


def _recover_last_load(
    spark: SparkSession, feed: Feed, progress: AppendOnlyTable
) -> None:
    for label in progress.labels()[-1:]:
        if log_loads.is_stored(spark, feed, label):
            log_loads.publish_load(spark, feed, label)
        else:
            line_ranges = progress.read_loads([label])
            _store(
                feed,
                label,
                _snapshot_with_line_numbers(feed.read_lines(line_ranges)),
                line_ranges,
            )


def _snapshot_with_line_numbers(lines: DataFrame) -> DataFrame:
    """Materialize the lines and add ``line``, the zero-based line number within each file.

    Each task assigns consecutive IDs within its block, which avoids sorting a file in one task.
    """
    snapshot = scratch.materialize(
        lines.withColumn("row", F.monotonically_increasing_id())
    )
    block_key = ["source_file", "block_start"]
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy("source_file").orderBy("block_start")
    )
    offsets = snapshot.groupBy(*block_key).agg(
        (cumulative_count - F.max("row") - 1).alias("shift")
    )
    with_offsets = join_lookup(snapshot, scratch.materialize(offsets), block_key)
    return with_offsets.withColumn("line", F.col("row") + F.col("shift"))


def _find_new_line_ranges(
    files: DataFrame, lines: DataFrame, loaded_ranges: DataFrame
) -> DataFrame:
    """Return the range of lines not yet loaded for each changed file."""
    start_offsets = (
        loaded_ranges.join(files, "source_file", "left_semi")
        .groupBy("source_file")
        .agg(F.max("end_line").alias("first_line"))
    )
    end_offsets = lines.groupBy("source_file").agg(F.count("*").alias("end_line"))
    line_ranges = files.join(start_offsets, "source_file", "left").join(
        end_offsets, "source_file", "left"
    )
    return line_ranges.fillna({"first_line": 0, "end_line": 0})


def _store(feed: Feed, label: str, lines: DataFrame, line_ranges: DataFrame) -> None:
    with_ranges = join_lookup(lines, line_ranges, ["source_file"])
    new_lines = with_ranges.filter(
        F.col("line").between(F.col("first_line"), F.col("end_line") - 1)
    )
    log_loads.store(feed, label, feed_lines.classify_lines(new_lines))
