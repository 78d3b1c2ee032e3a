"""Merge delivered log files into the log tables, deduplicating on the request key."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.functions.times import sortable_date_string, event_time
from laketrail.operators import feed_lines
from laketrail.operators.logs import field
from laketrail.relational.joins import join_lookup
from laketrail.sources import scratch
from laketrail.sources.feeds import FILE_STATE_SCHEMA, Feed
from laketrail.sources.schemas import EVENT_DAY, LOAD, UNDATED
from laketrail.sources.stores import AppendOnlyTable
from laketrail.streaming import log_loads

# Deduplication key for requests. Fields are compared as raw strings with null-safe equality.
REQUEST_KEY = ["correlationId", "time", "operationName", "uri"]


def merge_deliveries(spark: SparkSession, feeds: Sequence[Feed]) -> DataFrame:
    """Insert one row for each delivered request that is not yet in its feed's log table.

    Returns counts of rows before, rows inserted, lines skipped and rows after, by feed and event
    date. Only files that are new, or whose size or modification time has changed, are read. Files
    are marked as processed after the merge, which is safe because the merge is idempotent.
    """
    load_ids, count_inputs = [], []
    for feed in feeds:
        merged_files = AppendOnlyTable(
            spark, f"{feed.checkpoint}-merged", FILE_STATE_SCHEMA
        )
        for files in feed.changed_files(merged_files.read()):
            load_ids.append(f"merge-{uuid.uuid4().hex}")
            incoming_df = _insert_new_requests(
                feed, load_ids[-1], feed.read_lines(files)
            )
            merged_files.add(load_ids[-1], files)
            count_inputs.append(
                incoming_df.select(F.lit(feed.name), "record.time", F.lit("offered"))
            )
    origin = F.when(F.col(LOAD).isin(load_ids), "inserted").otherwise("kept")
    for feed in {feed.table: feed for feed in feeds}.values():
        count_inputs.append(
            log_loads.register(spark, feed).select(F.lit(feed.name), "time", origin)
        )
    n_existing, n_inserted, n_incoming = (
        F.count_if(F.col("origin") == origin)
        for origin in ("kept", "inserted", "offered")
    )
    return (
        reduce(DataFrame.union, count_inputs)
        .toDF("feed", "time", "origin")
        .groupBy("feed", field("event_date").alias("event_date"))
        .agg(
            n_existing.alias("rows_before"),
            n_inserted.alias("rows_inserted"),
            (n_incoming - n_inserted).alias("lines_skipped"),
            (n_existing + n_inserted).alias("rows_after"),
        )
    )


def deduplicate_requests(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Deduplicate incoming lines on the request key in ``record`` and drop those already stored.

    The key includes the request time, so only existing rows in the incoming hours are shuffled.
    """

    def hour_prefix(time_col: str) -> Column:
        return F.coalesce(
            F.substring(time_col, 1, len("yyyy-mm-ddThh")), F.lit("")
        ).alias("hour")

    incoming_hours = incoming_df.select(hour_prefix("record.time")).distinct()
    existing_keys = existing_df.select(
        hour_prefix("time"), F.struct(*REQUEST_KEY).alias("request")
    )
    candidate_keys = join_lookup(
        existing_keys, scratch.materialize(incoming_hours), ["hour"], "left_semi"
    )
    return (
        incoming_df.withColumn(
            "request", F.struct(*[f"record.{name}" for name in REQUEST_KEY])
        )
        .dropDuplicates(["request"])
        .join(candidate_keys.select("request").distinct(), "request", "left_anti")
        .drop("request")
    )


def _insert_new_requests(feed: Feed, load_id: str, lines_df: DataFrame) -> DataFrame:
    """Insert new, valid requests as one load. Return all valid lines, including duplicates."""
    valid_df, metrics = scratch.materialize_with_metrics(
        feed_lines.classify_lines(lines_df).filter(F.col("reason").isNull()),
        days=F.collect_set(sortable_date_string(event_time(F.col("record.time")))),
    )
    existing_df = log_loads.register(lines_df.sparkSession, feed)
    matching_days_df = existing_df.filter(
        F.col(EVENT_DAY).isin(UNDATED, *metrics["days"])
    )
    log_loads.store(feed, load_id, deduplicate_requests(valid_df, matching_days_df))
    return valid_df
