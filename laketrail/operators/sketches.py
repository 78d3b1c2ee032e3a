"""Bounded-size daily summaries of table access that can be merged over any date range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.functions.locations import LOCATION_KEY
from laketrail.operators.inventory import join_tables_by_location
from laketrail.operators.logs import parsed_access

# HyperLogLog with 2**14 registers: at most 16 KB, and a standard error of 0.8%.
REGISTER_BITS = 14


def daily_table_summaries(logs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute event counts and file and cluster sketches per table and date, keeping null dates."""
    daily_summaries = (
        parsed_access(logs, *LOCATION_KEY, "event_date", "file_path", "cluster_id")
        .groupBy(*LOCATION_KEY, "event_date")
        .agg(
            F.count("*").alias("n_events"),
            F.hll_sketch_agg("file_path", REGISTER_BITS).alias("files"),
            F.hll_sketch_agg("cluster_id", REGISTER_BITS).alias("clusters"),
        )
    )
    return join_tables_by_location(daily_summaries, inventory)


def table_distincts(summaries: DataFrame) -> DataFrame:
    """Return each table's exact event count and approximate distinct file and cluster counts."""
    return summaries.groupBy("table_id").agg(
        F.sum("n_events").alias("n_events"),
        F.hll_sketch_estimate(F.hll_union_agg("files")).alias("approx_files"),
        F.hll_sketch_estimate(F.hll_union_agg("clusters")).alias("approx_clusters"),
    )
