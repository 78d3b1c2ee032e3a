"""File access timestamps per cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.functions import requests, times, uris
from laketrail.operators.logs import union_feeds, field, platform_requests_since
from laketrail.relational.joins import filter_contains_any


def file_access_times(
    read_logs: DataFrame, write_logs: DataFrame, since: str, by_hour: bool = False
) -> DataFrame:
    """Collect sorted, distinct access times per cluster, operation and URI from ``since`` onward.

    Includes only file content reads from the read feed, and all operations from the write feed.
    The account and container come from the request properties, not the URI.

    Grouping by cluster reduces skew from files that every job reads. However, requests without a
    cluster id share one array per file, as do those from a cluster that polls a file for months.
    Use ``by_hour`` to split these large arrays.
    """
    file_reads = read_logs.filter(field("operation_name") == requests.READ_OPERATION)
    object_key = F.col("objectKey")
    account = F.coalesce("accountName", uris.extract_object_key_account(object_key))
    hour_cols = (
        [times.truncate_to_hour(F.col("event_time")).alias("hour_start")]
        if by_hour
        else []
    )
    cluster_id = requests.extract_cluster_id(field("client_request_id"))
    grouped = platform_requests_since(
        union_feeds(file_reads, write_logs), since
    ).groupBy(
        # Spark sorts rows for this aggregation. A leading hash key avoids long string comparisons.
        F.xxhash64(cluster_id, "uri").alias("digest"),
        "feed",
        "category",
        field("operation_name").alias("operation_name"),
        cluster_id.alias("cluster_id"),
        "uri",
        account.alias("storage_account_name"),
        uris.extract_object_key_container(object_key).alias("container"),
        *hour_cols,
    )
    return grouped.agg(
        uris.table_url_prefix(F.col("uri")).alias("table_url_prefix"),
        F.sort_array(F.collect_set("event_time")).alias("access_times"),
    ).drop("digest")


def filter_by_table_names(
    access_times: DataFrame, table_filters: DataFrame
) -> DataFrame:
    """Keep rows whose URI contains any literal ``name_fragment``, without duplicating rows."""
    return filter_contains_any(
        access_times, "uri", table_filters.select("name_fragment")
    )
