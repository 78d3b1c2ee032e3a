"""Parse the raw, string-typed log tables into typed requests and file accesses.

Everything except the coverage count is map-only, so it supports both batch and streaming input.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.functions import requests, times, uris
from laketrail.functions.locations import LOCATION_KEY
from laketrail.relational.projection import compute_once
from laketrail.session import built_once
from laketrail.sources.schemas import EVENT_DAY, LOAD_DAY

NUMERIC_FIELDS = {
    "status_code": "statusCode",
    "duration_ms": "durationMs",
    "server_latency_ms": "serverLatencyMs",
    "content_length_header": "contentLengthHeader",
    "request_header_size": "requestHeaderSize",
    "request_body_size": "requestBodySize",
    "response_header_size": "responseHeaderSize",
    "response_body_size": "responseBodySize",
}

# Maps each typed field to its source log field and an optional converter.
_TYPED_FIELDS: dict[str, tuple[str, Callable[[Column], Column] | None]] = {
    "correlation_id": ("correlationId", None),
    "operation_name": ("operationName", None),
    "client_request_id": ("clientRequestId", None),
    "user_agent": ("userAgentHeader", None),
    "event_time": ("time", times.event_time),
    "event_date": ("time", lambda raw_time: times.event_time(raw_time).cast("date")),
    "cluster_id": ("clientRequestId", requests.cluster_id),
    "cluster_id_prefix": ("clientRequestId", requests.cluster_id_prefix),
    "is_platform": ("userAgentHeader", requests.is_platform),
    "file_path": ("uri", uris.file_path),
    **{
        name: (source, requests.whole_number) for name, source in NUMERIC_FIELDS.items()
    },
}

ACCESS_COLUMNS = [
    "event_time",
    "category",
    "operation_name",
    "access_mode",
    "cluster_id",
    "cluster_id_prefix",
    "uri",
    *LOCATION_KEY,
]


@built_once
def field(name: str) -> Column:
    """Return a typed field of a flattened log row, falling back to the column of that name."""
    source, convert = _TYPED_FIELDS.get(name, (name, None))
    return convert(F.col(source)) if convert else F.col(source)


def flatten(logs: DataFrame) -> DataFrame:
    """Flatten the ``properties`` struct into top-level columns.

    Parquet nested column pruning only applies if the struct is flattened directly after the scan.
    """
    if "properties" not in logs.columns:
        return logs
    return logs.select("*", "properties.*").drop("properties")


def select_typed(logs: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Select columns by name, deriving any typed fields missing from the DataFrame."""
    existing_columns = set(logs.columns)
    fields = [
        name if name in existing_columns else field(name).alias(name) for name in names
    ]
    return flatten(logs).select(
        *fields, *[column.alias(name) for name, column in columns.items()]
    )


def as_feed(logs: DataFrame, name: str) -> DataFrame:
    """Flatten one log table and add a ``feed`` column identifying the source."""
    return flatten(logs).withColumn("feed", F.lit(name))


def union_feeds(read_logs: DataFrame, write_logs: DataFrame) -> DataFrame:
    """Union the read and write log tables into the ``logs`` input that all operators expect."""
    reads = as_feed(read_logs, "read")
    writes = as_feed(write_logs, "write")
    return reads.unionByName(writes, allowMissingColumns=True)


def loaded_between(since: str | None, until: str | None) -> Column:
    """Return a predicate for load times in ``[since, until)``. None leaves that end unbounded."""
    load_time = F.col("processing_time")
    since_filter = (
        F.lit(True) if since is None else load_time >= times.utc_literal(since)
    )
    return (
        since_filter
        if until is None
        else since_filter & (load_time < times.utc_literal(until))
    )


def filter_by_load_time(
    logs: DataFrame, since: str | None, until: str | None
) -> DataFrame:
    """Filter to rows loaded in ``[since, until)``; see ``loaded_between``."""
    return _prune_partitions_before(logs, LOAD_DAY, since).filter(
        loaded_between(since, until)
    )


def _prune_partitions_before(
    logs: DataFrame, partition_column: str, since: str | None
) -> DataFrame:
    """Prune date partitions before ``since`` if the table uses the ingest partition layout."""
    if since is None or partition_column not in logs.columns:
        return logs
    day = F.col(partition_column)
    return logs.filter(
        day.isNull() | (day >= times.sortable_date_string(times.utc_literal(since)))
    )


def typed_logs(logs: DataFrame) -> DataFrame:
    """Parse the timestamp and numeric fields of each request. Unparseable values become null."""
    id_columns = ["feed", "correlation_id", "operation_name", "uri"]
    derived_columns = ["event_time", "event_date", "cluster_id", "is_platform"]
    return select_typed(logs, *id_columns, *derived_columns, *NUMERIC_FIELDS)


def requests_with_location(logs: DataFrame, *names: str, **keys: Column) -> DataFrame:
    """Select the named fields of each request, plus ``uri``, ``file_path`` and the location key.

    ``keys`` are additional filter or join columns, given as expressions over those fields.
    """
    derived_columns = {"file_path", *LOCATION_KEY}
    fields = [
        name for name in dict.fromkeys(["uri", *names]) if name not in derived_columns
    ]
    typed_requests = select_typed(logs, *fields, file_path=field("file_path"))
    return compute_once(typed_requests, **_location_columns(), **keys)


@built_once
def _location_columns() -> dict[str, Column]:
    return {
        "storage_account": uris.storage_account(F.col("uri")),
        "storage_container": uris.storage_container(F.col("file_path")),
        "table_path": uris.table_path(F.col("file_path")),
    }


def cluster_transfers(
    logs: DataFrame, *names: str, modes: Mapping[str, str] = requests.ACCESS_MODES
) -> DataFrame:
    """Return file content transfers that have a cluster id, with location and access mode."""
    operation = field("operation_name")
    transfers = (
        flatten(logs)
        .filter(operation.isin(*modes) & field("is_platform"))
        .withColumn("access_mode", requests.access_mode(operation, modes))
    )
    cluster_id = F.col("cluster_id")
    parsed = requests_with_location(
        transfers, "access_mode", "cluster_id", *names, cluster_id=cluster_id
    )
    return parsed.filter(cluster_id.isNotNull())


def parsed_access(
    logs: DataFrame, *columns: str, modes: Mapping[str, str] = requests.ACCESS_MODES
) -> DataFrame:
    """Return cluster file reads and writes from which a table path can be extracted.

    ``columns`` selects log columns or typed fields and defaults to ``ACCESS_COLUMNS``. Failed
    requests, duplicates and requests without a parseable timestamp are included.
    """
    output_columns = columns or ACCESS_COLUMNS
    transfers = cluster_transfers(logs, *output_columns, modes=modes)
    return transfers.filter(F.col("table_path").isNotNull()).select(*output_columns)


def read_preview(read_logs: DataFrame, n_rows: int) -> DataFrame:
    """Return up to ``n_rows`` arbitrary parsed cluster reads, with or without a table path."""
    output_columns = [
        name for name in ACCESS_COLUMNS if name not in ("access_mode", "cluster_id")
    ]
    reads = cluster_transfers(
        read_logs, *output_columns, modes={requests.READ_OPERATION: requests.READ}
    )
    return reads.select(*output_columns).limit(n_rows)


def platform_requests_since(logs: DataFrame, since: str) -> DataFrame:
    """Return compute platform requests at or after ``since`` (UTC), with ``event_time`` added."""
    pruned = flatten(_prune_partitions_before(logs, EVENT_DAY, since))
    prefiltered = pruned.filter(
        times.since_pushdown_filter(F.col("time"), since) & field("is_platform")
    )
    parsed = compute_once(prefiltered, event_time=field("event_time"))
    return parsed.filter(F.col("event_time") >= times.utc_literal(since))


def cluster_id_check(logs: DataFrame, since: str) -> DataFrame:
    """Return each platform request id with its extracted cluster id, or ``''`` if it has none."""
    extracted_id = requests.extract_cluster_id(field("client_request_id"))
    return select_typed(
        platform_requests_since(logs, since),
        "client_request_id",
        cluster_id=extracted_id,
    )


def cluster_id_coverage(logs: DataFrame) -> DataFrame:
    """Count platform requests per feed, in total and with a cluster id."""
    return (
        logs.filter(field("is_platform"))
        .groupBy("feed")
        .agg(
            F.count("*").alias("n_requests"),
            F.count(field("cluster_id")).alias("n_with_cluster"),
        )
    )
