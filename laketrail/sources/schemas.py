"""Schema definitions for the access logs and lookup tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Field names used by the storage service for an access log record, its ``properties`` object,
# and the time partitions in a log file's path.
RECORD_FIELDS = """
    callerIpAddress category correlationId durationMs identity location operationName
    operationVersion properties protocol resourceId resourceType schemaVersion statusCode
    statusText time uri
""".split()
PROPERTY_FIELDS = """
    accessTier accountName clientRequestId conditionsUsed contentLengthHeader downloadRange etag
    lastModifiedTime metricResponseType objectKey referrerHeader requestHeaderSize requestBodySize
    responseBodySize responseHeaderSize serverLatencyMs serviceType tlsVersion userAgentHeader
""".split()
PATH_PARTITION_FIELDS = "y m d h min".split()


def _string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def record_schema(
    fields: Iterable[str] = RECORD_FIELDS, properties: Iterable[str] = PROPERTY_FIELDS
) -> StructType:
    """Build a full or partial log schema. Leaf fields are strings, so no value can fail a load."""
    nested = {"properties": _string_schema(properties)}
    return StructType(
        [StructField(name, nested.get(name, StringType())) for name in fields]
    )


LOG_RECORD_SCHEMA = record_schema()

LOG_TABLE_SCHEMA = (
    record_schema([*RECORD_FIELDS, *PATH_PARTITION_FIELDS])
    .add("source_file", StringType())
    .add("processing_time", TimestampNTZType())
)

# String partition columns of the log tables. Dates are formatted by ``times.sortable_date_string``.
LOAD = "load"
LOAD_DAY = "load_day"
EVENT_DAY = "event_day"

# Partition value for files that span multiple days. It sorts after every date.
UNDATED = "any"

QUARANTINE_TABLE_SCHEMA = _string_schema(["line_text", "reason", "source_file"]).add(
    "processing_time", TimestampNTZType()
)

# Schema of a record's ``identity`` field, which the log tables store as a JSON string.
_AUTHORIZATION_SCHEMA = _string_schema(
    "action denyAssignmentId reason result roleAssignmentId roleDefinitionId type".split()
).add("principals", ArrayType(_string_schema(["id", "type"])))
IDENTITY_SCHEMA = (
    StructType()
    .add("authorization", ArrayType(_AUTHORIZATION_SCHEMA))
    .add("delegatedResource", _string_schema("objectId resourceId tenantId".split()))
    .add(
        "requester",
        _string_schema("appId audience objectId tenantId tokenIssuer upn".split()),
    )
    .add("tokenHash", StringType())
    .add("type", StringType())
)

INPUT_TABLES: dict[str, StructType | str] = {
    "read_logs": LOG_TABLE_SCHEMA,
    "write_logs": LOG_TABLE_SCHEMA,
    "feed_lines": """
        line_id bigint, feed string, file_path string, delivered_at timestamp_ntz, line_text string
    """,
    "job_runs": """
        run_id bigint, job_id bigint, cluster_instance struct<cluster_id: string>,
        state struct<result_state: string>, start_time timestamp_ntz, end_time timestamp_ntz,
        run_name string, creator_user_name string, task string, trigger string, format string,
        workspace string, tasks array<struct<task_key: string, cluster_id: string>>
    """,
    "metastore_inventory": """
        table_id bigint, database_name string, table_name string, Location string
    """,
    "monitored_accounts": """
        account_name string, subscription_id string, resource_group string, log_account string
    """,
    "mount_points": "mount_point string, source_url string",
    "table_filters": "name_fragment string",
}
