"""Reports that parse, cast and aggregate the storage access logs."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from laketrail.functions.sql import parsed_reads
from laketrail.operators import access_times, logs, principals, rule_checks, traffic
from laketrail.plans.tables import Source, TableReader

# Default start dates of the reporting periods, in UTC.
CLUSTER_CHECK_SINCE = "2023-01-01"
ACCESS_TIMES_SINCE = "2023-06-07"


def typed_logs(spark: SparkSession, source: Source) -> DataFrame:
    """Union the string-typed read and write logs and parse timestamps, numbers and cluster IDs."""
    return logs.typed_logs(TableReader(spark, source).logs)


def cluster_id_check(
    spark: SparkSession, source: Source, since: str = CLUSTER_CHECK_SINCE
) -> DataFrame:
    """List each platform read's request ID and parsed cluster ID to verify that they are logged."""
    return logs.cluster_id_check(TableReader(spark, source)["read_logs"], since)


def cluster_id_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the platform requests in each feed that have the cluster ID needed for attribution."""
    return logs.cluster_id_coverage(TableReader(spark, source).logs)


def file_access_times(
    spark: SparkSession, source: Source, since: str = ACCESS_TIMES_SINCE
) -> DataFrame:
    """Collect the distinct read and write timestamps for each cluster and file."""
    reader = TableReader(spark, source)
    return access_times.file_access_times(
        reader["read_logs"], reader["write_logs"], since
    )


def hourly_file_access_times(
    spark: SparkSession, source: Source, since: str = ACCESS_TIMES_SINCE
) -> DataFrame:
    """Return ``file_access_times`` grouped by hour to bound row size for long-running clusters."""
    reader = TableReader(spark, source)
    feeds = reader["read_logs"], reader["write_logs"]
    return access_times.file_access_times(*feeds, since, by_hour=True)


def filtered_access_times(
    spark: SparkSession, source: Source, since: str = ACCESS_TIMES_SINCE
) -> DataFrame:
    """Filter ``file_access_times`` to the tables in ``table_filters`` for a trial on a subset."""
    table_filters = TableReader(spark, source)["table_filters"]
    return access_times.filter_by_table_names(
        file_access_times(spark, source, since), table_filters
    )


def parsed_access(spark: SparkSession, source: Source) -> DataFrame:
    """Return cluster file reads and writes with their storage account, container and table path."""
    return logs.parsed_access(TableReader(spark, source).logs)


def parsed_read_preview(
    spark: SparkSession, source: Source, n_rows: int = 100
) -> DataFrame:
    """Preview parsed reads to validate the path rules before mapping all logs."""
    return logs.read_preview(TableReader(spark, source)["read_logs"], n_rows)


def sql_parsed_reads(
    spark: SparkSession, source: Source, log_table: str = "read_logs"
) -> DataFrame:
    """Parse all cluster file reads with the user-facing SQL functions."""
    view_name = f"logs_{uuid.uuid4().hex}"
    TableReader(spark, source)[log_table].createTempView(view_name)
    try:
        return parsed_reads(spark, view_name)
    finally:
        spark.catalog.dropTempView(view_name)


def uri_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each logged URI into account, container and table path using the marker rule."""
    return rule_checks.uri_parts(TableReader(spark, source).logs)


def uri_parts_regex(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each logged URI using the regex rule, which also handles file types with no marker."""
    return rule_checks.uri_parts_by_pattern(TableReader(spark, source).logs)


def path_rule_disagreements(spark: SparkSession, source: Source) -> DataFrame:
    """Report table paths where the marker and regex rules differ, and which is in the metastore."""
    reader = TableReader(spark, source)
    return rule_checks.path_rule_disagreements(reader.logs, reader.inventory)


def cluster_rule_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the two rules for extracting a cluster ID from a request ID."""
    reader = TableReader(spark, source)
    return rule_checks.cluster_rule_agreement(reader.logs, reader.runs)


def identity_authorizations(spark: SparkSession, source: Source) -> DataFrame:
    """Report granted and denied actions by principal and role."""
    return principals.identity_authorizations(TableReader(spark, source).logs)


def operation_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count requests by operation and client type, including those excluded from the mapping."""
    return traffic.operation_mix(TableReader(spark, source).logs)


def storage_traffic_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate requests, failures and bytes by account, container and day for migration sizing."""
    return traffic.storage_traffic_rollup(TableReader(spark, source).logs)


def approx_latency_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate latency percentiles by account and operation as a pre-upgrade baseline."""
    return traffic.latency_percentiles(TableReader(spark, source).logs)


def approx_hot_files(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Estimate which files receive at least ``share`` of a storage account's daily reads."""
    return traffic.hot_files(TableReader(spark, source)["read_logs"], share)
