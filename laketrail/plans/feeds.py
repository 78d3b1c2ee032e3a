"""Data quality reports for the log feeds that lineage depends on."""

from pyspark.sql import DataFrame, SparkSession

from laketrail.operators import feed_health, feed_lines
from laketrail.plans.tables import Source, TableReader


def feed_coverage(
    spark: SparkSession, source: Source, zone: str | None = None
) -> DataFrame:
    """Report ingestion coverage for each monitored account's feeds.

    ``zone`` is the hostname suffix. It defaults to the most common suffix among loaded files,
    falling back to the public zone.
    """
    reader = TableReader(spark, source)
    return feed_health.feed_coverage(reader.logs, reader["monitored_accounts"], zone)


def log_file_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the delivery delay of the rows in each hourly log file."""
    return feed_health.log_file_lateness(TableReader(spark, source).logs)


def feed_hour_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find hours with no log file in an account's feed, where lineage may be incomplete."""
    return feed_health.feed_hour_gaps(TableReader(spark, source).logs)


def feed_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Detect incoming log fields that the declared schema would silently drop."""
    return feed_lines.detect_schema_drift(TableReader(spark, source)["feed_lines"])


def log_field_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Report missing and invalid values in the fields required for lineage."""
    return feed_health.log_field_quality(TableReader(spark, source).logs)
