"""Reports on the two lookup tables: the metastore inventory and the job run history."""

from pyspark.sql import DataFrame, SparkSession

from laketrail.operators import coverage, inventory, runs
from laketrail.plans.tables import Source, TableReader
from laketrail.sources.scratch import materialize


def inventory_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Split each table's location into account, container and path to verify that it parses."""
    return inventory.inventory_locations(TableReader(spark, source).inventory)


def successful_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cluster used by each successful job run."""
    return runs.successful_runs(TableReader(spark, source).runs)


def lookup_table_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Count tables and runs that are missing values required by the mapping."""
    reader = TableReader(spark, source)
    return coverage.lookup_table_checks(reader.runs, reader.inventory)


def resolved_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each table's physical storage location, resolving mount points and blob endpoints."""
    reader = TableReader(spark, source)
    return inventory.resolved_locations(reader.inventory, reader["mount_points"])


def overlapping_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Find tables with identical or nested locations, which cannot be migrated separately."""
    return inventory.overlapping_locations(
        materialize(resolved_locations(spark, source))
    )


def database_storage_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the storage root to register in the new catalog for each database and container."""
    reader = TableReader(spark, source)
    return inventory.database_storage_roots(reader.inventory, reader["mount_points"])
