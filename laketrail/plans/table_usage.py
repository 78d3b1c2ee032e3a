"""Reports on how each table is used."""

from pyspark.sql import DataFrame, SparkSession

from laketrail.operators import principals, sketches, table_activity
from laketrail.plans.tables import Source, TableReader
from laketrail.sources.warehouse import CatalogTable, Warehouse


def table_usage_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return traffic metrics, reader and writer job counts, and the lineage role of each table."""
    return table_activity.table_usage_profile(*TableReader(spark, source).lineage)


def partition_access(spark: SparkSession, source: Source) -> DataFrame:
    """Count reads and writes per partition so that active partitions can be migrated first."""
    reader = TableReader(spark, source)
    return table_activity.partition_access(reader.logs, reader.inventory)


def table_commit_history(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct each table's commit history from Delta log writes and count missing versions."""
    reader = TableReader(spark, source)
    return table_activity.table_commit_history(reader["write_logs"], reader.inventory)


def principal_table_grants(spark: SparkSession, source: Source) -> DataFrame:
    """List the table privileges that each principal needs in the new catalog."""
    reader = TableReader(spark, source)
    return principals.principal_table_grants(reader.logs, reader.inventory)


def concurrent_writers(spark: SparkSession, source: Source) -> DataFrame:
    """Find clusters that wrote to a table concurrently and must be cut over together."""
    reader = TableReader(spark, source)
    return table_activity.concurrent_writers(reader.logs, reader.inventory)


def read_provenance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest write, and its age, as of each cluster's first read of a table."""
    reader = TableReader(spark, source)
    return table_activity.read_provenance(reader.logs, reader.inventory)


def cutover_quiet_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Find each table's longest daily idle period for use as its cutover window."""
    reader = TableReader(spark, source)
    return table_activity.cutover_quiet_hours(reader.logs, reader.inventory)


def approx_table_distincts(
    spark: SparkSession, source: Source, summaries: CatalogTable | None = None
) -> DataFrame:
    """Estimate the number of distinct files and clusters per table.

    Estimates come from daily sketches published to ``summaries``, which defaults to a table in the
    scratch directory. The sketches can be merged over any date range without rescanning the logs.
    """
    reader = TableReader(spark, source)
    summaries = summaries or Warehouse.temporary(spark).table("daily_table_summaries")
    daily_sketches = summaries.publish(
        sketches.daily_table_summaries(reader.logs, reader.inventory)
    )
    return sketches.table_distincts(daily_sketches)
