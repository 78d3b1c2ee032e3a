"""The job-to-table mapping and its variants."""

from pyspark.sql import DataFrame, SparkSession

from laketrail.operators import dependencies, mapping, principals
from laketrail.plans.tables import Source, TableReader
from laketrail.sources.warehouse import CatalogTable, Warehouse


def job_table_map(
    spark: SparkSession, source: Source, output: CatalogTable | None = None
) -> DataFrame:
    """Map each job to the tables it reads and writes. This is the main report.

    The result overwrites ``output``, which defaults to a table in the scratch directory.
    """
    output = output or Warehouse.temporary(spark).table("job_table_map")
    return output.publish(mapping.job_table_map(*TableReader(spark, source).lineage))


def inventory_job_map(
    spark: SparkSession,
    source: Source,
    dump: DataFrame | None = None,
    output: CatalogTable | None = None,
) -> DataFrame:
    """Build the mapping from a raw inventory dump, which only requires a ``Location`` column.

    ``dump`` overrides the source's inventory. See ``job_table_map`` for ``output``.
    """
    reader = TableReader(spark, source)
    dump = reader.inventory_dump if dump is None else dump
    output = output or Warehouse.temporary(spark).table("inventory_job_map")
    return output.publish(mapping.inventory_job_map(reader.logs, reader.runs, dump))


def table_access_events(spark: SparkSession, source: Source) -> DataFrame:
    """Match each cluster's file reads and writes to tables, including clusters with no job."""
    reader = TableReader(spark, source)
    return mapping.table_access_events(reader.logs, reader.inventory)


def run_table_map(spark: SparkSession, source: Source) -> DataFrame:
    """Map each run to its tables by cluster and time, distinguishing jobs that share a cluster."""
    return mapping.run_table_map(*TableReader(spark, source).lineage)


def task_table_map(spark: SparkSession, source: Source) -> DataFrame:
    """Map each task of a multi-task job to its tables, which the base mapping does not cover."""
    return mapping.task_table_map(*TableReader(spark, source).lineage)


def failed_run_only_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Return dependencies observed only in unsuccessful runs."""
    return mapping.failed_run_only_lineage(*TableReader(spark, source).lineage)


def decoded_path_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Match accesses to tables whose names are percent-encoded in logs but not in the metastore."""
    reader = TableReader(spark, source)
    return mapping.decoded_path_matches(reader.logs, reader.inventory)


def job_table_map_by_location(spark: SparkSession, source: Source) -> DataFrame:
    """Build the mapping by longest-prefix match on table locations, including mounted tables."""
    reader = TableReader(spark, source)
    return mapping.job_table_map_by_location(*reader.lineage, reader["mount_points"])


def job_io_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per mapped job with its name, owner, workspace, and input and output tables."""
    reader = TableReader(spark, source)
    return dependencies.job_io_summary(reader.mapping(), reader.runs)


def job_principals(spark: SparkSession, source: Source) -> DataFrame:
    """List the principals each job runs as, which need grants on its tables before migration."""
    reader = TableReader(spark, source)
    return principals.job_principals(reader.logs, reader.runs)


def lineage_drift(
    spark: SparkSession, source: Source, at: str = "2023-06-14"
) -> DataFrame:
    """Compare each job's tables before and after ``at`` to check if a plan made then is stale."""
    return mapping.lineage_drift(*TableReader(spark, source).lineage, at)
