"""Reports on coverage gaps in the job-to-table mapping."""

from pyspark.sql import DataFrame, SparkSession

from laketrail.operators import coverage
from laketrail.plans.tables import Source, TableReader


def attribution_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count log rows mapped to a job and table, and those dropped at each attribution stage."""
    return coverage.attribution_funnel(*TableReader(spark, source).lineage)


def unmapped_events(spark: SparkSession, source: Source) -> DataFrame:
    """Report parsed access events that are missing a matching job, table or both."""
    return coverage.unmapped_events(*TableReader(spark, source).lineage)


def untouched_tables(spark: SparkSession, source: Source) -> DataFrame:
    """List tables with no logged access, distinguishing unobservable from apparently idle ones."""
    reader = TableReader(spark, source)
    return coverage.untouched_tables(
        reader.logs, reader.inventory, reader["monitored_accounts"]
    )


def unregistered_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Find paths that clusters access as tables but that are not registered in the metastore."""
    return coverage.unregistered_paths(*TableReader(spark, source).lineage)


def jobs_without_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """List jobs missing from the mapping, with the reason, for follow-up with their owners."""
    return coverage.jobs_without_lineage(*TableReader(spark, source).lineage)


def shared_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Find clusters shared by multiple jobs, where the mapping attributes all tables to each job."""
    reader = TableReader(spark, source)
    return coverage.shared_clusters(reader.logs, reader.runs)


def non_job_table_clients(spark: SparkSession, source: Source) -> DataFrame:
    """List each table's external tools and interactive clusters, which a job upgrade would break."""
    return coverage.non_job_table_clients(*TableReader(spark, source).lineage)


def lineage_discovery_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Report new dependencies per day to assess whether enough log history has been loaded."""
    return coverage.lineage_discovery_curve(TableReader(spark, source).mapping())
