"""Dependency graph and upgrade planning reports built from the job-to-table mapping."""

from pyspark.sql import DataFrame, SparkSession

from laketrail.operators import batches, coverage, dependencies, shared_inputs, upgrade
from laketrail.plans import lookups
from laketrail.plans.tables import Source, TableReader
from laketrail.sources.scratch import materialize


def table_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return table-to-table lineage edges with the job count for each edge."""
    return dependencies.table_edges(TableReader(spark, source).dependencies())


def job_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return dependency edges between producer and consumer jobs."""
    return dependencies.job_edges(TableReader(spark, source).dependencies())


def cross_workspace_dependencies(spark: SparkSession, source: Source) -> DataFrame:
    """Find tables written in one workspace and read in another, which couples their upgrades."""
    reader = TableReader(spark, source)
    return dependencies.cross_workspace_dependencies(reader.mapping(), reader.runs)


def downstream_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return each table's transitive downstream tables and their distance in hops."""
    return dependencies.downstream_impact(TableReader(spark, source).dependencies())


def approx_downstream_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each table's downstream table count, for graphs too large to list all pairs."""
    return dependencies.downstream_reach(TableReader(spark, source).dependencies())


def table_criticality_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Score each table by its downstream dependencies to help prioritize testing."""
    return dependencies.table_criticality_rank(
        TableReader(spark, source).dependencies()
    )


def dependency_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find jobs with circular dependencies, which cannot be upgraded sequentially."""
    return upgrade.dependency_cycles(TableReader(spark, source).dependencies())


def table_upgrade_waves(spark: SparkSession, source: Source) -> DataFrame:
    """Assign tables to waves so that each is upgraded after all its upstream tables."""
    return upgrade.table_upgrade_waves(TableReader(spark, source).dependencies())


def job_upgrade_waves(spark: SparkSession, source: Source) -> DataFrame:
    """Assign jobs to waves so that producers are upgraded before consumers."""
    return upgrade.job_upgrade_waves(TableReader(spark, source).dependencies())


def owner_upgrade_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """List each owner's jobs by upgrade wave, with the owners of prerequisite jobs."""
    reader = TableReader(spark, source)
    return upgrade.owner_upgrade_worklist(reader.dependencies(), reader.runs)


def migration_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return disjoint groups of jobs and tables that can be upgraded independently."""
    return upgrade.migration_groups(TableReader(spark, source).dependencies())


def balanced_upgrade_batches(
    spark: SparkSession, source: Source, batch_size: int = 25
) -> DataFrame:
    """Split large groups into batches of about ``batch_size`` jobs, with few cross-batch tables."""
    return batches.balanced_batches(
        TableReader(spark, source).dependencies(), batch_size
    )


def upgrade_readiness(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each table can be migrated independently and list any blockers."""
    reader = TableReader(spark, source)
    locations_df = materialize(lookups.resolved_locations(spark, source))
    non_job_clients_df = coverage.non_job_table_clients(*reader.lineage)
    return upgrade.upgrade_readiness(
        reader.dependencies(), locations_df, non_job_clients_df
    )


def similar_jobs(
    spark: SparkSession,
    source: Source,
    min_similarity: float = 0.5,
    min_shared: int = 2,
) -> DataFrame:
    """Find job pairs with similar input tables, as candidates to merge or upgrade together."""
    dependencies_df = TableReader(spark, source).dependencies()
    return shared_inputs.similar_jobs(dependencies_df, min_similarity, min_shared)


def co_read_table_sets(
    spark: SparkSession, source: Source, min_jobs: int = 3, max_size: int = 4
) -> DataFrame:
    """Find sets of tables that several jobs read together, as candidates to migrate as a unit."""
    dependencies_df = TableReader(spark, source).dependencies()
    return shared_inputs.co_read_table_sets(dependencies_df, min_jobs, max_size)
