"""Ordering and grouping of jobs and tables for migration to a new catalog.

These functions scan the mapping multiple times, so pass a stored or materialized DataFrame.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.functions.requests import is_read, is_write
from laketrail.graph.components import (
    connected_components,
    strongly_connected_components,
)
from laketrail.graph.layers import TopologicalLayers, compute_layers
from laketrail.graph.relays import (
    member_node,
    build_relay_graph,
    build_single_route_graph,
    count_successors,
)
from laketrail.operators.inventory import TABLE_NAME_COLUMNS, tables_with_overlaps
from laketrail.operators.runs import job_details
from laketrail.relational.joins import flag_matches, join_fanout, join_lookup
from laketrail.relational.windows import with_group_totals
from laketrail.sources.scratch import materialize


def job_graph(mapping: DataFrame) -> DataFrame:
    """Build the relay graph that connects each table's writer jobs to its reader jobs."""
    return build_relay_graph(mapping, "job_id", via="table_id", sends=is_write())


def job_layers(mapping: DataFrame) -> TopologicalLayers:
    """Group all mapped jobs into topological layers (waves), producers first."""
    return compute_layers(mapping.select("job_id").distinct(), job_graph(mapping))


def dependency_cycles(mapping: DataFrame) -> DataFrame:
    """Return jobs in dependency cycles, with each cycle's ID (its minimum job ID) and size."""
    cyclic_jobs = strongly_connected_components(job_graph(mapping)).filter(
        ~F.col("node.relay") & (F.col("size") > 1)
    )
    return cyclic_jobs.select("node.id", "unit", "size").toDF(
        "job_id", "cycle_id", "cycle_size"
    )


def table_upgrade_waves(mapping: DataFrame) -> DataFrame:
    """Assign each table a wave after its upstream tables. Tables in a cycle share a wave."""
    graph = build_relay_graph(mapping, "table_id", via="job_id", sends=is_read())
    return compute_layers(mapping.select("table_id").distinct(), graph).members.select(
        F.col("id").alias("table_id"),
        F.col("unit").alias("unit_id"),
        (F.col("size") > 1).alias("in_cycle"),
        "wave",
    )


def job_upgrade_waves(mapping: DataFrame) -> DataFrame:
    """Assign each job a wave, producers first, and count direct upstream jobs outside its cycle."""
    job_waves = materialize(_job_waves(mapping))
    upstream_graph = build_single_route_graph(
        mapping, "job_id", via="table_id", sends=is_read()
    )
    successor_counts = count_successors(
        upstream_graph, groups=job_waves.select(member_node("job_id"), "unit_id")
    )
    upstream_counts = successor_counts.select("src.id", "n_outside").toDF(
        "job_id", "n_waits_for"
    )
    return job_waves.join(upstream_counts, "job_id", "left").fillna({"n_waits_for": 0})


def owner_upgrade_worklist(mapping: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the job IDs, table count and upstream owners for each owner and wave.

    Each table's readers and writers are aggregated by owner first to avoid a job-to-job join.
    """
    owners = job_details(runs).select("job_id", "owner")
    jobs = _job_waves(mapping).join(owners, "job_id", "left")
    usage = materialize(join_lookup(mapping, jobs, ["job_id"]))
    reads = usage.filter(is_read()).select("table_id", "wave", "owner").distinct()
    writes = (
        usage.filter(is_write())
        .groupBy("table_id", F.col("owner").alias("writer"))
        .agg(F.min("wave").alias("written_in"))
    )
    # A writer in the reader's cycle shares its wave; any other writer is in an earlier wave.
    owner_dependencies = join_fanout(reads, writes, ["table_id"]).filter(
        (F.col("written_in") < F.col("wave"))
        & ~F.col("writer").eqNullSafe(F.col("owner"))
    )
    return (
        usage.unionByName(owner_dependencies, allowMissingColumns=True)
        .groupBy("owner", "wave")
        .agg(
            F.sort_array(F.collect_set("job_id")).alias("job_ids"),
            F.count_distinct("table_id").alias("n_tables"),
            F.sort_array(F.collect_set("writer")).alias("waits_for_owners"),
        )
    )


def _job_waves(mapping: DataFrame) -> DataFrame:
    return job_layers(mapping).members.drop("size").toDF("job_id", "unit_id", "wave")


def job_components(mapping: DataFrame) -> DataFrame:
    """Assign each ``job_id`` a connected ``component``, linking jobs that share a table.

    Each of a table's jobs is linked to its minimum job ID. This yields the same components as
    linking all pairs, with only one edge per mapping row.
    """
    with_min_job = with_group_totals(mapping, ["table_id"], least_job=F.min("job_id"))
    edges = materialize(
        with_min_job.select("job_id", "least_job").distinct().toDF("src", "dst")
    )
    return connected_components(edges).withColumnRenamed("node", "job_id")


def migration_groups(mapping: DataFrame) -> DataFrame:
    """Split jobs and tables into independent groups, each identified by its minimum job ID."""
    jobs = materialize(job_components(mapping))
    min_job_per_table = mapping.groupBy("table_id").agg(F.min("job_id").alias("job_id"))
    tables = join_lookup(min_job_per_table, jobs, ["job_id"])

    def select_nodes(df: DataFrame, node_type: str) -> DataFrame:
        return df.select(F.lit(node_type), f"{node_type}_id", "component")

    is_job = F.col("node_type") == "job"
    return with_group_totals(
        select_nodes(jobs, "job")
        .union(select_nodes(tables, "table"))
        .toDF("node_type", "node_id", "component"),
        ["component"],
        group_id=F.min(F.when(is_job, F.col("node_id"))),
        n_jobs=F.count_if(is_job),
        n_tables=F.count_if(~is_job),
    ).drop("component")


def upgrade_readiness(
    mapping: DataFrame, resolved_locations: DataFrame, non_job_clients: DataFrame
) -> DataFrame:
    """Check whether each table can be migrated independently and list any blockers.

    ``resolved_locations`` is the output of ``resolved_locations``, and ``non_job_clients`` is the
    output of ``non_job_table_clients``.
    """
    job_counts = mapping.groupBy("table_id").agg(
        F.count_distinct("job_id").alias("n_jobs"),
        F.count_if(is_write()).alias("n_writers"),
    )
    non_job_writers = non_job_clients.filter(F.col("feed") == "write")
    tables = resolved_locations.join(job_counts, "table_id", "left").fillna(
        {"n_jobs": 0}
    )
    tables = flag_matches(
        tables, tables_with_overlaps(resolved_locations), ["table_id"], "overlaps"
    )
    tables = flag_matches(tables, non_job_writers, ["table_id"], "has_other_writer")
    blocker_conditions = {
        "no_storage_location": F.col("location_kind").isin("none", "unresolved"),
        "overlapping_location": F.col("overlaps"),
        "several_writer_jobs": F.col("n_writers") > 1,
        "non_job_writer": F.col("has_other_writer"),
    }
    blockers = F.array_compact(
        F.array(
            *[F.when(condition, name) for name, condition in blocker_conditions.items()]
        )
    )
    return tables.select(
        "table_id",
        "n_jobs",
        blockers.alias("obstacles"),
        (F.size(blockers) == 0).alias("ready"),
    )


def table_upgrade_plan(
    mapping: DataFrame, job_waves: DataFrame, readiness: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return each table's catalog registration wave and the waves of its last writer and last job.

    ``job_waves`` is the output of ``job_upgrade_waves``, and ``readiness`` is the output of
    ``upgrade_readiness``. A wave column is null if the table has no corresponding jobs.
    """
    usage = join_lookup(mapping, job_waves.select("job_id", "wave"), ["job_id"])
    table_waves = usage.groupBy("table_id").agg(
        F.min("wave").alias("register_wave"),
        F.max(F.when(is_write(), F.col("wave"))).alias("writers_done_wave"),
        F.max("wave").alias("retire_wave"),
    )
    tables = inventory.select("table_id", *TABLE_NAME_COLUMNS).join(
        readiness, "table_id"
    )
    return tables.join(table_waves, "table_id", "left").select(
        "table_id", *TABLE_NAME_COLUMNS, "n_jobs", *table_waves.columns[1:], "obstacles"
    )
