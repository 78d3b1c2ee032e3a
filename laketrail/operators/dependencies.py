"""Derive job-to-job and table-to-table dependencies from the mapping.

Most functions read the mapping more than once, so pass a stored or materialized one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.functions.requests import is_read, is_write
from laketrail.graph.distances import shortest_path_lengths, estimate_reachable_counts
from laketrail.graph.ranking import page_rank
from laketrail.graph.relays import build_single_route_graph, count_successors
from laketrail.operators.runs import job_details
from laketrail.relational.joins import join_lookup, join_pairs
from laketrail.sources.scratch import materialize


def table_edges(mapping: DataFrame) -> DataFrame:
    """Return table lineage edges, where a job reads the source and writes the target."""
    inputs = mapping.filter(is_read()).select(
        "job_id", F.col("table_id").alias("source_table_id")
    )
    outputs = mapping.filter(is_write()).select(
        "job_id", F.col("table_id").alias("target_table_id")
    )
    return (
        join_pairs(inputs, outputs, ["job_id"])
        .filter(F.col("source_table_id") != F.col("target_table_id"))
        .groupBy("source_table_id", "target_table_id")
        .agg(F.count("*").alias("n_jobs"))
    )


def job_edges(mapping: DataFrame) -> DataFrame:
    """Return job dependency edges, where one job writes a table that the other reads."""
    readers = mapping.filter(is_read()).select(
        "table_id", F.col("job_id").alias("reader_job_id")
    )
    writers = mapping.filter(is_write()).select(
        "table_id", F.col("job_id").alias("writer_job_id")
    )
    return (
        join_pairs(readers, writers, ["table_id"])
        .filter(F.col("writer_job_id") != F.col("reader_job_id"))
        .groupBy("writer_job_id", "reader_job_id")
        .agg(F.count("*").alias("n_tables"))
    )


def job_io_summary(mapping: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each mapped job's name, owner, workspace, and input and output table names."""
    table = F.struct(
        "table_id", F.concat_ws(".", "database_name", "table_name").alias("name")
    )

    def collect_names(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, table)))["name"]

    job_tables = mapping.groupBy("job_id").agg(
        collect_names(is_read()).alias("input_tables"),
        collect_names(is_write()).alias("output_tables"),
    )
    return job_details(runs).join(job_tables, "job_id")


def cross_workspace_dependencies(mapping: DataFrame, runs: DataFrame) -> DataFrame:
    """Return tables written in one workspace and read in another, with job counts for each side.

    Jobs are pre-aggregated by workspace, so the join pairs workspaces rather than individual jobs.
    """
    workspaces = job_details(runs).select("job_id", "workspace").dropna()
    job_counts = materialize(
        join_lookup(mapping, workspaces, ["job_id"])
        .groupBy("table_id", "access_mode", "workspace")
        .count()
    )

    def select_counts(condition: Column, role: str) -> DataFrame:
        role_counts = job_counts.filter(condition).select(
            "table_id", "workspace", "count"
        )
        return role_counts.toDF("table_id", f"{role}_workspace", f"n_{role}_jobs")

    pairs = join_lookup(
        select_counts(is_read(), "reader"),
        select_counts(is_write(), "writer"),
        ["table_id"],
    )
    return pairs.filter(F.col("writer_workspace") != F.col("reader_workspace")).select(
        "table_id",
        "writer_workspace",
        "reader_workspace",
        "n_writer_jobs",
        "n_reader_jobs",
    )


def downstream_impact(mapping: DataFrame) -> DataFrame:
    """Return all tables downstream of each table, with the shortest path length in hops."""
    edges = materialize(table_edges(mapping).drop("n_jobs").toDF("src", "dst"))
    return shortest_path_lengths(edges).toDF("table_id", "downstream_table_id", "hops")


def downstream_reach(mapping: DataFrame) -> DataFrame:
    """Count each table's direct dependents and estimate its total number of downstream tables."""
    edges = build_single_route_graph(mapping, "table_id", via="job_id", sends=is_read())
    estimates = estimate_reachable_counts(edges).toDF("table_id", "reach")
    return (
        _add_successor_count(mapping.select("table_id").distinct(), edges, "n_direct")
        .join(estimates, "table_id", "left")
        .select(
            "table_id",
            "n_direct",
            F.greatest("reach", "n_direct").alias("approx_reach"),
        )
    )


def table_criticality_rank(mapping: DataFrame) -> DataFrame:
    """Run PageRank on the reversed lineage graph, so tables feeding critical tables score high."""
    edges = build_single_route_graph(mapping, "table_id", via="job_id", sends=is_read())
    reversed_edges = edges.select("dst", "src").toDF("src", "dst")
    scores = page_rank(mapping.select("table_id").distinct(), reversed_edges).toDF(
        "table_id", "score"
    )
    return _add_successor_count(scores, edges, "n_dependents")


def _add_successor_count(
    tables: DataFrame, edges: DataFrame, output_col: str
) -> DataFrame:
    counts = (
        count_successors(edges)
        .select("src.id", "n_outside")
        .toDF("table_id", output_col)
    )
    return tables.join(counts, "table_id", "left").fillna({output_col: 0})
