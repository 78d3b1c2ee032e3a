"""Split groups of connected jobs into upgrade batches of similar size.

Each group is sorted topologically, with producers before consumers and jobs that use the same
tables close together. The ordering is then split into equal ranges, one per batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.graph.propagation import distinct_nodes, propagate_until_converged
from laketrail.graph.relays import member_node
from laketrail.operators.upgrade import job_components, job_layers
from laketrail.relational.joins import join_lookup
from laketrail.relational.windows import with_group_totals, with_exclusive_prefix_sum
from laketrail.sources.scratch import discard, materialize, materialize_with_metrics


def balanced_batches(mapping: DataFrame, batch_size: int) -> DataFrame:
    """Assign each job a group and a batch. Expects a stored or materialized mapping.

    A job is never in an earlier batch than its upstream jobs. Jobs in a cycle stay together, even
    if their batch exceeds ``batch_size``. ``n_shared_tables`` counts the job's tables that another
    batch also uses, which must remain readable from both catalogs between those batches.
    """
    members, unit_graph = job_layers(mapping)
    jobs = members.withColumnRenamed("id", "job_id")
    jobs = materialize(jobs.join(job_components(mapping), "job_id"))
    job_tables = mapping.select("job_id", "table_id").distinct()
    communities = _detect_communities(
        join_lookup(job_tables, jobs, ["job_id"]).select("unit", "table_id")
    )
    job_batches = materialize(
        _cut(jobs, _assign_unit_positions(communities, jobs, unit_graph), batch_size)
    )

    batch = F.col("batch")
    tables = with_group_totals(
        join_lookup(job_tables, job_batches, ["job_id"]),
        ["table_id"],
        shared=F.min(batch) < F.max(batch),
    )
    shared_counts = tables.groupBy("job_id").agg(
        F.count_if("shared").alias("n_shared_tables")
    )
    with_batch_sizes = with_group_totals(
        job_batches, ["group_id", "batch"], n_batch_jobs=F.count("*")
    )
    return with_batch_sizes.join(shared_counts, "job_id").select(
        "job_id",
        "group_id",
        batch,
        F.col("unit").alias("unit_id"),
        "wave",
        "n_batch_jobs",
        "n_shared_tables",
    )


def _detect_communities(unit_tables: DataFrame) -> DataFrame:
    """Detect communities by weighted label propagation, alternating between tables and units.

    A table's weight is divided among its units, so widely used tables have little influence.
    Iteration stops when the total vote for the units' own communities no longer increases.
    """

    def select_top_label(votes: DataFrame, node_col: str) -> DataFrame:
        totals = votes.groupBy(node_col, "community").agg(F.sum("vote").alias("votes"))
        top_label = F.max_by("community", F.struct("votes", "community"))
        return totals.groupBy(node_col).agg(
            top_label.alias("community"), F.max("votes").alias("support")
        )

    vote_weight = F.ceil(1e6 / F.count("*"))
    edges = materialize(
        with_group_totals(unit_tables.distinct(), ["table_id"], vote=vote_weight)
    )
    labels = edges.select("unit").distinct().withColumn("community", F.xxhash64("unit"))
    best_support, to_discard = -1, []
    while True:
        table_labels = select_top_label(
            join_lookup(edges, labels, ["unit"]), "table_id"
        )
        new_labels, metrics = materialize_with_metrics(
            select_top_label(join_lookup(edges, table_labels, ["table_id"]), "unit"),
            support=F.coalesce(F.sum("support"), F.lit(0)),
        )
        if metrics["support"] <= best_support:
            discard(new_labels)
            return labels.select("unit", "community")
        discard(*to_discard)
        labels = new_labels
        best_support = metrics["support"]
        to_discard = [new_labels]


def _assign_unit_positions(
    communities: DataFrame, jobs: DataFrame, unit_graph: DataFrame
) -> DataFrame:
    """Set each unit's sort key, ``place``, to the max of its community's and its upstream units'.

    Communities are ranked by the latest wave among their units, so few units need to move later.
    """
    waves = jobs.filter(F.col("job_id") == F.col("unit")).select("unit", "wave")
    units = with_group_totals(
        communities.join(waves, "unit"), ["community"], depth=F.max("wave")
    )
    # Pack both values into one long that sorts by depth, then by community.
    sort_key = F.shiftleft(F.col("depth").cast("long"), 32) + F.shiftrightunsigned(
        "community", 32
    )
    initial_positions = units.select(
        member_node("unit").alias("node"), sort_key.alias("place")
    )
    relays = (
        distinct_nodes(unit_graph).filter("node.relay").withColumn("place", F.lit(0))
    )
    positions = propagate_until_converged(
        initial_positions.unionByName(relays), unit_graph, {"place": F.max}
    )
    return positions.filter(~F.col("node.relay")).select(
        F.col("node.id").alias("unit"), "place"
    )


def _cut(jobs: DataFrame, positions: DataFrame, batch_size: int) -> DataFrame:
    """Assign each job to the batch that contains its unit's midpoint in the sort order."""
    units = with_group_totals(
        jobs.filter(F.col("job_id") == F.col("unit")),
        ["component"],
        group_id=F.min("unit"),
        n_jobs=F.sum("size"),
    ).join(positions, "unit")
    unit_offsets = with_exclusive_prefix_sum(
        units, ["group_id"], ["place", "wave", "unit"], F.col("size"), "before"
    )
    n_batches = F.ceil(F.col("n_jobs") / batch_size)
    batch = F.floor((F.col("before") + F.col("size") / 2) * n_batches / F.col("n_jobs"))
    unit_batches = unit_offsets.select(
        "unit", "group_id", batch.cast("int").alias("batch")
    )
    return join_lookup(jobs, unit_batches, ["unit"]).select(
        "job_id", "unit", "wave", "group_id", "batch"
    )
