"""Connected and strongly connected components.

Both algorithms label nodes with the ``xxhash64`` of their id. The hash is a bijection on a single
64-bit input, so labels are as unique as ids, but their order is independent of the graph topology.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.graph.propagation import (
    distinct_nodes,
    relax,
    propagate_until_converged,
    join_node_attribute,
)
from laketrail.relational.joins import join_lookup
from laketrail.relational.windows import with_group_totals
from laketrail.sources.scratch import discard, materialize, materialize_and_count

LABELS_PER_SWEEP = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the id of its connected ``component``.

    Each iteration merges every node into the minimum label within a few hops and continues on the
    contracted graph, so the number of iterations is logarithmic even for a long chain.
    """
    assignments = distinct_nodes(edges).withColumn("component", F.col("node"))
    stale_dfs = []
    while True:
        undirected_edges, n_edges = materialize_and_count(
            _symmetrize_with_self_loops(edges)
        )
        discard(*stale_dfs)
        stale_dfs = [undirected_edges]
        if n_edges == 0:
            return assignments
        nodes = undirected_edges.filter(F.col("src") == F.col("dst")).select(
            F.col("src").alias("node")
        )
        initial_labels = nodes.withColumn("mark", F.xxhash64("node"))
        min_labels = materialize(
            relax(initial_labels, undirected_edges, {"mark": F.min})
        )
        assignments = join_lookup(
            assignments, min_labels.toDF("component", "mark"), ["component"], "left"
        )
        component = F.coalesce("mark", F.xxhash64("component"))
        assignments = assignments.select("node", component.alias("component"))
        edges = join_node_attribute(
            undirected_edges.filter(F.col("src") < F.col("dst")), min_labels, "mark"
        )
        edges = edges.select("src_mark", "dst_mark").toDF("src", "dst")


def _symmetrize_with_self_loops(edges: DataFrame) -> DataFrame:
    pairs = [("src", "dst"), ("dst", "src"), ("src", "src"), ("dst", "dst")]
    edge_structs = [
        F.struct(F.col(src).alias("src"), F.col(dst).alias("dst")) for src, dst in pairs
    ]
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.inline(F.array(*edge_structs)))
        .distinct()
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle in a relay graph, with its ``unit`` and ``size``.

    ``edges`` comes from ``build_relay_graph``. ``unit`` and ``size`` are the minimum id and the
    count of the non-relay members of the node's strongly connected component. The size is 1 for a
    member that only reaches itself through a relay.

    Each sweep computes every node's minimum ancestor label and minimum descendant label for several
    hash seeds. If the two are equal, the node and that label's pivot node are mutually reachable,
    which resolves their whole component. Nodes in a component share all labels, so the next sweep
    keeps only edges between unresolved nodes with matching labels. Two sweeps usually suffice.
    """
    edges = _trim_dangling_edges(edges)
    resolved_dfs = []
    is_unresolved = F.col("pivot").isNull()
    for first_seed in count(0, LABELS_PER_SWEEP):
        seeds = range(first_seed, first_seed + LABELS_PER_SWEEP)
        nodes, n_unresolved = materialize_and_count(
            _propagate_pivot_labels(edges, seeds), is_unresolved
        )
        resolved_dfs.append(nodes.filter(~is_unresolved))
        if n_unresolved == 0:
            break
        edges, n_edges = materialize_and_count(
            join_node_attribute(edges, nodes.filter(is_unresolved), "marks")
            .filter(F.col("src_marks") == F.col("dst_marks"))
            .select("src", "dst")
        )
        if n_edges == 0:
            break
    member_id = F.when(~F.col("node.relay"), F.col("node.id"))
    components = with_group_totals(
        reduce(DataFrame.unionByName, resolved_dfs),
        ["pivot"],
        unit=F.min(member_id),
        size=F.count(member_id),
        is_cycle=F.count("*") > 1,
    )
    return components.filter("is_cycle").select("node", "unit", "size")


def _trim_dangling_edges(edges: DataFrame) -> DataFrame:
    """Drop edges from source nodes or to sink nodes, which are common in lineage graphs."""
    nodes_with_in_edges = edges.select(F.col("dst").alias("src")).distinct()
    nodes_with_out_edges = edges.select(F.col("src").alias("dst")).distinct()
    non_source_edges = join_lookup(edges, nodes_with_in_edges, ["src"], "left_semi")
    return materialize(
        join_lookup(non_source_edges, nodes_with_out_edges, ["dst"], "left_semi")
    )


def _propagate_pivot_labels(edges: DataFrame, seeds: range) -> DataFrame:
    """Return each ``node`` with a hash of its labels (``marks``) and its ``pivot``, if resolved."""

    def build_directed_edge(forward: bool, src: str, dst: str) -> Column:
        return F.struct(
            F.col(src).withField("forward", F.lit(forward)).alias("src"),
            F.col(dst).withField("forward", F.lit(forward)).alias("dst"),
        )

    def find_pivot(seed: int, label_col: str) -> Column:
        pivot = F.struct(F.lit(seed).alias("seed"), F.min(label_col).alias("mark"))
        return F.when(
            (F.count(label_col) == 2) & (F.min(label_col) == F.max(label_col)), pivot
        )

    # Use the disjoint union of the graph and its reverse so one loop propagates in both directions.
    tagged_edges = edges.select(
        F.inline(
            F.array(
                build_directed_edge(True, "src", "dst"),
                build_directed_edge(False, "dst", "src"),
            )
        )
    )
    label_cols = {seed: f"mark_{index}" for index, seed in enumerate(seeds)}
    is_member = ~F.col("node.relay")
    initial_labels = distinct_nodes(tagged_edges).withColumns(
        {
            label_col: F.when(is_member, F.xxhash64(F.lit(seed), "node.id"))
            for seed, label_col in label_cols.items()
        }
    )
    min_labels = propagate_until_converged(
        initial_labels, tagged_edges, dict.fromkeys(label_cols.values(), F.min)
    )
    return min_labels.groupBy(F.col("node").dropFields("forward").alias("node")).agg(
        F.bit_xor(F.xxhash64("node.forward", *label_cols.values())).alias("marks"),
        F.coalesce(
            *[find_pivot(seed, label_col) for seed, label_col in label_cols.items()]
        ).alias("pivot"),
    )
