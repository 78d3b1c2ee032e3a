"""Graph reachability: exact all-pairs shortest paths and approximate reachable node counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.graph.propagation import distinct_nodes, propagate_until_converged
from laketrail.relational.joins import join_pairs
from laketrail.sources.scratch import materialize_and_count

# The search doubles its depth while its frontier has at most this many pairs per edge.
SMALL_FRONTIER_THRESHOLD = 4

# HyperLogLog with 2**12 registers: at most 4 KB, and a standard error of 1.6%.
REGISTER_BITS = 12


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return ``src``, ``dst`` and the minimum ``hops`` for every reachable pair of distinct nodes.

    Runs a breadth-first search from all nodes at once, extending only the pairs at the current
    maximum distance. A small frontier is joined with all known paths, which doubles the depth. A
    large one is joined with single edges, which avoids repeatedly generating the same pairs.
    """
    src = F.col("src")
    dst = F.col("dst")
    hops = F.col("hops")
    known_paths = frontier = direct_paths = edges.filter(src != dst).select(
        src, dst, F.lit(1).alias("hops")
    )
    n_edges = frontier_size = direct_paths.count()
    depth = 1
    while frontier_size > 0:
        extensions, step = (
            (known_paths, depth)
            if frontier_size <= SMALL_FRONTIER_THRESHOLD * n_edges
            else (direct_paths, 1)
        )
        candidate_paths = join_pairs(
            frontier.select(src, dst.alias("via")),
            extensions.withColumnRenamed("src", "via"),
            ["via"],
        )
        new_paths = (
            candidate_paths.filter(src != dst)
            .groupBy(src, dst)
            .agg((F.min(hops) + depth).alias("hops"))
            .join(known_paths, ["src", "dst"], "left_anti")
        )
        depth += step
        new_paths, frontier_size = materialize_and_count(new_paths, hops == depth)
        known_paths = known_paths.unionByName(new_paths)
        frontier = new_paths.filter(hops == depth)
    return known_paths


def estimate_reachable_counts(edges: DataFrame) -> DataFrame:
    """Estimate how many other members each member ``id`` of a relay graph can ``reach``.

    Each node starts with a HyperLogLog sketch of itself and merges in those of its successors, as
    in HyperANF (Boldi, Rosa and Vigna, 2011). The cost scales with edges, not reachable pairs.
    """

    def has_estimate_increased(new: Column, old: Column) -> Column:
        return F.hll_sketch_estimate(new) > F.hll_sketch_estimate(old)

    is_member = ~F.col("node.relay")
    self_sketch = F.hll_sketch_agg(
        F.when(is_member, F.col("node.id")), REGISTER_BITS
    ).alias("seen")
    initial_sketches = distinct_nodes(edges).groupBy("node").agg(self_sketch)
    reversed_edges = edges.select("dst", "src").toDF("src", "dst")
    sketches = propagate_until_converged(
        initial_sketches,
        reversed_edges,
        {"seen": F.hll_union_agg},
        moved=has_estimate_increased,
    )
    reachable_count = F.hll_sketch_estimate("seen") - 1
    return sketches.filter(is_member).select("node.id", reachable_count.alias("reach"))
