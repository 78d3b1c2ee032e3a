"""Propagate node values along edges until convergence."""

from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.relational.joins import is_small, join_lookup, join_pairs, salted_join
from laketrail.sources.scratch import discard, materialize, materialize_and_count

# Steps chained into one query plan before values are materialized and checked for convergence.
STEPS_PER_PASS = 6

# Most graphs converge within this many steps and avoid the cost of building shortcut edges.
STEPS_BEFORE_SHORTCUTS = 3 * STEPS_PER_PASS

# Path doubling stops when it would need more than this many rows per input edge.
SHORTCUT_ROWS_PER_EDGE = 32

# Compact the updates from this many passes into one table and discard the originals.
PASSES_PER_COMPACTION = 4

# Maps each value column to the aggregate function that merges a node's incoming messages.
MergeFunctions = Mapping[str, Callable[[Column], Column]]


def distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as a ``node`` column."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def join_node_attribute(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join a column of ``nodes`` onto the edges as ``src_<column>`` and ``dst_<column>``.

    Edges with an endpoint missing from ``nodes`` are dropped.
    """
    for endpoint in ("src", "dst"):
        edges = join_lookup(
            edges,
            nodes.select("node", column).toDF(endpoint, f"{endpoint}_{column}"),
            [endpoint],
        )
    return edges


def choose_join_strategy(
    *sides: DataFrame,
) -> Callable[[DataFrame, DataFrame, list[str]], DataFrame]:
    """Return a plain join if any side can be broadcast, otherwise a salted join to handle skew."""
    return DataFrame.join if any(map(is_small, sides)) else salted_join


def relax(
    values: DataFrame, edges: DataFrame, merge_funcs: MergeFunctions
) -> DataFrame:
    """Run one pass, replacing each node's values with its merged incoming messages at each step."""
    merge_aggs = _build_merge_aggregates(merge_funcs)
    return (
        _propagate_messages(values, edges, merge_aggs, STEPS_PER_PASS)
        .groupBy("node")
        .agg(*merge_aggs)
    )


def propagate_until_converged(
    values: DataFrame,
    edges: DataFrame,
    merge_funcs: MergeFunctions,
    moved: Callable[[Column, Column], Column] = lambda new, old: ~new.eqNullSafe(old),
) -> DataFrame:
    """Propagate values until no value satisfies ``moved(new, old)`` in a step.

    ``values`` has one row per ``node``. Merge functions may reference the edge ``weight``, which
    must be positive and defaults to 1. A node's message to itself has weight 0. Merge functions
    must be order-independent and idempotent, like min, max or set union.

    After the first pass, only changed nodes send messages and only their recipients are written.
    Once those are small enough to broadcast, the rest of the graph is scanned but not shuffled.
    Shortcut edges built by path doubling cover long chains in a logarithmic number of passes. If
    branching exceeds the shortcut row budget, the remaining passes grow with the graph's depth.
    """
    merge_aggs = _build_merge_aggregates(merge_funcs)
    is_self_loop = F.col("weight") == 0
    # A node that changed in the last step of a pass stays active, as it has yet to send the update.
    change_flags = [
        moved(merge(F.col(name)), merge(F.when(is_self_loop, F.col(name))))
        for name, merge in merge_funcs.items()
    ]
    update_aggs = [*merge_aggs, reduce(or_, change_flags).alias("moving")]

    frontier = materialize(values.select("node", *merge_funcs))
    base_edges = all_edges = _add_self_loops(edges, frontier)
    shortcuts = _iter_shortcut_edges(base_edges.filter(~is_self_loop))
    # The first state table holds every node; later ones hold only nodes that received messages.
    state_dfs, stale_dfs, n_steps = [], [frontier], 0
    while True:
        # Spark only knows the size of a materialized frontier, so run single steps on large graphs.
        steps = 1 if not is_small(all_edges) and is_small(frontier) else STEPS_PER_PASS
        updates, n_active = _merge_messages(
            _propagate_messages(frontier, all_edges, merge_aggs, steps),
            state_dfs,
            update_aggs,
        )
        if len(state_dfs) > PASSES_PER_COMPACTION:
            stale_dfs += state_dfs[1:]
            state_dfs[1:] = [materialize(_compact_values(state_dfs[1:], merge_aggs))]
        state_dfs.append(updates)
        discard(*stale_dfs)
        if n_active == 0:
            shortcuts.close()
            discard(base_edges)
            return _compact_values(state_dfs, merge_aggs)
        frontier = updates.filter("moving").drop("moving")
        stale_dfs = []
        n_steps = n_steps + steps
        if not is_small(frontier):
            stale_dfs.append(frontier := materialize(frontier))
        if (
            n_steps >= STEPS_BEFORE_SHORTCUTS
            and (shortcut_edges := next(shortcuts)) is not None
        ):
            all_edges = base_edges.unionByName(shortcut_edges)


def _build_merge_aggregates(merge_funcs: MergeFunctions) -> list[Column]:
    return [merge(F.col(name)).alias(name) for name, merge in merge_funcs.items()]


def _add_self_loops(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    weighted_edges = (
        edges if "weight" in edges.columns else edges.withColumn("weight", F.lit(1))
    )
    self_loops = nodes.selectExpr("node AS src", "node AS dst", "0 AS weight")
    return materialize(weighted_edges.unionByName(self_loops))


def _propagate_messages(
    values: DataFrame, edges: DataFrame, merge_aggs: list[Column], steps: int
) -> DataFrame:
    """Run the steps and return each ``node``'s final incoming messages with the edge ``weight``."""
    join = (
        choose_join_strategy(edges, values)
        if steps == 1
        else choose_join_strategy(edges)
    )
    senders = values.withColumnRenamed("node", "src")
    next_sender = F.col("dst").alias("src")
    for _ in range(steps - 1):
        senders = join(edges, senders, ["src"]).groupBy(next_sender).agg(*merge_aggs)
    return join(edges, senders, ["src"]).drop("src").withColumnRenamed("dst", "node")


def _as_self_messages(state_dfs: list[DataFrame]) -> DataFrame:
    combined = reduce(DataFrame.union, [df.drop("moving") for df in state_dfs])
    return combined.withColumn("weight", F.lit(0))


def _compact_values(state_dfs: list[DataFrame], merge_aggs: list[Column]) -> DataFrame:
    messages = _as_self_messages(state_dfs)
    return (
        messages.groupBy("node").agg(*merge_aggs)
        if len(state_dfs) > 1
        else messages.drop("weight")
    )


def _merge_messages(
    messages: DataFrame, state_dfs: list[DataFrame], update_aggs: list[Column]
) -> tuple[DataFrame, int]:
    """Merge messages with their recipients' previous state and count nodes flagged ``moving``."""
    temp_dfs = []
    if state_dfs and is_small(previous_state := _as_self_messages(state_dfs)):
        payload = F.struct(*previous_state.columns[1:])
        joined = messages.join(
            F.broadcast(previous_state.select("node", payload.alias("old"))), "node"
        )
        messages = joined.select("node", F.inline(F.array(payload, "old")))
    elif state_dfs:
        temp_dfs.append(messages := materialize(messages))
        recipients = messages.select("node").distinct()
        messages = messages.unionByName(
            previous_state.join(recipients, "node", "left_semi")
        )
    result = materialize_and_count(
        messages.groupBy("node").agg(*update_aggs), F.col("moving")
    )
    discard(*temp_dfs)
    return result


def _iter_shortcut_edges(edges: DataFrame) -> Iterator[DataFrame | None]:
    """Yield shortcuts for paths of exactly 2, 4, 8, ... edges, then None once over the row budget.

    Each table is discarded when the next one is materialized or the generator is closed.
    """
    row_budget = SHORTCUT_ROWS_PER_EDGE * edges.count()
    paths = edges.select("src", "dst", "weight")
    temp_dfs = []
    try:
        while 0 < _count_two_hop_paths(paths) <= row_budget:
            first_hop, second_hop = paths.toDF("src", "via", "first"), paths.toDF(
                "via", "dst", "second"
            )
            weight = F.max(F.col("first") + F.col("second")).alias("weight")
            two_hop_paths = join_pairs(first_hop, second_hop, ["via"])
            paths = materialize(two_hop_paths.groupBy("src", "dst").agg(weight))
            discard(*temp_dfs)
            temp_dfs = [paths]
            yield paths
        while True:
            yield None
    finally:
        discard(*temp_dfs)


def _count_two_hop_paths(edges: DataFrame) -> float:
    """Compute the row count of the edge self-join from node degrees."""
    endpoints = edges.select(
        F.posexplode(F.array("src", "dst")).alias("incoming", "node")
    )
    in_degree = F.sum("incoming").cast("double")
    paths_per_node = endpoints.groupBy("node").agg(
        (in_degree * (F.count("*") - in_degree)).alias("paths")
    )
    return paths_per_node.agg(F.sum("paths")).first()[0] or 0
