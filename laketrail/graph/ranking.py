"""PageRank with a guaranteed error bound for every node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.graph.propagation import STEPS_PER_PASS, choose_join_strategy
from laketrail.graph.relays import member_node, count_successors
from laketrail.relational.joins import join_lookup
from laketrail.sources.scratch import discard, materialize_and_count


def page_rank(
    ids: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute the PageRank ``score`` of each id in the single-column DataFrame ``ids``.

    ``edges`` must come from ``build_single_route_graph``. Dangling nodes and random jumps
    distribute score uniformly, which only scales the result, so it is enough to solve
    ``score = 1 + damping * inflow`` and normalise. Scores increase monotonically from 1. Once no
    score increases by more than ``tolerance`` in a step, each is within that fraction of its limit.
    After normalising, the relative error is below ``tolerance / (1 - tolerance)``.
    """
    scores = ids.toDF("id").select(
        member_node("id").alias("src"), F.lit(1.0).alias("score")
    )
    transitions, n_relay_edges = materialize_and_count(
        _build_transition_edges(scores, edges), F.col("dst.relay")
    )
    relay_out_edges = edges.filter("src.relay") if n_relay_edges else None
    n_unconverged, stale_dfs = 1, []
    while n_unconverged > 0:
        for _ in range(STEPS_PER_PASS):
            inflow = _sum_incoming_scores(scores, transitions, relay_out_edges)
            scores = inflow.withColumn("score", 1 + damping * F.col("inflow"))
        is_unconverged = F.col("score") - F.col("previous") > tolerance
        scores, n_unconverged = materialize_and_count(scores, is_unconverged)
        discard(*stale_dfs)
        stale_dfs = [scores]
    total = scores.agg(F.sum("score")).scalar()
    return scores.select("src.id", (F.col("score") / total).alias("score"))


def _build_transition_edges(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each member's outgoing edges and a self-loop, with the transition weight as ``share``.

    The self-loop keeps the member in the result and cancels any score returned to it by a relay.
    """
    degrees = count_successors(edges).withColumn(
        "share", F.try_divide(F.lit(1), "n_outside")
    )
    self_loops = members.join(degrees, "src", "left").select(
        "src", "src", F.coalesce(-F.col("n_inside") * F.col("share"), F.lit(0.0))
    )
    return (
        join_lookup(edges, degrees, ["src"])
        .select("src", "dst", "share")
        .union(self_loops)
    )


def _sum_incoming_scores(
    scores: DataFrame, transitions: DataFrame, relay_out_edges: DataFrame | None
) -> DataFrame:
    """Sum each member's incoming contributions for one step, including any sent through relays."""
    contributions = choose_join_strategy(transitions)(
        transitions, scores.select("src", "score"), ["src"]
    )
    previous_score = F.when(F.col("src") == F.col("dst"), F.col("score"))
    inflow = contributions.groupBy("dst").agg(
        F.sum(F.col("share") * F.col("score")), F.max(previous_score)
    )
    inflow = inflow.toDF("src", "inflow", "previous")
    if relay_out_edges is None:
        return inflow
    self_loops = transitions.filter(F.col("src") == F.col("dst")).drop("share")
    forwarded = choose_join_strategy(relay_out_edges)(
        relay_out_edges.union(self_loops), inflow, ["src"]
    )
    return (
        forwarded.groupBy("dst")
        .agg(F.sum("inflow"), F.max("previous"))
        .toDF(*inflow.columns)
    )
