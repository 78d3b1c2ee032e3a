"""Topological layering of dependency graphs that may contain cycles."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.graph.components import strongly_connected_components
from laketrail.graph.propagation import distinct_nodes, propagate_until_converged
from laketrail.graph.relays import member_node
from laketrail.relational.joins import join_lookup
from laketrail.sources.scratch import materialize


class TopologicalLayers(NamedTuple):
    """Each ``id`` with its ``unit``, unit ``size`` and ``wave``, plus the condensed unit graph."""

    members: DataFrame
    unit_graph: DataFrame


def compute_layers(ids: DataFrame, edges: DataFrame) -> TopologicalLayers:
    """Assign the single-column ``ids`` to topological waves, using ``build_relay_graph`` edges.

    Each strongly connected component forms one unit, identified by its minimum id. The units form
    a DAG, and a unit's wave is the length of the longest path that leads to it.
    """
    cycles = materialize(strongly_connected_components(edges))
    unit_graph = materialize(_condense_cycles(edges, cycles))
    # Measure depth in half hops, since one hop through a relay spans two edges.
    edge_weight = F.when(F.col("src.relay") | F.col("dst.relay"), 1).otherwise(2)
    depths = propagate_until_converged(
        distinct_nodes(unit_graph).withColumn("depth", F.lit(0)),
        unit_graph.withColumn("weight", edge_weight),
        {"depth": lambda depth: F.max(depth + F.col("weight"))},
    )
    waves = depths.filter(~F.col("node.relay")).select(
        F.col("node.id").alias("unit"), (F.col("depth") / 2).cast("int").alias("wave")
    )
    units = (
        ids.toDF("id")
        .join(cycles, member_node("id") == F.col("node"), "left")
        .select("id", F.coalesce("unit", "id").alias("unit"), "size")
    )
    members = join_lookup(units, waves, ["unit"], "left").fillna({"size": 1, "wave": 0})
    return TopologicalLayers(members.select("id", "unit", "size", "wave"), unit_graph)


def _condense_cycles(edges: DataFrame, cycles: DataFrame) -> DataFrame:
    """Contract each strongly connected component into its minimum-id member."""
    for endpoint in ("src", "dst"):
        units = cycles.select(
            F.col("node").alias(endpoint), member_node("unit").alias("unit")
        )
        edges = join_lookup(edges, units, [endpoint], "left")
        edges = edges.withColumn(endpoint, F.coalesce("unit", endpoint)).drop("unit")
    return edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
