"""Build dependency graphs whose size is linear in the size of the input mapping.

A table with a million writers and a million readers implies 10**12 job-to-job edges. To avoid this,
the table can become an intermediate node, or relay, with an edge from each writer and to each
reader. The same applies to a job that connects many tables. Nodes are structs of ``relay`` and
``id``; non-relay nodes are called members.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.relational.joins import join_lookup
from laketrail.relational.windows import with_group_totals
from laketrail.sources.scratch import materialize, materialize_and_count

# Relays lengthen paths, so they are only used where direct edges would exceed this many per row.
MAX_EDGES_PER_ROW = 4

# Single-route graphs use a higher threshold, because each combination of relays also adds edges.
MAX_COUNTED_EDGES_PER_ROW = 32


def member_node(id_col: str) -> Column:
    """Build a member (non-relay) node struct from an id column."""
    return _node_struct(False, F.col(id_col))


def build_relay_graph(df: DataFrame, id_col: str, via: str, sends: Column) -> DataFrame:
    """Build and materialize a graph connecting the senders of each ``via`` key to its receivers.

    ``df`` is scanned multiple times.
    """
    return materialize(_build_edges(df, id_col, via, sends, MAX_EDGES_PER_ROW))


def build_single_route_graph(
    df: DataFrame, id_col: str, via: str, sends: Column
) -> DataFrame:
    """Build a relay graph with one route per member-successor pair, so successors can be counted.

    Members that send to the same set of relays share one merged relay connected to all receivers.
    """
    has_relay = F.col("src.relay") | F.col("dst.relay")
    edges = _build_edges(df, id_col, via, sends, MAX_COUNTED_EDGES_PER_ROW)
    edges, n_relay_edges = materialize_and_count(edges, has_relay)
    if n_relay_edges == 0:
        return edges
    merged_relay = _node_struct(True, F.bit_xor(F.xxhash64("dst.id")))
    relay_in_edges = with_group_totals(
        edges.filter("dst.relay"), ["src"], combined=merged_relay
    )
    relay_mapping = relay_in_edges.select(
        F.col("dst").alias("src"), "combined"
    ).distinct()
    relay_out_edges = join_lookup(
        edges.filter("src.relay"), relay_mapping, ["src"]
    ).select("combined", "dst")
    relay_in_edges = relay_in_edges.select("src", "combined").distinct()
    relay_out_edges = materialize(relay_out_edges.distinct())
    direct_edges = join_lookup(
        edges.filter(~has_relay), relay_in_edges, ["src"], "left"
    )
    direct_only_edges = direct_edges.join(
        relay_out_edges, ["combined", "dst"], "left_anti"
    )
    return materialize(
        direct_only_edges.select("src", "dst")
        .union(relay_in_edges)
        .union(relay_out_edges)
    )


def count_successors(edges: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Count the successors of each member ``src`` in a graph from ``build_single_route_graph``.

    ``n_inside`` counts successor members in the same group and ``n_outside`` counts the rest.
    ``groups`` maps each ``node`` to a ``group``; by default, each member is its own group.
    """
    for endpoint in ("src", "dst"):
        if groups is None:
            edges = edges.withColumn(f"{endpoint}_group", F.col(endpoint))
        else:
            edges = join_lookup(
                edges, groups.toDF(endpoint, f"{endpoint}_group"), [endpoint], "left"
            )
    relay_out_edges = (
        edges.filter("src.relay").select("src", "dst_group").toDF("dst", "src_group")
    )
    member_edges = edges.filter(~F.col("src.relay"))
    for join_keys, count_col in (
        (["dst"], "n_all"),
        (["dst", "src_group"], "n_inside"),
    ):
        member_edges = join_lookup(
            member_edges,
            relay_out_edges.groupBy(*join_keys).agg(F.count("*").alias(count_col)),
            join_keys,
            "left",
        )
    is_same_group = F.col("src_group").eqNullSafe(F.col("dst_group")).cast("long")
    n_inside = F.sum(F.coalesce("n_inside", is_same_group))
    n_all = F.sum(F.coalesce("n_all", F.lit(1)))
    return member_edges.groupBy("src").agg(
        n_inside.alias("n_inside"), (n_all - n_inside).alias("n_outside")
    )


def _build_edges(
    df: DataFrame, id_col: str, via: str, sends: Column, max_edges_per_row: int
) -> DataFrame:
    n_pairs = F.count_if(sends) * F.count_if(~sends)
    flagged = with_group_totals(
        df, [via], relayed=n_pairs > max_edges_per_row * F.count("*")
    )
    node = member_node(id_col)
    relay = _node_struct(True, F.col(via))
    senders = flagged.filter(sends & ~F.col("relayed")).select(via, node.alias("src"))
    direct_edges = join_lookup(
        df.filter(~sends).select(via, node.alias("dst")), senders, [via]
    )
    relay_edges = flagged.filter("relayed").select(
        F.when(sends, node).otherwise(relay).alias("src"),
        F.when(sends, relay).otherwise(node).alias("dst"),
    )
    return (
        relay_edges.unionByName(direct_edges.drop(via))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )


def _node_struct(is_relay: bool, node_id: Column) -> Column:
    return F.struct(F.lit(is_relay).alias("relay"), node_id.alias("id"))
