"""Test dependency graph operators against a brute-force reference on several topologies."""

from collections import Counter, defaultdict
from functools import cache, partial
from itertools import combinations
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from laketrail.graph import propagation, relays
from laketrail.operators import batches, dependencies, shared_inputs, upgrade
from laketrail.session import settings
from tests.building import make_mapping_df
from tests.comparing import multiset, records, run_concurrently, tuples

batches_of_ten = partial(batches.balanced_batches, batch_size=10)

OPERATORS = [
    batches_of_ten,
    upgrade.job_upgrade_waves,
    upgrade.table_upgrade_waves,
    upgrade.dependency_cycles,
    upgrade.migration_groups,
    dependencies.downstream_impact,
    dependencies.downstream_reach,
    dependencies.table_criticality_rank,
]


def tangle():
    """Generate random reads and writes with cycles of several sizes and int64 boundary IDs."""
    rng = Random(11)
    ids = [*range(-20, 40), -(2**63), 2**63 - 1]
    return tuple(
        [(rng.choice(ids), rng.choice(ids)) for _ in range(n)] for n in (100, 60)
    )


def tangle_of_relays():
    """Generate a denser random graph, tested with low thresholds so many relay nodes overlap."""
    rng = Random(12)
    return tuple(
        [(rng.randrange(25), rng.randrange(25)) for _ in range(n)] for n in (60, 30)
    )


def deep():
    """Generate a 40-job cycle upstream of a 110-job chain."""
    return [(n, n) for n in range(150)], [*((n, n + 1) for n in range(150)), (39, 0)]


def crowded():
    """Generate high-degree tables and jobs: in no cycle, a large cycle, or a cycle of their own."""
    reads = [(job, 0) for job in range(20, 40)] + [(job, 1) for job in range(40, 70)]
    writes = [(job, 0) for job in range(20)] + [(job, 1) for job in range(35, 60)]
    reads += [(job, 2) for job in range(80, 95)] + [
        (94, table) for table in range(10, 25)
    ]
    writes += [(job, 2) for job in range(65, 81)] + [
        (94, table) for table in range(24, 40)
    ]
    return [*reads, (99, 30)], [*writes, (99, 12), (99, 50)]


class ReferenceGraph:
    """Brute-force graph that joins source and target (node, key) pairs, excluding self-loops."""

    def __init__(self, sources, targets):
        self.nodes = sorted({node for node, _ in [*sources, *targets]})
        self.edges = {
            (src, dst)
            for src, src_key in sources
            for dst, dst_key in targets
            if src_key == dst_key and src != dst
        }
        self.hops = {node: self._search(node) for node in self.nodes}
        self.units = {
            node: min(
                [
                    node,
                    *(other for other in self.hops[node] if node in self.hops[other]),
                ]
            )
            for node in self.nodes
        }
        self.sizes = Counter(self.units.values())
        self.waits = {
            (src, dst) for src, dst in self.edges if self.units[src] != self.units[dst]
        }

        @cache
        def compute_wave(component):
            upstream_waves = [
                compute_wave(self.units[src])
                for src, dst in self.waits
                if self.units[dst] == component
            ]
            return max(upstream_waves, default=-1) + 1

        self.waves = {
            node: compute_wave(component) for node, component in self.units.items()
        }

    def _search(self, start):
        hops, frontier, depth = {}, {start}, 0
        while (
            frontier := {dst for src, dst in self.edges if src in frontier}
            - hops.keys()
            - {start}
        ):
            depth += 1
            hops |= dict.fromkeys(frontier, depth)
        return hops


class GraphCase:
    """Reference job and table graphs for one mapping, along with each operator's results."""

    def __init__(self, spark, folder, reads, writes):
        self.reads, self.writes = set(reads), set(writes)
        self.jobs = ReferenceGraph(writes, reads)
        self.tables = ReferenceGraph(
            [pair[::-1] for pair in reads], [pair[::-1] for pair in writes]
        )
        mapping_df = make_mapping_df(spark, folder, reads, writes)
        self._results = run_concurrently(
            lambda operator: records(operator(mapping_df)), OPERATORS
        )

    def records(self, operator):
        return self._results[operator].result()

    def tuples(self, operator):
        return multiset(self.records(operator))


@pytest.fixture(scope="module", params=[tangle, deep, crowded, tangle_of_relays])
def case(request, spark, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch:
        if request.param is tangle_of_relays:
            patch.setattr(relays, "MAX_EDGES_PER_ROW", 0.6)
            patch.setattr(relays, "MAX_COUNTED_EDGES_PER_ROW", 0.6)
        return GraphCase(spark, tmp_path_factory.mktemp("mapping"), *request.param())


def test_job_upgrade_waves_match_reference(case):
    jobs = case.jobs
    n_upstream = Counter(dst for _, dst in jobs.waits)
    assert case.tuples(upgrade.job_upgrade_waves) == Counter(
        (job, jobs.units[job], jobs.waves[job], n_upstream[job]) for job in jobs.nodes
    )


def test_table_upgrade_waves_match_reference(case):
    tables = case.tables
    assert case.tuples(upgrade.table_upgrade_waves) == Counter(
        (table, component, tables.sizes[component] > 1, tables.waves[table])
        for table, component in tables.units.items()
    )


def test_dependency_cycles_match_reference(case):
    sizes = case.jobs.sizes
    assert case.tuples(upgrade.dependency_cycles) == Counter(
        (job, component, sizes[component])
        for job, component in case.jobs.units.items()
        if sizes[component] > 1
    )


def test_migration_groups_match_reference(case):
    accesses = case.reads | case.writes
    groups = ReferenceGraph(accesses, accesses).units
    nodes = {("job", job, groups[job]) for job, _ in accesses}
    nodes |= {("table", table, groups[job]) for job, table in accesses}
    sizes = Counter((kind, group) for kind, _, group in nodes)
    assert case.tuples(upgrade.migration_groups) == Counter(
        (kind, node, group, sizes["job", group], sizes["table", group])
        for kind, node, group in nodes
    )


def test_downstream_hops_match_reference(case):
    assert case.tuples(dependencies.downstream_impact) == Counter(
        (table, downstream_table, hops)
        for table, reachable in case.tables.hops.items()
        for downstream_table, hops in reachable.items()
    )


def test_approx_downstream_reach_is_within_error_bound(case):
    rows = case.records(dependencies.downstream_reach)
    assert sorted(row["table_id"] for row in rows) == case.tables.nodes
    for row in rows:
        hops = list(case.tables.hops[row["table_id"]].values())
        assert row["n_direct"] == hops.count(1) <= row["approx_reach"]
        assert row["approx_reach"] == pytest.approx(len(hops), rel=0.05)


def test_criticality_is_within_one_percent_of_exact_pagerank(case):
    nodes = case.tables.nodes
    adjacency = np.array(
        [[(src, dst) in case.tables.edges for dst in nodes] for src in nodes],
        dtype=float,
    )
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    exact = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    rows = case.records(dependencies.table_criticality_rank)
    scores = {row["table_id"]: row["score"] for row in rows}
    assert scores == pytest.approx(dict(zip(nodes, exact)), rel=0.01)


def test_batches_keep_cycles_together_and_producers_first(case):
    rows = case.records(batches_of_ten)
    assert sorted(row["job_id"] for row in rows) == case.jobs.nodes
    batch_by_job = {row["job_id"]: (row["group_id"], row["batch"]) for row in rows}
    assert all(
        batch_by_job[writer] <= batch_by_job[reader]
        for writer, reader in case.jobs.edges
    )
    assert max(Counter(batch_by_job.values()).values()) < 10 + max(
        case.jobs.sizes.values()
    )


def test_batches_separate_communities_sharing_one_lookup_table(spark, tmp_path):
    jobs = range(60)
    reads = [(job, table) for job in jobs for table in (0, 10 + job % 6, 20 + job % 6)]
    rows = records(batches_of_ten(make_mapping_df(spark, tmp_path, reads, [])))
    assert {(row["n_batch_jobs"], row["n_shared_tables"]) for row in rows} == {(10, 1)}


def test_batches_split_long_chain_at_community_boundaries(spark, tmp_path):
    communities = [range(10 * i, 10 * i + 10) for i in range(12)]
    reads = [
        (job, 100 + jobs[i]) for jobs in communities for job in jobs for i in range(10)
    ]
    writes = [(jobs[0], table) for table, jobs in enumerate(communities)]
    reads += [(jobs[0], table) for table, jobs in enumerate(communities[1:])]
    rows = records(batches_of_ten(make_mapping_df(spark, tmp_path, reads, writes)))
    assert {row["job_id"]: row["batch"] for row in rows} == {
        job: job // 10 for job in range(120)
    }


@pytest.mark.parametrize("broadcast_limit", ["10m", "40k"])
def test_only_changed_nodes_are_propagated_and_materialized(
    spark, monkeypatch, broadcast_limit
):
    row_counts = []
    materialize = propagation.materialize_and_count

    def record_row_count(df, where):
        result = materialize(df, where)
        row_counts.append(result[0].count())
        return result

    monkeypatch.setattr(propagation, "materialize_and_count", record_row_count)
    chain_and_pairs_df = spark.range(40_000).filter("id < 12 OR id > 12 AND id % 2 = 0")
    edges_df = chain_and_pairs_df.selectExpr("id AS src", "id + 1 AS dst")
    initial_df = propagation.distinct_nodes(edges_df).withColumn("depth", F.lit(0))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        depths_df = propagation.propagate_until_converged(
            initial_df, edges_df, {"depth": lambda d: F.max(d + F.col("weight"))}
        )
    assert tuples(depths_df.filter("depth > 1")) == {
        (node, node): 1 for node in range(2, 13)
    }
    assert row_counts[0] == depths_df.count() > 39_000 and max(row_counts[1:]) < 10
    assert (
        len(set(checkpoint_dir.iterdir()) - existing_checkpoints)
        <= 1 + propagation.PASSES_PER_COMPACTION
    )


def test_high_degree_table_avoids_writer_reader_cross_product(spark, tmp_path):
    n = 20_000
    writes = [(job, 0) for job in range(2 * n)]
    reads = [(job, 0) for job in range(n, 3 * n)]
    mapping_df = make_mapping_df(spark, tmp_path, reads, writes)
    assert upgrade.job_graph(mapping_df).count() == 4 * n
    waves_df = upgrade.job_upgrade_waves(mapping_df).select("wave", "n_waits_for")
    assert tuples(waves_df) == {(0, 0): n, (1, n): n, (2, 2 * n): n}


@pytest.fixture
def inputs():
    """Map each job to Zipf-distributed input tables, plus one job that reads every table."""
    rng = Random(13)
    weights = [1 / rank for rank in range(1, 31)]
    sizes = [rng.randint(1, 8) for _ in range(120)]
    tables_by_job = {
        job: set(rng.choices(range(30), weights, k=size))
        for job, size in enumerate(sizes)
    }
    return tables_by_job | {999: set(range(30))}


def _make_mapping_with_reads(spark, folder, tables_by_job):
    reads = [(job, table) for job, tables in tables_by_job.items() for table in tables]
    return make_mapping_df(spark, folder, reads, [(1, 29), (2, 29)])


@pytest.mark.parametrize("least", [0.3, 0.5, 1.0])
def test_similar_jobs_match_exact_jaccard_pairs(spark, tmp_path, inputs, least):
    pairs = [
        (a, b, len(inputs[a] & inputs[b]), len(inputs[a] | inputs[b]))
        for a, b in combinations(sorted(inputs), 2)
    ]
    actual_df = shared_inputs.similar_jobs(
        _make_mapping_with_reads(spark, tmp_path, inputs), least
    )
    assert tuples(actual_df.drop("similarity")) == Counter(
        pair for pair in pairs if pair[2] >= 2 and pair[2] / pair[3] >= least
    )


def test_co_read_table_sets_match_exact_frequent_itemsets(spark, tmp_path, inputs):
    support = defaultdict(int)
    for tables in inputs.values():
        for size in (2, 3, 4):
            for itemset in combinations(sorted(tables), size):
                support[itemset] += 1
    actual_df = shared_inputs.co_read_table_sets(
        _make_mapping_with_reads(spark, tmp_path, inputs)
    )
    assert tuples(actual_df) == Counter(
        (ids, len(ids), n) for ids, n in support.items() if n >= 3
    )
