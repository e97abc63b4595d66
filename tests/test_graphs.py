"""Test graph algorithms against pure Python references, on graphs with a hub, a long chain and cycles."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tallyhouse.operators import graphs
from tallyhouse.operators.joins import estimate_row_bytes
from tallyhouse.session import temporary_settings
from tests.comparison import assert_same_rows, collect_sorted_rows

EDGES_SCHEMA = "source int, target int"
BROADCAST_LIMIT = 20_000


def compute_shortest_distances(start, edges):
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency[node]:
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def find_components_by_reachability(edges, directed):
    edges = (
        list(edges)
        if directed
        else [*edges, *((target, source) for source, target in edges)]
    )
    reachable = {
        node: compute_shortest_distances(node, edges)
        for node in set(itertools.chain(*edges))
    }
    return {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }


def group_nodes_by_label(labels_df):
    groups = defaultdict(set)
    for node, label in labels_df.collect():
        groups[label].add(node)
    return set(map(frozenset, groups.values()))


@pytest.fixture(scope="module")
def tangle():
    rng = random.Random(3)
    return sorted({(rng.randrange(60), rng.randrange(60)) for _ in range(80)})


@pytest.fixture
def broadcast_sizes(spark, monkeypatch):
    """Record each broadcast's estimated size in bytes, with a threshold large enough for any single node table."""
    sizes, original_broadcast = [], broadcast

    def broadcast_spy(df):
        sizes.append(
            sum(size for (size,) in df.select(estimate_row_bytes(df)).collect())
        )
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(BROADCAST_LIMIT)}
    ):
        yield sizes


def test_connected_components_handles_long_chain_and_hub(frame, tangle):
    edges = [
        *tangle,
        *itertools.pairwise(range(100, 600)),
        *((leaf, 1000) for leaf in range(1001, 1300)),
        (7000, 7000),
    ]
    assert group_nodes_by_label(
        graphs.connected_components(frame(EDGES_SCHEMA, edges))
    ) == find_components_by_reachability(edges, directed=False)


def test_strongly_connected_components_handles_long_and_chained_cycles(frame, tangle):
    long_cycle = [*itertools.pairwise(range(100, 300)), (299, 100)]
    chained_cycles = [
        edge
        for n in range(400, 420, 2)
        for edge in [(n, n + 1), (n + 1, n), (n + 1, n + 2)]
    ]
    edges = [*tangle, *long_cycle, *chained_cycles, (150, 400), (7000, 7000)]
    assert group_nodes_by_label(
        graphs.strongly_connected_components(frame(EDGES_SCHEMA, edges))
    ) == find_components_by_reachability(edges, directed=True)


def test_strongly_connected_components_does_not_broadcast_nodes_every_iteration(
    frame, broadcast_sizes
):
    edges = [
        *itertools.pairwise(range(60)),
        (59, 0),
        (30, 100),
        (100, 101),
        (101, 100),
        (101, 102),
    ]
    assert group_nodes_by_label(
        graphs.strongly_connected_components(frame(EDGES_SCHEMA, edges))
    ) == find_components_by_reachability(edges, directed=True)
    assert sum(broadcast_sizes) < 2 * BROADCAST_LIMIT


def test_pagerank_does_not_broadcast_nodes_every_iteration(frame, broadcast_sizes):
    cycle_df = frame(EDGES_SCHEMA, [(node, (node + 1) % 100) for node in range(100)])
    ranks_df = graphs.pagerank(
        frame("node int", list(range(100))), cycle_df, iterations=6
    )
    assert_same_rows(ranks_df.collect(), [(node, 0.01) for node in range(100)])
    assert sum(broadcast_sizes) < BROADCAST_LIMIT


def test_connected_components_works_without_broadcasting_nodes(frame, as_if_large):
    edges = [*((leaf, 0) for leaf in range(1, 900)), (1000, 1001)]
    components = group_nodes_by_label(
        graphs.connected_components(frame(EDGES_SCHEMA, edges))
    )
    assert components == {frozenset(range(900)), frozenset([1000, 1001])}


def test_shortest_distances_match_breadth_first_search(frame, tangle):
    goals = [3, 11, 999]
    reversed_edges = [(target, source) for source, target in tangle]
    expected = [
        (goal, node, distance)
        for goal in goals
        for node, distance in compute_shortest_distances(goal, reversed_edges).items()
        if distance
    ]
    assert collect_sorted_rows(
        graphs.shortest_distances_to(
            frame("goal int", goals), frame(EDGES_SCHEMA, tangle)
        )
    ) == sorted(expected)


def test_pagerank_redistributes_dangling_node_scores(frame, tangle):
    nodes = range(62)
    targets = {
        node: [target for source, target in tangle if source == node] or nodes
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / 62)
    for _ in range(4):
        contributions = {
            n: sum(scores[m] / len(targets[m]) for m in nodes if n in targets[m])
            for n in nodes
        }
        scores = {node: 0.15 / 62 + 0.85 * contributions[node] for node in nodes}
    ranks_df = graphs.pagerank(
        frame("node int", list(nodes)), frame(EDGES_SCHEMA, tangle), iterations=4
    )
    assert_same_rows(ranks_df.collect(), list(scores.items()))
