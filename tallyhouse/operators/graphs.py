"""Graph algorithms on an edge table with the columns ``source`` and ``target``.

Each iteration joins, aggregates and checkpoints, so losing an executor costs at most one
iteration. Skew-aware lookup joins distribute the edges of high-degree nodes across tasks.
Traversals run until convergence, with no limit on path length.
"""

import functools
import itertools
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.frames import checkpoint, checkpoint_with_metrics
from tallyhouse.operators.joins import (
    BroadcastBudget,
    RepeatedLookupJoin,
    checkpoint_with_size,
    lookup,
    estimate_row_bytes,
)
from tallyhouse.session import shuffle_partitions


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. Scores of dangling nodes are redistributed uniformly."""
    edges = checkpoint(edges)
    degrees = (
        nodes.select("node", lit(0).alias("degree"))
        .union(edges.select("source", lit(1)))
        .groupBy("node")
        .agg(F.sum("degree").alias("degree"), lit(0.0).alias("received"))
    )
    state, graph_metrics = checkpoint_with_metrics(
        degrees, nodes=count("*"), size=F.sum(estimate_row_bytes(degrees))
    )
    node_count = max(graph_metrics["nodes"], 1)
    score = lit(1 / node_count)
    with RepeatedLookupJoin(edges, ["source"]) as outgoing:
        for _ in range(iterations):
            contributions = state.select(
                col("node").alias("source"), try_divide(score, "degree").alias("share")
            )
            aggregated = (
                state.select("node", "degree", lit(0.0).alias("share"))
                .union(
                    outgoing.join(contributions, graph_metrics["size"] or 0).select(
                        "target", lit(0), "share"
                    )
                )
                .groupBy("node")
                .agg(F.sum("degree").alias("degree"), F.sum("share").alias("received"))
            )
            state, metrics = checkpoint_with_metrics(
                aggregated, total=F.sum("received")
            )
            # Scores sum to 1, so any rank mass not propagated along an edge is distributed uniformly.
            score = (
                damping * col("received")
                + (1 - damping * (metrics["total"] or 0.0)) / node_count
            )
    return state.select("node", score.alias("score"))


def shortest_distances_to(goals: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the shortest ``distance``, in hops, to each ``goal`` from every other ``node`` that can reach it.

    Each breadth-first search step shuffles and checkpoints only the new frontier.
    """
    frontier, frontier_bytes = checkpoint_with_size(
        goals.select("goal", col("goal").alias("node"), lit(0).alias("distance"))
    )
    with RepeatedLookupJoin(checkpoint(edges), ["target"]) as incoming, _VisitedSet(
        frontier, ["goal", "node"]
    ) as visited:
        while frontier_bytes:
            frontier_edges = incoming.join(
                frontier.withColumnRenamed("node", "target"), frontier_bytes
            )
            reached = frontier_edges.select(
                "goal",
                col("source").alias("node"),
                (col("distance") + 1).alias("distance"),
            )
            frontier, frontier_bytes = checkpoint_with_size(
                visited.without(reached.distinct())
            )
            visited.add(frontier)
        return visited.rows().filter(col("distance") > 0)


class _VisitedSet(AbstractContextManager):
    """An append-only row set, kept partitioned and sorted by key so that anti joins shuffle only the other side.

    Layers merge like carries in a binary counter, so each row is shuffled O(log n) times.
    """

    def __init__(self, initial_df: DataFrame, keys: list[str]):
        self._keys = keys
        self._layers: list[tuple[int, DataFrame, DataFrame]] = []
        self.add(initial_df)

    def __exit__(self, *exc_info) -> None:
        for _, _, cached_keys in self._layers:
            cached_keys.unpersist()

    def add(self, df: DataFrame) -> None:
        """Add checkpointed rows."""
        batch_count = 1
        while self._layers and self._layers[-1][0] == batch_count:
            _, previous_df, cached_keys = self._layers.pop()
            cached_keys.unpersist()
            df = previous_df.union(df)
            batch_count = 2 * batch_count
        num_partitions = shuffle_partitions(df.sparkSession)
        df = checkpoint(df.coalesce(num_partitions)) if batch_count > 1 else df
        cached_keys = (
            df.select(*self._keys)
            .repartition(num_partitions, *self._keys)
            .sortWithinPartitions(*self._keys)
            .persist()
        )
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        cached_keys.count()
        self._layers.append((batch_count, df, cached_keys))

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the set."""
        for _, _, cached_keys in self._layers:
            df = df.join(cached_keys.hint("merge"), self._keys, "left_anti")
        return df

    def rows(self) -> DataFrame:
        """Return all rows added so far."""
        return functools.reduce(DataFrame.union, (df for _, df, _ in self._layers))


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` in ``edges``, ignoring edge direction."""
    return _label_with_numeric_ids(edges, _label_by_contraction)


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``label`` to each ``node`` in ``edges``, shared by all mutually reachable nodes."""
    return _label_with_numeric_ids(edges, _label_strong_components)


def canonicalize_labels(labels: DataFrame) -> DataFrame:
    """Replace each label with ``group``, the minimum node with that label, and add the group's ``size``."""
    labels, label_bytes = checkpoint_with_size(labels)
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group"), count("*").alias("size")
    )
    return lookup(labels, groups, "label", table_bytes=label_bytes).select(
        "node", "group", "size"
    )


def _label_with_numeric_ids(
    edges: DataFrame, find_labels: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Run ``find_labels`` on 64-bit surrogate node ids. Unlabelled nodes become singleton components.

    Integers are much cheaper to shuffle and compare than strings. Both labelling algorithms also need
    randomly ordered ids to converge quickly, and xxhash64 maps distinct integers to distinct integers.
    """
    edges = checkpoint(edges.select("source", "target"))
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    node_ids, node_bytes = checkpoint_with_size(
        nodes.withColumn("label", xxhash64(monotonically_increasing_id()))
    )
    components = find_labels(
        _relabel_edges(edges, node_ids, node_bytes), node_bytes
    ).toDF("label", "found")
    labelled = lookup(node_ids, components, "label", "left", table_bytes=node_bytes)
    return labelled.select("node", coalesce("found", "label").alias("label"))


def _label_by_contraction(edges: DataFrame, node_bytes: int) -> DataFrame:
    """Label components by contracting each node into the minimum node within two hops until no edges remain.

    The graph shrinks by a constant factor per iteration, so even a long chain takes only
    O(log n) iterations (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale
    via Local Contractions", 2018).
    """
    labels = None
    remaining_edges = checkpoint(edges)
    for iteration in itertools.count():
        bidirectional_edges = remaining_edges.union(_reverse_edges(remaining_edges))
        min_neighbours = bidirectional_edges.groupBy("target").agg(
            F.min(least("source", "target")).alias("nearest")
        )
        new_labels, node_bytes = checkpoint_with_size(
            lookup(
                bidirectional_edges, min_neighbours, "target", table_bytes=node_bytes
            )
            .groupBy(col("source").alias("node"))
            .agg(F.min("nearest").alias("label"))
        )
        labels = (
            _update_labels(labels, new_labels, node_bytes) if iteration else new_labels
        )
        contracted = _relabel_edges(remaining_edges, new_labels, node_bytes)
        undirected = contracted.select(
            least("source", "target"), greatest("source", "target")
        ).toDF(*contracted.columns)
        remaining_edges, edge_bytes = checkpoint_with_size(undirected.distinct())
        if not edge_bytes:
            break
    return labels


def _update_labels(
    labels: DataFrame, new_labels: DataFrame, new_label_bytes: int
) -> DataFrame:
    joined = lookup(
        labels,
        new_labels.toDF("label", "new_label"),
        "label",
        "left",
        table_bytes=new_label_bytes,
    )
    return joined.select("node", coalesce("new_label", "label").alias("label"))


def _label_strong_components(edges: DataFrame, node_bytes: int) -> DataFrame:
    """Label nodes whose minimum ancestor equals their minimum descendant, then repeat on the remaining graph.

    Nodes that differ in either value cannot share a cycle, so the edges between them are
    dropped. This splits the graph into progressively smaller subgraphs, which are processed in parallel.
    """
    labels = edges.toDF("node", "label").limit(0)
    budget = BroadcastBudget(edges.sparkSession)
    edges, edge_bytes = _trim_acyclic_nodes(edges, node_bytes, budget)
    while edge_bytes:
        min_labels, node_bytes = checkpoint_with_size(
            _propagate_min_labels(edges, budget)
        )
        resolved_nodes = min_labels.filter(
            col("label.ancestor") == col("label.descendant")
        )
        labels = labels.union(resolved_nodes.select("node", "label.ancestor"))
        unresolved_edges = _with_endpoint_labels(
            edges, min_labels, node_bytes, budget
        ).filter(
            (col("source_label") == col("target_label"))
            & (col("source_label.ancestor") != col("source_label.descendant"))
        )
        edges, edge_bytes = _trim_acyclic_nodes(
            unresolved_edges.select("source", "target"), node_bytes, budget
        )
    return labels


def _trim_acyclic_nodes(
    edges: DataFrame, node_bytes: int, budget: BroadcastBudget
) -> tuple[DataFrame, int]:
    """Drop source and sink nodes, which cannot be on a cycle. Return the remaining edges and their size in bytes."""
    edges, edge_bytes = checkpoint_with_size(edges)
    if not edge_bytes:
        return edges, 0
    internal_nodes = (
        edges.select(posexplode(array("source", "target")).alias("end", "node"))
        .groupBy("node")
        .agg((F.min("end") < F.max("end")).alias("label"))
        .filter("label")
    )
    # Every internal node has an outgoing edge, so the edge count is an upper bound on their number.
    return checkpoint_with_size(
        _with_endpoint_labels(
            edges, internal_nodes, min(node_bytes, edge_bytes), budget
        ).select("source", "target")
    )


def _propagate_min_labels(edges: DataFrame, budget: BroadcastBudget) -> DataFrame:
    """Return a ``label`` per node holding its minimum ``ancestor`` and ``descendant``, including the node itself.

    Labels propagate in both directions at once. Each node also adopts the label of the node it points
    to, its parent (pointer jumping), so long paths converge quickly. Only updates are joined: a node sends its
    label to its neighbours when it changes, and to its children when it is smaller than the node's own id.
    """
    forward = col("forward")
    node = col("node")
    label = col("relative")
    bidirectional_edges = edges.withColumn("forward", lit(True)).union(
        _reverse_edges(edges).withColumn("forward", lit(False))
    )
    candidates = bidirectional_edges.withColumn(
        "node", explode(array("source", "target"))
    ).withColumns(
        {
            "relative": least(node, "source"),
            "known": node,
            "followed": node < col("target"),
        }
    )
    agg_exprs = (
        F.min(label).alias("relative"),
        F.min("known").alias("known"),
        F.max("followed").alias("followed"),
    )
    has_changed = label < col("known")
    is_non_root_parent = col("followed") & (label < node)
    message_cols = forward, node.alias("source"), label
    with RepeatedLookupJoin(
        bidirectional_edges, ["forward", "source"], budget
    ) as neighbours:
        while True:
            min_labels = candidates.groupBy("forward", "node").agg(*agg_exprs)
            row_bytes = estimate_row_bytes(min_labels.select(*message_cols))
            state, sizes = checkpoint_with_metrics(
                min_labels,
                changed=F.sum(when(has_changed, row_bytes)),
                outdone=F.sum(when(is_non_root_parent, row_bytes)),
            )
            if not sizes["changed"]:
                break
            messages = neighbours.join(
                state.filter(has_changed).select(*message_cols), sizes["changed"]
            )
            shortcuts = state.filter(label < node).select(
                forward, label.alias("source"), node.alias("target")
            )
            if sizes["outdone"]:
                parent_labels = state.filter(is_non_root_parent).select(*message_cols)
                messages = messages.unionByName(
                    lookup(
                        shortcuts,
                        parent_labels,
                        ["forward", "source"],
                        table_bytes=sizes["outdone"],
                        budget=budget,
                    )
                )
            # Every new label is some node's current label, so flagging current parents covers the next iteration's.
            candidates = (
                state.withColumns({"known": label, "followed": lit(False)})
                .union(messages.select(forward, "target", label, lit(None), lit(False)))
                .union(
                    shortcuts.select(forward, "source", lit(None), lit(None), lit(True))
                )
            )
    ancestor = F.max(when(forward, label)).alias("ancestor")
    descendant = F.max(when(~forward, label)).alias("descendant")
    return state.groupBy("node").agg(struct(ancestor, descendant).alias("label"))


def _relabel_edges(edges: DataFrame, labels: DataFrame, label_bytes: int) -> DataFrame:
    """Replace edge endpoints with their labels and drop self-loops."""
    relabelled = _with_endpoint_labels(edges, labels, label_bytes).select(
        "source_label", "target_label"
    )
    return relabelled.toDF("source", "target").filter(col("source") != col("target"))


def _with_endpoint_labels(
    edges: DataFrame,
    labels: DataFrame,
    label_bytes: int,
    budget: BroadcastBudget | None = None,
) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = lookup(
            edges,
            labels.toDF(endpoint, f"{endpoint}_label"),
            endpoint,
            table_bytes=label_bytes,
            budget=budget,
        )
    return edges


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(col("target").alias("source"), col("source").alias("target"))
