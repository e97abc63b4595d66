"""Connected components of a graph with integer node ids, using partition-local union-find.

Every node is hashed to a home partition. In each iteration, a partition rewrites its edges: nodes
with the same home point to one leader per component, and leaders point to the root (based on Kim, Han
and Park, "UniCon: A unified star-operation to efficiently find connected components on a cluster of
commodity hardware", 2022). Each edge is then shuffled to its node's home partition. Only leader edges
also go to the root's, so a root receives one edge per partition regardless of component size. Roots are
chosen by id hash, so even a chain of consecutive ids converges in a logarithmic number of iterations.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, count_if, explode, when

from tallyhouse.frames import checkpoint_with_metrics
from tallyhouse.llm.arrays import mix64
from tallyhouse.llm.batches import coalesce_batches, columns_to_numpy
from tallyhouse.session import shuffle_partitions

_EDGES_PER_TASK = 500_000
# `least` is the smallest known id in the component; `from_home` marks rows written by the node's home partition.
_PARENT_POINTER_SCHEMA = "node long, parent long, least long, home int, parent_home int, from_home boolean, changed boolean"


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with ``least``, the minimum id in its component.

    The input is read twice, so it should be materialized. Ids must not be null; self-loops and duplicates are allowed.
    """
    n_edges = edges.count()
    # With more than sqrt(n_edges) partitions, a single root could receive more edges than an average partition.
    partitions = max(
        min(shuffle_partitions(edges.sparkSession), math.isqrt(n_edges)),
        n_edges // _EDGES_PER_TASK + 1,
    )
    pointers = edges.toDF("node", "parent").mapInArrow(
        partial(_contract_local_edges, partitions), _PARENT_POINTER_SCHEMA
    )
    destinations = when(
        col("from_home"), array_distinct(array("home", "parent_home"))
    ).otherwise(array("home"))
    while True:
        messages = pointers.select(
            "node", "parent", "least", "from_home", explode(destinations).alias("home")
        )
        updated = messages.repartitionById(partitions, "home").mapInArrow(
            partial(_update_parent_pointers, partitions), _PARENT_POINTER_SCHEMA
        )
        pointers, metrics = checkpoint_with_metrics(
            updated, changes=count_if("changed")
        )
        if not metrics["changes"]:
            return pointers.filter("from_home").select("node", "least")


def _contract_local_edges(
    partitions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract edges within each input partition to reduce skew from high-degree nodes before the first shuffle."""
    for edges in coalesce_batches(batches, _EDGES_PER_TASK):
        node, parent = columns_to_numpy(edges, "node", "parent")
        yield _build_parent_pointers(
            node,
            parent,
            np.minimum(node, parent),
            np.zeros(len(node), bool),
            partitions,
            here=-1,
        )


def _update_parent_pointers(
    partitions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        pointers = pa.concat_batches(buffered)
        yield _build_parent_pointers(
            *columns_to_numpy(pointers, "node", "parent", "least", "from_home"),
            partitions,
            here=pointers["home"][0].as_py(),
        )


def _build_parent_pointers(
    node: np.ndarray,
    parent: np.ndarray,
    old_min_ids: np.ndarray,
    from_home: np.ndarray,
    partitions: int,
    here: int,
) -> pa.RecordBatch:
    endpoints = np.concatenate([node, parent])
    priorities, first_indices, ranks = np.unique(
        mix64(endpoints), return_index=True, return_inverse=True
    )
    ids = endpoints[first_indices]
    home_partitions = (priorities % partitions).astype(np.int32)
    old_node, old_parent = np.split(ranks, 2)
    roots = _find_roots(old_node, old_parent, len(ids))

    _, leaders, group_ids = np.unique(
        roots * partitions + home_partitions, return_index=True, return_inverse=True
    )
    parents = np.where(
        leaders[group_ids] == np.arange(len(ids)), roots, leaders[group_ids]
    )
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots[old_node], old_min_ids)
    min_ids = min_ids[roots]

    # A local node has converged once this partition has emitted its pointer and received no conflicting update.
    changed = home_partitions == here
    changed[old_node[from_home]] = False
    changed[
        old_node[(parents[old_node] != old_parent) | (min_ids[old_node] != old_min_ids)]
    ] = True
    return pa.record_batch(
        [
            ids,
            ids[parents],
            min_ids,
            home_partitions,
            home_partitions[parents],
            home_partitions == here,
            changed,
        ],
        ["node", "parent", "least", "home", "parent_home", "from_home", "changed"],
    )


def _find_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node connected to each of 0 to ``n_nodes - 1``, using hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
