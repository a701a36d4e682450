"""Connected components of a graph given as a table of edges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chronatlas.plans.grouping import summarize
from chronatlas.plans.joins import lookup
from chronatlas.plans.scratch import materialize, persist_with_metric, store

EDGES_PER_TASK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by one of its nodes.

    ``edges`` has bigint columns ``a`` and ``b``, plus a partition key ``island`` shared by all edges
    that could be connected. While any island is too large for one task, randomized contraction
    merges each node into its neighbour with the lowest random priority. Each round removes a
    constant fraction of the nodes regardless of path length (Bögeholz, Brand and Todor, 2020).
    """
    edges, n_edges = persist_with_metric(
        materialize, _to_simple_graph(edges), "count(*)"
    )
    contractions = []
    while n_edges > edges_per_task and _has_large_island(edges, edges_per_task):
        leaders = store(_choose_leaders(edges, seed=len(contractions)))
        for endpoint in "ab":
            endpoint_leaders = leaders.withColumnRenamed("node", endpoint)
            edges = (
                lookup(edges, endpoint_leaders, [endpoint])
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges, n_edges = persist_with_metric(store, _to_simple_graph(edges), "count(*)")
        contractions.append(leaders)

    labels = edges.groupBy("island").applyInArrow(
        _label_island, "node bigint, component bigint"
    )
    for leaders in reversed(contractions):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = lookup(leaders, leader_labels, ["leader"], "left").selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return labels


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    undirected = edges.selectExpr("island", "least(a, b) AS a", "greatest(a, b) AS b")
    return undirected.filter("a != b").distinct()


def _has_large_island(edges: DataFrame, max_edges: int) -> bool:
    return not edges.groupBy("island").count().filter(f"count > {max_edges}").isEmpty()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS offer"
    )
    return summarize(
        candidates, ["node"], f"min_by(offer, xxhash64({seed}, offer)) AS leader"
    )


def _label_island(edges: pa.Table) -> pa.Table:
    nodes, endpoint_indices = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    a, b = endpoint_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (unmerged := parent[a] != parent[b]).any():
        a, b = parent[a[unmerged]], parent[b[unmerged]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return pa.table({"node": nodes, "component": nodes[parent]})
