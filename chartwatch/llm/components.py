"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.operators.lookup import lookup_join
from chartwatch.session import materialize


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Given ``a, b`` edges, label each ``node`` with its minimum reachable node as ``component``.

    The minimum nodes themselves are omitted. Alternating large-star and small-star rounds (Kiveris
    et al. 2014) contract the graph until it is a forest of stars, or until at most
    ``edges_per_task`` edges remain, which are then resolved in a single task.
    """
    pairs_df = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS component")
    while True:
        pairs_df = materialize(pairs_df.where("node != component").distinct())
        if pairs_df.count() <= edges_per_task:
            return materialize(
                pairs_df.coalesce(1).mapInArrow(
                    _resolve_components_locally, pairs_df.schema
                )
            )
        symmetric_df = pairs_df.union(pairs_df.select("component", "node"))
        degrees_df = symmetric_df.groupBy("node").agg(
            F.count("*").alias("n"), _min_neighbour()
        )
        if degrees_df.where("n > 1 AND least < node").isEmpty():
            return pairs_df
        larger_neighbours_df = _with_min_neighbour(symmetric_df).where(
            "component > node"
        )
        large_star_df = materialize(
            larger_neighbours_df.selectExpr(
                "component AS node", "least(node, least) AS component"
            )
        )
        pairs_df = _with_min_neighbour(large_star_df).selectExpr(
            "if(component = least, node, component) AS node", "least AS component"
        )


def _min_neighbour():
    return F.min("component").alias("least")


def _with_min_neighbour(pairs_df: DataFrame) -> DataFrame:
    min_neighbours_df = materialize(pairs_df.groupBy("node").agg(_min_neighbour()))
    return lookup_join(pairs_df, min_neighbours_df, ["node"], "component")


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find: link larger roots to smaller ones and compress paths until convergence."""
    endpoints = [np.stack([batch["node"], batch["component"]]) for batch in batches]
    if not endpoints:
        return
    nodes, edges = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.record_batch(
        {"node": nodes[non_roots], "component": nodes[roots[non_roots]]}
    )
