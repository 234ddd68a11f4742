"""Distributed connected components for graphs too large for a single machine."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.workspace import stage

EDGES_PER_TASK = 1_000_000


def label_local_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest id in its component. Node ids start at 0."""
    parents = np.arange(n_nodes)
    while (unmerged := parents[src] != parents[dst]).any():
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce a graph to stars, with one edge from each non-root ``node`` to its ``component``, the smallest reachable id."""
    nodes, local_ids = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = nodes[label_local_components(*local_ids.reshape(2, -1), len(nodes))]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "component": roots[roots != nodes]}
    )


def connected_components(
    input_edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's smallest node id.

    ``input_edges`` must have two bigint columns. In each iteration, tasks contract at most
    ``links_per_task`` edges at a time into stars. Joins then perform hooking and pointer jumping, which
    halves long paths. High-degree nodes are only aggregated and joined, never collected, and every
    iteration is staged to shared storage. The smallest node of each component has no output row.
    """
    edges = stage(input_edges.toDF("node", "component"))
    while True:
        n_tasks = max(1, math.ceil(edges.count() / links_per_task))
        stars = stage(
            edges.coalesce(n_tasks).mapInArrow(
                partial(_contract_partition, links_per_task), edges.schema
            )
        )
        if n_tasks == 1 or _are_disjoint_stars(stars):
            return stars
        edges = stage(_hook_and_shortcut(stars))


def _contract_partition(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, limit):
            chunk = batch.slice(start, limit)
            if buffered_rows + chunk.num_rows > limit:
                yield _batches_to_star_edges(buffer)
                buffer, buffered_rows = [], 0
            buffer.append(chunk)
            buffered_rows += chunk.num_rows
    if buffer:
        yield _batches_to_star_edges(buffer)


def _batches_to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return to_star_edges(
        *(
            np.concatenate([batch[column].to_numpy() for batch in batches])
            for column in (0, 1)
        )
    )


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Return whether every node has at most one parent and no parent has a parent of its own."""
    endpoints = stars.selectExpr("stack(2, node, 1, component, 0) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_leaf").alias("centres"), F.count("*").alias("links")
    )
    return degrees.filter("centres > 0 AND links > 1").isEmpty()


def _hook_and_shortcut(edges: DataFrame) -> DataFrame:
    parents = stage(edges.groupBy("node").agg(F.min("component").alias("parent")))
    hook_edges = (
        edges.join(parents, "node")
        .filter("component != parent")
        .select("component", "parent")
    )
    grandparents = parents.toDF("parent", "grandparent")
    shortcut_edges = parents.join(grandparents, "parent", "left").select(
        "node", F.coalesce("grandparent", "parent")
    )
    return shortcut_edges.union(hook_edges).toDF("node", "component").distinct()
