"""Distributed connected components for graphs that may not fit in a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.hashing import random_bucket
from statloom.llm.frames import SizedFrame

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> SizedFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two integer columns. In each iteration, every task contracts about
    ``edges_per_task`` edges into stars, then pointer jumping links each node to its root's root.
    Edges are never grouped by root, so even a very large component is distributed across all tasks.
    """
    graph = SizedFrame.of(edges.toDF("node", "root"))
    bucket_keys = ("node", "root")
    while True:
        num_buckets = graph.rows // edges_per_task + 1
        grouped = graph.df.withColumn(
            "part", random_bucket(num_buckets, 0, *bucket_keys)
        ).groupBy("part")
        stars = SizedFrame.of(
            grouped.applyInArrow(_contract_edges, "node long, root long")
        )
        if num_buckets == 1:
            return stars
        min_roots = SizedFrame.of(
            stars.df.groupBy("node").agg(F.min("root").alias("above"))
        )
        joined_df = min_roots.view("node AS root", "above").joined_to(
            stars.df, ["root"], "left"
        )
        if (
            min_roots.rows == stars.rows
            and joined_df.filter("above IS NOT NULL").count() == 0
        ):
            return stars
        graph = SizedFrame.of(
            joined_df.selectExpr("node", "ifnull(above, root) AS root").distinct()
        )
        bucket_keys = ("node",)


def _contract_edges(edges: pa.Table) -> pa.Table:
    """Contract edges into stars that link each node to the smallest node in its local component."""
    endpoints = np.stack([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
    is_non_root = root != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "root": nodes[root[is_non_root]]})
