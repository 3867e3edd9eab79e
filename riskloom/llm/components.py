"""Connected components over a distributed edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from riskloom.session import staged

EDGE_SCHEMA = "node long, parent long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its component as ``root``. Roots have no row.

    ``edges`` link a ``node`` to a smaller ``parent``. Each iteration keeps a node's smallest
    parent, links its other parents to that one, and applies pointer jumping, so the iteration count
    is logarithmic in the longest path. Both sides of each join are staged on shared storage, so
    executor loss recomputes no earlier iteration and adaptive execution can split skewed keys.
    """
    edges = staged(edges.distinct().mapInArrow(_contract_edges, EDGE_SCHEMA))
    while True:
        roots = staged(edges.groupBy("node").agg(F.min("parent").alias("root")))
        grandparents = roots.select(
            F.col("node").alias("parent"), F.col("root").alias("grandparent")
        )
        is_min_parent = F.col("parent") == F.col("root")
        src = F.when(is_min_parent, F.col("node")).otherwise(F.col("root"))
        dst = F.coalesce("grandparent", "parent")
        observation = Observation()
        edges = staged(
            edges.join(roots, "node")
            .join(grandparents, "parent", "left")
            .observe(
                observation,
                F.count_if(~is_min_parent | F.isnotnull("grandparent")).alias("moved"),
            )
            .select(
                F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
            )
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if roots.isEmpty() or not observation.get["moved"]:
            return roots


def spanning_stars(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    root = np.arange(len(nodes))
    while (is_unmerged := root[left] != root[right]).any():
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    is_non_root = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "parent": nodes[root[is_non_root]]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield spanning_stars(batch["node"].to_numpy(), batch["parent"].to_numpy())
