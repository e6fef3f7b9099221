"""Connected components of a graph of any size and depth.

Each task first contracts its local edges, which resolves every component contained in one batch. The
rest are merged with the alternating large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), which halve long chains and never collect a component in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.operators.groups import lookup_join, with_group_totals
from cataloom.session import checkpoint, scratch_folder
from cataloom.sources.parquet import write_table

# Number of Arrow batches (10,000 edges each by default) that a task contracts at a time.
BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row of their own.

    `edges` has two bigint columns. Co-locating related edges in one partition reduces the work.
    """
    links = checkpoint(
        edges.mapInArrow(_contract_local_edges, "node bigint, root bigint")
    )
    if _has_converged(links):
        return links
    # Write tables because a checkpoint would retain its plan's size estimate, which each join squares.
    with scratch_folder(edges.sparkSession, "components") as scratch_dir:
        for iteration in count():
            links = write_table(_large_star(links), f"{scratch_dir}/large-{iteration}")
            links = write_table(_small_star(links), f"{scratch_dir}/small-{iteration}")
            if _has_converged(links):
                return checkpoint(links)


def find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an in-memory edge list and the smallest node in each node's component."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    left, right = endpoint_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, BATCHES_PER_CHUNK):
        nodes, roots = find_local_roots(
            *(column.to_numpy() for column in pa.Table.from_batches(chunk).columns)
        )
        is_child = roots != nodes
        yield pa.record_batch({"node": nodes[is_child], "root": roots[is_child]})


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    node_roles = links.selectExpr("stack(2, node, 1, root, 0) AS (node, as_child)")
    is_unresolved = F.expr("sum(as_child) > 0 AND count(*) > 1 AS unsettled")
    return node_roles.groupBy("node").agg(is_unresolved).filter("unsettled").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Point each node at the smallest root of its root."""
    min_roots = links.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return lookup_join(links, min_roots, ["root"]).selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's smallest root, and point its other roots at that root."""
    return (
        with_group_totals(links, ["node"], F.min("root").alias("smallest"))
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )
