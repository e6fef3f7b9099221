"""Breadth-first traversal of the graphs inside models: measures, queries, tables and query steps.

A catalog holds many graphs, one per file, and nearly all are small. Those are traversed inside
tasks, in a single pass regardless of depth. The traversals of a large graph are sharded across
tasks. A graph that is too large for one task is split into its connected components, and
components that are still too large are traversed with iterative joins, one per hop.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.operators.components import connected_components
from cataloom.operators.frontiers import walk_shares
from cataloom.operators.groups import lookup_join, union_all
from cataloom.session import checkpoint

# A graph's size is its number of start nodes plus edges.
SHARE_SIZE = 2_000
MAX_SHARDS = 32
MAX_SIZE_IN_TASK = 200_000
MAX_UNMERGED_HOPS = 8

_STATE_COLUMNS = ("node", "label")
_NEXT_STATE_COLUMNS = ("next_node", "next_label")


def find_reachable_nodes(
    start_nodes: DataFrame,
    edges: DataFrame,
    origin: Sequence[str] = (),
    within: Sequence[str] = ("file_id",),
    marks: Sequence[str] = (),
) -> DataFrame:
    """Return every `node` that each traversal reaches, with the minimum number of `hops`, starting at 0.

    The `within` columns identify a graph, and the `origin` columns identify a traversal of that graph.
    `start_nodes` has both sets of columns and node; `edges` has the `within` columns, node and next_node.
    Both may contain duplicates, and cycles are allowed.

    A traversal may also carry a `label`, such as a column's name at that point. An edge with a
    `next_label` changes it. Edges with a `label` apply only to traversals with that label, which then
    follow no other edge from that node; an edge without a next_node is a dead end.

    `marks` are additional edge columns. A traversal keeps the first non-null value it encounters for each,
    and visits a node once for each combination of values it can reach that node with.
    """
    optional_columns = start_nodes.sparkSession.sql(
        "SELECT string(NULL) AS label, string(NULL) AS next_label LIMIT 0"
    )
    inputs = [
        start_nodes.withColumn("is_start", F.lit(True)),
        edges.withColumn("is_start", F.lit(False)),
        optional_columns,
    ]
    graphs = checkpoint(
        union_all(inputs).select(
            *_STATE_COLUMNS, *_NEXT_STATE_COLUMNS, "is_start", *within, *origin, *marks
        )
    )
    if _find_large_graphs(graphs, within, SHARE_SIZE).isEmpty():
        reachable = _traverse_in_partitions(
            graphs.withColumn("share", F.lit(0)).repartition(*within),
            within,
            origin,
            marks,
        )
    else:
        reachable = _traverse_by_size(
            checkpoint(graphs.distinct()), within, origin, marks
        )
    return reachable.select(*within, *origin, *_STATE_COLUMNS, *marks, "hops")


def _find_large_graphs(
    graphs: DataFrame, within: Sequence[str], size: int
) -> DataFrame:
    return (
        graphs.groupBy(*within)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > size)
    )


def _traverse_by_size(
    graphs: DataFrame,
    within: Sequence[str],
    origin: Sequence[str],
    marks: Sequence[str],
) -> DataFrame:
    large_graphs = checkpoint(_find_large_graphs(graphs, within, SHARE_SIZE))
    with_size = lookup_join(graphs, large_graphs, within).fillna(1, ["size"])
    is_oversized = F.col("size") > MAX_SIZE_IN_TASK
    reachable = _traverse_in_partitions(
        _shard_graphs(with_size.filter(~is_oversized), within, origin),
        within,
        origin,
        marks,
    )
    if large_graphs.filter(is_oversized).isEmpty():
        return reachable
    oversized = checkpoint(with_size.filter(is_oversized).drop("size"))
    if "component" in within:
        return reachable.unionByName(
            _traverse_with_joins(oversized, within, origin, marks)
        )
    by_component = _traverse_by_size(
        _with_component(oversized, within), [*within, "component"], origin, marks
    )
    return reachable.unionByName(by_component.drop("component"))


def _with_component(graphs: DataFrame, within: Sequence[str]) -> DataFrame:
    """Add the connected `component` of each row's node. A hash collision only merges two components."""
    hashed = graphs.withColumn("number", F.xxhash64(*within, "node"))
    edges = hashed.filter("next_node IS NOT NULL").select(
        "number", F.xxhash64(*within, "next_node").alias("next")
    )
    with_root = lookup_join(
        hashed, connected_components(edges).toDF("number", "root"), ["number"]
    )
    return checkpoint(
        with_root.select(
            *graphs.columns, F.coalesce("root", "number").alias("component")
        )
    )


def _shard_graphs(
    graphs: DataFrame, within: Sequence[str], origin: Sequence[str]
) -> DataFrame:
    """Distribute each graph's origins across shards (`share`) and replicate its edges to every shard."""
    num_shards = F.expr(
        f"int(least(ceil(size / {SHARE_SIZE}), {MAX_SHARDS if origin else 1}))"
    )
    assigned_shard = F.array(F.pmod(F.hash(*within, *origin), num_shards))
    all_shards = F.sequence(F.lit(0), num_shards - 1)
    sharded = graphs.withColumn(
        "share",
        F.explode(F.when(F.col("is_start"), assigned_shard).otherwise(all_shards)),
    )
    # An explicit partition count stops AQE from coalescing these small but compute-heavy partitions.
    num_partitions = int(graphs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sharded.repartition(num_partitions, *within, "share")


def _traverse_in_partitions(
    shards: DataFrame,
    within: Sequence[str],
    origin: Sequence[str],
    marks: Sequence[str],
) -> DataFrame:
    """Traverse each shard inside a task. A shard must not span partitions."""
    graph_rows = shards.select(
        *_STATE_COLUMNS,
        *_NEXT_STATE_COLUMNS,
        "is_start",
        "share",
        *within,
        *origin,
        *marks,
    )
    output_schema = shards.selectExpr(
        *within, *origin, *_STATE_COLUMNS, *marks, "0 AS hops"
    ).schema
    traverse = partial(walk_shares, within=within, origin=origin, marks=marks)
    return graph_rows.sortWithinPartitions(*within, "share").mapInArrow(
        traverse, output_schema.simpleString()
    )


def _traverse_with_joins(
    graphs: DataFrame,
    within: Sequence[str],
    origin: Sequence[str],
    marks: Sequence[str],
) -> DataFrame:
    state_keys = [*within, *_STATE_COLUMNS]
    traversal_keys = [*within, *origin]
    edges = graphs.filter("NOT is_start").selectExpr(
        *state_keys, *_NEXT_STATE_COLUMNS, *(f"{mark} AS next_{mark}" for mark in marks)
    )
    labelled_edges = edges.filter("label IS NOT NULL")
    unlabelled_edges = edges.filter("label IS NULL").drop("label")
    has_labelled_edges = not labelled_edges.isEmpty()

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        unmatched = (
            lookup_join(frontier, labelled_edges, state_keys, "anti")
            if has_labelled_edges
            else frontier
        )
        expanded = lookup_join(unmatched, unlabelled_edges, [*within, "node"], "inner")
        return (
            expanded.unionByName(
                lookup_join(frontier, labelled_edges, state_keys, "inner")
            )
            if has_labelled_edges
            else expanded
        )

    next_state_exprs = [
        *traversal_keys,
        "next_node AS node",
        "coalesce(next_label, label) AS label",
        "hops + 1 AS hops",
    ]
    next_state_exprs += [f"coalesce({mark}, next_{mark}) AS {mark}" for mark in marks]
    frontier = graphs.filter("is_start").selectExpr(
        *state_keys, *origin, *marks, "0 AS hops"
    )
    visited, finished = [frontier], []
    while not frontier.isEmpty():
        next_states = (
            expand_frontier(frontier)
            .filter("next_node IS NOT NULL")
            .selectExpr(*next_state_exprs)
            .distinct()
        )
        frontier = checkpoint(
            lookup_join(
                next_states,
                union_all(visited),
                [*traversal_keys, *_STATE_COLUMNS, *marks],
                "anti",
            )
        )
        visited.append(frontier)
        if len(visited) > MAX_UNMERGED_HOPS:
            # Move finished traversals out of `visited`, so they aren't rejoined on every hop of a few long ones.
            active_traversals = frontier.selectExpr(
                *traversal_keys, "true AS goes_on"
            ).distinct()
            merged = checkpoint(
                lookup_join(union_all(visited), active_traversals, traversal_keys).hint(
                    "rebalance"
                )
            )
            finished.append(merged.filter("goes_on IS NULL").drop("goes_on"))
            visited = [merged.filter("goes_on").drop("goes_on")]
    return union_all([*finished, *visited])
