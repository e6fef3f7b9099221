"""Graph analysis of each model's table relationships. Name comparisons are case-insensitive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.functions.text import lowercase_columns
from cataloom.operators.components import connected_components
from cataloom.operators.groups import (
    first_per_key,
    lookup_join,
    union_all,
    with_group_totals,
)
from cataloom.operators.traversal import find_reachable_nodes
from cataloom.session import checkpoint
from cataloom.sources.store import TableStore, open_catalog
from cataloom.tables import COLUMNS, RELATIONSHIPS, TABLES

ENDPOINT_COLUMNS = ("from_table", "from_column", "to_table", "to_column")

_FINDING_CONDITIONS = {
    "incomplete": "NOT (from_named AND to_named)",
    "unknown_column": "from_named AND from_id IS NULL OR to_named AND to_id IS NULL",
    "type_mismatch": "from_type != to_type",
    "repeated": "from_named AND to_named AND first_id < relationship_id",
    "self_link": "from_table = to_table",
    "both_ways": "cross_filter_direction = 'both'",
    "many_to_many": "cardinality = 'm:m'",
    "inactive": "NOT is_active",
}


def _get_active_relationships(catalog: TableStore) -> DataFrame:
    """Return the relationships that can propagate a filter between two different tables."""
    return (
        catalog.read(RELATIONSHIPS)
        .filter("is_active IS NOT FALSE")
        .selectExpr(
            "file_id",
            "lower(from_table) AS from_table",
            "lower(to_table) AS to_table",
            "lower(cross_filter_direction) <=> 'both' AS both_ways",
        )
        .filter("from_table != to_table")
    )


def _get_listed_tables(catalog: TableStore) -> DataFrame:
    tables = catalog.read(TABLES).groupBy("file_id", *lowercase_columns("table_name"))
    return tables.agg(F.min("table_id").alias("table_id"))


def _get_listed_relationships(catalog: TableStore, tables: DataFrame) -> DataFrame:
    """Return the active relationships between listed tables as pairs of table IDs."""
    relationships = _get_active_relationships(catalog)
    for side in ("from", "to"):
        join_keys = ["file_id", f"{side}_table"]
        relationships = lookup_join(
            relationships, tables.toDF(*join_keys, f"{side}_id"), join_keys, "inner"
        )
    return relationships.select("file_id", "from_id", "to_id")


def _build_filter_edges(catalog: TableStore) -> DataFrame:
    """Build filter propagation edges from the one side to the many side, plus reverse edges where bidirectional."""
    return (
        _get_active_relationships(catalog)
        .selectExpr(
            "*", "explode(if(both_ways, array(false, true), array(false))) AS is_back"
        )
        .selectExpr(
            "file_id",
            "if(is_back, from_table, to_table) AS source_table",
            "if(is_back, to_table, from_table) AS target_table",
            "is_back",
        )
    )


def relationship_audit(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Flag invalid, duplicate or risky relationships, returning one row per relationship and finding.

    Invalid relationships are flagged as `incomplete`, `unknown_column` or `type_mismatch`. The other
    findings are `repeated`, `self_link`, `both_ways`, `many_to_many` and `inactive`.
    """
    catalog = open_catalog(spark, catalog_dir)
    normalized_columns = catalog.read(COLUMNS).select(
        "file_id",
        *lowercase_columns("table_name", "column_name"),
        "column_id",
        "data_type",
    )
    columns = first_per_key(
        normalized_columns, ["file_id", "table_name", "column_name"], ["column_id"]
    )
    relationships = catalog.read(RELATIONSHIPS).select(
        "relationship_id",
        "file_id",
        "is_active",
        *lowercase_columns(*ENDPOINT_COLUMNS, "cardinality", "cross_filter_direction"),
    )
    relationships = with_group_totals(
        relationships,
        ["file_id", *ENDPOINT_COLUMNS],
        F.min("relationship_id").alias("first_id"),
    )
    for side in ("from", "to"):
        join_keys = ["file_id", f"{side}_table", f"{side}_column"]
        relationships = lookup_join(
            relationships,
            columns.toDF(*join_keys, f"{side}_id", f"{side}_type"),
            join_keys,
        ).selectExpr(
            "*",
            f"{side}_table IS NOT NULL AND {side}_column IS NOT NULL AS {side}_named",
        )
    findings_sql = ", ".join(
        f"if({condition}, '{finding}', NULL)"
        for finding, condition in _FINDING_CONDITIONS.items()
    )
    findings = relationships.selectExpr(
        "relationship_id", f"explode(array({findings_sql})) AS finding", "file_id"
    )
    return findings.filter("finding IS NOT NULL")


def suggest_relationships(
    spark: SparkSession, catalog_dir: str, min_files: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Suggest missing relationships that are common in other models with the same two columns.

    Each column's candidate target is the one it references in the most files. A candidate is suggested
    if the two tables have no relationship yet and, among the files with both columns, at least
    `min_files` files and a fraction of at least `min_share` define it.
    """
    catalog = open_catalog(spark, catalog_dir)
    source_keys = ENDPOINT_COLUMNS[:2]
    target_keys = ENDPOINT_COLUMNS[2:]
    table_pair_keys = ["file_id", "from_table", "to_table"]
    columns = (
        catalog.read(COLUMNS)
        .select("file_id", *lowercase_columns("table_name", "column_name"))
        .distinct()
    )
    declared = (
        catalog.read(RELATIONSHIPS)
        .select("file_id", *lowercase_columns(*ENDPOINT_COLUMNS))
        .filter("from_table != to_table")
    )
    relationships = declared.dropna().distinct()
    frequent_pairs = (
        relationships.groupBy(*ENDPOINT_COLUMNS)
        .agg(F.expr("-count(*) AS rarity"))
        .filter(f"-rarity >= {min_files}")
    )
    top_targets = first_per_key(
        frequent_pairs, source_keys, ["rarity", *target_keys]
    ).drop("rarity")

    candidates = lookup_join(
        columns.toDF("file_id", *source_keys), top_targets, source_keys, "inner"
    )
    candidates = lookup_join(
        candidates,
        columns.toDF("file_id", *target_keys),
        ["file_id", *target_keys],
        "semi",
    )
    flagged_candidates = checkpoint(
        lookup_join(
            candidates,
            relationships.withColumn("is_linked", F.lit(True)),
            ["file_id", *ENDPOINT_COLUMNS],
        )
    )
    support_counts = F.count("is_linked").alias("linked_files"), F.count("*").alias(
        "possible_files"
    )
    related_tables = declared.selectExpr(
        "file_id",
        "stack(2, from_table, to_table, to_table, from_table) AS (from_table, to_table)",
    )
    return (
        lookup_join(
            with_group_totals(flagged_candidates, source_keys, *support_counts),
            related_tables.distinct(),
            table_pair_keys,
            "anti",
        )
        .filter(
            f"linked_files >= {min_files} AND linked_files >= possible_files * {min_share}"
        )
        .drop("is_linked")
    )


def table_roles(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Classify each table as fact, lookup, intermediate or isolated, and each model by schema type.

    Counting only active relationships, a fact table has only outgoing edges, a lookup table has only
    incoming edges, and an intermediate table has both. A model with an intermediate table is a snowflake.
    Otherwise it is a constellation (multiple fact tables), a star (one) or flat (none).
    """
    catalog = open_catalog(spark, catalog_dir)
    tables = _get_listed_tables(catalog)
    degrees = (
        _get_listed_relationships(catalog, tables)
        .distinct()
        .selectExpr("stack(2, from_id, true, to_id, false) AS (table_id, points)")
        .groupBy("table_id")
        .agg(
            F.count_if("points").alias("points_to"),
            F.expr("count_if(NOT points) AS pointed_at_by"),
        )
    )
    role_sql = """CASE WHEN points_to > 0 AND pointed_at_by > 0 THEN 'intermediate' WHEN points_to > 0 THEN 'fact'
                   WHEN pointed_at_by > 0 THEN 'lookup' ELSE 'isolated' END AS role"""
    shape_sql = """CASE WHEN bool_or(role = 'intermediate') THEN 'snowflake'
                    WHEN count_if(role = 'fact') > 1 THEN 'constellation'
                    WHEN count_if(role = 'fact') = 1 THEN 'star' ELSE 'flat' END AS model_shape"""
    roles = (
        tables.join(degrees, "table_id", "left")
        .fillna(0)
        .selectExpr("* EXCEPT (table_id)", role_sql)
    )
    return with_group_totals(checkpoint(roles), ["file_id"], F.expr(shape_sql))


def relationship_islands(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Group each model's tables into connected components (islands) using active relationships.

    Each component is identified by its minimum table name. Filters cannot propagate between components.
    """
    catalog = open_catalog(spark, catalog_dir)
    tables = _get_listed_tables(catalog)
    edges = (
        _get_listed_relationships(catalog, tables)
        .hint("rebalance", "file_id")
        .select("from_id", "to_id")
    )
    table_components = checkpoint(
        tables.join(
            connected_components(edges).toDF("table_id", "root"), "table_id", "left"
        ).selectExpr(
            "file_id",
            "table_name",
            "coalesce(root, table_id) AS root",
            "root IS NULL AS is_root",
        )
    )
    labeled_tables = with_group_totals(
        table_components,
        ["root"],
        F.min("table_name").alias("island"),
        F.count("*").alias("island_size"),
    )
    component_counts = table_components.groupBy("file_id").agg(
        F.count_if("is_root").alias("islands")
    )
    return lookup_join(labeled_tables, component_counts, ["file_id"]).drop(
        "root", "is_root"
    )


def filter_reach(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Find the tables reachable by a filter on each table, flagging those that need a bidirectional relationship.

    Filters propagate along active relationships from the one side to the many side, and also in reverse
    if the relationship is bidirectional. `hops` is the length of the shortest path.
    """
    filter_edges = _build_filter_edges(open_catalog(spark, catalog_dir))
    start_nodes = filter_edges.selectExpr(
        "file_id", "source_table", "source_table AS node"
    )
    # A path is labeled at its first reverse edge and keeps that label for the rest of the traversal.
    edges = filter_edges.selectExpr(
        "file_id",
        "source_table AS node",
        "target_table AS next_node",
        "if(is_back, 'back', NULL) AS next_label",
    )
    return (
        find_reachable_nodes(start_nodes, edges, origin=["source_table"])
        .filter("node != source_table")
        .groupBy("file_id", "source_table", F.col("node").alias("target_table"))
        .agg(
            F.min("hops").alias("hops"),
            F.expr("bool_and(label IS NOT NULL) AS needs_both_ways"),
        )
    )


def _keep_cyclic_components(edges: DataFrame) -> DataFrame:
    """Keep the edges of components with an undirected cycle, since a tree has only one path between two tables."""
    endpoint_hashes_sql = (
        "xxhash64(file_id, source_table), xxhash64(file_id, target_table)"
    )
    hashed_edges = edges.selectExpr(
        "*",
        f"least({endpoint_hashes_sql}) AS node",
        f"greatest({endpoint_hashes_sql}) AS other",
    )
    roots = connected_components(
        hashed_edges.hint("rebalance", "file_id").select("node", "other")
    )
    component_edges = checkpoint(
        lookup_join(hashed_edges, roots, ["node"]).withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    # A tree has exactly one edge per non-root node, so any extra edge implies a cycle.
    distinct_edges = (
        component_edges.select("root", "node", "other")
        .distinct()
        .selectExpr("root", "1 AS surplus")
    )
    components = (
        distinct_edges.union(roots.selectExpr("root", "-1"))
        .groupBy("root")
        .agg(F.sum("surplus").alias("surplus"))
    )
    return checkpoint(
        lookup_join(
            component_edges, components.filter("surplus > 0"), ["root"], "semi"
        ).select(*edges.columns)
    )


def ambiguous_filter_paths(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Find table pairs connected by more than one simple filter path (a path with no repeated tables).

    The number of paths can be exponential, so they are not enumerated. An entry is a direct predecessor
    of the target that the source can reach without passing through the target. Two entries imply at
    least two paths. With a single entry, the target has exactly as many paths as that entry.
    """
    edges = _keep_cyclic_components(
        _build_filter_edges(open_catalog(spark, catalog_dir))
    )
    source_keys = ["file_id", "source_table"]

    # Traverse backward from each predecessor of a target. The label stops the traversal at that target.
    predecessors = edges.selectExpr(
        "file_id",
        "target_table",
        "source_table AS entry",
        "source_table AS node",
        "target_table AS label",
    )
    reversed_edges = edges.selectExpr(
        "file_id", "target_table AS node", "source_table AS next_node"
    )
    stop_nodes = edges.selectExpr(
        "file_id", "target_table AS node", "target_table AS label"
    )
    reachable_pairs = checkpoint(
        find_reachable_nodes(
            predecessors,
            union_all([reversed_edges, stop_nodes]),
            ["target_table", "entry"],
        )
        .filter("node != target_table")
        .groupBy("file_id", F.col("node").alias("source_table"), "target_table")
        .agg(
            F.count("*").alias("entries"),
            F.min("entry").alias("entry"),
            F.expr("min(hops) + 1 AS shortest_hops"),
        )
    )

    # Ambiguity starts at targets with multiple entries and propagates along single-entry edges, one hop at a time.
    multi_entry_nodes = reachable_pairs.filter("entries > 1").selectExpr(
        *source_keys, "target_table AS node", "shortest_hops AS fork_hops"
    )
    single_entry_edges = reachable_pairs.filter("entries = 1").selectExpr(
        *source_keys, "entry AS node", "target_table AS next_node"
    )
    propagation_edges = lookup_join(
        single_entry_edges,
        multi_entry_nodes.select(*source_keys).distinct(),
        source_keys,
        "semi",
    )
    return find_reachable_nodes(
        multi_entry_nodes, propagation_edges, ["fork_hops"], within=source_keys
    ).selectExpr(
        *source_keys, "node AS target_table", "fork_hops + hops AS shortest_hops"
    )
