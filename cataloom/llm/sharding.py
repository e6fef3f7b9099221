"""Shard a corpus with a k-d tree over its metadata, using only built-in Spark functions.

A node covering n shards is split along its widest dimension so that the left child holds n // 2 shards'
worth of bytes. Shards are therefore balanced by size, and each covers a narrow range of the metadata.
All nodes of a level are split in the same Spark jobs, which find weighted medians by histogram refinement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cataloom.llm.corpus import deduplicate_by_doc_id, materialize, sanitize_text
from cataloom.operators.groups import union_all, with_group_totals
from cataloom.operators.ordering import with_row_number
from cataloom.session import scratch_folder

ID_BYTES = 8
HISTOGRAM_BINS = 4096
LEVELS_PER_TABLE = 2

# A group of duplicate texts larger than this fraction of a shard may be split to keep shards balanced.
HEAVY_GROUP = 0.02

# A key is a 30-bit coordinate followed by a 32-bit tiebreaker for texts at the same coordinate.
_COORDINATES = 1 << 30
_TIES = 1 << 32


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
    shards: int | None = None,
    target_bytes: int = 1 << 30,
    tolerance: float = 0.004,
) -> DataFrame:
    """Assign each row to a shard, returning `doc_id`, `size`, `text_crc32`, `shard` and `slot`.

    `slot` numbers a shard's rows consecutively from 0 in id order. `size` is the text's length in UTF-8
    bytes plus eight for the id. Unless `shards` is given, the shard count is derived from `target_bytes`.
    Each split is off by at most `tolerance` of a shard, or by one group of duplicate texts. Duplicates
    share a shard unless their group exceeds `HEAVY_GROUP` and spans a split point.

    Numeric `dimensions` preserve order; other types keep equal values together. Null, infinite and NaN
    numbers sort lowest, and null text is treated as empty. Every row is assigned, including duplicates
    and rows with a null id. Other columns are ignored. Very small inputs leave some shards empty.
    """
    if not dimensions or (shards is not None and shards < 1):
        raise ValueError("sharding needs at least one dimension and one shard")
    with scratch_folder(docs.sparkSession, "sharding") as folder:
        features = materialize(
            _extract_shard_features(docs, dimensions), "rows", folder
        )
        axes = range(len(dimensions))
        bounds_exprs = [
            f"array(min(values[{axis}]), max(values[{axis}]))" for axis in axes
        ]
        total_bytes, *bounds = features.selectExpr(
            "coalesce(sum(size), 0)", *bounds_exprs
        ).first()
        shards = shards or max(-(-total_bytes // target_bytes), 1)
        tolerance_bytes = max(int(tolerance * total_bytes / shards), 1)

        # A node is identified by its first `shard`; `leaves` is the number of shards it covers.
        points = _add_axis_keys(
            features, bounds, HEAVY_GROUP * total_bytes / shards, tolerance_bytes
        )
        points = points.withColumns({"shard": F.lit(0), "leaves": F.lit(shards)})
        for level in range((shards - 1).bit_length()):
            if level % LEVELS_PER_TABLE == 0:
                points = materialize(points, f"points-{level}", folder)
            points = _split_nodes(
                points,
                _find_weighted_medians(
                    points.filter("leaves > 1"),
                    axes,
                    tolerance_bytes,
                    f"{folder}/level-{level}",
                ),
            )

        assignments = with_row_number(
            points.drop("keys"), ["shard"], ["doc_id", "text_crc32", "size"], "slot"
        )
        return materialize(
            assignments.selectExpr(
                "doc_id", "size", "text_crc32", "shard", "slot - 1 AS slot"
            ),
            "shards",
        )


def write_shards(docs: DataFrame, folder: str, **options) -> None:
    """Deduplicate by `doc_id` and write Parquet partitioned by shard and sorted by slot; see `assign_shards`.

    `folder` must not exist yet. Existing `shard` and `slot` columns are replaced.
    """
    docs = deduplicate_by_doc_id(docs).drop("shard", "slot")
    sharded_docs = docs.join(
        assign_shards(docs, **options).select("doc_id", "shard", "slot"), "doc_id"
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.parquet(folder, partitionBy="shard")


def _extract_shard_features(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Select only the features needed for sharding, to avoid shuffling the text."""
    values = [
        (
            F.expr(
                f"if(abs(double(`{field.name}`)) < double('inf'), double(`{field.name}`), NULL)"
            )
            if isinstance(field.dataType, NumericType)
            else F.expr(f"double(xxhash64(`{field.name}`))")
        )
        for field in docs.select(*dimensions).schema
    ]
    return docs.select(
        "doc_id",
        (F.octet_length(sanitize_text()).cast("bigint") + ID_BYTES).alias("size"),
        F.crc32(sanitize_text()).alias("text_crc32"),
        F.xxhash64(sanitize_text()).alias("copy_of"),
        F.array(*values).alias("values"),
    )


def _add_axis_keys(
    features: DataFrame,
    bounds: list[list],
    max_group_bytes: float,
    tolerance_bytes: int,
) -> DataFrame:
    """Add one sort key per axis to each row.

    Duplicate texts share keys. Groups over `max_group_bytes` are salted across consecutive keys,
    with about `tolerance_bytes` per key.
    """

    def build_coordinate_expr(axis: int, low: float | None, high: float | None) -> str:
        if low == high:
            return "0L"
        normalized = f"(values[{axis}] / 2 - {low / 2!r}D) / {high / 2 - low / 2!r}D"
        return f"min(coalesce(bigint({normalized} * {_COORDINATES - 1}), 0))"

    min_coordinates = F.expr(
        f"array({', '.join(build_coordinate_expr(axis, *axis_bounds) for axis, axis_bounds in enumerate(bounds))}) AS corner"
    )
    num_salts = F.when(
        F.sum("size") > max_group_bytes, F.ceil(F.sum("size") / tolerance_bytes)
    ).otherwise(1)
    grouped = with_group_totals(
        features, ["copy_of"], min_coordinates, num_salts.alias("parts")
    )
    tiebreaker = (
        f"pmod(pmod(copy_of, {_TIES}) + pmod(xxhash64(doc_id), parts), {_TIES})"
    )
    return grouped.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        f"transform(corner, at -> at * {_TIES} + {tiebreaker}) AS keys",
    )


def _find_weighted_medians(
    points: DataFrame, axes: range, tolerance_bytes: int, folder: str
) -> DataFrame:
    """Return each node's widest `axis` and its `cut`, the last key to the left of the weighted median.

    The median lies between `low` and `high`, `wanted` bytes into that range. Each pass narrows the range
    to one histogram bin. With one row per node, the broadcast always has fewer rows than there are shards.
    """
    range_exprs = ", ".join(
        f"""struct(max(keys[{axis}]) div {_TIES} - min(keys[{axis}]) div {_TIES} AS width, {-axis} AS preference,
                   min(keys[{axis}]) AS low, max(keys[{axis}]) AS high)"""
        for axis in axes
    )
    nodes = points.groupBy("shard", "leaves").agg(
        F.expr(f"array_max(array({range_exprs})) AS widest"),
        F.expr("sum(size)::decimal(20) AS weight"),
    )
    left_bytes_expr = "weight * (leaves div 2) div leaves AS wanted"
    search_ranges = nodes.selectExpr(
        "shard",
        "-widest.preference AS axis",
        "widest.low",
        "widest.high",
        left_bytes_expr,
    )
    converged = []
    has_converged = F.expr(f"low = high OR weight <= {tolerance_bytes}")
    while not converged or not search_ranges.isEmpty():
        bins = (
            points.join(F.broadcast(search_ranges), "shard")
            .withColumn("key", F.expr("keys[axis]"))
            .filter("key >= low AND key <= high")
            .groupBy(
                "shard",
                "axis",
                "wanted",
                F.expr(
                    f"(key - low) div ((high - low) div {HISTOGRAM_BINS} + 1) AS bin"
                ),
            )
            .agg(
                F.min("key").alias("low"),
                F.max("key").alias("high"),
                F.sum("size").alias("weight"),
            )
            .withColumn(
                "wanted",
                F.expr(
                    "wanted + weight - sum(weight) OVER (PARTITION BY shard ORDER BY bin)"
                ),
            )
        )
        median_bins = materialize(
            bins.filter("wanted >= 0 AND wanted < weight"),
            f"pass-{len(converged)}",
            folder,
        )
        converged.append(median_bins.filter(has_converged))
        search_ranges = median_bins.filter(~has_converged)
    return union_all(converged).selectExpr(
        "shard", "axis", "if(2 * wanted >= weight, high, low - 1) AS cut"
    )


def _split_nodes(points: DataFrame, splits: DataFrame) -> DataFrame:
    """Assign points above each node's split key to its right child, and the rest to its left child."""
    is_right = "keys[axis] > cut"
    left_leaves = "int(leaves div 2)"
    child_columns = {
        "shard": F.expr(f"shard + if({is_right}, {left_leaves}, 0)"),
        "leaves": F.expr(f"if({is_right}, leaves - {left_leaves}, {left_leaves})"),
    }
    return (
        points.join(F.broadcast(splits), "shard", "left")
        .withColumns(child_columns)
        .drop("axis", "cut")
    )
