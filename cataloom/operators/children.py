"""Build the rows of all ten child tables for a set of files, using one scan per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.operators.groups import lookup_join
from cataloom.operators.ids import new_id, nth_id
from cataloom.operators.loaders import (
    RECORD_KEY,
    dump_objects,
    frame_rows,
    build_raw_dumps,
    setting_rows,
    table_rows,
)
from cataloom.operators.ordering import BLOCK_ROWS, block_of
from cataloom.operators.validation import TOO_LONG, inspect_records
from cataloom.session import checkpoint
from cataloom.tables import (
    DUMPED_FRAMES,
    FRAME_TABLES,
    METADATA,
    RAW_EXTRACTS,
    TABLES,
    Table,
)

FILE_METADATA_COLUMNS = ("file_id", "scan_id", "first_row_id")

# Spark rows are limited to 2 GB, and aggregating a dump adds a fixed overhead per record.
MAX_DUMP_BYTES = 2_000_000_000
BYTES_PER_OBJECT = 56

# An ordinal block with more rows than this for one frame consists mostly of duplicates.
MAX_ROWS_PER_BLOCK = 4 * BLOCK_ROWS


def measure_blocks(records: DataFrame) -> DataFrame:
    """Compute the statistics needed to plan a load, per frame and ordinal block, in a single pass.

    `most_bytes` is an upper bound on the block's dump size, assuming no duplicates and that every byte is escaped.
    The same pass reports invalid cells as additional rows without statistics; see `inspect_records`.
    """
    max_bytes_sql = f"6L * octet_length(concat_ws('', cells.name, cells.value)) + 8 * size(cells) + {2 * BYTES_PER_OBJECT}"
    return checkpoint(
        inspect_records(
            records.withColumns(
                {"block": block_of("ordinal"), "most_bytes": F.expr(max_bytes_sql)}
            ),
            by=["extract_name", "block"],
            deliveries="count(*)",
            lowest="min(ordinal)",
            highest="max(ordinal)",
            most_bytes="sum(most_bytes)",
        )
    )


def find_oversized_dumps(records: DataFrame, block_stats: DataFrame) -> list[DataFrame]:
    """Return a violation for each dump over the row size limit, so that its file fails instead of the whole run.

    Only frames whose upper bound in `block_stats` exceeds the limit are serialized. If none does, the list is empty.
    """
    frame_keys = ["scan_id", "extract_name"]
    upper_bounds = block_stats.groupBy(*frame_keys).agg(
        F.sum("most_bytes").alias("bytes")
    )
    candidates = upper_bounds.filter(F.col("bytes") > MAX_DUMP_BYTES)
    if candidates.isEmpty():
        return []
    size_sql = f"octet_length(object.json) + {BYTES_PER_OBJECT} AS size"
    object_sizes = lookup_join(
        dump_objects(records).selectExpr(*frame_keys, "object.ordinal", size_sql),
        candidates,
        frame_keys,
        "semi",
    )
    dump_sizes = (
        object_sizes.distinct().groupBy(*frame_keys).agg(F.sum("size").alias("bytes"))
    )
    violations = dump_sizes.filter(F.col("bytes") > MAX_DUMP_BYTES).withColumn(
        "ordinal", dump_ordinal()
    )
    return [
        violations.selectExpr(
            "scan_id",
            f"'{RAW_EXTRACTS.name}' AS target",
            "ordinal",
            "'extract_json' AS field",
            f"'{TOO_LONG}' AS rule",
        )
    ]


def dump_ordinal() -> Column:
    """Return the position of a frame's dump among its file's dumps."""
    return F.array_position(F.lit(list(DUMPED_FRAMES)), F.col("extract_name"))


def plan_loads(
    entries: DataFrame, scans: DataFrame, block_stats: DataFrame, above: int
) -> DataFrame:
    """Reserve row ids greater than `above` for each entry's `loaded_scan_id`, based on `block_stats`.

    Each id is derived from the row's ordinal and `first_row_id`, which preserves parser order within a
    file without shuffling or counting the rows. Enough ids are also reserved to number each frame
    from 0, as a backfill does.
    """
    max_list_size_sql = (
        "greatest(array_size(table_names), array_size(metadata)) AS highest"
    )
    ordinal_ranges = (
        block_stats.select("scan_id", "lowest", "highest")
        .unionByName(scans.selectExpr("scan_id", "0 AS lowest", max_list_size_sql))
        .groupBy(F.col("scan_id").alias("loaded_scan_id"))
        .agg(
            F.expr("least(min(lowest), 0L) AS lowest"),
            F.expr(
                f"greatest(max(highest) - least(min(lowest), 0L), {len(DUMPED_FRAMES)}L) AS highest"
            ),
        )
    )
    return (
        lookup_join(entries, ordinal_ranges, ["loaded_scan_id"])
        .withColumn(
            "reserved",
            new_id("file_path", above, F.expr("coalesce(highest - lowest + 1, 0)")),
        )
        .withColumn("first_row_id", nth_id("reserved", F.expr("-lowest")))
        .withColumn("last_row_id", nth_id("first_row_id", F.col("highest")))
        .drop("reserved")
    )


def select_planned_scans(scans: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the deduplicated scans of the planned loads, with their file metadata columns."""
    unique_scans = scans.select("scan_id", "table_names", "metadata").dropDuplicates(
        ["scan_id"]
    )
    return unique_scans.join(
        _key_by_scan_id(loads).select(*FILE_METADATA_COLUMNS), "scan_id"
    )


def deduplicate_if_skewed(records: DataFrame, block_stats: DataFrame) -> DataFrame:
    """Deduplicate the records early if duplicates cause skew that salting cannot fix."""
    is_balanced = block_stats.filter(F.col("deliveries") > MAX_ROWS_PER_BLOCK).isEmpty()
    return records if is_balanced else records.dropDuplicates(list(RECORD_KEY))


def select_planned_records(records: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the deduplicated records of the planned loads, with file metadata and clustered by file.

    The join, deduplication and clustering share one shuffle. Its key is salted with
    the ordinal block to spread a large scan across many tasks.
    """
    block_col = F.explode(F.sequence(block_of("lowest"), block_of("highest"))).alias(
        "block"
    )
    key_columns = ["extract_name", *FILE_METADATA_COLUMNS, "block", "ordinal"]
    return (
        records.filter(
            F.col("extract_name").isin(*(table.frame for table in FRAME_TABLES))
        )
        .withColumn("block", block_of("ordinal"))
        .join(
            _key_by_scan_id(loads).select(*FILE_METADATA_COLUMNS, block_col),
            ["scan_id", "block"],
        )
        .repartition("scan_id", "block")
        .dropDuplicates(key_columns)
        .sortWithinPartitions(*key_columns)
        .select(*key_columns[1:], "cells", "extract_name")
    )


def _key_by_scan_id(loads: DataFrame) -> DataFrame:
    return loads.filter("loaded_scan_id IS NOT NULL").withColumnRenamed(
        "loaded_scan_id", "scan_id"
    )


def child_rows(table: Table, scans: DataFrame, records: DataFrame) -> DataFrame:
    """Build one child table's rows and ids from scans and records that carry the file metadata columns."""
    if table is TABLES:
        df = table_rows(scans, records, FILE_METADATA_COLUMNS)
    elif table is METADATA:
        df = setting_rows(scans, records, FILE_METADATA_COLUMNS)
    elif table is RAW_EXTRACTS:
        df = build_raw_dumps(records, FILE_METADATA_COLUMNS).withColumn(
            "ordinal", dump_ordinal()
        )
    else:
        df = frame_rows(records, table, FILE_METADATA_COLUMNS)
    return df.withColumn(table.id_column, nth_id("first_row_id", F.col("ordinal")))
