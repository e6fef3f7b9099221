"""File monitoring jobs that compare scanned files with each other and with the registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.functions.text import file_name, path_hash, path_matches
from cataloom.operators.groups import union_all, with_group_totals
from cataloom.operators.ordering import with_previous_value, with_running_total
from cataloom.operators.registry import compare_with_registry
from cataloom.operators.scans import (
    SCAN_ORDER,
    extract_scan_metadata,
    explode_rejection_reasons,
    compute_scan_outcomes,
    get_latest_scans,
    get_readable_scans,
)
from cataloom.session import checkpoint
from cataloom.sources.parquet import write_result, read_inputs, read_table
from cataloom.sources.store import open_catalog
from cataloom.tables import FILES, REPORT_PATTERN, SCANS, SUCCESS, UNREGISTERED

REPORT_ROOT = "/reports/"
PATTERNS = (
    "*.pbix",
    "**/*.pbix",
    "Monthly/*.pbix",
    "finance/**/*.pbix",
    "team-?00/*/*.zip",
    "202[45]/[!A-M]*",
)


def _read_latest_scans(spark: SparkSession, data_dir: str, pattern: str) -> DataFrame:
    scans = get_readable_scans(read_table(spark, data_dir, SCANS), pattern)
    return get_latest_scans(scans, "file_size_bytes", "file_hash")


def inventory_files(
    spark: SparkSession, data_dir: str, pattern: str = REPORT_PATTERN
) -> DataFrame:
    """Return each matching file's size and hashes as of its latest readable scan, sorted by path."""
    return (
        _read_latest_scans(spark, data_dir, pattern)
        .orderBy("file_path")
        .select(
            "file_path",
            file_name("file_path").alias("file_name"),
            "file_size_bytes",
            "file_hash",
            path_hash("file_path").alias("file_path_hash"),
            F.col("started_at").alias("seen_at"),
        )
    )


def find_changed_files(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    pattern: str = REPORT_PATTERN,
) -> DataFrame:
    """Return the change type of each scanned or registered path, and whether a harvest needs to extract it.

    `change` is new, changed, retry (same content, but the last scan didn't succeed), unchanged, or unseen
    (registered, but with no readable scan).
    """
    registry = open_catalog(spark, catalog_dir or data_dir).read(FILES)
    return compare_with_registry(
        _read_latest_scans(spark, data_dir, pattern), registry, "full"
    ).selectExpr(
        "file_path",
        "file_id",
        "stored_hash",
        "file_hash AS current_hash",
        "change",
        "change IN ('new', 'changed', 'retry') AS needs_extract",
    )


def duplicate_files(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    pattern: str = REPORT_PATTERN,
) -> DataFrame:
    """Find paths that share a content hash, using the latest scanned hash or falling back to the stored one.

    `copies` is the number of paths with that hash, and `first_path` is the one that sorts first.
    """
    file_hashes = checkpoint(
        find_changed_files(spark, data_dir, catalog_dir, pattern)
        .selectExpr("file_path", "coalesce(current_hash, stored_hash) AS file_hash")
        .filter("file_hash IS NOT NULL")
    )
    copy_count = F.count("*").alias("copies")
    first_path = F.min("file_path").alias("first_path")
    return with_group_totals(file_hashes, ["file_hash"], copy_count, first_path).filter(
        "copies > 1"
    )


def redundant_scans(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    pattern: str = REPORT_PATTERN,
) -> DataFrame:
    """Count the scans per file that an incremental harvest would have skipped, and sum their parse time.

    With the registry as the initial state, a scan is redundant if the file's content has loaded successfully
    and not changed since. Retries after any kind of failure and reverts to older content are not redundant.
    """
    file_scans, records = read_inputs(spark, data_dir)
    scans = compute_scan_outcomes(
        extract_scan_metadata(file_scans, pattern), records
    ).filter(F.col("status") != UNREGISTERED)
    state_cols = ["file_path", "file_hash", "status"]
    sort_key = F.struct(*SCAN_ORDER)
    duration_expr = (
        "greatest(timestampdiff(MICROSECOND, started_at, finished_at), 0) AS micros"
    )
    # Registry rows have a null scan time, so they sort before all scans of the same path.
    registry = (
        open_catalog(spark, catalog_dir or data_dir).read(FILES).select(*state_cols)
    )
    history = checkpoint(
        union_all([scans.selectExpr(*state_cols, *SCAN_ORDER, duration_expr), registry])
    )
    lagged_history = with_previous_value(
        history, ["file_path"], SCAN_ORDER, "previous_hash", "file_hash"
    )
    hash_changed = F.expr("int(NOT file_hash <=> previous_hash)")
    versioned_history = with_running_total(
        lagged_history, ["file_path"], SCAN_ORDER, "edition", hash_changed
    )
    first_success = F.min(F.when(F.col("status") == SUCCESS, sort_key)).alias("loaded")
    return (
        with_group_totals(versioned_history, ["file_path", "edition"], first_success)
        .withColumn("is_redundant", sort_key > F.col("loaded"))
        .groupBy("file_path")
        .agg(
            F.count("scan_id").alias("parsed_scans"),
            F.count_if("is_redundant").alias("redundant_scans"),
            F.expr("sum(micros) FILTER (WHERE is_redundant) / 1e6 AS wasted_seconds"),
        )
        .filter("redundant_scans > 0")
    )


def find_files_by_pattern(
    spark: SparkSession,
    data_dir: str,
    root: str = REPORT_ROOT,
    patterns: Sequence[str] = PATTERNS,
) -> DataFrame:
    """Return the scanned paths under `root` that a folder harvest would select for each glob pattern.

    Patterns can include folder names and can match from the root or from any subfolder.
    """
    root = root.rstrip("/") + "/"
    paths = (
        read_table(spark, data_dir, SCANS)
        .select("file_path")
        .filter(F.col("file_path").startswith(root))
    )
    match_exprs = (
        F.when(path_matches("relative_path", pattern), pattern)
        for pattern in dict.fromkeys(patterns)
    )
    return (
        paths.distinct()
        .withColumn("relative_path", F.substr("file_path", F.lit(len(root) + 1)))
        .select(
            F.explode(F.array_compact(F.array(*match_exprs))).alias("pattern"),
            "file_path",
            "relative_path",
        )
    )


def unregistered_files(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    output_dir: str | None = None,
    pattern: str = REPORT_PATTERN,
) -> DataFrame:
    """Write a table of the files that a harvest can't register, so they aren't silently dropped.

    `reason` is unreadable, path_too_long or name_too_long. `is_open` is true if the reason applies to the
    path's latest scan, and `is_stored` is true if the file is already in the registry.
    """
    scans = extract_scan_metadata(read_table(spark, data_dir, SCANS), pattern)
    scans = checkpoint(scans.select("file_path", *SCAN_ORDER, "is_readable"))
    last_scan = F.max(F.struct(*SCAN_ORDER))
    registry = (
        open_catalog(spark, catalog_dir or data_dir)
        .read(FILES)
        .select("file_path", "file_id")
    )
    rejected_files = (
        scans.select("file_path", *SCAN_ORDER, explode_rejection_reasons())
        .distinct()
        .groupBy("file_path", "reason")
        .agg(
            F.count("*").alias("scans"),
            F.min("started_at").alias("first_at"),
            last_scan.alias("last"),
        )
        .join(
            scans.groupBy("file_path").agg(last_scan.alias("last_of_all")), "file_path"
        )
        .join(registry, "file_path", "left")
        .selectExpr(
            *("file_path", "reason", "scans", "first_at", "last.started_at AS last_at"),
            "last = last_of_all AS is_open",
            "file_id IS NOT NULL AS is_stored",
        )
    )
    return write_result(rejected_files, "unregistered_files", output_dir)
