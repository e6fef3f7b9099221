"""Catalog maintenance jobs: targeted updates, purging, compaction and integrity checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.functions.fingerprints import fingerprint
from cataloom.functions.text import path_hash
from cataloom.operators.counts import row_counts
from cataloom.operators.groups import lookup_join, union_all
from cataloom.operators.loaders import frame_rows
from cataloom.operators.registry import build_pending_entries, upsert
from cataloom.operators.scans import (
    extract_scan_metadata,
    get_latest_scans,
    get_successful_scans,
)
from cataloom.plans.harvest.catalog import table_counts, open_writable_catalog
from cataloom.session import checkpoint, scratch_folder
from cataloom.sources.parquet import write_result, read_inputs, read_table, write_table
from cataloom.sources.store import TableChange, open_catalog
from cataloom.streaming.harvest import STREAM_TABLES
from cataloom.tables import (
    CATALOG_TABLES,
    COLUMNS,
    EXPORTED_TABLES,
    FILES,
    REPORT_PATTERN,
    SCANS,
    TYPED_TABLES,
)

PURGE_BEFORE = datetime(2025, 7, 1)


def upsert_file_registry(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    output_dir: str | None = None,
    pattern: str = REPORT_PATTERN,
) -> DataFrame:
    """Write the registry as of the start of a harvest: scanned files upserted as Pending, others unchanged.

    `file_path_hash` is a fixed-width key for the path, for systems that can't index long text.
    """
    entries = checkpoint(
        build_pending_entries(
            extract_scan_metadata(read_table(spark, data_dir, SCANS), pattern)
        )
    )
    merged = upsert(open_catalog(spark, catalog_dir or data_dir).read(FILES), entries)
    value_columns = [
        name for name in FILES.columns if name not in ("file_path", "file_id")
    ]
    registry = merged.select(
        "file_path",
        "file_id",
        "action",
        path_hash("file_path").alias("file_path_hash"),
        *value_columns,
    )
    return write_result(registry, "file_registry", output_dir)


def replace_file_columns(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    output_dir: str | None = None,
    pattern: str = REPORT_PATTERN,
) -> DataFrame:
    """Write the columns table that a harvest would produce, identifying files by path.

    Each file gets the rows of its latest successful scan, given in `scan_id`, or else keeps its existing rows.
    """
    catalog = open_catalog(spark, catalog_dir or data_dir)
    file_scans, records = read_inputs(spark, data_dir)
    latest_scans = checkpoint(
        get_latest_scans(get_successful_scans(file_scans, records, pattern)).select(
            "file_path", "scan_id"
        )
    )
    unchanged_files = (
        catalog.read(FILES)
        .select("file_id", "file_path")
        .join(latest_scans, "file_path", "anti")
    )
    retained_rows = lookup_join(
        catalog.read(COLUMNS), unchanged_files, ["file_id"], "inner"
    )
    new_rows = lookup_join(
        frame_rows(records, COLUMNS), latest_scans, ["scan_id"], "inner"
    ).distinct()
    rows = union_all([new_rows, retained_rows]).select(
        "file_path", "scan_id", *(field.name for field in COLUMNS.value_fields)
    )
    return write_result(rows, "file_columns", output_dir)


def purge_files_cascade(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    before: datetime = PURGE_BEFORE,
) -> DataFrame:
    """Delete files that were last scanned before `before` and have no new scan, cascading to their child rows.

    All tables are updated in one commit, so the delete is atomic. Returns the row counts per table.
    """
    catalog = open_writable_catalog(spark, data_dir, catalog_dir)
    table_dfs = {table: catalog.read(table) for table in CATALOG_TABLES}
    scanned_paths = read_table(spark, data_dir, SCANS).select("file_path").distinct()
    stale_files = table_dfs[FILES].filter(
        f"scan_started_at < TIMESTAMP_NTZ '{before.isoformat()}'"
    )
    with scratch_folder(spark, "purge") as staging_dir:
        delete_keys = write_table(
            stale_files.select("file_id", "file_path").join(
                scanned_paths, "file_path", "anti"
            ),
            staging_dir,
        )
        catalog.commit(
            {
                table: TableChange(df.limit(0), keys=delete_keys)
                for table, df in table_dfs.items()
            }
        )
    return (
        row_counts(table_dfs.get, EXPORTED_TABLES, "rows_before")
        .join(row_counts(catalog.read, EXPORTED_TABLES, "rows_after"), "table_name")
        .selectExpr(
            "table_name",
            "rows_before",
            "rows_before - rows_after AS rows_deleted",
            "rows_after",
        )
    )


def compact_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Compact each table that has increments into a single Parquet folder and return the row counts per table.

    Increments are merged on read with a join, so compact after a large harvest and before running many reports.
    This also compacts the micro-batches written by a streaming harvest; stop the stream first.
    """
    catalog = open_catalog(spark, catalog_dir)
    if tables_to_compact := [
        table
        for table in (*CATALOG_TABLES, *STREAM_TABLES)
        if len(catalog.folders(table)) > 1
    ]:
        catalog.commit(
            {table: TableChange(catalog.read(table)) for table in tables_to_compact}
        )
    return table_counts(catalog)


def catalog_storage(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """List every folder written by commits to a catalog or a stream's state, with its table and size in bytes.

    Folders flagged `is_superseded` aren't needed by the current tables or to resume an interrupted run, and can be
    deleted once no job is reading an older version. This job only lists them: jobs never delete each other's output.
    """
    folders = [
        (*folder, not is_current)
        for *folder, is_current in open_catalog(spark, catalog_dir).stored_folders()
    ]
    return spark.createDataFrame(
        folders, "table_name string, path string, bytes bigint, is_superseded boolean"
    )


def check_catalog_integrity(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Find the files in each child table that are missing from the registry or have duplicate rows.

    Rows are compared by fingerprint to avoid shuffling long formulas. The result is empty for a consistent catalog.
    """
    catalog = open_catalog(spark, catalog_dir)
    fingerprints = union_all(
        catalog.read(table).select(
            F.lit(table.name).alias("table_name"),
            "file_id",
            fingerprint(*(field.name for field in table.value_fields)).alias("content"),
        )
        for table in TYPED_TABLES
    )
    counts = fingerprints.groupBy("table_name", "file_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("content.low", "content.high").alias("distinct_rows"),
    )
    return (
        counts.join(
            catalog.read(FILES).selectExpr("file_id", "true AS is_registered"),
            "file_id",
            "left",
        )
        .selectExpr(
            "table_name",
            "file_id",
            "is_registered IS NULL AS is_orphan",
            "row_count",
            "row_count - distinct_rows AS repeated_rows",
        )
        .filter("is_orphan OR repeated_rows > 0")
    )
