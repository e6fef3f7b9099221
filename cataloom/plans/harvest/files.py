"""Harvest jobs that read and parse the source files directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.functions.text import path_matches
from cataloom.operators.counts import rows_per_file
from cataloom.operators.extraction import extract_contents, extract_files
from cataloom.operators.groups import broadcast_if_small, lookup_join
from cataloom.operators.ids import new_id
from cataloom.operators.scans import explode_rejection_reasons, parser_status
from cataloom.plans.harvest.catalog import open_writable_catalog
from cataloom.plans.harvest.run import HarvestRun, harvest
from cataloom.session import checkpoint, scratch_folder
from cataloom.sources.extractors import Extractor, read_package
from cataloom.sources.folders import absolute_path, search_folders, repartition_paths
from cataloom.sources.parquet import write_result, literal_rows, read_table, write_table
from cataloom.sources.reports import report_extractor
from cataloom.sources.store import TableChange, TableStore
from cataloom.tables import (
    COLUMNS,
    FILES,
    LEFT_OUT,
    MEASURES,
    PACKAGE_PATTERN,
    REPORT_PATTERN,
    SCANS,
    SUCCESS,
    TABLES,
)

_ROW_COUNT_TABLES = {
    "table_rows": TABLES,
    "column_rows": COLUMNS,
    "measure_rows": MEASURES,
}


def harvest_folder(
    spark: SparkSession,
    root: str,
    catalog_dir: str | None = None,
    pattern: str = PACKAGE_PATTERN,
    extractor: Extractor = read_package,
    skip_unchanged: bool = False,
) -> DataFrame:
    """Recursively find matching files under `root`, extract their models and load them into the catalog.

    Raises an error if the folder is missing, and leaves the catalog unchanged if no file matches. With
    `skip_unchanged`, files whose content is already loaded are hashed but not parsed. Returns every file
    in the catalog with its status and its table, column and measure counts.

    The pattern is matched against the path relative to `root`. The catalog's `left_out` table lists files
    that can't be registered and folders that couldn't be listed, as of each root's latest harvest.
    """
    catalog = open_writable_catalog(spark, None, catalog_dir)
    root = absolute_path(spark, root)
    files, inaccessible_folders = search_folders(spark, [root])
    relative_path = F.nullif(F.substr("file_path", F.lit(len(root) + 2)), F.lit(""))
    files = files.filter(path_matches(F.coalesce(relative_path, "file_path"), pattern))
    if not files.union(inaccessible_folders).isEmpty():
        rejected = files.withColumn("is_readable", F.lit(True)).select(
            "root", "file_path", explode_rejection_reasons()
        )
        excluded = rejected.union(
            inaccessible_folders.selectExpr("root", "file_path", "'folder_not_listed'")
        )
        catalog.commit(
            {LEFT_OUT: TableChange(excluded, keys=literal_rows(spark, root=[root]))}
        )
    if skip_unchanged:
        loaded = catalog.read(FILES).filter(F.col("status") == SUCCESS)
        files = files.join(
            loaded.selectExpr("file_path", "file_hash AS loaded_hash"),
            "file_path",
            "left",
        )
    files_with_ids = repartition_paths(
        files.withColumn("scan_id", new_id("file_path", above=0))
    )
    with scratch_folder(spark, "extracts") as staging_dir:
        # Materialize the extracts so that files aren't reread for each downstream table.
        extracted = write_table(extract_files(files_with_ids, extractor), staging_dir)
        scans = extracted.filter("extract_name IS NULL").selectExpr(
            "scan_id", "scan.*", "true AS is_readable"
        )
        records = extracted.filter("extract_name IS NOT NULL").drop("scan")
        skipped_count = scans.filter("is_skipped").count() if skip_unchanged else 0
        harvest(
            catalog,
            scans.filter("NOT is_skipped"),
            records,
            HarvestRun(pattern, "folder", skipped_count),
        )
    return _summarize_files(catalog)


def _summarize_files(catalog: TableStore) -> DataFrame:
    count_exprs = (
        F.expr(f"sum(row_count) FILTER (WHERE table_name = '{table.name}') AS {name}")
        for name, table in _ROW_COUNT_TABLES.items()
    )
    return (
        catalog.read(FILES)
        .join(
            rows_per_file(catalog.read, _ROW_COUNT_TABLES.values())
            .groupBy("file_id")
            .agg(*count_exprs),
            "file_id",
            "left",
        )
        .select(
            "file_name", "file_size_bytes", "file_hash", "status", *_ROW_COUNT_TABLES
        )
        .fillna(0, list(_ROW_COUNT_TABLES))
    )


def harvest_reports(
    spark: SparkSession,
    root: str,
    catalog_dir: str | None = None,
    pattern: str = REPORT_PATTERN,
    on_disk: bool = False,
    skip_unchanged: bool = False,
) -> DataFrame:
    """Run `harvest_folder` on the native report files under `root`. Requires the optional parser."""
    return harvest_folder(
        spark, root, catalog_dir, pattern, report_extractor(on_disk), skip_unchanged
    )


def decode_report_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    on_disk: bool = False,
) -> DataFrame:
    """Decode the scanned content of native report files into records. Requires the optional parser."""
    return extract_model_packages(
        spark, data_dir, output_dir, REPORT_PATTERN, report_extractor(on_disk)
    )


def extract_model_packages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = PACKAGE_PATTERN,
    extractor: Extractor = read_package,
) -> DataFrame:
    """Run an extractor on the scanned content of each matching file and return the records.

    A scan with no records produces a single row with its status. The output table also includes the
    `error_text` of each failed scan.
    """
    packages = read_table(spark, data_dir, SCANS).filter(
        path_matches("file_path", pattern)
    )
    extracted = extract_contents(_deduplicate_scans(packages), extractor)
    records = (
        extracted.filter("scan IS NULL OR scan.records = 0")
        .select(
            "scan_id",
            "extract_name",
            "ordinal",
            "scan.error_kind",
            "cells",
            "scan.error_text",
        )
        .select(
            "scan_id",
            "extract_name",
            "ordinal",
            parser_status().alias("status"),
            "cells",
            "error_text",
        )
    )
    return write_result(records, "package_records", output_dir).drop("error_text")


def _deduplicate_scans(scans: DataFrame) -> DataFrame:
    """Keep one row per `scan_id`, choosing by physical row position to avoid shuffling file contents."""
    with_position = scans.withColumn(
        "place", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    scan_counts = with_position.groupBy("scan_id").agg(
        F.min("place").alias("chosen"), F.count("*").alias("deliveries")
    )
    duplicates = broadcast_if_small(
        checkpoint(scan_counts.filter("deliveries > 1").drop("deliveries"))
    )
    return lookup_join(with_position, duplicates, ["scan_id"]).filter(
        "chosen IS NULL OR place = chosen"
    )
