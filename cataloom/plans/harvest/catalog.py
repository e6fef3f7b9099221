"""Harvest jobs that load the catalog from the `file_scans` and `extract_records` input tables.

`catalog_dir` is the catalog location and defaults to a new shared directory. A catalog with no commits
is seeded from the plain catalog tables in that directory, falling back to those in `data_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.operators.counts import rows_per_file, with_child_rows
from cataloom.operators.groups import last_per_key
from cataloom.operators.registry import compare_with_registry
from cataloom.operators.scans import SCAN_ORDER, extract_scan_metadata, is_registrable
from cataloom.plans.harvest.run import HarvestRun, harvest, open_run, resume_run
from cataloom.session import checkpoint, new_scratch_path
from cataloom.sources.parquet import empty_table, has_table, literal_rows, read_inputs
from cataloom.sources.store import TableChange, TableStore
from cataloom.tables import CATALOG_TABLES, FILES, REPORT_PATTERN


def open_writable_catalog(
    spark: SparkSession, data_dir: str | None, catalog_dir: str | None
) -> TableStore:
    """Open a catalog for writing. Its seed tables are never modified."""
    seed_dirs = (
        folder
        for folder in (catalog_dir, data_dir)
        if folder and has_table(spark, folder, FILES)
    )
    return TableStore(
        spark, catalog_dir or new_scratch_path(spark, "catalog"), next(seed_dirs, None)
    )


def create_catalog(spark: SparkSession, catalog_dir: str) -> TableStore:
    """Commit all eleven tables as empty, replacing any existing catalog contents."""
    catalog = TableStore(spark, catalog_dir)
    changes = {
        table: TableChange(empty_table(spark, table)) for table in CATALOG_TABLES
    }
    catalog.commit(changes, highest_file_id=0, highest_row_id=0, open_run=None)
    return catalog


def catalog_contents(catalog: TableStore) -> DataFrame:
    """Return the file registry with each file's row count across the typed child tables."""
    other_columns = [name for name in FILES.columns if name != "file_path"]
    return with_child_rows(catalog.read(FILES), catalog.read).select(
        "file_path", *other_columns, "child_rows"
    )


def table_counts(catalog: TableStore) -> DataFrame:
    """Return row and file counts for each of the eleven catalog tables."""
    table_names = literal_rows(
        catalog.spark, table_name=[table.name for table in CATALOG_TABLES]
    )
    return (
        rows_per_file(catalog.read, CATALOG_TABLES)
        .unionByName(table_names, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.expr("coalesce(sum(row_count), 0) AS row_count"),
            F.count("file_id").alias("file_count"),
        )
    )


def harvest_catalog(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    pattern: str = REPORT_PATTERN,
) -> DataFrame:
    """Update the catalog from all scans of matching files and return its contents.

    The latest scan of each path is upserted into the registry, and the latest successful scan atomically
    replaces its rows in all child tables. A failed file keeps its existing rows and doesn't block other files.
    """
    catalog = open_writable_catalog(spark, data_dir, catalog_dir)
    file_scans, records = read_inputs(spark, data_dir)
    harvest(
        catalog,
        checkpoint(extract_scan_metadata(file_scans, pattern)),
        records,
        HarvestRun(pattern),
    )
    return catalog_contents(catalog)


def resume_harvest(spark: SparkSession, data_dir: str, catalog_dir: str) -> DataFrame:
    """Resume an interrupted harvest and return the catalog's contents.

    The remaining files, pattern and harvest kind are read from the catalog. This is a no-op if no run is
    open. A folder harvest has no stored scans, so it must be rerun instead.
    """
    catalog = TableStore(spark, catalog_dir)
    if run := open_run(catalog):
        if run.kind == "folder":
            raise ValueError(
                "The stopped harvest read a folder; run it again to finish it"
            )
        file_scans, records = read_inputs(spark, data_dir)
        resume_run(catalog, _get_run_scans(run, file_scans), records)
    return catalog_contents(catalog)


def _get_run_scans(run: HarvestRun, file_scans: DataFrame) -> DataFrame:
    scans = extract_scan_metadata(file_scans, run.pattern)
    return (
        last_per_key(scans.filter(is_registrable()), ["file_path"], SCAN_ORDER)
        if run.kind == "last"
        else scans
    )


def harvest_first_load(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    pattern: str = REPORT_PATTERN,
) -> DataFrame:
    """Create an empty catalog, load it from all scans, and return row and file counts per table."""
    catalog = create_catalog(spark, catalog_dir or new_scratch_path(spark, "catalog"))
    file_scans, records = read_inputs(spark, data_dir)
    harvest(
        catalog,
        checkpoint(extract_scan_metadata(file_scans, pattern)),
        records,
        HarvestRun(pattern),
    )
    return table_counts(catalog)


def harvest_changed_files(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    pattern: str = REPORT_PATTERN,
) -> DataFrame:
    """Incrementally load each path's latest scan, unless the catalog holds a successful load of the same content.

    Skipped files are not reloaded, and their registry rows are unchanged. Returns the action for each
    scanned path (skipped, updated or inserted) along with its current catalog state.
    """
    catalog = open_writable_catalog(spark, data_dir, catalog_dir)
    file_scans, records = read_inputs(spark, data_dir)
    run = HarvestRun(pattern, kind="last")
    latest_scans = _get_run_scans(run, file_scans)
    action = F.expr(
        "CASE change WHEN 'unchanged' THEN 'skipped' WHEN 'new' THEN 'inserted' ELSE 'updated' END"
    )
    registry_diff = compare_with_registry(latest_scans, catalog.read(FILES), "left")
    load_plan = checkpoint(
        registry_diff.select(*latest_scans.columns, action.alias("action"))
    )
    is_skipped = F.col("action") == "skipped"
    harvest(
        catalog,
        load_plan.filter(~is_skipped),
        records,
        run._replace(skipped=load_plan.filter(is_skipped).count()),
    )
    return (
        load_plan.select("file_path", "action")
        .join(catalog_contents(catalog), "file_path")
        .select(
            "file_path",
            "action",
            "status",
            "file_hash",
            "scan_started_at",
            "child_rows",
        )
    )
