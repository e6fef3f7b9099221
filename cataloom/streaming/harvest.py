"""Incrementally update a catalog from the scan and record streams.

Records may arrive before or after their scan, and a late record can invalidate a scan that was already
loaded. Each micro-batch is therefore first written to landing tables alongside the catalog. The affected
scans are then re-evaluated, and only the affected files are reloaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.operators.children import measure_blocks
from cataloom.operators.counts import with_child_rows
from cataloom.operators.groups import lookup_join, union_all
from cataloom.operators.registry import build_final_entries, assign_file_ids
from cataloom.operators.scans import extract_scan_metadata, scan_id_range_filter
from cataloom.plans.harvest.run import evaluate_scans, load
from cataloom.session import checkpoint, new_scratch_path, scratch_folder
from cataloom.sources.parquet import write_table
from cataloom.sources.store import TableChange, TableStore
from cataloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_foreach_batch,
    read_stream,
)
from cataloom.tables import (
    CELLS_TYPE,
    FILES,
    RECORDS,
    REPORT_PATTERN,
    SCANS,
    Field,
    Table,
    plain_table,
)

LANDED_SCANS = Table(
    "landed_scans",
    (
        *(field for field in SCANS.fields if field.name != "content"),
        Field("file_size_bytes", "bigint"),
        Field("file_hash"),
        Field("is_readable", "boolean"),
        Field("batch", "bigint"),
    ),
    key=None,
)

LANDED_RECORDS = plain_table(
    "landed_records",
    None,
    scan_id="bigint",
    extract_name="string",
    ordinal="int",
    cells=CELLS_TYPE,
    batch="bigint",
)

OUTCOMES = plain_table(
    "scan_outcomes",
    "scan_id",
    scan_id="bigint",
    file_path="string",
    started_at="timestamp_ntz",
    finished_at="timestamp_ntz",
    file_size_bytes="bigint",
    file_hash="string",
    status="string",
    message="string",
    explanation="string",
)

STREAM_TABLES = (LANDED_SCANS, LANDED_RECORDS, OUTCOMES)


def stream_harvest(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    pattern: str = REPORT_PATTERN,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest both streams into the catalog at `catalog_dir`. This job must be the catalog's only writer.

    The resulting catalog matches a batch harvest, regardless of micro-batch boundaries or restarts.
    Returns each file's latest scan and its currently loaded scan.
    """
    catalog = TableStore(spark, catalog_dir or new_scratch_path(spark, "catalog"))
    scans = extract_scan_metadata(read_stream(spark, data_dir, SCANS, pace), pattern)
    records = read_stream(spark, data_dir, RECORDS, pace).drop(
        "file_path", "emitted_at"
    )
    events = union_all(
        [
            scans.withColumn("is_scan", F.lit(True)),
            records.withColumn("is_scan", F.lit(False)),
        ]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if catalog.mark("landed_batch", -1) < batch_id:
            tagged_df = checkpoint(
                batch.withColumn("batch", F.lit(batch_id).cast("bigint"))
            )
            appends = {
                LANDED_SCANS: tagged_df.filter("is_scan"),
                LANDED_RECORDS: tagged_df.filter("NOT is_scan"),
            }
            catalog.commit(
                {table: TableChange.append(df) for table, df in appends.items()},
                landed_batch=batch_id,
            )
        if catalog.mark("loaded_batch", -1) < batch_id:
            _load_batch(catalog, batch_id)

    run_foreach_batch(catalog, events, process_batch, pace)
    scan_ids = build_final_entries(catalog.read(OUTCOMES)).select(
        "file_path", "last_scan_id", "loaded_scan_id"
    )
    return with_child_rows(
        catalog.read(FILES).join(scan_ids, "file_path"), catalog.read
    ).selectExpr(
        "file_path",
        "last_scan_id AS scan_id",
        "status",
        "file_hash",
        "loaded_scan_id",
        "child_rows",
    )


def _load_batch(catalog: TableStore, batch_id: int) -> None:
    scans = catalog.read(LANDED_SCANS)
    records = catalog.read(LANDED_RECORDS)
    is_first_batch = batch_id == 0
    evaluated, blocks = (
        evaluate_scans(scans, records)
        if is_first_batch
        else _evaluate_affected_scans(scans, records, batch_id)
    )
    with scratch_folder(catalog.spark, "paths") as folder:
        paths = write_table(evaluated.select("file_path").distinct(), folder)
        previous_outcomes = lookup_join(
            catalog.read(OUTCOMES), paths, ["file_path"], "semi"
        )
        entries = checkpoint(
            assign_file_ids(
                _build_updated_entries(previous_outcomes, evaluated),
                catalog.read(FILES),
            )
        )
    load_filter = scan_id_range_filter(
        entries.filter("replaces_rows"), "loaded_scan_id"
    )
    changes = {OUTCOMES: TableChange(evaluated, keys=evaluated)}
    if not is_first_batch:
        # A late record can invalidate a scan and restore an earlier one, whose blocks this batch hasn't measured.
        restored = entries.filter("replaces_rows AND has_grown IS NULL")
        blocks = blocks.unionByName(
            measure_blocks(
                records.filter(scan_id_range_filter(restored, "loaded_scan_id"))
            )
        )
    load(
        catalog,
        entries,
        scans.filter(load_filter),
        records.filter(load_filter),
        blocks,
        changes,
        loaded_batch=batch_id,
    )


def _evaluate_affected_scans(
    scans: DataFrame, records: DataFrame, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Run `evaluate_scans` on the scans affected by a batch, using all rows received for them so far."""
    is_new = F.col("batch") == batch_id
    batch_scan_ids = union_all(
        df.filter(is_new).select("scan_id") for df in (scans, records)
    )
    with scratch_folder(scans.sparkSession, "touched") as folder:
        # A written table has accurate size statistics, so Spark joins a small batch without shuffling the history.
        affected_ids = write_table(batch_scan_ids.distinct(), folder)
        is_candidate = (F.col("batch") < batch_id) & scan_id_range_filter(affected_ids)

        def get_affected_rows(df: DataFrame) -> DataFrame:
            return df.filter(is_new).unionByName(
                lookup_join(df.filter(is_candidate), affected_ids, ["scan_id"], "semi")
            )

        return evaluate_scans(get_affected_rows(scans), get_affected_rows(records))


def _build_updated_entries(
    previous_outcomes: DataFrame, evaluated: DataFrame
) -> DataFrame:
    """Build registry entries for paths with a newly evaluated scan, given their previous outcomes.

    `replaces_rows` is true if the scan to load has changed or has received new rows.
    """
    outcomes = previous_outcomes.join(evaluated, "scan_id", "anti").unionByName(
        evaluated.select(*OUTCOMES.columns)
    )
    previously_loaded = build_final_entries(previous_outcomes).selectExpr(
        "file_path", "loaded_scan_id AS was_loaded"
    )
    entries = build_final_entries(outcomes).join(previously_loaded, "file_path", "left")
    updated_scans = evaluated.selectExpr(
        "scan_id AS loaded_scan_id", "true AS has_grown"
    )
    replaces_rows = F.expr("has_grown IS NOT NULL OR NOT loaded_scan_id <=> was_loaded")
    return lookup_join(entries, updated_scans, ["loaded_scan_id"]).withColumn(
        "replaces_rows", replaces_rows
    )
