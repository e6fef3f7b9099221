"""Steps shared by all harvest jobs.

A run commits twice. The first commit marks the scanned files as Pending and assigns ids to new files.
The second replaces the child rows of successfully loaded files and records all outcomes. If a run
fails between the two, the catalog remains readable and shows which files are still pending.

Throughout this module, `scans` holds scan metadata: a size and a hash instead of the file content.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.operators.children import (
    child_rows,
    measure_blocks,
    find_oversized_dumps,
    plan_loads,
    select_planned_records,
    select_planned_scans,
    deduplicate_if_skewed,
)
from cataloom.operators.groups import lookup_join, union_all
from cataloom.operators.registry import (
    build_final_entries,
    build_pending_entries,
    assign_file_ids,
)
from cataloom.operators.scans import (
    scan_id_range_filter,
    is_registrable,
    compute_scan_outcomes,
)
from cataloom.session import checkpoint, run_in_parallel, scratch_folder
from cataloom.sources.parquet import write_table
from cataloom.sources.store import TableChange, TableStore
from cataloom.tables import CHILD_TABLES, FILES, PENDING, SUCCESS, Table

log = logging.getLogger(__name__)

_SUMMARY_FORMAT = "Harvest finished: success=%(success)d errors=%(errors)d skipped=%(skipped)d total=%(total)d"


class HarvestRun(NamedTuple):
    """Parameters of a harvest run, committed along with the Pending statuses so that a restart can reuse them.

    `kind` selects the scans: all scans of each path, only the latest, or those produced by reading a folder's files.
    `skipped` is the number of unchanged files that were skipped, reported in the run summary.
    """

    pattern: str
    kind: Literal["all", "last", "folder"] = "all"
    skipped: int = 0


def harvest(
    catalog: TableStore, scans: DataFrame, records: DataFrame, run: HarvestRun
) -> None:
    """Apply stored or checkpointed scans to the catalog. Writes nothing if `scans` is empty."""
    if scans.isEmpty():
        log.info(
            _SUMMARY_FORMAT,
            {"success": 0, "errors": 0, "skipped": run.skipped, "total": run.skipped},
        )
        return
    records = records.filter(scan_id_range_filter(scans))
    _, evaluation = run_in_parallel(
        catalog.spark,
        lambda: start_run(catalog, scans, run),
        lambda: evaluate_scans(scans, records),
    )
    _finish_run(catalog, scans, records, *evaluation)


def start_run(catalog: TableStore, scans: DataFrame, run: HarvestRun) -> None:
    """Start a run by marking every scanned file as Pending. Child rows are not modified."""
    max_ids = get_max_ids(catalog)
    entries = build_pending_entries(scans)
    registered = assign_file_ids(
        entries, catalog.read(FILES), max_ids["highest_file_id"]
    )
    catalog.commit(
        {FILES: TableChange(registered, keys=entries)},
        open_run=run._asdict(),
        **max_ids,
    )


def open_run(catalog: TableStore) -> HarvestRun | None:
    """Return the run that has marked its files as Pending but not yet loaded them, if any."""
    run_state = catalog.mark("open_run")
    return run_state and HarvestRun(**run_state)


def resume_run(catalog: TableStore, scans: DataFrame, records: DataFrame) -> None:
    """Resume the open run from its scans, loading only the files that are still Pending."""
    pending_files = (
        catalog.read(FILES)
        .filter(F.col("status") == PENDING)
        .selectExpr("file_path", "true AS waits")
    )
    scans = checkpoint(
        lookup_join(scans, pending_files, ["file_path"]).filter(
            F.col("waits") | ~is_registrable()
        )
    )
    records = records.filter(scan_id_range_filter(scans))
    _finish_run(catalog, scans, records, *evaluate_scans(scans, records))


def evaluate_scans(scans: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return scan outcomes and record block statistics, both materialized from a single pass over the records."""
    block_stats = measure_blocks(records)
    outcomes = compute_scan_outcomes(
        scans,
        records,
        *find_oversized_dumps(records, block_stats),
        inspected=block_stats,
    )
    return checkpoint(outcomes), block_stats


def _finish_run(
    catalog: TableStore,
    scans: DataFrame,
    records: DataFrame,
    outcomes: DataFrame,
    block_stats: DataFrame,
) -> None:
    """Finish a run and save its summary as `last_run`. Every status except Success counts as an error."""
    success_count, scan_count = outcomes.agg(
        F.count_if(F.col("status") == SUCCESS), F.count("*")
    ).first()
    skipped_count = open_run(catalog).skipped
    summary = {
        "success": success_count,
        "errors": scan_count - success_count,
        "skipped": skipped_count,
        "total": scan_count + skipped_count,
    }
    entries = (
        build_final_entries(outcomes)
        .join(catalog.read(FILES).select("file_path", "file_id"), "file_path")
        .withColumn("replaces_rows", F.isnotnull("loaded_scan_id"))
    )
    load(catalog, entries, scans, records, block_stats, open_run=None, last_run=summary)
    log.info(_SUMMARY_FORMAT, summary)


def load(
    catalog: TableStore,
    entries: DataFrame,
    scans: DataFrame,
    records: DataFrame,
    block_stats: DataFrame,
    other_changes: Mapping[Table, TableChange] | None = None,
    **marks: object,
) -> None:
    """Commit the registry entries together with the child rows of those flagged `replaces_rows`.

    `entries` must include `file_id`, and `block_stats` holds the block statistics for `records`. The records to
    load are staged once, partitioned by frame, so that each child table reads only the partitions it needs.
    """
    spark = catalog.spark
    max_ids = get_max_ids(catalog)
    with scratch_folder(spark, "load") as staging_dir:
        # A written table has accurate size statistics, so Spark can join a small run without shuffling the catalog.
        load_plan, source_records = run_in_parallel(
            spark,
            lambda: write_table(
                plan_loads(entries, scans, block_stats, max_ids["highest_row_id"]),
                f"{staging_dir}/entries",
            ),
            lambda: deduplicate_if_skewed(records, block_stats),
        )
        replaced_files = load_plan.filter("replaces_rows")
        staged_records, new_max_ids = run_in_parallel(
            spark,
            lambda: write_table(
                select_planned_records(source_records, replaced_files),
                f"{staging_dir}/records",
                "extract_name",
            ),
            lambda: _compute_max_ids(load_plan, **max_ids),
        )
        planned_scans = select_planned_scans(scans, replaced_files)
        child_dfs = run_in_parallel(
            spark,
            *(
                partial(child_rows, table, planned_scans, staged_records)
                for table in CHILD_TABLES
            ),
        )
        changes = {
            table: TableChange(df, keys=replaced_files)
            for table, df in zip(CHILD_TABLES, child_dfs)
        }
        catalog.commit(
            {
                FILES: TableChange(load_plan, keys=load_plan),
                **changes,
                **(other_changes or {}),
            },
            **new_max_ids,
            **marks,
        )


def get_max_ids(catalog: TableStore) -> dict[str, int]:
    """Return the maximum file id and row id used by child rows. Tables are scanned only if these aren't saved yet.

    Orphan rows are included so that a new file can't reuse their file id and inherit them.
    """
    max_ids = {
        name: catalog.mark(name) for name in ("highest_file_id", "highest_row_id")
    }
    if None not in max_ids.values():
        return max_ids
    used_ids = (
        catalog.read(table).selectExpr("file_id", f"{table.id_column} AS last_row_id")
        for table in CHILD_TABLES
    )
    return _compute_max_ids(union_all(used_ids))


def _compute_max_ids(
    used_ids: DataFrame, highest_file_id: int = 0, highest_row_id: int = 0
) -> dict[str, int]:
    max_ids = used_ids.selectExpr(
        f"greatest(max(file_id), {highest_file_id}L) AS highest_file_id",
        f"greatest(max(last_row_id), {highest_row_id}L) AS highest_row_id",
    )
    return max_ids.first().asDict()
