import hashlib
import json
import logging
import shutil

import pytest
from pyspark.sql import functions as F

from cataloom import jobs
from cataloom.operators import children, ordering
from cataloom.operators.scans import extract_scan_metadata, compute_scan_outcomes
from cataloom.plans.harvest import run
from cataloom.plans.harvest.catalog import catalog_contents
from cataloom.sources import store
from cataloom.sources.parquet import read_inputs
from cataloom.sources.store import TableStore
from cataloom.tables import CATALOG_TABLES, COLUMNS, FILES, MEASURES, RAW_EXTRACTS
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_record,
    run_sql,
    make_scan,
    make_stored_file,
    write_tables,
)

LOAD_JOBS = (
    "load_model_tables",
    "load_model_columns",
    "load_measures",
    "load_calculated_tables",
    "load_power_queries",
    "load_parameters",
    "load_relationships",
    "load_column_statistics",
    "load_metadata",
)


def columns_by_path(spark, catalog_dir):
    catalog = TableStore(spark, str(catalog_dir))
    return to_multiset(
        catalog.read(COLUMNS)
        .join(catalog.read(FILES), "file_id")
        .select("file_path", "column_name")
    )


def check_and_mask_new_ids(df, data_dir):
    """Assert that all file IDs are unique and non-null, then set the IDs of new files to null."""
    existing_ids_by_path = dict(
        run_sql("SELECT file_path, file_id FROM catalog_files", data_dir)[1]
    )
    ids = [row.file_id for row in df.collect()]
    assert None not in ids and len(set(ids)) == len(ids)
    return df.withColumn(
        "file_id",
        F.when(F.col("file_path").isin(list(existing_ids_by_path)), F.col("file_id")),
    )


@pytest.fixture
def small_dir(tmp_path):
    """Write three stored files, an orphan row, three rescans (successful, failed, empty) and a scan of a new file."""
    return write_tables(
        tmp_path / "input",
        catalog_files=[
            make_stored_file(1, "/good.pbix"),
            make_stored_file(2, "/bad.pbix"),
            make_stored_file(3, "/bare.pbix"),
        ],
        catalog_columns=[
            {"file_id": n, "table_name": "T", "column_name": "old"}
            for n in (1, 2, 3, 20_000)
        ],
        file_scans=[
            make_scan(1, "/good.pbix"),
            make_scan(2, "/bad.pbix"),
            make_scan(3, "/bare.pbix"),
            make_scan(4, "/new.pbix"),
        ],
        extract_records=[
            *(
                make_record(scan_id, "schema", 0, Table="T", Column="new")
                for scan_id in (1, 2, 4)
            ),
            make_record(2, "dax_measures", 0, Name=None),
        ],
    )


def test_harvest_preserves_rows_of_failed_files_and_is_idempotent(
    spark, small_dir, tmp_path, caplog
):
    catalog_dir = str(tmp_path / "catalog")
    with caplog.at_level(logging.INFO, "cataloom"):
        first_run_df = jobs.harvest_catalog(spark, small_dir, catalog_dir)
    assert "success=3 errors=1 skipped=0 total=4" in caplog.text
    expected = to_multiset(
        [("/good.pbix", "new"), ("/bad.pbix", "old"), ("/new.pbix", "new")]
    )
    assert columns_by_path(spark, catalog_dir) == expected
    files_by_path = {row.file_path: row for row in first_run_df.collect()}
    assert "catalog_measures.measure_name" in files_by_path["/bad.pbix"].error_message
    assert files_by_path["/new.pbix"].file_id > 20_000

    assert to_multiset(
        jobs.harvest_catalog(spark, small_dir, catalog_dir)
    ) == to_multiset(first_run_df)
    raw_extracts_df = (
        TableStore(spark, catalog_dir)
        .read(RAW_EXTRACTS)
        .select("extract_name", "extract_json")
    )
    assert to_multiset(raw_extracts_df) == to_multiset(
        [("schema", '[{"Table":"T","Column":"new"}]')] * 2
    )
    assert jobs.model_overview(spark, catalog_dir).count() == 4


def test_incremental_writes_match_full_rewrite_before_and_after_compaction(
    spark, small_dir, tmp_path, monkeypatch
):
    rewritten_dir = str(tmp_path / "rewritten")
    incremental_dir = str(tmp_path / "layered")
    updates_dir = write_tables(
        tmp_path / "later",
        file_scans=[
            make_scan(5, "/good.pbix"),
            make_scan(6, "/bad.pbix"),
            make_scan(7, "/newer.pbix"),
        ],
        extract_records=[
            make_record(scan_id, "schema", 0, Table="T", Column="newer")
            for scan_id in (6, 7)
        ],
    )

    def read_catalog_rows(catalog_dir):
        return [
            to_multiset(TableStore(spark, catalog_dir).read(table))
            for table in (FILES, COLUMNS, RAW_EXTRACTS)
        ]

    jobs.harvest_catalog(spark, small_dir, rewritten_dir)
    shutil.copytree(rewritten_dir, incremental_dir)
    jobs.harvest_catalog(spark, updates_dir, rewritten_dir)
    monkeypatch.setattr(store, "REWRITE_BELOW_BYTES", 0)
    jobs.harvest_catalog(spark, updates_dir, incremental_dir)
    assert len(TableStore(spark, incremental_dir).folders(COLUMNS)) == 2
    assert read_catalog_rows(incremental_dir) == read_catalog_rows(rewritten_dir)

    assert ("catalog_files", 5, 5) in to_multiset(
        jobs.compact_catalog(spark, incremental_dir)
    )
    assert all(
        len(TableStore(spark, incremental_dir).folders(table)) == 1
        for table in CATALOG_TABLES
    )
    assert read_catalog_rows(incremental_dir) == read_catalog_rows(rewritten_dir)


def test_nothing_is_written_when_no_file_matches(spark, small_dir, tmp_path):
    contents_df = jobs.harvest_catalog(
        spark, small_dir, str(tmp_path / "catalog"), pattern="report-?.[xy]"
    )
    assert contents_df.count() == 3
    assert not (tmp_path / "catalog").exists()


def test_write_failure_leaves_no_partial_updates_and_is_resumable(
    spark, small_dir, tmp_path, monkeypatch
):
    catalog_dir = str(tmp_path / "catalog")
    original_write = TableStore._write

    def fail_on_measures(store, folder, table, change):
        if table is MEASURES:
            raise OSError("disk full")
        return original_write(store, folder, table, change)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(TableStore, "_write", fail_on_measures)
        jobs.harvest_catalog(spark, small_dir, catalog_dir)
    interrupted_df = catalog_contents(TableStore(spark, catalog_dir))
    assert to_multiset(interrupted_df.select("status")) == to_multiset(
        [("Pending",)] * 4
    )
    assert {name for _, name in columns_by_path(spark, catalog_dir)} == {"old"}

    resumed_df = jobs.resume_harvest(spark, small_dir, catalog_dir)
    assert to_multiset(resumed_df) == to_multiset(
        jobs.harvest_catalog(spark, small_dir)
    )
    assert to_multiset(resumed_df.select("file_path", "file_id")) == to_multiset(
        interrupted_df.select("file_path", "file_id")
    )
    version = TableStore(spark, catalog_dir).version
    jobs.resume_harvest(spark, small_dir, catalog_dir)
    assert TableStore(spark, catalog_dir).version == version


def test_unchanged_files_are_skipped_on_rerun(spark, small_dir, tmp_path, caplog):
    catalog_dir = str(tmp_path / "catalog")
    jobs.harvest_changed_files(spark, small_dir, catalog_dir)
    initial_rows = to_multiset(TableStore(spark, catalog_dir).read(COLUMNS))
    with caplog.at_level(logging.INFO, "cataloom"):
        rerun_df = jobs.harvest_changed_files(spark, small_dir, catalog_dir)
    assert "success=0 errors=1 skipped=3 total=4" in caplog.text
    assert to_multiset(
        rerun_df.filter("action != 'skipped'").select("file_path")
    ) == to_multiset([("/bad.pbix",)])
    assert to_multiset(TableStore(spark, catalog_dir).read(COLUMNS)) == initial_rows


def test_rerunning_first_load_resets_tables(spark, small_dir, empty_dir, tmp_path):
    catalog_dir = str(tmp_path / "catalog")
    assert ("catalog_columns", 2, 2) in to_multiset(
        jobs.harvest_first_load(spark, small_dir, catalog_dir)
    )
    counts_df = jobs.harvest_first_load(spark, empty_dir, catalog_dir)
    assert to_multiset(counts_df) == to_multiset(
        [(table.name, 0, 0) for table in CATALOG_TABLES]
    )


def test_evaluate_scans_handles_null_duplicate_and_unknown_records(spark, tmp_path):
    # These invalid records are synthetic test data.
    oversized_metadata = [("k" * 300, "v")]
    scans = [
        make_scan(
            n,
            f"/{n}.pbix",
            table_names=["T"],
            metadata=oversized_metadata if n > 3 else None,
        )
        for n in range(1, 6)
    ]
    records = [
        make_record(1, "statistics", 0, Table="T", RowCount="7"),
        make_record(1, "statistics", ordering.BLOCK_ROWS, Table="T", RowCount="many"),
        make_record(2, "statistics", 0, Table="T", RowCount="many"),
        make_record(2, "statistics", 5, Table="T", RowCount="7"),
        make_record(3, "schema", 0) | {"cells": None},
        make_record(4, "metadata", 0, Key="k"),
        make_record(4, "unknown", 3),
        make_record(4, None, 0) | {"ordinal": None},
        make_record(None, "schema", 0),
    ]
    file_scans_df, records = read_inputs(
        spark, write_tables(tmp_path, file_scans=scans * 2, extract_records=records * 2)
    )
    scans = extract_scan_metadata(file_scans_df, "*.pbix")
    outcomes_df, blocks_df = run.evaluate_scans(scans, records)
    assert dict(outcomes_df.select("scan_id", "violations").collect()) == {
        1: 0,
        2: 1,
        3: 2,
        4: 0,
        5: 1,
    }
    assert to_multiset(outcomes_df) == to_multiset(
        compute_scan_outcomes(scans, records)
    )
    block_stats_df = blocks_df.filter("deliveries > 0")
    records_by_block = records.groupBy(
        "scan_id", "extract_name", ordering.block_of("ordinal")
    )
    assert to_multiset(
        block_stats_df.select(
            "scan_id", "extract_name", "block", "deliveries", "lowest", "highest"
        )
    ) == to_multiset(
        records_by_block.agg(F.count("*"), F.min("ordinal"), F.max("ordinal"))
    )


def test_row_ids_follow_record_order(spark, tmp_path):
    ordinals = [-3, 0, 1, 70_000, 2**31 - 1]
    records = [
        make_record(n, "schema", ordinal, Table="T", Column=str(ordinal))
        for n in (1, 2)
        for ordinal in ordinals
    ]
    catalog_dir = write_tables(
        tmp_path,
        file_scans=[make_scan(1, "/a.pbix"), make_scan(2, "/b.pbix")],
        extract_records=records[::-1],
    )
    jobs.harvest_catalog(spark, catalog_dir, catalog_dir)
    catalog = TableStore(spark, catalog_dir)
    rows = catalog.read(COLUMNS).orderBy("file_id", "column_id").collect()
    assert [int(row.column_name) for row in rows] == ordinals * 2
    assert all(
        0 < row.column_id <= run.get_max_ids(catalog)["highest_row_id"] for row in rows
    )


@pytest.mark.parametrize("job", [jobs.harvest_catalog, jobs.stream_harvest])
def test_oversized_extract_fails_only_its_own_scan(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr(children, "MAX_DUMP_BYTES", 1000)
    record_counts = {1: 1, 2: 20, 3: 10}
    records = [
        make_record(n, "schema", i, Table="T", Column=str(i))
        for n, count in record_counts.items()
        for i in range(count)
    ]
    scans = [
        make_scan(1, "/huge.pbix"),
        make_scan(2, "/huge.pbix"),
        make_scan(3, "/repeated.pbix"),
    ]
    job(
        spark,
        write_tables(tmp_path, file_scans=scans, extract_records=records * 5),
        str(tmp_path / "catalog"),
    )
    contents_df = catalog_contents(TableStore(spark, str(tmp_path / "catalog")))
    expected_error = (
        "1 value(s) refused, first catalog_raw_extracts.extract_json of row 1: too_long"
    )
    assert to_multiset(
        contents_df.select("file_path", "status", "error_message", "child_rows")
    ) == to_multiset(
        [
            ("/huge.pbix", "Error", expected_error, 1),
            ("/repeated.pbix", "Success", None, 10),
        ]
    )


def test_heavily_duplicated_input_is_deduplicated_with_complete_raw_extracts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 2)
    monkeypatch.setattr(children, "MAX_ROWS_PER_BLOCK", 50)
    records = [
        make_record(n, "schema", i, Table="T", Column=str(i))
        for n in (1, 2)
        for i in range(5 * n)
    ]
    scans = [make_scan(1, "/flooded.pbix", table_names=["T"])] * 60 + [
        make_scan(2, "/calm.pbix")
    ]
    catalog_dir = write_tables(
        tmp_path, file_scans=scans, extract_records=records + records[:3] * 60
    )
    contents_df = jobs.harvest_catalog(spark, catalog_dir, catalog_dir).select(
        "file_path", "child_rows"
    )
    assert to_multiset(contents_df) == to_multiset(
        [("/flooded.pbix", 6), ("/calm.pbix", 10)]
    )
    raw_extracts_df = (
        TableStore(spark, catalog_dir)
        .read(RAW_EXTRACTS)
        .select("extract_name", "extract_json")
    )
    assert to_multiset(raw_extracts_df) == to_multiset(
        jobs.dump_raw_extracts(spark, catalog_dir).select(*raw_extracts_df.columns)
    )
    assert sorted(
        len(json.loads(row.extract_json)) for row in raw_extracts_df.collect()
    ) == [5, 10]


@pytest.mark.parametrize("job", [jobs.harvest_catalog, jobs.harvest_changed_files])
def test_resume_does_not_require_original_pattern_or_harvest_mode(
    spark, tmp_path, monkeypatch, job
):
    scans = [
        make_scan(1, "/a.pbit"),
        make_scan(2, "/a.pbit", error_kind="crash"),
        make_scan(3, "/b.pbit"),
        make_scan(4, "/other.pbix"),
    ]
    input_dir = write_tables(
        tmp_path / "input",
        catalog_files=[
            make_stored_file(
                1, "/same.pbit", file_hash=hashlib.sha256(b"same").hexdigest()
            )
        ],
        file_scans=[
            *scans,
            make_scan(5, "/same.pbit", content=b"same"),
            make_scan(6, "/locked.pbit", content=None),
        ],
        extract_records=[
            make_record(n, "schema", 0, Table="T", Column="c") for n in (1, 3, 4, 5)
        ],
    )
    baseline_dir = str(tmp_path / "whole")
    interrupted_dir = str(tmp_path / "stopped")
    job(spark, input_dir, baseline_dir, "*.pbit")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(run, "load", lambda *args, **kwargs: 1 / 0)
        job(spark, input_dir, interrupted_dir, "*.pbit")
    assert to_multiset(
        jobs.resume_harvest(spark, input_dir, interrupted_dir)
    ) == to_multiset(catalog_contents(TableStore(spark, baseline_dir)))
    assert TableStore(spark, interrupted_dir).mark("last_run") == TableStore(
        spark, baseline_dir
    ).mark("last_run")


def test_registry_upsert(spark, data_dir):
    registry_df = jobs.upsert_file_registry(spark, data_dir)
    assert_matches_sql(
        check_and_mask_new_ids(registry_df, data_dir).drop("file_path_hash"),
        "upserted_registry",
        data_dir,
    )
    for row in registry_df.collect():
        assert (
            row.file_path_hash
            == hashlib.sha256(row.file_path.encode("utf-16-le")).hexdigest()
        )


def test_registry_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first_run_df = jobs.upsert_file_registry(spark, odd_dir)
    first_run_df.write.parquet(str(tmp_path / "catalog_files.parquet"))
    rerun_df = jobs.upsert_file_registry(spark, odd_dir, catalog_dir=str(tmp_path))
    assert rerun_df.filter("action = 'inserted'").isEmpty()
    assert to_multiset(rerun_df.drop("action")) == to_multiset(
        first_run_df.drop("action")
    )


def test_inventory_is_sorted_by_path(spark, data_dir):
    inventory_df = jobs.inventory_files(spark, data_dir)
    assert_matches_sql(inventory_df.drop("file_path_hash"), "last_seen_files", data_dir)
    paths = [row.file_path for row in inventory_df.collect()]
    assert paths == sorted(paths)


def test_inventory_pattern_matches_file_name_only(spark, tmp_path):
    paths = [
        "/q1/a.pbix",
        "/a/q1.pbix",
        "/a/q2\n.pbit",
        "/a/Q1.pbix",
        "/a/q1.pbix\n",
        "q3.pbix",
    ]
    input_dir = write_tables(
        tmp_path, file_scans=[make_scan(n, path) for n, path in enumerate(paths)]
    )
    matched_df = jobs.inventory_files(spark, input_dir, "q[!3]*.pbi?").select(
        "file_path"
    )
    assert to_multiset(matched_df) == to_multiset([("/a/q1.pbix",), ("/a/q2\n.pbit",)])


def test_cascade_purge_creates_no_orphans_and_is_idempotent(spark, odd_dir, tmp_path):
    assert (
        jobs.purge_files_cascade(spark, odd_dir, str(tmp_path))
        .filter("rows_deleted = 0")
        .isEmpty()
    )
    orphan_dfs = [
        jobs.check_catalog_integrity(spark, catalog_dir).filter("is_orphan")
        for catalog_dir in (odd_dir, str(tmp_path))
    ]
    assert to_multiset(orphan_dfs[0]) == to_multiset(orphan_dfs[1])
    assert (
        jobs.purge_files_cascade(spark, odd_dir, str(tmp_path))
        .filter("rows_deleted > 0")
        .isEmpty()
    )
