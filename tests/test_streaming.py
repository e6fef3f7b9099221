import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from cataloom import jobs
from cataloom.sources.store import TableStore
from cataloom.streaming import runner
from cataloom.streaming.runner import TriggerConfig
from cataloom.tables import COLUMNS, RAW_EXTRACTS, RECORDS, SCANS
from tests.support import to_multiset, make_record, make_scan, write_rows

STREAMS = {
    "stream_harvest": "catalog_dir",
    "stream_match_records": "state_dir",
    "stream_status_counts": "state_dir",
    "stream_content_changes": "state_dir",
}


def test_late_invalid_record_rolls_back_to_previous_load_or_none(spark, tmp_path):
    def ingest_batch(batch_id, scans, records):
        write_rows(
            tmp_path / "file_scans.parquet" / f"{batch_id}.parquet", SCANS, scans
        )
        write_rows(
            tmp_path / "extract_records.parquet" / f"{batch_id}.parquet",
            RECORDS,
            records,
        )
        files_df = jobs.stream_harvest(spark, str(tmp_path), str(tmp_path / "catalog"))
        return to_multiset(
            files_df.select("file_path", "status", "loaded_scan_id", "child_rows")
        )

    scans = [make_scan(1, "/a.pbix"), make_scan(2, "/a.pbix"), make_scan(3, "/b.pbix")]
    records = [
        make_record(n, "schema", 0, Table="T", Column=f"from {n}") for n in (1, 2, 3)
    ]
    assert ingest_batch(0, scans, records) == to_multiset(
        [("/a.pbix", "Success", 2, 1), ("/b.pbix", "Success", 3, 1)]
    )
    late_records = [make_record(n, "schema", 1, Table="T") for n in (2, 3)]
    assert ingest_batch(1, [], late_records) == to_multiset(
        [("/a.pbix", "Error", 1, 1), ("/b.pbix", "Error", None, 0)]
    )
    catalog = TableStore(spark, str(tmp_path / "catalog"))
    assert to_multiset(catalog.read(COLUMNS).select("column_name")) == to_multiset(
        [("from 1",)]
    )
    assert catalog.read(RAW_EXTRACTS).count() == 1


def test_ingests_each_row_once_and_expires_superseded_folders(
    spark, tmp_path, monkeypatch
):
    for batch_id in range(3):
        write_rows(
            tmp_path / "file_scans.parquet" / f"{batch_id}.parquet",
            SCANS,
            [make_scan(batch_id, "/a.pbix")],
        )
        records = [
            make_record(batch_id, "schema", ordinal, Table="T", Column="c")
            for ordinal in range(4)
        ]
        write_rows(
            tmp_path / "extract_records.parquet" / f"{batch_id}.parquet",
            RECORDS,
            records,
        )
    queries = []
    original_await_termination = StreamingQuery.awaitTermination
    monkeypatch.setattr(
        StreamingQuery,
        "awaitTermination",
        lambda query: (queries.append(query), original_await_termination(query)),
    )
    monkeypatch.setattr(runner, "KEPT_VERSIONS", 1)
    catalog_dir = str(tmp_path / "catalog")
    assert (
        jobs.stream_harvest(
            spark, str(tmp_path), catalog_dir, pace=TriggerConfig(files_per_batch=1)
        )
        .first()
        .child_rows
        == 4
    )

    assert [progress.numInputRows for progress in queries[0].recentProgress] == [
        5,
        5,
        5,
    ]
    assert (
        spark.read.parquet(f"{catalog_dir}/data/*/landed_records.parquet").count() == 12
    )
    assert jobs.catalog_storage(spark, catalog_dir).filter("is_superseded").isEmpty()
