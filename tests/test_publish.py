import sqlite3
from contextlib import closing
from datetime import datetime
from unittest.mock import Mock

import pytest

from cataloom import jobs
from cataloom.plans.harvest import publish
from cataloom.sources.database import (
    TRANSACT_SQL,
    insert_rows,
    move_files,
    sqlite_database,
    table_ddl,
)
from cataloom.tables import COLUMNS, EXPORTED_TABLES, TYPED_TABLES
from tests.support import to_multiset, run_sql, make_stored_file, write_tables


@pytest.fixture
def database(tmp_path):
    return sqlite_database(str(tmp_path / "warehouse.db"))


def fetch_all(database, query):
    with closing(database.connect()) as connection:
        return connection.execute(query).fetchall()


def create_catalog(folder, columns_by_path):
    """Write a catalog with one file entry per path and the given column names for each file."""
    return write_tables(
        folder,
        catalog_files=[
            make_stored_file(file_id, path)
            for file_id, path in enumerate(columns_by_path)
        ],
        catalog_columns=[
            {"file_id": file_id, "table_name": "T", "column_name": name}
            for file_id, names in enumerate(columns_by_path.values())
            for name in names
        ],
    )


def test_publish_links_rows_to_files_and_is_idempotent(spark, odd_dir, database):
    counts = to_multiset(jobs.publish_catalog(spark, odd_dir, database))
    assert to_multiset(jobs.publish_catalog(spark, odd_dir, database)) == counts
    for table in TYPED_TABLES:
        value_columns = ", ".join(f"t.{field.name}" for field in table.value_fields)
        query = f"SELECT file_path, {value_columns} FROM {table.name} t JOIN catalog_files USING (file_id)"
        expected = run_sql(query, odd_dir)[1]
        assert to_multiset(fetch_all(database, query)) == to_multiset(expected)
        [(source_count,)] = run_sql(f"SELECT count(*) FROM {table.name}", odd_dir)[1]
        assert (
            table.name,
            source_count,
            len(expected),
            source_count - len(expected),
        ) in counts
    query = "SELECT file_path, scan_started_at FROM catalog_files"
    timestamps = [
        (path, datetime.fromisoformat(text))
        for path, text in fetch_all(database, query)
    ]
    assert to_multiset(timestamps) == to_multiset(run_sql(query, odd_dir)[1])
    assert len(
        fetch_all(database, "SELECT name FROM sqlite_master WHERE type = 'table'")
    ) == len(EXPORTED_TABLES)


def test_upserts_by_path_and_preserves_existing_rows_of_rejected_files(
    spark, tmp_path, database
):
    paths = ["/kept", "/changed", "/overlong", "/vetoed"]
    jobs.publish_catalog(
        spark,
        create_catalog(tmp_path / "first", dict.fromkeys(paths, ["old"])),
        database,
    )
    database.execute(
        [
            """CREATE TRIGGER house_rule BEFORE INSERT ON catalog_columns WHEN new.column_name = 'banned'
               BEGIN SELECT raise(ABORT, 'not here'); END"""
        ]
    )
    updates = {
        "/vetoed": ["new", "banned"],
        "/added": ["new"],
        "/overlong": ["new", "📈" * 128],
        "/changed": ["new"],
    }
    counts_df = jobs.publish_catalog(
        spark,
        create_catalog(tmp_path / "second", updates),
        database,
        str(tmp_path / "out"),
    )
    assert {("catalog_files", 4, 2, 2), ("catalog_columns", 6, 2, 4)} <= set(
        to_multiset(counts_df)
    )

    published_rows = fetch_all(
        database,
        "SELECT file_path, column_name FROM catalog_columns JOIN catalog_files USING (file_id)",
    )
    assert to_multiset(published_rows) == to_multiset(
        [*zip(paths, ["old", "new", "old", "old"]), ("/added", "new")]
    )
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "refused_files.parquet"))
    assert to_multiset(rejected_df) == to_multiset(
        [(0, "not here"), (2, "catalog_columns.column_name is too long")]
    )


def test_database_address_is_configurable_and_counts_cover_only_current_run(
    spark, tmp_path, database, monkeypatch
):
    address = f"sqlite:{tmp_path}/warehouse.db"
    monkeypatch.setattr(
        publish,
        "_file_address",
        lambda *args: pytest.fail("no mounted folder is needed"),
    )
    jobs.publish_catalog(
        spark,
        create_catalog(tmp_path / "three", dict.fromkeys(["/a", "/b", "/c"], ["x"])),
        address,
    )
    spark.conf.set(publish.ADDRESS_SETTING, address)
    try:
        counts_df = jobs.publish_catalog(
            spark, create_catalog(tmp_path / "one", {"/a": ["y", "z"]})
        )
    finally:
        spark.conf.unset(publish.ADDRESS_SETTING)
    assert to_multiset(counts_df.filter("source_rows > 0")) == to_multiset(
        [("catalog_files", 1, 1, 0), ("catalog_columns", 2, 2, 0)]
    )
    assert fetch_all(database, "SELECT count(*) FROM catalog_columns") == [(4,)]


def test_insert_rows_enables_fast_executemany_when_supported():
    connection = Mock()
    insert_rows(connection, "INSERT", [(1,), (2,)])
    assert connection.cursor().fast_executemany is True
    connection.cursor().executemany.assert_called_once_with("INSERT", [(1,), (2,)])


def test_publishes_all_rows_with_more_shuffle_partitions_than_connections(
    spark, sample_dir, database, configure
):
    configure(
        {
            "autoBroadcastJoinThreshold": "-1",
            "adaptive.coalescePartitions.enabled": "false",
            "shuffle.partitions": "24",
        }
    )
    jobs.publish_catalog(spark, sample_dir, database)
    query = "SELECT count(*) FROM catalog_columns JOIN catalog_files USING (file_id)"
    assert fetch_all(database, query) == run_sql(query, sample_dir)[1]


def test_duplicate_file_path_is_rejected_and_reported(spark, tmp_path):
    catalog_dir = write_tables(
        tmp_path,
        catalog_files=[
            make_stored_file(1, "/a"),
            make_stored_file(2, "/a"),
            make_stored_file(3, "/A"),
        ],
    )
    assert ("catalog_files", 3, 2, 1) in to_multiset(
        jobs.publish_catalog(spark, catalog_dir, output_dir=str(tmp_path / "out"))
    )
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "refused_files.parquet"))
    assert to_multiset(rejected_df) == to_multiset([(2, "has the path of file 1")])


def test_publish_is_atomic_per_file_and_task_retries_are_idempotent(
    spark, tmp_path, monkeypatch
):
    catalog_dir = create_catalog(
        tmp_path / "catalog", {f"/{i}": ["a", "b", "b"] for i in range(20)}
    )
    database = sqlite_database(str(tmp_path / "catalog.db"))
    original_stage = publish._stage

    def fail_after_first_file(connection, statements, file_ids):
        yield from move_files(connection, statements, file_ids[:1])
        yield from move_files(
            connection, [*statements, "SELECT ?, ? FROM lost_connection"], file_ids
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost_connection"
    ):
        patch.setattr(publish, "move_files", fail_after_first_file)
        jobs.publish_catalog(spark, catalog_dir, output_dir=str(tmp_path))
    count_per_file_query = "SELECT count(column_id) FROM catalog_files LEFT JOIN catalog_columns USING (file_id) GROUP BY file_id"
    published_counts = fetch_all(database, count_per_file_query)
    assert set(published_counts) == {(3,)} and len(published_counts) < 20

    monkeypatch.setattr(
        publish, "_stage", lambda *args: [original_stage(*args) for _ in range(2)]
    )
    assert ("catalog_columns", 60, 60, 0) in to_multiset(
        jobs.publish_catalog(spark, catalog_dir, output_dir=str(tmp_path))
    )
    assert fetch_all(database, count_per_file_query) == [(3,)] * 20


def test_staging_does_not_modify_target_database_file(
    spark, tmp_path, database, configure, monkeypatch
):
    configure({"adaptive.coalescePartitions.enabled": "false"})
    catalog_dir = create_catalog(
        tmp_path / "catalog", {f"/{i}": [f"c{i}", "b", "b"] for i in range(20)}
    )
    original_stage = publish._stage
    db_path = tmp_path / "warehouse.db"

    def stage_and_compare(*args):
        original_bytes = db_path.read_bytes()
        original_stage(*args)
        assert db_path.read_bytes() == original_bytes
        assert len(list(tmp_path.glob("staged_*/*.db"))) > database.max_connections

    monkeypatch.setattr(publish, "_stage", stage_and_compare)
    jobs.publish_catalog(spark, catalog_dir, database)
    query = "SELECT file_path, column_name FROM catalog_columns JOIN catalog_files USING (file_id)"
    assert to_multiset(fetch_all(database, query)) == to_multiset(
        run_sql(query, catalog_dir)[1]
    )
    assert {path.name for path in tmp_path.iterdir()} == {"catalog", "warehouse.db"}


def test_orphan_rows_are_rejected(spark, tmp_path, database):
    columns = [
        {"file_id": file_id, "table_name": "T", "column_name": f"c{file_id}"}
        for file_id in (1, 5, 6, 7)
    ]
    catalog_dir = write_tables(
        tmp_path,
        catalog_files=[make_stored_file(5, "/a"), make_stored_file(7, "/b")],
        catalog_columns=columns,
    )
    assert ("catalog_columns", 4, 2, 2) in to_multiset(
        jobs.publish_catalog(spark, catalog_dir, database)
    )
    assert to_multiset(
        fetch_all(database, "SELECT column_name FROM catalog_columns")
    ) == to_multiset([("c5",), ("c7",)])


def test_stages_in_target_database_when_it_has_no_file_path(spark, tmp_path, database):
    catalog_dir = create_catalog(tmp_path / "catalog", {"/a": ["x", "x"], "/b": ["y"]})
    assert ("catalog_columns", 3, 3, 0) in to_multiset(
        jobs.publish_catalog(spark, catalog_dir, database._replace(path=None))
    )
    assert len(
        fetch_all(database, "SELECT name FROM sqlite_master WHERE type = 'table'")
    ) == len(EXPORTED_TABLES)


@pytest.mark.parametrize(
    "values", ["2, 'T', 'c'", "1, NULL, 'c'", f"1, 'T', '{'c' * 256}'"]
)
def test_database_enforces_constraints(database, values):
    database.create_tables()
    database.execute(
        [
            "INSERT INTO catalog_files VALUES (1, 'a', '/a', 0, NULL, '', NULL, 'Success', NULL, 'h')"
        ]
    )
    with pytest.raises(sqlite3.IntegrityError):
        database.execute(
            [
                f"INSERT INTO catalog_columns (file_id, table_name, column_name) VALUES ({values})"
            ]
        )


def test_transact_sql_declares_length_limits_in_column_types():
    create_table_sql, create_index_sql = table_ddl(COLUMNS, TRANSACT_SQL)
    assert (
        "column_name NVARCHAR(255) NOT NULL, data_type NVARCHAR(100), is_hidden BIT"
        in create_table_sql
    )
    assert "REFERENCES catalog_files (file_id) ON DELETE CASCADE" in create_table_sql
    assert create_index_sql.endswith("ON catalog_columns (file_id)")
