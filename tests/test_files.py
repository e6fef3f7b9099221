import hashlib
from pathlib import PurePosixPath
from types import SimpleNamespace

import pandas as pd
import pytest

from cataloom import jobs
from cataloom.operators.extraction import extract_files
from cataloom.plans.monitoring.files import PATTERNS
from cataloom.sources import folders
from cataloom.sources.extractors import Extract, from_parsed_model, read_package
from cataloom.sources.store import TableStore
from cataloom.tables import COLUMNS, FILES, LEFT_OUT, METADATA, PARAMETERS, TABLES
from tests.packages import make_package, parse_package
from tests.support import to_multiset, run_sql, make_scan, write_tables

MODEL = {
    "table_names": ["T"],
    "frames": {"schema": [{"Table": "T", "Column": c} for c in "ab"], "other": [{}]},
}


def write_file_tree(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def test_extracts_records_from_sample_packages(spark, sample_dir):
    expected = []
    query = (
        "SELECT DISTINCT scan_id, content FROM file_scans WHERE file_path LIKE '%.zip'"
    )
    for scan_id, content in run_sql(query, sample_dir)[1]:
        status, model = parse_package(content)
        expected += [
            (scan_id, name, ordinal, status, list(cells.items()))
            for name, frame in model["frames"].items()
            for ordinal, cells in enumerate(frame)
        ] or [(scan_id, None, None, status, None)]
    assert to_multiset(jobs.extract_model_packages(spark, sample_dir)) == to_multiset(
        expected
    )


def test_corrupt_package_errors_are_isolated_and_recorded(spark, tmp_path):
    # These packages are intentionally corrupted for this test.
    corrupt_packages = [
        None,
        b"",
        make_package(Model=MODEL)[:-30],
        make_package(Model=b"\xff"),
        make_package(Model="[]"),
        make_package(Model={"frames": {}}),
        make_package(Model={"table_names": "T", "frames": {}}),
        make_package(Model={"table_names": [1], "frames": {}}),
        make_package(Model={"table_names": [], "frames": {"schema": {}}}),
        make_package(Model={"table_names": [], "frames": {"schema": [[["a", "b"]]]}}),
        make_package(
            Model={
                "table_names": [],
                "frames": {"schema": [{"a": "fine"}] * 6000 + [{"a": 1}]},
            }
        ),
        make_package(Model={"table_names": [], "frames": {"schema": [{"a": {}}]}}),
        make_package(
            Model={"table_names": [], "frames": {"schema": [{"a": "\ud800"}]}}
        ),
    ]
    valid_packages = [
        make_package(
            Model='{"table_names": [null], "frames": {"f": [{"a": "NaN", "b": null, "a": ""}]}}',
            Connection="",
        ),
        make_package(Model={"table_names": [], "frames": {"f": []}}),
        make_package(Connection="{"),
        make_package(),
    ]
    scans = [
        make_scan(n, "/p.zip", content=content)
        for n, content in enumerate(valid_packages + corrupt_packages)
    ]
    result_df = jobs.extract_model_packages(
        spark, write_tables(tmp_path, file_scans=scans * 2), str(tmp_path / "out")
    )
    statuses = [
        "Success",
        "LiveConnection",
        "NoModel",
        *["Error"] * len(corrupt_packages),
    ]
    assert to_multiset(result_df) == to_multiset(
        [(0, "f", 0, "Success", [("a", "NaN"), ("b", None), ("a", "")])]
        + [(n, None, None, status, None) for n, status in enumerate(statuses, 1)]
    )
    output_df = spark.read.parquet(str(tmp_path / "out" / "package_records.parquet"))
    assert output_df.where(
        "status = 'Error' AND contains(error_text, 'Traceback')"
    ).count() == len(corrupt_packages)


def test_harvest_folder_updates_catalog_when_files_change(spark, tmp_path):
    files = {
        "good.zip": make_package(Model=MODEL),
        "100% #1/_hidden/.dot%20.zip": make_package(Model=MODEL),
        "folder.zip/共有/live.zip": make_package(
            Connection={"connection_type": "gateway", "database_name": None}
        ),
        "a/b/c/none.zip": make_package(),
        "a/invalid.zip": make_package(Model=MODEL | {"table_names": [None]}),
        "a/empty.zip": b"",
    }
    root = write_file_tree(tmp_path / "in", files | {"a/other.ZIP": b""})
    catalog_dir = str(tmp_path / "catalog")
    (tmp_path / "in" / "a" / "loop").symlink_to(root)
    outcomes = [
        *[("Success", 1, 2)] * 2,
        ("LiveConnection", 0, 0),
        ("NoModel", 0, 0),
        *[("Error", 0, 0)] * 2,
    ]
    assert to_multiset(jobs.harvest_folder(spark, root, catalog_dir)) == to_multiset(
        [
            (
                name.rpartition("/")[2],
                len(content),
                hashlib.sha256(content).hexdigest(),
                *outcome,
                0,
            )
            for (name, content), outcome in zip(files.items(), outcomes, strict=True)
        ]
    )
    live_connection_row = (
        TableStore(spark, catalog_dir)
        .read(FILES)
        .where("status = 'LiveConnection'")
        .first()
    )
    assert live_connection_row.file_path == f"{root}/folder.zip/共有/live.zip"
    assert live_connection_row.error_message == "connection_type=gateway, database=None"

    write_file_tree(
        tmp_path / "in",
        {"good.zip": b"no archive", "a/empty.zip": make_package(Model=MODEL)},
    )
    rerun_rows = to_multiset(
        jobs.harvest_folder(spark, f"file:{root}/", catalog_dir).select(
            "file_name", "status", "column_rows"
        )
    )
    assert rerun_rows.total() == len(files)
    assert {("good.zip", "Error", 2), ("empty.zip", "Success", 2)} <= set(rerun_rows)


def test_skip_unchanged_reprocesses_only_changed_and_failed_files(spark, tmp_path):
    files = {
        "same.zip": make_package(Model=MODEL),
        "edited.zip": make_package(Model=MODEL),
        "failed.zip": b"",
    }
    root = write_file_tree(tmp_path / "in", files)
    catalog_dir = str(tmp_path / "catalog")
    jobs.harvest_folder(spark, root, catalog_dir, skip_unchanged=True)
    write_file_tree(tmp_path / "in", {"edited.zip": b"edited"})
    rerun_df = jobs.harvest_folder(
        spark, root, catalog_dir, extractor=lambda file: Extract(), skip_unchanged=True
    )
    assert to_multiset(
        rerun_df.select("file_name", "status", "column_rows")
    ) == to_multiset(
        [
            ("same.zip", "Success", 2),
            ("edited.zip", "Success", 0),
            ("failed.zip", "Success", 0),
        ]
    )
    assert TableStore(spark, catalog_dir).mark("last_run") == {
        "success": 2,
        "errors": 0,
        "skipped": 1,
        "total": 3,
    }


def test_harvest_folder_raises_if_missing_and_is_noop_without_matches(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.harvest_folder(spark, str(tmp_path / "absent"))
    root = write_file_tree(tmp_path / "in", {"notes.txt": b""})
    assert jobs.harvest_folder(spark, root, str(tmp_path / "catalog")).isEmpty()
    assert not (tmp_path / "catalog").exists()


def test_custom_extractor_loads_pandas_dataframes(spark, tmp_path):
    def extract_model(file):
        model = SimpleNamespace(
            tables=pd.Series([file.read().decode()]).to_numpy(),
            schema=pd.DataFrame(
                {
                    "TableName": ["T"],
                    "ColumnName": ["c"],
                    "IsKey": [False],
                    "Type": [None],
                }
            ),
            statistics=pd.DataFrame(
                {"Table": ["T", "T"], "RowCount": [12.0, float("nan")]}
            ),
            m_parameters=pd.DataFrame(
                {
                    "Name": ["p", "q"],
                    "ModifiedTime": [pd.Timestamp("2024-03-01"), pd.NaT],
                }
            ),
            relationships="not a frame",
            metadata={"Version": 3, "Culture": None},
        )
        return from_parsed_model(model)

    root = write_file_tree(tmp_path / "in", {"r.pbix": b"T"})
    catalog_dir = str(tmp_path / "catalog")
    assert (
        jobs.harvest_folder(spark, root, catalog_dir, "*.pbix", extract_model)
        .first()
        .status
        == "Success"
    )
    catalog = TableStore(spark, catalog_dir)
    for table, expected in {
        TABLES: [("T", False, 12)],
        COLUMNS: [("T", "c", None, None, False, None)],
        PARAMETERS: [
            ("p", None, None, pd.Timestamp("2024-03-01")),
            ("q", None, None, None),
        ],
        METADATA: [("Version", "3"), ("Culture", "None")],
    }.items():
        assert to_multiset(
            catalog.read(table).drop(table.id_column, "file_id")
        ) == to_multiset(expected)


def test_file_deleted_after_listing_does_not_fail_other_files(spark, tmp_path):
    root = write_file_tree(tmp_path, {"here.zip": make_package()})
    files_df = spark.createDataFrame(
        [(1, f"{root}/here.zip", 1), (2, f"{root}/gone.zip", 1)],
        "scan_id long, file_path string, file_size_bytes long",
    )
    error_kinds_df = extract_files(files_df, read_package).select(
        "scan_id", "scan.error_kind"
    )
    assert to_multiset(error_kinds_df) == to_multiset(
        [(1, "no_model"), (2, "FileNotFoundError")]
    )


def test_distributed_listing_finds_all_files_in_large_tree(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "FOLDERS_PER_VISIT", 2)
    paths = [f"{a}/{b}/{c}/f" for a in "abc" for b in "de" for c in "fg"]
    root = write_file_tree(tmp_path, dict.fromkeys(paths, b"12"))
    assert to_multiset(folders.list_files(spark, [root])) == to_multiset(
        [(root, f"{root}/{path}", 2) for path in paths]
    )


def test_unreadable_folders_and_overlong_paths_are_skipped_and_reported(
    spark, tmp_path, monkeypatch, caplog
):
    class RestrictedStorage(folders.Storage):
        def children(self, path):
            if path.endswith("/locked"):
                raise PermissionError(path)
            return super().children(path)

    monkeypatch.setattr(folders, "Storage", RestrictedStorage)
    root = write_file_tree(tmp_path, {"locked/a": b"", "open/b": b""})
    assert to_multiset(folders.list_files(spark, [root])) == to_multiset(
        [(root, f"{root}/open/b", 0)]
    )
    assert f"1 folder(s) may not be read, such as {root}/locked" in caplog.text

    long_path = "/".join(["d" * 250] * 4) + "/far.zip"
    write_file_tree(
        tmp_path, {long_path: make_package(), "open/near.zip": make_package()}
    )
    catalog_dir = f"{root}-catalog"
    assert to_multiset(
        jobs.harvest_folder(spark, root, catalog_dir).select("file_name")
    ) == to_multiset([("near.zip",)])
    assert to_multiset(TableStore(spark, catalog_dir).read(LEFT_OUT)) == to_multiset(
        [
            (root, f"{root}/locked", "folder_not_listed"),
            (root, f"{root}/{long_path}", "path_too_long"),
        ]
    )


def test_harvest_folder_matches_pattern_against_relative_paths(spark, tmp_path):
    paths = ["top.zip", "Finance/a.zip", "x/Finance/b.zip", "Finance/old/c.zip"]
    root = write_file_tree(tmp_path / "Finance", dict.fromkeys(paths, make_package()))
    matched_df = jobs.harvest_folder(spark, root, pattern="Finance/*.zip").select(
        "file_name"
    )
    assert to_multiset(matched_df) == to_multiset([("a.zip",), ("b.zip",)])


def test_glob_matching_is_consistent_with_pathlib(spark, sample_dir, tmp_path):
    edge_case_paths = [
        "a.pbix",
        ".pbix",
        "finance/a.pbix",
        "x/finance/y/z/_b.pbix",
        "xfinance/a.pbix",
        "2024/Z",
        "2024/A",
        "2024/Z/y",
    ]
    edge_case_paths += [
        "team-📈00/q/p.zip",
        "a+b(1).x",
        "[",
        "]",
        "-",
        "line\nbreak.pbix",
        "^",
        "&",
    ]
    paths = [
        path for (path,) in run_sql("SELECT file_path FROM file_scans", sample_dir)[1]
    ]
    paths += [f"/reports/{path}" for path in edge_case_paths] + ["/reports2/a.pbix"]
    patterns = [
        *PATTERNS,
        "a+b(?).x",
        "[",
        "[]-]",
        "[!]^]",
        "[&&^]",
        "[z-a]",
        "**/x/**/z/*",
    ]
    input_dir = write_tables(
        tmp_path,
        file_scans=[make_scan(scan_id, path) for scan_id, path in enumerate(paths)],
    )
    relative_paths = {
        path: path.removeprefix("/reports/")
        for path in paths
        if path.startswith("/reports/")
    }
    assert to_multiset(
        jobs.find_files_by_pattern(spark, input_dir, patterns=patterns)
    ) == to_multiset(
        [
            (pattern, *path_pair)
            for path_pair in relative_paths.items()
            for pattern in patterns
            if PurePosixPath(path_pair[1]).full_match(f"**/{pattern}")
        ]
    )
