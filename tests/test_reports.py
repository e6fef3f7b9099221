"""Tests for the PBIX report adapter, using a stub of the parser library."""

import sys
from types import SimpleNamespace

import pandas as pd
import pytest

from cataloom import jobs
from cataloom.sources.store import TableStore
from cataloom.tables import FILES
from tests.support import to_multiset, make_scan, write_tables


@pytest.fixture
def parser(monkeypatch, tmp_path):
    """Stub pbixray to raise or return a model based on file content. Closing a model creates a marker file."""

    class NoEmbeddedModelError(Exception):
        pass

    class LiveConnectionError(NoEmbeddedModelError):
        connection_type = "gateway"

    def parse(file, on_disk):
        text = file.read().decode()
        if error_class := {
            "live": LiveConnectionError,
            "none": NoEmbeddedModelError,
            "bad": ValueError,
        }.get(text):
            raise error_class(f"said {text}")
        schema = pd.DataFrame({"TableName": [text], "ColumnName": [on_disk]})
        return SimpleNamespace(
            tables=[text], schema=schema, close=(tmp_path / "closed").touch
        )

    errors = {
        "LiveConnectionError": LiveConnectionError,
        "NoEmbeddedModelError": NoEmbeddedModelError,
    }
    monkeypatch.setitem(
        sys.modules, "pbixray", SimpleNamespace(PBIXRay=parse, **errors)
    )


def test_parser_outcomes_map_to_file_statuses(spark, parser, tmp_path):
    (tmp_path / "in").mkdir()
    for text in ("good", "live", "none", "bad"):
        (tmp_path / "in" / f"{text}.pbix").write_text(text)
    jobs.harvest_reports(spark, str(tmp_path / "in"), str(tmp_path / "catalog"))
    registry_df = TableStore(spark, str(tmp_path / "catalog")).read(FILES)
    assert to_multiset(
        registry_df.selectExpr(
            "file_name", "status", "substring_index(error_message, '\\n', 1)"
        )
    ) == to_multiset(
        [
            ("good.pbix", "Success", None),
            ("live.pbix", "LiveConnection", "connection_type=gateway, database=None"),
            ("none.pbix", "NoModel", "said none"),
            ("bad.pbix", "Error", "said bad"),
        ]
    )
    assert (tmp_path / "closed").exists()


def test_scanned_bytes_are_decoded_into_records(spark, parser, tmp_path):
    input_dir = write_tables(
        tmp_path,
        file_scans=[make_scan(1, "/a.pbix", content=b"T"), make_scan(2, "/a.zip")],
    )
    assert to_multiset(
        jobs.decode_report_files(spark, input_dir, on_disk=True)
    ) == to_multiset(
        [(1, "schema", 0, "Success", [("TableName", "T"), ("ColumnName", "True")])]
    )


def test_missing_parser_raises_without_marking_files_as_failed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(sys.modules, "pbixray", None)
    (tmp_path / "a.pbix").touch()
    with pytest.raises(ImportError, match="needs the parser"):
        jobs.harvest_reports(spark, str(tmp_path), str(tmp_path / "catalog"))
    assert not (tmp_path / "catalog").exists()
