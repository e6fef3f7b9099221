import sys
from datetime import datetime
from fractions import Fraction
from types import SimpleNamespace

import pytest

from cataloom import cli, jobs
from cataloom.sources.database import TRANSACT_SQL
from cataloom.sources.extractors import read_package
from tests.support import assert_matches_sql, to_multiset


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(jobs.__all__) <= set(capsys.readouterr().out.split())


def test_parses_options_into_job_arguments():
    def parse_args(command):
        return cli.build_parser().parse_args(command.split())

    assert parse_args("similar_models in --threshold 0.9").threshold == Fraction(9, 10)
    assert parse_args("purge_files_cascade in --before 2025-01-02").before == datetime(
        2025, 1, 2
    )
    assert (
        parse_args(
            "harvest_folder in --extractor cataloom.sources.extractors:read_package"
        ).extractor
        is read_package
    )
    assert parse_args("harvest_reports in --on-disk").on_disk


def test_saves_or_prints_result(spark, run, odd_dir, tmp_path, capsys):
    run("search_catalog", odd_dir, "--terms", "NET", "id", "--save", tmp_path / "hits")
    assert to_multiset(spark.read.parquet(str(tmp_path / "hits"))) == to_multiset(
        jobs.search_catalog(spark, odd_dir, ["net", "id"])
    )
    run("largest_columns", odd_dir, "--top", 1)
    assert "running_share" in capsys.readouterr().out


def test_streaming_job_accepts_files_per_batch_option(spark, run, odd_dir, tmp_path):
    run(
        "stream_status_counts",
        odd_dir,
        "--files-per-batch",
        1,
        "--save",
        tmp_path / "counts",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "counts")), "stream_status_counts", odd_dir
    )


def test_reads_connection_string_from_environment(monkeypatch, tmp_path):
    def parse_database():
        return (
            cli.build_parser()
            .parse_args(["publish_catalog", "in", "WAREHOUSE"])
            .database
        )

    monkeypatch.delenv("WAREHOUSE", raising=False)
    with pytest.raises(SystemExit):
        parse_database()

    monkeypatch.setenv("WAREHOUSE", f"sqlite:{tmp_path}/a:b.db")
    parse_database().create_tables()
    assert (tmp_path / "a:b.db").exists()

    # The server and password are dummy values, and pyodbc is stubbed.
    connection_string = "Server=tcp:db.example;PWD=made-up"
    monkeypatch.setenv("WAREHOUSE", connection_string)
    monkeypatch.setitem(
        sys.modules, "pyodbc", SimpleNamespace(connect=lambda conn_str: conn_str)
    )
    assert (parse_database().dialect, parse_database().connect()) == (
        TRANSACT_SQL,
        connection_string,
    )
    assert "made-up" not in repr(parse_database())
