"""Test report jobs on small datasets with hand-calculated expected results."""

import hashlib
from datetime import timedelta

from cataloom import jobs
from tests.support import (
    START,
    to_multiset,
    make_record,
    make_scan,
    make_stored_file,
    write_tables,
)

MAX_BIGINT = 2**63 - 1


def get_scan_start_time(scan_id):
    """Return the start time of the scan with the given ID."""
    return START + timedelta(minutes=scan_id)


def rows(column_names, *values, file_id=1):
    return [
        {"file_id": file_id} | dict(zip(column_names.split(), row)) for row in values
    ]


def test_redundant_scans_counts_scans_an_incremental_harvest_would_skip(
    spark, tmp_path
):
    crash = {"error_kind": "crash"}
    scans_by_path = {
        "/back.pbix": [(b"A", {}), (b"B", crash), (b"A", {})],
        "/refused.pbix": [(b"A", {}), (b"A", {})],
        "/stored.pbix": [(b"A", {}), (b"B", {})],
        "/retry.pbix": [
            (b"A", crash),
            (b"A", {}),
            (b"A", crash),
            (None, {}),
            (b"A", {}),
        ],
    }
    scan_specs = [
        (path, content, overrides)
        for path, path_scans in scans_by_path.items()
        for content, overrides in path_scans
    ]
    stored_hash = hashlib.sha256(b"A").hexdigest()
    input_dir = write_tables(
        tmp_path,
        file_scans=[
            make_scan(scan_id, path, content=content, **overrides)
            for scan_id, (path, content, overrides) in enumerate(scan_specs)
        ]
        * 2,
        extract_records=[make_record(3, "schema", 0, Table="T")],
        catalog_files=[
            make_stored_file(1, "/stored.pbix", file_hash=stored_hash),
            make_stored_file(2, "/retry.pbix", file_hash=stored_hash, status="Error"),
        ],
    )
    assert to_multiset(jobs.redundant_scans(spark, input_dir)) == to_multiset(
        [("/stored.pbix", 2, 1, 1.0), ("/retry.pbix", 4, 2, 2.0)]
    )


def test_source_impact_matches_tables_case_insensitively_without_double_counting(
    spark, tmp_path
):
    feed_expression = 'OData.Feed("f")'
    input_dir = write_tables(
        tmp_path,
        catalog_queries=rows(
            "table_name expression",
            ("sales", feed_expression),
            ("SALES", "sales"),
            ("Other", 'Web.Contents("w")'),
        )
        + rows("table_name expression", ("Sales", feed_expression), file_id=2),
        catalog_statistics=rows(
            "table_name column_name total_size_bytes",
            ("Sales", "a", 60),
            ("Sales", "b", 40),
            ("Sales", "b", 7),
        ),
    )
    assert to_multiset(jobs.source_impact(spark, input_dir)) == to_multiset(
        [("OData.Feed", "f", 2, 2, 3, 100), ("Web.Contents", "w", 1, 1, 1, 0)]
    )


def test_bigint_size_overflow_does_not_affect_other_files(spark, tmp_path):
    size_columns = (
        "table_name column_name total_size_bytes data_size_bytes dictionary_size_bytes"
    )
    auto_date_table = "LocalDateTable_1"
    input_dir = write_tables(
        tmp_path,
        catalog_files=[
            make_stored_file(n, f"/{n}", file_size_bytes=MAX_BIGINT) for n in (1, 2, 3)
        ],
        catalog_tables=[
            {"file_id": n, "table_name": auto_date_table, "is_calculated_table": True}
            for n in (1, 2, 3)
        ],
        catalog_statistics=rows(
            size_columns, ("T", "a", MAX_BIGINT), (auto_date_table, "b", 5)
        )
        + rows(size_columns, (auto_date_table, "a", None, MAX_BIGINT, 1), file_id=2)
        + rows(size_columns, ("T", "a", 30), (auto_date_table, "b", 10), file_id=3),
    )
    assert to_multiset(
        jobs.model_overview(spark, input_dir).select("file_id", "model_bytes")
    ) == to_multiset([(1, None), (2, None), (3, 40)])
    assert to_multiset(jobs.storage_by_folder(spark, input_dir)) == to_multiset(
        [("/", 1, 3, 0, None, 40)]
    )
    assert to_multiset(jobs.auto_date_overhead(spark, input_dir)) == to_multiset(
        [(1, 1, 5, None, None), (2, 1, None, None, None), (3, 1, 10, 40, 0.25)]
    )
    assert to_multiset(
        jobs.largest_columns(spark, input_dir).select(
            "file_id", "size_bytes", "share", "running_share"
        )
    ) == to_multiset(
        [
            (1, MAX_BIGINT, None, None),
            (1, 5, None, None),
            (2, None, None, None),
            (3, 30, 0.75, 0.75),
            (3, 10, 0.25, 1.0),
        ]
    )


def test_parser_version_health(spark, tmp_path):
    scan_overrides = [
        {},
        {"error_kind": "crash"},
        {},
        {"finished_at": None},
        {"error_kind": "no_model", "finished_at": get_scan_start_time(5)},
        {"content": None},
    ]
    scans = [
        make_scan(scan_id, "/a.pbix", parser_version="1", **overrides)
        for scan_id, overrides in enumerate(scan_overrides)
    ]
    scans += [
        scans[0],
        make_scan(9, "/a.pbix", finished_at=get_scan_start_time(8)),
        make_scan(10, "/a.xlsx", parser_version="2"),
    ]
    input_dir = write_tables(
        tmp_path, file_scans=scans, extract_records=[make_record(2, "schema", 0)]
    )
    assert to_multiset(jobs.parser_version_health(spark, input_dir)) == to_multiset(
        [("1", 5, 1, 1, 1, 63 / 4, 0.6), (None, 1, 0, 0, 0, None, 0.0)]
    )


def test_model_growth(spark, tmp_path):
    column_sizes = [
        (1, "a", 100),
        (2, "a", 400),
        (3, "a", 120),
        (3, "b", 30),
        (3, "b", 999),
        (4, "a", 9000),
        (5, "a", 1),
    ]
    input_dir = write_tables(
        tmp_path,
        file_scans=[
            *(make_scan(scan_id, "/a.pbix") for scan_id in (1, 2, 3)),
            make_scan(4, "/a.pbix", error_kind="crash"),
            make_scan(5, "/once.pbix"),
        ],
        extract_records=[
            make_record(
                scan_id,
                "statistics",
                ordinal,
                Table="T",
                Column=column,
                TotalSize=str(size),
            )
            for ordinal, (scan_id, column, size) in enumerate(column_sizes)
        ],
    )
    assert to_multiset(jobs.model_growth(spark, input_dir)) == to_multiset(
        [
            (
                "/a.pbix",
                3,
                get_scan_start_time(1),
                get_scan_start_time(3),
                100,
                150,
                400,
                0.5,
            )
        ]
    )


def test_model_consistency(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        catalog_tables=rows("table_name", ["Sales"], ["Bare"]),
        catalog_calc_tables=rows("table_name", ["Ghost"]),
        catalog_columns=rows(
            "table_name column_name sort_by_column",
            ("SALES", "a", "B"),
            ("Sales", "b", "gone"),
        ),
        catalog_statistics=rows(
            "table_name column_name", ("sales", "A"), ("sales", "extra"), (None, "x")
        ),
    )
    assert to_multiset(
        jobs.model_consistency(spark, input_dir).drop("file_id")
    ) == to_multiset(
        [
            ("ghost", None, "unlisted_table"),
            ("bare", None, "table_without_columns"),
            ("bare", None, "table_without_statistics"),
            ("sales", "extra", "statistics_of_unknown_column"),
            ("sales", "gone", "sorted_by_unknown_column"),
        ]
    )


def test_ambiguous_filter_paths(spark, tmp_path):
    relationship_columns = "to_table from_table cross_filter_direction is_active"
    diamond = rows(relationship_columns, "ab", "ac", "bd", "Cd", "de")
    bidirectional_tree = rows(
        relationship_columns,
        ("a", "b", "Both"),
        ("b", "c", "BOTH"),
        "ab",
        "aa",
        ("a", "c", None, False),
        (None, "c"),
        file_id=2,
    )
    directed_cycle = rows(relationship_columns, "ab", "bc", "ca", file_id=3)
    triangle = rows(relationship_columns, "ab", "ac", ("b", "c", "both"), file_id=4)
    input_dir = write_tables(
        tmp_path,
        catalog_relationships=diamond + bidirectional_tree + directed_cycle + triangle,
    )
    assert to_multiset(jobs.ambiguous_filter_paths(spark, input_dir)) == to_multiset(
        [(1, "a", "d", 2), (1, "a", "e", 3), (4, "a", "b", 1), (4, "a", "c", 1)]
    )


def test_column_impact(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        catalog_columns=rows(
            "table_name column_name",
            ("T", "a"),
            ("T", "b"),
            ("U", "b"),
            ("T", "m1"),
            ("T", "idle"),
        ),
        catalog_measures=rows(
            "table_name measure_name expression",
            ("U", "m1", "t[A] + [m3]"),
            ("T", "m2", "[M1] + [b]"),
            ("T", "m3", '[m2] & "T[idle]"'),
            ("T", "m4", "[m3]"),
            ("T", "M4", "T[a]"),
        ),
    )
    assert to_multiset(jobs.column_impact(spark, input_dir)) == to_multiset(
        [(1, "t", "a", 2, 4, 3), (1, "t", "b", 1, 4, 3)]
    )


def test_measure_history(spark, tmp_path):
    expressions_by_scan = {1: "x", 2: "x", 3: "failed", 4: None, 5: None, 6: "", 8: ""}
    scans = [
        make_scan(scan_id, "/a.pbix", error_kind="crash" if scan_id == 3 else None)
        for scan_id in range(1, 9)
    ]
    records = [
        make_record(scan_id, "dax_measures", 0, Name="m", Expression=expression)
        for scan_id, expression in expressions_by_scan.items()
    ]
    input_dir = write_tables(
        tmp_path,
        file_scans=scans,
        extract_records=[
            *records * 2,
            make_record(2, "dax_measures", 1, Name="m", Expression="later"),
        ],
    )
    assert to_multiset(
        jobs.measure_history(spark, input_dir).drop("file_path", "measure_name")
    ) == to_multiset(
        [
            (1, "x", 2, get_scan_start_time(1), get_scan_start_time(4)),
            (2, None, 2, get_scan_start_time(4), get_scan_start_time(6)),
            (3, "", 1, get_scan_start_time(6), get_scan_start_time(7)),
            (4, "", 1, get_scan_start_time(8), None),
        ]
    )


def test_failure_streaks(spark, tmp_path):
    error_kinds = [
        "crash",
        None,
        "no_model",
        None,
        "crash",
        None,
        "crash",
        "timeout",
        "crash",
    ]
    scans = [
        make_scan(scan_id, "/a", error_kind=error_kind)
        for scan_id, error_kind in enumerate(error_kinds)
    ] + [make_scan(9, "/A", error_kind="crash")]
    scans[1]["finished_at"] = None
    assert to_multiset(
        jobs.failure_streaks(spark, write_tables(tmp_path, file_scans=scans * 2))
    ) == to_multiset(
        [
            (
                0,
                "/a",
                2,
                get_scan_start_time(0),
                get_scan_start_time(2),
                "no_model",
                get_scan_start_time(3),
            ),
            (6, "/a", 3, get_scan_start_time(6), get_scan_start_time(8), "crash", None),
        ]
    )


def test_model_changes(spark, tmp_path):
    new_columns = [
        ("same", "int"),
        ("typed", "text"),
        ("typed", "int"),
        ("vague", None),
        ("CASE", "int"),
    ]
    old_columns = [("T", name, "int") for name in ("same", "typed", "vague", "case")]
    input_dir = write_tables(
        tmp_path,
        catalog_files=[
            make_stored_file(1, "/a.pbix"),
            make_stored_file(2, "/failed.pbix"),
        ],
        catalog_columns=[
            row
            for file_id in (1, 2)
            for row in rows(
                "table_name column_name data_type",
                *old_columns,
                ("T", "same", "x"),
                file_id=file_id,
            )
        ],
        file_scans=[
            make_scan(1, "/a.pbix"),
            make_scan(2, "/a.pbix"),
            make_scan(3, "/failed.pbix", error_kind="crash"),
            make_scan(4, "/new.pbix"),
        ],
        extract_records=[
            make_record(
                scan_id, "schema", ordinal, Table="T", Column=name, Type=data_type
            )
            for scan_id in (2, 4)
            for ordinal, (name, data_type) in enumerate(new_columns)
        ],
    )
    assert to_multiset(
        jobs.model_changes(spark, input_dir).drop("table_name")
    ) == to_multiset(
        [
            (1, "typed", "retyped", "int", "text"),
            (1, "case", "removed", "int", None),
            (1, "CASE", "added", None, "int"),
        ]
    )


def test_unused_columns(spark, tmp_path):
    column_names = ["qualified", "bare", "linked", "order", "quoted"]
    input_dir = write_tables(
        tmp_path,
        catalog_columns=rows(
            "table_name column_name sort_by_column",
            *(("T", name) for name in column_names),
            ("T", "month", "ORDER"),
            ("T", "self", "Self"),
            ("U", "qualified"),
        ),
        catalog_measures=rows(
            "measure_name expression", ("m", 't[Qualified] & "[quoted]" // [month]')
        ),
        catalog_calc_tables=rows("table_name expression", ("C", "[BARE]")),
        catalog_relationships=rows(
            "to_table to_column is_active", ("t", "linked", False)
        ),
        catalog_statistics=rows(
            "table_name column_name total_size_bytes",
            ("t", "QUOTED", 5),
            ("T", "quoted", 6),
        ),
    )
    assert to_multiset(
        jobs.unused_columns(spark, input_dir).drop("file_id")
    ) == to_multiset(
        [
            (5, "T", "quoted", 5),
            (6, "T", "month", None),
            (7, "T", "self", None),
            (8, "U", "qualified", None),
        ]
    )


def test_broken_references(spark, tmp_path):
    expression = "T[a] + [A] + Any[m] + [gone] + [GONE] + 'No such'[a] + t[ a] + [elsewhere] -- [comment]"
    input_dir = write_tables(
        tmp_path,
        catalog_columns=rows("table_name column_name", "Ta")
        + rows("table_name column_name", ("T", "elsewhere"), file_id=2),
        catalog_measures=rows("measure_name expression", ("M", expression)),
    )
    assert to_multiset(
        jobs.broken_references(spark, input_dir).select(
            "ref_table", "ref_name", "problem"
        )
    ) == to_multiset(
        [
            (None, "gone", "unknown_name"),
            (None, "elsewhere", "unknown_name"),
            ("no such", "a", "unknown_table"),
            ("t", " a", "unknown_column"),
        ]
    )


def test_relationship_audit(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        catalog_columns=rows(
            "table_name column_name data_type", "Aki", "Bki", "Bks", "Bns", "Au"
        ),
        catalog_relationships=rows(
            "from_table from_column to_table to_column cardinality cross_filter_direction is_active",
            "AkBk",
            "aKbK",
            "AkBn",
            ("A", "x", "B", None),
            ("A", "k", "a", "u", "m:m", "BOTH", False),
        ),
    )
    expected_findings = {
        2: "repeated",
        3: "type_mismatch",
        4: "incomplete unknown_column",
        5: "self_link many_to_many both_ways inactive",
    }
    assert to_multiset(jobs.relationship_audit(spark, input_dir)) == to_multiset(
        [
            (relationship_id, finding, 1)
            for relationship_id, findings in expected_findings.items()
            for finding in findings.split()
        ]
    )


def test_unregistered_files(spark, tmp_path):
    long_name = "/" + "📈" * 126 + ".pbix"
    long_path = "/d" * 510 + "/a.pbix"
    scans = [
        make_scan(1, "/a.pbix", content=None),
        make_scan(2, "/a.pbix", content=None),
        make_scan(3, "/a.pbix", content=b""),
    ]
    scans += [
        make_scan(4, long_name),
        make_scan(5, long_path, content=None),
        make_scan(6, "/a.xlsx", content=None),
    ]
    input_dir = write_tables(
        tmp_path, file_scans=scans * 2, catalog_files=[make_stored_file(1, "/a.pbix")]
    )
    assert to_multiset(jobs.unregistered_files(spark, input_dir)) == to_multiset(
        [
            (
                "/a.pbix",
                "unreadable",
                2,
                get_scan_start_time(1),
                get_scan_start_time(2),
                False,
                True,
            ),
            (
                long_name,
                "name_too_long",
                1,
                get_scan_start_time(4),
                get_scan_start_time(4),
                True,
                False,
            ),
            (
                long_path,
                "path_too_long",
                1,
                get_scan_start_time(5),
                get_scan_start_time(5),
                True,
                False,
            ),
            (
                long_path,
                "unreadable",
                1,
                get_scan_start_time(5),
                get_scan_start_time(5),
                True,
                False,
            ),
        ]
    )
