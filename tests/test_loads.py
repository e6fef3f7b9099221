import json
from datetime import datetime

from cataloom import jobs
from cataloom.tables import DUMPED_FRAMES
from tests.support import to_multiset, make_record, run_sql, make_scan, write_tables


def test_uses_first_alias_even_if_null_and_last_duplicate_cell(spark, tmp_path):
    records = [
        make_record(
            1, "schema", 0, Table="second choice", TABLENAME="first choice", Column="c"
        ),
        make_record(
            1,
            "schema",
            1,
            TableName="NaN",
            Table="not used",
            column="early",
            COLUMN="late",
        ),
        make_record(1, "schema", 2),
    ]
    columns_df = jobs.load_model_columns(
        spark, write_tables(tmp_path, extract_records=records * 2)
    )
    assert to_multiset(
        columns_df.select("ordinal", "table_name", "column_name")
    ) == to_multiset([(0, "first choice", "c"), (1, None, "late"), (2, None, None)])


def test_casts_booleans_integers_and_timestamps_without_raising(spark, tmp_path):
    booleans = {
        "False": False,
        "": False,
        "0.0": False,
        "-1": True,
        "no": True,
        "NaN": None,
    }
    integers = {
        "-12.7": -12,
        "12.0": 12,
        "1e3": None,
        " 1": None,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    timestamps = {
        "2026-03-29T02:30:00.25": datetime(2026, 3, 29, 2, 30, 0, 250_000),
        "2023-02-29 00:00:00": None,
    }
    input_dir = write_tables(
        tmp_path,
        extract_records=[
            *(
                make_record(1, "schema", n, IsKey=text)
                for n, text in enumerate(booleans)
            ),
            *(
                make_record(1, "statistics", n, Cardinality=text)
                for n, text in enumerate(integers)
            ),
            *(
                make_record(1, "m_parameters", n, ModifiedDate=text)
                for n, text in enumerate(timestamps)
            ),
        ],
    )
    for job, column, expected in (
        (jobs.load_model_columns, "is_key", booleans),
        (jobs.load_column_statistics, "cardinality", integers),
        (jobs.load_parameters, "modified_time", timestamps),
    ):
        assert dict(job(spark, input_dir).select("ordinal", column).collect()) == dict(
            enumerate(expected.values())
        )


def test_row_count_uses_first_statistics_record_even_if_null(spark, tmp_path):
    records = [
        make_record(1, "statistics", 3, Table="A", RowCount="NaN", Cardinality="5"),
        make_record(1, "statistics", 4, Table="A", RowCount="9"),
        make_record(1, "statistics", 5, Table="B", Cardinality="7", Rows="8"),
        make_record(1, "statistics", 6, Table=None, RowCount="1"),
        make_record(1, "dax_tables", 0, Name="B"),
        make_record(1, "dax_tables", 1, Name="a"),
    ]
    input_dir = write_tables(
        tmp_path,
        file_scans=[make_scan(1, "/x", table_names=["A", "B", None])],
        extract_records=records,
    )
    assert to_multiset(jobs.load_model_tables(spark, input_dir)) == to_multiset(
        [(1, 0, "A", False, None), (1, 1, "B", True, 7), (1, 2, None, False, None)]
    )


def test_length_limits_count_utf16_code_units(spark, tmp_path):
    names = ["x" * 255, "é" * 255, "📈" * 127 + "x", "📈" * 128, "x" * 256]
    records = [
        make_record(1, "dax_measures", n, Name=name, Expression="y" * 9000)
        for n, name in enumerate(names)
    ]
    violations_df = jobs.validate_extracts(
        spark, write_tables(tmp_path, extract_records=records)
    )
    assert to_multiset(violations_df) == to_multiset(
        [(1, "catalog_measures", n, "measure_name", "too_long") for n in (3, 4)]
    )


def test_load_writes_table_to_output_dir(spark, odd_dir, tmp_path):
    measures_df = jobs.load_measures(spark, odd_dir, str(tmp_path))
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "measures.parquet"))
    ) == to_multiset(measures_df)


def test_raw_dumps_round_trip_cells(spark, data_dir):
    expected = {}
    query = "SELECT DISTINCT scan_id, extract_name, ordinal, cells FROM extract_records"
    for scan_id, extract_name, _, cells in sorted(
        run_sql(query, data_dir)[1], key=lambda row: row[:3]
    ):
        members = {}
        for cell in cells:
            members.pop(cell["name"], None)
            members[cell["name"]] = (
                None if cell["value"] in ("NaN", "NaT") else cell["value"]
            )
        members.pop(None, None)
        if extract_name in DUMPED_FRAMES:
            expected.setdefault((scan_id, extract_name), []).append(
                list(members.items())
            )

    dumps = jobs.dump_raw_extracts(spark, data_dir).collect()
    assert len(dumps) == len(expected)
    for dump in dumps:
        objects = expected[dump.scan_id, dump.extract_name]
        values = [value for members in objects for _, value in members]
        assert json.loads(dump.extract_json, object_pairs_hook=list) == objects
        assert (dump.records, dump.members, dump.null_members) == (
            len(objects),
            len(values),
            values.count(None),
        )
