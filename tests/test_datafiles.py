from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cataloom import jobs
from cataloom.plans.datafiles.layout import DATA_TABLES
from tests.support import assert_matches_sql, to_multiset, run_sql


def describe_with_spark(spark, folder, table_name):
    df = spark.read.parquet(f"{folder}/{table_name}.parquet")
    row_count = df.count()
    return [
        (table_name, column, position, dtype, row_count)
        for position, (column, dtype) in enumerate(df.dtypes)
    ]


def test_footer_metadata_matches_spark_schema_and_row_counts(spark, sample_dir):
    expected = [
        row
        for name in DATA_TABLES
        for row in describe_with_spark(spark, sample_dir, name)
    ]
    assert to_multiset(jobs.catalog_data_files(spark, sample_dir)) == to_multiset(
        expected
    )


def test_handles_directories_nested_types_empty_tables_and_corrupt_files(
    spark, tmp_path, caplog
):
    spark.range(10, numPartitions=3).selectExpr(
        "named_struct('a', array(1Y), 'b', map('k', timestamp'2020-01-01')) AS `dotted.name`",
        "timestamp_ntz'2020-01-01' AS local",
        "x'00' AS raw",
    ).write.parquet(str(tmp_path / "nested.parquet"))
    arrow_columns = {
        "unsigned": pa.array([1], pa.uint32()),
        "coded": pa.array(["a"]).dictionary_encode(),
        "wide": pa.array([["a"]], pa.large_list(pa.large_string())),
        "exact": [Decimal("1.50")],
        "day": [date(2020, 1, 1)],
        "zoned": pa.array([datetime(2020, 1, 1)], pa.timestamp("ms", "UTC")),
    }
    pq.write_table(pa.table(arrow_columns).slice(0, 0), tmp_path / "empty.parquet")
    expected = [
        row
        for name in ("nested", "empty")
        for row in describe_with_spark(spark, tmp_path, name)
    ]
    # Add an intentionally truncated Parquet file.
    (tmp_path / "nested.parquet" / "part-cut.parquet").write_bytes(b"PAR1")

    catalog_df = jobs.catalog_data_files(
        spark, str(tmp_path), ["nested", "empty"], str(tmp_path / "out")
    )
    assert to_multiset(catalog_df) == to_multiset(expected)
    assert "part-cut.parquet" in caplog.text
    assert (
        spark.read.parquet(str(tmp_path / "out" / "file_footers.parquet"))
        .filter("error IS NOT NULL")
        .count()
        == 1
    )


def test_storage_report_sums_column_chunk_sizes(spark, sample_dir):
    query = f"""
        SELECT parse_filename(file_name, true), split_part(path_in_schema, ', ', 1),
               sum(total_compressed_size) AS total,
               coalesce(sum(data_page_offset - dictionary_page_offset), 0) AS dictionary, total - dictionary,
               list_sort(list_distinct(flatten(list(string_split(encodings, ', ')))))
        FROM parquet_metadata({[f"{sample_dir}/{name}.parquet" for name in DATA_TABLES]}) GROUP BY 1, 2
    """
    assert to_multiset(jobs.data_file_storage(spark, sample_dir)) == to_multiset(
        run_sql(query, sample_dir)[1]
    )


@pytest.mark.parametrize(
    "name", ["profile_table_columns", "verify_declared_relationships"]
)
def test_sample_profiles_match_reference_sql(spark, sample_dir, name):
    assert_matches_sql(getattr(jobs, name)(spark, sample_dir), name, sample_dir)


def test_approx_cardinality_is_within_tolerance(spark, sample_dir):
    exact = {
        row[:4]: row[4] for row in run_sql("FROM $profile_table_columns", sample_dir)[1]
    }
    estimated = {
        row[:4]: row[4]
        for row in jobs.approx_column_cardinality(spark, sample_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.03)
    assert all(
        estimate <= row_count - null_count
        for (_, _, row_count, null_count), estimate in estimated.items()
    )


@pytest.fixture
def odd_values(tmp_path):
    values = {
        "number": [0.0, -0.0, float("nan"), None, float("inf"), 1.0],
        "the `text`": ["", " ", "x" * 99 + "a", "x" * 99 + "b", "x" * 99 + "a", None],
        "key": pa.array([1, 1, 2, 9, 9, None], pa.int32()),
        "count": pa.array([None] * 6, pa.int64()),
    }
    pq.write_table(pa.table(values), tmp_path / "odd.parquet")
    pq.write_table(pa.table({"id": [1, 2, 2, 3, None]}), tmp_path / "ids.parquet")
    pq.write_table(
        pa.table({"id": pa.array([], pa.int64())}), tmp_path / "empty.parquet"
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    "job", [jobs.profile_table_columns, jobs.approx_column_cardinality]
)
def test_treats_nan_as_null_and_signed_zeros_as_equal(spark, odd_values, job):
    assert to_multiset(job(spark, odd_values, ["odd", "empty"])) == to_multiset(
        [
            ("odd", "number", 6, 2, 3),
            ("odd", "the `text`", 6, 1, 4),
            ("odd", "key", 6, 1, 3),
            ("odd", "count", 6, 6, 0),
            ("empty", "id", 0, 0, 0),
        ]
    )


def test_verifies_relationships_with_null_duplicate_and_unmatched_keys(
    spark, odd_values
):
    assert to_multiset(
        jobs.verify_declared_relationships(
            spark, odd_values, ["odd.key=ids.id", "empty.id=empty.id"]
        )
    ) == to_multiset(
        [
            ("odd", "key", "ids", "id", 6, 1, 2, 1, "M:1"),
            ("empty", "id", "empty", "id", 0, 0, 0, 0, "1:1"),
        ]
    )
