"""Reports on schema drift across parser versions and the fields it leaves unmapped in the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.functions.cells import present
from cataloom.functions.ordinals import count_distinct_ordinals, ordinal_bitmap_bucket
from cataloom.operators.groups import lookup_join
from cataloom.operators.loaders import RECORD_KEY, explode_field_cells, read_dumps
from cataloom.operators.ordering import block_of, with_row_number
from cataloom.plans.harvest.loads import dump_raw_extracts
from cataloom.sources.parquet import read_inputs, read_table
from cataloom.tables import FEEDS, FRAME_TABLES, RECORDS, ROW_COUNT


def _is_known_field() -> Column:
    """Check whether `cell_name` matches a known field alias for the frame `extract_name`, ignoring case."""
    when_clauses = []
    for table in FRAME_TABLES:
        fields = (feed.field for feed in FEEDS if feed.frame == table.frame)
        aliases_sql = ", ".join(
            f"'{name.lower()}'" for field in fields for name in field.spellings
        )
        when_clauses.append(
            f"WHEN '{table.frame}' THEN lower(cell_name) IN ({aliases_sql})"
        )
    return F.expr(f"CASE extract_name {' '.join(when_clauses)} ELSE false END")


def _with_parser_version(df: DataFrame, scans: DataFrame) -> DataFrame:
    return lookup_join(
        df, scans.select("scan_id", "parser_version").distinct(), ["scan_id"]
    )


def resolve_field_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source cell and missing value count for each catalog column, by parser version.

    A null `cell_name` means that no known alias matched. Most records in a frame share the same cell names
    and null pattern, so records are pre-aggregated by pattern and aliases are resolved on the aggregates.
    """
    scans, records = read_inputs(spark, data_dir)
    missing_flags = F.transform("cells.value", lambda value: present(value).isNull())
    pattern_counts = (
        records.select(*RECORD_KEY, "cells.name", missing_flags.alias("is_missing"))
        .groupBy(
            "scan_id", "extract_name", "name", "is_missing", ordinal_bitmap_bucket()
        )
        .agg(count_distinct_ordinals().alias("records"))
    )
    versioned_patterns = _with_parser_version(pattern_counts, scans).withColumn(
        "cells", F.arrays_zip("name", "is_missing")
    )
    return (
        explode_field_cells(
            versioned_patterns, [feed for feed in FEEDS if feed.field is not ROW_COUNT]
        )
        .groupBy(
            "parser_version",
            "extract_name",
            "spec.field",
            F.col("cell.name").alias("cell_name"),
        )
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("scan_id").alias("scans"),
            F.expr("sum(if(cell.is_missing IS FALSE, 0, records)) AS missing"),
        )
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every observed frame and cell name with its time range, parser versions and whether it is mapped.

    Unmapped cells are stored only in the raw dumps. To load one, add its name to a field's `spellings`.
    """
    scans, records = read_inputs(spark, data_dir)
    time_range = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    headers = (
        records.selectExpr(
            *RECORD_KEY,
            "cells.name AS names",
            "emitted_at AS first_at",
            "emitted_at AS last_at",
        )
        .groupBy("scan_id", "extract_name", "names", ordinal_bitmap_bucket())
        .agg(count_distinct_ordinals().alias("records"), *time_range)
    )
    by_version = (
        _with_parser_version(headers, scans)
        .withColumn("cell_name", F.explode(F.array_distinct("names")))
        .filter("cell_name IS NOT NULL")
        .groupBy("extract_name", "cell_name", "parser_version")
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("scan_id").alias("scans"),
            *time_range,
        )
    )
    return by_version.groupBy(
        "extract_name", "cell_name", _is_known_field().alias("is_known")
    ).agg(
        F.sum("records").alias("records"),
        F.sum("scans").alias("scans"),
        F.min("first_at").alias("first_emitted_at"),
        F.max("last_at").alias("last_emitted_at"),
        F.sort_array(F.collect_list("parser_version")).alias("parser_versions"),
    )


def find_unmapped_fields(dumps: DataFrame) -> DataFrame:
    """Explode each raw dump's `extract_json` into one row per non-null value that has no catalog mapping."""
    cells = (
        read_dumps(dumps)
        .select("*", F.explode("members").alias("cell_name", "value"))
        .drop("members")
    )
    return cells.filter(F.isnotnull("value") & ~_is_known_field())


def recover_unmapped_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw dumps, then read back the values that have no column in any typed table."""
    dumps = dump_raw_extracts(spark, data_dir, output_dir)
    return find_unmapped_fields(dumps.select("scan_id", "extract_name", "extract_json"))


def fullest_record_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the records of each frame by fewest missing values, breaking ties by parser order."""
    missing_count = F.size(
        F.filter("cells.value", lambda value: present(value).isNull())
    )
    # The ranking reads these rows twice. Spark reuses the scan only if both branches have identical
    # filters, so explicitly apply the null checks that it would otherwise infer for only one branch.
    records = (
        read_table(spark, data_dir, RECORDS)
        .filter("scan_id IS NOT NULL AND extract_name IS NOT NULL")
        .select(*RECORD_KEY, missing_count.alias("missing_cells"))
        .distinct()
    )
    block = F.struct("missing_cells", block_of("ordinal"))
    return with_row_number(
        records, ["scan_id", "extract_name"], ["ordinal"], block=block
    )
