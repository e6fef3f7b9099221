"""Track model changes across successful scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.operators.groups import first_per_key, lookup_join, union_all
from cataloom.operators.loaders import frame_rows
from cataloom.operators.ordering import block_of, with_row_number
from cataloom.operators.scans import SCAN_ORDER, get_latest_scans, get_successful_scans
from cataloom.plans.models.memory import COLUMN_SIZE_SQL, total_bytes
from cataloom.session import checkpoint
from cataloom.sources.parquet import read_inputs
from cataloom.sources.store import open_catalog
from cataloom.tables import COLUMNS, FILES, MEASURES, REPORT_PATTERN, STATISTICS


def model_changes(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    pattern: str = REPORT_PATTERN,
) -> DataFrame:
    """Preview schema changes: the columns that a harvest would add, remove or retype in cataloged files.

    Names must match exactly. A type change is reported only if both types are non-null.
    """
    catalog = open_catalog(spark, catalog_dir or data_dir)
    file_scans, records = read_inputs(spark, data_dir)
    latest_scans = get_latest_scans(get_successful_scans(file_scans, records, pattern))
    rescanned_files = checkpoint(
        latest_scans.join(catalog.read(FILES), "file_path").select("file_id", "scan_id")
    )
    old_columns = lookup_join(
        catalog.read(COLUMNS), rescanned_files.select("file_id"), ["file_id"], "semi"
    )
    new_columns = lookup_join(
        frame_rows(records, COLUMNS), rescanned_files, ["scan_id"], "inner"
    )
    column_key = ["file_id", "table_name", "column_name"]
    return (
        union_all([old_columns, new_columns])
        .groupBy(*column_key)
        .agg(
            F.count("column_id").alias("old_rows"),
            F.count("ordinal").alias("new_rows"),
            F.min_by("data_type", "column_id").alias("old_type"),
            F.min_by("data_type", "ordinal").alias("new_type"),
        )
        .selectExpr(
            *column_key,
            """CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
                    WHEN old_type != new_type THEN 'retyped' END AS change""",
            "old_type",
            "new_type",
        )
        .filter("change IS NOT NULL")
    )


def model_growth(
    spark: SparkSession, data_dir: str, pattern: str = REPORT_PATTERN
) -> DataFrame:
    """Compute model memory growth for files with multiple successful scans that report sizes.

    `growth` is the change from the first of these scans to the last, as a fraction of the first size.
    Totals that overflow 64 bits are treated as invalid and become null instead of failing the job.
    """
    file_scans, records = read_inputs(spark, data_dir)
    column_stats = frame_rows(records, STATISTICS).withColumn(
        "size_bytes", F.expr(COLUMN_SIZE_SQL)
    )
    deduped_stats = first_per_key(
        column_stats, ["scan_id", "table_name", "column_name"], ["ordinal"]
    )
    sort_key = F.struct(*SCAN_ORDER)
    return (
        get_successful_scans(file_scans, records, pattern)
        .join(
            deduped_stats.groupBy("scan_id").agg(
                total_bytes("size_bytes").alias("model_bytes")
            ),
            "scan_id",
        )
        .groupBy("file_path")
        .agg(
            F.count("*").alias("scans"),
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
            F.min_by("model_bytes", sort_key).alias("first_bytes"),
            F.max_by("model_bytes", sort_key).alias("last_bytes"),
            F.max("model_bytes").alias("peak_bytes"),
        )
        .filter("scans > 1")
        .withColumn("growth", F.try_divide("last_bytes", "first_bytes") - 1)
    )


def measure_history(
    spark: SparkSession, data_dir: str, pattern: str = REPORT_PATTERN
) -> DataFrame:
    """Build an SCD Type 2 history of each measure's formula, with a validity period per version.

    A version spans consecutive successful scans of the file that contain the same formula.
    A measure that is removed and later restored starts a new version. Formulas are compared by hash,
    and their text is fetched once per version, from its first record.
    """
    file_scans, records = read_inputs(spark, data_dir)
    successful_scans = get_successful_scans(file_scans, records, pattern)
    numbered_scans = checkpoint(
        with_row_number(successful_scans, ["file_path"], SCAN_ORDER)
    )
    measures = frame_rows(records, MEASURES)
    record_key = ["scan_id", "ordinal"]
    hashed_measures = measures.selectExpr(
        *record_key, "measure_name", "coalesce(sha2(expression, 256), '') AS formula"
    )
    deduped_measures = first_per_key(
        hashed_measures, ["scan_id", "measure_name"], ["ordinal"]
    )
    occurrences = checkpoint(
        lookup_join(deduped_measures, numbered_scans, ["scan_id"], "inner")
    )

    # Gaps and islands: scan position minus the formula's row number is constant across consecutive scans.
    formula_key = ["file_path", "measure_name", "formula"]
    numbered_occurrences = with_row_number(
        occurrences, formula_key, ["position"], "sighting", block_of("position")
    )
    runs = checkpoint(
        numbered_occurrences.groupBy(
            *formula_key, F.expr("position - sighting AS run")
        ).agg(
            F.count("*").alias("scans"),
            F.min("started_at").alias("valid_from"),
            *(F.min_by(name, "position").alias(name) for name in record_key),
            F.expr("max(position) + 1 AS position"),
        )
    )
    next_scans = numbered_scans.selectExpr(
        "file_path", "position", "started_at AS valid_to"
    )
    numbered_runs = with_row_number(
        runs,
        ["file_path", "measure_name"],
        ["position"],
        "version",
        block_of("position"),
    )
    formulas = lookup_join(
        measures.select(*record_key, "expression"), runs, record_key, "semi"
    ).dropDuplicates(record_key)
    versions = lookup_join(numbered_runs, next_scans, ["file_path", "position"]).join(
        formulas, record_key
    )
    return versions.selectExpr(
        "file_path",
        "measure_name",
        "int(version) AS version",
        "expression",
        "scans",
        "valid_from",
        "valid_to",
    )
