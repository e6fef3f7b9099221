"""Compute the harvest outcome of each scan without accessing the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.operators.scans import extract_scan_metadata, compute_scan_outcomes
from cataloom.operators.validation import find_violations
from cataloom.sources.parquet import write_result, read_inputs
from cataloom.tables import (
    ERROR,
    LIVE_CONNECTION,
    NO_MODEL,
    PENDING,
    REPORT_PATTERN,
    SUCCESS,
    UNREGISTERED,
)

_COUNT_CONDITIONS = {
    "total": "status IS NOT NULL",
    "success": f"status = '{SUCCESS}'",
    "errors": f"status != '{SUCCESS}'",
    "live_connections": f"status = '{LIVE_CONNECTION}'",
    "no_models": f"status = '{NO_MODEL}'",
    "failed": f"status = '{ERROR}'",
    "pending": f"status = '{PENDING}'",
    "unregistered": f"status = '{UNREGISTERED}'",
}


def _load_scan_outcomes(spark: SparkSession, data_dir: str, pattern: str) -> DataFrame:
    file_scans, records = read_inputs(spark, data_dir)
    return compute_scan_outcomes(extract_scan_metadata(file_scans, pattern), records)


def validate_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a quarantine table of the values that are missing, too long or invalid for their column's type.

    Each row has the catalog table (`target`), the record's `ordinal`, the `field` and the violated `rule`:
    missing, too_long or bad_value. A single violation fails the scan.
    """
    return write_result(
        find_violations(*read_inputs(spark, data_dir)), "quarantine", output_dir
    )


def scan_outcomes(
    spark: SparkSession, data_dir: str, pattern: str = REPORT_PATTERN
) -> DataFrame:
    """Return the final status, message and violation count of each scan.

    The first matching status applies: Unregistered if the file was unreadable or its path can't be stored in
    the registry, Pending if the parser never returned, then LiveConnection, NoModel, Error and Success.
    """
    return _load_scan_outcomes(spark, data_dir, pattern).select(
        "scan_id", "file_path", "status", "message", "violations"
    )


def run_summary(
    spark: SparkSession, data_dir: str, pattern: str = REPORT_PATTERN
) -> DataFrame:
    """Count scans by status for each day, plus a grand total row with a null `run_date`.

    `errors` counts every status except Success, and the columns after it break that count down by status.
    """
    dated_outcomes = _load_scan_outcomes(spark, data_dir, pattern).selectExpr(
        "explode(array(date(started_at), NULL)) AS run_date", "file_path", "status"
    )
    # The placeholder affects no counts, but ensures a grand total row even when there are no scans.
    placeholder = spark.sql("SELECT CAST(NULL AS date) AS run_date")
    count_exprs = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in _COUNT_CONDITIONS.items()
    ]
    return (
        dated_outcomes.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("run_date")
        .agg(*count_exprs, F.count_distinct("file_path").alias("files"))
    )
