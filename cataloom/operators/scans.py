"""Derive metadata and a final status from raw file scans."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cataloom.functions.text import exceeds_utf16_length, file_name, path_matches
from cataloom.operators.groups import last_per_key, union_all
from cataloom.operators.loaders import NONE_TEXT
from cataloom.operators.validation import find_violations
from cataloom.tables import (
    ERROR,
    FILES,
    LIVE_CONNECTION,
    LIVE_CONNECTION_KIND,
    NO_MODEL,
    NO_MODEL_KIND,
    PENDING,
    SUCCESS,
    UNREGISTERED,
)

SCAN_ORDER = ("started_at", "scan_id")


def extract_scan_metadata(file_scans: DataFrame, pattern: str) -> DataFrame:
    """Filter scans by path pattern and replace the file content with its size and hash.

    The content is dropped in the read stage, so it is never shuffled. Duplicates are retained.
    """
    return (
        file_scans.filter(path_matches("file_path", pattern))
        .withColumns(
            {
                "file_size_bytes": F.octet_length("content").cast("bigint"),
                "file_hash": F.sha2("content", 256),
                "is_readable": F.isnotnull("content"),
            }
        )
        .drop("content")
    )


def get_readable_scans(file_scans: DataFrame, pattern: str) -> DataFrame:
    """Return metadata for the matching scans whose file content could be read."""
    return extract_scan_metadata(file_scans, pattern).filter("is_readable")


def rejection_conditions() -> dict[str, Column]:
    """Map each reason for rejecting a file from the registry to its condition."""
    return {
        "unreadable": ~F.col("is_readable"),
        "path_too_long": exceeds_utf16_length(
            "file_path", FILES.field("file_path").limit
        ),
        "name_too_long": exceeds_utf16_length(
            file_name("file_path"), FILES.field("file_name").limit
        ),
    }


def is_registrable() -> Column:
    """Check that the file is readable and its path and name fit the registry's length limits."""
    return ~reduce(or_, rejection_conditions().values())


def explode_rejection_reasons() -> Column:
    """Generate one row per `reason` that a scan is rejected from the registry."""
    reasons = (
        F.when(condition, reason)
        for reason, condition in rejection_conditions().items()
    )
    return F.explode(F.array_compact(F.array(*reasons))).alias("reason")


def get_latest_scans(scans: DataFrame, *columns: str) -> DataFrame:
    """Return the latest scan for each path, with its id, start time and the given columns."""
    return last_per_key(
        scans.select("file_path", *SCAN_ORDER, *columns), ["file_path"], SCAN_ORDER
    )


def parser_status() -> Column:
    """Map the parser's `error_kind` to a status, before record validation."""
    error_kind = F.col("error_kind")
    return (
        F.when(error_kind.isNull(), SUCCESS)
        .when(error_kind == LIVE_CONNECTION_KIND, LIVE_CONNECTION)
        .when(error_kind == NO_MODEL_KIND, NO_MODEL)
        .otherwise(ERROR)
    )


def compute_scan_outcomes(
    scans: DataFrame,
    records: DataFrame,
    *other_violations: DataFrame,
    inspected: DataFrame | None = None,
) -> DataFrame:
    """Given scan metadata, return one row per scan with its final status, message and violation count.

    `explanation` describes the first violation of a scan that failed only on validation.
    See `find_violations` for the `inspected` argument.
    """
    first_violation = F.min(F.struct("target", "ordinal", "field", "rule"))
    violations = union_all(
        [find_violations(scans, records, inspected), *other_violations]
    )
    violation_summary = violations.groupBy("scan_id").agg(
        F.count("*").alias("violations"),
        F.format_string(
            "%s.%s of row %d: %s",
            first_violation["target"],
            first_violation["field"],
            first_violation["ordinal"],
            first_violation["rule"],
        ).alias("first_violation"),
    )
    status = F.col("status")
    connection_message = F.format_string(
        "connection_type=%s, database=%s",
        F.coalesce("connection_type", F.lit(NONE_TEXT)),
        F.coalesce("database_name", F.lit(NONE_TEXT)),
    )
    initial_outcomes = scans.withColumn(
        "status",
        F.when(~is_registrable(), UNREGISTERED)
        .when(F.isnull("finished_at"), PENDING)
        .otherwise(parser_status()),
    ).select(
        *(
            "scan_id",
            "file_path",
            "started_at",
            "finished_at",
            "file_size_bytes",
            "file_hash",
            "status",
        ),
        F.when(status == LIVE_CONNECTION, connection_message)
        .when(status.isin(NO_MODEL, ERROR), F.col("error_text"))
        .alias("message"),
    )
    failed_validation = (status == SUCCESS) & F.isnotnull("violations")
    explanation = F.format_string(
        "%d value(s) refused, first %s", "violations", "first_violation"
    )
    return (
        initial_outcomes.dropDuplicates(["scan_id"])
        .join(violation_summary, "scan_id", "left")
        .withColumns(
            {
                "status": F.when(failed_validation, ERROR).otherwise(status),
                "violations": F.coalesce("violations", F.lit(0)),
                "explanation": F.when(failed_validation, explanation),
            }
        )
        .drop("first_violation")
    )


def get_successful_scans(
    file_scans: DataFrame, records: DataFrame, pattern: str
) -> DataFrame:
    """Return the file_path, started_at and scan_id of every scan whose final status is Success."""
    scans = extract_scan_metadata(file_scans, pattern)
    parsed_scans = scans.filter(
        is_registrable() & F.isnotnull("finished_at") & F.isnull("error_kind")
    )
    invalid_scan_ids = (
        find_violations(parsed_scans, records).select("scan_id").distinct()
    )
    return (
        parsed_scans.select("file_path", *SCAN_ORDER)
        .distinct()
        .join(invalid_scan_ids, "scan_id", "anti")
    )


def scan_id_range_filter(scans: DataFrame, column: str = "scan_id") -> Column:
    """Build a filter for scan ids between the minimum and maximum of `column`.

    Scan ids increase in arrival order, so predicate pushdown skips the Parquet files of earlier and later runs.
    """
    min_id, max_id = scans.agg(F.min(column), F.max(column)).first()
    return F.col("scan_id").between(F.lit(min_id), F.lit(max_id))
