"""Reports on load failures: their causes, their duration and the stale data they leave in the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.operators.counts import rows_per_file
from cataloom.operators.loaders import NONE_TEXT
from cataloom.operators.ordering import with_running_total
from cataloom.operators.scans import (
    SCAN_ORDER,
    extract_scan_metadata,
    is_registrable,
    compute_scan_outcomes,
)
from cataloom.sources.parquet import read_inputs, read_table
from cataloom.sources.store import open_catalog
from cataloom.tables import (
    ERROR,
    FILES,
    LIVE_CONNECTION,
    LIVE_CONNECTION_KIND,
    NO_MODEL_KIND,
    PENDING,
    REPORT_PATTERN,
    SCANS,
    SUCCESS,
)

_REMOTE_MODEL_PATTERN = r"(?s)\Aconnection_type=(.*?), database=(.*)"


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group parser failures by kind and by the first line of their message, with numbers masked."""
    first_line = F.substring_index("error_text", "\n", 1)
    return (
        read_table(spark, data_dir, SCANS)
        .filter(~F.col("error_kind").isin(LIVE_CONNECTION_KIND, NO_MODEL_KIND))
        .select(
            "error_kind",
            F.regexp_replace(first_line, "[0-9]+", "#").alias("cause"),
            "file_path",
            *SCAN_ORDER,
        )
        .distinct()
        .groupBy("error_kind", "cause")
        .agg(
            F.count("*").alias("scans"),
            F.count_distinct("file_path").alias("files"),
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
            F.min("scan_id").alias("example_scan_id"),
        )
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more consecutive finished scans in which the parser returned no model for a file.

    `recovered_at` is the start time of the scan that ended the streak, or null if the streak is ongoing.
    """
    finished_scans = (
        read_table(spark, data_dir, SCANS)
        .filter("finished_at IS NOT NULL")
        .select("file_path", *SCAN_ORDER, "error_kind")
        .distinct()
    )
    # Gaps and islands: a streak's failures and the success that ends it share the same count of prior successes.
    success_flag = F.expr("int(error_kind IS NULL)")
    scans_with_totals = with_running_total(
        finished_scans, ["file_path"], SCAN_ORDER, "successes", success_flag
    )
    failure = F.when(F.isnotnull("error_kind"), F.struct(*SCAN_ORDER, "error_kind"))
    return (
        scans_with_totals.groupBy("file_path", F.col("successes") - success_flag)
        .agg(
            F.count("error_kind").alias("scans"),
            F.min(failure).alias("first"),
            F.max(failure).alias("last"),
            F.expr("min(started_at) FILTER (WHERE error_kind IS NULL) AS recovered_at"),
        )
        .filter("scans > 1")
        .selectExpr(
            "first.scan_id AS first_scan_id",
            "file_path",
            "scans",
            "first.started_at AS first_at",
            "last.started_at AS last_at",
            "last.error_kind AS last_error_kind",
            "recovered_at",
        )
    )


def parser_version_health(
    spark: SparkSession, data_dir: str, pattern: str = REPORT_PATTERN
) -> DataFrame:
    """Compare parser versions by failure rate on readable files and by mean scan duration.

    A scan counts as `crashed` if the parser raised, `refused` if the catalog rejected its output,
    and `unfinished` if it never returned. Files without an embedded model do not count as failures.
    """
    file_scans, records = read_inputs(spark, data_dir)
    scans = extract_scan_metadata(file_scans, pattern).filter(is_registrable())
    return (
        compute_scan_outcomes(scans, records)
        .join(scans.select("scan_id", "parser_version").distinct(), "scan_id")
        .withColumn(
            "micros", F.expr("timestampdiff(MICROSECOND, started_at, finished_at)")
        )
        .groupBy("parser_version")
        .agg(
            F.count("*").alias("scans"),
            F.expr(f"count_if(status = '{ERROR}' AND explanation IS NULL) AS crashed"),
            F.count("explanation").alias("refused"),
            F.count_if(F.col("status") == PENDING).alias("unfinished"),
            F.expr("avg(micros) FILTER (WHERE micros >= 0) / 1e6 AS mean_seconds"),
        )
        .withColumn("failure_share", F.expr("(crashed + refused + unfinished) / scans"))
    )


def live_connection_targets(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """List the remote models used by live-connection reports, with the number of reports using each."""
    message = F.col("error_message")

    def extract_connection_field(group_index: int) -> Column:
        text = F.when(
            message.rlike(_REMOTE_MODEL_PATTERN),
            F.regexp_extract(message, _REMOTE_MODEL_PATTERN, group_index),
        )
        return F.nullif(text, F.lit(NONE_TEXT))

    return (
        open_catalog(spark, catalog_dir)
        .read(FILES)
        .filter(F.col("status") == LIVE_CONNECTION)
        .withColumns(
            {
                "connection_type": F.lower(extract_connection_field(1)),
                "database_name": extract_connection_field(2),
            }
        )
        .groupBy("connection_type", "database_name")
        .agg(
            F.count("*").alias("files"),
            F.min("file_path").alias("first_path"),
            F.max("scan_started_at").alias("last_scanned_at"),
        )
    )


def stale_extracts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Find files whose catalog rows are stale because their latest scan did not succeed."""
    catalog = open_catalog(spark, catalog_dir)
    unsuccessful_files = catalog.read(FILES).filter(F.col("status") != SUCCESS)
    return (
        unsuccessful_files.join(rows_per_file(catalog.read), "file_id")
        .groupBy("file_id", "file_path", "status", "scan_started_at")
        .agg(
            F.sum("row_count").alias("child_rows"),
            F.sort_array(F.collect_list("table_name")).alias("child_tables"),
        )
    )
