"""The file registry: one row per path, maintained by upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.functions.text import file_name
from cataloom.operators.ids import new_id
from cataloom.operators.scans import SCAN_ORDER, is_registrable, get_latest_scans
from cataloom.tables import PENDING, SUCCESS, UNREGISTERED


def build_pending_entries(scans: DataFrame) -> DataFrame:
    """Build a Pending registry entry from the latest registrable scan of each path."""
    return get_latest_scans(
        scans.filter(is_registrable()), "file_size_bytes", "file_hash"
    ).select(
        file_name("file_path").alias("file_name"),
        "file_path",
        "file_size_bytes",
        "file_hash",
        F.col("started_at").alias("scan_started_at"),
        F.lit(None).cast("timestamp_ntz").alias("scan_finished_at"),
        F.lit(PENDING).alias("status"),
        F.lit(None).cast("string").alias("error_message"),
    )


def build_final_entries(outcomes: DataFrame) -> DataFrame:
    """Build the final registry entry for each path from its latest scan.

    `last_scan_id` is the latest scan and `loaded_scan_id` is the latest successful one, whose rows
    belong in the catalog: a failed rescan changes the status but not the content.
    """
    sort_key = F.struct(*SCAN_ORDER)
    entry = F.struct(
        F.col("scan_id").alias("last_scan_id"),
        "file_size_bytes",
        "file_hash",
        F.col("started_at").alias("scan_started_at"),
        F.col("finished_at").alias("scan_finished_at"),
        "status",
        F.coalesce("message", "explanation").alias("error_message"),
    )
    return (
        outcomes.filter(F.col("status") != UNREGISTERED)
        .groupBy("file_path")
        .agg(
            F.max_by(entry, sort_key).alias("entry"),
            F.max_by("scan_id", F.when(F.col("status") == SUCCESS, sort_key)).alias(
                "loaded_scan_id"
            ),
        )
        .select(
            file_name("file_path").alias("file_name"),
            "file_path",
            "entry.*",
            "loaded_scan_id",
        )
    )


def assign_file_ids(
    entries: DataFrame, registry: DataFrame, max_reserved_id: int = 0
) -> DataFrame:
    """Add `file_id` and `action`: existing paths are updated and keep their id, new paths are inserted.

    New ids are greater than both the registry's maximum id and `max_reserved_id`.
    """
    max_id = F.greatest(registry.agg(F.max("file_id")).scalar(), F.lit(max_reserved_id))
    return entries.join(
        registry.select("file_path", "file_id"), "file_path", "left"
    ).withColumns(
        {
            "action": F.when(F.isnull("file_id"), "inserted").otherwise("updated"),
            "file_id": F.coalesce("file_id", new_id("file_path", max_id)),
        }
    )


def upsert(registry: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert `entries` and return the full registry with each row's `action`: updated, inserted or kept."""
    unchanged = registry.join(entries, "file_path", "anti").withColumn(
        "action", F.lit("kept")
    )
    return assign_file_ids(entries, registry).unionByName(unchanged)


def compare_with_registry(
    latest_scans: DataFrame, registry: DataFrame, how: str
) -> DataFrame:
    """Join each path's latest scan to the registry and classify the `change` between the two.

    The change is unseen, new, changed, retry (same hash, but not loaded successfully) or unchanged.
    """
    stored = registry.selectExpr(
        "file_path", "file_id", "file_hash AS stored_hash", "status AS stored_status"
    )
    change_type = (
        F.when(F.isnull("file_hash"), "unseen")
        .when(F.isnull("file_id"), "new")
        .when(~F.col("file_hash").eqNullSafe(F.col("stored_hash")), "changed")
        .when(F.col("stored_status") != SUCCESS, "retry")
        .otherwise("unchanged")
    )
    return (
        latest_scans.join(stored, "file_path", how)
        .withColumn("change", change_type)
        .drop("stored_status")
    )
