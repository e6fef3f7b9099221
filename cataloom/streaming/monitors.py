"""Streaming monitors for a running harvest.

Rows may be duplicated or out of order, and late data is never dropped, so there is no watermark. Each
job stores its table and checkpoint in `state_dir`; restarted from that directory, it reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.functions.ordinals import count_distinct_ordinals, ordinal_bitmap_bucket
from cataloom.operators.groups import lookup_join, union_all
from cataloom.operators.ordering import with_previous_value
from cataloom.operators.scans import (
    SCAN_ORDER,
    extract_scan_metadata,
    scan_id_range_filter,
    get_latest_scans,
    get_readable_scans,
)
from cataloom.session import checkpoint, new_scratch_path, scratch_folder
from cataloom.sources.parquet import write_table
from cataloom.sources.store import TableChange, TableStore, open_catalog
from cataloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    materialize_batch,
    run_foreach_batch,
    read_stream,
)
from cataloom.tables import (
    FILES,
    LIVE_CONNECTION_KIND,
    NO_MODEL_KIND,
    RECORDS,
    REPORT_PATTERN,
    SCANS,
    plain_table,
)

STATUS_COUNTS = plain_table(
    "status_counts",
    "slot",
    slot="struct<hour_start:timestamp_ntz,outcome:string>",
    scans="bigint",
    content_bytes="bigint",
    longest_micros="bigint",
)

ARRIVALS = plain_table(
    "arrivals",
    "scan_id",
    scan_id="bigint",
    file_path="string",
    extract_name="string",
    word="int",
    records="int",
    lowest="int",
    highest="int",
    last_emitted_at="timestamp_ntz",
)

MATCHES = plain_table(
    "record_matches",
    "scan_id",
    scan_id="bigint",
    state="string",
    file_path="string",
    records="bigint",
    frames="bigint",
    frames_with_gaps="bigint",
    last_emitted_at="timestamp_ntz",
)

OBSERVED_SCANS = plain_table(
    "sightings",
    None,
    scan_id="bigint",
    file_path="string",
    started_at="timestamp_ntz",
    file_hash="string",
)

CONTENT_CHANGES = plain_table(
    "content_changes",
    "scan_id",
    scan_id="bigint",
    file_path="string",
    started_at="timestamp_ntz",
    change="string",
    previous_hash="string",
    file_hash="string",
)


def stream_status_counts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    pattern: str = REPORT_PATTERN,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate scan count, total bytes and maximum parse time by hour and parser outcome.

    The outcome is unreadable, unfinished, parsed, live_connection, no_model or failed. Records are not
    validated here, so a parsed scan may still fail to load.
    """
    store = TableStore(spark, state_dir or new_scratch_path(spark, "status-counts"))
    outcome_sql = f"""
        CASE WHEN NOT is_readable THEN 'unreadable' WHEN finished_at IS NULL THEN 'unfinished'
             WHEN error_kind IS NULL THEN 'parsed'
             WHEN error_kind IN ('{LIVE_CONNECTION_KIND}', '{NO_MODEL_KIND}') THEN error_kind ELSE 'failed' END
    """
    counts = (
        extract_scan_metadata(read_stream(spark, data_dir, SCANS, pace), pattern)
        .selectExpr(
            "scan_id",
            # Avoid date_trunc: it converts through the session time zone and is affected by DST gaps.
            "timestampadd(HOUR, hour(started_at), CAST(date(started_at) AS timestamp_ntz)) AS hour_start",
            f"{outcome_sql} AS outcome",
            "coalesce(file_size_bytes, 0) AS bytes",
            "timestampdiff(MICROSECOND, started_at, finished_at) AS micros",
        )
        .dropDuplicates(["scan_id"])
        .groupBy(F.struct("hour_start", "outcome").alias("slot"))
        .agg(
            F.count("*").alias("scans"),
            F.sum("bytes").alias("content_bytes"),
            F.max("micros").alias("longest_micros"),
        )
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        updates = materialize_batch(batch)
        store.commit({STATUS_COUNTS: TableChange(updates, keys=updates)})

    run_foreach_batch(store, counts, process_batch, pace)
    return store.read(STATUS_COUNTS).selectExpr("slot.*", "* EXCEPT (slot)")


def stream_match_records(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Reconcile the scan and record streams, reporting each scan's match state and frames with gaps.

    `state` is matched, no_records or no_scan. A frame has gaps unless its ordinals are contiguous
    from 0. The streaming state holds one bit per record, which is enough to deduplicate the counts.
    """
    store = TableStore(spark, state_dir or new_scratch_path(spark, "record-matches"))
    scans = read_stream(spark, data_dir, SCANS, pace).select("scan_id", "file_path")
    records = read_stream(spark, data_dir, RECORDS, pace).select(
        "scan_id", "extract_name", "ordinal", "emitted_at"
    )
    bucket_stats = (
        union_all([scans, records])
        .groupBy("scan_id", "file_path", "extract_name", ordinal_bitmap_bucket())
        .agg(
            count_distinct_ordinals().alias("records"),
            F.min("ordinal").alias("lowest"),
            F.max("ordinal").alias("highest"),
            F.max("emitted_at").alias("last_emitted_at"),
        )
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        updates = materialize_batch(batch)
        scan_ids = updates.select("scan_id").distinct()
        existing = lookup_join(
            store.read(ARRIVALS).filter(scan_id_range_filter(updates)),
            scan_ids,
            ["scan_id"],
            "semi",
        )
        merged = lookup_join(
            existing, updates, ["scan_id", "extract_name", "word"], "anti"
        ).unionByName(updates)
        store.commit(
            {
                ARRIVALS: TableChange(merged, scan_ids),
                MATCHES: TableChange(_match_records_to_scans(merged), scan_ids),
            }
        )

    run_foreach_batch(store, bucket_stats, process_batch, pace)
    return store.read(MATCHES)


def _match_records_to_scans(bucket_stats: DataFrame) -> DataFrame:
    agg_exprs = F.sum("records").alias("records"), F.max("last_emitted_at").alias(
        "last_emitted_at"
    )
    frame_stats = bucket_stats.groupBy("scan_id", "file_path", "extract_name").agg(
        F.expr("min(lowest) != 0 OR max(highest) != sum(records) - 1 AS has_gaps"),
        *agg_exprs,
    )
    state_sql = "CASE WHEN file_path IS NULL THEN 'no_scan' WHEN frames = 0 THEN 'no_records' ELSE 'matched' END"
    return (
        frame_stats.groupBy("scan_id")
        .agg(
            F.max("file_path").alias("file_path"),
            F.count("extract_name").alias("frames"),
            F.count_if("has_gaps").alias("frames_with_gaps"),
            *agg_exprs,
        )
        .withColumn("state", F.expr(state_sql))
        .fillna(0, ["records"])
    )


def stream_content_changes(
    spark: SparkSession,
    data_dir: str,
    catalog_dir: str | None = None,
    state_dir: str | None = None,
    pattern: str = REPORT_PATTERN,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Emit an event for each scan of a new file, or of a file whose content changed since the previous scan.

    A path's first scan is compared with the registry. A late scan can change the next scan's event,
    so each path's events are recomputed starting from its earliest scan in the batch.
    """
    store = TableStore(spark, state_dir or new_scratch_path(spark, "content-changes"))
    registry = open_catalog(spark, catalog_dir or data_dir).read(FILES)
    scans = get_readable_scans(
        read_stream(spark, data_dir, SCANS, pace), pattern
    ).select(*OBSERVED_SCANS.columns)
    sort_key = F.struct(*SCAN_ORDER)

    def process_batch(batch: DataFrame, _: int) -> None:
        new_scans = checkpoint(batch)
        with scratch_folder(spark, "paths") as folder:
            # A written table has accurate size statistics, so Spark joins a small batch without shuffling the history.
            affected_paths = write_table(
                new_scans.groupBy("file_path").agg(F.min(sort_key).alias("since")),
                folder,
            )
            history = lookup_join(
                store.read(OBSERVED_SCANS), affected_paths, ["file_path"], "inner"
            )
            baseline = get_latest_scans(
                history.filter(sort_key < F.col("since")), "file_hash"
            )
            to_recompute = (
                history.filter(sort_key >= F.col("since"))
                .drop("since")
                .unionByName(new_scans)
                .distinct()
            )
            events = _detect_content_changes(
                to_recompute,
                baseline,
                registry.join(affected_paths, "file_path", "semi"),
            )
            store.commit(
                {
                    OBSERVED_SCANS: TableChange.append(new_scans),
                    CONTENT_CHANGES: TableChange(events, keys=to_recompute),
                }
            )

    run_foreach_batch(store, scans, process_batch, pace)
    return store.read(CONTENT_CHANGES)


def _detect_content_changes(
    scans: DataFrame, baseline: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return scans whose hash differs from the path's previous hash in `scans`, else `baseline`, else `registry`."""
    known_hashes = baseline.selectExpr("file_path", "file_hash AS preceding_hash").join(
        registry.selectExpr("file_path", "file_id", "file_hash AS stored_hash"),
        "file_path",
        "full",
    )
    lagged_scans = with_previous_value(
        scans, ["file_path"], SCAN_ORDER, "scanned_hash", "file_hash"
    )
    return (
        lookup_join(lagged_scans, known_hashes, ["file_path"])
        .selectExpr(
            "*",
            "coalesce(scanned_hash, preceding_hash, stored_hash) AS previous_hash",
            "if(coalesce(scanned_hash, preceding_hash) IS NULL AND file_id IS NULL, 'new', 'changed') AS change",
        )
        .filter("NOT previous_hash <=> file_hash")
    )
