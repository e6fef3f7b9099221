"""Helpers for reading input tables as streams and applying updates with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cataloom.session import checkpoint
from cataloom.sources.filesystem import FileSystem
from cataloom.sources.parquet import table_path
from cataloom.sources.store import TableStore
from cataloom.tables import Table


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: process available data and stop, or run indefinitely at an `interval` such as "1 minute"."""

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()

# A running stream retains superseded folders for this many commits so that in-flight reads can finish.
KEPT_VERSIONS = 120


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, pace: TriggerConfig
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    path = table_path(data_dir, table.name)
    if not FileSystem(spark, path).is_folder(path):
        # The file source requires a directory or a glob, so turn a single file's path into a glob that matches it.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(table.schema)
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    return reader.parquet(path)


def materialize_batch(batch: DataFrame) -> DataFrame:
    """Compute a stateful micro-batch once and coalesce it to avoid writing a small file per state partition."""
    return checkpoint(batch).coalesce(
        batch.sparkSession.sparkContext.defaultParallelism
    )


def run_foreach_batch(
    store: TableStore,
    updates: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    pace: TriggerConfig,
) -> None:
    """Call `process_batch` on each micro-batch of `updates`, resuming from the checkpoint in `store`.

    Spark can replay the last batch after a restart, so `process_batch` must be idempotent.
    """

    def process_and_expire(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id)
        store.expire(KEPT_VERSIONS)

    writer = updates.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.root}/progress"
    )
    configured_writer = (
        writer.trigger(processingTime=pace.interval)
        if pace.interval
        else writer.trigger(availableNow=True)
    )
    configured_writer.foreachBatch(process_and_expire).start().awaitTermination()
