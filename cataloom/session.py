"""Spark session configuration and shared storage for intermediate results."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cataloom.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A harvest runs dozens of stages. These settings speed up query planning and code generation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The streaming monitors never drop late rows, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}

# Local mode only. A cluster has its own defaults for all of these.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn1500m -XX:+UseTransparentHugePages "
        "-XX:MetaspaceSize=400m -XX:ReservedCodeCacheSize=512m"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for the jobs; `settings` overrides the defaults.

    The jobs also run on any other session.
    """
    builder = SparkSession.builder.appName("cataloom").config(map=SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if _is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if not checkpoint_dir:
        if not _is_local(sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cataloom-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/cataloom/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch path on shared storage and delete it on exit."""
    folder = new_scratch_path(spark, purpose)
    try:
        yield folder
    finally:
        FileSystem(spark, folder).remove(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
