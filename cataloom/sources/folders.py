"""List and open files on executors.

Spark's binary file source is unsuitable for a harvest: it skips empty files and names that
start with a dot or an underscore, rejects files over 2 GB, fails the job on a single unreadable file,
and holds the entire listing on the driver.
"""

from __future__ import annotations

import logging
import os
import re
import uuid
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from cataloom.operators.groups import union_all
from cataloom.operators.tasks import map_partitions
from cataloom.session import checkpoint
from cataloom.sources.filesystem import FileSystem
from cataloom.sources.parquet import literal_rows

log = logging.getLogger(__name__)

# Maximum number of folders a task lists per input folder. The rest are deferred to the next iteration.
FOLDERS_PER_VISIT = 100
FILES_PER_TASK = 500

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Storage:
    """Per-task file access with cached file system connections. Paths are never URL-decoded."""

    def __init__(self):
        self._connections = {}

    def open(self, path: str) -> pa.NativeFile:
        """Open a seekable input stream, so the file doesn't have to fit in memory."""
        filesystem, location = self._locate(path)
        return filesystem.open_input_file(location)

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Yield a stream to a hidden temp file, renamed to `path` on success, so tasks can safely fail or retry."""
        filesystem, location = self._locate(path)
        folder = location.rpartition("/")[0]
        filesystem.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        filesystem.move(temp_path, location)

    def children(self, path: str) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield a folder's direct children, or `path` itself if it is a file. Symlinks to folders are skipped."""
        filesystem, location = self._locate(path)
        file_info = filesystem.get_file_info(location)
        if file_info.is_file:
            yield path, file_info
            return
        for child in filesystem.get_file_info(
            fs.FileSelector(location, allow_not_found=True)
        ):
            if child.is_file or (
                child.type == fs.FileType.Directory and not os.path.islink(child.path)
            ):
                yield f"{path}/{child.base_name}", child

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        uri_match = re.fullmatch(r"(\w+)://([^/]*)(.*)", path, re.DOTALL)
        if not uri_match:
            return fs.LocalFileSystem(), path
        scheme, host, location = uri_match.groups()
        if (scheme, host) not in self._connections:
            uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
            self._connections[scheme, host] = fs.FileSystem.from_uri(uri)
        filesystem, base_path = self._connections[scheme, host]
        return filesystem, base_path.rstrip("/") + location


def absolute_path(spark: SparkSession, path: str) -> str:
    """Normalize an existing path to an absolute form that is consistent across tasks and runs."""
    filesystem = FileSystem(spark, path)
    if not filesystem.exists(path):
        raise FileNotFoundError(path)
    return filesystem.qualified(path).removeprefix("file:")


def list_files(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Return the `root`, `file_path` and `file_size_bytes` of every file at or under the absolute `roots`."""
    return search_folders(spark, roots)[0]


def search_folders(
    spark: SparkSession, roots: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the file listing (see `list_files`) and the subfolders skipped because of permission errors."""
    folders = literal_rows(spark, root=roots, file_path=roots)
    schema = "root string, file_path string, file_size_bytes bigint, kind string"
    listings = []
    while True:
        entries = checkpoint(map_partitions(folders, _walk_folders, schema))
        listings.append(entries)
        pending_count, forbidden_count, example_path = entries.selectExpr(
            "count_if(kind = 'folder')",
            "count_if(kind = 'forbidden')",
            "min(file_path) FILTER (WHERE kind = 'forbidden')",
        ).first()
        if forbidden_count:
            log.warning(
                "%d folder(s) may not be read, such as %s",
                forbidden_count,
                example_path,
            )
        if not pending_count:
            return tuple(
                union_all(listings).filter(f"kind = '{kind}'").drop("kind")
                for kind in ("file", "forbidden")
            )
        folders = repartition_paths(
            entries.filter("kind = 'folder'").select("root", "file_path")
        )


def repartition_paths(paths: DataFrame) -> DataFrame:
    """Repartition materialized paths based on row count, since each row is tiny but slow to process."""
    num_partitions = max(
        paths.sparkSession.sparkContext.defaultParallelism,
        paths.count() // FILES_PER_TASK,
    )
    return paths.repartition(num_partitions, "file_path")


def _walk_folders(folders: Iterator[tuple]) -> Iterator[tuple]:
    storage = Storage()
    for root, folder in folders:
        queue = deque([folder])
        for _ in range(FOLDERS_PER_VISIT):
            if not queue:
                break
            current_path = queue.popleft()
            try:
                for path, entry in storage.children(current_path):
                    if entry.is_file:
                        yield root, path, entry.size, "file"
                    else:
                        queue.append(path)
            except PermissionError:
                if current_path == root:
                    raise
                yield root, current_path, None, "forbidden"
        yield from ((root, path, None, "folder") for path in queue)
