"""Parquet table store with atomic multi-table commits.

Parquet has no transactions, so a commit writes new folders and then lists them in one small
manifest, `commits/<version>.json`. Readers use the latest manifest and never see uncommitted data
from a failed run. Nothing is overwritten, and a writer deletes only folders that it wrote.

Small tables are rewritten in full. Large tables keep their base folder and get a delta with the new
rows and the keys they replace, so harvest cost scales with the size of the change, not the catalog.
A folder is compacted only once later folders exceed it in total size, keeping the folder count logarithmic.
A table without a key is an append-only log: each append adds a folder and leaves existing rows untouched.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.operators.groups import lookup_join, union_all
from cataloom.session import run_in_parallel
from cataloom.sources.filesystem import FileSystem
from cataloom.sources.parquet import empty_table, has_table, read_table, table_path
from cataloom.tables import EXPORTED_TABLES, Table

REWRITE_BELOW_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class TableChange:
    """An upsert: `rows` replace all stored rows whose key is in `keys`, or the whole table if `keys` is None."""

    rows: DataFrame
    keys: DataFrame | None = None

    @classmethod
    def append(cls, rows: DataFrame) -> TableChange:
        return cls(rows, keys=rows.limit(0))


class TableStore:
    """A snapshot of the tables at `root` as of the latest commit. Assumes a single writer at a time.

    Until a table is first written, reads return the plain table of the same name in `seed_dir`, or no rows.
    """

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        self._written: dict[tuple[Table, str], int] = {}
        self.version = self._newest_version()
        if self.version:
            self._manifest = json.loads(
                self._files.read_text(self._manifest_path(self.version))
            )
        else:
            seed_path = seed_dir and FileSystem(spark, seed_dir).qualified(seed_dir)
            self._manifest = {"seed": seed_path, "tables": {}, "marks": {}}

    def mark(self, name: str, default: object = None):
        """Return a metadata value committed with the tables, such as a stream's progress."""
        return self._manifest["marks"].get(name, default)

    def read(self, table: Table) -> DataFrame:
        folders = self.folders(table)
        return self._merged(table, folders) if folders else self._read_seed(table)

    def folders(self, table: Table) -> list[str]:
        """Return the table's active folders relative to `root`, oldest first. Superseded folders are excluded."""
        return self._manifest["tables"].get(table.name, [])

    def commit(self, changes: Mapping[Table, TableChange], **marks: object) -> None:
        """Atomically commit `changes` and the `marks` metadata. Raises if a concurrent writer committed first."""
        version = self.version + 1
        folder = f"data/{version:08d}-{uuid.uuid4().hex[:8]}"
        table_folders = run_in_parallel(
            self.spark,
            *(partial(self._write, folder, *item) for item in changes.items()),
        )
        manifest = {
            "seed": self._manifest["seed"],
            "tables": self._manifest["tables"]
            | {table.name: paths for table, paths in zip(changes, table_folders)},
            "marks": self._manifest["marks"] | marks,
        }
        self._files.create_text(
            self._manifest_path(version), json.dumps(manifest, indent=1)
        )
        self.version, self._manifest = version, manifest
        owned_folders = [*self._written, *((table, folder) for table in changes)]
        self._written |= {
            (table, path): version
            for table, path in owned_folders
            if path in self.folders(table)
        }

    def expire(self, keep_versions: int = 1) -> None:
        """Delete folders written by this instance that the latest `keep_versions` versions no longer reference."""
        for (table, folder), last_referenced_version in list(self._written.items()):
            if last_referenced_version <= self.version - max(keep_versions, 1):
                for stored_table in (
                    (table, _replaced_keys_table(table)) if table.key else (table,)
                ):
                    self._files.remove(self._path(stored_table, folder))
                del self._written[table, folder]

    def stored_folders(self) -> Iterator[tuple[str, str, int, bool]]:
        """Yield (table name, path, size in bytes, is active) for each folder written by a commit.

        Folders of a commit that may still be in progress count as active.
        """
        for folder in self._files.names_in(f"{self.root}/data"):
            for name in self._files.names_in(f"{self.root}/data/{folder}"):
                if match := re.fullmatch(
                    r"(\d{8,})-[0-9a-f]{8}/(\w+?)(?:_replaced)?\.parquet",
                    f"{folder}/{name}",
                ):
                    is_referenced = f"data/{folder}" in self._manifest["tables"].get(
                        match[2], ()
                    )
                    path = f"{self.root}/data/{match[0]}"
                    yield match[2], path, self._files.size(path), is_referenced or int(
                        match[1]
                    ) > self.version

    def _write(self, folder: str, table: Table, change: TableChange) -> list[str]:
        """Write one table's change and return its new list of active folders."""
        df = change.rows.select(*table.columns)
        retained_folders = []
        if change.keys is not None and table.key is None:
            retained_folders = self.folders(table)
        elif change.keys is not None:
            keys = change.keys.select(table.key)
            retained_folders, folders_to_compact = self._split_folders(table)
            existing_df = (
                self._merged(table, folders_to_compact)
                if retained_folders
                else self.read(table)
            )
            df = lookup_join(existing_df, keys, [table.key], "anti").unionByName(df)
            if retained_folders:
                keys_table = _replaced_keys_table(table)
                all_keys = union_all(
                    [
                        keys,
                        *(
                            self._stored(keys_table, source)
                            for source in folders_to_compact
                        ),
                    ]
                )
                all_keys.distinct().write.parquet(self._path(keys_table, folder))
        df.write.parquet(self._path(table, folder))
        return [*retained_folders, folder]

    def _split_folders(self, table: Table) -> tuple[list[str], list[str]]:
        """Split the table's folders into those to retain and those to compact into the new commit."""
        folders = self.folders(table)
        sizes = [self._files.size(self._path(table, folder)) for folder in folders]
        for index, size in enumerate(sizes):
            if size < max(REWRITE_BELOW_BYTES, sum(sizes[index + 1 :])):
                return folders[:index], folders[index:]
        return folders, []

    def _merged(self, table: Table, folders: list[str]) -> DataFrame:
        """Merge the folders on read, dropping rows whose key is replaced by a later folder."""
        if len(folders) < 2:
            return (
                self._stored(table, folders[0])
                if folders
                else empty_table(self.spark, table)
            )
        if table.key is None:
            return self.spark.read.schema(table.schema).parquet(
                *(self._path(table, folder) for folder in folders)
            )

        def union_folders(source: Table, start: int) -> DataFrame:
            indexed = enumerate(folders[start:], start)
            return union_all(
                self._stored(source, folder).withColumn("turn", F.lit(i))
                for i, folder in indexed
            )

        replaced_keys = (
            union_folders(_replaced_keys_table(table), 1)
            .groupBy(table.key)
            .agg(F.max("turn").alias("replaced_at"))
        )
        df = lookup_join(union_folders(table, 0), replaced_keys, [table.key])
        return df.filter("turn >= coalesce(replaced_at, 0)").select(*table.columns)

    def _stored(self, table: Table, folder: str) -> DataFrame:
        return read_table(self.spark, f"{self.root}/{folder}", table)

    def _path(self, table: Table, folder: str) -> str:
        return table_path(f"{self.root}/{folder}", table.name)

    def _read_seed(self, table: Table) -> DataFrame:
        seed_path = self._manifest["seed"]
        if seed_path and (
            table in EXPORTED_TABLES or has_table(self.spark, seed_path, table)
        ):
            return read_table(self.spark, seed_path, table)
        return empty_table(self.spark, table)

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:08d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self._files.exists(self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _replaced_keys_table(table: Table) -> Table:
    return Table(f"{table.name}_replaced", (table.field(table.key),))


def open_catalog(spark: SparkSession, folder: str) -> TableStore:
    """Open the harvested catalog at `folder`, falling back to the plain Parquet tables stored there."""
    return TableStore(spark, folder, seed_dir=folder)
