"""Run an extractor over many files, isolating failures per file.

Both operators return one row per file with its outcome in `scan`, followed by one row per
record with `extract_name`, `ordinal` and `cells`.
"""

from __future__ import annotations

import hashlib
import io
import traceback
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame

from cataloom.operators.tasks import (
    coalesce_batches,
    to_arrow_struct,
    to_batches,
    to_tuples,
)
from cataloom.sources.extractors import Extract, Extractor
from cataloom.sources.folders import Storage
from cataloom.tables import CELLS_TYPE

EXTRACTION_SCHEMA = f"""
    scan_id bigint,
    scan struct<
        file_path: string, file_size_bytes: bigint, file_hash: string, is_skipped: boolean,
        started_at: timestamp_ntz, finished_at: timestamp_ntz,
        error_kind: string, error_text: string, connection_type: string, database_name: string,
        table_names: array<string>, metadata: {CELLS_TYPE}, records: bigint
    >,
    extract_name string,
    ordinal int,
    cells {CELLS_TYPE}
"""


def extract_contents(contents: DataFrame, extractor: Extractor) -> DataFrame:
    """Extract files from rows of `scan_id`, `file_path` and binary `content`."""

    def extract_file(scan_metadata: dict, content: bytes | None) -> Extract:
        if content is None:
            raise OSError("the file could not be read")
        return extractor(io.BytesIO(content))

    return _extract(contents.select("scan_id", "file_path", "content"), extract_file)


def extract_files(files: DataFrame, extractor: Extractor) -> DataFrame:
    """Hash and extract files from rows of `scan_id`, `file_path` and `file_size_bytes`.

    Tasks stream files directly from storage, so their bytes never pass through Spark. A file whose
    hash matches the optional `loaded_hash` column is marked `is_skipped` and is not extracted.
    """
    storage = Storage()

    def extract_file(
        scan_metadata: dict, size_bytes: int, loaded_hash: str | None = None
    ) -> Extract:
        scan_metadata["file_size_bytes"] = size_bytes
        with storage.open(scan_metadata["file_path"]) as file:
            scan_metadata["file_hash"] = hashlib.file_digest(file, "sha256").hexdigest()
            scan_metadata["is_skipped"] = scan_metadata["file_hash"] == loaded_hash
            file.seek(0)
            return Extract() if scan_metadata["is_skipped"] else extractor(file)

    optional_columns = ["loaded_hash"] if "loaded_hash" in files.columns else []
    return _extract(
        files.select("scan_id", "file_path", "file_size_bytes", *optional_columns),
        extract_file,
    )


def _extract(files: DataFrame, extract_file: Callable[..., Extract]) -> DataFrame:
    """Call `extract_file` with each file's scan metadata, which it may update, and the columns after id and path."""
    schema = to_arrow_struct(EXTRACTION_SCHEMA)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for scan_id, path, *extra_args in to_tuples(batches):
            scan_metadata = {
                "file_path": path,
                "started_at": _utc_now(),
                "is_skipped": False,
            }
            try:
                # Convert eagerly so that a non-string value fails before any record is emitted.
                output_batches = _extract_to_batches(
                    scan_id,
                    scan_metadata,
                    extract_file(scan_metadata, *extra_args),
                    schema,
                )
            except Exception as error:
                message = f"{error}\n{traceback.format_exc()}".encode(
                    errors="replace"
                ).decode()
                output_batches = _extract_to_batches(
                    scan_id,
                    scan_metadata,
                    Extract(error_kind=type(error).__name__, error_text=message),
                    schema,
                )
            yield from output_batches

    return files.mapInArrow(
        lambda batches: coalesce_batches(extract_partition(batches)), EXTRACTION_SCHEMA
    )


def _extract_to_batches(
    scan_id: int, scan_metadata: dict, extract: Extract, kind: pa.StructType
) -> list[pa.RecordBatch]:
    records = (
        (scan_id, None, extract_name, ordinal, cells)
        for extract_name, frame in (extract.frames or {}).items()
        for ordinal, cells in enumerate(frame)
    )
    batches = list(to_batches(records, kind))
    scan_result = (
        scan_metadata
        | extract._asdict()
        | {"finished_at": _utc_now(), "records": sum(map(len, batches))}
    )
    return [*to_batches([(scan_id, scan_result, None, None, None)], kind), *batches]


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
