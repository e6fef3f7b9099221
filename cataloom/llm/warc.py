"""Write pages to WARC archives, and read archives of any size in parallel by verifying record boundaries.

A task that starts mid-file can't distinguish a record from a payload that looks like one, such as a
nested archive. Each task therefore only lists the candidate records in its split, along with the offset
of each one's successor. The actual records are those reachable from offset 0. Pointer jumping finds them
in a logarithmic number of rounds: first within each split, then across splits using joins.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.llm.corpus import materialize
from cataloom.llm.warc_records import (
    BLANK_LINE,
    GZIP_MAGIC,
    PLAIN_MAGIC,
    InvalidRecordError,
    read_record,
)
from cataloom.operators.groups import broadcast_if_small, lookup_join
from cataloom.operators.tasks import map_partitions, to_arrow_struct, to_tuples
from cataloom.session import scratch_folder
from cataloom.sources.filesystem import FileSystem
from cataloom.sources.folders import Storage, absolute_path, list_files

SPLIT_BYTES = 4 << 20
SPLITS_PER_TASK = 32
GZIP_LEVEL = 3

PAGE_ID = "Page-ID"
REFERRED_PAGE_ID = "Refers-To-Page-ID"

_BATCH_BYTES = 8 << 20
_RECORDS_SCHEMA = "file_path string, offset bigint, headers map<string, string>, payload binary, problem string"


def write_archives(
    pages: DataFrame,
    folder: str,
    gzipped: bool = True,
    revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new `folder`, one file per task.

    Payloads of at least `revisit_bytes` are deduplicated: the page with the smallest id is written as a
    response, and the others as revisit records that refer to it. Rows sharing that id are all responses,
    and null ids sort last. Null html is treated as empty, a null url becomes `about:blank`, and line
    breaks in a url are percent-encoded. Other columns are ignored. Empty input produces a folder
    with no archives.
    """
    spark = pages.sparkSession
    fs = FileSystem(spark, folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        r"replace(replace(coalesce(string(url), 'about:blank'), '\r', '%0D'), '\n', '%0A') AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).withColumn("digest", F.sha2("payload", 256))

    with scratch_folder(spark, "warc") as scratch:
        payload_groups = pages.filter(F.length("payload") >= revisit_bytes).groupBy(
            F.unhex("digest").alias("copy_of")
        )
        canonical_ids = payload_groups.agg(
            F.min("page_id").alias("first"), F.count("*").alias("copies")
        ).filter("copies > 1")
        canonical_ids = broadcast_if_small(
            materialize(canonical_ids.drop("copies"), "firsts", scratch)
        )
        pages = lookup_join(
            pages.withColumn("copy_of", F.unhex("digest")), canonical_ids, ["copy_of"]
        )
        records = pages.select(
            _serialize_record(captured_at or datetime.now(UTC)).alias("record")
        )
        output_path = fs.qualified(folder).removeprefix("file:")
        records.mapInArrow(
            partial(_write_file, folder=output_path, gzipped=gzipped),
            "file_path string",
        ).count()
    fs.create_text(f"{folder}/_SUCCESS", "")


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read every `.warc` and `.warc.gz` file at or below `path`, returning one row per record.

    The columns are `file_path`, `offset`, `record_type`, `url`, `headers` (keyed by lowercase name),
    `payload` (the content block without any HTTP header) and `problem`. At a file's first invalid
    record, a final row reports the offset and the error, and the rest of the file is skipped.
    """
    files = list_files(spark, [absolute_path(spark, path)])
    files = files.filter(
        r"file_path RLIKE r'(?i)\.warc(\.gz)?$' AND file_size_bytes > 0"
    )
    split_starts_expr = (
        f"explode(sequence(0, file_size_bytes - 1, {split_bytes})) AS start"
    )
    splits = files.selectExpr("file_path", "file_size_bytes", split_starts_expr)
    num_splits, max_split_index = splits.selectExpr(
        "count(*)", f"coalesce(max(start) div {split_bytes}, 0)"
    ).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_splits // SPLITS_PER_TASK
    )

    with scratch_folder(spark, "warc") as folder:
        scan_partition = partial(_candidate_pointers, split_bytes=split_bytes)
        pointers = materialize(
            map_partitions(
                splits.repartition(num_partitions),
                scan_partition,
                "file_path string, offset bigint, target bigint",
            ),
            "all",
            folder,
        )
        start_offsets = materialize(
            _resolve_split_starts(
                pointers, files, max_split_index.bit_length(), folder
            ),
            "warc_entries",
        )

    read_partition = partial(
        _read_splits, split_bytes=split_bytes, kind=to_arrow_struct(_RECORDS_SCHEMA)
    )
    return (
        start_offsets.repartition(num_partitions)
        .mapInArrow(read_partition, _RECORDS_SCHEMA)
        .selectExpr(
            "file_path",
            "offset",
            "headers['warc-type'] AS record_type",
            "headers['warc-target-uri'] AS url",
            "headers",
            "payload",
            "problem",
        )
    )


def _serialize_record(captured_at: datetime) -> Column:
    is_revisit = F.expr("first IS NOT NULL AND NOT page_id <=> first")

    def build_record_id(id_col: str) -> Column:
        hex_digest = F.md5(
            F.concat_ws(":", id_col, "digest", F.lit(captured_at.isoformat()))
        )
        return F.regexp_replace(
            hex_digest,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        )

    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.length("payload"),
    )
    block = F.concat(
        http_header.cast("binary"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("first")),
        PAGE_ID: F.col("page_id"),
        REFERRED_PAGE_ID: F.when(is_revisit, F.col("first")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    warc_header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    return F.concat(warc_header, F.lit(BLANK_LINE), block, F.lit(BLANK_LINE))


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, gzipped: bool
) -> Iterator[pa.RecordBatch]:
    records = (record.as_buffer() for batch in batches for record in batch["record"])
    first_record = next(records, None)
    if first_record is not None:
        path = f"{folder}/part-{TaskContext.get().partitionId():05d}.warc{'.gz' if gzipped else ''}"
        with Storage().create(path) as file:
            for record in chain([first_record], records):
                file.write(
                    gzip.compress(record, GZIP_LEVEL, mtime=0) if gzipped else record
                )
        yield pa.record_batch({"file_path": [path]})


def _is_gzipped(path: str) -> bool:
    return path.lower().endswith(".gz")


def _candidate_pointers(splits: Iterator[tuple], split_bytes: int) -> Iterator[tuple]:
    """Yield each candidate record's offset and the `target` offset where its successor chain enters a later split."""
    storage = Storage()
    for path, file_size, start in splits:
        magic = GZIP_MAGIC if _is_gzipped(path) else PLAIN_MAGIC
        successors = {}
        with io.BufferedReader(storage.open(path), split_bytes + len(magic)) as file:
            file.seek(start)
            for match in re.finditer(
                re.escape(magic), file.read(split_bytes + len(magic) - 1)
            ):
                offset = start + match.start()
                try:
                    successors[offset] = read_record(
                        file, offset, _is_gzipped(path), with_block=False
                    ).successor
                except InvalidRecordError:
                    continue
        offsets, targets = np.fromiter(successors, np.int64), np.fromiter(
            successors.values(), np.int64
        )
        while (can_advance := np.isin(targets, offsets)).any():
            targets[can_advance] = targets[
                np.searchsorted(offsets, targets[can_advance])
            ]
        exits_split = (targets >= start + split_bytes) & (targets < file_size)
        yield from (
            (path, *pointer)
            for pointer in zip(
                offsets[exits_split].tolist(), targets[exits_split].tolist()
            )
        )


def _resolve_split_starts(
    pointers: DataFrame, files: DataFrame, num_rounds: int, folder: str
) -> DataFrame:
    """Find the first actual record in each split. Each round doubles the pointer distance and the verified chain."""
    join_keys = ["file_path", "offset"]
    reachable = files.selectExpr("file_path", "0L AS offset", "file_size_bytes")
    candidate_starts = pointers.selectExpr("file_path", "target AS offset").union(
        reachable.select(*join_keys)
    )
    pointers = pointers.join(candidate_starts, join_keys, "semi")
    for step in range(num_rounds):
        pointers = materialize(pointers, f"pointers-{step}", folder)
        newly_reachable = reachable.join(pointers, join_keys).selectExpr(
            "file_path", "target AS offset", "file_size_bytes"
        )
        reachable = materialize(
            reachable.union(newly_reachable), f"reached-{step}", folder
        )
        next_hops = pointers.toDF("file_path", "target", "beyond")
        pointers = pointers.join(next_hops, ["file_path", "target"]).selectExpr(
            *join_keys, "beyond AS target"
        )
    return reachable


def _read_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int, kind: pa.StructType
) -> Iterator[pa.RecordBatch]:
    storage, rows, buffered_bytes = Storage(), [], 0
    for path, offset, file_size in to_tuples(batches):
        end = min(file_size, (offset // split_bytes + 1) * split_bytes)
        with io.BufferedReader(storage.open(path), split_bytes) as file:
            while offset < end:
                try:
                    headers, block, next_offset = read_record(
                        file, offset, _is_gzipped(path)
                    )
                except InvalidRecordError as error:
                    rows.append((path, offset, None, None, str(error)))
                    break
                is_http = (
                    headers.get("content-type", "")
                    .lower()
                    .startswith("application/http")
                )
                rows.append(
                    (
                        path,
                        offset,
                        headers,
                        block.partition(BLANK_LINE)[2] if is_http else block,
                        None,
                    )
                )
                offset, buffered_bytes = next_offset, buffered_bytes + len(
                    block
                ) + 100 * len(headers)
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, kind))
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, kind))
