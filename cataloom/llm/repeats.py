"""Count hashed n-grams across a corpus and report the repeated ones for each document.

There is one n-gram per word and most occur once, so one Spark row per n-gram would shuffle many times the
corpus size. Instead, n-grams are batched into binary packets and bucketed by hash for counting. Only the
repeated ones are shuffled back to their document. The number of buckets grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cataloom.llm.words import (
    combine_hashes,
    limit_arrow_batch_size,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack,
    concat_ranges,
    find_run_offsets,
    text_slices,
    unpack,
)

# About a million words.
TEXT_BYTES_PER_BUCKET = 6 << 20

# Maximum packets per slice. With more buckets than this, packets are split further in extra shuffle stages.
FAN_OUT = 1 << 15
RELAY_BUFFER_BYTES = 16 << 20

# Sentinel tag for an occurrence whose hash has already reached the count cap within its own slice.
_FREQUENT = 0

_PACKETS_SCHEMA = (
    "bucket bigint, onward binary, tags binary, doc_ids binary, places binary"
)

TextHasher = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def find_repeated_hashes(
    docs: DataFrame, hash_texts: TextHasher, enough: int
) -> DataFrame:
    """Return the positions (`places`) and `counts` of repeated hashes, as packed uint32, per `doc_id` that has any.

    `hash_texts` converts texts to flat hashes and offsets. Counts are capped at `enough`, so each slice
    sends at most that many occurrences of a hot hash to its bucket. Hashes are identified by their bucket
    and a 32-bit tag, so collisions inflate about one count in 4,000. Counts are never too low, and are
    the same for every occurrence of a hash.
    """
    limit_arrow_batch_size()
    text_bytes = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        text_bytes // TEXT_BYTES_PER_BUCKET,
    )
    # Number of target buckets covered by each packet in the first shuffle stage.
    span = next(FAN_OUT**hops for hops in range(64) if FAN_OUT ** (hops + 1) >= buckets)

    def count_repeats(parcels: pa.Table) -> pa.Table:
        tags, doc_ids, positions = _unpack_packets(parcels)
        order = _stable_argsort(tags)
        run_lengths = np.diff(find_run_offsets(tags[order]))
        counts = np.empty_like(tags)
        counts[order] = np.repeat(np.minimum(run_lengths, enough), run_lengths)
        counts[tags == _FREQUENT] = enough
        is_repeated = counts > 1
        return pa.table(
            _build_packets(
                _document_bucket(doc_ids[is_repeated], buckets),
                span,
                counts[is_repeated],
                doc_ids[is_repeated],
                positions[is_repeated],
            )
        )

    repeat_counts = _shuffle_packets(
        _emit_packets(docs, hash_texts, enough, buckets, span), span
    ).applyInArrow(count_repeats, _PACKETS_SCHEMA)
    return _shuffle_packets(repeat_counts, span).applyInArrow(
        _group_by_document, "doc_id bigint, places binary, counts binary"
    )


def _document_bucket(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    """Return the bucket in which each document's repeats are aggregated."""
    return (
        combine_hashes(doc_ids.view(np.uint64), np.uint64(0)) >> np.uint64(32)
    ) % np.uint64(buckets)


def _emit_packets(
    docs: DataFrame, hash_texts: TextHasher, enough: int, buckets: int, span: int
) -> DataFrame:
    """Build the initial packets, bucketing occurrences by hash, or by document once they exceed the count cap."""

    def emit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, offsets = hash_texts(batch["text"])
            row_indices = offsets_to_row_indices(offsets)
            doc_ids = batch["doc_id"].to_numpy()[row_indices]
            positions = np.arange(len(hashes)) - offsets[row_indices]
            target_buckets = (hashes >> np.uint64(32)) % np.uint64(buckets)
            tags = np.maximum(hashes.astype(np.uint32), 1)
            surplus = _surplus_indices(hashes, enough)
            target_buckets[surplus], tags[surplus] = (
                _document_bucket(doc_ids[surplus], buckets),
                _FREQUENT,
            )
            yield _build_packets(
                target_buckets, span, tags, doc_ids, positions.astype(np.uint32)
            )

    # Sort for determinism: which occurrences are surplus depends on row order, which a shuffle doesn't preserve.
    # After executor loss, some buckets read a task's first attempt and others its retry, so the outputs must match.
    return docs.sortWithinPartitions("doc_id").mapInArrow(
        emit_partition, _PACKETS_SCHEMA
    )


def _shuffle_packets(parcels: DataFrame, span: int) -> GroupedData:
    """Group packets by final bucket. Each stage merges packets by destination and splits them into narrower spans."""
    while span > 1:
        rebalanced = parcels.hint("rebalance", "bucket").sortWithinPartitions("bucket")
        parcels = rebalanced.mapInArrow(
            partial(_relay_packets, span=span), _PACKETS_SCHEMA
        )
        span = span // FAN_OUT
    return parcels.groupBy("bucket")


def _relay_packets(
    batches: Iterator[pa.RecordBatch], span: int
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffer = [first_batch]
        buffered_bytes = first_batch.nbytes
        while (
            buffered_bytes < RELAY_BUFFER_BYTES
            and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
        packets = pa.Table.from_batches(buffer)
        relative_buckets, offsets = unpack(
            packets["onward"].combine_chunks(), np.uint32
        )
        target_buckets = (
            np.repeat(packets["bucket"].to_numpy(), np.diff(offsets)) * span
            + relative_buckets
        )
        yield _build_packets(target_buckets, span // FAN_OUT, *_unpack_packets(packets))


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices for 32-bit keys. Sorting packed key-index pairs is much faster than a stable argsort."""
    indexed_keys = keys.astype(np.uint64) << np.uint64(32) | np.arange(
        len(keys), dtype=np.uint64
    )
    indexed_keys.sort()
    return indexed_keys.astype(np.uint32)


def _surplus_indices(hashes: np.ndarray, enough: int) -> np.ndarray:
    """Return the indices of all but the first `enough` occurrences of each hash."""
    order = np.argsort(hashes)
    run_offsets = find_run_offsets(hashes[order])
    long_runs = np.flatnonzero(np.diff(run_offsets) > enough)
    run_lengths = run_offsets[long_runs + 1] - run_offsets[long_runs]
    offsets = lengths_to_offsets(run_lengths)
    # The argsort above is unstable and its tie order depends on the CPU, so sort each long run by index.
    indices = np.sort(
        offsets_to_row_indices(offsets) << 32
        | order[concat_ranges(run_offsets[long_runs], run_lengths)]
    ).astype(np.uint32)
    return indices[concat_ranges(offsets[:-1] + enough, run_lengths - enough)]


def _build_packets(
    target_buckets: np.ndarray, span: int, *columns: np.ndarray
) -> pa.RecordBatch:
    """Build one packet per `span` target buckets, storing each entry's bucket within that span in `onward`."""
    order = _stable_argsort(target_buckets)
    buckets, relative_buckets = np.divmod(
        target_buckets[order].astype(np.uint32), np.uint32(span)
    )
    run_offsets = find_run_offsets(buckets)
    packed = [
        pack(relative_buckets, run_offsets * (span > 1)),
        *(pack(column[order], run_offsets) for column in columns),
    ]
    names = ["bucket", "onward", "tags", "doc_ids", "places"]
    return pa.record_batch(
        [pa.array(buckets[run_offsets[:-1]].astype(np.int64)), *packed], names=names
    )


def _unpack_packets(parcels: pa.Table) -> list[np.ndarray]:
    dtypes = {"tags": np.uint32, "doc_ids": np.int64, "places": np.uint32}
    return [
        unpack(parcels[name].combine_chunks(), dtype)[0]
        for name, dtype in dtypes.items()
    ]


def _group_by_document(parcels: pa.Table) -> pa.Table:
    counts, doc_ids, positions = _unpack_packets(parcels)
    order = np.lexsort((positions, doc_ids))
    run_offsets = find_run_offsets(doc_ids[order])
    packed = {
        "places": pack(positions[order], run_offsets),
        "counts": pack(counts[order], run_offsets),
    }
    return pa.table({"doc_id": doc_ids[order[run_offsets[:-1]]]} | packed)
