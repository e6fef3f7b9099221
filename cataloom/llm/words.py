"""Tokenize batches of text into flat arrays, so that tasks avoid per-word Python loops."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cataloom.llm.corpus import sanitize_text

# Bytes of text a task processes at a time. Intermediate arrays use roughly 20x as much memory.
SLICE_BYTES = 4 << 20

# Lookup tables of word bytes: everything but ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
NOT_PUNCTUATION = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words. `codes[offsets[i]:offsets[i + 1]]` holds the `vocabulary` indices for text i."""

    vocabulary: list[str]
    codes: np.ndarray
    offsets: np.ndarray


def limit_arrow_batch_size() -> None:
    """Cap Arrow batches at `SLICE_BYTES` unless already configured, since each has several off-heap copies."""
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into row slices of about `max_bytes`, keeping each text intact."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows in batches holding about `max_bytes` of `text`."""
    yield from (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], max_bytes)
    )
    _release_memory()


def map_text_slices(
    text: str | Column,
    func: Callable[[pa.Array], pa.Array],
    kind: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of whole texts as an Arrow UDF with return type `kind`."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            pa.concat_arrays(
                [
                    func(texts[row_slice])
                    for row_slice in slice_by_bytes(texts, max_bytes)
                ]
            )
            for texts in batches
        )
        _release_memory()

    limit_arrow_batch_size()
    return F.arrow_udf(apply_to_slices, kind)(sanitize_text(text))


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks, and their allocators would retain it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def unpack(values: pa.Array, dtype: type | np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Flatten string or binary values into one `dtype` array plus row offsets. Null is treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return flat, (byte_offsets - byte_offsets[0]) // flat.itemsize


def pack(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a flat array into one binary value per row, which is opaque to Spark. Inverse of `unpack`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + lengths[i])` for every i."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def word_bounds(
    word_mask: np.ndarray, split_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets from a mask of word bytes, forcing boundaries at `split_offsets`."""
    is_boundary = np.ones(len(word_mask) + 1, bool)
    is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
    is_boundary[split_offsets] = True
    return (
        np.flatnonzero(word_mask & is_boundary[:-1]),
        np.flatnonzero(word_mask & is_boundary[1:]) + 1,
    )


def split_words(
    texts: pa.Array,
    word_bytes: np.ndarray = NOT_SPACE,
    ending: np.ndarray | None = None,
) -> Words:
    """Tokenize texts into runs of `word_bytes`. A byte flagged in `ending` starts a new word after an ASCII letter."""
    data, text_offsets = unpack(texts, np.uint8)
    word_mask = word_bytes[data]
    split_offsets = text_offsets
    if ending is not None:
        ending_offsets = np.flatnonzero(ending[data])
        split_offsets = np.append(
            split_offsets, ending_offsets[_LETTER[data[ending_offsets - 1]]]
        )
    starts, ends = word_bounds(word_mask, split_offsets)
    encoded = pack(
        data[word_mask], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    vocabulary = (
        encoded.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
    )
    return Words(
        vocabulary, encoded.indices.to_numpy(), np.searchsorted(starts, text_offsets)
    )


def hash_strings(strings: Iterable[str]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, strings)), np.uint64
    )


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence's hash with the hash of its next element."""
    mixed = hashes >> np.uint64(29)
    mixed ^= hashes
    mixed *= _HASH_MULTIPLIER
    mixed += next_hashes
    return mixed


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every sliding window of `width` words in each text, and the per-text offsets."""
    hashes = hash_strings(words.vocabulary)[words.codes]
    num_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:num_windows]
    for step in range(1, width):
        windows = combine_hashes(windows, hashes[step : step + num_windows])
    windows_per_text = np.maximum(np.diff(words.offsets) - width + 1, 0)
    return windows[
        concat_ranges(words.offsets[:-1], windows_per_text)
    ], lengths_to_offsets(windows_per_text)
