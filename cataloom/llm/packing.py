"""Pack tokenised documents into training sequences by minimum bin slack.

Based on Gupta and Ho, "A New Heuristic Algorithm for the One-Dimensional Bin-Packing Problem" (1999), with
each bin seeded by the longest remaining piece. Pieces of equal length are interchangeable, so the search needs
only the length histogram, whose size is bounded by the capacity. Each combination is reused while enough
pieces remain. Spark then ranks the pieces of each length and joins them to the placement plan.
"""

from __future__ import annotations

import os
import string
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cataloom.llm.corpus import select_id_and_text, materialize
from cataloom.llm.words import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack,
    concat_ranges,
    split_words,
    text_slices,
    unpack,
)
from cataloom.operators.groups import broadcast_if_small
from cataloom.operators.ordering import with_row_number
from cataloom.session import scratch_folder

# Maximum number of token ids in a task's word cache before it is cleared (about 100 MB).
REMEMBERED_IDS = 10_000_000

_TOKEN_ID_DTYPE = np.dtype("<u4")
_WORDS_PER_BATCH = 1_000
_STRETCHES = 10_000
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "ranks",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder of {name}, or set TOKENIZER_DIR to it")
    return os.path.join(folder, name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Encode each text, append `end_id`, and split into pieces of `capacity` tokens; the last may be shorter.

    Returns `doc_id`, zero-based `piece`, `start`, `length`, and the `ids` as little-endian uint32. Set
    `by_word` for a tokenizer that drops whitespace and never merges a letter with the punctuation after it:
    each distinct word's encoding is then cached per task.

    Texts are never truncated, and a null or empty text produces only `end_id`. Every row produces its
    own pieces, including duplicate rows and rows with a null id. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    limit_arrow_batch_size()
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenize_partition = partial(
        _tokenize_batches,
        definition=definition,
        capacity=capacity,
        end_id=end_id,
        by_word=by_word,
    )
    return select_id_and_text(docs).mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, overwriting those columns if present.

    Sequences are numbered from 0, have no gaps and hold at most `capacity` tokens. Pieces of equal
    `length` are placed in order of `doc_id` and `piece`. Empty input produces an empty result.
    """
    spark = pieces.sparkSession
    with scratch_folder(spark, "packing") as folder:
        rows = pieces.drop("sequence_id", "offset").select(
            "length", "doc_id", "piece", F.struct("*").alias("row")
        )
        rows = materialize(rows, "pieces", folder)
        valid_length_or_zero = F.expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)")
        length_counts = Counter(
            dict(rows.groupBy(valid_length_or_zero).count().collect())
        )
        if length_counts[0]:
            raise ValueError(f"every length must be from 1 to {capacity}")
        placements = np.array(
            list(_plan_placements(length_counts, capacity)), np.int64
        ).reshape(-1, len(_PLACEMENT_COLUMNS))
        plan = spark.createDataFrame(
            pa.table(dict(zip(_PLACEMENT_COLUMNS, placements.T)))
        )
        # A common length has many placements. Add a rank bucket to the join key so a piece doesn't match them all.
        bucket_width = length_counts.total() // _STRETCHES + 1
        rank_buckets_expr = f"explode(sequence(first_rank div {bucket_width}, (first_rank + ranks - 1) div {bucket_width})) AS stretch"
        ranked = with_row_number(rows, ["length"], ["doc_id", "piece"], "rank")
        ranked = ranked.selectExpr("*", f"rank div {bucket_width} AS stretch")
        ranked = ranked.join(
            broadcast_if_small(plan.selectExpr("*", rank_buckets_expr)),
            ["length", "stretch"],
        )
        assigned = ranked.withColumn("turn", F.expr("rank - first_rank")).filter(
            "turn >= 0 AND turn < ranks"
        )
        sequence_id_expr = "first_sequence + turn div per_sequence AS sequence_id"
        return materialize(
            assigned.selectExpr(
                "row.*",
                sequence_id_expr,
                "first_offset + turn % per_sequence * length AS offset",
            ),
            "packed",
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids_expr = "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids"
    grouped = packed.groupBy("sequence_id").agg(pieces)
    return grouped.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def pack_bins(length_counts: Counter, capacity: int) -> Iterator[tuple[Counter, int]]:
    """Pack a histogram of piece lengths, yielding each combination of lengths and the number of bins that use it."""
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(length_counts)] = list(length_counts.values())
    while remaining_counts.any():
        longest = int(np.flatnonzero(remaining_counts)[-1])
        remaining_counts[longest] -= 1
        combination = _find_best_fill(remaining_counts, capacity - longest) + Counter(
            [longest]
        )
        remaining_counts[longest] += 1
        num_bins = min(
            int(remaining_counts[length]) // count
            for length, count in combination.items()
        )
        for length, count in combination.items():
            remaining_counts[length] -= num_bins * count
        yield combination, num_bins


def _find_best_fill(remaining_counts: np.ndarray, free_capacity: int) -> Counter:
    """Return the lengths with the largest sum up to `free_capacity`, trying long ones first to save short ones."""
    # Subset-sum bitset: bit s of `sums` is set if a subset of the lengths seen so far sums to s.
    sums = 1
    capacity_mask = (2 << free_capacity) - 1
    steps = []
    for length in np.flatnonzero(remaining_counts[: free_capacity + 1])[::-1].tolist():
        usable = min(int(remaining_counts[length]), free_capacity // length)
        count = 1
        while usable:
            steps.append((length, count, sums))
            sums |= sums << count * length & capacity_mask
            usable -= count
            count = min(2 * count, usable)
        if sums >> free_capacity:
            break
    selected = Counter()
    remaining_sum = sums.bit_length() - 1
    for length, count, previous_sums in reversed(steps):
        if not previous_sums >> remaining_sum & 1:
            selected[length] += count
            remaining_sum -= count * length
    return selected


def _plan_placements(
    length_counts: Counter, capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield rows mapping each length's rank ranges to runs of sequences with the same layout."""
    assigned_counts, next_sequence_id = Counter(), 0
    for combination, num_bins in pack_bins(length_counts, capacity):
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            yield length, assigned_counts[
                length
            ] + 1, num_bins * count, count, next_sequence_id, offset
            assigned_counts[length] += num_bins * count
            offset += count * length
        next_sequence_id += num_bins


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and each text's offsets into them."""
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts.to_pylist()
    )
    return unpack(
        pa.array(
            [
                np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ],
            pa.binary(),
        ),
        _TOKEN_ID_DTYPE,
    )


class _WordEncoder:
    """Encodes texts like `_encode_texts`, but caches word encodings and only runs the tokenizer on cache misses."""

    def __init__(self, tokenizer: Tokenizer):
        # Call overhead exceeds the cost of encoding a word, so batch words and end each with a separator token.
        tokenizer.add_special_tokens(["\n"])
        self.tokenizer = tokenizer
        reserved_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self.punctuation = np.isin(
            range(256),
            [ord(char) for char in string.punctuation if char not in reserved_chars],
        )
        self.forget()

    def forget(self) -> None:
        self.known, self.ids, self.bounds = (
            pa.array([], pa.string()),
            np.zeros(0, _TOKEN_ID_DTYPE),
            np.zeros(1, np.int64),
        )

    def learn(self, words: pa.Array) -> None:
        batch_texts = [
            "\n".join(batch) + "\n"
            for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_BATCH)
        ]
        ids, _ = _encode_texts(self.tokenizer, pa.array(batch_texts, pa.string()))
        ends = (
            len(self.ids) + np.flatnonzero(ids == self.tokenizer.token_to_id("\n")) + 1
        )
        self.known = pa.concat_arrays([self.known, words])
        self.ids, self.bounds = np.append(self.ids, ids), np.append(self.bounds, ends)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.ids) > REMEMBERED_IDS:
            self.forget()
        words = split_words(texts, ending=self.punctuation)
        vocabulary = pa.array(words.vocabulary, pa.string())
        vocabulary_indices = pc.index_in(self.known, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocabulary_indices.drop_null().to_numpy()] = np.flatnonzero(
            vocabulary_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.known) + np.arange(len(cache_misses))
        self.learn(vocabulary.take(cache_misses))

        starts = self.bounds[cache_indices]
        lengths = (self.bounds[cache_indices + 1] - starts - 1)[words.codes]
        return (
            self.ids[concat_ranges(starts[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    capacity: int,
    end_id: int,
    by_word: bool,
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default, since Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = _WordEncoder(tokenizer) if by_word else partial(_encode_texts, tokenizer)
    for batch in text_slices(batches):
        ids, offsets = encode(batch["text"])
        token_counts = np.diff(offsets) + 1
        piece_offsets = lengths_to_offsets(-(-token_counts // capacity))
        row_indices = offsets_to_row_indices(piece_offsets)
        piece_indices = np.arange(len(row_indices)) - piece_offsets[row_indices]
        lengths = np.minimum(
            token_counts[row_indices] - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": pack(
                    np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
                ),
            }
        )
