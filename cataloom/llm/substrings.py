"""Deduplicate substrings across a corpus by compacting its de Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1.

1. Drop edges that occur only once, reducing each document to walks over repeated edges.
2. A node branches unless every walk enters and leaves it through the same edges. Find branching nodes
   with an aggregation and split the walks there with a join. Each segment is a maximal non-branching
   path, regardless of length, so a single round compacts the graph.
3. Compute a digest of each segment's source words. A segment is removed only if identical words
   start earlier, so collisions between the short edge hashes can't cause false removals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.llm.corpus import (
    deduplicate_by_doc_id,
    select_id_and_text,
    materialize,
    sanitize_text,
)
from cataloom.llm.repeats import find_repeated_hashes
from cataloom.llm.words import (
    NOT_SPACE,
    combine_hashes,
    offsets_to_row_indices,
    find_run_offsets,
    split_words,
    text_slices,
    window_hashes,
    word_bounds,
)
from cataloom.operators.groups import BROADCAST_ROWS, lookup_join, with_group_totals
from cataloom.session import scratch_folder

_PATHS_SCHEMA = "doc_id bigint, start int, end int, digest binary"
_WALKS_SCHEMA = f"{_PATHS_SCHEMA}, text string"
_PATH_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "digest": pa.binary(),
    }
)
_WALK_TYPE = pa.struct([*_PATH_TYPE, pa.field("text", pa.string())])


def find_repeated_spans(docs: DataFrame, width: int = 20) -> DataFrame:
    """Return the word `spans` covered by `width`-word windows seen earlier, for each `doc_id` that has any.

    Words are split on ASCII whitespace and compared without normalization. An occurrence is earlier if
    it has a smaller `doc_id`, or a smaller offset in the same document. Spans are sorted, neither overlap
    nor touch, and are zero-based word ranges from `start` (inclusive) to `end` (exclusive).

    Texts are never truncated; null or short texts have no windows. Null and duplicate ids are handled
    by `deduplicate_by_doc_id`. Other columns are ignored, and empty input produces empty output.
    """
    if width < 2:
        raise ValueError("a window needs at least two words")
    docs = deduplicate_by_doc_id(select_id_and_text(docs))
    with scratch_folder(docs.sparkSession, "substrings") as folder:
        edges = find_repeated_hashes(
            docs, lambda texts: window_hashes(split_words(texts), width), enough=2
        )
        docs_with_edges = docs.join(
            materialize(edges.drop("counts"), "edges", folder), "doc_id"
        )
        walks = materialize(
            docs_with_edges.mapInArrow(
                partial(_extract_walks, width=width), _WALKS_SCHEMA
            ),
            "walks",
            folder,
        )
        # Identical walks add nothing to the graph, so handle exact duplicates of a text or passage here.
        walks = _flag_first_occurrence(walks).withColumn(
            "text", F.expr("if(is_first, text, NULL)")
        )
        walks = materialize(walks.drop("digest"), "first_walks", folder)

        unique_walks = walks.filter("is_first")
        walks_with_branches = unique_walks.join(
            materialize(_find_branch_points(unique_walks, width), "cuts", folder),
            ["doc_id", "start"],
            "left",
        )
        paths = _flag_first_occurrence(
            materialize(
                walks_with_branches.mapInArrow(
                    partial(_split_walks, width=width), _PATHS_SCHEMA
                ),
                "paths",
                folder,
            )
        )
        return materialize(
            _merged(
                walks.unionByName(paths, allowMissingColumns=True).filter(
                    "NOT is_first"
                )
            ),
            "spans",
        )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id` and remove the word ranges in `spans` from `text`, keeping all columns.

    Whitespace before a span is removed with it, so the remaining text keeps its line structure.
    Texts without spans are unchanged.
    """
    if spans.select(F.explode("spans")).count() <= BROADCAST_ROWS:
        spans = F.broadcast(spans)
    docs_with_spans = (
        deduplicate_by_doc_id(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(spans, "doc_id", "left")
    )
    has_spans = F.col("spans").isNotNull()
    # Mark as nondeterministic so Spark doesn't inline the UDF into later text filters and start a second worker.
    remove_ranges_udf = F.arrow_udf(_remove_word_ranges, "string").asNondeterministic()
    cleaned_text = remove_ranges_udf(
        F.when(has_spans, sanitize_text("row.text")), "spans.start", "spans.end"
    )
    text = F.when(has_spans, cleaned_text).otherwise(F.col("row.text"))
    return docs_with_spans.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")


def _extract_walks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each maximal run of repeated edges with its text and digest."""
    for batch in text_slices(batches):
        rows = []
        for doc_id, text, packed_positions in zip(
            *(batch[name].to_pylist() for name in ("doc_id", "text", "places"))
        ):
            words = text.encode().split()
            positions = np.frombuffer(packed_positions, np.uint32)
            for run_start, run_end in pairwise(
                find_run_offsets(positions - np.arange(len(positions)))
            ):
                start = int(positions[run_start])
                end = int(positions[run_end - 1]) + width
                walk = b" ".join(words[start:end])
                rows.append((doc_id, start, end, hashlib.sha256(walk).digest(), walk))
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _WALK_TYPE))


def _emit_node_visits(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each node of each walk with `way`, a hash of its predecessor and successor (0 where missing)."""
    for batch in text_slices(batches):
        nodes, offsets = window_hashes(split_words(batch["text"]), width - 1)
        predecessors = np.roll(nodes, 1)
        successors = np.roll(nodes, -1)
        predecessors[offsets[:-1]] = successors[offsets[1:] - 1] = 0
        walk_indices = offsets_to_row_indices(offsets)
        yield pa.record_batch(
            {
                "node": nodes.view(np.int64),
                "way": combine_hashes(predecessors, successors).view(np.int64),
                "doc_id": batch["doc_id"].to_numpy()[walk_indices],
                "start": batch["start"].to_numpy()[walk_indices],
                "step": (np.arange(len(nodes)) - offsets[walk_indices]).astype(
                    np.int32
                ),
            }
        )


def _find_branch_points(walks: DataFrame, width: int) -> DataFrame:
    """Return the positions of the branching nodes within each walk."""
    schema = "node bigint, way bigint, doc_id bigint, start int, step int"
    visits = walks.select("doc_id", "start", "text").mapInArrow(
        partial(_emit_node_visits, width=width), schema
    )
    branch_nodes = (
        visits.groupBy("node")
        .agg(F.expr("min(way) < max(way) AS branches"))
        .filter("branches")
    )
    branch_points = lookup_join(visits, branch_nodes.select("node"), ["node"], "semi")
    return branch_points.groupBy("doc_id", "start").agg(
        F.collect_list("step").alias("cuts")
    )


def _split_walks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Split walks at their branch points and yield each segment with a digest of its words."""
    for batch in text_slices(batches):
        rows = []
        for doc_id, start, text, branch_points in zip(
            *(batch[name].to_pylist() for name in ("doc_id", "start", "text", "cuts"))
        ):
            words = text.encode().split()
            for first_node, last_node in pairwise(
                sorted({0, *(branch_points or ()), len(words) - width + 1})
            ):
                end = last_node + width - 1
                rows.append(
                    (
                        doc_id,
                        start + first_node,
                        start + end,
                        hashlib.sha256(b" ".join(words[first_node:end])).digest(),
                    )
                )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _PATH_TYPE))


def _flag_first_occurrence(passages: DataFrame) -> DataFrame:
    """Add an `is_first` flag marking the earliest occurrence of each distinct passage."""
    with_earliest = with_group_totals(
        passages, ["digest"], F.min(F.struct("doc_id", "start")).alias("earliest")
    )
    return with_earliest.withColumn(
        "is_first", F.expr("struct(doc_id, start) = earliest")
    ).drop("earliest")


def _merged(passages: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent passages into a sorted array of spans per document."""
    window_prefix = (
        "PARTITION BY doc_id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    flagged = passages.selectExpr(
        "doc_id",
        "start",
        "end",
        f"coalesce(start > max(end) OVER ({window_prefix} 1 PRECEDING), true) AS opens",
    )
    numbered = flagged.withColumn(
        "span", F.expr(f"count_if(opens) OVER ({window_prefix} CURRENT ROW)")
    )
    spans = numbered.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _remove_word_ranges(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    cleaned_texts = [None] * len(texts)
    for row in np.flatnonzero(starts.is_valid()):
        text = texts[row].as_buffer().to_pybytes()
        word_starts, word_ends = word_bounds(
            NOT_SPACE[np.frombuffer(text, np.uint8)], np.array([0])
        )
        segments, cursor = [], 0
        for start, end in zip(starts[row].as_py(), ends[row].as_py()):
            if start:
                segments.append(text[cursor : word_ends[start - 1]])
                cursor = word_ends[end - 1]
            else:
                cursor = word_starts[end] if end < len(word_starts) else len(text)
        cleaned_texts[row] = b"".join([*segments, text[cursor:]])
    return pa.array(cleaned_texts, pa.string())
