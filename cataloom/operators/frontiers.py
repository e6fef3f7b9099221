"""Vectorized breadth-first search within a task. Nodes are integer-encoded, and many walks share one frontier array."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Batch sizes: start and edge rows encoded together, and walks run together, each weighted by its edge count.
ROWS_AT_ONCE = 50_000
STEPS_AT_ONCE = 1 << 23
# Maximum reached states decoded at a time. Decoded rows are much larger than their integer keys.
MAX_REACHED_PER_BATCH = 10_000
# Maximum visited and candidate state keys before a batch of several walks is split.
MAX_STATES_PER_BATCH = 1 << 18


def walk_shares(
    batches: Iterator[pa.RecordBatch],
    within: Sequence[str],
    origin: Sequence[str],
    marks: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Run BFS on a partition of starts and edges sorted by graph and `share`; see `traversal.find_reachable_nodes`."""
    for batch, group_ids in _align_batches_to_groups(batches, [*within, "share"]):
        endpoints = pa.concat_arrays([batch["node"], batch["next_node"]])
        node_ids = _dense_row_ids(pa.array(np.tile(group_ids, 2)), endpoints)
        encodings = [
            _dictionary_encode(pa.concat_arrays([batch["label"], batch["next_label"]])),
            *(_dictionary_encode(batch[mark]) for mark in marks),
        ]
        dictionaries = [
            endpoints.take(_representative_indices(node_ids)),
            *(dictionary for _, dictionary in encodings),
        ]
        (node, next_node), (label, next_label) = node_ids.reshape(2, -1), encodings[0][
            0
        ].reshape(2, -1)
        next_node = np.where(batch["next_node"].is_valid(), next_node, -1)

        is_start = batch["is_start"].to_numpy(zero_copy_only=False)
        source_keys = (node * len(dictionaries[1]) + label)[~is_start]
        edge_targets = np.array(
            [next_node, next_label, *(codes for codes, _ in encodings[1:])]
        )[:, ~is_start]
        sort_order = np.argsort(source_keys)
        source_keys = source_keys[sort_order]
        edge_targets = edge_targets[:, sort_order]

        start_rows = batch.filter(is_start)
        walk_ids = _dense_row_ids(
            pa.array(group_ids[is_start]), *start_rows.select(origin).columns
        )
        walk_keys = start_rows.select([*within, *origin]).take(
            _representative_indices(walk_ids)
        )
        start_states = np.array(
            [
                walk_ids,
                node[is_start],
                label[is_start],
                *(np.zeros_like(walk_ids) for _ in marks),
            ]
        )
        cardinalities = [len(dictionary) for dictionary in dictionaries]
        for first_walk, batch_states in _batch_walk_starts(
            start_states,
            np.bincount(group_ids)[
                group_ids[is_start][_representative_indices(walk_ids)]
            ],
            math.prod(cardinalities),
        ):
            for local_walk_ids, *state_codes, hops in _rebatch_states(
                _breadth_first_search(
                    batch_states, source_keys, edge_targets, cardinalities
                )
            ):
                columns = [
                    *walk_keys.take(local_walk_ids + first_walk).columns,
                    *(
                        dictionary.take(codes)
                        for dictionary, codes in zip(dictionaries, state_codes)
                    ),
                ]
                yield pa.record_batch(
                    [*columns, hops.astype(np.int32)],
                    [*within, *origin, "node", "label", *marks, "hops"],
                )
        # Arrow's allocator retains freed memory, and workers are reused across many batches and tasks.
        pa.default_memory_pool().release_unused()


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches that end on a group boundary, along with each row's group id."""
    buffer, new_row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        new_row_count += len(batch)
        if new_row_count >= ROWS_AT_ONCE:
            combined = pa.concat_batches(buffer)
            group_ids = _dense_row_ids(*combined.select(keys).columns)
            last_group_start = int(np.argmax(group_ids == group_ids[-1]))
            if last_group_start:
                yield combined[:last_group_start], group_ids[:last_group_start]
            buffer = [combined[last_group_start:]]
            new_row_count = 0
    if buffer:
        combined = pa.concat_batches(buffer)
        yield combined, _dense_row_ids(*combined.select(keys).columns)


def _dictionary_encode(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the column's integer codes and their dictionary. Code 0 is reserved for null."""
    encoded = column.dictionary_encode()
    codes = encoded.indices.fill_null(-1).to_numpy().astype(np.int64) + 1
    return codes, pa.concat_arrays([pa.nulls(1, column.type), encoded.dictionary])


def _dense_row_ids(*columns: pa.Array) -> np.ndarray:
    """Assign consecutive 0-based ids to the distinct combinations of column values."""
    ids = 0
    for codes, dictionary in map(_dictionary_encode, columns):
        ids = _dictionary_encode(pa.array(ids * len(dictionary) + codes))[0] - 1
    return ids


def _representative_indices(ids: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each id."""
    indices = np.zeros(ids.max(initial=-1) + 1, np.int64)
    indices[ids] = np.arange(len(ids))
    return indices


def _batch_walk_starts(
    states: np.ndarray, weights: np.ndarray, places: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Batch walks so that they fit in memory and their state keys fit in 63 bits.

    `places` is the number of possible states per walk. Yields each batch's first walk id and its
    start states, with walk ids relative to that first id.
    """
    states = states[:, np.argsort(states[0])]
    cumulative_weights = np.cumsum(weights)
    first_walk = 0
    while first_walk < len(weights):
        end_walk = min(
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[first_walk] + STEPS_AT_ONCE
                )
            ),
            first_walk + (1 << 62) // places,
        )
        batch_states = states[
            :, slice(*np.searchsorted(states[0], [first_walk, end_walk]))
        ].copy()
        batch_states[0] -= first_walk
        yield first_walk, batch_states
        first_walk = end_walk


def _rebatch_states(state_batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Split large frontiers and merge small ones into fixed-size batches. The last batch may be smaller."""
    buffer, buffered_count = [], 0
    for states in state_batches:
        buffer.append(states)
        buffered_count += states.shape[1]
        if buffered_count >= MAX_REACHED_PER_BATCH:
            *full_batches, remainder = np.hsplit(
                np.hstack(buffer),
                range(MAX_REACHED_PER_BATCH, buffered_count + 1, MAX_REACHED_PER_BATCH),
            )
            yield from full_batches
            buffer = [remainder]
            buffered_count = remainder.shape[1]
    if buffered_count:
        yield np.hstack(buffer)


def _breadth_first_search(
    start_states: np.ndarray,
    source_keys: np.ndarray,
    edge_targets: np.ndarray,
    cardinalities: list[int],
) -> Iterator[np.ndarray]:
    """Yield every reachable (walk, node, label, marks) state with its hop count, one state per array column.

    A walk traverses an edge once per label and set of marks, so graph size doesn't predict memory use.
    Outgoing edges are therefore counted before each hop, and half of the walks are deferred if there are too many.
    States are stored as sorted integer keys, which keeps each walk's states contiguous.
    """
    shape, states_per_walk, visited = (
        (start_states[0, -1] + 1, *cardinalities),
        math.prod(cardinalities),
        [],
    )
    frontier = _visit_new_states(np.ravel_multi_index(start_states, shape), visited)
    stack = [(0, frontier, *visited)]
    while stack:
        hops, frontier, *visited = stack.pop()
        range_ends, edge_offsets = _index_outgoing_edges(
            frontier, source_keys, cardinalities
        )
        first_walk, last_walk = frontier[[0, -1]] // states_per_walk
        if (
            first_walk < last_walk
            and range_ends[-1] + sum(map(len, visited)) > MAX_STATES_PER_BATCH
        ):
            for key_range in pairwise(
                np.array([first_walk, (first_walk + last_walk + 1) // 2, last_walk + 1])
                * states_per_walk
            ):
                chunks = (
                    keys[slice(*np.searchsorted(keys, key_range))]
                    for keys in (frontier, *visited)
                )
                stack.append((hops, *(chunk.copy() for chunk in chunks if chunk.size)))
            continue
        for keys in np.split(
            frontier, range(MAX_REACHED_PER_BATCH, len(frontier), MAX_REACHED_PER_BATCH)
        ):
            yield np.array([*np.unravel_index(keys, shape), np.full(len(keys), hops)])
        new_states = [
            _visit_new_states(keys, visited)
            for keys in _expand_frontier(
                frontier, range_ends, edge_offsets, edge_targets, shape
            )
        ]
        if any(map(len, new_states)):
            stack.append((hops + 1, np.sort(np.concatenate(new_states)), *visited))


def _index_outgoing_edges(
    frontier: np.ndarray, source_keys: np.ndarray, cardinalities: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate a frontier's outgoing edges, returning each state's range end and its offset into the edge arrays."""
    lookup_keys = (
        frontier // math.prod(cardinalities[2:]) % math.prod(cardinalities[:2])
    )
    has_label_match = np.searchsorted(
        source_keys, lookup_keys, "right"
    ) > np.searchsorted(source_keys, lookup_keys)
    lookup_keys = np.where(
        has_label_match, lookup_keys, lookup_keys - lookup_keys % cardinalities[1]
    )
    upper_bounds = np.searchsorted(source_keys, lookup_keys, "right")
    range_ends = np.cumsum(upper_bounds - np.searchsorted(source_keys, lookup_keys))
    return range_ends, upper_bounds - range_ends


def _expand_frontier(
    frontier: np.ndarray,
    range_ends: np.ndarray,
    edge_offsets: np.ndarray,
    edge_targets: np.ndarray,
    shape: tuple[int, ...],
) -> Iterator[np.ndarray]:
    """Yield batches of the state keys one hop from the frontier, without deduplicating them."""
    for batch_start in range(0, range_ends[-1], MAX_REACHED_PER_BATCH):
        transition_ids = np.arange(
            batch_start, min(batch_start + MAX_REACHED_PER_BATCH, range_ends[-1])
        )
        frontier_indices = np.searchsorted(range_ends, transition_ids, "right")
        targets = edge_targets[:, transition_ids + edge_offsets[frontier_indices]]
        walk_ids, _, label, *current_marks = np.unravel_index(
            frontier[frontier_indices], shape
        )
        next_marks = (
            np.where(current > 0, current, new)
            for current, new in zip(current_marks, targets[2:])
        )
        next_states = np.array(
            [
                walk_ids,
                targets[0],
                np.where(targets[1] > 0, targets[1], label),
                *next_marks,
            ]
        )
        yield np.ravel_multi_index(next_states[:, targets[0] >= 0], shape)


def _visit_new_states(keys: np.ndarray, visited: list[np.ndarray]) -> np.ndarray:
    """Add the unvisited state keys to `visited` and return them sorted and deduplicated."""
    keys = np.sort(keys)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    for visited_run in visited:
        keys = keys[
            visited_run.take(np.searchsorted(visited_run, keys), mode="clip") != keys
        ]
    # Keep sorted runs of doubling size so that a deep walk doesn't re-sort all visited states at every hop.
    merged_run = keys
    while visited and len(visited[-1]) <= 2 * len(merged_run):
        merged_run = np.sort(np.concatenate([visited.pop(), merged_run]))
    if merged_run.size:
        visited.append(merged_run)
    return keys
