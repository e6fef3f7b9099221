"""Prefix filtering with token combinations: any two similar sets are guaranteed to share a signature.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (SIGMOD 2016). Tokens are ordered
by frequency class. A rare token is a signature by itself. A frequent token would produce false-positive
candidates, so it is only indexed in combination with others of its class, and the prefix is extended to
compensate. Combinations are formed within small hash groups, which keeps their number linear.
"""

from __future__ import annotations

import numpy as np

from cataloom.llm.words import combine_hashes, concat_ranges, find_run_offsets

# Minimum document frequencies for indexing a token singly, in pairs, or in triples. Rarer tokens aren't indexed.
CLASS_COUNTS = (2, 8, 32)


def assign_arities(doc_frequencies: np.ndarray) -> np.ndarray:
    """Return each token's arity (tokens per combination), or 0 for a token unique to one document."""
    return np.searchsorted(CLASS_COUNTS, doc_frequencies, side="right")


def min_overlap(set_size: int, percent: int) -> int:
    """Return the minimum number of tokens shared with any similar set, which is also that set's minimum size."""
    return -(-set_size * percent // 100)


def prefix_signatures(
    tokens: np.ndarray, arities: np.ndarray, set_size: int, percent: int
) -> np.ndarray:
    """Return signatures for a set of `set_size` tokens. `tokens` is sorted and omits those unique to the document.

    Two sets must use the same token grouping, and larger sets need more groups. A pair is therefore
    matched at its smaller size rounded down to a power of two, and each set emits signatures for every
    power at which it could be matched.
    """
    coverage = len(tokens) - min_overlap(set_size, percent) + 1
    powers = range(
        min_overlap(set_size, percent).bit_length() - 1, set_size.bit_length()
    )
    return np.concatenate(
        [
            _prefix_combinations(tokens, arities, coverage, power, percent)
            for power in powers
        ]
    )


def _prefix_combinations(
    tokens: np.ndarray, arities: np.ndarray, coverage: int, power: int, percent: int
) -> np.ndarray:
    """Hash the combinations of the shortest prefix that needs `coverage` token removals to eliminate them all."""
    # The first k - 1 tokens in a group of arity k add no coverage. This group count leaves enough tokens that do.
    num_groups = (min_overlap(1 << power, percent) - 1) // sum(range(len(CLASS_COUNTS)))
    group_ids = arities * max(num_groups, 1) + (
        tokens % np.uint64(max(num_groups, 1))
    ).astype(np.int64)
    order = np.argsort(group_ids, kind="stable")
    tokens = tokens[order]
    arities = arities[order] if num_groups else np.ones_like(arities)

    group_offsets = find_run_offsets(group_ids[order])
    group_sizes = np.diff(group_offsets)
    adds_coverage = (
        np.arange(len(tokens)) - np.repeat(group_offsets[:-1], group_sizes)
        >= arities - 1
    )
    prefix_length = np.flatnonzero(adds_coverage)[coverage - 1] + 1
    group_ends = np.minimum(np.repeat(group_offsets[1:], group_sizes), prefix_length)

    signatures = []
    last_indices = np.arange(prefix_length)
    partial_hashes = combine_hashes(tokens[:prefix_length], np.uint64(power))
    for arity in range(1, arities[prefix_length - 1] + 1):
        is_complete = arities[last_indices] == arity
        signatures.append(partial_hashes[is_complete])
        last_indices = last_indices[~is_complete]
        partial_hashes = partial_hashes[~is_complete]
        extension_counts = group_ends[last_indices] - last_indices - 1
        last_indices = concat_ranges(last_indices + 1, extension_counts)
        partial_hashes = combine_hashes(
            np.repeat(partial_hashes, extension_counts), tokens[last_indices]
        )
    return np.concatenate(signatures)
