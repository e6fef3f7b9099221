"""A convolutional text classifier in NumPy: hashed word embeddings, filters of several widths and max pooling.

Based on the two-channel model in Kim, "Convolutional Neural Networks for Sentence Classification" (2014):
one channel is trained by backpropagation and the other is static. The static channel holds a count-based
target encoding, because max pooling only propagates gradients to words that already activate strongly.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cataloom.llm.words import (
    hash_strings,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

# A word's embedding concatenates the rows of three hash slots. Two hash the whole word, so a single collision
# with a predictive word is harmless. The third hashes its prefix, which its inflections share.
SLOT_BITS = 20
SLOTS_PER_WORD = 3
STEM_LETTERS = 5
COUNTED, LEARNED = CHANNELS = (0, 1)
WORD_EMBEDDING_DIM = SLOTS_PER_WORD * len(CHANNELS)

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

BATCH_SIZE = 32
LEARNING_RATE = 0.02
EMBEDDING_RATE = 0.005
WEIGHT_DECAY = 0.01

# A document gives a slot one vote per distinct word that hashes to it, up to MAX_VOTES. A label says little about
# any one word of a long document, so documents with more than VOTING_WORDS distinct words are down-weighted.
MAX_VOTES = 6
VOTING_WORDS = 100

# Z-score for the Wilson lower bound on a slot's proportion of positive votes.
WILSON_Z_SCORE = 3.0

# Number of words convolved per chunk, regardless of document length.
_CHUNK_SIZE = 1 << 16

# All filters are stored at the maximum width; this mask zeroes the unused weights of narrower filters.
_FILTER_MASK = (
    np.arange(MAX_FILTER_WIDTH * WORD_EMBEDDING_DIM)
    < WORD_EMBEDDING_DIM * np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)


class ConvNet(NamedTuple):
    """Model parameters. `output` holds the weights for the pooled activations, evidence density and bias term."""

    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray

    def logits(self, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each document's logit from the hash slots of all words and the document offsets."""
        return self.forward(self.embeddings.take(slots, axis=0), offsets)

    def forward(self, word_embeddings: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each document's logit from the embeddings of all words."""
        windows, padded_offsets, _ = _build_windows(word_embeddings, offsets)
        pooled = np.zeros((len(self.biases), len(offsets) - 1), np.float32)
        for start in range(0, len(windows), _CHUNK_SIZE):
            doc_slice = slice(
                np.searchsorted(padded_offsets, start, "right") - 1,
                np.searchsorted(padded_offsets[:-1], start + _CHUNK_SIZE),
            )
            conv_output = self.filters @ windows[start : start + _CHUNK_SIZE].copy().T
            chunk_max = np.maximum.reduceat(
                conv_output, np.maximum(padded_offsets[doc_slice] - start, 0), axis=1
            )
            pooled[:, doc_slice] = np.maximum(
                pooled[:, doc_slice], chunk_max + self.biases[:, None]
            )
        return _build_features(pooled.T, word_embeddings, offsets) @ self.output


def word_slots(words: list[str]) -> np.ndarray:
    word_hashes = hash_strings(words).view(np.uint32).reshape(-1, 2)
    stem_hashes = hash_strings(f"{word[:STEM_LETTERS]}-" for word in words).astype(
        np.uint32
    )
    return (np.column_stack([word_hashes, stem_hashes]) >> (32 - SLOT_BITS)).view(
        np.int32
    )


def train_convnet(
    slots: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int = 0,
) -> tuple[ConvNet, np.ndarray]:
    """Train for `steps` mini-batches, using Adam for the dense weights and SGD for the embeddings.

    Also returns each document's logit from leave-one-out counts, which approximates scoring an unseen document.
    """
    rng = np.random.default_rng(seed)
    base_rate = (labels.sum() + 0.1) / (len(labels) + 1)
    net = _init_network(base_rate, rng)
    if len(set(labels.tolist())) < 2:
        return net, np.full(len(labels), net.output[-1])
    net.embeddings[:, COUNTED], leave_one_out_evidence = _compute_count_evidence(
        slots, offsets, labels, base_rate
    )

    def embed_words(word_indices: np.ndarray | slice) -> np.ndarray:
        word_embeddings = net.embeddings.take(slots[word_indices], axis=0)
        word_embeddings[:, :, COUNTED] = leave_one_out_evidence[word_indices]
        return word_embeddings

    dense_params = net[1:]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in dense_params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        doc_indices = rng.integers(len(labels), size=BATCH_SIZE)
        lengths = offsets[doc_indices + 1] - offsets[doc_indices]
        batch_word_indices = concat_ranges(offsets[doc_indices], lengths)
        dense_grads, pooled_word_indices, word_grads = backpropagate(
            net,
            embed_words(batch_word_indices),
            lengths_to_offsets(lengths),
            labels[doc_indices],
        )

        lr_decay = 1 - (step - 1) / steps
        embedding_update = lr_decay * EMBEDDING_RATE * word_grads[:, :, LEARNED]
        np.subtract.at(
            net.embeddings[:, LEARNED],
            slots[batch_word_indices[pooled_word_indices]],
            embedding_update.astype(np.float32),
        )
        for weights, grad, first_moment, second_moment in zip(
            dense_params, dense_grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            adam_update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            weights -= lr_decay * LEARNING_RATE * (adam_update + WEIGHT_DECAY * weights)
    return net, net.forward(embed_words(slice(None)), offsets)


def backpropagate(
    net: ConvNet, word_embeddings: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple:
    """Compute gradients of the mean log loss.

    Returns the dense weight gradients, the indices of words selected by max pooling, and their embedding gradients.
    """
    windows, padded_offsets, word_indices = _build_windows(word_embeddings, offsets)
    conv_output = net.filters @ windows.copy().T
    max_indices = np.array(
        [
            start + conv_output[:, start:end].argmax(axis=1)
            for start, end in pairwise(padded_offsets)
        ]
    )
    pooled = np.maximum(
        conv_output[np.arange(len(net.biases)), max_indices] + net.biases, 0
    )
    features = _build_features(pooled, word_embeddings, offsets)

    logit_grads = (sigmoid(features @ net.output) - labels) / len(labels)
    conv_grads = logit_grads[:, None] * net.output[: len(net.biases)] * (pooled > 0)
    dense_grads = (
        np.einsum("tf,tfw->fw", conv_grads, windows[max_indices]) * _FILTER_MASK,
        conv_grads.sum(axis=0),
        logit_grads @ features,
    )
    pooled_word_indices = word_indices[
        max_indices[:, :, None] + np.arange(MAX_FILTER_WIDTH)
    ]
    word_grads = (conv_grads[:, :, None] * net.filters).reshape(
        *pooled_word_indices.shape, *word_embeddings.shape[1:]
    )
    return (
        dense_grads,
        pooled_word_indices[pooled_word_indices >= 0],
        word_grads[pooled_word_indices >= 0],
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _build_windows(
    word_embeddings: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sliding embedding windows, padded document offsets, and each position's word index (-1 for padding).

    Each document is zero-padded on both sides so that no window includes words from another document.
    """
    padded_offsets = offsets + np.arange(len(offsets)) * 2 * (MAX_FILTER_WIDTH - 1)
    word_indices = np.full(padded_offsets[-1] + MAX_FILTER_WIDTH - 1, -1)
    word_indices[
        concat_ranges(padded_offsets[:-1] + MAX_FILTER_WIDTH - 1, np.diff(offsets))
    ] = np.arange(len(word_embeddings))
    padded_embeddings = np.concatenate(
        [
            word_embeddings.reshape(-1, WORD_EMBEDDING_DIM),
            np.zeros((1, WORD_EMBEDDING_DIM), np.float32),
        ]
    ).take(word_indices, axis=0)
    return (
        sliding_window_view(
            padded_embeddings.ravel(), MAX_FILTER_WIDTH * WORD_EMBEDDING_DIM
        )[::WORD_EMBEDDING_DIM],
        padded_offsets,
        word_indices,
    )


def _build_features(
    pooled: np.ndarray, word_embeddings: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    # Long documents get high pooled activations by chance. Evidence density separates those from real signal.
    count_evidence = word_embeddings[:, :, COUNTED]
    doc_indices = offsets_to_row_indices(offsets)
    word_evidence = np.minimum(count_evidence[:, 0], count_evidence[:, 1])
    evidence_scores = word_evidence, np.maximum(word_evidence, count_evidence[:, 2])
    sum_squares = np.array(
        [np.bincount(doc_indices, scores**2, len(pooled)) for scores in evidence_scores]
    )
    return np.column_stack(
        [
            pooled,
            *np.sqrt(100 * sum_squares / (np.diff(offsets) + 50)),
            np.ones(len(pooled)),
        ]
    )


def _compute_count_evidence(
    slots: np.ndarray, offsets: np.ndarray, labels: np.ndarray, base_rate: float
) -> tuple:
    """Return positive-class evidence per slot, and per word with the word's own document left out.

    Training on the leave-one-out values prevents target leakage, which would make the network overfit to the counts.
    """
    doc_indices = offsets_to_row_indices(offsets)
    _, first_occurrences = np.unique(
        (doc_indices << SLOT_BITS | slots[:, 0]) << SLOT_BITS | slots[:, 1],
        return_index=True,
    )
    doc_weights = np.sqrt(
        VOTING_WORDS
        / np.maximum(
            np.bincount(doc_indices[first_occurrences], minlength=len(labels)),
            VOTING_WORDS,
        )
    )

    total_votes, positive_votes = np.zeros((2, 1 << SLOT_BITS), np.float32)
    own_doc_votes = np.empty(slots.shape, np.float32)
    for slot_column, vote_column in zip(slots.T, own_doc_votes.T):
        doc_slot_pairs, pair_indices = np.unique(
            doc_indices << SLOT_BITS | slot_column, return_inverse=True
        )
        pair_docs, pair_slots = np.divmod(doc_slot_pairs, 1 << SLOT_BITS)
        pair_votes = np.minimum(
            np.bincount(pair_indices[first_occurrences], minlength=len(doc_slot_pairs))
            * doc_weights[pair_docs],
            MAX_VOTES,
        )
        total_votes += np.bincount(pair_slots, pair_votes, len(total_votes))
        positive_votes += np.bincount(
            pair_slots, pair_votes * labels[pair_docs], len(total_votes)
        )
        vote_column[:] = pair_votes[pair_indices]

    slot_evidence = _wilson_evidence(positive_votes, total_votes, base_rate)
    is_positive = labels[doc_indices] > 0
    leave_one_out_evidence = [
        _wilson_evidence(
            positive_votes[slot_column] - vote_column * is_positive,
            total_votes[slot_column] - vote_column,
            base_rate,
        )
        for slot_column, vote_column in zip(slots.T, own_doc_votes.T)
    ]
    scale = 3 / max(slot_evidence.max(), 0.1)
    return scale * slot_evidence, scale * np.column_stack(leave_one_out_evidence)


def _wilson_evidence(
    positives: np.ndarray, totals: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the lower bound of the Wilson score interval minus the base rate, clipped at zero."""
    variance = np.maximum(positives * (totals - positives), 0) / np.maximum(totals, 1)
    lower_bound = (
        positives
        + WILSON_Z_SCORE**2 / 2
        - WILSON_Z_SCORE * np.sqrt(variance + WILSON_Z_SCORE**2 / 4)
    ) / (totals + WILSON_Z_SCORE**2)
    return np.maximum(lower_bound - np.float32(base_rate), 0)


def _init_network(base_rate: float, rng: np.random.Generator) -> ConvNet:
    """Initialize a network that predicts the base rate, with filters biased toward the count evidence channel."""
    filters = rng.normal(0, 0.1, _FILTER_MASK.shape)
    filters[:, COUNTED :: len(CHANNELS)] += 0.15
    biases = rng.uniform(-0.5, 0, len(filters))
    output = np.append(
        np.full(len(filters) + 2, 0.1), np.log(base_rate / (1 - base_rate))
    )
    embeddings = np.zeros((1 << SLOT_BITS, len(CHANNELS)), np.float32)
    return ConvNet(
        embeddings,
        (filters * _FILTER_MASK).astype(np.float32),
        biases.astype(np.float32),
        output,
    )
