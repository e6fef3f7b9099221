"""Identify the languages of a text, and the share of each, by mixture inference.

Each word is taken to come from one language, with a likelihood that is given by its hashed character
n-grams. Expectation-maximisation estimates a text's proportions. Languages then enter its set in
order of their proportion, for as long as each raises the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cataloom.llm.corpus import sanitize_text
from cataloom.llm.words import (
    NOT_PUNCTUATION,
    SLICE_BYTES,
    combine_hashes,
    limit_arrow_batch_size,
    lengths_to_offsets,
    map_text_slices,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
    split_words,
    text_slices,
)

UNDETERMINED = "und"

# Single letters have slots of their own, and longer n-grams share hashed ones. The model has one
# number per language and slot, so these bound it at 160 MB.
MAX_LANGUAGES = 200
LETTER_SLOTS = 1 << 16
HASH_BITS = 17
SLOTS = LETTER_SLOTS + (1 << HASH_BITS)

MAX_NGRAM_LENGTH = 4
EM_STEPS = 12

# The part of a language's n-grams that is drawn from all languages alike: names, loans and typos.
LOANWORD_RATE = 0.02

_RESULT_SCHEMA = "lang string, score double, proportions map<string, double>"


class LanguageModel(NamedTuple):
    """The learned `languages`, the log-probability of every n-gram slot in each, and which letters were seen."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    alphabet: np.ndarray

    def slice_bytes(self) -> int:
        """Inference holds a number per word and language, so more languages take less text at a time."""
        return SLICE_BYTES * 4 // max(len(self.languages), 4)


class _WordBags(NamedTuple):
    """The distinct words of some texts, side by side: a row of likelihoods per language, and their counts."""

    likelihoods: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def only(self, texts: np.ndarray) -> _WordBags:
        lengths = np.diff(self.offsets)[texts]
        words = concat_ranges(self.offsets[texts], lengths)
        return _WordBags(
            self.likelihoods[:, words], self.counts[words], lengths_to_offsets(lengths)
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values * self.counts, self.offsets[:-1], axis=-1)


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Count the n-grams of every `text` by its `lang`. Rows that lack either, or any letter, teach nothing."""
    rows = labelled.select(
        F.col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
    )
    rows = rows.filter(F.col("lang") != UNDETERMINED)
    if rows.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    limit_arrow_batch_size()
    partial_counts = rows.mapInArrow(
        _count_ngrams, "lang string, slot int, count double"
    )
    totals = (
        partial_counts.groupBy("lang", "slot")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = pc.unique(totals["lang"]).sort()
    counts = np.zeros((len(languages), SLOTS), np.float32)
    counts[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["slot"].to_numpy()
    ] = totals["count"].to_numpy()
    shares = counts / counts.sum(axis=1, keepdims=True)
    common = (shares.sum(axis=0) + 1 / SLOTS) / (len(languages) + 1)
    log_probabilities = np.log((1 - LOANWORD_RATE) * shares + LOANWORD_RATE * common)
    return LanguageModel(
        tuple(languages.to_pylist()),
        log_probabilities,
        counts[:, :LETTER_SLOTS].any(axis=0),
    )


def detect_language(
    text: str | Column, model: LanguageModel, penalty: float = 8.0
) -> Column:
    """A struct of a text's main `lang`, a `score` from 0 to 1, and the `proportions` of its words by language.

    A further language must raise the log-likelihood by `penalty` plus half the log of the word count.
    The score is the main language's proportion, times its posterior against the languages left out,
    times the share of the letters that training has seen; a text in an unknown script scores 0.
    Ties go to the first language in alphabetical order.

    Texts of any length are read whole. One that is null or has no letter is `und` with score 0 and no
    proportions, and so is every text if the model has learned no language.
    """
    return map_text_slices(
        text,
        lambda texts: infer_languages(texts, model, penalty),
        _RESULT_SCHEMA,
        model.slice_bytes(),
    )


def infer_languages(
    texts: pa.Array, model: LanguageModel, penalty: float = 8.0
) -> pa.StructArray:
    """`language_of` for a slice of texts inside a task."""
    proportions = np.zeros((len(texts), len(model.languages)))
    main = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        lettered, bags, familiar = _bags_of_words(texts, model)
        if len(lettered):
            alone = bags.totals(np.log(bags.likelihoods)).astype(float)
            chosen = _select_languages(bags, alone, penalty)
            best = chosen.argmax(axis=0)
            each = np.arange(len(lettered))
            rivals = np.where(
                chosen > 0, 0, np.exp(np.minimum(alone - alone[best, each], 0))
            ).sum(axis=0)
            proportions[lettered], main[lettered] = chosen.T, best
            scores[lettered] = chosen[best, each] / (1 + rivals) * familiar

    names = pa.array([*model.languages, UNDETERMINED])
    rows, languages = np.nonzero(proportions)
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
    mixtures = pa.MapArray.from_arrays(
        bounds, names.take(languages), proportions[rows, languages]
    )
    return pa.StructArray.from_arrays(
        [names.take(main), pa.array(scores), mixtures], ["lang", "score", "proportions"]
    )


def _extract_ngrams(vocabulary: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each letter and each end of a run of letters: its word, and the slots of the n-grams that end there."""
    points = np.frombuffer(
        " ".join(["", *vocabulary, ""]).casefold().encode("utf-32-le"), np.uint32
    )
    is_letter = np.strings.isalpha(points.view("<U1"))
    letters = (points * is_letter).astype(np.uint64)
    after_letter = np.roll(is_letter, 1)
    ends = np.flatnonzero(is_letter | after_letter)
    slots = [np.minimum(letters[ends].astype(np.intp), LETTER_SLOTS - 1)]
    grams = letters
    for length in range(2, MAX_NGRAM_LENGTH + 1):
        grams = combine_hashes(
            np.roll(grams, 1) * after_letter + np.uint64(length), letters
        )
        slots.append(
            (
                combine_hashes(grams[ends], np.uint64(0)) >> np.uint64(64 - HASH_BITS)
            ).astype(np.intp)
            + LETTER_SLOTS
        )
    return np.cumsum(points == ord(" "))[ends - 1] - 1, slots


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in text_slices(batches):
        for lang in pc.unique(batch["lang"]).to_pylist():
            words = split_words(
                batch["text"].filter(pc.equal(batch["lang"], lang)), NOT_PUNCTUATION
            )
            owners, slots = _extract_ngrams(words.vocabulary)
            uses = np.bincount(words.codes)[owners]
            totals[lang] = totals.get(lang, 0.0) + sum(
                np.bincount(slot, uses, SLOTS) for slot in slots
            )
    for lang, counts in totals.items():
        slots = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(slots)), "slot": slots, "count": counts[slots]}
        )


def _bags_of_words(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, _WordBags, np.ndarray]:
    """Which texts have letters, their bags, and their shares of familiar letters. A word's best likelihood is 1."""
    words = split_words(texts, NOT_PUNCTUATION)
    owners, slots = _extract_ngrams(words.vocabulary)
    size = len(words.vocabulary)
    # The n-grams of all lengths describe the same letters, so their evidence is averaged.
    logs = np.array(
        [
            np.bincount(owners, sum(row[slot] for slot in slots), size)
            for row in model.log_probabilities
        ]
    )
    likelihoods = np.exp(
        np.maximum((logs - logs.max(axis=0)) / MAX_NGRAM_LENGTH, -60)
    ).astype(np.float32)

    is_letter = slots[0] > 0
    letters, familiar = (
        np.bincount(owners, which, size)
        for which in (is_letter, is_letter & model.alphabet[slots[0]])
    )
    pairs = np.sort(
        (offsets_to_row_indices(words.offsets) << 32 | words.codes)[
            (letters > 0)[words.codes]
        ]
    )
    runs = find_run_offsets(pairs)
    text_of = pairs[runs[:-1]] >> 32
    word_of = pairs[runs[:-1]] & 0xFFFFFFFF
    offsets = find_run_offsets(text_of)
    bags = _WordBags(
        likelihoods.take(word_of, axis=1), np.diff(runs).astype(np.float32), offsets
    )
    return (
        text_of[offsets[:-1]],
        bags,
        bags.totals(familiar[word_of]) / bags.totals(letters[word_of]),
    )


def _fit_proportions(
    bags: _WordBags, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over the languages `allowed` for each text: proportions and log-likelihood."""
    lengths = np.diff(bags.offsets)
    proportions = (allowed / allowed.sum(axis=0)).astype(np.float32)
    for _ in range(EM_STEPS):
        joint = np.repeat(proportions, lengths, axis=1)
        joint *= bags.likelihoods
        mixed = joint.sum(axis=0)
        joint /= mixed
        expected = bags.totals(joint)
        proportions = expected / expected.sum(axis=0)
        # Vanishing shares would reach the subnormal floats, on which processors are very slow.
        proportions[proportions < 1e-8] = 0
    return proportions, bags.totals(np.log(mixed))


def _select_languages(bags: _WordBags, alone: np.ndarray, penalty: float) -> np.ndarray:
    """Each text's proportions over its best set of languages, given its log-likelihood in each one `alone`."""
    free, ceiling = _fit_proportions(bags, np.ones(alone.shape, bool))
    rank = np.argsort(np.argsort(-free, axis=0, kind="stable"), axis=0)
    price = penalty + np.log(bags.totals(np.float32(1))) / 2

    chosen = np.eye(len(alone))[:, alone.argmax(axis=0)]
    fit = alone.max(axis=0)
    growing = np.arange(len(fit))
    for size in range(2, len(alone) + 1):
        growing = growing[(ceiling - fit > price)[growing]]
        if not len(growing):
            break
        proportions, likelihood = _fit_proportions(
            bags.only(growing), rank[:, growing] < size
        )
        better = likelihood - fit[growing] > price[growing]
        growing = growing[better]
        chosen[:, growing], fit[growing] = proportions[:, better], likelihood[better]
    return chosen / chosen.sum(axis=0)
