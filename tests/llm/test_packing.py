import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cataloom.llm import packing
from cataloom.llm.packing import (
    assemble_sequences,
    pack_bins,
    pack_pieces,
    tokenize_into_pieces,
    tokenizer_path,
)
from tests.llm.corpora import (
    make_documents,
    make_edge_case_texts,
    with_null_and_duplicate_ids,
)
from tests.support import to_multiset


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_preserve_token_ids(
    spark, configure, monkeypatch, name, by_word
):
    configure({"execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(packing, "REMEMBERED_IDS", 3000)
    monkeypatch.setattr(packing, "_STRETCHES", 200)
    edge_cases = [
        "it's <|endoftext|>ΟΔΟΣ é ́x y\x1c\x85z 🙂 12",
        "a " * 127,
        "a " * 128,
    ]
    rows = with_null_and_duplicate_ids(
        dict(enumerate(make_edge_case_texts(4) + edge_cases))
    )
    capacity = 128
    tokenizer, expected = Tokenizer.from_file(tokenizer_path(name)), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start // capacity, start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        ]

    packed = pack_pieces(
        tokenize_into_pieces(
            make_documents(spark, rows), tokenizer_path(name), capacity, 1, by_word
        ),
        capacity,
    )
    assert to_multiset(
        [(*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in packed.collect()]
    ) == to_multiset(expected)

    sequences = assemble_sequences(packed).collect()
    unpacked = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) <= capacity and sequence.offsets[0] == 0
        unpacked += zip(
            sequence.doc_ids,
            (piece.tolist() for piece in np.split(ids, sequence.offsets[1:])),
        )
    assert to_multiset(unpacked) == to_multiset(
        [(doc_id, ids) for doc_id, _, _, ids in expected]
    )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert len(sequences) <= 1.02 * sum(len(piece[3]) for piece in expected) / capacity


@pytest.fixture(scope="module")
def encoders():
    reference_tokenizer, word_tokenizer = (
        Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")) for _ in range(2)
    )
    return reference_tokenizer, packing._WordEncoder(word_tokenizer)


EDGE_CASE_FRAGMENTS = [
    *"aZs' \n.,|<1Σİ\u0301\u0338\xa0\x1c=",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=30
    ).map("".join)
)
def test_word_encoder_matches_reference_tokenizer(encoders, text):
    reference_tokenizer, word_encoder = encoders
    assert (
        word_encoder(pa.array([text]))[0].tolist()
        == reference_tokenizer.encode(text, add_special_tokens=False).ids
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=11))
def test_each_bin_contains_longest_remaining_piece_and_maximizes_fill(lengths):
    remaining = Counter(lengths)
    for combination, bin_count in pack_bins(Counter(lengths), 30):
        for _ in range(bin_count):
            *others, longest = sorted(remaining.elements())
            sums = {
                longest + sum(subset)
                for count in range(len(others) + 1)
                for subset in combinations(others, count)
            }
            assert combination <= remaining and combination[longest]
            assert sum(combination.elements()) == max(
                total for total in sums if total <= 30
            )
            remaining -= combination
    assert not remaining


def test_packing_plan_stays_small_for_billions_of_pieces():
    rng = random.Random(1)
    length_counts = Counter(
        {length: rng.randint(1, 10**10) // length for length in range(1, 1025)}
    )
    plan = list(pack_bins(length_counts, 1024))
    assert len(plan) < 4 * 1024
    assert (
        sum(bin_count for _, bin_count in plan)
        < 1.001 * sum(length * count for length, count in length_counts.items()) / 1024
    )


def test_packing_outperforms_best_fit_decreasing_and_preserves_other_columns(spark):
    rows = [
        (doc_id, 0, length, "own", "old")
        for doc_id, length in enumerate([5, 4, 3, 3, 3, 2])
    ]
    pieces = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, rank string, offset string"
    )
    assert to_multiset(
        pack_pieces(pieces, 10).select("doc_id", "rank", "sequence_id", "offset")
    ) == to_multiset(
        [
            (0, "own", 0, 0),
            (2, "own", 0, 5),
            (5, "own", 0, 8),
            (1, "own", 1, 0),
            (3, "own", 1, 4),
            (4, "own", 1, 7),
        ]
    )
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack_pieces(pieces, 4)


def test_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                make_documents(spark, []), tokenizer_path("word_bpe_49k.json"), 8, 1
            ),
            8,
        ).count()
        == 0
    )
