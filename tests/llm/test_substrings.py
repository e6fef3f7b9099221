from collections import Counter

import numpy as np
import pytest

from cataloom.llm import repeats
from cataloom.llm.corpus import select_id_and_text
from cataloom.llm.repeats import find_repeated_hashes
from cataloom.llm.substrings import remove_spans, find_repeated_spans
from cataloom.llm.words import split_words, window_hashes
from tests.llm.corpora import (
    make_documents,
    make_edge_case_texts,
    with_null_and_duplicate_ids,
    words_of,
)
from tests.support import to_multiset


def brute_force_dedup(texts, width):
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, removed = words_of(texts[doc_id]), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        deduplicated[doc_id] = [
            word for position, word in enumerate(words) if position not in removed
        ]
    return deduplicated


@pytest.mark.parametrize("width", [20, 6, 2])
def test_substring_dedup_matches_brute_force(spark, width):
    texts = {3 * i - 100: text for i, text in enumerate(make_edge_case_texts(width))}
    docs = make_documents(spark, with_null_and_duplicate_ids(texts))
    cleaned = remove_spans(docs, find_repeated_spans(docs, width))
    assert cleaned.columns == docs.columns
    rows = cleaned.collect()
    assert len(rows) == len(texts)
    assert {row.doc_id: words_of(row.text) for row in rows} == brute_force_dedup(
        texts, width
    )


def test_merges_spans_and_preserves_remaining_whitespace(spark):
    docs = make_documents(
        spark,
        [
            (1, "a b c d e"),
            (2, "x\n\na b c d\ty  z\nc d e"),
            (3, " a b c\nnew\n"),
            (4, None),
            (5, "b c d"),
        ],
    )
    spans = find_repeated_spans(docs, 3)
    assert to_multiset(spans) == to_multiset(
        [(2, [(1, 5), (7, 10)]), (3, [(0, 3)]), (5, [(0, 3)])]
    )
    assert to_multiset(
        remove_spans(docs, spans).select("doc_id", "text")
    ) == to_multiset(
        [(1, "a b c d e"), (2, "x\ty  z"), (3, "new\n"), (4, None), (5, "")]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "too short")], [(1, " ".join(map(str, range(50))))]]
)
def test_corpus_without_repeats_is_unchanged(spark, rows):
    docs = make_documents(spark, rows)
    assert to_multiset(
        remove_spans(docs, find_repeated_spans(docs)).select("doc_id", "text")
    ) == to_multiset(rows)


@pytest.mark.parametrize("fan_out", [2, 3, 1000])
def test_reports_capped_count_for_every_occurrence_at_any_fan_out(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(repeats, "FAN_OUT", fan_out)
    texts = dict(enumerate(make_edge_case_texts(1, long_words=300)))
    counts = Counter(word for text in texts.values() for word in words_of(text))
    repeated_hashes = find_repeated_hashes(
        select_id_and_text(make_documents(spark, texts.items())),
        lambda t: window_hashes(split_words(t), 1),
        5,
    )
    actual = {
        (row.doc_id, position): count
        for row in repeated_hashes.collect()
        for position, count in zip(
            np.frombuffer(row.places, np.uint32), np.frombuffer(row.counts, np.uint32)
        )
    }
    assert actual == {
        (doc_id, position): min(counts[word], 5)
        for doc_id, text in texts.items()
        for position, word in enumerate(words_of(text))
        if counts[word] > 1
    }
