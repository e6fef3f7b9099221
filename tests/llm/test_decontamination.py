import random
import re
from collections import defaultdict

import pytest

from cataloom.llm.decontamination import contamination
from tests.llm.corpora import (
    ascii_lower,
    make_documents,
    make_edge_case_texts,
    uses_python,
    with_colliding_columns,
    with_null_and_duplicate_ids,
)
from tests.support import to_multiset


def make_benchmark(spark, rows):
    return with_colliding_columns(
        make_documents(spark, rows).selectExpr("doc_id AS item_id", "text")
    )


def split_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(texts, items, width=13):
    windows = defaultdict(set)
    for item_id, text in items:
        words = split_terms(text)
        for start in range(max(len(words) - width + 1, 1) if words else 0):
            windows[tuple(words[start : start + width])].add(item_id)
    for doc_id, text in texts.items():
        words = split_terms(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in {len(window) for window in windows}:
            for start in range(len(words) - length + 1):
                if item_ids := windows.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


@pytest.mark.parametrize("lengths", [range(13, 40), range(1, 16)])
def test_contamination_matches_brute_force(spark, lengths):
    rng = random.Random(5)
    texts = dict(enumerate(make_edge_case_texts(5)))
    sources = [
        split_terms(text) for text in texts.values() if len(split_terms(text)) > 45
    ]
    items = [
        (900, None),
        (901, "?!"),
        (902, "ha " * 30),
        (None, " ".join(sources[0][:14])),
    ]
    for item_id, length in enumerate([*lengths] * 2):
        words = rng.choice(sources)
        start = rng.choice([0, len(words) - length, rng.randrange(len(words) - length)])
        quote = words[start : start + length]
        if length > 20:
            quote[rng.choice([12, 13])] = "changed"
        items.append(
            (item_id, rng.choice([" ", ", ", "_", "\x00\x7f"]).join(quote).upper())
        )
    items += items[4:8]
    actual = contamination(
        make_documents(spark, with_null_and_duplicate_ids(texts)),
        make_benchmark(spark, items),
    )
    assert to_multiset(actual) == to_multiset(
        list(brute_force_contamination(texts, items))
    )


def test_five_percent_threshold_and_ascii_only_case_folding(spark):
    quote = " ".join(f"w{i}" for i in range(13))
    rows = [
        (1, quote + " x" * 247),
        (2, quote + " x" * 248),
        (3, quote[3:]),
        (4, "Ärger DA"),
        (5, "ärger da"),
    ]
    assert to_multiset(
        contamination(
            make_documents(spark, rows),
            make_benchmark(spark, [(7, quote), (8, "Ärger da")]),
        )
    ) == to_multiset(
        [
            (1, 260, 13, [7], True),
            (2, 261, 13, [7], False),
            (3, 12, 0, [], False),
            (4, 2, 2, [8], True),
            (5, 2, 0, [], False),
        ]
    )


def test_empty_tables(spark):
    assert (
        contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a b")])
        ).count()
        == 0
    )
    assert to_multiset(
        contamination(make_documents(spark, [(1, "a b")]), make_benchmark(spark, []))
    ) == to_multiset([(1, 2, 0, [], False)])


def test_no_python_runs_in_tasks(spark):
    docs = make_documents(spark, [(1, "a b c")])
    items = make_benchmark(spark, [(1, "a b")])
    assert not uses_python(spark, lambda: contamination(docs, items).collect())
