import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cataloom.llm import jaccard
from cataloom.llm.prefixes import min_overlap, prefix_signatures
from tests.llm.corpora import (
    ascii_lower,
    make_documents,
    random_words,
    make_edge_case_texts,
    with_null_and_duplicate_ids,
    words_of,
)
from tests.support import to_multiset


def shingles(text, width):
    words = words_of(ascii_lower(text))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_links(shingle_sets, percent):
    for (left_id, left_set), (right_id, right_set) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= percent * (
            len(left_set) + len(right_set) - overlap
        ):
            yield left_id, right_id, overlap / (
                len(left_set) + len(right_set) - overlap
            )


def brute_force_groups(texts, width, percent):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    components, link_counts = {doc_id: {doc_id} for doc_id in texts}, dict.fromkeys(
        texts, 0
    )
    for left_id, right_id, _ in brute_force_links(shingle_sets, percent):
        link_counts[left_id] += 1
        link_counts[right_id] += 1
        if components[left_id] is not components[right_id]:
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            link_counts[doc_id],
        )
        for doc_id in texts
    ]


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"),
    [(5, 80, 1 << 18), (5, 80, 600), (2, 55, 4000)],
)
def test_groups_and_link_counts_match_brute_force(
    spark, monkeypatch, width, percent, block_shingles
):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block_shingles)
    texts = {
        7 * i - 500: text for i, text in enumerate(make_edge_case_texts(block_shingles))
    }
    actual = jaccard.near_duplicate_groups(
        make_documents(spark, with_null_and_duplicate_ids(texts)), width, percent
    )
    assert to_multiset(actual) == to_multiset(brute_force_groups(texts, width, percent))


@pytest.mark.parametrize(("crowd_blocks", "percent"), [(1, 80), (3, 70), (1000, 80)])
def test_skipping_comparisons_in_connected_clusters_preserves_groups(
    spark, monkeypatch, crowd_blocks, percent
):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 3)
    monkeypatch.setattr(jaccard, "CROWD_BLOCKS", crowd_blocks)
    texts = dict(enumerate(make_edge_case_texts(crowd_blocks, long_words=900)))
    actual = jaccard.near_duplicate_groups(
        make_documents(spark, texts.items()), percent=percent, count_links=False
    )
    assert to_multiset(actual) == to_multiset(
        [row[:3] for row in brute_force_groups(texts, 5, percent)]
    )


def make_template_variants(template, positions, count):
    """Return `count` texts that differ from `template` and from each other in the words at `positions`."""
    return [
        " ".join(
            f"{word}{i}" if position in positions else word
            for position, word in enumerate(template)
        )
        for i in range(count)
    ]


@pytest.mark.parametrize("count_links", [True, False])
def test_template_variants_link_directly_transitively_or_not_at_all(spark, count_links):
    rng = random.Random(2)
    similar, dissimilar, bridge_last, bridge_first = (
        random_words(rng, 64) for _ in range(4)
    )
    tail = range(54, 64)
    texts = [
        *make_template_variants(similar, [20], 9),
        *make_template_variants(similar, [63], 4),
        *make_template_variants(dissimilar, tail, 9),
        " ".join(bridge_first[:54]),
    ]
    texts += [
        *make_template_variants(bridge_first, tail, 9),
        *make_template_variants(bridge_last, tail, 9),
        " ".join(bridge_last[:54]),
    ]
    texts = dict(enumerate(texts + texts[::4]))
    expected = brute_force_groups(texts, 5, 80)
    assert len({component_id for _, _, component_id, _ in expected}) == 1 + 9 + 1 + 1
    actual = jaccard.near_duplicate_groups(
        make_documents(spark, texts.items()), count_links=count_links
    )
    assert to_multiset(actual) == to_multiset(
        [row[: 3 + count_links] for row in expected]
    )


def test_template_variants_collapse_to_one_text_before_join(spark, monkeypatch):
    join_input_counts = []
    original_blocks = jaccard._blocks
    monkeypatch.setattr(
        jaccard,
        "_blocks",
        lambda texts: join_input_counts.append(texts.count()) or original_blocks(texts),
    )
    actual = jaccard.near_duplicate_groups(
        make_documents(
            spark,
            enumerate(
                make_template_variants(random_words(random.Random(2), 64), [20], 3000)
            ),
        )
    )
    assert to_multiset(actual) == to_multiset(
        [(doc_id, 60, 0, 2999) for doc_id in range(3000)]
    )
    assert join_input_counts == [1]


def test_each_link_between_distinct_texts_is_listed_once(spark):
    texts = make_edge_case_texts(3)
    shingle_sets = {texts.index(text): shingles(text, 5) for text in texts}
    assert to_multiset(
        jaccard.similar_texts(make_documents(spark, enumerate(texts)))
    ) == to_multiset(list(brute_force_links(shingle_sets, 80)))


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    letters = "a b c d e f g h i j k l m n".split()
    rows = [
        (doc_id, " ".join(letters[:count]))
        for doc_id, count in ((3, 8), (2, 9), (1, 10), (0, 12))
    ]
    assert to_multiset(
        jaccard.near_duplicate_groups(make_documents(spark, rows))
    ) == to_multiset([(3, 4, 1, 1), (2, 5, 1, 2), (1, 6, 1, 1), (0, 8, 0, 0)])


def test_empty_input_and_null_or_empty_texts(spark):
    assert jaccard.near_duplicate_groups(make_documents(spark, [])).count() == 0
    assert to_multiset(
        jaccard.near_duplicate_groups(make_documents(spark, [(1, None), (2, "")]))
    ) == to_multiset([(1, 0, 1, 0), (2, 0, 2, 0)])


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.integers(1, 300),
    st.integers(30, 100),
    st.sets(st.integers(1, 3), min_size=1),
    st.integers(0, 1 << 32),
)
def test_sets_at_similarity_threshold_share_a_signature(
    union_size, percent, arity_choices, seed
):
    rng = random.Random(seed)
    tokens = np.array(sorted(rng.getrandbits(64) for _ in range(union_size)), np.uint64)
    arities = np.array(rng.choices(sorted(arity_choices), k=union_size))
    # Take the differing tokens from the start of the sort order, the worst case for prefix filtering.
    differing = np.argsort(arities, kind="stable")[
        : union_size - min_overlap(union_size, percent)
    ]
    signatures = []
    for missing in np.split(
        np.random.default_rng(seed).permutation(differing),
        [rng.randint(0, len(differing))],
    ):
        indices = np.setdiff1d(np.arange(union_size), missing)
        signatures.append(
            set(
                prefix_signatures(
                    tokens[indices], arities[indices], len(indices), percent
                ).tolist()
            )
        )
    assert signatures[0] & signatures[1]


def test_frequent_token_signatures_are_composite_and_linear_in_count():
    tokens = np.sort(
        np.random.default_rng(0).integers(1 << 63, size=20_000).astype(np.uint64)
    )
    left = tokens[::2]
    right = np.sort(np.append(tokens[1::2], tokens[:40:2]))
    signatures = [
        prefix_signatures(side, np.full(len(side), 3), len(side), 80)
        for side in (left, right)
    ]
    assert len(signatures[0]) < 5 * len(left)
    assert not np.intersect1d(*signatures).size
