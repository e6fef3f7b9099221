import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cataloom.llm.fingerprints import (
    build_lexicon,
    compute_fingerprints,
    fingerprint_similarity,
)
from cataloom.operators import groups
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    random_words,
    make_edge_case_texts,
    uses_python,
    with_null_and_duplicate_ids,
)
from tests.support import to_multiset, measure_shuffle_writes


def similarity_to_first(docs, lexicon):
    fingerprints = compute_fingerprints(docs, lexicon)
    first = fingerprints.filter("doc_id = 0").first().fingerprint
    return [
        row[1]
        for row in sorted(
            fingerprints.select(
                "doc_id", fingerprint_similarity("fingerprint", F.lit(first))
            ).collect()
        )
    ]


def test_fingerprints_match_iff_lexicon_terms_match(spark):
    texts = dict(enumerate(make_edge_case_texts(1)))
    terms = {
        doc_id: set(re.findall(r"[^\W_]+", (text or "").lower()))
        for doc_id, text in texts.items()
    }
    doc_freqs = Counter(term for doc_terms in terms.values() for term in doc_terms)
    lexicon_terms = {
        term
        for term, count in doc_freqs.items()
        if 1.5 <= math.log(len(texts) / count) <= 4.5
    }

    docs = make_documents(spark, with_null_and_duplicate_ids(texts))
    lexicon = build_lexicon(docs, (1.5, 4.5))
    rows = compute_fingerprints(docs, lexicon).collect()
    assert lexicon.count() == len(lexicon_terms) > 100
    assert to_multiset([row[:3] for row in rows]) == to_multiset(
        [
            (
                doc_id,
                hashlib.sha256((text or "").encode()).hexdigest(),
                len(terms[doc_id] & lexicon_terms),
            )
            for doc_id, text in texts.items()
        ]
    )
    hash_inputs = {
        doc_id: frozenset(doc_terms & lexicon_terms or doc_terms) or texts[doc_id] or ""
        for doc_id, doc_terms in terms.items()
    }
    pairs = {(hash_inputs[row.doc_id], row.fingerprint) for row in rows}
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({fingerprint[:16] for _, fingerprint in pairs})
    )


def test_similarity_decreases_with_edit_size(spark, monkeypatch):
    monkeypatch.setattr(groups, "BROADCAST_ROWS", 0)
    rng = random.Random(2)
    base, other, *rest = (random_words(rng, 400) for _ in range(150))
    variants = [
        base,
        [*map(str.upper, base[::-1]), "ka", "typo"],
        base[:-6] + other[:6],
        base[:200] + other[:200],
        other,
    ]
    docs = make_documents(
        spark, enumerate(" ".join(words) for words in variants + rest)
    )
    fingerprints = dict(
        compute_fingerprints(docs, build_lexicon(docs))
        .select("doc_id", "fingerprint")
        .collect()
    )
    pairs = spark.createDataFrame(
        [(fingerprints[0], fingerprints[doc_id]) for doc_id in range(1, 5)],
        "own string, other string",
    )
    reordered, edited, half_replaced, unrelated = (
        row[0] for row in pairs.select(fingerprint_similarity("own", "other")).collect()
    )
    assert reordered == 1 > edited > 0.5 > half_replaced > unrelated >= 0


@pytest.mark.parametrize(
    "crowd, edits", [(100, 0), (25, 1), (100, 1), (100, 10), (800, 1)]
)
def test_detects_near_duplicates_regardless_of_cluster_size(spark, crowd, edits):
    rng = random.Random(3)
    base, *rest = (random_words(rng, 200) for _ in range(201))
    replacement_word = max(
        set(rest[0]) & set(rest[1]) - set(base), key=lambda word: (len(word), word)
    )
    variants = [
        base,
        [f" {word.upper()}" for word in base],
        [*base[:-1], replacement_word],
    ]
    copies = [apply_random_edits(rng, base, edits) for _ in range(crowd)]
    docs = make_documents(
        spark, enumerate(" ".join(words) for words in variants + copies + rest)
    )
    lexicon = build_lexicon(docs)
    _, reformatted, edited, *others = similarity_to_first(docs, lexicon)
    assert reformatted == 1 > edited > 0.7
    assert min(others[:crowd]) > 0.3 > max(others[crowd:])
    assert lexicon.filter("term = xxhash64('ka')").isEmpty()


def test_text_without_lexicon_terms_falls_back_to_all_terms(spark):
    rng = random.Random(4)
    base = random_words(rng, 200)
    other = random_words(rng, 200, "bb")
    variants = [
        base,
        [f" {word.upper()}" for word in base],
        [*base[:-1], "typo"],
        other,
        [],
        ["?!"],
    ]
    docs = make_documents(spark, enumerate(" ".join(words) for words in variants))
    lexicon = build_lexicon(docs)
    _, reformatted, edited, *unrelated = similarity_to_first(docs, lexicon)
    assert lexicon.isEmpty()
    assert reformatted == 1 > edited > 0.7 and unrelated == [0, 0, 0]


@pytest.mark.parametrize("spelling, most_bytes", [("string", 7), ("md5", 9)])
def test_shuffles_shorter_of_term_and_hash(spark, spelling, most_bytes):
    lexicon = spark.range(50_000).selectExpr(
        f"xxhash64({spelling}(string(id))) AS term"
    )
    words = f"transform(sequence(0, 999), n -> {spelling}(string(pmod(hash(id, n), 50000))))"
    # Use id + 1 to hide the range's partitioning from Spark, so the IDs behave like those of a stored table.
    docs = spark.range(200).selectExpr(
        "id + 1 AS doc_id", f"array_join({words}, ' ') AS text"
    )
    fingerprints = compute_fingerprints(docs, lexicon, ids_are_unique=True)
    assert sum(measure_shuffle_writes(fingerprints, "Bytes")) < most_bytes * 200 * 1000
    distinct_words = docs.selectExpr("doc_id", "size(array_distinct(split(text, ' ')))")
    assert to_multiset(fingerprints.select("doc_id", "n_terms")) == to_multiset(
        distinct_words
    )


def test_edge_case_fingerprints_match_with_and_without_broadcast(spark, monkeypatch):
    docs = make_documents(
        spark, with_null_and_duplicate_ids(dict(enumerate(make_edge_case_texts(5))))
    )
    lexicon = build_lexicon(docs)
    expected = to_multiset(compute_fingerprints(docs, lexicon))
    monkeypatch.setattr(groups, "BROADCAST_ROWS", 0)
    assert to_multiset(compute_fingerprints(docs, lexicon)) == expected


def test_handles_empty_input_and_runs_no_python_in_tasks(spark):
    empty_docs = make_documents(spark, [])
    docs = make_documents(spark, [(1, "a b"), (2, None)])
    assert compute_fingerprints(empty_docs, build_lexicon(empty_docs)).count() == 0
    assert not uses_python(
        spark, lambda: compute_fingerprints(docs, build_lexicon(docs)).collect()
    )
