import random

import numpy as np
from pyspark.sql import functions as F

from cataloom.llm import repeats
from cataloom.llm.corpus import select_id_and_text
from cataloom.llm.words import split_words, window_hashes
from tests.llm.corpora import make_documents, random_words
from tests.support import to_multiset


def test_task_retry_with_reordered_rows_emits_same_packets(spark):
    rng = random.Random(1)
    docs = select_id_and_text(
        make_documents(
            spark, [(doc_id, " ".join(random_words(rng, 30))) for doc_id in range(90)]
        )
    )

    def collect_packets(order):
        sorted_docs = docs.sortWithinPartitions(order)
        return to_multiset(
            repeats._emit_packets(
                sorted_docs,
                lambda texts: window_hashes(split_words(texts), 1),
                2,
                buckets=8,
                span=1,
            )
        )

    assert collect_packets(F.asc("doc_id")) == collect_packets(F.desc("doc_id"))


def test_surplus_indices_exclude_first_occurrences():
    hashes = np.random.default_rng(1).zipf(1.5, 2000).astype(np.uint64)
    expected = [i for i, value in enumerate(hashes) if (hashes[:i] == value).sum() >= 3]
    assert sorted(repeats._surplus_indices(hashes, 3)) == expected
    assert not repeats._surplus_indices(hashes[:0], 3).size
