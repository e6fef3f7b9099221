import random

import pytest

import corpus_pipeline
from tests.llm.corpora import make_documents, random_words
from tests.support import to_multiset

RNG = random.Random(1)
CLEAN, OTHER, QUOTE, LONG = (
    " ".join(random_words(RNG, count)) for count in (200, 100, 30, 50_000)
)
FOREIGN_TEXT = " ".join(random_words(RNG, 80, "bb"))
PASSAGE = " ".join(CLEAN.split()[50:110])

ROWS = [
    (1, CLEAN, "aa"),
    (2, CLEAN.upper() + " ka", "aa"),
    (3, f"{OTHER}\n{PASSAGE}", "aa"),
    (4, f"ka ta {QUOTE}", "aa"),
    (5, FOREIGN_TEXT, "bb"),
    (5, FOREIGN_TEXT, "bb"),
    (6, None, None),
    (7, "", "aa"),
    (8, "12 34", "aa"),
    (9, PASSAGE, None),
    (10, LONG, "aa"),
    (None, "mino shiru", "aa"),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    make_documents(spark, ROWS).write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame([(1, QUOTE)], "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [1, 2, 3, 4, 5, 5, 9, 10, None]),
        ("jaccard_join", [1, 3, 4, 5, 6, 7, 8, 9, 10]),
        ("substring_dedup", [1, 2, 3, 4, 5, 8, 10]),
        ("decontamination", [1, 2, 3, 5, 6, 7, 8, 9, 10]),
    ],
)
def test_each_filter_on_raw_input(spark, corpus_dir, stage, kept):
    docs = make_documents(spark, ROWS)
    actual = dict(corpus_pipeline.STAGES)[stage](spark, docs, corpus_dir)
    rows_by_id = {row[0]: row for row in ROWS} | (
        {3: (3, OTHER, "aa")} if stage == "substring_dedup" else {}
    )
    assert actual.dtypes == docs.dtypes
    assert to_multiset(actual) == to_multiset(
        make_documents(spark, [rows_by_id[doc_id] for doc_id in kept])
    )


def test_packing_includes_every_raw_row(spark, corpus_dir):
    packed = corpus_pipeline.pack_sequences(
        spark, make_documents(spark, ROWS), corpus_dir
    )
    assert to_multiset(packed.filter("piece = 0").select("doc_id")) == to_multiset(
        [row[:1] for row in ROWS]
    )


def test_pipeline_applies_all_stages(spark, corpus_dir):
    expected_docs = make_documents(
        spark, [(1, CLEAN), (3, OTHER), (5, FOREIGN_TEXT), (10, LONG)]
    )
    assert to_multiset(corpus_pipeline.run(spark, corpus_dir)) == to_multiset(
        corpus_pipeline.pack_sequences(spark, expected_docs, corpus_dir)
    )


def test_language_filter_keeps_all_texts_with_letters_when_corpus_is_unlabelled(
    spark, corpus_dir
):
    filtered_docs = corpus_pipeline.keep_known_languages(
        spark, make_documents(spark, [(1, "ka"), (2, "12"), (3, None)]), corpus_dir
    )
    assert to_multiset(filtered_docs.select("doc_id")) == to_multiset([(1,)])


def test_every_stage_handles_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents(spark, []), corpus_dir).count() == 0
