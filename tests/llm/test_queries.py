"""Test the corpus jobs against sample and empty tables."""

import html
import re

import pytest

from cataloom.llm import queries, reference_sql
from cataloom.llm.corpus import read_corpus
from tests.support import to_multiset, run_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.group_near_duplicates, "NEAR_DUPLICATE_GROUPS"),
        (queries.measure_contamination, "CONTAMINATION"),
        (queries.archive_pages, "ARCHIVED_PAGES"),
        (queries.remove_repeated_passages, "REMOVED_PASSAGES"),
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    columns, expected = run_sql(getattr(reference_sql, statement), sample_dir)
    actual = job(spark, sample_dir)
    assert actual.columns == columns
    assert to_multiset(actual) == to_multiset(expected)


def test_revisit_records_report_referenced_payload(spark, tmp_path):
    rows = [
        (1, "a", "x" * 100),
        (1, "a", "x" * 100),
        (2, "b", "x" * 100),
        (3, None, None),
        (4, "d", ""),
    ]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert to_multiset(queries.archive_pages(spark, str(tmp_path))) == to_multiset(
        run_sql(reference_sql.ARCHIVED_PAGES, str(tmp_path))[1]
    )


def test_held_out_language_accuracy(spark, sample_dir):
    predictions = queries.identify_languages(spark, sample_dir).join(
        read_corpus(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.99
    )


def test_held_out_toxicity_f1(spark, sample_dir):
    larger_sample_dir = sample_dir.removesuffix("0.01") + "0.1"
    predictions = (
        queries.score_toxicity(spark, larger_sample_dir)
        .join(read_corpus(spark, larger_sample_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    assert (
        predictions.selectExpr(
            "2 * sum(toxic * predicted) / sum(toxic + predicted)"
        ).first()[0]
        > 0.95
    )


def test_main_text_matches_article_element(spark, sample_dir):
    pages = read_corpus(spark, sample_dir, "pages")
    for row in (
        queries.extract_main_texts(spark, sample_dir).join(pages, "page_id").collect()
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        lines = [
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        ]
        assert row.text == "\n".join(filter(None, lines)) and row.n_chars == len(
            row.text
        )


def test_shards_are_balanced_and_packing_is_near_optimal(spark, sample_dir):
    sizes = [
        size
        for _, size in queries.shard_documents(spark, sample_dir)
        .groupBy("shard")
        .sum("size")
        .collect()
    ]
    assert len(sizes) == 24 and max(sizes) < 1.15 * min(sizes)
    sequence_count, token_count = (
        queries.pack_documents(spark, sample_dir)
        .selectExpr("max(sequence_id) + 1", "sum(length)")
        .first()
    )
    assert sequence_count <= token_count / 4096 + 2


@pytest.mark.parametrize(
    "job",
    [
        queries.identify_languages,
        queries.archive_pages,
        queries.score_toxicity,
        queries.remove_repeated_passages,
    ],
)
def test_empty_tables_produce_no_rows(spark, sample_dir, tmp_path, job):
    for name in ("documents", "labels", "pages"):
        read_corpus(spark, sample_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert job(spark, str(tmp_path)).count() == 0
