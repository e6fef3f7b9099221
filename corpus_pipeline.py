"""Convert raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

DATA_DIR contains the `documents` and `benchmark` tables. Each stage's output is materialized in the shared
folder and read by the next, so losing an executor recomputes at most part of one stage. All stages but the
last preserve every input column, regardless of its name. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.llm.corpus import (
    deduplicate_by_doc_id,
    read_corpus,
    materialize,
    sanitize_text,
)
from cataloom.llm.decontamination import contamination
from cataloom.llm.jaccard import near_duplicate_groups
from cataloom.llm.language import detect_language, train_language_model
from cataloom.llm.queries import tokenize_and_pack
from cataloom.llm.substrings import remove_spans, find_repeated_spans
from cataloom.operators.groups import broadcast_if_small
from cataloom.session import build_session, scratch_folder

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mainly in a language found in the `lang` column. Null and empty texts are dropped.

    Each row is scored independently on its full text. If no row has a language label, all texts with a letter are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    return docs.filter(detect_language("text", model)["score"] >= MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` in each near-duplicate group. Also drops null IDs and deduplicates by ID."""
    duplicate_ids = (
        near_duplicate_groups(docs, count_links=False)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    return deduplicate_by_doc_id(docs).join(
        broadcast_if_small(duplicate_ids), "doc_id", "anti"
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 20 or more words that occur earlier in the corpus, and drop documents left with no words.

    Recomputes `n_chars`. Also drops null IDs and deduplicates by ID.
    """
    cleaned_docs = remove_spans(docs, find_repeated_spans(docs))
    return cleaned_docs.withColumn("n_chars", F.length("text").cast("bigint")).filter(
        F.col("text").rlike(r"\S")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Also drops null IDs and deduplicates by ID.
    """
    overlap_stats = contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    contaminated_ids = materialize(
        overlap_stats.filter("contaminated").select("doc_id"), "contaminated"
    )
    return deduplicate_by_doc_id(docs).join(
        broadcast_if_small(contaminated_ids), "doc_id", "anti"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack all token chunks into training sequences. Null text is treated as empty."""
    return tokenize_and_pack(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table and return the materialized final output."""
    docs = read_corpus(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with scratch_folder(spark, "pipeline") as folder:
        for name, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), name, folder)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
