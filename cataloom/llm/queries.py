"""Jobs that apply each corpus operator to a full table. Each job takes a Spark session and a data directory.

Results contain digests instead of long texts, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.functions.sql import let
from cataloom.llm import warc
from cataloom.llm.corpus import read_corpus, materialize, sanitize_text
from cataloom.llm.decontamination import contamination
from cataloom.llm.jaccard import near_duplicate_groups
from cataloom.llm.language import detect_language, train_language_model
from cataloom.llm.main_text import main_text, train_block_classifier
from cataloom.llm.packing import pack_pieces, tokenize_into_pieces, tokenizer_path
from cataloom.llm.sharding import assign_shards
from cataloom.llm.substrings import remove_spans, find_repeated_spans
from cataloom.llm.toxicity import toxicity_of, train_toxicity_model
from cataloom.operators.groups import broadcast_if_small, lookup_join
from cataloom.session import new_scratch_path

NUM_SHARDS = 24

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's `doc_id` hashes to `fold`. Rows with a null id belong to no fold."""
    return F.expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold}")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = train_language_model(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        detect_language("text", model).alias("found"),
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "size(found.proportions) AS n_languages",
    )


def measure_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark using 13-word windows."""
    overlap_stats = contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return overlap_stats.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, by default in a new shared directory, and list the archived records."""
    archive_dir = archive_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir).selectExpr(
        f"bigint(headers['{warc.PAGE_ID.lower()}']) AS page_id",
        "if(problem IS NULL, record_type, raise_error(concat_ws(': ', file_path, problem))) AS record_type",
        f"bigint(headers['{warc.REFERRED_PAGE_ID.lower()}']) AS refers_to",
        "coalesce(headers['warc-refers-to'], headers['warc-record-id']) AS response_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    records = materialize(records, "archived_records")
    payload_columns = ["payload_bytes", "payload_digest"]
    responses = (
        records.filter("record_type = 'response'")
        .select("response_id", *payload_columns)
        .distinct()
    )
    return lookup_join(
        records.drop(*payload_columns), responses, ["response_id"]
    ).select("page_id", *payload_columns, "record_type", "refers_to")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth are `held_out` from training; conflicting labels resolve to toxic."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    labels = materialize(
        labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    model = train_toxicity_model(
        docs.select("doc_id", "text", "lang").join(broadcast_if_small(labels), "doc_id")
    )
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        toxicity_of("text", model)["score"].alias("score"),
    )
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 24 shards of nearly equal byte size."""
    assignments = assign_shards(
        read_corpus(spark, data_dir, "documents"), shards=NUM_SHARDS
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows that also occur earlier in the corpus, and summarise each document's remaining text."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    spans = find_repeated_spans(docs)
    words_expr = r"array_remove(split(text, r'[\x20\x09\x0A\x0B\x0C\x0D]+'), '')"
    summary_expr = let(
        "words",
        words_expr,
        "struct(size(words) AS count, sha2(array_join(words, ' '), 256) AS sha256)",
    )
    deduplicated = (
        remove_spans(docs, spans)
        .withColumn("text", sanitize_text())
        .selectExpr("doc_id", f"inline(array({summary_expr}))")
    )
    removed_count = F.expr(
        "coalesce(aggregate(spans, 0L, (words, span) -> words + span.end - span.start), 0)"
    )
    return (
        deduplicated.join(spans, "doc_id", "left")
        .withColumn("n_removed", removed_count)
        .selectExpr(
            "doc_id",
            "count + n_removed AS n_words",
            "n_removed",
            "sha256 AS kept_sha256",
        )
    )


def tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences, returning each piece's position and a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        docs,
        tokenizer_path(TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
        by_word=True,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Apply `tokenize_and_pack` to all documents."""
    return tokenize_and_pack(read_corpus(spark, data_dir, "documents"), tokenizer_dir)


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", main_text("html", train_block_classifier(pages)).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
