"""Shared helpers for corpus operators: read tables, clean and deduplicate documents, and materialize results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.operators.groups import broadcast_if_small
from cataloom.session import new_scratch_path
from cataloom.sources.filesystem import FileSystem
from cataloom.sources.parquet import table_path, write_table

ROW_GROUP_BYTES = 128 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table. A single small file is repartitioned, since it would otherwise use only one core."""
    path = table_path(folder, table_name)
    df = spark.read.parquet(path)
    fs = FileSystem(spark, path)
    if fs.is_folder(path) or fs.size(path) > ROW_GROUP_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def sanitize_text(column: str | Column = "text") -> Column:
    """Cast to string, converting null to an empty string and invalid UTF-8 to replacement characters."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def deduplicate_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, preserving all columns, for operators that use the id as a key.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    As long as the duplicate ids are few enough to broadcast, no other rows are shuffled.
    """
    valid_df = docs_df.filter("doc_id IS NOT NULL")
    duplicate_ids_df = (
        valid_df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids_df.isEmpty():
        return valid_df
    duplicate_ids_df = broadcast_if_small(materialize(duplicate_ids_df, "repeated_ids"))
    rows_df = valid_df.select("doc_id", "text", F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct("text", F.to_json("row"))).alias("row")
    deduplicated_df = (
        rows_df.join(duplicate_ids_df, "doc_id", "semi").groupBy("doc_id").agg(max_row)
    )
    return (
        rows_df.join(duplicate_ids_df, "doc_id", "anti")
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text` to avoid name collisions with an operator's own columns."""
    return docs_df.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )


def materialize(df: DataFrame, table_name: str, folder: str | None = None) -> DataFrame:
    """Write an intermediate result to `folder` (by default a new shared scratch directory) and read it back.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately. A pipeline
    then only needs disk space for its largest step rather than for all steps combined.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_table(
            df, table_path(folder or new_scratch_path(spark, table_name), table_name)
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
