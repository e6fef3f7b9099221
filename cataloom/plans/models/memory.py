"""Memory usage reports for cataloged models.

A total that overflows 64 bits indicates invalid sizes. It becomes null, so other files' rows are unaffected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cataloom.operators.groups import (
    broadcast_if_small,
    first_per_key,
    lookup_join,
    union_all,
)
from cataloom.session import checkpoint
from cataloom.sources.store import open_catalog
from cataloom.tables import COLUMNS, FILES, STATISTICS, SUCCESS, TABLES

COLUMN_KEY = ("file_id", "table_name", "column_name")

# A column's size is its reported total, falling back to data size plus dictionary size.
COLUMN_SIZE_SQL = """
    coalesce(total_size_bytes, coalesce(data_size_bytes, 0)::decimal(20) + coalesce(dictionary_size_bytes, 0))
"""

# Matches the name prefixes of date tables auto-generated by the authoring tool.
IS_AUTO_DATE_SQL = "startswith(table_name, 'LocalDateTable_') OR startswith(table_name, 'DateTableTemplate_')"

QUANTILE_ACCURACY = 2_000

# Skew threshold: a file with more statistics rows than this is never shuffled into a single partition.
MAX_GATHERED_ROWS = 20_000


def total_bytes(size: str) -> Column:
    """Sum a SQL expression, returning 0 if there are no non-null values and null on 64-bit overflow."""
    return F.expr(f"try_cast(coalesce(sum(CAST({size} AS decimal(21))), 0) AS bigint)")


def compute_column_sizes(statistics: DataFrame, by_file: bool = False) -> DataFrame:
    """Return the first statistics row for each column, with `size_bytes` added as a decimal.

    With `by_file`, rows are repartitioned by file, so downstream per-file operations need no extra shuffle.
    In that case, `cardinality` is the only other metric retained.
    """
    sizes = statistics.withColumn("size_bytes", F.expr(COLUMN_SIZE_SQL))
    if not by_file:
        return first_per_key(sizes, COLUMN_KEY, ["statistic_id"])
    # Spark aggregates a struct with one sort; separate numeric columns would build two hash tables in the same task.
    id_columns = [*COLUMN_KEY, "statistic_id"]
    partitioned = sizes.repartition("file_id").select(
        *id_columns, F.struct("cardinality", "size_bytes").alias("figures")
    )
    return first_per_key(partitioned, COLUMN_KEY, ["statistic_id"]).select(
        *id_columns, "figures.*"
    )


def compute_model_sizes(statistics: DataFrame) -> DataFrame:
    """Compute `model_bytes` for each file that has statistics."""
    return (
        compute_column_sizes(statistics)
        .groupBy("file_id")
        .agg(total_bytes("size_bytes").alias("model_bytes"))
    )


def storage_by_folder(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Roll up file counts, failure counts, disk usage and model memory at every level of the folder tree."""
    catalog = open_catalog(spark, catalog_dir)
    files = catalog.read(FILES).join(
        compute_model_sizes(catalog.read(STATISTICS)), "file_id", "left"
    )
    totals = [F.sum(name).alias(name) for name in ("files", "unsuccessful")]
    totals += [total_bytes(name).alias(name) for name in ("file_bytes", "model_bytes")]
    return (
        files.filter("contains(file_path, '/')")
        .withColumn(
            "depth", F.expr("explode(sequence(1, regexp_count(file_path, '/')))")
        )
        .selectExpr(
            "substring_index(file_path, '/', depth) || '/' AS folder",
            "depth",
            "1 AS files",
            f"int(status != '{SUCCESS}') AS unsuccessful",
            "file_size_bytes AS file_bytes",
            "model_bytes",
        )
        .groupBy("folder", "depth")
        .agg(*totals)
    )


def largest_columns(spark: SparkSession, catalog_dir: str, top: int = 5) -> DataFrame:
    """Return the `top` largest columns in each model, with their share of the model's memory."""
    statistics = (
        open_catalog(spark, catalog_dir).read(STATISTICS).filter("file_id IS NOT NULL")
    )
    skewed_files = (
        statistics.groupBy("file_id")
        .count()
        .filter(F.col("count") > MAX_GATHERED_ROWS)
        .select("file_id")
    )
    skewed_files = broadcast_if_small(checkpoint(skewed_files))

    regular_sizes = compute_column_sizes(
        statistics.join(skewed_files, "file_id", "anti"), by_file=True
    )
    file_window = _size_rank_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    regular_sizes = regular_sizes.withColumn(
        "model_bytes", F.sum("size_bytes").over(file_window).try_cast("bigint")
    )

    skewed_sizes = compute_column_sizes(
        statistics.join(skewed_files, "file_id", "semi")
    )
    totals = skewed_sizes.groupBy("file_id").agg(
        total_bytes("size_bytes").alias("model_bytes")
    )
    # Spark applies the limit before the shuffle, so each task emits at most `top` rows per skewed file.
    return union_all(
        [
            _get_largest_columns(regular_sizes, top),
            _get_largest_columns(skewed_sizes, top).join(totals, "file_id"),
        ]
    ).selectExpr(
        *("file_id", "position", "table_name", "column_name", "cardinality"),
        "try_cast(size_bytes AS bigint) AS size_bytes",
        "try_divide(double(size_bytes), model_bytes) AS share",
        "try_divide(double(running_bytes), model_bytes) AS running_share",
    )


def _size_rank_window() -> WindowSpec:
    return Window.partitionBy("file_id").orderBy(F.desc("size_bytes"), "statistic_id")


def _get_largest_columns(sizes: DataFrame, top: int) -> DataFrame:
    """Return each file's `top` largest columns, with their rank (`position`) and cumulative size (`running_bytes`)."""
    return (
        sizes.withColumn("position", F.row_number().over(_size_rank_window()))
        .filter(F.col("position") <= top)
        .withColumn("running_bytes", F.sum("size_bytes").over(_size_rank_window()))
    )


def auto_date_overhead(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Report how much memory each model with auto-generated date tables would save by disabling them."""
    catalog = open_catalog(spark, catalog_dir)
    auto_table_count = F.count_distinct("table_name").alias("auto_tables")
    sizes = (
        compute_column_sizes(catalog.read(STATISTICS))
        .groupBy("file_id")
        .agg(
            F.expr(f"sum(size_bytes) FILTER (WHERE {IS_AUTO_DATE_SQL}) AS auto_bytes"),
            F.sum("size_bytes").alias("model_bytes"),
        )
    )
    return (
        catalog.read(TABLES)
        .filter(IS_AUTO_DATE_SQL)
        .groupBy("file_id")
        .agg(auto_table_count)
        .join(sizes, "file_id", "left")
        .fillna(0)
        .withColumns(
            {
                name: F.col(name).try_cast("bigint")
                for name in ("auto_bytes", "model_bytes")
            }
        )
        .withColumn("share", F.try_divide("auto_bytes", "model_bytes"))
    )


def approx_size_quantiles(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Estimate column size quantiles per data type, using mergeable sketches to avoid a sort.

    Each quantile is an observed size, with a relative rank error of at most `1 / QUANTILE_ACCURACY`.
    """
    catalog = open_catalog(spark, catalog_dir)
    column_types = first_per_key(catalog.read(COLUMNS), COLUMN_KEY, ["column_id"])
    sizes = catalog.read(STATISTICS).filter("total_size_bytes IS NOT NULL")
    return (
        lookup_join(sizes, column_types, COLUMN_KEY)
        .groupBy("data_type")
        .agg(
            F.count("*").alias("column_count"),
            F.max("total_size_bytes").alias("max_bytes"),
            F.percentile_approx(
                "total_size_bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
            ).alias("at"),
        )
        .selectExpr(
            "* EXCEPT (at)",
            "at[0] AS p50_bytes",
            "at[1] AS p90_bytes",
            "at[2] AS p99_bytes",
        )
    )
