"""Predict missing column metadata, training on the output of parsers that do report it.

Every fifth file is held out entirely. Its rows are returned as the `test` set with their actual
values, so each run shows how reliable the predictions for the `unlabelled` rows are.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, Interaction, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.functions.text import lowercase_columns
from cataloom.operators.groups import first_per_key, lookup_join, union_all
from cataloom.session import checkpoint
from cataloom.sources.store import TableStore, open_catalog
from cataloom.tables import COLUMNS, RELATIONSHIPS, STATISTICS, TABLES, Table

HOLDOUT_MODULUS = 5

_COLUMN_KEY = ("file_id", "table_name", "column_name")
_TABLE_KEY = ("file_id", "table_name")

# Low-cardinality categorical features. Each category gets its own coefficient.
_KEY_FEATURES = {
    "uniqueness": "round(least(try_divide(double(cardinality), table_row_count), 1) * 5)",
    "links": "concat_ws('/', is_target IS TRUE, is_source IS TRUE, cardinality >= table_row_count)",
    "last_word": "concat_ws('/', regexp_extract(column_name, '(id|key|no|ref|code|date|name)$'), is_fullest)",
    "kind": "concat_ws('/', data_type, is_fullest)",
    "names_table": "contains(translate(column_name, ' _', ''), regexp_replace(table_name, '^dim|[ _0-9]', ''))",
    "is_hidden": "is_hidden",
}

# A column stores a few bits per row plus a dictionary entry per distinct value. The estimates assume
# different entry widths; the regression combines them and adjusts for data type and encoding.
_ENTRY_WIDTHS = (4, 16, 64)
_SIZE_ESTIMATES = {
    f"guess_{width}": f"ln(packed + {width} * distinct_values + 256)"
    for width in _ENTRY_WIDTHS
}
_MAX_LOG_BYTES = 45


def predict_key_columns(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Predict the probability that each column is its table's key, from its uniqueness, name and relationships.

    Rows with identical features and labels are aggregated first, so the logistic regression trains on
    a few thousand weighted samples regardless of the number of columns in the catalog.
    """
    train_df, scoring_df = _split_train_holdout(
        checkpoint(_build_key_features(open_catalog(spark, catalog_dir)))
    )
    group_columns = [*_KEY_FEATURES, "label"]
    weighted_samples = checkpoint(
        train_df.groupBy(*group_columns).count().sortWithinPartitions(*group_columns)
    )
    if weighted_samples.isEmpty():
        scored = scoring_df.withColumn("score", F.lit(0.0))
    else:
        hasher = FeatureHasher(
            inputCols=list(_KEY_FEATURES), outputCol="features", numFeatures=2048
        )
        regression = LogisticRegression(
            weightCol="count", regParam=1e-3, maxIter=25, tol=1e-4, family="binomial"
        )
        predictions = regression.fit(hasher.transform(weighted_samples)).transform(
            hasher.transform(scoring_df)
        )
        scored = predictions.withColumn(
            "score", F.round(vector_to_array(F.col("probability"))[1], 6)
        )
    return scored.selectExpr(
        "column_id",
        "file_id",
        "row_set",
        "is_key",
        "score",
        "score >= 0.5 AS predicted_key",
    )


def predict_column_size(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Estimate each column's memory usage from its cardinality, data type, encoding and table row count.

    The regression predicts log size and uses the normal equation solver, which needs only one pass over the data.
    """
    feature_columns = [
        *_SIZE_ESTIMATES,
        "log_rows",
        "is_uncounted",
        "shares",
        "corrections",
    ]
    pipeline = PipelineModel(
        [
            FeatureHasher(
                inputCols=["data_type", "encoding"], outputCol="hashed", numFeatures=128
            ),
            VectorAssembler(inputCols=["hashed", "is_uncounted"], outputCol="kinds"),
            VectorAssembler(
                inputCols=["dictionary_share", "fixed_share"], outputCol="shares"
            ),
            Interaction(inputCols=["kinds", "shares"], outputCol="corrections"),
            VectorAssembler(inputCols=feature_columns, outputCol="features"),
        ]
    )
    train_df, scoring_df = _split_train_holdout(
        pipeline.transform(
            checkpoint(_build_size_features(open_catalog(spark, catalog_dir)))
        )
    )
    if train_df.isEmpty():
        predictions = scoring_df.withColumn("prediction", F.col("guess_16"))
    else:
        predictions = (
            LinearRegression(regParam=1e-3, solver="normal")
            .fit(train_df)
            .transform(scoring_df)
        )
    return predictions.selectExpr(
        *("statistic_id", "file_id", "row_set", "total_size_bytes"),
        f"round(exp(least(greatest(prediction, 0), {_MAX_LOG_BYTES}))) AS predicted_bytes",
    )


def _build_key_features(catalog: TableStore) -> DataFrame:
    endpoints = catalog.read(RELATIONSHIPS).selectExpr(
        "file_id",
        "stack(2, from_table, from_column, false, to_table, to_column, true) AS (table_name, column_name, is_to)",
    )
    column_stats = (
        union_all([catalog.read(STATISTICS), endpoints])
        .groupBy("file_id", *lowercase_columns("table_name", "column_name"))
        .agg(
            F.min_by("cardinality", "statistic_id").alias("cardinality"),
            F.bool_or("is_to").alias("is_target"),
            F.expr("bool_or(NOT is_to) AS is_source"),
        )
    )
    columns = _read_with_column_key(
        catalog, COLUMNS, "column_id", "data_type", "is_hidden", "is_key"
    )
    feature_exprs = (
        f"coalesce(string({expr}), '') AS {name}"
        for name, expr in _KEY_FEATURES.items()
    )
    return (
        lookup_join(
            lookup_join(columns, column_stats, _COLUMN_KEY),
            _get_table_sizes(catalog),
            _TABLE_KEY,
        )
        .selectExpr("*", "cardinality >= most_values AS is_fullest")
        .selectExpr(
            "column_id", "file_id", "is_key", "double(is_key) AS label", *feature_exprs
        )
    )


def _build_size_features(catalog: TableStore) -> DataFrame:
    column_types = first_per_key(
        _read_with_column_key(catalog, COLUMNS, "column_id", "data_type"),
        _COLUMN_KEY,
        ["column_id"],
    )
    column_stats = _read_with_column_key(
        catalog,
        STATISTICS,
        "statistic_id",
        "cardinality",
        "encoding",
        "total_size_bytes",
    )
    return (
        lookup_join(
            lookup_join(column_stats, column_types, _COLUMN_KEY),
            _get_table_sizes(catalog),
            _TABLE_KEY,
        )
        .selectExpr(
            "*",
            "double(greatest(table_row_count, most_values, cardinality, 1)) AS row_count",
        )
        .selectExpr(
            "*",
            "greatest(coalesce(cardinality, sqrt(row_count)), 1d) AS distinct_values",
        )
        .selectExpr("*", "row_count * log2(distinct_values + 1) / 8 AS packed")
        .selectExpr(
            *("statistic_id", "file_id", "total_size_bytes", "data_type", "encoding"),
            *(f"{expr} AS {name}" for name, expr in _SIZE_ESTIMATES.items()),
            "ln(total_size_bytes) AS label",
            "ln(row_count) AS log_rows",
            "double(cardinality IS NULL) AS is_uncounted",
            "16 * distinct_values / exp(guess_16) AS dictionary_share",
            "256 / exp(guess_16) AS fixed_share",
        )
    )


def _read_with_column_key(
    catalog: TableStore, table: Table, *value_columns: str
) -> DataFrame:
    return catalog.read(table).select(
        "file_id", *lowercase_columns("table_name", "column_name"), *value_columns
    )


def _get_table_sizes(catalog: TableStore) -> DataFrame:
    """Return each table's reported row count and its max cardinality (`most_values`), which is often more accurate."""
    return (
        union_all([catalog.read(TABLES), catalog.read(STATISTICS)])
        .filter("table_name IS NOT NULL")
        .groupBy("file_id", *lowercase_columns("table_name"))
        .agg(
            F.max("table_row_count").alias("table_row_count"),
            F.max("cardinality").alias("most_values"),
        )
    )


def _split_train_holdout(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into training rows and rows to score, tagging the latter as test or unlabelled in `row_set`."""
    train_condition = f"label IS NOT NULL AND file_id % {HOLDOUT_MODULUS} != 0"
    scoring_df = df.filter(f"NOT ({train_condition})")
    return df.filter(train_condition), scoring_df.selectExpr(
        "*", "if(label IS NULL, 'unlabelled', 'test') AS row_set"
    )
