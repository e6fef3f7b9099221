"""Cluster models into subject areas based on the words in their table and column names."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloom.operators.groups import lookup_join, with_group_totals
from cataloom.operators.similarity import deduplicate_sets
from cataloom.session import checkpoint, run_in_parallel
from cataloom.sources.store import open_catalog
from cataloom.tables import COLUMNS

NUM_FEATURES = 256

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)

# Split words at camel-case boundaries: `UnitCost` yields two tokens.
_WORD_PATTERN = "[A-Z]+[a-z]*|[a-z]+"


def cluster_models_by_subject(
    spark: SparkSession, catalog_dir: str, clusters: int = 8
) -> DataFrame:
    """Assign each model to one of `clusters` subject areas, using k-means with cosine distance on its word set.

    Word sets are deduplicated first, so a widely copied template doesn't skew a centroid.
    Models with no words get a null cluster.
    """
    columns = open_catalog(spark, catalog_dir).read(COLUMNS)
    tokens = F.regexp_extract_all(
        F.concat_ws(" ", "table_name", "column_name"), F.lit(_WORD_PATTERN), 0
    )
    words = columns.select("file_id", F.explode(tokens).alias("word"))
    set_mapping, members = deduplicate_sets(
        words.selectExpr("file_id AS set_id", "lower(word) AS member")
    )
    vectors = checkpoint(_build_feature_vectors(members))
    if vectors.isEmpty():
        assignments = vectors.withColumn("cluster", F.lit(0))
    else:
        assignments = _fit_best_kmeans(vectors, clusters).transform(vectors)
    subjects = lookup_join(
        set_mapping,
        assignments.selectExpr("set_id AS original", "size", "cluster"),
        ["original"],
    )
    return (
        columns.select("file_id")
        .distinct()
        .join(subjects.withColumnRenamed("set_id", "file_id"), "file_id", "left")
        .selectExpr("file_id", "coalesce(size, 0) AS word_count", "cluster")
    )


def _fit_best_kmeans(vectors: DataFrame, clusters: int) -> KMeansModel:
    k_means = partial(
        KMeans,
        k=clusters,
        distanceMeasure="cosine",
        predictionCol="cluster",
        maxIter=15,
    )
    models = run_in_parallel(
        vectors.sparkSession,
        *(partial(k_means(seed=seed).fit, vectors) for seed in SEEDS),
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _build_feature_vectors(members: DataFrame) -> DataFrame:
    """Hash each word set into a fixed-length `features` vector, regardless of vocabulary or set size.

    Very common and very rare words say little about a model's subject, so the weight peaks at
    intermediate document frequencies.
    """
    total_sets = members.agg(F.count_distinct("set_id")).scalar()
    doc_frequency = F.col("sets") / (total_sets + 1)
    dense_weights = F.expr(
        f"transform(sequence(0, {NUM_FEATURES - 1}), slot -> coalesce(weights[slot], 0d))"
    )
    return (
        with_group_totals(members, ["member"], F.count("*").alias("sets"))
        .select(
            "set_id",
            "size",
            F.pmod(F.hash("member"), F.lit(NUM_FEATURES)).alias("slot"),
            doc_frequency.alias("share"),
        )
        .groupBy("set_id", "size", "slot")
        .agg(F.expr("max(sqrt(share) * -ln(share)) AS weight"))
        .groupBy("set_id", "size")
        .agg(F.expr("map_from_entries(collect_list(struct(slot, weight))) AS weights"))
        .select("set_id", "size", array_to_vector(dense_weights).alias("features"))
    )
