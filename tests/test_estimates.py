"""Validate approximate aggregates against exact results and ML models against held-out data."""

import re
import shutil
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest

from cataloom import jobs
from cataloom.tables import COLUMNS, STATISTICS
from tests.support import run_sql, write_rows, write_tables


def test_approx_size_quantiles_are_within_rank_tolerance(spark, data_dir):
    sizes_by_type = dict(run_sql("FROM $sizes_by_type", data_dir)[1])
    rows = jobs.approx_size_quantiles(spark, data_dir).collect()
    assert {row[:3] for row in rows} == {
        (data_type, len(sizes), sizes[-1]) for data_type, sizes in sizes_by_type.items()
    }
    for row in rows:
        sizes = sizes_by_type[row.data_type]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            ranks = range(
                bisect_left(sizes, estimate) + 1, bisect_right(sizes, estimate) + 1
            )
            assert any(
                abs(rank - quantile * len(sizes)) <= 0.002 * len(sizes) + 1
                for rank in ranks
            )


def test_approx_common_columns_finds_all_frequent_names_within_count_tolerance(
    spark, data_dir
):
    rows_by_name = {
        row.name_key: row
        for row in jobs.approx_common_columns(spark, data_dir).collect()
    }
    for name, file_count, total_files in run_sql(
        "FROM $files_per_column_name", data_dir
    )[1]:
        if name in rows_by_name:
            assert file_count >= 0.04 * total_files
            assert rows_by_name[name][1:] == (
                pytest.approx(file_count, rel=0.03),
                total_files,
            )
        else:
            assert file_count < 0.05 * total_files


def test_key_classifier_meets_auc_and_f1_thresholds_on_test_set(spark, sample_dir):
    test_pdf = (
        jobs.predict_key_columns(spark, sample_dir).where("row_set = 'test'").toPandas()
    )
    positives = test_pdf[test_pdf.is_key]
    negatives = test_pdf[~test_pdf.is_key]
    auc = (
        test_pdf.score.rank()[test_pdf.is_key].mean() - (len(positives) + 1) / 2
    ) / len(negatives)
    assert auc > 0.93
    assert (
        2
        * positives.predicted_key.sum()
        / (len(positives) + test_pdf.predicted_key.sum())
        > 0.85
    )


def test_size_regressor_beats_median_baseline_on_test_set(spark, sample_dir):
    test_pdf = (
        jobs.predict_column_size(spark, sample_dir).where("row_set = 'test'").toPandas()
    )
    log_sizes = np.log(test_pdf.total_size_bytes)
    assert (np.log(test_pdf.predicted_bytes) - log_sizes).abs().mean() < 0.2 * (
        log_sizes.median() - log_sizes
    ).abs().mean()


def test_all_non_training_rows_get_valid_predictions(spark, data_dir):
    key_predictions = jobs.predict_key_columns(spark, data_dir).collect()
    query = (
        "SELECT column_id FROM catalog_columns WHERE is_key IS NULL OR file_id % 5 = 0"
    )
    assert sorted(row[:1] for row in key_predictions) == sorted(
        run_sql(query, data_dir)[1]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted_key == (row.score >= 0.5)
        for row in key_predictions
    )

    size_predictions = jobs.predict_column_size(spark, data_dir).collect()
    query = "SELECT statistic_id FROM catalog_statistics WHERE coalesce(total_size_bytes, 0) <= 0 OR file_id % 5 = 0"
    assert sorted(row[:1] for row in size_predictions) == sorted(
        run_sql(query, data_dir)[1]
    )
    assert all(0 < row.predicted_bytes < float("inf") for row in size_predictions)


def test_models_train_on_single_example(spark, tmp_path):
    base_row = {
        "table_name": "T",
        "column_name": "c",
        "is_key": False,
        "total_size_bytes": 50,
    }
    rows = [base_row | {"file_id": file_id} for file_id in (1, 5)]
    input_dir = write_tables(tmp_path, catalog_columns=rows, catalog_statistics=rows)
    assert not jobs.predict_key_columns(spark, input_dir).first().predicted_key
    assert jobs.predict_column_size(
        spark, input_dir
    ).first().predicted_bytes == pytest.approx(50)


@pytest.mark.parametrize(
    ("job", "table", "falsified", "prediction"),
    [
        (jobs.predict_key_columns, COLUMNS, {"is_key": True}, "score"),
        (
            jobs.predict_column_size,
            STATISTICS,
            {"total_size_bytes": 7, "data_size_bytes": 7},
            "predicted_bytes",
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, job, table, falsified, prediction
):
    path = shutil.copytree(odd_dir, tmp_path / "copy") / f"{table.name}.parquet"
    rows = pq.read_table(path).to_pylist()
    write_rows(
        path,
        table,
        [row | falsified if row["file_id"] % 5 == 0 else row for row in rows],
    )
    before, after = (
        dict(job(spark, str(input_dir)).select(table.id_column, prediction).collect())
        for input_dir in (odd_dir, path.parent)
    )
    assert after == pytest.approx(before)


def test_jaccard_similarity_is_higher_within_clusters(spark, sample_dir):
    words_by_file = defaultdict(set)
    query = "SELECT file_id, table_name || ' ' || column_name FROM catalog_columns"
    for file_id, text in run_sql(query, sample_dir)[1]:
        words_by_file[file_id] |= {
            word.lower()
            for word in re.findall(
                "[A-Za-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", text)
            )
        }
    rows = jobs.cluster_models_by_subject(spark, sample_dir).collect()
    assert {row.file_id: row.word_count for row in rows} == {
        file_id: len(words) for file_id, words in words_by_file.items()
    }
    cluster_sizes = Counter(row.cluster for row in rows)
    assert (
        set(cluster_sizes) <= set(range(8))
        and len(cluster_sizes) >= 6
        and max(cluster_sizes.values()) <= 0.4 * len(rows)
    )
    similarities = defaultdict(list)
    for a, b in combinations(rows, 2):
        intersection = words_by_file[a.file_id] & words_by_file[b.file_id]
        union = words_by_file[a.file_id] | words_by_file[b.file_id]
        similarities[a.cluster == b.cluster].append(len(intersection) / len(union))
    assert max(similarities[False]) < 1
    assert mean(similarities[True]) > 1.7 * mean(similarities[False])


@pytest.mark.parametrize("worded", [[], ["unitCost", "UNIT cost"]])
def test_models_without_words_have_null_cluster(spark, tmp_path, worded):
    columns = [
        {"file_id": n, "table_name": "在庫", "column_name": name}
        for n, name in enumerate(["12", *worded])
    ]
    rows = sorted(
        jobs.cluster_models_by_subject(
            spark, write_tables(tmp_path, catalog_columns=columns)
        ).collect()
    )
    assert [row[1:] for row in rows] == [(0, None), *[(2, 0)] * len(worded)]
