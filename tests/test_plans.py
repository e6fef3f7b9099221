"""Tests that harvest physical plans stay efficient when neither side of a join is small enough to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from cataloom import jobs
from cataloom.operators.children import (
    measure_blocks,
    plan_loads,
    select_planned_records,
)
from cataloom.sources.parquet import read_inputs
from tests.support import capture_physical_plans


@pytest.fixture
def plan_of(configure, capsys):
    """Disable automatic broadcast joins and return a function that lists a plan's operators of a given type."""
    configure({"autoBroadcastJoinThreshold": "-1"})

    def get_operators(df, operator_type):
        df.explain("formatted")
        return [
            text
            for text in capsys.readouterr().out.split("\n\n")
            if re.match(rf"\s*\(\d+\) {operator_type}", text)
        ]

    return get_operators


@pytest.mark.parametrize(
    "job", [jobs.inventory_files, jobs.find_changed_files, jobs.scan_outcomes]
)
def test_path_filter_is_pushed_down_and_content_is_not_shuffled(
    spark, sample_dir, plan_of, job
):
    result_df = job(spark, sample_dir)
    [content_scan] = [
        scan for scan in plan_of(result_df, "Scan") if "content:binary" in scan
    ]
    assert "StringEndsWith(file_path,.pbix)" in content_scan
    shuffles = plan_of(result_df, "Exchange")
    assert shuffles and not any("content#" in shuffle for shuffle in shuffles)


def test_validation_scans_cells_once_without_shuffling_them(spark, sample_dir, plan_of):
    outcomes_df = jobs.scan_outcomes(spark, sample_dir)
    assert sum("cells#" in scan for scan in plan_of(outcomes_df, "Scan")) == 1
    assert not any("cells#" in shuffle for shuffle in plan_of(outcomes_df, "Exchange"))


def test_records_are_joined_and_deduplicated_in_one_salted_shuffle(
    spark, sample_dir, plan_of
):
    scans_df, records_df = read_inputs(spark, sample_dir)
    entries_df = scans_df.select(
        "file_path",
        F.col("scan_id").alias("loaded_scan_id"),
        F.hash("file_path").alias("file_id"),
    )
    planned_records_df = select_planned_records(
        records_df,
        plan_loads(entries_df, scans_df, measure_blocks(records_df), above=0),
    )
    [cells_shuffle] = [
        shuffle
        for shuffle in plan_of(planned_records_df, "Exchange")
        if "cells#" in shuffle
    ]
    assert re.search(r"hashpartitioning\(scan_id#\d+L, block#", cells_shuffle)


def test_harvest_scans_records_once_to_validate_and_once_to_load(
    spark, sample_dir, configure
):
    configure({"adaptive.enabled": "false"})
    plans = capture_physical_plans(
        spark, lambda: jobs.harvest_catalog(spark, sample_dir)
    )
    operators = (text for plan in plans for text in plan.split("\n\n"))
    assert (
        sum(
            "Scan parquet" in text and "extract_records.parquet" in text
            for text in operators
        )
        == 2
    )


def get_exchange_operators(spark, action):
    operators = (
        text
        for plan in capture_physical_plans(spark, action)
        for text in plan.split("\n\n")
    )
    return [text for text in operators if re.match(r"\s*\(\d+\) Exchange", text)]


def test_package_extraction_does_not_shuffle_content(spark, sample_dir, configure):
    configure({"autoBroadcastJoinThreshold": "-1"})
    shuffles = get_exchange_operators(
        spark, lambda: jobs.extract_model_packages(spark, sample_dir)
    )
    assert shuffles and not any("content#" in shuffle for shuffle in shuffles)


def test_measure_history_does_not_use_expression_as_shuffle_key(
    spark, sample_dir, configure
):
    configure({"autoBroadcastJoinThreshold": "-1"})
    shuffles = get_exchange_operators(
        spark, lambda: jobs.measure_history(spark, sample_dir).collect()
    )
    shuffle_keys = [
        shuffle.partition("Arguments:")[2]
        for shuffle in shuffles
        if re.search(r"\bexpression#", shuffle)
    ]
    assert shuffle_keys and all(
        "ordinal#" in key and "expression#" not in key for key in shuffle_keys
    )
