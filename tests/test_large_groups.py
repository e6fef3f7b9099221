"""Test the code paths for very large groups by lowering the size thresholds that trigger them."""

import random
import tracemalloc
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cataloom import jobs
from cataloom.operators import frontiers, ordering, similarity, traversal
from cataloom.operators.components import connected_components
from cataloom.operators.groups import with_group_totals
from cataloom.operators.ids import new_id
from cataloom.plans.models import memory
from tests.support import (
    assert_matches_sql,
    to_multiset,
    run_sql,
    measure_shuffle_writes,
    write_tables,
)


@pytest.fixture
def skewed(spark):
    return spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "id", "hash(id) AS x"
    )


def test_group_totals_use_skew_join_for_hot_key(skewed, configure):
    configure(
        {
            "autoBroadcastJoinThreshold": "-1",
            "adaptive.forceOptimizeSkewedJoin": "false",
            "adaptive.skewJoin.skewedPartitionFactor": "2",
            "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = with_group_totals(skewed, ["key"], F.count("*").alias("rows"))
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("by_counter", [False, True])
def test_blockwise_running_total_and_lag_match_window_functions(
    skewed, configure, monkeypatch, by_counter
):
    configure({"adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 700)
    block = ordering.block_of("id") if by_counter else None
    window = Window.partitionBy("key").orderBy("id")
    totals_df = ordering.with_running_total(
        skewed, ["key"], ["id"], "y", F.col("x"), block
    )
    assert to_multiset(totals_df) == to_multiset(
        skewed.withColumn("y", F.sum("x").over(window))
    )
    lagged_df = ordering.with_previous_value(skewed, ["key"], ["id"], "y", "x", block)
    assert to_multiset(lagged_df) == to_multiset(
        skewed.withColumn("y", F.lag("x").over(window))
    )


@pytest.mark.parametrize(
    "name",
    [
        "failure_streaks",
        "measure_history",
        "fullest_record_first",
        "conflicting_measures",
    ],
)
def test_ordered_reports_across_many_blocks(
    spark, odd_dir, configure, monkeypatch, name
):
    configure({"adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 2)
    assert_matches_sql(getattr(jobs, name)(spark, odd_dir), name, odd_dir)


def test_largest_columns_uses_single_shuffle_for_typical_files(spark, tmp_path):
    rows = [
        {"file_id": n // 20, "column_name": f"c{n}", "total_size_bytes": n}
        for n in range(2000)
    ]
    largest_df = jobs.largest_columns(
        spark, write_tables(tmp_path, catalog_statistics=rows)
    )
    assert measure_shuffle_writes(largest_df, "Records") == [2000]


@pytest.mark.parametrize("most_gathered", [0, 100])
def test_largest_columns_prunes_large_files_before_shuffle_and_ranks_edge_cases(
    spark, tmp_path, monkeypatch, most_gathered
):
    monkeypatch.setattr(memory, "MAX_GATHERED_ROWS", most_gathered)
    column_names = [None, *"abcdefg"]
    file_ids = [1] * 1000 + [2] * 20 + [None] * 3
    rows = [
        {
            "statistic_id": n,
            "file_id": file_id,
            "column_name": column_names[n % 8],
            "data_size_bytes": n % 5 or None,
        }
        for n, file_id in enumerate(file_ids)
    ]
    input_dir = write_tables(
        tmp_path, catalog_statistics=rows * 2 + [{"statistic_id": -1, "file_id": 3}]
    )
    largest_df = jobs.largest_columns(spark, input_dir)
    assert max(measure_shuffle_writes(largest_df, "Records")) < 100
    assert to_multiset(largest_df) == to_multiset(
        run_sql("FROM $largest_columns WHERE file_id IS NOT NULL", input_dir)[1]
    )


def test_new_ids_are_unique_and_independent_of_partitioning(skewed):
    ids = [
        to_multiset(df.select("id", new_id("id", above=70)))
        for df in (skewed, skewed.repartition(3, "x"))
    ]
    assert ids[0] == ids[1]
    assert (
        len({generated_id for _, generated_id in ids[0] if generated_id > 70}) == 30_000
    )


@pytest.mark.parametrize(
    "name",
    [
        "measure_dependencies",
        "column_impact",
        "query_source_lineage",
        "filter_reach",
        "ambiguous_filter_paths",
    ],
)
@pytest.mark.parametrize("size_in_task", [4, 10_000])
def test_sharded_and_join_based_traversals_match_sql(
    spark, odd_dir, monkeypatch, name, size_in_task
):
    monkeypatch.setattr(traversal, "SHARE_SIZE", 3)
    monkeypatch.setattr(traversal, "MAX_SIZE_IN_TASK", size_in_task)
    monkeypatch.setattr(traversal, "MAX_UNMERGED_HOPS", 3)
    assert_matches_sql(getattr(jobs, name)(spark, odd_dir), name, odd_dir)


def test_chunked_traversal_handles_graphs_spanning_arrow_batches(
    spark, odd_dir, configure, monkeypatch
):
    configure({"execution.arrow.maxRecordsPerBatch": "3"})
    monkeypatch.setattr(frontiers, "ROWS_AT_ONCE", 5)
    monkeypatch.setattr(frontiers, "STEPS_AT_ONCE", 30)
    for name in ("measure_dependencies", "filter_reach"):
        assert_matches_sql(getattr(jobs, name)(spark, odd_dir), name, odd_dir)


def test_traversal_streams_results_with_bounded_memory():
    num_nodes = 600
    nodes = [f"{i:0200}" for i in range(num_nodes)]
    start_nodes = [
        {"node": node, "origin": i, "is_start": True} for i, node in enumerate(nodes)
    ]
    edges = [
        {"node": node, "next_node": next_node, "is_start": False}
        for node, next_node in zip(nodes, nodes[1:])
    ]
    field_types = dict.fromkeys(
        ["node", "label", "next_node", "next_label"], pa.string()
    )
    field_types |= dict.fromkeys(["file_id", "share", "origin"], pa.int64()) | {
        "is_start": pa.bool_()
    }
    input_batch = pa.RecordBatch.from_pylist(
        [row | {"file_id": 1, "share": 0} for row in start_nodes + edges],
        pa.schema(field_types),
    )

    visited = []
    baseline_bytes = pa.total_allocated_bytes()
    for batch in frontiers.walk_shares(
        iter([input_batch]), ["file_id"], ["origin"], []
    ):
        assert pa.total_allocated_bytes() - baseline_bytes < 8 << 20
        visited += [
            (row["origin"], int(row["node"]), row["hops"]) for row in batch.to_pylist()
        ]
    assert sorted(visited) == [
        (start, end, end - start)
        for start in range(num_nodes)
        for end in range(start, num_nodes)
    ]


@pytest.mark.parametrize("paths_meet", [False, True])
def test_high_fanout_traversal_uses_bounded_memory(paths_meet):
    num_origins, fanout = 150, 100
    start_nodes = [
        {"node": "result", "label": "total", "origin": i} for i in range(num_origins)
    ]
    field_edges = [
        {"node": "result", "next_node": "all", "next_label": f"field {i}"}
        for i in range(fanout)
    ]
    part_edges = [
        {
            "node": "all",
            "next_node": f"part {i}",
            "next_label": "line" if paths_meet else None,
        }
        for i in range(fanout)
    ]
    field_types = dict.fromkeys(
        ["node", "label", "next_node", "next_label"], pa.string()
    )
    field_types |= dict.fromkeys(["file_id", "share", "origin"], pa.int64()) | {
        "is_start": pa.bool_()
    }
    graph = [
        row | {"file_id": 1, "share": 0, "is_start": "origin" in row}
        for row in start_nodes + field_edges + part_edges
    ]
    input_batch = pa.RecordBatch.from_pylist(graph, pa.schema(field_types))

    tracemalloc.start()
    try:
        visited = pa.Table.from_batches(
            frontiers.walk_shares(iter([input_batch]), ["file_id"], ["origin"], [])
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40 << 20
    states_per_hop = [1, fanout, fanout if paths_meet else fanout * fanout]
    assert Counter(
        zip(visited["origin"].to_numpy().tolist(), visited["hops"].to_numpy().tolist())
    ) == {
        (origin, hops): num_states
        for origin in range(num_origins)
        for hops, num_states in enumerate(states_per_hop)
    }
    assert len(visited.group_by(["origin", "node", "label"]).aggregate([])) == len(
        visited
    )


def test_join_based_traversal_continues_after_short_paths_end(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(traversal, "SHARE_SIZE", 3)
    monkeypatch.setattr(traversal, "MAX_SIZE_IN_TASK", 4)
    monkeypatch.setattr(traversal, "MAX_UNMERGED_HOPS", 2)
    formulas = {f"m{i}": f"[m{i + 1}]" for i in range(9)} | {
        "m9": "[m7]",
        "apart": "[alone]",
        "alone": "1",
    }
    measures = [
        {"file_id": 1, "measure_name": name, "expression": formula}
        for name, formula in formulas.items()
    ]
    input_dir = write_tables(tmp_path, catalog_measures=measures)
    assert_matches_sql(
        jobs.measure_dependencies(spark, input_dir), "measure_dependencies", input_dir
    )


def test_connected_components_across_partitions(spark):
    nodes = random.Random(3).sample(range(-500, 500), 600)
    chain = nodes[:400]
    star = nodes[400:598]
    pair = nodes[598:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        tuple(pair),
        tuple(pair[::-1]),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long").repartition(8, "b")
    )
    assert to_multiset(components_df) == to_multiset(
        [
            (node, min(component))
            for component in (chain, star, pair)
            for node in component
            if node != min(component)
        ]
    )


@pytest.fixture
def edited_copies(tmp_path):
    """Generate near-duplicate models by copying earlier ones and adding or removing up to two columns."""
    rng = random.Random(5)
    models = [frozenset(rng.sample(range(60), size)) for size in (1, 4, 5, 10, 20, 40)]
    while len(models) < 200:
        models.append(
            rng.choice(models) ^ set(rng.sample(range(60), rng.randrange(3)))
            or models[0]
        )
    columns = [
        {"file_id": file_id, "table_name": "T", "column_name": str(name)}
        for file_id, model in enumerate(models)
        for name in model
    ]
    return models, write_tables(tmp_path, catalog_columns=columns)


@pytest.mark.parametrize(
    ("slice_members", "crowd"), [(10_000, 500), (6, 500), (10_000, 4), (6, 4)]
)
def test_similarity_join_finds_all_pairs_with_slicing_and_large_buckets(
    spark, edited_copies, monkeypatch, slice_members, crowd
):
    monkeypatch.setattr(similarity, "SLICE_MEMBERS", slice_members)
    monkeypatch.setattr(similarity, "CROWD", crowd)
    _, input_dir = edited_copies
    assert_matches_sql(
        jobs.similar_models(spark, input_dir), "similar_models", input_dir
    )
    assert_matches_sql(
        jobs.model_families(spark, input_dir), "model_families", input_dir
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(9, 10)])
def test_similarity_join_matches_brute_force_at_custom_thresholds(
    spark, edited_copies, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "SLICE_MEMBERS", 6)
    models, input_dir = edited_copies
    distinct_model_ids = sorted({models.index(model) for model in models})
    expected = [
        (a, b)
        for a, b in combinations(distinct_model_ids, 2)
        if len(models[a] & models[b]) >= threshold * len(models[a] | models[b])
    ]
    assert to_multiset(
        jobs.similar_models(spark, input_dir, threshold).select(
            "file_id_a", "file_id_b"
        )
    ) == to_multiset(expected)
