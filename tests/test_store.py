import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from cataloom import jobs
from cataloom.sources import store
from cataloom.sources.store import TableChange, TableStore
from cataloom.tables import plain_table
from tests.support import to_multiset

LEFT_TABLE = plain_table("left", "key", key="bigint", value="bigint")
RIGHT_TABLE = plain_table("right", "key", key="bigint", value="bigint")


def make_key_value_df(spark, keys, value):
    return spark.sql(
        f"SELECT explode(array({', '.join(map(str, keys))})::array<bigint>) AS key, {value}L AS value"
    )


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 4), st.integers(0, 2)), min_size=5, max_size=5
    )
)
def test_incremental_commits_and_rewrites_replace_only_specified_keys(
    spark, tmp_path_factory, monkeypatch, steps
):
    monkeypatch.setattr(store, "REWRITE_BELOW_BYTES", 0)
    root = tmp_path_factory.mktemp("store")
    expected = {}
    folder_counts = []
    for step, key_counts in enumerate(steps):
        keys = [key for key, count in key_counts.items() for _ in range(count)]
        TableStore(spark, str(root)).commit(
            {
                LEFT_TABLE: TableChange(
                    make_key_value_df(spark, keys, step),
                    make_key_value_df(spark, key_counts, 0),
                )
            }
        )
        expected |= {key: [(key, step)] * count for key, count in key_counts.items()}
        assert to_multiset(
            TableStore(spark, str(root)).read(LEFT_TABLE)
        ) == to_multiset(sum(expected.values(), []))
        folder_counts.append(len(TableStore(spark, str(root)).folders(LEFT_TABLE)))
    assert folder_counts[:2] == [1, 2]
    assert folder_counts[-1] < len(steps)


def test_compacts_small_increments_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "REWRITE_BELOW_BYTES", 20_000)
    table_store = TableStore(spark, str(tmp_path))
    table_store.commit(
        {
            LEFT_TABLE: TableChange(
                spark.range(20_000).selectExpr("id AS key", "0L AS value")
            )
        }
    )
    base_folders = table_store.folders(LEFT_TABLE)
    for step in range(1, 5):
        table_store.commit(
            {
                LEFT_TABLE: TableChange(
                    make_key_value_df(spark, [0, step], step),
                    make_key_value_df(spark, [0, step, 100 + step], 0),
                )
            }
        )
        assert table_store.folders(LEFT_TABLE)[:-1] == base_folders
    assert table_store.read(LEFT_TABLE).count() == 20_000 - 4
    assert to_multiset(table_store.read(LEFT_TABLE).filter("value > 0")) == to_multiset(
        [(0, 4), (1, 1), (2, 2), (3, 3), (4, 4)]
    )


def test_commit_is_atomic_across_tables(spark, tmp_path):
    table_store = TableStore(spark, str(tmp_path))
    table_store.commit(
        {LEFT_TABLE: TableChange(make_key_value_df(spark, [1], 1))}, step=1
    )
    failing_df = spark.range(1).selectExpr(
        "id AS key", "bigint(raise_error('lost')) AS value"
    )
    with pytest.raises(SparkRuntimeException):
        table_store.commit(
            {
                LEFT_TABLE: TableChange(make_key_value_df(spark, [2], 2)),
                RIGHT_TABLE: TableChange(failing_df),
            },
            step=2,
        )
    reopened_store = TableStore(spark, str(tmp_path))
    assert (
        reopened_store.mark("step"),
        to_multiset(reopened_store.read(LEFT_TABLE)),
        reopened_store.read(RIGHT_TABLE).count(),
    ) == (1, to_multiset([(1, 1)]), 0)


def test_conflicting_commit_from_second_writer_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit({LEFT_TABLE: TableChange(make_key_value_df(spark, [1], 1))})
    with pytest.raises(FileExistsError):
        second_writer.commit(
            {LEFT_TABLE: TableChange(make_key_value_df(spark, [2], 2))}
        )
    assert to_multiset(
        TableStore(spark, str(tmp_path)).read(LEFT_TABLE)
    ) == to_multiset([(1, 1)])


def test_append_writes_only_new_rows(spark, tmp_path):
    log_table = plain_table("log", None, key="bigint", value="bigint")
    table_store = TableStore(spark, str(tmp_path))
    for step in range(4):
        table_store.commit(
            {log_table: TableChange.append(make_key_value_df(spark, [1, 2], step))}
        )
    assert spark.read.parquet(str(tmp_path / "data" / "*" / "*")).count() == 8
    assert to_multiset(TableStore(spark, str(tmp_path)).read(log_table)) == to_multiset(
        [(key, step) for key in (1, 2) for step in range(4)]
    )


def test_writer_expires_only_own_superseded_folders_and_others_remain_listed(
    spark, tmp_path
):
    def list_versions(condition):
        paths = (
            jobs.catalog_storage(spark, str(tmp_path))
            .filter(condition)
            .select("path")
            .collect()
        )
        return sorted(int(path.split("/")[-2][:8]) for (path,) in paths)

    TableStore(spark, str(tmp_path)).commit(
        {LEFT_TABLE: TableChange(make_key_value_df(spark, [1], 1))}
    )
    (tmp_path / "data" / "notes.txt").write_text("not the catalog's")
    table_store = TableStore(spark, str(tmp_path))
    table_store.commit(
        {
            LEFT_TABLE: TableChange(make_key_value_df(spark, [2], 2)),
            RIGHT_TABLE: TableChange(make_key_value_df(spark, [2], 2)),
        }
    )
    for step in (3, 4):
        table_store.commit(
            {LEFT_TABLE: TableChange(make_key_value_df(spark, [step], step))}
        )
    assert (list_versions("is_superseded"), list_versions("NOT is_superseded")) == (
        [1, 2, 3],
        [2, 4],
    )
    table_store.expire(keep_versions=2)
    assert list_versions("is_superseded") == [1, 3]
    table_store.expire()
    assert (
        list_versions("is_superseded") == [1]
        and (tmp_path / "data" / "notes.txt").exists()
    )
    assert (
        to_multiset(table_store.read(LEFT_TABLE)),
        to_multiset(table_store.read(RIGHT_TABLE)),
    ) == (to_multiset([(4, 4)]), to_multiset([(2, 2)]))
