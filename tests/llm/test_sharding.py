import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cataloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import make_documents, random_words, uses_python
from tests.support import to_multiset


def group_by_shard(assignments):
    shards = defaultdict(list)
    for row in assignments.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def test_shards_are_balanced_despite_source_skew_and_many_duplicates(spark):
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, rng.randint(5, 40), "cc")) for _ in range(3000)]
    texts += [texts[0]] * 1500 + texts[1:300] + [None, ""]
    rows = [
        (
            doc_id,
            text,
            rng.choice(["aa", "bb", None]),
            f"s{rng.choice([0, 0, 0, 1, 2, 3])}",
        )
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[5], (None, "no id", None, None)]
    shards = group_by_shard(assign_shards(make_documents(spark, rows), shards=7))

    assignments = [row for shard_rows in shards.values() for row in shard_rows]
    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    assert to_multiset([row[:3] for row in assignments]) == to_multiset(
        [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded]
    )
    sizes = [sum(row.size for row in shards[shard]) for shard in range(7)]
    assert max(sizes) < 1.02 * min(sizes)
    shards_per_checksum = Counter(
        checksum for checksum, _ in {(row.text_crc32, row.shard) for row in assignments}
    )
    assert {
        checksum for checksum, count in shards_per_checksum.items() if count > 1
    } == {zlib.crc32(texts[0].encode())}


def test_splits_at_weighted_median_of_widest_dimension(spark):
    # An 8x8 grid where the two leftmost columns have the same total byte size as the other six.
    rows = [
        (doc_id, f"{doc_id:02}".ljust(22 if doc_id % 8 < 2 else 2))
        for doc_id in range(64)
    ]
    docs = make_documents(spark, rows).withColumns(
        {"x": F.expr("doc_id % 8"), "y": F.expr("doc_id div 8 * 1e12")}
    )
    shards = group_by_shard(assign_shards(docs, ["x", "y"], target_bytes=240))
    assert {
        row.doc_id: shard for shard, shard_rows in shards.items() for row in shard_rows
    } == {doc_id: 2 * (doc_id % 8 >= 2) + (doc_id >= 32) for doc_id in range(64)}


def test_deep_partition_tree_produces_equal_shards(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "lpad(id, 5, '0') AS text", "id % 97 AS x", "id % 89 AS y"
    )
    counts = assign_shards(docs, ["x", "y"], shards=3000).groupBy("shard").count()
    assert to_multiset(counts) == to_multiset([(shard, 4) for shard in range(3000)])


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "a" * 2_000_000), (2, "b"), (3, "c")]]
)
def test_fewer_rows_than_shards(spark, rows):
    docs = make_documents(spark, rows).withColumn(
        "odd", F.expr("double(elt(int(doc_id), 'nan', 'inf', '-1e308'))")
    )
    shards = group_by_shard(assign_shards(docs, ["lang", "n_chars", "odd"], shards=5))
    assert sum(map(len, shards.values())) == len(rows) and set(shards) <= set(range(5))


def test_write_shards_preserves_all_documents_and_runs_no_python_in_tasks(
    spark, tmp_path
):
    docs = make_documents(spark, [(doc_id, "x" * doc_id) for doc_id in range(50)])
    assert not uses_python(
        spark, lambda: write_shards(docs, str(tmp_path / "shards"), shards=3)
    )
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text", "size")
    ) == to_multiset(docs.select("doc_id", "text", "size"))
