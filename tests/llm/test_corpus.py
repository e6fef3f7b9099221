import pytest

from cataloom.llm.corpus import deduplicate_by_doc_id
from cataloom.operators import groups
from tests.llm.corpora import make_documents
from tests.support import to_multiset

UNIQUE_ID_ROWS = [(doc_id, "ka", "aa") for doc_id in range(10, 40)]
DUPLICATE_ID_ROWS = [
    (1, "b", "aa"),
    (1, "b", "bb"),
    (1, "a", "cc"),
    (1, None, "cc"),
    (2, None, None),
    (2, None, None),
]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_deduplicate_keeps_max_row_per_doc_id(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(groups, "BROADCAST_ROWS", broadcast_rows)
    docs = make_documents(
        spark, [*UNIQUE_ID_ROWS, *DUPLICATE_ID_ROWS, (None, "ka", "aa")]
    )
    result = deduplicate_by_doc_id(docs)
    assert result.dtypes == docs.dtypes
    assert to_multiset(result) == to_multiset(
        make_documents(spark, [*UNIQUE_ID_ROWS, (1, "b", "bb"), (2, None, None)])
    )


def test_deduplicate_does_not_shuffle_rows_with_unique_ids(spark, tmp_path):
    make_documents(spark, UNIQUE_ID_ROWS + DUPLICATE_ID_ROWS).write.parquet(
        str(tmp_path / "docs")
    )
    result = deduplicate_by_doc_id(spark.read.parquet(str(tmp_path / "docs")))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert (
        plan.index("LeftAnti")
        < plan.index("Exchange hashpartitioning")
        < plan.index("LeftSemi")
    )
