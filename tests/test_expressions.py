from cataloom import jobs
from tests.support import to_multiset, write_tables


def test_references_exclude_string_literals_comments_and_unclosed_brackets(
    spark, tmp_path
):
    formula = """'It''s'[a]]b] + x.Sales[Units] + "[text]" /* [gone] */ + 'T' [Bare] -- [gone]\n[BARE] + [open]]"""
    input_dir = write_tables(
        tmp_path,
        catalog_measures=[{"file_id": 1, "measure_name": "m", "expression": formula}],
    )
    references_df = jobs.expression_references(spark, input_dir).select(
        "ref_table", "ref_name", "mentions"
    )
    assert to_multiset(references_df) == to_multiset(
        [("it's", "a]b", 1), ("sales", "units", 1), (None, "bare", 2)]
    )


def test_very_long_expressions_are_fully_parsed(spark, tmp_path):
    padding = '"' + 'a""' * 100_000 + '" /*' + "*x" * 100_000 + "*/ " + "1 + " * 50_000
    input_dir = write_tables(
        tmp_path,
        catalog_measures=[
            {"file_id": 1, "measure_name": "m", "expression": padding + "MAX([End])"}
        ],
        catalog_columns=[{"file_id": 1, "table_name": "Q", "column_name": "c"}],
        catalog_queries=[
            {
                "file_id": 1,
                "table_name": "Q",
                "expression": f'let A = {padding}0 in OData.Feed("end")',
            }
        ],
    )
    assert jobs.expression_references(spark, input_dir).first().ref_name == "end"
    assert jobs.formula_function_usage(spark, input_dir).first().function_name == "MAX"
    assert jobs.data_sources(spark, input_dir).first().target == "end"
    assert jobs.column_source_lineage(spark, input_dir).first().target == "end"
